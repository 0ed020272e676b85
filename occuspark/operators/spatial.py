"""Spatial relationships between record geometries and reference zones.

A grid index turns the spatial join into an equi-join: both sides are
expanded to the grid cells their bounding boxes cover, joined on the cell,
and every candidate pair is tested exactly once, in the lowest cell the two
boxes share.  The zone side is a fixed reference table and is broadcast after
a size check, so dense spots of records (a popular place) never skew a
shuffle.  The exact test runs as built-in higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.functions import geometry as G
from occuspark.operators.joins import bounded_broadcast

CELL_SIZE = 1000
# A shape that would cover more than MAX_CELLS cells is placed on the next level, whose cells are LEVEL_STEP times as wide.
MAX_CELLS, LEVEL_STEP, LEVELS = 1024, 32, 4
_EMPTY_SEGMENTS = "array<struct<ax:decimal(14,4),ay:decimal(14,4),bx:decimal(14,4),by:decimal(14,4)>>"


def _with_shape(df: DataFrame, wkt: str) -> DataFrame:
    """Parse the WKT into type, bounding box, vertices and segments; drop unusable rows.

    Plain points (most records) take a direct path of comparisons only; other
    geometries go through the general vertex-list parsing.
    """
    is_point, px, py = G.plain_point(F.col(wkt))
    parsed = df.withColumn("_gtype", G.geometry_type(F.col(wkt))).withColumn("_is_point", is_point) \
        .withColumn("_px", px).withColumn("_py", py) \
        .withColumn("_parts", F.when(~F.col("_is_point"), G.parts(F.col(wkt))))
    valid = F.when(F.col("_is_point"), F.col("_px").isNotNull() & F.col("_py").isNotNull()) \
        .otherwise(G.is_valid(F.col("_parts"), F.col("_gtype")))
    parsed = parsed.filter(valid)
    xs = F.transform(F.flatten("_parts"), lambda v: v["x"])
    ys = F.transform(F.flatten("_parts"), lambda v: v["y"])

    def pick(point_value, general_value):
        return F.when(F.col("_is_point"), point_value).otherwise(general_value)
    return parsed.withColumn("_minx", pick(F.col("_px"), F.array_min(xs))) \
        .withColumn("_maxx", pick(F.col("_px"), F.array_max(xs))) \
        .withColumn("_miny", pick(F.col("_py"), F.array_min(ys))) \
        .withColumn("_maxy", pick(F.col("_py"), F.array_max(ys))) \
        .withColumn("_vertices", pick(F.array(F.struct(F.col("_px").alias("x"), F.col("_py").alias("y"))),
                                      G.vertices(F.col("_parts")))) \
        .withColumn("_segments", F.when(F.col("_gtype").isin(*G.LINE_TYPES), G.segments(F.col("_parts")))
                    .otherwise(F.array().cast(_EMPTY_SEGMENTS))) \
        .drop("_parts", "_px", "_py", "_is_point")


def _cell(v, size) -> F.Column:
    return F.floor(v / size).cast("long")


def _cell_count(size) -> F.Column:
    """Cells of one size that a shape's box covers."""
    return (_cell(F.col("_maxx"), size) - _cell(F.col("_minx"), size) + 1) * (_cell(F.col("_maxy"), size) - _cell(F.col("_miny"), size) + 1)


def _level(cell_size: int) -> F.Column:
    """The finest level whose cells cover a shape's box with at most ``MAX_CELLS`` cells."""
    level = F.lit(LEVELS - 1)
    for i in reversed(range(LEVELS - 1)):
        level = F.when(_cell_count(cell_size * LEVEL_STEP ** i) <= MAX_CELLS, i).otherwise(level)
    return level


def _cells(df: DataFrame, cell_size: int, extent: tuple[float, ...], levels: list[int]) -> DataFrame:
    """One row per cell of each shape, on its own level and on those of ``levels`` that are coarser.

    Two shapes meet on the coarser of their own levels, so neither is cut into
    more than ``MAX_CELLS`` cells there.  Boxes are clipped to ``extent``.
    """
    coarser = F.filter(F.array(*[F.lit(i) for i in levels]).cast("array<int>"), lambda i: i > F.col("_own"))
    df = df.withColumn("_own", _level(cell_size)).withColumn("_on", F.explode(F.concat(F.array("_own"), coarser)))
    size = F.lit(cell_size) * F.element_at(F.array(*[F.lit(LEVEL_STEP ** i) for i in range(LEVELS)]), F.col("_on") + 1)
    min_x, max_x, min_y, max_y = (F.lit(int(v)) for v in extent)
    df = df.withColumn("_cx0", _cell(F.greatest("_minx", min_x), size)).withColumn("_cx1", _cell(F.least("_maxx", max_x), size)) \
        .withColumn("_cy0", _cell(F.greatest("_miny", min_y), size)).withColumn("_cy1", _cell(F.least("_maxy", max_y), size))
    df = df.filter((F.col("_cx0") <= F.col("_cx1")) & (F.col("_cy0") <= F.col("_cy1")))
    return df.withColumn("_cx", F.explode(F.sequence("_cx0", "_cx1"))) \
        .withColumn("_cy", F.explode(F.sequence("_cy0", "_cy1")))


def zone_shapes(zones: DataFrame) -> DataFrame:
    """Zones with their edges, first vertex and bounding box (parsed once)."""
    shaped = _with_shape(zones.select("zone_id", "type_zone", "code", "geometrie"), "geometrie")
    # An axis-aligned rectangle: four axis-parallel edges through the box corners.
    rect = ((F.size("_segments") == 4)
            & F.forall("_segments", lambda e: (e["ax"] == e["bx"]) | (e["ay"] == e["by"]))
            & F.forall("_vertices", lambda v: ((v["x"] == F.col("_minx")) | (v["x"] == F.col("_maxx")))
                       & ((v["y"] == F.col("_miny")) | (v["y"] == F.col("_maxy")))))
    return shaped.select("zone_id", "type_zone", "code", "_minx", "_maxx", "_miny", "_maxy",
                         F.col("_segments").alias("_z_edges"), F.col("_vertices")[0].alias("_z_first"),
                         rect.alias("_z_rect"))


def relate_to_zones(records: DataFrame, zones: DataFrame, id_col: str = "identifiant_origine",
                    wkt_col: str = "geometrie", cell_size: int = CELL_SIZE) -> DataFrame:
    """(id, zone_id, type_zone, code) for every zone a record's geometry touches."""
    zs = zone_shapes(zones)
    placed = zs.select("zone_id", "_minx", "_maxx", "_miny", "_maxy")
    extent = placed.agg(F.floor(F.min("_minx")), F.ceil(F.max("_maxx")), F.floor(F.min("_miny")), F.ceil(F.max("_maxy")),
                        F.count(F.lit(1)), F.collect_set(_level(cell_size)),
                        F.sum(F.least(_cell_count(cell_size), F.lit(MAX_CELLS))) * LEVELS).first()
    if extent[0] is None:
        return records.limit(0).select(id_col, F.lit(None).cast("bigint").alias("zone_id"),
                                       F.lit(None).cast("string").alias("type_zone"), F.lit(None).cast("string").alias("code"))
    zone_cells = _cells(placed, cell_size, extent[:4], list(range(LEVELS))) \
        .select("zone_id", F.col("_cx").alias("_zcx"), F.col("_cy").alias("_zcy"), F.col("_own").alias("_z_own"),
                F.col("_on").alias("_z_on"), F.col("_cx0").alias("_zx0"), F.col("_cy0").alias("_zy0"))
    zone_attrs = zs.select(F.col("zone_id").alias("_za_id"), "type_zone", "code",
                           F.col("_minx").alias("_zminx"), F.col("_maxx").alias("_zmaxx"),
                           F.col("_miny").alias("_zminy"), F.col("_maxy").alias("_zmaxy"),
                           "_z_edges", "_z_first", "_z_rect")
    recs = _cells(_with_shape(records.select(id_col, wkt_col), wkt_col), cell_size, extent[:4], sorted(extent[5]))
    n_zones, n_cells = int(extent[4]), int(extent[6])  # the cells are counted from above
    cand = recs.join(bounded_broadcast(zone_cells, rows=n_cells), (F.col("_on") == F.col("_z_on")) & (F.col("_cx") == F.col("_zcx"))
                     & (F.col("_cy") == F.col("_zcy")), "inner")
    cand = cand.filter((F.col("_on") == F.col("_own")) | (F.col("_on") == F.col("_z_own")))  # the coarser own level
    # Test each (record, zone) pair only in the lowest cell both boxes cover.
    cand = cand.filter((F.col("_cx") == F.greatest("_cx0", "_zx0")) & (F.col("_cy") == F.greatest("_cy0", "_zy0")))
    cand = cand.join(bounded_broadcast(zone_attrs, rows=n_zones), F.col("zone_id") == F.col("_za_id"), "inner")
    boxes = ((F.col("_minx") <= F.col("_zmaxx")) & (F.col("_zminx") <= F.col("_maxx"))
             & (F.col("_miny") <= F.col("_zmaxy")) & (F.col("_zminy") <= F.col("_maxy")))
    # A point and a rectangle share a point exactly when the boxes overlap.
    simple = (F.col("_gtype") == F.lit("POINT")) & F.col("_z_rect")
    hit = F.when(simple, F.lit(True)).otherwise(
        G.intersects_area(F.col("_gtype"), F.col("_vertices"), F.col("_segments"),
                          F.col("_z_edges"), F.col("_z_first")))
    return cand.filter(boxes & hit).select(id_col, "zone_id", "type_zone", "code")
