"""Links between points that lie near each other, without pairing all points of a crowded place.

For one reach, the plane is cut into cells so small that a point of that reach
is near everything in its own cell: one link to a common point joins the whole
cell.  Towards another cell, only the points on the near side matter: of all
points on one line, the outermost is the nearest to everything over there.  So
a point is compared with at most one point per metre of a cell's side, however
many points the cell holds.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _steps(side: int, reach: int) -> list[tuple[int, int]]:
    """Offsets of the other cells that hold points within ``reach`` of a cell."""
    gap = lambda d: (abs(d) - 1) * side + 1 if d else 0
    return [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)
            if (dx, dy) != (0, 0) and gap(dx) ** 2 + gap(dy) ** 2 <= reach ** 2]


def _links_of_reach(points: DataFrame, group: list[str], reach: int) -> DataFrame:
    side = isqrt(reach * reach // 2) + 1
    placed = points.withColumn("cx", F.floor(F.col("x") / side)).withColumn("cy", F.floor(F.col("y") / side))
    wide = placed.filter(F.col("reach") == reach)
    cell = [*group, "cx", "cy"]
    inside = placed.join(wide.groupBy(*cell).agg(F.min("node").alias("dst")), cell).select(F.col("node").alias("src"), "dst")

    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _steps(side, reach)])
    sideways = F.col("dx") != 0
    rims = wide.select("*", F.inline(steps)) \
        .withColumn("cx", F.col("cx") + F.col("dx")).withColumn("cy", F.col("cy") + F.col("dy")) \
        .withColumn("line", F.when(sideways, F.col("y")).otherwise(F.col("x"))) \
        .withColumn("towards", F.when(sideways, F.signum("dx") * F.col("x")).otherwise(F.signum("dy") * F.col("y")).cast("bigint")) \
        .select(*cell, "dx", "dy", "line", "towards", "node").repartition(*cell) \
        .groupBy(*cell, "dx", "dy", "line").agg(F.max(F.struct("towards", "node")).alias("rim"))
    rim_x = F.when(sideways, F.signum("dx") * F.col("rim.towards")).otherwise(F.col("line"))
    rim_y = F.when(sideways, F.col("line")).otherwise(F.signum("dy") * F.col("rim.towards"))
    near = (F.col("x") - rim_x) * (F.col("x") - rim_x) + (F.col("y") - rim_y) * (F.col("y") - rim_y) <= reach * reach
    across = placed.join(rims, cell).filter(near).groupBy(F.col("node").alias("src"), "dx", "dy").agg(F.min("rim.node").alias("dst"))
    return inside.unionByName(across.select("src", "dst"))


def near_links(points: DataFrame, group: list[str], reaches: list[int]) -> DataFrame:
    """(src, dst) links that connect the same points as linking every near pair would.

    ``points`` has one row per place and ``group``, with a unique ``node``, whole
    numbers ``x`` and ``y``, and its ``reach``, one of ``reaches`` or less than 1 for
    none.  Two points of a group are near when they lie no further apart than
    the larger reach of the two.
    """
    links = [_links_of_reach(points, group, reach) for reach in reaches]
    return reduce(DataFrame.unionByName, links).filter("src <> dst").distinct()
