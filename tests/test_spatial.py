"""Spatial links against hand-worked cases and an exact brute force without any grid."""

import os
import re
from fractions import Fraction

import numpy as np
import pytest

from occuspark.operators import spatial
from occuspark.operators.spatial import relate_to_zones

PART = re.compile(r"\(([^()]*)\)")


def parse(wkt):
    """(type, parts as lists of exact (x, y)), or None when the text is not usable."""
    if wkt is None:
        return None
    m = re.match(r"^([A-Z]+)", wkt)
    kind = m.group(1) if m else ""
    if kind not in ("POINT", "MULTIPOINT", "LINESTRING", "MULTILINESTRING", "POLYGON", "MULTIPOLYGON"):
        return None
    parts = []
    for text in PART.findall(wkt):
        pts = []
        for v in re.split(r"\s*,\s*", text.strip(" ")):
            xy = re.split(r"\s+", v.strip(" "))
            if len(xy) != 2:
                return None
            try:
                pts.append((Fraction(xy[0]), Fraction(xy[1])))
            except (ValueError, ZeroDivisionError):
                return None
        parts.append(pts)
    if not parts or not any(parts):
        return None
    return kind, parts


def edges(parts):
    return [(p[i], p[i + 1]) for p in parts for i in range(len(p) - 1)]


def orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (v > 0) - (v < 0)


def on_segment(p, a, b):
    return (orient(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
            and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]))


def in_area(p, es):
    if any(on_segment(p, a, b) for a, b in es):
        return True
    inside = False
    for a, b in es:
        if (a[1] > p[1]) != (b[1] > p[1]):
            x = a[0] + (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1])
            if p[0] < x:
                inside = not inside
    return inside


def cross(s, e):
    (a, b), (c, d) = s, e
    if orient(a, b, c) * orient(a, b, d) > 0 or orient(c, d, a) * orient(c, d, b) > 0:
        return False
    return (min(a[0], b[0]) <= max(c[0], d[0]) and min(c[0], d[0]) <= max(a[0], b[0])
            and min(a[1], b[1]) <= max(c[1], d[1]) and min(c[1], d[1]) <= max(a[1], b[1]))


def touches(geom, zone):
    kind, parts = geom
    zes = edges(zone[1])
    verts = [v for p in parts for v in p]
    if any(in_area(v, zes) for v in verts):
        return True
    if kind in ("POINT", "MULTIPOINT"):
        return False
    ges = edges(parts)
    if any(cross(s, e) for s in ges for e in zes):
        return True
    return kind in ("POLYGON", "MULTIPOLYGON") and in_area(zone[1][0][0], ges)


SQUARE_A = "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0))"
SQUARE_B = "POLYGON((10 0, 20 0, 20 10, 10 10, 10 0))"
TRIANGLE = "POLYGON((0 20, 20 20, 10 30, 0 20))"
HOLED = "MULTIPOLYGON(((30 0, 40 0, 40 10, 30 10, 30 0),(32 2, 38 2, 38 8, 32 8, 32 2)),((50 0, 52 0, 52 2, 50 2, 50 0)))"
ZONES = [(1, "a", SQUARE_A), (2, "b", SQUARE_B), (3, "t", TRIANGLE), (4, "h", HOLED)]
RECORDS = {
    "inside_a": ("POINT(5 5)", {1}),
    "shared_edge": ("POINT(10 5)", {1, 2}),
    "shared_corner": ("POINT(10 10)", {1, 2}),
    "outside": ("POINT(25 5)", set()),
    "on_slope": ("POINT(15 25)", {3}),
    "near_slope": ("POINT(15.1 25)", set()),
    "in_hole": ("POINT(35 5)", set()),
    "hole_edge": ("POINT(32 5)", {4}),
    "second_part": ("POINT(51 1)", {4}),
    "line_across": ("LINESTRING(-5 5, 25 5)", {1, 2}),
    "line_through_hole": ("LINESTRING(33 5, 37 5)", set()),
    "line_touching": ("LINESTRING(0 -5, 0 0)", {1}),
    "polygon_around": ("POLYGON((-1 -1, 21 -1, 21 11, -1 11, -1 -1))", {1, 2}),
    "polygon_in_hole": ("POLYGON((33 3, 37 3, 37 7, 33 7, 33 3))", set()),
    "multipoint": ("MULTIPOINT(5 5, 15 5)", {1, 2}),
    "multipoint_nested": ("MULTIPOINT((51 1), (25 5))", {4}),
    "empty": ("POINT EMPTY", set()),
    "null": (None, set()),
    "junk": ("POINT(a b)", set()),
    "degrees": ("POINT(-61.5 16.2)", set()),
    "decimal_edge": ("POINT(10.0 2.5)", {1, 2}),
}


def test_hand_worked_cases(spark):
    zones = spark.createDataFrame([(z, "t", c, "n", g) for z, c, g in ZONES],
                                  "zone_id bigint, type_zone string, code string, nom string, geometrie string")
    recs = spark.createDataFrame([(k, v[0]) for k, v in RECORDS.items()],
                                 "identifiant_origine string, geometrie string")
    got = {}
    for r in relate_to_zones(recs, zones, cell_size=7).collect():
        got.setdefault(r.identifiant_origine, set()).add(r.zone_id)
    for key, (wkt, expected) in RECORDS.items():
        assert got.get(key, set()) == expected, key
        brute = {z for z, _, g in ZONES if parse(wkt) and touches(parse(wkt), parse(g))}
        assert brute == expected, key


def brute_force_links(root):
    """{(identifiant_origine, zone_id)} computed record by record with exact rationals."""
    import pyarrow.parquet as pq
    zones = pq.read_table(f"{root}/zones.parquet").to_pylist()
    obs = pq.read_table(f"{root}/field_observations.parquet", columns=["id_obs", "geometrie"]).to_pylist()
    zparsed = [(z["zone_id"], parse(z["geometrie"])) for z in zones]
    zparsed = [(zid, g) for zid, g in zparsed if g]
    boxes = np.array([[float(min(v[0] for p in g[1] for v in p)), float(max(v[0] for p in g[1] for v in p)),
                       float(min(v[1] for p in g[1] for v in p)), float(max(v[1] for p in g[1] for v in p))]
                      for _, g in zparsed])
    expected = set()
    for row in obs:
        g = parse(row["geometrie"])
        if not g:
            continue
        xs = [float(v[0]) for p in g[1] for v in p]
        ys = [float(v[1]) for p in g[1] for v in p]
        near = np.nonzero((boxes[:, 0] <= max(xs)) & (boxes[:, 1] >= min(xs))
                          & (boxes[:, 2] <= max(ys)) & (boxes[:, 3] >= min(ys)))[0]
        for i in near:
            if touches(g, zparsed[i][1]):
                expected.add((str(row["id_obs"]), zparsed[i][0]))
    return expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = brute_force_links(root)
    from occuspark.sources.tables import SourceTables
    tables = SourceTables(spark, root)
    recs = tables.observations.selectExpr("cast(id_obs as string) as identifiant_origine", "geometrie")
    got = [(r.identifiant_origine, r.zone_id) for r in relate_to_zones(recs, tables.zones).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


LISTED = "('CR', 'EN', 'RE', 'EW', 'NE', 'DD', 'EPN', 'EPC', 'EPI')"


def record_attributes(root):
    from conftest import duck_for
    from occuspark.plans.reference import reference_sql
    con = duck_for(root)
    taxon = {r[0]: r[1] for r in con.execute(
        f"SELECT identifiant_origine, cd_ref FROM ({reference_sql('observation_taxon')})").fetchall()}
    listed = {r[0] for r in con.execute(f"SELECT DISTINCT cd_ref FROM taxon_status WHERE code_statut IN {LISTED}")
              .fetchall()}
    flags = {str(r[0]): r[1] for r in con.execute("SELECT id_obs, diffusable FROM field_observations").fetchall()}
    zones = {r[0]: (r[1], r[2]) for r in con.execute("SELECT zone_id, type_zone, code FROM zones").fetchall()}
    return taxon, listed, flags, zones


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zone_summary_and_occupancy(spark, folder):
    from occuspark.plans import jobs
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    links = brute_force_links(root)
    taxon, listed, flags, zones = record_attributes(root)
    per_zone = {}
    for origin, zid in links:
        per_zone.setdefault(zid, set()).add(origin)
    expected = set()
    for zid, origins in per_zone.items():
        refs = {taxon[o] for o in origins if taxon[o] is not None}
        sensitive = {o for o in origins if taxon[o] in listed or flags[o] is not True}
        expected.add((zid, zones[zid][0], zones[zid][1], len(origins), len(refs), len(refs & listed), len(sensitive)))
    got = {tuple(r) for r in jobs.zone_summary(spark, root).collect()}
    assert got == expected
    cells = {}
    for origin, zid in links:
        ref, kind = taxon[origin], zones[zid][0]
        if ref is None or kind not in ("maille_1km", "maille_10km", "commune"):
            continue
        cells.setdefault(ref, {"maille_1km": set(), "maille_10km": set(), "commune": set()})[kind].add(zid)
    expected_grid = {(ref, len(c["maille_1km"]), len(c["maille_10km"]), len(c["commune"])) for ref, c in cells.items()}
    assert {tuple(r) for r in jobs.taxon_occupancy_grid(spark, root).collect()} == expected_grid


def test_quality_flags_outside_communes(spark, sf001):
    from occuspark.plans import reports
    links = brute_force_links(sf001)
    _, _, _, zones = record_attributes(sf001)
    in_commune = {o for o, z in links if zones[z][0] == "commune"}
    import pyarrow.parquet as pq
    obs = pq.read_table(f"{sf001}/field_observations.parquet", columns=["id_obs", "geometrie"]).to_pylist()
    expected = {r["id_obs"] for r in obs if r["geometrie"] is not None and r["geometrie"] != "POINT EMPTY"
                and str(r["id_obs"]) not in in_commune}
    got = {r.id_obs for r in reports.record_quality_flags(spark, sf001).collect() if "outside_communes" in r.flags}
    assert got == expected


def test_zone_effort_by_year(spark, sf001):
    from conftest import duck_for
    from occuspark.plans import jobs
    links = brute_force_links(sf001)
    taxon, _, _, zones = record_attributes(sf001)
    con = duck_for(sf001)
    years = {str(r[0]): r[1] for r in con.execute(
        "SELECT id_obs, year(coalesce(date_obs, date_debut_obs)) FROM field_observations").fetchall()}
    people = {}
    for (i, p) in con.execute(
            "SELECT id_obs, CAST(trim(t, ' ') AS BIGINT) FROM (SELECT id_obs, unnest(string_split(observateur, '&')) t "
            "FROM field_observations WHERE observateur <> '') WHERE regexp_full_match(trim(t, ' '), '[+-]?[0-9]+')"
    ).fetchall():
        people.setdefault(str(i), set()).add(p)
    groups = {}
    for origin, zid in links:
        if years[origin] is None:
            continue
        g = groups.setdefault((zid, years[origin]), [set(), set(), set()])
        g[0].add(origin)
        g[1] |= people.get(origin, set())
        if taxon[origin] is not None:
            g[2].add(taxon[origin])
    expected = {(z, zones[z][0], zones[z][1], y, len(a), len(b), len(c)) for (z, y), (a, b, c) in groups.items()}
    assert {tuple(r) for r in jobs.zone_effort_by_year(spark, sf001).collect()} == expected


def test_first_record_per_zone(spark, sf001):
    from conftest import duck_for
    from occuspark.plans import jobs
    links = brute_force_links(sf001)
    taxon, _, _, zones = record_attributes(sf001)
    con = duck_for(sf001)
    days = {str(r[0]): r[1] for r in con.execute(
        "SELECT id_obs, coalesce(date_obs, date_debut_obs) FROM field_observations").fetchall()}
    groups = {}
    for origin, zid in links:
        if taxon[origin] is not None:
            groups.setdefault((zid, taxon[origin]), []).append(origin)
    expected = set()
    for (zid, ref), origins in groups.items():
        dated = [days[o] for o in origins if days[o] is not None]
        if not dated:
            continue
        first = min(dated)
        on_first = [int(o) for o in origins if days[o] == first]
        expected.add((zid, zones[zid][0], zones[zid][1], ref, first, min(on_first), len(on_first), len(origins)))
    assert {tuple(r) for r in jobs.first_record_per_zone(spark, sf001).collect()} == expected


def test_shapes_of_any_size_meet_in_few_cells(spark):
    def box(x, y, size):
        return f"POLYGON(({x} {y}, {x + size} {y}, {x + size} {y + size}, {x} {y + size}, {x} {y}))"
    zones = [(1, 0, 0, 900), (2, 100_000, 100_000, 40_000), (3, -3_000_000, -3_000_000, 6_000_000), (4, 2_000_000, 0, 1000),
             (5, 31_500, 31_500, 1000)]
    shapes = [(0, 0, 0), (500, 500, 0), (120_000, 110_000, 0), (32_000, 32_000, 0), (-2_999_999, 5, 0), (9_000_000, 0, 0),
              (0, 0, 200), (-500_000, -500_000, 700_000), (-4_000_000, -4_000_000, 9_000_000), (50_000, 50_000, 60_000), (900, 900, 31_000)]
    expected = {(str(i), z) for i, (x, y, size) in enumerate(shapes) for z, zx, zy, zs in zones
                if x <= zx + zs and zx <= x + size and y <= zy + zs and zy <= y + size}
    records = spark.createDataFrame([(str(i), box(*shape) if shape[2] else f"POINT({shape[0]} {shape[1]})") for i, shape in enumerate(shapes)],
                                    "identifiant_origine string, geometrie string")
    areas = spark.createDataFrame([(z, "t", str(z), box(x, y, size)) for z, x, y, size in zones],
                                  "zone_id bigint, type_zone string, code string, geometrie string")
    found = relate_to_zones(records, areas).collect()
    assert len(found) == len(expected) and {(r.identifiant_origine, r.zone_id) for r in found} == expected
    cells = spatial._cells(spatial._with_shape(records, "geometrie"), 1000, (-4e6, 9e6, -4e6, 9e6), [0, 1, 2, 3])
    assert cells.groupBy("identifiant_origine", "_on").count().agg({"count": "max"}).first()[0] <= spatial.MAX_CELLS
