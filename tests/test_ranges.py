"""Sightings, populations and completeness, against plain loops over a few hundred made-up records."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from occuspark.plans import ranges
from builders import observation, reference_tables, write_inputs

draw = random.Random(5)
TAXA = {"1": 1, "2": 1, "-5": -5, "abc": None, None: None}
METRES = {"0 à 10m": 10, "10 à 100m": 100, "100 à 500m": 500, "autre": 0, None: 0}
COLUMNS, ROWS, WEST, SOUTH = 12, 4, 600000, 1760000


def square(zone_id, kind, x, y, size):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return {"zone_id": zone_id, "type_zone": kind, "code": str(zone_id), "nom": "", "box": (x, y, x + size, y + size),
            "geometrie": f"POLYGON(({', '.join(f'{a} {b}' for a, b in corners)}))"}


ZONES = [square(1, "commune", WEST, SOUTH, 6000)]
ZONES += [square(100 + i, "maille_1km", WEST + 1000 * (i % COLUMNS), SOUTH + 1000 * (i // COLUMNS), 1000) for i in range(COLUMNS * ROWS)]


def records():
    rows = []
    for i in range(1, 700):
        day = dt.date(2020, 5, draw.randrange(1, 4))
        x, y = WEST + draw.choice([draw.randrange(12000), draw.randrange(900), 3000]), SOUTH + draw.choice([draw.randrange(4000), draw.randrange(900), 1000])
        rows.append(observation(
            i, cd_nom=draw.choice(list(TAXA)), date_obs=draw.choice([day] * 4 + [None]), date_debut_obs=day,
            date_fin_obs=draw.choice([day, day + dt.timedelta(3), None]), precision=draw.choice(list(METRES)), effectif=draw.choice([None, 1, 7]),
            observateur=draw.choice(["10", "10&11", "11&11&", "99&x", "", None]),
            geometrie=draw.choice([f"POINT({x}.{i % 10} {y}.5)"] * 7 + [None, "POINT EMPTY", "POINT(1 1)", f"LINESTRING({x} {y}, {x + 1500} {y})"])))
    crowd = [observation(1000 + i, cd_nom="1", date_obs=dt.date(2021, 1, 1), precision="100 à 500m" if i % 9 == 0 else None,
                         geometrie=f"POINT({WEST + 37 * i % 4000} {SOUTH + 91 * i % 3500})") for i in range(60)]
    return rows + crowd + [rows[0] | {"id_obs": 2000}]


RECORDS = records()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("ranges")), field_observations=RECORDS, **(reference_tables() | {"zones": ZONES}))


def box(wkt):
    if not wkt or "(" not in wkt:
        return None
    points = [tuple(map(float, p.split())) for p in wkt[wkt.index("(") + 1:-1].split(",")]
    return min(p[0] for p in points), min(p[1] for p in points), max(p[0] for p in points), max(p[1] for p in points)


def zones_of(record, kind=None):
    b = box(record["geometrie"])
    return {z["zone_id"] for z in ZONES if b and kind in (None, z["type_zone"])
            and b[0] <= z["box"][2] and z["box"][0] <= b[2] and b[1] <= z["box"][3] and z["box"][1] <= b[3]}


def days(r):
    return r["date_obs"] or r["date_debut_obs"], r["date_obs"] or r["date_fin_obs"]


def single_day(r):
    first, last = days(r)
    return first if first == last else None


def groups(nodes, near):
    """Sets of nodes that lead to each other."""
    left, found = set(nodes), []
    while left:
        group, open_ = set(), [left.pop()]
        while open_:
            node = open_.pop()
            group.add(node)
            reached = {other for other in left if near(node, other)}
            left -= reached
            open_ += reached
        found.append(group)
    return found


def test_shared_sightings(spark, folder):
    by_id = {r["id_obs"]: r for r in RECORDS if TAXA[r["cd_nom"]] is not None}
    spot = {i: tuple(int(v) for v in box(r["geometrie"])[:2]) for i, r in by_id.items()
            if single_day(r) and (r["geometrie"] or "").startswith("POINT(") and zones_of(r)}

    def near(a, b):
        if a not in spot or b not in spot or TAXA[by_id[a]["cd_nom"]] != TAXA[by_id[b]["cd_nom"]] or single_day(by_id[a]) != single_day(by_id[b]):
            return False
        reach = max(METRES[by_id[a]["precision"]], METRES[by_id[b]["precision"]])
        return (spot[a][0] - spot[b][0]) ** 2 + (spot[a][1] - spot[b][1]) ** 2 <= reach ** 2
    expected = {}
    for group in groups(by_id, near):
        people = {p for i in group for p in (by_id[i]["observateur"] or "").split("&") if p.isdigit()}
        counts = [by_id[i]["effectif"] for i in group if by_id[i]["effectif"] is not None]
        expected[min(group)] = (TAXA[by_id[min(group)]["cd_nom"]], len(group), len(people), max(counts, default=None))
    found = ranges.merge_shared_sightings(spark, folder).collect()
    assert len(found) == len(expected) and max(n for _, n, _, _ in expected.values()) > 10
    assert {r.id_obs: (r.cd_ref, r.n_records, r.n_observers, r.individuals) for r in found} == expected


def test_populations(spark, folder):
    cells = defaultdict(set)
    for r in RECORDS:
        if TAXA[r["cd_nom"]] is not None:
            cells[TAXA[r["cd_nom"]]] |= zones_of(r, "maille_1km")
    cells[-5] = cells[-5]
    place = lambda zone: ((zone - 100) % COLUMNS, (zone - 100) // COLUMNS)
    adjoin = lambda a, b: all(abs(p - q) <= 1 for p, q in zip(place(a), place(b)))
    expected = {}
    for taxon, occupied in cells.items():
        for group in groups(occupied, adjoin):
            members = [r for r in RECORDS if TAXA[r["cd_nom"]] == taxon and zones_of(r, "maille_1km") & group]
            first = [days(r)[0] for r in members if days(r)[0]]
            expected[taxon, min(group)] = (len(group), len(members), min(first, default=None), max(first, default=None))
    found = ranges.taxon_populations(spark, folder).collect()
    assert {(r.cd_ref, r.zone_id): (r.n_cells, r.n_records, r.first_day, r.last_day) for r in found} == expected
    assert len(found) == len(expected)


def test_completeness(spark, folder):
    seen = defaultdict(lambda: defaultdict(set))
    for r in RECORDS:
        if TAXA[r["cd_nom"]] is not None and single_day(r):
            for zone in zones_of(r):
                seen[zone][TAXA[r["cd_nom"]]].add(single_day(r))
    expected = {}
    for zone, taxa in seen.items():
        n, once, twice = len(set.union(*taxa.values())), *(sum(len(d) == k for d in taxa.values()) for k in (1, 2))
        total = len(taxa) + (n - 1) / n * once * (once - 1) / (2 * (twice + 1)) if n > 1 else None
        expected[zone] = (n, len(taxa), once, twice, pytest.approx(total) if total else None, pytest.approx(len(taxa) / total) if total else None)
    found = {r.zone_id: tuple(r)[1:] for r in ranges.inventory_completeness(spark, folder).collect()}
    assert found == expected
