"""Reports that compare records, against plain loops over a few hundred made-up records."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from occuspark.plans import exchange, jobs, reports
from occuspark.profile import ImportProfile
from builders import observation, reference_tables, write_inputs

draw = random.Random(8)


def square(zone_id, kind, code, x, y, size):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return {"zone_id": zone_id, "type_zone": kind, "code": code, "nom": code, "box": (x, y, x + size, y + size),
            "geometrie": f"POLYGON(({', '.join(f'{a} {b}' for a, b in corners)}))"}


ZONES = [square(1, "commune", "B", 600000, 1760000, 10000), square(2, "commune", "A", 610000, 1760000, 10000),
         square(3, "coeur_parc", "P", 600000, 1760000, 5000)]
ZONES += [square(10 + i, "maille_10km", f"T{i}", 600000 + 10000 * i, 1760000, 10000) for i in range(3)]
ZONES += [square(100 + i, "maille_1km", f"K{i}", 600000 + 1000 * i, 1764000, 1000) for i in range(30)]
PLACES = [{"id": "PLD1", "nom": "Mare", "geometrie": "POINT(605500 1765500)"}, {"id": "PLD1", "nom": "Bord", "geometrie": "POINT(610000 1765500)"},
          {"id": "PLD2", "nom": "Loin", "geometrie": "POINT(1 1)"}, {"id": "PLD3", "nom": None, "geometrie": None}]
ACCEPTED = {"1": 1, "2": 1, "3": 3, " 3 ": 3, "-5": -5, "999": None, "abc": None, None: None}


def records():
    rows = []
    for i in range(1, 400):
        x, y = draw.choice([600000 + 500 * draw.randrange(60), 640000]), draw.choice([1764000, 1764500, 1765000, 1800000])
        day = dt.date(draw.randrange(2015, 2020), draw.randrange(1, 13), draw.randrange(1, 4))
        rows.append(observation(
            i, cd_nom=draw.choice(list(ACCEPTED)), date_obs=draw.choice([day, day, day, None]), date_debut_obs=day,
            date_fin_obs=draw.choice([day, day + dt.timedelta(3)]), elevation=draw.choice([None, 10, 20, 500, 12000]),
            statut_validation=draw.choice(["validée", "à valider", "en cours", None]), code_insee=draw.choice(["A", "B", "Z", None]),
            id_lieu_dit=draw.choice(["PLD1", "PLD2", "PLD3", "pld1", None]), observateur=draw.choice(["10", "10&11", "11&11&", "99", None]),
            determination=draw.choice(["Vu", None]), diffusable=draw.choice([True, False, None]),
            geometrie=draw.choice([f"POINT({x} {y})"] * 4 + [None, "POINT EMPTY"])))
    return rows


RECORDS = records()
RECORDS.append(RECORDS[0] | {"id_obs": 500, "cd_nom": "1", "statut_validation": "à valider", "elevation": 3000})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = reference_tables() | {"zones": ZONES, "place_names": PLACES}
    made["taxa"].append({"cd_nom": 3, "cd_ref": 3, "rang": "ES", "lb_nom": "C", "nom_complet": "C", "nom_valide": "C valide"})
    made["person_registry"] = [  # names are made up for the test
        {"id_personne": 1, "identite": "MARTIN Léo", "nom": "MARTIN", "prenom": "Léo", "anonymiser": True}]
    made["taxon_status"] = [{"id_statut": 1, "cd_nom": 3, "cd_ref": 3, "cd_type_statut": "LRR", "code_statut": "CR"}]
    return write_inputs(spark, str(tmp_path_factory.mktemp("review")), field_observations=RECORDS, **made)


def zones_at(wkt, kind):
    if not wkt or "(" not in wkt:
        return {}
    x, y = map(float, wkt[6:-1].split())
    return {z["zone_id"]: z["code"] for z in ZONES
            if z["type_zone"] == kind and z["box"][0] <= x <= z["box"][2] and z["box"][1] <= y <= z["box"][3]}


def days(r):
    return r["date_obs"] or r["date_debut_obs"], r["date_obs"] or r["date_fin_obs"]


def test_publication_changes(spark):
    schema = "identifiant_origine string, jdd_id string, sensi_niveau string, geom string"
    before = [("1", "d", "0", "P"), ("2", "d", "0", "P"), ("2", "d", "0", "P"), ("3", "d", "0", "P"), ("4", "d", "4", None),
              ("5", "d", "0", "P"), ("6", "d", "2", None), ("7", "d", "4", None)]
    now = [("1", "d", "0", "P"), ("1", "d", "0", "P"), ("3", "d", "4", None), ("4", "d", "0", "P"), ("5", "d", "0", "Q"),
           ("6", "d", "4", None), ("7", "d", "4", None), ("8", "d", "0", "P")]
    old, new = spark.createDataFrame(before, schema), spark.createDataFrame(now, schema)
    assert sorted(map(tuple, exchange.compare_publications(old, new).collect())) == [
        ("2", "removed", "0", None), ("3", "withheld", "0", "4"), ("4", "released", "4", "0"), ("5", "changed", "0", "0"),
        ("6", "changed", "2", "4"), ("8", "added", None, "0")]
    assert exchange.compare_publications(old, old).isEmpty()


def test_publication_compared_with_a_refresh(spark, folder):
    now = jobs.refresh_publication(spark, folder)
    assert exchange.compare_publications(now, exchange.published_records(exchange.SourceTables(spark, folder), ImportProfile())).isEmpty()


def test_export(spark, folder, tmp_path):
    found = exchange.export_occurrences(spark, folder, folder=str(tmp_path / "out")).collect()
    assert len(found) == len(RECORDS) == len({r.identifiant_permanent for r in found})
    names = {"10": ["DURAND Éloïse"], "10&11": ["DURAND Éloïse"], "11&11&": [], "99": [], None: []}  # Léo stays anonymous
    rows = {str(r["id_obs"]): r for r in RECORDS}
    for r in found:
        source = rows[r.identifiant_origine]
        taxon = ACCEPTED[source["cd_nom"]]
        level = "0" if source["diffusable"] and taxon != 3 else "4"
        assert (r.cd_ref, r.observateurs, r.sensi_niveau) == (taxon, names[source["observateur"]], level)
        assert r.geom == (source["geometrie"] if level == "0" else None)
        assert r.nom_valide == {1: "Alpha", 3: "C valide"}.get(taxon)
    attributes = spark.read.parquet(str(tmp_path / "out" / "attributes"))
    assert attributes.count() == sum(r["determination"] is not None for r in RECORDS)
    columns = set(attributes.columns) | set(found[0].asDict())
    assert not columns & {"mail", "email", "tel", "adresse", "id_personne"}


def test_spatial_reports_do_not_need_a_registered_dataset(spark, tmp_path):
    made = reference_tables() | {"datasets": []}
    folder = write_inputs(spark, str(tmp_path / "in"), field_observations=[observation(1), observation(2, diffusable=False)], **made)
    assert jobs.spatial_relationships(spark, folder).count() == 2
    assert {(r.identifiant_origine, r.sensi_niveau) for r in jobs.reassess_sensitivity(spark, folder).collect()} == {("1", "0"), ("2", "4")}
    assert jobs.zone_summary(spark, folder).count() == 1
    assert jobs.taxon_occupancy_grid(spark, folder).count() == 1
    assert reports.record_quality_flags(spark, folder).filter(F.array_contains("flags", "outside_communes")).isEmpty()


def test_keys_of_replaced_facts(spark, folder):
    found = jobs.observation_keys(spark, folder, ImportProfile()).collect()
    ids = sorted(r["id_obs"] for r in RECORDS)
    by_key = sorted(found, key=lambda r: r.cle_obs)
    assert [r.cle_obs for r in by_key] == list(range(1, len(found) + 1))
    copies = {r["id_obs"]: 2 if r["id_lieu_dit"] == "PLD1" else 1 for r in RECORDS}  # a place that is listed twice
    assert [int(r.identifiant_origine) for r in by_key] == [i for i in ids for _ in range(copies[i])]
    assert len({r.identifiant_permanent for r in found}) == len(found)
