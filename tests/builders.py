"""Small input folders built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from occuspark.sources import schemas

TS1 = dt.datetime(2024, 6, 1, 0, 0, 0)
TS2 = dt.datetime(2024, 7, 1, 0, 0, 0)


def observation(id_obs: int, **values) -> dict:
    base = {"id_obs": id_obs, "date_obs": dt.date(2020, 5, 1), "cd_nom": "1", "effectif": 1,
            "observateur": "10", "diffusable": True, "geometrie": "POINT(605500 1765500)"}
    base.update(values)
    return base


def write_inputs(spark, folder: str, **tables: list[dict]) -> str:
    """Write every source table (empty unless given) under its declared schema."""
    for name, schema in schemas.SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def reference_tables() -> dict[str, list[dict]]:
    """Taxonomy, people, organisations, places, zones and datasets shared by scenario tests."""
    # Names, e-mail addresses and UUIDs below are made up for the tests.
    return {
        "taxa": [
            {"cd_nom": 1, "cd_ref": 1, "cd_sup": None, "rang": "ES", "lb_nom": "Alpha", "nom_complet": "Alpha",
             "nom_valide": "Alpha"},
            {"cd_nom": 2, "cd_ref": 1, "cd_sup": None, "rang": "ES", "lb_nom": "Alpha syn", "nom_complet": "Alpha syn",
             "nom_valide": "Alpha"},
        ],
        "observers": [
            {"id_personne": 10, "nom": " durand ", "prenom": " Éloïse", "email": "e@example.org", "id_structure": 1},
            {"id_personne": 11, "nom": "Martin", "prenom": "Léo", "email": None, "id_structure": 2},
        ],
        "structures": [
            {"id_structure": 1, "nom_structure": "PERSO"},
            {"id_structure": 2, "nom_structure": "PARC"},
        ],
        "place_names": [{"id": "PLD1", "nom": "Mare", "geometrie": "POINT(605500 1765500)"}],
        "zones": [
            {"zone_id": 1, "type_zone": "commune", "code": "97101", "nom": "A",
             "geometrie": "POLYGON((600000 1760000, 610000 1760000, 610000 1770000, 600000 1770000, 600000 1760000))"},
        ],
        "datasets": [
            {"jdd_id": "ds-main", "jdd_code": "main", "jdd_metadonnee_dee_id": "11111111-1111-4111-8111-111111111111"},
            {"jdd_id": "ds-other", "jdd_code": "other", "jdd_metadonnee_dee_id": "22222222-2222-4222-8222-222222222222"},
        ],
    }
