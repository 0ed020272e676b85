"""Updates between full loads: changed records end as a full load leaves them, merged people keep one id."""

import datetime as dt
import os
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from occuspark.functions.text import plain_name
from occuspark.plans import load, update
from occuspark.profile import ImportProfile
from occuspark.sources import store as st
from occuspark.sources.tables import SourceTables
from builders import TS1, TS2, observation, reference_tables, write_inputs

TS3 = dt.datetime(2024, 8, 1)
TABLES = [st.LEDGER_TABLE, st.FACTS_TABLE, st.OBSERVATION_PEOPLE_TABLE, st.SPATIAL_LINKS_TABLE, st.PUBLICATION_TABLE]
RUN_COLUMNS = {"cle_obs", "identifiant_permanent", "dee_date_derniere_modification", "dee_date_transformation",
               "sensi_date_attribution"}
OTHER = [{"jdd_id": "ds-other", "identifiant_origine": "12", "identifiant_permanent": "33333333-3333-4333-8333-333333333333"}]


def change(id_obs, kind, day=1):
    at = dt.datetime(2025, 1, day)
    return {"id_obs": id_obs, "modified_at": at, "reported_at": at, "change_kind": kind}


def tables():
    made = reference_tables()
    made["place_names"].append({"id": "PLD1", "nom": "Étang", "geometrie": "POINT(605600 1765500)"})
    return made


BEFORE = [observation(i) for i in range(1, 40)]
AFTER = [observation(i) for i in range(1, 40) if i not in (3, 14, 15)] + [
    observation(14, effectif=9, observateur="11&10", id_lieu_dit="PLD1", geometrie="POINT(615500 1765500)"),
    observation(17, diffusable=False), observation(45, id_lieu_dit="PLD1"), observation(95)]
AFTER = [r for r in AFTER if r["id_obs"] != 17 or r["diffusable"] is False]
FEED = [change(3, "D"), change(14, "U"), change(14, "u", 9), change(15, "U"), change(17, "I"), change(45, "I"), change(95, "D", 1),
        change(95, "U", 2), change(16, None), change(500, "U"), change(501, "D"), change(45, "I")]


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(st, "IDS_PER_PART", 10)


@pytest.fixture
def inputs(spark, tmp_path, small_parts):
    first = write_inputs(spark, str(tmp_path / "before"), field_observations=BEFORE, id_ledger=OTHER, **tables())
    then = write_inputs(spark, str(tmp_path / "after"), field_observations=AFTER, id_ledger=OTHER, modified_observations=FEED, **tables())
    return SourceTables(spark, first), SourceTables(spark, then)


def loaded(spark, path, sources, ts=TS1):
    store = load.open_store(spark, str(path), sources)
    load.reimport_dataset(sources, store, ImportProfile(run_ts=ts))
    return store


def content(store, name):
    rows = store.read(name)
    return sorted((str(r) for r in rows.select(sorted(set(rows.columns) - RUN_COLUMNS)).collect()))


def files(store, name, part):
    folder = store.path(name, "jdd_id=ds-main", f"part={part}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet")) if os.path.isdir(folder) else []


def permanent_ids(store):
    return {(r.jdd_id, r.identifiant_origine, r.identifiant_permanent) for r in store.read(st.LEDGER_TABLE).collect()}


def test_changed_records_end_as_in_a_full_load(spark, tmp_path, inputs):
    first, then = inputs
    store, full = loaded(spark, tmp_path / "store", first), loaded(spark, tmp_path / "full", then)
    ids = {r.identifiant_origine: r.identifiant_permanent for r in store.read(st.LEDGER_TABLE).filter("jdd_id = 'ds-main'").collect()}
    untouched = {name: [files(store, name, part) for part in (2, 3)] for name in TABLES}
    found = {r.identifiant_origine: r for r in update.import_changed_records(then, store, ImportProfile(run_ts=TS2)).collect()}
    assert {k: r.action for k, r in found.items()} == {
        "3": "removed", "14": "updated", "15": "removed", "17": "updated", "45": "added", "95": "added"}
    assert all(found[k].identifiant_permanent == ids[k] for k in ("3", "14", "15", "17"))
    assert {(r.dee_date_derniere_modification, r.dee_date_transformation) for r in found.values()} == {(None, None), (TS2, TS1), (TS2, TS2)}
    for name in TABLES:
        assert content(store, name) == content(full, name), name
        assert [files(store, name, part) for part in (2, 3)] == untouched[name]
    keys = [r.cle_obs for r in store.read(st.FACTS_TABLE).collect()]
    assert len(keys) == len(set(keys))
    before = permanent_ids(store)
    again = update.import_changed_records(then, store, ImportProfile(run_ts=TS3)).collect()
    assert {(r.identifiant_origine, r.action) for r in again} == {(k, "updated") for k in ("14", "17", "45", "95")}
    assert permanent_ids(store) == before


def test_stopped_update_starts_again(spark, tmp_path, inputs, stop_after=st.LEDGER_TABLE):
    first, then = inputs
    store = loaded(spark, tmp_path / "store", first)
    with pytest.raises(load.StopRequested):
        update.import_changed_records(then, store, ImportProfile(run_ts=TS2), stop_after=stop_after)
    found = update.import_changed_records(then, store, ImportProfile(run_ts=TS2)).collect()
    assert sorted(r.action for r in found) == ["added"] * 2 + ["removed"] * 2 + ["updated"] * 2
    full = loaded(spark, tmp_path / "full", then)
    assert all(content(store, name) == content(full, name) for name in TABLES)


def test_emptied_part(spark, tmp_path, small_parts):
    folder = write_inputs(spark, str(tmp_path / "in"), field_observations=[observation(1), observation(25)], id_ledger=OTHER, **tables())
    store = loaded(spark, tmp_path / "store", SourceTables(spark, folder))
    gone = write_inputs(spark, str(tmp_path / "gone"), field_observations=[observation(1)],
                        modified_observations=[change(25, "D")], **tables())
    found = update.import_changed_records(SourceTables(spark, gone), store, ImportProfile(run_ts=TS2)).collect()
    assert [(r.identifiant_origine, r.action) for r in found] == [("25", "removed")]
    for name in TABLES:
        assert {r.identifiant_origine for r in store.read(name).filter("jdd_id = 'ds-main'").collect()} == {"1"}


def test_ledger_write_stopped_half_way_keeps_ids_under_a_new_run_time(spark, tmp_path, inputs, monkeypatch):
    first, then = inputs
    store = loaded(spark, tmp_path / "store", first)
    before = permanent_ids(store)
    finish = st.Store._finish

    def lose_rows(self, name, pending):
        """Stand for an interrupted overwrite: the old rows are gone, the new ones not there."""
        self.replace_partition(self.read(name).limit(0), name, "jdd_id", "ds-main")
        raise load.StopRequested(name)
    monkeypatch.setattr(st.Store, "_finish", lose_rows)
    with pytest.raises(load.StopRequested):
        load.reimport_dataset(first, store, ImportProfile(run_ts=TS2))
    assert permanent_ids(store) != before
    monkeypatch.setattr(st.Store, "_finish", finish)
    store = load.open_store(spark, str(tmp_path / "store"), first)
    load.reimport_dataset(first, store, ImportProfile(run_ts=TS3))
    assert permanent_ids(store) == before


# ------------------------------------------------------------------ people

def person(id_personne, identite, mail=None, origin=None, anonymous=False):
    surname, _, given = (identite or "").partition(" ")
    return {"id_personne": id_personne, "identite": identite, "mail": mail, "nom": surname, "prenom": given,
            "anonymiser": anonymous, "identifiant_origine": origin}


def expected_people(rows):
    """Merge sets of rows until no two share a key."""
    def keys(row):
        mail = (row["mail"] or "").upper().strip()
        name = "".join(c for c in unicodedata.normalize("NFD", (row["identite"] or "").upper()) if unicodedata.category(c) != "Mn")
        name = " ".join(name.split())
        return ({("id", row["identifiant_origine"])} if row["identifiant_origine"] is not None else set()) | (
            {(mail, name)} if mail and name else set())
    groups = []
    for row in rows:
        group, own = [row], keys(row)
        for other in [g for g in groups if g[1] & own]:
            groups.remove(other)
            group, own = group + other[0], own | other[1]
        groups.append((group, own))
    return sorted((min(r["id_personne"] for r in g), len(g), sorted({r["identifiant_origine"] for r in g} - {None}),
                   any(r["anonymiser"] for r in g)) for g, _ in groups if len(g) > 1)


def test_same_people_by_any_key(spark):
    # Names and addresses are made up for the test.
    draw = random.Random(2)
    names = ["DUPONT Éva", "dupont  eva", " Dupont Éva ", "STRASSE Uwe", "Straße Uwe", "Lee Ann", "", None]
    mails = ["a@example.org", " A@Example.org\t", "b@example.org", "", None]
    rows = [person(i, draw.choice(names), draw.choice(mails), draw.choice([None, None, draw.randrange(60)]), draw.choice([None, False, i % 7 == 0]))
            for i in range(1, 90)]
    rows += [person(100 + i, f"Name {i}", f"{i}@example.org", 1000 + i // 2) for i in range(40)]
    rows += [person(200 + i, f"NAME {i}", f"{i}@EXAMPLE.org", 2000 + (i + 1) // 2) for i in range(40)]  # one long chain
    registry = spark.createDataFrame(rows, "id_personne bigint, identite string, mail string, nom string, prenom string, "
                                           "anonymiser boolean, identifiant_origine bigint")
    found = update.merged_people(registry, update.same_people(registry)).collect()
    assert sorted(map(tuple, found)) == expected_people(rows)


def test_plain_name():
    assert plain_name(" straße\t É́va ") == "STRASSE EVA"


def test_merged_person_has_one_id_and_is_not_registered_again(spark, tmp_path):
    # The source renamed person 10, who was registered under another spelling; the names are made up for the test.
    made = reference_tables()
    registry = [person(5, "DURAND Eloise", "E@example.org ", None, True), person(6, "MARTIN Léo", None, 11)]
    folder = write_inputs(spark, str(tmp_path / "in"), field_observations=[observation(1), observation(2, observateur="10&11&10")],
                          person_registry=registry, **made)
    sources = SourceTables(spark, folder)
    store = loaded(spark, tmp_path / "store", sources)
    links = lambda: {(r.identifiant_origine, r.id_personne) for r in store.read(st.OBSERVATION_PEOPLE_TABLE).collect()}
    assert links() == {("1", 7), ("2", 7), ("2", 6)}
    found = update.merge_registry_people(sources, store, ImportProfile(run_ts=TS2)).collect()
    assert [tuple(r) for r in found] == [(5, 2, [10], True)]
    assert links() == {("1", 5), ("2", 5), ("2", 6)}
    size = store.registry().count()
    load.reimport_dataset(sources, store, ImportProfile(run_ts=TS3))
    assert store.registry().count() == size
    assert links() == {("1", 5), ("2", 5), ("2", 6)}
