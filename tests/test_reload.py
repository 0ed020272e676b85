"""Repeatable reloads: permanent ids survive, vanished records go, other datasets stay, stops resume."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from occuspark.plans import load
from occuspark.profile import ImportProfile
from occuspark.sources import store as st
from occuspark.sources.tables import SourceTables
from builders import TS1, TS2, observation, reference_tables, write_inputs

OTHER_LEDGER = [{"jdd_id": "ds-other", "identifiant_origine": "1",
                 "identifiant_permanent": "33333333-3333-4333-8333-333333333333",
                 "dee_date_derniere_modification": dt.datetime(2020, 1, 1),
                 "dee_date_transformation": dt.datetime(2020, 1, 2)}]


def inputs(spark, folder, obs, ledger=OTHER_LEDGER):
    return write_inputs(spark, folder, field_observations=obs, id_ledger=ledger, **reference_tables())


def ledger_of(store, dataset="ds-main"):
    rows = store.read(st.LEDGER_TABLE).filter(F.col("jdd_id") == dataset).collect()
    return {r.identifiant_origine: r for r in rows}


def run(spark, folder, store, ts, stop_after=None):
    sources = SourceTables(spark, folder)
    return load.reimport_dataset(sources, store, ImportProfile(run_ts=ts), stop_after=stop_after)


@pytest.fixture
def first_load(spark, tmp_path):
    folder = inputs(spark, str(tmp_path / "in1"), [observation(1), observation(2), observation(3)])
    store = load.open_store(spark, str(tmp_path / "store"), SourceTables(spark, folder))
    outcome = {r.identifiant_origine: r.outcome for r in run(spark, folder, store, TS1).collect()}
    return tmp_path, store, outcome


def test_first_load_mints_ids(first_load):
    _, store, outcome = first_load
    assert outcome == {"1": "new", "2": "new", "3": "new"}
    led = ledger_of(store)
    assert len({r.identifiant_permanent for r in led.values()}) == 3
    assert all(r.dee_date_derniere_modification == TS1 == r.dee_date_transformation for r in led.values())


def test_reload_keeps_ids_and_drops_vanished(spark, first_load):
    tmp, store, _ = first_load
    before = ledger_of(store)
    other_before = store.read(st.FACTS_TABLE).filter(F.col("jdd_id") != "ds-main").collect()
    folder = inputs(spark, str(tmp / "in2"), [observation(1), observation(2, effectif=7), observation(4)])
    outcome = {r.identifiant_origine: (r.outcome, r.identifiant_permanent) for r in run(spark, folder, store, TS2).collect()}
    assert outcome["1"] == ("kept", before["1"].identifiant_permanent)
    assert outcome["2"] == ("kept", before["2"].identifiant_permanent)
    assert outcome["3"] == ("vanished", None)
    assert outcome["4"][0] == "new" and outcome["4"][1] not in {r.identifiant_permanent for r in before.values()}
    after = ledger_of(store)
    assert set(after) == {"1", "2", "4"}
    assert after["2"].dee_date_derniere_modification == TS1
    assert after["4"].dee_date_derniere_modification == TS2 == after["4"].dee_date_transformation
    facts = store.read(st.FACTS_TABLE).filter(F.col("jdd_id") == "ds-main").collect()
    assert sorted(f.cle_obs for f in facts) == [1, 2, 3]
    assert {f.identifiant_origine: f.denombrement_max for f in facts}["2"] == 7
    other = ledger_of(store, "ds-other")
    assert other["1"].identifiant_permanent == OTHER_LEDGER[0]["identifiant_permanent"]
    assert store.read(st.FACTS_TABLE).filter(F.col("jdd_id") != "ds-main").collect() == other_before


def test_same_input_twice_changes_nothing(spark, first_load):
    tmp, store, _ = first_load
    before = {k: (r.identifiant_permanent, r.dee_date_derniere_modification) for k, r in ledger_of(store).items()}
    folder = inputs(spark, str(tmp / "in1b"), [observation(1), observation(2), observation(3)])
    run(spark, folder, store, TS2)
    after = {k: (r.identifiant_permanent, r.dee_date_derniere_modification) for k, r in ledger_of(store).items()}
    assert after == before
    assert store.read(st.REGISTRY_TABLE).filter(F.col("batch") != st.SEED_BATCH) \
        .groupBy("identifiant_origine").count().filter("count > 1").count() == 0


def test_empty_source_empties_the_dataset(spark, first_load):
    tmp, store, _ = first_load
    folder = inputs(spark, str(tmp / "empty"), [])
    outcome = run(spark, folder, store, TS2).collect()
    assert {r.outcome for r in outcome} == {"vanished"}
    assert ledger_of(store) == {}
    assert store.read(st.FACTS_TABLE).filter(F.col("jdd_id") == "ds-main").count() == 0
    assert len(ledger_of(store, "ds-other")) == 1


def test_observers_link_only_within_the_dataset(spark, first_load):
    _, store, _ = first_load
    links = store.read(st.OBSERVATION_PEOPLE_TABLE).collect()
    assert links and {r.jdd_id for r in links} == {"ds-main"}
    assert {r.role_personne for r in links} == {"Obs"}


RESUME_OBS = [observation(1), observation(2), observation(5, observateur="11&10")]
RESUME_LEDGER = OTHER_LEDGER + [{"jdd_id": "ds-main", "identifiant_origine": "2",
                                 "identifiant_permanent": "44444444-4444-4444-8444-444444444444",
                                 "dee_date_derniere_modification": None, "dee_date_transformation": None}]


def state(store):
    led = {k: (r.identifiant_permanent, r.dee_date_derniere_modification, r.dee_date_transformation)
           for k, r in ledger_of(store).items()}
    return (led, store.read(st.FACTS_TABLE).count(), store.read(st.OBSERVATION_PEOPLE_TABLE).count(),
            store.read(st.REGISTRY_TABLE).count(), store.read(st.SPATIAL_LINKS_TABLE).count())


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("resume")
    folder = inputs(spark, str(base / "in"), RESUME_OBS, RESUME_LEDGER)
    clean = load.open_store(spark, str(base / "clean"), SourceTables(spark, folder))
    run(spark, folder, clean, TS1)
    return folder, state(clean)


@pytest.mark.parametrize("stop_after", ["registry", "staged_facts", "ledger", "facts", "spatial"])
def test_resume_after_stop_equals_uninterrupted(spark, tmp_path, uninterrupted, stop_after):
    folder, expected = uninterrupted
    stopped = load.open_store(spark, str(tmp_path / "stopped"), SourceTables(spark, folder))
    with pytest.raises(load.StopRequested):
        run(spark, folder, stopped, TS1, stop_after=stop_after)
    run(spark, folder, stopped, TS1)
    assert state(stopped) == expected
    led = ledger_of(stopped)
    assert led["2"].identifiant_permanent == "44444444-4444-4444-8444-444444444444"
    assert led["2"].dee_date_derniere_modification is None
    assert led["2"].dee_date_transformation == TS1


def test_repeated_place_keeps_every_id(spark, tmp_path):
    tables = reference_tables()
    tables["place_names"].append({"id": "PLD1", "nom": "Étang", "geometrie": "POINT(605600 1765500)"})
    folder = write_inputs(spark, str(tmp_path / "in"), id_ledger=OTHER_LEDGER, **tables,
                          field_observations=[observation(1, id_lieu_dit="PLD1"), observation(2)])
    store = load.open_store(spark, str(tmp_path / "store"), SourceTables(spark, folder))
    seen = []
    for month in (6, 7, 8):
        outcome = run(spark, folder, store, dt.datetime(2024, month, 1)).collect()
        assert sorted(r.identifiant_origine for r in outcome) == ["1", "2"]
        facts = store.read(st.FACTS_TABLE).filter(F.col("jdd_id") == "ds-main").collect()
        seen.append({(f.identifiant_origine, f.donnee_complementaire): f.identifiant_permanent for f in facts})
    assert len(set(seen[0].values())) == 3
    assert seen[0] == seen[1] == seen[2]


@pytest.mark.parametrize("dataset", ["ds main", "réserve", "a/b=c%"])
def test_any_dataset_id_reloads_and_purges(spark, tmp_path, dataset):
    known = {**RESUME_LEDGER[-1], "jdd_id": dataset}
    folder = inputs(spark, str(tmp_path / "in"), [observation(1), observation(2)],
                    OTHER_LEDGER + [known, {**known, "identifiant_origine": "9"}])
    store = load.open_store(spark, str(tmp_path / "store"), SourceTables(spark, folder))
    ids = []
    for ts in (TS1, TS2):
        load.reimport_dataset(SourceTables(spark, folder), store, ImportProfile(dataset_id=dataset, run_ts=ts)).collect()
        ids.append({k: r.identifiant_permanent for k, r in ledger_of(store, dataset).items()})
    assert set(ids[0]) == {"1", "2"} and ids[0] == ids[1]
    assert ids[0]["2"] == known["identifiant_permanent"]
    assert store.read(st.LEDGER_TABLE).count() == 3
    assert {r.jdd_id for r in load.purge_dataset(store, dataset).collect()} == {"ds-other"}


def test_stop_while_the_store_is_seeded(spark, tmp_path):
    folder = inputs(spark, str(tmp_path / "in"), [observation(2)], RESUME_LEDGER)
    (tmp_path / "store" / st.LEDGER_TABLE / "_temporary").mkdir(parents=True)  # what a stopped copy leaves
    store = load.open_store(spark, str(tmp_path / "store"), SourceTables(spark, folder))
    run(spark, folder, store, TS1)
    assert ledger_of(store)["2"].identifiant_permanent == RESUME_LEDGER[-1]["identifiant_permanent"]
