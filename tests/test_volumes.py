"""How much the loads shuffle and write: seen in their plans and files, with the same results."""

import re

import pytest
from pyspark.sql import functions as F

from occuspark.operators.observers import link_facts_to_people
from occuspark.plans import load, observations, records
from occuspark.profile import ImportProfile
from occuspark.sources import schemas
from occuspark.sources import store as st
from occuspark.sources.tables import SourceTables
from builders import TS1, observation, reference_tables, write_inputs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    obs = [observation(i, diffusable=i % 2 == 0, observateur="10&11") for i in (1, 2, 30_000, 1_000_001)]
    return write_inputs(spark, str(tmp_path_factory.mktemp("volumes") / "in"), field_observations=obs, **reference_tables())


def exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (?:hashpartitioning|rangepartitioning|RoundRobin)\S*.*", plan)


def test_a_resumed_run_keeps_its_snapshots_and_its_ledger(spark, tmp_path, folder):
    sources, profile = SourceTables(spark, folder), ImportProfile(run_ts=TS1)
    store = load.open_store(spark, str(tmp_path / "store"), sources)
    with pytest.raises(load.StopRequested):
        load.reimport_dataset(sources, store, profile, stop_after="ledger")
    files = lambda: sorted(spark.read.parquet(store.path("snapshots", "observations")).inputFiles()
                           + spark.read.parquet(store.path(st.LEDGER_TABLE)).inputFiles())
    before = files()
    load.reimport_dataset(sources, store, profile)
    assert files() == before and store.read(st.FACTS_TABLE).count() == 4


def test_a_new_run_takes_new_snapshots(spark, tmp_path, folder):
    store = load.open_store(spark, str(tmp_path / "store"), SourceTables(spark, folder))
    load.reimport_dataset(SourceTables(spark, folder), store, ImportProfile(run_ts=TS1))
    fewer = write_inputs(spark, str(tmp_path / "in"), field_observations=[observation(2)], **reference_tables())
    outcome = load.reimport_dataset(SourceTables(spark, fewer), store, ImportProfile(run_ts=TS1)).collect()
    assert sorted(r.outcome for r in outcome) == ["kept", "vanished", "vanished", "vanished"]


def test_facts_are_shuffled_once(spark, folder):
    facts = observations.import_observations(spark, folder)
    assert sum("_fact_run" in e for e in exchanges(facts)) == 1
    assert not any("id_obs" in e.split("),")[0] for e in exchanges(facts))


def test_records_given_twice_keep_apart_with_stored_keys(spark, tmp_path):
    inputs = write_inputs(spark, str(tmp_path / "in"), field_observations=[observation(1), observation(1, effectif=5), observation(2)],
                          **reference_tables())
    store = load.open_store(spark, str(tmp_path / "store"), SourceTables(spark, inputs))
    load.reimport_dataset(SourceTables(spark, inputs), store, ImportProfile(run_ts=TS1))
    facts = store.read(st.FACTS_TABLE).collect()
    assert sorted(f.cle_obs for f in facts) == [1, 2, 3] and len({f.identifiant_permanent for f in facts}) == 3
    assert {(f.identifiant_origine, f.denombrement_max) for f in facts} == {("1", 1), ("1", 5), ("2", 1)}


def test_facts_are_reassessed_without_their_source_records(spark, folder):
    sources, profile = SourceTables(spark, folder), ImportProfile()
    facts = observations.build_facts(sources, profile)
    again = records.with_reassessed_sensitivity(facts, sources, profile, provisional={c: F.col(c) for c in facts.columns})
    columns = ["identifiant_origine", "sensible", "sensi_niveau", "sensi_referentiel"]
    assert sorted(again.select(columns).collect()) == sorted(facts.select(columns).collect())


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path, folder):
    store = load.open_store(spark, str(tmp_path / "store"), SourceTables(spark, folder))
    store.overwrite(spark.range(3).toDF("id"), "numbers")
    assert all(".zstd." in f for f in spark.read.parquet(store.path("numbers")).inputFiles())


def test_observer_links_lie_together_by_run(spark):
    facts = spark.createDataFrame([("1", "d", 7), ("40000", "d", 8)], "identifiant_origine string, jdd_id string, cle_obs bigint")
    links = spark.createDataFrame([(1, 10), (40000, 10), (40000, 11)], schemas.OBSERVER_LINKS)
    people = spark.createDataFrame([(10, 100), (11, 101)], schemas.CROSSWALK)
    found = link_facts_to_people(facts, links, people, "d")
    assert sorted((r.cle_obs, r.id_personne) for r in found.collect()) == [(7, 100), (8, 100), (8, 101)]
    assert all("_run" in e for e in exchanges(found))


def test_located_records_lie_together_by_run(spark):
    facts = spark.createDataFrame([("1", "POINT(1 2)"), ("1", "POINT(1 2)"), ("9", None)], "identifiant_origine string, geom string")
    located = load.located_records(facts)
    assert located.count() == 2 and len(exchanges(located)) == 1
