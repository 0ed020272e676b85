"""The two import stages and the full, repeatable reload of one dataset.

Stage one snapshots the sources, registers new people, and rebuilds the
person crosswalk and the observer links.  Stage two registers the dataset,
loads its facts, rewrites its ledger rows, links observers, and derives the
spatial links and the publication table.  Writes are ordered so that a run
stopped at any point can simply be started again with the same inputs and
run time: the keys and permanent ids of the facts are computed once into the
run's staging folder, the ledger is published from them before anything else,
and every published table replaces only the dataset's own partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuspark.functions.identifiers import mint_uuid, run_salt
from occuspark.operators import ledger as ledger_ops
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.keys import run_of
from occuspark.operators.observers import link_facts_to_people, observer_links
from occuspark.operators.people import new_registry_people, person_crosswalk, resolve_aliases
from occuspark.operators.spatial import relate_to_zones
from occuspark.plans.observations import build_facts, fact_keys
from occuspark.plans.quality import enforce_strict
from occuspark.plans.records import listed_taxa
from occuspark.profile import ImportProfile
from occuspark.sources import schemas
from occuspark.sources import store as st
from occuspark.sources.staging import stage_all
from occuspark.sources.tables import SourceTables


class StopRequested(RuntimeError):
    """Raised by a load asked to stop after a given step (for restart drills)."""


@dataclass
class StagedSources:
    observations: DataFrame
    people: DataFrame
    organisations: DataFrame
    places: DataFrame


def run_id_of(profile: ImportProfile) -> str:
    return f"{profile.dataset_id}-{profile.run_ts:%Y%m%dT%H%M%S%f}"


def _checkpoint(step: str, stop_after: str | None) -> None:
    if stop_after == step:
        raise StopRequested(step)


# ------------------------------------------------------------------ stage 1

def register_people(people: DataFrame, organisations: DataFrame, store: st.Store, profile: ImportProfile) -> None:
    """Add the source people that the registry lacks, as this run's batch."""
    run_id = run_id_of(profile)
    added = new_registry_people(people, organisations, store.registry(excluding_batch=run_id))
    store.replace_partition(added.withColumn("batch", F.lit(run_id)), st.REGISTRY_TABLE, "batch", run_id)


def refresh_crosswalk(people: DataFrame, store: st.Store) -> DataFrame:
    """Rebuild the pairs of source and registry people; merged people count as the one that was kept."""
    pairs = resolve_aliases(person_crosswalk(people, store.registry()), store.aliases(), "id_personne_registry")
    return store.overwrite(pairs.distinct(), st.CROSSWALK_TABLE)


def run_source_staging(sources: SourceTables, store: st.Store, profile: ImportProfile,
                       stop_after: str | None = None, report: bool = True) -> tuple[StagedSources, dict[str, int]]:
    """Snapshot sources, register new people, rebuild crosswalk and observer links."""
    run_id = run_id_of(profile)
    staged = StagedSources(*stage_all(sources, store, run_id))
    _checkpoint("snapshots", stop_after)
    register_people(staged.people, staged.organisations, store, profile)
    _checkpoint("registry", stop_after)
    crosswalk = refresh_crosswalk(staged.people, store)
    links = store.overwrite(observer_links(staged.observations), st.OBSERVER_LINKS_TABLE)
    _checkpoint("links", stop_after)
    if not report:
        return staged, {}
    counts = {
        "observations": staged.observations.count(),
        "people": staged.people.count(),
        "organisations": staged.organisations.count(),
        "places": staged.places.count(),
        "registry_added": store.read(st.REGISTRY_TABLE).filter(F.col("batch") == F.lit(run_id)).count(),
        "crosswalk": crosswalk.count(),
        "observer_links": links.count(),
    }
    return staged, counts


# ------------------------------------------------------------------ stage 2

def register_dataset(store: st.Store, profile: ImportProfile) -> DataFrame:
    """Add the dataset to the registry with a new metadata UUID, only when absent."""
    run_id = run_id_of(profile)
    before = store.datasets(excluding_batch=run_id)
    present = not before.filter(F.col("jdd_id") == F.lit(profile.dataset_id)).isEmpty()
    entry = store.spark.createDataFrame(
        [] if present else [(profile.dataset_id, profile.dataset_code, profile.dataset_description,
                             None, profile.dataset_framework)], schemas.DATASETS) \
        .withColumn("jdd_metadonnee_dee_id", mint_uuid(run_salt(run_id, "dataset"), F.col("jdd_id")))
    store.replace_partition(entry.withColumn("batch", F.lit(run_id)), st.DATASETS_TABLE, "batch", run_id)
    return store.datasets()


def start_key(store: st.Store, dataset_id: str) -> int:
    """Highest surrogate key left once the dataset's facts are removed (0 if none).

    Read from the small per-dataset table of highest keys written with the
    facts, not from the fact table itself.
    """
    top = ledger_ops.other_datasets(store.read(st.KEY_MARKS_TABLE), dataset_id).agg(F.max("high")).first()[0]
    return int(top or 0)


def mark_highest_key(store: st.Store, dataset_id: str, high: int | None) -> None:
    """Keep the highest surrogate key of the dataset's facts; none without facts."""
    store.replace_partition(store.spark.createDataFrame([] if high is None else [(dataset_id, int(high))], schemas.KEY_MARKS),
                            st.KEY_MARKS_TABLE, "jdd_id", dataset_id)


def stage_keys(sources: SourceTables, staged: StagedSources, store: st.Store, profile: ImportProfile) -> DataFrame:
    """Keys and permanent ids of the dataset's new facts, computed once per run into the staging folder."""
    path = store.staging(run_id_of(profile), "keys")
    if not store.is_complete(path):
        fact_keys(sources, profile, start_key(store, profile.dataset_id), staged.observations,
                  store.read(st.LEDGER_TABLE), store.datasets()).write.mode("overwrite").parquet(path)
    return store.spark.read.parquet(path)


def located_records(facts: DataFrame) -> DataFrame:
    """Each record of the facts with its geometry, once, by runs of source ids."""
    return facts.select(run_of(F.col("identifiant_origine")).alias("_run"), "identifiant_origine", F.col("geom").alias("geometrie")) \
        .repartition("_run").distinct()


def publication_rows(facts: DataFrame, sources: SourceTables, profile: ImportProfile) -> DataFrame:
    """One row per fact; the geometry is withheld unless the reassessed level is '0'."""
    listed = bounded_broadcast(listed_taxa(sources.taxon_status, profile))
    rows = facts.join(listed, facts["cd_ref"] == listed["_listed_ref"], "left")
    level = F.when(F.col("_listed_ref").isNotNull(), F.lit("4")).otherwise(F.col("sensi_niveau"))
    return rows.select("identifiant_origine", "jdd_id", level.alias("sensi_niveau"),
                       F.when(level == "0", F.col("geom")).alias("geom"))


def run_observation_load(sources: SourceTables, staged: StagedSources, store: st.Store,
                         profile: ImportProfile, stop_after: str | None = None, report: bool = True) -> dict[str, int]:
    """Register the dataset, then publish ledger, facts, links, spatial links and publication."""
    enforce_strict(staged.observations, profile.strict)
    d = profile.dataset_id
    register_dataset(store, profile)
    _checkpoint("dataset", stop_after)
    keys = stage_keys(sources, staged, store, profile)
    _checkpoint("staged_facts", stop_after)
    if not store.is_done(run_id_of(profile), "ledger"):
        store.publish(ledger_ops.ledger_from_facts(keys.withColumn("jdd_id", F.lit(d)), d), st.LEDGER_TABLE, d, in_order=True)
        store.mark_done(run_id_of(profile), "ledger")
    _checkpoint("ledger", stop_after)
    store.replace_partition(build_facts(sources, profile, obs=staged.observations, datasets=store.datasets(), keys=keys),
                            st.FACTS_TABLE, "jdd_id", d, in_order=True)
    mark_highest_key(store, d, keys.agg(F.max("cle_obs")).first()[0])
    _checkpoint("facts", stop_after)
    facts = store.read(st.FACTS_TABLE).filter(F.col("jdd_id") == F.lit(d))
    links = link_facts_to_people(facts, store.read(st.OBSERVER_LINKS_TABLE, schemas.OBSERVER_LINKS),
                                 store.read(st.CROSSWALK_TABLE, schemas.CROSSWALK), d)
    store.replace_partition(links, st.OBSERVATION_PEOPLE_TABLE, "jdd_id", d, in_order=True)
    _checkpoint("observer_links", stop_after)
    spatial = relate_to_zones(located_records(facts), sources.zones).withColumn("jdd_id", F.lit(d))
    store.replace_partition(spatial, st.SPATIAL_LINKS_TABLE, "jdd_id", d, in_order=True)
    _checkpoint("spatial", stop_after)
    store.replace_partition(publication_rows(facts, sources, profile), st.PUBLICATION_TABLE, "jdd_id", d, in_order=True)
    if not report:
        return {}

    def of_dataset(name: str) -> int:
        return store.read(name).filter(F.col("jdd_id") == F.lit(d)).count()
    return {
        "facts_loaded": of_dataset(st.FACTS_TABLE),
        "ledger_rows": of_dataset(st.LEDGER_TABLE),
        "observer_links": of_dataset(st.OBSERVATION_PEOPLE_TABLE),
        "spatial_links": of_dataset(st.SPATIAL_LINKS_TABLE),
        "published": of_dataset(st.PUBLICATION_TABLE),
    }


def reimport_dataset(sources: SourceTables, store: st.Store, profile: ImportProfile,
                     stop_after: str | None = None) -> DataFrame:
    """Full reload of one dataset; returns the outcome of every source id.

    outcome is 'kept' (in the old ledger and the source), 'new' (source
    only) or 'vanished' (old ledger only), with the permanent id it now has.
    """
    d = profile.dataset_id
    old_ledger_path = store.staging(run_id_of(profile), "old_ledger")
    if not store.is_complete(old_ledger_path):
        store.read(st.LEDGER_TABLE).filter(F.col("jdd_id") == F.lit(d)) \
            .select(F.col("identifiant_origine").alias("_old_origin")).distinct() \
            .write.mode("overwrite").parquet(old_ledger_path)
    staged, _ = run_source_staging(sources, store, profile, stop_after, report=False)
    run_observation_load(sources, staged, store, profile, stop_after, report=False)
    old = store.spark.read.parquet(old_ledger_path)
    new = store.read(st.LEDGER_TABLE).filter(F.col("jdd_id") == F.lit(d)) \
        .groupBy(F.col("identifiant_origine").alias("_new_origin")).agg(F.min("identifiant_permanent").alias("_new_id"))
    both = old.join(new, old["_old_origin"] == new["_new_origin"], "full_outer")
    outcome = (F.when(F.col("_old_origin").isNotNull() & F.col("_new_origin").isNotNull(), F.lit("kept"))
               .when(F.col("_new_origin").isNotNull(), F.lit("new")).otherwise(F.lit("vanished")))
    result = both.select(F.coalesce("_old_origin", "_new_origin").alias("identifiant_origine"),
                         outcome.alias("outcome"),
                         F.when(F.col("_new_origin").isNotNull(), F.col("_new_id")).alias("identifiant_permanent"))
    # The outcome is written next to the published tables before the run's
    # staging folder (its own work files) is removed.
    report = store.path("outcomes", st.partition_value(run_id_of(profile)))
    result.write.mode("overwrite").parquet(report)
    store.remove_staging(run_id_of(profile))
    return store.spark.read.parquet(report)


def purge_dataset(store: st.Store, dataset_id: str) -> DataFrame:
    """Remove one dataset from ledger, facts, links, spatial links and publication."""
    for name, schema in st.DATASET_TABLES.items():
        store.replace_partition(store.spark.createDataFrame([], schema), name, "jdd_id", dataset_id)
    return store.read(st.LEDGER_TABLE)


def open_store(spark: SparkSession, root: str, sources: SourceTables) -> st.Store:
    """A store at ``root``, seeded from the sources' state tables when new."""
    store = st.Store(spark, root)
    store.seed(sources.ledger, sources.registry, sources.datasets)
    store.recover()
    return store
