"""Import jobs over an input folder, each writing to a fresh store.

Every function takes a Spark session and an input folder of source and
state tables, opens a new store in the cluster's shared folder seeded with
that state, runs its step(s) there, and returns what the step wrote, read
back from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuspark.operators import ledger as ledger_ops
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.people import reconcile_by_source_id
from occuspark.plans import load, update
from occuspark.plans.observations import build_facts, fact_multiplicity, fact_rows, keyed_facts, with_taxon
from occuspark.plans.records import enriched_records, spatial_links, with_reassessed_sensitivity
from occuspark.operators.quantiles import first_by_day
from occuspark.operators.tallies import distinct_counts, in_bounded_tasks
from occuspark.profile import ImportProfile
from occuspark.session import new_work_dir
from occuspark.sources import schemas
from occuspark.sources import store as st
from occuspark.sources.staging import snapshot
from occuspark.sources.tables import SourceTables


def _open(spark: SparkSession, sf_dir: str, purpose: str) -> tuple[SourceTables, st.Store]:
    sources = SourceTables(spark, sf_dir)
    return sources, load.open_store(spark, new_work_dir(spark, purpose), sources)


def _rows(spark: SparkSession, counts: dict[str, int], key: str, value: str) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{key} string, {value} bigint")


# ------------------------------------------------------------- staging

def stage_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed snapshot of the field-entry export (38 declared columns)."""
    sources, store = _open(spark, sf_dir, "stage-observations")
    return snapshot(sources, store, "observations")


def stage_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot of the source people, five columns, no secret or contact column."""
    sources, store = _open(spark, sf_dir, "stage-people")
    return snapshot(sources, store, "people")


def stage_organisations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot of the source organisations as declared."""
    sources, store = _open(spark, sf_dir, "stage-organisations")
    return snapshot(sources, store, "organisations")


def stage_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot of the named places."""
    sources, store = _open(spark, sf_dir, "stage-places")
    return snapshot(sources, store, "places")


# -------------------------------------------------------------- people

def import_people(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Registry rows added for source people not registered yet."""
    profile = profile or ImportProfile()
    sources, store = _open(spark, sf_dir, "import-people")
    load.register_people(snapshot(sources, store, "people"), snapshot(sources, store, "organisations"), store, profile)
    return store.read(st.REGISTRY_TABLE).filter(F.col("batch") == F.lit(load.run_id_of(profile))).drop("batch")


def build_person_crosswalk(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Source person -> registry person pairs by normalised name, after registration."""
    sources, store = _open(spark, sf_dir, "crosswalk")
    people = snapshot(sources, store, "people")
    load.register_people(people, snapshot(sources, store, "organisations"), store, profile or ImportProfile())
    return load.refresh_crosswalk(people, store)


def explode_observer_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per listed source person id of every record."""
    from occuspark.operators.observers import observer_links
    sources, store = _open(spark, sf_dir, "observer-links")
    obs = snapshot(sources, store, "observations")
    return store.overwrite(observer_links(obs), st.OBSERVER_LINKS_TABLE)


def import_people_by_source_id(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Corrected reconciliation: source id first, then name, then registration."""
    profile = profile or ImportProfile()
    sources, store = _open(spark, sf_dir, "reconcile")
    run_id = load.run_id_of(profile)
    people = snapshot(sources, store, "people")
    orgs = snapshot(sources, store, "organisations")
    matches, added = reconcile_by_source_id(people, orgs, store.registry(excluding_batch=run_id))
    path = store.staging(run_id, "matches")
    matches.write.mode("overwrite").parquet(path)
    store.replace_partition(added.withColumn("batch", F.lit(run_id)), st.REGISTRY_TABLE, "batch", run_id)
    return spark.read.parquet(path)


# ------------------------------------------------------------- datasets

def register_dataset(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """The dataset registry after making sure the dataset is in it."""
    _, store = _open(spark, sf_dir, "register-dataset")
    return load.register_dataset(store, profile or ImportProfile())


# ---------------------------------------------------------------- loads

def _load(spark: SparkSession, sf_dir: str, purpose: str, profile: ImportProfile | None, report: bool = False):
    profile = profile or ImportProfile()
    sources, store = _open(spark, sf_dir, purpose)
    staged, _ = load.run_source_staging(sources, store, profile, report=False)
    metrics = load.run_observation_load(sources, staged, store, profile, report=report)
    return profile, sources, store, metrics


def link_observers(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """The dataset's observation-person links after a load."""
    profile, _, store, _ = _load(spark, sf_dir, "link-observers", profile)
    return store.read(st.OBSERVATION_PEOPLE_TABLE).filter(F.col("jdd_id") == F.lit(profile.dataset_id))


def rewrite_ledger(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """The whole ledger after the dataset's facts were loaded."""
    _, _, store, _ = _load(spark, sf_dir, "rewrite-ledger", profile)
    return store.read(st.LEDGER_TABLE)


def run_source_staging(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """First stage; one row per written table with the rows it received."""
    sources, store = _open(spark, sf_dir, "source-staging")
    _, counts = load.run_source_staging(sources, store, profile or ImportProfile())
    return _rows(spark, counts, "table_name", "rows")


def run_observation_load(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Second stage (after the first); one row per metric."""
    _, _, _, metrics = _load(spark, sf_dir, "observation-load", profile, report=True)
    return _rows(spark, metrics, "metric", "rows")


def reimport_dataset(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Full reload; outcome ('kept', 'new', 'vanished') and permanent id per source id."""
    sources, store = _open(spark, sf_dir, "reimport")
    return load.reimport_dataset(sources, store, profile or ImportProfile())


def resume_after_stop(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None,
                      stop_after: str = "ledger") -> DataFrame:
    """A reload stopped after ``stop_after`` and started again: the dataset's ledger rows."""
    profile = profile or ImportProfile()
    sources, store = _open(spark, sf_dir, "resume")
    try:
        load.reimport_dataset(sources, store, profile, stop_after=stop_after)
    except load.StopRequested:
        pass
    load.reimport_dataset(sources, store, profile)
    return store.read(st.LEDGER_TABLE).filter(F.col("jdd_id") == F.lit(profile.dataset_id)) \
        .select("identifiant_origine", "identifiant_permanent", "dee_date_derniere_modification",
                "dee_date_transformation")


def purge_dataset(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """The ledger after withdrawing the dataset from every table."""
    profile = profile or ImportProfile()
    _, store = _open(spark, sf_dir, "purge")
    return load.purge_dataset(store, profile.dataset_id)


def apply_change_feed_to_ledger(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """The ledger after merging the producer's change feed into the dataset's rows."""
    profile = profile or ImportProfile()
    sources, store = _open(spark, sf_dir, "change-feed")
    d = profile.dataset_id
    merged = ledger_ops.apply_change_feed(store.read(st.LEDGER_TABLE), sources.change_feed, d)
    store.publish(merged.filter(F.col("jdd_id") == F.lit(d)), st.LEDGER_TABLE, d)
    return store.read(st.LEDGER_TABLE)


def import_changed_records(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """What an update with the producer's change feed did to each record: action, permanent id and lineage dates."""
    sources, store = _open(spark, sf_dir, "changed-records")
    return update.import_changed_records(sources, store, profile or ImportProfile())


def merge_registry_people(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """People registered more than once, each with the id that was kept."""
    sources, store = _open(spark, sf_dir, "merge-people")
    return update.merge_registry_people(sources, store, profile or ImportProfile())


def load_counts(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None,
                prior: int = 0) -> DataFrame:
    """Row counts of a load: before and after removal, the dataset and the table after loading."""
    profile = profile or ImportProfile()
    sources = SourceTables(spark, sf_dir)
    old = sources.ledger.filter(F.col("jdd_id") == F.lit(profile.dataset_id)).count()
    loaded = fact_rows(sources, profile).count()
    return _rows(spark, {"before_delete": old, "after_delete": 0, "dataset_after_load": loaded,
                         "table_after_load": prior + loaded}, "metric", "n")


# ------------------------------------------------------- derived tables

def spatial_relationships(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Links of the dataset's records to every zone their geometry touches."""
    profile = profile or ImportProfile()
    sources, store = _open(spark, sf_dir, "spatial")
    links = spatial_links(sources).withColumn("jdd_id", F.lit(profile.dataset_id))
    store.replace_partition(links, st.SPATIAL_LINKS_TABLE, "jdd_id", profile.dataset_id)
    return store.read(st.SPATIAL_LINKS_TABLE).filter(F.col("jdd_id") == F.lit(profile.dataset_id)) \
        .select("identifiant_origine", "zone_id", "type_zone", "code")


def _loaded_facts(spark: SparkSession, sf_dir: str, purpose: str, profile: ImportProfile):
    sources, store = _open(spark, sf_dir, purpose)
    facts = build_facts(sources, profile)
    store.replace_partition(facts, st.FACTS_TABLE, "jdd_id", profile.dataset_id, in_order=True)
    mine = store.read(st.FACTS_TABLE).filter(F.col("jdd_id") == F.lit(profile.dataset_id))
    return sources, store, mine


def observation_keys(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Surrogate key, permanent identifier and lineage dates of the dataset's facts, after they were replaced."""
    _, _, facts = _loaded_facts(spark, sf_dir, "keys", profile or ImportProfile())
    return facts.select("cle_obs", "identifiant_origine", "identifiant_permanent",
                        "dee_date_derniere_modification", "dee_date_transformation")


def reassess_sensitivity(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Sensitivity after raising records of listed taxa to level '4', updated in the facts."""
    profile = profile or ImportProfile()
    sources, store, facts = _loaded_facts(spark, sf_dir, "reassess", profile)
    updated = with_reassessed_sensitivity(facts, sources, profile, provisional={name: F.col(name) for name in facts.columns}) \
        .select(*[f.name for f in schemas.FACTS.fields])
    path = store.staging(load.run_id_of(profile), "reassessed_facts")
    updated.write.mode("overwrite").parquet(path)
    store.replace_partition(spark.read.schema(schemas.FACTS).parquet(path), st.FACTS_TABLE, "jdd_id",
                            profile.dataset_id, in_order=True)
    # every source record has a level, also when its dataset is not registered and has no facts
    return with_reassessed_sensitivity(enriched_records(sources, profile), sources, profile).select(
        F.col("id_obs").cast("string").alias("identifiant_origine"), "sensible", "sensi_date_attribution", "sensi_niveau",
        "sensi_referentiel", "sensi_version_referentiel")


def refresh_publication(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """The publication table of the dataset's facts, recomputed completely."""
    profile = profile or ImportProfile()
    sources, store, facts = _loaded_facts(spark, sf_dir, "publication", profile)
    store.replace_partition(load.publication_rows(facts, sources, profile), st.PUBLICATION_TABLE, "jdd_id",
                            profile.dataset_id, in_order=True)
    return store.read(st.PUBLICATION_TABLE).filter(F.col("jdd_id") == F.lit(profile.dataset_id)) \
        .select("identifiant_origine", "jdd_id", "sensi_niveau", "geom")


def count_by_sensitivity(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """The dataset's facts per provisional sensitivity level."""
    profile = profile or ImportProfile()
    sources = SourceTables(spark, sf_dir)
    rows = fact_rows(sources, profile)
    level = F.when(F.coalesce(F.col("diffusable") == F.lit(True), F.lit(False)), F.lit("0")).otherwise(F.lit("4"))
    return rows.groupBy(level.alias("sensi_niveau")).agg(F.count(F.lit(1)).alias("nb")).select("nb", "sensi_niveau")


def unpivot_attributes(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None,
                       start: int = 0) -> DataFrame:
    """Each fact's how-seen text as a key/value extra attribute."""
    profile = profile or ImportProfile()
    sources = SourceTables(spark, sf_dir)
    keyed = keyed_facts(fact_rows(sources, profile), fact_multiplicity(sources, sources.observations), sources.ledger, profile, start)
    return keyed.filter(F.col("determination").isNotNull()).select(
        "cle_obs", "identifiant_origine", F.lit("détermination").alias("parametre"),
        F.col("determination").alias("valeur")).dropDuplicates(["cle_obs", "parametre", "valeur"])


def _zone_rows(sources: SourceTables, records: DataFrame) -> DataFrame:
    """``records`` (with ``id_obs``) joined to the zones they touch, in tasks of bounded size."""
    n = sources.rows("field_observations")
    links = spatial_links(sources).select(F.col("identifiant_origine").cast("bigint").alias("id_obs"), "zone_id")
    return in_bounded_tasks(links, n, "id_obs").join(in_bounded_tasks(records, n, "id_obs"), "id_obs")


def _with_zone_names(sources: SourceTables, counts: DataFrame, *columns: str) -> DataFrame:
    names = bounded_broadcast(sources.zones.select("zone_id", "type_zone", "code").distinct(), rows=sources.rows("zones"))
    return counts.join(names, "zone_id").select("zone_id", "type_zone", "code", *columns)


def zone_summary(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Per zone touched by the dataset's records: records, taxa, listed taxa and sensitive records."""
    from occuspark.plans.records import listed_taxa
    profile = profile or ImportProfile()
    sources = SourceTables(spark, sf_dir)
    recs = with_reassessed_sensitivity(enriched_records(sources, profile), sources, profile) \
        .select("id_obs", "cd_ref", "sensi_niveau")
    listed = bounded_broadcast(listed_taxa(sources.taxon_status, profile))
    rows = _zone_rows(sources, recs).join(listed, F.col("cd_ref") == F.col("_listed_ref"), "left")
    counts = distinct_counts(rows, ["zone_id"], {
        "n_records": F.col("id_obs"), "n_taxa": F.col("cd_ref"), "n_listed_taxa": F.col("_listed_ref"),
        "n_sensitive_records": F.when(F.col("sensi_niveau") == "4", F.col("id_obs"))})
    return _with_zone_names(sources, counts, "n_records", "n_taxa", "n_listed_taxa", "n_sensitive_records")


def taxon_occupancy_grid(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Per accepted taxon: distinct 1-km cells, 10-km cells and communes its records touch."""
    profile = profile or ImportProfile()
    sources = SourceTables(spark, sf_dir)
    links = spatial_links(sources, ["maille_1km", "maille_10km", "commune"])
    taxa = with_taxon(sources.observations, sources.taxa).filter(F.col("fact_cd_ref").isNotNull()) \
        .select(F.col("id_obs").cast("string").alias("_origin"), F.col("fact_cd_ref").alias("cd_ref"))
    rows = links.join(taxa, links["identifiant_origine"] == taxa["_origin"], "inner")

    def cells(kind):
        return F.countDistinct(F.when(F.col("type_zone") == kind, F.col("zone_id")))
    return rows.groupBy("cd_ref").agg(cells("maille_1km").alias("n_cells_1km"),
                                      cells("maille_10km").alias("n_cells_10km"),
                                      cells("commune").alias("n_communes"))


def zone_effort_by_year(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Recording effort per reference zone and year: records, distinct observers and distinct taxa.

    Reads species richness of a zone against the effort spent there: a zone
    with few observers and few records cannot be compared with a heavily
    surveyed one.  Records without a day are left out.
    """
    from occuspark.plans.records import record_links
    profile = profile or ImportProfile()
    sources = SourceTables(spark, sf_dir)
    recs = enriched_records(sources, profile).filter(F.col("date_debut").isNotNull()).select(
        "id_obs", F.year("date_debut").cast("int").alias("year"), "cd_ref")
    # One pass: records are joined to their observers (left, so records listing
    # nobody still count) and every figure is a distinct count of that join.
    people = in_bounded_tasks(record_links(sources), sources.rows("field_observations"), "id_obs")
    with_people = _zone_rows(sources, recs).join(people, "id_obs", "left")
    counts = distinct_counts(with_people, ["zone_id", "year"], {
        "n_records": F.col("id_obs"), "n_observers": F.col("id_personne"), "n_taxa": F.col("cd_ref")})
    return _with_zone_names(sources, counts, "year", "n_records", "n_observers", "n_taxa")


def first_record_per_zone(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Earliest dated record of each accepted taxon in each reference zone it was recorded in.

    For local novelty reports ("first record of this species in this commune
    or grid cell").  One row per (zone, taxon) with a dated record: first_day,
    the smallest id among the records of that day, how many records share
    that day, and all of the taxon's records in the zone.  Aggregation is per
    (zone, taxon) with partial aggregation, so a popular taxon or a dense zone
    never collects into one task.
    """
    profile = profile or ImportProfile()
    sources = SourceTables(spark, sf_dir)
    links = spatial_links(sources)
    recs = enriched_records(sources, profile).filter(F.col("cd_ref").isNotNull()).select(
        F.col("id_obs").cast("string").alias("_origin"), "id_obs", "cd_ref", "date_debut")
    rows = links.join(recs, links["identifiant_origine"] == recs["_origin"], "inner")
    return first_by_day(rows, ["zone_id", "type_zone", "code", "cd_ref"])
