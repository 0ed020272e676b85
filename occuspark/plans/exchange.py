"""What leaves the store for others: changes of the publication table, and the exchange export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuspark.functions.identifiers import mint_uuid, run_salt
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.observers import observer_links
from occuspark.operators.people import new_registry_people, person_crosswalk
from occuspark.plans.load import publication_rows
from occuspark.plans.observations import with_dataset
from occuspark.plans.records import enriched_records
from occuspark.profile import ImportProfile
from occuspark.session import new_work_dir
from occuspark.sources.tables import SourceTables


def published_records(tables: SourceTables, profile: ImportProfile) -> DataFrame:
    """Publication level and geometry of every record of the dataset, once each; no rows when it is unregistered."""
    records = with_dataset(enriched_records(tables, profile), tables.datasets, profile.dataset_id)
    return publication_rows(records.select(F.col("id_obs").cast("string").alias("identifiant_origine"), "jdd_id", "cd_ref",
                                           "sensi_niveau", F.col("geometrie").alias("geom")), tables, profile)


def compare_publications(before: DataFrame, now: DataFrame) -> DataFrame:
    """Records whose published row differs; repeated rows of a record are copies and count once."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("identifiant_origine").agg(F.min(F.struct("sensi_niveau", "geom")).alias(name))
    rows = side(before, "before").join(side(now, "now"), "identifiant_origine", "full_outer")
    old, new = F.col("before.geom"), F.col("now.geom")
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed") \
        .when(old.isNotNull() & new.isNull(), "withheld").when(old.isNull() & new.isNotNull(), "released") \
        .when(~F.col("before").eqNullSafe(F.col("now")), "changed")
    return rows.select("identifiant_origine", change.alias("change"), F.col("before.sensi_niveau").alias("niveau_before"),
                       F.col("now.sensi_niveau").alias("niveau_now")).filter("change IS NOT NULL")


def publication_diff(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Records added to or removed from the publication table since the last run, or changed in it."""
    profile = profile or ImportProfile()
    tables = SourceTables(spark, sf_dir)
    before = tables.table("previous_publication").filter(F.col("jdd_id") == profile.dataset_id)
    return compare_publications(before, published_records(tables, profile))


def observer_names(tables: SourceTables) -> DataFrame:
    """Sorted names of each record's observers as registered, without those of anyone who is to stay anonymous."""
    added = new_registry_people(tables.people, tables.organisations, tables.registry)
    registry = tables.registry.unionByName(added)
    people = person_crosswalk(tables.people, registry).join(
        registry.select(F.col("id_personne").alias("id_personne_registry"), "identite", "anonymiser"), "id_personne_registry")
    # one observer is on a large share of all records: the people are broadcast when they are few enough
    listed = observer_links(tables.observations).join(
        bounded_broadcast(people), F.col("id_personne") == F.col("id_personne_source"))
    names = listed.filter("identite IS NOT NULL").groupBy("id_obs", "identite").agg(
        F.max(F.coalesce("anonymiser", F.lit(False))).alias("hidden"))
    return names.filter("NOT hidden").groupBy("id_obs").agg(F.sort_array(F.collect_list("identite")).alias("observateurs"))


def export_occurrences(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None, folder: str | None = None) -> DataFrame:
    """Write the dataset for partners to ``folder`` (a new one by default) and return the exported records.

    ``occurrences`` has one self-contained row per record; ``attributes`` holds how
    it was determined.  Neither has a column for contact details or person ids.
    """
    profile = profile or ImportProfile()
    tables = SourceTables(spark, sf_dir)
    folder = folder or new_work_dir(spark, "export")
    records = with_dataset(enriched_records(tables, profile), tables.datasets, profile.dataset_id) \
        .withColumn("identifiant_origine", F.col("id_obs").cast("string")).withColumnRenamed("geometrie", "geom")
    ledger = tables.ledger.filter(F.col("jdd_id") == profile.dataset_id).groupBy("identifiant_origine").agg(
        F.min("identifiant_permanent").alias("known_id"))
    names = bounded_broadcast(tables.taxa.select(F.col("cd_nom").alias("_accepted"), "nom_valide"), rows=tables.rows("taxa"))
    level = publication_rows(records, tables, profile).select("identifiant_origine", "sensi_niveau", "geom")
    new_id = mint_uuid(run_salt(profile.dataset_id, profile.run_ts.isoformat()), F.lit(profile.dataset_id), F.col("identifiant_origine"))
    records.drop("sensi_niveau", "geom").join(level, "identifiant_origine").join(ledger, "identifiant_origine", "left") \
        .join(observer_names(tables), "id_obs", "left").join(names, F.col("cd_ref") == F.col("_accepted"), "left").select(
            "identifiant_origine", F.coalesce("known_id", new_id).alias("identifiant_permanent"), "cd_ref", "nom_valide", "nom_cite",
            "date_debut", "date_fin", "denombrement_min", "denombrement_max",
            F.coalesce("observateurs", F.array().cast("array<string>")).alias("observateurs"), "sensi_niveau", "geom") \
        .write.parquet(f"{folder}/occurrences")
    records.filter("determination IS NOT NULL").select(
        "identifiant_origine", F.lit("détermination").alias("parametre"), F.col("determination").alias("valeur")) \
        .write.parquet(f"{folder}/attributes")
    return spark.read.parquet(f"{folder}/occurrences")
