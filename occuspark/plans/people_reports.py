"""Reports on people: namesakes, registry drift, unlinked observers, pairs and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuspark.operators import people as people_ops
from occuspark.operators.observers import coobserver_pairs as pairs_of
from occuspark.operators.observers import observer_links, observer_teams
from occuspark.sources.tables import SourceTables


def namesake_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source people sharing a normalised surname and given name."""
    tables = SourceTables(spark, sf_dir)
    return people_ops.namesakes(tables.people, tables.registry)


def registry_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry people whose source person has been renamed since registration."""
    tables = SourceTables(spark, sf_dir)
    return people_ops.registry_drift(tables.people, tables.registry)


def unlinked_observer_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listed observer ids that reach no registry person, and why."""
    tables = SourceTables(spark, sf_dir)
    added = people_ops.new_registry_people(tables.people, tables.organisations, tables.registry)
    registry = tables.registry.unionByName(added)
    crosswalk = people_ops.person_crosswalk(tables.people, registry) \
        .select(F.col("id_personne_source").alias("_cw")).distinct()
    links = observer_links(tables.observations)
    per_id = links.groupBy("id_personne").agg(F.countDistinct("id_obs").alias("n_records"))
    unlinked = per_id.join(crosswalk, per_id["id_personne"] == crosswalk["_cw"], "left_anti")
    known = tables.people.select(F.col("id_personne").alias("_known")).distinct()
    out = unlinked.join(known, unlinked["id_personne"] == known["_known"], "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_person")).otherwise(F.lit("no_registry_match"))
    return out.select("id_personne", reason.alias("reason"), "n_records")


def coobserver_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each pair of observers is listed together on a record."""
    return pairs_of(observer_links(SourceTables(spark, sf_dir).observations))


def observer_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Teams of observers: connected components of the co-listing graph."""
    return observer_teams(observer_links(SourceTables(spark, sf_dir).observations))
