"""Source records enriched with the fact values that reports group and filter on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.functions import rules
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.observers import observer_links
from occuspark.operators.spatial import relate_to_zones
from occuspark.operators.taxonomy import resolve_taxa
from occuspark.profile import ImportProfile
from occuspark.sources.tables import SourceTables


def enriched_records(tables: SourceTables, profile: ImportProfile | None = None) -> DataFrame:
    """One row per source record with its resolved taxon and derived fact values.

    Adds ``taxon_code``, ``cd_ref``, ``nom_cite``, ``date_debut``, ``date_fin``,
    ``altitude_min``, ``denombrement_min``, ``denombrement_max``,
    ``validite_niveau``, ``validite_date_validation`` and ``sensi_niveau``.
    Catalyst prunes whatever a report does not use.
    """
    profile = profile or ImportProfile()
    c = F.col
    resolved = resolve_taxa(tables.observations, tables.taxa, tables.rows("taxa"))
    sens = rules.sensitivity_columns(c("diffusable"), profile.organisation, profile.run_ts)
    return resolved.withColumnRenamed("cd_ref_resolved", "cd_ref").select(
        "*",
        rules.cited_name(c("nom_complet"), c("nom_vern")).alias("nom_cite"),
        rules.start_day(c("date_obs"), c("date_debut_obs")).alias("date_debut"),
        rules.end_day(c("date_obs"), c("date_fin_obs")).alias("date_fin"),
        rules.altitude(c("elevation")).alias("altitude_min"),
        rules.count_min(c("effectif"), c("effectif_min"), c("effectif_max")).alias("denombrement_min"),
        rules.count_max(c("effectif"), c("effectif_min"), c("effectif_max")).alias("denombrement_max"),
        rules.validation_level(c("statut_validation")).alias("validite_niveau"),
        rules.validation_date(c("decision_validation")).alias("validite_date_validation"),
        sens["sensi_niveau"].alias("sensi_niveau"))


def spatial_links(tables: SourceTables, zone_types: list[str] | None = None) -> DataFrame:
    """Distinct (identifiant_origine, zone) links of all source records, whether their dataset is registered or not."""
    recs = tables.observations.select(
        F.col("id_obs").cast("string").alias("identifiant_origine"), "geometrie")
    zones = tables.zones if zone_types is None else tables.zones.filter(F.col("type_zone").isin(zone_types))
    return relate_to_zones(recs, zones)


def record_links(tables: SourceTables) -> DataFrame:
    return observer_links(tables.observations)


def listed_taxa(taxon_status: DataFrame, profile: ImportProfile) -> DataFrame:
    """Distinct accepted codes carrying a listed threat or protection code."""
    return taxon_status.filter(F.col("code_statut").isin(*profile.listed_codes)) \
        .select(F.col("cd_ref").alias("_listed_ref")).distinct()


def with_reassessed_sensitivity(records: DataFrame, tables: SourceTables, profile: ImportProfile,
                                provisional: dict[str, F.Column] | None = None) -> DataFrame:
    """Replace the provisional sensitivity of records of listed taxa (level '4', named referential).

    Without ``provisional`` columns, it follows from the record's may-be-published flag.
    """
    listed = bounded_broadcast(listed_taxa(tables.taxon_status, profile), rows=tables.rows("taxon_status"))
    c = F.col
    base = provisional or rules.sensitivity_columns(c("diffusable"), profile.organisation, profile.run_ts)
    joined = records.join(listed, records["cd_ref"] == listed["_listed_ref"], "left")
    hit = c("_listed_ref").isNotNull()
    return joined.withColumn("sensible", F.when(hit, F.lit("NON")).otherwise(base["sensible"])) \
        .withColumn("sensi_date_attribution",
                    F.when(hit, F.lit(profile.run_ts).cast("timestamp")).otherwise(base["sensi_date_attribution"])) \
        .withColumn("sensi_niveau", F.when(hit, F.lit("4")).otherwise(base["sensi_niveau"])) \
        .withColumn("sensi_referentiel",
                    F.when(hit, F.lit(profile.sensitivity_referential)).otherwise(base["sensi_referentiel"])) \
        .withColumn("sensi_version_referentiel",
                    F.when(hit, F.lit(profile.sensitivity_version)).otherwise(base["sensi_version_referentiel"])) \
        .drop("_listed_ref")
