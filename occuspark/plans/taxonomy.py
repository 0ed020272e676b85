"""Reports that walk the taxonomy: lineages, rank roll-ups and kingdoms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.taxonomy import accepted_lineage, ancestry
from occuspark.plans.records import enriched_records
from occuspark.sources.tables import SourceTables


def taxon_ancestry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each taxonomy name with its accepted taxon's lineage, kingdom to genus."""
    return ancestry(SourceTables(spark, sf_dir).taxa)


def rollup_counts_by_taxon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per accepted taxon including all descendants, at every rank.

    Records are first counted per accepted taxon (partial aggregation); only
    those per-taxon counts are spread along the lineages, so the size of the
    spread is bounded by the taxonomy, not by the records.
    """
    tables = SourceTables(spark, sf_dir)
    recs = enriched_records(tables)
    taxa = tables.taxa
    own = recs.filter(F.col("cd_ref").isNotNull()).groupBy("cd_ref").agg(F.count(F.lit(1)).alias("n_own"))
    known = bounded_broadcast(taxa.select(F.col("cd_nom").alias("_k")).distinct())
    own = own.join(known, own["cd_ref"] == known["_k"], "left_semi")
    lineage = accepted_lineage(taxa)
    spread = own.join(bounded_broadcast(lineage.select(F.col("cd_ref").alias("_l_ref"), "chain")),
                      F.col("cd_ref") == F.col("_l_ref"), "inner") \
        .select("cd_ref", "n_own", F.explode("chain").alias("ancestor"))
    totals = spread.groupBy("ancestor").agg(F.sum("n_own").alias("n_total"),
                                            F.countDistinct("cd_ref").alias("n_taxa_below"))
    accepted = taxa.filter(F.col("cd_nom") == F.col("cd_ref")).select(F.col("cd_nom").alias("_a"), "rang")
    out = totals.join(accepted, totals["ancestor"] == accepted["_a"], "inner") \
        .join(own.select(F.col("cd_ref").alias("_o"), "n_own"), F.col("ancestor") == F.col("_o"), "left")
    return out.select(F.col("ancestor").alias("cd_ref"), "rang",
                      F.coalesce("n_own", F.lit(0)).cast("bigint").alias("n_own"),
                      F.col("n_total").cast("bigint"), F.col("n_taxa_below").cast("bigint"))


def records_by_kingdom_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly records and taxa per kingdom, taken from the taxonomy lineage."""
    tables = SourceTables(spark, sf_dir)
    recs = enriched_records(tables).filter(F.col("date_debut").isNotNull())
    lineage = ancestry(tables.taxa).filter(F.col("cd_nom") == F.col("cd_ref")).select(
        F.col("cd_ref").alias("_t_ref"), "kingdom")
    names = tables.taxa.select(F.col("cd_nom").alias("_kg"), F.col("lb_nom").alias("kingdom_name"))
    kingdoms = lineage.join(names, lineage["kingdom"] == names["_kg"], "left").select("_t_ref", "kingdom_name")
    rows = recs.join(bounded_broadcast(kingdoms), recs["cd_ref"] == F.col("_t_ref"), "left")
    return rows.groupBy(F.col("kingdom_name").alias("kingdom"),
                        F.trunc("date_debut", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("cd_ref").alias("n_taxa"))
