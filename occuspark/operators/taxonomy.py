"""Taxon resolution and lineage over the taxonomy's parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.functions import rules
from occuspark.operators.joins import bounded_broadcast
from occuspark.session import cut_lineage

RANK_COLUMNS = [("KD", "kingdom"), ("PH", "phylum"), ("CL", "class_code"),
                ("OR", "order_code"), ("FM", "family"), ("GN", "genus")]


def resolve_taxa(obs: DataFrame, taxa: DataFrame, taxa_rows: int | None = None) -> DataFrame:
    """Add ``taxon_code`` (parsed code) and ``cd_ref_resolved`` to source rows.

    The taxonomy is a fixed reference table; it is broadcast after a size
    check, so the skewed popularity of taxa never meets a shuffle here.
    """
    lookup = bounded_broadcast(taxa.select(F.col("cd_nom").alias("_tx_cd_nom"),
                                           F.col("cd_ref").alias("_tx_cd_ref")), rows=taxa_rows)
    coded = obs.withColumn("taxon_code", rules.taxon_code(F.col("cd_nom")))
    joined = coded.join(lookup, coded["taxon_code"] == lookup["_tx_cd_nom"], "left")
    return joined.withColumn("cd_ref_resolved",
                             rules.resolved_taxon(F.col("taxon_code"), F.col("_tx_cd_ref"))) \
        .drop("_tx_cd_nom", "_tx_cd_ref")


def accepted_lineage(taxa: DataFrame) -> DataFrame:
    """Lineage of every accepted taxon: the chain of parents up to a root.

    Returns one row per accepted taxon (cd_nom = cd_ref): ``cd_ref``,
    ``depth`` (upward steps taken) and ``chain``, the array of taxon codes from
    the taxon itself upwards.  The walk stops at a NULL parent, a parent that
    names no taxon, or a parent already in the chain.  Each step is one join
    of the active frontier with the (broadcast) parent table; the taxonomy is
    fixed in size, and the lineage is checkpointed every step.
    """
    parents = bounded_broadcast(taxa.select(F.col("cd_nom").alias("_p_node"),
                                            F.col("cd_sup").alias("_p_sup")))
    known = bounded_broadcast(taxa.select(F.col("cd_nom").alias("_k_node")).distinct())
    state = taxa.filter(F.col("cd_nom") == F.col("cd_ref")).select(
        F.col("cd_nom").alias("cd_ref"),
        F.array(F.col("cd_nom")).alias("chain"),
        F.col("cd_sup").alias("_next"))
    done = None
    while True:
        stepped = state.join(known, state["_next"] == known["_k_node"], "left")
        can_step = F.col("_k_node").isNotNull() & ~F.array_contains(F.col("chain"), F.col("_next"))
        finished = stepped.filter(~can_step).select("cd_ref", "chain")
        active = stepped.filter(can_step).select(
            "cd_ref", F.concat(F.col("chain"), F.array(F.col("_next"))).alias("chain"), "_next")
        active = active.join(parents, active["_next"] == parents["_p_node"], "left") \
            .select("cd_ref", "chain", F.col("_p_sup").alias("_next"))
        done = finished if done is None else done.unionByName(finished)
        done = cut_lineage(done)
        state = cut_lineage(active)
        if state.isEmpty():
            break
    return done.withColumn("depth", (F.size("chain") - 1).cast("int"))


def ancestry(taxa: DataFrame) -> DataFrame:
    """Per taxonomy name: its accepted taxon's lineage, one column per rank."""
    lineage = accepted_lineage(taxa)
    ranks = taxa.select(F.col("cd_nom").alias("_m_node"), F.col("rang").alias("_m_rang"))
    members = lineage.select("cd_ref", F.posexplode("chain").alias("_pos", "_m_node_x")) \
        .join(bounded_broadcast(ranks), F.col("_m_node_x") == F.col("_m_node"), "left")
    # The first chain member of a rank (closest to the taxon) represents it.
    per_rank = members.groupBy("cd_ref").agg(*[
        F.min(F.when(F.col("_m_rang") == F.lit(code), F.struct("_pos", "_m_node_x")))["_m_node_x"].alias(name)
        for code, name in RANK_COLUMNS])
    by_ref = lineage.select("cd_ref", "depth").join(per_rank, "cd_ref", "left")
    return taxa.select("cd_nom", "cd_ref").join(by_ref, "cd_ref", "left").select(
        "cd_nom", "cd_ref", "depth", *[name for _, name in RANK_COLUMNS])
