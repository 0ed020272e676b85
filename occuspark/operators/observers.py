"""Observer lists of records: links to people, co-observation pairs and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.functions.text import observer_tokens, whole_integer
from occuspark.operators.graph import component_labels
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.keys import run_of


def observer_tokens_of(obs: DataFrame) -> DataFrame:
    """One row per raw '&'-token of every record's observer list."""
    return obs.select("id_obs", F.explode(observer_tokens(F.col("observateur"))).alias("token"))


def observer_links(obs: DataFrame) -> DataFrame:
    """(id_obs, id_personne) per integer token; repeats stay, bad tokens drop out."""
    tokens = observer_tokens_of(obs).withColumn("id_personne", whole_integer(F.col("token")))
    return tokens.filter(F.col("id_personne").isNotNull()).select("id_obs", "id_personne")


def bad_observer_tokens(obs: DataFrame) -> DataFrame:
    """Empty or non-integer tokens, for the cast audit."""
    tokens = observer_tokens_of(obs)
    return tokens.filter(whole_integer(F.col("token")).isNull()).select("id_obs", "token")


def link_facts_to_people(facts: DataFrame, links: DataFrame, crosswalk: DataFrame,
                         dataset_id: str) -> DataFrame:
    """Observation-person rows with role 'Obs', scoped to one dataset's facts.

    The link side is skewed (one observer is on a large share of records), so
    the crosswalk (one row per person pair, small next to the links) is
    broadcast after a size check; beyond the bound the join is a shuffle join
    whose skewed partitions adaptive execution splits.  The fact join is on
    the unique source id, run by run.
    """
    f = facts.filter(F.col("jdd_id") == F.lit(dataset_id)).select("jdd_id", "identifiant_origine", "cle_obs") \
        .withColumn("_run", run_of(F.col("identifiant_origine"))).repartition("_run")
    l = links.select(run_of(F.col("id_obs")).alias("_l_run"), F.col("id_obs").cast("string").alias("_l_origin"),
                     F.col("id_personne").alias("_l_person")).repartition("_l_run")
    cw = bounded_broadcast(crosswalk.select(F.col("id_personne_source").alias("_c_source"),
                                            F.col("id_personne_registry").alias("id_personne")))
    joined = f.join(l, (F.col("_run") == F.col("_l_run")) & (F.col("identifiant_origine") == F.col("_l_origin")), "inner") \
        .join(cw, F.col("_l_person") == F.col("_c_source"), "inner")
    return joined.select("jdd_id", "identifiant_origine", "cle_obs", "id_personne",
                         F.lit("Obs").alias("role_personne"))


def record_people(links: DataFrame) -> DataFrame:
    """Distinct person ids per record (a repeated token counts once)."""
    return links.select("id_obs", "id_personne").distinct()


def coobserver_pairs(links: DataFrame) -> DataFrame:
    """Unordered pairs of people listed together, with the number of records.

    Pairs are formed within one record's observer list only (a handful of
    people), joined on the record id, which is unique and never skewed.
    """
    per_record = record_people(links)
    a = per_record.select("id_obs", F.col("id_personne").alias("id_a"))
    b = per_record.select(F.col("id_obs").alias("_b_obs"), F.col("id_personne").alias("id_b"))
    pairs = a.join(b, (a["id_obs"] == b["_b_obs"]) & (a["id_a"] < b["id_b"]), "inner")
    return pairs.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("n_records"))


def observer_teams(links: DataFrame) -> DataFrame:
    """Connected components of the co-listing graph (see ``component_labels``).

    Each record contributes a star: every listed id is linked to the record's
    smallest id, so edges grow linearly with the lists, never with all pairs.
    """
    per_record = record_people(links)
    hub = per_record.groupBy("id_obs").agg(F.min("id_personne").alias("_hub"))
    star = per_record.join(hub, "id_obs").filter(F.col("id_personne") != F.col("_hub")) \
        .select(F.col("id_personne").alias("src"), F.col("_hub").alias("dst"))
    labels = component_labels(per_record.select(F.col("id_personne").alias("node")), star)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("id_personne"), F.col("label").alias("component"),
        F.col("component_size").cast("bigint"))
