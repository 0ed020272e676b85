"""Reports over the source records: taxa, communes, observers, validation and effort.

Each function takes a Spark session and an input folder and returns a
DataFrame.  Aggregations rely on partial (map-side) aggregation, so the
heavily skewed popularity of taxa, observers and places never lands in one
task; lookups against fixed reference tables are size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occuspark.functions.text import collapse_spaces_lower
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.quantiles import exact_median, first_by_day, sample_per_group
from occuspark.plans.records import enriched_records, record_links
from occuspark.profile import ImportProfile
from occuspark.sources.tables import SourceTables


def _records(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None):
    tables = SourceTables(spark, sf_dir)
    return tables, enriched_records(tables, profile)


def taxon_validation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observations and individuals per accepted taxon and validation level."""
    _, recs = _records(spark, sf_dir)
    return recs.groupBy("cd_ref", "validite_niveau").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.sum(F.coalesce(F.col("denombrement_max"), F.lit(0))).cast("bigint").alias("n_individuals"))


def _observers_by(recs: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Distinct observers per ``key`` through the record's observer links."""
    return links.join(recs.select("id_obs", key), "id_obs") \
        .groupBy(key).agg(F.countDistinct("id_personne").alias("n_observers"))


def commune_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per commune code: records, taxa, observers and first and last day."""
    tables, recs = _records(spark, sf_dir)
    base = recs.groupBy("code_insee").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("cd_ref").alias("n_taxa"),
        F.min("date_debut").alias("first_day"),
        F.max("date_debut").alias("last_day"))
    obs = _observers_by(recs, record_links(tables), "code_insee").withColumnRenamed("code_insee", "_k")
    out = base.join(obs, base["code_insee"].eqNullSafe(obs["_k"]), "left")
    return out.select("code_insee", "n_records", "n_taxa",
                      F.coalesce("n_observers", F.lit(0)).cast("bigint").alias("n_observers"),
                      "first_day", "last_day")


def observer_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per listed observer id: records, taxa, first and last day, and whether the person is known."""
    tables, recs = _records(spark, sf_dir)
    links = record_links(tables)
    joined = links.join(recs.select("id_obs", "cd_ref", "date_debut"), "id_obs")
    act = joined.groupBy("id_personne").agg(
        F.countDistinct("id_obs").alias("n_records"),
        F.countDistinct("cd_ref").alias("n_taxa"),
        F.min("date_debut").alias("first_day"),
        F.max("date_debut").alias("last_day"))
    known = tables.people.select(F.col("id_personne").alias("_known_id")).distinct()
    out = act.join(known, act["id_personne"] == known["_known_id"], "left")
    return out.select("id_personne", "n_records", "n_taxa", "first_day", "last_day",
                      F.col("_known_id").isNotNull().alias("known"))


def top_taxa_per_commune(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most recorded accepted taxa of each commune (ties: smaller code first)."""
    _, recs = _records(spark, sf_dir)
    counts = recs.filter(F.col("code_insee").isNotNull() & F.col("cd_ref").isNotNull()) \
        .groupBy("code_insee", "cd_ref").agg(F.count(F.lit(1)).alias("n_records"))
    w = Window.partitionBy("code_insee").orderBy(F.desc("n_records"), F.asc("cd_ref"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("code_insee", "rank", "cd_ref", "n_records")


def first_records(recs: DataFrame) -> DataFrame:
    """Earliest dated record per accepted taxon, in one pass over the records."""
    return first_by_day(recs.filter(F.col("cd_ref").isNotNull()), ["cd_ref"])


def first_record_per_taxon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Earliest dated record of each accepted taxon, by observation day."""
    _, recs = _records(spark, sf_dir)
    return first_records(recs)


def new_taxa_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted taxa recorded for the first time, per calendar year."""
    _, recs = _records(spark, sf_dir)
    firsts = first_records(recs)
    return firsts.groupBy(F.year("first_day").alias("year")).agg(
        F.count(F.lit(1)).alias("n_new_taxa"),
        F.count(F.when(F.col("cd_ref") > 0, F.lit(1))).alias("n_new_reference"))


def phenology_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly distribution of the dated records of each accepted taxon."""
    _, recs = _records(spark, sf_dir)
    counts = recs.filter(F.col("cd_ref").isNotNull() & F.col("date_debut").isNotNull()) \
        .groupBy("cd_ref", F.month("date_debut").alias("month")).agg(F.count(F.lit(1)).alias("n_records"))
    total = F.sum("n_records").over(Window.partitionBy("cd_ref"))
    return counts.select("cd_ref", F.col("month").cast("int"), "n_records",
                         (F.col("n_records") / total).cast("double").alias("share"))


def elevation_profile_per_taxon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, extremes, mean and exact median of the accepted altitudes of each taxon."""
    _, recs = _records(spark, sf_dir)
    alts = recs.filter(F.col("cd_ref").isNotNull() & F.col("altitude_min").isNotNull()) \
        .select("cd_ref", F.col("altitude_min").alias("alt"))
    stats = alts.groupBy("cd_ref").agg(
        F.count(F.lit(1)).alias("n"), F.min("alt").alias("min_alt"), F.max("alt").alias("max_alt"),
        F.avg(F.col("alt").cast("double")).alias("mean_alt"))
    med = exact_median(alts, "cd_ref", "alt", "median_alt")
    return stats.join(med, "cd_ref").select("cd_ref", "n", "min_alt", "max_alt", "mean_alt", "median_alt")


def synonym_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often records cite an accepted taxon by a synonym code."""
    _, recs = _records(spark, sf_dir)
    rows = recs.filter((F.col("taxon_code") > 0) & F.col("cd_ref").isNotNull())
    syn = F.col("taxon_code") != F.col("cd_ref")
    out = rows.groupBy("cd_ref").agg(
        F.count(F.when(~syn, F.lit(1))).alias("n_direct"),
        F.count(F.when(syn, F.lit(1))).alias("n_synonym"),
        F.countDistinct(F.when(syn, F.col("taxon_code"))).alias("n_synonym_codes"))
    return out.withColumn("share_synonym",
                          (F.col("n_synonym") / (F.col("n_direct") + F.col("n_synonym"))).cast("double"))


def yearly_effort_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records, observers, taxa and communes per year of observation."""
    tables, recs = _records(spark, sf_dir)
    dated = recs.filter(F.col("date_debut").isNotNull()).withColumn("year", F.year("date_debut").cast("int"))
    base = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("cd_ref").alias("n_taxa"),
        F.countDistinct("code_insee").alias("n_communes"))
    obs = _observers_by(dated, record_links(tables), "year").withColumnRenamed("year", "_y")
    out = base.join(obs, base["year"] == obs["_y"], "left")
    return out.select("year", "n_records", F.coalesce("n_observers", F.lit(0)).cast("bigint").alias("n_observers"),
                      "n_taxa", "n_communes")


def validator_workload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per validator: records, outcomes and the median delay to validation, in days."""
    _, recs = _records(spark, sf_dir)
    mine = recs.filter(F.col("validateur").isNotNull())
    base = mine.groupBy("validateur").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("statut_validation") == "validée", 1)).alias("n_valid"),
        F.count(F.when(F.col("statut_validation") == "non valide", 1)).alias("n_invalid"),
        F.count(F.when(F.col("statut_validation") == "à valider", 1)).alias("n_pending"))
    delays = mine.select("validateur", F.datediff("validite_date_validation", "date_debut").alias("delay"))
    med = exact_median(delays, "validateur", "delay", "median_delay_days")
    return base.join(med, "validateur", "left").select(
        "validateur", "n_records", "n_valid", "n_invalid", "n_pending", "median_delay_days")


def unresolved_taxon_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw taxon codes that resolve to no accepted taxon, by kind of failure."""
    _, recs = _records(spark, sf_dir)
    bad = recs.filter(F.col("cd_ref").isNull())
    kind = (F.when(F.col("cd_nom").isNull(), F.lit("null"))
            .when(F.col("cd_nom") == F.lit(""), F.lit("empty"))
            .when(F.col("taxon_code").isNull(), F.lit("not_a_code"))
            .otherwise(F.lit("unknown")))
    return bad.groupBy("cd_nom").agg(
        F.first(kind).alias("kind"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("nom_complet").alias("example_name"))


def unmatched_place_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cited place ids matching no place exactly, with the place they probably meant."""
    tables = SourceTables(spark, sf_dir)
    obs = tables.observations.filter(F.col("id_lieu_dit").isNotNull())
    place_ids = bounded_broadcast(tables.places.select(F.col("id").alias("_pid")).distinct(),
                                  rows=tables.rows("place_names"))
    unmatched = obs.join(place_ids, obs["id_lieu_dit"] == place_ids["_pid"], "left_anti") \
        .groupBy("id_lieu_dit").agg(F.count(F.lit(1)).alias("n_records"))
    def key(c):
        return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))

    near = tables.places.select(F.col("id").alias("_near_id")).distinct() \
        .withColumn("_k", key(F.col("_near_id"))) \
        .groupBy("_k").agg(F.count(F.lit(1)).alias("_n"), F.min("_near_id").alias("_near_id")) \
        .filter(F.col("_n") == 1)
    out = unmatched.join(bounded_broadcast(near, rows=tables.rows("place_names")),
                         key(F.col("id_lieu_dit")) == F.col("_k"), "left")
    return out.select("id_lieu_dit", "n_records", F.col("_near_id").alias("near_match"))


def record_quality_flags(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Data-quality flags of each record that has at least one."""
    from occuspark.plans.records import spatial_links
    profile = profile or ImportProfile()
    tables, recs = _records(spark, sf_dir, profile)
    communes = spatial_links(tables, ["commune"]) \
        .select(F.col("identifiant_origine").alias("_in_commune")).distinct()
    rows = recs.join(communes, recs["id_obs"].cast("string") == communes["_in_commune"], "left")
    today = F.to_date(F.lit(profile.run_ts).cast("timestamp"))
    has_geom = F.col("geometrie").isNotNull() & (F.col("geometrie") != F.lit("POINT EMPTY"))
    checks = [
        ("no_day", F.col("date_debut").isNull()),
        ("range_inverted", F.col("date_fin") < F.col("date_debut")),
        ("future_day", F.col("date_debut") > today),
        ("count_inverted", F.col("denombrement_min") > F.col("denombrement_max")),
        ("elevation_refused", F.col("elevation").isNotNull() & F.col("altitude_min").isNull()),
        ("no_geometry", ~has_geom),
        ("outside_communes", has_geom & F.col("_in_commune").isNull()),
        ("no_taxon", F.col("cd_ref").isNull()),
    ]
    flags = F.array_sort(F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                                  lambda x: x.isNotNull()))
    return rows.select("id_obs", flags.alias("flags")).filter(F.size("flags") > 0)


def resolve_taxon_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted taxon proposed from the typed scientific name of unresolved records."""
    tables, recs = _records(spark, sf_dir)
    names = tables.taxa.select(collapse_spaces_lower(F.col("lb_nom")).alias("_k"), "cd_ref") \
        .unionByName(tables.taxa.select(collapse_spaces_lower(F.col("nom_complet")).alias("_k"), "cd_ref")) \
        .filter(F.col("_k").isNotNull())
    by_name = names.groupBy("_k").agg(F.countDistinct("cd_ref").alias("n_candidates"),
                                      F.min("cd_ref").alias("_only"))
    rows = recs.filter(F.col("cd_ref").isNull() & F.col("nom_complet").isNotNull()) \
        .select("id_obs", collapse_spaces_lower(F.col("nom_complet")).alias("_rk"))
    out = rows.join(bounded_broadcast(by_name, rows=2 * tables.rows("taxa")), rows["_rk"] == F.col("_k"), "inner")
    return out.select("id_obs", "n_candidates",
                      F.when(F.col("n_candidates") == 1, F.col("_only")).alias("cd_ref"))


def taxon_status_flags(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Per accepted taxon: its threat and protection codes, and whether any is listed."""
    profile = profile or ImportProfile()
    status = SourceTables(spark, sf_dir).taxon_status
    threat = F.when(F.col("cd_type_statut") == "LRR", F.col("code_statut"))
    protection = F.when(F.col("cd_type_statut").isin("PN", "PR"), F.col("code_statut"))
    return status.groupBy("cd_ref").agg(
        F.array_sort(F.collect_set(threat)).alias("threat_codes"),
        F.array_sort(F.collect_set(protection)).alias("protection_codes"),
        F.max(F.col("code_statut").isin(*profile.listed_codes)).alias("listed"),
        F.count(F.lit(1)).alias("n_rows"))


def validation_audit_sample(spark: SparkSession, sf_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A reproducible random sample of at most ``k`` validated records per validator."""
    obs = SourceTables(spark, sf_dir).observations
    eligible = obs.filter(F.col("validateur").isNotNull()
                          & F.col("statut_validation").isin("validée", "non valide"))
    order = F.xxhash64(F.lit(seed), F.col("id_obs"))
    sample = sample_per_group(eligible, "validateur", F.struct(order.alias("h"), F.col("id_obs")), k)
    return sample.select("validateur", "id_obs", "statut_validation")


def approx_distinct_observers_per_taxon(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Records and an estimated number of distinct observers per accepted taxon."""
    tables, recs = _records(spark, sf_dir)
    with_ref = recs.filter(F.col("cd_ref").isNotNull()).select("id_obs", "cd_ref")
    counts = with_ref.groupBy("cd_ref").agg(F.count(F.lit(1)).alias("n_records"))
    est = record_links(tables).join(with_ref, "id_obs").groupBy(F.col("cd_ref").alias("_e_ref")) \
        .agg(F.approx_count_distinct("id_personne", rsd).alias("_est"))
    out = counts.join(est, counts["cd_ref"] == est["_e_ref"], "left")
    return out.select("cd_ref", "n_records", F.coalesce("_est", F.lit(0)).cast("double").alias("approx_observers"))


def approx_elevation_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th altitude percentiles per accepted taxon, from mergeable sketches."""
    _, recs = _records(spark, sf_dir)
    alts = recs.filter(F.col("cd_ref").isNotNull() & F.col("altitude_min").isNotNull()) \
        .select("cd_ref", F.col("altitude_min").cast("double").alias("alt"))
    q = F.percentile_approx("alt", [0.1, 0.5, 0.9], accuracy)
    out = alts.groupBy("cd_ref").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("cd_ref", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def approx_frequent_places(spark: SparkSession, sf_dir: str, support: float = 0.01) -> DataFrame:
    """Named places cited by at least ``support`` of the records that cite a place.

    One scan computes both the per-place counts and their total (a rollup);
    the total is then attached with a one-row broadcast join.
    """
    obs = SourceTables(spark, sf_dir).observations.filter(F.col("id_lieu_dit").isNotNull())
    rolled = obs.rollup("id_lieu_dit").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    total = rolled.filter(F.col("_g") == 1).select(F.col("n").alias("_total"), F.lit(1).alias("_one"))
    per = rolled.filter(F.col("_g") == 0).withColumn("_one", F.lit(1))
    out = per.join(F.broadcast(total), "_one").filter(F.col("n") >= F.lit(support) * F.col("_total"))
    return out.select("id_lieu_dit", F.col("n").cast("double").alias("est_count"))


def geometry_type_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count per geometry type of the source records."""
    from occuspark.functions.geometry import geometry_type
    obs = SourceTables(spark, sf_dir).observations
    return obs.groupBy(geometry_type(F.col("geometrie")).alias("type")).agg(F.count(F.lit(1)).alias("n"))


def sensitive_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct cited names of records held back at sensitivity level '4'."""
    _, recs = _records(spark, sf_dir)
    return recs.filter(F.col("sensi_niveau") == "4").select("nom_cite").distinct()
