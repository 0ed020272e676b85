"""Exact medians, first records and per-group sampling that stay safe on skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values when even).

    Values are first counted per (key, value) with partial aggregation, so a
    key holding a third of all rows costs no more than its distinct values;
    the ordered scan that finds the middle runs over those counts only.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(key)))
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    return cum.groupBy(key).agg(
        ((F.min(F.when(F.col("_cum") >= k1, F.col(value))).cast("double")
          + F.min(F.when(F.col("_cum") >= k2, F.col(value))).cast("double")) / 2).alias(out))


def sample_per_group(df: DataFrame, group: str, order_key: F.Column, k: int, salts: int = 64) -> DataFrame:
    """The ``k`` rows with the smallest ``order_key`` in each group.

    A first pass keeps at most ``k`` rows per (group, salt) sub-group, so a
    group holding a third of the data is cut down in parallel; the final
    pass ranks at most ``k * salts`` rows per group.
    """
    keyed = df.withColumn("_ord", order_key).withColumn("_salt", F.pmod(F.xxhash64("_ord"), F.lit(salts)))
    first = keyed.withColumn("_r1", F.row_number().over(Window.partitionBy(group, "_salt").orderBy("_ord"))) \
        .filter(F.col("_r1") <= k)
    final = first.withColumn("_r2", F.row_number().over(Window.partitionBy(group).orderBy("_ord"))) \
        .filter(F.col("_r2") <= k)
    return final.drop("_ord", "_salt", "_r1", "_r2")


def first_by_day(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: first day, smallest id that day, records that day, and all records.

    Two aggregations in one pass: counts and smallest id per (group, day),
    then the smallest dated (day, id, count) per group; groups without any
    dated record are dropped.
    """
    per_day = rows.groupBy(*keys, "date_debut").agg(F.count(F.lit(1)).alias("_c"), F.min("id_obs").alias("_m"))
    first = F.min(F.when(F.col("date_debut").isNotNull(),
                         F.struct(F.col("date_debut").alias("d"), F.col("_m").alias("m"), F.col("_c").alias("c"))))
    per_group = per_day.groupBy(*keys).agg(first.alias("_f"), F.sum("_c").alias("n_records"))
    return per_group.filter(F.col("_f").isNotNull()).select(
        *keys, F.col("_f.d").alias("first_day"), F.col("_f.m").alias("first_id_obs"),
        F.col("_f.c").alias("n_first_day"), F.col("n_records").cast("bigint"))
