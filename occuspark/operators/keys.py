"""Dense, ordered surrogate keys without a single-partition window."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 25_000


def run_of(source_id: Column) -> Column:
    """The run of consecutive source ids that an id, or its text, is in.

    Tables about records are joined run by run.  So their rows are shuffled once, lie in the order of
    their ids afterwards, and can be stored in parts without another shuffle.
    """
    return F.floor(source_id.try_cast("bigint") / ROWS_PER_BUCKET)


def _bucketize(df: DataFrame, order_col: str, splits: list[float] | None) -> DataFrame:
    if splits is None:
        return df.withColumn("_bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="_order_value", outputCol="_bucket") \
        .transform(df.withColumn("_order_value", F.col(order_col).cast("double"))).drop("_order_value")


def assign_dense_keys(df: DataFrame, order_col: str, start: int, key: str,
                      tiebreak: tuple[str, ...] = (), rows_per_bucket: int = 1_000_000,
                      weights: DataFrame | None = None) -> DataFrame:
    """Add ``key`` = start+1 .. start+n, increasing with ``order_col``.

    Rows are cut into buckets of about ``rows_per_bucket`` consecutive values
    of ``order_col`` (boundaries from approximate quantiles), each bucket is
    numbered by its own window, and a running sum over the small table of
    bucket sizes offsets the buckets.  No task ever sees more than one bucket,
    and the key is a pure function of the data, so a recomputed task gives
    the same keys.

    ``weights`` (columns ``order_col`` and ``_w``) may give the number of rows
    of ``df`` per value of ``order_col`` from a cheaper plan, so the sizing
    passes do not recompute an expensive ``df``.
    """
    counting = weights if weights is not None else df.select(order_col, F.lit(1).alias("_w"))
    n = counting.agg(F.sum("_w").alias("n")).first()["n"] or 0
    order = [F.col(order_col)] + [F.col(c) for c in tiebreak]
    splits = None
    if n > rows_per_bucket:
        n_buckets = math.ceil(n / rows_per_bucket)
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = sorted(set(counting.approxQuantile(order_col, probs, 1.0 / (10 * n_buckets))))
        splits = [-math.inf] + [float(b) for b in bounds] + [math.inf]
    if splits is None:
        within = Window.partitionBy(F.lit(0)).orderBy(*order)
        return df.withColumn(key, (F.lit(start) + F.row_number().over(within)).cast("bigint"))
    bucketed = _bucketize(df, order_col, splits)
    sizes = _bucketize(counting, order_col, splits).groupBy("_bucket").agg(F.sum("_w").alias("_size"))
    # The bucket table has about n / rows_per_bucket rows: a global window over it is cheap.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).select("_bucket", "_offset")
    numbered = bucketed.join(F.broadcast(offsets), "_bucket")
    within = Window.partitionBy("_bucket").orderBy(*order)
    return numbered.withColumn(key, (F.lit(start) + F.col("_offset") + F.row_number().over(within)).cast("bigint")) \
        .drop("_bucket", "_offset")


def first_keys(counts: DataFrame, start: int) -> tuple[DataFrame, bool]:
    """For each source id, the last key before its own, when ids take keys from ``start`` + 1 in their order.

    ``counts`` has ``id_obs`` and ``_w``, the keys that each of its rows needs.
    Returns (``_run``, ``_id``, ``_before``), together by run, and whether any id has several rows.  Only ids
    and counts are shuffled and sorted, in runs of at most ``ROWS_PER_BUCKET`` consecutive
    ids; the driver adds up one total for each run.
    """
    ids = counts.select(run_of(F.col("id_obs")).alias("_run"), F.col("id_obs").alias("_id"), "_w").repartition("_run") \
        .groupBy("_run", "_id").agg(F.sum("_w").alias("_keys"), F.count(F.lit(1)).alias("_rows"))
    runs = ids.groupBy("_run").agg(F.sum("_keys").alias("keys"), F.max("_rows").alias("rows")).orderBy("_run").collect()
    offsets = [(row["_run"], before) for row, before in zip(runs, accumulate((row["keys"] for row in runs), initial=start))]
    offsets = F.broadcast(counts.sparkSession.createDataFrame(offsets, "_run bigint, _offset bigint"))
    before = F.col("_offset") + F.sum("_keys").over(Window.partitionBy("_run").orderBy("_id")) - F.col("_keys")
    return ids.join(offsets, "_run").select("_run", "_id", before.alias("_before")), any(row["rows"] > 1 for row in runs)
