"""The producer's change feed as a stream: latest change per record, daily change counts.

Both jobs read feed files from a landing folder with Structured Streaming,
keep per-key state in Spark's state store (checkpointed to the shared
folder), and write every micro-batch's updated rows to a sink folder
partitioned by batch id.  A batch replayed after a restart overwrites its own
partition, so the sink never loses or repeats a change; readers take the
newest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from occuspark.sources import schemas

# Tie order of change kinds at one modification time; other kinds follow by
# code point, NULL last.
KIND_ORDER = [("D", 0), ("U", 1), ("I", 2)]
OTHER_KIND_RANK = 3
NULL_KIND_RANK = 4
LATE_AFTER = "INTERVAL 24 HOURS"


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Feed files of the landing folder, oldest first, a few per micro-batch."""
    return spark.readStream.schema(schemas.CHANGE_FEED).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing)


def _kind_rank(kind):
    rank = F.when(kind.isNull(), F.lit(NULL_KIND_RANK))
    for k, r in KIND_ORDER:
        rank = rank.when(kind == F.lit(k), F.lit(r))
    return rank.otherwise(F.lit(OTHER_KIND_RANK))


def _versioned_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_latest_changes(feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain, per record, its latest change, distinct change count and first report time."""
    # The latest change is the smallest (-time, kind rank, kind) triple.
    order = F.struct((-F.unix_micros("modified_at")).alias("t"), _kind_rank(F.col("change_kind")).alias("r"),
                     F.col("change_kind").alias("k"))
    state = feed.groupBy("id_obs").agg(
        F.min(order).alias("_last"),
        F.collect_set(F.struct("modified_at", "change_kind")).alias("_changes"),
        F.min("reported_at").alias("first_reported_at"))
    out = state.select("id_obs", F.timestamp_micros(-F.col("_last.t")).alias("last_modified_at"),
                       F.col("_last.k").alias("last_kind"), F.size("_changes").cast("bigint").alias("n_changes"),
                       "first_reported_at")
    writer = out.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_versioned_sink(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_changes_result(spark: SparkSession, sink: str) -> DataFrame:
    """Newest version of every record's row in the sink."""
    rows = spark.read.parquet(sink)
    newest = rows.groupBy("id_obs").agg(F.max_by(F.struct("last_modified_at", "last_kind", "n_changes",
                                                          "first_reported_at"), "batch_id").alias("_v"))
    return newest.select("id_obs", "_v.last_modified_at", "_v.last_kind", "_v.n_changes", "_v.first_reported_at")


def start_change_dedup(feed: DataFrame, sink: str, checkpoint: str, watermark: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain one row per distinct change (id_obs, modified_at, change_kind) with its first report.

    By default no change is ever dropped for lateness, whatever order the
    feed arrives in.  A ``watermark`` on the change time (longer than the
    longest delivery delay) lets the state store forget old changes when the
    feed is known to arrive in order.
    """
    if watermark is not None:
        feed = feed.withWatermark("modified_at", watermark)
    state = feed.groupBy("id_obs", "modified_at", "change_kind").agg(F.min("reported_at").alias("first_reported_at"))
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_versioned_sink(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_changes_result(spark: SparkSession, sink: str) -> DataFrame:
    """Per UTC day of change: changes, distinct records, and changes reported over a day late."""
    rows = spark.read.parquet(sink)
    changes = rows.groupBy("id_obs", "modified_at", "change_kind").agg(
        F.min("first_reported_at").alias("first_reported_at"))
    late = F.col("first_reported_at") > F.col("modified_at") + F.expr(LATE_AFTER)
    return changes.groupBy(F.to_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.countDistinct("id_obs").alias("n_ids"),
        F.count(F.when(late, F.lit(1))).alias("n_late"))
