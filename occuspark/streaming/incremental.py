"""Continuous import of new field records into one dataset.

Each micro-batch of new records is mapped by the same rules as the batch
load and appended as facts and ledger rows.  A batch writes to its own
partition (batch id), and the highest key it used to a small high-water
table, so a batch replayed after a restart rewrites exactly what it wrote
before: same keys, same minted ids, nothing lost or repeated.  Ids already
in the dataset's ledger are reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from occuspark.functions.identifiers import run_salt
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.ledger import ledger_from_facts
from occuspark.plans.observations import build_facts
from occuspark.profile import ImportProfile
from occuspark.sources import schemas
from occuspark.sources.store import path_exists
from occuspark.sources.tables import SourceTables


def read_record_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schemas.OBSERVATIONS).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing)


def _start_key(spark: SparkSession, marks: str, batch_id: int) -> int:
    """Highest key written by earlier batches (0 before the first one)."""
    if not path_exists(spark, marks):
        return 0
    df = spark.read.schema("high bigint, batch_id long").parquet(marks)
    top = df.filter(F.col("batch_id") < batch_id).agg(F.max("high")).first()[0]
    return int(top or 0)


def start_incremental_import(records: DataFrame, reference: SourceTables, ledger: DataFrame, sink: str,
                             checkpoint: str, profile: ImportProfile, available_now: bool = True) -> StreamingQuery:
    """Load every micro-batch of records into ``sink``/facts and ``sink``/ledger."""
    salt = run_salt(profile.dataset_id, profile.run_ts.isoformat(), "stream")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = _start_key(spark, f"{sink}/marks", batch_id)
        # Only the batch's own ledger rows take part: the ledger is semi-joined
        # to the batch's source ids (a size-checked broadcast of the batch keys).
        ids = bounded_broadcast(batch.select(F.col("id_obs").cast("string").alias("_batch_origin")).distinct())
        scoped = ledger.join(ids, ledger["identifiant_origine"] == ids["_batch_origin"], "left_semi")
        facts = build_facts(reference, profile, start=start, obs=batch, ledger=scoped, salt=salt)
        path = f"{sink}/facts/batch_id={batch_id}"
        facts.write.mode("overwrite").parquet(path)
        written = spark.read.schema(schemas.FACTS).parquet(path)
        ledger_from_facts(written, profile.dataset_id).write.mode("overwrite") \
            .parquet(f"{sink}/ledger/batch_id={batch_id}")
        high = written.agg(F.max("cle_obs")).first()[0]
        spark.createDataFrame([(int(high if high is not None else start),)], "high bigint") \
            .write.mode("overwrite").parquet(f"{sink}/marks/batch_id={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_ledger(spark: SparkSession, sink: str, dataset_id: str) -> DataFrame:
    """The dataset's ledger rows written by the stream so far."""
    schema = T.StructType(schemas.LEDGER.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{sink}/ledger") \
        .filter(F.col("jdd_id") == F.lit(dataset_id)).drop("batch_id")
