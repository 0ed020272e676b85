"""The import's persistent tables: Parquet folders under one root, partitioned by dataset.

Replacing a dataset overwrites exactly its partition folder, so every other
dataset's rows stay byte-for-byte untouched.  Within a dataset, tables about
records are cut into parts of consecutive source ids, so that an update of a
few records rewrites only the parts that hold them.  Such updates, and every
replacement of ledger rows, are first written in full to a pending folder; a
store opened after a stop finishes them, whatever run comes next, so permanent
ids survive a stop in the middle of a write.  Appends go to a partition named
after the run that made them, so repeating a run rewrites its own rows
instead of adding them twice.  Rows a step computes from a table it is about
to replace are first written to the run's staging folder, which also lets a
stopped run resume from what it had already computed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occuspark.sources import schemas

REGISTRY_TABLE = "registry"
DATASETS_TABLE = "datasets"
LEDGER_TABLE = "ledger"
FACTS_TABLE = "facts"
CROSSWALK_TABLE = "crosswalk"
OBSERVER_LINKS_TABLE = "observer_links"
OBSERVATION_PEOPLE_TABLE = "observation_people"
SPATIAL_LINKS_TABLE = "spatial_links"
PUBLICATION_TABLE = "publication"
KEY_MARKS_TABLE = "key_marks"
ALIASES_TABLE = "merged_people"
SEED_BATCH = "seed"

PART = T.StructField("part", T.IntegerType())
# Files in a pending folder; Spark's readers skip names with a leading underscore.
PLAN, PUBLISHED = "_plan", "_published"

# Tables partitioned by dataset, with their row schema (partition column included).
DATASET_TABLES = {
    LEDGER_TABLE: schemas.LEDGER,
    FACTS_TABLE: schemas.FACTS,
    OBSERVATION_PEOPLE_TABLE: schemas.OBSERVATION_PEOPLE,
    SPATIAL_LINKS_TABLE: schemas.SPATIAL_LINKS,
    PUBLICATION_TABLE: schemas.PUBLICATION,
    KEY_MARKS_TABLE: schemas.KEY_MARKS,
}
# Tables with rows of single records, cut into parts by source id.
RECORD_TABLES = (LEDGER_TABLE, FACTS_TABLE, OBSERVATION_PEOPLE_TABLE, SPATIAL_LINKS_TABLE, PUBLICATION_TABLE)
IDS_PER_PART = 1_000_000
# Tables made of append batches, partitioned by the batch that wrote them.
BATCH_TABLES = {REGISTRY_TABLE: schemas.REGISTRY, DATASETS_TABLE: schemas.DATASETS}


# Characters that Spark's partition writer percent-encodes in folder names; all
# others, spaces and accented letters included, stand as they are.
ESCAPED = set("\"#%'*/:=?\\\x7f{[]^") | {chr(c) for c in range(1, 32)}


def partition_value(value: str) -> str:
    """A partition value as Spark's own partition writer names its folder."""
    return "".join(f"%{ord(c):02X}" if c in ESCAPED else c for c in value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def part_of(origin: Column) -> Column:
    """The part that holds a record, from its source id as text; other texts share one part."""
    return F.coalesce(F.floor(origin.try_cast("bigint") / IDS_PER_PART), F.lit(-1)).cast("int")


class Store:
    """Parquet tables of one import installation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---------------------------------------------------------------- paths
    def path(self, *names: str) -> str:
        return "/".join([self.root, *names])

    def exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def is_complete(self, path: str) -> bool:
        """A folder whose write job committed (Spark leaves ``_SUCCESS`` last)."""
        return self.exists(f"{path}/_SUCCESS")

    def _file_system(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self, path: str) -> list[str]:
        p, fs = self._file_system(path)
        return [status.getPath().toString() for status in fs.listStatus(p)] if fs.exists(p) else []

    def _write_text(self, path: str, text: str) -> None:
        p, fs = self._file_system(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()

    def _read_text(self, path: str) -> str:
        p, fs = self._file_system(path)
        source = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def write_note(self, folder: str, text: str) -> None:
        """Leave a text in a folder, beside its tables."""
        self._write_text(self.path(folder, "_note"), text)

    def read_note(self, folder: str) -> str | None:
        path = self.path(folder, "_note")
        return self._read_text(path) if self.exists(path) else None

    # ---------------------------------------------------------------- reads
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.path(name)
        if schema is None:
            schema = DATASET_TABLES.get(name) or BATCH_TABLES.get(name)
        if schema is not None and name in BATCH_TABLES:
            schema = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
        if not self.exists(path):
            if schema is None:
                raise FileNotFoundError(path)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        return df.select([f.name for f in schema.fields]) if schema is not None else df

    def registry(self, excluding_batch: str | None = None) -> DataFrame:
        return self._batches(REGISTRY_TABLE, excluding_batch)

    def datasets(self, excluding_batch: str | None = None) -> DataFrame:
        return self._batches(DATASETS_TABLE, excluding_batch)

    def aliases(self) -> DataFrame:
        """Registry people that were merged into another one, and the one that was kept."""
        return self.read(ALIASES_TABLE, schemas.ALIASES)

    def _batches(self, name: str, excluding_batch: str | None) -> DataFrame:
        df = self.read(name)
        if excluding_batch is not None:
            df = df.filter(F.col("batch") != F.lit(excluding_batch))
        return df.drop("batch")

    # --------------------------------------------------------------- writes
    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a whole table (snapshots, crosswalk, link tables)."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_partition(self, df: DataFrame, name: str, column: str, value: str, in_order: bool = False) -> None:
        """Replace one partition with ``df`` (its rows must all carry ``value``).

        Rows of record tables are brought together by part, unless they come
        ``in_order`` of their source ids and so lie together already.
        """
        self._write(df.drop(column), name, self.path(name, f"{column}={partition_value(value)}"), in_order)

    def _write(self, df: DataFrame, name: str, target: str, in_order: bool, only_parts: bool = False) -> None:
        writer = df.write
        if name in RECORD_TABLES:
            df = df.withColumn("part", part_of(F.col("identifiant_origine")))
            writer = (df if in_order else df.hint("rebalance", F.col("part"))).write.partitionBy("part")
        if only_parts:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(target)

    def parts(self, name: str, dataset_id: str, parts: list[int]) -> DataFrame:
        """Rows of some parts of a dataset; other parts are not read."""
        path = self.path(name)
        if not self.exists(path):
            return self.spark.createDataFrame([], DATASET_TABLES[name])
        return self.spark.read.schema(T.StructType(DATASET_TABLES[name].fields + [PART])).parquet(path) \
            .filter((F.col("jdd_id") == F.lit(dataset_id)) & F.col("part").isin(parts)).drop("part")

    def publish(self, df: DataFrame, name: str, dataset_id: str, parts: list[int] | None = None,
                in_order: bool = False) -> None:
        """Replace a dataset's rows, or those of some ``parts``, by ``df`` so that a stop loses none.

        ``df`` may be computed from the rows that it replaces.
        """
        pending = self.path("pending", name, partition_value(dataset_id))
        self._write(df.drop("jdd_id"), name, pending, in_order)
        emptied = []
        if parts is not None:
            filled = self._pending(name, pending).select("part").distinct().collect()
            emptied = sorted(set(parts) - {row["part"] for row in filled})
        self._write_text(f"{pending}/{PLAN}", json.dumps({"dataset": dataset_id, "parts": parts is not None, "emptied": emptied}))
        self._finish(name, pending)

    def _pending(self, name: str, pending: str) -> DataFrame:
        fields = [f for f in DATASET_TABLES[name].fields if f.name != "jdd_id"]
        return self.spark.read.schema(T.StructType(fields + [PART])).parquet(pending)

    def _finish(self, name: str, pending: str) -> None:
        plan = json.loads(self._read_text(f"{pending}/{PLAN}"))
        target = self.path(name, f"jdd_id={partition_value(plan['dataset'])}")
        rows = self._pending(name, pending).drop("part")
        self._write(rows, name, target, in_order=True, only_parts=plan["parts"])
        for part in plan["emptied"]:
            rows.limit(0).write.mode("overwrite").parquet(f"{target}/part={part}")
        self._write_text(f"{pending}/{PUBLISHED}", "")

    def recover(self) -> None:
        """Finish the replacements that a stopped run had fully written but not published."""
        for name in RECORD_TABLES:
            for pending in self._folders(self.path("pending", name)):
                if self.exists(f"{pending}/{PLAN}") and not self.exists(f"{pending}/{PUBLISHED}"):
                    self._finish(name, pending)

    def seed(self, ledger: DataFrame, registry: DataFrame, datasets: DataFrame) -> None:
        """Load the state left by earlier runs, once, into an empty store."""
        # a folder without its completion mark is a copy that was stopped: write it again
        if not self.is_complete(self.path(LEDGER_TABLE)):
            ledger.select([f.name for f in schemas.LEDGER.fields]).withColumn("part", part_of(F.col("identifiant_origine"))) \
                .hint("rebalance", F.col("jdd_id"), F.col("part")) \
                .write.mode("overwrite").partitionBy("jdd_id", "part").parquet(self.path(LEDGER_TABLE))
        for name, df in ((REGISTRY_TABLE, registry), (DATASETS_TABLE, datasets)):
            if not self.is_complete(self.path(name, f"batch={SEED_BATCH}")):
                df.write.mode("overwrite").parquet(self.path(name, f"batch={SEED_BATCH}"))

    def staging(self, run_id: str, name: str) -> str:
        return self.path("staging", partition_value(run_id), name)

    def is_done(self, run_id: str, step: str) -> bool:
        """Whether a run that was stopped had finished a step."""
        return self.exists(self.staging(run_id, f"{step}.done"))

    def mark_done(self, run_id: str, step: str) -> None:
        self._write_text(self.staging(run_id, f"{step}.done"), "")

    def remove_staging(self, run_id: str) -> None:
        """Delete the staging folder this run created, once its results are published."""
        p, fs = self._file_system(self.path("staging", partition_value(run_id)))
        if fs.exists(p):
            fs.delete(p, True)
