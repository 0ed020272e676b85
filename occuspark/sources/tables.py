"""Typed readers for an input folder of Parquet tables (one file or folder per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuspark.session import apply_settings
from occuspark.sources import schemas


# Input tables are read-only for the life of a session: their file schema and
# row count are looked up once per session and path.
_FILE_SCHEMAS: dict[tuple[str, str], object] = {}
_ROW_COUNTS: dict[tuple[str, str], int] = {}


def _session_key(spark: SparkSession, path: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its declared schema.

    The declared schema is applied with casts after the scan, so the Parquet
    reader still prunes columns and pushes filters, and a source that stores a
    narrower type (INT for a BIGINT id, for example) is widened.
    """
    path = f"{root}/{name}.parquet"
    key = _session_key(spark, path)
    if key in _FILE_SCHEMAS:
        df = spark.read.schema(_FILE_SCHEMAS[key]).parquet(path)
    else:
        df = spark.read.parquet(path)
        _FILE_SCHEMAS[key] = df.schema
    declared = schemas.SOURCE_SCHEMAS.get(name)
    if declared is None:
        return df
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in declared.fields])


# Columns that a spatial database hands over as text: shapes as WKT, times of day as HH:MM:SS.
REMOTE_TEXT = {"geometrie": "ST_AsText(geometrie)", "heure_obs": "CAST(heure_obs AS text)"}


def remote_query(table: str, name: str) -> str:
    """The subquery that asks a remote ``table`` for the declared columns of ``name``, in their declared form."""
    columns = [f"{REMOTE_TEXT[f.name]} AS {f.name}" if f.name in REMOTE_TEXT else f.name
               for f in schemas.SOURCE_SCHEMAS[name].fields]
    return f"(SELECT {', '.join(columns)} FROM {table}) src"


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """Read a remote table over JDBC under the declared schema of ``name``.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel; only the declared
    columns are requested, so undeclared (secret or contact) columns never
    leave the source database.
    """
    declared = schemas.SOURCE_SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", remote_query(table, name))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound) \
            .option("upperBound", upper_bound).option("numPartitions", num_partitions)
    df = reader.load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


# Tables that grow with the data volume; their scans are spread over the
# cluster's cores when the files give fewer splits than there are cores.
GROWING_TABLES = {"field_observations", "observers", "person_registry", "id_ledger", "modified_observations",
                  "previous_publication"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the session's parallelism.

    A large input arrives in many files or row groups and is left alone; a
    small one stored as a single row group would otherwise run every step
    before the first shuffle in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


class SourceTables:
    """Lazy access to the tables of one input folder.

    Opening the tables applies the package's session settings (UTC clock,
    adaptive execution), which the day and run-time rules rely on.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_settings(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def rows(self, name: str) -> int:
        """Row count of a table, counted once per session (an upper bound for its projections)."""
        key = _session_key(self.spark, f"{self.root}/{name}.parquet")
        if key not in _ROW_COUNTS:
            _ROW_COUNTS[key] = read_table(self.spark, self.root, name).count()
        return _ROW_COUNTS[key]

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        return spread(df) if name in GROWING_TABLES else df

    @cached_property
    def observations(self) -> DataFrame:
        return self.table("field_observations")

    @cached_property
    def people(self) -> DataFrame:
        return self.table("observers")

    @cached_property
    def organisations(self) -> DataFrame:
        return self.table("structures")

    @cached_property
    def places(self) -> DataFrame:
        return self.table("place_names")

    @cached_property
    def taxa(self) -> DataFrame:
        return self.table("taxa")

    @cached_property
    def taxon_status(self) -> DataFrame:
        return self.table("taxon_status")

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @cached_property
    def datasets(self) -> DataFrame:
        return self.table("datasets")

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("person_registry")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("id_ledger")

    @cached_property
    def change_feed(self) -> DataFrame:
        return self.table("modified_observations")
