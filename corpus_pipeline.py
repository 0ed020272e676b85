"""From raw documents to a training corpus in token files.

Each stage takes all documents that the one before it kept and returns documents;
the last one writes the token files and describes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from occuspark.llm import decontaminate, mixing, ngram_join, quality, queries, token_files
from occuspark.session import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the limits or stand far outside their source."""
    return quality.keep_good(docs)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_leaks(docs, queries.read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share."""
    return mixing.write_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token files."""
    return token_files.token_report(docs, queries.tokenizer_path())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_text),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of an input folder; each result is written and read again."""
    work = new_work_dir(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
