"""Ready-made queries over an input folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from occuspark.llm import (
    decontaminate,
    extract,
    merkle,
    mixing,
    ngram_join,
    quality,
    seed_extend,
    suffix_dedup,
    token_counts,
    warc,
    whitening,
)
from occuspark.llm import token_files as token_output


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and keep-or-reject verdict of every document."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the similarity."""
    return decontaminate.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weight takes from every document."""
    return mixing.mixing_report(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token files and read back: position, length and checksum of each."""
    return token_output.token_report(read_table(spark, folder, "documents"), tokenizer_path())


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC files and read back: size, digest and kind of each record."""
    return warc.archive_report(read_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract.extract_pages(read_table(spark, folder, "pages"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document has."""
    return suffix_dedup.dedup_bytes(read_table(spark, folder, "documents")).drop("spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has."""
    return seed_extend.dedup_words(read_table(spark, folder, "documents")).drop("spans")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by word 3-grams with a similarity of 0.9 or more."""
    return ngram_join.link_documents(read_table(spark, folder, "documents")).drop("text_hash")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest, proof and check of every document against one digest for the corpus."""
    return merkle.tamper_report(read_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under the lower-case word tokenizer."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened principal components of every embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
