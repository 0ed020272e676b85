"""Benchmark decontamination: find documents that contain a benchmark item, changed or not.

1. Benchmark items are split into shingles of five words.  A document position
   whose shingle belongs to an item fixes where the item would start there, and
   the window of the item's length from that start is a suspect.  A passage with
   similarity 0.8 or more shares most shingles with the item, so its aligned
   window is always among the suspects.
2. Each suspect window and each item gets a 64-bit SimHash of its shingles.
   Fingerprints are cut into ``RADIUS + 1`` blocks: two within ``RADIUS`` bits
   agree in at least one block, so joining on blocks finds every such pair.
3. Each candidate pair is checked with the exact weighted Jaccard similarity of
   the two shingle bags.

Built-in functions only.  Documents are never shuffled whole; the benchmark is
broadcast only when its shingles are few enough, else the join is a shuffle.

Defined results for odd input: null and empty texts contain nothing and items of
fewer than five words are one shingle of all their words; null items match
nothing; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuspark.llm.text import bind, text_or_empty, words
from occuspark.operators.joins import bounded_broadcast
from occuspark.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
# Two bags of shingles with similarity 0.8 differ in about a ninth of their
# votes on each side; 24 of 64 bits is beyond what that flips in short items.
RADIUS = 24
MAX_BROADCAST_ROWS = 500_000  # more suspects or shingles than this are joined by a shuffle


def _shingles(codes: Column) -> Column:
    """Hash of each run of ``SHINGLE`` word codes, in order; shorter lists are one shingle."""
    return F.when(F.size(codes) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(codes) - SHINGLE),
        lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(SHINGLE)]))) \
        .when(F.size(codes) > 0, F.array(F.xxhash64(codes))).otherwise(F.array().cast("array<bigint>"))


def shingles(text: Column) -> Column:
    return bind(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)), _shingles)


def simhash(bag: Column) -> Column:
    """64-bit SimHash: each bit is the majority vote of the shingles' bits.

    Votes are counted four bits at a time, in the 16-bit lanes of a long, which
    holds for windows of up to 65,535 shingles.
    """
    lanes = F.lit(0x0001000100010001)
    total = F.lit(0).cast("bigint")
    for b in range(16):
        votes = F.aggregate(F.transform(bag, lambda h: F.shiftrightunsigned(h, b).bitwiseAND(lanes)),
                            F.lit(0).cast("bigint"), lambda n, bits: n + bits)
        total = total.bitwiseOR(bind(votes, lambda v: _majority(v, F.size(bag), b)))
    return total


def _majority(votes: Column, n: Column, b: int) -> Column:
    bits = F.lit(0).cast("bigint")
    for lane in range(0, 64, 16):
        count = F.shiftrightunsigned(votes, lane).bitwiseAND(F.lit(0xFFFF))
        one = (1 << (lane + b)) - (1 << 64 if lane + b == 63 else 0)
        bits = bits.bitwiseOR(F.when(count * 2 > n, F.lit(one).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return bits


def _blocks(fingerprint: Column) -> Column:
    """The ``RADIUS + 1`` blocks of a fingerprint, each with its number."""
    n = RADIUS + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return F.array(*[F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) * n + i
                     for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))])


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two bags of shingles."""
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(
        F.size(F.filter(a, lambda y: y == x)), F.size(F.filter(b, lambda y: y == x))))
    return bind(shared, lambda s: s / (F.size(a) + F.size(b) - s))


def leaked_items(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, start, similarity``: the best window of each document for each item it contains."""
    return _leaks(documents, benchmark, similarity).drop("_text")


def _leaks(documents: DataFrame, benchmark: DataFrame, similarity: float) -> DataFrame:
    items = cut_lineage(benchmark.filter("text is not null and item_id is not null")
                        .select("item_id", shingles(F.col("text")).alias("item_bag"))
                        .filter(F.size("item_bag") > 0).distinct()
                        .withColumn("length", F.size("item_bag"))
                        .withColumn("item_blocks", bind(simhash(F.col("item_bag")), _blocks)))
    marks = cut_lineage(items.select("length", F.posexplode("item_bag").alias("at", "mark")).distinct())

    # where windows as long as an item would start, from each shared shingle
    key = [F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("_text")]
    hits = documents.select(*key, F.posexplode(shingles(text_or_empty())).alias("pos", "code")) \
        .join(bounded_broadcast(marks, MAX_BROADCAST_ROWS), F.col("code") == F.col("mark"))
    suspects = cut_lineage(hits.groupBy("doc_id", "_text").agg(F.collect_set(F.struct(
        F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "length")).alias("places"))
        .withColumnsRenamed({"doc_id": "s_id", "_text": "s_text"}))

    # only the suspect documents are split into shingles again
    bags = documents.select(*key, text_or_empty().alias("_whole")) \
        .join(bounded_broadcast(suspects, MAX_BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("s_id"))
              & (F.col("_text") == F.col("s_text"))).dropDuplicates(["doc_id", "_text"])
    windows = bags.select("doc_id", "_text", F.explode(bind(shingles(F.col("_whole")), lambda bag: F.transform(
        F.col("places"), lambda p: F.struct(p["start"].alias("start"), p["length"].alias("w_length"),
                                            F.slice(bag, p["start"] + 1, p["length"]).alias("bag"))))).alias("w")) \
        .select("doc_id", "_text", "w.*")
    blocks = items.select("item_id", "item_bag", "length", F.explode("item_blocks").alias("item_block"))
    candidates = windows.withColumn("block", F.explode(bind(simhash(F.col("bag")), _blocks))) \
        .join(bounded_broadcast(blocks, MAX_BROADCAST_ROWS), (F.col("w_length") == F.col("length"))
              & (F.col("block") == F.col("item_block"))) \
        .dropDuplicates(["doc_id", "_text", "start", "item_id", "w_length"])
    return candidates.select("doc_id", "_text", "item_id", "start", _similarity(F.col("bag"), F.col("item_bag")).alias("sim")) \
        .filter(F.col("sim") >= similarity).groupBy("doc_id", "_text", "item_id") \
        .agg(F.max_by("start", F.struct("sim", -F.col("start"))).alias("start"), F.max("sim").alias("similarity"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that contain no benchmark item, with their columns."""
    leaks = cut_lineage(_leaks(documents, benchmark, similarity).select(
        F.col("doc_id").alias("_l_id"), F.col("_text").alias("_l_text")).distinct())
    return documents.join(bounded_broadcast(leaks, MAX_BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("_l_id"))
                          & (F.xxhash64(text_or_empty()) == F.col("_l_text")), "left_anti")
