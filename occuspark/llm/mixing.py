"""Mix sources to target weights: exact block quotas, split among output shards.

1. Targets: the sources share the corpus's size by weight, but none may exceed
   ``MAX_PASSES`` times its own size; the excess goes to the others by weight.
2. Each source's documents are dealt into blocks of about ``block_size`` by a
   hash, so a block is a random sample of its source.  A source takes whole
   passes over all its blocks, then a last partial pass over blocks in random
   order; documents of the block where the target is reached are taken one by
   one.  These block counts are the source's exact quota.
3. The taken blocks are split among output shards by a binary tree.  At each
   node a random half of the node's blocks goes left and the rest right, so the
   per-source counts of a child are a multivariate hypergeometric draw from its
   parent's quota.  All levels follow from one random order of the blocks: a
   node is an interval of that order and its children are the two halves.
4. A shard is written in random order of its documents.

All randomness is a hash of ids and a seed: reruns and retried tasks agree.
Built-in functions only.  Rows of a source are spread over its blocks, so no
task holds a whole source.

Defined results for odd input: a null text has size 0; documents of size 0 are
taken as often as their block; null sources form the last source; rows that
repeat an id are documents of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occuspark.llm.text import text_or_empty, word_count
from occuspark.operators.joins import bounded_broadcast
from occuspark.session import cut_lineage, new_work_dir

WEIGHTS = (5.0, 2.0, 1.0)  # repeating, over the sources in code-point order, null last
MAX_PASSES = 3
BLOCK_SIZE = 200_000       # words in a block
SHARD_BLOCKS = 64          # blocks in an output shard, at most


def _chance(seed: int, *columns: Column) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _block(seed: int) -> Column:
    """The block of a document among those of its source."""
    return F.pmod(_chance(seed, F.col("_id"), F.col("_text")), F.col("_n_blocks"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Target of each source from ``source, source_size`` (one row per source).

    Sources are filled in ascending order of capacity per weight.  With those
    before it full, a source is full too when its fair share of what is left
    reaches its capacity; all later ones share the rest by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (
        (F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))) \
        .withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # the first source that does not fill up sets the level of all later ones
    open_level = F.first(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")), ignorenulls=True) \
        .over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return weighted.withColumn("level", level).withColumn("open_level", open_level).select(
        "source", "source_size", F.least(F.col("cap"), F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap")))
        .alias("target"))


def plan_mix(documents: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS,
             block_size: int = BLOCK_SIZE, shard_blocks: int = SHARD_BLOCKS, carry: DataFrame | None = None) -> DataFrame:
    """How often the mix takes each document: ``_id, _source, size, source_size, target, passes, block``.

    Also its source's ``n_blocks`` and whether its block is ``cut``, so that not all its documents are taken equally often.
    """
    rows = documents.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                            word_count(text_or_empty()).alias("size"),
                            F.xxhash64(text_or_empty()).alias("_text"))
    rows = cut_lineage(rows)
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights).withColumn(
        "n_blocks", F.greatest(F.ceil(F.col("source_size") / block_size), F.lit(1))))
    per_source = bounded_broadcast(targets)
    dealt = rows.join(per_source, F.col("_source").eqNullSafe(F.col("source"))).drop("source").withColumn(
        "_n_blocks", F.col("n_blocks")).withColumn("block", _block(seed)).drop("_n_blocks")

    blocks = dealt.groupBy("_source", "block").agg(
        F.sum("size").alias("block_words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    permuted = Window.partitionBy("_source").orderBy(_chance(seed + 1, F.col("_source"), F.col("block")), "block")
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    quota = blocks.withColumn("whole", whole).withColumn(
        "left_over", F.col("target") - F.col("whole") * F.col("source_size")
        - (F.sum("block_words").over(permuted) - F.col("block_words"))) \
        .select(F.col("_source").alias("b_source"), F.col("block").alias("b_block"), "whole", "left_over", "block_words")
    quota = cut_lineage(quota)
    in_block = Window.partitionBy("_source", "block").orderBy(_chance(seed + 2, F.col("_id"), F.col("_text")), "_id", "_text")
    joined = dealt.join(bounded_broadcast(quota), F.col("_source").eqNullSafe(F.col("b_source"))
                        & (F.col("block") == F.col("b_block")))
    # the block in which the target is reached is the only one that is split
    partial = (F.col("left_over") > 0) & (F.col("left_over") < F.col("block_words"))
    joined = joined.withColumn("cut", partial)
    whole_blocks = joined.filter(~F.col("cut")).withColumn(
        "passes", F.col("whole") + F.when(F.col("left_over") >= F.greatest(F.col("block_words"), F.lit(1)), 1).otherwise(0))
    split = joined.filter("cut").withColumn("reach", F.sum("size").over(in_block) - F.col("size") / 2) \
        .withColumn("passes", F.col("whole") + F.when(F.col("reach") <= F.col("left_over"), 1).otherwise(0)).drop("reach")
    return whole_blocks.unionByName(split).select(
        "_id", "_source", "_text", "size", "source_size", "target", F.col("passes").cast("bigint").alias("passes"), "block", "n_blocks", "cut")


def shard_quotas(mix: DataFrame, seed: int = 7, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Output shard of each taken block: ``q_source, q_block, q_pass, shard``.

    Every pass over a block is one ticket.  Tickets are put in random order and
    halved until a node holds at most ``shard_blocks`` of them.  The order is
    counted through hash ranges, never in one sorted task.
    """
    tickets = cut_lineage(mix.groupBy("_source", "block").agg(F.max("passes").alias("n")).filter(F.col("n") > 0).select(
        F.col("_source").alias("q_source"), F.col("block").alias("q_block"),
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("q_pass")).withColumn(
        "_key", _chance(seed + 3, F.col("q_source"), F.col("q_block"), F.col("q_pass"))))
    total = tickets.count()
    levels = max(0, math.ceil(math.log2(max(total, 1) / shard_blocks)))
    ranges = tickets.withColumn("_range", F.shiftrightunsigned("_key", 52))  # 4,096 ranges of equal chance
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(F.col("_range").alias("_r"), (
        F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy("_range").orderBy("_key", "q_source", "q_block", "q_pass")) - 1
    ranked = ranges.join(F.broadcast(offsets), F.col("_range") == F.col("_r")).withColumn("_rank", rank)
    # rank r of n lies in leaf floor(r * leaves / n): the interval halved ``levels`` times
    return ranked.select("q_source", "q_block", "q_pass",
                         F.floor(F.col("_rank") * F.lit(2 ** levels) / F.lit(max(total, 1))).cast("int").alias("shard"))


def mixing_report(documents: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the written mix has of it."""
    spark = documents.sparkSession
    mix = plan_mix(documents)
    path = new_work_dir(spark, "mix")
    _deal(documents, mix).write.parquet(path)
    written = spark.read.parquet(path).select(F.col("doc_id").alias("w_id"), F.xxhash64(text_or_empty()).alias("w_text"),
                                              F.col("source").alias("w_source"), word_count(text_or_empty()).alias("words")) \
        .groupBy("w_id", "w_text", "w_source").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("times"))
    # rows given several times are written equally often
    copies = F.count(F.lit(1)).over(Window.partitionBy("_id", "_text", "_source"))
    share = lambda name: F.coalesce((F.col(name) / F.col("copies")).cast("bigint"), F.lit(0).cast("bigint"))
    return mix.withColumn("copies", copies).join(
        written, F.col("_id").eqNullSafe(F.col("w_id")) & (F.col("_text") == F.col("w_text"))
        & F.col("_source").eqNullSafe(F.col("w_source")), "left").select(
        F.col("_id").alias("doc_id"), "size", "source_size", "target", share("words").alias("taken"), share("times").alias("passes"))


def write_order(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: documents repeated as often as taken, dealt to shards and shuffled within them."""
    return _deal(documents, plan_mix(documents, seed), seed)


def _deal(documents: DataFrame, mix: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of a planned mix, in the order of its shards.

    A document's block follows from its id, text and source, so its places come from the
    table of blocks; only documents of cut blocks are looked up one by one.  Texts move once.
    """
    places = cut_lineage(shard_quotas(mix, seed).groupBy("q_source", "q_block").agg(
        F.collect_list(F.struct(F.col("q_pass").alias("pass"), "shard")).alias("_places")))
    sources = cut_lineage(mix.groupBy(F.col("_source").alias("n_source")).agg(F.first("n_blocks").alias("_n_blocks")))
    single = cut_lineage(mix.filter("cut").groupBy(F.col("_id").alias("s_id"), F.col("_text").alias("s_text"), F.col("_source").alias("s_source"))
                         .agg(F.max("passes").alias("_passes")))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    rows = documents.select(row, F.col("doc_id").alias("_id"), F.xxhash64(text_or_empty()).alias("_text"), F.col("source").alias("_source")) \
        .join(bounded_broadcast(sources), F.col("_source").eqNullSafe(F.col("n_source"))) \
        .withColumn("_block", _block(seed)) \
        .join(bounded_broadcast(places), F.col("_source").eqNullSafe(F.col("q_source")) & (F.col("_block") == F.col("q_block"))) \
        .join(bounded_broadcast(single), F.col("_id").eqNullSafe(F.col("s_id")) & (F.col("_text") == F.col("s_text"))
              & F.col("_source").eqNullSafe(F.col("s_source")), "left") \
        .select("_row", F.explode(F.filter("_places", lambda p: F.col("_passes").isNull() | (p["pass"] <= F.col("_passes")))).alias("_place"))
    order = _chance(seed + 4, F.col("_row"), F.col("_place"))
    return rows.repartition(F.col("_place.shard")).sortWithinPartitions("_place.shard", order).select("_row.*")
