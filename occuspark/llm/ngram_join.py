"""Similarity join of documents on their word n-grams, exact for a Jaccard threshold.

1. Documents with equal n-gram sets are one class, known by a hash of the set.
2. Blocks: the space of n-gram hashes is cut into segments, more of them than the
   n-grams in which two sets above the threshold can differ, so such sets hold the same
   n-grams in some segments.  Segments are put in one order, those with a rare n-gram
   first, and similar sets then agree on one among the first few of both: only these
   are compared.  Segments of nothing but passages that many documents quote come last
   and rarely bring two documents together.  Classes that agree on a segment, directly
   or through others, form a block.
   How rare an n-gram is comes from counts over all documents in ``BUCKETS`` hashed
   buckets.  Any order gives the same links.
3. In a block, the incidence matrix of classes by n-grams is multiplied with its
   transpose, some rows at a time, adding up overlap counts.  Pairs whose count is
   below the bound that follows from their sizes are discarded.  Only links that
   join two groups are kept, so a block of near copies gives as many links as it
   has members, not all pairs.  Rows already linked leave the matrix.
4. Blocks with more than ``TILE`` classes are cut into tiles, and each pair of
   tiles is a task: memory stays bounded and no pair is lost.

Defined results for odd input: a text without words has an empty set and links with
nothing; one with fewer words than an n-gram has its whole sequence as the only one;
repeated rows are one class; the smallest id ignores nulls; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.llm.components import components, smallest_reachable
from occuspark.llm.text import text_or_empty
from occuspark.llm.windows import group_count, mixed, pack, run_hashes, spread, unpack
from occuspark.session import cut_lineage

WORDS = 3
PERCENT = 90   # least Jaccard similarity of a link
TILE = 1_500   # classes multiplied at once, on each side
ROWS = 32      # rows of the product computed at once
GROUP_BYTES = 8_000_000   # of text, whose segments are compared in one task
SLICE_BYTES = 4_000_000   # of text, split into n-grams at once
PART_BYTES = 6            # sent of each segment's hash; equal ones by chance only add a candidate
SPARE = 1.3               # segments for each difference that similar sets can have
BUCKETS = 1 << 24         # n-gram counts, one byte each when broadcast
CHUNK = 1 << 16           # buckets summed together
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
FOLDED = np.arange(256) + 32 * ((np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z")))
BYTE_CODES = mixed((FOLDED + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
BASE = np.uint64(0x5851F42D4C957F2D)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, whatever the case of A to Z, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = ~SPACES[data]
    begin = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    sizes = np.diff(np.searchsorted(begin, np.cumsum([0, *[len(t) + 1 for t in texts]])))
    if not len(begin):
        return np.empty(0, np.uint64), sizes
    lengths = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1 - begin
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.r_[np.uint64(1), np.full(int(lengths.max()) - 1, BASE)])
    codes = BYTE_CODES[data[inside]] * powers[spread(np.zeros(len(lengths), np.int64), lengths)]
    return mixed(np.add.reduceat(codes, first) + lengths.astype(np.uint64)), sizes


def ngram_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each text's word n-grams, sorted; the size of each set; and a hash of each set."""
    words, sizes = word_hashes(texts)
    begin = np.cumsum(sizes) - sizes
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    first = np.cumsum(counts) - counts
    grams = np.empty(int(counts.sum()), np.uint64)
    for length in range(1, n + 1):  # texts shorter than an n-gram are one run of all their words
        own = sizes >= n if length == n else sizes == length
        if own.any():
            grams[spread(first[own], counts[own])] = run_hashes(words, length)[spread(begin[own], counts[own])] + np.uint64(length)
    for lo, hi in zip(first.tolist(), (first + counts).tolist()):
        grams[lo:hi].sort()
    owner = np.repeat(np.arange(len(texts)), counts)
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, sizes = grams[new], np.bincount(owner[new], minlength=len(texts))
    keys, some = np.zeros(len(texts), np.uint64), sizes > 0
    if some.any():
        keys[some] = mixed(np.add.reduceat(mixed(grams), (np.cumsum(sizes) - sizes)[some]) + sizes[some].astype(np.uint64))
    return grams, sizes, keys.view(np.int64)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows of bounded size with their texts as bytes."""
    for batch in batches:
        texts = [t.encode() for t in batch["text"]]
        ends = np.cumsum([len(t) for t in texts])
        cuts = np.r_[0, np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1, len(batch)]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield batch.iloc[lo:hi], texts[lo:hi]


def count_ngrams(documents: DataFrame, n: int) -> Broadcast:
    """How many documents have the n-grams of each bucket, as a logarithm in one byte; 0 and 1 stay as they are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(BUCKETS, np.uint32)
        for _, texts in _slices(batches):
            np.add.at(found, ngram_sets(texts, n)[0] % np.uint64(BUCKETS), np.uint32(1))
        used = np.flatnonzero(found.reshape(-1, CHUNK).any(axis=1))
        yield pd.DataFrame({"chunk": used, "counts": [pack(found[k * CHUNK:(k + 1) * CHUNK]) for k in used]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"]):
                total[chunk] = total.get(chunk, 0) + unpack(counts, ("u4",))[0].astype(np.int64)
        levels = [np.minimum(np.log2(np.maximum(t, 1)) * 6 + np.minimum(t, 1), 255).astype(np.uint8).tobytes() for t in total.values()]
        yield pd.DataFrame({"chunk": list(total), "counts": levels})

    schema = "chunk int, counts binary"
    levels = np.zeros(BUCKETS, np.uint8)
    for row in documents.select(text_or_empty().alias("text")).mapInPandas(count, schema) \
            .repartition(F.col("chunk")).mapInPandas(add, schema).collect():  # BUCKETS bytes in all
        levels[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.uint8)
    return documents.sparkSession.sparkContext.broadcast(levels)


def segments(grams: np.ndarray, sizes: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segments of each set of which similar sets share one, and the set that each belongs to.

    Sizes fall into bands, and similar sets into the same band or the next.  Sets of two
    neighbouring bands are cut alike, so each set is cut twice: with the band above its
    own and with the one below.  Sets of ``a`` and ``b`` n-grams above the threshold differ in at most
    ``(a + b) * (100 - percent) / (100 + percent)``, and each difference spoils one segment.  The first
    segment in the common order that both have intact has at most that many before it.
    """
    step = np.log(100 / percent) * 1.0001  # a little wider, so that rounding never parts similar sets by two bands
    band = np.floor(np.log(np.maximum(sizes, 1)) / step)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    places, weights, level = mixed(grams) >> np.uint64(20), mixed(grams ^ BASE), levels[grams % np.uint64(BUCKETS)]
    parts, owners = [], []
    for scheme in (band, band - 1):
        largest = np.floor(np.exp((scheme + 2) * step)) + 1
        count = np.where(sizes > 0, np.ceil(2 * largest * (100 - percent) / (100 + percent) * SPARE) + 1, 0).astype(np.int64)
        begin = np.cumsum(count) - count
        at = begin[owner] + (places % count[owner].astype(np.uint64)).astype(np.int64)
        held, rarest = np.zeros(int(count.sum()), np.uint64), np.full(int(count.sum()), 255, np.uint8)
        np.add.at(held, at, weights)
        np.minimum.at(rarest, at, level)
        number = spread(np.zeros(len(count), np.int64), count) + (np.repeat(scheme.astype(np.int64) + 1, count) << 40)
        order = (rarest.astype(np.uint64) << np.uint64(56)) | (mixed(held + mixed(number.astype(np.uint64) + BASE)) >> np.uint64(8))
        for lo, hi in zip(begin.tolist(), (begin + count).tolist()):
            order[lo:hi].sort()
        differ = (sizes + np.minimum(sizes * 100 // percent, largest.astype(np.int64))) * (100 - percent) // (100 + percent)
        wanted = np.minimum(differ + 1, count)
        first, whose = order[spread(begin, wanted)], np.repeat(np.arange(len(sizes)), wanted)
        shared = first >> np.uint64(56) > 1  # no other document has an n-gram that is alone in its bucket
        parts.append(mixed(first[shared]))
        owners.append(whose[shared])
    return np.concatenate(parts), np.concatenate(owners)


def link_tile(keys: np.ndarray, sizes: np.ndarray, grams: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the classes of one tile into groups.

    Classes are taken in turn as rows of the product.  A column linked to a row
    joins its group and waits to be a row itself; it leaves the matrix, so later
    rows are only multiplied with classes that have no group yet.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(grams, kind="stable")
    columns, members = grams[order], owner[order]
    begin = np.cumsum(sizes) - sizes
    free = np.ones(len(sizes), bool)
    links, waiting, n_gone, next_free = [], [], 0, 0
    while True:
        while not waiting and next_free < len(sizes):
            if free[next_free]:
                waiting.append(next_free)
                free[next_free] = False
            next_free += 1
        if not waiting or not free.any():
            return links
        rows, waiting = np.array(waiting[:ROWS]), waiting[ROWS:]
        wanted = grams[spread(begin[rows], sizes[rows])]
        row = np.repeat(np.arange(len(rows)), sizes[rows])
        lo, hi = np.searchsorted(columns, wanted, "left"), np.searchsorted(columns, wanted, "right")
        cells = np.repeat(row, hi - lo) * len(sizes) + members[spread(lo, hi - lo)]
        overlap = np.bincount(cells, minlength=len(rows) * len(sizes)).reshape(len(rows), -1)
        union = sizes[rows][:, None] + sizes[None, :] - overlap
        for r, c in zip(*np.nonzero((overlap * 100 >= percent * union) & free[None, :])):
            if free[c]:
                free[c] = False
                waiting.append(int(c))
                links.append((int(keys[rows[r]]), int(keys[c])))
                n_gone += 1
        if n_gone * 4 > len(sizes):  # drop the columns of grouped classes
            left = free[members]
            columns, members, n_gone = columns[left], members[left], 0


def _agreeing(parts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of classes that agree on parts: each class and the smallest one it meets; and the first row of each part."""
    order = np.lexsort((keys, parts))
    first = np.flatnonzero(np.r_[True, parts[order][1:] != parts[order][:-1]]) if len(order) else order
    smallest = np.repeat(keys[order][first], np.diff(first, append=len(order)))
    more = keys[order] != smallest
    return *smallest_reachable(keys[order][more], smallest[more]), order[first]


def _find_blocks(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per document, and rows ``key, other`` that tie classes agreeing on a segment.

    Segments travel as packed hashes, and classes of one batch that share one are tied
    before the shuffle and sent as one, so a segment in a third of all documents
    arrives once per batch.
    """
    groups = group_count(documents, GROUP_BYTES)
    counts = count_ngrams(documents, n)
    schema = "group int, doc_id string, text_hash bigint, key bigint, n_shingles bigint, other bigint, parts binary"

    def frame(size: int, **columns) -> pd.DataFrame:
        # no nulls among the numbers: pandas would read the hashes as floats
        blank = {"group": 0, "doc_id": None, "text_hash": 0, "key": 0, "n_shingles": -1, "other": 0, "parts": None}
        return pd.DataFrame(blank | columns, index=range(size))

    def ties(nodes: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
        own = nodes != labels
        return frame(int(own.sum()), group=nodes[own] % groups, key=nodes[own], other=labels[own])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, texts in _slices(batches):
            yield from send(some, *ngram_sets(texts, n))

    def send(some: pd.DataFrame, grams: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> Iterator[pd.DataFrame]:
        hashes = some["text_hash"].to_numpy()
        yield frame(len(some), group=hashes % groups, doc_id=some["doc_id"].to_numpy(), text_hash=hashes, key=keys, n_shingles=sizes)
        part, owner = segments(grams, sizes, counts.value, percent)
        if not len(part):
            return
        nodes, labels, first = _agreeing(part, keys[owner])
        yield ties(nodes, labels)
        part, owner = part[first], owner[first]
        group = (part % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((owner, group))
        edges = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1], True])
        blobs = []
        for lo, hi in zip(edges, edges[1:]):
            own = order[lo:hi]
            classes, count = np.unique(owner[own], return_counts=True)
            short = part[own].view(np.uint8).reshape(-1, 8)[:, 8 - PART_BYTES:]
            blobs.append(pack(keys[classes], count.astype("i4"), np.ascontiguousarray(short)))
        yield frame(len(blobs), group=group[order][edges[:-1]], parts=blobs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, parts = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for batch in batches:
            packed = batch["parts"].notna()
            yield batch[~packed]
            for blob in batch["parts"][packed]:
                classes, count, short = unpack(blob, ("i8", "i4", "u1"))
                whole = np.zeros((len(short) // PART_BYTES, 8), np.uint8)
                whole[:, :PART_BYTES] = short.reshape(-1, PART_BYTES)
                keys.append(np.repeat(classes, count))
                parts.append(whole.view(np.uint64).ravel())
        nodes, labels, _ = _agreeing(np.concatenate(parts), np.concatenate(keys))
        yield ties(nodes, labels)

    text = text_or_empty()
    found = cut_lineage(
        documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
        .mapInPandas(deal, schema)
        .repartitionById(groups, F.col("group")).mapInPandas(compare, schema).drop("group", "parts")
        .withColumn("doc_id", F.col("doc_id").cast(dict(documents.dtypes)["doc_id"])))
    counts.destroy()  # the rows are written; nothing reads the counts again
    return found


def link_documents(documents: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id``: the group of linked documents each belongs to."""
    found = _find_blocks(documents, n, percent)
    narrow = found.filter("n_shingles >= 0").drop("other")
    blocks = components(found.filter("n_shingles < 0").select(F.col("other").alias("a"), F.col("key").alias("b")).distinct())

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, texts in _slices(batches):
            grams, sizes, _ = ngram_sets(texts, n)
            yield some.drop(columns="text").assign(grams=np.split(grams.view(np.int64), np.cumsum(sizes)[:-1]))

    # members of a block, numbered through hashed tiles
    tiles = F.ceil(F.col("members") / F.lit(TILE)).cast("int")
    sizes = blocks.groupBy(F.col("label").alias("block")).agg(F.count(F.lit(1)).alias("members")).withColumn("tiles", tiles)
    placed = blocks.join(sizes, F.col("label") == F.col("block")).select(
        F.col("node"), "block", "tiles", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int").alias("tile"))
    # one document of each class is split into n-grams again; their ids grow with the input, so they are never broadcast
    chosen = narrow.groupBy("key").agg(F.min(F.struct("text_hash", "doc_id")).alias("one"))
    chosen = cut_lineage(chosen.join(placed, F.col("key") == F.col("node")).select(
        "key", "block", "tiles", "tile", F.col("one.text_hash").alias("c_hash"), F.col("one.doc_id").alias("c_id")))
    texts = documents.select(F.col("doc_id").alias("_id"), text_or_empty().alias("_whole")) \
        .join(chosen.hint("shuffle_hash"), F.col("_id").eqNullSafe(F.col("c_id")) & (F.xxhash64("_whole") == F.col("c_hash"))) \
        .select("key", F.col("_whole").alias("text"), "block", "tiles", "tile") \
        .mapInPandas(split, "key bigint, grams array<bigint>, block bigint, tiles int, tile int")
    others = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile")))
    tasks = texts.select("key", "grams", "block", F.explode(others).alias("other"), "tile") \
        .withColumn("task", F.xxhash64("block", F.least("tile", "other"), F.greatest("tile", "other"))).select("task", "key", "grams")

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, {}

        def links() -> pd.DataFrame:
            keys = np.array(list(held), np.int64)
            sizes = np.array([len(g) for g in held.values()], np.int64)
            grams = np.concatenate(list(held.values())).astype(np.int64)
            return pd.DataFrame(link_tile(keys, sizes, grams, percent), columns=["a", "b"], dtype="int64")

        for batch in batches:
            for task, key, grams in zip(batch["task"], batch["key"], batch["grams"]):
                if task != current:
                    if len(held) > 1:
                        yield links()
                    current, held = task, {}
                held.setdefault(key, grams)
        if len(held) > 1:
            yield links()

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    linked = components(tasks.repartition(partitions, "task").sortWithinPartitions("task").mapInPandas(multiply, "a bigint, b bigint"))
    groups = narrow.join(linked, narrow["key"] == linked["node"], "left").withColumn("group", F.when(
        F.col("n_shingles") > 0, F.coalesce("label", "key")))
    smallest = groups.filter("n_shingles > 0").groupBy(F.col("group").alias("g")).agg(F.min("doc_id").alias("first_id"))
    return groups.join(smallest, F.col("group") == F.col("g"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group, with its columns; documents without words stay."""
    kept = cut_lineage(link_documents(documents, n, percent).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")))
    names = [F.col(f"`{c}`") for c in documents.columns]
    rows = documents.select(F.struct(*names).alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64(text_or_empty()).alias("_text"))
    found = rows.join(kept.hint("shuffle_hash"), F.col("_id").eqNullSafe(kept["doc_id"]) & (F.col("_text") == kept["text_hash"]), "left_semi")
    if not kept.filter("n > 1").isEmpty():  # rows given twice
        found = found.dropDuplicates(["_id", "_text"])
    return found.select("_row.*")
