"""Fixed-length windows that repeat across documents, found without comparing all pairs.

Every window of ``length`` units (bytes or words) has an anchor: of the shorter
runs inside it, the one with the smallest hash.  Equal windows have equal anchors,
so windows are dealt to tasks by anchor and compared there.  Consecutive windows
with one anchor travel together as a stretch.  A stretch that several documents of
one input batch share is sent once, by the document with the smallest id, so a
passage in a third of all documents does not gather in one task.

The stretches overlap, so together they are longer than the texts.  To keep them small
on their way, several batches share one compressed block for each group, numbers travel
with their bytes apart, and a hash of the text goes along only where the id alone does
not tell documents apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 12               # units in an anchor
BATCH_UNITS = 2_000_000   # units hashed at once
BLOCK_BYTES = 16_000_000  # of texts or hashes that are dealt into blocks at once
SPANS_HELD = 500_000      # spans that a comparing task joins before it sends them
GROUP_WINDOWS = 2_000_000  # windows compared at once, about
NO_ID = 2 ** 63 - 1       # a document without id counts as the last one
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` units, by doubling; shorter by ``length - 1``."""
    power, size = mixed(units.astype(np.uint64) + np.uint64(1)), 1
    total, done = None, 0
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                n = len(power) - done
                total = mixed(total[:n] * MIX + power[done:])
            done += size
        if done == length:
            return total[: max(0, len(units) - length + 1)]
        if len(power) <= size:
            return np.empty(0, np.uint64)
        power = mixed(power[:-size] * MIX + power[size:])
        size *= 2


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width and len(x) > size:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    rest = width - size
    return np.minimum(x[:-rest], x[rest:]) if rest and len(x) > rest else x if not rest else x[:0]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``range(start, start + length)``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def stretches(units: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, document, start and number of windows of each stretch, and all window hashes."""
    windows = run_hashes(units, length)
    none = np.empty(0, np.int64)
    if not len(windows):
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none, windows
    anchors = sliding_min(run_hashes(units, ANCHOR), length - ANCHOR + 1)
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    at = spread(ends - sizes, np.maximum(sizes - length + 1, 0))
    if not len(at):
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none, windows
    anchors = anchors[at]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])])
    count = np.diff(first, append=len(at))
    content = np.add.reduceat(mixed(windows[at] + (np.arange(len(at)) - np.repeat(first, count)).astype(np.uint64)), first)
    return anchors[first], content, doc[first], at[first], count, windows


class LevelledIndex:
    """Sorted window arrays in levels of doubling size, like a log-structured index.

    A new batch becomes a sorted array.  While the newest level is not larger, the
    two are merged, and the scan of the merged order finds the windows both have.
    Of equal windows only those of the smallest document stay in the index; the
    others are reported.  ``close`` merges the levels that are left.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.found: list[np.ndarray] = []

    def _scan(self, keys: np.ndarray, ids: np.ndarray, where: np.ndarray, sort: str = "stable") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind=sort)  # the stable sort makes use of levels that are in order already
        keys, ids, where = keys[order], ids[order], where[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        smallest = np.repeat(np.minimum.reduceat(ids, first), np.diff(first, append=len(keys)))
        later = ids > smallest
        self.found.append(where[later])
        return keys[~later], ids[~later], where[~later]

    def add(self, keys: np.ndarray, ids: np.ndarray, where: np.ndarray) -> None:
        if not len(keys):
            return
        level = self._scan(keys, ids, where, "quicksort")
        while self.levels and len(self.levels[-1][0]) <= len(level[0]):
            level = self._scan(*map(np.concatenate, zip(self.levels.pop(), level)))
        self.levels.append(level)

    def close(self) -> np.ndarray:
        """Positions of all windows that a document with a smaller id has too."""
        while len(self.levels) > 1:
            self.levels.append(self._scan(*map(np.concatenate, zip(self.levels.pop(), self.levels.pop()))))
        return np.concatenate([np.empty(0, np.int64), *self.found])


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed block, for a shuffle."""
    raw = b"".join(np.int64(a.nbytes).tobytes() + a.tobytes() for a in arrays)
    return np.int64(len(raw)).tobytes() + pa.Codec("zstd", 3).compress(raw, asbytes=True)


def unpack(blob: bytes, kinds: tuple[str, ...]) -> list[np.ndarray]:
    size = int(np.frombuffer(blob, np.int64, 1)[0])
    raw, at, found = pa.Codec("zstd").decompress(blob[8:], size, asbytes=True), 0, []
    for kind in kinds:
        size = int(np.frombuffer(raw, np.int64, 1, at)[0])
        found.append(np.frombuffer(raw[at + 8: at + 8 + size], kind))
        at += 8 + size
    return found


def bytes_apart(values: np.ndarray) -> np.ndarray:
    """First bytes of all values, then second bytes, and so on: numbers compress better so."""
    return np.ascontiguousarray(values.view("u1").reshape(-1, values.itemsize).T).ravel()


def bytes_together(planes: np.ndarray, kind: str) -> np.ndarray:
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def share_of(ids: np.ndarray, hashes: np.ndarray, shares: int) -> np.ndarray:
    """The share of the documents in which a text meets its spans."""
    return (mixed(mixed(ids.view(np.uint64)) + hashes.view(np.uint64)) % np.uint64(shares)).astype(np.int64)


def in_groups(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the positions of its members, in their order."""
    order = np.argsort(group, kind="stable")
    edges = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1], True]) if len(order) else [0]
    for lo, hi in zip(edges, edges[1:]):
        yield int(group[order[lo]]), order[lo:hi]


def repeated_windows(documents: DataFrame, read: Callable[[pd.Series], tuple[np.ndarray, np.ndarray]], length: int,
                     ship_text: bool, groups: int) -> DataFrame:
    """Spans covered by repeated windows, in blocks for ``with_spans``: ``share, blob``.

    ``documents`` has ``id, text_hash, units``; ``read`` turns a batch of units into
    one array and the documents' sizes.  With ``ship_text`` the units themselves go to
    the comparing task (one byte each), else the hashes of the windows.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            units, sizes = read(batch["units"])
            cuts = np.r_[0, np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_UNITS)) + 1, len(sizes)]
            ends = np.r_[0, np.cumsum(sizes)]
            for lo, hi in zip(cuts, cuts[1:]):
                if hi > lo:
                    held.append(cut(units[ends[lo]:ends[hi]], sizes[lo:hi], batch["id"].to_numpy()[lo:hi], batch["text_hash"].to_numpy()[lo:hi]))
                    size += held[-1][0].nbytes
                if size >= BLOCK_BYTES:
                    yield blocks(held)
                    held, size = [], 0
        if held:
            yield blocks(held)

    def cut(units: np.ndarray, sizes: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """What is sent of a batch, its ids and hashes, and per stretch: group, content, document, position, start and windows."""
        anchor, content, doc, at, count, windows = stretches(units, sizes, length)
        start = at - (np.cumsum(sizes) - sizes)[doc]
        group = (mixed(anchor) % np.uint64(groups)).astype(np.int64)
        return units if ship_text else windows, ids, hashes, group, content, doc, at, start.astype("i4"), count.astype("i4")

    def blocks(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        """One block for each group, with the stretches of all batches in ``held``."""
        before = np.cumsum([[0, 0]] + [[len(source), len(ids)] for source, ids, *_ in held], axis=0)
        source, ids, hashes, group, content, doc, at, start, count = map(np.concatenate, zip(*held))
        stretches_of = [len(h[3]) for h in held]
        at, doc = at + np.repeat(before[:-1, 0], stretches_of), doc + np.repeat(before[:-1, 1], stretches_of)
        # of equal stretches, only those of the smallest document need comparing
        order = np.argsort(content)
        first = np.flatnonzero(np.r_[True, content[order][1:] != content[order][:-1]]) if len(order) else order
        owner = ids[doc][order]
        known = owner > np.repeat(np.minimum.reduceat(owner, first), np.diff(first, append=len(order))) if len(order) else order
        count[order[known]] *= -1
        rows = []
        for number, own in in_groups(group):
            sent = own[count[own] > 0]
            following = np.r_[True, doc[own][1:] != doc[own][:-1]]
            docs = doc[own][following]
            body = source[spread(at[sent], count[sent] + (length - 1 if ship_text else 0))]
            rows.append((number, pack(bytes_apart(ids[docs]), hashes[docs], following.astype("u1"),
                                                   bytes_apart(start[own]), bytes_apart(count[own]), body)))
        return pd.DataFrame(rows, columns=["group", "blob"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, blobs, found = None, [], []
        for batch in batches:
            for group, blob in zip(batch["group"], batch["blob"]):
                if group != current and blobs:
                    found.append(spans(blobs))
                    blobs = []
                    if sum(len(f[0]) for f in found) >= SPANS_HELD:
                        yield by_share(*map(np.concatenate, zip(*found)))
                        found = []
                current = group
                blobs.append(blob)
        if blobs:
            found.append(spans(blobs))
        if found:
            yield by_share(*map(np.concatenate, zip(*found)))

    def by_share(ids: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
        ids, hashes, start, end = spans_of_documents(ids, hashes, start, end)
        rows = [(share, pack(bytes_apart(ids[own]), hashes[own], bytes_apart(start[own].astype("i4")), bytes_apart(end[own].astype("i4"))))
                for share, own in in_groups(share_of(ids, hashes, groups))]
        return pd.DataFrame(rows, columns=["share", "blob"])

    def spans(blobs: list[bytes]) -> tuple[np.ndarray, ...]:
        """Ids and text hashes of documents with the starts and ends of their repeats in one group."""
        index = LevelledIndex()
        ids, hashes, docs, starts, held, n_docs, n_windows = [], [], [], [], [], 0, 0
        known_doc, known_start, known_end = [], [], []
        for k, blob in enumerate(blobs):
            own_ids, own_hashes, following, start, count, body = unpack(blob, ("u1", "i8", "u1", "u1", "u1", "u1" if ship_text else "u8"))
            own_ids, start, count = bytes_together(own_ids, "i8"), bytes_together(start, "i4"), bytes_together(count, "i4")
            which = np.cumsum(following) - 1
            known, sent = count < 0, count > 0
            known_doc.append(which[known] + n_docs)
            known_start.append(start[known])
            known_end.append(start[known] - count[known] + length - 1)
            which, start, count = which[sent], start[sent], count[sent].astype(np.int64)
            if ship_text:
                sizes = count + length - 1
                keys = run_hashes(body, length)[spread(np.cumsum(sizes) - sizes, count)] if len(count) else body[:0].astype("u8")
            else:
                keys = body
            held.append((keys, np.repeat(own_ids[which], count), np.arange(len(keys)) + n_windows))
            docs.append(np.repeat(which + n_docs, count).astype("i4"))
            starts.append(spread(start.astype(np.int64), count).astype("i4"))
            ids.append(own_ids)
            hashes.append(own_hashes)
            n_docs, n_windows = n_docs + len(own_ids), n_windows + len(keys)
            if sum(len(h[0]) for h in held) >= GROUP_WINDOWS // 4 or k == len(blobs) - 1:
                index.add(*map(np.concatenate, zip(*held)))
                held = []
        found = index.close()
        doc = np.concatenate([np.concatenate(docs)[found], *known_doc])
        start = np.concatenate([np.concatenate(starts)[found], *known_start])
        end = np.concatenate([np.concatenate(starts)[found] + length, *known_end])
        ids, hashes = np.concatenate(ids), np.concatenate(hashes)
        doc, start, end = join_spans(doc, start, end)
        return ids[doc], hashes[doc], start, end

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return documents.mapInPandas(deal, "group int, blob binary").repartition(partitions, "group") \
        .sortWithinPartitions("group").mapInPandas(compare, "share int, blob binary")


def join_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal spans of each document from overlapping or touching ones."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order].astype(np.int64), start[order].astype(np.int64), end[order].astype(np.int64)
    shift = doc * (int(end.max()) + 2)  # keeps documents apart in one running maximum
    reach = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.r_[True, start[1:] + shift[1:] > reach[:-1]])
    last = np.r_[first[1:], len(doc)] - 1
    return doc[first], start[first], (reach - shift)[last]


def spans_of_documents(ids: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same spans by document, with overlapping or touching ones joined."""
    order = np.lexsort((hashes, ids))
    ids, hashes = ids[order], hashes[order]
    doc = np.cumsum(np.r_[False, (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])][:len(ids)])
    first = np.searchsorted(doc, np.arange(doc[-1] + 1)) if len(doc) else doc
    doc, start, end = join_spans(doc, start[order], end[order])
    return ids[first[doc]], hashes[first[doc]], start, end


def with_spans(documents: DataFrame, spans: DataFrame, describe: Callable[[bytes, np.ndarray], tuple], schema: str, shares: int) -> DataFrame:
    """``describe(text, spans)`` of every document, its text in UTF-8; spans is an (n, 2) array of maximal removed runs.

    Documents are dealt into ``shares``, as the blocks of ``spans`` are.  Texts travel in compressed
    blocks too, and each share's spans come before its texts.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            raw = [t.encode() for t in batch["text"]]
            sizes = np.array([len(r) for r in raw], np.int64)
            cuts = np.r_[0, np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_UNITS)) + 1, len(sizes)]
            for lo, hi in zip(cuts, cuts[1:]):
                held.append((raw[lo:hi], *(batch[c].to_numpy()[lo:hi] for c in ("id", "text_hash", "no_id"))))
                size += int(sizes[lo:hi].sum())
                if size >= BLOCK_BYTES:
                    yield blocks(held)
                    held, size = [], 0
        if held:
            yield blocks(held)

    def blocks(held: list[tuple]) -> pd.DataFrame:
        raw = [r for texts, *_ in held for r in texts]
        ids, hashes, no_id = (np.concatenate([h[k] for h in held]) for k in (1, 2, 3))
        rows = []
        for share, own in in_groups(share_of(ids, hashes, shares)):
            texts = [raw[k] for k in own]
            rows.append((share, True, pack(bytes_apart(ids[own]), hashes[own], no_id[own].astype("u1"), np.array([len(t) for t in texts], np.int64),
                                            np.frombuffer(b"".join(texts), np.uint8))))
        return pd.DataFrame(rows, columns=["share", "texts", "blob"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, cuts, none = None, [], {}, np.empty((0, 2), np.int64)
        for batch in batches:
            rows = []
            for share, texts, blob in zip(batch["share"], batch["texts"], batch["blob"]):
                if share != current:
                    current, held, cuts = share, [], {}
                if not texts:
                    ids, hashes, start, end = unpack(blob, ("u1", "i8", "u1", "u1"))
                    held.append((bytes_together(ids, "i8"), hashes, bytes_together(start, "i4"), bytes_together(end, "i4")))
                    continue
                if held:
                    ids, hashes, start, end = spans_of_documents(*map(np.concatenate, zip(*held)))
                    edges = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1]), True])
                    both = np.column_stack([start, end])
                    cuts, held = {(int(ids[lo]), int(hashes[lo])): both[lo:hi] for lo, hi in zip(edges, edges[1:])}, []
                ids, hashes, no_id, sizes, body = unpack(blob, ("u1", "i8", "u1", "i8", "u1"))
                body, ends = body.tobytes(), np.cumsum(sizes).tolist()
                for doc_id, text_hash, unnamed, lo, hi in zip(bytes_together(ids, "i8").tolist(), hashes.tolist(), no_id, [0, *ends], ends):
                    rows.append((None if unnamed else doc_id, *describe(body[lo:hi], cuts.get((doc_id, text_hash), none))))
            frame = pd.DataFrame(rows, columns=["doc_id", *names])
            yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))

    texts = documents.select("id", "text_hash", "no_id", "text").mapInPandas(deal, "share int, texts boolean, blob binary")
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.unionByName(spans.select("share", F.lit(False).alias("texts"), "blob")).repartition(partitions, "share") \
        .sortWithinPartitions("share", "texts").mapInPandas(merge, f"doc_id bigint, {schema}")


def keyed(documents: DataFrame) -> DataFrame:
    """``id, text_hash, no_id, text`` with nulls replaced; the hash is 0 where the id is enough to tell documents apart."""
    text = F.coalesce("text", F.lit(""))
    repeated = not documents.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count().filter("count > 1").isEmpty()
    text_hash = F.xxhash64(text) if repeated else F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.lit(0))
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text_hash.cast("bigint").alias("text_hash"),
                            F.col("doc_id").isNull().alias("no_id"), text.alias("text"))


def group_count(documents: DataFrame, units_per_group: int) -> int:
    """Number of comparing groups for the whole corpus, so that each fits in memory."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size // units_per_group) + 1
