"""Token ids of a corpus in compact binary files, and the reader for them.

Documents are sorted by id and encoded in range partitions; each task writes
files of about ``FILE_TOKENS`` ids.  In a file, token ids are replaced by their
rank by frequency, so the most frequent 256 take one byte and almost all others
two.  The number of bytes of each rank (1 to 4) is kept apart from the ranks, as
two bits, four to a control byte; a reader looks the lengths up in a table of 256
rows and gathers all ranks at once.

File layout, all little-endian: the mark ``RANKTOK1``; int64 counts of documents,
ids and ranks; int64 document ids, one null flag byte each, int64 document
lengths; uint32 token id of each rank; control bytes; rank bytes.

A task writes under temporary names and reports its files; the manifest, written
when all tasks have succeeded, names the files that count.

Defined results for odd input: a null or empty text is the end id alone; null
document ids come first; equal ids follow each other in the order of their texts'
hashes; an empty table gives a manifest without files.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occuspark.llm.files import fresh_name, read_file, write_file
from occuspark.session import new_work_dir

END_ID = 2
FILE_TOKENS = 8_000_000
MARK = b"RANKTOK1"
CACHE_PIECES = 1_000_000
RUN = 2_000  # words encoded in one call

# Lengths of the four ranks that a control byte describes.
LENGTHS = np.array([[(byte >> 2 * k & 3) + 1 for k in range(4)] for byte in range(256)], np.uint8)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    The tokenizer never joins a character to a single space that follows it, so
    a text can be cut before such spaces and the pieces encoded alone; the same
    holds for a line feed.  Only a space or line feed after other white space is
    different: texts that have one are encoded whole, and so are those that spell
    out an added token such as an end mark, which the tokenizer reads as that token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, k in self.tokenizer.get_vocab().items():
            self.spaced[k] = token.startswith("\u0120")  # how byte-level vocabularies write a space
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.open = np.empty(0, bool)   # the piece is empty or starts with white space
        self.shut = np.empty(0, bool)   # the piece is empty or ends with white space

    def _learn(self, pieces: list[str]) -> None:
        """Pieces of the first word of a text carry a leading space as their mark."""
        new = list(set(pieces) - self.index.keys())
        if not new:
            return
        # words follow each other in one text, which is cut again where a token starts with a space
        rest = [p for p in new if not p or p != p.strip()]
        plain = list(set(new).difference(rest))
        new = plain + rest
        joined = [" " + " ".join(plain[k:k + RUN]) for k in range(0, len(plain), RUN)]
        alone = [p[1:] if p[:1] == " " else p if p[:1] == "\n" else " " + p for p in rest]
        encoded = [np.asarray(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined + alone, add_special_tokens=False)]
        flat = np.concatenate([np.empty(0, np.uint32), *encoded[:len(joined)]])
        starts = np.flatnonzero(self.spaced[flat])
        if len(starts) != len(plain):
            raise ValueError("the tokenizer joins characters across spaces")
        lengths = np.concatenate([np.diff(starts, append=len(flat)), np.array([len(i) for i in encoded[len(joined):]], np.int64)])
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.ids = np.concatenate([self.ids, *encoded])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        bare = [p[1:] if p[:1] == " " else p for p in rest]
        inside = np.zeros(len(plain), bool)
        self.open = np.concatenate([self.open, inside, np.array([not p or p[0].isspace() for p in bare], bool)])
        self.shut = np.concatenate([self.shut, inside, np.array([not p or p[-1].isspace() for p in bare], bool)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if len(self.index) > CACHE_PIECES:
            self._clear()
        pieces: list[str] = []
        counts = np.empty(len(texts), np.int64)
        marked = [k for k, text in enumerate(texts) if any(token in text for token in self.added)]
        apart = set(marked)
        for k, text in enumerate(texts):
            own = ("" if k in apart else text).replace("\n", " \n").split(" ")
            own[0] = " " + own[0]
            counts[k] = len(own)
            pieces += own
        self._learn(pieces)
        which = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(texts)), counts)
        unsafe = self.shut[which[:-1]] & self.open[which[1:]] & (owner[:-1] == owner[1:])
        whole = np.union1d(owner[1:][unsafe], marked).astype(np.int64)
        lengths = self.ends[which + 1] - self.ends[which]
        ids = self.ids[_ranges(self.ends[which], lengths)]
        n_ids = np.bincount(owner, lengths, len(texts)).astype(np.int64)
        if len(whole):
            parts = np.split(ids, np.cumsum(n_ids)[:-1])
            for k, e in zip(whole, self.tokenizer.encode_batch_fast([texts[k] for k in whole], add_special_tokens=False)):
                parts[k], n_ids[k] = np.asarray(e.ids, np.uint32), len(e.ids)
            ids = np.concatenate(parts)
        return ids, n_ids


@functools.cache
def encoder_for(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker: later tasks find the vocabulary loaded and frequent pieces known."""
    return PieceEncoder(path)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``range(start, start + length)``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def pack(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The parts of one file."""
    counts = np.bincount(ids, minlength=1)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank_of[ids]
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = size - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    used = np.arange(4) < size[:, None]
    head = np.array([len(doc_ids), len(ids), len(by_rank)], "<i8")
    keys = np.array([d if d is not None else 0 for d in doc_ids], "<i8")
    return [MARK, head.tobytes(), keys.tobytes(), bytes(d is None for d in doc_ids), lengths.astype("<i8").tobytes(),
            by_rank.astype("<u4").tobytes(), control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()]


def unpack(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, document lengths and token ids of one file."""
    if data[: len(MARK)] != MARK:
        raise ValueError("not a token file")
    at = len(MARK)

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    n_docs, n_ids, n_ranks = take("<i8", 3)
    keys, nulls, lengths = take("<i8", n_docs), take("u1", n_docs), take("<i8", n_docs)
    by_rank, control = take("<u4", n_ranks), take("u1", -(-n_ids // 4))
    size = LENGTHS[control].reshape(-1)[:n_ids].astype(np.int64)
    packed = np.concatenate([take("u1", int(size.sum())), np.zeros(3, np.uint8)])
    starts = np.cumsum(size) - size
    ranks = np.zeros(n_ids, np.uint32)
    for k in range(int(size.max(initial=0))):
        ranks |= np.where(size > k, packed[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return [None if null else int(d) for d, null in zip(keys, nulls)], lengths, by_rank[ranks]


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode ``documents`` into ``folder`` and return the manifest: one row per file, in document order."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_for(tokenizer_path)
        doc_ids, lengths, ids, held, number = [], [], [], 0, 0

        def flush() -> pd.DataFrame:
            nonlocal doc_ids, lengths, ids, held, number
            path = write_file(f"{folder}/{fresh_name('tokens', '.bin')}", *pack(doc_ids, np.concatenate(lengths), np.concatenate(ids)))
            row = pd.DataFrame({"path": [path], "task": [TaskContext.get().partitionId()], "number": [number],
                                "n_docs": [len(doc_ids)], "n_tokens": [held]})
            doc_ids, lengths, ids, held, number = [], [], [], 0, number + 1
            return row

        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.iloc[lo:lo + 500]
                found, n = encoder.encode(part["text"].tolist())
                ended = np.full(len(found) + len(n), end_id, np.uint32)
                ended[np.arange(len(found)) + np.repeat(np.arange(len(n)), n)] = found
                doc_ids += [None if null else int(d) for d, null in zip(part["id"], part["no_id"])]
                lengths.append(n + 1)
                ids.append(ended)
                held += len(ended)
                if held >= file_tokens:
                    yield flush()
        if doc_ids:
            yield flush()

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    ordered = documents.select(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id"), F.col("doc_id").isNull().alias("no_id"), text.alias("text")) \
        .repartitionByRange(partitions, F.col("no_id").desc(), "id") \
        .sortWithinPartitions(F.col("no_id").desc(), "id", F.xxhash64("text"))
    ordered.mapInPandas(encode, "path string, task int, number int, n_docs bigint, n_tokens bigint") \
        .write.parquet(f"{folder}/manifest")
    return read_manifest(documents.sparkSession, folder)


def read_manifest(spark, folder: str) -> DataFrame:
    """Files in document order, with the number of ids before each."""
    order = Window.orderBy("task", "number")  # one small row per file
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.sum("n_tokens").over(order) - F.col("n_tokens"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document: first id's position in the corpus, number of ids, and their CRC-32."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                doc_ids, lengths, ids = unpack(read_file(path))
                ends = np.cumsum(lengths)
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pd.DataFrame({
                    "doc_id": pd.array(doc_ids, "Int64"), "start": start + ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]})

    files = max(1, manifest.count())
    partitions = min(files, 4 * int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return manifest.select("path", "start").repartition(partitions, "path").mapInPandas(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_report(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the corpus as token files in the shared folder and describe each document from them."""
    folder = new_work_dir(documents.sparkSession, "tokens")
    return read_token_files(write_token_files(documents, folder, tokenizer_path))
