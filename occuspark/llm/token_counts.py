"""Token counts of whole texts without encoding them.

A tokenizer first cuts a text into pre-tokens and then each pre-token into
pieces, whatever stands around it.  So the number of pieces is found once per
distinct pre-token of the corpus, joined to the frequencies of the pre-tokens in
each document, and summed.

Documents are handled in batches of about ``BATCH_CHARS`` characters.  A batch is
one written row: its distinct pre-tokens, and for every document their numbers and
frequencies, packed.  Each batch deals its distinct pre-tokens to ``BUCKETS`` by
their hash, so equal ones of all batches meet; their piece counts go back to the
batches that sent them.  A common pre-token therefore travels once per batch, however
many documents have it.  Above ``GROUP_BATCHES`` batches (16 GB of text), groups of so
many batches meet in buckets of their own, which bounds the words of a bucket.

Defined results for odd input: a null or empty text has no bytes and no tokens; a
name of a special token inside a text counts as one token, as in the tokenizers
library; repeated rows are counted one by one; an empty table gives no rows.
"""

from __future__ import annotations

import functools
import json
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occuspark.llm.text import text_or_empty
from occuspark.session import new_work_dir

BATCH_CHARS = 16_000_000
BUCKETS = 1024
GROUP_BATCHES = 1024
KNOWN_WORDS = 500_000  # whose pre-tokens a worker remembers
CONTEXT_TOKENS = 2048


class PreTokens:
    """The pre-tokens of a text, and the number of pieces of each, as the tokenizer file defines them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder().values()
        if any(token.normalized or token.single_word or token.lstrip or token.rstrip for token in special):
            raise ValueError("special tokens that depend on the text around them are not supported")
        names = sorted((token.content for token in special), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        # White space that is dropped separates pre-tokens, so each word is cut once however often it stands.
        self.known: dict[str, list[str]] = {}
        self.drops_space = self.cut("a b\na") == self.cut("a") + self.cut("b") + self.cut("a")

    def cut(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer is None:
            return [text] if text else []
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """Frequencies of a text's pre-tokens, and how many special tokens it names."""
        parts = self.special.split(text)
        found: Counter = Counter()
        for part in parts:
            words = part.replace("\n", " ").split(" ") if self.drops_space else [part]
            for word, times in Counter(words).items():
                pieces = self.known.get(word)
                if pieces is None:
                    if len(self.known) >= KNOWN_WORDS:
                        self.known.clear()
                    pieces = self.known[word] = self.cut(word)
                for piece in pieces:
                    found[piece] += times
        return found, len(parts) - 1

    def pieces(self, pre_token: str) -> int:
        return len(self.tokenizer.model.tokenize(pre_token))


@functools.lru_cache(maxsize=1)
def pre_tokens(path: str) -> PreTokens:
    return PreTokens(path)


def _pack(numbers) -> bytes:
    """Compressed whole numbers below 2 ** 32; bytes of equal weight stand together, which compresses better."""
    planes = np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view("<u4").ravel()


def _pack_words(words: list[str]) -> tuple[int, bytes]:
    text = json.dumps(words).encode()
    return len(text), pa.compress(text, codec="zstd", asbytes=True)


def _unpack_words(size: int, data: bytes) -> list[str]:
    return json.loads(pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True))


def _batches(frames: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    cutter = pre_tokens(path)
    part, made = TaskContext.get().partitionId(), 0

    def new():
        return {"doc_id": [], "n_bytes": [], "special": [], "distinct": []}, {}, [], []

    docs, numbers, codes, times = new()
    chars = 0

    def row():
        size, words = _pack_words(list(numbers))
        return pd.DataFrame([{"batch": part << 32 | made, **docs, "size": size, "words": words,
                              "codes": _pack(codes), "times": _pack(times)}])

    for frame in frames:
        for doc_id, n_bytes, text in zip(frame["doc_id"], frame["n_bytes"], frame["text"]):
            found, special = cutter.frequencies(text)
            for name, value in zip(docs, (doc_id, n_bytes, special, len(found))):
                docs[name].append(value)
            codes.extend([numbers.setdefault(word, len(numbers)) for word in found])
            times.extend(found.values())
            chars += len(text)
            if chars >= BATCH_CHARS:
                yield row()
                docs, numbers, codes, times = new()
                chars, made = 0, made + 1
    if docs["doc_id"]:
        yield row()


def _deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct pre-tokens of each batch by bucket, with their numbers in the batch."""
    for frame in frames:
        for row in frame.itertuples():
            words = np.array([*_unpack_words(row.size, row.words), None], object)[:-1]
            bucket = pd.util.hash_array(words, categorize=False) % BUCKETS
            order = np.argsort(bucket, kind="stable")
            dealt = []
            for numbers in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(numbers):
                    dealt.append((row.batch, row.group, bucket[numbers[0]], len(numbers), _pack(np.diff(numbers, prepend=0)),
                                  *_pack_words(words[numbers].tolist())))
            yield pd.DataFrame(dealt, columns=["batch", "group", "bucket", "count", "numbers", "size", "words"])


def _count_pieces(frames: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    """Pieces of the pre-tokens of sorted buckets; the tokenizer sees each distinct one of a bucket once."""
    cutter = pre_tokens(path)
    current, pieces = None, {}
    for frame in frames:
        counted = []
        for row in frame.itertuples():
            if (row.group, row.bucket) != current:
                current, pieces = (row.group, row.bucket), {}
            words = _unpack_words(row.size, row.words)
            for word in words:
                if word not in pieces:
                    pieces[word] = cutter.pieces(word)
            counted.append(_pack([pieces[word] for word in words]))
        yield frame[["batch", "count", "numbers"]].assign(pieces=counted)


def _sum_batch(batch: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    row = batch.iloc[0]
    distinct = np.asarray(row["distinct"], np.int64)
    pieces = np.zeros(int(counts["count"].sum()), np.int64)
    for part in counts.itertuples():
        pieces[np.cumsum(_unpack(part.numbers, part.count))] = _unpack(part.pieces, part.count)
    products = pieces[_unpack(row["codes"], distinct.sum())] * _unpack(row["times"], distinct.sum())
    ends = np.concatenate([[0], np.cumsum(products)])[np.concatenate([[0], np.cumsum(distinct)])]
    return pd.DataFrame({"doc_id": list(row["doc_id"]), "n_bytes": list(row["n_bytes"]),
                         "n_tokens": np.diff(ends) + np.asarray(row["special"], np.int64)})


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document; ``tokenizer`` is a file of the tokenizers library."""
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'token-counts')}/frequencies"
    id_type = docs.schema["doc_id"].dataType
    texts = docs.select(F.col("doc_id").cast("string"), text_or_empty().alias("text")) \
        .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "text")
    texts.mapInPandas(
        lambda frames: _batches(frames, tokenizer),
        "batch bigint, doc_id array<string>, n_bytes array<bigint>, special array<bigint>, distinct array<bigint>, "
        "size bigint, words binary, codes binary, times binary").write.parquet(path)
    batches = spark.read.parquet(path)
    groups = -(-batches.count() // GROUP_BATCHES)
    words = batches.select("batch", F.pmod(F.hash("batch"), F.lit(max(groups, 1))).alias("group"), "size", "words").mapInPandas(
        _deal, "batch bigint, group int, bucket int, count int, numbers binary, size bigint, words binary")
    counts = words.repartition("group", "bucket").sortWithinPartitions("group", "bucket").mapInPandas(
        lambda frames: _count_pieces(frames, tokenizer), "batch bigint, count int, numbers binary, pieces binary")
    sums = batches.drop("size", "words").groupBy("batch").cogroup(counts.groupBy("batch")).applyInPandas(
        _sum_batch, T.StructType().add("doc_id", "string").add("n_bytes", "long").add("n_tokens", "long"))
    return sums.select(F.col("doc_id").cast(id_type), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
