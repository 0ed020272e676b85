"""Removal of repeated passages, by comparing windows of words.

Every run of ``LENGTH`` words is a window with one hash.  Windows are dealt to tasks by
their anchor, the 12-word run in them with the smallest hash, so equal windows meet in
one task; there all their hashes are compared.  A word is removed if any window over it
repeats one of an earlier document; overlapping windows join into one removed run.

Defined results for odd input: a null text has no words; fewer words than a window
lose nothing; a null id counts as larger than any id; rows with the same id never
remove each other's words; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.llm import windows
from occuspark.llm.text import words

LENGTH = 50
GROUP_BYTES = 8_000_000


def _read(codes: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(c) for c in codes], np.int64)
    return np.concatenate([np.empty(0, np.int64), *codes]).astype(np.int64).view(np.uint64), sizes


def _describe(data: bytes, spans: np.ndarray) -> tuple:
    tokens = data.split()  # bytes split at ASCII white space only
    edges = [0, *spans.ravel().tolist(), len(tokens)]
    kept = [w for lo, hi in zip(edges[::2], edges[1::2]) for w in tokens[lo:hi]]
    return len(tokens), len(tokens) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(), spans.ravel().tolist()


def dedup_words(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: number of words, of removed words, hash of what remains, and the removed runs' bounds."""
    rows = windows.keyed(documents)
    codes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    groups = windows.group_count(rows, GROUP_BYTES)
    spans = windows.repeated_windows(rows.select("id", "text_hash", codes.alias("units")), _read, length, ship_text=False, groups=groups)
    return windows.with_spans(rows, spans, _describe, "n_words bigint, n_removed bigint, kept_sha256 string, spans array<bigint>", groups)
