"""Exact removal of long byte strings that an earlier document has too.

Every byte position starts a suffix.  The suffixes of the corpus are dealt to
groups by the anchor of their first ``LENGTH`` bytes (see ``windows``), and each
group keeps a logarithmic family of suffix arrays: a new batch of documents gets a
sorted array, is merge-scanned against the levels for matches of ``LENGTH`` bytes or
more, and levels of equal size merge.  The arrays are sorted by a 64-bit hash of the
first ``LENGTH`` bytes rather than by the bytes: only equality over that length
matters, and one sort replaces seven.

Defined results for odd input: a null text is empty; a text shorter than ``LENGTH``
loses nothing; a null id counts as larger than any id; rows with the same id are one
document to the others and never remove each other's bytes; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from occuspark.llm import windows

LENGTH = 50
GROUP_BYTES = 2_000_000


def _read(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw], np.int64)


def remaining(data: bytes, spans: np.ndarray) -> bytes:
    """``data`` without the spans."""
    edges = [0, *spans.ravel().tolist(), len(data)]
    return b"".join(data[lo:hi] for lo, hi in zip(edges[::2], edges[1::2]))


def _describe(data: bytes, spans: np.ndarray) -> tuple:
    return (len(data), int((spans[:, 1] - spans[:, 0]).sum()), len(spans),
            hashlib.sha256(remaining(data, spans)).hexdigest(), spans.ravel().tolist())


def dedup_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: sizes, number of removed runs, hash of what remains, and the removed runs' bounds."""
    rows = windows.keyed(documents)
    groups = windows.group_count(rows, GROUP_BYTES)
    spans = windows.repeated_windows(rows.select("id", "text_hash", rows["text"].alias("units")), _read, length, ship_text=True, groups=groups)
    return windows.with_spans(rows, spans, _describe,
                              "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<bigint>", groups)
