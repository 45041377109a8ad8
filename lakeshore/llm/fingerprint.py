"""Document fingerprints from improbable byte windows, kept in chained Bloom filters.

Every window of 64 bytes has an entropy.  Windows whose entropy is rare in the
corpus are the ones that tell documents apart.  A window becomes a feature when
it is the rarest of enough of the runs of windows around it.  Features fill a
chain of small Bloom filters in text order, so a fingerprint grows with its
text and shared passages fill similar filters.  Likeness is the average, over
the filters of the shorter chain, of the best overlap with a filter of the
other one, with the overlap expected by chance taken off.

Rare windows are too few in a short text.  It also gets a dense filter of all
its runs of a few bytes, and two short texts are compared by these.  A short and
a long text are compared by their chains, which near copies on either side of
the limit both have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm import words

#: Bytes of a window, and consecutive windows that vote for their rarest one.
WINDOW = 64
#: Votes that make a window a feature.
LEAST_VOTES = 16
#: Features of a filter, bits that each sets, and bits of a filter.
FILTER_FEATURES, FEATURE_BITS, FILTER_BITS = 128, 5, 2048
#: A text of under ``SHORT_TEXT`` bytes has all runs of ``SHORT_WINDOW`` bytes in its dense filter, a bit each.
SHORT_TEXT, SHORT_WINDOW = 2048, 8
#: Entropies are compared in this many equal steps.
STEPS = 1024

_GRAIN = 1 << 20
_TERM = np.concatenate(([0], np.rint(np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1)) * _GRAIN))).astype(np.int64)
_GAIN = np.diff(_TERM, prepend=0)


def entropy_steps(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``data``, from 0 (one byte value) to ``STEPS`` (all different).

    Moving a window by a byte changes the counts of two byte values.  How often
    a byte occurs in the window that it ends or begins follows from comparing
    the data with itself at each distance below the window's length.
    """
    n = len(data)
    if n < WINDOW:
        return np.empty(0, np.int64)
    ahead, behind = np.ones(n, np.uint8), np.ones(n, np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        ahead[:-distance] += same
        behind[distance:] += same
    first = _TERM[np.bincount(data[:WINDOW], minlength=256)].sum()
    change = _GAIN[behind[WINDOW:]] - _GAIN[ahead[: n - WINDOW]]
    repeated = first + np.concatenate(([0], np.cumsum(change)))
    return STEPS - (repeated * STEPS) // _TERM[WINDOW]


def entropy_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of every entropy step by how many windows of the corpus have it, rarest first.

    All windows of all texts count.  Only the totals of the steps reach the
    driver.  Steps that no window has rank first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(STEPS + 1, np.int64)
        for batch in batches:
            for _, texts in words.text_groups(batch.column(0)):
                for steps in _entropies(texts):
                    totals += np.bincount(steps, minlength=STEPS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STEPS + 1)), pa.array(totals)], ["step", "windows"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(run, "step long, windows long")
    totals = np.zeros(STEPS + 1, np.int64)
    for row in counted.groupBy("step").agg(F.sum("windows").alias("n")).collect():
        totals[row["step"]] = row["n"]
    rank = np.empty(STEPS + 1, np.int64)
    rank[np.lexsort((np.arange(STEPS + 1), totals))] = np.arange(STEPS + 1)
    return rank


def _entropies(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Entropy steps of each text's windows; short texts are joined for speed, long ones go in pieces."""
    piece = 1 << 18
    joined, ends = [], [0]
    for text in texts:
        joined.append(text)
        ends.append(ends[-1] + len(text))
    data = np.frombuffer(b"".join(joined), np.uint8)
    parts = [entropy_steps(data[at : at + piece + WINDOW - 1]) for at in range(0, max(len(data) - WINDOW + 1, 0), piece)]
    steps = np.concatenate([np.empty(0, np.int64), *parts])
    for low, high in zip(ends[:-1], ends[1:], strict=True):
        yield steps[low : max(high - WINDOW + 1, low)]


def _features(data: np.ndarray, steps: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Hashes of the windows that are the leftmost rarest of enough runs of windows, in text order."""
    key = rarity[steps] * (len(steps) + 1) + np.arange(len(steps))
    reach = 1
    while reach < WINDOW:
        key = np.minimum(key[:-reach], key[reach:])
        reach *= 2
    votes = np.bincount(key % (len(steps) + 1), minlength=len(steps))
    chosen = np.flatnonzero(votes >= min(LEAST_VOTES, votes.max()))
    return _distinct(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen])


def _short_features(text: bytes) -> np.ndarray:
    padded = np.frombuffer(text.ljust(SHORT_WINDOW, b"\0"), np.uint8)
    return _distinct(np.lib.stride_tricks.sliding_window_view(padded, SHORT_WINDOW))


def _distinct(windows: np.ndarray) -> np.ndarray:
    """Hashes of byte windows (one a row), each once, in order."""
    parts = np.ascontiguousarray(windows).view(np.uint64)
    total = np.zeros(len(parts), np.uint64)
    for k in range(parts.shape[1]):
        total = words.mix(total + parts[:, k] + np.uint64(k + 1))
    _, first = np.unique(total, return_index=True)
    return total[np.sort(first)]


def _filters(features: np.ndarray, most: int, bits_each: int) -> bytes:
    """Filters of up to ``most`` features each, one after another."""
    bits = np.zeros((-(-len(features) // most), FILTER_BITS), bool)
    at = np.arange(len(features)) // most
    for k in range(bits_each):
        bits[at, (features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return np.packbits(bits, axis=1).tobytes()


def fingerprints(texts: list[bytes], rarity: np.ndarray) -> list[bytes]:
    """The fingerprint of each text: the number of dense filters (0 or 1) as a byte, that filter, and the chain.

    An empty text has an empty fingerprint; a text of under two windows has no chain.
    """
    found = []
    for text, steps in zip(texts, _entropies(texts), strict=True):
        short = len(text) < SHORT_TEXT
        made = bytes([short]) if text else b""
        if text and short:
            made += _filters(_short_features(text), SHORT_TEXT, 1)
        if len(text) >= 2 * WINDOW:
            made += _filters(_features(np.frombuffer(text, np.uint8), steps, rarity), FILTER_FEATURES, FEATURE_BITS)
        found.append(made)
    return found


def likeness(left: bytes, right: bytes) -> float:
    """Likeness of two fingerprints, 0 to 1; equal ones have 1."""
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    rows = [np.frombuffer(x, np.uint8, offset=1).reshape(-1, FILTER_BITS // 8) for x in (left, right)]
    dense = left[0] and right[0]
    short, long = sorted((x[:1] if dense else x[made[0] :] for x, made in zip(rows, (left, right), strict=True)), key=len)
    if not len(short):
        return 0.0
    short_bits, long_bits = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (short, long))
    best = np.empty(len(short))
    for k, row in enumerate(short):
        common = np.bitwise_count(long & row).sum(axis=1, dtype=np.int64)
        chance = short_bits[k] * long_bits / FILTER_BITS
        most = np.minimum(short_bits[k], long_bits)
        best[k] = ((common - chance) / np.maximum(most - chance, 1)).max()
    return float(np.clip(best, 0, 1).mean())


def add_fingerprints(docs: DataFrame, rarity: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the text columns replaced by fingerprints.

    ``columns`` names the fingerprint column of each text column.  A
    fingerprint is binary, as ``fingerprints`` makes it.  Equal texts have equal
    fingerprints; a null or empty text has an empty one.
    """
    kept = [c for c in docs.columns if c not in columns]
    schema = docs.select(*kept, *(F.lit(b"").alias(name) for name in columns.values())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for column in columns:
                found = [x for _, texts in words.text_groups(batch.column(column)) for x in fingerprints(texts, rarity)]
                made.append(pa.array(found, pa.binary()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, *columns.values()])

    return docs.mapInArrow(run, schema)


def fingerprint_likeness(left: str, right: str) -> Column:
    """Likeness of two fingerprint columns, 0 to 1."""
    return F.pandas_udf(_likeness_of_rows, "double")(left, right)


def _likeness_of_rows(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([likeness(bytes(a), bytes(b)) for a, b in zip(left, right, strict=True)], dtype=float)
