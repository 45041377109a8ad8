"""Quality rules of whole texts, with an isolation forest over their statistics.

``text_statistics`` counts what the rules need in every document.  Hard limits
on those counts reject a document at once.  The rest are judged by how easily
random splits set their statistics apart from the other documents': short paths
mean an unusual document.  How short is too short is read off labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm import words
from lakeshore.llm.storage import stored

_RULE = words.WordRule(words.WHITE_SPACE, fold_case=False)
_SPACES = bytes(sorted(words.WHITE_SPACE))
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(0x41, 0x5B))
_DIGITS = bytes(range(0x30, 0x3A))
_MARKS = b"!?;:\"'()[]{}=_/\\+@^~`"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks"]

#: Words in a window that must not come back within a text.
WINDOW = 8


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the counts of ``COUNTS``.

    Words are runs of anything but white space; ``n_repeat_words`` counts the
    words inside eight-word windows that occur twice or more in the text.  A
    null text counts as an empty one.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.text_groups(batch.column(1)):
                hashes, _, bounds = words.words_of(texts, _RULE)
                counts = [_counts(t, hashes[bounds[k] : bounds[k + 1]]) for k, t in enumerate(texts)]
                columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *columns], [id_column, *COUNTS])

    return source.mapInArrow(run, ", ".join([f"`{id_column}` {kind}", *(f"{c} long" for c in COUNTS)]))


def _counts(text: bytes, hashes: np.ndarray) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]

    def among(some: bytes) -> int:
        return len(text) - len(text.translate(None, some))

    return (
        len(hashes),
        len(text.translate(None, _CONTINUATION + _SPACES)),
        among(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        len(lines),
        among(_CAPITALS),
        among(_DIGITS),
        among(_MARKS),
    )


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside windows of ``WINDOW`` words that occur at least twice."""
    if len(hashes) <= WINDOW:
        return 0
    windows = words.runs(hashes, WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def base_failed() -> Column:
    """Documents of under 20 words, or with over 30 % of their words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def features() -> list[Column]:
    """The statistics that the forest splits on; none depends on text length."""

    def per(top: str, bottom: str) -> Column:
        return F.col(top) / F.greatest(F.col(bottom), F.lit(1))

    return [
        per("word_chars", "n_words"),
        F.sqrt(per("n_symbols", "word_chars")),
        F.sqrt(per("n_capitals", "word_chars")),
        F.sqrt(per("n_marks", "word_chars")),
        per("n_dup_lines", "n_lines"),
        per("n_repeat_words", "n_words"),
    ]


@dataclass(frozen=True)
class Forest:
    """Isolation trees in heap order: node ``i`` splits into ``2i + 1`` and ``2i + 2``.

    A leaf has feature -1; its path length counts the splits that its own rows
    would still take on average.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1; short average paths score high."""
        total = np.zeros(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            moving = np.flatnonzero(feature[node] >= 0)
            while len(moving):
                at = node[moving]
                right = rows[moving, feature[at]] >= split[at]
                node[moving] = 2 * at + 1 + right
                moving = moving[feature[node[moving]] >= 0]
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / _average_path(ROWS_PER_TREE))


#: Trees of a forest, and rows that each tree isolates.
TREES = 128
ROWS_PER_TREE = 256
_DEPTH = 10


def _average_path(rows: int) -> float:
    """Average number of random splits that isolate one of ``rows`` rows."""
    if rows < 2:
        return 0.0
    return 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def grow_forest(rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 0) -> Forest:
    """Grow isolation trees, each on its own random part of ``rows``.

    Splits fall anywhere between ``low`` and ``high``, the range of all rows
    that will be scored, so a region without any of ``rows`` is cut off early
    and its path stays short.
    """
    random = np.random.RandomState(seed)
    nodes = 2 ** (_DEPTH + 1) - 1
    feature = np.full((TREES, nodes), -1)
    split, path = np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
    for tree in range(TREES):
        part = rows[random.choice(len(rows), min(ROWS_PER_TREE, len(rows)), replace=False)]
        open_nodes = [(0, 0, part, low, high)]
        while open_nodes:
            node, depth, part, low_side, high_side = open_nodes.pop()
            if depth == _DEPTH or len(part) < 2:
                path[tree, node] = depth + _average_path(len(part))
                continue
            chosen = random.randint(rows.shape[1])
            at = random.uniform(low_side[chosen], high_side[chosen])
            feature[tree, node], split[tree, node] = chosen, at
            right = part[:, chosen] >= at
            here = np.arange(len(low)) == chosen
            open_nodes.append((2 * node + 1, depth + 1, part[~right], low_side, np.where(here, at, high_side)))
            open_nodes.append((2 * node + 2, depth + 1, part[right], np.where(here, at, low_side), high_side))
    return Forest(feature, split, path)


def smallest_hashes(rows: DataFrame, hash_of: Column, most: int, *ties: str) -> DataFrame:
    """The ``most`` rows with the smallest hashes, or all if there are fewer.

    Rows are first cut at a hash that leaves a few more than ``most`` in all, so
    what the partitions hand on doesn't grow with their number.
    """
    share = min(1.0, (1.25 * most + 1000) / max(rows.count(), 1))
    highest = min(int((share - 0.5) * 2**64), 2**63 - 1)
    return rows.where(hash_of <= highest).orderBy(hash_of, *ties).limit(most)


def anomaly_scores(statistics: DataFrame, usual: DataFrame, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """``statistics`` with a column ``anomaly``: how far each row is from the usual ones.

    The forest grows on at most ``TREES * ROWS_PER_TREE`` rows of ``usual``
    (rows of ``statistics``), those with the smallest hashes of id and seed.
    Every row is scored; without usual rows every score is 0.
    """
    shares = statistics.withColumn("shares", F.array(*features()))
    width = len(features())
    edge = shares.agg(*(f(F.col("shares")[k]) for f in (F.min, F.max) for k in range(width))).first()
    drawn = smallest_hashes(usual, F.xxhash64(id_column, F.lit(seed)), TREES * ROWS_PER_TREE, *COUNTS)
    sample = drawn.select(F.array(*features()).alias("shares")).collect()
    if not sample:
        return statistics.withColumn("anomaly", F.lit(0.0))
    forest = grow_forest(np.array([r.shares for r in sample]), np.array(edge[:width]), np.array(edge[width:]), seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("shares").to_pylist()).reshape(batch.num_rows, width)
            yield batch.drop_columns(["shares"]).append_column("anomaly", pa.array(forest.scores(rows), pa.float64()))

    return shares.mapInArrow(run, statistics.withColumn("anomaly", F.lit(0.0)).schema)


def calibrated_limit(scored: DataFrame, good: Column, most_lost: float = 0.002) -> float:
    """Lowest anomaly limit that rejects at most a share ``most_lost`` of the good labelled rows.

    Counts go by thousandths of the score, so what reaches the driver is small
    whatever the number of labelled rows.  Without good rows nothing is rejected.
    """
    bins = scored.where(good).groupBy(F.floor(F.col("anomaly") * 1000).alias("bin")).count().collect()
    allowed = most_lost * sum(r["count"] for r in bins)
    limit = 1001
    for row in sorted(bins, key=lambda r: -r["bin"]):
        allowed -= row["count"]
        limit = row["bin"] + (allowed < 0)
        if allowed < 0:
            break
    return limit / 1000


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every document by the hard limits and by the forest.

    ``labels`` has the id and ``quality`` (1 good, 0 bad).  Returns the id, the
    counts, ``base_failed``, ``anomaly`` and ``kept``.  A null or empty text
    fails the hard limits; rows with equal ids and texts get equal results.
    """
    statistics = stored(text_statistics(docs, id_column, text).withColumn("base_failed", base_failed()), "statistics")
    good = labels.where("quality = 1").select(id_column).distinct()
    usual = statistics.where("NOT base_failed").join(good, id_column, "left_semi")
    scored = anomaly_scores(statistics, usual, id_column)
    limit = calibrated_limit(scored.join(good, id_column, "left_semi"), ~F.col("base_failed"))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
