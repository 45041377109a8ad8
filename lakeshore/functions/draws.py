"""Deterministic pseudo-random draws for synthetic data and defect injection.

``rand(seed)`` depends on how rows fall into partitions.  Here every draw is a
hash of (seed, tag, row key): the same seed gives the same rows on any cluster
and any partitioning, each draw has its own tag so draws are independent, and
nothing needs a shuffle or a driver-side random stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_52 = float(1 << 52)


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A draw in [0, 1): first 13 hex digits of md5('seed|tag|key...') over 2^52."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 13)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_TO_52)


def row_fingerprint(*cols: Column) -> Column:
    """64-bit hash of a whole row, the key of draws on tables without an id."""
    return F.xxhash64(*cols)


def uniform_int(u: Column, low: int, high_exclusive: int) -> Column:
    """Integer drawn uniformly from [low, high_exclusive) by the draw ``u``."""
    span = high_exclusive - low
    return (F.lit(low) + F.floor(u * F.lit(span))).cast("int" if high_exclusive <= 1 << 31 else "bigint")


def uniform_choice(u: Column, values: Sequence) -> Column:
    """One of ``values`` drawn uniformly by the draw ``u``."""
    index = (F.floor(u * F.lit(len(values))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def weighted_choice(u: Column, weighted: Sequence[tuple[object, float]]) -> Column:
    """A value drawn by weight: compare ``u`` with the cumulative weights.

    Weights need not sum to one; they are normalised here.  The last value
    takes whatever share rounding leaves.
    """
    total = float(sum(w for _, w in weighted))
    expr = None
    cumulative = 0.0
    for value, weight in weighted[:-1]:
        cumulative += weight / total
        branch = (u < F.lit(cumulative), F.lit(value))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    last = F.lit(weighted[-1][0])
    return last if expr is None else expr.otherwise(last)
