"""Defect injection: controlled damage for testing a cleaning pipeline.

Each injector chooses rows independently with its own hash draw of (seed,
tag, key), so defects can overlap, the chosen rows do not depend on
partitioning, and a rerun with the same seed damages the same rows.  ``key``
is a row id, or for tables without one
:func:`lakeshore.functions.draws.row_fingerprint` of the whole row after
``number_copies``, which tells identical rows apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.draws import uniform, uniform_int


#: Identical rows that one step of ``number_copies`` lists at a time.
_COPIES_AT_ONCE = 1 << 16


def number_copies(df: DataFrame, out: str) -> DataFrame:
    """Add ``out``, which numbers identical rows from 0.

    Identical rows are counted before the shuffle and listed again after it, so
    a row repeated any number of times travels once per map task.
    """
    last = F.col("__copies") - 1
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("__copies"))
    blocks = counted.withColumn("__block", F.explode(F.sequence(F.lit(0), F.floor(last / _COPIES_AT_ONCE))))
    first = F.col("__block") * _COPIES_AT_ONCE
    numbers = F.sequence(first, F.least(first + _COPIES_AT_ONCE - 1, last))
    return blocks.select(*df.columns, F.explode(numbers).alias(out))


def inject_nulls(df: DataFrame, col: str, frac: float, key: Column, seed: int, tag: str | None = None) -> DataFrame:
    """Set ``col`` to NULL on a ``frac`` share of rows."""
    chosen = uniform(seed, tag or f"null:{col}", key) < F.lit(frac)
    return df.withColumn(col, F.when(~chosen, F.col(col)))


def inject_value(df: DataFrame, col: str, value, frac: float, key: Column, seed: int,
                 tag: str | None = None) -> DataFrame:
    """Set ``col`` to ``value`` on a ``frac`` share of rows (NULLs included)."""
    chosen = uniform(seed, tag or f"value:{col}", key) < F.lit(frac)
    dtype = df.schema[col].dataType
    return df.withColumn(col, F.when(chosen, F.lit(value).cast(dtype)).otherwise(F.col(col)))


def inject_date_inversion(df: DataFrame, start: str, end: str, frac: float, key: Column, seed: int,
                          days: range = range(1, 5), tag: str = "invert") -> DataFrame:
    """On a ``frac`` share of rows set ``end`` to ``start`` minus 1..4 whole days."""
    chosen = uniform(seed, tag, key) < F.lit(frac)
    lag = uniform_int(uniform(seed, f"{tag}:days", key), days.start, days.stop)
    earlier = F.timestamp_add("DAY", -lag, F.col(start))
    return df.withColumn(end, F.when(chosen, earlier).otherwise(F.col(end)))


def inject_duplicates(df: DataFrame, frac: float, key: Column, seed: int, copy_col: str = "copy",
                      tag: str = "dup") -> DataFrame:
    """Append one identical copy of a ``frac`` share of rows; ``copy_col`` is 0 or 1.

    One scan: each row explodes into itself and, when chosen, its copy, so the
    input is never read twice as a union would.
    """
    chosen = uniform(seed, tag, key) < F.lit(frac)
    copies = F.when(chosen, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return df.withColumn(copy_col, F.explode(copies)).withColumn(copy_col, F.col(copy_col).cast("int"))


def inject_replacement(df: DataFrame, col: str, old: str, new: str, frac: float, key: Column, seed: int,
                       tag: str | None = None) -> DataFrame:
    """Replace every ``old`` by ``new`` in ``col`` on a ``frac`` share of rows."""
    chosen = uniform(seed, tag or f"replace:{col}", key) < F.lit(frac)
    return df.withColumn(col, F.when(chosen, F.replace(F.col(col), F.lit(old), F.lit(new))).otherwise(F.col(col)))


def inject_padding(df: DataFrame, col: str, frac: float, key: Column, seed: int, tag: str | None = None) -> DataFrame:
    """Put one space on each side of ``col`` on a ``frac`` share of rows."""
    chosen = uniform(seed, tag or f"pad:{col}", key) < F.lit(frac)
    return df.withColumn(col, F.when(chosen, F.concat(F.lit(" "), F.col(col), F.lit(" "))).otherwise(F.col(col)))


def null_where(df: DataFrame, cols: Sequence[str], condition: Column) -> DataFrame:
    """NULL ``cols`` wherever ``condition`` is true; a NULL condition changes nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(~hit, F.col(c)) for c in cols})
