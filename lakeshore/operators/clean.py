"""Cleaning operators: deduplication, repairs, imputation and filters.

Each operator is a lazy function from DataFrame to DataFrame with column names
as arguments, so it works on any table.  :func:`lakeshore.plans.orders.clean_orders`
chains them into the silver cleaning of order records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.text import normalize_email as _normalize_email
from lakeshore.functions.text import null_unless_matches as _null_unless_matches
from lakeshore.functions.text import strip_spaces

_RANK = "__lakeshore_rank"


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None
) -> DataFrame:
    """Keep one row per key, the first by ``prefer``, then by every other column.

    NULL keys form one key.  Ties are broken by all remaining columns in table
    order (ascending, NULLs last), so the kept row never depends on how rows
    arrived.  ``row_number() = 1`` lets Spark keep only the best row per key on
    the map side before the shuffle, so even a key holding a third of the
    rows reaches the reducer as one row per map task.
    """
    prefer = list(prefer or [])
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    window = Window.partitionBy(*keys).orderBy(*prefer, *rest)
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces; tabs and inner spaces stay."""
    return df.withColumns({c: strip_spaces(F.col(c)) for c in cols})


def exact_mean(col: Column) -> Column:
    """Mean of the non-NULL values, summed exactly.

    Floating-point ``avg`` drifts with summation order (2,000 copies of
    3299.90 average to 3299.900000000094).  Summing as DECIMAL makes the mean
    independent of partitioning.  Values that no decimal holds (NaN, infinities and anything from
    1e18 up) are summed beside the others, which stay exact.
    """
    fits = F.abs(col) < F.lit(1e18)
    exact = F.coalesce(F.sum(F.when(fits, col).cast("decimal(38,10)")).cast("double"), F.lit(0.0))
    rest = F.coalesce(F.sum(F.when(~fits, col)), F.lit(0.0))
    return F.when(F.count(col) > 0, (exact + rest) / F.count(col).cast("double"))


def group_means(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """One row per group with the exact mean of ``col`` (partial aggregation first)."""
    return df.groupBy(*by).agg(exact_mean(F.col(col)).alias("__group_mean"))


def impute_group_mean(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill NULLs of ``col`` with the mean of its group; an all-NULL group stays NULL.

    The means are a grouped aggregate joined back null-safely (a NULL key is a
    group of its own).  A window over the group would shuffle every row by a
    possibly skewed key; the aggregate combines on the map side.  Only rows that
    lack a value take part in the join, so all others stay where they are.
    """
    keys = {k: f"__group_key_{i}" for i, k in enumerate(by)}
    means = group_means(df, col, by).withColumnsRenamed(keys)
    on = [F.col(k).eqNullSafe(F.col(alias)) for k, alias in keys.items()]
    joined = df.where(F.col(col).isNull()).join(means, on=on, how="left")
    mean = F.col("__group_mean").cast(df.schema[col].dataType)
    filled = joined.select(*[mean.alias(c) if c == col else F.col(c) for c in df.columns])
    return df.where(F.col(col).isNotNull()).union(filled)


def filter_range(
    df: DataFrame, col: str, min_value: object = None, max_value: object = None
) -> DataFrame:
    """Keep rows with ``min_value <= col <= max_value``; NULL never qualifies."""
    cond = F.col(col).isNotNull()
    if min_value is not None:
        cond = cond & (F.col(col) >= F.lit(min_value))
    if max_value is not None:
        cond = cond & (F.col(col) <= F.lit(max_value))
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (NaN is a value here)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def swap_inverted(df: DataFrame, start: str, end: str) -> DataFrame:
    """Swap ``start`` and ``end`` where both are present and ``start > end``.

    Equal values and NULLs stay as they are; ``least``/``greatest`` would skip
    NULLs and invent an end value.
    """
    inverted = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) > F.col(end))
    return df.withColumns(
        {
            start: F.when(inverted, F.col(end)).otherwise(F.col(start)),
            end: F.when(inverted, F.col(start)).otherwise(F.col(end)),
        }
    )


def normalize_email(df: DataFrame, col: str) -> DataFrame:
    """Normalise an email column in place (see :func:`lakeshore.functions.normalize_email`)."""
    return df.withColumn(col, _normalize_email(F.col(col)))


def null_unless_matches(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """NULL the values of ``col`` that contain no match of ``pattern``."""
    return df.withColumn(col, _null_unless_matches(F.col(col), pattern))

