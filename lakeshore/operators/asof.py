"""As-of join: attach to every row the interval of its key that is valid at the row's time.

An equi-join on the key would pair every row of a key with every interval of
it, which a key with many of both doesn't survive.  Here the intervals are
first cut at each other's borders into stretches with one valid interval each.  Then rows
and stretches are sorted together by key and time over the cluster, and every row takes
the last stretch before it.  The sorted rows are cut into blocks of equal size,
whatever keys they hold, and each block starts from the last stretch of the blocks
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import stored_step

_BLOCK_BITS = 33  # monotonically_increasing_id numbers the rows of a partition below this bit
_OPEN_END = "TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'"


def in_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` sorted over the cluster and stored, with its order as ``__place`` and blocks of about equal size as ``__block``.

    ``order`` should tell rows of a frequent key apart, or they stay in one block.
    """
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(blocks, *order).sortWithinPartitions(*order)
    placed = stored_step(placed.withColumn("__place", F.monotonically_increasing_id()), "blocks")
    return placed.withColumn("__block", F.shiftright("__place", _BLOCK_BITS))


def _numbered(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with its rows numbered 0, 1, ... in ``order`` as ``__n``."""
    placed = in_blocks(df, order)
    sizes = placed.groupBy("__block").agg(F.count("*").alias("size"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block reaches the single task of this window, and the broadcast.
    offsets = sizes.select("__block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    number = F.col("offset") + F.col("__place").bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
    return placed.join(F.broadcast(offsets), "__block").withColumn("__n", number).drop("__block", "__place", "offset")


def stretches(intervals: DataFrame, key: str, start: str, end: str, rank: str) -> DataFrame:
    """Cut overlapping intervals into stretches: ``key``, ``at`` and the ``valid`` interval from then on.

    ``valid`` holds the columns of the interval with the highest ``rank``, or is null
    where none is valid.  An interval holds its start but not its end; a null end is
    open; one that ends where it starts is never valid.  The work grows with
    the number of stretches that intervals cover: one each if they don't overlap.
    """
    ends = F.coalesce(F.col(end), F.expr(_OPEN_END))
    spans = intervals.select(F.col(key).alias("key"), F.col(start).alias("from"), ends.alias("to"), F.struct(F.col(rank).alias("__rank"), *intervals.columns).alias("valid"))
    spans = stored_step(spans.where("key IS NOT NULL AND from < to"), "spans")
    borders = _numbered(spans.select("key", F.col("from").alias("at")).union(spans.select("key", "to")).distinct(), ["key", "at"])
    covered = spans.join(borders.select("key", F.col("at").alias("from"), F.col("__n").alias("first")), ["key", "from"]).join(
        borders.select("key", F.col("at").alias("to"), F.col("__n").alias("behind")), ["key", "to"]
    )
    covered = covered.select("valid", F.explode(F.sequence("first", F.col("behind") - 1)).alias("__n"))
    best = covered.groupBy("__n").agg(F.max("valid").alias("valid"))
    return borders.join(best, "__n", "left").select("key", "at", "valid")


def join_valid_at(
    rows: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str, rank: str, values: Sequence[str]
) -> DataFrame:
    """``rows`` with the ``values`` of the interval of their ``key`` that is valid at time ``at``.

    Of several valid intervals the one with the highest ``rank`` counts.  A row
    whose key or time is null, or for which no interval is valid, stays and gets nulls.
    Every row of ``rows`` comes back once, repeated ones included.
    """
    cuts = stretches(intervals.select(key, start, end, rank, *(v for v in values if v not in (key, start, end, rank))), key, start, end, rank)
    cuts = cuts.select("key", "at", F.struct("key", "at", *(F.col("valid")[v].alias(f"v_{v}") for v in values)).alias("cut"))
    # A stretch has no tie, so it sorts before the rows at its very time.
    events = rows.select(F.col(key).alias("key"), F.col(at).alias("at"), F.monotonically_increasing_id().alias("tie"), F.struct("*").alias("row"))
    placed = in_blocks(events.unionByName(cuts, allowMissingColumns=True), ["key", "at", "tie"])
    last = placed.groupBy("__block").agg(F.max("cut").alias("cut"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("__block", F.max("cut").over(earlier).alias("carried"))
    so_far = Window.partitionBy("__block").orderBy("__place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = placed.join(F.broadcast(carried), "__block").withColumn("found", F.greatest("carried", F.max("cut").over(so_far)))
    holds = F.col("at").isNotNull() & (F.col("found.key") == F.col("key"))
    return found.where("row IS NOT NULL").select("row.*", *(F.when(holds, F.col("found")[f"v_{v}"]).alias(v) for v in values))
