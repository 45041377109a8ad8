"""Streaming order jobs: continuous silver cleaning, hourly sales and feed quality.

The order feed arrives as files in a landing folder, read with
``readStream`` in landing order.  Each micro-batch is handled by
``foreachBatch`` and written as its own partition of a merge-on-read table
(:mod:`lakeshore.streaming.batchlog`); Spark's checkpoint records which files
each batch read, so a restart replays only the unfinished batch, which
replaces its own partition.

* Silver: the best copy of every order seen so far is kept as state by order id, in
  Spark's state store.  A micro-batch looks up only the orders that it brings and hands
  on their best copies, whatever has come before.  "Best" is a
  total order (usable email, earliest landing, then the smallest row), so it doesn't matter in
  which batch a copy came.  Each batch stores these orders as silver rows; readers take the latest
  row of each order.  Rows landing more than 30 days after the order are diverted to
  a side table.
* Hourly sales: for the orders a batch touched, the batch writes minus their
  silver row before it and plus their silver row after it, per hour window;
  readers sum the changes, so a replaced copy never counts twice.  The state says which
  orders came in an earlier batch too, so only those are looked up.
* Rule counts: counts add up, so a batch writes its own per-day counts and
  readers sum them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.text import OUTER_WHITESPACE, STRICT_EMAIL, clean_email, strip_spaces
from lakeshore.operators.clean import swap_inverted
from lakeshore.plans.orders import STATUSES
from lakeshore.schema import FEED_COLUMNS, FEED_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from lakeshore.streaming.batchlog import BATCH, latest_per_key, read_batches, run_available, write_batch

LATE_AFTER_DAYS = 30
_DAY_MICROS = 86_400_000_000


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 31) -> DataFrame:
    """Stream the order feed files of a landing folder, oldest files first.

    Files sit in the folder itself or in ``key=value`` sub-folders (for
    example one per landing day); each trigger takes up to
    ``files_per_batch`` new files.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .select(*FEED_COLUMNS)
    )


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """Landed more than ``days`` whole days after the order (NULL order date: never)."""
    lag = F.expr("timestampdiff(MICROSECOND, order_date, landed_at)")
    return F.coalesce(lag > F.lit(days * _DAY_MICROS), F.lit(False))


def preference_key() -> Column:
    """Total order of copies of one order: usable email, earliest landing, smallest row."""
    parts = [clean_email(F.col("customer_email")).isNull().alias("email_unusable")]
    for c in ["landed_at"] + [c for c in FEED_COLUMNS if c not in ("order_id", "landed_at")]:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*parts)


def best_copies(rows: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """One row per key: the preferred copy of the order (map-side combined ``min_by``)."""
    cols = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), preference_key()).alias("__row"))
    return best.select(*keys, *[F.col("__row")[c].alias(c) for c in cols])


def best_so_far(stream: DataFrame) -> DataFrame:
    """The best copy of every order of a stream, kept as state by order id.

    ``returning`` says whether an earlier batch brought the order too: all rows of a batch
    have its start as the current time.
    """
    timed = stream.withColumn("__now", F.current_timestamp())
    best = timed.groupBy("order_id").agg(
        F.min(preference_key()).alias("best"), F.min("__now").alias("first"), F.max("__now").alias("last")
    )
    columns = (F.col("order_id") if c == "order_id" else F.col("best")[c].alias(c) for c in FEED_COLUMNS)
    return best.select(*columns, (F.col("first") < F.col("last")).alias("returning"))


def with_repairs(deduped: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order columns after all row-level repairs (no price imputation), whether silver keeps the row as ``kept``, and ``keep``."""
    rows = deduped.withColumn("customer_name", strip_spaces(F.col("customer_name")))
    usable = F.coalesce(F.col("quantity") >= 1, F.lit(False)) & F.col("order_date").isNotNull()
    rows = swap_inverted(rows.withColumn("kept", usable), "order_date", "shipping_date")
    rows = rows.withColumn("customer_email", clean_email(F.col("customer_email")))
    return rows.select(*ORDER_COLUMNS, (F.col("kept") & F.col("customer_email").isNotNull()).alias("kept"), *keep)


def repair(deduped: DataFrame) -> DataFrame:
    """Row-level silver repairs and filters (no price imputation): the 17 order columns."""
    return with_repairs(deduped).where("kept").drop("kept")


_SILVER_SCHEMA = T.StructType([*ORDER_SCHEMA.fields, T.StructField("kept", T.BooleanType()), T.StructField("returning", T.BooleanType())])
#: What hourly sales need of a silver row.
_SALE_COLUMNS = ["order_id", "order_date", "quantity", "unit_price", "kept"]
#: Up to so many returning orders of a batch are sent to every task that looks for their earlier rows.
_BROADCAST_ORDERS = 1_000_000


class SilverStream:
    """Paths of the streaming silver table, its late rows and its hourly sales."""

    def __init__(self, root: str, hourly: bool = True):
        self.root = root.rstrip("/")
        self.with_hourly = hourly
        self.orders = f"{self.root}/orders"
        self.late = f"{self.root}/late_rows"
        self.hourly = f"{self.root}/hourly"

    def silver(self, spark: SparkSession) -> DataFrame:
        """The silver rows as of the last committed batch; can be read while the stream runs."""
        latest = latest_per_key(read_batches(spark, self.orders, _SILVER_SCHEMA), "order_id")
        return latest.where("kept").select(*ORDER_COLUMNS)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.late, FEED_SCHEMA).drop(BATCH)

    def hourly_sales(self, spark: SparkSession) -> DataFrame:
        """Orders, units and revenue per hour window: the sum of every batch's changes."""
        schema = T.StructType(
            [
                T.StructField("window_start", T.TimestampNTZType()),
                T.StructField("orders", T.LongType()),
                T.StructField("units", T.LongType()),
                T.StructField("revenue_cents", T.LongType()),
            ]
        )
        deltas = read_batches(spark, self.hourly, schema)
        totals = deltas.groupBy("window_start").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("orders", "units", "revenue_cents")]
        )
        return totals.where(F.col("orders") > 0).select(
            "window_start",
            F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
            "orders",
            "units",
            "revenue_cents",
        )

    def process(self, best: DataFrame, batch_id: int) -> None:
        """Store the orders that a batch touched, as silver rows."""
        spark = best.sparkSession
        write_batch(with_repairs(best, keep=["returning"]), self.orders, batch_id)
        if self.with_hourly:
            self._update_hours(spark, batch_id)

    def _update_hours(self, spark: SparkSession, batch_id: int) -> None:
        """Write how this batch changed each hour window.

        Only the orders this batch touched can change: their silver row before
        the batch is taken away and their silver row after it is added, so the
        per-window sums over all batches always equal the sums over silver.
        """
        stored = read_batches(spark, self.orders, _SILVER_SCHEMA)
        own = stored.where(F.col(BATCH) == batch_id)
        after = own.select(*_SALE_COLUMNS)
        touched = own.where("returning").select(F.col("order_id").alias("__touched"))
        if touched.count() <= _BROADCAST_ORDERS:
            touched = F.broadcast(touched)
        earlier = stored.where(F.col(BATCH) < batch_id).select(*_SALE_COLUMNS, BATCH)
        # NULL ids are one order too, so the lookup is NULL-safe.
        before = latest_per_key(earlier.join(touched, F.col("order_id").eqNullSafe(F.col("__touched")), "left_semi"), "order_id")
        signed = before.withColumn("__sign", F.lit(-1)).unionByName(after.withColumn("__sign", F.lit(1))).where("kept")
        cents = F.coalesce(revenue_cents(), F.lit(0))
        delta = signed.groupBy(hour_start(F.col("order_date")).alias("window_start")).agg(
            F.sum("__sign").cast("bigint").alias("orders"),
            F.sum(F.col("__sign") * F.col("quantity")).cast("bigint").alias("units"),
            F.sum(F.col("__sign") * cents).cast("bigint").alias("revenue_cents"),
        )
        write_batch(delta, self.hourly, batch_id)

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, then stop (restartable)."""
        late = is_late()
        run_available(best_so_far(stream.where(~late)), self.process, f"{self.root}/_checkpoint")
        run_available(stream.where(late), lambda rows, n: write_batch(rows, self.late, n), f"{self.root}/_checkpoint_late")


def hour_start(ts: Column) -> Column:
    """Start of the whole hour holding the zone-less ``ts``, whatever the session's time zone."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def revenue_cents() -> Column:
    """Revenue of a silver row in whole cents, rounding half up (NULL price: NULL)."""
    return F.floor(F.col("quantity") * F.col("unit_price") * F.lit(100) + F.lit(0.5)).cast("bigint")


RULE_COUNT_COLUMNS = [
    "rows",
    "null_order_date",
    "null_unit_price",
    "bad_quantity",
    "bad_email",
    "padded_name",
    "not_shipped_after",
    "bad_status",
]


def rule_count_metrics() -> list[Column]:
    """Per-row quality flags of the raw feed, counted."""
    email, name = F.col("customer_email"), F.col("customer_name")
    od, sd = F.col("order_date"), F.col("shipping_date")
    price = F.col("unit_price")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(od.isNull()).alias("null_order_date"),
        F.count_if(price.isNull() | F.isnan(price)).alias("null_unit_price"),
        F.count_if(F.coalesce(F.col("quantity") < 1, F.lit(True))).alias("bad_quantity"),
        F.count_if(email.isNotNull() & ~email.rlike(STRICT_EMAIL)).alias("bad_email"),
        F.count_if(name.isNotNull() & name.rlike(OUTER_WHITESPACE)).alias("padded_name"),
        F.count_if(sd.isNotNull() & ~F.coalesce(sd > od, F.lit(False))).alias("not_shipped_after"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES)).alias("bad_status"),
    ]


class RuleCountStream:
    """Raw-feed quality counts per landing day, written per batch and summed on read."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.counts = f"{self.root}/counts"
        self.checkpoint = f"{self.root}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        per_day = batch.groupBy(F.to_date(F.col("landed_at")).alias("landed_date")).agg(*rule_count_metrics())
        write_batch(per_day, self.counts, batch_id)

    def totals(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [T.StructField("landed_date", T.DateType())]
            + [T.StructField(c, T.LongType()) for c in RULE_COUNT_COLUMNS]
        )
        batches = read_batches(spark, self.counts, schema)
        return batches.groupBy("landed_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in RULE_COUNT_COLUMNS])

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)
