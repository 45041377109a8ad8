"""Streaming customer master: apply the change feed as changes land.

Changes can land out of order, so arrival order never counts.  The changes of
a customer are kept as state, in Spark's state store, by ranges of 256
log positions.  A micro-batch looks up only the ranges that its changes fall into, and a customer with
very many changes is spread over many of them.

Of a range, three changes can still matter to the customer's record: the last one,
the last deletion, and the first insert or update after that, which may have
created the customer.  Each batch stores these for the ranges that it touched, and readers apply the latest
ones to the snapshot in ``change_seq`` order.  A late change with a lower ``change_seq``
therefore can't overwrite newer state, and a redelivered change applies
once.  Batches are idempotent partitions, so a restart loses and repeats
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.merge import OPS, apply_changes
from lakeshore.schema import CUSTOMER_ATTRIBUTES, MASTER_SCHEMA
from lakeshore.streaming.batchlog import latest_per_key, read_batches, run_available, write_batch

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_ATTRIBUTES]
    + [T.StructField("landed_at", T.TimestampNTZType())]
)

#: Log positions whose changes are kept together.
RANGE = 256

_CHANGE = [f for f in CHANGE_SCHEMA.fields if f.name not in ("customer_id", "landed_at")]
_RANGE_SCHEMA = T.StructType(
    [
        T.StructField("range", T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("first_seq", T.LongType())])),
        T.StructField("changes", T.ArrayType(T.StructType(_CHANGE))),
    ]
)


def is_known() -> Column:
    """Whether a change has an operation that can be applied."""
    return F.coalesce(F.upper("op").isin(*OPS), F.lit(False))


def changes_that_matter(changes: DataFrame) -> DataFrame:
    """For each ``range`` of log positions of a customer, the ``changes`` that a later one can't outdate.

    Images are kept for the last change only, so the state of a range stays small.
    """
    op, bare = F.upper("op"), [F.lit(None).cast("string").alias(c) for c in CUSTOMER_ATTRIBUTES]
    moves = F.struct("change_seq", op.alias("op"), "changed_at", *bare)
    image = F.struct("change_seq", op.alias("op"), "changed_at", *CUSTOMER_ATTRIBUTES)
    first = F.floor(F.col("change_seq") / RANGE) * RANGE
    found = changes.groupBy(F.struct("customer_id", first.alias("first_seq")).alias("range")).agg(
        F.max(image).alias("last"), F.collect_set(moves).alias("moves")
    )
    deleted = F.array_max(F.filter("moves", lambda m: m["op"] == "D"))
    found = found.withColumn("deleted", deleted)
    after = F.filter("moves", lambda m: (m["op"] != "D") & (m["change_seq"] > F.coalesce(F.col("deleted.change_seq"), F.lit(-1 << 62))))
    earlier = F.filter(F.array("deleted", F.array_min(after)), lambda m: m["change_seq"] < F.col("last.change_seq"))
    return found.select("range", F.concat(F.array("last"), earlier).alias("changes"))


def read_change_landing(spark: SparkSession, landing: str, files_per_batch: int = 31) -> DataFrame:
    """Stream change-feed files of a landing folder, oldest files first."""
    return (
        spark.readStream.schema(CHANGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .select(*[f.name for f in CHANGE_SCHEMA.fields])
    )


class CustomerMasterStream:
    """The customer master kept current from a stream of changes."""

    def __init__(self, root: str, snapshot: DataFrame):
        self.root = root.rstrip("/")
        self.snapshot = snapshot.select(*[f.name for f in MASTER_SCHEMA.fields])
        self.ranges = f"{self.root}/ranges"
        self.quarantine = f"{self.root}/quarantine"

    def master(self, spark: SparkSession) -> DataFrame:
        """The current master; can be read while the stream runs."""
        latest = latest_per_key(read_batches(spark, self.ranges, _RANGE_SCHEMA), "range")
        changes = latest.select("range.customer_id", F.inline("changes"))
        return apply_changes(self.snapshot, changes, "customer_id", CUSTOMER_ATTRIBUTES)

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, then stop (restartable)."""
        matter = changes_that_matter(stream.where(is_known()))
        run_available(matter, lambda rows, n: write_batch(rows, self.ranges, n), f"{self.root}/_checkpoint")
        unknown = stream.where(~is_known())
        run_available(unknown, lambda rows, n: write_batch(rows, self.quarantine, n), f"{self.root}/_checkpoint_quarantine")
