"""Silver maintained one landing day at a time.

After day ``d`` the silver table must equal the full cleaning of every row
landed on or before ``d``: a later copy of an order may replace the kept one
(for example when the kept copy's email turns out unusable and the new one
is fine), and imputed prices follow the current product means.

Choosing a copy is a minimum under a total order, so it merges: the best
copy over days 1..d is the best of each day's best copies.  The table therefore
holds the best copies of each landing day (one row per order).  The silver table as of a day is the
cleaning of the copies up to that day, so it never holds an order twice.

A run works out the copies of all days that it has to merge in one pass, into a folder of its
own, and then commits the days one by one in date order.  The copies stay where choosing them left
them; each says its day, so they aren't moved again to sort them into days.  A commit is an empty
file whose name says which run holds the day, and the number and a digest of the rows
that it was merged from.  A run merges the days whose rows differ from that: days that were
never committed, new ones, and committed ones for which more rows have landed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.clean import dedupe_by_key
from lakeshore.plans.orders import clean_orders, order_preference, with_clean_email
from lakeshore.schema import FEED_SCHEMA

_COPIES_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("run", T.StringType())])


class Commit(NamedTuple):
    """What the name of a commit file says."""

    number: int
    day: dt.date
    rows: int
    digest: int
    run: str

    def file_name(self) -> str:
        return f"{self.number:012d}_{self.day}_{self.rows}_{self.digest}_{self.run}"

    @classmethod
    def parse(cls, name: str) -> Commit:
        number, day, rows, digest, run = name.split("_")
        return cls(int(number), dt.date.fromisoformat(day), int(rows), int(digest), run)


class IncrementalSilver:
    """A silver table merged by landing day; every day is a commit."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _commits(self, spark: SparkSession) -> dict[dt.date, Commit]:
        """The latest commit of every day."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits")
        system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if not system.exists(folder):
            return {}
        found = sorted(Commit.parse(status.getPath().getName()) for status in system.listStatus(folder))
        return {commit.day: commit for commit in found}

    def _commit(self, spark: SparkSession, commit: Commit) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/{commit.file_name()}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False).close()

    def copies(self, spark: SparkSession, days: list[dt.date]) -> DataFrame:
        """Best copies of those ``days`` that are committed."""
        commits = self._commits(spark)
        held = [(commits[day].run, day) for day in days if day in commits]
        if not held:
            return spark.createDataFrame([], FEED_SCHEMA)
        folders = sorted({f"{self.root}/copies/{run}" for run, _ in held})
        # A day that was merged again is still in the folder of its earlier run.
        current = F.broadcast(spark.createDataFrame(held, "run string, day date"))
        stored = spark.read.schema(_COPIES_SCHEMA).parquet(*folders)
        return stored.join(current, ["run", "day"], "left_semi").select(*FEED_SCHEMA.fieldNames())

    def merge_days(self, feed: DataFrame) -> list[dt.date]:
        """Merge, in date order, every landing day whose rows aren't all in the table yet; return those days.

        The calendar of days is small: one row per day reaches the driver.
        """
        spark = feed.sparkSession
        digest = F.sum(F.xxhash64(*FEED_SCHEMA.fieldNames()).cast("decimal(38,0)"))
        dated = feed.where("landed_at IS NOT NULL").withColumn("day", F.to_date("landed_at"))
        found = sorted(tuple(r) for r in dated.groupBy("day").agg(F.count("*"), digest).collect())
        known = self._commits(spark)
        merged = {(c.day, c.rows, c.digest) for c in known.values()}
        pending = [(day, rows, int(total)) for day, rows, total in found if (day, rows, int(total)) not in merged]
        if not pending:
            return []
        run, days = uuid.uuid4().hex, [day for day, _, _ in pending]
        rows = with_clean_email(dated.where(F.col("day").isin(days)))
        best = dedupe_by_key(rows, ["order_id", "day"], prefer=order_preference(rows)).select(*FEED_SCHEMA.fieldNames(), "day")
        best.withColumn("run", F.lit(run)).write.parquet(f"{self.root}/copies/{run}")
        first = max((c.number for c in known.values()), default=-1) + 1
        for number, state in enumerate(pending, first):
            self._commit(spark, Commit(number, *state, run))
        return days

    def silver(self, feed: DataFrame, as_of: dt.date | None = None) -> DataFrame:
        """The silver table over the committed landing days of ``feed``, up to ``as_of`` if given."""
        days = [r[0] for r in feed.where("landed_at IS NOT NULL").select(F.to_date("landed_at")).distinct().collect()]
        return clean_orders(self.copies(feed.sparkSession, [d for d in days if as_of is None or d <= as_of]))
