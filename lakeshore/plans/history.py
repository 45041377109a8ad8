"""Customer tables maintained by merge: the version history and the current master.

A table is kept in numbered versions (``v=<n>``) next to a log of the changes
already applied.  A run takes the changes not yet in the log,
recomputes just the customers they touch and those new in the
snapshot (from their snapshot row and all their logged and new changes, in
``change_seq`` order) and writes the next version: the untouched customers' rows
as they were plus the recomputed ones.  A run with nothing new writes nothing.  The version is written before the log is extended, and
readers take the highest complete version, so a stop at any point leaves a
consistent table and a rerun with no new changes gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from lakeshore.operators.merge import apply_changes, merge_by_key, scd2_history
from lakeshore.schema import CUSTOMER_ATTRIBUTES


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str) -> list[int]:
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[2:]))
    return sorted(done)


class MergedCustomers:
    """A customer table that takes only the changes it doesn't have yet."""

    #: Folder of the table's versions.
    name = "table"

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.tables = f"{self.root}/{self.name}"
        self.log = f"{self.root}/applied_changes"

    def rebuild(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """The table's rows of some customers, from their snapshot rows and all their changes."""
        raise NotImplementedError

    def current(self, spark: SparkSession) -> DataFrame | None:
        versions = _versions(spark, self.tables)
        if not versions:
            return None
        return spark.read.parquet(f"{self.tables}/v={versions[-1]}")

    def _applied(self, spark: SparkSession, like: DataFrame) -> DataFrame:
        path, fs = _fs(spark, self.log)
        if not fs.exists(path):
            return spark.createDataFrame([], like.schema)
        return spark.read.schema(like.schema).parquet(self.log)

    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` (valid, one row per change_seq) and customers not seen before; return the table."""
        spark = changes.sparkSession
        applied = self._applied(spark, changes)
        new = changes.join(applied.select("change_seq"), "change_seq", "left_anti")
        touched = new.select("customer_id").distinct()
        current = self.current(spark)
        if current is None:
            # The first version holds every customer, so there is nothing to keep apart.
            merged = self.rebuild(snapshot, changes.where("customer_id IS NOT NULL"))
        else:
            added = snapshot.where("customer_id IS NOT NULL").select("customer_id")
            touched = touched.unionByName(added.join(current, "customer_id", "left_anti")).distinct()
            if touched.isEmpty():
                return current
            history_changes = applied.unionByName(new).join(touched, "customer_id", "left_semi")
            start = snapshot.join(touched, "customer_id", "left_semi")
            merged = merge_by_key(current, self.rebuild(start, history_changes), touched, "customer_id")
        versions = _versions(spark, self.tables)
        target = f"{self.tables}/v={(versions[-1] + 1) if versions else 1}"
        merged.write.mode("overwrite").parquet(target)
        new.write.mode("append").parquet(self.log)
        return spark.read.parquet(target)


class CustomerHistory(MergedCustomers):
    """Type-2 history: every version of every customer."""

    name = "history"

    def rebuild(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return scd2_history(snapshot, changes, "customer_id", CUSTOMER_ATTRIBUTES)


class CustomerMaster(MergedCustomers):
    """One row per customer; those removed stay as rows that say ``deleted``."""

    name = "master"

    def rebuild(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        state = apply_changes(snapshot, changes, "customer_id", CUSTOMER_ATTRIBUTES).withColumn("deleted", F.lit(False))
        gone = changes.select("customer_id").distinct().join(state.select("customer_id"), "customer_id", "left_anti")
        return state.unionByName(gone.withColumn("deleted", F.lit(True)), allowMissingColumns=True)
