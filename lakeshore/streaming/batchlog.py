"""A table written one micro-batch at a time and merged when read.

Each micro-batch writes its rows into its own partition ``batch_id=<n>`` with
dynamic partition overwrite, so a batch replayed after a restart replaces
exactly what it wrote before: no row is lost or written twice.  Readers see
every committed batch and fold the batches together with an aggregate
(latest version per key, best row per key, or sums), which Spark combines on
the map side.  Writing costs only the batch's own rows, never a rewrite of
the whole table; :func:`compact` folds old batches into one when reads get
slow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on the executors' disks instead of in their memory, and saves only what changed.
_STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path`` (idempotent)."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed batches (with ``batch_id``); empty with ``schema`` if none yet."""
    if not _exists(spark, path):
        empty = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType(), True)])
        return spark.createDataFrame([], empty)
    return spark.read.schema(schema).parquet(path)


def latest_per_key(batches: DataFrame, key: str) -> DataFrame:
    """The row of the highest batch for each key (columns as written, no ``batch_id``)."""
    cols = [c for c in batches.columns if c not in (key, BATCH)]
    latest = batches.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("__row"))
    return latest.select(key, *[F.col("__row")[c].alias(c) for c in cols])


def compact(spark: SparkSession, path: str, schema: T.StructType, fold, target: str) -> None:
    """Write the folded table to ``target`` as a single batch 0 (a new table)."""
    write_batch(fold(read_batches(spark, path, schema)), target, 0)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything that has arrived to ``process``, batch by batch, and stop.

    Groups of a stream hand on those that a batch changed.  State is kept on disk unless the
    session chooses a state store.
    """
    spark = stream.sparkSession
    chosen = spark.conf.get(_STATE_PROVIDER, None)
    is_default = chosen is None or chosen.endswith("HDFSBackedStateStoreProvider")
    if is_default:
        spark.conf.set(_STATE_PROVIDER, _STATE_ON_DISK)
    try:
        writer = stream.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        if is_default:
            spark.conf.unset(_STATE_PROVIDER)
