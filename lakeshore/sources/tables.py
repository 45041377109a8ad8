"""Reading the lakehouse's input tables (one Parquet folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps declared types (zone-less timestamps stay TIMESTAMP_NTZ) and
    lets Spark push filters and column pruning into the scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
