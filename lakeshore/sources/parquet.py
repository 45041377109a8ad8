"""Parquet sinks: one folder per table under a root."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing earlier output.

    Files are compressed with Zstandard: hashed keys are hexadecimal text, which it packs to
    about half the size that Spark's default, Snappy, leaves.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_parquet_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table to ``root/<name>``, unpartitioned, replacing that folder only.

    Each table is its own committed write, so a rerun after a failure
    rewrites every table.  Returns the folder of each table.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write_parquet(df, path)
        paths[name] = path
    return paths


def read_parquet_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read back tables written by :func:`write_parquet_tables`."""
    return {name: spark.read.parquet(path) for name, path in paths.items()}
