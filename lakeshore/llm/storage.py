"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import workspace


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of an operator, under the session's shared workspace."""
    return workspace(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later steps then start from files that survive lost executors, and a table
    that several steps need is computed once.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
