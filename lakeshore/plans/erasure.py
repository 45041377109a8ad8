"""Erasing the personal data of deleted customers from written order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.model import dim_customer
from lakeshore.schema import ORDER_COLUMNS

#: What an order says about the person who placed it. State and product stay for reports.
PERSONAL_COLUMNS = ["customer_name", "customer_email", "customer_city", "review"]


def deleted_customers(changes: DataFrame, master: DataFrame) -> DataFrame:
    """Ids with a deletion among ``changes`` that ``master`` has no row for, so nobody who came back."""
    deleted = changes.where(F.upper("op") == "D").select("customer_id").distinct()
    return deleted.join(master.select("customer_id"), "customer_id", "left_anti")


def erase_customers(orders: DataFrame, erased: DataFrame) -> DataFrame:
    """``orders`` with the personal columns of the customers in ``erased`` nulled, and ``erased`` saying where.

    Customers are matched by id alone.  Orders already erased stay as they are.
    """
    marks = erased.select("customer_id").distinct().withColumn("__gone", F.lit(True))
    gone = F.coalesce("__gone", F.lit(False))
    return orders.join(marks, "customer_id", "left").select(
        *(F.when(~gone, F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in ORDER_COLUMNS), gone.alias("erased")
    )


def write_erased(orders: DataFrame, erased: DataFrame, root: str) -> DataFrame:
    """Write the erased orders and the customer dimension built from them under ``root``; return the orders.

    Both tables have one place each and replace what was there, since a copy
    that an earlier run left would still hold what has to go now.  A table returned by an
    earlier run therefore can't be read any more.  ``orders`` must not be read from ``root``.
    """
    spark = orders.sparkSession
    erase_customers(orders, erased).write.mode("overwrite").parquet(f"{root}/orders")
    written = spark.read.parquet(f"{root}/orders")
    dim_customer(written).write.mode("overwrite").parquet(f"{root}/dim_customer")
    return written
