"""Silver jobs over the landed order feed: cleaning and each cleaning step alone.

Every job takes the session and the folder holding the input tables and
returns a DataFrame; jobs that must leave output behind write it under the
session's shared workspace (see :mod:`lakeshore.session`).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import LOOSE_EMAIL
from lakeshore.functions.text import normalize_email as normalize_email_expr
from lakeshore.functions.text import null_unless_matches as null_unless_matches_expr
from lakeshore.operators import clean
from lakeshore.plans import orders
from lakeshore.plans.lakehouse import write_silver
from lakeshore.session import run_output
from lakeshore.sources.tables import read_table

LATE_AFTER_DAYS = 30


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def silver_orders(spark: SparkSession, data_dir: str, with_csv: bool = False) -> DataFrame:
    """Clean the feed, write silver as Parquet to a folder of this run and read it back."""
    folder = run_output(spark, data_dir, "silver")
    write_silver(order_feed(spark, data_dir), f"{folder}/orders", f"{folder}/_audit", f"{folder}/orders_csv" if with_csv else None)
    return spark.read.parquet(f"{folder}/orders")


def clean_orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, repaired silver order rows, written as Parquet with a CSV copy and an audit beside them."""
    return silver_orders(spark, data_dir, with_csv=True)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through each cleaning stage of the order feed."""
    return orders.cleaning_audit(order_feed(spark, data_dir))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed row per order id, chosen as the silver cleaning chooses it."""
    feed = order_feed(spark, data_dir)
    return orders.dedupe_orders(feed).select(*feed.columns)


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with outer spaces stripped from customer names."""
    return clean.trim_columns(order_feed(spark, data_dir), ["customer_name"])


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated feed rows with missing prices filled by their product's mean."""
    return clean.impute_group_mean(dedupe_by_key(spark, data_dir), "unit_price", ["product_id"])


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a quantity of at least one."""
    return clean.filter_range(order_feed(spark, data_dir), "quantity", min_value=1)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that have an order date."""
    return clean.drop_missing(order_feed(spark, data_dir), ["order_date"])


def swap_inverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with inverted order and shipping dates swapped."""
    return clean.swap_inverted(order_feed(spark, data_dir), "order_date", "shipping_date")


def _distinct_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_feed(spark, data_dir).select(F.col("customer_email").alias("raw_email")).distinct()


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw email next to its normalised form."""
    return _distinct_emails(spark, data_dir).withColumn(
        "email", normalize_email_expr(F.col("raw_email"))
    )


def null_unless_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw email next to its normalised form, NULL unless loosely valid."""
    return _distinct_emails(spark, data_dir).withColumn(
        "email", null_unless_matches_expr(normalize_email_expr(F.col("raw_email")), LOOSE_EMAIL)
    )


def late_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that landed more than 30 days after the order was placed.

    The lag is measured between the zone-less timestamps themselves, in
    microseconds, so no time-zone shift or truncation to seconds moves a row
    across the limit.
    """
    feed = order_feed(spark, data_dir)
    lag = F.expr("timestampdiff(MICROSECOND, order_date, landed_at)")
    day = F.lit(86_400_000_000)
    return (
        feed.withColumn("lag_micros", lag)
        .where(F.col("lag_micros") > F.lit(LATE_AFTER_DAYS) * day)
        .select(
            "order_id",
            "order_date",
            "landed_at",
            "source_file",
            F.floor(F.col("lag_micros") / day).cast("int").alias("lag_days"),
        )
    )


def _sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


#: One feed row per order id, chosen as the cleaning chooses it (DuckDB).
DEDUPE_BY_KEY_SQL = _sql("deduped_orders")

#: Trimming, imputation and cleaning flags over deduplicated rows given in place of {deduped} (DuckDB).
STAGED_TEMPLATE_SQL = _sql("staged_orders")

#: Deduplicated, trimmed and imputed feed rows with cleaning flags (DuckDB).
STAGED_ORDERS_SQL = STAGED_TEMPLATE_SQL.replace("{deduped}", DEDUPE_BY_KEY_SQL)

_NORMALIZED = (
    "regexp_replace(regexp_replace(lower(trim({c}, ' ')), '[^a-z0-9@._-]', '', 'g'), '@+', '@', 'g')"
)

#: Deduplicated rows with missing prices filled by the product mean (DuckDB).
IMPUTE_GROUP_MEAN_SQL = f"""
WITH d AS ({DEDUPE_BY_KEY_SQL}),
m AS (
    SELECT product_id,
        CASE WHEN count(unit_price) > 0 THEN (
            coalesce(CAST(sum(CAST(CASE WHEN abs(unit_price) < 1e18 THEN unit_price END AS DECIMAL(38, 10))) AS DOUBLE), 0)
            + coalesce(sum(CASE WHEN NOT abs(unit_price) < 1e18 THEN unit_price END), 0)
        ) / count(unit_price) END AS mean_price
    FROM d GROUP BY product_id
)
SELECT d.* REPLACE (coalesce(d.unit_price, m.mean_price) AS unit_price)
FROM d LEFT JOIN m ON d.product_id IS NOT DISTINCT FROM m.product_id
"""

#: Feed rows with outer spaces stripped from names (DuckDB).
TRIM_COLUMNS_SQL = "SELECT * REPLACE (trim(customer_name, ' ') AS customer_name) FROM order_feed"

#: Feed rows with a quantity of at least one (DuckDB).
FILTER_RANGE_SQL = "SELECT * FROM order_feed WHERE quantity >= 1"

#: Feed rows with an order date (DuckDB).
DROP_MISSING_SQL = "SELECT * FROM order_feed WHERE order_date IS NOT NULL"

#: Feed rows with inverted dates swapped (DuckDB).
SWAP_INVERTED_SQL = (
    "SELECT * REPLACE ("
    "CASE WHEN order_date > shipping_date THEN shipping_date ELSE order_date END AS order_date, "
    "CASE WHEN order_date > shipping_date THEN order_date ELSE shipping_date END AS shipping_date) "
    "FROM order_feed"
)

#: Distinct raw emails and their normalised form (DuckDB).
NORMALIZE_EMAIL_SQL = (
    f"SELECT raw_email, {_NORMALIZED.format(c='raw_email')} AS email "
    "FROM (SELECT DISTINCT customer_email AS raw_email FROM order_feed)"
)

#: Distinct raw emails and their normalised form, NULL unless loosely valid (DuckDB).
NULL_UNLESS_MATCHES_SQL = (
    f"SELECT raw_email, CASE WHEN regexp_matches({_NORMALIZED.format(c='raw_email')}, '@[^@]+\\.[^@]+') "
    f"THEN {_NORMALIZED.format(c='raw_email')} END AS email "
    "FROM (SELECT DISTINCT customer_email AS raw_email FROM order_feed)"
)

#: Rows landed more than 30 days after the order (DuckDB).
LATE_ORDER_ROWS_SQL = """
SELECT order_id, order_date, landed_at, source_file,
    floor(date_diff('microsecond', order_date, landed_at) / 86400000000)::INTEGER AS lag_days
FROM order_feed
WHERE date_diff('microsecond', order_date, landed_at) > 30 * 86400000000
"""

ORDER_SELECT_SQL = ", ".join(
    [
        "order_id",
        "CASE WHEN order_date > shipping_date THEN shipping_date ELSE order_date END AS order_date",
        "CASE WHEN order_date > shipping_date THEN order_date ELSE shipping_date END AS shipping_date",
        "status, quantity, unit_price, payment_method, customer_id, customer_name",
        "clean_email AS customer_email",
        "customer_city, customer_state, product_id, product_name, category, supplier, review",
    ]
)

#: Silver order rows (DuckDB).
CLEAN_ORDERS_SILVER_SQL = (
    f"WITH staged AS ({STAGED_ORDERS_SQL}) SELECT {ORDER_SELECT_SQL} FROM staged "
    "WHERE quantity_ok AND order_date_ok AND clean_email IS NOT NULL"
)

#: Row counts through the cleaning stages (DuckDB).
CLEANING_AUDIT_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT (SELECT count(*) FROM order_feed)::BIGINT AS input_rows,
    count(*)::BIGINT AS deduped_rows,
    count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS null_price_after_impute,
    count(*) FILTER (WHERE NOT quantity_ok)::BIGINT AS dropped_quantity,
    count(*) FILTER (WHERE quantity_ok AND NOT order_date_ok)::BIGINT AS dropped_order_date,
    count(*) FILTER (WHERE quantity_ok AND order_date_ok AND clean_email IS NULL)::BIGINT AS dropped_email,
    count(*) FILTER (WHERE quantity_ok AND order_date_ok AND clean_email IS NOT NULL)::BIGINT AS output_rows
FROM staged
"""
