"""Gold jobs: the order star schema, its keys, integrity checks and reports.

Gold tables are built from silver as written, and each table is written as
Parquet under the session workspace (``gold/<table>``), replacing earlier
output.  Reports read those written tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.keys import composite_key as composite_key_expr
from lakeshore.functions.keys import date_key as date_key_expr
from lakeshore.functions.keys import surrogate_key as surrogate_key_expr
from lakeshore.jobs.silver import CLEAN_ORDERS_SILVER_SQL, order_feed, silver_orders
from lakeshore.operators import model
from lakeshore.plans.lakehouse import gold_profile, run_lakehouse, write_gold
from lakeshore.session import run_output
from lakeshore.sources.parquet import read_parquet_tables


def cents(amount) -> F.Column:
    """Money as whole cents, rounding half up: floor(amount * 100 + 0.5)."""
    return F.floor(amount * F.lit(100) + F.lit(0.5)).cast("bigint")


def _gold_table(spark: SparkSession, data_dir: str, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    path = run_output(spark, data_dir, "gold", name)
    build(silver_orders(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact built from silver, written under gold/fact_order."""
    return _gold_table(spark, data_dir, "fact_order", model.fact_order)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar of order and shipping dates, written under gold/dim_date."""
    return _gold_table(spark, data_dir, "dim_date", model.dim_date)


def dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order status dimension, written under gold/dim_order_status."""
    return _gold_table(spark, data_dir, "dim_order_status", model.dim_order_status)


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment method dimension, written under gold/dim_payment_method."""
    return _gold_table(spark, data_dir, "dim_payment_method", model.dim_payment_method)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension, written under gold/dim_product."""
    return _gold_table(spark, data_dir, "dim_product", model.dim_product)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with location keys, written under gold/dim_customer."""
    return _gold_table(spark, data_dir, "dim_customer", model.dim_customer)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension, written under gold/dim_location."""
    return _gold_table(spark, data_dir, "dim_location", model.dim_location)


def gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Clean the feed, write silver, build and write all seven star tables, read them back."""
    paths = write_gold(silver_orders(spark, data_dir), run_output(spark, data_dir, "gold"))
    return read_parquet_tables(spark, paths)


def build_gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven-table star; one row per table with row count and distinct keys."""
    paths = write_gold(silver_orders(spark, data_dir), run_output(spark, data_dir, "gold"))
    return gold_profile(spark, paths)


def orders_lakehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and model the feed in one run; one row per stage output."""
    return run_lakehouse(order_feed(spark, data_dir), run_output(spark, data_dir, "lakehouse"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct customer id of the feed with its hashed key."""
    ids = order_feed(spark, data_dir).select("customer_id").distinct()
    return ids.withColumn("customer_sk", surrogate_key_expr(F.col("customer_id")))


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (city, state) pair of the feed with its location key."""
    pairs = order_feed(spark, data_dir).select("customer_city", "customer_state").distinct()
    return pairs.withColumn(
        "location_sk", composite_key_expr(F.col("customer_city"), F.col("customer_state"))
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct calendar date of the feed's order dates with its date key."""
    dates = order_feed(spark, data_dir).select(F.col("order_date").cast("date").alias("full_date")).distinct()
    return dates.withColumn("date_sk", date_key_expr(F.col("full_date")))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders and revenue in cents per product category, cancelled included."""
    silver = silver_orders(spark, data_dir)
    fact_amount = F.col("quantity") * F.col("unit_price")
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(cents(fact_amount)), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per order date from the written fact and calendar.

    The fact is aggregated per date key before the join, so only one row per
    date meets the calendar (whose keys are unique per date).
    """
    tables = gold_tables(spark, data_dir)
    per_key = (
        tables["fact_order"]
        .where(F.col("order_date_sk").isNotNull())
        .groupBy("order_date_sk")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum(cents(F.col("total_amount"))), F.lit(0)).cast("bigint").alias("revenue_cents"),
        )
    )
    dates = tables["dim_date"].select("date_sk", "full_date", "is_weekend")
    joined = per_key.join(dates, per_key["order_date_sk"] == dates["date_sk"], "inner")
    return joined.groupBy("full_date", "is_weekend").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue_cents").cast("bigint").alias("revenue_cents"),
    )


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most revenue in silver (ties: smaller id first).

    Per-customer totals combine on the map side; ``orderBy(...).limit(10)``
    becomes a per-partition top-k merged on one task, never a global sort.
    """
    silver = silver_orders(spark, data_dir).where(F.col("customer_id").isNotNull())
    totals = silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(cents(F.col("quantity") * F.col("unit_price"))), F.lit(0))
        .cast("bigint")
        .alias("revenue_cents"),
    )
    top = totals.orderBy(F.col("revenue_cents").desc(), F.col("customer_id").asc()).limit(10)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue_cents").desc(), F.col("customer_id").asc())),
    )
    return ranked.select(F.col("rank").cast("int"), "customer_id", "orders", "revenue_cents")


def dim_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys carried by two or more rows, with the fact rows they would multiply."""
    tables = gold_tables(spark, data_dir)
    fact = tables["fact_order"]
    parts = []
    for dim_name, sk, natural in (
        ("dim_product", "product_sk", "product_id"),
        ("dim_customer", "customer_sk", "customer_id"),
    ):
        conflicts = (
            tables[dim_name]
            .groupBy(sk)
            .agg(F.min(natural).alias("natural_id"), F.count(F.lit(1)).alias("dim_rows"))
            .where(F.col("dim_rows") >= 2)
        )
        fact_rows = fact.where(F.col(sk).isNotNull()).groupBy(sk).agg(F.count(F.lit(1)).alias("fact_rows"))
        parts.append(
            conflicts.join(fact_rows, sk, "left").select(
                F.lit(dim_name).alias("dimension"),
                F.col(sk).alias("sk"),
                F.col("natural_id").cast("bigint"),
                F.col("dim_rows").cast("bigint"),
                F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
            )
        )
    return parts[0].unionByName(parts[1])


def _relation_check(child: DataFrame, child_name: str, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows, NULL keys and orphan keys of one foreign key relation.

    The child is first reduced to one row per key with its row count, and the
    parent to its distinct keys, so the join sees each key once on both
    sides and never multiplies rows; adaptive execution broadcasts whichever
    side turns out small.
    """
    per_key = child.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__rows"))
    keys = parent.select(F.col(parent_key).alias("__parent_key")).distinct().withColumn("__found", F.lit(True))
    joined = per_key.join(keys, F.col("__key") == F.col("__parent_key"), "left")
    return joined.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(
            F.sum(F.when(F.col("__key").isNotNull() & F.col("__found").isNull(), F.col("__rows"))), F.lit(0)
        ).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(f"{child_name}.{key}").alias("relation"), "child_rows", "null_keys", "orphan_rows")


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential integrity of the written star: NULL and orphan keys per relation."""
    t = gold_tables(spark, data_dir)
    fact = t["fact_order"]
    checks = [
        _relation_check(fact, "fact_order", "order_date_sk", t["dim_date"], "date_sk"),
        _relation_check(fact, "fact_order", "shipping_date_sk", t["dim_date"], "date_sk"),
        _relation_check(fact, "fact_order", "customer_sk", t["dim_customer"], "customer_sk"),
        _relation_check(fact, "fact_order", "product_sk", t["dim_product"], "product_sk"),
        _relation_check(fact, "fact_order", "payment_method_sk", t["dim_payment_method"], "payment_method_sk"),
        _relation_check(fact, "fact_order", "order_status_sk", t["dim_order_status"], "order_status_sk"),
        _relation_check(t["dim_customer"], "dim_customer", "location_sk", t["dim_location"], "location_sk"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over silver rows.  DuckDB's sha256 gives the
# same lower-case hex as Spark's sha2(x, 256); its dayofweek counts Sunday as 0.
# ---------------------------------------------------------------------------

_SILVER = f"silver AS ({CLEAN_ORDERS_SILVER_SQL})"

_STAR = {
    "fact_order": """
        SELECT order_id,
            sha256(CAST(order_date AS DATE)::VARCHAR) AS order_date_sk,
            sha256(CAST(shipping_date AS DATE)::VARCHAR) AS shipping_date_sk,
            sha256(customer_id::VARCHAR) AS customer_sk,
            sha256(product_id::VARCHAR) AS product_sk,
            sha256(payment_method) AS payment_method_sk,
            sha256(status) AS order_status_sk,
            quantity, unit_price, quantity * unit_price AS total_amount
        FROM silver""",
    "dim_date": """
        SELECT d AS full_date, day(d)::INTEGER AS day, month(d)::INTEGER AS month,
            strftime(d, '%B') AS month_name, quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year,
            strftime(d, '%A') AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend,
            sha256(d::VARCHAR) AS date_sk
        FROM (SELECT DISTINCT d FROM (
            SELECT CAST(order_date AS DATE) AS d FROM silver
            UNION ALL SELECT CAST(shipping_date AS DATE) FROM silver) WHERE d IS NOT NULL)""",
    "dim_order_status": """
        SELECT status, sha256(status) AS order_status_sk
        FROM (SELECT DISTINCT status FROM silver WHERE status IS NOT NULL)""",
    "dim_payment_method": """
        SELECT payment_method, sha256(payment_method) AS payment_method_sk
        FROM (SELECT DISTINCT payment_method FROM silver WHERE payment_method IS NOT NULL)""",
    "dim_product": """
        SELECT product_id, product_name, category, supplier, sha256(product_id::VARCHAR) AS product_sk
        FROM (SELECT DISTINCT product_id, product_name, category, supplier FROM silver
              WHERE product_id IS NOT NULL)""",
    "dim_customer": """
        SELECT customer_id, customer_name, customer_email, sha256(customer_id::VARCHAR) AS customer_sk,
            sha256(concat_ws('|', customer_city, customer_state)) AS location_sk
        FROM (SELECT DISTINCT customer_id, customer_name, customer_email, customer_city, customer_state
              FROM silver WHERE customer_id IS NOT NULL)""",
    "dim_location": """
        SELECT customer_city AS city, customer_state AS state,
            sha256(concat_ws('|', customer_city, customer_state)) AS location_sk
        FROM (SELECT DISTINCT customer_city, customer_state FROM silver
              WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL)""",
}

_STAR_CTES = ", ".join([_SILVER] + [f"{name} AS ({body})" for name, body in _STAR.items()])

#: Each star table alone (DuckDB).
FACT_ORDER_SQL = f"WITH {_STAR_CTES} SELECT * FROM fact_order"
DIM_DATE_SQL = f"WITH {_STAR_CTES} SELECT * FROM dim_date"
DIM_ORDER_STATUS_SQL = f"WITH {_STAR_CTES} SELECT * FROM dim_order_status"
DIM_PAYMENT_METHOD_SQL = f"WITH {_STAR_CTES} SELECT * FROM dim_payment_method"
DIM_PRODUCT_SQL = f"WITH {_STAR_CTES} SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = f"WITH {_STAR_CTES} SELECT * FROM dim_customer"
DIM_LOCATION_SQL = f"WITH {_STAR_CTES} SELECT * FROM dim_location"

_KEYS = {
    "fact_order": "order_id",
    "dim_date": "date_sk",
    "dim_order_status": "order_status_sk",
    "dim_payment_method": "payment_method_sk",
    "dim_product": "product_sk",
    "dim_customer": "customer_sk",
    "dim_location": "location_sk",
}

_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT {key})::BIGINT AS distinct_keys "
    f"FROM {name}"
    for name, key in _KEYS.items()
)

#: Row counts and distinct keys of the star tables (DuckDB).
BUILD_GOLD_STAR_SQL = f"WITH {_STAR_CTES} {_PROFILE}"

#: Row count of each stage of the end-to-end run (DuckDB).
ORDERS_LAKEHOUSE_RUN_SQL = (
    f"WITH {_STAR_CTES} "
    "SELECT 'raw_rules' AS stage, 19::BIGINT AS rows "
    "UNION ALL SELECT 'silver', count(*)::BIGINT FROM silver "
    "UNION ALL SELECT 'clean_rules', 19::BIGINT "
    + " ".join(f"UNION ALL SELECT '{name}', count(*)::BIGINT FROM {name}" for name in _KEYS)
)

#: Distinct customer ids and their keys (DuckDB).
SURROGATE_KEY_SQL = (
    "SELECT customer_id, sha256(customer_id::VARCHAR) AS customer_sk "
    "FROM (SELECT DISTINCT customer_id FROM order_feed)"
)

#: Distinct (city, state) pairs and their keys (DuckDB).
COMPOSITE_KEY_SQL = (
    "SELECT customer_city, customer_state, sha256(concat_ws('|', customer_city, customer_state)) AS location_sk "
    "FROM (SELECT DISTINCT customer_city, customer_state FROM order_feed)"
)

#: Distinct order dates and their keys (DuckDB).
DATE_KEY_SQL = (
    "SELECT full_date, sha256(full_date::VARCHAR) AS date_sk "
    "FROM (SELECT DISTINCT CAST(order_date AS DATE) AS full_date FROM order_feed)"
)

#: Orders and revenue per category (DuckDB).
REVENUE_BY_CATEGORY_SQL = (
    f"WITH {_SILVER} SELECT category, count(*)::BIGINT AS orders, "
    "coalesce(sum(floor(quantity * unit_price * 100 + 0.5)::BIGINT), 0)::BIGINT AS revenue_cents "
    "FROM silver GROUP BY category"
)

#: Orders, units and revenue per order date (DuckDB).
DAILY_REVENUE_SQL = (
    f"WITH {_STAR_CTES} SELECT full_date, is_weekend, count(*)::BIGINT AS orders, "
    "coalesce(sum(quantity), 0)::BIGINT AS units, "
    "coalesce(sum(floor(total_amount * 100 + 0.5)::BIGINT), 0)::BIGINT AS revenue_cents "
    "FROM fact_order JOIN dim_date ON order_date_sk = date_sk GROUP BY full_date, is_weekend"
)

#: Ten customers with the most revenue (DuckDB).
TOP_CUSTOMERS_BY_REVENUE_SQL = (
    f"WITH {_SILVER}, t AS (SELECT customer_id, count(*)::BIGINT AS orders, "
    "coalesce(sum(floor(quantity * unit_price * 100 + 0.5)::BIGINT), 0)::BIGINT AS revenue_cents "
    "FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id) "
    "SELECT rank, customer_id, orders, revenue_cents FROM ("
    "SELECT row_number() OVER (ORDER BY revenue_cents DESC, customer_id ASC)::INTEGER AS rank, * FROM t) "
    "WHERE rank <= 10"
)

#: Keys carried by several dimension rows (DuckDB).
DIM_KEY_CONFLICTS_SQL = f"""
WITH {_STAR_CTES}
SELECT 'dim_product' AS dimension, c.sk, c.natural_id, c.dim_rows,
    (SELECT count(*) FROM fact_order f WHERE f.product_sk = c.sk)::BIGINT AS fact_rows
FROM (SELECT product_sk AS sk, min(product_id)::BIGINT AS natural_id, count(*)::BIGINT AS dim_rows
      FROM dim_product GROUP BY product_sk HAVING count(*) >= 2) c
UNION ALL
SELECT 'dim_customer', c.sk, c.natural_id, c.dim_rows,
    (SELECT count(*) FROM fact_order f WHERE f.customer_sk = c.sk)::BIGINT
FROM (SELECT customer_sk AS sk, min(customer_id)::BIGINT AS natural_id, count(*)::BIGINT AS dim_rows
      FROM dim_customer GROUP BY customer_sk HAVING count(*) >= 2) c
"""


def _orphans(child: str, key: str, parent: str, parent_key: str) -> str:
    return (
        f"SELECT '{child}.{key}' AS relation, count(*)::BIGINT AS child_rows, "
        f"count(*) FILTER (WHERE {key} IS NULL)::BIGINT AS null_keys, "
        f"count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {parent_key} FROM {parent} "
        f"WHERE {parent_key} IS NOT NULL))::BIGINT AS orphan_rows FROM {child}"
    )


#: NULL and orphan keys per relation of the star (DuckDB).
ORPHAN_FACT_KEYS_SQL = f"WITH {_STAR_CTES} " + " UNION ALL ".join(
    [
        _orphans("fact_order", "order_date_sk", "dim_date", "date_sk"),
        _orphans("fact_order", "shipping_date_sk", "dim_date", "date_sk"),
        _orphans("fact_order", "customer_sk", "dim_customer", "customer_sk"),
        _orphans("fact_order", "product_sk", "dim_product", "product_sk"),
        _orphans("fact_order", "payment_method_sk", "dim_payment_method", "payment_method_sk"),
        _orphans("fact_order", "order_status_sk", "dim_order_status", "order_status_sk"),
        _orphans("dim_customer", "location_sk", "dim_location", "location_sk"),
    ]
)
