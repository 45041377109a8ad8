"""Synthetic data and defect-injection jobs, sized and keyed by the input tables.

Generators size themselves from the customer master (one stand-in customer
per shopper, the default run's ratio of orders to customers) and draw from
the product catalog; injectors damage the landed feed, keyed by a hash of the
whole row and its number among identical rows, since the feed has no row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.draws import row_fingerprint
from lakeshore.jobs.silver import order_feed
from lakeshore.operators import defects, synth
from lakeshore.plans.generate import DEFAULT_SEED, generate_orders, orders_for_customers
from lakeshore.plans.orders import CANCELLED
from lakeshore.session import run_output
from lakeshore.sources.csv import read_orders_csv, write_csv
from lakeshore.sources.tables import read_table

SEED = DEFAULT_SEED
_COPY = "__copy_of_row"


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog")


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def _sizes(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    n_customers = _shoppers(spark, data_dir).count()
    return orders_for_customers(n_customers, synth.ORDERS_PER_CUSTOMER), n_customers


def gen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table of the catalog: ids in catalog order, price and weight."""
    return synth.gen_products(_catalog(spark, data_dir))


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog weights divided by their total."""
    return synth.normalize_weights(_catalog(spark, data_dir).select("product_id", "weight"), "weight")


def sample_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """A state per shopper drawn by the fixed state weights."""
    shoppers = _shoppers(spark, data_dir).select("customer_id")
    return synth.sample_weighted(shoppers, "state", synth.STATE_WEIGHTS, F.col("customer_id"), SEED)


def sample_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quantity in 1..4 and a payment method per shopper, drawn uniformly."""
    key = F.col("customer_id")
    df = _shoppers(spark, data_dir).select("customer_id")
    df = synth.sample_uniform(df, "quantity", range(1, 5), key, SEED)
    return synth.sample_uniform(df, "payment_method", synth.PAYMENT_METHODS, key, SEED)


def sample_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order time in 2025 and a shipping time 1..7 days later per shopper."""
    df = _shoppers(spark, data_dir).select("customer_id")
    return synth.sample_timestamps(df, F.col("customer_id"), SEED)


def gen_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stand-in customer per shopper row."""
    _, n_customers = _sizes(spark, data_dir)
    return synth.gen_customers(spark, n_customers, SEED)


def gen_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in order facts at the default ratio of orders to customers."""
    n_orders, n_customers = _sizes(spark, data_dir)
    products = synth.gen_products(_catalog(spark, data_dir)).select("product_id", "weight")
    return synth.gen_order_facts(spark, n_orders, n_customers, products, SEED)


def denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows joined to the master tables, attributes taken from the masters."""
    feed = order_feed(spark, data_dir).select("order_id", "order_date", "quantity", "customer_id", "product_id")
    customers = _shoppers(spark, data_dir).select(
        "customer_id", "customer_name", "customer_email", "customer_city", "customer_state"
    )
    products = _catalog(spark, data_dir).select(
        "product_id", "product_name", "category", "supplier", F.col("list_price").alias("unit_price")
    )
    joined = synth.denormalize(feed, customers, products)
    return joined.select(
        "order_id", "order_date", "quantity", "customer_id", "customer_name", "customer_email",
        "customer_city", "customer_state", "product_id", "product_name", "category", "supplier", "unit_price",
    )


def generate_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty bronze orders generated at the shoppers' scale, written as headed CSV."""
    n_orders, n_customers = _sizes(spark, data_dir)
    bronze = generate_orders(spark, _catalog(spark, data_dir), n_orders, n_customers, SEED)
    path = run_output(spark, data_dir, "bronze", "generated_orders")
    write_csv(bronze, path)
    return read_orders_csv(spark, path)


def _feed_with_key(spark: SparkSession, data_dir: str) -> tuple[DataFrame, F.Column]:
    """The feed with a copy number among identical rows, and the key that tells all its rows apart."""
    feed = defects.number_copies(order_feed(spark, data_dir), _COPY)
    return feed, row_fingerprint(*[F.col(c) for c in feed.columns])


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with 2% of reviews and, independently, 5% of prices set NULL."""
    feed, key = _feed_with_key(spark, data_dir)
    fp = "__row_key"
    out = feed.withColumn(fp, key)
    out = defects.inject_nulls(out, "review", 0.02, F.col(fp), SEED)
    out = defects.inject_nulls(out, "unit_price", 0.05, F.col(fp), SEED)
    return out.drop(fp, _COPY)


def inject_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with 0.5% of quantities set to -1."""
    feed, key = _feed_with_key(spark, data_dir)
    return defects.inject_value(feed, "quantity", -1, 0.005, key, SEED).drop(_COPY)


def inject_date_inversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with 0.2% of orders shipping 1..4 days before they were placed."""
    feed, key = _feed_with_key(spark, data_dir)
    return defects.inject_date_inversion(feed, "order_date", "shipping_date", 0.002, key, SEED).drop(_COPY)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed plus an identical copy of 0.5% of rows, with a copy number."""
    feed, key = _feed_with_key(spark, data_dir)
    return defects.inject_duplicates(feed, 0.005, key, SEED).drop(_COPY)


def inject_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with '@' written as ' at ' in 1% of emails."""
    feed, key = _feed_with_key(spark, data_dir)
    return defects.inject_replacement(feed, "customer_email", "@", " at ", 0.01, key, SEED).drop(_COPY)


def inject_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with 1% of customer names padded by one space on each side."""
    feed, key = _feed_with_key(spark, data_dir)
    return defects.inject_padding(feed, "customer_name", 0.01, key, SEED).drop(_COPY)


def null_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with review and shipping date removed from every cancelled order."""
    feed = order_feed(spark, data_dir)
    return defects.null_where(feed, ["review", "shipping_date"], F.col("status") == F.lit(CANCELLED))


#: Products from the catalog (DuckDB).
GEN_PRODUCTS_SQL = (
    "SELECT row_number() OVER (ORDER BY product_id)::BIGINT AS product_id, product_name, category, supplier, "
    "list_price AS unit_price, weight FROM catalog"
)

#: Normalised catalog weights (DuckDB).
NORMALIZE_WEIGHTS_SQL = (
    "SELECT product_id, CASE WHEN (SELECT sum(weight) FROM catalog) <> 0 "
    "THEN weight / (SELECT sum(weight) FROM catalog) END AS weight FROM catalog"
)

#: Feed rows with cancelled orders' review and shipping date removed (DuckDB).
NULL_WHERE_SQL = (
    "SELECT * REPLACE (CASE WHEN status = 'Cancelado' THEN NULL ELSE shipping_date END AS shipping_date, "
    "CASE WHEN status = 'Cancelado' THEN NULL ELSE review END AS review) FROM order_feed"
)

#: Feed rows joined to the master tables (DuckDB).
DENORMALIZE_SQL = """
SELECT f.order_id, f.order_date, f.quantity, f.customer_id, s.customer_name, s.customer_email,
    s.customer_city, s.customer_state, f.product_id, c.product_name, c.category, c.supplier,
    c.list_price AS unit_price
FROM order_feed f JOIN shoppers s ON f.customer_id = s.customer_id JOIN catalog c ON f.product_id = c.product_id
"""
