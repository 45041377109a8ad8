"""Dirty bronze orders generated from scratch, with known defects.

Stand-in facts, customers and the product catalog are joined into order
records, then damaged in a fixed order: NULL reviews (2%) and prices (5%),
quantity -1 (0.5%), shipping before ordering (0.2%), duplicated rows (0.5%),
'@' written as ' at ' (1%) and padded names (1%), and finally no review or
shipping date on cancelled orders.  Draws after the duplication are keyed by
(order, copy), so a copy can be damaged differently from its original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import defects
from lakeshore.operators.synth import denormalize, gen_customers, gen_order_facts, gen_products
from lakeshore.plans.orders import CANCELLED
from lakeshore.schema import ORDER_COLUMNS

DEFAULT_SEED = 42


def generate_orders(spark: SparkSession, catalog: DataFrame, n_orders: int, n_customers: int,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Bronze order rows (the 17 order columns) with the documented defects."""
    products = gen_products(catalog)
    customers = gen_customers(spark, n_customers, seed)
    facts = gen_order_facts(spark, n_orders, n_customers, products.select("product_id", "weight"), seed)
    rows = denormalize(facts, customers, products.drop("weight"))
    order = F.col("order_id")
    rows = defects.inject_nulls(rows, "review", 0.02, order, seed)
    rows = defects.inject_nulls(rows, "unit_price", 0.05, order, seed)
    rows = defects.inject_value(rows, "quantity", -1, 0.005, order, seed)
    rows = defects.inject_date_inversion(rows, "order_date", "shipping_date", 0.002, order, seed)
    rows = defects.inject_duplicates(rows, 0.005, order, seed)
    copy_key = F.concat_ws(":", order.cast("string"), F.col("copy").cast("string"))
    rows = defects.inject_replacement(rows, "customer_email", "@", " at ", 0.01, copy_key, seed)
    rows = defects.inject_padding(rows, "customer_name", 0.01, copy_key, seed)
    rows = defects.null_where(rows, ["review", "shipping_date"], F.col("status") == F.lit(CANCELLED))
    return rows.select(*ORDER_COLUMNS)


def orders_for_customers(n_customers: int, ratio: float) -> int:
    """Number of orders to generate for ``n_customers`` at ``ratio`` orders each."""
    return int(round(n_customers * ratio))
