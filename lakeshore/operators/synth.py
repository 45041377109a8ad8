"""Synthetic order data: products, customers and order facts drawn at scale.

Every table starts from ``spark.range`` (ids generated on the executors) and
every random value is a hash draw of (seed, tag, id) from
:mod:`lakeshore.functions.draws`, so the output is the same on any cluster
and any partitioning, and a different seed gives different draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.draws import uniform, uniform_choice, uniform_int, weighted_choice

# Weighted domains of the generated order record.
STATE_WEIGHTS = [
    ("SP", 0.32), ("RJ", 0.15), ("MG", 0.13), ("PR", 0.07), ("RS", 0.07), ("SC", 0.06),
    ("BA", 0.05), ("PE", 0.04), ("CE", 0.04), ("GO", 0.04), ("DF", 0.03),
]
STATUS_WEIGHTS = [("Entregue", 0.85), ("Em trânsito", 0.10), ("Cancelado", 0.05)]
PAYMENT_METHODS = ["Cartão de crédito", "Boleto", "Pix"]

# Short review phrases of generated orders (invented for this library).
REVIEW_PHRASES = [
    "Chegou antes do prazo",
    "Produto conforme o anúncio",
    "Embalagem caprichada",
    "Qualidade abaixo do esperado",
    "Recomendo a loja",
    "Troca foi tranquila",
]

# Invented word lists for stand-in customer names and cities (ASCII only, so
# the generated emails are clean).
FIRST_NAMES = [
    "Ana", "Bruno", "Carla", "Davi", "Elisa", "Fabio", "Gabriela", "Heitor", "Iara", "Joaquim",
    "Larissa", "Mateus", "Nina", "Otavio", "Paula", "Rafael", "Sofia", "Tiago", "Vitoria", "Yuri",
]
LAST_NAMES = [
    "Almeida", "Barbosa", "Cardoso", "Duarte", "Esteves", "Freitas", "Goncalves", "Honorato",
    "Igarashi", "Junqueira", "Lacerda", "Moreira", "Nogueira", "Oliveira", "Pacheco", "Queiroz",
    "Ribeiro", "Siqueira", "Teixeira", "Vasconcelos",
]
CITY_PREFIXES = ["Vila", "Porto", "Campo", "Santa", "Nova", "Rio", "Serra", "Lagoa"]
CITY_STEMS = [
    "Aurora", "Bonita", "Clara", "Dourada", "Esperanca", "Formosa", "Grande", "Harmonia",
    "Imperial", "Jardim", "Luz", "Mansa", "Norte", "Ouro", "Palmeira", "Quieta",
]
EMAIL_DOMAIN = "clientes.example"

ORDER_START = "2025-01-01 00:00:00"
ORDER_END = "2025-12-31 00:00:00"

#: Orders per customer of the default run: 12,500 orders for 1,500 customers.
ORDERS_PER_CUSTOMER = 12_500 / 1_500


def gen_products(catalog: DataFrame) -> DataFrame:
    """Products with 1-based ids in catalog order, price and sampling weight.

    The catalog is a bounded reference list, so numbering it in one ordered
    window is cheap; ids that are already 1..n are kept as they are.
    """
    number = F.row_number().over(Window.orderBy(F.col("product_id").asc_nulls_last()))
    return catalog.select(
        number.cast("bigint").alias("product_id"),
        "product_name",
        "category",
        "supplier",
        F.col("list_price").alias("unit_price"),
        "weight",
    )


def normalize_weights(df: DataFrame, col: str) -> DataFrame:
    """Divide ``col`` by the sum of its non-NULL values; a zero total gives NULL.

    The total is a scalar subquery evaluated once, not a join.
    """
    total = df.select(F.sum(col)).scalar()
    return df.withColumn(col, F.try_divide(F.col(col), F.when(total != 0, total)))


def sample_weighted(df: DataFrame, out: str, weighted: Sequence[tuple[object, float]], key: Column, seed: int,
                    tag: str | None = None) -> DataFrame:
    """Add ``out`` drawn with replacement from a weighted literal list."""
    return df.withColumn(out, weighted_choice(uniform(seed, tag or out, key), weighted))


def sample_uniform(df: DataFrame, out: str, domain: Sequence | range, key: Column, seed: int,
                   tag: str | None = None) -> DataFrame:
    """Add ``out`` drawn uniformly from a list, or from an integer ``range``."""
    u = uniform(seed, tag or out, key)
    if isinstance(domain, range) and domain.step == 1:
        return df.withColumn(out, uniform_int(u, domain.start, domain.stop))
    return df.withColumn(out, uniform_choice(u, list(domain)))


def sample_timestamps(df: DataFrame, key: Column, seed: int, start: str = ORDER_START, end: str = ORDER_END,
                      lag_days: range = range(1, 8), out: str = "order_date",
                      later: str = "shipping_date") -> DataFrame:
    """Add a whole second drawn from [start, end) and a later time whole days after it."""
    start_ts = F.lit(start).cast("timestamp_ntz")
    span = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'{start}', TIMESTAMP_NTZ'{end}')")
    offset = F.floor(uniform(seed, out, key) * span)
    first = F.timestamp_add("SECOND", offset, start_ts)
    lag = uniform_int(uniform(seed, later, key), lag_days.start, lag_days.stop)
    return df.withColumn(out, first).withColumn(later, F.timestamp_add("DAY", lag, F.col(out)))


def sample_from_table(df: DataFrame, u: Column, domain: DataFrame, value: str, weight: str,
                      out: str | None = None, buckets: int = 1024) -> DataFrame:
    """Draw a ``value`` of ``domain`` per row of ``df`` with probability ``weight``.

    A range join done as an equi-join: each domain value owns the interval
    [lo, hi) of the cumulative normalised weights, the unit interval is cut
    into ``buckets`` equal buckets, and each value is listed once per bucket
    its interval touches (at most ``len(domain) + buckets`` rows).  A row
    joins the entries of the bucket its draw falls in and keeps the one whose
    interval holds the draw.  No row is dropped: each interval starts where the
    one before ends, and the last one takes the rest.  ``domain`` is numbered in
    one task, so it must be a reference list, not a table that grows with ``df``.
    """
    out = out or value
    ordered = Window.orderBy(F.col("__value").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = domain.select(F.sum(weight)).scalar()
    weighted = domain.where(F.col(weight) > 0).select(
        F.col(value).alias("__value"), (F.col(weight) / total).alias("__p")
    )
    previous = F.lag("__hi", 1, 0.0).over(Window.orderBy(F.col("__value").asc()))
    bounds = weighted.withColumn("__hi", F.sum("__p").over(ordered)).withColumn("__lo", previous)
    last = F.lead("__hi").over(Window.orderBy(F.col("__value").asc())).isNull()
    bounds = bounds.withColumn("__hi", F.when(last, F.lit(2.0)).otherwise(F.col("__hi")))
    b = F.lit(buckets)
    lo_bucket = F.least(F.floor(F.col("__lo") * b), b - 1)
    hi_bucket = F.least(F.floor(F.col("__hi") * b), b - 1)
    listed = bounds.select(
        "__value", "__lo", "__hi", F.explode(F.sequence(lo_bucket, hi_bucket)).alias("__bucket")
    )
    drawn = df.withColumn("__u", u).withColumn("__bucket", F.least(F.floor(F.col("__u") * b), b - 1))
    joined = drawn.join(listed, "__bucket", "inner").where(
        (F.col("__u") >= F.col("__lo")) & (F.col("__u") < F.col("__hi"))
    )
    return joined.drop("__bucket", "__u", "__lo", "__hi").withColumnRenamed("__value", out)


def gen_customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Customers 1..n with invented names, emails, weighted states and cities."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    key = F.col("customer_id")
    first = uniform_choice(uniform(seed, "first_name", key), FIRST_NAMES)
    last = uniform_choice(uniform(seed, "last_name", key), LAST_NAMES)
    city = F.concat_ws(
        " ",
        uniform_choice(uniform(seed, "city_prefix", key), CITY_PREFIXES),
        uniform_choice(uniform(seed, "city_stem", key), CITY_STEMS),
    )
    named = ids.select(
        "customer_id",
        F.concat_ws(" ", first, last).alias("customer_name"),
        F.lower(F.concat(first, F.lit("."), last, key.cast("string"), F.lit("@" + EMAIL_DOMAIN))).alias(
            "customer_email"
        ),
        city.alias("customer_city"),
    )
    return sample_weighted(named, "customer_state", STATE_WEIGHTS, key, seed).select(
        "customer_id", "customer_name", "customer_email", "customer_state", "customer_city"
    )


def gen_order_facts(spark: SparkSession, n: int, n_customers: int, products: DataFrame, seed: int) -> DataFrame:
    """Order facts 1..n: customer, weighted product, quantity, payment, status, dates, review."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("order_id"))
    key = F.col("order_id")
    facts = sample_uniform(ids, "customer_id", range(1, n_customers + 1), key, seed)
    facts = facts.withColumn("customer_id", F.col("customer_id").cast("bigint"))
    facts = sample_from_table(
        facts, uniform(seed, "product_id", key), products, "product_id", "weight", out="product_id"
    )
    facts = sample_uniform(facts, "quantity", range(1, 5), key, seed)
    facts = sample_uniform(facts, "payment_method", PAYMENT_METHODS, key, seed)
    facts = sample_weighted(facts, "status", STATUS_WEIGHTS, key, seed)
    facts = sample_timestamps(facts, key, seed)
    facts = sample_uniform(facts, "review", REVIEW_PHRASES, key, seed)
    return facts.select(
        "order_id", "customer_id", F.col("product_id").cast("bigint"), F.col("quantity").cast("int"),
        "payment_method", "status", "order_date", "shipping_date", "review",
    )


def denormalize(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Attach customer and product attributes to each fact by inner equi-joins.

    NULL ids match nothing and repeated fact rows stay repeated.  Adaptive
    execution broadcasts a master table when its measured size is small and
    splits hot customer keys otherwise.
    """
    return facts.join(customers, "customer_id", "inner").join(products, "product_id", "inner")
