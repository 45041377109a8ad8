"""Dimensional modelling: a hash-keyed fact table and its dimensions.

Every foreign key of the fact is a hash of a natural key (see
:mod:`lakeshore.functions.keys`), so the fact is one narrow projection of its
input with no join and no shuffle.  A dimension is the distinct attribute
tuples of its natural key; ``distinct`` aggregates on the map side before its
shuffle, so even a very frequent member costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.keys import composite_key, date_key, surrogate_key
from lakeshore.operators.clean import dedupe_by_key


def build_fact(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """A fact table: one row per input row with the given key and measure columns."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def build_dimension(
    df: DataFrame,
    attributes: Sequence[str],
    key_name: str,
    key: Column,
    required: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    unique_key: bool = False,
) -> DataFrame:
    """Distinct attribute tuples with a hashed key.

    Rows where a ``required`` attribute is NULL are left out; other NULLs are
    kept and compare equal.  The key may hash only some attributes, so one key
    can map to several rows; ``unique_key=True`` keeps one row per key.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    members = df.select(*attributes).where(cond).distinct().withColumn(key_name, key)
    if unique_key:
        members = dedupe_by_key(members, [key_name])
    if drop:
        members = members.drop(*drop)
    if rename:
        members = members.withColumnsRenamed(dict(rename))
    return members


def fact_order(silver: DataFrame) -> DataFrame:
    """The order fact: hashed foreign keys, quantity, price and ``total_amount``.

    No join, filter or rounding: cancelled orders keep their full amount and a
    NULL shipping date gives a NULL ``shipping_date_sk``.
    """
    return build_fact(
        silver,
        {
            "order_id": F.col("order_id"),
            "order_date_sk": date_key(F.col("order_date")),
            "shipping_date_sk": date_key(F.col("shipping_date")),
            "customer_sk": surrogate_key(F.col("customer_id")),
            "product_sk": surrogate_key(F.col("product_id")),
            "payment_method_sk": surrogate_key(F.col("payment_method")),
            "order_status_sk": surrogate_key(F.col("status")),
            "quantity": F.col("quantity"),
            "unit_price": F.col("unit_price"),
            "total_amount": F.col("quantity") * F.col("unit_price"),
        },
    )


def calendar_attributes(full_date: Column) -> dict[str, Column]:
    """Calendar attributes of a DATE column: day, month, names, quarter, year, weekend."""
    return {
        "day": F.dayofmonth(full_date),
        "month": F.month(full_date),
        "month_name": F.date_format(full_date, "MMMM"),
        "quarter": F.quarter(full_date),
        "year": F.year(full_date),
        "day_of_week": F.date_format(full_date, "EEEE"),
        "is_weekend": F.dayofweek(full_date).isin(1, 7),
    }


def dim_date(df: DataFrame, date_cols: Sequence[str] = ("order_date", "shipping_date")) -> DataFrame:
    """Every distinct non-NULL calendar date of ``date_cols`` with its attributes.

    One scan explodes all date columns; gaps between dates are not filled.
    """
    dates = (
        df.select(F.explode(F.array(*[F.col(c).cast("date") for c in date_cols])).alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    full = F.col("full_date")
    return dates.select(
        full,
        *[expr.alias(name) for name, expr in calendar_attributes(full).items()],
        date_key(full).alias("date_sk"),
    )


def dim_order_status(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL statuses, compared exactly, keyed."""
    return build_dimension(
        silver, ["status"], "order_status_sk", surrogate_key(F.col("status")), required=["status"]
    )


def dim_payment_method(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL payment methods, keyed."""
    return build_dimension(
        silver,
        ["payment_method"],
        "payment_method_sk",
        surrogate_key(F.col("payment_method")),
        required=["payment_method"],
    )


def dim_product(silver: DataFrame) -> DataFrame:
    """Distinct product attribute tuples with a non-NULL id; the key hashes the id alone."""
    return build_dimension(
        silver,
        ["product_id", "product_name", "category", "supplier"],
        "product_sk",
        surrogate_key(F.col("product_id")),
        required=["product_id"],
    )


def dim_customer(silver: DataFrame) -> DataFrame:
    """Distinct customer tuples with a non-NULL id, keyed by id, with a location key.

    City and state become ``location_sk`` and are dropped.  A NULL city still
    hashes, so that key may be missing from :func:`dim_location`.
    """
    members = build_dimension(
        silver,
        ["customer_id", "customer_name", "customer_email", "customer_city", "customer_state"],
        "customer_sk",
        surrogate_key(F.col("customer_id")),
        required=["customer_id"],
    )
    return members.withColumn(
        "location_sk", composite_key(F.col("customer_city"), F.col("customer_state"))
    ).drop("customer_city", "customer_state")


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct (city, state) pairs, both present, keyed by the pair."""
    return build_dimension(
        silver,
        ["customer_city", "customer_state"],
        "location_sk",
        composite_key(F.col("customer_city"), F.col("customer_state")),
        required=["customer_city", "customer_state"],
        rename={"customer_city": "city", "customer_state": "state"},
    )


#: Tables of the order star and the column each one is keyed by.
STAR_KEYS = {
    "fact_order": "order_id",
    "dim_date": "date_sk",
    "dim_order_status": "order_status_sk",
    "dim_payment_method": "payment_method_sk",
    "dim_product": "product_sk",
    "dim_customer": "customer_sk",
    "dim_location": "location_sk",
}


def build_star(silver: DataFrame) -> dict[str, DataFrame]:
    """All seven tables of the order star from one silver input."""
    return {
        "fact_order": fact_order(silver),
        "dim_date": dim_date(silver),
        "dim_order_status": dim_order_status(silver),
        "dim_payment_method": dim_payment_method(silver),
        "dim_product": dim_product(silver),
        "dim_customer": dim_customer(silver),
        "dim_location": dim_location(silver),
    }


def table_profile(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` and ``distinct_keys`` of its key.

    Each table is one aggregate; ``count(DISTINCT key)`` ignores NULL keys.
    """
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(keys[name])).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
