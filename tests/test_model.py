"""Keys and dimensions of the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.functions.keys import composite_key, date_key, surrogate_key
from lakeshore.operators import model
from lakeshore.plans.orders import clean_orders
from tests.rows import feed, order

KEY_OF_1 = "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"


def test_keys(spark):
    df = spark.createDataFrame([(1, None, "SP", dt.datetime(2025, 3, 1, 23, 59))], "id bigint, city string, state string, ts timestamp_ntz")
    r = df.select(
        surrogate_key(F.col("id")).alias("id_sk"),
        surrogate_key(F.lit(None).cast("bigint")).alias("null_sk"),
        composite_key(F.col("city"), F.col("state")).alias("loc"),
        composite_key(F.col("city"), F.col("city")).alias("empty"),
        date_key(F.col("ts")).alias("day"),
        F.sha2(F.lit("SP"), 256).alias("sp"),
        F.sha2(F.lit(""), 256).alias("blank"),
        F.sha2(F.lit("2025-03-01"), 256).alias("d"),
    ).first()
    assert r["id_sk"] == KEY_OF_1 and r["null_sk"] is None
    assert r["loc"] == r["sp"] and r["empty"] == r["blank"] and r["day"] == r["d"]


def test_star_on_edge_rows(spark):
    rows = [
        order(1, customer_id=1, customer_email="a@x.com"),
        order(2, customer_id=1, customer_email="b@x.com", customer_city=None),
        order(3, status="Cancelado", shipping_date=None, review=None),
    ]
    star = model.build_star(clean_orders(feed(spark, rows)))
    dates = {r["full_date"]: r for r in star["dim_date"].collect()}
    sat = dates[dt.date(2025, 3, 1)]
    assert (sat["month_name"], sat["day_of_week"], sat["is_weekend"], sat["quarter"]) == ("March", "Saturday", True, 1)
    customers = star["dim_customer"].where(F.col("customer_id") == 1).collect()
    assert len(customers) == 2 and len({r["customer_sk"] for r in customers}) == 1
    locations = {r["location_sk"] for r in star["dim_location"].collect()}
    orphan = [r for r in customers if r["location_sk"] not in locations]
    assert len(orphan) == 1
    fact = {r["order_id"]: r for r in star["fact_order"].collect()}
    assert fact[3]["shipping_date_sk"] is None and fact[3]["total_amount"] == 5.0


def test_fact_has_no_shuffle(spark, small_dir):
    fact = model.fact_order(spark.read.parquet(f"{small_dir}/order_feed.parquet"))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
