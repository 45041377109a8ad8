"""Synthetic data and defect injection: rates within binomial tolerance,
the same output on any partitioning, different output for another seed."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from lakeshore.functions.draws import row_fingerprint
from lakeshore.operators import defects, synth
from lakeshore.plans.generate import generate_orders
from lakeshore.sources.tables import read_table


def _within(count, n, p, k=4.0):
    return abs(count / n - p) <= k * math.sqrt(p * (1 - p) / n)


def test_weighted_states_and_determinism(spark):
    n = 20_000
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    a = synth.sample_weighted(ids.repartition(1), "state", synth.STATE_WEIGHTS, F.col("customer_id"), 42)
    b = synth.sample_weighted(ids.repartition(9), "state", synth.STATE_WEIGHTS, F.col("customer_id"), 42)
    c = synth.sample_weighted(ids, "state", synth.STATE_WEIGHTS, F.col("customer_id"), 7)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0
    counts = Counter(r["state"] for r in a.collect())
    for state, p in synth.STATE_WEIGHTS:
        assert _within(counts[state], n, p), state


def test_timestamps_and_uniform_draws(spark):
    n = 20_000
    ids = spark.range(1, n + 1).withColumnRenamed("id", "k")
    df = synth.sample_timestamps(ids, F.col("k"), 42)
    df = synth.sample_uniform(df, "quantity", range(1, 5), F.col("k"), 42)
    rows = df.select(
        "quantity",
        F.expr("timestampdiff(DAY, order_date, shipping_date)").alias("lag"),
        (F.col("order_date") >= F.lit("2025-01-01").cast("timestamp_ntz")).alias("after_start"),
        (F.col("order_date") < F.lit("2025-12-31").cast("timestamp_ntz")).alias("before_end"),
        (F.date_format("order_date", "SSSSSS") == "000000").alias("whole_second"),
    ).collect()
    assert all(r["after_start"] and r["before_end"] and r["whole_second"] for r in rows)
    lags = Counter(r["lag"] for r in rows)
    assert set(lags) == set(range(1, 8)) and all(_within(lags[d], n, 1 / 7) for d in range(1, 8))
    qty = Counter(r["quantity"] for r in rows)
    assert set(qty) == {1, 2, 3, 4} and all(_within(qty[v], n, 0.25) for v in range(1, 5))


def test_product_draw_by_catalog_weight(spark, small_dir):
    catalog = read_table(spark, small_dir, "catalog")
    products = synth.gen_products(catalog).select("product_id", "weight")
    n = 30_000
    facts = synth.gen_order_facts(spark, n, 100, products, 42)
    assert facts.count() == n
    weights = {r["product_id"]: r["weight"] for r in products.collect()}
    total = sum(weights.values())
    counts = Counter(r["product_id"] for r in facts.select("product_id").collect())
    assert set(counts) <= set(weights)
    for pid in (1, 2, 3):
        assert _within(counts[pid], n, weights[pid] / total)


def test_generated_customers_are_clean(spark):
    from lakeshore.functions.text import OUTER_WHITESPACE, STRICT_EMAIL

    df = synth.gen_customers(spark, 2000, 42)
    bad = df.where(
        F.col("customer_name").rlike(OUTER_WHITESPACE)
        | ~F.col("customer_email").rlike(STRICT_EMAIL)
        | (F.length("customer_city") == 0)
    )
    assert bad.count() == 0 and df.select("customer_id").distinct().count() == 2000


def test_bronze_defect_rates(spark, small_dir):
    catalog = read_table(spark, small_dir, "catalog")
    n = 40_000
    bronze = generate_orders(spark, catalog, n, 3000, 42).cache()
    rows = bronze.count()
    copies = rows - n
    assert _within(copies, n, 0.005)
    stats = bronze.agg(
        F.count_if(F.col("unit_price").isNull()).alias("null_price"),
        F.count_if(F.col("quantity") == -1).alias("neg_qty"),
        F.count_if(F.col("customer_email").contains(" at ")).alias("at_word"),
        F.count_if(F.col("customer_name").startswith(" ")).alias("padded"),
        F.count_if((F.col("status") == "Cancelado") & F.col("shipping_date").isNotNull()).alias("cancelled_shipped"),
    ).first()
    assert _within(stats["null_price"], rows, 0.05)
    assert _within(stats["neg_qty"], rows, 0.005)
    assert _within(stats["at_word"], rows, 0.01)
    assert _within(stats["padded"], rows, 0.01)
    assert stats["cancelled_shipped"] == 0
    bronze.unpersist()


def test_injectors_keep_other_columns(spark, small_dir):
    feed = read_table(spark, small_dir, "order_feed")
    key = row_fingerprint(*[F.col(c) for c in feed.columns])
    dup = defects.inject_duplicates(feed, 0.3, key, 42)
    assert dup.where("copy = 0").drop("copy").exceptAll(feed).count() == 0
    assert feed.exceptAll(dup.where("copy = 0").drop("copy")).count() == 0
    padded = defects.inject_padding(feed, "customer_name", 0.5, key, 42)
    assert padded.drop("customer_name").exceptAll(feed.drop("customer_name")).count() == 0
    nulled = defects.null_where(feed, ["review", "shipping_date"], F.col("status") == "Cancelado")
    again = defects.null_where(nulled, ["review", "shipping_date"], F.col("status") == "Cancelado")
    assert nulled.exceptAll(again).count() == 0
    inverted = defects.inject_date_inversion(feed, "order_date", "shipping_date", 0.5, key, 42)
    lag = inverted.where(F.col("shipping_date") < F.col("order_date")).select(
        F.expr("timestampdiff(DAY, shipping_date, order_date)").alias("d")
    )
    assert {r["d"] for r in lag.collect()} <= {1, 2, 3, 4}


def test_identical_rows_are_told_apart(spark):
    df = spark.createDataFrame([(1, "a")] * 70_000 + [(2, None)] * 3 + [(None, "b")], "k int, v string")
    got = defects.number_copies(df, "copy")
    counts = {r["k"]: (r["n"], r["d"], r["top"]) for r in got.groupBy("k").agg(
        F.count("*").alias("n"), F.countDistinct("copy").alias("d"), F.max("copy").alias("top")).collect()}
    assert counts == {1: (70_000, 70_000, 69_999), 2: (3, 3, 2), None: (1, 1, 0)}
    damaged = defects.inject_value(got, "v", "x", 0.5, row_fingerprint("k", "v", "copy"), 42)
    assert _within(damaged.where("k = 1 AND v = 'x'").count(), 70_000, 0.5)


def test_uniform_ids_beyond_32_bits(spark):
    ids = synth.sample_uniform(spark.range(20_000), "c", range(1, 3 << 32), F.col("id"), 42)
    low, high, distinct, odd = ids.selectExpr("min(c)", "max(c)", "count(distinct c)", "count_if(c % 2 = 1)").first()
    assert 1 <= low and 1 << 33 < high < 3 << 32 and distinct > 19_990 and _within(odd, 20_000, 0.5)


def test_generated_orders_are_written_in_small_part_files(spark, small_dir, tmp_path):
    from lakeshore.plans.generate import generate_orders
    from lakeshore.sources.csv import write_csv

    catalog = spark.read.parquet(f"{small_dir}/catalog.parquet")
    write_csv(generate_orders(spark, catalog, 260_000, 1_000, 7).coalesce(1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) == 2
