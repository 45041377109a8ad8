"""Cleaning semantics on hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.functions.text import LOOSE_EMAIL, normalize_email, null_unless_matches
from lakeshore.operators import clean
from lakeshore.plans.orders import cleaning_audit, clean_orders
from tests.rows import feed, order


def _edge_rows(spark):
    d = dt.datetime
    rows = [
        order(1, product_id=1, unit_price=10.0, customer_name=" Ana ", customer_email=" Ana@Example.COM "),
        order(1, product_id=1, unit_price=10.0, customer_name=" Ana ", customer_email=" Ana@Example.COM "),
        order(2, product_id=1, unit_price=40.0, quantity=-1),
        order(3, product_id=1, unit_price=None),
        order(4, product_id=2, unit_price=None),
        order(5, order_date=d(2025, 3, 5, 10), shipping_date=d(2025, 3, 2, 10)),
        order(6, status="Cancelado", shipping_date=None, review=None),
        order(7, order_date=None),
        order(8, quantity=None),
        order(9, customer_email="ana at example.com"),
        order(10, shipping_date=d(2025, 3, 1, 10)),
        order(11, customer_email="@b.com"),
    ]
    return feed(spark, rows)


def test_edge_cases(spark):
    out = {r["order_id"]: r for r in clean_orders(_edge_rows(spark)).collect()}
    assert sorted(out) == [1, 3, 4, 5, 6, 10, 11]
    assert out[1]["customer_name"] == "Ana" and out[1]["customer_email"] == "ana@example.com"
    # Mean of product 1 over deduplicated rows before any filter: (10 + 40) / 2.
    assert out[3]["unit_price"] == 25.0
    assert out[4]["unit_price"] is None
    assert out[5]["order_date"] == dt.datetime(2025, 3, 2, 10)
    assert out[5]["shipping_date"] == dt.datetime(2025, 3, 5, 10)
    assert out[6]["shipping_date"] is None and out[6]["review"] is None
    assert out[10]["shipping_date"] == out[10]["order_date"]
    assert out[11]["customer_email"] == "@b.com"


def test_audit_counts_follow_the_laws(spark):
    audit = cleaning_audit(_edge_rows(spark)).first().asDict()
    assert audit == {
        "input_rows": 12,
        "deduped_rows": 11,
        "null_price_after_impute": 1,
        "dropped_quantity": 2,
        "dropped_order_date": 1,
        "dropped_email": 1,
        "output_rows": 7,
    }
    kept = audit["deduped_rows"] - audit["dropped_quantity"] - audit["dropped_order_date"] - audit["dropped_email"]
    assert kept == audit["output_rows"]


def test_dedup_prefers_usable_email_then_earliest_landing(spark):
    d = dt.datetime
    rows = [
        order(1, customer_email="x at y.com", landed_at=d(2025, 3, 1, 9)),
        order(1, customer_email="x@y.com", landed_at=d(2025, 3, 9)),
        order(1, customer_email="x@y.com", landed_at=d(2025, 3, 5)),
        order(None, review="b"),
        order(None, review="a"),
    ]
    df = feed(spark, rows)
    kept = clean.dedupe_by_key(df, ["order_id"], prefer=[F.col("customer_email").contains(" at ").asc(),
                                                          F.col("landed_at").asc()])
    got = {r["order_id"]: r for r in kept.collect()}
    assert got[1]["landed_at"] == d(2025, 3, 5)
    assert got[None]["review"] == "a"
    assert kept.count() == 2


def test_dedup_does_not_depend_on_partitioning(spark):
    rows = [order(i % 5, review=f"r{i}", landed_at=dt.datetime(2025, 3, 1, i % 7)) for i in range(60)]
    one = clean_orders(feed(spark, rows).repartition(1)).orderBy("order_id").collect()
    many = clean_orders(feed(spark, rows).repartition(7)).orderBy("order_id").collect()
    assert one == many


def test_cleaning_is_idempotent(spark, small_dir):
    from lakeshore.sources.tables import read_table

    once = clean_orders(read_table(spark, small_dir, "order_feed"))
    twice = clean_orders(once.withColumns({"source_file": F.lit("x"), "landed_at": F.lit(None).cast("timestamp_ntz")}))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_trim_keeps_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([("  a b  ",), ("\tx ",), ("   ",), (None,)], "name string")
    got = [r[0] for r in clean.trim_columns(df, ["name"]).collect()]
    assert got == ["a b", "\tx", "", None]


def test_email_vectors(spark):
    cases = {
        "a@@b.com": ("a@b.com", True),
        "a @ b.com": ("a@b.com", True),
        "a@#@b.com": ("a@b.com", True),
        "a+t@b.com": ("at@b.com", True),
        "joão@b.com": ("joo@b.com", True),
        "@b.com": ("@b.com", True),
        "a@b@c.com": ("a@b@c.com", True),
        "a@b": ("a@b", False),
        "a@b.": ("a@b.", False),
        " Ana@@X.COM ": ("ana@x.com", True),
        "ana at example.com": ("anaatexample.com", False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    out = df.select(
        "raw",
        normalize_email(F.col("raw")).alias("norm"),
        null_unless_matches(normalize_email(F.col("raw")), LOOSE_EMAIL).alias("kept"),
    ).collect()
    for r in out:
        norm, kept = cases[r["raw"]]
        assert r["norm"] == norm
        assert (r["kept"] is not None) == kept


def test_impute_nan_group_and_null_group(spark):
    rows = [(1, 2.0), (1, float("nan")), (1, None), (None, 4.0), (None, None), (2, None)]
    df = spark.createDataFrame(rows, "product_id bigint, unit_price double")
    got = clean.impute_group_mean(df, "unit_price", ["product_id"]).collect()
    filled = {(r[0], i) for i, r in enumerate(got)}
    by_group = {}
    for r in got:
        by_group.setdefault(r["product_id"], []).append(r["unit_price"])
    assert sum(1 for v in by_group[1] if v != v) == 2
    assert sorted(by_group[None]) == [4.0, 4.0]
    assert by_group[2] == [None]
    assert len(filled) == 6


def test_exact_mean_does_not_drift(spark):
    df = spark.createDataFrame([(1, 3299.90)] * 2000 + [(1, None)], "product_id bigint, unit_price double")
    got = clean.impute_group_mean(df, "unit_price", ["product_id"]).where(F.col("unit_price") != 3299.90).count()
    assert got == 0


def test_swap_never_fills_null(spark):
    d = dt.datetime
    df = spark.createDataFrame(
        [(d(2025, 1, 5), d(2025, 1, 2)), (d(2025, 1, 5), None), (None, d(2025, 1, 2)), (d(2025, 1, 5), d(2025, 1, 5))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = clean.swap_inverted(df, "a", "b").collect()
    assert [tuple(r) for r in got] == [
        (d(2025, 1, 2), d(2025, 1, 5)),
        (d(2025, 1, 5), None),
        (None, d(2025, 1, 2)),
        (d(2025, 1, 5), d(2025, 1, 5)),
    ]


def test_cleaning_runs_without_python_evaluation(spark, small_dir):
    df = clean_orders(spark.read.parquet(f"{small_dir}/order_feed.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_only_rows_without_a_value_are_joined_to_the_means(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (None, None), (None, 4.0)], "product_id bigint, unit_price double")
    out = clean.impute_group_mean(df, "unit_price", ["product_id"])
    assert sorted(map(str, out.collect())) == sorted(map(str, spark.createDataFrame([(1, 2.0), (1, 2.0), (None, 4.0), (None, 4.0)], df.schema).collect()))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter isnull(unit_price" in plan[plan.index("Join LeftOuter"):]
