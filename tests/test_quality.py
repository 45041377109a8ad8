"""Rule counting semantics of the quality suite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.functions.text import OUTER_WHITESPACE, STRICT_EMAIL
from lakeshore.operators import quality as q
from lakeshore.plans.orders import order_rules
from tests.rows import feed, order


def _result(spark, rows, schema, rules):
    df = spark.createDataFrame(rows, schema)
    return {r["column_name"] + str(r["rule_id"]): r.asDict() for r in q.validate(df, rules).collect()}


def test_counts_and_denominators(spark):
    rows = [(1, 5.0), (1, None), (2, float("nan")), (None, 0.0)]
    rules = [
        q.expect_not_null("k", rule_id=1),
        q.expect_unique("k", rule_id=2),
        q.expect_between("v", min_value=0.01, mostly=0.5, rule_id=3),
        q.expect_not_null("v", rule_id=4),
    ]
    got = _result(spark, rows, "k bigint, v double", rules)
    assert (got["k1"]["missing_count"], got["k1"]["unexpected_count"], got["k1"]["success"]) == (1, 1, False)
    # Both copies of a repeated value are unexpected; NULL is never a duplicate.
    assert got["k2"]["unexpected_count"] == 2
    # NaN counts as missing; evaluated = 4 - 2, one unexpected, 1 - 1/2 >= 0.5.
    assert (got["v3"]["missing_count"], got["v3"]["unexpected_count"], got["v3"]["success"]) == (2, 1, True)
    assert got["v4"]["unexpected_count"] == 2


def test_row_condition_limits_denominator(spark):
    rows = [("D", None), ("D", "x"), ("d", "y"), (None, "z"), ("I", None)]
    rules = [q.rule_where(q.expect_null("name", rule_id=1), "op = 'D'")]
    got = _result(spark, rows, "op string, name string", rules)["name1"]
    assert (got["element_count"], got["missing_count"], got["unexpected_count"]) == (2, 1, 1)


def test_nothing_evaluated_passes(spark):
    rules = [q.rule_where(q.expect_not_null("name", rule_id=1), "op = 'Q'")]
    got = _result(spark, [("D", None)], "op string, name string", rules)["name1"]
    assert got["element_count"] == 0 and got["success"] is True


def test_after_counts_null_earlier_and_equal_times(spark):
    d = dt.datetime
    rows = [(d(2025, 1, 2), d(2025, 1, 1)), (d(2025, 1, 1), d(2025, 1, 1)), (d(2025, 1, 1), None), (None, d(2025, 1, 1))]
    rules = [q.expect_after("later", "earlier", rule_id=1)]
    got = _result(spark, rows, "later timestamp_ntz, earlier timestamp_ntz", rules)["later>earlier1"]
    assert (got["element_count"], got["missing_count"], got["unexpected_count"]) == (3, 0, 2)


def test_patterns_use_unicode_whitespace(spark):
    # Made-up names and emails for the pattern checks.
    names = [" Ana", "Ana\t", "Ana ", "Ana Lu", "Ana ", "Ana\n", "Lu"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    hits = [r[0] for r in df.where(F.col("n").rlike(OUTER_WHITESPACE)).collect()]
    assert sorted(hits) == sorted([" Ana", "Ana\t", "Ana ", "Ana ", "Ana\n"])
    emails = ["a@b.com", "a@b.com\n", "a@b.com\r\n", "a b@c.com", "a@b .com", "@b.com", "a@b@c.com"]
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    ok = [r[0] for r in df.where(F.col("e").rlike(STRICT_EMAIL)).collect()]
    assert sorted(ok) == sorted(["a@b.com", "a@b.com\n"])


def test_mostly_is_monotone(spark, sf_dir):
    from lakeshore.jobs.quality import rule_mostly

    got = sorted((r["mostly"], r["success"]) for r in rule_mostly(spark, sf_dir).collect())
    flags = [s for _, s in got]
    assert flags == sorted(flags, reverse=True)


def test_suite_has_nineteen_rules_and_failed_rows(spark):
    rows = [order(1), order(1, customer_name=" Ana"), order(2, quantity=0)]
    df = feed(spark, rows)
    results = q.validate(df, order_rules())
    assert results.count() == 19
    failed = {r["rule_id"] for r in q.quality_failures(results).collect()}
    assert failed == {4, 7, 14}
    tagged = df.select("order_id", q.failed_rules(df, [r for r in order_rules() if r.rule_type != "unique"]).alias("f"))
    assert sorted(tuple(r["f"]) for r in tagged.collect()) == [(), (4,), (14,)]


def test_row_rules_share_one_scan(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    row_rules = [r for r in order_rules() if r.rule_type != "unique"]
    plan = q.validate(df, row_rules)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    full = q.validate(df, order_rules())._jdf.queryExecution().executedPlan().toString()
    assert full.count("FileScan parquet") == 2
