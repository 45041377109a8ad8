"""Data-quality jobs: the order rule suite on raw and cleaned orders, single
rule families on the lakehouse's tables, row-level quarantine and defect rates.

Result tables are stored under the session workspace (``quality/<name>``) so
a report outlives the run that produced it; a failing rule is reported, never
raised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import OUTER_WHITESPACE, STRICT_EMAIL
from lakeshore.jobs.silver import CLEAN_ORDERS_SILVER_SQL, order_feed, silver_orders
from lakeshore.operators import quality as q
from lakeshore.plans.lakehouse import store_validation
from lakeshore.plans.orders import CANCELLED, PAYMENT_METHODS, STATES, STATUSES, customer_rules, order_rules
from lakeshore.schema import FEED_COLUMNS
from lakeshore.session import run_output
from lakeshore.sources.tables import read_table

SUITE_COLUMNS = [
    "rule_id",
    "rule_type",
    "column_name",
    "row_condition",
    "element_count",
    "missing_count",
    "unexpected_count",
    "mostly",
    "success",
]

CHECK_COLUMNS = [
    "table_name",
    "column_name",
    "row_condition",
    "element_count",
    "missing_count",
    "unexpected_count",
    "mostly",
    "success",
]


def _suite(df: DataFrame, rules: Sequence[q.Rule], data_dir: str, name: str) -> DataFrame:
    stored = store_validation(df, list(rules), run_output(df.sparkSession, data_dir, "quality", name))
    return stored.select(*SUITE_COLUMNS)


def validate_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19-rule order suite on the raw landed feed; the result table is stored."""
    return _suite(order_feed(spark, data_dir), order_rules(), data_dir, "raw")


def validate_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19-rule order suite on the silver rows as written (all part files)."""
    return _suite(silver_orders(spark, data_dir), order_rules(), data_dir, "clean")


def _both_results(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = validate_bronze_orders(spark, data_dir).withColumn("dataset", F.lit("raw"))
    clean = validate_silver_orders(spark, data_dir).withColumn("dataset", F.lit("clean"))
    return raw.unionByName(clean)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall verdict, rule count and failed-rule count for raw and cleaned orders."""
    return q.quality_summary(_both_results(spark, data_dir), "dataset").select(
        "dataset", "success", F.col("rules").cast("bigint"), F.col("failed").cast("bigint")
    )


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed rules of the suite for raw and cleaned orders."""
    return q.quality_failures(_both_results(spark, data_dir)).select(
        "dataset", "rule_id", "rule_type", "column_name", "unexpected_count"
    )


def _evaluate_tables(parts: Sequence[tuple[DataFrame, str, Sequence[q.Rule]]]) -> DataFrame:
    """Evaluate rule lists on several tables and stack the results."""
    results = [q.validate(df, list(rules), table_name=name) for df, name, rules in parts]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*CHECK_COLUMNS)


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of every column of the order feed."""
    rules = [q.expect_not_null(c) for c in FEED_COLUMNS]
    return _evaluate_tables([(order_feed(spark, data_dir), "order_feed", rules)])


def expect_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping date and review absent on cancelled orders."""
    cond = f"status = '{CANCELLED}'"
    rules = [q.expect_null(c, row_condition=cond) for c in ("shipping_date", "review")]
    return _evaluate_tables([(order_feed(spark, data_dir), "order_feed", rules)])


def expect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails against the strict email pattern, in orders and the master."""
    rule = [q.expect_matches("customer_email", STRICT_EMAIL)]
    return _evaluate_tables(
        [
            (order_feed(spark, data_dir), "order_feed", rule),
            (read_table(spark, data_dir, "shoppers"), "shoppers", rule),
        ]
    )


def expect_not_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and cities without leading or trailing white space."""
    rules = [q.expect_not_matches(c, OUTER_WHITESPACE) for c in ("customer_name", "customer_city")]
    return _evaluate_tables(
        [
            (order_feed(spark, data_dir), "order_feed", rules),
            (read_table(spark, data_dir, "shoppers"), "shoppers", rules),
        ]
    )


def expect_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, payment method and state against their allowed values."""
    rules = [
        q.expect_in_set("status", STATUSES),
        q.expect_in_set("payment_method", PAYMENT_METHODS),
        q.expect_in_set("customer_state", STATES),
    ]
    return _evaluate_tables([(order_feed(spark, data_dir), "order_feed", rules)])


def expect_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers that never repeat: order ids, customer ids and change positions."""
    return _evaluate_tables(
        [
            (order_feed(spark, data_dir), "order_feed", [q.expect_unique("order_id")]),
            (read_table(spark, data_dir, "shoppers"), "shoppers", [q.expect_unique("customer_id")]),
            (
                read_table(spark, data_dir, "shopper_updates"),
                "shopper_updates",
                [q.expect_unique("change_seq")],
            ),
        ]
    )


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive lower bounds on quantities and prices."""
    return _evaluate_tables(
        [
            (
                order_feed(spark, data_dir),
                "order_feed",
                [
                    q.expect_between("quantity", min_value=1),
                    q.expect_between("unit_price", min_value=0.01, mostly=0.95),
                ],
            ),
            (read_table(spark, data_dir, "catalog"), "catalog", [q.expect_between("list_price", min_value=0.01)]),
        ]
    )


def expect_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timestamp strictly later than another wherever the later one is present."""
    return _evaluate_tables(
        [
            (
                order_feed(spark, data_dir),
                "order_feed",
                [
                    q.expect_after("shipping_date", "order_date", mostly=0.98),
                    q.expect_after("landed_at", "order_date"),
                ],
            ),
            (
                read_table(spark, data_dir, "shopper_updates"),
                "shopper_updates",
                [q.expect_after("landed_at", "changed_at")],
            ),
        ]
    )


def rule_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image rules of the change feed limited to the operations they apply to."""
    deletes = "op = 'D'"
    upserts = "op IN ('I', 'U')"
    rules = [q.rule_where(q.expect_null(c), deletes) for c in ("customer_name", "customer_email", "customer_state")]
    rules += [q.rule_where(q.expect_not_null(c), upserts) for c in ("customer_name", "customer_email")]
    return _evaluate_tables([(read_table(spark, data_dir, "shopper_updates"), "shopper_updates", rules)])


def rule_mostly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict email rule at several pass thresholds."""
    base = q.expect_matches("customer_email", STRICT_EMAIL)
    rules = [q.rule_mostly(base, m) for m in (0.9, 0.98, 0.99, 0.999)]
    return _evaluate_tables([(order_feed(spark, data_dir), "order_feed", rules)])


def validate_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rules (1 to 6) of the order suite on the customer master."""
    return _suite(read_table(spark, data_dir, "shoppers"), customer_rules(), data_dir, "customer_master")


def quarantine_bad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows breaking at least one row-level rule, with the rules they break.

    Accepted and quarantined rows are written as two tables: a row is accepted
    if the list of rules that it breaks is empty.  Returns the quarantined rows as written.
    """
    feed = order_feed(spark, data_dir)
    rules = [r for r in order_rules() if r.rule_type != "unique"]
    tagged = feed.withColumn("failed_rules", q.failed_rules(feed, rules))
    root = run_output(spark, data_dir, "quarantine")
    tagged.where(F.size("failed_rules") == 0).select(*FEED_COLUMNS).write.parquet(f"{root}/accepted")
    quarantined = tagged.where(F.size("failed_rules") > 0).select(*FEED_COLUMNS, "failed_rules")
    quarantined.write.parquet(f"{root}/quarantined")
    return spark.read.schema(quarantined.schema).parquet(f"{root}/quarantined")


def bronze_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each known defect occurs in the raw feed (rows and share).

    Row defects are one global aggregate (no shuffle); repeated ids need a
    count per order id, which shuffles only the id column after map-side
    combining.  The two single-row results are stacked, folded into one row
    and unpivoted into one row per defect.
    """
    feed = order_feed(spark, data_dir)
    od, sd = F.col("order_date"), F.col("shipping_date")
    cancelled = F.coalesce(F.col("status") == F.lit(CANCELLED), F.lit(False))
    name = F.col("customer_name")
    defects = {
        "null_order_date": od.isNull(),
        "null_unit_price": F.col("unit_price").isNull() | F.isnan(F.col("unit_price")),
        "bad_quantity": F.coalesce(F.col("quantity") < 1, F.lit(True)),
        "inverted_dates": od.isNotNull() & sd.isNotNull() & (sd < od),
        "same_instant": od.isNotNull() & sd.isNotNull() & (sd == od),
        "email_at_word": F.coalesce(F.col("customer_email").contains(" at "), F.lit(False)),
        "padded_name": F.coalesce(name.startswith(" ") | name.endswith(" "), F.lit(False)),
        "cancelled_with_shipping": cancelled & sd.isNotNull(),
        "null_review_not_cancelled": F.col("review").isNull() & ~cancelled,
    }
    row_counts = feed.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(k) for k, c in defects.items()]
    ).select("*", F.lit(None).cast("bigint").alias("repeated_order_id"))
    per_id = feed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_id.agg(F.sum(F.when(F.col("n") >= 2, F.col("n"))).alias("repeated_order_id")).select(
        F.lit(None).cast("bigint").alias("total"),
        *[F.lit(None).cast("bigint").alias(k) for k in defects],
        F.col("repeated_order_id").cast("bigint"),
    )
    names = list(defects) + ["repeated_order_id"]
    totals = row_counts.unionByName(repeated).agg(
        *[F.max(c).alias(c) for c in ["total"] + names]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(k).alias("defect"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("rows"))
                for k in names
            ]
        )
    )
    return totals.select(F.col("total"), rows).select(
        "defect", "rows", F.when(F.col("total") > 0, F.col("rows") / F.col("total")).alias("share")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return.  Tables
# are views under their own names.  RE2 has no Unicode \s, so the white-space
# class is spelled out; RE2's `$` is end of text, so `\n?$` is Python's `$`.
# ---------------------------------------------------------------------------

_WS = r"\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_STRICT_RE = rf"^[^@{_WS}]+@[^@{_WS}]+\.[^@{_WS}]+\n?$"
_OUTER_RE = rf"^[{_WS}]|[{_WS}]\n?$"


def _lit(text: str | None) -> str:
    return "NULL" if text is None else "'" + text.replace("'", "''") + "'"


def _rule_sql(source: str, rule_type: str, column: str, *, name: str | None = None, cond: str | None = None,
              mostly: float = 1.0, pattern: str | None = None, values: Sequence[str] = (), low=None,
              earlier: str | None = None, nan: bool = False, rule_id: int | None = None,
              table: str | None = None) -> str:
    applies = f"coalesce(({cond}), false)" if cond else "true"
    missing = f"({column} IS NULL OR isnan({column}))" if nan else f"({column} IS NULL)"
    if rule_type == "after":
        applies = f"{applies} AND {column} IS NOT NULL"
        missing = "false"
        bad = f"NOT coalesce({column} > {earlier}, false)"
    elif rule_type == "not_null":
        bad = missing
    elif rule_type == "null":
        bad = f"NOT {missing}"
    elif rule_type == "match":
        bad = f"NOT {missing} AND NOT regexp_matches({column}, {_lit(pattern)})"
    elif rule_type == "not_match":
        bad = f"NOT {missing} AND regexp_matches({column}, {_lit(pattern)})"
    elif rule_type == "in_set":
        bad = f"NOT {missing} AND {column} NOT IN ({', '.join(_lit(v) for v in values)})"
    elif rule_type == "between":
        bad = f"NOT {missing} AND NOT ({column} >= {low})"
    elif rule_type == "unique":
        bad = None
    counts_missing = rule_type in ("not_null", "null", "after")
    if bad is None:
        unexpected = (
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {source} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) >= 2))"
        )
    else:
        unexpected = f"count(*) FILTER (WHERE {applies} AND {bad})"
    return (
        f"SELECT {rule_id if rule_id is not None else 'NULL'}::INTEGER AS rule_id, {_lit(table)}::VARCHAR AS table_name, "
        f"'{rule_type}' AS rule_type, {_lit(name or column)} AS column_name, "
        f"{_lit(cond)}::VARCHAR AS row_condition, count(*) FILTER (WHERE {applies})::BIGINT AS element_count, "
        f"count(*) FILTER (WHERE {applies} AND {missing})::BIGINT AS missing_count, "
        f"({unexpected})::BIGINT AS unexpected_count, {mostly}::DOUBLE AS mostly, {counts_missing} AS counts_missing "
        f"FROM {source}"
    )


def _results_sql(parts: Sequence[str], columns: Sequence[str]) -> str:
    body = " UNION ALL ".join(parts)
    return (
        f"WITH r AS ({body}), d AS (SELECT *, CASE WHEN counts_missing THEN element_count "
        f"ELSE element_count - missing_count END AS evaluated FROM r) "
        f"SELECT {', '.join(c for c in columns if c != 'success')}, "
        f"CASE WHEN evaluated = 0 THEN true ELSE 1 - unexpected_count::DOUBLE / evaluated::DOUBLE >= mostly END AS success "
        f"FROM d"
    )


def _order_suite_sql(source: str, first: int = 1, last: int = 19) -> list[str]:
    cancelled = "status = 'Cancelado'"
    statuses = ["Entregue", "Em trânsito", "Cancelado"]
    methods = ["Cartão de crédito", "Boleto", "Pix"]
    states = ["SP", "RJ", "MG", "PR", "RS", "SC", "BA", "PE", "CE", "GO", "DF"]
    rules = [
        ("not_null", "customer_id", {}),
        ("not_null", "customer_name", {}),
        ("not_null", "customer_email", {}),
        ("not_match", "customer_name", {"pattern": _OUTER_RE}),
        ("match", "customer_email", {"pattern": _STRICT_RE}),
        ("in_set", "customer_state", {"values": states}),
        ("unique", "order_id", {}),
        ("not_null", "order_id", {}),
        ("not_null", "order_date", {}),
        ("in_set", "status", {"values": statuses}),
        ("not_null", "product_id", {}),
        ("not_null", "quantity", {}),
        ("not_null", "unit_price", {"nan": True}),
        ("between", "quantity", {"low": 1}),
        ("between", "unit_price", {"low": 0.01, "mostly": 0.95, "nan": True}),
        ("in_set", "payment_method", {"values": methods}),
        ("null", "shipping_date", {"cond": cancelled}),
        ("after", "shipping_date", {"earlier": "order_date", "name": "_shipping_after_order",
                                    "cond": "shipping_date IS NOT NULL", "mostly": 0.98}),
        ("null", "review", {"cond": cancelled}),
    ]
    return [
        _rule_sql(source, t, c, rule_id=i, **kw)
        for i, (t, c, kw) in enumerate(rules, start=1)
        if first <= i <= last
    ]


#: The order suite on the raw feed (DuckDB).
VALIDATE_BRONZE_ORDERS_SQL = _results_sql(_order_suite_sql("order_feed"), SUITE_COLUMNS)


def _with_silver(sql: str) -> str:
    return f"WITH silver AS ({CLEAN_ORDERS_SILVER_SQL}) " + sql.replace("WITH r AS", ", r AS", 1)


_SILVER_RESULTS = _results_sql(_order_suite_sql("silver"), SUITE_COLUMNS)

#: The order suite on silver rows (DuckDB).
VALIDATE_SILVER_ORDERS_SQL = _with_silver(_SILVER_RESULTS)

#: Rules 1 to 6 on the customer master (DuckDB).
VALIDATE_CUSTOMER_MASTER_SQL = _results_sql(_order_suite_sql("shoppers", 1, 6), SUITE_COLUMNS)

_BOTH = (
    "SELECT 'raw' AS dataset, * FROM (" + VALIDATE_BRONZE_ORDERS_SQL + ") "
    "UNION ALL SELECT 'clean' AS dataset, * FROM (" + VALIDATE_SILVER_ORDERS_SQL + ")"
)

#: Verdict per dataset (DuckDB).
QUALITY_SUMMARY_SQL = (
    f"SELECT dataset, bool_and(success) AS success, count(*)::BIGINT AS rules, "
    f"count(*) FILTER (WHERE NOT success)::BIGINT AS failed FROM ({_BOTH}) GROUP BY dataset"
)

#: Failed rules per dataset (DuckDB).
QUALITY_FAILURES_SQL = (
    f"SELECT dataset, rule_id, rule_type, column_name, unexpected_count FROM ({_BOTH}) WHERE NOT success"
)

_FEED_COLUMNS_SQL = [
    "order_id", "order_date", "shipping_date", "status", "quantity", "unit_price", "payment_method",
    "customer_id", "customer_name", "customer_email", "customer_city", "customer_state", "product_id",
    "product_name", "category", "supplier", "review", "source_file", "landed_at",
]

#: Presence of every feed column (DuckDB).
EXPECT_NOT_NULL_SQL = _results_sql(
    [_rule_sql("order_feed", "not_null", c, nan=(c == "unit_price"), table="order_feed") for c in _FEED_COLUMNS_SQL],
    CHECK_COLUMNS,
)

#: Absent shipping date and review on cancelled orders (DuckDB).
EXPECT_NULL_SQL = _results_sql(
    [_rule_sql("order_feed", "null", c, cond="status = 'Cancelado'", table="order_feed")
     for c in ("shipping_date", "review")],
    CHECK_COLUMNS,
)

#: Strict email pattern in orders and the master (DuckDB).
EXPECT_MATCHES_SQL = _results_sql(
    [_rule_sql(t, "match", "customer_email", pattern=_STRICT_RE, table=t) for t in ("order_feed", "shoppers")],
    CHECK_COLUMNS,
)

#: No outer white space in names and cities (DuckDB).
EXPECT_NOT_MATCHES_SQL = _results_sql(
    [
        _rule_sql(t, "not_match", c, pattern=_OUTER_RE, table=t)
        for t in ("order_feed", "shoppers")
        for c in ("customer_name", "customer_city")
    ],
    CHECK_COLUMNS,
)

#: Allowed values (DuckDB).
EXPECT_IN_SET_SQL = _results_sql(
    [
        _rule_sql("order_feed", "in_set", "status", values=["Entregue", "Em trânsito", "Cancelado"], table="order_feed"),
        _rule_sql("order_feed", "in_set", "payment_method", values=["Cartão de crédito", "Boleto", "Pix"],
                  table="order_feed"),
        _rule_sql("order_feed", "in_set", "customer_state",
                  values=["SP", "RJ", "MG", "PR", "RS", "SC", "BA", "PE", "CE", "GO", "DF"], table="order_feed"),
    ],
    CHECK_COLUMNS,
)

#: Identifiers that never repeat (DuckDB).
EXPECT_UNIQUE_SQL = _results_sql(
    [
        _rule_sql("order_feed", "unique", "order_id", table="order_feed"),
        _rule_sql("shoppers", "unique", "customer_id", table="shoppers"),
        _rule_sql("shopper_updates", "unique", "change_seq", table="shopper_updates"),
    ],
    CHECK_COLUMNS,
)

#: Lower bounds on quantities and prices (DuckDB).
EXPECT_BETWEEN_SQL = _results_sql(
    [
        _rule_sql("order_feed", "between", "quantity", low=1, table="order_feed"),
        _rule_sql("order_feed", "between", "unit_price", low=0.01, mostly=0.95, nan=True, table="order_feed"),
        _rule_sql("catalog", "between", "list_price", low=0.01, nan=True, table="catalog"),
    ],
    CHECK_COLUMNS,
)

#: Later timestamps strictly after earlier ones (DuckDB).
EXPECT_AFTER_SQL = _results_sql(
    [
        _rule_sql("order_feed", "after", "shipping_date", earlier="order_date", name="shipping_date>order_date",
                  mostly=0.98, table="order_feed"),
        _rule_sql("order_feed", "after", "landed_at", earlier="order_date", name="landed_at>order_date",
                  table="order_feed"),
        _rule_sql("shopper_updates", "after", "landed_at", earlier="changed_at", name="landed_at>changed_at",
                  table="shopper_updates"),
    ],
    CHECK_COLUMNS,
)

#: Change-feed image rules limited by operation (DuckDB).
RULE_WHERE_SQL = _results_sql(
    [_rule_sql("shopper_updates", "null", c, cond="op = 'D'", table="shopper_updates")
     for c in ("customer_name", "customer_email", "customer_state")]
    + [_rule_sql("shopper_updates", "not_null", c, cond="op IN ('I', 'U')", table="shopper_updates")
       for c in ("customer_name", "customer_email")],
    CHECK_COLUMNS,
)

#: The strict email rule at several thresholds (DuckDB).
RULE_MOSTLY_SQL = _results_sql(
    [_rule_sql("order_feed", "match", "customer_email", pattern=_STRICT_RE, mostly=m, table="order_feed")
     for m in (0.9, 0.98, 0.99, 0.999)],
    CHECK_COLUMNS,
)

#: Defect counts and shares over the raw feed (DuckDB).
BRONZE_DEFECT_RATES_SQL = """
WITH f AS (SELECT * FROM order_feed), t AS (SELECT count(*) AS total FROM f),
d AS (
    SELECT 'null_order_date' AS defect, count(*) FILTER (WHERE order_date IS NULL) AS n FROM f
    UNION ALL SELECT 'null_unit_price', count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) FROM f
    UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE quantity IS NULL OR quantity < 1) FROM f
    UNION ALL SELECT 'inverted_dates', count(*) FILTER (WHERE shipping_date < order_date) FROM f
    UNION ALL SELECT 'same_instant', count(*) FILTER (WHERE shipping_date = order_date) FROM f
    UNION ALL SELECT 'email_at_word', count(*) FILTER (WHERE contains(customer_email, ' at ')) FROM f
    UNION ALL SELECT 'padded_name', count(*) FILTER (WHERE starts_with(customer_name, ' ') OR ends_with(customer_name, ' ')) FROM f
    UNION ALL SELECT 'cancelled_with_shipping', count(*) FILTER (WHERE status = 'Cancelado' AND shipping_date IS NOT NULL) FROM f
    UNION ALL SELECT 'null_review_not_cancelled', count(*) FILTER (WHERE review IS NULL AND (status IS NULL OR status <> 'Cancelado')) FROM f
    UNION ALL SELECT 'repeated_order_id', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM f WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)
)
SELECT defect, n::BIGINT AS rows, CASE WHEN total > 0 THEN n::DOUBLE / total END AS share FROM d, t
"""
