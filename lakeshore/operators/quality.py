"""Declarative data-quality rules evaluated as Spark aggregations.

A :class:`Rule` describes one expectation on one column.  :func:`validate`
evaluates a whole suite and returns one row per rule::

    rule_id, table_name, rule_type, column_name, row_condition,
    element_count, missing_count, unexpected_count, mostly, success

Counting follows the usual expectation semantics:

* ``element_count`` – rows meeting the rule's row condition (all rows if none);
* ``missing_count`` – NULLs (and NaNs) of the column among them;
* ``unexpected_count`` – for ``not_null`` the NULLs, for ``null`` the non-NULLs,
  for ``unique`` every row whose value occurs twice or more, for ``after`` the
  rows where ``later > earlier`` is not true, otherwise non-NULL values
  breaking the rule;
* ``success`` – ``1 - unexpected / evaluated >= mostly``, ``evaluated`` being
  ``element_count`` for not_null, null and after and ``element_count -
  missing_count`` otherwise; true when nothing is evaluated.

All row-level rules of a suite are folded into one aggregate, so the table is
scanned once however many rules there are; each uniqueness rule adds one
grouped count that combines on the map side before its shuffle.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_COLUMNS = [
    "rule_id",
    "table_name",
    "rule_type",
    "column_name",
    "row_condition",
    "element_count",
    "missing_count",
    "unexpected_count",
    "mostly",
    "success",
]


@dataclass(frozen=True)
class Rule:
    """One expectation on one column; build it with the ``expect_*`` helpers."""

    rule_type: str
    column: str
    column_name: str | None = None
    row_condition: str | None = None
    mostly: float = 1.0
    pattern: str | None = None
    values: tuple | None = None
    min_value: object = None
    max_value: object = None
    earlier: str | None = None
    rule_id: int | None = None

    @property
    def reported_column(self) -> str:
        return self.column_name or self.column

    def applies(self) -> Column:
        """Rows the rule evaluates: its row condition (a NULL condition does not apply)."""
        cond = F.lit(True)
        if self.row_condition:
            cond = F.coalesce(F.expr(self.row_condition), F.lit(False))
        if self.rule_type == "after":
            cond = cond & F.col(self.column).isNotNull()
        return cond

    def missing(self, df: DataFrame) -> Column:
        """NULL (or NaN) values of the column; never for ``after``."""
        if self.rule_type == "after":
            return F.lit(False)
        col = F.col(self.column)
        dtype = df.schema[self.column].dataType
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    def violation(self, df: DataFrame) -> Column:
        """True on a row the rule counts as unexpected (uniqueness excluded)."""
        col = F.col(self.column)
        present = ~self.missing(df)
        t = self.rule_type
        if t == "not_null":
            return ~present
        if t == "null":
            return present
        if t == "match":
            return present & ~col.rlike(self.pattern)
        if t == "not_match":
            return present & col.rlike(self.pattern)
        if t == "in_set":
            return present & ~col.isin(list(self.values))
        if t == "between":
            ok = F.lit(True)
            if self.min_value is not None:
                ok = ok & (col >= F.lit(self.min_value))
            if self.max_value is not None:
                ok = ok & (col <= F.lit(self.max_value))
            return present & ~ok
        if t == "after":
            return ~F.coalesce(col > F.col(self.earlier), F.lit(False))
        raise ValueError(f"rule type {t} has no row-level test")

    def evaluates_missing(self) -> bool:
        """Whether missing values count in the denominator of ``success``."""
        return self.rule_type in ("not_null", "null", "after")


def expect_not_null(column: str, **kw) -> Rule:
    """Value is present."""
    return Rule("not_null", column, **kw)


def expect_null(column: str, **kw) -> Rule:
    """Value is absent."""
    return Rule("null", column, **kw)


def expect_matches(column: str, pattern: str, **kw) -> Rule:
    """``pattern`` is found in every non-NULL value."""
    return Rule("match", column, pattern=pattern, **kw)


def expect_not_matches(column: str, pattern: str, **kw) -> Rule:
    """``pattern`` is found in no non-NULL value."""
    return Rule("not_match", column, pattern=pattern, **kw)


def expect_in_set(column: str, values: Sequence, **kw) -> Rule:
    """Every non-NULL value is one of ``values`` (exact, case-sensitive)."""
    return Rule("in_set", column, values=tuple(values), **kw)


def expect_unique(column: str, **kw) -> Rule:
    """No non-NULL value occurs twice; every copy of a repeated value is unexpected."""
    return Rule("unique", column, **kw)


def expect_between(column: str, min_value=None, max_value=None, **kw) -> Rule:
    """Non-NULL values lie within the inclusive bounds; either bound may be omitted."""
    return Rule("between", column, min_value=min_value, max_value=max_value, **kw)


def expect_after(later: str, earlier: str, **kw) -> Rule:
    """``later > earlier`` wherever ``later`` is present; a NULL ``earlier`` fails."""
    kw.setdefault("column_name", f"{later}>{earlier}")
    return Rule("after", later, earlier=earlier, **kw)


def rule_where(rule: Rule, condition: str) -> Rule:
    """Limit a rule, and its denominator, to rows matching a SQL condition."""
    return dataclasses.replace(rule, row_condition=condition)


def rule_mostly(rule: Rule, fraction: float) -> Rule:
    """Let a rule pass when at least ``fraction`` of the evaluated rows pass."""
    return dataclasses.replace(rule, mostly=float(fraction))


def _success(element: Column, missing: Column, unexpected: Column, mostly: Column, counts_missing: Column) -> Column:
    evaluated = F.when(counts_missing, element).otherwise(element - missing)
    ratio = F.lit(1.0) - F.try_divide(unexpected.cast("double"), evaluated.cast("double"))
    return F.when(evaluated == 0, F.lit(True)).otherwise(ratio >= mostly)


def _result_struct(i: int, rule: Rule, table_name: str | None, element, missing, unexpected) -> Column:
    return F.struct(
        F.lit(rule.rule_id if rule.rule_id is not None else i + 1).cast("int").alias("rule_id"),
        F.lit(table_name).cast("string").alias("table_name"),
        F.lit(rule.rule_type).alias("rule_type"),
        F.lit(rule.reported_column).alias("column_name"),
        F.lit(rule.row_condition).cast("string").alias("row_condition"),
        element.cast("bigint").alias("element_count"),
        missing.cast("bigint").alias("missing_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        F.lit(float(rule.mostly)).cast("double").alias("mostly"),
        F.lit(rule.evaluates_missing()).alias("_counts_missing"),
    )


def _finish(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "success",
        _success(
            F.col("element_count"),
            F.col("missing_count"),
            F.col("unexpected_count"),
            F.col("mostly"),
            F.col("_counts_missing"),
        ),
    ).select(*RESULT_COLUMNS)


def _unique_result(df: DataFrame, i: int, rule: Rule, table_name: str | None) -> DataFrame:
    col = F.col(rule.column)
    keyed = df.where(rule.applies()).select(F.when(~rule.missing(df), col).alias("v"))
    counts = keyed.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    agg = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("e"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("m"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull() & (F.col("n") >= 2), F.col("n"))), F.lit(0)).alias("u"),
    )
    return agg.select(
        F.inline(F.array(_result_struct(i, rule, table_name, F.col("e"), F.col("m"), F.col("u"))))
    )


def validate(df: DataFrame, rules: Sequence[Rule], table_name: str | None = None) -> DataFrame:
    """Evaluate ``rules`` on ``df``: one result row per rule (see the module docstring)."""
    parts: list[DataFrame] = []
    row_rules = [(i, r) for i, r in enumerate(rules) if r.rule_type != "unique"]
    if row_rules:
        aggs = []
        for i, r in row_rules:
            applies = r.applies()
            aggs += [
                F.count_if(applies).alias(f"e{i}"),
                F.count_if(applies & r.missing(df)).alias(f"m{i}"),
                F.count_if(applies & r.violation(df)).alias(f"u{i}"),
            ]
        one_row = df.agg(*aggs)
        structs = [
            _result_struct(i, r, table_name, F.col(f"e{i}"), F.col(f"m{i}"), F.col(f"u{i}"))
            for i, r in row_rules
        ]
        parts.append(one_row.select(F.inline(F.array(*structs))))
    for i, r in enumerate(rules):
        if r.rule_type == "unique":
            parts.append(_unique_result(df, i, r, table_name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _finish(out)


def failed_rules(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Array of the ids of row-level rules each row breaks, ascending (uniqueness excluded)."""
    checks = []
    for i, r in enumerate(rules):
        if r.rule_type == "unique":
            continue
        rid = r.rule_id if r.rule_id is not None else i + 1
        checks.append((rid, r.applies() & r.violation(df)))
    checks.sort(key=lambda x: x[0])
    flags = F.array(*[F.when(cond, F.lit(rid)) for rid, cond in checks])
    return F.filter(flags, lambda x: x.isNotNull()).cast("array<int>")


def quality_summary(results: DataFrame, *group: str) -> DataFrame:
    """Overall success, number of rules and number failed (per ``group`` columns)."""
    aggs = [
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).alias("rules"),
        F.count_if(~F.col("success")).alias("failed"),
    ]
    return results.groupBy(*group).agg(*aggs) if group else results.agg(*aggs)


def quality_failures(results: DataFrame) -> DataFrame:
    """The failed rules of a result table."""
    return results.where(~F.col("success"))
