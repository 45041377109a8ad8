"""The order pipeline: the general operators configured for order records.

Bronze order rows are cleaned into silver by :func:`clean_orders`, in this
order:

1. one row per ``order_id`` (NULL ids are one key), preferring a copy whose
   email survives normalisation, then the earliest ``landed_at``, then the
   smallest row;
2. outer spaces stripped from ``customer_name``;
3. a NULL ``unit_price`` filled with its product's mean over the deduplicated
   rows (before any filter, so later drops still count in the mean);
4. ``quantity >= 1`` kept; 5. NULL ``order_date`` dropped;
6. inverted order/shipping dates swapped;
7. emails normalised, NULLed unless loosely valid, and NULL emails dropped.

The deduplicated and imputed rows carry one flag per filter, so the cleaned
rows and the audit counts come from one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import OUTER_WHITESPACE, STRICT_EMAIL, clean_email
from lakeshore.operators import quality as q
from lakeshore.operators.clean import dedupe_by_key, impute_group_mean, swap_inverted, trim_columns
from lakeshore.schema import ORDER_COLUMNS

STATUSES = ["Entregue", "Em trânsito", "Cancelado"]
PAYMENT_METHODS = ["Cartão de crédito", "Boleto", "Pix"]
STATES = ["SP", "RJ", "MG", "PR", "RS", "SC", "BA", "PE", "CE", "GO", "DF"]
CANCELLED = "Cancelado"

_EMAIL_OK = "__email_ok"
_QTY_OK = "__quantity_ok"
_DATE_OK = "__order_date_ok"
_CLEAN_EMAIL = "__clean_email"

AUDIT_COLUMNS = [
    "input_rows",
    "deduped_rows",
    "null_price_after_impute",
    "dropped_quantity",
    "dropped_order_date",
    "dropped_email",
    "output_rows",
]


def order_preference(df: DataFrame) -> list[Column]:
    """Which copy of an order to keep: a usable email first, then the earliest landing."""
    usable = F.col(_CLEAN_EMAIL) if _CLEAN_EMAIL in df.columns else clean_email(F.col("customer_email"))
    prefer = [usable.isNull().asc()]
    if "landed_at" in df.columns:
        prefer.append(F.col("landed_at").asc_nulls_last())
    return prefer


def with_clean_email(df: DataFrame) -> DataFrame:
    """Add the normalised, loosely valid email once, for every later step to reuse."""
    return df.withColumn(_CLEAN_EMAIL, clean_email(F.col("customer_email")))


def dedupe_orders(df: DataFrame) -> DataFrame:
    """One row per ``order_id`` (NULL ids are one key), the preferred copy.

    The cleaned email is computed once before the shuffle and carried along,
    so the preference and the later email step share one evaluation.
    """
    keyed = df if _CLEAN_EMAIL in df.columns else with_clean_email(df)
    return dedupe_by_key(keyed, ["order_id"], prefer=order_preference(keyed))


def stage_deduped(deduped: DataFrame) -> DataFrame:
    """Trimmed and imputed deduplicated rows with one flag per later filter.

    Nothing is dropped yet: the flags let the audit count each stage and the
    silver rows be a plain filter of the same plan.
    """
    if _CLEAN_EMAIL not in deduped.columns:
        deduped = with_clean_email(deduped)
    imputed = impute_group_mean(trim_columns(deduped, ["customer_name"]), "unit_price", ["product_id"])
    return imputed.withColumns(
        {
            _QTY_OK: F.coalesce(F.col("quantity") >= 1, F.lit(False)),
            _DATE_OK: F.col("order_date").isNotNull(),
        }
    ).withColumn(_EMAIL_OK, F.col(_CLEAN_EMAIL).isNotNull())


def staged_orders(df: DataFrame) -> DataFrame:
    """Deduplicated, trimmed and imputed order rows with one flag per later filter."""
    return stage_deduped(dedupe_orders(df))


def finish_silver(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the filters and repairs to staged rows; the 17 order columns plus ``keep``."""
    kept = staged.where(F.col(_QTY_OK) & F.col(_DATE_OK) & F.col(_EMAIL_OK))
    repaired = swap_inverted(kept, "order_date", "shipping_date").withColumn(
        "customer_email", F.col(_CLEAN_EMAIL)
    )
    return repaired.select(*ORDER_COLUMNS, *keep)


def clean_orders(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver order rows from bronze order rows (see the module docstring)."""
    return finish_silver(staged_orders(df), keep)


def audit_metrics(staged: DataFrame) -> list[Column]:
    """Aggregates over staged rows giving the per-stage counts of the cleaning."""
    qty, day, mail = F.col(_QTY_OK), F.col(_DATE_OK), F.col(_EMAIL_OK)
    return [
        F.count(F.lit(1)).alias("deduped_rows"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price_after_impute"),
        F.count_if(~qty).alias("dropped_quantity"),
        F.count_if(qty & ~day).alias("dropped_order_date"),
        F.count_if(qty & day & ~mail).alias("dropped_email"),
        F.count_if(qty & day & mail).alias("output_rows"),
    ]


def cleaning_audit(df: DataFrame) -> DataFrame:
    """One row of row counts through the cleaning stages of ``df``.

    Two single-pass aggregates (the input count and the staged counts) are
    stacked and folded into one row, with no join between them.
    """
    metrics = [c for c in AUDIT_COLUMNS if c != "input_rows"]
    inputs = df.agg(F.count(F.lit(1)).alias("input_rows")).select(
        "input_rows", *[F.lit(None).cast("bigint").alias(m) for m in metrics]
    )
    staged = staged_orders(df)
    stages = staged.agg(*audit_metrics(staged)).select(
        F.lit(None).cast("bigint").alias("input_rows"), *metrics
    )
    both = inputs.unionByName(stages)
    return both.agg(*[F.max(c).cast("bigint").alias(c) for c in AUDIT_COLUMNS])


def order_rules() -> list[q.Rule]:
    """The 19 rules of the order quality suite, numbered as reported."""
    cancelled = f"status = '{CANCELLED}'"
    return [
        q.expect_not_null("customer_id", rule_id=1),
        q.expect_not_null("customer_name", rule_id=2),
        q.expect_not_null("customer_email", rule_id=3),
        q.expect_not_matches("customer_name", OUTER_WHITESPACE, rule_id=4),
        q.expect_matches("customer_email", STRICT_EMAIL, rule_id=5),
        q.expect_in_set("customer_state", STATES, rule_id=6),
        q.expect_unique("order_id", rule_id=7),
        q.expect_not_null("order_id", rule_id=8),
        q.expect_not_null("order_date", rule_id=9),
        q.expect_in_set("status", STATUSES, rule_id=10),
        q.expect_not_null("product_id", rule_id=11),
        q.expect_not_null("quantity", rule_id=12),
        q.expect_not_null("unit_price", rule_id=13),
        q.expect_between("quantity", min_value=1, rule_id=14),
        q.expect_between("unit_price", min_value=0.01, mostly=0.95, rule_id=15),
        q.expect_in_set("payment_method", PAYMENT_METHODS, rule_id=16),
        q.expect_null("shipping_date", row_condition=cancelled, rule_id=17),
        q.expect_after(
            "shipping_date",
            "order_date",
            column_name="_shipping_after_order",
            row_condition="shipping_date IS NOT NULL",
            mostly=0.98,
            rule_id=18,
        ),
        q.expect_null("review", row_condition=cancelled, rule_id=19),
    ]


def customer_rules() -> list[q.Rule]:
    """Rules 1 to 6 of the order suite: the ones about the customer."""
    return order_rules()[:6]
