"""The order lakehouse run: validate bronze, clean to silver, model gold.

Each stage reads what the previous one wrote, so a stage can be rerun alone
and a failure never leaves a later layer built from a half-written earlier
one.  Silver is written once and gold is built from that written copy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession

from lakeshore.operators.model import STAR_KEYS, build_star, table_profile
from lakeshore.operators.quality import Rule, validate
from lakeshore.plans.orders import AUDIT_COLUMNS, audit_metrics, finish_silver, order_rules, staged_orders
from lakeshore.sources.csv import write_csv
from lakeshore.sources.parquet import read_parquet_tables, write_parquet, write_parquet_tables


def write_silver(feed: DataFrame, silver_path: str, audit_path: str | None = None, csv_path: str | None = None) -> dict[str, int]:
    """Clean ``feed`` and write silver as Parquet; return the cleaning audit.

    With ``csv_path`` the written rows are also copied there as headed CSV.

    The stage counts are collected by an observation while the silver rows
    are written, so the audit costs no extra pass over the data; only the
    input row count is a separate (metadata-only for Parquet) count.
    """
    spark = feed.sparkSession
    staged = staged_orders(feed)
    observation = Observation("silver_cleaning")
    observed = staged.observe(observation, *audit_metrics(staged))
    write_parquet(finish_silver(observed), silver_path)
    counts = {k: int(v or 0) for k, v in observation.get.items()}
    if csv_path:
        write_csv(spark.read.parquet(silver_path), csv_path)
    counts["input_rows"] = feed.count()
    audit = {c: counts[c] for c in AUDIT_COLUMNS}
    if audit_path:
        row = spark.createDataFrame([tuple(audit.values())], ", ".join(f"{c} bigint" for c in AUDIT_COLUMNS))
        row.coalesce(1).write.mode("overwrite").parquet(audit_path)
    return audit


def store_validation(df: DataFrame, rules: list[Rule], path: str, table_name: str | None = None) -> DataFrame:
    """Evaluate ``rules`` on ``df``, store the result table at ``path`` and return it.

    Failed rules are reported, never raised, so a bad batch cannot stop the
    run that is measuring it.
    """
    results = validate(df, rules, table_name)
    results.coalesce(1).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_gold(silver: DataFrame, gold_root: str) -> dict[str, str]:
    """Build the seven star tables from silver and write each under ``gold_root``."""
    return write_parquet_tables(build_star(silver), gold_root)


def gold_profile(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Row counts and distinct keys of written star tables."""
    return table_profile(read_parquet_tables(spark, paths), STAR_KEYS)


def run_lakehouse(feed: DataFrame, root: str) -> DataFrame:
    """Validate, clean and model ``feed`` under ``root``; one row per stage output.

    Stages run in order and each reads the previous stage's written output.
    If any stage fails the session is stopped and the error re-raised, so no
    later stage runs on partial input; a rerun overwrites every output.
    """
    spark = feed.sparkSession
    try:
        raw_rules = store_validation(feed, order_rules(), f"{root}/quality/raw")
        raw_count = raw_rules.count()
        silver_path = f"{root}/silver/orders"
        audit = write_silver(feed, silver_path, f"{root}/silver/_audit", f"{root}/silver/orders_csv")
        silver = spark.read.parquet(silver_path)
        clean_rules = store_validation(silver, order_rules(), f"{root}/quality/clean")
        clean_count = clean_rules.count()
        paths = write_gold(silver, f"{root}/gold")
        # Only the row counts, so that no keys are shuffled to count the distinct ones.
        profile = gold_profile(spark, paths).select("table_name", "row_count").collect()
    except Exception:
        spark.stop()
        raise
    rows = [("raw_rules", raw_count), ("silver", audit["output_rows"]), ("clean_rules", clean_count)]
    rows += [(r["table_name"], r["row_count"]) for r in profile]
    return spark.createDataFrame(rows, "stage string, rows bigint")

