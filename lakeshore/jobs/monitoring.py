"""Jobs that watch what the sources deliver: complete partner files and rows lost in cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import clean_email
from lakeshore.jobs.ingest import BOTH_SOURCES_SQL, CLASSIFIED_SQL
from lakeshore.jobs.silver import DEDUPE_BY_KEY_SQL, order_feed
from lakeshore.plans.orders import dedupe_orders
from lakeshore.schema import ORDER_COLUMNS
from lakeshore.session import stored_step
from lakeshore.sources.partner import parse_csv_lines
from lakeshore.sources.tables import read_table

DROP_STEPS = ["dropped_parse", "dropped_duplicate", "dropped_quantity", "dropped_order_date", "dropped_email"]


def compare_delivery(lines: DataFrame, log: DataFrame) -> DataFrame:
    """One row per partner file that was announced or received, with a verdict.

    ``lines`` are classified partner lines, ``log`` is the delivery log with one row per announced
    file.  ``missing``: no line arrived; ``unannounced``: not in the log; ``count_differs``: not as
    many records as announced; else ``complete``.
    """
    records = F.col("kind").isin("parsed", "quarantined")
    received = lines.groupBy("file_path").agg(
        F.count_if(records).alias("received"), F.count_if(F.col("kind") == "parsed").alias("parsed"), F.lit(True).alias("arrived")
    )
    announced = log.select("file_path", "landed_at", "record_count", F.lit(True).alias("listed"))
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(f"{c}_records") for c in ("received", "parsed")]
    verdict = (
        F.when(F.col("arrived").isNull(), "missing").when(F.col("listed").isNull(), "unannounced")
        .when(F.col("received_records") != F.col("record_count"), "count_differs").otherwise("complete")
    )
    both = announced.join(received, "file_path", "full_outer").select("*", *counts)
    return both.select("file_path", "landed_at", "record_count", "received_records", "parsed_records", verdict.alias("verdict"))


def partner_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner files received against the partner's delivery log."""
    lines = parse_csv_lines(read_table(spark, data_dir, "csv_lines"))
    return compare_delivery(lines, read_table(spark, data_dir, "partner_files"))


def cleaning_drift(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per source and landing day, how many rows each cleaning step drops.

    ``rows`` are order rows with ``source`` and ``landed_date``; ``rejected`` holds these two for each input row that didn't parse.
    A row counts at the first step that drops it.  Rows dropped as duplicates are those left
    when the kept ones are taken away, so only the kept row of each order is ever
    looked at, and the shuffle carries one row per order and task.
    """
    day, zero = ["source", "landed_date"], F.lit(0).cast("long")
    kept = dedupe_orders(rows)
    quantity, date = F.coalesce(F.col("quantity") >= 1, F.lit(False)), F.col("order_date").isNotNull()
    email = clean_email(F.col("customer_email")).isNotNull()
    counts = [
        rejected.groupBy(*day).agg(F.count("*").alias("dropped_parse")),
        rows.groupBy(*day).agg(F.count("*").alias("parsed")),
        kept.groupBy(*day).agg(
            F.count("*").alias("kept"), F.count_if(~quantity).alias("dropped_quantity"), F.count_if(quantity & ~date).alias("dropped_order_date"),
            F.count_if(quantity & date & ~email).alias("dropped_email"), F.count_if(quantity & date & email).alias("output_rows"),
        ),
    ]
    names = ["parsed", "kept", *(s for s in DROP_STEPS if s != "dropped_duplicate"), "output_rows"]
    stacked = counts[0].unionByName(counts[1], allowMissingColumns=True).unionByName(counts[2], allowMissingColumns=True)
    summed = stacked.groupBy(*day).agg(*(F.coalesce(F.sum(n), zero).alias(n) for n in names))
    summed = summed.withColumns({"input_rows": F.col("parsed") + F.col("dropped_parse"), "dropped_duplicate": F.col("parsed") - F.col("kept")})
    return summed.select(*day, "input_rows", *DROP_STEPS, "output_rows", (1 - F.col("output_rows") / F.col("input_rows")).alias("dropped_share"))


def silver_cleaning_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each cleaning step drops, by source and landing day, to alert when a source gets worse."""
    shop = order_feed(spark, data_dir).withColumns({"source": F.lit("shop"), "landed_date": F.to_date("landed_at"), "line_no": F.lit(0)})
    landed = read_table(spark, data_dir, "partner_files").select("file_path", F.to_date("landed_at").alias("landed_date"))
    lines = stored_step(parse_csv_lines(read_table(spark, data_dir, "csv_lines")).where("kind IN ('parsed', 'quarantined')").drop("line"), "partner-lines")
    lines = lines.join(landed, "file_path", "left").withColumn("source", F.lit("partner"))
    partner = lines.where("kind = 'parsed'").select(
        *ORDER_COLUMNS, F.col("file_path").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("landed_at"), "source", "landed_date", "line_no"
    )
    return cleaning_drift(shop.unionByName(partner), lines.where("kind = 'quarantined'").select("source", "landed_date"))


#: Partner files against the delivery log (DuckDB).
PARTNER_DELIVERY_CHECK_SQL = f"""
WITH r AS (
    SELECT file_path, count(*) FILTER (WHERE line_no > 1 AND NOT blank) AS received,
        count(*) FILTER (WHERE line_no > 1 AND NOT blank AND header_ok AND well_formed AND n_fields = 17 AND NOT bad_value) AS parsed
    FROM ({CLASSIFIED_SQL}) GROUP BY file_path
)
SELECT coalesce(p.file_path, r.file_path) AS file_path, p.landed_at, p.record_count,
    coalesce(received, 0)::BIGINT AS received_records, coalesce(parsed, 0)::BIGINT AS parsed_records,
    CASE WHEN r.file_path IS NULL THEN 'missing' WHEN p.file_path IS NULL THEN 'unannounced'
         WHEN received <> record_count THEN 'count_differs' ELSE 'complete' END AS verdict
FROM partner_files p FULL OUTER JOIN r ON p.file_path = r.file_path
"""

#: Rows dropped by each cleaning step, by source and landing day (DuckDB).
SILVER_CLEANING_DRIFT_SQL = f"""
WITH files AS (SELECT file_path, CAST(landed_at AS DATE) AS day FROM partner_files),
bad AS (
    SELECT 'partner' AS source, day AS landed_date FROM ({CLASSIFIED_SQL}) c LEFT JOIN files f ON f.file_path = c.file_path
    WHERE line_no > 1 AND NOT blank AND NOT (header_ok AND well_formed AND n_fields = 17 AND NOT bad_value)
),
numbered AS (SELECT *, row_number() OVER () AS n FROM ({BOTH_SOURCES_SQL})),
dated AS (
    SELECT b.*, CASE WHEN source = 'shop' THEN CAST(landed_at AS DATE) ELSE day END AS landed_date
    FROM numbered b LEFT JOIN files f ON source = 'partner' AND f.file_path = b.source_file
),
kept AS ({DEDUPE_BY_KEY_SQL.replace("FROM order_feed", "FROM dated")}),
judged AS (
    SELECT source, landed_date, CASE
        WHEN n NOT IN (SELECT n FROM kept) THEN 'duplicate' WHEN NOT coalesce(quantity >= 1, false) THEN 'quantity'
        WHEN order_date IS NULL THEN 'order_date' WHEN NOT coalesce(regexp_matches(
            regexp_replace(regexp_replace(lower(trim(customer_email, ' ')), '[^a-z0-9@._-]', '', 'g'), '@+', '@', 'g'),
            '@[^@]+\\.[^@]+'), false) THEN 'email' ELSE 'none' END AS step
    FROM dated
    UNION ALL SELECT source, landed_date, 'parse' FROM bad
)
SELECT source, landed_date, count(*) AS input_rows, count(*) FILTER (WHERE step = 'parse') AS dropped_parse,
    count(*) FILTER (WHERE step = 'duplicate') AS dropped_duplicate, count(*) FILTER (WHERE step = 'quantity') AS dropped_quantity,
    count(*) FILTER (WHERE step = 'order_date') AS dropped_order_date, count(*) FILTER (WHERE step = 'email') AS dropped_email,
    count(*) FILTER (WHERE step = 'none') AS output_rows, 1 - count(*) FILTER (WHERE step = 'none') / count(*) AS dropped_share
FROM judged GROUP BY source, landed_date
"""
