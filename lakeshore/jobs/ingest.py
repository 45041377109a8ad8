"""Ingestion and storage jobs: partner CSV lines, CSV and Parquet round trips,
and one silver table cleaned from both the shop feed and the partner files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.jobs.silver import DEDUPE_BY_KEY_SQL, ORDER_SELECT_SQL, STAGED_TEMPLATE_SQL, order_feed, silver_orders
from lakeshore.plans.orders import clean_orders
from lakeshore.schema import FEED_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from lakeshore.session import run_output
from lakeshore.sources.csv import publish_csv, read_csv, write_csv
from lakeshore.sources import parquet as parquet_sink
from lakeshore.sources.partner import parse_csv_lines, parsed_orders, quarantined_lines
from lakeshore.sources.tables import read_table


def classify_partner_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the partner's raw CSV lines once and store every line with its kind.

    The lines are written partitioned by kind: ``kind=parsed`` is the bronze table and
    ``kind=quarantined`` the quarantine, beside headers and blank lines.
    """
    path = run_output(spark, data_dir, "partner")
    classified = parse_csv_lines(read_table(spark, data_dir, "csv_lines"))
    classified.write.partitionBy("kind").parquet(path)
    return spark.read.schema(classified.schema).parquet(path)


def ingest_partner_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows parsed from the partner's CSV lines, bad lines quarantined."""
    return parsed_orders(classify_partner_lines(spark, data_dir))


def partner_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner lines that failed to parse, with the reason."""
    return quarantined_lines(classify_partner_lines(spark, data_dir))


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One silver table cleaned from the shop feed and the parsed partner rows together.

    Partner rows have no landing time (NULL sorts after every time), so a
    shop copy of an order is preferred over a partner copy at equal email
    quality.  Deduplication, price means and repairs run over the union.
    """
    shop = order_feed(spark, data_dir).withColumn("source", F.lit("shop"))
    partner = (
        ingest_partner_csv(spark, data_dir)
        .select(
            *ORDER_COLUMNS,
            F.col("file_path").alias("source_file"),
            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        )
        .withColumn("source", F.lit("partner"))
    )
    both = shop.unionByName(partner)
    silver = clean_orders(both, keep=["source"])
    path = run_output(spark, data_dir, "silver", "all_sources")
    silver.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole feed as headed CSV and read it back with the feed schema."""
    path = run_output(spark, data_dir, "csv", "order_feed")
    write_csv(order_feed(spark, data_dir), path)
    return read_csv(spark, path, FEED_SCHEMA)


def write_parquet_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write catalog, shoppers and the feed as Parquet folders; report rows read back."""
    names = ["catalog", "shoppers", "order_feed"]
    root = run_output(spark, data_dir, "parquet")
    paths = parquet_sink.write_parquet_tables({n: read_table(spark, data_dir, n) for n in names}, root)
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_silver_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land silver as CSV part files under the workspace root and a key; read it back."""
    root = run_output(spark, data_dir, "published")
    target = publish_csv(silver_orders(spark, data_dir), root, "silver/orders")
    return read_csv(spark, target, ORDER_SCHEMA)


#: The feed itself: what the CSV round trip must give back (DuckDB).
WRITE_CSV_SQL = "SELECT * FROM order_feed"

#: Row counts of the tables written as Parquet (DuckDB).
WRITE_PARQUET_TABLES_SQL = (
    "SELECT 'catalog' AS table_name, count(*)::BIGINT AS row_count FROM catalog "
    "UNION ALL SELECT 'shoppers', count(*)::BIGINT FROM shoppers "
    "UNION ALL SELECT 'order_feed', count(*)::BIGINT FROM order_feed"
)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the partner line parser.
# ---------------------------------------------------------------------------

_TYPES = {
    "order_id": "BIGINT", "order_date": "TIMESTAMP", "shipping_date": "TIMESTAMP", "status": "VARCHAR",
    "quantity": "INTEGER", "unit_price": "DOUBLE", "payment_method": "VARCHAR", "customer_id": "BIGINT",
    "customer_name": "VARCHAR", "customer_email": "VARCHAR", "customer_city": "VARCHAR",
    "customer_state": "VARCHAR", "product_id": "BIGINT", "product_name": "VARCHAR", "category": "VARCHAR",
    "supplier": "VARCHAR", "review": "VARCHAR",
}


def _typed_sql(raw: str, sql_type: str) -> str:
    if sql_type in ("BIGINT", "INTEGER"):
        return f"CASE WHEN regexp_matches({raw}, '^[+-]?[0-9]+$') THEN TRY_CAST({raw} AS {sql_type}) END"
    if sql_type == "DOUBLE":
        return (
            f"CASE WHEN regexp_matches({raw}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND isfinite(TRY_CAST({raw} AS DOUBLE)) THEN TRY_CAST({raw} AS DOUBLE) END"
        )
    if sql_type == "TIMESTAMP":
        return (
            f"CASE WHEN regexp_matches({raw}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN TRY_CAST({raw} AS TIMESTAMP) END"
        )
    return raw


_RAW = "fields[list_position(header, '{c}')]"

#: Every partner line with its typed fields and what is wrong with it (DuckDB).
CLASSIFIED_SQL = f"""
WITH l AS (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS body FROM csv_lines),
f AS (
    SELECT file_path, line_no, body = '' AS blank,
        regexp_matches(',' || body, '^(,("([^"]|"")*"|[^,"]*))*$') AS well_formed,
        list_transform(regexp_extract_all(',' || body, ',("([^"]|"")*"|[^,"]*)', 1),
            lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') WHEN x = '' THEN NULL ELSE x END)
            AS fields
    FROM l
),
h AS (
    SELECT file_path, list_transform(fields, lambda x: regexp_replace(x, '^\\x{{FEFF}}', '')) AS header
    FROM f WHERE line_no = 1
),
j AS (
    SELECT f.*, h.header,
        coalesce(list_sort(h.header) = {sorted(_TYPES)!r}::VARCHAR[], false) AS header_ok
    FROM f LEFT JOIN h ON f.file_path = h.file_path
),
t AS (
    SELECT file_path, line_no, blank, well_formed, header_ok, len(fields) AS n_fields,
        {", ".join(f"{_typed_sql(_RAW.format(c=c), t)} AS {c}" for c, t in _TYPES.items())},
        ({" OR ".join(f"({_RAW.format(c=c)} IS NOT NULL AND {_typed_sql(_RAW.format(c=c), t)} IS NULL)" for c, t in _TYPES.items())}) AS bad_value
    FROM j
)
SELECT * FROM t
"""

#: Typed order rows parsed from the partner lines (DuckDB).
INGEST_PARTNER_CSV_SQL = (
    f"SELECT {', '.join(_TYPES)}, file_path, line_no FROM ({CLASSIFIED_SQL}) "
    "WHERE line_no > 1 AND NOT blank AND header_ok AND well_formed AND n_fields = 17 AND NOT bad_value"
)

#: Order rows of the shop and the partner (DuckDB).
BOTH_SOURCES_SQL = (
    "SELECT *, 'shop' AS source FROM order_feed UNION ALL "
    f"SELECT {', '.join(_TYPES)}, file_path AS source_file, NULL::TIMESTAMP AS landed_at, 'partner' AS source "
    f"FROM ({INGEST_PARTNER_CSV_SQL})"
)

#: One silver table over the shop feed and the parsed partner rows (DuckDB).
CLEAN_ALL_SOURCES_SQL = (
    "WITH staged AS ("
    + STAGED_TEMPLATE_SQL.replace("{deduped}", DEDUPE_BY_KEY_SQL.replace("FROM order_feed", f"FROM ({BOTH_SOURCES_SQL})"))
    + f") SELECT {ORDER_SELECT_SQL}, source FROM staged "
    "WHERE quantity_ok AND order_date_ok AND clean_email IS NOT NULL"
)
