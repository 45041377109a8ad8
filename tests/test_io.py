"""CSV and Parquet round trips, and partner CSV parsing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.keys import surrogate_key
from lakeshore.jobs import ingest
from lakeshore.schema import FEED_SCHEMA, ORDER_COLUMNS
from lakeshore.sources.csv import publish_csv, read_csv, read_csv_inferred, write_csv
from lakeshore.sources.parquet import read_parquet_tables, write_parquet_tables
from lakeshore.sources.partner import parse_csv_lines, parsed_orders, read_order_csv_files, read_order_csv_glob
from tests.rows import feed, order

HEADER = ",".join(ORDER_COLUMNS)
REVERSED = ",".join(reversed(ORDER_COLUMNS))


def _line(**values):
    fields = {c: "" for c in ORDER_COLUMNS}
    fields.update(
        order_id="1", order_date="2025-03-01 10:00:00", shipping_date="2025-03-03 10:00:00", status="Entregue",
        quantity="2", unit_price="10.5", payment_method="Pix", customer_id="7", customer_name="Bia",
        customer_email="bia@example.com", customer_city="Vila", customer_state="SP", product_id="3",
        product_name="Caneca", category="Casa", supplier="Um", review="Bom",
    )
    fields.update(values)
    return fields


def _csv(fields, order=ORDER_COLUMNS):
    return ",".join(fields[c] for c in order)


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up values: padding, tabs, quotes, commas, newlines, decomposed accents, long text.
    rows = [
        order(1, customer_name=" Ana ", review='disse "ok", enfim'),
        order(2, customer_name="\tLu", review="a\nb", status="Em trânsito"),
        order(3, customer_name="", review=" ", unit_price=None, landed_at=dt.datetime(2025, 3, 1, 1, 2, 3, 456789)),
        order(4, review="x" * 9000, customer_email=None),
    ]
    df = feed(spark, rows)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, FEED_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    for name in os.listdir(path):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), encoding="utf-8") as handle:
                assert handle.readline().rstrip("\n").split(",")[0] == "order_id"


def test_publish_and_parquet_tables(spark, tmp_path):
    df = feed(spark, [order(1), order(2)])
    target = publish_csv(df.select(*ORDER_COLUMNS), f"file://{tmp_path}", "silver/orders")
    assert target.endswith("/silver/orders") and os.path.isdir(tmp_path / "silver" / "orders")
    paths = write_parquet_tables({"a": df, "b": df.limit(1)}, str(tmp_path / "pq"))
    back = read_parquet_tables(spark, paths)
    assert back["a"].schema == df.schema and back["a"].count() == 2 and back["b"].count() == 1


def _lines(spark, files):
    rows = []
    for path, lines in files.items():
        rows += [(path, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_parse_partner_lines(spark):
    good = _line()
    files = {
        "p/a.csv": [
            "\ufeff" + HEADER,
            _csv(good),
            _csv(_line(order_id="2", review='"Disse ""oi"", enfim"')) + "\r",
            "",
            _csv(_line(order_id="PED-3")),
            _csv(_line(order_id="4", order_date="2025-02-30 10:00:00")),
            _csv(_line(order_id="5", unit_price="1,5")),
            _csv(_line(order_id="6", customer_id="1e309")),
            "7,2025-03-01 10:00:00",
            _csv(_line(order_id="8", unit_price="", customer_name=" Bia ")),
        ],
        "p/b.csv": [REVERSED, _csv(_line(order_id="9"), list(reversed(ORDER_COLUMNS)))],
    }
    classified = parse_csv_lines(_lines(spark, files))
    kinds = {(r["file_path"], r["line_no"]): r["kind"] for r in classified.collect()}
    assert list(kinds.values()).count("header") == 2 and list(kinds.values()).count("blank") == 1
    parsed = {r["order_id"]: r for r in parsed_orders(classified).collect()}
    assert sorted(parsed) == [1, 2, 8, 9]
    assert parsed[2]["review"] == 'Disse "oi", enfim' and parsed[2]["review"][-1] != "\r"
    assert parsed[8]["unit_price"] is None and parsed[8]["customer_name"] == " Bia "
    assert parsed[9]["order_date"] == dt.datetime(2025, 3, 1, 10)
    quarantined = classified.where(F.col("kind") == "quarantined").count()
    assert quarantined == 5 and len(kinds) == 12


def test_read_partner_files_and_glob(spark, tmp_path):
    root = tmp_path / "drop"
    batch = root / "landing" / "partner" / "batch=0001"
    batch.mkdir(parents=True)
    (batch / "orders-1.csv").write_text(
        "\ufeff" + HEADER + "\r\n" + _csv(_line()) + "\r\n\r\n" + _csv(_line(order_id="x")) + "\r\n", encoding="utf-8"
    )
    (batch / "orders-2.csv").write_text(
        REVERSED + "\n" + _csv(_line(order_id="2"), list(reversed(ORDER_COLUMNS))) + ",extra\n", encoding="utf-8"
    )
    rows = read_order_csv_files(spark, str(root / "landing" / "partner" / "*" / "*.csv")).collect()
    assert sorted((r["order_id"] or 0) for r in rows) == [0, 1, 2]
    assert all(r["unit_price"] == 10.5 for r in rows)
    globbed = read_order_csv_glob(spark, str(root), "landing/partner/batch=*/orders-*.csv")
    assert {r["file_path"] for r in globbed.collect()} == {
        "landing/partner/batch=0001/orders-1.csv",
        "landing/partner/batch=0001/orders-2.csv",
    }


def test_partner_lines_are_all_accounted_for(spark, sf_dir):
    from lakeshore.jobs.ingest import ingest_partner_csv, partner_quarantine

    lines = spark.read.parquet(f"{sf_dir}/csv_lines.parquet")
    parsed = ingest_partner_csv(spark, sf_dir).count()
    quarantined = partner_quarantine(spark, sf_dir)
    headers = lines.where("line_no = 1").count()
    blank = lines.where("line_no > 1 AND regexp_replace(line, '\\r$', '') = ''").count()
    assert parsed + quarantined.count() + headers + blank == lines.count()
    assert quarantined.where("reason IS NULL").count() == 0


def _typed(df):
    return {f.name: f.dataType.simpleString() for f in df.schema}


def test_read_csv_inferred_finds_types_in_all_files(spark, tmp_path):
    first = "a,b,c,d,e,f,g\n1,1,2025-03-01 10:00:00,1,,12,\n-2,2.5,2025-03-01 10:00:00.123456,x,,007,\n"
    second = 'a,b,c,d,e,f,g\n3,1e3,,"say ""hi"", ok",,99999999999999999999,\n3,1e3,, 5 ,"",1,\n'
    (tmp_path / "1.csv").write_text(first, encoding="utf-8")
    (tmp_path / "2.csv").write_text(second, encoding="utf-8")
    back = read_csv_inferred(spark, str(tmp_path), T.StructType([T.StructField("g", T.DateType())]))
    assert _typed(back) == {"a": "bigint", "b": "double", "c": "timestamp_ntz", "d": "string", "e": "string", "f": "double", "g": "date"}
    rows = sorted(back.select("a", "b", "c", "d", "e").collect(), key=repr)
    assert [tuple(r) for r in rows] == [
        (-2, 2.5, dt.datetime(2025, 3, 1, 10, 0, 0, 123456), "x", None), (1, 1.0, dt.datetime(2025, 3, 1, 10), "1", None),
        (3, 1000.0, None, " 5 ", None), (3, 1000.0, None, 'say "hi", ok', None),
    ]


def test_read_csv_inferred_keeps_hinted_text(spark, tmp_path):
    (tmp_path / "1.csv").write_text("name,n\n0012,0012\n2025-01-01 00:00:00,5\n", encoding="utf-8")
    hints = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.TimestampNTZType())])
    back = read_csv_inferred(spark, str(tmp_path), hints)
    assert sorted(map(tuple, back.collect())) == [("0012", 12), ("2025-01-01 00:00:00", 5)]


def test_read_csv_inferred_ignores_the_time_zone(spark, tmp_path):
    # This hour doesn't exist in New York, where clocks go forward.
    (tmp_path / "1.csv").write_text("at\n2025-03-09 02:30:00\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert read_csv_inferred(spark, str(tmp_path)).first()["at"] == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_read_csv_inferred_without_records(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n", encoding="utf-8")
    back = read_csv_inferred(spark, str(tmp_path))
    assert _typed(back) == {"a": "string", "b": "string"} and back.count() == 0


def test_header_that_lacks_columns(spark, tmp_path):
    short = [c for c in ORDER_COLUMNS if c != "supplier"]
    body = "\n".join([",".join(short), _csv(_line(), short), _csv(_line(order_id="2"), short)])
    (tmp_path / "short.csv").write_text(body + "\n", encoding="utf-8")
    (tmp_path / "whole.csv").write_text(f"\ufeff{REVERSED}\n{_csv(_line(order_id='3'), list(reversed(ORDER_COLUMNS)))}\n", encoding="utf-8")
    rows = read_order_csv_files(spark, str(tmp_path)).orderBy("order_id").collect()
    assert [(r["order_id"], r["supplier"], r["review"]) for r in rows] == [(1, None, "Bom"), (2, None, "Bom"), (3, "Um", "Bom")]


def test_partner_lines_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "file_path string, line_no int, line string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    assert ingest.ingest_partner_csv(spark, str(tmp_path)).count() == ingest.partner_quarantine(spark, str(tmp_path)).count() == 0


def test_results_outlast_later_runs(spark, small_dir):
    first = ingest.ingest_partner_csv(spark, small_dir)
    n = first.count()
    ingest.clean_all_sources(spark, small_dir)
    assert first.count() == n > 0


def test_csv_part_files_stay_small_enough_for_one_read_task(spark, tmp_path):
    from lakeshore.sources.csv import write_csv

    write_csv(spark.range(0, 600_000, 1, 1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) == 3


def test_published_part_files_stay_small_enough_for_one_read_task(spark, tmp_path):
    from lakeshore.sources.csv import publish_csv

    publish_csv(spark.range(0, 600_000, 1, 1), str(tmp_path), "silver/orders")
    assert len(list((tmp_path / "silver" / "orders").glob("part-*"))) == 3


def test_hashed_keys_take_little_more_than_half_their_length_on_disk(spark, tmp_path):
    keys = spark.range(0, 50_000, 1, 1).select(surrogate_key(F.col("id")).alias("customer_sk"))
    write_parquet_tables({"keys": keys}, str(tmp_path))
    assert sum(p.stat().st_size for p in (tmp_path / "keys").glob("part-*")) < 50_000 * 40
