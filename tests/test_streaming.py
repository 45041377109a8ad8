"""Streaming silver on hand-built landing files: copies arriving in later
batches, NULL order ids, late rows, and a restart half way."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from lakeshore.plans.orders import dedupe_orders
from lakeshore.schema import FEED_COLUMNS, ORDER_COLUMNS
from lakeshore.streaming.orders import SilverStream, read_landing
from tests.rows import feed, order

D = dt.datetime


def _rows():
    # Made-up orders: copies of 1 and NULL land in different files; 4 lands too late.
    return [
        [
            order(1, customer_email="x at y.com", landed_at=D(2025, 3, 1, 11), quantity=2),
            order(None, review="b", landed_at=D(2025, 3, 1, 12)),
            order(2, order_date=D(2025, 3, 1, 10, 30), landed_at=D(2025, 3, 1, 13)),
        ],
        [
            order(1, customer_email="x@y.com", landed_at=D(2025, 3, 2, 9), quantity=3, unit_price=7.5),
            order(None, review="a", landed_at=D(2025, 3, 2, 10)),
            order(3, order_date=D(2025, 3, 1, 23, 59), quantity=0, landed_at=D(2025, 3, 2, 11)),
        ],
        [
            order(4, order_date=D(2025, 1, 1, 10), landed_at=D(2025, 3, 3, 10)),
            order(2, customer_name=" Bia ", order_date=D(2025, 3, 1, 10, 30), landed_at=D(2025, 3, 3, 11)),
        ],
    ]


def _write_file(spark, rows, folder, name, stamp):
    path = os.path.join(folder, name)
    feed(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _expected(spark):
    rows = [r for batch in _rows() for r in batch]
    df = feed(spark, rows)
    late = F.expr("timestampdiff(MICROSECOND, order_date, landed_at)") > F.lit(30 * 86_400_000_000)
    kept = dedupe_orders(df.where(~F.coalesce(late, F.lit(False)))).select(*FEED_COLUMNS)
    from lakeshore.streaming.orders import repair

    return sorted((tuple(r) for r in repair(kept).collect()), key=repr)


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    stream = SilverStream(str(tmp_path / "tables"))
    batches = _rows()
    _write_file(spark, batches[0], landing, "part=1", 1_600_000_000)
    stream.run(read_landing(spark, landing, files_per_batch=1))
    _write_file(spark, batches[1], landing, "part=2", 1_600_000_100)
    _write_file(spark, batches[2], landing, "part=3", 1_600_000_200)
    stream.run(read_landing(spark, landing, files_per_batch=1))
    got = sorted((tuple(r) for r in stream.silver(spark).select(*ORDER_COLUMNS).collect()), key=repr)
    want = _expected(spark)
    assert got == want
    ids = [r[0] for r in got]
    assert None in ids and 1 in ids and 4 not in ids
    assert [r for r in got if r[0] == 1][0][4] == 3
    assert stream.late_rows(spark).count() == 1
    hours = defaultdict(lambda: [0, 0, 0])
    for r in want:
        start = r[1].replace(minute=0, second=0, microsecond=0)
        hours[start][0] += 1
        hours[start][1] += r[4]
        hours[start][2] += math.floor(r[4] * r[5] * 100 + 0.5) if r[5] is not None else 0
    got_hours = {r["window_start"]: [r["orders"], r["units"], r["revenue_cents"]] for r in stream.hourly_sales(spark).collect()}
    assert got_hours == dict(hours)


def test_customer_stream_survives_restart_and_late_changes(spark, tmp_path):
    from lakeshore.operators.merge import apply_changes, valid_changes
    from lakeshore.schema import CUSTOMER_ATTRIBUTES
    from lakeshore.streaming.customers import CHANGE_SCHEMA, CustomerMasterStream, read_change_landing
    from tests.test_merge import MASTER, _random_feed, _replay

    master, changes = _random_feed(11)
    snapshot = spark.createDataFrame(master, MASTER)
    landing = str(tmp_path / "changes")
    os.makedirs(landing)
    ordered = sorted(changes, key=lambda c: c[8])
    parts = [ordered[i::3] for i in range(3)]
    stream = CustomerMasterStream(str(tmp_path / "master"), snapshot)
    for i, part in enumerate(parts):
        path = os.path.join(landing, f"part={i}")
        spark.createDataFrame(part, CHANGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_600_000_000 + i * 100, 1_600_000_000 + i * 100))
        if i == 1:
            stream.run(read_change_landing(spark, landing, files_per_batch=1))
    stream.run(read_change_landing(spark, landing, files_per_batch=1))
    got = {r[0]: tuple(r[1:]) for r in stream.master(spark).collect()}
    assert got == _replay(master, changes)
    valid, _ = valid_changes(spark.createDataFrame(changes, CHANGE_SCHEMA))
    batch = apply_changes(snapshot, valid, "customer_id", CUSTOMER_ATTRIBUTES)
    assert got == {r[0]: tuple(r[1:]) for r in batch.collect()}


def test_compaction_keeps_the_folded_table(spark, tmp_path):
    from lakeshore.schema import FEED_SCHEMA
    from lakeshore.streaming.batchlog import BATCH, compact, read_batches, write_batch
    from lakeshore.streaming.orders import best_copies

    rows = _rows()
    for i, batch in enumerate(rows):
        write_batch(best_copies(feed(spark, batch)), str(tmp_path / "log"), i)
    write_batch(best_copies(feed(spark, rows[1])), str(tmp_path / "log"), 1)
    before = best_copies(read_batches(spark, str(tmp_path / "log"), FEED_SCHEMA).drop(BATCH))
    compact(spark, str(tmp_path / "log"), FEED_SCHEMA, lambda b: best_copies(b.drop(BATCH)), str(tmp_path / "compacted"))
    after = best_copies(read_batches(spark, str(tmp_path / "compacted"), FEED_SCHEMA).drop(BATCH))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert read_batches(spark, str(tmp_path / "log"), FEED_SCHEMA).count() == sum(
        best_copies(feed(spark, b)).count() for b in rows
    )


def test_only_orders_of_earlier_batches_are_looked_up(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for i, batch in enumerate(_rows()):
        _write_file(spark, batch, landing, f"part={i}", 1_600_000_000 + i * 100)
    stream = SilverStream(str(tmp_path / "tables"))
    stream.run(read_landing(spark, landing, files_per_batch=1))
    stored = spark.read.parquet(stream.orders).select("batch_id", "order_id", "returning").collect()
    assert {tuple(r) for r in stored} == {
        (0, 1, False), (0, None, False), (0, 2, False), (1, 1, True), (1, None, True), (1, 3, False), (2, 2, True)
    }
