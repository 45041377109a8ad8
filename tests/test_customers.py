"""Jobs about customers and deliveries on hand-worked rows. All names, files and values are made up."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F
from lakeshore.jobs.monitoring import cleaning_drift, compare_delivery
from lakeshore.operators.baskets import items_in_common
from lakeshore.plans.erasure import deleted_customers, erase_customers, write_erased
from lakeshore.plans.history import CustomerMaster
from lakeshore.schema import MASTER_SCHEMA
from lakeshore.streaming.customers import CHANGE_SCHEMA
from tests.rows import feed, order


def change(seq, customer, op, name=None):
    at = dt.datetime(2025, 2, 1) + dt.timedelta(days=seq)
    return (seq, customer, op, at, name, name and f"{name}@example.com", None, None, at)


def test_items_in_common(spark):
    rows = [(1, 10), (1, 20), (1, 20), (2, 10), (2, 20), (2, 30), (3, 30), (None, 10), (4, None)]
    found = items_in_common(spark.createDataFrame(rows, "who long, what long"), "who", "what").orderBy("item_a", "item_b").collect()
    assert [tuple(r)[:5] for r in found] == [(10, 20, 2, 2, 2), (10, 30, 1, 2, 2), (20, 30, 1, 2, 2)]
    assert [r["lift"] for r in found] == [2 * 3 / 4, 1 * 3 / 4, 1 * 3 / 4]


def test_items_of_an_owner_with_very_many(spark):
    rows = [(1, k) for k in range(60)] + [(2, k) for k in range(0, 60, 20)] + [(3, 7)]
    found = items_in_common(spark.createDataFrame(rows, "who long, what long"), "who", "what", block=4).collect()
    twice = set(combinations(range(0, 60, 20), 2))
    assert {(r["item_a"], r["item_b"]): r["owners"] for r in found} == {p: 2 if p in twice else 1 for p in combinations(range(60), 2)}
    assert len(found) == 60 * 59 // 2


def test_compare_delivery(spark):
    lines = [("a", "header"), ("a", "parsed"), ("a", "quarantined"), ("a", "blank"), ("b", "header"), ("c", "parsed"), ("d", "parsed")]
    log = [("a", None, 2), ("b", None, 1), ("c", None, 1), ("e", None, 9)]
    found = compare_delivery(
        spark.createDataFrame(lines, "file_path string, kind string"),
        spark.createDataFrame(log, "file_path string, landed_at timestamp_ntz, record_count long"),
    )
    assert sorted((r[0], *r[2:]) for r in found.collect()) == [
        ("a", 2, 2, 1, "complete"), ("b", 1, 0, 0, "count_differs"), ("c", 1, 1, 1, "complete"),
        ("d", None, 1, 1, "unannounced"), ("e", 9, 0, 0, "missing"),
    ]


def test_cleaning_drift_counts_the_first_step(spark):
    rows = [order(1), order(1, landed_at=dt.datetime(2025, 3, 2)), order(2, quantity=0, order_date=None), order(3, order_date=None), order(4, customer_email="no")]
    table = feed(spark, rows).withColumns({"source": F.lit("shop"), "landed_date": F.to_date("landed_at")})
    rejected = spark.createDataFrame([("partner", None)] * 2, "source string, landed_date date")
    found = {(r[0], r[1]): tuple(r)[2:] for r in cleaning_drift(table, rejected).collect()}
    assert found == {
        ("shop", dt.date(2025, 3, 1)): (4, 0, 0, 1, 1, 1, 1, 0.75),
        ("shop", dt.date(2025, 3, 2)): (1, 0, 1, 0, 0, 0, 0, 1.0),
        ("partner", None): (2, 2, 0, 0, 0, 0, 0, 1.0),
    }


def test_erasure_leaves_no_earlier_copy(spark, tmp_path):
    changes = spark.createDataFrame([change(1, 7, "D"), change(2, 8, "d"), change(3, 8, "I", "Rui")], CHANGE_SCHEMA)
    gone = deleted_customers(changes, spark.createDataFrame([(8,)], "customer_id long"))
    assert [r[0] for r in gone.collect()] == [7]
    orders = feed(spark, [order(1, customer_name="Nina Prado"), order(2, customer_id=8), order(3, customer_id=None)])
    root = str(tmp_path / "erased")
    assert write_erased(orders, gone.limit(0), root).where("erased").count() == 0
    written = write_erased(orders, gone, root)
    rows = {r["order_id"]: r for r in written.collect()}
    assert [rows[k]["erased"] for k in (1, 2, 3)] == [True, False, False]
    assert (rows[1]["customer_name"], rows[1]["review"], rows[1]["customer_state"], rows[1]["unit_price"]) == (None, None, "SP", 5.0)
    again = erase_customers(written, gone)
    assert again.exceptAll(written).count() == written.exceptAll(again).count() == 0
    for table in ("orders", "dim_customer"):
        left = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{table}")
        assert left.where("customer_name = 'Nina Prado'").count() == 0


def test_master_takes_only_new_changes(spark, tmp_path):
    signed_up = dt.datetime(2024, 5, 1)
    snapshot = spark.createDataFrame([(k, f"name {k}", None, None, None, signed_up, None) for k in (1, 2, 3)], MASTER_SCHEMA)
    master = CustomerMaster(str(tmp_path / "master"))
    late, early = change(2, 1, "D"), [change(1, 1, "U", "Ana"), change(5, 1, "U", "Ana Lima"), change(3, 2, "D"), change(4, 9, "I", "Lia")]

    def state(changes):
        rows = master.merge(snapshot, spark.createDataFrame(changes, CHANGE_SCHEMA)).where("NOT deleted").collect()
        return {r["customer_id"]: (r["customer_name"], r["signed_up_at"]) for r in rows}

    assert state(early) == {1: ("Ana Lima", signed_up), 3: ("name 3", signed_up), 9: ("Lia", dt.datetime(2025, 2, 5))}
    # A deletion that lands late doesn't undo the newer update, but the customer was created again by it.
    merged = {1: ("Ana Lima", dt.datetime(2025, 2, 6)), 3: ("name 3", signed_up), 9: ("Lia", dt.datetime(2025, 2, 5))}
    assert state([*early, late]) == merged
    versions = sorted(p.name for p in (tmp_path / "master" / "master").iterdir())
    assert state([*early, late]) == merged
    assert versions == sorted(p.name for p in (tmp_path / "master" / "master").iterdir())
