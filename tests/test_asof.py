"""As-of joins against hand-worked cases and a comparison of all pairs. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeshore.operators.asof import join_valid_at, stretches

ROWS = "id int, customer long, placed timestamp_ntz"
SPANS = "customer long, version int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def day(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def joined(spark, rows: list[tuple], spans: list[tuple]) -> dict[int, tuple]:
    left = spark.createDataFrame([(k, c, day(t)) for k, c, t in rows], ROWS)
    right = spark.createDataFrame([(c, v, n, day(a), day(b)) for c, v, n, a, b in spans], SPANS)
    found = join_valid_at(left, right, "customer", "placed", "valid_from", "valid_to", "version", ["version", "name"]).collect()
    assert len(found) == len(rows)
    return {r["id"]: (r["version"], r["name"]) for r in found}


def test_worked_example(spark):
    spans = [(1, 1, "Ana", 0, 10), (1, 2, "Ana Lima", 10, 20), (1, 3, "Ana L.", 30, None), (2, 1, "Rui", 5, None)]
    rows = [(0, 1, 0), (1, 1, 9), (2, 1, 10), (3, 1, 20), (4, 1, 29), (5, 1, 99), (6, 2, 4), (7, 2, 5), (8, 3, 5), (9, None, 5), (10, 1, None)]
    none = (None, None)
    assert joined(spark, rows, spans) == {
        0: (1, "Ana"), 1: (1, "Ana"), 2: (2, "Ana Lima"), 3: none, 4: none, 5: (3, "Ana L."), 6: none, 7: (1, "Rui"), 8: none, 9: none, 10: none,
    }


@pytest.mark.parametrize("blocks", [2, 40])
def test_equals_all_pairs(spark, blocks):
    draw = random.Random(blocks)
    # Intervals overlap, end where they start and leave gaps; customer 1 has a third of everything.
    customers = [None, 1, 1, 1, 2, 3, 4, 5]
    spans = [(draw.choice(customers), v, f"name {v}" if v % 5 else None, a := draw.randint(0, 50), draw.choice([None, a, a + 1, a + 9])) for v in range(60)]
    rows = [(k, draw.choice(customers), draw.choice([None, *range(60)])) for k in range(500)]
    want = {}
    for k, customer, at in rows:
        valid = [] if None in (customer, at) else [(v, n) for c, v, n, a, b in spans if c == customer and a <= at and (b is None or at < b)]
        want[k] = max(valid, key=lambda s: s[0], default=(None, None))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", blocks)
    try:
        assert joined(spark, rows, spans) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_empty_tables(spark):
    assert joined(spark, [], [(1, 1, "Ana", 0, None)]) == {}
    assert joined(spark, [(0, 1, 5)], []) == {0: (None, None)}


def test_stretches_of_one_version_each(spark):
    spans = spark.createDataFrame([(1, 1, "Ana", day(0), day(5)), (1, 2, "Lia", day(5), None)], SPANS)
    found = stretches(spans, "customer", "valid_from", "valid_to", "version").orderBy("at").collect()
    assert [(r["at"], r["valid"] and r["valid"]["name"]) for r in found][:2] == [(day(0), "Ana"), (day(5), "Lia")]
