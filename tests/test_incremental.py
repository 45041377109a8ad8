"""Silver merged by landing day against a full rebuild, day by day, after a restart and with late rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.jobs.silver import clean_orders_silver, order_feed
from lakeshore.plans.incremental import IncrementalSilver
from lakeshore.plans.orders import clean_orders


def rows(df):
    return sorted(map(str, df.collect()))


def test_every_day_equals_a_rebuild_and_late_rows_arrive(spark, small_dir, tmp_path):
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=k) for k in range(4)]
    feed = order_feed(spark, small_dir).where(F.to_date("landed_at").isin(days))
    late = F.pmod("order_id", F.lit(2)) == 0
    table = IncrementalSilver(str(tmp_path / "silver"))
    early = feed.where(~late | (F.to_date("landed_at") != days[1]))
    assert table.merge_days(early.where(F.to_date("landed_at") <= days[1])) == days[:2]
    assert table.merge_days(early) == days[2:]
    for day in days:
        assert rows(table.silver(early, day)) == rows(clean_orders(early.where(F.to_date("landed_at") <= day)))
    assert table.merge_days(feed) == [days[1]]
    assert rows(table.silver(feed)) == rows(clean_orders(feed))
    assert table.merge_days(feed) == []


def test_a_result_stays_readable_after_the_next_run(spark, small_dir):
    first = clean_orders_silver(spark, small_dir)
    clean_orders_silver(spark, small_dir)
    assert first.count() > 0


def test_copies_of_many_days_are_not_sorted_into_a_file_per_day(spark, small_dir, tmp_path):
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=k) for k in range(20)]
    feed = order_feed(spark, small_dir).where(F.to_date("landed_at").isin(days))
    assert IncrementalSilver(str(tmp_path / "silver")).merge_days(feed) == days
    assert len(list((tmp_path / "silver" / "copies").rglob("*.parquet"))) < len(days)
