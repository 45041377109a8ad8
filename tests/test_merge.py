"""Change-feed merges against a plain Python replay of the same changes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakeshore.operators.merge import apply_changes, scd2_history, valid_changes

ATTRS = ["customer_name", "customer_email", "customer_city", "customer_state"]
MASTER = "customer_id bigint, customer_name string, customer_email string, customer_city string, customer_state string, signed_up_at timestamp_ntz, updated_at timestamp_ntz"
CHANGES = "change_seq bigint, customer_id bigint, op string, changed_at timestamp_ntz, customer_name string, customer_email string, customer_city string, customer_state string, landed_at timestamp_ntz"


def _replay(master, changes):
    """Apply changes in change_seq order, one at a time (the definition)."""
    state = {m[0]: {"attrs": m[1:5], "created": m[5], "updated": m[6]} for m in master}
    seen = set()
    for c in sorted(changes, key=lambda c: c[0]):
        if c[0] in seen or c[2] is None or c[2].upper() not in ("I", "U", "D"):
            continue
        seen.add(c[0])
        op, cid, at = c[2].upper(), c[1], c[3]
        if op == "D":
            state.pop(cid, None)
        elif cid in state:
            state[cid].update(attrs=tuple(c[4:8]), updated=at)
        else:
            state[cid] = {"attrs": tuple(c[4:8]), "created": at, "updated": at}
    return {k: (*v["attrs"], v["created"], v["updated"]) for k, v in state.items()}


def _history(master, changes):
    versions = {}
    open_image = {}
    for m in master:
        versions.setdefault(m[0], []).append([*m[1:5], m[5], None])
        open_image[m[0]] = tuple(m[1:5])
    seen = set()
    for c in sorted(changes, key=lambda c: c[0]):
        if c[0] in seen or c[2] is None or c[2].upper() not in ("I", "U", "D"):
            continue
        seen.add(c[0])
        op, cid, at, image = c[2].upper(), c[1], c[3], tuple(c[4:8])
        if op == "D":
            if cid in open_image:
                versions[cid][-1][5] = at
                del open_image[cid]
        elif open_image.get(cid) != image or cid not in open_image:
            if cid in open_image:
                versions[cid][-1][5] = at
            versions.setdefault(cid, []).append([*image, at, None])
            open_image[cid] = image
    return {(cid, i + 1): tuple(v) for cid, vs in versions.items() for i, v in enumerate(vs)}


def _random_feed(seed):
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    master = [(i, f"n{i}", f"e{i}", "c", "SP", t0 - dt.timedelta(days=i), None) for i in range(1, 6)]
    changes = []
    for seq in range(1, 60):
        cid = rng.randint(1, 8)
        op = rng.choice(["I", "U", "u", "D", "X", None])
        img = (None, None, None, None) if op == "D" else (f"n{rng.randint(1, 3)}", "e", None, "RJ")
        changes.append((seq, cid, op, t0 + dt.timedelta(hours=seq), *img, t0 + dt.timedelta(hours=rng.randint(1, 90))))
    changes += [changes[3], changes[10]]
    rng.shuffle(changes)
    return master, changes


def test_apply_changes_matches_replay(spark):
    for seed in range(3):
        master, changes = _random_feed(seed)
        valid, unknown = valid_changes(spark.createDataFrame(changes, CHANGES))
        got = apply_changes(spark.createDataFrame(master, MASTER), valid, "customer_id", ATTRS)
        result = {r[0]: tuple(r[1:]) for r in got.collect()}
        assert result == _replay(master, changes)
        assert unknown.count() == sum(1 for c in changes if c[2] is None or c[2].upper() not in ("I", "U", "D"))
        again = apply_changes(got, valid, "customer_id", ATTRS)
        assert {r[0]: tuple(r[1:]) for r in again.collect()} == result


def test_history_matches_replay(spark):
    for seed, chunk in ((0, 1 << 20), (1, 7), (2, 1)):
        master, changes = _random_feed(seed)
        valid, _ = valid_changes(spark.createDataFrame(changes, CHANGES))
        initial = spark.createDataFrame(master, MASTER).drop("updated_at")
        got = scd2_history(initial, valid, "customer_id", ATTRS, chunk=chunk)
        result = {(r["customer_id"], r["version"]): (*[r[a] for a in ATTRS], r["valid_from"], r["valid_to"]) for r in got.collect()}
        assert result == _history(master, changes)
        assert all(r["is_current"] == (r["valid_to"] is None) for r in got.collect())


def test_history_merges_in_parts_and_reruns_unchanged(spark, tmp_path):
    from lakeshore.plans.history import CustomerHistory

    master, changes = _random_feed(5)
    valid, _ = valid_changes(spark.createDataFrame(changes, CHANGES))
    initial = spark.createDataFrame(master, MASTER).drop("updated_at")
    history = CustomerHistory(str(tmp_path / "history"))
    # First the changes that landed early, then all of them: late changes with lower positions included.
    early = valid.where("landed_at < TIMESTAMP_NTZ'2025-01-03 00:00:00'")
    history.merge(initial, early)
    merged = history.merge(initial, valid)
    again = history.merge(initial, valid)
    want = scd2_history(initial, valid, "customer_id", ATTRS)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_history_takes_in_new_customers_and_skips_idle_runs(spark, tmp_path):
    from lakeshore.plans.history import CustomerHistory

    master, changes = _random_feed(5)
    valid, _ = valid_changes(spark.createDataFrame(changes, CHANGES))
    initial = spark.createDataFrame(master, MASTER).drop("updated_at")
    history = CustomerHistory(str(tmp_path / "history"))
    history.merge(initial, valid)
    added = initial.limit(1).withColumn("customer_id", F.lit(987_654).cast(initial.schema["customer_id"].dataType))
    grown = initial.unionByName(added)
    merged = history.merge(grown, valid)
    assert merged.where("customer_id = 987654").count() == 1
    want = scd2_history(grown, valid, "customer_id", ATTRS)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
    history.merge(grown, valid)
    assert len(list((tmp_path / "history" / "history").glob("v=*"))) == 2


def test_first_version_is_built_in_one_pass(spark, tmp_path):
    from lakeshore.operators.merge import valid_changes
    from lakeshore.plans.history import CustomerHistory
    from lakeshore.streaming.customers import CHANGE_SCHEMA

    passes = []

    class Counted(CustomerHistory):
        def rebuild(self, snapshot, changes):
            passes.append(1)
            return super().rebuild(snapshot, changes)

    master, changes = _random_feed(5)
    valid, _ = valid_changes(spark.createDataFrame(changes, CHANGE_SCHEMA))
    assert Counted(str(tmp_path / "history")).merge(spark.createDataFrame(master, MASTER), valid).count() > 0
    assert len(passes) == 1
