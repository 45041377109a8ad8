"""Block and allow rules for URLs, found by a sort-merge range join in Spark SQL only.

A host is written with its labels reversed, each followed by a dot
(``www.example.net`` becomes ``net.example.www.``), so that a domain begins the
keys of all of its subdomains and covers an interval of the sorted keys.
Intervals of prefixes never cross: they are apart or nested.  URLs and rules are
sorted together over the cluster and swept once.  The sweep keeps the open rules
as a stack with a place for each level of nesting; the last rule seen at a level
is still open if it begins the current key.

A rule has a host and a path, so there are two sweeps: over hosts, and then over
the paths below each rule host that covers the URL.

The sorted rows are cut into blocks of equal size that are swept on their own,
each starting from the stack that the blocks before it leave.  Equal keys may be
split over blocks, so a host with a third of all URLs takes many tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored

RULE_SCHEMA = "host string, path string, verdict string"
RESULTS = ["host", "path", "rule", "verdict"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot; an empty host stays empty."""
    labels = F.reverse(F.split(host, "[.]"))
    return F.when(host == "", "").otherwise(F.concat(F.array_join(labels, "."), F.lit(".")))


def with_open_rules(rows: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """``rows`` with an array ``open``: the entries of ``rules`` whose ``start`` begins ``key``, shortest first.

    ``rules`` has one column ``entry``, a struct whose first field is ``start``; no
    start comes twice.  ``rows`` has a column ``id`` that differs between rows.
    """
    starts = rules.select(F.col("entry.start").alias("start"), "entry")
    shorter = starts.select("start", F.explode(F.expr("sequence(0, length(start))")).alias("n"))
    shorter = shorter.select(F.expr("substring(start, 1, n)").alias("outer"), F.col("start").alias("inner"))
    levels = shorter.join(starts.select(F.col("start").alias("outer")), "outer").groupBy("inner").agg(F.count("*").alias("level"))
    nested = stored(starts.join(levels, F.col("start") == F.col("inner")).select("entry", "level"), "url-rules")
    depth = nested.agg(F.max("level")).first()[0] or 0
    spark = rows.sparkSession

    events = rows.select(F.col(key).alias("key"), F.xxhash64("id").alias("tie"), F.struct("*").alias("row")).unionByName(
        # Without a tie, a rule comes before the rows that have its very key.
        nested.select(F.col("entry.start").alias("key"), "entry", "level"), allowMissingColumns=True
    )
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    swept = stored(events.repartitionByRange(blocks, "key", "tie").withColumn("block", F.spark_partition_id()), "url-sweep")
    last = [F.max(F.when(F.col("level") == k, F.col("entry"))) for k in range(1, depth + 1)]
    ends = swept.groupBy("block").agg(F.count("*").alias("n"), *(c.alias(f"end_{k}") for k, c in enumerate(last)))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block, so the window and the broadcast are as small as the number of blocks.
    left = ends.select("block", *(F.max(f"end_{k}").over(earlier).alias(f"left_{k}") for k in range(depth)))
    sweep = Window.partitionBy("block").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stack = F.array(*(F.greatest(f"left_{k}", c.over(sweep)) for k, c in enumerate(last))) if depth else F.array()
    found = swept.join(F.broadcast(left), "block").select("key", "row", stack.cast(f"array<{nested.schema['entry'].dataType.simpleString()}>").alias("stack"))
    is_open = F.filter("stack", lambda entry: F.coalesce(F.col("key").startswith(entry["start"]), F.lit(False)))
    return found.where("row IS NOT NULL").select("row.*", is_open.alias("open"))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with the host and path of each URL, the rule that fits it best and that rule's verdict.

    ``rules`` has the columns of ``RULE_SCHEMA``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's path; an empty host
    fits every URL.  The longest rule, written as host and path, wins, and of
    equally long ones that with the longer host.  Of rules that say the same host
    and path, the greatest verdict counts (``block`` before ``allow``).  Without a
    rule, ``rule`` is null and the verdict is ``default``.

    Nulls in ``rules`` are empty strings.  A null URL has an empty host and path.
    Repeated rows stay repeated.  Columns of ``urls`` that are called like a result
    are replaced.
    """
    host, path = url_parts(F.col(url))
    kept = [c for c in urls.columns if c not in RESULTS]
    rows = urls.select(F.struct(*kept).alias("given") if kept else F.lit(None).alias("given"), host.alias("host"), path.alias("path"))
    rows = rows.withColumns({"id": F.monotonically_increasing_id(), "key": host_key(F.col("host"))})

    own_host = F.translate(F.coalesce("host", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    given = rules.select(own_host.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    given = given.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", host_key(F.col("host")))
    hosts = given.select(F.struct(F.col("key").alias("start")).alias("entry")).distinct()
    # No host key ends in a slash, so paths of different hosts can't be taken for each other.
    whole = F.struct(F.concat("key", F.lit("/"), "path").alias("start"), F.length("host").alias("width"), F.concat("host", "path").alias("rule"), "verdict")

    below = with_open_rules(rows, "key", hosts).withColumn("covers", F.explode_outer("open")).drop("open")
    below = below.withColumn("key", F.concat("covers.start", F.lit("/"), "path")).drop("covers")
    fitting = with_open_rules(below, "key", given.select(whole.alias("entry")))
    longest = F.element_at("open", -1)
    rank = F.when(F.size("open") > 0, F.struct(F.length(longest["rule"]).alias("length"), longest["width"].alias("width"), longest.alias("best")))
    judged = fitting.groupBy("id").agg(F.first(F.struct("given", "host", "path")).alias("row"), F.max(rank)["best"].alias("best"))
    return judged.select(
        *(F.col("row.given")[c].alias(c) for c in kept), "row.host", "row.path", "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
