"""Change-feed merges: apply inserts, updates and deletes to a master table, and
keep a type-2 version history.

A change feed is applied in ``change_seq`` order, whatever order it landed
in; redelivered copies of a change apply once.  The final state of a key
depends only on its own changes, so both merges are grouped computations per
key:

* the master needs, per key, the last change, the last delete and the first
  insert or update after that delete — aggregates that combine on the map
  side, so a key with a third of all changes does not overload one task;
* the history needs the order of a key's changes (a version opens when the
  image changes), a prefix scan per key that is split into ranges of change
  positions so no window ever holds one key's whole history.

:func:`merge_by_key` replaces the rows of the keys a batch touched and keeps
all others, which is how both tables are maintained batch by batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPS = ("I", "U", "D")


def valid_changes(changes: DataFrame, op: str = "op", seq: str = "change_seq") -> tuple[DataFrame, DataFrame]:
    """Split a change feed into applicable changes (one row per ``seq``, ``op``
    upper-cased) and quarantined rows whose operation is unknown."""
    normalised = changes.withColumn(op, F.upper(F.col(op)))
    known = F.coalesce(F.col(op).isin(*OPS), F.lit(False))
    applicable = normalised.where(known).dropDuplicates([seq])
    unknown = changes.where(~F.coalesce(F.upper(F.col(op)).isin(*OPS), F.lit(False)))
    return applicable, unknown


def apply_changes(
    master: DataFrame,
    changes: DataFrame,
    key: str,
    attributes: Sequence[str],
    created: str = "signed_up_at",
    updated: str = "updated_at",
    seq: str = "change_seq",
    op: str = "op",
    at: str = "changed_at",
) -> DataFrame:
    """The master after applying ``changes`` (already valid and deduplicated).

    I or U sets the attributes to the change's image, creating the key if
    absent; D removes the key if present.  ``created`` stays as in the master
    for a key that is never deleted, else it is the time of the change that
    last (re)created the key; ``updated`` is the time of the last applied
    change, or the master's own value when the key has no change.
    """
    is_delete = F.col(op) == F.lit("D")
    image = F.struct(*[F.col(a) for a in attributes], F.col(op).alias("__op"), F.col(at).alias("__at"))
    summary = changes.groupBy(key).agg(
        F.max_by(image, F.col(seq)).alias("__last"),
        F.max(F.when(is_delete, F.col(seq))).alias("__last_delete"),
    )
    after_delete = (
        changes.where(~is_delete)
        .join(summary.select(key, "__last_delete"), key, "inner")
        .where(F.col("__last_delete").isNull() | (F.col(seq) > F.col("__last_delete")))
        .groupBy(key)
        .agg(F.min_by(F.col(at), F.col(seq)).alias("__created_at"))
    )
    summary = summary.join(after_delete, key, "left")
    current = master.select(key, *attributes, created, updated).withColumn("__in_master", F.lit(True))
    merged = current.join(summary, key, "full_outer")
    last = F.col("__last")
    has_change = last.isNotNull()
    kept_created = F.when(
        F.col("__in_master").isNotNull() & F.col("__last_delete").isNull(), F.col(created)
    ).otherwise(F.col("__created_at"))
    out = merged.where(~has_change | (last["__op"] != F.lit("D"))).select(
        key,
        *[F.when(has_change, last[a]).otherwise(F.col(a)).alias(a) for a in attributes],
        F.when(has_change, kept_created).otherwise(F.col(created)).alias(created),
        F.when(has_change, last["__at"]).otherwise(F.col(updated)).alias(updated),
    )
    return out


_FIRST = -(1 << 62)


def scd2_history(
    initial: DataFrame,
    changes: DataFrame,
    key: str,
    attributes: Sequence[str],
    valid_from: str = "signed_up_at",
    seq: str = "change_seq",
    op: str = "op",
    at: str = "changed_at",
    chunk: int = 1 << 20,
) -> DataFrame:
    """Type-2 history: one row per version of each key.

    A key's first version is its ``initial`` row (valid from ``valid_from``).
    Each I or U whose image differs (NULL-safe) from the open version, or that
    finds no open version, opens a version at its change time; a version
    closes when the next one opens or at a D.  A D without an open version
    does nothing.  Versions are numbered 1, 2, ... per key.

    Whether a change opens a version depends on everything before it, a
    prefix scan per key.  So that a key with a huge number of changes never
    lands whole on one task, its changes are cut into ranges of ``chunk``
    positions: each range is summarised (last delete, last image, first
    boundary, versions opened), the few summaries of a key are scanned in
    order to give each range what came before it, and every range is then
    finished on its own.  Windows only ever see one range of one key, or the
    summaries of one key.
    """
    image = F.struct(*[F.col(a) for a in attributes])
    start = initial.select(
        key, *attributes, F.lit("I").alias("__op"), F.col(valid_from).alias("__at"),
        F.lit(_FIRST).cast("bigint").alias("__o"),
    )
    events = start.unionByName(
        changes.select(key, *attributes, F.col(op).alias("__op"), F.col(at).alias("__at"),
                       F.col(seq).cast("bigint").alias("__o"))
    ).withColumn("__chunk", F.when(F.col("__o") == _FIRST, F.lit(-1)).otherwise(
        F.floor(F.col("__o") / F.lit(chunk))).cast("bigint"))
    is_delete = F.col("__op") == F.lit("D")
    upsert = F.struct(F.col("__o").alias("o"), image.alias("img"))
    ranges = [key, "__chunk"]

    # 1. Summary per range, then what every range inherits from earlier ranges.
    summary = events.groupBy(*ranges).agg(
        F.max(F.when(is_delete, F.col("__o"))).alias("__d"),
        F.max_by(F.when(~is_delete, upsert), F.when(~is_delete, F.col("__o"))).alias("__u"),
    )
    earlier = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *ranges,
        F.max("__d").over(earlier).alias("__carry_d"),
        F.max_by(F.col("__u"), F.col("__u")["o"]).over(earlier).alias("__carry_u"),
    )

    # 2. Within each range: the last delete and the last image before each change.
    within = Window.partitionBy(*ranges).orderBy("__o").rowsBetween(Window.unboundedPreceding, -1)
    flagged = events.join(carry, ranges, "inner").select(
        "*",
        F.max(F.when(is_delete, F.col("__o"))).over(within).alias("__in_d"),
        F.max_by(F.when(~is_delete, upsert), F.when(~is_delete, F.col("__o"))).over(within).alias("__in_u"),
    )
    last_d = F.greatest(F.col("__carry_d"), F.col("__in_d"))
    last_u = F.when(F.col("__in_u").isNotNull(), F.col("__in_u")).otherwise(F.col("__carry_u"))
    flagged = flagged.withColumn("__last_d", last_d).withColumn("__last_u", last_u)
    open_before = F.col("__last_u").isNotNull() & (
        F.col("__last_d").isNull() | (F.col("__last_u")["o"] > F.col("__last_d"))
    )
    same_image = F.coalesce(F.col("__last_u")["img"].eqNullSafe(image), F.lit(False))
    opens = ~is_delete & (~open_before | ~same_image)
    closes = is_delete & open_before
    bounds = flagged.withColumn("__opens", opens).where(opens | closes).select(
        key, *attributes, "__at", "__o", "__chunk", "__opens"
    )

    # 3. Each boundary ends at the next one: inside its range, or the first of a later range.
    per_range = bounds.groupBy(*ranges).agg(
        F.min_by("__at", "__o").alias("__first_at"),
        F.count_if(F.col("__opens")).alias("__opened"),
    )
    later = Window.partitionBy(key).orderBy("__chunk").rowsBetween(1, Window.unboundedFollowing)
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    links = per_range.select(
        *ranges,
        F.first("__first_at", ignorenulls=True).over(later).alias("__next_at"),
        F.coalesce(F.sum("__opened").over(before), F.lit(0)).alias("__opened_before"),
    )
    in_range = Window.partitionBy(*ranges).orderBy("__o")
    versions = (
        bounds.join(links, ranges, "inner")
        .withColumn("valid_to", F.coalesce(F.lead("__at").over(in_range), F.col("__next_at")))
        .where(F.col("__opens"))
        .withColumn("version", F.col("__opened_before") + F.row_number().over(in_range))
    )
    return versions.select(
        key,
        F.col("version").cast("int").alias("version"),
        *attributes,
        F.col("__at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_by_key(current: DataFrame, replacement: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """``current`` with the rows of every key in ``touched`` replaced by ``replacement``."""
    keys = touched.select(key).distinct()
    kept = current.join(keys, key, "left_anti")
    return kept.unionByName(replacement)

