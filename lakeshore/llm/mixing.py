"""Mixing document sources by temperature, as a stream of blocks that each keep the mix.

A source's weight is its share of all tokens to the power of an exponent.  At 1
the mix is the corpus as it is; towards 0 small sources gain.  The exponent is
found by narrowing an interval until the mix reaches a target entropy, without
repeating any source more often than allowed.  The budget is the smallest that
still uses every document at least once, so nothing is thrown away.

Each source is read in passes, each a new random order of its documents.  A
document's place in its source's passes sets its block, so every block holds
the sources in the mix's proportions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored

#: A pass's order is measured in this many steps; budgets hold to a fraction of one.
STEPS = 64
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class Mix:
    """What the mix should reach.

    ``most_repeats`` bounds how often a source is read, on average of its
    documents.  ``target_entropy``, between 0 and 1, is the evenness at which
    flattening stops (1: all sources weigh the same).  ``block_tokens`` is the
    size of a block.
    """

    most_repeats: float = 1.5
    target_entropy: float = 1.0
    block_tokens: int = 1 << 18
    seed: int = 0


def token_count(text: Column) -> Column:
    """Words of a text and one end mark."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def choose_exponent(shares: DataFrame, mix: Mix) -> float:
    """Smallest exponent that keeps the repeats in bounds and isn't flatter than the target entropy.

    ``shares`` has a row per source with its ``share`` of all tokens.  Each
    round measures the inner points of the interval in one small aggregate.
    """
    low, high = 0.0, 1.0
    share = F.col("share")
    for _ in range(4):
        points = [low + (high - low) * k / 16 for k in range(17)]
        measures = []
        for k, point in enumerate(points):
            weight = F.pow(share, F.lit(point))
            gain = F.pow(share, F.lit(point - 1))
            total = F.sum(weight)
            entropy = F.log(total) - F.sum(weight * F.log(weight)) / total
            measures += [(F.max(gain) / F.min(gain)).alias(f"repeats{k}"), entropy.alias(f"entropy{k}")]
        row = shares.agg(F.count("*").alias("sources"), *measures).first()
        most = math.log(row["sources"]) if row["sources"] > 1 else 1.0
        fits = [
            row[f"repeats{k}"] <= mix.most_repeats * (1 + 1e-9) and row[f"entropy{k}"] / most <= mix.target_entropy + 1e-9
            for k in range(17)
        ]
        # An exponent of 1 leaves the corpus as it is, even if that is more even than the target.
        first = fits.index(True) if True in fits else 16
        if first == 0:
            return points[0]
        low, high = points[first - 1], points[first]
    return high


def mix_sources(
    docs: DataFrame, mix: Mix, id_column: str = "doc_id", text: str = "text", source: str = "source", with_places: bool = True
) -> DataFrame:
    """The documents of the mix, repeated as the weights ask, in random order within each block.

    ``with_places`` adds the columns ``mix_pass`` and ``mix_block``, in place of
    any that ``docs`` has under these names; without it the columns are those of
    ``docs``.  Every document appears at least once.  A null source counts as an
    empty name, a null text as an empty one; rows with equal ids and texts stay
    together.
    """
    kept = [f"row.`{c}`" for c in docs.columns if not with_places or c not in ("mix_pass", "mix_block")]
    passes = math.ceil(mix.most_repeats)
    place = F.pmod(F.xxhash64(f"row.{id_column}", f"row.{text}", F.lit(mix.seed), F.col("mix_pass")), F.lit(_HASH_RANGE)) / _HASH_RANGE
    # Each document travels as one value, so its columns can't clash with those of the mix.
    read = docs.select(
        F.struct("*").alias("row"), token_count(F.col(text)).alias("mix_tokens"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("mix_source"),
        F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("mix_pass"),
    )
    read = read.withColumn("mix_place", place).withColumn("mix_step", F.floor(F.col("mix_place") * STEPS))

    steps = stored(read.groupBy("mix_source", "mix_pass", "mix_step").agg(F.sum("mix_tokens").alias("tokens")), "steps")
    totals = steps.where("mix_pass = 0").groupBy("mix_source").agg(F.sum("tokens").alias("source_tokens"))
    corpus = totals.agg(F.sum("source_tokens")).first()[0]
    if corpus is None:
        return docs.withColumns({"mix_pass": F.lit(0), "mix_block": F.lit(0).cast("long")}) if with_places else docs
    shares = stored(totals.withColumn("share", F.col("source_tokens") / corpus), "shares")
    exponent = choose_exponent(shares, mix)
    gain = F.pow("share", F.lit(exponent - 1))
    least = shares.agg(F.min(gain)).first()[0]
    weighted = shares.withColumn("repeats", gain / least)
    budget = weighted.agg(F.sum(F.col("repeats") * F.col("source_tokens"))).first()[0]
    blocks = max(1, math.ceil(budget / mix.block_tokens))

    order = Window.partitionBy("mix_source", "mix_pass").orderBy("mix_step")
    before = F.sum("tokens").over(order) - F.col("tokens")
    plan = steps.withColumn("before", before).join(weighted, "mix_source").select(
        "mix_source", "mix_pass", "mix_step", "repeats",
        (F.col("before") / F.col("source_tokens")).alias("start"), (F.col("tokens") / F.col("source_tokens")).alias("length"),
    )
    # A row per source, pass and step: small enough to be sent to every executor unless there are very many sources.
    placed = read.join(stored(plan, "plan"), ["mix_source", "mix_pass", "mix_step"])
    reached = F.col("mix_pass") + F.col("start") + (F.col("mix_place") * STEPS - F.col("mix_step")) * F.col("length")
    return (
        placed.withColumn("reached", reached)
        .where((F.col("mix_pass") == 0) | (F.col("reached") < F.col("repeats")))
        .withColumn("mix_block", F.least(F.floor(F.col("reached") / F.col("repeats") * blocks), F.lit(blocks - 1)))
        .repartition("mix_block")
        .sortWithinPartitions("mix_block", F.xxhash64("mix_place"))
        .select(*kept, *(["mix_pass", "mix_block"] if with_places else []))
    )
