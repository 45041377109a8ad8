"""Which items the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import stored_step


def items_in_common(rows: DataFrame, owner: str, item: str, block: int = 500) -> DataFrame:
    """Every pair of items that some owner has both of: ``item_a < item_b`` with their numbers of owners.

    ``owners`` have both, ``owners_a`` and ``owners_b`` have one of them, and ``lift`` says how
    many times more owners have both than if items were chosen independently.  Rows with a null owner
    or item don't count, and repeated ones count once.

    An owner of very many items has very many pairs, and all of them are counted.  Their
    items are dealt into blocks of about ``block``, and every two blocks meet in a place of their
    own, so no task pairs more than two blocks of one owner, and pairs are added up before they are shuffled.
    """
    owned = rows.select(F.col(owner).alias("owner"), F.col(item).alias("item")).where("owner IS NOT NULL AND item IS NOT NULL")
    owned = stored_step(owned.distinct(), "owned-items")
    sizes = owned.groupBy("owner").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = owned.join(sizes, "owner").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = dealt.select("owner", "item", "own", other.alias("other"))
    left = met.where("own <= other").select("owner", F.col("item").alias("x"), F.col("own").alias("low"), F.col("other").alias("high"))
    right = met.where("own >= other").select("owner", F.col("item").alias("y"), F.col("other").alias("low"), F.col("own").alias("high"))
    # Within a block each pair comes up both ways round, between two blocks once.
    pairs = left.join(right, ["owner", "low", "high"]).where("x < y OR (low < high AND x > y)")
    both = pairs.groupBy(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")).agg(F.count("*").alias("owners"))
    each = owned.groupBy("item").agg(F.count("*").alias("n"))
    everyone = owned.agg(F.count_distinct("owner")).first()[0]
    counted = both.join(each.select(F.col("item").alias("item_a"), F.col("n").alias("owners_a")), "item_a").join(
        each.select(F.col("item").alias("item_b"), F.col("n").alias("owners_b")), "item_b"
    )
    lift = F.col("owners") * F.lit(float(everyone)) / (F.col("owners_a").cast("double") * F.col("owners_b"))
    return counted.select("item_a", "item_b", "owners", "owners_a", "owners_b", lift.alias("lift"))
