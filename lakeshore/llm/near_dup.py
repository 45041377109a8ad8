"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Every document becomes a set of word shingles.  Documents with equal sets are
one class from the start, so a text that was copied a million times costs as
much as one.  Classes that agree on a band of MinHash minima are candidates;
the low bits of all minima, packed into a few longs, estimate their similarity
after correcting for chance agreement and, with a parity sketch that bounds how
far two sets differ, rule most of them out; the rest are decided on their full
sets.

Groups are joined through few comparisons.  Within a band value every class is
first compared with one centre, the class that shares its bands with the most
others.  Classes that this leaves outside the centre's
component are then compared with every class of the band value that is in
another component.  No two classes that share a band and end in different
components stay uncompared, and a large group of near copies never needs its
pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm import words
from lakeshore.llm.storage import stored
from lakeshore.operators.identity import link_components

_RULE = words.WordRule(words.WHITE_SPACE, fold_case=True)
_SEED = np.random.RandomState(11)
_FACTORS = _SEED.randint(0, 1 << 31, 4096).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _SEED.randint(0, 1 << 32, 4096, dtype=np.uint64).astype(np.uint32)
_CHUNK = 4096
_PARITY_BITS = 1024


@dataclass(frozen=True)
class Likeness:
    """When two documents are near duplicates, and how surely a pair must be found.

    ``percent`` is the least share of common shingles (intersection over
    union) of ``shingle_words`` words.  Bands hold ``band_rows`` minima; there
    are as many as it takes to miss a pair just at the limit with a chance of
    at most ``miss``.  Each minimum keeps its ``low_bits`` lowest bits.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    low_bits: int = 4
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        together = (self.percent / 100) ** self.band_rows
        return 1 if together >= 1 else math.ceil(math.log(self.miss) / math.log(1 - together))

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_matches(self) -> int:
        """Fewest equal low-bit groups at which a pair is still compared in full.

        Low bits of different minima agree by chance, so a pair at the limit
        matches in a share of ``s + (1 - s) / 2**low_bits``; the count below
        which such a pair falls with a chance of ``miss`` is the cut.
        """
        limit = self.percent / 100
        share = limit + (1 - limit) / 2**self.low_bits
        below, n = 0.0, self.minima
        for k in range(n + 1):
            below += math.comb(n, k) * share**k * (1 - share) ** (n - k)
            if below > self.miss:
                return k
        return n


def sketch(docs: DataFrame, like: Likeness, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, set size, set key, band values, packed low bits and parities.

    A text without words has size 0, a key of its own and no bands.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.text_groups(batch.column(1)):
                ids = batch.column(0).slice(first, len(texts))
                sets = list(_shingle_sets(texts, like.shingle_words))
                bands, bits = zip(*(_minima(s, like) for s in sets), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_key(s, i) for s, i in zip(sets, ids, strict=True)], pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(bits, pa.list_(pa.int64())),
                        pa.array([_parities(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_key", "bands", "bits", "parities"],
                )

    return source.mapInArrow(
        run, f"id {kind}, n_shingles long, set_key binary, bands array<long>, bits array<long>, parities array<long>"
    )


def _shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    hashes, _, bounds = words.words_of(texts, _RULE)
    for k in range(len(texts)):
        yield words.shingles(hashes[bounds[k] : bounds[k + 1]], width)


def _set_key(values: np.ndarray, doc_id: pa.Scalar) -> bytes:
    data = values.tobytes() if len(values) else f"no words: {doc_id.as_py()}".encode()
    return hashlib.blake2b(data, digest_size=16).digest()


def _minima(values: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Band values and packed low bits of a shingle set's minima."""
    if not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    short = (values >> np.uint64(32)).astype(np.uint32)
    n = like.minima
    least = np.full(n, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), _CHUNK):
        spread = np.multiply.outer(_FACTORS[:n], short[at : at + _CHUNK]) + _OFFSETS[:n, None]
        np.minimum(least, spread.min(axis=1), out=least)
    rows = least.reshape(like.bands, like.band_rows).astype(np.uint64)
    key = np.arange(like.bands, dtype=np.uint64)
    for k in range(like.band_rows):
        key = words.mix(key + rows[:, k])
    planes = [np.packbits(np.pad((least >> np.uint32(b)) & np.uint32(1), (0, -n % 64)).astype(np.uint8)) for b in range(like.low_bits)]
    return key.view(np.int64), np.concatenate(planes).view(np.int64)


def _parities(values: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles fall into each of ``_PARITY_BITS`` places, as bits.

    A shingle that only one of two sets holds changes one bit at most, so two
    sets differ in at least as many shingles as these bits do.
    """
    places = (values & np.uint64(_PARITY_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=_PARITY_BITS) & 1).astype(np.uint8)).view(np.int64)


def _operand(side: str, like: Likeness) -> Column:
    """The stored measures as a struct ``side`` of plain numbers, which a join compares much faster than arrays."""

    def longs(name: str, count: int) -> list[Column]:
        return [F.coalesce(F.col(f"measures.{name}")[k], F.lit(0).cast("long")).alias(f"{name}_{k}") for k in range(count)]

    n = F.coalesce("measures.n", F.lit(0).cast("long")).alias("n")
    bits = longs("bits", -(-like.minima // 64) * like.low_bits)
    return F.struct(n, *bits, *longs("parities", _PARITY_BITS // 64), "measures.bands").alias(side)


def _matches(like: Likeness) -> Column:
    """Number of minima of the pair (left, right) whose low bits are all equal."""
    longs = -(-like.minima // 64)
    differ = F.lit(0)
    for k in range(longs):
        unequal = F.lit(0).cast("long")
        for plane in range(like.low_bits):
            at = f"bits_{plane * longs + k}"
            unequal = unequal.bitwiseOR(F.col(f"left.{at}").bitwiseXOR(F.col(f"right.{at}")))
        differ = differ + F.bit_count(unequal)
    return F.lit(like.minima) - differ


def similarity_estimate(matches: Column | float, like: Likeness) -> Column | float:
    """Share of common shingles that a count of equal low-bit groups stands for, less what agrees by chance."""
    chance = 1 / 2**like.low_bits
    return (matches / like.minima - chance) / (1 - chance)


def _may_be_alike(like: Likeness) -> Column:
    """Whether set sizes, parities and low bits leave room for the pair (left, right) to be near duplicates."""
    small, large = F.least("left.n", "right.n"), F.greatest("left.n", "right.n")
    differing = F.lit(0)
    for k in range(_PARITY_BITS // 64):
        differing = differing + F.bit_count(F.col(f"left.parities_{k}").bitwiseXOR(F.col(f"right.parities_{k}")))
    few_differ = differing * (100 + like.percent) <= (small + large) * (100 - like.percent)
    # Half a match below the cut, so that rounding can't exclude a pair right at it.
    least = similarity_estimate(like.least_matches - 0.5, like)
    return (small * 100 >= large * like.percent) & (similarity_estimate(_matches(like), like) >= least) & few_differ


def _confirmed(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) of set keys whose full sets reach the limit."""
    wanted = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    holders = sketches.join(wanted, "set_key").groupBy("set_key").agg(F.min("id").alias("id"))
    texts = docs.join(holders, "id").select("set_key", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in words.text_groups(batch.column(1)):
                sets = [s.view(np.int64) for s in _shingle_sets(group, like.shingle_words)]
                keys = batch.column(0).slice(first, len(group))
                yield pa.RecordBatch.from_arrays([keys, pa.array(sets, pa.list_(pa.int64()))], ["set_key", "shingles"])

    sets = stored(texts.mapInArrow(run, "set_key binary, shingles array<long>").dropDuplicates(["set_key"]), "sets")
    common = F.size(F.array_intersect("left_set", "right_set"))
    union = F.size("left_set") + F.size("right_set") - common
    return (
        pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left_set")), "a")
        .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right_set")), "b")
        .where(common * 100 >= union * like.percent)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, like: Likeness, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to its component of near duplicates.

    Returns ``id_column, n_shingles, component_id, kept``: the size of the
    document's shingle set, the smallest id that links of near duplicates
    reach, and whether that is the document itself.  A null or empty text, or
    one without words, is linked with nothing.  Rows with equal ids and texts
    get equal results; a row without an id gets the smallest id of its
    component and isn't kept unless it stands alone.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    sketches = stored(sketch(source, like, "id", "text"), "sketches")
    classes = sketches.where("n_shingles > 0").dropDuplicates(["set_key"])
    rows = classes.select("set_key", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    crowded = stored(rows.join(sizes, "band"), "bands")
    # The text that near copies were made from shares more bands than any of them, and is close to most.
    typical = crowded.groupBy("set_key").agg(F.struct(F.sum("members"), "set_key").alias("rank"))
    centres = crowded.join(typical, "set_key").groupBy("band").agg(F.max("rank")["set_key"].alias("centre"))
    shared = stored(crowded.drop("members").join(centres, "band"), "bands")

    measured = classes.select("set_key", F.struct(F.col("n_shingles").alias("n"), "bits", "parities", "bands").alias("measures"))
    spokes = shared.where("set_key != centre").select(F.col("centre").alias("a"), F.col("set_key").alias("b")).distinct()
    near = (
        spokes.join(measured.select(F.col("set_key").alias("a"), _operand("left", like)), "a")
        .join(measured.select(F.col("set_key").alias("b"), _operand("right", like)), "b")
        .where(_may_be_alike(like))
        .select("a", "b")
    )
    links = stored(_confirmed(stored(near, "pairs"), source, sketches, like), "links")
    labels = stored(link_components(links, "a", "b"), "labels")

    placed = shared.join(labels.select(F.col("node").alias("set_key"), "label"), "set_key", "left")
    placed = placed.join(labels.select(F.col("node").alias("centre"), F.col("label").alias("main")), "centre", "left")
    placed = placed.select(
        "band", "set_key", F.coalesce("label", "set_key").alias("part"), F.coalesce("main", "centre").alias("main"),
        (F.col("set_key") == F.col("centre")).alias("is_centre"),
    )
    open_bands = placed.where("part != main").select("band").distinct()
    members = placed.where(~F.col("is_centre")).join(open_bands, "band").join(measured, "set_key")
    members = stored(members.select("band", "part", "set_key", "measures", (F.col("part") != F.col("main")).alias("outside")), "members")
    left = members.where("outside").select("band", F.col("part").alias("part_a"), F.col("set_key").alias("a"), _operand("left", like))
    right = members.select("band", F.col("part").alias("part_b"), F.col("set_key").alias("b"), _operand("right", like), "outside")
    # Classes that share several band values are paired at the first of them only.
    first_shared = F.array_intersect("left.bands", "right.bands")[0] == F.col("band")
    apart = (F.col("part_a") != F.col("part_b")) & (~F.col("outside") | (F.col("a") < F.col("b")))
    rest = stored(left.join(right, "band").where(apart & _may_be_alike(like) & first_shared).select("a", "b", "part_a", "part_b"), "pairs")
    more = _confirmed(rest.select("a", "b"), source, sketches, like).join(rest, ["a", "b"])
    # Only whole parts are joined now, so the links within them need no second reading.
    joined = stored(link_components(more, "part_a", "part_b"), "joined").select(F.col("node").alias("label"), F.col("label").alias("whole"))
    singles = joined.select(F.col("label").alias("node"), "label").join(labels, "node", "left_anti")
    labels = labels.unionByName(singles).join(joined, "label", "left").select("node", F.coalesce("whole", "label").alias("label"))

    # A set may have very many copies and a component very many sets, so each step adds up before it joins.
    sets = sketches.groupBy("set_key").agg(F.min("id").alias("least")).join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
    sets = sets.select("set_key", "least", F.coalesce("label", "set_key").alias("part"))
    components = sets.join(sets.groupBy("part").agg(F.min("least").alias("component_id")), "part").select("set_key", "component_id")
    return sketches.join(components, "set_key").select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
