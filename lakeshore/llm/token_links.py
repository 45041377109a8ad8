"""Which tokens of two tokenizers stand for the same bytes, counted over a corpus.

Two tokens are linked where their bytes overlap.  Every pair of ids gets an
inverted list in the form of a compressed bitmap: the documents of a chunk are
numbered, and only those 64-document words are kept that hold a set bit.  The
bits of single documents are OR-merged into words.  A pair that comes up more than once in a
document needs a number there, which is spread over planes: plane ``k``
holds bit ``k`` of every document's count.  The set bits of a pair are its
documents, and those of its planes, weighted by two to the plane, its links.

Once the counts of all chunks are added up, every pair sends its score back along
its bitmaps, so no document has to look up its pairs.  A chunk holds a bounded number of
links, and a pair has one bitmap in it, so the most common pair weighs no more
than others when pairs are dealt out.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.bpe import SPLIT, byte_of_character
from lakeshore.llm.storage import stored
from lakeshore.llm.words import GROUP_BYTES

#: A chunk of documents is closed once it has this many links.
CHUNK_LINKS = 1 << 20
_PLACE_BITS, _ID_BITS, _WORD_BITS = 20, 20, 14
_LARGEST_PLACE = (1 << _PLACE_BITS) - 1
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer definition (JSON) and a SentencePiece model, as file contents."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def from_files(cls, byte_level: str, pieces: str) -> TokenizerPair:
        with open(byte_level, "rb") as first, open(pieces, "rb") as second:
            return cls(first.read(), second.read())


class _Linker:
    """Encodes texts both ways and finds where the tokens meet."""

    def __init__(self, pair: TokenizerPair):
        byte_of = byte_of_character()
        definition = json.loads(pair.byte_level)
        special = {t["content"] for t in definition["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in definition["model"]["vocab"].items() if t not in special}
        self._first = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
        self._bytes = [_by_id({i: t for t, i in ranks.items()}), [self._piece(i) for i in range(len(self._second))]]
        self._lengths = [np.array([len(t) for t in found]) for found in self._bytes]
        # An id with what follows it: more of its own side's ids, or the other side's.
        self._written = [f"{i}{after}".encode() for found, ends in zip(self._bytes, (",|", ",;"), strict=True) for i in range(len(found)) for after in ends]

    def _piece(self, number: int) -> bytes:
        piece = self._second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(number) else piece.replace("▁", " ").encode()

    def _tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers, or none if the second one doesn't give back the text behind a space.

        A byte-level tokenizer always does.
        """
        if not text:
            return [], []
        pieces = self._second.encode(text)
        if b"".join(map(self._bytes[1].__getitem__, pieces)) != (" " + text).encode():
            return [], []
        return self._first.encode_ordinary(" " + text), pieces

    def link(self, texts: list[str]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digest of each text; then text number and both ids of every link."""
        tokens = [self._tokens(text) for text in texts]
        ids = [np.array([i for found in tokens for i in found[side]], np.int64) for side in (0, 1)]
        counts = [np.array([len(found[side]) for found in tokens]) for side in (0, 1)]
        # Both sides spell the same bytes, so their tokens end on one common scale.
        ends = [np.cumsum(length[i]) for length, i in zip(self._lengths, ids, strict=True)]
        borders = np.concatenate([[0], ends[0]])[np.concatenate([[0], np.cumsum(counts[0])])]
        # Between two neighbouring token ends lie the bytes that one pair of tokens shares.
        merged = np.sort(np.concatenate(ends), kind="stable")
        is_new = np.diff(merged, prepend=-1) != 0
        links, groups = merged[is_new], merged[~is_new]
        a, b = (i[np.searchsorted(end, links)] for i, end in zip(ids, ends, strict=True))
        owner = np.searchsorted(borders[1:], links)
        per_text = {
            "n_a": counts[0],
            "n_b": counts[1],
            "n_groups": np.diff(np.searchsorted(groups, borders, "right")),
            "n_links": np.bincount(owner, minlength=len(texts)),
            "groups_sha256": self._digests(ids, ends, groups, counts[0] + counts[1]),
        }
        return per_text, owner, a, b

    def _digests(self, ids: list[np.ndarray], ends: list[np.ndarray], groups: np.ndarray, sizes: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups of ids, written as ``a1,a2|b1;a3|b2,b3``."""
        group_of = [np.searchsorted(groups, end) for end in ends]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        # The first side's tokens of a group come right behind the second side's of all groups before it.
        places = (
            np.arange(len(ids[0])) + np.searchsorted(group_of[1], group_of[0]),
            np.arange(len(ids[1])) + np.searchsorted(group_of[0], group_of[1], "right"),
        )
        for side, offset in ((0, 0), (1, len(self._bytes[0]))):
            order[places[side]] = (offset + ids[side]) * 2 + (groups[group_of[side]] == ends[side])
        written, found = self._written, []
        for first, size in zip(np.cumsum(sizes) - sizes, sizes, strict=True):
            line = b"".join(map(written.__getitem__, order[first : first + size].tolist()))[:-1]
            found.append(hashlib.sha256(line).hexdigest() if size else "")
        return found


def _by_id(labels: dict[int, bytes]) -> list[bytes]:
    return [labels.get(i, b"") for i in range(max(labels) + 1)]


@functools.lru_cache(maxsize=1)
def _linker(pair: TokenizerPair) -> _Linker:
    return _Linker(pair)


def _bitmaps(place: np.ndarray, a: np.ndarray, b: np.ndarray) -> dict[str, pa.Array]:
    """One row per pair of ids: its documents and links in a chunk, and the words of its bitmap planes."""
    keys, times = np.unique((a << (_ID_BITS + _PLACE_BITS)) | (b << _PLACE_BITS) | place, return_counts=True)
    bits = np.uint64(1) << (keys & 63).astype(np.uint64)
    words, first = np.unique(keys >> 6, return_index=True)
    pairs = words >> _WORD_BITS
    entries, masks, planes = [], [], []
    for plane in range(int(times.max()).bit_length()):
        merged = np.bitwise_or.reduceat(np.where((times >> plane) & 1, bits, np.uint64(0)), first)
        there = np.flatnonzero(merged)
        entries.append(there)
        masks.append(merged[there])
        planes.append(np.full(len(there), plane))
    entries, masks, planes = map(np.concatenate, (entries, masks, planes))
    order = np.argsort(entries, kind="stable")
    entries, masks, planes = entries[order], masks[order], planes[order]
    found, starts = np.unique(pairs[entries], return_index=True)
    offsets = pa.array(np.append(starts, len(entries)).astype(np.int32))
    document_bits = np.bitwise_count(np.bitwise_or.reduceat(bits, first)).astype(np.int64)
    return {
        "a": pa.array(found >> _ID_BITS, pa.int32()),
        "b": pa.array(found & ((1 << _ID_BITS) - 1), pa.int32()),
        "documents": pa.array(np.add.reduceat(document_bits, np.unique(pairs, return_index=True)[1])),
        "links": pa.array(np.add.reduceat(np.bitwise_count(masks).astype(np.int64) << planes, starts)),
        "words": pa.ListArray.from_arrays(offsets, pa.array((planes << _WORD_BITS) | (words[entries] & ((1 << _WORD_BITS) - 1)), pa.int32())),
        "masks": pa.ListArray.from_arrays(offsets, pa.array(masks.view(np.int64))),
    }


def index_pairs(
    docs: DataFrame, tokenizers: TokenizerPair, id_column: str = "doc_id", text: str = "text", chunk_links: int = CHUNK_LINKS
) -> DataFrame:
    """The inverted pair bitmaps of ``docs``, written to the shared workspace.

    Holds two kinds of rows, both with the ``chunk`` they belong to.  A document has its
    ``id``, its ``place`` in the chunk, counts and digest.  A pair has the ids ``a`` and ``b``,
    its ``documents`` and ``links`` in the chunk and its bitmap ``words`` and ``masks``.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = (
        f"chunk long, id {kind}, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "a int, b int, documents long, links long, words array<int>, masks array<long>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker, chunk = _linker(tokenizers), TaskContext.get().partitionId() << 32
        place, waiting, links = 0, [], 0
        for ids, texts in _groups(batches):
            per_text, owner, a, b = linker.link(texts)
            places = place + np.arange(len(texts))
            yield _rows(arrow_schema(ids.type), chunk, {"id": ids, "place": places.astype(np.int32), **per_text})
            waiting.append((place + owner, a, b))
            place, links = place + len(texts), links + len(a)
            if links >= chunk_links or place > _LARGEST_PLACE - GROUP_BYTES // 2:
                yield from _flushed(ids.type, chunk, waiting)
                chunk, place, waiting, links = chunk + 1, 0, [], 0
        if waiting:
            yield from _flushed(ids.type, chunk, waiting)

    return stored(source.mapInArrow(run, schema), "pair-bitmaps")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts in groups of about ``GROUP_BYTES`` characters; null is empty, and a longer text is alone."""
    for batch in batches:
        texts, size, first = [], 0, 0
        for row, value in enumerate(batch.column(1)):
            text = value.as_py() or ""
            if texts and (size + len(text) > GROUP_BYTES or len(texts) == GROUP_BYTES // 4):
                yield batch.column(0).slice(first, len(texts)), texts
                texts, size, first = [], 0, row
            texts.append(text)
            size += len(text)
        if texts:
            yield batch.column(0).slice(first, len(texts)), texts


def arrow_schema(id_type: pa.DataType) -> pa.Schema:
    """Arrow form of the rows of an index."""
    longs = [(name, pa.int64()) for name in _COUNTS]
    return pa.schema([
        ("chunk", pa.int64()), ("id", id_type), ("place", pa.int32()), *longs, ("groups_sha256", pa.string()), ("a", pa.int32()),
        ("b", pa.int32()), ("documents", pa.int64()), ("links", pa.int64()), ("words", pa.list_(pa.int32())), ("masks", pa.list_(pa.int64())),
    ])


def _rows(schema: pa.Schema, chunk: int, columns: dict) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    columns = {"chunk": np.full(size, chunk), **columns}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema
    )


def _flushed(id_type: pa.DataType, chunk: int, waiting: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    place, a, b = (np.concatenate(part) for part in zip(*waiting, strict=True))
    if len(place):
        yield _rows(arrow_schema(id_type), chunk, _bitmaps(place, a, b))


def pair_counts(index: DataFrame) -> DataFrame:
    """Documents and links of each pair of ids ``a``, ``b``, and whether no other ``a`` has more links with that ``b``."""
    pairs = index.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    pairs = stored(pairs, "pair-counts")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("is_best"))


def align_tokenizers(
    docs: DataFrame, tokenizers: TokenizerPair, id_column: str = "doc_id", text: str = "text", chunk_links: int = CHUNK_LINKS
) -> DataFrame:
    """How the two tokenizers' tokens of each document meet, scored by how common their pairs are.

    One row per row of ``docs``, repeated ones included: ``id_column``, the number of
    tokens ``n_a`` and ``n_b``, of groups between common token ends ``n_groups`` and
    of links ``n_links``; ``n_best``, the links whose pair has the most links that
    its second id has with any; ``count_sum``, the corpus-wide links of each link's pair,
    added up; and ``groups_sha256``, a digest of the groups.  A text that is null or
    empty, or that a tokenizer changes, has no tokens: zeros and an empty digest.
    """
    index = index_pairs(docs, tokenizers, id_column, text, chunk_links)
    scores = pair_counts(index).select("a", "b", F.col("links").alias("score"), "is_best")
    # Merged whatever the number of pairs, so that the plan for a small corpus tells what a large one takes.
    postings = index.where("a IS NOT NULL").select("chunk", "a", "b", "words", "masks").join(scores.hint("merge"), ["a", "b"])
    documents = index.where("a IS NULL").select("chunk", "id", "place", *_COUNTS, "groups_sha256")
    kind = index.schema["id"].dataType.simpleString()
    columns = [*_COUNTS, "n_best", "count_sum"]

    def score(rows: pa.Table) -> pa.Table:
        is_document = rows.column("place").is_valid()
        found, postings = rows.filter(is_document), rows.filter(pa.compute.invert(is_document))
        place = found.column("place").to_numpy()
        totals = np.zeros((2, place.max() + 1), np.int64)
        masks = postings.column("masks").combine_chunks()
        row = np.repeat(np.arange(len(masks)), pa.compute.list_value_length(masks).to_numpy(zero_copy_only=False))
        flat = [postings.column(c).combine_chunks().flatten().to_numpy() for c in ("words", "masks")]
        gains = [postings.column("is_best").to_numpy().astype(np.int64), postings.column("score").to_numpy()]
        for first in range(0, len(row), 1 << _PLACE_BITS):
            part = slice(first, first + (1 << _PLACE_BITS))
            word, mask = (f[part] for f in flat)
            at = np.flatnonzero(np.unpackbits(mask.view(np.uint8), bitorder="little"))
            entry = at >> 6
            owner = ((word[entry] & ((1 << _WORD_BITS) - 1)) << 6) | (at & 63)
            times = np.int64(1) << (word[entry] >> _WORD_BITS).astype(np.int64)
            for total, gain in zip(totals, gains, strict=True):
                np.add.at(total, owner, times * gain[row[part]][entry])
        out = found.select(["id", *_COUNTS]).append_column("n_best", pa.array(totals[0][place])).append_column("count_sum", pa.array(totals[1][place]))
        return out.append_column("groups_sha256", found.column("groups_sha256"))

    schema = f"id {kind}, {', '.join(f'{c} long' for c in columns)}, groups_sha256 string"
    scored = postings.unionByName(documents, allowMissingColumns=True).groupBy("chunk").applyInArrow(score, schema)
    return scored.withColumnRenamed("id", id_column)
