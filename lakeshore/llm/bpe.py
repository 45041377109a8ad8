"""Byte-pair encoding of whole texts through a deterministic automaton.

Two tokens may stand next to each other in an encoding unless some merge would
have joined bytes across the border between them.  A word has exactly one encoding,
and so has every prefix of it, so reading a word from left to right settles the last token
of each prefix for good.

The automaton is compiled from the merges.  Each merge, in order of priority, adds a
gadget: an arc for the joined token that enters like its first part and leaves like its
second, from then on in place of the step between the two.  Its states are the
beginnings of tokens.  A state knows the longest token that ends in it, and a token the next
shorter one that ends like it; the first of these that may follow the token before it is the
one.  Steps between tokens are looked up in a table, which holds those that texts have taken.

Decoding emits the bytes of each token's arc, for which a list of labels is enough.
"""

from __future__ import annotations

import functools
import json
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of memory for the encodings of words that a Python worker keeps from one text to the next.
KEPT_WORD_BYTES = 64 << 20
#: Steps between tokens that a Python worker keeps, at about 100 bytes each.
KEPT_STEPS = 500_000
_ENTRY_BYTES = 100
_NEVER = 1 << 60


def byte_of_character() -> dict[str, int]:
    """The bytes that byte-level vocabularies write as printable characters."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def token_labels(definition: bytes) -> list[bytes]:
    """The bytes of every token id of a byte-level tokenizer definition (JSON), special tokens as written."""
    tokenizer, byte_of = json.loads(definition), byte_of_character()
    labels = {i: bytes(byte_of[c] for c in t) for t, i in tokenizer["model"]["vocab"].items() if all(c in byte_of for c in t)}
    labels |= {t["id"]: t["content"].encode() for t in tokenizer["added_tokens"]}
    return [labels.get(i, b"") for i in range(max(labels) + 1)]


class TokenAutomaton:
    """Encoder compiled from a byte-level tokenizer definition (JSON)."""

    def __init__(self, definition: bytes):
        tokenizer, labels = json.loads(definition), token_labels(definition)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self._split = regex.compile(SPLIT)
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        special = set(self.special.values())
        ids = {label: i for i, label in enumerate(labels) if label and i not in special}
        self._lengths = [len(label) for label in labels]
        # The parts that a token was merged from and the rank of that merge; single bytes have none.
        self._first, self._second = array("i", range(len(labels))), array("i", range(len(labels)))
        self._made = array("q", [-1]) * len(labels)
        self._merges: dict[int, int] = {}
        byte_of = byte_of_character()
        for rank, pair in enumerate(tokenizer["model"]["merges"]):
            self._add_gadget(rank, *(ids[bytes(byte_of[c] for c in t)] for t in (pair if isinstance(pair, list) else pair.split(" "))), ids, labels)
        self._add_states(ids)
        self._steps: dict[int, bool] = {}
        self._known = _Encodings(self)

    def _add_gadget(self, rank: int, first: int, second: int, ids: dict[bytes, int], labels: list[bytes]) -> None:
        joined = ids[labels[first] + labels[second]]
        self._merges[first << 32 | second] = rank
        if self._made[joined] < 0:
            self._first[joined], self._second[joined], self._made[joined] = first, second, rank

    def _add_states(self, ids: dict[bytes, int]) -> None:
        """Number the beginnings of tokens and lay down the arcs between them."""
        arcs, token_of = {}, [-1]
        for label, token in ids.items():
            state = 0
            for byte in label:
                following = arcs.get(state << 8 | byte)
                if following is None:
                    following = arcs[state << 8 | byte] = len(token_of)
                    token_of.append(-1)
                state = following
            token_of[state] = token
        # Without an arc for a byte, a state continues like the longest shorter beginning that ends it.
        shorter_state, ending = array("i", [0]) * len(token_of), array("i", [-1]) * len(token_of)
        shorter_token = array("i", [-1]) * len(self._lengths)
        for arc in sorted(arcs, key=self._depths(arcs).__getitem__):
            state, byte, following = arc >> 8, arc & 255, arcs[arc]
            back = shorter_state[state]
            while state and back and back << 8 | byte not in arcs:
                back = shorter_state[back]
            shorter_state[following] = arcs.get(back << 8 | byte, 0) if state else 0
            ending[following] = ending[shorter_state[following]]
            if token_of[following] >= 0:
                shorter_token[token_of[following]] = ending[following]
                ending[following] = token_of[following]
        self._arcs, self._shorter_state, self._ending, self._shorter_token = arcs, shorter_state, ending, shorter_token

    @staticmethod
    def _depths(arcs: dict[int, int]) -> dict[int, int]:
        depth, found = {0: 0}, {}
        for arc, following in arcs.items():  # an arc comes after those that lead to it
            found[arc] = depth[following] = depth[arc >> 8] + 1
        return found

    def may_follow(self, before: int, after: int) -> bool:
        """Whether an encoding can have token ``after`` right behind ``before``.

        Goes back through the merges that made the two, latest first, and looks for
        one that would have joined the pieces at the border while both were there.
        """
        before_end = after_end = _NEVER
        merges, made = self._merges, self._made
        while True:
            # Of equal merges the leftmost goes first: inside ``before``, then across, then inside ``after``.
            rank = merges.get(before << 32 | after, _NEVER)
            if rank < before_end and rank <= after_end:
                return False
            if made[before] > made[after]:
                before_end, before = made[before], self._second[before]
            elif made[after] >= 0:
                after_end, after = made[after], self._first[after]
            else:
                return True

    def encode_word(self, word: bytes) -> array:
        """Token ids of one pre-split word."""
        arcs, shorter_state, ending, shorter_token = self._arcs, self._shorter_state, self._ending, self._shorter_token
        lengths, steps = self._lengths, self._steps
        last, state = [-1], 0
        for end, byte in enumerate(word, 1):
            following = arcs.get(state << 8 | byte)
            while following is None:
                state = shorter_state[state]
                following = arcs.get(state << 8 | byte)
            state = following
            token = ending[state]
            while True:
                before = last[end - lengths[token]]
                if before < 0:
                    break
                step = before << 32 | token
                is_open = steps.get(step)
                if is_open is None:
                    is_open = steps[step] = self.may_follow(before, token)
                if is_open:
                    break
                token = shorter_token[token]
            last.append(token)
        found, end = array("i"), len(word)
        while end:
            found.append(last[end])
            end -= lengths[last[end]]
        found.reverse()
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as 32-bit integers; special tokens written out in it are recognised."""
        parts = self._split_special.split(text) if self._split_special else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
            else:
                found.extend(map(self._known.__getitem__, self._split.findall(part)))
        return b"".join(found)


class _Encodings(dict):
    """Token ids by word, worked out when a word is first asked for; forgotten when they take too much memory."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self._automaton, self._size = automaton, 0

    def __missing__(self, word: str) -> bytes:
        found = self._automaton.encode_word(word.encode()).tobytes()
        self._size += sys.getsizeof(word) + sys.getsizeof(found) + _ENTRY_BYTES
        if self._size > KEPT_WORD_BYTES:
            self.clear()
            self._size = 0
        if len(self._automaton._steps) > KEPT_STEPS:
            self._automaton._steps.clear()
        self[word] = found
        return found


@functools.lru_cache(maxsize=1)
def _compiled(definition: bytes) -> TokenAutomaton:
    return TokenAutomaton(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``text`` replaced by its token ids, an array of int named ``ids``.

    ``tokenizer_file`` is read where this is called and sent to the executors.
    A null text has no tokens, like an empty one.  Other columns stay as they are,
    but one that is already named ``ids`` is replaced.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    kept = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _compiled(definition)
        for batch in batches:
            encoded = [automaton.encode(value.as_py() or "") for value in batch.column(text)]
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
            found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, ids])

    return docs.mapInArrow(run, docs.select(*kept, F.array(F.lit(0)).alias(ids)).schema)


def decode(ids: np.ndarray, labels: list[bytes]) -> str:
    """Text of token ids; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(map(labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


def decode_documents(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with a column ``text`` added or replaced: what its token ids stand for.  Null ids give an empty text."""
    kept = [c for c in docs.columns if c != text]
    with open(tokenizer_file, "rb") as file:
        labels = token_labels(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(row.values.to_numpy(), labels) if row.is_valid else "" for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, text])

    return docs.mapInArrow(run, docs.select(*kept, F.lit("").alias(text)).schema)
