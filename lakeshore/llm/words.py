"""Words of whole texts as 64-bit hashes, computed for many texts at once.

The hash of a word is a polynomial over its bytes modulo 2^64, so the hashes of
all words of a buffer come out of one running sum.  Buffers are read in blocks
and a word may span any number of them, so memory stays a small multiple of the
text whatever the word lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_CODES = np.random.RandomState(7).randint(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITE_SPACE = frozenset([0x20, *range(0x09, 0x0E)])
#: Bytes that separate words of letters, digits and non-ASCII characters.
PUNCTUATION = frozenset([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]) - frozenset(range(0x41, 0x5B))


@dataclass(frozen=True)
class WordRule:
    """Which bytes separate words, and whether A-Z count as a-z."""

    separators: frozenset
    fold_case: bool

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        codes = _CODES.copy()
        if self.fold_case:
            codes[0x41:0x5B] = codes[0x61:0x7B]
        inside = np.ones(256, bool)
        inside[list(self.separators)] = False
        return codes, inside


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all of their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(data: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte position of every word in a byte array, in order."""
    codes, word_bytes = rule.tables()
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    open_length = 0  # bytes so far of a word that reaches the end of the previous block
    for at in range(0, len(data), _BLOCK):
        part = data[at : at + _BLOCK]
        inside = word_bytes[part]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        low, high = edges[0::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * _POWER[: len(part)], out=sums[1:])
        found = (sums[high] - sums[low]) * _INVERSE[low]
        whole = len(low) == 1 and high[0] - low[0] == len(part)
        if open_length and len(low) and low[0] == 0:
            last = next(h for h in reversed(hashes) if len(h))
            last[-1] = (int(last[-1]) + pow(_BASE, open_length, 1 << 64) * int(found[0])) & _MASK
            found, low = found[1:], low[1:]
            open_length = open_length + len(part) if whole else 0
        else:
            open_length = 0
        if not open_length and len(low) and high[-1] == len(part):
            open_length = int(len(part) - low[-1])
        hashes.append(found)
        starts.append(low + at)
    return mix(np.concatenate(hashes)), np.concatenate(starts)


def text_groups(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of an Arrow string column as UTF-8, in groups with the row of their first text; null is empty."""
    group, size, first = [], 0, 0
    for row, value in enumerate(column.cast(pa.binary())):
        text = value.as_py() or b""
        if group and size + len(text) > GROUP_BYTES:
            yield first, group
            group, size, first = [], 0, row
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def words_of(texts: Iterable[bytes], rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and byte positions of all texts, and where each text's words begin.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; positions
    count from the start of the texts joined by newlines.
    """
    texts = list(texts)
    hashes, starts = hash_words(np.frombuffer(b"\n".join(texts), np.uint8), rule)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, starts, np.searchsorted(starts, ends)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct runs of ``width`` consecutive words, as sorted hashes; fewer words make one run."""
    if not len(hashes):
        return hashes
    return np.unique(runs(hashes, min(width, len(hashes))))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words."""
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    return mix(total + np.uint64(width))
