"""Words of whole texts as 64-bit hashes, read straight from Arrow string buffers.

A word is a run of bytes other than ASCII white space (space and \\x09-\\x0D). Hashing a
column costs a few array passes and no Python object per word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the temporary arrays, whatever a text's length.
BLOCK_BYTES = 1 << 19
#: Bytes of whole texts whose words are in memory at once; a longer text stands alone.
PART_BYTES = 1 << 21

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every bit depends on every bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * _MIX2
    return values ^ (values >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix((values + np.uint64(1)) * _STEP)


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


class Words(NamedTuple):
    """Hashes of all words in order; text i owns hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of whole texts with about PART_BYTES each."""
    ends = np.searchsorted(offsets, np.arange(PART_BYTES, offsets[-1], PART_BYTES))
    return pairwise(np.unique([0, *ends, len(offsets) - 1]).tolist())


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about BLOCK_BYTES that end at a text's end or before white space."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        if end < len(data):
            text_end = offsets[np.searchsorted(offsets, end, side="right") - 1]
            if text_end > start:
                end = int(text_end)
            else:
                while end < len(data) and not SPACES[data[end]] and end not in offsets:
                    window = data[end : end + BLOCK_BYTES]
                    gap = np.flatnonzero(SPACES[window])
                    step = int(gap[0]) if len(gap) else len(window)
                    later = offsets[np.searchsorted(offsets, end, side="right")]
                    end = min(end + step, int(later))
        yield start, end
        start = end


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Hashes every word of every text; `lower` folds A-Z first."""
    data, offsets = text_bytes(column)
    codes = _CODES[lower]
    hashes, starts_at = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for begin, end in _cuts(data, offsets):
        block = data[begin:end]
        inside = ~SPACES[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        bounds = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[bounds] = inside[bounds]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        kept = np.flatnonzero(inside)
        heads = np.flatnonzero(first[kept])
        lengths = np.diff(np.append(heads, len(kept)))
        place = np.arange(len(kept)) - np.repeat(heads, lengths)
        powers = np.cumprod(np.full(lengths.max(), _STEP | np.uint64(1)), dtype=np.uint64)
        sums = np.add.reduceat(codes[block[kept]] * powers[place], heads)
        hashes.append(mix(sums + lengths.astype(np.uint64)))
        starts_at.append(starts + begin)
    all_starts = np.concatenate(starts_at)
    return Words(np.concatenate(hashes), np.searchsorted(all_starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Order-sensitive hash of every run of `size` words within a text, and its text's index."""
    count = len(words.hashes) - size + 1
    owners = np.repeat(np.arange(len(words.offsets) - 1), words.counts)
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + words.hashes[k : k + count]
    whole = owners[:count] == owners[size - 1 :]
    return np.where(whole, mix(total), np.uint64(0)), np.where(whole, owners[:count], -1)
