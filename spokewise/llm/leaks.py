"""Benchmark decontamination: passages of test items found in training texts by SimHash.

Each item is cut into windows of a third to three quarters of its length, and each window gets
a 64-bit SimHash of its words: copies agree in all bits and near copies in most. Texts are cut
into windows of the same sizes, STRIDE words apart, so any copy of an item covers whole ones.
A multi-index over four 16-bit blocks finds every item window within RADIUS = 3 bits: of three
changed bits, none fall into at least one block. Each candidate is then laid on the item and
counts if their 5-word shingles, each weighted by how often it occurs, have a Jaccard
similarity of 0.8 or more.

Items shorter than 11 words use windows of their own length at every word; items without a word
match nothing. Null texts are empty. Repeated items and rows are reported each on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.rows import annotate
from spokewise.llm.words import Words, hash_words, mix, windows

SHINGLE = 5
SIMILAR = 0.8
STRIDE = 4
RADIUS = 3
SHORT = 11
#: Items compared in one pass over the texts; more items take more passes.
ITEMS_A_PASS = 50_000
#: Words fingerprinted at once.
PIECE = 1 << 17

LEAKS = "array<struct<item_id:long,similarity:double,begin:long>>"

_LEAKS = pa.list_(
    pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("begin", pa.int64())])
)


class Item(NamedTuple):
    item_id: int
    words: np.ndarray


def window_size(words: int) -> tuple[int, int]:
    """Size and stride of the windows that look for an item of so many words."""
    if words < SHORT:
        return words, 1
    size = 2 * STRIDE
    while 2 * size <= (words - STRIDE + 1) // 2:
        size *= 2
    return size, STRIDE


def fingerprints(hashes: np.ndarray, size: int, stride: int) -> np.ndarray:
    """SimHash of the windows of `size` words that start at every `stride`-th word."""
    count = (len(hashes) - size) // stride + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    whole = np.ascontiguousarray(hashes[: len(hashes) // stride * stride])
    bits = np.unpackbits(whole.view(np.uint8)).reshape(-1, stride, 64)
    ones = bits.sum(axis=1, dtype=np.uint16 if size > 255 else np.uint8)
    steps, width = size // stride, 1
    total = ones
    while 2 * width <= steps:
        total = total[:-width] + total[width:]
        width *= 2
    for k in range(width, steps):
        total = total[: len(ones) - k] + ones[k:]
    return np.packbits(total[:count] > size // 2, axis=1).view(np.uint64).ravel()


class BlockIndex:
    """Item windows of one size by each 16-bit block of their fingerprints."""

    def __init__(self, items: list[Item], size: int) -> None:
        prints = [fingerprints(item.words, size, 1) for item in items]
        self.prints = np.concatenate(prints)
        self.owners = np.repeat(np.arange(len(items)), [len(p) for p in prints])
        self.places = np.concatenate([np.arange(len(p)) for p in prints])
        self.items = items
        self.blocks = []
        for keys in self.prints.view(np.uint16).reshape(-1, 4).T:
            order = np.argsort(keys, kind="stable")
            self.blocks.append((order, np.searchsorted(keys[order], np.arange(65537))))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (text window, item window) that differ in at most RADIUS bits."""
        pairs = []
        for block, (order, starts) in zip(prints.view(np.uint16).reshape(-1, 4).T, self.blocks, strict=True):
            counts = starts[block.astype(np.int64) + 1] - starts[block]
            hits = np.flatnonzero(counts)
            texts = np.repeat(hits, counts[hits])
            runs = np.cumsum(counts[hits]) - counts[hits]
            within = np.arange(len(texts)) - np.repeat(runs, counts[hits])
            own = order[starts[block[texts]] + within]
            close = np.bitwise_count(prints[texts] ^ self.prints[own]) <= RADIUS
            pairs.append(np.stack([texts[close], own[close]]))
        found = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return found[0], found[1]


def _shingles(words: np.ndarray) -> dict[int, int]:
    size = min(SHINGLE, len(words))
    keys, _ = windows(Words(words, np.array([0, len(words)])), size)
    return dict(zip(*(x.tolist() for x in np.unique(keys, return_counts=True)), strict=True))


def similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Jaccard similarity of two sets of shingles, weighted by how often each occurs."""
    shared = sum(min(n, b.get(key, 0)) for key, n in a.items())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


class LeakFinder:
    """Finds a set of items in batches of texts."""

    def __init__(self, items: list[Item]) -> None:
        groups = defaultdict(list)
        for item in items:
            if len(item.words):
                groups[window_size(len(item.words))].append(item)
        self.indexes = {key: BlockIndex(group, key[0]) for key, group in groups.items()}
        self.shingles = {id(item): _shingles(item.words) for item in items if len(item.words)}

    def _best(self, item: Item, words: np.ndarray, begin: int) -> tuple[float, int]:
        """Best similarity of the item laid at `begin` or up to two words beside it."""
        starts = {min(max(0, begin + shift), max(0, len(words) - 1)) for shift in range(-2, 3)}
        own = self.shingles[id(item)]
        return max((similarity(own, _shingles(words[s : s + len(item.words)])), -s) for s in sorted(starts))

    def find(self, texts: pa.Array) -> list[dict[int, tuple[float, int, int]]]:
        """For each text the matching items: index key to (similarity, item id, first word)."""
        words = hash_words(texts, lower=True)
        found: list[dict[int, tuple[float, int, int]]] = [{} for _ in range(len(texts))]
        for (size, stride), index in self.indexes.items():
            for piece in range(0, len(words.hashes), PIECE):
                prints = fingerprints(words.hashes[piece : piece + PIECE + size - stride], size, stride)
                at, own = index.near(prints)
                begins = at * stride + piece
                docs = np.searchsorted(words.offsets, begins, side="right") - 1
                inside = begins + size <= words.offsets[docs + 1]
                shifts = begins - words.offsets[docs] - index.places[own]
                tried = np.unique(np.stack([docs, index.owners[own], shifts])[:, inside], axis=1)
                for doc, owner, shift in tried.T.tolist():
                    item = index.items[owner]
                    if found[doc].get(id(item), (0.0,))[0] == 1.0:
                        continue
                    part = words.hashes[words.offsets[doc] : words.offsets[doc + 1]]
                    score, begin = self._best(item, part, shift)
                    best = found[doc].get(id(item), (0.0, 0, 0))
                    if score >= SIMILAR and score > best[0]:
                        found[doc][id(item)] = (score, item.item_id, -begin)
        return found


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[Item]]:
    """The benchmark's items, so many at a time that a block fits in every worker."""
    blocks = -(-benchmark.count() // ITEMS_A_PASS)
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64(text), F.lit(blocks)) == block) if blocks > 1 else benchmark
        rows = part.select(F.col(item_id).cast("long").alias("i"), F.col(text).alias("t")).collect()
        words = hash_words(pa.array([row.t for row in rows], pa.string()), lower=True)
        yield [
            Item(row.i, words.hashes[a:b])
            for row, a, b in zip(rows, words.offsets, words.offsets[1:], strict=False)
        ]


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Rows of `docs` as the struct `row`, with `leaks`: the items that they hold, by item id."""
    marked = docs.select("*")
    names = []
    for items in _item_blocks(benchmark, item_id, text):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def make(shared=shared):
            finder = LeakFinder(shared.value)

            def measure(texts: pa.Array) -> list[pa.Array]:
                found = (sorted(x.values(), key=lambda v: (str(v[1]), v[2])) for x in finder.find(texts))
                rows = [[{"item_id": i, "similarity": s, "begin": b} for s, i, b in x] for x in found]
                return [pa.array(rows, type=_LEAKS)]

            return measure

        marked = annotate(marked, make, f"leaks {LEAKS}", "text" if not names else "row." * len(names) + "text")
        names.append("leaks")
    if not names:
        return docs.select(F.struct("*").alias("row"), F.expr(f"cast(array() as {LEAKS})").alias("leaks"))
    return _flat(marked, len(names))


def _flat(marked: DataFrame, passes: int) -> DataFrame:
    """Joins the leaks of several passes; each pass has wrapped the rows of the one before."""
    while passes > 1:
        marked = marked.select("row.row", F.concat("row.leaks", "leaks").alias("leaks"))
        passes -= 1
    return marked


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose passage it holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select("row.doc_id", F.inline("leaks"))
