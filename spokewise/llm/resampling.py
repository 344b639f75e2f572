"""Draws documents that resemble a target collection, by importance resampling.

Words and runs of words fall into hash buckets. How much more often a bucket occurs in the target
than in the documents is its gain, a document's weight is the sum of its features' gains, and
random noise of the Gumbel distribution turns the highest sums into a draw without replacement.

A feature's bucket is the CRC of its text. Each block of text gets a dictionary of its distinct
words, an Aho-Corasick automaton over words with a delimiter at both ends, whose entries carry the
word's CRC and length. One scan of the block emits them in order, and the CRC of a longer run is
composed of its neighbours' CRCs, so no run is ever spelled out.

Null and empty texts have no features and weigh nothing. Repeated rows count and are drawn each on
its own. Without target texts or documents all counts are zero, and nothing is amiss.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from ahocorasick import STORE_INTS, Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.llm.rows import annotate
from spokewise.llm.words import text_bytes
from spokewise.operators.ordered import number_rows
from spokewise.session import fresh_work_dir

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
RUN_WORDS = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = "2024"
#: Text that one dictionary serves; bounds its size.
BLOCK_BYTES = 1 << 21

_LETTERS = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
#: Folds A-Z to a-z and turns every byte outside words into a space.
FOLD = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c in _LETTERS else 0x20 for c in range(256))
SPACE = 0x20


def _zero_byte_tables() -> np.ndarray:
    """For each power of two, what that many zero bytes make of each byte of a CRC."""
    polynomial = np.uint32(0xEDB88320)
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ polynomial, one >> 1)
    values = np.arange(256, dtype=np.uint32)
    first = np.stack([one, *(values << np.uint32(8 * k - 8) for k in (1, 2, 3))])
    tables = [first]
    while len(tables) < 31:
        tables.append(_apply(tables[-1], tables[-1]))
    return np.stack(tables)


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    parts = [table[k][(crcs >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


ZERO_BYTES = _zero_byte_tables()


def compose(left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray) -> np.ndarray:
    """CRCs of joined texts from those of their two parts and the second part's length."""
    shifted = left.copy()
    for k in range(int(right_lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(right_lengths >> k & 1)
        shifted[rows] = _apply(ZERO_BYTES[k], shifted[rows])
    return shifted ^ right


def scan_words(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """CRC and length of every word of a folded block, in order."""
    words = list(set(block.split()))
    automaton = Automaton(STORE_INTS)
    for place, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", place)
    if not words:
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    automaton.make_automaton()
    found = automaton.iter(f" {block.decode('latin-1')} ")
    emitted = np.fromiter((place for _, place in found), dtype=np.int64)
    crcs = np.fromiter(map(zlib.crc32, words), dtype=np.uint32)
    return crcs[emitted], np.fromiter(map(len, words), dtype=np.int64)[emitted]


def _blocks(folded: bytes) -> Iterator[bytes]:
    """Parts of about BLOCK_BYTES that end at a space."""
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + BLOCK_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end]
        start = end


def feature_buckets(texts: pa.Array, runs: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, the offsets of each text's own, and each text's words."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes().translate(FOLD)
    folded = b" ".join(raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))
    inside = np.frombuffer(folded, dtype=np.uint8) != SPACE
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])[: len(inside)])
    bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    scanned = [scan_words(block) for block in _blocks(folded)] or [scan_words(b"")]
    crcs, lengths = (np.concatenate(columns) for columns in zip(*scanned, strict=True))
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs_so_far, found, holders = crcs, [crcs], [owners]
    for size in range(1, min(runs, len(crcs))):
        spaced = compose(np.full(len(crcs) - size, zlib.crc32(b" "), dtype=np.uint32), crcs[size:], lengths[size:])
        runs_so_far = compose(runs_so_far[:-1], spaced, lengths[size:] + 1)
        whole = owners[size:] == owners[: len(owners) - size]
        found.append(runs_so_far[whole])
        holders.append(owners[size:][whole])
    held = np.concatenate(holders)
    order = np.argsort(held, kind="stable")
    values = (np.concatenate(found)[order] % np.uint32(buckets)).astype(np.int32)
    return values, np.searchsorted(held[order], np.arange(len(texts) + 1)), np.diff(bounds)


def hash_features(docs: DataFrame, runs: int, buckets: int, text: str, keep: str) -> DataFrame:
    """Rows as the struct `row`, with their features' buckets and their number of words."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def measure(texts: pa.Array) -> list[pa.Array]:
            values, offsets, words = feature_buckets(texts, runs, buckets)
            return [pa.ListArray.from_arrays(offsets.astype(np.int32), values), pa.array(words, type=pa.int64())]

        return measure

    return annotate(docs, make, "buckets array<int>, n_words long", text, keep)


def count_buckets(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all rows; one short row a bucket and task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    parts = hashed.select("buckets").mapInArrow(count, "bucket long, n long")
    sums = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the source, in thousandths."""
    size, own, wanted = len(source), int(source.sum()), int(target.sum())
    ratios = [
        (t + 1) * (own + size) / ((s + 1) * (wanted + size))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def gumbel_noise(seed: str, doc_id: object) -> int:
    """A document's own noise in thousandths; a null id counts as empty text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    uniform = (int(digest[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(uniform)))


def score_documents(hashed: DataFrame, gains: np.ndarray, seed: str, doc_id: str) -> DataFrame:
    """Rows with their number of features, weight, and score: weight plus noise."""
    fields = StructType([hashed.schema["row"], *StructType.fromDDL("n_words long, n_features long, weight long, score long")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            sizes = np.diff(lists.offsets.to_numpy())
            ends = np.cumsum(sizes)
            weights = sums[ends] - sums[ends - sizes]
            noise = [gumbel_noise(seed, key.as_py()) for key in batch.column(3)]
            columns = [sizes, weights, weights + np.array(noise, dtype=np.int64)]
            arrays = [batch.column(0), batch.column(2), *(pa.array(c, type=pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=fields.names)

    return hashed.select("row", "buckets", "n_words", F.col(f"row.{doc_id}").alias("key")).mapInArrow(score, fields)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    runs: int = RUN_WORDS,
    buckets: int = BUCKETS,
    seed: str = SEED,
    doc_id: str = "doc_id",
    text: str = "text",
    keep: str = "*",
) -> DataFrame:
    """Rows as the struct `row`, with `n_features`, `weight`, `score` and `rank`.

    Of the documents with at least `min_words` words, `percent` in a hundred are drawn: those with
    the highest scores, ties to the smaller id. `rank` is a drawn document's place, else null.
    Texts are read once; what later steps need lies in the session's shared folder.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "resampling")
    hash_features(docs, runs, buckets, text, keep).write.parquet(folder)
    hashed = spark.read.parquet(folder)
    wanted = count_buckets(hash_features(target, runs, buckets, text, text), buckets)
    gains = bucket_gains(count_buckets(hashed, buckets), wanted)
    scored = score_documents(hashed, gains, seed, doc_id)
    fit = F.when(F.col("n_words") >= min_words, 1).otherwise(0)
    # Sorting reads its input twice, first for the bounds of its parts.
    scored = scored.withColumn("fit", fit.cast("long")).checkpoint()
    ordered = scored.orderBy(F.desc("fit"), F.desc("score"), F.col(f"row.{doc_id}").asc_nulls_last()).checkpoint()
    drawn = percent * (scored.agg(F.sum("fit")).first()[0] or 0) // 100
    rank = F.col("before") + 1
    return number_rows(ordered, "before").select(
        "row", "n_features", "weight", "score",
        F.when((F.col("fit") == 1) & (rank <= drawn), rank).alias("rank"),
    )


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and the tenth drawn by it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    drawn = resample(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep="doc_id")
    return drawn.select("row.doc_id", *drawn.columns[1:])
