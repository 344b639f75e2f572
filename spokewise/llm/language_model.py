"""Language-model scoring: a hidden Markov model over words, trained by Baum-Welch in Spark.

The states stand for kinds of running text, such as a language or a register. Every word of the
broadcast table and the end of a text are symbols of their own. Words past the table's bound share
a symbol with those of a like ending, below which a word is as likely as its count in the corpus
says; so each word tells something about its state. That makes a proper distribution over all
texts, unknown words included. Each round of training adds up the expected counts of every training
text's windows across partitions; the scaled forward recursion then runs over each whole text
and gives its exact likelihood.

Next to the model's score stands the add-one unigram score, for which every word's exact count is
needed: common words' counts are broadcast in a table of bounded size, the others are joined.

Null texts count as empty: only the end token. Repeated rows are scored each on its own, and
documents without an id count as training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.rows import most_frequent
from spokewise.llm.words import SPACES, hash_words, mix, text_bytes
from spokewise.session import checkpoint_dir

STATES = 8
ROUNDS = 4
#: Words whose counts and emissions are broadcast, at most.
TABLE = 500_000
#: Symbols of all other words, by their ending. Symbol 0 is the end of a text, these come next.
ENDINGS = 1024
#: Training sequences are windows of so many tokens; scoring takes whole texts.
WINDOW = 512
#: States times steps kept at once while training.
CELLS = 1 << 18
#: Symbols whose expected counts travel in one row.
SPAN = 1 << 13
SMOOTH = 0.5
END = np.int64(0)


class WordTable(NamedTuple):
    """Counts of END and the common words by ascending hash, each one's symbol, and their number."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    size: int

    def find(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and symbol of each word; count 0 and the ending's symbol if the table lacks it."""
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[place] == hashes
        return np.where(known, self.counts[place], 0), np.where(known, self.symbols[place], endings)


class Hmm(NamedTuple):
    """Initial, transition and emission probabilities; emissions are by symbol, then state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def ending_symbols(texts: pa.Array) -> np.ndarray:
    """For every word, the symbol that it shares with words of the same last three bytes."""
    data, offsets = text_bytes(texts)
    inside = ~SPACES[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    ends = np.flatnonzero(last)
    lengths = ends - np.flatnonzero(first) + 1
    codes = np.zeros(len(ends), dtype=np.uint64)
    for k in range(3):
        byte = data[np.maximum(ends - k, 0)].astype(np.uint64)
        byte[(byte >= ord("A")) & (byte <= ord("Z"))] += np.uint64(32)
        codes = codes * np.uint64(256) + np.where(k < lengths, byte, np.uint64(0))
    return (mix(codes) % np.uint64(ENDINGS)).astype(np.int32) + 1


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by END, their endings' symbols, and where texts begin."""
    words = hash_words(texts, lower=True)
    ends = words.offsets[1:] + np.arange(len(texts))
    tokens = np.full(len(words.hashes) + len(texts), END)
    endings = np.zeros(len(tokens), dtype=np.int32)
    rest = np.ones(len(tokens), dtype=bool)
    rest[ends] = False
    tokens[rest] = words.hashes.view(np.int64)
    endings[rest] = ending_symbols(texts)
    return tokens, endings, np.append(0, ends + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """Count and ending's symbol of every word hash and of END over the one column of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, endings, _ = tokens_of(batch.column(0))
            words, places, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words, endings[places], n)], names=["word", "ending", "n"])

    counted = texts.mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int = TABLE) -> tuple[WordTable, np.ndarray]:
    """END and the most frequent words, and each symbol's count with one more for every word.

    A symbol of endings also counts one word that the corpus lacks.
    """
    ended = counts.where(F.col("word") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    others = counts.where(F.col("word") != int(END))
    words, n = most_frequent(others, most)
    rest = others.where(F.col("n") < int(n.min())) if len(n) else others
    shares = np.concatenate([[ended + 1.0], np.ones(ENDINGS), n + 1.0])
    for row in rest.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        shares[row.ending] += row.n
    place = np.searchsorted(words, END)
    symbols = np.arange(len(words), dtype=np.int32) + ENDINGS + 1
    table = WordTable(np.insert(words, place, END), np.insert(n, place, ended), np.insert(symbols, place, 0), len(shares))
    return table, shares


def forward(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each sequence of symbols, by the scaled forward recursion."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    total = np.zeros(len(starts))
    belief = np.tile(model.start, (len(starts), 1))
    for t, n in enumerate(active.tolist()):
        belief = (belief[:n] @ model.moves if t else belief[:n]) * model.emits[symbols[starts[:n] + t]]
        scale = belief.sum(axis=1)
        belief /= scale[:, None]
        total[:n] += np.log(scale)
    result = np.empty_like(total)
    result[order] = total
    return result


def expected_counts(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected starts, moves and emissions over sequences of one length class."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left").tolist()
    seen, beliefs, scales = [], [], []
    for t, n in enumerate(active):
        seen.append(symbols[starts[:n] + t])
        prior = beliefs[-1][:n] @ model.moves if t else np.tile(model.start, (n, 1))
        belief = prior * model.emits[seen[-1]]
        scales.append(belief.sum(axis=1, keepdims=True))
        beliefs.append(belief / scales[-1])
    moves = np.zeros_like(model.moves)
    later = np.ones((0, len(model.start)))
    for t in range(len(active) - 1, -1, -1):
        ahead = np.ones((active[t], len(model.start)))
        ahead[: len(later)] = later @ model.moves.T
        moves += beliefs[t][: len(later)].T @ later
        beliefs[t] *= ahead
        later = model.emits[seen[t]] * ahead / scales[t]
    states, flat = np.concatenate(beliefs), np.concatenate(seen)
    emits = np.stack([np.bincount(flat, states[:, k], len(model.emits)) for k in range(states.shape[1])], 1)
    return beliefs[0].sum(axis=0), moves * model.moves, emits


def _windows(offsets: np.ndarray) -> np.ndarray:
    """Offsets that also cut each sequence every WINDOW tokens."""
    return np.unique(np.concatenate([offsets, *(np.arange(a, b, WINDOW) for a, b in zip(offsets, offsets[1:], strict=False))]))


def train_round(encoded: DataFrame, model: Hmm) -> Hmm:
    """One Baum-Welch round: expected counts of all partitions, summed, become the next model."""
    states, size = len(model.start), len(model.emits)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + states + 1, states))
        for batch in batches:
            for row in batch.column(0):
                symbols = np.frombuffer(row.as_buffer(), dtype=np.int32)
                texts = np.append(np.append(0, np.flatnonzero(symbols == 0) + 1), len(symbols))
                cuts = _windows(np.unique(texts))
                for first in range(0, len(cuts) - 1, CELLS // WINDOW):
                    part = cuts[first : first + CELLS // WINDOW + 1]
                    seen = np.zeros(size, dtype=bool)
                    seen[symbols[part[0] : part[-1]]] = True
                    used, places = np.flatnonzero(seen), np.cumsum(seen) - 1
                    local = shared.value._replace(emits=shared.value.emits[used])
                    start, moves, emits = expected_counts(local, places[symbols[part[0] : part[-1]]], part - part[0])
                    total[used] += emits
                    total[size:] += np.vstack([moves, start])
        for first in range(0, len(total), SPAN):
            part = total[first : first + SPAN]
            rows = np.flatnonzero(part.any(axis=1)).astype(np.int32)
            values = [first, rows.tobytes(), part[rows].astype(np.float32).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in values], names=["first", "places", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros((SPAN, states))
        for places, sums in zip(parts.column("places"), parts.column("sums"), strict=True):
            total[np.frombuffer(places.as_buffer(), np.int32)] += np.frombuffer(sums.as_buffer(), np.float32).reshape(-1, states)
        return pa.table({"first": parts.column("first")[:1], "sums": pa.array([total.tobytes()])})

    gathered = encoded.mapInArrow(gather, "first long, places binary, sums binary").groupBy("first")
    total = np.zeros((size + states + 1, states))
    for row in gathered.applyInArrow(add, "first long, sums binary").collect():
        part = total[row[0] : row[0] + SPAN]
        part += np.frombuffer(row.sums).reshape(-1, states)[: len(part)]
    shared.destroy()
    share = total[:size].sum(axis=1, keepdims=True) + SMOOTH
    unseen = (total[:size].sum(axis=0) + SMOOTH) / (total[:size].sum() + SMOOTH * states)
    emits = total[:size] + share / share.sum() * SMOOTH * size + unseen
    moves, start = total[size:-1] + SMOOTH, total[-1] + SMOOTH
    return Hmm(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def first_model(shares: np.ndarray, states: int = STATES) -> Hmm:
    """States that rarely change, each with its own fixed distortion of the words' shares."""
    noise = np.random.default_rng(0).normal(size=(len(shares), states))
    emits = shares[:, None] * np.exp(noise)
    moves = np.full((states, states), 0.05 / max(1, states - 1)) + np.eye(states) * 0.95
    return Hmm(np.full(states, 1 / states), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def encode_symbols(texts: DataFrame, table: WordTable) -> DataFrame:
    """The texts of each batch as one run of 32-bit symbols, in which 0 ends a text."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, endings, _ = tokens_of(batch.column(0))
            symbols = shared.value.find(tokens, endings)[1].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([symbols.tobytes()], pa.binary())], names=["symbols"])

    return texts.mapInArrow(encode, "symbols binary")


def score_texts(docs: DataFrame, training: DataFrame, rounds: int = ROUNDS, most: int = TABLE) -> DataFrame:
    """Scores `docs` (doc_id, text) by a model of the texts in `training` (text).

    At most `most` words are broadcast. Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, in log10.
    """
    checkpoint_dir(docs.sparkSession)
    counts = count_words(training.select(F.col("text").cast("string"))).checkpoint()
    table, shares = common_words(counts, most)
    totals = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    model = first_model(shares / shares.sum())
    encoded = encode_symbols(training.select(F.col("text").cast("string")), table).checkpoint()
    for _ in range(rounds):
        model = train_round(encoded, model)
    shared = docs.sparkSession.sparkContext.broadcast((table, model, np.log10(shares[: ENDINGS + 1])))
    fields = "n_tokens long, n_known long, base double, shared double, score double, rare array<long>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hmm, weights = shared.value
        for batch in batches:
            tokens, endings, offsets = tokens_of(batch.column(1))
            n, symbols = words.find(tokens, endings)
            logs = np.log10(n + 1.0)
            rare = np.flatnonzero(n == 0)
            sums = [
                np.diff(offsets),
                np.add.reduceat((n > 0).astype(np.int64), offsets[:-1]),
                np.add.reduceat(logs, offsets[:-1]),
                np.add.reduceat(np.where((symbols > 0) & (symbols <= ENDINGS), -weights[endings], 0.0), offsets[:-1]),
                forward(hmm, symbols, offsets) / np.log(10),
            ] if len(batch) else [np.zeros(0, dtype=t) for t in (int, int, float, float, float)]
            lists = pa.ListArray.from_arrays(np.searchsorted(rare, offsets).astype(np.int32), tokens[rare])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums), lists],
                names=["doc_id", *(field.split()[0] for field in fields.split(", "))],
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = columns.mapInArrow(measure, f"doc_id long, {fields}")
    parts = measured.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word")
    found = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more, logs = (F.coalesce(name, F.lit(0)) for name in ("more", "logs"))
    return parts.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(totals.n + totals.v + 1))).alias("base_score"),
        (F.col("score") + F.col("shared") + logs).alias("score"),
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model of those outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(docs, docs.where(~fold))
    return scored.select("doc_id", fold.alias("held_out"), *scored.columns[1:])
