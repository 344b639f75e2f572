"""Toxicity: significant passages of a text, found by maximum-scoring segment search.

A token's score is its log-odds between toxic and clean labelled texts, smoothed by a Dirichlet
prior in proportion to how common the token is overall. A word without clear evidence of its own
takes that of its beginning, so inflected forms count like their stem; all others pull a little
towards clean. One linear scan finds every passage whose total cannot be raised by growing or
shrinking it. By extreme-value statistics a chance passage of score s occurs about
K * words * exp(-lambda * s) times in a clean text; the surprise of all passages that are rarer
than once per text is summed up and turned into a probability on labelled texts.

The model learns from a bounded sample of labelled texts (`sample` of each label, smallest
hashes first), one of each group of near copies, and every whole text is scored. Null texts count as empty and score as texts
without any toxic passage. Labels for missing documents and null labels are ignored; without
any labels every text scores below one half.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.words import hash_words

#: Labelled texts of each label that the model learns from, at most.
SAMPLE = 20_000
#: Scored tokens and beginnings that the model keeps, at most; the clearest evidence first.
MODEL_SIZE = 50_000
#: Log-odds count as evidence by as much as stays of them after so many standard errors,
#: and only from CLEAR on: slight differences in topic or language are no evidence.
ERRORS = 2.0
CLEAR = 1.5
#: Weight of the prior, as a share of all counted tokens.
PRIOR_SHARE = 0.1
#: Score of a token without evidence.
PLAIN = -0.25
#: Lengths of the word beginnings that stand in for rare words, longest first.
STEMS = (6, 5, 4)
MAX_SURPRISE = 60.0
FLUSH = 400_000

_words = re.compile(r"\w+").findall


def features(word: str) -> list[str]:
    """The word and its beginnings, from the most to the least specific."""
    return [word, *(f"{word[:size]}*" for size in STEMS if len(word) >= size)]


class TokenScores(dict):
    """Score of each word by the most specific feature with evidence; a bounded cache."""

    def __init__(self, evidence: dict[str, float]) -> None:
        super().__init__()
        self.evidence = evidence

    def __missing__(self, word: str) -> float:
        if len(self) >= FLUSH:
            self.clear()
        known = (self.evidence[f] for f in features(word) if f in self.evidence)
        score = self[word] = next(known, PLAIN)
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (begin, end, score), in linear time.

    Each open segment keeps the totals before and after it and a link to the nearest earlier one
    with a smaller total before, so that no segment is looked at twice in vain.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        begin, end, low, high = i, i + 1, float(totals[i]), float(totals[i + 1])
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= low:
                link = found[link][4]
            if link < 0 or found[link][3] >= high:
                found.append((begin, end, low, high, link))
                break
            begin, _, low, _, earlier = found[link]
            del found[link:]
            link = earlier
    return [(begin, end, high - low) for begin, end, low, high, _ in found]


class Model(NamedTuple):
    """Evidence by feature, the extreme-value parameters, and the final logistic curve."""

    evidence: dict[str, float]
    decay: float
    rate: float
    base: float
    slope: float

    def surprise(self, scores: np.ndarray) -> float:
        """Sum over passages of -ln(expected number of such chance passages), where positive."""
        if not len(scores):
            return 0.0
        allowance = math.log(max(self.rate * len(scores), 1e-9))
        each = (self.decay * score - allowance for _, _, score in maximal_segments(scores))
        return min(MAX_SURPRISE, sum(x for x in each if x > 0))

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-(self.base + self.slope * surprise)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The three smallest word hashes of each text, which its near copies mostly share."""
    for batch in batches:
        words = hash_words(batch.column("text"), lower=True)
        parts = [words.hashes[a:b] for a, b in zip(words.offsets, words.offsets[1:], strict=False)]
        keys = [np.unique(part)[:3].tobytes() for part in parts]
        columns = [batch.column("doc_id"), batch.column("toxic"), pa.array(keys, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "toxic", "key"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold a feature, added up as far as memory allows."""
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        clean, toxic = ([c[name] for name in names] for c in counts)
        for count in counts:
            count.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())],
            names=["feature", "clean", "toxic"],
        )

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1), strict=True):
            words = set(_words((text.as_py() or "").lower()))
            counts[label.as_py()].update({f for word in words for f in features(word)})
            if len(counts[0]) + len(counts[1]) > FLUSH:
                yield flush()
    yield flush()


def _evidence(labelled: DataFrame) -> dict[str, float]:
    """Clear log-odds by feature: at most MODEL_SIZE of them reach the driver."""
    counted = labelled.mapInArrow(_count_features, "feature string, clean long, toxic long")
    summed = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counted.agg(F.sum("clean"), F.sum("toxic")).first()
    n_clean, n_toxic = (float(x or 0) for x in totals)
    if not n_clean or not n_toxic:
        return {}
    both = F.col("clean") + F.col("toxic")

    def log_odds(count: str, total: float) -> tuple[Column, Column]:
        smooth = F.col(count) + both * PRIOR_SHARE
        return F.log(smooth / (total + (n_clean + n_toxic) * PRIOR_SHARE - smooth)), 1 / smooth

    (toxic, spread), (clean, other) = log_odds("toxic", n_toxic), log_odds("clean", n_clean)
    odds, error = toxic - clean, F.sqrt(spread + other)
    score = F.signum(odds) * (F.abs(odds) - ERRORS * error)
    clear = summed.select("feature", both.alias("n"), score.alias("score")).where(
        (F.abs(odds) - ERRORS * error) >= CLEAR
    )
    top = clear.orderBy(F.desc(F.abs("score") * F.sqrt("n")), "feature").limit(MODEL_SIZE)
    return {row.feature: row.score for row in top.select("feature", "score").collect()}


def _tail(histogram: dict[float, int]) -> tuple[float, float]:
    """Decay and rate of chance passages from how often clean tokens have each score."""
    scores = np.array([*histogram, 1.0])
    shares = np.array([*histogram.values(), 1.0])
    shares /= shares.sum()
    low, high = 1e-6, 50.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (shares * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return low, float(shares[scores > 0].sum())


def _logistic(surprise: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic curve through labelled surprises by Newton's method, slightly regularised."""
    design = np.stack([np.ones_like(surprise), surprise], axis=1)
    curve = np.array([-1.0, 0.1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (weight * (toxic - p)) - 0.1 * (curve - [-1.0, 0.1])
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve = curve + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(curve[0]), max(0.0, float(curve[1]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learns from `docs` (doc_id, text) and `labels` (doc_id, toxic)."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    parts = [
        known.where(F.col("toxic") == value)
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
        for value in (0, 1)
    ]
    chosen = F.broadcast(parts[0].union(parts[1]))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = texts.join(chosen, "doc_id").mapInArrow(_signatures, "doc_id long, toxic int, key binary")
    first = signed.groupBy("key", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")
    distinct = docs.sparkSession.createDataFrame(first.collect(), first.schema)
    labelled = texts.join(F.broadcast(distinct), "doc_id").select("text", "toxic")
    evidence = _evidence(labelled)

    def score_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, histogram = TokenScores(evidence), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                if not label.as_py():
                    words = _words((text.as_py() or "").lower())
                    histogram.update(round(table[word], 1) for word in words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(histogram), pa.float64()), pa.array(list(histogram.values()), pa.int64())],
            names=["score", "n"],
        )

    scores = labelled.mapInArrow(score_tokens, "score double, n long").groupBy("score")
    decay, rate = _tail({row.score: row.n for row in scores.agg(F.sum("n").alias("n")).collect()})
    draft = Model(evidence, decay, rate, 0.0, 0.0)
    bins = _score(labelled.withColumnRenamed("toxic", "doc_id"), draft)
    table = bins.groupBy(F.round("surprise", 1).alias("x"), F.col("doc_id").alias("y")).count().collect()
    columns = [np.array([row[i] for row in table], dtype=float) for i in range(3)]
    return draft._replace(**dict(zip(("base", "slope"), _logistic(*columns), strict=True)))


def _score(docs: DataFrame, model: Model) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenScores(model.evidence)
        for batch in batches:
            surprises = []
            for text in batch.column(1):
                words = _words((text.as_py() or "").lower())
                scores = np.fromiter(map(table.__getitem__, words), dtype=np.float64)
                surprises.append(model.surprise(scores))
            probabilities = [model.probability(x) for x in surprises]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(surprises, pa.float64()), pa.array(probabilities, pa.float64())],
                names=["doc_id", "surprise", "score"],
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(score, "doc_id long, surprise double, score double")


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: surprise of its passages, probability of being toxic, and the decision."""
    return _score(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that no model learns from, by its id's checksum."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == fold


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(docs, fit(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "surprise")
