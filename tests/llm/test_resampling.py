"""Importance resampling against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession

from spokewise.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(65, 91)}
ODD = [None, "", " \n ", "a", "Same words HERE", "same words here", "x" * 70_000, "é日本\x85\xa0Ünï 9-9 {z}", "a " * 3000]


def features(text: str | None, runs: int, buckets: int) -> list[int]:
    words = WORD.findall((text or "").translate(LOWER))
    spelled = [" ".join(words[i : i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(feature.encode()) % buckets for feature in spelled]


def frame(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with columns whose names the operator uses itself."""
    rows = [(i, text, "x", 1, 2.0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, rank int, score double")


@pytest.mark.parametrize("runs", [1, 3])
def test_equals_counting_every_feature(spark: SparkSession, monkeypatch: pytest.MonkeyPatch, runs: int) -> None:
    drawn = random.Random(runs)
    words = ["".join(drawn.choices("abcdeé", k=drawn.randint(1, 6))) for _ in range(90)]
    texts = ODD + [" ".join(drawn.choices(words, k=drawn.randint(5, 60))) for _ in range(60)]
    target = [None, *(" ".join(drawn.choices(words[:20], k=30)) for _ in range(8))]
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 500)
    result = resampling.resample(frame(spark, texts), frame(spark, target), 25, 10, runs, buckets=97, seed="s")
    got = {r.row.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in result.collect()}

    held = [features(text, runs, 97) for text in texts]
    own, wanted = (Counter(b for f in group for b in f) for group in (held, [features(t, runs, 97) for t in target]))
    ratio = [
        (wanted[b] + 1) * (own.total() + 97) / ((own[b] + 1) * (wanted.total() + 97)) for b in range(97)
    ]
    expected = []
    for i, buckets in enumerate(held):
        uniform = (int(hashlib.sha256(f"s:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(math.floor(1000 * math.log(ratio[b])) for b in buckets)
        expected.append([len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None])
    fit = [i for i, text in enumerate(texts) if len(features(text, 1, 97)) >= 10]
    for rank, i in enumerate(sorted(fit, key=lambda i: (-expected[i][2], i))[: len(fit) // 4], start=1):
        expected[i][3] = rank
    assert got == {i: tuple(values) for i, values in enumerate(expected)}


def test_draws_what_resembles_the_target(spark: SparkSession) -> None:
    drawn = random.Random(5)
    kinds = [[f"{letter}{i}" for i in range(50)] for letter in "pq"]
    texts = [" ".join(drawn.choices(kinds[i % 10 == 0], k=40)) for i in range(200)]
    target = frame(spark, [" ".join(drawn.choices(kinds[1], k=40)) for _ in range(20)])
    result = resampling.resample(frame(spark, texts), target).where("rank is not null")
    assert sorted(r.row.doc_id for r in result.collect()) == list(range(0, 200, 10))


def test_empty_tables_and_missing_ids(spark: SparkSession) -> None:
    docs, nothing = frame(spark, ["one two three"]), frame(spark, []).limit(0)
    assert resampling.resample(nothing, docs).count() == 0
    alone = resampling.resample(docs, nothing, percent=100, min_words=1).first()
    assert (alone.n_features, alone["rank"], alone.row.text) == (3, 1, "one two three")
    nameless = docs.selectExpr("cast(null as long) as doc_id", "text").union(docs.select("doc_id", "text"))
    ranks = resampling.resample(nameless, docs, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in ranks) == [1, 2]
