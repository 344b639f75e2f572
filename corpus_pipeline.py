"""Prepares a training corpus: filters, deduplicates, decontaminates, masks and tokenises it.

Each stage takes the documents that the one before has kept and returns its own, with the same
columns; the last one returns their tokens. `run` writes every stage's result to the session's
shared folder, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.compression import judge_quality
from spokewise.llm.leaks import mark_leaks
from spokewise.llm.ngram_join import LOOKUP_ROWS, join_ngrams
from spokewise.llm.pieces import encode_documents, read_lexicon
from spokewise.llm.secrets import mask_secrets
from spokewise.session import fresh_work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    ids = join_ngrams(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first"), F.count(F.lit(1)).alias("rows")
    )
    # Few documents leave and hardly any id repeats: with only those looked up, texts are not shuffled.
    marked = ids.where("not first or rows > 1").checkpoint()
    repeated = marked.where("first")
    if marked.count() <= LOOKUP_ROWS:
        marked, repeated = F.broadcast(marked), F.broadcast(repeated)
    single = docs.join(marked, docs["doc_id"].eqNullSafe(marked["id"]), "left_anti")
    again = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["id"]), "left_semi")
    return single.union(again.dropDuplicates(["doc_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    marked = mark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.where(F.size("leaks") == 0).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their length brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's text and tokens, by the model in the folder TOKENIZER_DIR."""
    lexicon = read_lexicon(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_documents(docs, lexicon)


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", keep_distinct),
    ("benchmark leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; returns the tokens of those kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
