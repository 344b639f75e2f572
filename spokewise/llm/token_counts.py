"""Token counts of whole texts under a byte-level BPE vocabulary, without any shuffle.

Such a tokeniser first splits a text into pre-tokens (words with their leading space, digits,
punctuation) and encodes each by itself, so a text's token count is the sum of its pre-tokens'
counts. Two tiers supply these: a table of frequent pre-tokens, made once from the vocabulary
and broadcast (its size is bounded by the vocabulary's), and per worker a bounded cache of what
the tokeniser says about the others. The counts equal the tokeniser's own for any text.

Null texts count as empty: no bytes, no tokens. Repeated rows are counted each on its own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split a text.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens that a worker remembers beside the broadcast ones before it starts afresh.
CACHE_SIZE = 500_000
TOKEN_LIMIT = 512


class TokenLengths(dict):
    """Tokens of each pre-token: the frequent ones from the start, others when first met."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.tokenizer = tokenizer
        self.frequent = frequent

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= len(self.frequent) + CACHE_SIZE:
            self.clear()
            self.update(self.frequent)
        count = len(self.tokenizer.encode(pre_token, add_special_tokens=False))
        self[pre_token] = count
        return count


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Lengths of the vocabulary's entries as pre-tokens, also capitalised and after a space.

    A BPE vocabulary holds the most frequent strings of its training text; their common
    spellings are the frequent pre-tokens, at most four for each entry.
    """
    entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])
    words = {entry.strip(" ") for entry in entries}
    spelled = {s for w in words for s in (w, f" {w}", w.capitalize(), f" {w.capitalize()}")}
    whole = regex.compile(PRE_TOKENS)
    special = set(added_tokens(tokenizer))
    texts = sorted(s for s in spelled if whole.fullmatch(s) and s not in special)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return dict(zip(texts, map(len, encoded), strict=True))


def added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Strings that the tokeniser takes as one token wherever a text holds them."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _check_layout(model: str) -> None:
    spec = json.loads(model)
    split = spec["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True)
    if not plain or split.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError("the vocabulary must be byte-level BPE without prefix space or normaliser")


def count_tokens(
    docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Per document its UTF-8 bytes, tokens, and whether they exceed `limit`.

    `model` is the text of a tokenizers JSON file.
    """
    _check_layout(model)
    tokenizer = Tokenizer.from_str(model)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lengths(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tokenizer.from_str(model)
        lengths = TokenLengths(own, shared.value)
        split = regex.compile(PRE_TOKENS).findall
        special = added_tokens(own)
        parts = regex.compile("|".join(map(regex.escape, special)) or r"(?!)").split
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column(1):
                content = value.as_py() or ""
                pieces = parts(content) if any(s in content for s in special) else [content]
                counts.append(len(pieces) - 1 + sum(sum(map(lengths.__getitem__, split(p))) for p in pieces))
                sizes.append(len(content.encode()))
            arrays = [pa.array(values, type=pa.int64()) for values in (sizes, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *arrays], names=["doc_id", "n_bytes", "n_tokens"]
            )

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counted = columns.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts of every document; `folder` holds the vocabulary, by default TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        model = file.read()
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
