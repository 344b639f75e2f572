"""Token stores against the tokeniser itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import struct
import uuid

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from spokewise.llm import token_store
from spokewise.session import fresh_work_dir

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", "  \n", "It's 12½ ÅNGSTRÖM'S", "a<|endoftext|>b", "İΣΑΣ ß́\x85x\x1cy", "y" * 9000, "same", "same", "word " * 5000]


@pytest.fixture(scope="module")
def model() -> str:
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def frame(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents in descending order, with columns whose names the store uses itself."""
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, file string, start int")


def stored(spark: SparkSession, docs: DataFrame, model: str) -> tuple[DataFrame, str]:
    folder = fresh_work_dir(spark, "store-test")
    token_store.write_store(docs, model, folder)
    return token_store.read_index(spark, folder), folder


def test_words_encode_like_whole_texts(model: str) -> None:
    library, words = Tokenizer.from_str(model), token_store.WordEncoder(model, "<u4")
    drawn = random.Random(1)
    letters = "aAbB'sSdDmM 'llvereİıſßÅéÉ0123½² \x85\x1ć.,\n\t-–東Σσς"
    texts = ["".join(drawn.choices(letters, k=14)) + drawn.choice(["", "<|endoftext|>x"]) for _ in range(3000)]
    texts += [f"a{chr(code)}b {chr(code)}" for code in range(1, 0x3000)]
    for text in texts:
        ids = words.encode(text.encode())
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode(text, add_special_tokens=False).ids


def test_reads_back_what_it_wrote(spark: SparkSession, model: str) -> None:
    drawn = random.Random(2)
    texts = ODD + ["".join(drawn.choices("etaoin shrdlu", k=300)) for _ in range(200)]
    index, folder = stored(spark, frame(spark, texts), model)
    rows = sorted(token_store.read_documents(index, folder, token_store.id_kind(model)).collect())
    library, start = Tokenizer.from_str(model), 0
    by_id = {row.doc_id: row for row in rows}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        row = by_id[i]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    # One document can be read without the others, and short ones cost little thanks to the dictionary.
    one = token_store.read_documents(index.where("doc_id = 3"), folder, token_store.id_kind(model)).collect()
    assert [bytes(r.ids) for r in one] == [bytes(by_id[3].ids)]
    assert sum(r["size"] for r in rows[20:]) < sum(2 * r.n_tokens for r in rows[20:])


def test_a_wrong_dictionary_is_refused(spark: SparkSession, model: str) -> None:
    index, folder = stored(spark, frame(spark, ODD), model)
    other = index.withColumn("dictionary", token_store.F.lit(uuid.uuid4().hex))
    with pytest.raises(Exception, match="dictionary is not the one"):
        token_store.read_documents(other, folder, token_store.id_kind(model)).collect()


def test_small_and_empty_tables(spark: SparkSession, model: str) -> None:
    index, folder = stored(spark, frame(spark, ODD).limit(0), model)
    assert token_store.read_documents(index, folder, "<u2").count() == 0
    twice = frame(spark, [None]).union(frame(spark, ["same"])).selectExpr("nullif(doc_id, 0) as doc_id", "text")
    index, folder = stored(spark, twice, model)
    rows = token_store.read_documents(index, folder, "<u2").collect()
    assert sorted(r.n_tokens for r in rows) == [1, 2] and {r.doc_id for r in rows} == {None}


def test_other_vocabularies_are_refused() -> None:
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_store.id_kind(file.read())
