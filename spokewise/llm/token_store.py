"""Token ids of whole documents in compact files, each document readable by itself.

Short documents compress badly alone, as each has to spell out what they all have in common. So
all share one zstandard dictionary, trained on serialised ids of a sample, and each document is a
frame of its own, compressed with it.

A store is a folder:

- `dictionary`: the shared dictionary. Its SHA-256 stands in every row of the index.
- `shards/`: files of frames in ascending order of document id, numbered by their place.
- `index/`: a Parquet table with a row for each document: its id, the hash of the dictionary, the
  shard's number and file, where in the file its frame begins, how long it is, how many ids it has,
  and how many the shard's earlier documents have.

A task that is lost or tried again leaves a file that no row names. Every document ends with
END_ID. Null and empty texts hold that id alone. Repeated rows and ids are stored each on its own,
null ids first; an empty table gives an empty index.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokewise.llm.memory import Remembered
from spokewise.llm.words import text_bytes
from spokewise.session import fresh_work_dir

END_ID = 2
#: Documents whose ids train the dictionary, and the bytes that each may give to it.
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 8192
DICTIONARY_BYTES = 65_536
LEVEL = 3
#: Words in each generation of a worker's memory.
CACHE_SIZE = 500_000
#: Characters below this one look the same to every version of Unicode.
SETTLED = "ɐ"

INDEX_SCHEMA = (
    "doc_id long, dictionary string, shard int, file string, offset long, size long, "
    "n_tokens long, tokens_before long"
)


def _byte_letters() -> dict[int, str]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [value for value in range(256) if value not in plain]
    return {**{v: chr(v) for v in plain}, **{v: chr(256 + i) for i, v in enumerate(others)}}


class WordEncoder(Remembered):
    """Serialised ids of words, by the word's bytes.

    For a vocabulary that drops white space, a text's ids are those of its words in a row. The
    library merges each word. Words of common letters are lower-cased and split here, which takes
    most of the library's time; it gets the others whole.
    """

    def __init__(self, model: str, kind: str) -> None:
        super().__init__(CACHE_SIZE)
        self.tokenizer = Tokenizer.from_str(model)
        self.merge = self.tokenizer.model.tokenize
        split = json.loads(model)["pre_tokenizer"]["pretokenizers"][0]
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        added = [regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = regex.compile("|".join([f"[{SETTLED}-\U0010ffff]", *added])).search
        most = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.packed = [np.array([i], dtype=kind).tobytes() for i in range(most + 1)]

    def make(self, key: bytes) -> bytes:
        word = key.decode()
        if self.unusual(word):
            return b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        plain = word.lower()
        parts = [plain] if plain.isalpha() else self.parts(plain)
        if parts != [word]:
            return b"".join([self[part.encode()] for part in parts])
        spelled = word if word.isalpha() and word.isascii() else key.decode("latin-1").translate(self.letters)
        return b"".join([self.packed[token.id] for token in self.merge(spelled)])

    def encode(self, text: bytes) -> bytes:
        """Serialised ids of a text, without the end."""
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_encoder(model: str, kind: str) -> WordEncoder:
    """The encoder that all tasks of a worker share, with the words that it has met."""
    return WordEncoder(model, kind)


def id_kind(model: str) -> str:
    """Unsigned little-endian integers wide enough for all ids, for a vocabulary of words.

    Refuses vocabularies whose tokens may cross white space, as words are encoded one by one.
    """
    spec = json.loads(model)
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    normal = (spec["normalizer"] or {}).get("normalizers") or []
    drops = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
    plain = [step["type"] for step in normal] == ["NFC", "Replace", "Lowercase"]
    if not (drops and plain and [step["type"] for step in steps[1:]] == ["ByteLevel"]):
        raise ValueError("the vocabulary must lower-case texts, drop white space and be byte-level")
    most = max(Tokenizer.from_str(model).get_vocab_size(), END_ID + 1)
    return "<u2" if most <= 1 << 16 else "<u4"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _texts(column: pa.Array) -> Iterator[bytes]:
    data, offsets = text_bytes(column)
    raw = data.tobytes()
    return (raw[a:b] for a, b in itertools.pairwise(offsets.tolist()))


def train_dictionary(docs: DataFrame, model: str, kind: str) -> bytes:
    """A dictionary from the ids of SAMPLE_DOCUMENTS documents, those with the lowest hashes of ids.

    Of a longer document only SAMPLE_BYTES train it, so what reaches the driver is bounded. What a
    document holds afterwards does not depend on the dictionary.
    """
    hashed = docs.withColumn("key", F.xxhash64("doc_id"))
    keys = [row.key for row in hashed.select("key").orderBy("key").limit(SAMPLE_DOCUMENTS).collect()]
    if not keys:
        return b""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(model, kind)
        for batch in batches:
            samples = [words.encode(text)[:SAMPLE_BYTES] for text in _texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(samples, type=pa.binary())], names=["ids"])

    chosen = hashed.where(F.col("key") <= keys[-1]).select("text").mapInArrow(encode, "ids binary")
    samples = sorted(row.ids for row in chosen.limit(2 * SAMPLE_DOCUMENTS).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(s) for s in samples]).as_bytes()
    except zstandard.ZstdError:
        # Too few or too short samples to train on serve as they are.
        return b"".join(map(bytes, samples))[-DICTIONARY_BYTES:]


def write_store(docs: DataFrame, model: str, folder: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every document and writes a store to `folder`, which all executors must share.

    `model` is the text of a tokenizers JSON file.
    """
    kind = id_kind(model)
    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    dictionary = train_dictionary(columns, model, kind)
    name = hashlib.sha256(dictionary).hexdigest()
    system, root = _open(folder)
    system.create_dir(f"{root}/shards")
    with system.open_output_stream(f"{root}/dictionary") as file:
        file.write(dictionary)
    end = np.array([END_ID], dtype=kind).tobytes()
    width = len(end)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(model, kind)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        shard = TaskContext.get().partitionId()
        file_name = f"{shard:08d}-{uuid.uuid4().hex}"
        shards, place = _open(folder)
        offset = before = 0
        with shards.open_output_stream(f"{place}/shards/{file_name}") as file:
            for batch in batches:
                rows = []
                for text in _texts(batch.column(1)):
                    ids = words.encode(text) + end
                    frame = compressor.compress(ids)
                    file.write(frame)
                    count = len(ids) // width
                    rows.append((name, shard, file_name, offset, len(frame), count, before))
                    offset, before = offset + len(frame), before + count
                kinds = [pa.string(), pa.int32(), pa.string(), *[pa.int64()] * 4]
                values = list(zip(*rows, strict=True)) or [[]] * len(kinds)
                arrays = [pa.array(v, type=k) for v, k in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
    ordered = columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with `start`, the ids of all documents before each one."""
    index = spark.read.parquet(f"{folder}/index")
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    # One row for each shard.
    placed = index.join(F.broadcast(starts), "shard")
    return placed.withColumn("start", F.col("first") + F.col("tokens_before")).drop("first")


def read_documents(index: DataFrame, folder: str, kind: str) -> DataFrame:
    """Adds `ids`, serialised as unsigned 32-bit integers, to rows of the index.

    Any part of the index will do: only the frames that its rows name are read.
    """
    names = index.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        with system.open_input_file(f"{root}/dictionary") as file:
            dictionary = file.read()
        name = hashlib.sha256(dictionary).hexdigest()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompressor = zstandard.ZstdDecompressor(dict_data=shared)
        opened, shard = None, None
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("dictionary", "file", "offset", "size")]
            for written_with, file_name, offset, size in zip(*columns, strict=True):
                if written_with != name:
                    raise ValueError(f"the store's dictionary is not the one that {file_name} was written with")
                if file_name != opened:
                    if shard is not None:
                        shard.close()
                    opened, shard = file_name, system.open_input_file(f"{root}/shards/{file_name}")
                ids = np.frombuffer(decompressor.decompress(shard.read_at(size, offset)), dtype=kind)
                found.append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, type=pa.binary())], names=[*names, "ids"])
        if shard is not None:
            shard.close()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids binary")


def token_store_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Writes all documents to a new store and tells what it holds of each.

    `folder` holds the vocabulary, by default TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    store = fresh_work_dir(spark, "token-store")
    write_store(spark.read.parquet(f"{data_dir}/documents.parquet"), model, store)
    held = read_documents(read_index(spark, store), store, id_kind(model))
    return held.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
