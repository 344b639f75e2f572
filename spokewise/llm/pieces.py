"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer is compiled from the model. Its normaliser turns each space into a visible mark and
puts one more before the text. Its arcs read a piece's characters and write the piece, and where no
piece has a character, they write the bytes of its UTF-8 form. An automaton over all pieces composes
it with a word: it names every arc of the word's lattice. The shortest path in the tropical semiring
is the encoding.

A BPE model prefers early merges instead of summing scores, so the weights stand between arcs: zero
if merging the joint text of two pieces gives back that very pair, else infinite. A sequence is a
text's BPE encoding exactly if all its neighbours fit, and only one sequence does. So at each
position one arc of finite cost remains, and (min, +) keeps that one. Pieces hold the mark only at
their start and never join letters with, say, punctuation. So a text falls apart into short runs, and
workers remember the paths of these.

Null texts encode like empty ones, to no pieces. Repeated rows are encoded each on its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from spokewise.llm.memory import Remembered
from spokewise.llm.rows import in_parts

MARK = "▁"
#: Parts of texts, and pairs of pieces, in each generation of a worker's memory. Pairs take longer to
#: work out, and every new part asks for several.
CACHE_SIZE = 200_000
PAIR_CACHE_SIZE = 300_000
#: Pieces are fewer than this, so that a pair of them fits into one number.
MOST_PIECES = 1 << 20


@dataclass
class Lexicon:
    """What a model file holds for the search.

    `order` says when a piece is merged and `halves` from which two, both by id; characters have
    order -1. `joins` has the piece that each mergeable pair gives.
    """

    arcs: dict[str, int]
    order: list[int]
    halves: list[tuple[int, int]]
    joins: dict[int, int]
    byte_ids: list[int]
    texts: list[bytes]

    @cached_property
    def transducer(self) -> Transducer:
        """The one that all tasks of a worker share, with the words that it has met."""
        return Transducer(self)


def _merge(text: str, ranks: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """The text's pieces after joining the earliest, leftmost neighbours to the end, and the last two joined."""
    parts, halves = list(text), None
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, MOST_PIECES), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == MOST_PIECES:
            break
        halves = parts[at], parts[at + 1]
        parts[at : at + 2] = ["".join(halves)]
    return parts, halves


def read_lexicon(path: str) -> Lexicon:
    """Compiles a BPE model with byte fallback and a normaliser that keeps all characters."""
    model = model_format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    spec, kinds = model.normalizer_spec, model_format.ModelProto.SentencePiece
    if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
        raise ValueError("the model must be BPE with byte fallback")
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
        raise ValueError("the model's normaliser must keep all characters and add a leading mark")
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    if any(MARK in piece.lstrip(MARK) for piece in normal):
        raise ValueError("a piece may hold marks only at its start")
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
    texts = [p.piece.replace(MARK, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
    for value, i in enumerate(byte_ids):
        texts[i] = bytes([value])
    # One more id, which no text holds, stands for the start.
    texts.append(b"")

    longer = sorted((p for p in normal if len(p) > 1), key=lambda piece: -model.pieces[normal[piece]].score)
    ranks = {piece: rank for rank, piece in enumerate(longer)}
    order, halves, joins, arcs = [-1] * len(texts), [(-1, -1)] * len(texts), {}, dict(normal)
    for piece, rank in ranks.items():
        parts, last = _merge(piece, ranks)
        i = normal[piece]
        if len(parts) > 1:
            # Merging never gives this piece.
            del arcs[piece]
            continue
        order[i], halves[i] = rank, (normal.get(last[0], -1), normal.get(last[1], -1))
        for cut in range(1, len(piece)):
            left, right = normal.get(piece[:cut]), normal.get(piece[cut:])
            if left is not None and right is not None:
                joins[left * MOST_PIECES + right] = rank
    return Lexicon(arcs, order, halves, joins, byte_ids, texts)


def character_groups(pieces: Iterable[str]) -> list[str]:
    """Characters that pieces join, directly or through others: none holds two of different groups.

    Marks, which stand before all kinds of characters, and characters that stand alone are left out.
    """
    groups: dict[str, set[str]] = {}
    for characters in (set(piece.lstrip(MARK)) for piece in pieces):
        if characters and not characters <= groups.get(next(iter(characters)), set()):
            joined = characters.union(*(groups.get(character, set()) for character in characters))
            groups.update(dict.fromkeys(joined, joined))
    return sorted({"".join(sorted(group)) for group in groups.values() if len(group) > 1})


class PairWeights(Remembered):
    """Whether two pieces may be neighbours, by left * MOST_PIECES + right.

    Goes back from the finished pair, undoing the later of the merges next to the boundary. If the
    two parts that then meet could have been merged before that one, the pair would not have come about.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        super().__init__(PAIR_CACHE_SIZE)
        self.rules = lexicon.order, lexicon.halves, lexicon.joins

    def make(self, key: int) -> bool:
        order, halves, joins = self.rules
        left, right = divmod(key, MOST_PIECES)
        limit = MOST_PIECES
        while True:
            if joins.get(left * MOST_PIECES + right, MOST_PIECES) < limit:
                return False
            if order[left] > order[right]:
                limit, left = order[left], halves[left][1]
            elif order[right] >= 0:
                # Of equal merges the one further left comes first, here that across the boundary.
                limit, right = order[right] + 1, halves[right][0]
            else:
                return True


class Transducer(Remembered):
    """Shortest paths of runs: the serialised ids of their pieces, by the run with spaces for marks.

    A run has characters of one group after any marks. No piece crosses its ends, so the path of a
    text is that of its runs, and these come back more often than words with all that is stuck to them.

    It keeps no reference to the lexicon, which holds it: a cycle would outlive the broadcast in the
    worker's memory and stand beside what the next stage needs.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        super().__init__(CACHE_SIZE)
        self.texts, self.byte_ids = lexicon.texts, lexicon.byte_ids
        self.fits = PairWeights(lexicon)
        self.start = (len(lexicon.texts) - 1) * MOST_PIECES
        self.lattice = Automaton()
        for piece, i in lexicon.arcs.items():
            self.lattice.add_word(piece, (len(piece), i))
        self.lattice.make_automaton()
        alphabet = "".join(re.escape(piece) for piece in lexicon.arcs if len(piece) == 1)
        self.fallback = re.compile(f"([^{alphabet}])")
        runs = "".join(f"[{re.escape(''.join(group))}]+|" for group in character_groups(lexicon.arcs))
        self.runs = re.compile(f"[ {MARK}]*(?:{runs}.)", re.DOTALL)
        self.packed = [np.array([i], dtype=np.int32).tobytes() for i in range(len(lexicon.texts))]
        #: Runs that do not decode to themselves.
        self.lost: set[str] = set()

    def shortest_path(self, text: str) -> list[int]:
        """Relaxes the arcs of the text's lattice in order of their ends, and goes back along the best."""
        fits = self.fits
        # What stands before the text fits everything. Each position is reached, as characters are pieces.
        best: list[int] = [self.start] * (len(text) + 1)
        sizes = [0] * (len(text) + 1)
        for last, (size, piece) in self.lattice.iter(text):
            if fits[best[last + 1 - size] + piece]:
                best[last + 1], sizes[last + 1] = piece * MOST_PIECES, size
        path, end = [], len(text)
        while end:
            path.append(best[end] // MOST_PIECES)
            end -= sizes[end]
        return path[::-1]

    def make(self, key: str) -> bytes:
        ids: list[int] = []
        for part, text in enumerate(self.fallback.split(key.replace(" ", MARK))):
            # Every second part is a character that no piece has.
            ids += [self.byte_ids[value] for value in text.encode()] if part % 2 else self.shortest_path(text)
        if b"".join([self.texts[i] for i in ids]) != key.replace(MARK, " ").encode():
            self.lost.add(key)
        return b"".join([self.packed[i] for i in ids])

    def encode(self, text: str) -> tuple[np.ndarray, bool]:
        """Ids of a text's pieces, and whether they decode to the very text."""
        if not text:
            return np.zeros(0, dtype=np.int32), True
        runs = self.runs.findall(" " + text)
        ids = np.frombuffer(b"".join(map(self.__getitem__, runs)), dtype=np.int32)
        return ids, MARK not in text and (not self.lost or self.lost.isdisjoint(runs))


def decode_ids(lexicon: Lexicon, ids: list[int]) -> str:
    """The text that a sequence of pieces spells, without the leading mark."""
    spelled = b"".join(map(lexicon.texts.__getitem__, ids))
    return spelled.removeprefix(b" ").decode(errors="replace")


def _column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [*batch.schema.names, name]
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=names)


def encode_documents(
    docs: DataFrame, lexicon: Lexicon, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document its text, the ids of its pieces, and whether they decode to the very text.

    Only a text that holds the mark itself does not come back whole, as the mark decodes to a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = shared.value.transducer
        for batch in in_parts(batches, 1):
            encoded = [transducer.encode(value.as_py() or "") for value in batch.column(1)]
            paths = [ids for ids, _ in encoded]
            offsets = np.cumsum([0, *map(len, paths)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, dtype=np.int32), *paths])
            whole = pa.array([whole for _, whole in encoded], type=pa.bool_())
            yield _column(_column(batch, "ids", pa.ListArray.from_arrays(offsets, values)), "round_trip", whole)

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return columns.mapInArrow(encode, "doc_id long, text string, ids array<int>, round_trip boolean")


def decode_documents(encoded: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds `decoded`, the text that the pieces in `ids` spell."""
    shared = encoded.sparkSession.sparkContext.broadcast(lexicon)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("ids")
            texts = [decode_ids(shared.value, row.values.tolist() if row.is_valid else []) for row in rows]
            yield _column(batch, "decoded", pa.array(texts, type=pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")


def piece_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document's pieces, their number, and whether they decode to the very text.

    `folder` holds the model, by default TOKENIZER_DIR.
    """
    lexicon = read_lexicon(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), lexicon)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "round_trip")
