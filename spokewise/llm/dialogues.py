"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's
turn, or nothing at all. Each turn may be kept, given the role of user or assistant, or deleted,
and empty turns of either role may be added. A conversation's audit names its edits in order by
their initials: D, I, K, R. Of the cheapest audits the least in ASCII order counts.

Costs come first, from the last turn back. The edits that lie on some cheapest path are then ranked
by the audits that start with them, first by one letter, then by two, four and so on, with a
pointer doubled each time to the edit that far ahead. The least-ranked first edit starts the least
audit, and the doubled pointers give all of it in as many steps as its length has binary digits.
The letters of an audit say which state each leads to, so every edit has one best successor. Long
conversations are ranked in blocks, each from the state in which the one before ended.

Turns go by number, those without one first, then by role and by a hash of role and text. A null
role is an empty role and a null text an empty text, which is blank. Repeated rows are duplicates
of the first. Rows without a conversation's id form a conversation of their own. Whole texts are
compared by 64-bit hashes within their conversation.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETAG_COST, DELETE_COST, INSERT_COST, CUT_SHORT_COST = 1, 2, 5, 5
LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)
#: States: nothing yet, after a system, a user's, an assistant's turn.
INITIALS = " sua"
#: The state after an added or retagged turn: the only one that may follow.
FOLLOWING = (2, 2, 3, 2)
#: The state after keeping a turn with each initial, or -1 where it may not stand.
KEPT = ((-1, 1, 2, -1), (-1, -1, 2, -1), (-1, -1, -1, 3), (-1, -1, 2, -1))
ROLES = {2: "user", 3: "assistant"}
SOUND_PAIRS = {(1, 2), (2, 3), (3, 2)}
FINE, CUT_SHORT, UNWANTED = range(3)
#: Turns ranked together, and the longest conversation whose audit is remembered.
BLOCK_TURNS = 4096
SHORT = 64

PLAN_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
SPACES = " \t\n\x0b\x0c\r"


def cheapest_costs(turns: bytes) -> np.ndarray:
    """The least cost to the end from before each turn and in each state; the last row is the end.

    A turn is its initial's place in INITIALS times three, plus FINE, CUT_SHORT or UNWANTED.
    """
    after = (0, 2 * INSERT_COST, INSERT_COST, 0)
    costs = array("q", after[::-1])
    for turn in reversed(turns):
        initial, fault = divmod(turn, 3)
        least = []
        for state in range(4):
            best = DELETE_COST + after[state]
            if fault != UNWANTED:
                extra = CUT_SHORT_COST * fault
                best = min(best, extra + RETAG_COST + after[FOLLOWING[state]])
                if KEPT[state][initial] >= 0:
                    best = min(best, extra + after[KEPT[state][initial]])
            least.append(best)
        once = [FOLLOWING[state] for state in range(4)]
        after = tuple(
            min(least[s], INSERT_COST + least[once[s]], 2 * INSERT_COST + least[once[once[s]]]) for s in range(4)
        )
        costs.extend(after[::-1])
    return np.frombuffer(costs, dtype=np.int64)[::-1].reshape(-1, 4)


def rank_block(turns: np.ndarray, costs: np.ndarray, state: int, last: bool) -> tuple[bytes, int]:
    """The least of the cheapest audits of a block of turns from a state, and the state it ends in."""
    size = len(turns)
    row, old = np.divmod(np.arange(4 * (size + 1)), 4)
    initial, fault = np.divmod(np.append(turns, 0).astype(np.int64)[row], 3)
    kept, following = np.array(KEPT)[old, initial], np.array(FOLLOWING)[old]
    inside, wanted = row < size, fault != UNWANTED
    extra = CUT_SHORT_COST * fault
    # In the order of LETTERS: state after the edit, turns used up, cost, whether it is allowed.
    edits = (
        (old, 1, np.full(len(row), DELETE_COST), inside),
        (following, 0, np.full(len(row), INSERT_COST), inside | last),
        (kept, 1, extra, inside & wanted & (kept >= 0)),
        (following, 1, extra + RETAG_COST, inside & wanted),
    )
    heads = np.stack([np.minimum(row + used, size) * 4 + new for new, used, _, _ in edits], axis=1)
    flat = costs.reshape(-1)
    cheapest = np.stack(
        [allowed & (flat == price + flat[heads[:, k]]) for k, (_, _, price, allowed) in enumerate(edits)], axis=1
    )
    tail, letter = np.nonzero(cheapest)
    head, end = heads[tail, letter], len(tail)
    rank = np.append(letter + 1, 0)
    # Edits lie in order of their node and then of their letter: the first one of a node ranks least.
    first = np.searchsorted(tail, np.arange(len(row) + 1))
    leaves = first[:-1] < first[1:]
    jumps = [np.append(np.where(leaves[head], first[head], end), end)]
    while np.any(jumps[-1] != end):
        jump = jumps[-1]
        rank = np.unique(rank * (end + 5) + rank[jump], return_inverse=True)[1]
        jumps.append(jump[jump])
    begins = np.arange(first[state], first[state + 1])
    if not len(begins):
        return b"", state
    path = begins[[np.argmin(rank[begins])]]
    for jump in reversed(jumps):
        path = np.stack([path, jump[path]], axis=1).reshape(-1)
    path = path[path != end]
    return LETTERS[letter[path]].tobytes(), int(head[path[-1]] % 4)


def find_audit(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the least of a conversation's cheapest audits."""
    costs = cheapest_costs(turns)
    codes, state, parts = np.frombuffer(turns, dtype=np.uint8), 0, []
    for start in range(0, max(len(turns), 1), BLOCK_TURNS):
        finish = min(start + BLOCK_TURNS, len(turns))
        letters, state = rank_block(codes[start:finish], costs[start : finish + 1], state, finish == len(turns))
        parts.append(letters)
    return int(costs[0, 0]), b"".join(parts).decode()


_remembered = lru_cache(maxsize=100_000)(find_audit)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their conversations together and in order. A conversation is read as a stream."""
    order = [F.col("conv_id"), F.col("place"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("key")]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _read_turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    columns = turns.select(
        F.col("conv_id").cast("long"), F.lit(1).alias("place"), F.col("turn").cast("long"),
        role.alias("role"), text.alias("text"),
    )
    return columns.withColumn("key", F.xxhash64("role", "text"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _plan(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """One conversation's faults and audit, from a few bytes for each turn."""
    initials, marks, keys = bytearray(), bytearray(), array("q")
    numbers = first = last = None
    for _, turn, initial, mark, key in rows:
        initials.append(initial)
        marks.append(mark)
        keys.append(key)
        if turn is not None and turn != last:
            first = turn if first is None else first
            numbers, last = (numbers or 0) + 1, turn
    kinds, fault = np.frombuffer(initials, dtype=np.uint8), np.frombuffer(marks, dtype=np.uint8)
    repeated = np.ones(len(keys), dtype=bool)
    repeated[np.unique(np.frombuffer(keys, dtype=np.int64), return_index=True)[1]] = False
    blank = fault == UNWANTED
    repeated &= ~blank
    turns = (kinds * 3 + np.where(repeated, UNWANTED, fault)).astype(np.uint8).tobytes()
    cost, audit = (_remembered if len(turns) <= SHORT else find_audit)(turns)
    pairs = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16)
    gaps = 0 if last is None else last - first + 1 - numbers
    illegal = len(turns) - 1 - sum(int(pairs[a * 4 + b]) for a, b in SOUND_PAIRS)
    counts = (int(blank.sum()), int(repeated.sum()), int(((fault == CUT_SHORT) & ~repeated).sum()))
    return conv_id, gaps, *counts, illegal, cost, audit


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation its gaps in numbering, faults, illegal neighbours, and its audit and cost.

    `turns` has conv_id, turn, role and text. Texts do not leave the task that reads them.
    """
    initial = F.substring("role", 1, 1)
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(ending == "", UNWANTED).when(~ending.isin(".", "!", "?"), CUT_SHORT)
    marked = _read_turns(turns).select(
        "conv_id", "place", "turn", "role", "key",
        F.when(initial != " ", F.greatest(F.instr(F.lit(INITIALS), initial) - 1, F.lit(0))).otherwise(0).alias("initial"),
        fault.otherwise(FINE).alias("fault"),
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [pa.field("conv_id", pa.int64()), *(pa.field(n, pa.int64()) for n in names[1:-1])]
        conversations = groupby(_rows(batches), key=itemgetter(0))
        schema = pa.schema([*fields, pa.field("audit", pa.string())])
        yield from _batches((_plan(conv_id, rows) for conv_id, rows in conversations), schema)

    names = [part.split()[0] for part in PLAN_SCHEMA.split(", ")]
    narrow = _ordered(marked).select("conv_id", "turn", "initial", "fault", "key")
    return narrow.mapInArrow(plan, PLAN_SCHEMA)


def _edit(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that an audit leaves."""
    state = 0
    for letter in audit:
        _, _, role, text = (None, None, "", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter == "K":
            state = INITIALS.index(role[0])
        else:
            state = FOLLOWING[state]
            role = ROLES[state]
        yield letter, role, text


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations' turns, numbered from 0: conv_id, turn, edit, role, text.

    Each conversation's turns lie together and in order. Texts pass by one at a time.
    """
    texts = _read_turns(turns)
    audits = plans.select(
        "conv_id", F.lit(0).alias("place"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.col("audit").alias("text"), F.lit(0).cast("long").alias("key"),
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
                audit = next(rows)[3]
                for place, turn in enumerate(_edit(audit, rows)):
                    yield conv_id, place, *turn

        whole, text = pa.int64(), pa.string()
        kinds = {"conv_id": whole, "turn": whole, "edit": text, "role": text, "text": text}
        yield from _batches(repaired(), pa.schema(kinds))

    streamed = _ordered(audits.unionByName(texts)).select("conv_id", "place", "role", "text")
    return streamed.mapInArrow(apply, "conv_id long, turn long, edit string, role string, text string")


def hash_repaired(repaired: DataFrame) -> DataFrame:
    """Per conversation the SHA-256 of its lines `role:text`, straight from `apply_repairs`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashes() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
                state = hashlib.sha256()
                for _, turn, role, text in rows:
                    state.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
                yield conv_id, state.hexdigest()

        yield from _batches(hashes(), pa.schema({"conv_id": pa.int64(), "repaired_sha256": pa.string()}))

    lines = repaired.select("conv_id", "turn", "role", "text")
    return lines.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, audit and the repaired text's hash for each conversation in `ids`.

    A conversation without turns has zeros, an empty audit and the hash of an empty text.
    """
    plans = plan_repairs(turns).checkpoint()
    hashes = hash_repaired(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "hashed")
    known = ids.select(F.col("conv_id").cast("long").alias("id")).distinct()
    joined = known.join(plans, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    joined = joined.join(hashes, F.col("id").eqNullSafe(F.col("hashed")), "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    columns = [*plans.columns[1:], "repaired_sha256"]
    return joined.select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in columns))
