"""Importing workshop files equals importing them one after another. All rows are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import SparkSession

from spokewise.plans import repairs
from spokewise.sources.store import TableStore
from tests.conftest import data_root

LINES = "src_file string, line_no long, line string"
HISTORY = "bid string, repaired_at string, work string"


def one_by_one(stored: list[tuple], lines: list[tuple]) -> tuple[Counter, set[str]]:
    """The history after the last file, and the refused files."""
    files = defaultdict(list)
    for name, _, line in sorted(lines, key=lambda row: (row[0].encode(), row[1])):
        text = re.sub("\\r\\Z", "", line)
        files[name] += [text] if text else []
    table, refused = {tuple(row[:2]): tuple(row) for row in stored}, set()
    for name, texts in files.items():
        rows = [tuple(re.sub(";+\\Z", "", text).split(";")) for text in texts[1:]]
        odd = any(len(row) != 3 or max(map(len, row)) > 255 for row in rows)
        keys = [row[:2] for row in rows]
        if odd or len(set(keys)) < len(keys) or not table.keys().isdisjoint(keys):
            refused.add(name)
        else:
            table |= dict(zip(keys, rows, strict=True))
    return Counter(table.values()), refused


def imported(spark: SparkSession, stored: list[tuple], lines: list[tuple]) -> tuple[Counter, set[str]]:
    store = TableStore.fresh(spark, "repairs-test")
    store.write(repairs.HISTORY, spark.createDataFrame(stored, HISTORY), key=repairs.REPAIR_KEY)
    table = repairs.import_repairs(store, spark.createDataFrame(lines, LINES))
    return Counter(map(tuple, table.collect())), {r.src_file for r in store.read(repairs.REFUSED).collect()}


def test_chains_of_files(spark: SparkSession) -> None:
    def file(name: str, *keys: str) -> list[tuple]:
        return [(name, 1, "bid;repaired_at;work"), *((name, i, f"{key};t;w {name}") for i, key in enumerate(keys, 2))]

    # b falls to a, so c stands; d falls to c, so e stands. Nothing shares a key with f but the store.
    lines = [*file("a", "1"), *file("b", "1", "2"), *file("c", "2", "3"), *file("d", "3", "4"), *file("e", "4"), *file("f", "9")]
    table, refused = imported(spark, [("9", "t", "old")], lines)
    assert refused == {"b", "d", "f"}
    assert (table, refused) == one_by_one([("9", "t", "old")], lines)


def test_random_files_with_odd_rows(spark: SparkSession) -> None:
    drawn = random.Random(3)
    for _ in range(3):
        lines = [(f"z{n:02d}", 2, "only;a header") for n in range(3)]
        for n in range(40):
            lines += [(f"f{n:02d}", 1, "\r"), (f"f{n:02d}", 2, "bid;repaired_at;work")]
            for i in range(drawn.randint(0, 4)):
                odd = drawn.choice(["w;", "w", "w;x", "", "w" * 256]) if drawn.random() < 0.1 else "w;;\r"
                lines.append((f"f{n:02d}", 3 + i, f"b{drawn.randrange(60)};t{drawn.randrange(2)};{odd}"))
        stored = [(f"b{n}", "t0", "old") for n in range(3)]
        assert imported(spark, stored, lines) == one_by_one(stored, lines)


def test_no_lines_at_all(spark: SparkSession) -> None:
    table, refused = imported(spark, [("9", "t", "old")], [])
    assert (table, refused) == (Counter([("9", "t", "old")]), set())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stored_files(spark: SparkSession, scale: str) -> None:
    folder = os.path.join(data_root(), scale)
    stored, lines = (
        duckdb.execute(f"SELECT {columns} FROM '{folder}/{name}.parquet'").fetchall()
        for name, columns in (("bike_repairs", "bid, repaired_at, work"), ("repair_lines", "src_file, line_no, line"))
    )
    table, refused = one_by_one(stored, lines)
    assert refused and Counter(map(tuple, repairs.import_repair_files(spark, folder).collect())) == table
