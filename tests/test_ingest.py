"""Line parsing, bulk-load merges and file imports on small made-up files."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokewise.functions.text import split_fields
from spokewise.plans.campus import checked_phone_lines, phone_rows
from spokewise.plans.ingest import merge_rider_lines, merge_trip_lines
from spokewise.sources.lines import bind_fields, read_text_lines
from spokewise.sources.tables import RIDER_FIELDS
from spokewise.sources.workbooks import row_lines, rows_by_column

LINES = "src_file string, line_no bigint, line string"


def test_bind_fields_pads_cuts_and_keeps_quotes(spark):
    long = "x" * 300
    lines = spark.createDataFrame([
        ("a.txt", 1, "2;Bo"),
        ("a.txt", 2, '3;"C;x";139;5'),
        ("a.txt", 3, "4;;\\N;7\r"),
        ("a.txt", 4, long),
        ("a.txt", 5, ""),
        ("a.txt", 6, "   "),
        ("a.txt", 7, "\r"),
    ], LINES)
    got = {r["line_no"]: tuple(r[c] for c in RIDER_FIELDS) for r in bind_fields(lines, RIDER_FIELDS).collect()}
    assert got == {
        1: ("2", "Bo", "", ""),
        2: ("3", '"C', 'x"', "139"),
        3: ("4", "", "", "7"),
        4: ("x" * 255, "", "", ""),
        6: ("   ", "", "", ""),
    }


def test_split_drops_only_trailing_empty_fields(spark):
    df = spark.createDataFrame([(";a;;b;;",), (";;",), ("a",)], "s string")
    got = [r[0] for r in df.select(split_fields("s", ";", keep_trailing_empty=False)).collect()]
    assert got == [["", "a", "", "b"], [], ["a"]]


def test_rider_merge_stored_win_then_first_line(spark):
    # Made-up riders and rider files.
    stored = spark.createDataFrame([("u1", "Ann", "1", "5")], "uid string, uname string, phone string, balance string")
    lines = spark.createDataFrame([
        ("f2.txt", 1, "u3;Late;3;1"),
        ("f1.txt", 2, "u3;Early;3;1"),
        ("f1.txt", 1, "u1;Other;9;9"),
        ("f1.txt", 3, "u3 ;Space;3;1"),
    ], LINES)
    merged = merge_rider_lines(stored, lines)
    got = {r["uid"]: r["uname"] for r in merged.collect()}
    assert got == {"u1": "Ann", "u3": "Early", "u3 ": "Space"}
    again = merge_rider_lines(merged, lines)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_trip_merge_is_idempotent(spark):
    stored = spark.createDataFrame(
        [("b1", "u1", "A", "t1", "B", "e1", "r.txt", 1), ("b1", "u1", "A", "t1", "C", "e1", "r.txt", 2)],
        "bid string, uid string, origin string, start_t string, dest string, end_t string, "
        "src_file string, line_no bigint",
    )
    lines = spark.createDataFrame([
        ("in.txt", 1, "bid;uid;origin;startT;dest;endT"),
        ("in.txt", 2, "b1;u1;X;t1;Y;e9"),
        ("in.txt", 3, "b2;u1;X;t1;Y;e9;extra"),
        ("in.txt", 4, "b2;u1;Z;t1;Z;e9"),
    ], LINES)
    merged = merge_trip_lines(stored, lines)
    got = {(r["bid"], r["start_t"]): r["dest"] for r in merged.collect()}
    assert got == {("b1", "t1"): "B", ("b2", "t1"): "Y", ("bid", "startT"): "dest"}


def test_phone_import_is_all_or_nothing_per_file(spark):
    # Made-up phone list files.
    lines = spark.createDataFrame([
        ("good.txt", 1, ""),
        ("good.txt", 2, "doname;phone"),
        ("good.txt", 3, "一舍;100"),
        ("good.txt", 4, "\r"),
        ("good.txt", 5, "O'Hall;101;"),
        ("header_only.txt", 1, "doname;phone\r"),
        ("bad.txt", 1, "doname;phone"),
        ("bad.txt", 2, "A;1"),
        ("bad.txt", 3, "B;2;x"),
    ], LINES)
    assert sorted(tuple(r) for r in phone_rows(lines).collect()) == [("O'Hall", "101"), ("一舍", "100")]
    verdict = {r["src_file"]: r["file_ok"] for r in checked_phone_lines(lines).collect()}
    assert verdict == {"good.txt": True, "bad.txt": False}


def test_workbook_rows_and_lines(spark):
    # A made-up two-sheet workbook with an empty and a ragged cell.
    cells = [("w.xls", 0, 0, i, h) for i, h in enumerate(["department", "sid", "sname"])]
    cells += [("w.xls", 0, 1, 0, "CS"), ("w.xls", 0, 1, 1, ""), ("w.xls", 0, 1, 2, "Ann Lee")]
    cells += [("w.xls", 1, 0, 0, "department"), ("w.xls", 1, 1, 0, "EE")]
    df = spark.createDataFrame(cells, "src_file string, sheet int, row_no int, col_no int, cell string")
    lines = {(r["sheet"], r["row_no"]): r["line"] for r in row_lines(df).collect()}
    assert lines[(0, 1)] == "CS Ann Lee "
    assert lines[(1, 1)] == "EE "
    rows = sorted(tuple(r) for r in rows_by_column(df, ["department", "sid", "sname"]).select(
        "sheet", "department", "sid", "sname").collect())
    assert rows == [(0, "CS", "", "Ann Lee"), (1, "EE", "", "")]
    assert df.where(F.col("row_no") == 0).count() == 4


def test_text_files_read_with_exact_line_numbers(spark, tmp_path):
    # Made-up trip files: one large enough to be read as many splits, a CRLF file, a
    # file with blank and space-only lines, and an empty file.
    files = {
        "big.txt": "".join(f"B{i:05d};u{i % 7};Ash;2021/04/01-08:00:00;Elm;2021/04/01-08:10:00\n" for i in range(3000)),
        "crlf.txt": "bid;uid\r\nB1;u1\r\n\r\nB2;u2\r\n",
        "gaps.txt": "\n   \nlast line without newline",
        "empty.txt": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(tmp_path))
        rows = {(r["src_file"].rsplit("/", 1)[-1], r["line_no"]): r["line"] for r in got.collect()}
        splits = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {}
    for name, text in files.items():
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for i, line in enumerate(lines, start=1):
            want[(name, i)] = line
    assert rows == want
    assert splits > 10


def test_append_is_all_or_nothing(spark):
    from spokewise.sources.store import KeyViolation, RowsRejected, TableStore

    store = TableStore.fresh(spark, "append-test")
    schema = "uid string, uname string"
    store.create("riders", schema, ["uid"])
    store.append("riders", spark.createDataFrame([("1", "Ann"), ("2", "Bo")], schema), not_null=["uid"], max_length=5)
    for bad, error in [
        ([("3", "Cy"), (None, "Di")], RowsRejected),
        ([("4", "Ed"), ("5", "Fionnuala")], RowsRejected),
        ([("6", "Gus"), ("1", "Ann again")], (KeyViolation, RowsRejected)),
        ([("7", "Hal"), ("7", "Hal")], KeyViolation),
        ([("8", "Ivy"), ("2", "Zed")], KeyViolation),
    ]:
        try:
            store.append("riders", spark.createDataFrame(bad, schema), not_null=["uid"], max_length=5)
        except error:
            pass
        else:
            raise AssertionError(f"{bad} was accepted")
    assert sorted(tuple(r) for r in store.read("riders").collect()) == [("1", "Ann"), ("2", "Bo")]

    # A good append adds files beside the stored ones; nothing is rewritten.
    before = set(store.read("riders").inputFiles())
    store.append("riders", spark.createDataFrame([("9", "Jo")], schema), not_null=["uid"], max_length=5)
    assert before < set(store.read("riders").inputFiles())
    assert sorted(tuple(r) for r in store.read("riders").collect()) == [("1", "Ann"), ("2", "Bo"), ("9", "Jo")]


def test_flattened_import_matches_a_plain_python_reading(spark):
    from spokewise.plans.campus import flattened_assignments

    # Made-up workbook cells: two files, two sheets, a header row per sheet, an empty cell
    # that shifts later cells left, a cell with a space that spills into the next column,
    # a ragged row and an all-empty row.
    header = ["department", "sid", "sname", "ssex", "campus", "dormitory", "price_standard"]
    sheets = {
        ("a.xls", 0): [header, ["Math", "s1", "Ann Lee", "F", "East", "D1", "1200"],
                       ["Art", "s2", "", "M", "West", "D2", "1,500"], ["", "", "", "", "", "", ""]],
        ("a.xls", 1): [header, ["CS", "s3", "Bo", "男", "North Gate", "D3"]],
        ("b.xls", 0): [header, ["Law", "s4", "Cy", "F", "East", "D9", "1200.0"]],
    }
    cells = [
        (f, sh, r, c, text)
        for (f, sh), rows in sheets.items()
        for r, row in enumerate(rows)
        for c, text in enumerate(row)
    ]
    df = spark.createDataFrame(cells, "src_file string, sheet int, row_no int, col_no int, cell string")

    want = {}
    for f in sorted({f for f, _ in sheets}):
        lines = []
        for (g, sh), rows in sorted(sheets.items()):
            if g != f:
                continue
            for r, row in enumerate(rows):
                line = "".join(t + " " for t in row if t != "")
                if line:
                    lines.append((sh, r, line))
        for sh, r, line in lines[1:]:
            parts = line.split(" ")
            while parts and parts[-1] == "":
                parts.pop()
            want[(f, sh, r)] = tuple((parts + [""] * 7)[:7]) + (len(parts),)
    got = {
        (row["src_file"], row["sheet"], row["row_no"]): tuple(row[c] for c in header) + (row["fields"],)
        for row in flattened_assignments(df).collect()
    }
    assert got == want


def test_trip_files_load_end_to_end_from_text(spark, tmp_path):
    # Made-up trip files: a CRLF file with a header line (loaded as data), a blank line,
    # a key repeated in a later file, a key already stored, and a \N field.
    (tmp_path / "record_20210401.txt").write_bytes(
        "bid;uid;origin;startT;dest;endT\r\n"
        "B1;u1;Ash;2021/04/01-08:00:00;Elm;2021/04/01-08:10:00\r\n"
        "\r\n"
        "B2;u2;Elm;2021/04/01-09:00:00;\\N;2021/04/01-09:30:00\r\n".encode("utf-8")
    )
    (tmp_path / "record_20210402.txt").write_text(
        "B1;u1;Ash;2021/04/01-08:00:00;Oak;2021/04/01-08:20:00\n"
        "B3;u3;Oak;2021/04/02-07:00:00;Ash;2021/04/02-07:05:00\n",
        encoding="utf-8",
    )
    stored = spark.createDataFrame(
        [("B3", "u3", "Oak", "2021/04/02-07:00:00", "Stored", "2021/04/02-07:06:00", "old.txt", 1)],
        "bid string, uid string, origin string, start_t string, dest string, end_t string, "
        "src_file string, line_no bigint",
    )
    lines = read_text_lines(spark, str(tmp_path))
    merged = {(r["bid"], r["uid"], r["start_t"]): (r["origin"], r["dest"], r["end_t"])
              for r in merge_trip_lines(stored, lines).collect()}
    assert merged == {
        ("bid", "uid", "startT"): ("origin", "dest", "endT"),
        ("B1", "u1", "2021/04/01-08:00:00"): ("Ash", "Elm", "2021/04/01-08:10:00"),
        ("B2", "u2", "2021/04/01-09:00:00"): ("Elm", "", "2021/04/01-09:30:00"),
        ("B3", "u3", "2021/04/02-07:00:00"): ("Oak", "Stored", "2021/04/02-07:06:00"),
    }


def test_compressed_text_files_keep_line_numbers(spark, tmp_path):
    import gzip

    # Made-up gzip trip files: read whole by one task each, numbered from 1 per file.
    texts = {
        "record_20210401.txt.gz": "".join(f"B{i};u{i};A;2021/04/01-08:00:00;B;x\n" for i in range(500)),
        "record_20210402.txt.gz": "h;e;a;d;e;r\r\n\r\nB9;u9;C;2021/04/02-09:00:00;D;y",
    }
    for name, text in texts.items():
        with gzip.open(tmp_path / name, "wt", encoding="utf-8") as f:
            f.write(text)
    got = {(r["src_file"].rsplit("/", 1)[-1], r["line_no"]): r["line"] for r in read_text_lines(spark, str(tmp_path)).collect()}
    want = {}
    for name, text in texts.items():
        lines = text.split("\n")
        if lines[-1] == "":
            lines = lines[:-1]
        want.update({(name, i): line for i, line in enumerate(lines, start=1)})
    assert got == want
