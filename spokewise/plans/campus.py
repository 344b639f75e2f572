"""Campus dormitory data: assignment workbooks and the dormitory phone list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.text import split_fields, strip_one_cr
from spokewise.sources.store import TableStore
from spokewise.sources.tables import ASSIGNMENT_FIELDS, PHONE_FIELDS, read_table
from spokewise.sources.workbooks import row_lines, rows_by_column

# A standard price counts when it is a plain decimal number: digits, optional point and
# digits. Text such as '1,500' is left out of fee totals.
PRICE_SHAPE = r"^[0-9]+(\.[0-9]+)?\z"


def assignments(cells: DataFrame) -> DataFrame:
    """Student assignment rows from workbook cells: every sheet, header rows skipped."""
    return rows_by_column(cells, ASSIGNMENT_FIELDS).select(*ASSIGNMENT_FIELDS)


def import_assignment_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every workbook's student rows to the ASSIGNMENTS table (no key)."""
    store = TableStore.fresh(spark, "assignments")
    return store.append("ASSIGNMENTS", assignments(read_table(spark, data_dir, "assignment_cells")))


def workbook_row_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_lines(read_table(spark, data_dir, "assignment_cells"))


def flattened_assignments(cells: DataFrame) -> DataFrame:
    """Assignment rows read as a space-split of each row's joined text, for comparison
    with the column-bound import.

    Each workbook becomes text lines (non-empty cells joined by single spaces), its
    sheets in order; blank lines are dropped, the workbook's first line is skipped as the
    header, and each line is split on spaces into the seven columns. A cell containing a
    space therefore spills into the next column and an empty cell shifts the rest left;
    ``fields`` gives the number of pieces so such rows can be found.
    """
    lines = row_lines(cells).where(F.col("line") != "")
    first = lines.groupBy("src_file").agg(F.min(F.struct("sheet", "row_no")).alias("__first"))
    body = lines.join(first, "src_file").where(
        F.struct("sheet", "row_no") != F.col("__first")
    )
    pieces = split_fields(F.col("line"), " ", keep_trailing_empty=False)
    body = body.withColumn("__p", pieces)
    return body.select(
        "src_file", "sheet", "row_no",
        *[F.coalesce(F.get("__p", i), F.lit("")).alias(n) for i, n in enumerate(ASSIGNMENT_FIELDS)],
        F.size("__p").alias("fields"),
    )


def import_assignment_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    return flattened_assignments(read_table(spark, data_dir, "assignment_cells"))


def checked_phone_lines(lines: DataFrame) -> DataFrame:
    """Phone list lines with the per-file verdict.

    Per file: one trailing ``\\r`` dropped, empty lines dropped, the first remaining line
    skipped as the header; the rest split on ';' with trailing empty fields dropped. A file
    is accepted only when every such line has exactly two fields.
    Returns (src_file, line_no, doname, phone, fields, file_ok).
    """
    text = lines.select("src_file", "line_no", strip_one_cr("line").alias("text")).where(
        F.col("text") != ""
    )
    header = text.groupBy("src_file").agg(F.min("line_no").alias("__header"))
    body = text.join(header, "src_file").where(F.col("line_no") != F.col("__header"))
    body = body.withColumn("__f", split_fields("text", ";", keep_trailing_empty=False))
    body = body.withColumn("fields", F.size("__f"))
    verdict = body.groupBy("src_file").agg(
        F.bool_and(F.col("fields") == 2).alias("file_ok")
    )
    return body.join(verdict, "src_file").select(
        "src_file", "line_no",
        F.get("__f", 0).alias("doname"), F.get("__f", 1).alias("phone"),
        "fields", "file_ok",
    )


def phone_rows(lines: DataFrame) -> DataFrame:
    """Imported (doname, phone) rows: every line of every accepted file."""
    return checked_phone_lines(lines).where(F.col("file_ok")).select(*PHONE_FIELDS)


def rejected_phone_files(lines: DataFrame) -> DataFrame:
    """Files refused as a whole, with their first offending line and its field count."""
    bad = checked_phone_lines(lines).where(F.col("fields") != 2)
    return bad.groupBy("src_file").agg(
        F.min(F.struct("line_no", "fields")).alias("first_bad")
    ).select("src_file", F.col("first_bad.line_no").alias("line_no"), F.col("first_bad.fields").alias("fields"))


def import_phone_files(store: TableStore, lines: DataFrame) -> DataFrame:
    """Report refused files in ``dor_phone_rejected`` and append the accepted files'
    rows to ``dor_phone``; returns the imported rows."""
    checked = store.write("dor_phone_import", checked_phone_lines(lines))
    bad = checked.where(F.col("fields") != 2).groupBy("src_file").agg(
        F.min(F.struct("line_no", "fields")).alias("first_bad")
    )
    store.write(
        "dor_phone_rejected",
        bad.select("src_file", F.col("first_bad.line_no").alias("line_no"), F.col("first_bad.fields").alias("fields")),
    )
    rows = checked.where(F.col("file_ok")).select(*PHONE_FIELDS)
    store.append("dor_phone", rows)
    return rows


def import_dorm_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, "dorm-phones")
    return import_phone_files(store, read_table(spark, data_dir, "dorm_phone_lines"))


def phone_directory(students: DataFrame, phones: DataFrame) -> DataFrame:
    """Each student with every phone of their dormitory (null when none is listed)."""
    joined = students.join(
        phones, students["dormitory"] == phones["doname"], "left"
    )
    return joined.select("sid", "sname", "dormitory", "phone")


def dorm_phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    students = assignments(read_table(spark, data_dir, "assignment_cells"))
    phones = phone_rows(read_table(spark, data_dir, "dorm_phone_lines"))
    return phone_directory(students, phones)


def _fee_aggregates() -> list:
    priced = F.col("price_standard").rlike(PRICE_SHAPE)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("sid") != "", F.col("sid"))).alias("students"),
        F.sum(F.when(priced, F.col("price_standard").try_cast("decimal(18,2)")))
        .try_cast("decimal(18,2)")
        .alias("fee_total"),
        F.count_if(~priced).alias("unpriced"),
    ]


def dorm_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    students = assignments(read_table(spark, data_dir, "assignment_cells"))
    return students.groupBy("campus", "dormitory", "ssex").agg(*_fee_aggregates())


def department_fee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    students = assignments(read_table(spark, data_dir, "assignment_cells"))
    return students.groupBy("department").agg(*_fee_aggregates()[:3])


def duplicate_students(students: DataFrame) -> DataFrame:
    """Students on two or more rows, with their distinct dormitories (sorted)."""
    named = students.where(F.col("sid") != "")
    return (
        named.groupBy("sid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("dormitory").alias("dormitories"),
            F.array_sort(F.collect_set("dormitory")).alias("places"),
        )
        .where(F.col("rows") > 1)
    )


def duplicate_student_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_students(assignments(read_table(spark, data_dir, "assignment_cells")))


# -- Reference SQL (DuckDB) -------------------------------------------------------------

_PRICED = r"regexp_full_match(price_standard, '[0-9]+(\.[0-9]+)?')"

IMPORT_ASSIGNMENT_WORKBOOKS_SQL = "SELECT " + ", ".join(
    f"coalesce(max(cell) FILTER (WHERE col_no = {i}), '') AS {name}"
    for i, name in enumerate(ASSIGNMENT_FIELDS)
) + " FROM assignment_cells WHERE row_no <> 0 GROUP BY src_file, sheet, row_no"

WORKBOOK_ROW_LINES_SQL = """
SELECT src_file, sheet, row_no,
       coalesce(string_agg(cell || ' ', '' ORDER BY col_no) FILTER (WHERE cell <> ''), '') AS line
FROM assignment_cells GROUP BY src_file, sheet, row_no
"""

_FEES = f"""
count(*) AS rows, count(DISTINCT sid) FILTER (WHERE sid <> '') AS students,
CAST(sum(try_cast(price_standard AS DECIMAL(18,2))) FILTER (WHERE {_PRICED}) AS DECIMAL(18,2)) AS fee_total
"""

DORM_OCCUPANCY_SQL = f"""
SELECT campus, dormitory, ssex, {_FEES}, count(*) FILTER (WHERE NOT {_PRICED}) AS unpriced
FROM ({IMPORT_ASSIGNMENT_WORKBOOKS_SQL}) GROUP BY 1, 2, 3
"""

DEPARTMENT_FEE_TOTALS_SQL = f"SELECT department, {_FEES} FROM ({IMPORT_ASSIGNMENT_WORKBOOKS_SQL}) GROUP BY 1"

DUPLICATE_STUDENT_ASSIGNMENTS_SQL = f"""
SELECT sid, count(*) AS rows, count(DISTINCT dormitory) AS dormitories,
       list_sort(list_distinct(list(dormitory))) AS places
FROM ({IMPORT_ASSIGNMENT_WORKBOOKS_SQL}) WHERE sid <> '' GROUP BY sid HAVING count(*) > 1
"""

IMPORT_DORM_PHONES_SQL = r"""
WITH l AS (SELECT src_file, line_no, regexp_replace(line, '\r$', '') AS t FROM dorm_phone_lines),
ne AS (SELECT * FROM l WHERE t <> ''),
h AS (SELECT src_file, min(line_no) AS header FROM ne GROUP BY src_file),
b AS (SELECT ne.src_file, ne.line_no, regexp_replace(t, ';+$', '') AS s FROM ne JOIN h ON ne.src_file = h.src_file
      WHERE ne.line_no <> h.header),
f AS (SELECT src_file, line_no, CASE WHEN s = '' THEN [] ELSE string_split(s, ';') END AS f FROM b),
bad AS (SELECT DISTINCT src_file FROM f WHERE len(f) <> 2)
SELECT f[1] AS doname, f[2] AS phone FROM f WHERE src_file NOT IN (SELECT src_file FROM bad)
"""

DORM_PHONE_DIRECTORY_SQL = f"""
SELECT s.sid, s.sname, s.dormitory, p.phone
FROM ({IMPORT_ASSIGNMENT_WORKBOOKS_SQL}) s LEFT JOIN ({IMPORT_DORM_PHONES_SQL}) p ON s.dormitory = p.doname
"""
