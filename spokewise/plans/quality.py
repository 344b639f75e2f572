"""Data-quality reports on raw and stored trip and rider lines.

These find what a load would alter or ignore (so bad input can be quarantined before it
is loaded) and what restarted or corrected loads left behind in the stored trip lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.text import MAX_TEXT, NULL_MARKER, cut, field, split_fields, strip_one_cr
from spokewise.functions.times import parse_trip_time
from spokewise.operators.keyed import first_per_key
from spokewise.plans.trips import distinct_lines, trip_time_sql
from spokewise.session import use_utc
from spokewise.sources.store import TableStore
from spokewise.sources.tables import LINE_ORDER, TRIP_FIELDS, TRIP_KEY, read_table


def _line_issues(
    lines: DataFrame,
    stored_keys: DataFrame,
    width: int,
    key_positions: dict[str, int],
    time_positions: tuple[int, ...] = (),
) -> DataFrame:
    """(src_file, line_no, issue) for every way a load would alter or ignore a line.

    Blank lines have no key to look up. They stay out of the joins, where all would meet in one task.
    """
    text = strip_one_cr("line")
    read = lines.select("src_file", "line_no", text.alias("__t"))
    blank = read.where("__t = ''").select("src_file", "line_no", F.lit("empty").alias("issue"))
    loaded = read.where("__t != ''").withColumn("__f", split_fields("__t", ";"))
    n = F.size("__f")
    key_cols = [cut(field(F.col("__f"), i)).alias(k) for k, i in key_positions.items()]
    loaded = loaded.select("*", *key_cols)
    keys = list(key_positions)

    # Only stored keys that some line carries matter: narrow them with a semi-join on the
    # lines' keys (the small side, which adaptive execution broadcasts) before deduplicating.
    stored = (
        stored_keys.select(*keys).join(loaded.select(*keys), keys, "left_semi")
        .distinct().withColumn("__stored", F.lit(True))
    )
    firsts = first_per_key(loaded, keys, LINE_ORDER, []).select(
        *keys, F.struct(*LINE_ORDER).alias("__first")
    )
    checked = loaded.join(stored, keys, "left").join(firsts, keys, "left")
    is_stored = F.coalesce(F.col("__stored"), F.lit(False))
    repeated = ~is_stored & (F.struct(*LINE_ORDER) != F.col("__first"))

    checks = [
        (F.lit("missing_fields"), n < width),
        (F.lit("extra_fields"), n > width),
        (F.lit("null_marker"), F.exists("__f", lambda x: x == NULL_MARKER)),
        (F.lit("too_long"), F.exists("__f", lambda x: F.length(x) > MAX_TEXT)),
    ]
    if time_positions:
        bad_time = None
        for i in time_positions:
            unread = parse_trip_time(F.coalesce(F.get("__f", i), F.lit(""))).isNull()
            bad_time = unread if bad_time is None else (bad_time | unread)
        checks.append((F.lit("bad_time"), bad_time))
    checks += [(F.lit("key_stored"), is_stored), (F.lit("key_repeated"), repeated)]
    issues = F.filter(F.array(*[F.when(cond, name) for name, cond in checks]), lambda x: x.isNotNull())
    return blank.unionByName(checked.select("src_file", "line_no", F.explode(issues).alias("issue")))


def trip_line_problems(trip_lines: DataFrame, trip_record: DataFrame) -> DataFrame:
    stored = trip_record.select(*[cut(c).alias(c) for c in TRIP_KEY])
    return _line_issues(trip_lines, stored, 6, {"bid": 0, "uid": 1, "start_t": 3}, (3, 5))


def trip_line_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return trip_line_problems(
        read_table(spark, data_dir, "trip_lines"), read_table(spark, data_dir, "trip_record")
    )


def rider_line_problems(rider_lines: DataFrame, user_info: DataFrame) -> DataFrame:
    return _line_issues(rider_lines, user_info.select("uid"), 4, {"uid": 0})


def rider_line_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_line_problems(
        read_table(spark, data_dir, "rider_lines"), read_table(spark, data_dir, "user_info")
    )


def validate_trips(trip_record: DataFrame) -> DataFrame:
    """Every distinct stored line with the first reason it is rejected, or null if clean.

    Reasons, in order: bad_start, bad_end, too_long (a text field over 255 characters),
    superseded (an earlier line has the same key).
    """
    # Read twice (first line per key, then every line against it): checkpoint once.
    lines = distinct_lines(trip_record).checkpoint(eager=True)
    firsts = first_per_key(lines, TRIP_KEY, LINE_ORDER, []).select(
        *TRIP_KEY, F.struct(*LINE_ORDER).alias("__first")
    )
    checked = lines.join(firsts, TRIP_KEY, "inner")
    too_long = None
    for c in TRIP_FIELDS:
        cond = F.length(c) > MAX_TEXT
        too_long = cond if too_long is None else (too_long | cond)
    reason = (
        F.when(parse_trip_time("start_t").isNull(), F.lit("bad_start"))
        .when(parse_trip_time("end_t").isNull(), F.lit("bad_end"))
        .when(too_long, F.lit("too_long"))
        .when(F.struct(*LINE_ORDER) != F.col("__first"), F.lit("superseded"))
    )
    return checked.select(*LINE_ORDER, *TRIP_FIELDS, reason.alias("reason"))


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean lines to the trip table and rejected lines, with their reason, to the
    quarantine table; one row per distinct line with its reason (null when clean)."""
    use_utc(spark)
    store = TableStore.fresh(spark, "trip-validation")
    checked = store.write("trip_checked", validate_trips(read_table(spark, data_dir, "trip_record")))
    clean = checked.where(F.col("reason").isNull()).select(*TRIP_FIELDS)
    store.write("record", clean, key=TRIP_KEY, verify_key=False)
    store.write("record_quarantine", checked.where(F.col("reason").isNotNull()))
    return checked.select("src_file", "line_no", "reason")


def key_conflicts(trip_record: DataFrame) -> DataFrame:
    lines = distinct_lines(trip_record)
    return (
        lines.groupBy(*TRIP_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("origin", "dest", "end_t").alias("versions"),
            F.min(F.struct(*LINE_ORDER)).alias("__first"),
        )
        .where(F.col("lines") > 1)
        .select(
            *TRIP_KEY, "lines", "versions",
            F.col("__first.src_file").alias("first_file"), F.col("__first.line_no").alias("first_line"),
        )
    )


def trip_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_conflicts(read_table(spark, data_dir, "trip_record"))


def repeated_lines(trip_record: DataFrame) -> DataFrame:
    per_line = trip_record.groupBy(*LINE_ORDER).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("src_file")
        .agg(
            F.count_if(F.col("n") > 1).alias("repeated_lines"),
            F.sum(F.col("n") - 1).cast("long").alias("extra_rows"),
            F.min(F.when(F.col("n") > 1, F.col("line_no"))).alias("first_repeated"),
        )
        .where(F.col("repeated_lines") > 0)
    )


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_lines(read_table(spark, data_dir, "trip_record"))


def late_rows(trip_record: DataFrame) -> DataFrame:
    """Per daily file: distinct lines, lines that started before the file's date, the
    largest lateness in days, and lines whose start does not read."""
    lines = distinct_lines(trip_record, ["start_t"])
    file_date = F.to_date(F.regexp_extract("src_file", r"record_([0-9]{8})\.txt$", 1), "yyyyMMdd")
    start_day = F.to_date(parse_trip_time("start_t"))
    dated = lines.select("src_file", file_date.alias("file_date"), start_day.alias("start_day"))
    late = F.col("start_day") < F.col("file_date")
    return dated.groupBy("src_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("file_date", "start_day"))).cast("int").alias("max_days_late"),
        F.count_if(F.col("start_day").isNull()).alias("bad_start"),
    )


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return late_rows(read_table(spark, data_dir, "trip_record"))


# -- Reference SQL (DuckDB) -------------------------------------------------------------


def _field_sql(i: int) -> str:
    """Field i (1-based) of split line ``f`` as the load binds it, cut to 255 characters."""
    return rf"substr(CASE WHEN f[{i}] IS NULL OR f[{i}] = '\N' THEN '' ELSE f[{i}] END, 1, 255)"


def _issues_sql(lines: str, width: int, keys: dict[str, int], stored: str, times: tuple[int, ...]) -> str:
    key_cols = ", ".join(f"{_field_sql(i)} AS k_{name}" for name, i in keys.items())
    on = " AND ".join(f"s.{name} = k.k_{name}" for name in keys)
    part = ", ".join(f"k_{name}" for name in keys)
    checks = [
        ("missing_fields", f"len(f) < {width}"),
        ("extra_fields", f"len(f) > {width}"),
        ("null_marker", r"list_contains(f, '\N')"),
        ("too_long", "len(list_filter(f, lambda x: length(x) > 255)) > 0"),
    ]
    if times:
        bad = " OR ".join(f"({trip_time_sql(f'coalesce(f[{i}], {chr(39)}{chr(39)})')}) IS NULL" for i in times)
        checks.append(("bad_time", bad))
    checks += [("key_stored", "stored"), ("key_repeated", "NOT stored AND rn > 1")]
    body = "\nUNION ALL\n".join(
        f"SELECT src_file, line_no, '{name}' AS issue FROM r WHERE t <> '' AND ({cond})" for name, cond in checks
    )
    return rf"""
WITH l AS (SELECT src_file, line_no, regexp_replace(line, '\r$', '') AS t FROM {lines}),
p AS (SELECT *, string_split(t, ';') AS f FROM l),
k AS (SELECT *, {key_cols} FROM p),
r AS (SELECT k.*, EXISTS (SELECT 1 FROM ({stored}) s WHERE {on}) AS stored,
             CASE WHEN t <> '' THEN row_number() OVER (PARTITION BY t <> '', {part} ORDER BY src_file, line_no) END AS rn
      FROM k)
SELECT src_file, line_no, 'empty' AS issue FROM r WHERE t = ''
UNION ALL
{body}
"""


TRIP_LINE_ISSUES_SQL = _issues_sql(
    "trip_lines", 6, {"bid": 1, "uid": 2, "start_t": 4},
    "SELECT substr(bid, 1, 255) AS bid, substr(uid, 1, 255) AS uid, substr(start_t, 1, 255) AS start_t FROM trip_record",
    (4, 6),
)

RIDER_LINE_ISSUES_SQL = _issues_sql("rider_lines", 4, {"uid": 1}, "SELECT uid FROM user_info", ())

TRIP_VALIDATION_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM trip_record),
r AS (SELECT *, row_number() OVER (PARTITION BY bid, uid, start_t ORDER BY src_file, line_no) AS rn FROM l)
SELECT src_file, line_no,
  CASE WHEN ({trip_time_sql('start_t')}) IS NULL THEN 'bad_start'
       WHEN ({trip_time_sql('end_t')}) IS NULL THEN 'bad_end'
       WHEN greatest(length(bid), length(uid), length(origin), length(start_t), length(dest), length(end_t)) > 255
            THEN 'too_long'
       WHEN rn > 1 THEN 'superseded' END AS reason
FROM r
"""

TRIP_KEY_CONFLICTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM trip_record),
r AS (SELECT *, row_number() OVER (PARTITION BY bid, uid, start_t ORDER BY src_file, line_no) AS rn,
             count(*) OVER (PARTITION BY bid, uid, start_t) AS lines,
             count(DISTINCT (origin, dest, end_t)) OVER (PARTITION BY bid, uid, start_t) AS versions
      FROM l)
SELECT bid, uid, start_t, lines, versions, src_file AS first_file, line_no AS first_line
FROM r WHERE rn = 1 AND lines > 1
"""

REPEATED_TRIP_ROWS_SQL = """
WITH c AS (SELECT src_file, line_no, count(*) AS n FROM trip_record GROUP BY 1, 2)
SELECT src_file, count(*) FILTER (WHERE n > 1) AS repeated_lines, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       min(line_no) FILTER (WHERE n > 1) AS first_repeated
FROM c GROUP BY src_file HAVING count(*) FILTER (WHERE n > 1) > 0
"""

LATE_TRIP_ROWS_SQL = rf"""
WITH l AS (SELECT DISTINCT src_file, line_no, start_t FROM trip_record),
d AS (SELECT src_file,
             CAST(try_strptime(regexp_extract(src_file, 'record_([0-9]{{8}})\.txt$', 1), '%Y%m%d') AS DATE) AS file_date,
             CAST(({trip_time_sql('start_t')}) AS DATE) AS sd FROM l)
SELECT src_file, file_date, count(*) AS rows, count(*) FILTER (WHERE sd < file_date) AS late_rows,
       CAST(max(date_diff('day', sd, file_date)) FILTER (WHERE sd < file_date) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE sd IS NULL) AS bad_start
FROM d GROUP BY 1, 2
"""
