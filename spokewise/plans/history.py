"""Every version of a rider's name and phone, which a load that keeps stored riders throws away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.ordered import previous_row, running_total
from spokewise.sources.lines import bind_fields, cut_fields
from spokewise.sources.store import TableStore
from spokewise.sources.tables import LINE_ORDER, read_table

#: Lines of a file that one task puts in order for a rider.
BLOCK_LINES = 100_000
NAMED = ["uname", "phone"]


def rider_versions(riders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per version: what the rider was called, and the lines that began and ended it.

    The stored row, if any, comes first, then the rider's lines by file and line. A line that
    changes neither name nor phone begins no version; one that returns to older values does.
    Rows are put in order by parts of files, so a rider on very many lines is spread over tasks.
    """
    stored = riders.select("uid", *NAMED, F.lit(None).cast("string").alias("src_file"), F.lit(None).cast("long").alias("line_no"))
    states = stored.unionByName(bind_fields(lines, ["uid", *NAMED], longest=None))
    order = [*LINE_ORDER, *NAMED]
    # The stored row's part comes before those of all files.
    part = F.struct(F.coalesce("src_file", F.lit("")), F.floor(F.coalesce("line_no", F.lit(-1)) / BLOCK_LINES))
    states = previous_row(cut_fields(states, NAMED), ["uid"], order, part, NAMED)
    same = [F.col(f"prev_{name}").eqNullSafe(F.col(name)) for name in NAMED]
    changes = states.where(~(same[0] & same[1])).select("uid", *order, F.lit(1).alias("one"))
    versions = running_total(changes, ["uid"], order, part, "one", "version").checkpoint()
    following = versions.select(
        "uid", (F.col("version") - 1).alias("version"),
        F.col("src_file").alias("until_file"), F.col("line_no").alias("until_line"),
    )
    return versions.join(following, ["uid", "version"], "left").select(
        "uid", "version", *NAMED,
        F.col("src_file").alias("from_file"), F.col("line_no").alias("from_line"), "until_file", "until_line",
    )


def rider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all riders, stored and new."""
    versions = rider_versions(read_table(spark, data_dir, "user_info"), read_table(spark, data_dir, "rider_lines"))
    store = TableStore.fresh(spark, "rider-history")
    return store.write("rider_history", versions, key=["uid", "version"], verify_key=False)


# -- Reference SQL (DuckDB) -------------------------------------------------------------

RIDER_HISTORY_SQL = r"""
WITH f AS (SELECT src_file, line_no, string_split(regexp_replace(line, '\r$', ''), ';') AS f
           FROM rider_lines WHERE regexp_replace(line, '\r$', '') <> ''),
s AS (SELECT uid, uname, phone, NULL AS src_file, NULL AS line_no FROM user_info
      UNION ALL
      SELECT coalesce(nullif(f[1], '\N'), ''), coalesce(nullif(f[2], '\N'), ''), coalesce(nullif(f[3], '\N'), ''),
             src_file, line_no FROM f),
c AS (SELECT uid, substr(uname, 1, 255) AS uname, substr(phone, 1, 255) AS phone, src_file, line_no FROM s),
p AS (SELECT *, lag((uname, phone)) OVER (PARTITION BY uid ORDER BY src_file NULLS FIRST, line_no) AS before FROM c),
v AS (SELECT * FROM p WHERE before IS DISTINCT FROM (uname, phone))
SELECT uid, row_number() OVER w AS version, uname, phone, src_file AS from_file, line_no AS from_line,
       lead(src_file) OVER w AS until_file, lead(line_no) OVER w AS until_line
FROM v WINDOW w AS (PARTITION BY uid ORDER BY src_file NULLS FIRST, line_no)
"""
