"""Delimited text lines, as bulk loads read them.

Input is a line table ``(src_file, line_no, line)``: one row per line of a text file, with
its position. Keeping the position as a column (rather than relying on read order) lets a
load choose "the first line of each key" exactly, however the lines are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.text import MAX_TEXT, cut, field, split_fields, strip_one_cr


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read UTF-8 text files, or all those below folders, as the line table ``(src_file, line_no, line)``.

    ``line_no`` counts from 1 in file order, exactly, even when a large file is split
    across many tasks. Lines end at ``\n`` only, so a ``\r`` before it stays in the line
    (:func:`bind_fields` drops it) and blank lines are kept as rows.

    Each split of a file is read in order by one task, so a row id that increases within
    a task orders the split's lines. A small table of one row per split (its start offset,
    first id and line count) gives each split's number of earlier lines in its file; no
    step sorts the lines of a file.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    raw = reader.text(paths if isinstance(paths, str) else list(paths))
    rows = raw.select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    ).checkpoint(eager=True)
    splits = rows.groupBy("src_file", "__block").agg(
        F.min("__id").alias("__first_id"), F.count(F.lit(1)).alias("__lines")
    )
    earlier = Window.partitionBy("src_file").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "src_file", "__block", "__first_id",
        F.coalesce(F.sum("__lines").over(earlier), F.lit(0)).alias("__before"),
    )
    numbered = rows.join(offsets, ["src_file", "__block"], "inner")
    line_no = F.col("__before") + (F.col("__id") - F.col("__first_id")) + 1
    return numbered.select("src_file", line_no.cast("long").alias("line_no"), "line")


def bind_fields(
    lines: DataFrame, names: Sequence[str], sep: str = ";", longest: int | None = MAX_TEXT
) -> DataFrame:
    """Parse lines into named text fields the way a bulk load does.

    One trailing ``\\r`` is dropped and empty lines are skipped (lines of spaces are rows).
    The line is split on ``sep`` literally, quotes being data. Fields bind by position;
    missing fields and the null marker ``\\N`` become ``''``, extra fields are dropped and
    every value keeps its first ``longest`` characters, or all of them with None. Keeps ``src_file`` and ``line_no``.
    """
    text = strip_one_cr("line")
    parsed = lines.select("src_file", "line_no", text.alias("__line")).where(F.col("__line") != "")
    parsed = parsed.withColumn("__f", split_fields("__line", sep))
    fields = [field(F.col("__f"), i) for i in range(len(names))]
    if longest is not None:
        fields = [cut(value, longest) for value in fields]
    return parsed.select("src_file", "line_no", *[value.alias(n) for value, n in zip(fields, names, strict=True)])


def cut_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cut the named text columns to their first 255 characters."""
    return df.select(*[cut(c).alias(c) if c in names else F.col(c) for c in df.columns])
