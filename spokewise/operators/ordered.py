"""Ordered scans per key that do not put a whole key group into one task.

``Window.partitionBy(key).orderBy(t)`` sorts every row of a key in a single task; one hot
key (a depot account holding a tenth of all trips) then becomes one huge task. These
operators partition the scan by (key, time bucket) instead and stitch the buckets together
through a small per-bucket summary table, which has one row per (key, bucket). The
windowed rows are checkpointed to the shared checkpoint folder before they are read a
second time, so the input is computed once and a lost executor does not redo it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long spans since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / (seconds * 1_000_000)).cast("long")


def previous_row(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the previous row of the
    same ``key`` in ``order``, or null on the key's first row.

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of the leading
    timestamp). Rows are ranked inside (key, bucket); the first row of a bucket takes the
    last row of the nearest earlier bucket of its key, found in the per-bucket summary.
    """
    key = list(key)
    order = list(order)
    carry = list(carry)
    b = "__bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*key, b).orderBy(*order)
    for c in carry:
        rows = rows.withColumn(prefix + c, F.lag(c).over(w))
    # Read three times below (later rows, first rows, bucket summary): checkpoint once
    # so the input's lineage (often a deduplicating shuffle) runs once.
    rows = rows.withColumn("__pos", F.row_number().over(w)).checkpoint(eager=True)

    others = [c for c in carry if c not in order]
    last = rows.groupBy(*key, b).agg(F.max(F.struct(*order, *others)).alias("__last"))
    wb = Window.partitionBy(*key).orderBy(b)
    carried = last.select(*key, b, F.lag("__last").over(wb).alias("__carry"))

    firsts = rows.where(F.col("__pos") == 1).join(carried, key + [b], "inner")
    for c in carry:
        firsts = firsts.withColumn(prefix + c, F.col(f"__carry.{c}"))
    firsts = firsts.drop("__carry")
    rest = rows.where(F.col("__pos") > 1)
    return rest.unionByName(firsts).drop("__pos", b)


def running_total(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of the key up to and including this
    row in ``order``. ``bucket`` must be non-decreasing in ``order``.

    Inside each (key, bucket) a window gives the local running sum; the totals of earlier
    buckets of the key come from the per-bucket summary.
    """
    key = list(key)
    b = "__bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Read twice below (bucket totals, local sums): checkpoint once so the input's
    # lineage runs once.
    rows = rows.withColumn("__local", F.sum(value).over(w)).checkpoint(eager=True)
    totals = rows.groupBy(*key, b).agg(F.sum(value).alias("__bucket_total"))
    wb = Window.partitionBy(*key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key, b, F.coalesce(F.sum("__bucket_total").over(wb), F.lit(0)).alias("__offset")
    )
    rows = rows.join(offsets, key + [b], "inner")
    return rows.withColumn(out, F.col("__offset") + F.col("__local")).drop(
        "__local", "__offset", b
    )


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Adds each row's place, from 0, in the table's own order.

    `rows` must keep its partitions and their order when read again, as a checkpoint does. Only one
    row for each partition is ever brought together.
    """
    marked = rows.withColumn("_row", F.monotonically_increasing_id())
    part = F.shiftright("_row", 33)
    sizes = marked.groupBy(part.alias("_part")).count()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    placed = marked.join(F.broadcast(starts), part == F.col("_part"))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(name, place).drop("_row", "_part", "_start")
