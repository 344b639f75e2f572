"""Keyed rows: first row per key, key checks.

Tables here have keys but the storage does not enforce them, so the jobs do. Choosing
"the first row" of a key keeps one row per key in every map task before the shuffle (a
partial group limit), so repeated rows and hot keys shrink before they move and no task
receives a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PICK = "__first"


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
    last: bool = False,
) -> DataFrame:
    """One row per ``key``: the one smallest (or largest with ``last``) by ``order``.

    ``keep`` names the other columns to carry (default: all). Strings compare bytewise
    (UTF-8 order) unless the column carries another collation. Ties in ``order`` are
    broken by the kept values themselves, so the choice never depends on partitioning.

    Written as ``row_number() == 1`` over the key, which Spark plans as a group limit of
    one row per key in each map task before the shuffle and again after it: like a
    map-side combine, a key repeated by many copies reaches the shuffle as at most one row
    per task.
    """
    key = list(key)
    order = list(order)
    if keep is None:
        keep = [c for c in df.columns if c not in key and c not in order]
    carried = [c for c in keep if c not in key and c not in order]
    if not order and not carried:
        return df.select(*key).distinct()
    if not _group_limit_enabled(df):
        # Without the per-task group limit a window would bring every copy of a hot key
        # to one task; an aggregation combines map-side instead.
        agg = F.max if last else F.min
        picked = df.groupBy(*key).agg(agg(F.struct(*order, *carried)).alias(_PICK))
        return picked.select(*key, *[F.col(f"{_PICK}.{c}").alias(c) for c in order + carried])
    direction = F.desc if last else F.asc
    ranking = Window.partitionBy(*key).orderBy(*[direction(c) for c in order + carried])
    rows = df.select(*key, *order, *carried)
    picked = rows.withColumn(_PICK, F.row_number().over(ranking)).where(F.col(_PICK) == 1)
    return picked.select(*key, *order, *carried)


def _group_limit_enabled(df: DataFrame) -> bool:
    """Whether the optimizer inserts the per-task group limit under ``row_number() == 1``."""
    value = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    try:
        return int(value) >= 1
    except ValueError:
        return True


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row counts."""
    return df.groupBy(*key).count().where(F.col("count") > 1)
