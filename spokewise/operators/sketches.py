"""Approximate aggregates that keep memory bounded per task.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), mergeable per group;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), which return values that
  occur in the data;
* heavy hitters: Misra-Gries summaries of ``k`` counters built per partition from Arrow
  batches and added across partitions. Each counter undercounts by at most the
  partition's rows / (k + 1), so summed estimates undercount by at most N / (k + 1);
* sampling: a keep/drop draw from a hash of a seed and the row's key, so the sample does
  not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_HASH_SPACE = float(1 << 53)


def keyed_draw(key: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) fixed by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_HASH_SPACE)


def keyed_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, by a draw on its key."""
    return df.where(keyed_draw(key, seed) < F.lit(fraction))


def _misra_gries(columns: list[str], k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for batch in batches:
            rows += len(batch)
            vc = batch.groupby(columns, dropna=False, sort=False).size()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = (
            counts.rename("count").reset_index()
            if counts is not None and len(counts)
            else pd.DataFrame({c: pd.Series(dtype=object) for c in columns} | {"count": pd.Series(dtype="int64")})
        )
        out["count"] = out["count"].astype("int64")
        out["rows"] = 0
        total = pd.DataFrame({c: [None] for c in columns} | {"count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    support: float,
    error: float,
) -> tuple[DataFrame, Column]:
    """Values of ``columns`` occurring in at least ``support`` of the rows.

    Returns ``(candidates, n)`` where candidates has ``columns`` and ``estimate`` (never
    above the true count, at most ``error * N`` below it), restricted to estimates of at
    least ``(support - error) * N``. Rows below ``(support - error) * N`` never appear.
    """
    columns = list(columns)
    k = int(1.0 / error) + 1
    schema = StructType(
        [StructField(c, StringType()) for c in columns]
        + [StructField("count", LongType()), StructField("rows", LongType())]
    )
    summaries = df.select(*columns).mapInPandas(_misra_gries(columns, k), schema)
    merged = summaries.groupBy(*columns).agg(
        F.sum("count").alias("estimate"), F.sum("rows").alias("rows")
    ).checkpoint(eager=True)
    total = merged.agg(F.sum("rows")).first()[0] or 0
    keep = (F.col("rows") == 0) & (F.col("estimate") >= F.lit((support - error) * total))
    return merged.where(keep).select(*columns, "estimate"), F.lit(total)
