"""Overlapping time spans within a key, without pairing every row of a key with every other.

Spans are half-open ``[start, end)``. Sorting a key's spans by start, span ``i`` overlaps
exactly the later spans ``j`` with ``start_j < end_i``: a contiguous run of ranks
``(rank_i, reach_i]``. Ranks and reaches are running counts over one timeline of start and
end events, computed with a bucketed ordered scan, so only real overlapping pairs are ever
generated and hot keys are split by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.ordered import DEFAULT_BUCKET_SECONDS, running_total, time_bucket

#: Partners of a span that are listed in one row at a time.
PARTNERS_A_ROW = 1000


def rank_and_reach(
    spans: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[str],
    carry: Sequence[str] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per span: ``key``, ``start``, ``tiebreak``, ``carry``, plus ``rank`` (1-based, by
    start then ``tiebreak``) and ``reach`` (the number of the key's spans starting strictly
    before this span's end). ``(key, start, tiebreak)`` must identify a span.

    One ordered scan over the key's events does both: each span contributes a start event
    counting 1 and an end event counting 0, sorted by (time, end before start, tiebreak).
    The running count at a start event is the span's rank; at an end event it is the number
    of starts strictly earlier, the reach. The result is checkpointed to the shared folder
    because callers read it twice.
    """
    key, tiebreak = list(key), list(tiebreak)
    carry = [c for c in carry if c not in key and c not in tiebreak and c != start]
    ident = [*key, start, *tiebreak]
    starts = spans.select(
        *ident, F.col(start).alias("__t"), F.lit(1).alias("__kind"),
        *[F.col(c) for c in carry],
    )
    ends = spans.select(
        *ident, F.col(end).alias("__t"), F.lit(0).alias("__kind"),
        *[F.lit(None).cast(spans.schema[c].dataType).alias(c) for c in carry],
    )
    counted = running_total(
        starts.unionByName(ends),
        key,
        ["__t", "__kind", *tiebreak],
        time_bucket("__t", bucket_seconds),
        "__kind",
        "__count",
    )
    ranks = counted.where(F.col("__kind") == 1).select(
        *ident, *carry, F.col("__count").cast("long").alias("rank")
    )
    reaches = counted.where(F.col("__kind") == 0).select(
        *ident, F.col("__count").cast("long").alias("reach")
    )
    return ranks.join(reaches, ident, "inner").checkpoint(eager=True)


def overlapping_pairs(
    spans: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[str],
    carry: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every unordered pair of overlapping spans of a key, as ``a`` (earlier by start and
    ``tiebreak``) and ``b``. ``carry`` columns come out as ``<c>_a`` and ``<c>_b``.

    Each span lists the ranks of its partners, ``rank + 1`` to ``reach``, and one join on
    (key, rank) fetches them; the work is proportional to the spans plus the pairs found. The
    ranks are listed in runs, so that a span with a far-off end holds no array of them all.
    """
    key = list(key)
    ranked = rank_and_reach(spans, key, start, end, tiebreak, carry, bucket_seconds)
    runs = ranked.where(F.col("reach") > F.col("rank")).select(
        *key,
        *[F.col(c).alias(f"{c}_a") for c in carry],
        "reach",
        F.explode(F.sequence(F.col("rank") + 1, "reach", F.lit(PARTNERS_A_ROW).cast("long"))).alias("__from"),
    )
    last = F.least(F.col("__from") + PARTNERS_A_ROW - 1, "reach")
    a = runs.withColumn("rank", F.explode(F.sequence("__from", last))).drop("__from", "reach")
    b = ranked.select(*key, "rank", *[F.col(c).alias(f"{c}_b") for c in carry])
    return a.join(b, key + ["rank"], "inner").drop("rank")


def overlap_summary(
    spans: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per key: ``pairs`` of overlapping spans and ``max_concurrent`` spans at one instant.

    One ordered scan of +1 (start) and -1 (end) events, ends first at equal times: the
    running count is the number of spans active, its maximum is ``max_concurrent``, and at
    each start the count of spans already active (the count minus the new one) is the
    number of earlier spans it overlaps, whose sum is ``pairs``.
    """
    key = list(key)
    ups = spans.select(*key, F.col(start).alias("__t"), F.lit(1).alias("__d"))
    downs = spans.select(*key, F.col(end).alias("__t"), F.lit(-1).alias("__d"))
    sweep = running_total(
        ups.unionByName(downs), key, ["__t", "__d"], time_bucket("__t", bucket_seconds), "__d", "__active"
    )
    return sweep.groupBy(*key).agg(
        F.sum(F.when(F.col("__d") == 1, F.col("__active") - 1)).cast("long").alias("pairs"),
        F.max("__active").cast("long").alias("max_concurrent"),
    )
