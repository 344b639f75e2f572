"""Idempotent per-batch outputs for ``foreachBatch`` and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``path`` in partition ``batch_id``.

    Dynamic partition overwrite replaces exactly the partitions this batch writes, so a
    replayed batch leaves one copy of its rows.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All committed batches under ``path``, or None before the first commit."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_batches_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batches under ``path``; no rows before the first commit."""
    found = read_batches(spark, path, schema)
    if found is None:
        return spark.createDataFrame([], schema)
    return found
