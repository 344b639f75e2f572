"""Session settings the jobs rely on.

Trip times carry no zone. Every job reads them as UTC instants, so the session zone must
be UTC for ``hour()``, ``to_date()`` and minute differences to mean wall-clock values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint dir).
    Jobs that cut lineage or publish tables write below it, so executors on any host can
    read what another wrote.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if directory:
        spark.sparkContext.setCheckpointDir(directory)
        return spark.sparkContext.getCheckpointDir() or directory
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the checkpoint folder for one run of ``job``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
