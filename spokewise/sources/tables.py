"""Reading the stored tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Parquet carries the
schema, so nothing is inferred from text, and Spark prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_FIELDS = ["bid", "uid", "origin", "start_t", "dest", "end_t"]
TRIP_KEY = ["bid", "uid", "start_t"]
LINE_ORDER = ["src_file", "line_no"]
RIDER_FIELDS = ["uid", "uname", "phone", "balance"]
ASSIGNMENT_FIELDS = ["department", "sid", "sname", "ssex", "campus", "dormitory", "price_standard"]
PHONE_FIELDS = ["doname", "phone"]
REPAIR_FIELDS = ["bid", "repaired_at", "work"]
REPAIR_KEY = ["bid", "repaired_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
