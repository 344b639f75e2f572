"""Keyed tables in the session's catalog.

Each store is a database of the catalog whose tables lie below one folder. Spark writes, appends
to and replaces them. Parquet has no keys, so a table's key stands in its properties and is checked
before rows are written: a batch that breaks it is refused whole, and the table stays as it was.
A table enters the catalog once it is written, so a job that was stopped finds the finished ones.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.session import fresh_work_dir

#: The table property that names the key columns.
KEY = "spokewise.key"


class KeyViolation(ValueError):
    """Rows share a key that the table declares unique."""


class TableExists(RuntimeError):
    """A committed table is in the way of a create-only write."""


class RowsRejected(ValueError):
    """Rows break a column rule; the whole batch is refused."""


def check_rows(df: DataFrame, not_null: Sequence[str] = (), max_length: int | None = None) -> None:
    """Raise :class:`RowsRejected` if any row has a null in ``not_null`` or a string value
    longer than ``max_length``. One aggregation pass; only the violation counts come back.
    """
    checks = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in not_null]
    if max_length is not None:
        checks += [
            F.count_if(F.length(f.name) > max_length).alias(f"length:{f.name}")
            for f in df.schema.fields
            if f.dataType.simpleString() == "string"
        ]
    if not checks:
        return
    counts = df.agg(*checks).first().asDict()
    bad = {rule: n for rule, n in counts.items() if n}
    if bad:
        raise RowsRejected(f"rows refused, nothing written: {bad}")


def check_key(rows: DataFrame, key: Sequence[str], stored: DataFrame | None = None) -> None:
    """Raise :class:`KeyViolation` if a key repeats in ``rows`` or is in ``stored`` already."""
    if not key:
        return
    clash = rows.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if not clash and stored is not None:
        clash = stored.select(*key).join(rows, list(key), "left_semi").limit(1).collect()
    if clash:
        raise KeyViolation(f"key {list(key)} repeats, e.g. {clash[0].asDict()}")


class TableStore:
    """A database of keyed tables below ``root``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"spokewise_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> TableStore:
        """A new store below the session's checkpoint folder."""
        return cls(spark, fresh_work_dir(spark, job))

    def table(self, name: str) -> str:
        """The table's full name, as SQL and ``spark.table`` take it."""
        return f"{self.database}.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def key(self, name: str) -> list[str]:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.table(name)}").collect()
        return next((row["value"].split(",") for row in properties if row["key"] == KEY), [])

    def create(self, name: str, schema: StructType | str, key: Sequence[str] = ()) -> bool:
        """Create an empty table if there is none; returns whether it created one."""
        if self.exists(name):
            return False
        self.write(name, self.spark.createDataFrame([], schema), key, if_exists="fail", verify_key=False)
        return True

    def write(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] | None = None,
        if_exists: str = "replace",
        verify_key: bool = True,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the table ``name`` and return it, read back.

        ``key`` defaults to the key the table was created with. Rows are checked for repeated keys
        first, unless the caller's plan already guarantees one row per key (``verify_key=False``),
        which saves a shuffle. ``if_exists='fail'`` raises :class:`TableExists` if there is a table.
        """
        present = self.exists(name)
        if present and if_exists == "fail":
            raise TableExists(f"table {name} already exists in {self.root}")
        key = list(key) if key is not None else self.key(name) if present else []
        if key and verify_key:
            df = df.checkpoint()
            check_key(df, key)
        # A folder of its own for each attempt: what a stopped one left is in nobody's way.
        writer = df.write.format("parquet").option("path", f"{self.root}/{name}-{uuid.uuid4().hex}")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.mode("errorifexists" if if_exists == "fail" else "overwrite").saveAsTable(self.table(name))
        if key:
            self.spark.sql(f"ALTER TABLE {self.table(name)} SET TBLPROPERTIES ('{KEY}' = '{','.join(key)}')")
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        not_null: Sequence[str] = (),
        max_length: int | None = None,
    ) -> DataFrame:
        """Add rows to a table, which is created if absent; returns the table.

        All or nothing: a null in a ``not_null`` column, a text value over ``max_length``, a column
        the table lacks, or a key that repeats within the rows or is stored already refuses the
        whole batch. Table columns missing from ``df`` get nulls.
        """
        if not self.exists(name):
            check_rows(df, not_null, max_length)
            return self.write(name, df)
        current = self.read(name)
        extra = [c for c in df.columns if c not in current.columns]
        if extra:
            raise RowsRejected(f"table {name} has no columns {extra}; add them first")
        key = self.key(name)
        rows = df.select(*[
            F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in current.schema.fields
        ])
        if key or not_null or max_length is not None:
            rows = rows.checkpoint()
            check_rows(rows, not_null, max_length)
            check_key(rows, key, current)
        rows.write.insertInto(self.table(name))
        return self.read(name)

    def replace_partitions(self, name: str, df: DataFrame) -> DataFrame:
        """Replace only the partitions that ``df`` has rows for; the files of others stay."""
        columns, setting = self.read(name).columns, "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            df.select(*columns).write.insertInto(self.table(name), overwrite=True)
        finally:
            self.spark.conf.set(setting, before)
        return self.read(name)
