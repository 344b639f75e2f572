"""Table changes as DataFrame transformations.

Parquet tables cannot be updated in place, so an "update" returns the new table, which the
job writes to a new location. Matching is a left join against a source reduced to one row
per key, so a target row changes at most once however many source rows share its key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.money import money

_MATCHED = "__matched"
_SRC = "__src_"


def add_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add nullable columns given as {name: Spark SQL type}; existing rows get null.

    Columns already present are left as they are, so adding twice is harmless.
    """
    for name, sql_type in columns.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(sql_type))
    return df


def set_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set a column on every row from an expression over the row."""
    return df.withColumn(name, value)


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, str],
    fee: tuple[str, object] | None = None,
) -> DataFrame:
    """Set target columns from a joined source, like ``UPDATE t, s SET ... WHERE t.k = s.k``.

    ``source`` must hold at most one row per ``key``. ``assignments`` maps a target column
    to the source column that sets it. Unmatched target rows keep their values; a source
    value of null is written as null (a match flag, not ``coalesce``, decides).
    ``fee=(column, amount)`` subtracts ``amount`` from that money column on every matched
    row, once, after the assignments.
    """
    key = list(key)
    renamed = source.select(
        *key,
        *[F.col(c).alias(_SRC + c) for c in source.columns if c not in key],
        F.lit(True).alias(_MATCHED),
    )
    joined = target.join(renamed, key, "left")
    matched = F.coalesce(F.col(_MATCHED), F.lit(False))
    out = joined
    for column, src_column in assignments.items():
        out = out.withColumn(
            column, F.when(matched, F.col(_SRC + src_column)).otherwise(F.col(column))
        )
    if fee is not None:
        column, amount = fee
        out = out.withColumn(
            column, F.when(matched, money(F.col(column) - F.lit(amount))).otherwise(F.col(column))
        )
    return out.select(*target.columns, *[c for c in assignments if c not in target.columns])
