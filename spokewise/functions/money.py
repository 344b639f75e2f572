"""Money stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Optional spaces, sign, digits, optional point and digits, optional exponent, spaces; no line break after.
MONEY_SHAPE = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"


def money_pattern_ok(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike(MONEY_SHAPE)


def read_money(text: Column | str) -> Column:
    """Text balance as decimal(18,2), rounded to cents; null if it does not read or fit."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(money_pattern_ok(t), F.trim(t).try_cast(MONEY_TYPE))


def money(value: Column) -> Column:
    """Bring a money expression back to decimal(18,2); null if it no longer fits."""
    return value.try_cast(MONEY_TYPE)
