"""The trip tariff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds in minutes, inclusive, of fares 1, 2 and 3; longer or untimed trips pay 4.
DEFAULT_BOUNDS = (30, 60, 90)


def tier_charge(minutes: Column | str, bounds: Sequence[int] = DEFAULT_BOUNDS) -> Column:
    """Fare tier of a duration: 1 up to the first bound, 2 up to the second, ...

    A null duration fails every test and pays the last tier, as does anything above the
    last bound. Negative durations pay the first tier.
    """
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    expr = None
    for tier, bound in enumerate(bounds, start=1):
        expr = F.when(m <= bound, F.lit(tier)) if expr is None else expr.when(m <= bound, F.lit(tier))
    return expr.otherwise(F.lit(len(bounds) + 1)).cast("int")
