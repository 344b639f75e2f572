"""Column expressions shared by the jobs: times, durations, tariffs, text and money."""

from spokewise.functions.fares import tier_charge
from spokewise.functions.money import money_pattern_ok, read_money
from spokewise.functions.text import cut, field, split_fields, strip_one_cr
from spokewise.functions.times import (
    elapsed_minutes,
    packed_digits,
    packed_minutes,
    parse_trip_time,
)

__all__ = [
    "cut",
    "elapsed_minutes",
    "field",
    "money_pattern_ok",
    "packed_digits",
    "packed_minutes",
    "parse_trip_time",
    "read_money",
    "split_fields",
    "strip_one_cr",
    "tier_charge",
]
