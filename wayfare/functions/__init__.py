"""Column expressions used by the loads and the queries."""

from wayfare.functions.columns import (
    char_date,
    degrees_from_hemisphere,
    great_circle_km,
    nth_part,
    round_int,
    round_long,
    sas_date,
    trim_blanks,
    whole_number_text,
)

__all__ = [
    "char_date",
    "degrees_from_hemisphere",
    "great_circle_km",
    "nth_part",
    "round_int",
    "round_long",
    "sas_date",
    "trim_blanks",
    "whole_number_text",
]
