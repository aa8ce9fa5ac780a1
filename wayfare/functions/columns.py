"""Scalar column functions, all built from JVM-side Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers in the arrival extracts count days from this date.
SAS_EPOCH = "1960-01-01"

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_int(c: Column | str) -> Column:
    """Double to int, rounding half to even; out-of-range values fail the job."""
    return F.bround(_col(c), 0).cast("int")


def round_long(c: Column | str) -> Column:
    """Double to long, rounding half to even."""
    return F.bround(_col(c), 0).cast("long")


def whole_number_text(c: Column | str) -> Column:
    """Decimal text of a whole-number double, with no fraction or exponent."""
    return round_long(c).cast("string")


def sas_date(c: Column | str) -> Column:
    """Day number (days since 1960-01-01) to a date; NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), round_int(c))


def char_date(c: Column | str, fmt: str) -> Column:
    """Eight-digit character date to a date; anything else gives NULL, never an error."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, fmt))


def trim_blanks(c: Column | str) -> Column:
    """Remove blanks and tabs at both ends."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def nth_part(c: Column | str, sep: str, i: int) -> Column:
    """Item ``i`` (0-based) of ``c`` split on the literal ``sep``; NULL when absent."""
    return F.get(F.split(_col(c), re.escape(sep)), i)


def degrees_from_hemisphere(c: Column | str) -> Column:
    """Text like ``57.05N`` or ``10.33W`` to signed decimal degrees (S and W negative)."""
    c = F.upper(F.trim(_col(c)))
    value =F.regexp_extract(c, r"^([0-9]+(?:\.[0-9]*)?)[NSEW]$", 1)
    num = F.when(value != "", value.cast("double"))
    return F.when(c.endswith("S") | c.endswith("W"), -num).otherwise(num)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in decimal degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
