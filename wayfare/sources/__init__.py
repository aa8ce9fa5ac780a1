"""Readers for the raw inputs, each with a declared schema."""

from wayfare.sources.raw import (
    RAW_SCHEMAS,
    RAW_TABLES,
    RawSources,
    read_airports_csv,
    read_demographics_csv,
    read_label_text,
    read_raw,
    read_temperatures_csv,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "RawSources",
    "read_airports_csv",
    "read_demographics_csv",
    "read_label_text",
    "read_raw",
    "read_temperatures_csv",
]
