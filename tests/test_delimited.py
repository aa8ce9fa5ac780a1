"""Raw tables from delimited text, and a refresh that starts from them."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from tests.inputs import arrival, write_source
from wayfare.plans import warehouse as jobs
from wayfare.plans.warehouse import REFRESH_ORDER, Warehouse
from wayfare.sources.raw import DEMOGRAPHICS_HEADERS, RAW_SCHEMAS

# Made-up rows with separators, quotes, line breaks, blanks and empty texts inside fields.
CITIES = [
    ("Old; Town", "STATE_0", "30.5", "10", "11", "21", "2", "5", "2.5", "SA", "Group A", "7"),
    (' Say "Hi" ', "STATE_1", None, "10", "11", "21", None, "5", "2.5", "SB", "Group B", "8"),
]
AIRPORTS = [
    ("A1", "heliport", 'The "Pad", north\r\nside', 12, "NA", "XX", "XX-1", "Town", None, "", None, "10.5, -20.25"),
    ("A2", "heliport", '"', None, "NA", "XX", "XX-1", None, None, None, None, "1.5, 2.5"),
]
TEMPERATURES = [(dt.date(1743, 11, 1), 6.068, 1.737, "Town", "Land", "57.05N", "10.33E"), (dt.date(1744, 5, 1), None, None, "Town", "Land", "57.05N", "10.33E")]


def as_text(header, rows, sep, end):
    """Delimited text in which an empty text is quoted and a missing value is not."""
    out = io.StringIO()
    csv.writer(out, delimiter=sep, lineterminator=end, quoting=csv.QUOTE_NOTNULL).writerows([header, *rows])
    return out.getvalue()


def source_files(spark):
    airports, temperatures = (RAW_SCHEMAS[t].names for t in ("airport_listing", "city_temperatures"))
    turned = [tuple(reversed(r)) for r in AIRPORTS[1:]]
    return spark.createDataFrame([
        ("cities/1.csv", as_text(list(DEMOGRAPHICS_HEADERS), CITIES, ";", "\r\n")),
        ("airports/1.csv", as_text(airports, AIRPORTS[:1], ",", "\n").rstrip("\n")),
        ("airports/2.csv", as_text([n.upper() for n in reversed(airports)], turned, ",", "\n")),
        ("airports/3.csv", ""), ("airports/4.csv", None),
        ("temperatures/1.csv", as_text(temperatures, TEMPERATURES, ",", "\n")),
    ], "file_name string, content string")


def test_refresh_from_files_equals_one_from_tables(spark, fresh_dir):
    source = write_source(spark, f"{fresh_dir}/in", [arrival(), arrival(cicid=2.0)], None, CITIES, AIRPORTS, TEMPERATURES)
    source_files(spark).write.parquet(f"{source}/source_files.parquet")
    jobs.refresh_warehouse(spark, source, f"{fresh_dir}/tables")
    report = {(r["table"], r["column"]): r[2:] for r in jobs.refresh_from_source_files(spark, source, f"{fresh_dir}/files").collect()}
    for table in REFRESH_ORDER:
        a, b = (Warehouse.at(spark, f"{fresh_dir}/{w}").read(table) for w in ("tables", "files"))
        assert a.count() > 0 and sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert report["airport_codes", "name"] == (2, 0, len(AIRPORTS[0][2])) and report["airport_codes", "elevation_ft"] == (2, 1, None)
