"""Readers of the original file formats, as round trips through files the tests write."""

from __future__ import annotations

import datetime as dt
import os

from tests.inputs import LABEL_TEXT
from wayfare.operators import codebook
from wayfare.sources import read_airports_csv, read_demographics_csv, read_label_text, read_temperatures_csv


def test_demographics_csv_renames_headers(spark, fresh_dir):
    path = os.path.join(fresh_dir, "demo.csv")
    with open(path, "w") as f:
        f.write("City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
                "Foreign-born;Average Household Size;State Code;Race;Count\n")
        f.write("Town ;Land;30.5;10;11;21;2;5;2.5;SA;White;7\n")
    df = read_demographics_csv(spark, path)
    assert df.columns[:3] == ["city", "state", "median_age"]
    assert df.collect()[0]["city"] == "Town " and dict(df.dtypes)["count"] == "string"


def test_airport_and_temperature_csv_with_declared_types(spark, fresh_dir):
    a = os.path.join(fresh_dir, "airports.csv")
    with open(a, "w") as f:
        f.write("ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,local_code,coordinates\n")
        f.write('A1,heliport,Pad,12,NA,XX,XX-1,Town,,,,"10.5, -20.25"\n')
    row = read_airports_csv(spark, a).collect()[0]
    assert row["elevation_ft"] == 12 and row["coordinates"] == "10.5, -20.25" and row["gps_code"] is None
    t = os.path.join(fresh_dir, "temps.csv")
    with open(t, "w") as f:
        f.write("dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude\n")
        f.write("1743-11-01,6.068,1.737,Town,Land,57.05N,10.33E\n1744-05-01,,,Town,Land,57.05N,10.33E\n")
    rows = read_temperatures_csv(spark, t).orderBy("dt").collect()
    assert rows[0]["dt"] == dt.date(1743, 11, 1) and rows[1]["AverageTemperature"] is None


def test_label_text_files_parse_like_the_table(spark, fresh_dir):
    for name, text in (("crlf.sas", LABEL_TEXT.replace("\n", "\r\n")), ("lf.sas", LABEL_TEXT)):
        with open(os.path.join(fresh_dir, name), "w", newline="") as f:
            f.write(text)
    files = read_label_text(spark, [os.path.join(fresh_dir, "crlf.sas"), os.path.join(fresh_dir, "lf.sas")])
    entries = codebook.extract_code_entries(files)
    per_file = {r["file_name"].rsplit("/", 1)[-1]: r["count"] for r in entries.groupBy("file_name").count().collect()}
    assert per_file == {"crlf.sas": 13, "lf.sas": 13}  # the repeated SB entry counts once
