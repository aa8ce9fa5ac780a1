"""Small raw inputs built by the tests.  All names, codes and values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from wayfare.sources.raw import RAW_SCHEMAS

# A label file with every layout: value blocks with unquoted and quoted
# codes, tabs, doubled quotes, '=' and ';' inside labels, a repeated entry,
# a relabelled code, and the visa list inside a comment.  Made up.
LABEL_TEXT = (
    "libname fmt 'somewhere' ;\n"
    "/* ORIGIN - a comment with no entries */\n"
    "  value i94cntyl\n"
    "   100 =  'NORTHLAND '\n"
    "     7  =  'FAR ISLES, THE'\n"
    "   101 =  'NORTHLAND' ;\n"
    "  value $i94prtl\n"
    "   'P01'\t=\t'KING''S QUAY, SA      '\n"
    "   'PQ'\t\t=\t'SHORT CODE'\n"
    "   '007' \t=\t'A=B; C'\n"
    ";\n"
    "value i94model\n"
    "\t1 = 'Air'\n"
    "\t9 = 'Unstated' ;\n"
    "value i94addrl\n"
    "\t'SA'='STATE_0'\n"
    "\t'SB'='STATE_1'\n"
    "\t'SB'='STATE_1'\n"
    "\t'99'='OTHER' ;\n"
    "/* I94VISA - categories:\n"
    "   1 = Work\n"
    "   2 = Holiday\n"
    "*/\n"
)

ARRIVAL_COLUMNS = [f.name for f in RAW_SCHEMAS["arrival_records"].fields]


def arrival(**kw):
    """A raw arrival row with plausible defaults; keyword arguments override."""
    row = dict(
        cicid=1.0, i94yr=2016.0, i94mon=4.0, i94cit=100.0, i94res=100.0, i94port="P01",
        arrdate=20545.0, i94mode=1.0, i94addr="SA", depdate=20550.0, i94bir=30.0, i94visa=2.0,
        count=1.0, dtadfile="20160401", visapost=None, occup=None, entdepa="G", entdepd="O",
        entdepu=None, matflag="M", biryear=1986.0, dtaddto="07012016", gender="F", insnum=None,
        airline="XX", admnum=12345678901.0, fltno="100", visatype="B2",
        extract_file="extracts/a_2016_04.parquet", received_at=dt.datetime(2016, 5, 3, 10, 0, 0),
    )
    row.update(kw)
    return tuple(row[c] for c in ARRIVAL_COLUMNS)


def write_source(spark: SparkSession, folder: str, arrivals=None, labels=None, demographics=None,
                 airports=None, temperatures=None) -> str:
    """Write the five raw tables (empty unless given) as ``<folder>/<table>.parquet``."""
    tables = {
        "arrival_records": arrivals or [],
        "label_files": labels if labels is not None else [("labels/base.sas", LABEL_TEXT)],
        "city_demographics": demographics or [],
        "airport_listing": airports or [],
        "city_temperatures": temperatures or [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
