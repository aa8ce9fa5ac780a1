"""Raw inputs of the warehouse and their declared schemas.

Every reader passes an explicit schema, so no job pays for an inference
pass over a large file and a drifting source fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

D, S, L = T.DoubleType(), T.StringType(), T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ARRIVAL_RECORDS = _schema(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S), ("extract_file", S),
    ("received_at", T.TimestampNTZType()),
)

LABEL_FILES = _schema(("file_name", S), ("content", S))

CITY_DEMOGRAPHICS = _schema(
    ("city", S), ("state", S), ("median_age", S), ("male_population", S),
    ("female_population", S), ("total_population", S), ("number_of_veterans", S),
    ("foreign_born", S), ("average_household_size", S), ("state_code", S),
    ("race", S), ("count", S),
)

AIRPORT_LISTING = _schema(
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", L), ("continent", S),
    ("iso_country", S), ("iso_region", S), ("municipality", S), ("gps_code", S),
    ("iata_code", S), ("local_code", S), ("coordinates", S),
)

CITY_TEMPERATURES = _schema(
    ("dt", T.DateType()), ("AverageTemperature", D), ("AverageTemperatureUncertainty", D),
    ("City", S), ("Country", S), ("Latitude", S), ("Longitude", S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "arrival_records": ARRIVAL_RECORDS,
    "label_files": LABEL_FILES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_listing": AIRPORT_LISTING,
    "city_temperatures": CITY_TEMPERATURES,
}
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table, ``<source_dir>/<table>.parquet``, with its declared schema."""
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


class RawSources:
    """The five raw tables of one input folder, read lazily and once per object."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.table("arrival_records")

    @cached_property
    def labels(self) -> DataFrame:
        return self.table("label_files")

    @cached_property
    def demographics(self) -> DataFrame:
        return self.table("city_demographics")

    @cached_property
    def airports(self) -> DataFrame:
        return self.table("airport_listing")

    @cached_property
    def temperatures(self) -> DataFrame:
        return self.table("city_temperatures")


# Headers of the semicolon-separated demographics file and the raw column
# names they are stored under.
DEMOGRAPHICS_HEADERS = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}


def read_demographics_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the demographics CSV (header, every column text) under raw column names.

    Headers absent from the file are ignored; unknown headers are kept as they are.
    """
    raw = spark.read.csv(path, header=True, sep=sep, inferSchema=False, escape='"')
    renames = {h: n for h, n in DEMOGRAPHICS_HEADERS.items() if h in raw.columns}
    return raw.withColumnsRenamed(renames)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport listing CSV with its declared schema; names may hold quotes and line breaks."""
    return spark.read.csv(path, header=True, schema=AIRPORT_LISTING, enforceSchema=False, escape='"', multiLine=True)


def read_temperatures_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the city temperature CSV with its declared schema."""
    return spark.read.csv(
        path, header=True, schema=CITY_TEMPERATURES, enforceSchema=False, dateFormat="yyyy-MM-dd"
    )


def read_label_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read code-label text files as ``(file_name, content)``, one row per file.

    Each file becomes one row (``wholetext``), so line numbers stay stable
    whatever the line endings; files are read in parallel across tasks.
    """
    return (
        spark.read.text(paths, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    )
