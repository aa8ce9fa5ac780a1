"""Typed builds of the nine warehouse tables from the raw inputs.

Each builder is a lazy DataFrame: Catalyst sees the whole chain from the
Parquet scan to the typed projection, so filters and column pruning reach
the scan.  Writing and validating happen in :mod:`wayfare.plans.warehouse`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.contracts import (
    AIRPORT_CODES,
    DEMOGRAPHICS,
    GLOBAL_TEMPERATURE,
    IMMIGRATION,
)
from wayfare.functions import nth_part, round_int, round_long, whole_number_text
from wayfare.operators.codebook import CODE_LISTS, all_lists, select_label_file
from wayfare.operators.current import latest_per_key, latest_within
from wayfare.operators.joins import broadcast_if_small
from wayfare.session import checkpoint_dir
from wayfare.sources.raw import RawSources


class CodeBook:
    """The five code tables of one label file (by default the base file).

    The file is parsed once per code book: its lists are materialised as a
    small reliable checkpoint, their sizes measured in one job, and a table
    is hinted for broadcast only when its measured size is within the bound.
    """

    def __init__(self, label_files: DataFrame, file_name: str | None = None):
        self.label_files = select_label_file(label_files, file_name)
        self._lists: DataFrame | None = None
        self._sizes: dict[str, int] | None = None

    def lists(self) -> DataFrame:
        """``list, code (text), label`` of the five lists, later line winning."""
        if self._lists is None:
            checkpoint_dir(self.label_files.sparkSession)
            self._lists = all_lists(self.label_files).select("list", "code", "label").checkpoint(eager=True)
        return self._lists

    def table(self, name: str) -> DataFrame:
        spec = CODE_LISTS[name]
        return self.lists().where(F.col("list") == name).select(
            spec.typed_code(F.col("code")).alias("code"), F.col("label").alias(spec.label_col)
        )

    def sizes(self) -> dict[str, int]:
        if self._sizes is None:
            counts = self.lists().groupBy("list").count().collect()
            self._sizes = {name: 0 for name in CODE_LISTS} | {r["list"]: r["count"] for r in counts}
        return self._sizes

    def dim(self, name: str) -> DataFrame:
        """The code table, broadcast-hinted when its measured size is small."""
        return broadcast_if_small(self.table(name), self.sizes()[name])


def typed_arrivals(df: DataFrame, marked: bool = False) -> DataFrame:
    """Raw arrival columns cast to the fact table's types, in its column order.

    If ``marked``, numbers that are not finite or don't fit their type become NULL, and a column ``out_of_range``
    names them; it is NULL where all fit.  Months that :func:`latest_by_month` gives are used as they are, so the rows
    still count as sorted by them.
    """
    casts = {
        "cicid": round_long("cicid"),
        "i94yr": round_int("i94yr"),
        "i94mon": round_int("i94mon"),
        "i94cit": round_int("i94cit"),
        "i94res": round_int("i94res"),
        "arrdate": round_long("arrdate"),
        "i94mode": round_int("i94mode"),
        "depdate": round_long("depdate"),
        "i94bir": round_int("i94bir"),
        "i94visa": round_int("i94visa"),
        "count": round_int("count"),
        "dtadfile": F.col("dtadfile").try_cast("long"),  # text that is no number gives no date
        "biryear": round_int("biryear"),
        "admnum": whole_number_text("admnum"),
    }
    typed = {c: casts.get(c, F.col(c)) for c in IMMIGRATION.column_names}
    if marked:
        limits = dict.fromkeys(INT_COLUMNS, 2.0**31) | dict.fromkeys(LONG_COLUMNS, 2.0**63)
        bad = {c: F.coalesce(F.isnan(c) | (F.bround(c, 0) >= top) | (F.bround(c, 0) < -top), F.lit(False)) for c, top in limits.items()}
        typed |= {c: F.when(~b, typed[c]) for c, b in bad.items()}
        names = F.array_compact(F.array(*[F.when(b, F.lit(c)) for c, b in bad.items()]))
        typed["out_of_range"] = F.when(F.size(names) > 0, names)
        typed |= {c: F.col(f"_{c}") for c in IMMIGRATION.partition_by if f"_{c}" in df.columns}
    return df.select(*[column.alias(name) for name, column in typed.items()])


INT_COLUMNS = ("i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "count", "biryear")
LONG_COLUMNS = ("cicid", "arrdate", "depdate", "admnum")
OUT_OF_RANGE = T.StructType([T.StructField("out_of_range", T.ArrayType(T.StringType()))])


def arrival_outcome_flags(current: DataFrame, codes: CodeBook) -> DataFrame:
    """Mark each row with whether its state and citizenship codes are listed."""
    states = codes.dim("state").select(F.col("code").alias("_state"), F.lit(True).alias("_state_ok"))
    countries = codes.dim("country").select(
        F.col("code").alias("_cit"), F.lit(True).alias("_cit_ok")
    )
    return (
        current.join(states, current["i94addr"] == states["_state"], "left")
        .join(countries, round_int(current["i94cit"]) == countries["_cit"], "left")
        .drop("_state", "_cit")
    )


def arrivals(raw_arrivals: DataFrame, codes: CodeBook, marked: bool = False, latest: Callable[[DataFrame], DataFrame] = latest_per_key) -> DataFrame:
    """The arrivals fact: current records with a listed state and citizenship, typed (``marked`` as in typed_arrivals).

    Loads that write whole rows pick the ``latest`` deliveries by month.

    Semi-joins against the broadcast code tables never multiply rows, even
    when a label file lists a code twice.
    """
    current = latest(raw_arrivals)
    states = codes.dim("state").select(F.col("code").alias("_state"))
    countries = codes.dim("country").select(F.col("code").alias("_cit"))
    kept = current.join(states, current["i94addr"] == states["_state"], "left_semi").join(
        countries, round_int(current["i94cit"]) == countries["_cit"], "left_semi"
    )
    return typed_arrivals(kept, marked)


def latest_by_month(raw: DataFrame) -> DataFrame:
    """The latest delivery of each record, together and sorted by arrival month as the fact table is written.

    Columns ``_i94yr`` and ``_i94mon`` hold the months in the table's types (NULL if they don't fit), as only these are
    known to be sorted: without them a task would sort its rows again to write them, and hold them twice.
    """
    months = {f"_{c}": F.bround(c, 0).try_cast("int") for c in IMMIGRATION.partition_by}
    return latest_within(raw.withColumns(months), tuple(months))


def arrivals_from(src: RawSources) -> tuple[DataFrame, CodeBook]:
    codes = CodeBook(src.labels)
    return arrivals(src.arrivals, codes), codes


def demographics(raw: DataFrame, codes: CodeBook) -> DataFrame:
    """City demographics of listed states, measures cast; the state name is dropped."""
    states = codes.dim("state").select(F.col("code").alias("_state"))
    kept = raw.join(states, raw["state_code"] == states["_state"], "left_semi")
    return kept.select(
        "city",
        F.col("median_age").cast("double").alias("median_age"),
        F.col("male_population").cast("long").alias("male_population"),
        F.col("female_population").cast("long").alias("female_population"),
        F.col("total_population").cast("long").alias("total_population"),
        F.col("number_of_veterans").cast("long").alias("no_of_veterans"),
        F.col("foreign_born").cast("long").alias("foreign_born"),
        F.col("average_household_size").cast("double").alias("avg_household_size"),
        "state_code",
        "race",
        F.col("count").cast("long").alias("count"),
    ).select(*DEMOGRAPHICS.column_names)


def airport_codes(raw: DataFrame, latitude_first: bool = True) -> DataFrame:
    """Airport listing with coordinates split into latitude and longitude text.

    ``coordinates`` holds two values separated by ', ', latitude first unless
    ``latitude_first`` is false; ``coordinates`` itself is kept unchanged.
    """
    first, second = nth_part("coordinates", ", ", 0), nth_part("coordinates", ", ", 1)
    lat, lon = (first, second) if latitude_first else (second, first)
    return raw.select(
        *[F.col(c) for c in raw.columns if c != "elevation_ft" and c != "coordinates"],
        F.col("elevation_ft").cast("double").alias("elevation_ft"),
        "coordinates",
        lat.alias("latitude"),
        lon.alias("longitude"),
    ).select(*AIRPORT_CODES.column_names)


def global_temperature(raw: DataFrame) -> DataFrame:
    """Monthly city temperatures with the month as a zoneless timestamp."""
    return raw.select(
        F.col("dt").cast("timestamp_ntz").alias("date"),
        F.col("AverageTemperature").alias("avg_temperature"),
        F.col("AverageTemperatureUncertainty").alias("avg_temperature_uncertainty"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    ).select(*GLOBAL_TEMPERATURE.column_names)
