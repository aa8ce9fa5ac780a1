"""Queries over monthly city temperatures.

A place is a distinct (City, Latitude, Longitude): two places may share a
city name.  Per-place windows are bounded by the length of the record
(at most a few thousand months), whatever the number of places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.plans.arrivals import arrivals_of
from wayfare.sources.raw import RawSources

PLACE = ("City", "Latitude", "Longitude")


def place_out() -> list[F.Column]:
    """The place columns under their output names."""
    return [F.col("City").alias("city"), F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude")]


def _temps(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawSources(spark, source_dir).temperatures


def temperature_climatology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-run mean temperature per place and calendar month."""
    t = _temps(spark, source_dir)
    return t.groupBy(*PLACE, F.month("dt").alias("month")).agg(
        F.count("AverageTemperature").alias("readings"),
        F.avg("AverageTemperature").alias("mean_temperature"),
    ).select(*place_out(), "month", "readings", "mean_temperature")


def complete_years(t: DataFrame) -> DataFrame:
    """Annual means of years with twelve readings: ``City, Latitude, Longitude, year, annual_mean``."""
    return (
        t.where(F.col("AverageTemperature").isNotNull())
        .groupBy(*PLACE, F.year("dt").alias("year"))
        .agg(F.count_distinct(F.month("dt")).alias("months"), F.avg("AverageTemperature").alias("annual_mean"))
        .where(F.col("months") == 12)
        .drop("months")
    )


def temperature_annual_anomalies(
    spark: SparkSession, source_dir: str, base_from: int = 1951, base_to: int = 1980
) -> DataFrame:
    """Annual means per place and their departure from the place's baseline period."""
    years = complete_years(_temps(spark, source_dir))
    in_base = (F.col("year") >= base_from) & (F.col("year") <= base_to)
    baseline = F.avg(F.when(in_base, F.col("annual_mean"))).over(Window.partitionBy(*PLACE))
    return years.select(
        *place_out(), F.col("year").cast("int").alias("year"), "annual_mean",
        (F.col("annual_mean") - baseline).alias("anomaly"),
    )


def temperature_warming_trend(spark: SparkSession, source_dir: str, since: int = 1900) -> DataFrame:
    """Least-squares warming rate per century of each place's complete-year means."""
    years = complete_years(_temps(spark, source_dir)).where(F.col("year") >= since)
    # Centre years to keep the running sums well conditioned.
    x = (F.col("year") - F.lit(since)).cast("double")
    y = F.col("annual_mean")
    agg = years.groupBy(*PLACE).agg(
        F.count("*").alias("years"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
    )
    n = F.col("years").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den
    return agg.select(
        *place_out(), "years",
        F.when((F.col("years") >= 2) & (den != 0), slope * 100).alias("slope_per_century"),
    )


def temperature_series_breaks(spark: SparkSession, source_dir: str, least_years: int = 20) -> DataFrame:
    """The year from which each place's annual means are most clearly shifted, and whether that is a real break.

    For every year with enough years around it, a line with a shift from that year on is fitted by least squares.  What the
    shift explains follows from running sums of the deviations from the plain line, so all years take one pass over a
    place.  A break is a shift that explains far more than chance would, as when a station moved.
    """
    place = Window.partitionBy(*PLACE)
    years = complete_years(_temps(spark, source_dir)).withColumn("n", F.count("*").over(place)).where(F.col("n") >= least_years)
    years = years.withColumns({"x": F.col("year") - F.avg("year").over(place), "y": F.col("annual_mean") - F.avg("annual_mean").over(place)})
    years = years.withColumns({"xx": F.sum(F.col("x") * F.col("x")).over(place), "xy": F.sum(F.col("x") * F.col("y")).over(place)})
    years = years.withColumn("deviation", F.col("y") - F.col("x") * F.col("xy") / F.col("xx"))
    since = place.orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    years = years.withColumns({
        "s0": F.sum(F.col("deviation") * F.col("deviation")).over(place),
        "m": F.count("*").over(since), "later_x": F.sum("x").over(since), "later_deviation": F.sum("deviation").over(since),
    })
    # How much the shift differs from a constant and a line, and how it goes with the deviations.
    free = F.col("m") - F.col("m") * F.col("m") / F.col("n") - F.col("later_x") * F.col("later_x") / F.col("xx")
    candidates = years.where((F.col("n") - F.col("m") >= 10) & (F.col("m") >= 10)).withColumn("shift", F.col("later_deviation") / free)
    gain = F.col("shift") * F.col("later_deviation")
    best = F.max(F.struct(gain.alias("gain"), (-F.col("year")).alias("earliest"), "shift", "s0", "n"))
    found = candidates.groupBy(*PLACE).agg(best.alias("b")).select(*place_out(), "b.*")
    varies = F.col("s0") >= 1e-9
    return found.select(
        "city", "latitude", "longitude",
        F.when(varies, -F.col("earliest")).cast("int").alias("break_year"),
        F.when(varies, F.col("shift")).alias("shift"),
        F.when(varies, F.col("gain") / F.col("s0")).alias("strength"),
        (varies & (F.col("gain") * (F.col("n") - 3) > 15 * (F.col("s0") - F.col("gain")))).alias("is_break"),
    )


def temperature_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing monthly readings filled on the line between the nearest readings of the place."""
    t = _temps(spark, source_dir)
    m = (F.year("dt") * 12 + F.month("dt")).alias("m")
    t = t.select(*PLACE, "dt", "AverageTemperature", m)
    reading = F.when(F.col("AverageTemperature").isNotNull(), F.struct(F.col("m").alias("m"), F.col("AverageTemperature").alias("v")))
    w = Window.partitionBy(*PLACE).orderBy("m")
    before = F.last(reading, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    # Looking back from the other end: a frame that only grows is read once.
    back = Window.partitionBy(*PLACE).orderBy(F.desc("m"))
    after = F.last(reading, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    t = t.withColumns({"b": before, "a": after})
    interp = F.col("b.v") + (F.col("a.v") - F.col("b.v")) * (F.col("m") - F.col("b.m")) / (F.col("a.m") - F.col("b.m"))
    missing = F.col("AverageTemperature").isNull()
    can_fill = missing & F.col("b").isNotNull() & F.col("a").isNotNull()
    return t.select(
        *place_out(), F.col("dt").alias("date"),
        F.when(can_fill, interp).otherwise(F.col("AverageTemperature")).alias("avg_temperature"),
        can_fill.alias("filled"),
    )


def temperature_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: places, readings, missing readings and the span of the record."""
    t = _temps(spark, source_dir)
    has = F.col("AverageTemperature").isNotNull()
    return t.groupBy(F.col("Country").alias("country")).agg(
        F.count_distinct(F.struct(*PLACE)).alias("places"),
        F.count_if(has).alias("readings"),
        F.count_if(~has).alias("missing"),
        F.min(F.when(has, F.col("dt"))).alias("first_date"),
        F.max(F.when(has, F.col("dt"))).alias("last_date"),
    )


def country_month_means(temperatures: DataFrame) -> DataFrame:
    """``country_key, month, avg_temperature``: mean of all readings of a country in a calendar month.

    The key is the trimmed country name in upper case.
    """
    return (
        temperatures.where(F.col("AverageTemperature").isNotNull())
        .groupBy(F.upper(F.trim("Country")).alias("country_key"), F.month("dt").alias("month"))
        .agg(F.avg("AverageTemperature").alias("avg_temperature"))
    )


def arrivals_vs_temperature(spark: SparkSession, source_dir: str, aliases: DataFrame | None = None) -> DataFrame:
    """Arrivals per residence country and month beside its long-run mean temperature that month.

    Country labels are matched to the temperature file's country names after
    trimming, case ignored.  ``aliases`` (``label, country``) may map labels
    that differ from those names; unmatched labels keep a NULL temperature.
    Both sides are aggregated before they meet, so the join is between two
    tables of at most (countries x 12) rows.
    """
    facts, codes = arrivals_of(spark, source_dir)
    per = facts.groupBy("i94res", "i94mon").agg(F.count("*").alias("arrivals"))
    per = per.join(codes.dim("country").withColumnRenamed("code", "i94res"), "i94res", "left")
    name = F.col("country")
    if aliases is not None:
        alias = aliases.select(F.upper(F.trim("label")).alias("_label"), F.col("country").alias("_alias"))
        per = per.join(alias, F.upper(F.trim(per["country"])) == alias["_label"], "left")
        name = F.coalesce(F.col("_alias"), F.col("country"))
    per = per.withColumn("_name", name)
    temps = country_month_means(_temps(spark, source_dir))
    joined = per.join(
        temps,
        (F.upper(F.trim(per["_name"])) == temps["country_key"]) & (per["i94mon"] == temps["month"]),
        "left",
    )
    return joined.select("i94res", "country", "i94mon", "arrivals", "avg_temperature")
