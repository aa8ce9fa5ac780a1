"""Next year's arrivals from the yearly reports before the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.merge import materialize

HISTORY = "line_id long, i94yr long, i94mon long, i94cit long, i94visa long, arrivals long"
RECENT = 3  # years that set the level of a series
STEADY = 2000  # arrivals that a country needs for its own growth to count as much as everyone's


def seasonal_forecast(history: DataFrame) -> DataFrame:
    """``i94yr, i94mon, i94cit, i94visa, level, forecast``: arrivals in the twelve months after the last year of ``history``.

    A series (citizenship and visa category) gets its usual yearly number, grown to the next year, times each month's share
    of a year.  Shares are taken from all series together, and growth from a line through the logarithms of a country's
    yearly totals, drawn towards everyone's for small countries: single series are too thin for either.

    ``level`` is ``series``, ``country`` (all visa categories) or ``all``; the rows of a level add up to those of the next.
    Arrivals without a citizenship form a country of their own.
    """
    spark = history.sparkSession
    yearly = materialize(spark, history.groupBy("i94cit", "i94visa", "i94yr").agg(F.sum("arrivals").alias("n")))
    last = yearly.agg(F.max("i94yr")).first()[0] or 0

    growth = F.coalesce(F.regr_slope(F.log("n"), F.col("i94yr")), F.lit(0.0))
    common = yearly.groupBy("i94yr").agg(F.sum("n").alias("n")).agg(growth).first()[0]
    countries = yearly.groupBy("i94cit", "i94yr").agg(F.sum("n").alias("n")).groupBy("i94cit").agg(growth.alias("own"), F.sum("n").alias("total"))
    drawn = (F.col("own") * F.col("total") + common * STEADY) / (F.col("total") + STEADY)
    countries = materialize(spark, countries.select(F.col("i94cit").alias("country"), drawn.alias("growth")))

    recent = yearly.where(F.col("i94yr") > last - RECENT).join(countries, F.col("i94cit").eqNullSafe(F.col("country")))
    grown = F.col("n") * F.exp(F.col("growth") * (last + 1 - F.col("i94yr")))
    usual = recent.groupBy("i94cit", "i94visa").agg((F.sum(grown) / RECENT).alias("year"))
    months = history.groupBy("i94mon").agg(F.sum("arrivals").alias("n")).agg(F.map_from_entries(F.collect_list(F.struct("i94mon", "n")))).first()[0] or {}
    total = sum(months.values())
    shares = F.explode(F.array(*[F.struct(F.lit(m).alias("i94mon"), F.lit(months.get(m, 0) / max(total, 1)).alias("share")) for m in range(1, 13)]))
    series = usual.withColumn("month", shares).select("month.i94mon", "i94cit", "i94visa", (F.col("year") * F.col("month.share")).alias("forecast"))
    level = F.get(F.array(F.lit("series"), F.lit("country"), F.lit(None), F.lit("all")), F.grouping_id().cast("int"))
    summed = series.withColumn("i94yr", F.lit(last + 1)).rollup("i94yr", "i94mon", "i94cit", "i94visa").agg(level.alias("level"), F.sum("forecast").alias("forecast"))
    return summed.where("level IS NOT NULL AND i94mon IS NOT NULL").select("i94yr", "i94mon", "i94cit", "i94visa", "level", "forecast")


def seasonal_arrivals_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals of the coming twelve months by citizenship and visa category, with totals that match their parts."""
    return seasonal_forecast(spark.read.schema(HISTORY).parquet(f"{source_dir}/arrival_history.parquet"))
