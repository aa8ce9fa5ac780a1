"""Queries that compare the records of one traveller, or protect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.operators.merge import materialize
from wayfare.plans.arrivals import arrivals_of
from wayfare.plans.warehouse import Warehouse

TRAITS = ("i94yr", "i94mon", "i94visa", "i94cit", "i94addr", "age_band", "gender")
BLANKED = ("gender", "age_band", "i94addr", "i94cit")  # one more in every round
WITHHELD = "deidentified_arrivals_withheld"


def clashing_stays(stays: DataFrame) -> DataFrame:
    """``cicid, admnum, clashes, shared_nights`` of stays (``cicid, admnum, arrdate, depdate``) that overlap others.

    A sweep over the days on which a traveller comes or goes.  Arrivals and departures are first counted per day,
    so a number with millions of records has no more rows to sort than there are days, and no two stays meet.
    """
    spark = stays.sparkSession
    came = stays.select("admnum", F.col("arrdate").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("left"), (F.col("arrdate") == F.col("depdate")).cast("int").alias("passing"))
    left = stays.select("admnum", F.col("depdate").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("left"), F.lit(0).alias("passing"))
    days = came.unionByName(left).groupBy("admnum", "day").agg(*[F.sum(c).alias(c) for c in ("came", "left", "passing")])

    by_day = Window.partitionBy("admnum").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({"came_so_far": F.sum("came").over(so_far), "left_so_far": F.sum("left").over(so_far), "next_day": F.lead("day").over(by_day)})
    several = F.col("came_so_far") - F.col("left_so_far") > 1  # stays that hold every night until the next such day
    nights = F.when(several, F.col("next_day") - F.col("day")).otherwise(0)
    days = days.withColumn("nights", F.coalesce(F.sum(nights).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    days = materialize(spark, days.select("admnum", "day", "passing", "left_so_far", (F.col("came_so_far") - F.col("came")).alias("came_before"), "nights"))

    first = days.select("admnum", F.col("day").alias("arrdate"), "left_so_far", "passing", F.col("nights").alias("nights_before"))
    last = days.select("admnum", F.col("day").alias("depdate"), "came_before", "nights")
    placed = stays.join(first, ["admnum", "arrdate"]).join(last, ["admnum", "depdate"])
    # Others that came before the end, less those gone by the start; who only passes through on a day has not gone before it.
    itself = F.when(F.col("arrdate") == F.col("depdate"), F.col("passing")).otherwise(-1)
    clashes = (F.col("came_before") - F.col("left_so_far") + itself).alias("clashes")
    return placed.select("cicid", "admnum", clashes, (F.col("nights") - F.col("nights_before")).alias("shared_nights")).where("clashes > 0")


def overlapping_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays during which the same admission number was in the country on another record too.

    They point to wrong departures or shared numbers.  Leaving and returning on one day is no clash.
    """
    facts, _ = arrivals_of(spark, source_dir)
    stays = facts.where("depdate >= arrdate").select("cicid", "admnum", "arrdate", "depdate")
    return clashing_stays(materialize(spark, stays))


def release_in_groups(arrivals: DataFrame, people: int = 10) -> tuple[DataFrame, DataFrame]:
    """Counts of arrivals alike in TRAITS, and the arrivals (``arrivals``) that are withheld.

    Every released combination stands for at least ``people`` different admission numbers.  What is too rare loses its
    gender, then its age band, state and citizenship, and is tried again.
    """
    spark = arrivals.sparkSession
    left = materialize(spark, arrivals.groupBy(*TRAITS, "admnum").agg(F.count("*").alias("n")))
    released = None
    for blanked in range(len(BLANKED) + 1):
        shown = [F.lit(None).cast(left.schema[c].dataType).alias(c) if c in BLANKED[:blanked] else F.col(c) for c in TRAITS]
        left = left.select(*shown, "admnum", "n").groupBy(*TRAITS, "admnum").agg(F.sum("n").alias("n"))
        groups = materialize(spark, left.groupBy(*TRAITS).agg(F.count("*").alias("people"), F.sum("n").alias("arrivals")))
        enough = groups.where(F.col("people") >= people).select(*TRAITS, "arrivals")
        released = enough if released is None else released.unionByName(enough)
        rare = groups.where(F.col("people") < people).select(*[F.col(c).alias(f"rare_{c}") for c in TRAITS])
        alike = [F.col(c).eqNullSafe(F.col(f"rare_{c}")) for c in TRAITS]
        left = materialize(spark, left.join(rare, alike, "left_semi"))
    return released.groupBy(*TRAITS).agg(F.sum("arrivals").alias("arrivals")), left.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("arrivals"))


def deidentified_arrivals(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write a table of arrivals for many readers, in which no row stands for fewer than ten travellers.

    How many arrivals had to be withheld is written next to it (``deidentified_arrivals_withheld``).
    """
    facts, _ = arrivals_of(spark, source_dir)
    band = (F.floor(F.col("i94bir") / 10) * 10).cast("int").alias("age_band")
    released, withheld = release_in_groups(facts.select(*[c for c in TRAITS if c != "age_band"], band, "admnum"))
    wh = Warehouse.at(spark, warehouse)
    wh.keep(WITHHELD, withheld)
    return wh.keep("deidentified_arrivals", released)
