"""Queries over the raw arrival extracts and the records they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions import sas_date
from wayfare.operators.current import distinct_within
from wayfare.operators.linkage import connected_components
from wayfare.operators.merge import materialize
from wayfare.operators.sampling import stratified_sample
from wayfare.plans.arrivals import arrivals_of
from wayfare.sources.raw import RawSources, read_raw


def dedupe_arrival_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with exact copies removed; other deliveries of a cicid stay (NULL equals NULL)."""
    return distinct_within(RawSources(spark, source_dir).arrivals).drop("_key")


def extract_delivery_lag(spark: SparkSession, source_dir: str, late_days: int = 60) -> DataFrame:
    """Per extract file: rows, longest and mean days from arrival to receipt, and late rows."""
    raw = RawSources(spark, source_dir).arrivals
    lag = F.datediff(F.to_date("received_at"), sas_date("arrdate"))
    return raw.groupBy("extract_file").agg(
        F.count("*").alias("rows"),
        F.max(lag).cast("long").alias("max_lag_days"),
        F.avg(lag).alias("avg_lag_days"),
        F.count_if(lag > late_days).alias("late_rows"),
    )


def preview_rows(spark: SparkSession, source_dir: str, table: str = "arrival_records", n: int = 20) -> DataFrame:
    """A handful of whole, actual rows of a raw table, for exploration."""
    return read_raw(spark, source_dir, table).limit(n)


def sample_arrivals_by_country(spark: SparkSession, source_dir: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """One percent of each citizenship's arrivals (at least one), reproducible by seed."""
    facts, _ = arrivals_of(spark, source_dir)
    return stratified_sample(facts.select("cicid", "i94cit"), "i94cit", "cicid", fraction, seed).select("cicid", "i94cit")


def traveller_record_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of loaded records sharing an admission number, or a case number with
    the same birth year and gender, followed transitively."""
    facts, _ = arrivals_of(spark, source_dir)
    recs = materialize(spark, facts.select(F.col("cicid").alias("id"), "admnum", "insnum", "biryear", "gender"))
    by_admnum = recs.select("id", F.concat(F.lit("a:"), "admnum").alias("key"))
    case_key = F.when(
        F.col("insnum").isNotNull() & F.col("biryear").isNotNull() & F.col("gender").isNotNull(),
        F.to_json(F.struct("insnum", "biryear", "gender")),
    )
    by_case = recs.select("id", F.concat(F.lit("c:"), case_key).alias("key"))
    groups = connected_components(spark, by_admnum.unionByName(by_case), recs.select("id"))
    # Materialised, so that a very large group can be split over several join tasks.
    sizes = materialize(spark, groups.groupBy("group_id").agg(F.count("*").alias("group_size")))
    return groups.join(sizes, "group_id").select(F.col("id").alias("cicid"), "group_id", "group_size")
