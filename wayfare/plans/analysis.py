"""One wide table of arrivals, for analysts and dashboards that should need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.joins import bounded_broadcast, broadcast_if_small
from wayfare.operators.merge import materialize
from wayfare.plans.arrivals import arrivals_of, split_port_labels, stay_status, with_dates
from wayfare.plans.climate import country_month_means
from wayfare.plans.loads import demographics
from wayfare.plans.places import city_totals
from wayfare.plans.warehouse import Warehouse
from wayfare.sources.raw import RawSources

TABLE = "arrivals_analysis"
# Code column of an arrival, its code list, and the name its label gets.
LABELS = (
    ("i94cit", "country", "citizenship"),
    ("i94res", "country", "residence"),
    ("i94mode", "mode", "mode"),
    ("i94addr", "state", "state"),
    ("i94visa", "visa", "visa"),
)


def arrivals_analysis_table(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write and return one row per loaded arrival with labels, stay status, state population and climate of origin.

    Everything attached has one row per code (or per country and month), so no arrival is lost or
    repeated; what has no match is NULL.  The attached tables are small and broadcast, so arrivals aren't shuffled
    by a code that many of them share.
    """
    facts, codes = arrivals_of(spark, source_dir)
    src = RawSources(spark, source_dir)
    rows = with_dates(facts).withColumn("stay_status", stay_status())
    for column, name, label in LABELS:
        rows = rows.join(codes.dim(name).toDF(column, label), column, "left")
    ports = split_port_labels(codes.table("port")).select(F.col("code").alias("i94port"), "port", F.col("region").alias("port_region"))
    rows = rows.join(broadcast_if_small(ports, codes.sizes()["port"]), "i94port", "left")
    cities = city_totals(demographics(src.demographics, codes)).withColumnRenamed("state_code", "i94addr")
    rows = rows.join(broadcast_if_small(cities, codes.sizes()["state"]), "i94addr", "left")
    means = country_month_means(src.temperatures)
    climate = codes.table("country").join(means, F.upper(F.trim("country")) == means["country_key"]).select(
        F.col("code").alias("i94res"), F.col("month").alias("i94mon"), F.col("avg_temperature").alias("residence_temperature")
    )
    rows = rows.join(bounded_broadcast(materialize(spark, climate)), ["i94res", "i94mon"], "left")
    wide = rows.select(
        "cicid", "i94yr", "i94mon", "arrival_date", "departure_date", "stay_status", "citizenship", "residence", "port",
        "port_region", "mode", "state", "visa", "visatype", "city_population", "foreign_born", "residence_temperature",
    )
    return Warehouse.at(spark, warehouse).keep(TABLE, wide, ("i94yr", "i94mon"))
