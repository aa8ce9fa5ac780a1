"""Analytical queries over the arrivals fact.

Every query starts from :func:`wayfare.plans.loads.arrivals` (current
records with a listed state and citizenship) and follows one pattern:
aggregate by code first, with map-side partial aggregation, and only then
attach labels from a broadcast code table.  A hot code (one port holds a
tenth of all rows) therefore never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions import char_date, sas_date
from wayfare.operators.joins import broadcast_if_small
from wayfare.operators.merge import materialize
from wayfare.plans.loads import arrivals_from
from wayfare.sources.raw import RawSources

STAY_STATUSES = ("no_departure", "departed_before_arrival", "no_limit", "overstayed", "within_limit")


# Session setting: "warehouse" makes the queries read the written ``immigration``
# table instead of deriving the fact from the raw extracts.
ARRIVALS_SOURCE_CONF = "spark.wayfare.arrivals"


def arrivals_of(spark: SparkSession, source_dir: str):
    """The arrivals fact and the code book of the base label file.

    By default the fact is derived from the raw extracts (latest delivery per
    record, listed state and citizenship).  With ``spark.wayfare.arrivals``
    set to ``warehouse`` the queries read the ``immigration`` table a load
    wrote instead: same rows, no per-query shuffle of the raw extracts, and
    month filters prune its partitions.
    """
    src = RawSources(spark, source_dir)
    if (spark.conf.get(ARRIVALS_SOURCE_CONF, "raw") or "raw").lower() == "warehouse":
        from wayfare.plans.loads import CodeBook
        from wayfare.plans.warehouse import Warehouse

        return Warehouse.at(spark).read("immigration"), CodeBook(src.labels)
    return arrivals_from(src)


def with_dates(df: DataFrame) -> DataFrame:
    """Add arrival, departure, filed and admitted-until dates to arrival rows."""
    return df.withColumns(
        {
            "arrival_date": sas_date("arrdate"),
            "departure_date": sas_date("depdate"),
            "filed_date": char_date(F.col("dtadfile").cast("string"), "yyyyMMdd"),
            "admitted_until": char_date("dtaddto", "MMddyyyy"),
        }
    )


def stay_status() -> F.Column:
    """Classify a dated arrival by its departure against the admitted-until date."""
    dep, arr, lim = F.col("departure_date"), F.col("arrival_date"), F.col("admitted_until")
    return (
        F.when(dep.isNull(), "no_departure")
        .when(dep < arr, "departed_before_arrival")
        .when(lim.isNull(), "no_limit")
        .when(dep > lim, "overstayed")
        .otherwise("within_limit")
    )


def top_countries(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` citizenship countries with most arrivals; ties go to the lower code."""
    facts, codes = arrivals_of(spark, source_dir)
    counts = facts.groupBy("i94cit").agg(F.count("*").alias("num"))
    labelled = counts.join(codes.dim("country").withColumnRenamed("code", "i94cit"), "i94cit", "left")
    return labelled.orderBy(F.desc("num"), F.asc("i94cit")).limit(k).select("num", "i94cit", "country")


def arrivals_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per transport mode, most used first; NULL modes are not counted."""
    facts, codes = arrivals_of(spark, source_dir)
    counts = facts.where(F.col("i94mode").isNotNull()).groupBy("i94mode").agg(F.count("*").alias("count"))
    # One row per listed mode code: an unlisted code has no row.
    labelled = counts.join(codes.dim("mode").withColumnRenamed("code", "i94mode"), "i94mode", "inner")
    return labelled.orderBy(F.desc("count"), F.asc("i94mode")).select("count", "i94mode", "mode")


def arrivals_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per month, with yearly subtotals (month NULL) and a grand total."""
    facts, _ = arrivals_of(spark, source_dir)
    return (
        facts.rollup("i94yr", "i94mon")
        .agg(F.count("*").alias("arrivals"))
        .orderBy(F.asc_nulls_last("i94yr"), F.asc_nulls_last("i94mon"))
    )


def arrivals_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per country as citizenship and as residence, from one shuffle."""
    facts, codes = arrivals_of(spark, source_dir)
    both = facts.select(
        F.explode(
            F.array(
                F.struct(F.col("i94cit").alias("code"), F.lit(1).alias("cit"), F.lit(0).alias("res")),
                F.struct(F.col("i94res").alias("code"), F.lit(0).alias("cit"), F.lit(1).alias("res")),
            )
        ).alias("o")
    ).select("o.*")
    counts = (
        both.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.sum("cit").cast("long").alias("by_citizenship"), F.sum("res").cast("long").alias("by_residence"))
    )
    # One row per listed country code: an unlisted residence code has no row.
    return counts.join(codes.dim("country"), "code", "inner").select(
        "code", "country", "by_citizenship", "by_residence"
    )


def arrivals_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per destination state and year, with the state label."""
    facts, codes = arrivals_of(spark, source_dir)
    counts = facts.groupBy("i94addr", "i94yr").agg(F.count("*").alias("arrivals"))
    return counts.join(codes.dim("state").withColumnRenamed("code", "i94addr"), "i94addr", "left").select(
        "i94addr", "state", "i94yr", "arrivals"
    )


def arrivals_by_port_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port of entry and month, with the port label."""
    facts, codes = arrivals_of(spark, source_dir)
    counts = (
        facts.where(F.col("i94port").isNotNull())
        .groupBy("i94port", "i94yr", "i94mon")
        .agg(F.count("*").alias("arrivals"))
    )
    return counts.join(codes.dim("port").withColumnRenamed("code", "i94port"), "i94port", "left").select(
        "i94port", "port", "i94yr", "i94mon", "arrivals"
    )


def decode_arrival_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dates of each loaded arrival; text that is no real date gives NULL."""
    facts, _ = arrivals_of(spark, source_dir)
    return with_dates(facts).select("cicid", "arrival_date", "departure_date", "filed_date", "admitted_until")


def arrivals_by_stay_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records per stay status (a classification of records, not legal status)."""
    facts, _ = arrivals_of(spark, source_dir)
    return with_dates(facts).groupBy(stay_status().alias("status")).agg(F.count("*").alias("arrivals"))


def visitors_present_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors in each state on each day, from the first to the last arrival day of all.

    ``present`` counts stays from arrival to departure, both days included.  Arrivals so far
    without a departure date are counted apart in ``no_departure``.  Arrivals become daily
    changes first, so the running totals pass over one row per state and day.
    """
    facts, _ = arrivals_of(spark, source_dir)
    arrived, left = F.col("arrival_date"), F.col("departure_date")
    stay = F.coalesce((left >= arrived).cast("int"), F.lit(0))
    changes = F.array(
        F.struct(arrived.alias("day"), stay.alias("present"), left.isNull().cast("int").alias("no_departure"), F.lit(1).alias("arrivals")),
        F.struct(F.date_add(left, 1).alias("day"), (-stay).alias("present"), F.lit(0).alias("no_departure"), F.lit(0).alias("arrivals")),
    )
    totals = ("present", "no_departure", "arrivals")
    daily = materialize(
        spark,
        with_dates(facts).select("i94addr", F.explode(changes).alias("c")).select("i94addr", "c.*")
        .groupBy("i94addr", "day").agg(*[F.sum(c).alias(c) for c in totals]),
    )
    first, last = daily.where("arrivals > 0").agg(F.min("day"), F.max("day")).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    so_far = Window.partitionBy("i94addr").orderBy("day")
    return daily.select("i94addr").distinct().select("i94addr", every_day.alias("day")).join(daily, ["i94addr", "day"], "left").select(
        "i94addr", "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in totals[:2]]
    )


def overstay_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of assessed departures (overstayed or within limit) that overstayed, per citizenship."""
    facts, codes = arrivals_of(spark, source_dir)
    st = stay_status()
    per = (
        with_dates(facts)
        .groupBy("i94cit")
        .agg(
            F.count_if(st.isin("overstayed", "within_limit")).alias("assessed"),
            F.count_if(st == "overstayed").alias("overstayed"),
        )
    )
    return per.join(codes.dim("country").withColumnRenamed("code", "i94cit"), "i94cit", "left").select(
        "i94cit",
        "country",
        "assessed",
        "overstayed",
        F.try_divide(F.col("overstayed").cast("double"), F.col("assessed").cast("double")).alias("rate"),
    )


def overstay_rate_by_visatype(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of assessed departures that overstayed, per class of admission (visatype)."""
    facts, _ = arrivals_of(spark, source_dir)
    st = stay_status()
    per = with_dates(facts).groupBy("visatype").agg(
        F.count("*").alias("arrivals"),
        F.count_if(st.isin("overstayed", "within_limit")).alias("assessed"),
        F.count_if(st == "overstayed").alias("overstayed"),
    )
    return per.withColumn(
        "rate", F.try_divide(F.col("overstayed").cast("double"), F.col("assessed").cast("double"))
    )


# Upper bounds (days, inclusive) and names of the stay-length bands.
STAY_BANDS = ((7, "0-7"), (30, "8-30"), (90, "31-90"), (180, "91-180"))


def stay_length_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded stays per class of admission (visatype) and length band: up to a
    week, a month, three months, six months, and longer ('181+')."""
    facts, _ = arrivals_of(spark, source_dir)
    length = F.col("depdate") - F.col("arrdate")
    band = F.lit("181+")
    for upper, name in reversed(STAY_BANDS):
        band = F.when(length <= upper, name).otherwise(band)
    stays = facts.where(F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate")))
    return stays.groupBy("visatype", band.alias("band")).agg(F.count("*").alias("stays"))


def port_daily_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port and month: the busiest arrival day (earliest on ties), its arrivals and
    its share of the month's arrivals at that port, for staffing ports of entry."""
    facts, _ = arrivals_of(spark, source_dir)
    daily = (
        facts.where(F.col("i94port").isNotNull())
        .select("i94port", sas_date("arrdate").alias("arrival_date"))
        .groupBy("i94port", F.year("arrival_date").alias("year"), F.month("arrival_date").alias("month"), "arrival_date")
        .agg(F.count("*").alias("n"))
    )
    # One numeric key orders by arrivals, then by the earlier day (days in a month < 32),
    # so the aggregate stays a hash aggregate.
    key = F.col("n") * 32 + (31 - F.dayofmonth("arrival_date"))
    per = daily.groupBy("i94port", "year", "month").agg(
        F.max_by("arrival_date", key).alias("peak_date"),
        F.max("n").alias("peak_arrivals"),
        F.sum("n").cast("long").alias("month_arrivals"),
    )
    return per.select(
        "i94port",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "peak_date", "peak_arrivals", "month_arrivals",
        (F.col("peak_arrivals") / F.col("month_arrivals")).alias("peak_share"),
    )


def arrivals_by_weekday_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per day of the week (1 Monday .. 7 Sunday) and transport mode."""
    facts, _ = arrivals_of(spark, source_dir)
    weekday = (F.weekday(sas_date("arrdate")) + 1).cast("int")
    return facts.groupBy(weekday.alias("weekday"), "i94mode").agg(F.count("*").alias("arrivals"))


def arrivals_cube_state_mode_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts for all eight subsets of (state, mode, visa); ``level`` is the grouping id."""
    facts, _ = arrivals_of(spark, source_dir)
    return facts.cube("i94addr", "i94mode", "i94visa").agg(
        F.grouping_id("i94addr", "i94mode", "i94visa").cast("int").alias("level"),
        F.count("*").alias("arrivals"),
    ).select("i94addr", "i94mode", "i94visa", "level", "arrivals")


def monthly_arrivals_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per citizenship and month: arrivals, the previous calendar month's, and the change."""
    facts, _ = arrivals_of(spark, source_dir)
    monthly = facts.groupBy("i94cit", "i94yr", "i94mon").agg(F.count("*").alias("arrivals"))
    month_no = F.col("i94yr") * 12 + F.col("i94mon")
    prev_w = Window.partitionBy("i94cit").orderBy(month_no).rangeBetween(-1, -1)
    out = monthly.withColumn("prev_arrivals", F.coalesce(F.sum("arrivals").over(prev_w), F.lit(0)).cast("long"))
    return out.select(
        "i94cit", "i94yr", "i94mon", "arrivals", "prev_arrivals",
        (F.col("arrivals") - F.col("prev_arrivals")).alias("change"),
    )


def rolling_port_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals per port and the trailing seven-day total (that day and six before)."""
    facts, _ = arrivals_of(spark, source_dir)
    daily = (
        facts.where(F.col("i94port").isNotNull())
        .groupBy("i94port", F.col("arrdate").alias("day"))
        .agg(F.count("*").alias("arrivals"))
    )
    w = Window.partitionBy("i94port").orderBy("day").rangeBetween(-6, 0)
    return daily.select(
        "i94port",
        sas_date("day").alias("arrival_date"),
        "arrivals",
        F.sum("arrivals").over(w).cast("long").alias("arrivals_7d"),
    )


def stay_length_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded stays (departure on or after arrival) per citizenship: count, mean, longest."""
    facts, _ = arrivals_of(spark, source_dir)
    is_stay = F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    length = F.when(is_stay, F.col("depdate") - F.col("arrdate"))
    return facts.groupBy("i94cit").agg(
        F.count("*").alias("arrivals"),
        F.count_if(is_stay).alias("stays"),
        F.avg(length).alias("avg_stay_days"),
        F.max(length).cast("long").alias("max_stay_days"),
    )


def arrivals_by_age_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per ten-year age band and gender."""
    facts, _ = arrivals_of(spark, source_dir)
    age = F.col("i94bir")
    low = (F.floor(age / 10) * 10).cast("int")
    band = (
        F.when(age.isNull() | (age < 0), "unknown")
        .when(age >= 90, "90+")
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    )
    return facts.groupBy(band.alias("age_band"), F.coalesce("gender", F.lit("unknown")).alias("gender")).agg(
        F.count("*").alias("arrivals")
    )


def airline_flight_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airline and month: air passengers and distinct flights (number, day, port)."""
    facts, _ = arrivals_of(spark, source_dir)
    air = facts.where((F.col("i94mode") == 1) & F.col("airline").isNotNull())
    flight = F.when(F.col("fltno").isNotNull(), F.struct("fltno", "arrdate", "i94port"))
    return air.groupBy("airline", "i94yr", "i94mon").agg(
        F.count("*").alias("passengers"), F.count_distinct(flight).alias("flights")
    )


def visa_class_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per citizenship: arrivals by visa category 1, 2, 3 as columns, and the total."""
    facts, _ = arrivals_of(spark, source_dir)
    v = F.col("i94visa")
    return facts.groupBy("i94cit").agg(
        F.count_if(v == 1).alias("business"),
        F.count_if(v == 2).alias("pleasure"),
        F.count_if(v == 3).alias("student"),
        F.count("*").alias("total"),
    )


def returning_travellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per citizenship: arrivals, distinct admission numbers, and those seen twice or more."""
    facts, _ = arrivals_of(spark, source_dir)
    per_traveller = facts.groupBy("i94cit", "admnum").agg(F.count("*").alias("n"))
    out = per_traveller.groupBy("i94cit").agg(
        F.sum("n").cast("long").alias("arrivals"),
        F.count_if(F.col("admnum").isNotNull()).alias("travellers"),
        F.count_if(F.col("admnum").isNotNull() & (F.col("n") >= 2)).alias("returning"),
    )
    return out.withColumn(
        "returning_share", F.try_divide(F.col("returning").cast("double"), F.col("travellers").cast("double"))
    )


def port_label_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Port labels split into place and region at their last ', '."""
    from wayfare.plans.loads import CodeBook

    codes = CodeBook(RawSources(spark, source_dir).labels)
    return split_port_labels(codes.table("port"))


def split_port_labels(ports: DataFrame) -> DataFrame:
    has_sep = F.col("port").contains(", ")
    place = F.when(has_sep, F.regexp_extract("port", r"^(.*), (.*)$", 1)).otherwise(F.col("port"))
    region = F.when(has_sep, F.regexp_extract("port", r"^(.*), (.*)$", 2))
    return ports.select("code", "port", F.trim(place).alias("place"), F.trim(region).alias("region"))


def arrivals_port_region_to_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flows from the region of the port of entry to the destination state."""
    facts, codes = arrivals_of(spark, source_dir)
    regions = split_port_labels(codes.table("port")).select(
        F.col("code").alias("i94port"), F.col("region").alias("port_region")
    )
    regions = broadcast_if_small(regions, codes.sizes()["port"])
    per_port = (
        facts.where(F.col("i94port").isNotNull())
        .groupBy("i94port", "i94addr")
        .agg(F.count("*").alias("n"))
    )
    flows = per_port.join(regions, "i94port", "left").groupBy("port_region", "i94addr").agg(
        F.sum("n").cast("long").alias("arrivals")
    )
    return flows.withColumn(
        "same_state", F.coalesce(F.col("port_region") == F.col("i94addr"), F.lit(False))
    )


def top_ports_per_country(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """For each citizenship, its ``k`` busiest ports; ties go to the smaller port code."""
    facts, codes = arrivals_of(spark, source_dir)
    counts = (
        facts.where(F.col("i94port").isNotNull())
        .groupBy("i94cit", "i94port")
        .agg(F.count("*").alias("arrivals"))
    )
    w = Window.partitionBy("i94cit").orderBy(F.desc("arrivals"), F.asc("i94port"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(codes.dim("country").withColumnRenamed("code", "i94cit"), "i94cit", "left").select(
        "i94cit", "country", "rank", "i94port", "arrivals"
    )


def arrival_consistency_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded records whose dates, ages or admission limit contradict each other."""
    facts, _ = arrivals_of(spark, source_dir)
    arr = sas_date("arrdate")
    limit_ok = (
        F.col("dtaddto").isNull()
        | (F.col("dtaddto") == "D/S")
        | char_date("dtaddto", "MMddyyyy").isNotNull()
    )
    rules = {
        "departure_before_arrival": F.col("depdate") < F.col("arrdate"),
        "age_out_of_range": (F.col("i94bir") < 0) | (F.col("i94bir") > 120),
        "birth_year_mismatch": F.abs(F.col("i94yr") - F.col("i94bir") - F.col("biryear")) > 1,
        "arrival_month_mismatch": (F.year(arr) != F.col("i94yr")) | (F.month(arr) != F.col("i94mon")),
        "bad_admitted_until": ~limit_ok,
    }
    flagged = facts.select(
        "cicid",
        F.array_compact(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
        ).alias("rules"),
    )
    return flagged.select("cicid", F.explode("rules").alias("rule"))


def approx_distinct_admissions_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival month: exact arrivals and a HyperLogLog++ estimate of distinct admnum."""
    facts, _ = arrivals_of(spark, source_dir)
    return facts.groupBy("i94yr", "i94mon").agg(
        F.count("*").alias("arrivals"),
        F.approx_count_distinct("admnum", rsd=0.01).alias("travellers_estimate"),
    )


def approx_stay_quantiles_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port: recorded stays and approximate 50th, 90th, 99th percentile stay length."""
    facts, _ = arrivals_of(spark, source_dir)
    stays = facts.where(
        F.col("i94port").isNotNull() & F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    ).select("i94port", (F.col("depdate") - F.col("arrdate")).alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], 10000)
    return stays.groupBy("i94port").agg(F.count("*").alias("stays"), q.alias("q")).select(
        "i94port", "stays",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_ports(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Ports of entry holding at least ``share`` of arrivals with a port.

    Counting per port with map-side partial aggregation is exact and ships
    one row per port and task, so no sketch is needed: the distinct ports
    are few.  The total is a scalar subquery, evaluated once.
    """
    facts, _ = arrivals_of(spark, source_dir)
    with_port = facts.where(F.col("i94port").isNotNull())
    total = with_port.agg(F.count("*")).scalar()
    counts = with_port.groupBy("i94port").agg(F.count("*").alias("arrivals_estimate"))
    return counts.where(F.col("arrivals_estimate") >= F.lit(share) * total)
