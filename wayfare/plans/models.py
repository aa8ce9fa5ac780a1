"""Models over arrivals and temperatures, trained with Spark ML."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.merge import materialize
from wayfare.plans.arrivals import arrivals_of
from wayfare.sources.raw import RawSources

CATEGORICAL = ("visatype", "gender", "entdepa", "entdepd", "matflag", "i94mode_s", "i94visa_s")


def risk_features(facts: DataFrame) -> DataFrame:
    """Features of a record for the status-update model (never entdepu, cicid or admnum)."""
    stay = F.col("depdate") - F.col("arrdate")
    return facts.select(
        "cicid", "i94yr", "i94mon",
        F.col("entdepu").isNotNull().cast("double").alias("label"),
        F.col("depdate").isNull().cast("double").alias("no_departure"),
        F.coalesce(stay, F.lit(0)).cast("double").alias("stay_days"),
        (F.col("depdate") < F.col("arrdate")).cast("double").alias("left_before"),
        F.coalesce(F.col("i94bir"), F.lit(-1)).cast("double").alias("age"),
        (F.col("dtaddto") == "D/S").cast("double").alias("duration_of_status"),
        F.col("insnum").isNotNull().cast("double").alias("has_case"),
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in ("visatype", "gender", "entdepa", "entdepd", "matflag")],
        F.coalesce(F.col("i94mode").cast("string"), F.lit("?")).alias("i94mode_s"),
        F.coalesce(F.col("i94visa").cast("string"), F.lit("?")).alias("i94visa_s"),
    ).fillna(0.0, subset=["left_before", "duration_of_status"])


def overstay_risk_scores(spark: SparkSession, source_dir: str, cutoff_year: int = 2016, cutoff_month: int = 9) -> DataFrame:
    """Chance of a later status update per record, from a model of earlier months.

    Trains a logistic regression on arrivals up to the cutoff month and
    scores the arrivals after it in the same year.
    """
    facts, _ = arrivals_of(spark, source_dir)
    feats = risk_features(facts)
    before = (F.col("i94yr") < cutoff_year) | ((F.col("i94yr") == cutoff_year) & (F.col("i94mon") <= cutoff_month))
    after = (F.col("i94yr") == cutoff_year) & (F.col("i94mon") > cutoff_month)
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL], handleInvalid="keep")
    numeric = ["no_departure", "stay_days", "left_before", "age", "duration_of_status", "has_case"]
    assembler = VectorAssembler(inputCols=numeric + [c + "_v" for c in CATEGORICAL], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    # Every optimiser iteration is a pass over the training rows: keep them
    # materialised (memory, spilling to disk) instead of re-deriving them from
    # the raw extracts each time.
    train = feats.where(before).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[*indexers, encoder, assembler, scaler, lr]).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(feats.where(after))
    return scored.select("cicid", vector_to_array("probability")[1].alias("score"))


def monthly_forecast(monthly: DataFrame, last: int, horizon: int) -> DataFrame:
    """``i94cit, m, forecast, history_mean`` of the ``horizon`` months after month ``last``.

    ``monthly(i94cit, m, y)`` holds the arrivals ``y`` of numbered months ``m`` up to ``last``.
    The forecast is the median month of a country's whole history, from its first month with
    arrivals: a few partly delivered months, common at the start of the extracts, would bend
    a fitted trend but hardly move the median.  Months without arrivals count as zero; one
    weighted row per country stands for them, so no (country x month) grid is built.
    """
    spans = monthly.groupBy("i94cit").agg((F.lit(last + 1) - F.min("m")).alias("n"), F.count("*").alias("busy"))
    empty = spans.select("i94cit", F.lit(0).cast("long").alias("y"), (F.col("n") - F.col("busy")).alias("months"))
    history = monthly.select("i94cit", "y", F.lit(1).cast("long").alias("months")).unionByName(empty)
    typical = history.groupBy("i94cit").agg(
        F.percentile("y", 0.5, F.col("months")).alias("forecast"),
        (F.sum("y") / F.sum("months")).alias("history_mean"),
    )
    months = F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon)))
    return typical.select("i94cit", months.alias("m"), "forecast", "history_mean")


def monthly_arrivals(facts: DataFrame) -> DataFrame:
    """``i94cit, m, y``: arrivals per citizenship and month, months numbered from year 0."""
    month = (F.col("i94yr") * 12 + F.col("i94mon") - 1).cast("long")
    return facts.groupBy("i94cit", month.alias("m")).agg(F.count("*").alias("y"))


def arrivals_forecast_by_country(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' arrivals per citizenship: the median month of its history."""
    facts, _ = arrivals_of(spark, source_dir)
    monthly = materialize(spark, monthly_arrivals(facts))
    last = monthly.agg(F.max("m")).first()[0] or 0
    return monthly_forecast(monthly, last, horizon).select(
        "i94cit",
        F.floor(F.col("m") / 12).cast("int").alias("i94yr"),
        (F.col("m") % 12 + 1).cast("int").alias("i94mon"),
        "forecast",
        "history_mean",
    )


def city_climate_clusters(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Temperature places grouped by their twelve-month climate profile (k-means).

    Places without any reading are in no cluster: theirs is NULL.
    """
    t = RawSources(spark, source_dir).temperatures
    months = list(range(1, 13))
    prof = (
        t.withColumn("m", F.month("dt"))
        .groupBy("City", "Latitude", "Longitude")
        .pivot("m", months)
        .agg(F.avg("AverageTemperature"))
    )
    cols = [str(m) for m in months]
    total = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cols)
    mean = F.try_divide(total, sum(F.col(c).isNotNull().cast("double") for c in cols))
    filled = prof.select(
        "City", "Latitude", "Longitude",
        *[F.coalesce(F.col(c), mean).alias("t" + c) for c in cols],
    )
    assembler = VectorAssembler(inputCols=["t" + c for c in cols], outputCol="features")
    filled = materialize(spark, filled)
    unread = filled.where(F.col("t1").isNull()).withColumn("prediction", F.lit(None).cast("int"))
    vec = assembler.transform(filled.where(F.col("t1").isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kk = max(1, min(k, vec.count()))
        if kk == 1:
            clustered = vec.withColumn("prediction", F.lit(0))
        else:
            clustered = KMeans(k=kk, seed=seed, featuresCol="features").fit(vec).transform(vec)
        # Keep the assignments, then release the cached features.
        clustered = materialize(spark, clustered.drop("features")).unionByName(unread)
    finally:
        vec.unpersist()
    temps = F.array(*[F.col("t" + c) for c in cols])
    return clustered.select(
        F.col("City").alias("city"), F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"),
        F.col("prediction").cast("int").alias("cluster"),
        F.aggregate(temps, F.lit(0.0), lambda a, x: a + x).alias("_s"),
        F.array_max(temps).alias("warmest_month_mean"),
        F.array_min(temps).alias("coldest_month_mean"),
    ).select("city", "latitude", "longitude", "cluster", (F.col("_s") / 12).alias("annual_mean"), "warmest_month_mean", "coldest_month_mean")
