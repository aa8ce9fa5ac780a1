"""Models checked by their quality on held-out months and places of the test tables."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wayfare.plans import models
from wayfare.plans.arrivals import arrivals_of


def test_risk_scores_rank_later_status_updates(spark, data_root):
    source = f"{data_root}/sf0.01"
    facts, _ = arrivals_of(spark, source)
    scores = models.overstay_risk_scores(spark, source)
    labelled = scores.join(facts.select("cicid", F.col("entdepu").isNotNull().cast("double").alias("y")), "cicid")
    assert scores.count() == facts.where("i94yr = 2016 AND i94mon >= 10").count()
    assert scores.where("score < 0 OR score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(labelled)
    assert auc >= 0.7


def test_forecast_covers_every_country_and_horizon(spark, data_root):
    source = f"{data_root}/sf0.01"
    facts, _ = arrivals_of(spark, source)
    fc = models.arrivals_forecast_by_country(spark, source, horizon=3)
    assert fc.count() == 3 * facts.select("i94cit").distinct().count()
    assert fc.where("forecast < 0").count() == 0
    assert {(r[0], r[1]) for r in fc.select("i94yr", "i94mon").distinct().collect()} == {(2017, 1), (2017, 2), (2017, 3)}


def test_climate_clusters_assign_every_place(spark, data_root):
    source = f"{data_root}/sf0.1"
    out = models.city_climate_clusters(spark, source, k=3)
    places = spark.read.parquet(f"{source}/city_temperatures.parquet").select("City", "Latitude", "Longitude").distinct()
    assert out.count() == places.count()
    read = F.col("AverageTemperature").isNotNull()
    unread = spark.read.parquet(f"{source}/city_temperatures.parquet").groupBy("City", "Latitude", "Longitude").agg(F.count_if(read).alias("n")).where("n = 0")
    assert out.where("cluster IS NULL").count() == unread.count()


def test_forecast_includes_countries_quiet_in_the_recent_window(spark, fresh_dir):
    from tests.inputs import arrival, write_source

    # Made-up arrivals: country 100 every month of 2016, country 101 once in 2015-01.
    rows = [arrival(cicid=float(m), i94mon=float(m), arrdate=20454.0 + 30 * (m - 1), i94cit=100.0) for m in range(1, 13)]
    rows.append(arrival(cicid=99.0, i94yr=2015.0, i94mon=1.0, arrdate=20089.0, i94cit=101.0))
    src = write_source(spark, fresh_dir + "/src", arrivals=rows)
    fc = {(r["i94cit"], r["i94mon"]): r["forecast"] for r in models.arrivals_forecast_by_country(spark, src).collect()}
    assert fc[(101, 1)] == 0.0 and fc[(101, 3)] == 0.0
    assert abs(fc[(100, 1)] - 1.0) < 1e-9


def test_constant_history_gives_a_constant_forecast(spark):
    for months in (1, 2, 6, 30):
        monthly = spark.createDataFrame([(7, 100 + m, 10) for m in range(months)], "i94cit int, m bigint, y bigint")
        got = models.monthly_forecast(monthly, 99 + months, 3).collect()
        assert sorted(r["m"] for r in got) == [100 + months, 101 + months, 102 + months]
        assert all(abs(r["forecast"] - 10) < 1e-9 for r in got)


def test_forecast_of_held_out_months_beats_repeating_the_last_month(spark, data_root):
    facts, _ = arrivals_of(spark, f"{data_root}/sf0.1")
    monthly = models.monthly_arrivals(facts).persist()
    last = monthly.agg(F.max("m")).first()[0] - 3
    known = monthly.where(F.col("m") <= last)
    naive = known.where(F.col("m") == last).select("i94cit", F.col("y").alias("naive"))
    judged = (
        models.monthly_forecast(known, last, 3).join(monthly, ["i94cit", "m"], "left").join(naive, "i94cit", "left").fillna(0, ["y", "naive"])
    )
    ours, repeated = judged.agg(F.avg(F.abs(F.col("forecast") - F.col("y"))), F.avg(F.abs(F.col("naive") - F.col("y")))).first()
    monthly.unpersist()
    assert ours < repeated
