"""Queries about extract files as they arrive: unusual content, and counts kept up to date."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.joins import bounded_broadcast
from wayfare.operators.merge import materialize
from wayfare.plans import loads
from wayfare.plans.loads import CodeBook
from wayfare.plans.warehouse import FILE_NAMES, Warehouse
from wayfare.sources.raw import RawSources

COMPARED = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "visapost", "entdepa", "gender", "airline", "visatype")
UNUSUAL = 0.02
GROUPS = ("i94yr", "i94mon", "i94cit", "i94addr", "i94mode", "i94visa")
COUNTS, COUNTED_FILES = "dashboard_counts", "dashboard_counts_files"


def alike(one: dict, other: dict) -> float:
    """The chance that two records, one drawn from each of two different sets, have the same value."""
    return sum(n * other.get(v, 0) for v, n in one.items()) / (sum(one.values()) * sum(other.values()))


def alike_within(counts: dict) -> float:
    """The chance that two different records of one set have the same value."""
    total = sum(counts.values())
    return sum(n * (n - 1) for n in counts.values()) / (total * (total - 1))


def judge_files(counts: pd.DataFrame) -> pd.DataFrame:
    """Compare the files of one column, in order, with all usual files before them."""
    rows, usual = [], {}
    for (_, name), part in counts.groupby(["position", "extract_file"], dropna=False):
        own = dict(zip((v if isinstance(v, str) else None for v in part["value"]), part["n"].tolist(), strict=True))
        change = None
        if sum(own.values()) > 1 and sum(usual.values()) > 1:
            change = alike_within(own) + alike_within(usual) - 2 * alike(own, usual)
        unusual = change is not None and change > UNUSUAL
        if not unusual:
            usual = {v: usual.get(v, 0) + own.get(v, 0) for v in usual.keys() | own.keys()}
        rows.append((name, counts["column_name"].iloc[0], sum(own.values()), change, unusual))
    return pd.DataFrame(rows, columns=["extract_file", "column_name", "records", "change", "unusual"])


def unusual_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each extract file's mix of values is from earlier files, per column.

    ``change`` is the squared distance between the two mixes, free of the bias of small files: 0 for the same mix.  Above
    0.02 a file is ``unusual``, and later files are not compared with it.  Only counts per value, of which the code lists have
    few, are compared in order; the records themselves are counted in parallel.
    """
    records = RawSources(spark, source_dir).arrivals.dropDuplicates(["cicid", "extract_file"])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in COMPARED]))
    per_value = records.select("extract_file", "received_at", pairs.alias("v")).groupBy("extract_file", "v.column_name", "v.value")
    counts = per_value.agg(F.count("*").alias("n"), F.min("received_at").alias("received_at"))
    first = F.min("received_at").over(Window.partitionBy("extract_file", "column_name"))
    return counts.select("extract_file", "column_name", "value", "n", first.alias("position")).groupBy("column_name").applyInPandas(
        judge_files, "extract_file string, column_name string, records long, change double, unusual boolean"
    )


def counts_by_group(facts: DataFrame, sign: int = 1) -> DataFrame:
    return facts.groupBy(*GROUPS).agg((F.count("*") * sign).alias("arrivals"))


def update_dashboard_counts(
    spark: SparkSession, source_dir: str, new_files: list[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Bring the stored arrival counts up to date with new extract files; returns the groups whose count changed.

    Only records that a new file delivers are looked at: what they added to the counts before is taken
    off, and what they add now is put on.  New files default to the one with the greatest name.  The counts and the list of
    files they cover change together, so a stop or a rerun counts nothing twice.  A first run counts all other files.
    """
    wh, src = Warehouse.at(spark, warehouse), RawSources(spark, source_dir)
    codes, raw = CodeBook(src.labels), src.arrivals
    new_files = new_files if new_files is not None else [raw.agg(F.max("extract_file")).first()[0]]
    schema = T.StructType([*(loads.IMMIGRATION.schema[c] for c in GROUPS), T.StructField("arrivals", T.LongType())])
    is_new = F.col("extract_file").isin(list(new_files))
    if not wh.exists(COUNTS):
        earlier = raw.where(~is_new)
        wh.switch({
            COUNTS: wh.files.write(COUNTS, counts_by_group(loads.arrivals(earlier, codes))),
            COUNTED_FILES: wh.files.write(COUNTED_FILES, earlier.select("extract_file").distinct()),
        }, wh.files.current())
    before = wh.files.current()
    stored = wh.files.read(before.tables[COUNTS], schema)
    covered = wh.files.read(before.tables[COUNTED_FILES], FILE_NAMES)
    fresh = materialize(spark, raw.where(is_new).select("extract_file").distinct().join(covered, "extract_file", "left_anti"))
    touched = materialize(spark, raw.join(bounded_broadcast(fresh), "extract_file", "left_semi").select("cicid").distinct())
    records = raw.join(touched, "cicid", "left_semi")
    files = materialize(spark, covered.unionByName(fresh))
    was = counts_by_group(loads.arrivals(records.join(bounded_broadcast(covered), "extract_file", "left_semi"), codes), -1)
    now = counts_by_group(loads.arrivals(records.join(bounded_broadcast(files), "extract_file", "left_semi"), codes))
    parts = stored.withColumn("change", F.lit(0).cast("long")).unionByName(
        was.unionByName(now).select(*GROUPS, F.lit(0).cast("long").alias("arrivals"), F.col("arrivals").alias("change")))
    sums = parts.groupBy(*GROUPS).agg(F.sum("arrivals").alias("arrivals_before"), F.sum("change").alias("change"))
    after = materialize(spark, sums.select(*GROUPS, "arrivals_before", (F.col("arrivals_before") + F.col("change")).alias("arrivals_after")))
    wh.switch({
        COUNTS: wh.files.write(COUNTS, after.where("arrivals_after > 0").select(*GROUPS, F.col("arrivals_after").alias("arrivals"))),
        COUNTED_FILES: wh.files.write(COUNTED_FILES, files),
    }, before)
    return after.where("arrivals_before != arrivals_after")
