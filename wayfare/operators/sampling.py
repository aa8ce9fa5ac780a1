"""Exact stratified sampling without a per-stratum sort of the whole stratum.

Each row gets a pseudo-random uniform ``u`` from a hash of (seed, key), so
the same seed and input give the same sample.  A stratum with ``c`` rows
keeps the ``k = ceil(fraction * c)`` rows of smallest ``u``: a random
subset of exactly ``k`` rows, each equally likely.

Finding those rows never sorts a whole stratum in one task (a stratum may
hold a third of all rows):

1. Rows with ``u`` below a generous threshold become candidates (about
   ``k`` plus a safety margin per stratum).
2. Candidates are counted per (stratum, bucket of ``u``), a small
   aggregate; a running sum over buckets finds the bucket holding the
   ``k``-th smallest ``u``.
3. Buckets below it are taken whole; only the boundary bucket (about
   1/1024 of the candidates) is ranked.

Should a stratum have fewer than ``k`` candidates, it is redone with every
row a candidate, so the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.joins import bounded_broadcast
from wayfare.operators.merge import materialize

BUCKETS = 1024


def uniform_hash(seed: int, key: Column) -> Column:
    """Deterministic pseudo-random double in [0, 1) from (seed, key)."""
    bits = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return bits.cast("double") / F.lit(float(2**63))


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ``ceil(fraction * c)`` rows of every stratum of ``c`` rows.

    The input is read by several passes, so it is materialised once first.
    """
    df = materialize(df.sparkSession, df)
    u = uniform_hash(seed, F.col(key))
    sized = df.groupBy(stratum).agg(F.count("*").alias("_c"))
    k = F.ceil(F.lit(fraction) * F.col("_c")).cast("long")
    margin = F.lit(6.0) * F.sqrt(k.cast("double")) + F.lit(20.0)
    plan = sized.select(stratum, k.alias("_k"), F.least(F.lit(1.0), (k + margin) / F.col("_c")).alias("_p"))
    return _take(df.withColumn("_u", u), plan, stratum, key).select(*df.columns)


def _take(rows: DataFrame, plan: DataFrame, stratum: str, key: str) -> DataFrame:
    plan = bounded_broadcast(plan)
    cand = rows.join(plan, stratum).where(F.col("_u") < F.col("_p"))
    cand = cand.withColumn("_b", F.least(F.lit(BUCKETS - 1), F.floor(F.col("_u") / F.col("_p") * BUCKETS)).cast("int"))
    per_bucket = cand.groupBy(stratum, "_b").agg(F.count("*").alias("_n"), F.first("_k").alias("_k"))
    w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.withColumn("_through", F.sum("_n").over(w)).withColumn("_before", F.col("_through") - F.col("_n"))
    cut = cum.where((F.col("_before") < F.col("_k")) & (F.col("_through") >= F.col("_k"))).select(
        stratum, F.col("_b").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_rest")
    )
    short = plan.join(cut, stratum, "left_anti").where(F.col("_k") > 0)
    cut = bounded_broadcast(cut)
    tagged = cand.join(cut, stratum)
    whole = tagged.where(F.col("_b") < F.col("_cut"))
    boundary = tagged.where(F.col("_b") == F.col("_cut"))
    rw = Window.partitionBy(stratum, "_b").orderBy("_u", key)
    edge = boundary.withColumn("_r", F.row_number().over(rw)).where(F.col("_r") <= F.col("_rest")).drop("_r")
    picked = whole.unionByName(edge)
    if short.limit(1).count() > 0:
        # Rare: the margin missed; redo those strata with every row a candidate.
        redo = short.select(stratum, "_k", F.lit(1.0).alias("_p"))
        others = picked.join(redo.select(stratum), stratum, "left_anti")
        return others.unionByName(_take(rows, redo, stratum, key))
    return picked
