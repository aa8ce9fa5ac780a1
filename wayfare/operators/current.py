"""Latest delivery per record key.

Arrival records are re-delivered in later extract files; the current
version of a record is the delivery with the greatest ``received_at``,
ties going to the greater ``extract_file``.  A ``row_number`` window over
the record key picks it.  Spark plans the ``rn = 1`` filter with a
partial group limit before the shuffle, so re-deliveries that meet in one
input partition are dropped map-side.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.operators.joins import bounded_broadcast

DELIVERY_ORDER = ("received_at", "extract_file")


def delivery_rank(key: str = "cicid", order: tuple[str, ...] = DELIVERY_ORDER) -> Column:
    """1 for the latest delivery of each key, 2 for the one before, and so on."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return F.row_number().over(w)


def latest_per_key(df: DataFrame, key: str = "cicid", order: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """Keep only the latest delivery of each key."""
    return df.withColumn("_rank", delivery_rank(key, order)).where(F.col("_rank") == 1).drop("_rank")


# Rows of one key that a single task may get before their number is cut down ahead of the shuffle.
MANY_ROWS = 10_000
# Rows that a task sorts and writes together: at least, and at most.
ROWS_PER_FILE, MOST_ROWS_PER_FILE = 100_000, 1_000_000
# Up to this number of parts, Spark deals out rows without holding them in memory first.
DIRECT_PARTS = 200


def _cut_down(df: DataFrame, key: str, frequent: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with ``cut`` applied to the rows of ``frequent`` keys, of which there is at most one in MANY_ROWS rows."""
    if frequent.isEmpty():
        return df
    keyed, frequent = df.withColumn("_key", F.xxhash64(key)), F.broadcast(frequent.select("_key"))
    rest, many = (keyed.join(frequent, "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
    return rest.unionByName(cut(many))


def distinct_within(df: DataFrame, key: str = "cicid") -> DataFrame:
    """``df.distinct()`` with a column ``_key``, by which the rows are together.

    Hardly any rows are copies, so they are compared after the shuffle, in parts of even size; only copies of keys with
    very many rows are dropped ahead of it.
    """
    from wayfare.operators.merge import materialize

    hashed = F.xxhash64(key).alias("_key")
    frequent = materialize(df.sparkSession, df.groupBy(hashed).agg(F.count("*").alias("n")).where(F.col("n") >= MANY_ROWS))
    rows = _cut_down(df, key, frequent, lambda many: many.distinct())
    return rows.withColumn("_key", hashed).repartition("_key").distinct()


def _places(spark: SparkSession, parts: int) -> DataFrame:
    """``_part, _place``: for each part a number that :func:`pyspark.sql.functions.hash` deals to a partition of its own."""
    ids = spark.range(50 * parts)
    found = ids.groupBy(F.pmod(F.hash("id"), F.lit(parts)).alias("part")).agg(F.min("id").alias("place")).collect()
    place = {r["part"]: r["place"] for r in found}
    return spark.createDataFrame([(part, place.get(part, part)) for part in range(parts)], "_part long, _place long")


def dealt_evenly(rows: DataFrame, group: Column, key: str, counted: DataFrame) -> DataFrame:
    """``rows`` in partitions of even size, told apart by a column ``_place``.

    Rows equal in ``group`` and ``key`` are together, and each partition has rows of few groups: all groups lie in a
    line, as long as they have rows in ``counted``, which is cut into equal parts.  Rows of other groups are left out.
    """
    spark, line, total = rows.sparkSession, [], 0
    for r in counted.groupBy(group.alias("group")).count().collect():  # one per partition of a table
        line.append((r["group"], total, r["count"]))
        total += r["count"]
    size = min(max(total / DIRECT_PARTS, ROWS_PER_FILE), MOST_ROWS_PER_FILE)
    parts = max(1, math.ceil(total / size))
    groups = F.broadcast(spark.createDataFrame(line, "_group long, _start long, _rows long"))
    within = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)
    part = F.least(F.floor((F.col("_start") + F.col("_rows") * within) / size), F.lit(parts - 1))
    placed = rows.withColumn("_group", group).join(groups, "_group").withColumn("_part", part)
    return placed.join(F.broadcast(_places(spark, parts)), "_part").drop("_part", "_group", "_start", "_rows").repartition(parts, "_place")


def latest_within(
    df: DataFrame, groups: tuple[str, ...], key: str = "cicid", order: tuple[str, ...] = DELIVERY_ORDER,
    wanted: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """The rows of :func:`latest_per_key`, already together by ``groups``, ready for a table partitioned by them.

    ``wanted`` may keep only the rows of some groups; those of the others still supersede them, but are not moved.

    Whole rows are moved once and sorted only after that.  Few keys have rows in several groups; for these a short row
    goes to each group that doesn't hold the latest one, and wins there.
    """
    from wayfare.operators.merge import materialize

    hashed, group = F.xxhash64(key).alias("_key"), F.xxhash64(*groups)
    keys = df.groupBy(hashed).agg(F.count("*").alias("n"), (F.min(group) != F.max(group)).alias("moved"))
    special = materialize(df.sparkSession, keys.where((F.col("n") >= MANY_ROWS) | F.col("moved")))
    df = _cut_down(df, key, special.where(F.col("n") >= MANY_ROWS), lambda rows: latest_per_key(rows, key, order))
    short = df.select(hashed, key, *order, *groups).join(bounded_broadcast(special.where("moved").select("_key")), "_key", "left_semi")
    newest = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in (*order, *groups)])
    elsewhere = short.withColumn("_newest", F.first(F.struct(*groups)).over(newest)).where(~F.col("_newest").eqNullSafe(F.struct(*groups)))
    df = wanted(df)
    both = df.withColumn("_elsewhere", F.lit(0)).unionByName(
        elsewhere.select(key, *groups, F.lit(1).alias("_elsewhere")).distinct(), allowMissingColumns=True
    )
    # Sorted by group first, as a table partitioned by the groups is written.
    first = Window.partitionBy(*groups, key, "_place").orderBy(*[F.col(c).desc_nulls_last() for c in ("_elsewhere", *order)])
    ranked = dealt_evenly(both, group, key, df).withColumn("_rank", F.row_number().over(first))
    return ranked.where("_rank = 1 AND _elsewhere = 0").select(*df.columns)


def salted_delivery_rank(
    df: DataFrame, key: str = "cicid", order: tuple[str, ...] = DELIVERY_ORDER, buckets: int = 64, seed: int = 1960
) -> DataFrame:
    """Add ``_rank``: 1 for the latest delivery of each key, 2 for every other row.

    Unlike :func:`delivery_rank`, this never puts all rows of one key in one
    task, so a record re-delivered or copied millions of times is ranked in
    parallel.  Rows first get a salt and are ranked within (key, salt); only
    the head of each salt bucket (at most ``buckets`` rows per key) competes
    for the global first place.  The salt comes from a seeded generator, so
    a recomputed partition gets the same salts.
    """
    from wayfare.operators.merge import materialize

    desc = [F.col(c).desc_nulls_last() for c in order]
    salted = df.withColumn("_salt", F.floor(F.rand(seed) * buckets).cast("int"))
    # Both branches below read the first stage: materialise it once.
    local = materialize(
        df.sparkSession,
        salted.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*desc))),
    )
    heads = local.where(F.col("_local") == 1).withColumn(
        "_rank", F.least(F.row_number().over(Window.partitionBy(key).orderBy(*desc, "_salt")), F.lit(2))
    )
    rest = local.where(F.col("_local") > 1).withColumn("_rank", F.lit(2))
    return heads.unionByName(rest).drop("_salt", "_local")
