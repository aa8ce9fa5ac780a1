"""Keyed merges into partitioned tables.

Parquet has no MERGE, so a merge rewrites whole partitions: the rows to
change are found with a key-only lookup, and only the partitions holding old
or new versions are written again, to a new folder.  The caller makes them
current with one switch (:mod:`wayfare.operators.versions`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.current import latest_per_key, latest_within
from wayfare.operators.versions import Manifest, Parts, VersionedFolder, without_partitions
from wayfare.session import checkpoint_dir


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder; cuts lineage."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class Merged:
    """A merge that is written but not current yet."""

    parts: Parts  # of the whole table
    partitions: DataFrame  # those that were rewritten
    rows: DataFrame  # all rows of the rewritten partitions


def merge_latest(
    files: VersionedFolder,
    before: Manifest,
    table: str,
    batch: DataFrame,
    key: str,
    order: tuple[str, ...],
    partition_by: tuple[str, ...],
) -> Merged | None:
    """Write ``table`` with ``batch`` merged in: per key, the greatest ``order`` wins.

    ``batch`` must carry the partition columns, without NULLs.  Returns None if it
    changes nothing, as when a batch is replayed: a row never beats itself.
    """
    spark = files.spark
    stored = before.tables.get(table, {})
    if not stored:
        fresh = files.write(table, latest_within(batch, partition_by, key, order), partition_by, together=True)
        rows = files.read(fresh, batch.schema)
        return Merged(fresh, rows.select(*partition_by).distinct(), rows) if fresh else None
    incoming = materialize(spark, latest_per_key(batch, key, order))
    existing = files.read(stored, incoming.schema)
    # Key-only lookup of the current versions of the incoming keys.
    old = existing.select(key, *order, *partition_by).join(incoming.select(key), key, "left_semi")
    both = old.withColumn("_new", F.lit(0)).unionByName(
        incoming.select(key, *order, *partition_by, F.lit(1).alias("_new"))
    )
    # On equal order the stored row wins: a replayed batch changes nothing.
    winners = latest_per_key(both.withColumn("_tiebreak", 1 - F.col("_new")), key, (*order, "_tiebreak"))
    changed = materialize(spark, winners.where(F.col("_new") == 1).select(key))
    if changed.isEmpty():
        return None
    updates = incoming.join(changed, key, "left_semi")
    losers = old.join(changed, key, "left_semi")
    partitions = materialize(spark, losers.select(*partition_by).unionByName(updates.select(*partition_by)).distinct())
    kept = existing.join(partitions, list(partition_by), "left_semi").join(changed, key, "left_anti")
    fresh = files.write(table, kept.select(*incoming.columns).unionByName(updates.select(*incoming.columns)), partition_by)
    return Merged(
        without_partitions(stored, partition_by, partitions) | fresh, partitions, files.read(fresh, incoming.schema)
    )
