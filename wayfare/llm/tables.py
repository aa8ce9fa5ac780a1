"""Helpers that several text operators share: staged tables and running totals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.session import checkpoint_dir, run_id


def staged(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it back.

    Later steps read only the columns they need and never repeat the work, also
    when executors are lost.  The files stay for the reader of the result; they
    go with the application's checkpoint folder.
    """
    path = f"{checkpoint_dir(spark)}/{run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_totals(spark: SparkSession, df: DataFrame, order: list[str], columns: dict[str, str]) -> DataFrame:
    """Add, per row, the sums of all rows before it in a global order.

    ``columns`` maps a new column to the one summed.  Rows are range-partitioned,
    each partition adds up its own rows, and only one sum per partition passes
    through the driver.  ``df`` must be a staged table, as sorting samples it.
    """
    names, summed = list(columns), list(columns.values())
    schema = T.StructType(df.schema.fields + [T.StructField(c, T.LongType()) for c in [*names, "_part"]])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = np.zeros(len(names), np.int64)
        for batch in batches:
            for k, (name, column) in enumerate(zip(names, summed, strict=True)):
                values = batch[column].to_numpy(np.int64)
                ends = before[k] + np.cumsum(values)
                batch[name] = ends - values
                if len(ends):
                    before[k] = ends[-1]
            batch["_part"] = TaskContext.get().partitionId()
            yield batch

    parts = staged(spark, df.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(add_up, schema))
    sums = parts.groupBy("_part").agg(*[F.max(F.col(n) + F.col(c)).alias(n) for n, c in columns.items()])
    before, rows = dict.fromkeys(names, 0), []
    for row in sorted(sums.collect(), key=lambda r: r["_part"]):
        rows.append((row["_part"], *before.values()))
        before = {n: before[n] + row[n] for n in names}
    offsets = spark.createDataFrame(rows, "_part long, " + ", ".join(f"_{n} long" for n in names))
    out = parts.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in names])
