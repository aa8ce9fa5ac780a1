"""Cut a document collection into contiguous shards of nearly equal bytes.

Documents with equal texts form one atomic group, so copies never straddle two
shards.  Groups are ordered by their smallest doc_id.  The shard capacity is the
smallest one for which filling shards greedily in that order needs no more than
the wanted number of shards; it is found by binary search.

The groups are never gathered: a search works on a summary of bounded size (the
outermost group ends in equal cells of the byte axis), which shows some
capacities to be surely enough or surely too small.  The cells around the
remaining cuts are then summarised more finely until one capacity is left.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.tables import running_totals, staged

CELLS = 4096


class _Ends:
    """Group ends known only by the first and last one in each cell."""

    def __init__(self, cells: list[tuple[int, int]]):
        self.first, self.last = [a for a, _ in cells], [b for _, b in cells]

    def at_least(self, x: int) -> int:
        """A lower bound for the last group end up to ``x``."""
        k = bisect_right(self.first, x) - 1
        if k < 0:
            return 0
        return self.last[k] if self.last[k] <= x else self.first[k]

    def at_most(self, x: int) -> int:
        """An upper bound for the last group end up to ``x``."""
        k = bisect_right(self.first, x) - 1
        return 0 if k < 0 else min(self.last[k], x)


def _cuts(lookup, capacity: int, shards: int) -> list[int]:
    """Ends of greedily filled shards, one lookup each."""
    out = [0]
    for _ in range(shards):
        out.append(lookup(out[-1] + capacity))
    return out[1:]


def _smallest(enough, low: int, high: int) -> int:
    """The smallest value in (low, high] for which ``enough`` holds; it holds for ``high``."""
    return low + 1 + bisect_left(range(low + 1, high), True, key=enough)


def _summary(ends: DataFrame, windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for a, b in sorted(windows):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    end, cell = F.col("end"), F.lit(None).cast("long")
    for k, (a, b) in enumerate(merged):
        width = (b - a) // CELLS + 1
        cell = F.when(end.between(a, b), F.lit(k * (CELLS + 1)) + F.floor((end - a) / width)).otherwise(cell)
    found = ends.select("end", cell.alias("cell")).where("cell IS NOT NULL")
    rows = found.groupBy("cell").agg(F.min("end").alias("a"), F.max("end").alias("b")).collect()
    return sorted((r["a"], r["b"]) for r in rows)


def smallest_capacity(ends: DataFrame, shards: int) -> int:
    """The least capacity with which greedy filling needs at most ``shards`` shards.

    ``ends`` has the running byte total at the end of each group, as ``end``.
    """
    total = ends.agg(F.max("end")).collect()[0][0]
    low, high, windows = (total - 1) // shards, total, [(0, total)]
    while True:
        known = _Ends(_summary(ends, windows))
        high = _smallest(lambda c: _cuts(known.at_least, c, shards)[-1] >= total, low, high)
        low = _smallest(lambda c: _cuts(known.at_most, c, shards)[-1] >= total, low, high) - 1
        if high - low == 1:
            return high
        windows = list(zip(_cuts(known.at_least, low, shards), _cuts(known.at_most, high, shards), strict=True))


def even_cuts(ends: DataFrame, capacity: int, shards: int) -> list[int]:
    """Cuts at group ends that keep every shard within ``capacity`` and sizes as even as they can be."""

    def around(x: int) -> tuple[int, int]:
        row = ends.agg(
            F.max(F.when(F.col("end") <= x, F.col("end"))), F.min(F.when(F.col("end") >= x, F.col("end")))
        ).collect()[0]
        return row[0] or 0, row[1]

    total = ends.agg(F.max("end")).collect()[0][0]
    earliest = [total]
    for _ in range(shards - 1):
        earliest.append(around(earliest[-1] - capacity)[1] if earliest[-1] > capacity else 0)
    cuts = [0]
    for k in range(1, shards):
        soonest, latest = earliest[shards - k], cuts[-1] + capacity
        target = min(latest, max(soonest, cuts[-1] + (total - cuts[-1]) // (shards - k + 1)))
        before, after = around(target)
        cuts.append(after if after <= latest and (before < soonest or after - target < target - before) else before)
    return cuts[1:]


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1.  A NULL text counts as an
    empty one.  ``slot`` numbers the rows of a shard from 0 without gaps.  Rows
    that repeat a doc_id each get a slot; an empty table gives no rows.  With
    fewer groups than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(spark, docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"),
    ))
    key = ["content", "text_crc32", "size"]
    groups = staged(spark, rows.groupBy(*key).agg(F.min("doc_id").alias("first")))
    placed = staged(spark, rows.join(groups, key).withColumn("one", F.lit(1)))
    placed = running_totals(spark, placed, ["first", "content", "doc_id"], {"start": "size", "row": "one"})
    ends = staged(spark, placed.groupBy("first", "content").agg(F.max(F.col("start") + F.col("size")).alias("end")).select("end"))
    if ends.isEmpty():
        cuts = []
    else:
        cuts = even_cuts(ends, smallest_capacity(ends, shards), shards)
    shard = sum((F.when(F.col("start") >= c, 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")
    placed = placed.withColumn("shard", shard)
    first = {r["shard"]: r["row"] for r in placed.groupBy("shard").agg(F.min("row").alias("row")).collect()}
    before = F.element_at(F.create_map(*[F.lit(x) for kv in (first or {0: 0}).items() for x in kv]), F.col("shard"))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("row") - before).cast("long").alias("slot"))
