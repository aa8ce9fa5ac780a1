"""Exact similarity join of documents on their sets of word n-grams.

Similar sets of similar size differ in few elements.  The universe of n-grams is hashed into more segments than that, so two
similar sets agree in some segment.  How many segments there are depends on the size band of the sets.

Which segments a document is filed under depends on their cost, the number of documents with the same segment.  It needs one
segment more than a partner can differ in, and takes the cheapest: a document whose other segments are
all its own is compared with nothing, and passages that many documents share don't bring them together.  Where too few
segments hold anything, a document is also filed under its segments less one element each: two documents of
that kind agree in one of those, or differ by one element in it.

Documents filed together form clusters.  Sets in a cluster are compared in full, in blocks of bounded size; groups that blocks
leave apart are compared across blocks.  Equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import text as tx
from wayfare.llm.tables import staged
from wayfare.operators.joins import bounded_broadcast
from wayfare.operators.linkage import connected_components

TASK_BYTES = 4 << 20  # text whose segments are filed together
SLICE_BYTES = 1 << 18  # text hashed at once; more doesn't fit the processor's cache
PART_BYTES = 16 << 20  # text whose segments one task compares
BLOCK = 1 << 20  # elements of sets that are compared in one task
_ODD, _LESS_ONE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x5851F42D4C957F2D)


def size_bands(percent: int) -> np.ndarray:
    """Smallest set size of each band; sets that reach the similarity lie in the same band or in neighbouring ones."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, -(-sizes[-1] * 100 // percent)))
    return np.array(sizes)


class Segments:
    """All segments of some sets, for both bands in which each set may have partners."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        bands, sizes = size_bands(percent), np.array([len(s) for s in sets])
        elements = np.concatenate(sets)
        own = np.searchsorted(bands, sizes, "right") - 1
        band = np.concatenate([own, own + 1])  # partners may be as large as the sets of the next band
        largest = bands[band + 1] - 1
        differences = 2 * (100 - percent) * largest // (100 + percent)
        parts = differences + 1 + (differences + 8) // 8
        partner = np.minimum(largest, np.tile(sizes, 2) * 100 // percent)
        self.needed = (100 - percent) * (np.tile(sizes, 2) + partner) // (100 + percent) + 1  # more than a partner can differ in
        self.band, base = band, np.cumsum(parts) - parts
        self.view = np.repeat(np.arange(len(band)), parts)  # a set as seen from one band
        self.element = np.tile(elements, 2)
        view = np.repeat(np.arange(len(band)), np.tile(sizes, 2))
        self.at = base[view] + ((self.element >> np.uint64(32)) * parts[view].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        self.total, self.size = np.zeros(len(self.view), np.uint64), np.bincount(self.at, minlength=len(self.view))
        np.add.at(self.total, self.at, self.element)
        self.salt = (band[self.view].astype(np.uint64) << np.uint64(40)) + (np.arange(len(self.view)) - base[self.view]).astype(np.uint64)
        self.key = tx.mix(self.total + self.salt * _ODD)

    def filed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys to file the sets under, the view each belongs to, and how many keys each view can do without."""
        views, full = len(self.needed), self.size > 0
        spare = np.bincount(self.view[full], minlength=views) - self.needed
        keys, owners = [self.key[full]], [self.view[full]]
        short = spare < 0
        if short.any():
            some = np.flatnonzero(short[self.view[self.at]] & (self.size[self.at] > 1))
            at, mine = self.at[some], full & short[self.view]
            less_one = tx.mix(self.total[at] - self.element[some] + self.salt[at] * _ODD)
            keys += [tx.mix(self.key[mine] ^ _LESS_ONE), tx.mix(less_one ^ _LESS_ONE)]
            owners += [self.view[mine], self.view[at]]
            # Even so, a few small sets have too little to go by: those of a band are all filed together.
            left = np.flatnonzero(spare + np.bincount(self.view[mine & (self.size > 1)], minlength=views) < 0)
            keys.append(tx.mix(self.band[left].astype(np.uint64) * _LESS_ONE))
            owners.append(left)
        return np.concatenate(keys), np.concatenate(owners), np.maximum(spare, 0)


def content_of(elements: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(tx.mix(elements ^ np.uint64(0xA5A5)).sum(dtype=np.uint64).astype(np.int64))


def _sets(table: pa.Table, words: int) -> list[np.ndarray]:
    found = []
    for part in tx.batches_of(iter(table.to_batches()), SLICE_BYTES):
        data, offsets = tx.utf8(part.column("text"))
        found += tx.shingle_sets(tx.lower_ascii(data), offsets, words)
    return found


def _distinct_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Content hashes and sets of each batch, without empty and repeated ones."""
    for table in tx.batches_of(batches, TASK_BYTES):
        found = {content_of(s): s for s in _sets(table, words) if len(s)}
        if found:
            yield np.array(list(found), np.int64), list(found.values())


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the indices of its keys."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=True):
        yield int(part[order[a]]), order[a:b]


def _packed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of a number and packed values."""
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=names)


def filed_together(docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """``id, key``: sets (by content hash) under the cheapest keys that will do, where others have the same key."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contents, sets in _distinct_sets(batches, words):
            keys, view, spare = Segments(sets, percent).filed()
            short, ids = (keys >> np.uint64(32)).astype(np.uint32), contents[view % len(sets)]
            views = (2 * spare[view] + view // len(sets)).astype(np.uint32)  # from which band a set is seen, and what it can spare
            yield _packed([(p, short[k].tobytes(), ids[k].tobytes(), views[k].tobytes()) for p, k in _by_part(keys, parts)], ["part", "keys", "ids", "views"])

    def count(part: tuple, group: pa.Table) -> pa.Table:
        keys, ids, views = (np.frombuffer(b"".join(group.column(c).to_pylist()), t) for c, t in (("keys", np.uint32), ("ids", np.int64), ("views", np.uint32)))
        order = np.lexsort((views, ids, keys))
        keys, ids, views = keys[order], ids[order], views[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]) | (views[1:] != views[:-1]))  # equal sets of other batches are one
        keys, ids, views = keys[new], ids[new], views[new]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.diff(np.append(begin, len(keys)))
        shared = np.repeat(n > 1, n)
        n, ids, views = np.repeat(n, n)[shared].astype(np.uint32), ids[shared], views[shared]
        keys = (keys[shared].astype(np.uint64) << np.uint64(32)) | np.uint64(part[0].as_py())
        rows = [(h, *(c[k].tobytes() for c in (keys, ids, views, n))) for h, k in _by_part(ids.view(np.uint64), parts)]
        return pa.Table.from_batches([_packed(rows, ["home", "keys", "ids", "views", "costs"])])

    def choose(group: pa.Table) -> pa.Table:
        types = {"keys": np.uint64, "ids": np.int64, "views": np.uint32, "costs": np.uint32}
        keys, ids, views, costs = (np.frombuffer(b"".join(group.column(c).to_pylist()), t) for c, t in types.items())
        order = np.lexsort((keys, ~costs, views, ids))  # most expensive first, in the same order for all sets
        keys, ids, views = keys[order], ids[order], views[order]
        begin = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (views[1:] != views[:-1]))) if len(ids) else np.empty(0, np.int64)
        place = np.arange(len(ids)) - np.repeat(begin, np.diff(np.append(begin, len(ids))))
        kept = place >= views >> 1
        return pa.table({"id": ids[kept], "key": keys[kept].view(np.int64)})

    filed = docs.mapInArrow(file, "part long, keys binary, ids binary, views binary")
    shared = filed.groupBy("part").applyInArrow(count, "home long, keys binary, ids binary, views binary, costs binary")
    return shared.groupBy("home").applyInArrow(choose, "id long, key long")


def linked_groups(sets: list[np.ndarray], group: np.ndarray, percent: int, left: np.ndarray | None = None) -> np.ndarray:
    """``group``, with groups joined that have similar sets; with ``left``, only pairs of a set in it and one outside it count."""
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(elements, kind="stable")
    change = np.append(True, elements[order[1:]] != elements[order[:-1]])
    begin = np.flatnonzero(change)
    held = np.diff(np.append(begin, len(order)))
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(change) - 1
    owner, ends, group = owner[order], np.cumsum(sizes), group.copy()
    for i in range(len(sets)) if left is None else np.flatnonzero(left).tolist():
        open_ = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if left is not None:
            open_ &= ~left
        if not open_.any():
            continue
        mine = which[ends[i] - sizes[i] : ends[i]]
        mine = mine[held[mine] > 1]
        n = held[mine]
        holders = owner[np.arange(n.sum()) + np.repeat(begin[mine] - np.cumsum(n) + n, n)]
        shared = np.bincount(holders, minlength=len(sets))
        found = group[open_ & (100 * shared >= percent * (sizes + sizes[i] - shared))]
        if len(found):
            group[np.isin(group, found)] = group[i]
    return group


def sets_of(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``members`` (id, ...) with the elements of their sets."""

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contents, sets in _distinct_sets(batches, words):
            for at in range(0, len(sets), 200):
                part = [pa.array(contents[at : at + 200]), pa.array([s.tobytes() for s in sets[at : at + 200]], pa.binary())]
                yield pa.RecordBatch.from_arrays(part, names=["id", "elements"])

    found = docs.mapInArrow(list_sets, "id long, elements binary").join(bounded_broadcast(members.select("id")), "id", "left_semi")
    return found.groupBy("id").agg(F.any_value("elements").alias("elements")).join(members, "id")


def compared(sets: DataFrame, by: list[str], percent: int) -> DataFrame:
    """``id, key``: linked sets, each with one of its group, among the rows equal in ``by``.

    Rows may have a ``label``: those with equal ones are known to be linked.  Where ``left`` is not NULL, sets with it are
    compared with those without it only.
    """

    def compare(rows: pa.Table) -> pa.Table:
        ids, elements = rows.column("id").to_numpy(), [np.frombuffer(b, np.uint64) for b in rows.column("elements").to_pylist()]
        known = np.unique(rows.column("label").to_numpy(), return_inverse=True)[1]
        left = None if rows.column("left").null_count else rows.column("left").to_numpy(zero_copy_only=False).astype(bool)
        group = linked_groups(elements, known, percent, left)
        _, first, where = np.unique(group, return_index=True, return_inverse=True)
        joined = np.bincount(where)[where] > 1
        return pa.table({"id": ids[joined], "key": ids[first][where][joined]})

    return sets.groupBy(*by).applyInArrow(lambda rows: compare(rows), "id long, key long")


def similar_documents(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Rows are linked if the Jaccard similarity of their sets of ``words``-word shingles (A-Z in lower case) is ``percent``
    or more.  ``component_id`` is the smallest doc_id reachable over links.  A text with fewer words is one
    shingle; a text without words, or NULL, is linked with nothing and keeps its own doc_id.

    Rows are judged one by one, also where they share a doc_id; equal texts are always linked.  Rows without a doc_id take
    part, and have a component_id if a linked row has a doc_id.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.batches_of(batches, TASK_BYTES):
            sets = _sets(table, words)
            columns = [table.column("doc_id").combine_chunks(), pa.array([len(s) for s in sets], pa.int64()), pa.array([content_of(s) for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "id"])

    rows = staged(spark, docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, id long"))
    parts = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    texts = docs.select("text")
    pairs = staged(spark, filed_together(texts, words, percent, parts))
    clusters = connected_components(spark, pairs, pairs.select("id").distinct()).withColumnRenamed("group_id", "cluster")
    known = staged(spark, rows.where("n_shingles > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.count("*").alias("copies")))
    clusters = staged(spark, clusters.join(known.select("id", "n"), "id"))
    sizes = staged(spark, clusters.groupBy("cluster").agg((F.sum("n") / BLOCK).cast("long").alias("more"), F.count("*").alias("members")))
    bins = int(clusters.agg(F.sum("n")).first()[0] or 0) // BLOCK + 1
    members = clusters.join(bounded_broadcast(sizes), "cluster")

    # Blocks of a large cluster share a few sets, over which most of it comes together.
    everywhere = F.expr("more > 0 AND pmod(id, members DIV 8 + 1) = 0")
    block = F.when(everywhere, F.sequence(F.lit(0), F.col("more").cast("int"))).otherwise(F.array(F.pmod("id", F.col("more") + 1).cast("int")))
    own = F.when(F.col("more") > 0, F.xxhash64("cluster", "block")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins)))
    blocks = members.withColumn("block", F.explode(block)).select("id", own.alias("bin"), F.col("id").alias("label"), F.lit(None).cast("boolean").alias("left"))
    sets = staged(spark, sets_of(texts, members, words))
    links = staged(spark, compared(sets.select("id", "elements").join(blocks, "id"), ["bin"], percent))
    grouped = connected_components(spark, links, clusters.select("id")).withColumnRenamed("group_id", "label")

    # Of a large cluster in several groups, all but the largest group is compared with all blocks.
    large = staged(spark, sets.where("more > 0").select("id", "cluster", "more", "n").join(grouped, "id"))
    if large.limit(1).count():
        counts = large.groupBy("cluster", "label").agg(F.count("*").alias("members"), F.sum("n").alias("n"))
        largest = counts.groupBy("cluster").agg(F.max_by("label", F.struct("members", "label")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
        apart = staged(spark, largest.withColumn("others", ((F.col("all") - F.col("most")) / BLOCK).cast("int")).where("all > most"))
        large = large.join(bounded_broadcast(apart), "cluster").withColumns({"block": F.pmod("id", F.col("more") + 1).cast("int"), "other": F.pmod("id", F.col("others") + 1).cast("int")})
        whole = large.withColumn("other", F.explode(F.sequence(F.lit(0), "others"))).withColumn("left", F.lit(False))
        loose = large.where("label != main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("more").cast("int")))).withColumn("left", F.lit(True))
        across = whole.unionByName(loose).select("id", "cluster", "block", "other", "label", "left")
        links = links.unionByName(compared(sets.select("id", "elements").join(across, "id"), ["cluster", "block", "other"], percent))
        grouped = connected_components(spark, staged(spark, links), clusters.select("id")).withColumnRenamed("group_id", "label")

    named = staged(spark, known.join(grouped, "id", "left").withColumn("label", F.coalesce("label", "id")))
    first = named.groupBy("label").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("rows")).where("rows > 1")
    found = staged(spark, named.join(staged(spark, first), "label").select("id", "component_id"))
    return rows.join(bounded_broadcast(found), "id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
