"""Near-duplicate documents by b-bit MinHash.

Two documents are linked if their sets of word shingles are similar enough.
Minima of many hash functions over a set, taken in bands, bring similar sets into
common buckets.  Buckets that share documents form clusters; inside a cluster
documents are compared by the low bits of their minima, packed into a few machine
words: counting equal values, less those equal by chance, estimates the
similarity.  What may reach the threshold is confirmed on the full shingle sets.

Documents with equal sets are represented by one of them throughout, and no list
of pairs is ever made: a cluster is compared in blocks of bounded size, and a block
passes on only which of its documents belong together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import text as tx
from wayfare.llm.tables import staged
from wayfare.operators.joins import bounded_broadcast
from wayfare.operators.linkage import connected_components

MOST_HASHES = 256
MISSED = 1e-6  # chance that a pair right at the threshold shares no bucket
BITS = 2  # kept of each minimum
BLOCK = 512  # documents of a cluster compared with as many others at once
_CHANCE = 2.0**-BITS
_FIELDS = np.uint64(0x5555555555555555)


def banding(threshold: float) -> tuple[int, int]:
    """Number of bands and of minima in each: as selective as the number of hash functions allows."""
    best = (1, 1)
    for rows in range(1, 17):
        bands = ceil(log(MISSED) / log(1 - threshold**rows)) if threshold < 1 else 1
        if rows * bands <= MOST_HASHES:
            best = bands, rows
    return best


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a non-empty set."""
    rng = np.random.default_rng(11)
    factor = (rng.integers(0, 1 << 32, count, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
    shift = rng.integers(0, 1 << 32, count, dtype=np.uint64).astype(np.uint32)[:, None]
    values, out = (shingles >> np.uint64(32)).astype(np.uint32), np.full(count, (1 << 32) - 1, np.uint32)
    for at in range(0, len(values), 256):
        np.minimum(out, (factor * values[at : at + 256] + shift).min(1), out=out)
    return out


def packed_low_bits(low: np.ndarray) -> np.ndarray:
    """Two low bits of each (well mixed) minimum, 32 to a 64-bit word."""
    bits = tx.mix(low.astype(np.uint64)) & np.uint64(3)
    bits = np.concatenate([bits, np.zeros(-len(bits) % 32, np.uint64)]).reshape(-1, 32)
    return np.bitwise_or.reduce(bits << (np.arange(32, dtype=np.uint64) * np.uint64(2)), 1)


def estimated_similarity(one: np.ndarray, many: np.ndarray, count: int) -> np.ndarray:
    """Similarity of a packed signature to others, corrected for values equal by chance."""
    differ = one ^ many
    unequal = np.bitwise_count((differ | (differ >> np.uint64(1))) & _FIELDS).sum(-1)
    return (1 - unequal / count - _CHANCE) / (1 - _CHANCE)


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets reach the threshold, judged in whole numbers."""
    if min(len(a), len(b)) < threshold * max(len(a), len(b)) - 1e-9:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[at] == a).sum())
    return 100 * common >= round(100 * threshold) * (len(a) + len(b) - common)


def groups_in_block(sets: list[np.ndarray], signatures: np.ndarray, left: np.ndarray | None, threshold: float, count: int) -> np.ndarray:
    """A group number per document: linked documents, directly or through others, share one.

    With ``left`` given, only pairs with one document inside and one outside it are compared.
    """
    m = _CHANCE + (1 - _CHANCE) * threshold
    least = threshold - 5 * (m * (1 - m) / count) ** 0.5 / (1 - _CHANCE)
    group = np.arange(len(sets))
    for i in range(len(sets)):
        rest = np.arange(i + 1, len(sets)) if left is None else np.flatnonzero(~left) if left[i] else np.empty(0, np.int64)
        rest = rest[group[rest] != group[i]]
        if not len(rest):
            continue
        near = estimated_similarity(signatures[i], signatures[rest], count)
        for j in rest[near >= least][np.argsort(-near[near >= least], kind="stable")]:
            if group[j] != group[i] and similar(sets[i], sets[j], threshold):
                group[group == group[j]] = group[i]
    return group


def shingle_signatures(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """``doc_id, n_shingles, content, buckets``: set size, a hash of the whole set and the band buckets of each row."""
    bands, rows = banding(threshold)

    @tx.returning_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data, offsets = tx.utf8(part.column("text"))
                sizes, contents, buckets = [], [], []
                for s in tx.shingle_sets(tx.lower_ascii(data), offsets, words):
                    sizes.append(len(s))
                    contents.append(int(tx.mix(s ^ np.uint64(0xA5A5)).sum(dtype=np.uint64).astype(np.int64)))
                    low = minima(s, bands * rows).astype(np.uint64).reshape(bands, rows) if len(s) else np.empty((0, rows), np.uint64)
                    key = np.arange(len(low), dtype=np.uint64)
                    for column in low.T:
                        key = tx.mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                    buckets.append(key.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.int64()), pa.array(buckets, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "content", "buckets"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, content long, buckets array<long>")


def linked_in_clusters(docs: DataFrame, clusters: DataFrame, words: int, threshold: float) -> DataFrame:
    """``id, key``: each document of ``clusters`` (id, cluster, size) with the smallest one it was found linked to."""
    bands, rows = banding(threshold)

    @tx.returning_memory
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data, offsets = tx.utf8(part.column("text"))
                sets = tx.shingle_sets(tx.lower_ascii(data), offsets, words)
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c) for c in ("id", "cluster", "blocks")), pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([packed_low_bits(minima(s, bands * rows)).tobytes() for s in sets], pa.binary()),
                ], names=["id", "cluster", "blocks", "shingles", "signature"])

    def compare(members: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), part in members.groupby(["cluster", "low", "high"]):
            ids = part["id"].to_numpy()
            sets = [np.frombuffer(b, np.uint64) for b in part["shingles"]]
            signatures = np.stack([np.frombuffer(b, np.uint64) for b in part["signature"]])
            left = None if low == high else (part["block"] == low).to_numpy()
            group = groups_in_block(sets, signatures, left, threshold, bands * rows)
            smallest = pd.Series(ids).groupby(group).transform("min").to_numpy()
            linked = np.bincount(group, minlength=len(ids))[group] > 1
            out.append(pd.DataFrame({"id": ids[linked], "key": smallest[linked]}))
        return pd.concat(out)

    members = clusters.select("id", "cluster", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(bounded_broadcast(members), "id").select("text", "id", "cluster", "blocks")
    sets = texts.mapInArrow(prepare, "id long, cluster long, blocks long, shingles binary, signature binary")
    block, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = sets.withColumn("block", block).withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    bins = max(1, members.agg(F.sum("blocks")).first()[0] or 0) // 256 + 1  # small clusters share a call
    return paired.groupBy(F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(bins)).alias("bin")).applyInPandas(compare, "id long, key long")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked if the Jaccard similarity of their sets of ``words``-word shingles (letters A-Z in lower case)
    reaches ``threshold``; ``component_id`` is the smallest doc_id reachable over links.  A text with fewer words
    is one shingle; a text without words (or NULL) is linked with nothing.  Rows that share a doc_id are one document:
    what one of their texts is linked with, all are.  Rows without a doc_id are linked only with equal sets.
    """
    signed = staged(spark, shingle_signatures(docs, words, threshold))
    classes = staged(spark, (
        signed.where("n_shingles > 0").groupBy("content", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.any_value("buckets").alias("buckets"))
    ))
    buckets = classes.select("id", F.explode("buckets").alias("key"))
    clustered = connected_components(spark, buckets, classes.select("id").distinct()).withColumnRenamed("group_id", "cluster")
    sizes = clustered.groupBy("cluster").agg(F.count("*").alias("size")).where("size > 1")
    clusters = staged(spark, clustered.join(sizes, "cluster"))
    links = staged(spark, linked_in_clusters(docs, clusters, words, threshold))
    linked = connected_components(spark, links, links.select("id").distinct()).withColumnRenamed("group_id", "component_id")
    found = staged(spark, (
        classes.drop("buckets").join(linked, "id", "left").where("copies > 1 OR component_id IS NOT NULL")
        .select("content", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    ))
    return signed.drop("buckets").join(bounded_broadcast(found), ["content", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
