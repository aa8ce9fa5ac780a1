"""Remove passages that already occur earlier in a collection.

A suffix tree over all documents shows every repeated passage: suffixes that begin with
the same words share a path, and a node at least ``window`` words deep with several
suffixes below it is a repeat.  The tree is built in parts that fit in memory, each
with the suffixes that share a prefix.  Only the nodes right at ``window`` words
matter here, so a part is a sorted table of its suffixes' first ``window`` words.

To keep neighbouring suffixes together, a suffix is filed under the smallest-hashed
short word sequence inside its window instead of under its very first words: equal windows
agree on it, and neighbours mostly share it, so they travel as one entry.  Copies
within a task are settled there, so that even a passage in every document sends only one
entry per task.  Where a phrase that many documents share would gather more windows than fit
in a part, its windows are spread by their own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import text as tx

TASK_BYTES = 8 << 20  # text whose suffixes are sorted together before they are sent
PART_BYTES = 16 << 20  # text per part of the tree
CELLS = 8  # groups of anchors per part, whose windows are counted
CROWD = PART_BYTES // 16  # windows above the usual number that make a group of anchors too large for one part
LAST = (1 << 63) - 1  # stands for a missing doc_id: after all others


def _sliding_minimum(values: np.ndarray, n: int) -> np.ndarray:
    span = 1
    while span * 2 <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (n - span)], values[n - span :]) if n > span else values


def windows(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, text index and word index of every window of ``window`` words."""
    data, offsets = tx.utf8(column)
    starts, ends, first = tx.word_spans(data, offsets)
    words = tx.word_hashes(data, starts, ends)
    if len(words) < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    short = max(1, window // 2)
    anchor = _sliding_minimum(tx.sequence_hashes(words, short), window - short + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(text[: len(anchor)] == text[window - 1 :])
    text = text[whole]
    return anchor[whole], tx.sequence_hashes(words, window)[whole], text, whole - first[text]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Indices where any of the columns changes."""
    change = np.ones(len(columns[0]), bool)
    change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(change)


def after_first(key: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which windows start after the first one of their key; equal keys stand together, earliest start first."""
    begin = _runs(key) if len(key) else np.empty(0, np.int64)
    first = np.repeat(begin, np.diff(np.append(begin, len(key))))
    return (ids != ids[first]) | (places != places[first])


def owners(ids: np.ndarray, column: pa.Array) -> np.ndarray:
    """A hash of doc_id and text per row: it tells apart texts that share a doc_id, and spreads them."""
    data, offsets = tx.utf8(column)
    salts = (i.to_bytes(8, "little", signed=True) for i in ids.tolist())
    digests = (blake2b(data[a:b], digest_size=8, salt=s).digest() for a, b, s in zip(offsets[:-1], offsets[1:], salts, strict=True))
    return np.frombuffer(b"".join(digests), np.uint64)


def distinct_rows(table: pa.Table) -> pa.Table:
    """The table with ``owner`` and ``copies``, its equal rows as one."""
    owner, first, copies = np.unique(owners(table.column("doc_id").to_numpy(), table.column("text")), return_index=True, return_counts=True)
    return table.take(pa.array(first)).append_column("owner", pa.array(owner)).append_column("copies", pa.array(copies.astype(np.int32)))


def by_home(owner: np.ndarray, places: np.ndarray, homes: int) -> list[tuple[int, bytes, int]]:
    """Owners and word places of windows, packed by the group of rows that they belong to."""
    home = (owner % np.uint64(homes)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    home, owner, places = home[order], owner[order], places[order].astype(np.uint32)
    at = [*_runs(home).tolist(), len(home)] if len(home) else [0]
    return [(int(home[a]), owner[a:b].tobytes() + places[a:b].tobytes(), b - a) for a, b in zip(at[:-1], at[1:], strict=True)]


def cells_of(anchor: np.ndarray, cells: int) -> np.ndarray:
    return ((anchor >> np.uint64(20)) % np.uint64(cells)).astype(np.int64)


def crowded_cells(docs: DataFrame, window: int, cells: int, most: int) -> np.ndarray:
    """The groups of anchors that have over ``most`` windows more than twice the usual number.

    A task reports only what exceeds twice its own average, which adds up to at least the excess over all tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for table in tx.batches_of(batches, TASK_BYTES):
            total += np.bincount(cells_of(windows(table.column("text"), window)[0], cells), minlength=cells)
        excess = total - 2 * total.sum() // cells
        cell = np.flatnonzero(excess > 0)
        yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(excess[cell], pa.int64())], names=["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") > most)
    return np.array([r["cell"] for r in found.collect()], np.int64)


def filed_windows(docs: DataFrame, window: int, parts: int, homes: int) -> DataFrame:
    """``part, home, packed, n``: the windows of each task by part; with a home, those known to start earlier."""
    cells = CELLS * parts
    crowded = crowded_cells(docs, window, cells, CROWD) if parts > 1 else np.empty(0, np.int64)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.batches_of(batches, TASK_BYTES):
            table = distinct_rows(table).sort_by("doc_id")
            ids, owner = table.column("doc_id").to_numpy(), table.column("owner").to_numpy()
            anchor, key, text, place = windows(table.column("text"), window)
            if (ids[1:] == ids[:-1]).any():  # rows that share a doc_id: their windows take turns
                turn = np.lexsort((place, ids[text]))
                anchor, key, text, place = anchor[turn], key[turn], text[turn], place[turn]
            order = np.argsort(key, kind="stable")  # windows are in order of document and place, so the first is the earliest
            later = np.empty(len(key), bool)
            later[order] = after_first(key[order], ids[text[order]], place[order])
            settled = text[later]
            rows = [(home % parts, home, packed, n) for home, packed, n in by_home(owner[settled], place[later], homes)]
            new = ~later
            anchor, key, text, place = anchor[new], key[new], text[new], place[new]
            if len(key):
                cell = cells_of(anchor, cells)
                part = np.where(np.isin(cell, crowded), (key % np.uint64(parts)).astype(np.int64), cell % parts)
                begin = _runs(part, anchor, text, place - np.arange(len(place)))
                length, part = np.diff(np.append(begin, len(key))), part[begin]
                order = np.argsort(part, kind="stable")
                begin, length, part = begin[order], length[order], part[order]
                take = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
                key, ends = key[take], np.append(0, np.cumsum(length))
                at = [*_runs(part).tolist(), len(part)]
                for a, b in zip(at[:-1], at[1:], strict=True):
                    r = begin[a:b]
                    entries = (ids[text[r]].astype(np.int64), place[r].astype(np.uint32), length[a:b].astype(np.uint32), owner[text[r]], key[ends[a] : ends[b]])
                    rows.append((int(part[a]), None, b"".join(e.tobytes() for e in entries), b - a))
            for a in range(0, len(rows), 2000):
                columns = zip(*rows[a : a + 2000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)],
                    names=["part", "home", "packed", "n"],
                )

    return docs.mapInArrow(file, "part long, home long, packed binary, n long")


def repeated_windows(docs: DataFrame, window: int, parts: int, homes: int) -> DataFrame:
    """``home, places, n``: the windows that also start earlier, packed by the ``homes`` groups of rows.

    Earlier means in a document with a smaller id, or before in the same one.
    """

    def sort_part(part: pd.DataFrame) -> pd.DataFrame:
        settled = part["home"].notna()
        rows = list(part.loc[settled, ["home", "packed", "n"]].itertuples(index=False, name=None))
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for packed, n in zip(part.loc[~settled, "packed"], part.loc[~settled, "n"], strict=True):
            ids, place = np.frombuffer(packed, np.int64, n), np.frombuffer(packed, np.uint32, n, 8 * n)
            length, owner = np.frombuffer(packed, np.uint32, n, 12 * n).astype(np.int64), np.frombuffer(packed, np.uint64, n, 16 * n)
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            key = np.frombuffer(packed, np.uint64, -1, 24 * n)
            for c, v in zip(columns, (key, np.repeat(ids, length), np.repeat(place, length) + within, np.repeat(owner, length)), strict=True):
                c.append(v)
        if columns[0]:
            key, ids, place, owner = (np.concatenate(c) for c in columns)
            order = np.argsort(key)
            begin = _runs(key[order])
            shared = order[np.repeat(np.diff(np.append(begin, len(key))) > 1, np.diff(np.append(begin, len(key))))]
            shared = shared[np.lexsort((place[shared], ids[shared], key[shared]))]
            later = shared[after_first(key[shared], ids[shared], place[shared])]
            rows += by_home(owner[later], place[later], homes)
        return pd.DataFrame(rows, columns=["home", "places", "n"])

    filed = filed_windows(docs.where("text IS NOT NULL").select("doc_id", "text"), window, parts, homes)
    return filed.groupBy("part").applyInPandas(sort_part, "home long, places binary, n long")


def rows_by_home(docs: DataFrame, homes: int) -> DataFrame:
    """``home, owner, copies, doc_id, text``: the rows in ``homes`` even groups; equal ones of a batch travel as one."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.batches_of(batches, TASK_BYTES):
            table = distinct_rows(table)
            owner = table.column("owner").to_numpy()
            columns = [pa.array((owner % np.uint64(homes)).astype(np.int64)), pa.array(owner.view(np.int64)), *(table.column(c) for c in ("copies", "doc_id", "text"))]
            yield from pa.table(columns, names=["home", "owner", "copies", "doc_id", "text"]).to_batches(max_chunksize=1000)

    return docs.mapInArrow(settle, "home long, owner long, copies int, doc_id long, text string")


def without_repeats(spark: SparkSession, docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs``.

    A word goes if any window of ``window`` consecutive words around it also starts earlier in the collection; all windows are
    judged on the given texts.  The words that stay are joined by single spaces.  NULL, empty and shorter texts lose nothing.
    Rows that share a doc_id count as one document, so a repeated row loses no more than the first; rows
    without one come after all others.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = homes = size // PART_BYTES + 1
    docs = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "text")
    found = repeated_windows(docs, window, parts, homes)

    def cut(texts: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        found = list(zip(repeated["places"], repeated["n"], strict=True))
        owner = np.concatenate([np.frombuffer(b, np.uint64, n) for b, n in found] or [np.empty(0, np.uint64)])
        places = np.concatenate([np.frombuffer(b, np.uint32, n, 8 * n) for b, n in found] or [np.empty(0, np.uint32)])
        order = np.argsort(owner, kind="stable")
        owner, places = owner[order], places[order].astype(np.int64)
        mine = texts["owner"].to_numpy(np.int64).view(np.uint64)
        first, last = np.searchsorted(owner, mine, "left"), np.searchsorted(owner, mine, "right")
        rows = []
        for doc_id, copies, text, a, b in zip(texts["doc_id"], texts["copies"], texts["text"], first, last, strict=True):
            words = (text or "").encode().split()  # bytes split at exactly the ASCII white space
            kept = words
            if b > a:
                at, n = np.unique(places[a:b]), len(words) + 1
                covered = np.cumsum(np.bincount(at, minlength=n) - np.bincount(at + window, minlength=n))
                kept = [words[k] for k in np.flatnonzero(covered[:-1] == 0)]
            rows.append((doc_id, copies, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["doc_id", "copies", "n_words", "n_removed", "text"])

    cleaned = rows_by_home(docs, homes).groupBy("home").cogroup(found.groupBy("home")).applyInPandas(cut, "doc_id long, copies int, n_words long, n_removed long, text string")
    each = cleaned.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select(F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "n_words", "n_removed", "text")
