"""Stretches of text that repeat themselves, such as a phrase written over and over.

A run is a stretch of consecutive words with a smallest period: words so far apart are equal, and no neighbouring word
continues it.  Runs are read off an enhanced suffix array.  Suffixes with a longest common prefix of d words form an interval
of the array.  If a suffix and the one d words further on lie in different children of the interval, the 2 d words from the first
one are a square, and the word after them breaks the period.  Only suffixes outside the largest child of each interval are
tried, which is enough, as each pair has one of them.  Such squares are rotated to the left as far as the period
holds; squares that reach the same stretch are one run.

The array is built for a batch of texts at once.  Words count as different in different texts, so each text keeps to
its own part of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm import text as tx

TASK_BYTES = 2 << 20  # text in one suffix array; a longer text has one of its own
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Per row of sorted columns, the index of the first row equal to it."""
    change = np.ones(len(columns[0]), bool)
    change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(change)[np.cumsum(change) - 1]


def prefix_ranks(text: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4, ... words, until all differ; equal prefixes have equal ranks."""
    order = np.lexsort((words, text))
    rank = np.empty(len(words), np.int64)
    rank[order] = _begins(text[order], words[order])
    ranks, open_ = [rank], order[np.bincount(rank, minlength=len(rank))[rank[order]] > 1]
    while len(open_):
        step, second = 1 << (len(ranks) - 1), np.full(len(open_), -1)
        inside = open_ + step < len(rank)
        second[inside] = rank[open_[inside] + step]
        order = np.lexsort((second, rank[open_]))
        open_, second = open_[order], second[order]
        group = rank[open_]
        rank = rank.copy()
        rank[open_] = group + _begins(group, second) - _begins(group)
        ranks.append(rank)
        open_ = open_[np.bincount(rank[open_], minlength=len(rank))[rank[open_]] > 1]
    return ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, or right before them."""
    total, size = np.zeros(len(a), np.int64), len(ranks[0])
    for level in reversed(range(len(ranks))):
        shift = -total - (1 << level) if back else total
        x, y = a + shift, b + shift
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < size)
        same = ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)]
        total += (inside & same).astype(np.int64) << level
    return total


def _previous_smaller(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """Index of the nearest earlier value that is smaller (``or_equal``: not larger), else -1."""
    lowest = [values]  # by level, the least of the last 1, 2, 4, ... values
    while 2 << len(lowest) <= 2 * len(values):
        half, last = 1 << (len(lowest) - 1), lowest[-1]
        lowest.append(np.concatenate([last[:half], np.minimum(last[half:], last[:-half])]))
    at = np.arange(len(values)) - 1
    for level in reversed(range(len(lowest))):
        full = at >= (1 << level) - 1
        least = lowest[level][np.where(full, at, 0)]
        at -= (full & (least > values if or_equal else least >= values)).astype(np.int64) << level
    return at


def branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose period the next word breaks."""
    place, size = ranks[-1], len(ranks[-1])
    suffix = np.empty(size, np.int64)
    suffix[place] = np.arange(size)
    depth = np.append(0, _common(ranks, suffix[:-1], suffix[1:]))
    before, before_equal = _previous_smaller(depth, False), _previous_smaller(depth, True)
    after, after_equal = (size - 1 - _previous_smaller(depth[::-1], e)[::-1] for e in (False, True))

    right = np.flatnonzero(depth > 0)  # each begins a child; the first of an interval also ends the child before it
    left = right[before[right] == before_equal[right]]
    begin, end = np.append(right, before[left]), np.append(after_equal[right], left)
    inner = np.append(right, left)  # a place inside the interval
    order = np.lexsort((end - begin, depth[inner], before[inner]))
    low, deep = before[inner[order]], depth[inner[order]]
    largest = np.append((low[1:] != low[:-1]) | (deep[1:] != deep[:-1]), True)[: len(low)]
    small = order[~largest]

    count = (end - begin)[small]
    child = np.repeat(small, count)
    one = suffix[np.arange(len(child)) - np.repeat(np.cumsum(count) - count - begin[small], count)]
    period = depth[inner[child]]
    found = []
    for other in (one + period, one - period):
        at = place[np.clip(other, 0, size - 1)]
        apart = (at < begin[child]) | (at >= end[child])
        hit = (other >= 0) & (other < size) & (at >= before[inner[child]]) & (at < after[inner[child]]) & apart
        found.append(np.stack([np.minimum(one, other)[hit], period[hit]]))
    return tuple(np.unique(np.concatenate(found, 1), axis=1))


def runs_of(text: np.ndarray, words: np.ndarray, least: int, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, in order; ``text`` tells which words belong together."""
    if not len(words):
        return (np.empty(0, np.int64),) * 3
    ranks = prefix_ranks(text, words)
    start, period = branching_squares(ranks)
    end = start + 2 * period
    start = start - _common(ranks, start, start + period, back=True)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    run = (_begins(start, end) == np.arange(len(start))) & (end - start >= np.maximum(least, copies * period))
    order = np.lexsort((period[run], start[run]))
    return start[run][order], (end - start)[run][order], period[run][order]


def repetitive_texts(text: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Which texts have some ``n`` words in a row twice."""
    if len(words) < n:
        return np.empty(0, np.int64)
    whole = np.flatnonzero(text[: len(words) - n + 1] == text[n - 1 :])
    key, text = tx.mix(tx.sequence_hashes(words, n)[whole] + text[whole].astype(np.uint64)), text[whole]
    order = np.argsort(key)
    return np.unique(text[order[1:]][key[order[1:]] == key[order[:-1]]])


def periodic_runs(docs: DataFrame, least: int = 24, copies: int = 3) -> DataFrame:
    """``doc_id, n_words, runs, text`` for every row of ``docs``, with runs by start, then period.

    A run has at least ``least`` words and ``copies`` periods; ``start`` counts words from 0.  ``text`` has
    its words joined by single spaces, without those that repeat a run's first period.  NULL and empty texts have no words.
    Rows are judged one by one, so repeated rows and missing ids change nothing.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.batches_of(batches, TASK_BYTES):
            data, offsets = tx.utf8(table.column("text"))
            starts, ends, first = tx.word_spans(data, offsets)
            words, text = tx.word_hashes(data, starts, ends), np.repeat(np.arange(len(first) - 1), np.diff(first))
            # A run repeats all but its last period, so only texts that repeat so many words can have one.
            some = np.flatnonzero(np.isin(text, repetitive_texts(text, words, max(1, least * (copies - 1) // copies))))
            at, length, period = runs_of(text[some], words[some], least, copies)
            start = some[at] if len(at) else at
            drops = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
            kept = np.cumsum(drops)[:-1] == 0
            raw, texts = data.tobytes(), []
            for a, b, u, v in zip(first[:-1].tolist(), first[1:].tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                if kept[a:b].all():
                    texts.append(b" ".join(raw[u:v].split()))
                else:
                    texts.append(b" ".join([raw[starts[k] : ends[k]] for k in a + np.flatnonzero(kept[a:b])]))
            fields = [pa.array(c, pa.int64()) for c in (start - first[text[start]], length, period)]
            runs = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
            columns = [
                table.column("doc_id").combine_chunks(), pa.array(np.diff(first), pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), runs), pa.array(texts, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, n_words long, runs {_RUNS}, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the one repeated most often, and digests of all runs and of the text without repeats.

    Of runs repeated equally often, the earliest counts, then the one with the shortest period.  Without runs its columns are NULL.
    """
    most_copies_first = """array_sort(runs, (x, y) -> CASE
        WHEN x.length * y.period != y.length * x.period THEN int(sign(y.length * x.period - x.length * y.period))
        WHEN x.start != y.start THEN int(sign(x.start - y.start))
        ELSE int(sign(x.period - y.period)) END)"""
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = periodic_runs(docs).withColumn("top", F.get(F.expr(most_copies_first), F.lit(0)))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
