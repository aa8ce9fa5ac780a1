"""Find benchmark passages in training documents, also with small changes.

A passage with few edits keeps many of its character q-grams, and keeps them in
place: their positions in document and benchmark item differ by nearly the same
amount.  For each item the q-gram lemma says how many must remain within the
edit budget.  Shared q-grams are counted in overlapping bands of equal shift; only
regions that reach the number are aligned with the item, within the band.

Texts are compared with letters A-Z in lower case and each run of white space as one space.  An item too short for that,
such as a question of one line, is found only where a text has exactly its words in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm import text as tx

Q = 10
EDITS = 0.06  # of an item's length
LEAST_BYTES = 40  # shorter items are compared word by word
LEAST_WORDS = 3  # one or two words are no passage
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BENCHMARK_BLOCK = 8 << 20  # bytes of benchmark text that a scan of the documents looks for at once
_FILTER_BITS = 22


def normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The compared form of the texts, its offsets, and where each of its bytes stood."""
    space = ~tx.NOT_SPACE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    inner = offsets[1:-1]
    keep[inner[inner < len(data)]] = True
    origin = np.flatnonzero(keep)
    return np.where(space, 32, tx.lower_ascii(data))[origin].astype(np.uint8), np.searchsorted(origin, offsets), origin


def qgrams(data: np.ndarray) -> np.ndarray:
    return tx.sequence_hashes(tx.BYTE_CODES[data], Q)


def alignment(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn a part of ``region`` into ``item``, and that part; None beyond ``budget``.

    Row by row over the item; a row keeps only the cells that the edit budget lets matter.
    """
    at = region.tobytes().find(item.tobytes())
    if at >= 0:
        return 0, at, at + len(item)
    n = len(region) + 1
    column = np.arange(n)
    cost, start = np.zeros(n, np.int64), column.copy()
    for k, byte in enumerate(item):
        step = np.full(n, budget + 1)
        step[1:] = cost[:-1] + (region != byte)
        drop = cost + 1
        begin = np.where(drop < step, start, np.concatenate([[0], start[:-1]]))
        best = np.minimum(step, drop)
        run = np.minimum.accumulate((best - column) * n + column) # skipped bytes of the region: the best cell to the left
        source = run % n
        cost, start = best[source] + column - source, begin[source]
        if cost.min() > budget:
            return None
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class Benchmark:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        column = pa.array([t for _, t in items], pa.large_string())
        data, offsets, _ = normalised(*tx.utf8(column))
        texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        known = [(i, t) for (i, _), t in zip(items, texts, strict=True) if len(t) >= LEAST_BYTES]
        self.ids, self.texts = [i for i, _ in known], [t for _, t in known]
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words and their hash, the items
        for (i, _), t in zip(items, texts, strict=True):
            starts, ends, _ = tx.word_spans(t, np.array([0, len(t)]), _LETTERS)
            if len(t) < LEAST_BYTES and len(starts) >= LEAST_WORDS:
                key = int(tx.sequence_hashes(tx.word_hashes(t, starts, ends), len(starts))[0])
                self.short.setdefault(len(starts), {}).setdefault(key, []).append(i)
        length = np.array([len(t) for t in self.texts], np.int64)
        self.budget = (length * EDITS).astype(np.int64)
        self.needed = length - Q + 1 - self.budget * Q
        grams = [qgrams(t) for t in self.texts]
        flat = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, np.int64)])[order]
        if len(length):
            # cut into windows of the shortest item's length, a passage has one with at least so many known q-grams
            self.window = int(length.min())
            self.in_window = int((self.needed // (-(-(length + self.budget) // self.window) + 1)).min())

    def find_short(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text index, item id, start and end of the first place of each short item in each text."""
        starts, ends, first = tx.word_spans(data, offsets, _LETTERS) if self.short else (np.empty(0, np.int64),) * 3
        words, text = tx.word_hashes(data, starts, ends), np.repeat(np.arange(len(first) - 1), np.diff(first)) if len(first) else first
        for n, items in self.short.items():
            keys = tx.sequence_hashes(words, n)
            at = np.flatnonzero(np.isin(keys, np.array(list(items), np.uint64)))
            at = at[text[at] == text[at + n - 1]]
            found = np.unique(np.stack([text[at].astype(np.uint64), keys[at]]), axis=1, return_index=True)[1]
            for k in at[found].tolist():
                yield from ((int(text[k]), i, int(starts[k]), int(ends[k + n - 1])) for i in items[int(keys[k])])

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text index, item index, edits, start and end of each item found, the best place per text and item."""
        grams = qgrams(data)
        if not len(self.ids) or not len(grams):
            return
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        hit = known[grams >> np.uint64(64 - _FILTER_BITS)]
        bins = np.add.reduceat(hit, np.arange(0, len(hit), self.window), dtype=np.int64)
        dense = bins >= self.in_window
        dense[1:] |= bins[:-1] >= self.in_window
        dense[:-1] |= bins[1:] >= self.in_window
        reach = -(-max(len(t) + int(b) for t, b in zip(self.texts, self.budget, strict=True)) // self.window)
        near = np.convolve(dense, np.ones(2 * reach + 1), "same") > 0 if len(dense) > 2 * reach else np.full(len(dense), dense.any())
        at = np.flatnonzero(hit & np.repeat(near, self.window)[: len(hit)])
        low, high = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        count = high - low
        where = np.repeat(at, count)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, text = self.item[entry], np.searchsorted(offsets, where, "right") - 1
        shift = where - self.place[entry] + len(data)  # never negative
        width = self.budget[item] + 1
        keys, shared = np.unique(np.stack([text, item, shift // width]), axis=1, return_counts=True)
        follows = np.zeros(len(shared), np.int64)  # overlapping bands: each with the one after it
        if len(shared) > 1:
            next_band = (keys[:2, 1:] == keys[:2, :-1]).all(0) & (keys[2, 1:] == keys[2, :-1] + 1)
            follows[:-1] = np.where(next_band, shared[1:], 0)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for k in np.flatnonzero(shared + follows >= self.needed[keys[1]]):
            t, i, band = (int(x) for x in keys[:, k])
            budget = int(self.budget[i])
            begin = max(int(offsets[t]), band * (budget + 1) - len(data) - budget)
            end = min(int(offsets[t + 1]), (band + 2) * (budget + 1) - len(data) + len(self.texts[i]) + budget)
            if best.get((t, i), (1,))[0] and (found := alignment(self.texts[i], data[begin:end], budget)):
                best[t, i] = min(best.get((t, i), (budget + 1, 0, 0)), (found[0], begin + found[1], begin + found[2]))
        for (t, i), (edits, begin, end) in best.items():
            yield t, i, edits, begin, end


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, start, end``: benchmark items found in documents, with their place in characters.

    Each pair of document and item comes once, with its closest occurrence.  Documents without a benchmark passage, and
    NULL or empty texts on either side, give no rows.  Items of under LEAST_BYTES bytes count only if their words stand in a
    text as they are, whatever punctuation is around them; items of one or two words are not looked for.  A benchmark larger than a block takes one scan per block.
    """
    schema = "doc_id long, item_id long, edits int, start long, end long"

    def scan(items: list[tuple[int, str]]) -> DataFrame:
        @tx.returning_memory
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(items)
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part, rows = batch.slice(at, 256), []
                    raw, raw_offsets = tx.utf8(part.column("text"))
                    data, offsets, origin = normalised(raw, raw_offsets)
                    whole = ((t, i, 0, begin, end) for t, i, begin, end in index.find_short(data, offsets))
                    for t, i, edits, begin, end in chain(((t, index.ids[i], *place) for t, i, *place in index.find(data, offsets)), whole):
                        first = raw_offsets[t]
                        characters = lambda a, b: int(((raw[a:b] & 0xC0) != 0x80).sum())
                        start = characters(first, origin[begin])
                        rows.append((part.column("doc_id")[t].as_py(), i, edits, start, start + characters(origin[begin], origin[end - 1] + 1)))
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                            names=["doc_id", "item_id", "edits", "start", "end"],
                        )

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BENCHMARK_BLOCK + 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = scan([(r["item_id"], r["text"]) for r in block])
        found = part if found is None else found.unionByName(part)
    return found
