"""Phrases of two or three words that occur together more often than their parts suggest.

Only the longest windows are counted: every word with the two that follow it, padded where the sentence ends.  Shorter
phrases are prefixes of these windows, so Spark's ROLLUP gets their counts by adding up; no text is taken apart again for
each length.

Windows are counted in tasks that each hold all windows of some first words.  A window that is too rare to be reported
is cut back to its longest frequent prefix there, so the table that is rolled up has few rows but exact sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm import text as tx
from wayfare.llm.tables import staged

TASK_BYTES = 12 << 20  # text whose windows are counted together before they are sent
PART_BYTES = 6 << 20  # text whose windows one task adds up
CELLS = 8  # groups of first words per part, whose windows are counted
CROWD = PART_BYTES // 24  # windows above the usual number that make a group of first words too large for one part
BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))  # end a sentence or a part of one
IN_WORD = ~BREAKS & ~np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
PAD = np.uint64(0)
_FIELDS = ["lang", "part", "firsts", "seconds", "thirds", "lengths", "texts"]
_PACKED = "lang string, part long, firsts binary, seconds binary, thirds binary, lengths binary, texts binary"


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Indices where any of the columns changes."""
    change = np.ones(len(columns[0]), bool)
    change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(change)


def words_and_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, start, end and hash of every word, and a number that words of one piece of a text share."""
    data, offsets = tx.utf8(texts)
    data = tx.lower_ascii(data)
    starts, ends, first = tx.word_spans(data, offsets, IN_WORD)
    piece = np.searchsorted(np.flatnonzero(BREAKS[data]), starts) + np.repeat(np.arange(len(first) - 1), np.diff(first))
    return data, starts, ends, np.maximum(tx.word_hashes(data, starts, ends), np.uint64(1)), piece


def padded_windows(words: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word, the next one and the one after it; PAD beyond the end of the piece."""
    following = []
    for step in (1, 2):
        column = np.full(len(words), PAD)
        column[:-step] = np.where(piece[step:] == piece[:-step], words[step:], PAD)
        following.append(column)
    return words, *following


def _cells(firsts: np.ndarray, cells: int) -> np.ndarray:
    return ((firsts >> np.uint64(20)) % np.uint64(cells)).astype(np.int64)


def crowded_cells(docs: DataFrame, cells: int, most: int) -> np.ndarray:
    """The groups of first words with over ``most`` windows more than twice the usual number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for table in tx.batches_of(batches, TASK_BYTES):
            total += np.bincount(_cells(words_and_pieces(table.column("text"))[3], cells), minlength=cells)
        excess = total - 2 * total.sum() // cells
        cell = np.flatnonzero(excess > 0)
        yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(excess[cell], pa.int64())], names=["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") > most)
    return np.array([r["cell"] for r in found.collect()], np.int64)


def _summed(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray, *before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order of the windows, where each distinct one begins in it, and how often it occurs."""
    order = np.lexsort((third, second, first, *before))
    begin = _runs(first[order], second[order], third[order])
    return order, begin, np.add.reduceat(n[order], begin)


def packed_windows(docs: DataFrame, parts: int, crowded: np.ndarray) -> DataFrame:
    """The distinct windows of each batch by language and part: first words, their followers and the followers of those."""
    cells = CELLS * parts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.batches_of(batches, TASK_BYTES):
            for lang in pc.unique(table.column("lang")).to_pylist():
                data, starts, ends, words, piece = words_and_pieces(table.filter(pc.equal(table.column("lang"), lang)).column("text"))
                if not len(words):
                    continue
                first, second, third = padded_windows(words, piece)
                cell = _cells(first, cells)
                spread = np.where(np.isin(cell, crowded), tx.mix(first + second * np.uint64(3)) % np.uint64(parts), (cell % parts).astype(np.uint64))
                order, begin, n = _summed(first, second, third, np.ones(len(words), np.int64), spread)
                at = order[begin]
                part, first, second, third = spread[at], first[at], second[at], third[at]
                pairs = _runs(part, first, second)
                heads = _runs(part[pairs], first[pairs])  # positions among the pairs
                raw = data.tobytes()
                cuts = _runs(part[pairs[heads]])
                for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(heads)], strict=True):
                    p = heads[a], heads[b] if b < len(heads) else len(pairs)
                    t = pairs[p[0]], pairs[p[1]] if p[1] < len(pairs) else len(at)
                    mine = at[pairs[heads[a:b]]]
                    lengths = np.concatenate([np.diff(np.append(heads[a:b], p[1])), np.diff(np.append(pairs[p[0] : p[1]], t[1])), n[t[0] : t[1]]])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang]), pa.array([int(part[t[0]])], pa.int64()), *(pa.array([c.tobytes()], pa.binary()) for c in (
                            first[pairs[heads[a:b]]], second[pairs[p[0] : p[1]]], third[t[0] : t[1]], lengths.astype(np.uint32))),
                        pa.array([b" ".join([raw[s:e] for s, e in zip(starts[mine].tolist(), ends[mine].tolist(), strict=True)])], pa.binary()),
                    ], names=_FIELDS)

    return docs.mapInArrow(pack, _PACKED)


def frequent_prefixes(windows: DataFrame, least: int, parts: int, crowded: np.ndarray) -> DataFrame:
    """``lang, w1, w2, w3, n, word``: windows with counts that add up to all windows; ``word`` is the text of w1.

    What occurs fewer than ``least`` times is cut back to the prefix that occurs as often, NULL standing for the rest.
    """
    cells = CELLS * parts

    def add_up(key: tuple, group: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[], [], [], []]
        heads, texts = [], []
        for first, second, third, lengths, text in zip(*(group.column(c).to_pylist() for c in _FIELDS[2:]), strict=True):
            first, second, third = (np.frombuffer(c, np.uint64) for c in (first, second, third))
            lengths = np.frombuffer(lengths, np.uint32)
            per_first, per_second, n = np.split(lengths, [len(first), len(first) + len(second)])
            heads.append(first)
            texts += text.split(b" ")
            for column, values in zip(columns, (np.repeat(np.repeat(first, per_first), per_second), np.repeat(second, per_second), third, n.astype(np.int64)), strict=True):
                column.append(values)
        first, second, third, n = (np.concatenate(c) for c in columns)
        order, begin, n = _summed(first, second, third, n)
        first, second, third = (c[order[begin]] for c in (first, second, third))

        whole = (n >= least) & (third != PAD)
        pairs = _runs(first, second)
        pair_n, cut_n = np.add.reduceat(n, pairs), np.add.reduceat(np.where(whole, 0, n), pairs)
        frequent = (pair_n >= least) & (second[pairs] != PAD)
        singles = _runs(first[pairs])
        single_n, rest_n = np.add.reduceat(pair_n, singles), np.add.reduceat(np.where(frequent, 0, pair_n), singles)
        word = first[pairs[singles]]
        named = (single_n >= least) | np.isin(_cells(word, cells), crowded)  # crowded words have windows in other parts too
        known, place = np.unique(np.concatenate(heads), return_index=True)

        pairs, word_n, other = pairs[frequent], rest_n[named], int(rest_n[~named].sum())
        text = [texts[k].decode() for k in place[np.searchsorted(known, word[named])]]
        sizes = [int(whole.sum()), len(pairs), len(text), 1]
        depth = np.repeat([3, 2, 1, 0], sizes)
        zeros = [np.zeros(s, np.uint64) for s in sizes]
        w1 = np.concatenate([first[whole], first[pairs], word[named], zeros[3]])
        w2 = np.concatenate([second[whole], second[pairs], *zeros[2:]])
        w3 = np.concatenate([third[whole], *zeros[1:]])
        rows = {f"w{k}": pa.array(w.view(np.int64), mask=depth < k) for k, w in enumerate((w1, w2, w3), 1)}
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(depth), pa.string()), **rows,
            "n": np.concatenate([n[whole], cut_n[frequent], word_n, [other]]),
            "word": pa.array([None] * sum(sizes[:2]) + text + [None], pa.string()),
        })

    return windows.groupBy("lang", "part").applyInArrow(add_up, "lang string, w1 long, w2 long, w3 long, n long, word string")


def _score(a: str, left: str, right: str) -> str:
    """Millionths of a * a / (left * right), rounded down, in exact arithmetic."""
    wide = [f"CAST({c} AS DECIMAL(15, 0))" for c in (a, left, right)]
    return f"({wide[0]} * {wide[0]} * 1000000BD) DIV ({wide[1]} * {wide[2]})"


def collocations(spark: SparkSession, docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts, with A-Z in lower case, are split into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs.
    A phrase of two or three words counts if it occurs ``a >= least`` times.  It is cut into two parts, which
    occur ``l`` and ``r`` times, where ``score = 1000000 * a * a / (l * r)`` is lowest (then after fewer words).  A phrase
    goes if at least half of its occurrences lie in one longer phrase.  ``n`` counts the words of the language.

    Rows without ``lang`` form the language ``und``; NULL and empty texts add nothing; repeated rows count each time.
    Equal scores are ordered by ``a``, then by phrase.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    crowded = crowded_cells(docs, CELLS * parts, CROWD) if parts > 1 else np.empty(0, np.int64)
    windows = frequent_prefixes(packed_windows(docs, parts, crowded), least, parts, crowded)
    level = F.grouping_id().alias("level")
    counts = staged(spark, windows.rollup("lang", "w1", "w2", "w3").agg(level, F.sum("n").alias("n"), F.max("word").alias("word")))

    def phrases(words: int, count: str, first: int = 1) -> DataFrame:
        """Phrases of so many words and their count, with words named from w<first> on."""
        keys = [F.col(f"w{k}").alias(f"w{k + first - 1}") for k in range(1, words + 1)]
        return counts.where((F.col("level") == 2 ** (3 - words) - 1) & F.col(f"w{words}").isNotNull()).select("lang", *keys, F.col("n").alias(count))

    pairs, triples = phrases(2, "a").where(F.col("a") >= least), phrases(3, "a")
    inside = triples.select("lang", "a", F.expr("stack(2, w1, w2, w2, w3)").alias("w1", "w2"))
    longest = inside.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    pairs = pairs.join(longest, ["lang", "w1", "w2"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
    pairs = pairs.join(phrases(1, "l"), ["lang", "w1"]).join(phrases(1, "r", 2), ["lang", "w2"])
    scored = pairs.select("lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", F.expr(_score("a", "l", "r")).alias("score"))
    triples = triples.join(phrases(1, "l1"), ["lang", "w1"]).join(phrases(2, "r1", 2), ["lang", "w2", "w3"])
    triples = triples.join(phrases(2, "l2"), ["lang", "w1", "w2"]).join(phrases(1, "r2", 3), ["lang", "w3"])
    cuts = [F.struct(F.expr(_score("a", f"l{k}", f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    scored = scored.unionByName(triples.withColumn("cut", F.least(*cuts)).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score"))

    names = counts.where("level = 3 AND w1 IS NOT NULL").select("lang", "w1", "word")
    for k in (1, 2, 3):
        scored = scored.join(names.withColumnsRenamed({"w1": f"w{k}", "word": f"word{k}"}), ["lang", f"w{k}"], "left")
    totals = counts.where("level = 7 AND lang IS NOT NULL").select("lang", F.col("n").alias("words"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = scored.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3")).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(min(parts, 500))))
    for within in (["lang", "share"], ["lang"]):  # first among a share of a language's phrases, so that no task ranks them all
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
