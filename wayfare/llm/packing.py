"""Pack tokenised documents into as few fixed-length training sequences as possible.

Best-fit packing in bulk: documents are sorted from longest to shortest, open
gaps by their space.  Each step takes all remaining documents of one length and
finds the smallest gap that holds them; documents that want the same gap are told
apart by their rank, the gaps shrink, and the sweep goes on until all documents
are placed.  Lengths are whole numbers up to the sequence length, so both sorted
orders are described by runs of equal size: the sweep needs only the number of
documents of each length, however many documents there are.  Spark tokenises,
sorts, ranks and places the documents themselves.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm import text as tx
from wayfare.llm.tables import running_totals, staged

KNOWN_CHUNKS = 1_500_000
BATCH_BYTES = 4 << 20
# UTF-8 forms of the white space characters beyond ASCII
_WIDE_SPACES = [c.encode() for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]


class ChunkTokenizer:
    """Token ids of whole batches of texts.

    The tokenizer starts a new piece at every space between two visible characters, so texts can be
    split there.  Each distinct chunk of a batch is looked up once, and only chunks not met before are
    tokenised.  Known chunks are kept as arrays: hashes in order, and for each the place of its ids.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.known, self.begin, self.size = np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = []
        for at in range(0, len(texts), 5000):  # what the tokenizer returns takes far more memory than the ids
            encoded += [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + 5000], add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begin = np.concatenate([self.begin, (len(self.ids) + np.cumsum(size) - size).astype(np.int32)])[order]
        self.size = np.concatenate([self.size, size.astype(np.int32)])[order]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, size.sum())])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (one more at the end)."""
        data, offsets = tx.utf8(column)
        starts = chunk_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, at, of = np.unique(tx.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_CHUNKS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self.learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
        place = np.searchsorted(self.known, hashes)
        count = self.size[place][of]
        last = np.append(0, np.cumsum(count))
        take = np.repeat(self.begin[place][of] - last[:-1], count) + np.arange(last[-1])
        return self.ids[take], last[np.searchsorted(starts, offsets)]


@lru_cache(1)
def chunk_tokenizer(definition: str) -> ChunkTokenizer:
    """One per Python worker, so that later tasks know the chunks of earlier ones."""
    return ChunkTokenizer(definition)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and the spaces between two visible characters."""
    if not len(data):
        return np.empty(0, np.int64)
    space = ~tx.NOT_SPACE[data] | ((data >= 0x1C) & (data <= 0x1F))
    raw = data.tobytes()
    for wide in _WIDE_SPACES:
        at = raw.find(wide)
        while at >= 0:
            space[at : at + len(wide)] = True
            at = raw.find(wide, at + len(wide))
    split = np.zeros(len(data), bool)
    split[1:-1] = (data[1:-1] == 32) & ~space[:-2] & ~space[2:]
    split[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(split)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: documents with an end mark, long ones cut.

    Only documents of over ``capacity`` tokens are cut; all their pieces but the first are full.
    The tokenizer file is read here and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @tx.returning_memory
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chunk_tokenizer(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in tx.batches_of(batches, BATCH_BYTES):
            tokens, first = tokenizer.encode(batch.column("text"))
            rows: list[tuple] = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                own = tokens[a:b].tobytes() + end
                n, begin, piece = len(own) // 4, 0, 0
                while begin < n:
                    stop = begin + ((n - begin - 1) % capacity + 1 if begin == 0 else capacity)
                    rows.append((doc_id, piece, begin, stop - begin, zlib.crc32(own[4 * begin : 4 * stop])))
                    begin, piece = stop, piece + 1
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where documents go, given how many there are of each length.

    Rows ``first, sequence, offset``: documents from rank ``first`` (longest first)
    up to the next row's go to consecutive sequences from ``sequence`` on, each at
    ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # space -> runs of sequences: first one, how many
    spaces: list[int] = []
    out, opened, rank = [], 0, 0

    def add(space: int, first: int, n: int) -> None:
        if n and space:
            if space not in gaps:
                insort(spaces, space)
            gaps.setdefault(space, []).append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(spaces, length)
            if k < len(spaces):
                space = spaces[k]
                first, n = gaps[space].pop()
                if not gaps[space]:
                    del gaps[space], spaces[k]
            else:
                space, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = space // length  # what the best gap still holds after one of these is again the best
            full = min(n, left // each)
            for j in range(each if full else 0):
                out.append((rank, first, capacity - space + j * length))
                rank += full
            left -= full * each
            add(space - each * length, first, full)
            if full < n and left:
                for j in range(left):
                    out.append((rank, first + full, capacity - space + j * length))
                    rank += 1
                add(space - left * length, first + full, 1)
                left, full = 0, full + 1
            add(space, first + full, n - full)
    return np.array(out, np.int64).reshape(-1, 3)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document.

    A NULL or empty text is a document of its end mark alone.  An empty table gives no rows.
    ``offset`` is the piece's place in its sequence; the pieces of a sequence leave no gaps between them.
    """
    pieces = staged(spark, tokenised_pieces(docs, tokenizer_file, capacity).selectExpr("*", "-length AS shorter", "1 AS one"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = best_fit(counts, capacity)
    ranked = running_totals(spark, pieces, ["shorter", "doc_id", "piece"], {"rank": "one"})

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank: pd.Series) -> pd.DataFrame:
        run = plan[np.searchsorted(plan[:, 0], rank, "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 1] + rank.to_numpy() - run[:, 0], "offset": run[:, 2]})

    return ranked.withColumn("place", place("rank")).select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
