"""Toxicity scores from a linear classifier that ignores who is being talked about.

The classifier weighs words and word beginnings (so inflected forms of a word seen
in training count too).  A classifier trained on comments easily learns that
naming a group is itself toxic, because abuse often names one.  To prevent that,
each labelled text that names a group gets a counterfactual twin with other groups
in its place, and training penalises the difference between the two scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm import text as tx

# Largest number of labelled rows the classifier is fitted on, chosen by a hash of doc_id.
TRAINING_ROWS = 12_000
# Terms for groups of people; each is replaced by the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)
PREFIXES = (4, 5, 6, 7)
_BITS = 22
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def swap_identities(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by the next one of its line."""
    other = {a: b for line in terms for a, b in zip(line, line[1:] + line[:1], strict=True)}
    return re.sub(rf"\b(?:{'|'.join(other)})\b", lambda m: other[m[0].lower()], text, flags=re.I)


def features(column: pa.Array) -> list[np.ndarray]:
    """Distinct hashed words and word beginnings of each text, letters A-Z in lower case."""
    data, offsets = tx.utf8(column)
    starts, ends, first = tx.word_spans(data, offsets, _LETTERS)
    data = tx.lower_ascii(data)
    found, owner = [tx.word_hashes(data, starts, ends)], [np.arange(len(starts))]
    for n in PREFIXES:
        longer = np.flatnonzero(ends - starts > n)
        found.append(tx.word_hashes(data, starts[longer], starts[longer] + n) ^ np.uint64(n))
        owner.append(longer)
    doc = np.searchsorted(first, np.concatenate(owner), "right") - 1
    keys = np.unique((doc.astype(np.uint64) << np.uint64(_BITS)) | (np.concatenate(found) >> np.uint64(64 - _BITS)))
    doc, feature = (keys >> np.uint64(_BITS)).astype(np.int64), (keys & np.uint64((1 << _BITS) - 1)).astype(np.int32)
    return np.split(feature, np.searchsorted(doc, np.arange(1, len(offsets) - 1))) if len(offsets) > 1 else []


@dataclass
class Model:
    """Weights of the hashed features that matter, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        table = np.zeros(1 << _BITS, np.float32)
        table[self.features] = self.weights
        return 1 / (1 + np.exp(-np.array([self.bias + float(table[x].sum()) for x in texts])))


def fit(texts: list[np.ndarray], twins: dict[int, np.ndarray], toxic: np.ndarray, parity: float = 10.0, ridge: float = 2e-4, steps: int = 400) -> Model:
    """Logistic regression by gradient descent, with a penalty on score changes between twins.

    ``twins`` maps the index of a text to the features of its counterfactual.
    Without texts of both classes the model gives everything the share of toxic ones.
    """
    share = float(toxic.mean()) if len(toxic) else 0.0
    empty = Model(np.empty(0, np.int64), np.empty(0, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    if not 0 < share < 1:
        return empty
    seen, bad = np.zeros(1 << _BITS, np.float32), np.zeros(1 << _BITS, np.float32)
    for x, y in zip(texts, toxic, strict=True):  # a text has each feature once
        seen[x] += 1
        bad[x] += y
    some = np.flatnonzero(seen >= 2)
    expected = seen[some] * share
    used = some[(bad[some] - expected) ** 2 > 6.6 * expected * (1 - share)]  # associated with the label at the 1% level
    if not len(used):
        return empty
    column = np.full(1 << _BITS, -1, np.int32)
    column[used] = np.arange(len(used))

    def kept(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = [c[c >= 0] for c in (column[x] for x in rows)]
        return np.concatenate([*found, np.empty(0, np.int32)]), np.repeat(np.arange(len(rows)), [len(c) for c in found])

    at, row = kept(texts)
    a_at, a_row = kept([texts[i] for i in twins])
    b_at, b_row = kept(list(twins.values()))
    w, b, n, m = np.zeros(len(used)), np.log(share / (1 - share)), len(texts), max(1, len(twins))
    speed, memory = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[at], n) + b
        error = 1 / (1 + np.exp(-z)) - toxic
        grad = np.bincount(at, error[row], len(w)) / n + ridge * w
        if twins:
            change = np.bincount(a_row, w[a_at], m) - np.bincount(b_row, w[b_at], m)
            grad += 2 * parity / m * (np.bincount(a_at, change[a_row], len(w)) - np.bincount(b_at, change[b_row], len(w)))
        grad = np.append(grad, error.mean())
        speed, memory = 0.9 * speed + 0.1 * grad, 0.99 * memory + 0.01 * grad**2
        move = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(memory / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return Model(used, w.astype(np.float32), float(b))


def train(docs: DataFrame, labels: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents; rows without a label or text say nothing and are left out."""
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    @tx.returning_memory
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.batches_of(batches, 1 << 20):
            own = features(batch.column("text"))
            swapped = [swap_identities(t, terms) for t in batch.column("text").to_pylist()]
            other = features(pa.array(swapped, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic").combine_chunks(), pa.array([x.tobytes() for x in own], pa.binary()),
                pa.array([None if np.array_equal(x, y) else y.tobytes() for x, y in zip(own, other, strict=True)], pa.binary()),
            ], names=["toxic", "own", "twin"])

    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = sample.select("text", F.col("toxic").cast("int")).mapInArrow(extract, "toxic int, own binary, twin binary").toPandas()
    read = lambda b: np.frombuffer(b, np.int32)
    twins = {i: read(b) for i, b in enumerate(found["twin"]) if b is not None}
    return fit([read(b) for b in found["own"]], twins, (found["toxic"].to_numpy() > 0).astype(float))


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in small batches, each with its scores."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield part, model.score(features(part.column("text")))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row, from 0 to 1; an empty or NULL text gets the score of no evidence."""

    @tx.returning_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, model):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""

    @tx.returning_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, model):
            yield part.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
