"""Find credentials in texts, and link the parts of credentials that come in several.

Three kinds are reported wherever they stand: assignments to a secret-like name
(``assign``), cloud access ids (``access``) and long hexadecimal strings (``hex``).
Many real credentials come in parts, none of which proves anything alone: an
identifier, an opaque secret, an endpoint.  Such weak candidates are joined by
position within their scope (text without a blank line) and reported as
``identifier``, ``opaque`` and ``endpoint`` only where complementary parts stand at most REACH characters
apart: an identifier and a secret, or an opaque secret and an endpoint.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm import text as tx

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "opaque", "endpoint")
REACH = 200  # characters between the parts of one credential

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""\b(?:access_?key_?id|client_?id|account_?id|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A
)
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")
_ENDPOINT = re.compile(r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]+)""", re.A)
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, int]  # start, index in KINDS, end


def base_spans(text: str) -> list[Span]:
    """Assignments, access ids and hexadecimal strings, each kind without overlaps."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return spans


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak candidates whose complementary parts stand within reach in the same scope."""
    identifiers = [(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text)]
    known = sorted([*identifiers, *(s for s in base if s[1] == 1)])
    endpoints = [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
    if not known and not endpoints:
        return []

    def free(spans: list[Span], taken: list[Span]) -> list[Span]:
        """The spans that overlap none of ``taken``."""
        taken = sorted(taken)
        ends, starts = list(accumulate((s[2] for s in taken), max)), [s[0] for s in taken]
        return [s for s in spans if not ((k := bisect_left(starts, s[2])) and ends[k - 1] > s[0])]

    endpoints = free(endpoints, base + identifiers)
    opaque = free([(m.start(), 4, m.end()) for m in _OPAQUE.finditer(text)], base + identifiers + endpoints)
    secrets = sorted([*opaque, *(s for s in base if s[1] != 1)])
    if not secrets:
        return []
    breaks = [m.start() for m in _BLANK_LINE.finditer(text)]
    scope = lambda span: bisect_right(breaks, span[0])

    def near(spans: list[Span], others: list[Span]) -> list[Span]:
        """The spans with another one within reach: both are sorted, so the closest two decide."""
        out, starts = [], [s[0] for s in others]
        for s in spans:
            k = bisect_left(starts, s[0])
            for o in others[max(0, k - 1) : k + 1]:
                if scope(o) == scope(s) and max(s[0], o[0]) - min(s[2], o[2]) <= REACH:
                    out.append(s)
                    break
        return out

    linked = sorted({*near(secrets, known), *near(opaque, endpoints)})
    return [s for s in near(known, secrets) + linked if s[1] > 2] + near(endpoints, linked)


def all_spans(text: str | None) -> list[Span]:
    """Every reported span by start, then kind; NULL and empty texts have none."""
    base = base_spans(text or "")
    return sorted(base + linked_spans(text or "", base))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: kind, start and end (in characters, end exclusive) of every secret of every row.

    NULL and empty texts have none.  Rows are judged one by one, so repeated rows give equal results.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t)] for t in batch["text"]],
            })

    # ids pass through pandas as text: a NULL would turn whole numbers into floats
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        scan, "doc_id string, spans array<struct<kind: string, start: long, end: long>>"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def masked(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mask``; overlapping ones share one mask."""
    if not text:
        return text
    out, at = [], 0
    for a, _, b in all_spans(text):
        if a >= at:
            out += [text[at:a], mask]
        at = max(at, b)
    return "".join([*out, text[at:]]) if out else text


def mask_secrets(text: Column) -> Column:
    """Column form of :func:`masked`."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from tx.returning_memory(lambda texts: (t.map(masked) for t in texts))(batches)

    return mask(text)
