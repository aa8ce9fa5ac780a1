"""Phrases against plain counting, on made-up sentences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wayfare.llm import collocations as phrases

SCHEMA = "lang string, text string, w1 string, n int"  # two columns that the operator uses itself


def counted(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({k: k + 32 for k in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        ranked = []
        for p in often.keys() - inside:
            score, k = min((1000000 * often[p] ** 2 // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -often[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, n, p.decode(), -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def made_up_sentences(seed: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    words = [f"{c}{k}" for c in ("w", "W", "é") for k in range(12)]
    rows: list[tuple[str | None, str | None]] = []
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice(["  ", " ", "\t", " ", ", ", ".", "\r\n", "\x0b"]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "de", None]), text + rng.choice(["", " New York City", " in New York, "])))
    return [*rows, ("en", None), (None, ""), ("xx", "a a a a a a a a a a a a a a"), ("only", "...")]


@pytest.mark.parametrize(("part_bytes", "crowd"), [(6 << 20, 1000), (3000, 100)])
def test_phrases_equal_plain_counting(spark, monkeypatch, part_bytes, crowd):
    """Small parts spread the windows of common first words."""
    monkeypatch.setattr(phrases, "PART_BYTES", part_bytes)
    monkeypatch.setattr(phrases, "CROWD", crowd)
    rows = made_up_sentences(6)
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    found = sorted(map(tuple, phrases.collocations(spark, docs, 3, 25).collect()))
    assert found == counted(rows, 3, 25) and len(found) > 70


def test_no_phrases_without_text(spark):
    assert phrases.collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark, spark.createDataFrame([("en", None, "x", 1)], SCHEMA)).count() == 0
