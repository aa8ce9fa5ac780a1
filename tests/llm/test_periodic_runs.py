"""Runs against trying every period, on made-up word sequences."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from wayfare.llm.periodic_runs import  runs_of


def all_runs(words: list, least: int, copies: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(least, copies * p))


def repetitive(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randint(0, 6)):
        words += [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 7))] * rng.randint(1, 6)
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 4))]
        least, copies = rng.choice([(1, 2), (6, 3), (24, 3)])
        text, words = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.array(sum(texts, []), np.uint64)
        expected, before = [], 0
        for t in texts:
            expected += [(s + before, n, p) for s, n, p in all_runs(t, least, copies)]
            before += len(t)
        assert list(zip(*(c.tolist() for c in runs_of(text, words, least, copies)), strict=True)) == expected
