"""The similarity join against comparing every pair of made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from wayfare.llm import similarity_join
from wayfare.llm.similarity_join import linked_groups, similar_documents


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    lower = (text or "").translate({k: k + 32 for k in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def components(sets: list[set], percent: int) -> list[int]:
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def near_copies(seed: int) -> list[str]:
    """Invented texts of all lengths around a shared passage, some with a few words changed."""
    rng = random.Random(seed)
    passage, texts = [f"p{k}" for k in range(30)], []
    for n in [*range(1, 40), 80, 81, 300]:
        words = [f"{n}x{k}" for k in range(n)] + (passage if n % 3 else [])
        texts.append(" ".join(words))
        for changes in range(1, 1 + n // 12):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    return texts


def test_every_similar_pair_shares_a_key():
    """Sets of every small size with as many changes as the similarity allows, also where most segments are empty."""
    rng = np.random.default_rng(2)
    for size in [*range(1, 60), 200]:
        for _ in range(20):
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) << np.uint64(1))
            other = one[: len(one) - rng.integers(0, len(one) // 5 + 1)]
            grown = np.unique(np.append(other, rng.integers(0, 1 << 63, rng.integers(0, size // 8 + 1), dtype=np.uint64)))
            common = len(np.intersect1d(one, grown))
            if 100 * common < 80 * (len(one) + len(grown) - common) or np.array_equal(one, grown):
                continue
            keys, view, spare = similarity_join.Segments([one, grown], 80).filed()
            kept = {}
            for v in np.unique(view):  # all keys cost the same, so their order decides
                kept.setdefault(v % 2, set()).update(np.sort(keys[view == v])[spare[v] :].tolist())
            assert kept[0] & kept[1]


def test_groups_join_only_across_the_given_sides():
    sets = [np.arange(k, k + 10, dtype=np.uint64) for k in (0, 1, 2, 50)]
    assert len(set(linked_groups(sets, np.arange(4), 80))) == 2
    left = np.array([True, False, True, False])
    assert len(set(linked_groups(sets[:1] + sets[2:], np.arange(3), 80, np.array([True, True, False])))) == 3
    assert len(set(linked_groups(sets, np.arange(4), 80, left))) == 2
