"""Search for keys and dependencies against a plain comparison of all rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations
from wayfare.plans.quality import raw_table_rules


def rules_by_comparison(rows: list[tuple], names: list[str], exceptions: float) -> set[tuple]:
    found, keys, known = set(), [], defaultdict(list)
    names = [c for i, c in enumerate(names) if len({r[i] for r in rows}) > 1]
    place = {c: i for i, c in enumerate("abcdef")}
    for size in (1, 2):
        level = [s for s in combinations(names, size) if not any(set(k) <= set(s) for k in keys)]
        for s in level:
            groups = defaultdict(list)
            for r in rows:
                groups[tuple(r[place[c]] for c in s)].append(r)
            shared = sum(len(g) for g in groups.values() if len(g) > 1)
            if shared <= exceptions * len(rows):
                found.add(("key", ", ".join(s), None, len(rows), shared))
                keys.append(s)
            for c in names:
                broken = sum(len(g) for g in groups.values() if len({r[place[c]] for r in g}) > 1)
                if shared and c not in s and broken <= exceptions * shared and not any(set(k) <= set(s) for k in known[c]):
                    found.add(("dependency", ", ".join(s), c, shared, broken))
                    known[c].append(s)
    return found


def test_raw_tables_show_their_keys(spark, data_root):
    found = {(r["table"], r["kind"], r["columns"], r["determines"]) for r in raw_table_rules(spark, f"{data_root}/sf0.01").collect()}
    assert ("airport_listing", "key", "ident", None) in found
    assert not [r for r in found if r[0] == "city_temperatures" and r[1] == "key" and "," not in r[2]]
