"""Plain-Python statements of the clustering and pair rules, for comparison in tests."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import combinations


def seed_ids(ids, k, seed=42):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))[:k]


def assign(sets: dict, cents: list[list[str]]):
    out = {}
    for sid, s in sets.items():
        best = None
        for ci, c in enumerate(cents):
            common = len(s & set(c))
            if common == 0:
                continue
            sim = common / len(s | set(c))
            if best is None or sim > best[0]:
                best = (sim, ci)
        out[sid] = (best[1], best[0]) if best else (None, 0.0)
    return out


def update(sets: dict, assigned: dict, k: int, threshold: float):
    cents = []
    for ci in range(k):
        members = [sets[i] for i, (c, _) in assigned.items() if c == ci]
        if not members:
            cents.append([])
            continue
        counts = Counter(x for m in members for x in m)
        top = max(counts.values())
        cents.append(sorted(x for x, n in counts.items() if n >= top * threshold))
    return cents


def fit(sets: dict, k: int, threshold=0.65, max_iter=50, seed=42, stop_on_empty=True):
    cents = [sorted(sets[i]) for i in seed_ids(list(sets), k, seed)]
    r = 0
    while True:
        r += 1
        assigned = assign(sets, cents)
        new = update(sets, assigned, k, threshold)
        if stop_on_empty and any(not o and not n for o, n in zip(cents, new)):
            return assigned, new, r, "empty_cluster"
        if all(o == n for o, n in zip(cents, new)):
            return assigned, new, r, "converged"
        if r >= max_iter:
            return assigned, new, r, "max_iter"
        cents = new


def pairs(sets: dict, threshold: float):
    out = {}
    for a, b in combinations(sorted(sets), 2):
        union = len(sets[a] | sets[b])
        if union == 0:
            continue
        sim = len(sets[a] & sets[b]) / union
        if sim >= threshold:
            out[(a, b)] = round(sim, 9)
    return out
