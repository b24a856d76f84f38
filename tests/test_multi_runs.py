"""Fits that run several clusterings at once, against the plain-Python model on the real tables."""

import datetime

import pyarrow.parquet as pq
import pytest

from setfold.plans import playlists
from tests import models
from tests.helpers import data_root


def java_split(line: str, sep: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module")
def table():
    t = pq.read_table(f"{data_root('sf0.01')}/playlists.parquet").to_pylist()
    return [(r["playlist_id"], set(java_split(r["line"], "<SEP>")), r["created_at"]) for r in t]


def summary(sets, k, seed=42, init=None):
    if init is None:
        assigned, cents, rounds, reason = models.fit(sets, k, seed=seed)
    else:
        assigned, cents, rounds, reason = fit_from(sets, init)
    unclustered = sum(1 for c, _ in assigned.values() if c is None)
    total = sum(s for _, s in assigned.values())
    return assigned, cents, rounds, reason, unclustered, total


def fit_from(sets, init, threshold=0.65, max_iter=50):
    cents, r = [list(c) for c in init], 0
    while True:
        r += 1
        assigned = models.assign(sets, cents)
        new = models.update(sets, assigned, len(cents), threshold)
        if any(not o and not n for o, n in zip(cents, new)):
            return assigned, new, r, "empty_cluster"
        if all(o == n for o, n in zip(cents, new)):
            return assigned, new, r, "converged"
        if r >= max_iter:
            return assigned, new, r, "max_iter"
        cents = new


def test_k_sweep(spark, table):
    sets = {i: s for i, s, _ in table}
    got = {r["k"]: r for r in playlists.fit_k_sweep(spark, data_root("sf0.01")).collect()}
    assert sorted(got) == [2, 4, 6, 8, 10, 12, 16, 20]
    for k, row in got.items():
        _, cents, rounds, reason, unclustered, total = summary(sets, k)
        assert (row["iterations"], row["stop_reason"], row["unclustered"]) == (rounds, reason, unclustered)
        assert row["total_similarity"] == pytest.approx(total, abs=1e-6)
        assert row["n_empty"] == sum(1 for c in cents if not c)


def test_seed_restarts(spark, table):
    sets = {i: s for i, s, _ in table}
    rows = {r["seed"]: r for r in playlists.fit_seed_restarts(spark, data_root("sf0.01")).collect()}
    totals = {}
    for seed, row in rows.items():
        _, _, rounds, reason, unclustered, total = summary(sets, 10, seed=seed)
        assert (row["iterations"], row["stop_reason"], row["unclustered"]) == (rounds, reason, unclustered)
        assert row["total_similarity"] == pytest.approx(total, abs=1e-6)
        totals[seed] = round(total, 9)
    best = min(totals, key=lambda s: (-totals[s], s))
    assert [s for s, r in rows.items() if r["chosen"]] == [best]


def test_warm_start(spark, table):
    cutoff = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    old = {i: s for i, s, t in table if t < cutoff}
    new = {i: s for i, s, t in table if t >= cutoff}
    _, start, _, _ = models.fit(old, 10)
    assigned, _, rounds, reason = fit_from(new, start)
    got = {r["playlist_id"]: r for r in playlists.warm_start_playlist_fit(spark, data_root("sf0.01")).collect()}
    assert set(got) == set(new)
    for i, (c, s) in assigned.items():
        assert (got[i]["cluster_id"], got[i]["iterations"], got[i]["stop_reason"]) == (c, rounds, reason)
        assert got[i]["similarity"] == pytest.approx(s, abs=1e-9)


def test_monthly(spark, table):
    months = {}
    for i, s, t in table:
        months.setdefault(t.astimezone(datetime.timezone.utc).strftime("%Y-%m"), {})[i] = s
    got = {r["playlist_id"]: r for r in playlists.monthly_playlist_clusters(spark, data_root("sf0.01")).collect()}
    expected_ids = set()
    for month, sets in months.items():
        if len(sets) < 10:
            continue
        assigned, _, rounds, reason = models.fit(sets, 10)
        for i, (c, s) in assigned.items():
            expected_ids.add(i)
            row = got[i]
            assert (row["month"], row["cluster_id"], row["iterations"], row["stop_reason"]) == (month, c, rounds, reason)
            assert row["similarity"] == pytest.approx(s, abs=1e-9)
    assert set(got) == expected_ids
