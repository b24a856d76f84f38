"""The Spark fit and pair search against plain-Python statements of the same rules, on random sets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from setfold.operators.pairs import approx_similar_pairs, similar_pairs
from setfold.plans.fit import fit_clusters
from tests import models

ITEMS = st.sets(st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "Ä", " a", ""]), max_size=5)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ITEMS, min_size=6, max_size=30), st.integers(2, 4), st.booleans())
def test_fit_matches_model(spark, raw, k, stop_on_empty):
    sets = {i: s for i, s in enumerate(raw)}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "set_id INT, items ARRAY<STRING>")
    fit = fit_clusters(df, "set_id", k=k, max_iter=8, stop_on_empty=stop_on_empty)
    assigned, cents, rounds, reason = models.fit(sets, k, max_iter=8, stop_on_empty=stop_on_empty)
    res = fit.runs[0]
    assert (res.iterations, res.stop_reason) == (rounds, reason)
    assert [r["items"] for r in fit.centroids.orderBy("cluster_id").collect()] == cents
    assert res.n_empty == sum(not c for c in cents)
    got = {r["set_id"]: (r["cluster_id"], round(r["similarity"], 9)) for r in fit.assignments.collect()}
    assert got == {i: (c, round(s, 9)) for i, (c, s) in assigned.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ITEMS, min_size=2, max_size=40), st.sampled_from([0.3, 0.5, 0.8, 1.0]))
def test_pairs_match_brute_force(spark, raw, threshold):
    sets = {i: s for i, s in enumerate(raw)}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "set_id INT, items ARRAY<STRING>")
    got = {(r["id_a"], r["id_b"]): round(r["similarity"], 9) for r in similar_pairs(df, "set_id", threshold).collect()}
    assert got == models.pairs(sets, threshold)


def test_pairs_on_a_size_band_edge(spark):
    sets = [(0, [str(i) for i in range(243)]), (1, [str(i) for i in range(729)])]
    df = spark.createDataFrame(sets, "set_id INT, items ARRAY<STRING>")
    assert [(r["id_a"], r["id_b"]) for r in similar_pairs(df, "set_id", 1 / 3).collect()] == [(0, 1)]


def test_approximate_pairs_with_an_item_that_all_share(spark):
    sets = {i: {"hot", f"x{i}"} for i in range(60)}
    sets.update({100 + i: {"hot", *(f"{i // 2}-{n}" for n in range(30))} for i in range(40)})
    sets.update({202: {"hot"}, 203: {"hot"}})
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "set_id INT, items ARRAY<STRING>")
    found = {(r["id_a"], r["id_b"]): round(r["similarity"], 9) for r in approx_similar_pairs(df, "set_id", threshold=0.6).collect()}
    exact = models.pairs(sets, 0.6)
    assert found.items() <= exact.items()
    assert {pair for pair, s in exact.items() if s >= 0.8} <= set(found)
