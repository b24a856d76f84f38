"""Allowed error of the approximate queries, and the shape of the physical plans."""

import random

import pytest

from setfold.functions.text import word_set
from setfold.operators import pair_index, pairs
from setfold.plans import listeners, playlists
from setfold.operators.cluster import centroid_items
from setfold.operators.sketches import distinct_per_key, heaviest_keys
from setfold.plans.fit import RunSpec, _item_counts, _starting_items, _with_size, prepare_points
from setfold.sources.store import TableStore
from tests.helpers import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_listeners_per_title_within_bounds(spark, root):
    exact = {r["item"]: r["n"] for r in listeners.listener_title_counts(spark, root).collect()}
    est = {r["item"]: r["n_est"] for r in listeners.approx_listeners_per_title(spark, root).collect()}
    assert set(est) == set(exact)
    for item, n in exact.items():
        if n <= 100:
            assert est[item] == n
        else:
            assert abs(est[item] - n) <= 0.05 * n
        assert est[item] == int(est[item])


def test_top_played_songs_within_bounds(spark, root):
    plays = listeners.parse_play_log(spark, root)
    counts = {r["song_id"]: r["count"] for r in plays.groupBy("song_id").count().collect()}
    c20 = sorted(counts.values(), reverse=True)[19]
    got = listeners.approx_top_played_songs(spark, root).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    ids = {r["song_id"] for r in got}
    assert len(ids) == 20
    assert {s for s, c in counts.items() if c >= 1.05 * c20} <= ids
    for r in got:
        assert counts[r["song_id"]] >= 0.95 * c20
        assert abs(r["plays_est"] - counts[r["song_id"]]) <= 0.02 * counts[r["song_id"]]


def test_sketched_counts_of_odd_and_many_values(spark):
    rows = [("a", ""), ("a", ""), ("a", "x"), ("a", None), ("b", None), (None, "x")]
    counts = distinct_per_key(spark.createDataFrame(rows, "item STRING, user_id STRING"), "item", "user_id")
    assert {r["item"]: r["n_est"] for r in counts.collect()} == {"a": 2.0, "b": 0.0, None: 1.0}
    plays = spark.range(600_000).selectExpr("concat('s', id % 3) as song_id", "id % 300000 as event_id").where("song_id <> 's2' or event_id < 3000")
    top = heaviest_keys(plays, "song_id", "event_id", 2).collect()
    assert {r["song_id"] for r in top} == {"s0", "s1"} and all(abs(r["count"] - 100_000) <= 2_000 for r in top)


def test_approximate_counts_read_the_log_once(spark, root):
    for query in (listeners.approx_top_played_songs, listeners.approx_listeners_per_title):
        assert _plan(query(spark, root)).count("play_log.parquet") == 1


def test_files_of_another_type_stop_the_preparation(spark, scratch):
    spark.createDataFrame([("1", "u,s,1")], "event_id STRING, line STRING").write.parquet(f"{scratch}/play_log.parquet")
    with pytest.raises(Exception, match="(?i)convert"):
        listeners.parse_play_log(spark, scratch).collect()


def test_approx_pairs_recall_and_precision(spark, root):
    exact = {(r["playlist_a"], r["playlist_b"]) for r in playlists.similar_playlist_pairs(spark, root).collect()}
    approx = playlists.approx_similar_playlist_pairs(spark, root).collect()
    keys = [(r["playlist_a"], r["playlist_b"]) for r in approx]
    assert len(keys) == len(set(keys))
    assert all(r["similarity"] >= 0.6 and r["playlist_a"] < r["playlist_b"] for r in approx)
    assert len(exact & set(keys)) >= 0.95 * len(exact)


def test_approx_assignment_never_invents_overlap(spark, root):
    got = playlists.approx_assign_playlists(spark, root).collect()
    assert len(got) == playlists.read_playlist_sets(spark, root).count()
    assert all((r["cluster_id"] is None) == (r["similarity"] == 0.0) for r in got)
    fresh = {r["playlist_id"]: r for r in playlists.fresh_playlist_assignments(spark, root).collect()}
    placed = [r for r in got if fresh[r["playlist_id"]]["cluster_id"] is not None]
    assert sum(r["cluster_id"] == fresh[r["playlist_id"]]["cluster_id"] for r in placed) >= 0.95 * len(placed)
    assert all(r["similarity"] <= fresh[r["playlist_id"]]["similarity"] + 1e-12 for r in got)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_plan_is_jvm_only_and_keeps_clusters_spread(spark, root):
    points = prepare_points(playlists.read_playlist_sets(spark, root), "playlist_id").cache()
    start = _with_size(_starting_items(points, "playlist_id", [RunSpec(0, 10, 42)]))
    plan = _plan(centroid_items(_item_counts(points, start, "playlist_id"), 0.65, ["run"]))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not [line for line in plan.splitlines() if "Window [" in line and "max(" in line]
    points.unpersist()


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(listeners.parse_play_log(spark, root))
    assert "ReadSchema: struct<event_id:bigint,line:string,played_at:timestamp,received_at:timestamp>" in plan
    plan = _plan(playlists.read_playlist_sets(spark, root))
    assert "ReadSchema: struct<playlist_id:bigint,line:string>" in plan


def test_words_are_gathered_without_a_function_call_per_word(spark):
    texts = spark.createDataFrame([(" b a\u2003b\n",), ("",), (None,)], "text STRING").select(word_set("text").alias("words"))
    assert "lambda" not in _plan(texts)
    assert [r["words"] for r in texts.collect()] == [["a", "b"], [], None]


def _crowded_sets(spark):
    """Sets of few titles, made up for the test: many share rare ones, two are alike."""
    draw = random.Random(3)
    sets = [sorted(draw.sample([f"t{k}" for k in range(40)], 12)) for _ in range(200)]
    return spark.createDataFrame(list(enumerate([*sets, [*sets[0], "new"]])), "id INT, items ARRAY<STRING>")


def test_sets_that_only_share_some_items_are_no_candidates(spark):
    reps, _ = pairs._representatives(_crowded_sets(spark), "id")
    assert 1 <= pairs._prefix_candidates(reps, 0.8).count() <= 5


def test_sets_are_shuffled_once_to_find_candidates(spark):
    reps, _ = pairs._representatives(_crowded_sets(spark), "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(pairs._prefix_candidates(reps, 0.8))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum("- Exchange hashpartitioning(rep#" in line for line in plan.splitlines()) == 1


def test_index_looks_at_few_candidates(spark, scratch, monkeypatch):
    seen = []

    def verify(candidates, *args):
        seen.append(candidates.count())
        return pairs.verify_pairs(candidates, *args)

    monkeypatch.setattr(pair_index, "verify_pairs", verify)
    sets, store = _crowded_sets(spark), TableStore(spark, f"{scratch}/store")
    pair_index.create_pair_index(store, sets.where("id < 100"), "id")
    pair_index.add_to_pair_index(store, sets.where("id >= 100"), "id")
    assert [(r["id_a"], r["id_b"]) for r in store.read("pairs").collect()] == [(0, 200)]
    assert len(seen) == 1 and seen[0] <= 10
