"""The table store and the jobs on it: whole steps, repeated and interrupted runs, suggestions.

All titles and ids here are made up for these tests.
"""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from setfold.operators.associations import frequent_pairs, learn_companions, pair_counts, suggest_items
from setfold.operators.sets import item_counts
from setfold.plans import listener_updates, listeners, recommendations
from setfold.sources.store import MOST_LAYERS, TableStore
from tests.helpers import bag, data_root


def test_steps_are_seen_whole_or_not_at_all(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.version() == 0 and store.names() == []
    rows = spark.createDataFrame([(k, "old") for k in range(20)], "id INT, value STRING")
    store.commit(replace={"a": rows, "b": rows.limit(1)})
    before = store.read("a")

    def killed(*_):
        raise RuntimeError("killed")

    broken = TableStore(spark, f"{scratch}/store")
    write, broken._write = broken._write, lambda name, *rest: killed() if name == "b" else write(name, *rest)
    changes = spark.createDataFrame([(3, "new"), (99, "new")], "id INT, value STRING")
    for _ in range(2):
        with pytest.raises(RuntimeError):
            broken.commit(replace={"a": changes, "b": changes})
        assert store.version() == 1 and store.read("a").count() == 20
    want = {k: "old" for k in range(20)} | {3: "new", 99: "new"}
    for _ in range(MOST_LAYERS + 2):
        store.commit(merge={"a": (changes, "id")})
        assert sorted(map(tuple, store.read("a").collect())) == sorted(want.items())
    assert before.where("value = 'old'").count() == 20 and store.read("b").count() == 1


@pytest.mark.parametrize("job", [listener_updates.apply_catalog_update, listener_updates.update_listener_clusters])
def test_stored_sets_equal_a_rebuild_after_a_killed_run(spark, scratch, job, monkeypatch):
    root, folder = data_root("sf0.001"), f"{scratch}/store"
    commit = TableStore.commit
    monkeypatch.setattr(TableStore, "commit", lambda self, **parts: commit(self, **parts) if "merge" not in parts else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job(spark, root, folder)
    monkeypatch.undo()
    assert job(spark, root, folder).count() > 0
    rebuilt = bag(listeners.prepared_sets(spark, root).select("user_id", "items").collect())
    for _ in range(2):
        assert bag(TableStore(spark, folder).read("sets").select("user_id", "items").collect()) == rebuilt
        assert job(spark, root, folder).count() == 0


def test_pairs_equal_brute_force_with_one_very_long_set(spark):
    draw = random.Random(1)
    sets = [sorted({f"t{min(int(draw.expovariate(0.05)), 300)}" for _ in range(draw.randrange(12))}) for _ in range(200)]
    sets += [[f"t{k}" for k in range(301)] + [f"rare{k}" for k in range(5000)], [], []]
    table = spark.createDataFrame(list(enumerate(map(sorted, sets))), "id INT, items ARRAY<STRING>")
    counts = Counter(t for s in sets for t in s)
    want = Counter(p for s in sets for p in combinations(sorted(t for t in s if counts[t] >= 3), 2))
    got = pair_counts(table, "id", item_counts(table).where("n >= 3")).collect()
    assert {(r["item_a"], r["item_b"]): r["n_both"] for r in got} == want and len(got) == len(want)
    for r in frequent_pairs(table, "id", least=6).collect():
        both = want[tuple(sorted((r["item"], r["other_item"])))]
        assert r["n_both"] == both >= 6 and r["confidence"] == both / counts[r["item"]]
        assert r["lift"] == pytest.approx(r["confidence"] / (counts[r["other_item"]] / len(sets)))


def test_suggestions_find_three_times_what_popularity_finds(spark, scratch):
    root = data_root("sf0.01")
    rows = recommendations.complete_playlists(spark, root, f"{scratch}/store").collect()
    store = TableStore(spark, f"{scratch}/store")
    found = {r["rule"]: r["hidden_found"] for r in store.read("report").collect()}
    assert found["companions"] >= 3 * found["popularity"] > 0
    visible = {r["playlist_id"]: set(r["items"]) for r in store.read("playlists").collect()}
    offered = {}
    for r in rows:
        offered.setdefault(r["playlist_id"], {})[r["rank"]] = r["title"]
    assert set(offered) == {k for k, items in visible.items() if items}
    known = set().union(*visible.values())
    for playlist, titles in offered.items():
        assert sorted(titles) == list(range(1, 11)) and len(set(titles.values())) == 10
        assert not visible[playlist] & set(titles.values()) and set(titles.values()) <= known


def test_suggestions_for_few_titles_end_where_titles_end(spark):
    sets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "c"]), (3, []), (4, ["a", "b", "c", "d"])], "playlist_id INT, items ARRAY<STRING>")
    got = suggest_items(sets, "playlist_id", learn_companions(sets, "playlist_id")).orderBy("playlist_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, "c"), (1, 2, "d"), (2, 1, "b"), (2, 2, "d")]


def test_scores_of_a_set_stay_in_its_task(spark):
    sets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "c"]), (3, ["b", "c"])], "playlist_id INT, items ARRAY<STRING>")
    plan = suggest_items(sets, "playlist_id", learn_companions(sets, "playlist_id"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(playlist_id#" in plan and not re.search(r"hashpartitioning\(playlist_id#\d+L?, \w+#", plan)
