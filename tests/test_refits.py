"""Refits, passes over leftovers, renamed items and distinctive items, on sets made up for these tests and on the small tables."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from setfold.operators.associations import distinctive_items
from setfold.operators.prepare import outdated_names, rename_items
from setfold.plans import people, playlist_titles, playlists, refits
from setfold.sources.store import TableStore
from tests import models
from tests.helpers import bag, data_root

SETS = "id LONG, items ARRAY<STRING>"


def test_passes_equal_a_plain_model(spark, scratch):
    root = data_root("sf0.01")
    store = f"{scratch}/store"
    rows = refits.cluster_leftover_playlists(spark, root, store).collect()
    sets = {r["playlist_id"]: set(r["items"]) for r in playlists.read_playlist_sets(spark, root).collect()}
    left = {i: s for i, s in sets.items() if s}
    want, report = {i: (None, None, 0.0) for i in sets}, []
    while len(left) >= 10 and len(report) < 5:
        assigned, *_ = models.fit(left, 10)
        placed = {i: (len(report) + 1, *found) for i, found in assigned.items() if found[0] is not None}
        want.update(placed)
        left = {i: s for i, s in left.items() if i not in placed}
        report.append((len(report) + 1, len(placed), len(left)))
    assert bag(rows) == bag((i, *found) for i, found in want.items())
    saved = TableStore(spark, store)
    assert bag(saved.read("report").collect()) == bag(report)
    assert saved.read("centroids").groupBy("pass_no").count().collect() and saved.read("centroids").count() == 10 * len(report)


def test_passes_end_when_too_few_sets_are_left(spark, scratch):
    sets = spark.createDataFrame([(1, ["a"]), (2, ["a", "b"]), (3, []), (4, ["z"]), (5, None)], SETS)
    rows = {r["id"]: r["pass_no"] for r in refits.cluster_leftovers(TableStore(spark, f"{scratch}/two"), sets, "id", k=2).collect()}
    assert rows.keys() == {1, 2, 3, 4, 5} and rows[3] is None and rows[5] is None
    none = refits.cluster_leftovers(TableStore(spark, f"{scratch}/none"), sets, "id", k=9)
    assert bag(none.collect()) == bag((i, None, None, 0.0) for i in range(1, 6))


def test_clusters_keep_the_number_they_continue():
    # Cluster 2 shares most with old 0; 0 and 1 tie for old 1, the lower one gets it; the last takes the free number.
    assert refits.continued_numbers([(0, 2, 9), (1, 1, 4), (1, 0, 4), (0, 0, 8)], 3) == {2: 0, 0: 1, 1: 2}
    assert refits.continued_numbers([], 3) == {0: 0, 1: 1, 2: 2}


def test_a_second_refit_changes_no_number(spark, scratch):
    root, store = data_root("sf0.01"), TableStore(spark, f"{scratch}/store")
    rows, numbers = [], []
    for _ in range(2):
        rows.append(refits.refit_with_stable_ids(spark, root, store.folder).collect())
        numbers.append({r["cluster_id"]: r["items"] for r in store.read("centroids").collect() if r["items"]})
        assert store.read("moves").agg(F.sum("n_playlists")).first()[0] == len(rows[-1])
    assert numbers[0] == numbers[1]
    # Labels only differ where two centroids fit a playlist equally well.
    assert bag((r["playlist_id"], r["similarity"]) for r in rows[0]) == bag((r["playlist_id"], r["similarity"]) for r in rows[1])


RECORDS = [
    ("s1", "Old"), ("s1", "New"),  # renamed
    ("s2", "Twin"), ("s2", "East"), ("s3", "Twin"), ("s3", "West"),  # one former title, two current ones
    ("s4", "Old"), ("s4", "New"),  # agrees with s1
    ("s5", "West"), ("s5", "Home"),  # former title of one song, current one of another
]


def test_names_lead_to_current_titles(spark):
    records = spark.createDataFrame([(n, *r) for n, r in enumerate(RECORDS)], "record_no LONG, song_id STRING, title STRING")
    names = outdated_names(records)
    assert {r["item"]: r["new_name"] for r in names.collect()} == {"s1": "New", "s2": "East", "s3": "West", "s4": "New", "s5": "Home", "Old": "New", "Twin": None}
    sets = spark.createDataFrame([(1, ["New", "Old", "s1"]), (2, ["Twin", "West"]), (3, []), (4, ["other", "s5"])], SETS)
    rows = rename_items(sets, "id", names)
    assert bag(rows.collect()) == bag([(1, ["New"], 2), (2, ["Twin", "West"], 0), (3, [], 0), (4, ["Home", "other"], 1)])
    assert rename_items(rows, "id", names).where("n_replaced > 0").count() == 0


def test_unclear_titles_are_listed(spark, scratch):
    root = data_root("sf0.01")
    updated = playlist_titles.update_playlist_titles(spark, root, f"{scratch}/store")
    unclear = TableStore(spark, f"{scratch}/store").read("unclear_titles")
    held = updated.select(F.explode("items").alias("title")).groupBy("title").count()
    assert unclear.join(held, "title").where("count <> n_playlists").count() == 0
    assert unclear.join(held, "title", "left_anti").count() == 0 and unclear.where("n_songs < 2").count() == 0


def test_leads_are_compared_exactly(spark):
    draw = random.Random(3)
    sets = [(i, draw.choice([None, 0, 1, 1]), sorted({f"t{draw.randrange(12)}" for _ in range(5)})) for i in range(60)]
    got = distinctive_items(spark.createDataFrame(sets, "id LONG, cluster_id INT, items ARRAY<STRING>"), 7).collect()
    want = []
    for c in (0, 1):
        members = [s for _, k, s in sets if k == c]
        share = lambda t, group: Fraction(sum(t in s for s in group), len(group))
        items = sorted({t for s in members for t in s}, key=lambda t: (share(t, [s for *_, s in sets]) - share(t, members), t))
        want += [(c, place, t) for place, t in enumerate(items[:7], 1)]
    assert bag(r[:3] for r in got) == bag(want)


def test_main_cluster_of_an_owner(spark):
    owned = [("ann", 3), ("ann", 1), ("ann", 3), ("ann", 1), ("ann", None), ("ben", None)]
    rows = people.main_clusters(spark.createDataFrame(owned, "user_id STRING, cluster_id INT"), "user_id")
    assert bag(rows.collect()) == bag([("ann", 1, 5, 4, 0.5), ("ben", None, 1, 0, None)])


def test_pairs_count_every_person_once(spark, scratch):
    rows = people.compare_person_clusters(spark, data_root("sf0.001"), f"{scratch}/store")
    assert TableStore(spark, f"{scratch}/store").read("pairs").agg(F.sum("n_people")).first()[0] == rows.count() > 0
