"""The pair index, the daily listener summaries and the spread seeds on sets made up for these tests, and on the small tables."""

import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from setfold.operators.pair_index import add_to_pair_index, create_pair_index
from setfold.plans import playlists, spread_seeds
from setfold.plans.title_periods import add_daily_listeners, listeners_in_periods
from setfold.sources.store import TableStore
from tests import models
from tests.helpers import bag, data_root

SETS = "id LONG, items ARRAY<STRING>"


def _similar_sets(n: int) -> dict[int, set[str]]:
    draw, sets = random.Random(5), {}
    for k in range(n):
        base = sets[draw.randrange(k)] if k and draw.random() < 0.7 else {f"t{draw.randrange(60)}" for _ in range(draw.randrange(14))}
        sets[k] = (base | {f"n{k}"}) if draw.random() < 0.3 else set(base)
    return sets


def test_indexed_batches_find_what_a_whole_search_finds(spark, scratch):
    sets = _similar_sets(150)
    frame = lambda ids: spark.createDataFrame([(k, sorted(sets[k])) for k in ids], SETS)
    want = {p: s for p, s in models.pairs(sets, 0.8).items() if p[1] >= 60}
    for name, batches in {"one": [range(60, 150)], "three": [range(60, 70), range(130, 150), range(65, 131)]}.items():
        store = TableStore(spark, f"{scratch}/{name}")
        create_pair_index(store, frame(range(60)), "id")
        for batch in batches:
            add_to_pair_index(store, frame(batch), "id")
        version = store.version()
        add_to_pair_index(store, frame(batches[0]), "id")
        assert store.version() == version
        rows = store.read("pairs").collect()
        assert {(r["id_a"], r["id_b"]): round(r["similarity"], 9) for r in rows} == want and len(rows) == len(want)


def test_index_of_nothing_takes_its_first_batch(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    create_pair_index(store, spark.createDataFrame([], SETS), "id")
    add_to_pair_index(store, spark.createDataFrame([(1, ["a"]), (2, ["a"]), (3, []), (4, []), (None, ["a"])], SETS), "id")
    assert [tuple(r) for r in store.read("pairs").collect()] == [(1, 2, 1, 1, 1.0)]


def test_appended_tables_are_not_merged(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    rows = spark.createDataFrame([(1,)], "id INT")
    store.commit(replace={"a": rows})
    for n in range(2, 12):
        store.commit(append={"a": rows})
        assert store.read("a").count() == n
    store.commit(append={"a": rows})
    with pytest.raises(ValueError):
        store.commit(merge={"a": (rows, "id")})


def test_a_listener_of_many_days_counts_once(spark, scratch):
    at = lambda day, hour=0: datetime(2026, 1, day, hour, tzinfo=timezone.utc)
    plays = [("ann", "x", at(1)), ("ann", "x", at(2, 23)), ("ben", "x", at(3)), ("ben", "y", None), ("Ann", "x", at(2))]
    table = spark.createDataFrame(plays, "user_id STRING, item STRING, played_at TIMESTAMP")
    store = TableStore(spark, f"{scratch}/store")
    periods = ((date(2026, 1, 1), date(2026, 1, 2)), (date(2026, 1, 3), date(2026, 1, 9)), (date(2026, 2, 1), date(2026, 2, 2)))
    for _ in range(2):
        add_daily_listeners(store, table)
        assert bag(listeners_in_periods(store, periods).collect()) == bag([(*periods[0], "x", 2.0), (*periods[1], "x", 1.0)])


def test_large_audiences_are_estimated_closely(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    plays = spark.range(200_000).select((F.col("id") % 120_000).cast("string").alias("user_id"), F.lit("hit").alias("item"), F.timestamp_seconds(F.col("id") * 10).alias("played_at"))
    add_daily_listeners(store, plays)
    row = listeners_in_periods(store, ((date(1970, 1, 1), date(1970, 2, 28)),)).first()
    assert abs(row["n_est"] - 120_000) <= 0.05 * 120_000


def test_spread_seeds_fit_better_and_do_not_depend_on_order(spark):
    root = data_root("sf0.01")
    sets = playlists.read_playlist_sets(spark, root)
    first, second = (spread_seeds.spread_centroids(s, "playlist_id").collect() for s in (sets, sets.orderBy(F.desc("playlist_id")).repartition(3)))
    assert bag(first) == bag(second)
    assert sorted(r["cluster_id"] for r in first) == list(range(10)) and len({tuple(r["items"]) for r in first} - {()}) == 10
    rows = spread_seeds.seed_spread_centroids(spark, root).collect()
    assert {r["playlist_id"]: r["seed_of"] for r in rows if r["seed_of"] is not None} == {r["playlist_id"]: r["cluster_id"] for r in first}
    usual = playlists.fit_playlist_clusters(spark, root).agg(F.sum("similarity")).first()[0]
    assert len(rows) == sets.count() and sum(r["similarity"] for r in rows) >= 1.25 * usual


def test_too_few_different_sets_give_no_seeds(spark):
    sets = spark.createDataFrame([(1, ["a"]), (2, ["a"]), (3, ["b"]), (4, [])], SETS)
    assert [tuple(r) for r in spread_seeds.spread_centroids(sets, "id", k=2).orderBy("cluster_id").collect()] == [(0, 1, ["a"]), (1, 3, ["b"])]
    with pytest.raises(ValueError):
        spread_seeds.spread_centroids(sets, "id", k=3)
