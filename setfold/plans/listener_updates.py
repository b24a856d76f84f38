"""Stored listener sets that take in new plays and new catalogs without being built again.

Each job touches only the listeners concerned and publishes its result in one step of a
:class:`~setfold.sources.store.TableStore`, so a run that is killed can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.operators.cluster import assign_clusters
from setfold.operators.prepare import distinct_pairs, exclude_items
from setfold.plans import listeners, playlists
from setfold.plans.fit import fit_clusters
from setfold.plans.sql_parts import CATALOG_CTE, LISTENER_SETS_CTE, MISMATCH_IDS_CTE, PLAYS_CTE, assign_cte, fit_ctes
from setfold.sources import logs
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder, utc_micros

USER = listeners.USER
# Plays received before this instant are in the stored sets when the nightly run starts.
NIGHTLY_CUTOFF = "2026-03-30 00:00:00"
# Of 100 parts of the catalog file, the newest two arrive as an update.
STORED_CATALOG_PERCENT = 98


# ---------------------------------------------------------------- new plays


def update_listener_clusters(spark: SparkSession, root: str, folder: str | None = None, cutoff: str = NIGHTLY_CUTOFF) -> DataFrame:
    """Merge the plays received from ``cutoff`` on into the stored sets and label the listeners whose sets grew.

    A store without sets is first filled from the earlier plays, and ten clusters are fitted to them. Later runs label by the saved
    centroids. One row per listener who is new or gained an item, with the clusters of the old and the merged set.
    """
    store = TableStore(spark, folder or new_output_folder(spark, "listener-clusters"))
    before = F.unix_micros("received_at") < F.lit(utc_micros(cutoff))
    if "sets" not in store.names():
        store.commit(replace={"sets": listeners.prepared_sets(spark, root, before)})
    if "centroids" not in store.names():
        fit = fit_clusters(store.read("sets"), USER, k=listeners.K, max_iter=playlists.MAX_ITER, threshold=playlists.THRESHOLD, seed=playlists.SEED)
        store.commit(replace={"centroids": playlists.fit_centroids(fit)})
        fit.release()
    grown = listeners.merge_new_sets(store, listeners.prepared_sets(spark, root, ~before))
    centroids = store.read("centroids")
    was = assign_clusters(grown.where("old_items is not null"), centroids, USER, items_col="old_items").select(USER, F.col("cluster_id").alias("old_cluster_id"))
    now = assign_clusters(grown, centroids, USER)
    added = F.size("items") - F.coalesce(F.size("old_items"), F.lit(0))
    rows = grown.select(USER, added.alias("n_added")).join(now, USER).join(was, USER, "left")
    return rows.select(USER, "old_cluster_id", "cluster_id", "similarity", "n_added")


# ---------------------------------------------------------------- new catalogs


def store_supported_sets(store: TableStore, plays: DataFrame, blocklist: DataFrame, titles: DataFrame) -> None:
    """Fill the store with ``sets`` (user_id, items, songs) and what they were made of.

    ``songs`` counts, for each item, the listener's songs that have it as their name: an item leaves the set when its count
    falls to 0. ``heard`` holds the distinct songs of each listener, ``titles`` the catalog applied.
    """
    store.commit(replace={"heard": exclude_items(distinct_pairs(plays, USER, "song_id"), blocklist), "titles": titles.select("song_id", "title")})
    named = store.read("heard").join(store.read("titles"), "song_id", "left").select(USER, F.coalesce("title", "song_id").alias("item"))
    counts = named.where(F.col(USER).isNotNull()).groupBy(USER, "item").agg(F.count("*").alias("songs"))
    store.commit(replace={"sets": _gather(counts, {"items": "item", "songs": "songs"})})


def _gather(rows: DataFrame, columns: dict[str, str], **more: Column) -> DataFrame:
    """One row per listener: aligned arrays of the rows' columns in the order of their items, and further aggregates."""
    held = F.sort_array(F.collect_list(F.when(F.col("songs") > 0, F.struct("item", "songs"))))
    gathered = rows.groupBy(USER).agg(held.alias("held"), *(value.alias(name) for name, value in more.items()))
    return gathered.select(USER, *(F.col(f"held.{source}").alias(name) for name, source in columns.items()), *more)


def apply_catalog(store: TableStore, titles: DataFrame) -> DataFrame:
    """Bring the stored sets to new ``titles`` (song_id, title) and return what changed: ``(user_id, added, removed)``.

    Only listeners of songs whose name changed are read and written. The sets and the catalog they follow change in one step, so
    applying a catalog again finds no changed names.
    """
    new = titles.select("song_id", F.col("title").alias("new_title"))
    names = store.read("titles").join(new, "song_id", "full").select(
        "song_id", F.coalesce("title", "song_id").alias("old_name"), F.coalesce("new_title", "song_id").alias("new_name")
    )
    moved = store.read("heard").join(names.where("old_name <> new_name"), "song_id")
    change = F.explode(F.array(F.struct(F.col("old_name").alias("item"), F.lit(-1).alias("songs")), F.struct(F.col("new_name").alias("item"), F.lit(1).alias("songs"))))
    changes = moved.select(USER, change.alias("c")).groupBy(USER, "c.item").agg(F.sum("c.songs").alias("songs")).where("songs <> 0")
    changes = store.draft(changes)
    stored = store.read("sets").join(changes.select(USER).distinct(), USER, "left_semi")
    stored = stored.select(USER, F.explode(F.arrays_zip("items", "songs")).alias("held"))
    both = stored.select(USER, F.col("held.items").alias("item"), "held.songs", F.lit(True).alias("old")).unionByName(changes.withColumn("old", F.lit(False)))
    support = both.groupBy(USER, "item").agg(F.sum("songs").alias("songs"), F.max("old").alias("old"))
    rows = _gather(
        support,
        {"items": "item", "songs": "songs"},
        added=F.sort_array(F.collect_list(F.when(~F.col("old") & (F.col("songs") > 0), F.col("item")))),
        removed=F.sort_array(F.collect_list(F.when(F.col("old") & (F.col("songs") == 0), F.col("item")))),
    )
    now = store.draft(rows)
    changed = now.where((F.size("added") > 0) | (F.size("removed") > 0)).select(USER, "added", "removed")
    store.commit(replace={"titles": titles.select("song_id", "title"), "changes": changed}, merge={"sets": (now, USER)})
    return store.read("changes")


def apply_catalog_update(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring stored listener sets from the earlier catalog to the whole one; one row per listener whose set changes."""
    store = TableStore(spark, folder or new_output_folder(spark, "catalog-update"))
    catalog = listeners.catalog_table(spark, root)
    if "sets" not in store.names():
        last = catalog.agg(F.max("record_no")).first()[0] or 0
        earlier = catalog.where(100 * F.col("record_no") < STORED_CATALOG_PERCENT * last)
        plays = logs.parse_plays(listeners.play_log_table(spark, root), keep=())
        store_supported_sets(store, plays, listeners.parse_mismatch_log(spark, root), logs.current_titles(logs.parse_track_catalog(earlier)))
    return apply_catalog(store, listeners.current_song_titles(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EARLIER_SETS = LISTENER_SETS_CTE.replace("FROM play_log", f"FROM play_log WHERE received_at < TIMESTAMP '{NIGHTLY_CUTOFF}'")
_GREW = (
    f"old_sets AS MATERIALIZED (WITH {_EARLIER_SETS} SELECT user_id AS id, items FROM listener_sets), "
    f"new_sets AS MATERIALIZED (WITH {LISTENER_SETS_CTE} SELECT user_id AS id, items FROM listener_sets)"
)

UPDATE_LISTENER_CLUSTERS_SQL = (
    f"WITH {_GREW}, {fit_ctes('old_sets')}, {assign_cte('was', 'old_sets', 'final_centroids')}, {assign_cte('now', 'new_sets', 'final_centroids')} "
    "SELECT n.id AS user_id, w.cluster_id AS old_cluster_id, n.cluster_id, n.similarity, (len(n.items) - coalesce(len(w.items), 0))::INTEGER AS n_added "
    "FROM now n LEFT JOIN was w ON n.id = w.id WHERE w.id IS NULL OR len(n.items) > len(w.items)"
)

APPLY_CATALOG_UPDATE_SQL = (
    f"WITH {PLAYS_CTE}, {MISMATCH_IDS_CTE}, {CATALOG_CTE}, "
    "earlier AS (SELECT song_id, arg_max(title, record_no) AS title FROM valid "
    f"WHERE 100 * record_no < {STORED_CATALOG_PERCENT} * (SELECT max(record_no) FROM track_catalog) GROUP BY song_id), "
    "kept AS (SELECT * FROM plays WHERE song_id NOT IN (SELECT song_id FROM mismatched)), "
    "both_sets AS (SELECT user_id, list_distinct(list(coalesce(o.title, k.song_id))) AS old, list_distinct(list(coalesce(n.title, k.song_id))) AS new "
    "FROM kept k LEFT JOIN earlier o ON o.song_id = k.song_id LEFT JOIN titles n ON n.song_id = k.song_id GROUP BY user_id), "
    "changes AS (SELECT user_id, list_sort(list_filter(new, lambda x: NOT list_contains(old, x))) AS added, "
    "list_sort(list_filter(old, lambda x: NOT list_contains(new, x))) AS removed FROM both_sets) "
    "SELECT user_id, added, removed FROM changes WHERE len(added) > 0 OR len(removed) > 0"
)
