"""Titles of saved playlists: bringing them up to date with the catalog, and what sets clusters apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.operators.associations import distinctive_items
from setfold.operators.cluster import assign_clusters
from setfold.operators.prepare import outdated_names, rename_items
from setfold.plans.listeners import parse_track_catalog
from setfold.plans.playlists import ID, K, MAX_ITER, SEED, THRESHOLD, fit_centroids, fit_playlists, read_playlist_sets
from setfold.plans.sql_parts import CATALOG_CTE, PLAYLIST_SETS_CTE, assign_cte, fit_ctes
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder


def update_playlist_titles(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every playlist with its song ids and outdated titles replaced by current titles: ``(playlist_id, items, n_replaced)``.

    The store in ``folder`` gets the updated ``playlists`` and ``unclear_titles``: outdated titles that stay in the playlists because
    their songs have different titles now, with the number of these songs and of playlists that hold the title.
    """
    store = TableStore(spark, folder or new_output_folder(spark, "playlist-titles"))
    names = store.draft(outdated_names(parse_track_catalog(spark, root)))
    sets = read_playlist_sets(spark, root)
    unclear = names.where("new_name is null").select(F.col("item").alias("title"), "n_songs")
    held = sets.select(F.explode("items").alias("title")).join(unclear, "title").groupBy("title", "n_songs").agg(F.count("*").alias("n_playlists"))
    store.commit(replace={"playlists": rename_items(sets, ID, names), "unclear_titles": held})
    return store.read("playlists")


UPDATE_PLAYLIST_TITLES_SQL = (
    f"WITH {PLAYLIST_SETS_CTE}, {CATALOG_CTE}, "
    "past AS (SELECT v.title, min(t.title) AS new_title FROM valid v JOIN titles t USING (song_id) GROUP BY v.title HAVING count(DISTINCT t.title) = 1), "
    "held AS (SELECT id, unnest(items) AS item FROM sets), "
    "renamed AS (SELECT h.id, h.item, CASE WHEN h.item IN (SELECT title FROM titles) THEN h.item ELSE coalesce(t.title, p.new_title, h.item) END AS new_item "
    "FROM held h LEFT JOIN titles t ON t.song_id = h.item LEFT JOIN past p ON p.title = h.item), "
    "grouped AS (SELECT id, list_sort(list_distinct(list(new_item))) AS items, count(*) FILTER (WHERE new_item <> item) AS n FROM renamed GROUP BY id) "
    "SELECT s.id AS playlist_id, coalesce(g.items, []) AS items, coalesce(g.n, 0)::INTEGER AS n_replaced FROM sets s LEFT JOIN grouped g ON g.id = s.id"
)


def distinctive_cluster_titles(spark: SparkSession, root: str, most: int = 20) -> DataFrame:
    """The titles most over-represented in each fitted playlist cluster, best first."""
    centroids = fit_centroids(fit_playlists(spark, root))
    assigned = assign_clusters(read_playlist_sets(spark, root), centroids, ID, keep_items=True)
    rows = distinctive_items(assigned, most)
    return rows.select("cluster_id", "rank", F.col("item").alias("title"), "n_members", "cluster_share", "overall_share")


DISTINCTIVE_CLUSTER_TITLES_SQL = (
    f"WITH {PLAYLIST_SETS_CTE}, {fit_ctes('sets', K, SEED, THRESHOLD, MAX_ITER)}, {assign_cte('fresh', 'sets', 'final_centroids')}, "
    "held AS (SELECT cluster_id, unnest(items) AS title FROM fresh), overall AS (SELECT title, count(*) AS n_all FROM held GROUP BY title), "
    "sizes AS (SELECT cluster_id, count(*) AS size, (SELECT count(*) FROM sets) AS total FROM fresh WHERE cluster_id IS NOT NULL GROUP BY cluster_id), "
    "counts AS (SELECT cluster_id, title, count(*) AS n_members FROM held WHERE cluster_id IS NOT NULL GROUP BY ALL) "
    "SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY n_members::HUGEINT * total - n_all::HUGEINT * size DESC, title))::INTEGER AS rank, "
    "title, n_members, n_members::DOUBLE / size AS cluster_share, n_all::DOUBLE / total AS overall_share "
    "FROM counts JOIN overall USING (title) JOIN sizes USING (cluster_id) QUALIFY rank <= 20"
)
