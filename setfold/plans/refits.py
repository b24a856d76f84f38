"""Repeated fits of the playlists: cluster numbers that stay the same over refits, and passes over what earlier ones left out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.operators.cluster import assign_clusters
from setfold.plans.fit import fit_clusters
from setfold.plans.playlists import ID, K, MAX_ITER, SEED, THRESHOLD, WARM_START_CUTOFF, fit_centroids, playlist_table, read_playlist_sets
from setfold.plans.sql_parts import PLAYLIST_SETS_CTE, assign_cte, fit_ctes
from setfold.sources.set_files import read_sets
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder, utc_micros

PASSES = 5


# ---------------------------------------------------------------- stable numbers


def continued_numbers(shared: list[tuple[int, int, int]], k: int) -> dict[int, int]:
    """The number that each new cluster gets, from ``(old cluster, new cluster, sets in both)``.

    The two clusters that share most sets are paired first, ties going to the lowest old and then the lowest new number. A paired
    cluster takes its old number; the others take the free numbers in order.
    """
    numbers: dict[int, int] = {}
    for old, new, n in sorted(shared, key=lambda row: (-row[2], row[0], row[1])):
        if n > 0 and new not in numbers and old not in numbers.values():
            numbers[new] = old
    free = iter(sorted(set(range(k)) - set(numbers.values())))
    return {new: numbers[new] if new in numbers else next(free) for new in range(k)}


def refit_with_stable_ids(spark: SparkSession, root: str, folder: str | None = None, cutoff: str = WARM_START_CUTOFF) -> DataFrame:
    """Fit all playlists anew; each cluster keeps the number of the old cluster it continues.

    The old centroids are those that the last refit saved in the store ``folder``, or come from a fit of the playlists saved before
    ``cutoff``. The store gets the renumbered ``centroids``, the labels of all ``playlists`` and ``moves``, the playlists per pair of old and
    new cluster.
    """
    store = TableStore(spark, folder or new_output_folder(spark, "playlist-refit"))

    def centroids_of(sets: DataFrame) -> DataFrame:
        fit = fit_clusters(sets, ID, k=K, max_iter=MAX_ITER, threshold=THRESHOLD, seed=SEED)
        found = store.draft(fit_centroids(fit))
        fit.release()
        return found

    if "centroids" not in store.names():
        earlier = playlist_table(spark, root, (ID, "line", "created_at")).where(F.unix_micros("created_at") < F.lit(utc_micros(cutoff)))
        store.commit(replace={"centroids": centroids_of(read_sets(earlier, ID))})
    sets = read_playlist_sets(spark, root)
    new = centroids_of(sets)
    was = assign_clusters(sets, store.read("centroids"), ID).select(ID, F.col("cluster_id").alias("old_cluster_id"))
    labels = store.draft(was.join(assign_clusters(sets, new, ID), ID))
    # One row per pair of clusters, however many playlists there are.
    both = labels.where("old_cluster_id is not null and cluster_id is not null").groupBy("old_cluster_id", "cluster_id").count().collect()
    numbers = continued_numbers([tuple(row) for row in both], K)
    renumbered = F.element_at(F.create_map(*(F.lit(n) for pair in numbers.items() for n in pair)), F.col("cluster_id")).alias("cluster_id")
    rows = labels.select(ID, "old_cluster_id", renumbered, "similarity")
    moves = rows.groupBy("old_cluster_id", "cluster_id").agg(F.count("*").alias("n_playlists"))
    store.commit(replace={"centroids": new.select(renumbered, "items"), "playlists": rows, "moves": moves})
    return store.read("playlists")


def _continued_sql(labels: str, k: int) -> str:
    """CTEs ending in ``numbers (cluster_id, number)``: one step per pair of clusters taken."""
    steps = [f"left0 AS MATERIALIZED (SELECT o, c, count(*) AS n FROM {labels} WHERE o IS NOT NULL AND c IS NOT NULL GROUP BY ALL)"]
    for i in range(k):
        steps.append(f"pair{i} AS MATERIALIZED (SELECT o, c FROM left{i} ORDER BY n DESC, o, c LIMIT 1)")
        steps.append(f"left{i + 1} AS MATERIALIZED (SELECT * FROM left{i} WHERE o NOT IN (SELECT o FROM pair{i}) AND c NOT IN (SELECT c FROM pair{i}))")
    steps.append("pairs AS (" + " UNION ALL ".join(f"SELECT * FROM pair{i}" for i in range(k)) + ")")
    steps.append(f"free AS (SELECT g AS number, row_number() OVER (ORDER BY g) AS place FROM range({k}) r(g) WHERE g NOT IN (SELECT o FROM pairs))")
    steps.append(f"fresh AS (SELECT g AS c, row_number() OVER (ORDER BY g) AS place FROM range({k}) r(g) WHERE g NOT IN (SELECT c FROM pairs))")
    steps.append("numbers AS (SELECT c AS cluster_id, o AS number FROM pairs UNION ALL SELECT c, number FROM fresh JOIN free USING (place))")
    return ", ".join(steps)


REFIT_WITH_STABLE_IDS_SQL = (
    f"WITH {PLAYLIST_SETS_CTE}, earlier AS (SELECT s.* FROM sets s JOIN playlists p ON p.playlist_id = s.id WHERE p.created_at < TIMESTAMP '{WARM_START_CUTOFF}'), "
    f"old_centroids AS MATERIALIZED (WITH {fit_ctes('earlier', K, SEED, THRESHOLD, MAX_ITER)} SELECT * FROM final_centroids), "
    f"new_centroids AS MATERIALIZED (WITH {fit_ctes('sets', K, SEED, THRESHOLD, MAX_ITER)} SELECT * FROM final_centroids), "
    f"{assign_cte('was', 'sets', 'old_centroids')}, {assign_cte('now', 'sets', 'new_centroids')}, "
    "labels AS MATERIALIZED (SELECT n.id, w.cluster_id AS o, n.cluster_id AS c, n.similarity FROM now n JOIN was w ON n.id = w.id), "
    f"{_continued_sql('labels', K)} SELECT l.id AS playlist_id, l.o AS old_cluster_id, m.number::INTEGER AS cluster_id, l.similarity "
    "FROM labels l LEFT JOIN numbers m ON m.cluster_id = l.c"
)


# ---------------------------------------------------------------- passes over the rest


def cluster_leftovers(store: TableStore, sets: DataFrame, id_col: str, k: int = K, passes: int = PASSES) -> DataFrame:
    """Fit the sets that no earlier pass placed, up to ``passes`` times: ``(id, pass_no, cluster_id, similarity)``.

    Passes end early when fewer than ``k`` sets are left. Empty sets take no part, and sets without a cluster have nulls and
    similarity 0. The store gets the ``assignments``, the final ``centroids`` of every pass and a ``report`` of the sets each pass placed and left.
    """
    left = store.draft(sets.where(F.size("items") > 0).select(id_col, "items"))
    n_left = left.count()
    placed, centroids, report = [], [], []
    while n_left >= k and len(report) < passes:
        number = F.lit(len(report) + 1).alias("pass_no")
        fit = fit_clusters(left, id_col, k=k, max_iter=MAX_ITER, threshold=THRESHOLD, seed=SEED)
        rows = store.draft(fit.assignments.select(id_col, "cluster_id", "similarity", "items"))
        centroids.append(store.draft(fit_centroids(fit)).select(number, "cluster_id", "items"))
        fit.release()
        placed.append(rows.where("cluster_id is not null").select(id_col, number, "cluster_id", "similarity"))
        left = rows.where("cluster_id is null").select(id_col, "items")
        n_before, n_left = n_left, left.count()
        report.append((len(report) + 1, n_before - n_left, n_left))
    rest = left.select(id_col).unionByName(sets.where("items is null or size(items) = 0").select(id_col))
    none = F.lit(None).cast("int")
    rest = rest.select(id_col, none.alias("pass_no"), none.alias("cluster_id"), F.lit(0.0).alias("similarity"))
    tables = {
        "assignments": reduce(DataFrame.unionByName, placed, rest),
        "report": store.spark.createDataFrame(report, "pass_no INT, n_placed LONG, n_left LONG"),
    }
    if centroids:
        tables["centroids"] = reduce(DataFrame.unionByName, centroids)
    store.commit(replace=tables)
    return store.read("assignments")


def cluster_leftover_playlists(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Cluster the playlists in up to five passes, each over those that still have no cluster."""
    store = TableStore(spark, folder or new_output_folder(spark, "playlist-passes"))
    return cluster_leftovers(store, read_playlist_sets(spark, root), ID)
