"""People as listeners and as owners of playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setfold.plans.fit import fit_clusters
from setfold.plans.listeners import USER, prepared_sets
from setfold.plans.playlists import ID, K, MAX_ITER, SEED, THRESHOLD, fit_rows, read_playlist_sets
from setfold.plans.sql_parts import LISTENER_SETS_CTE, PLAYLIST_SETS_CTE, fit_ctes
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder, read_table


def main_clusters(owned: DataFrame, owner_col: str) -> DataFrame:
    """The cluster that holds most of each owner's sets: ``(owner, playlist_cluster_id, n_playlists, n_clustered, main_share)``.

    ``owned`` has a row ``(owner, cluster_id)`` per set. Ties go to the lowest cluster. An owner whose sets all lack a cluster has none.
    """
    # Counted per cluster first: an owner of very many sets is a few rows afterwards.
    counts = owned.groupBy(owner_col, "cluster_id").agg(F.count("*").alias("n"))
    clustered = F.when(F.col("cluster_id").isNotNull(), F.col("n"))
    best = F.max(F.when(F.col("cluster_id").isNotNull(), F.struct("n", (-F.col("cluster_id")).alias("minus_id"))))
    owners = counts.groupBy(owner_col).agg(F.sum("n").alias("n_playlists"), F.coalesce(F.sum(clustered), F.lit(0)).alias("n_clustered"), best.alias("best"))
    share = F.when(F.col("n_clustered") > 0, F.col("best.n") / F.col("n_clustered"))
    return owners.select(owner_col, (-F.col("best.minus_id")).alias("playlist_cluster_id"), "n_playlists", "n_clustered", share.alias("main_share"))


def compare_person_clusters(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """For each person with a listener set and own playlists: the cluster of what they play beside the main cluster of what they save.

    The two clusterings number their clusters independently. The store in ``folder`` gets the ``people`` and ``pairs``, the number of people
    per pair of listener and playlist cluster.
    """
    store = TableStore(spark, folder or new_output_folder(spark, "person-clusters"))

    def clusters(sets: DataFrame, id_col: str) -> DataFrame:
        fit = fit_clusters(sets, id_col, k=K, max_iter=MAX_ITER, threshold=THRESHOLD, seed=SEED)
        found = store.draft(fit_rows(fit, id_col).select(id_col, "cluster_id"))
        fit.release()
        return found

    listening = clusters(prepared_sets(spark, root), USER).withColumnRenamed("cluster_id", "listener_cluster_id")
    owners = read_table(spark, root, "playlist_owners", (ID, USER)).where(F.col(USER).isNotNull())
    saving = main_clusters(clusters(read_playlist_sets(spark, root), ID).join(owners, ID), USER)
    people = listening.join(saving, USER).select(USER, "listener_cluster_id", "playlist_cluster_id", "n_playlists", "n_clustered", "main_share")
    people = store.draft(people)
    pairs = people.groupBy("listener_cluster_id", "playlist_cluster_id").agg(F.count("*").alias("n_people"))
    store.commit(replace={"people": people, "pairs": pairs})
    return store.read("people")


COMPARE_PERSON_CLUSTERS_SQL = (
    f"WITH listening AS MATERIALIZED (WITH {LISTENER_SETS_CTE}, sets AS (SELECT user_id AS id, items FROM listener_sets), "
    f"{fit_ctes('sets', K, SEED, THRESHOLD, MAX_ITER)} SELECT id AS user_id, cluster_id FROM final), "
    f"saving AS MATERIALIZED (WITH {PLAYLIST_SETS_CTE}, {fit_ctes('sets', K, SEED, THRESHOLD, MAX_ITER)} SELECT id AS playlist_id, cluster_id FROM final), "
    "owned AS (SELECT o.user_id, s.cluster_id FROM playlist_owners o JOIN saving s ON s.playlist_id = o.playlist_id WHERE o.user_id IS NOT NULL), "
    "totals AS (SELECT user_id, count(*) AS n_playlists, count(cluster_id) AS n_clustered FROM owned GROUP BY user_id), "
    "counts AS (SELECT user_id, cluster_id, count(*) AS n FROM owned WHERE cluster_id IS NOT NULL GROUP BY ALL), "
    "main AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, cluster_id) = 1) "
    "SELECT l.user_id, l.cluster_id AS listener_cluster_id, m.cluster_id AS playlist_cluster_id, t.n_playlists, t.n_clustered, m.n::DOUBLE / t.n_clustered AS main_share "
    "FROM listening l JOIN totals t ON t.user_id = l.user_id LEFT JOIN main m ON m.user_id = l.user_id"
)
