"""Starting centroids that lie apart and close to many sets, for a better clustering than random ones give.

Candidates are drawn in a few rounds, each set with a chance in proportion to its distance from the
candidates so far, so every dense region gets some (the oversampling of k-means||). Of the candidates,
those are chosen one by one that raise the total similarity of all sets to their nearest seed the most.

Draws come from hashes of the ids, and similarities are summed as whole numbers, so the choice does not
depend on the order or partitioning of the sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setfold.functions.hashing import seeded_order_key
from setfold.functions.similarity import overlap_similarity
from setfold.operators.cluster import explode_centroids, explode_sets, overlap_counts
from setfold.plans import playlists
from setfold.plans.fit import fit_clusters
from setfold.sources.tables import new_output_folder

# Similarities are counted in millionths.
ONE = 1_000_000


def spread_centroids(sets: DataFrame, id_col: str, k: int = 10, seed: int = 42, rounds: int = 4, per_round: int | None = None) -> DataFrame:
    """``k`` different, non-empty sets as ``(cluster_id, id, items)``; of equal sets the one with the lowest id.

    Each of the ``rounds`` draws about ``per_round`` candidates (default: 2 k). Raises ``ValueError`` if there are fewer than ``k``
    different sets.
    """
    spark, folder, per_round = sets.sparkSession, new_output_folder(sets.sparkSession, "spread-seeds"), per_round or 2 * k

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    grouped = sets.where(F.size("items") > 0).groupBy("items").agg(F.min(id_col).alias(id_col), F.count("*").alias("copies"))
    distinct = saved(grouped, "sets")
    drawn = distinct.orderBy(seeded_order_key(id_col, seed), id_col).limit(max(k, per_round))
    scores = []
    for r in range(1, rounds + 2):
        candidates = saved(drawn.select(F.col(id_col).alias("cluster_id"), "items"), f"candidates-{r}")
        overlaps = overlap_counts(explode_sets(distinct, id_col), explode_centroids(candidates), id_col)
        similarity = overlap_similarity(F.col("n_common"), F.col("n"), F.col("m"))
        scores.append(saved(overlaps.select(id_col, "cluster_id", F.round(similarity * ONE).cast("long").alias("score")), f"scores-{r}"))
        if r > rounds:
            break
        nearest = reduce(DataFrame.unionByName, scores).groupBy(id_col).agg(F.max("score").alias("score"))
        distance = F.col("copies") * (ONE - F.coalesce("score", F.lit(0)))
        far = distinct.select(id_col, "copies").join(nearest, id_col, "left").select(id_col, distance.alias("distance")).where("distance > 0")
        total = far.agg(F.sum("distance")).first()[0]
        if not total:
            break
        draw = F.conv(F.substring(seeded_order_key(id_col, seed + r), 1, 8), 16, 10).cast("double") / 2**32
        drawn = distinct.join(far.where(draw < F.col("distance") * (per_round / total)), id_col, "left_semi")
    return _choose(reduce(DataFrame.unionByName, scores), distinct, id_col, k)


def _choose(scores: DataFrame, distinct: DataFrame, id_col: str, k: int) -> DataFrame:
    """The ``k`` candidates that one after the other add most to the sets' similarity to their nearest seed, ties to the lowest id."""
    table = scores.join(distinct.select(id_col, "copies"), id_col).repartition(id_col).persist(StorageLevel.MEMORY_AND_DISK)
    chosen: list = []
    for _ in range(k):
        taken = F.col("cluster_id").isin(chosen)
        nearest = F.coalesce(F.max(F.when(taken, F.col("score"))).over(Window.partitionBy(id_col)), F.lit(0))
        gains = table.select("cluster_id", taken.alias("taken"), (F.col("copies") * F.greatest(F.col("score") - nearest, F.lit(0))).alias("gain"))
        best = gains.where("not taken").groupBy("cluster_id").agg(F.sum("gain").alias("gain")).orderBy(F.desc("gain"), "cluster_id").first()
        if best is None:
            raise ValueError(f"cannot choose {k} seeds from {len(chosen)} different sets")
        chosen.append(best["cluster_id"])
    table.unpersist()
    kind = distinct.schema[id_col].dataType.simpleString()
    seeds = distinct.sparkSession.createDataFrame(list(enumerate(chosen)), f"cluster_id INT, {id_col} {kind}")
    return distinct.join(F.broadcast(seeds), id_col).select("cluster_id", id_col, "items")


def seed_spread_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all playlists from ten well-spread ones; ``seed_of`` names the cluster that a playlist started."""
    sets = playlists.read_playlist_sets(spark, root)
    seeds = spread_centroids(sets, playlists.ID, playlists.K, playlists.SEED)
    fit = fit_clusters(sets, playlists.ID, k=playlists.K, max_iter=playlists.MAX_ITER, threshold=playlists.THRESHOLD, init=seeds.select("cluster_id", "items"))
    started = seeds.select(playlists.ID, F.col("cluster_id").alias("seed_of"))
    rows = playlists.fit_rows(fit).join(F.broadcast(started), playlists.ID, "left")
    return rows.select(playlists.ID, "seed_of", "cluster_id", "similarity", "iterations", "stop_reason")
