"""Jobs over the saved-playlists table: reading set lines, seeding, fitting, reporting.

Each public function takes a SparkSession and the folder holding the input
tables and returns a DataFrame; jobs that also write take their output folder
from the session's shared checkpoint folder unless one is given.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setfold.functions.hashing import sample_keep
from setfold.operators.cluster import (
    approx_assign_clusters,
    assign_clusters,
    cluster_members,
    centroid_convergence,
    filter_clustered,
    init_centroids,
    member_item_counts,
    score_centroids,
    update_centroids,
    complete_clusters,
)
from setfold.operators.report import cluster_report as render_report
from setfold.operators.report import cluster_sizes, label_centroids, report_lines, run_summary, write_report
from setfold.operators.pairs import approx_similar_pairs, similar_pairs
from setfold.operators.sets import frequent_items, item_counts, jaccard_pairs, max_item_count
from setfold.plans.fit import RUN, ClusterFit, RunSpec, fit_clusters, fit_history, fit_runs, new_state_dir
from setfold.plans.sql_parts import PLAYLIST_SETS_CTE, assign_cte, fit_ctes, seeds_cte, set_sql, sizes_sql, update_cte
from setfold.sources.set_files import read_sets
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder, read_table, stream_table, utc_micros

ID = "playlist_id"
K = 10
SEED = 42
THRESHOLD = 0.65
MAX_ITER = 50
SAMPLE_FRACTION = 0.1
# Playlists saved before this instant are "old" for the warm-started refit.
WARM_START_CUTOFF = "2026-03-01 00:00:00"


def playlist_table(spark: SparkSession, root: str, columns=(ID, "line")) -> DataFrame:
    return read_table(spark, root, "playlists", list(columns))


def read_playlist_sets(spark: SparkSession, root: str) -> DataFrame:
    """One distinct, sorted set of items per playlist line: ``(playlist_id, items)``."""
    return read_sets(playlist_table(spark, root), ID)


def sample_playlists(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> DataFrame:
    """The repeatable Bernoulli sample of playlist sets; a filter on a hash of the id."""
    return read_playlist_sets(spark, root).filter(sample_keep(ID, fraction, seed))


def seed_playlist_centroids(spark: SparkSession, root: str, k: int = K, seed: int = SEED) -> DataFrame:
    """The k starting centroids: ``(cluster_id, playlist_id, items)``."""
    return init_centroids(read_playlist_sets(spark, root), ID, k, seed)


def _seeds(spark, root):
    sets = read_playlist_sets(spark, root)
    return sets, init_centroids(sets, ID, K, SEED).select("cluster_id", "items")


def score_playlists_against_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Every playlist against each seed centroid, zeros included."""
    sets, seeds = _seeds(spark, root)
    return score_centroids(sets, seeds, ID, K)


def _seed_assignments(spark, root, keep_items=False):
    sets, seeds = _seeds(spark, root)
    return assign_clusters(sets, seeds, ID, keep_items=keep_items), seeds


def assign_playlists_to_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's most similar seed centroid, or none: ``(playlist_id, cluster_id, similarity)``."""
    return _seed_assignments(spark, root)[0]


def clustered_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlists that overlap some seed centroid, with their cluster and items."""
    assigned, _ = _seed_assignments(spark, root, keep_items=True)
    return filter_clustered(assigned)


def seed_cluster_members(spark: SparkSession, root: str, cluster_id: int = 0) -> DataFrame:
    """The members of one seed cluster as a data set: ``(cluster_id, playlist_id, items)``."""
    assigned, _ = _seed_assignments(spark, root, keep_items=True)
    return cluster_members(assigned, cluster_id).select("cluster_id", ID, "items")


def seed_cluster_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per seed cluster, the member playlists containing each item: ``(cluster_id, item, n)``."""
    assigned, _ = _seed_assignments(spark, root, keep_items=True)
    return member_item_counts(assigned)


def seed_cluster_top_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per seed cluster: the top item count and the member count, all k clusters."""
    assigned, _ = _seed_assignments(spark, root, keep_items=True)
    tops = max_item_count(member_item_counts(assigned), ["cluster_id"])
    members = filter_clustered(assigned).groupBy("cluster_id").agg(F.count("*").alias("members"))
    per_cluster = tops.join(members, on="cluster_id", how="full")
    zero = F.lit(0).cast("bigint")
    return complete_clusters(per_cluster, K, {"max_n": zero, "members": zero})


def seed_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size and truncated percentage of each seed cluster after one assignment."""
    assigned, _ = _seed_assignments(spark, root)
    return cluster_sizes(assigned, K)


def first_round_centroids(spark: SparkSession, root: str) -> DataFrame:
    """The centroids after one assignment round from the seeds: ``(cluster_id, items)``."""
    assigned, _ = _seed_assignments(spark, root, keep_items=True)
    return update_centroids(assigned, K, THRESHOLD)


def first_round_convergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the first round moved the centroids, as the stopping test sees it."""
    assigned, seeds = _seed_assignments(spark, root, keep_items=True)
    return centroid_convergence(seeds, update_centroids(assigned, K, THRESHOLD))


def playlist_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many playlists contain each item: ``(item, n)``."""
    return item_counts(read_playlist_sets(spark, root))


def playlist_top_item_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of playlists holding the most common item: ``(max_n)``."""
    return max_item_count(item_counts(read_playlist_sets(spark, root)))


def playlist_average_set(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Items held by at least ``threshold`` times as many playlists as the top item: ``(item, n)``."""
    return frequent_items(item_counts(read_playlist_sets(spark, root)), threshold=threshold)


def predecessor_ids(ids: DataFrame, id_col: str, other_col: str = "other_id", n_buckets: int | None = None) -> DataFrame:
    """Each id paired with the largest smaller id, without a global single-partition window.

    Ids are cut into ``n_buckets`` ranges at approximate quantiles (one pass
    over the id column), so every range holds about the same number of rows
    however sparse or clustered the ids are. A window per range finds the
    predecessor inside it; the first id of a range takes the largest id of
    the nearest earlier non-empty range, from a table with one row per range.
    Equal ids share a range and pair with each other; null ids get no pair.
    """
    spark = ids.sparkSession
    n = n_buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    b = ids.select(id_col).filter(F.col(id_col).isNotNull())
    bounds = sorted(set(b.approxQuantile(id_col, [i / n for i in range(1, n)], 1.0 / (4 * n)))) if n > 1 else []
    if bounds:
        bucketizer = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="_key", outputCol="_bucket")
        b = bucketizer.transform(b.withColumn("_key", F.col(id_col).cast("double"))).drop("_key")
    else:
        b = b.withColumn("_bucket", F.lit(0.0))
    inner = b.withColumn(other_col, F.lag(id_col).over(Window.partitionBy("_bucket").orderBy(id_col)))
    tops = b.groupBy("_bucket").agg(F.max(id_col).alias("_top"))
    # One row per range: the global window and the broadcast are bounded by n.
    prev_top = tops.select("_bucket", F.lag("_top").over(Window.orderBy("_bucket")).alias("_prev_top"))
    return inner.join(F.broadcast(prev_top), on="_bucket", how="left").select(
        id_col, F.coalesce(F.col(other_col), F.col("_prev_top")).alias(other_col)
    ).filter(F.col(other_col).isNotNull())


def playlist_pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard similarity of each playlist with the playlist whose id comes just before it."""
    sets = read_playlist_sets(spark, root)
    pairs = predecessor_ids(sets, ID)
    left = sets.join(pairs, on=ID)
    right = sets.select(F.col(ID).alias("other_id"), F.col("items").alias("_other_items"))
    scored = jaccard_pairs(left.join(right, on="other_id"), "items", "_other_items")
    return scored.select(ID, "other_id", F.col("n_common").cast("int"), F.col("n_total").cast("int"), "similarity")


def playlist_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines saved by two or more playlists, byte for byte, with their ids and first save time."""
    table = playlist_table(spark, root, (ID, "line", "created_at"))
    return (
        table.groupBy("line")
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list(ID)).alias("playlist_ids"),
            F.min("created_at").alias("first_created"),
        )
        .filter(F.col("n") >= 2)
    )


# ---------------------------------------------------------------- full fits


def fit_playlists(spark: SparkSession, root: str, stop_on_empty: bool = True, **kw) -> ClusterFit:
    return fit_clusters(
        read_playlist_sets(spark, root), ID, k=K, max_iter=MAX_ITER, threshold=THRESHOLD, seed=SEED, stop_on_empty=stop_on_empty, **kw
    )


def fit_rows(fit: ClusterFit, id_col: str = ID, run: int = 0) -> DataFrame:
    """``(id, cluster_id, similarity, iterations, stop_reason)`` of one run."""
    res = fit.runs[run]
    return fit.assignments.filter(F.col(RUN) == run).select(
        id_col,
        "cluster_id",
        "similarity",
        F.lit(res.iterations).alias("iterations"),
        F.lit(res.stop_reason).cast("string").alias("stop_reason"),
    )


def fit_playlist_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all playlists into ten groups; one row per playlist with its final cluster."""
    return fit_rows(fit_playlists(spark, root))


def fit_playlist_clusters_full(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`fit_playlist_clusters`, but an empty centroid does not stop the run."""
    return fit_rows(fit_playlists(spark, root, stop_on_empty=False))


def fit_centroids(fit: ClusterFit, run: int = 0) -> DataFrame:
    return fit.centroids.filter(F.col(RUN) == run).select("cluster_id", "items")


def fit_playlist_centroids(spark: SparkSession, root: str) -> DataFrame:
    """The ten centroids the full run returns (the final round's output)."""
    return fit_centroids(fit_playlists(spark, root))


def playlist_fit_history(spark: SparkSession, root: str) -> DataFrame:
    """Per round and cluster of the full playlist run: members, centroid sizes
    before and after the update, and how similar the two centroids are."""
    state_dir = new_state_dir(spark, "playlist-fit")
    return fit_history(fit_playlists(spark, root, state_dir=state_dir), state_dir)


def fit_summary(fit: ClusterFit, run: int = 0) -> DataFrame:
    res = fit.runs[run]
    return run_summary(fit.assignments.filter(F.col(RUN) == run), res.k, res.iterations, res.stop_reason)


def fit_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: data size, k, rounds, unclustered count and the stop reason."""
    return fit_summary(fit_playlists(spark, root))


def fit_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's size and truncated percentage in the final assignment."""
    fit = fit_playlists(spark, root)
    return cluster_sizes(fit.assignments, K)


def centroid_labels(spark: SparkSession, root: str) -> DataFrame:
    """A readable label per fitted cluster, such as ``3: {a, b}``."""
    return label_centroids(fit_centroids(fit_playlists(spark, root)))


def fit_report(fit: ClusterFit, run: int = 0) -> DataFrame:
    res = fit.runs[run]
    assignments = fit.assignments.filter(F.col(RUN) == run)
    return render_report(
        fit_summary(fit, run), cluster_sizes(assignments, res.k), label_centroids(fit_centroids(fit, run)), res.k
    )


def save_fit(fit: ClusterFit, out_dir: str, id_col: str, run: int = 0) -> None:
    """Save one run in the store ``out_dir``: tables ``assignments``, ``centroids`` and ``summary``, and the text ``report``.

    The run replaces the previous one in a single step, so readers never see parts of both.
    """
    store = TableStore(fit.assignments.sparkSession, out_dir)
    fit.keep_assignments()
    tables = {"assignments": fit_rows(fit, id_col, run), "centroids": fit_centroids(fit, run), "summary": fit_summary(fit, run)}
    store.commit(replace=tables, texts={"report": report_lines(fit_report(fit, run))})


def cluster_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The text report of the full run, line by line; also written as a text file."""
    fit = fit_playlists(spark, root)
    fit.keep_assignments()
    report = fit_report(fit)
    write_report(report, out_dir or new_output_folder(spark, "cluster-report"))
    return report


def cluster_playlists(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The clustering job: sample 10% of the playlists, fit ten clusters, save everything."""
    sample = sample_playlists(spark, root)
    fit = fit_clusters(sample, ID, k=K, max_iter=MAX_ITER, threshold=THRESHOLD, seed=SEED)
    save_fit(fit, out_dir or new_output_folder(spark, "cluster-playlists"), ID)
    return fit_rows(fit)


def fresh_assignments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    fit = fit_playlists(spark, root)
    centroids = fit_centroids(fit)
    sets = read_playlist_sets(spark, root)
    return assign_clusters(sets, centroids, ID), centroids


def fresh_playlist_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Every playlist assigned to the final centroids, so labels agree with them."""
    return fresh_assignments(spark, root)[0]


def fit_cluster_cohesion(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: member count and mean and minimum similarity to the final centroid."""
    assigned, _ = fresh_assignments(spark, root)
    stats = filter_clustered(assigned).groupBy("cluster_id").agg(
        F.count("*").alias("n_members"),
        F.avg("similarity").alias("mean_similarity"),
        F.min("similarity").alias("min_similarity"),
    )
    return complete_clusters(stats, K, {"n_members": F.lit(0).cast("bigint")})


def centroid_pairs(centroids: DataFrame, k: int) -> DataFrame:
    """Jaccard of every pair of centroids ``a < b``; pairs come from ``sequence``, not a cross join."""
    left = centroids.select(
        F.col("cluster_id").alias("cluster_a"),
        F.col("items").alias("_a"),
        F.explode(F.sequence(F.col("cluster_id") + 1, F.lit(k - 1))).alias("cluster_b"),
    ).filter(F.col("cluster_b") > F.col("cluster_a"))
    right = centroids.select(F.col("cluster_id").alias("cluster_b"), F.col("items").alias("_b"))
    scored = jaccard_pairs(left.join(right, on="cluster_b"), "_a", "_b")
    return scored.select(
        F.col("cluster_a").cast("int"),
        F.col("cluster_b").cast("int"),
        F.col("n_common").cast("int"),
        F.col("n_total").cast("int"),
        "similarity",
    )


def centroid_pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    """How much the fitted centroids overlap, for each of the 45 pairs."""
    return centroid_pairs(fit_centroids(fit_playlists(spark, root)), K)


def _runs_table(fit: ClusterFit, key_name: str, keys: dict[int, int]) -> DataFrame:
    """Per run: iterations, stop reason, unclustered, total similarity, empty centroids."""
    spark = fit.assignments.sparkSession
    meta = spark.createDataFrame(
        [
            (run, keys[run], res.iterations, res.stop_reason, res.n_empty)
            for run, res in fit.runs.items()
        ],
        f"run INT, {key_name} INT, iterations INT, stop_reason STRING, n_empty INT",
    )
    per_run = fit.assignments.groupBy(RUN).agg(
        F.count_if(F.col("cluster_id").isNull()).alias("unclustered"),
        F.sum("similarity").alias("total_similarity"),
    )
    return F.broadcast(meta).join(per_run, on=RUN, how="left")


def fit_k_sweep(spark: SparkSession, root: str, ks=(2, 4, 6, 8, 10, 12, 16, 20)) -> DataFrame:
    """One fit per k, all in the same jobs, to help choose k."""
    sets = read_playlist_sets(spark, root)
    fit = fit_runs(sets, ID, [RunSpec(k, k, SEED) for k in ks], threshold=THRESHOLD, max_iter=MAX_ITER)
    table = _runs_table(fit, "k", {k: k for k in ks})
    return table.select(
        "k", "iterations", "stop_reason", "unclustered", F.coalesce("total_similarity", F.lit(0.0)).alias("total_similarity"), "n_empty"
    )


def fit_seed_restarts(spark: SparkSession, root: str, seeds=(1, 2, 3, 4, 5)) -> DataFrame:
    """Five fits from different seeds; the one with the highest total similarity is chosen."""
    sets = read_playlist_sets(spark, root)
    fit = fit_runs(sets, ID, [RunSpec(s, K, s) for s in seeds], threshold=THRESHOLD, max_iter=MAX_ITER)
    table = _runs_table(fit, "seed", {s: s for s in seeds}).withColumn(
        "total_similarity", F.coalesce("total_similarity", F.lit(0.0))
    )
    # Runs that reach the same clusters may differ in the last digits of the sum.
    best = Window.orderBy(F.round("total_similarity", 9).desc(), F.col("seed").asc())
    return table.select(
        "seed",
        "iterations",
        "stop_reason",
        "unclustered",
        "total_similarity",
        (F.row_number().over(best) == 1).alias("chosen"),
    )


def warm_start_playlist_fit(spark: SparkSession, root: str, cutoff: str = WARM_START_CUTOFF) -> DataFrame:
    """Fit the old playlists, then refit the new ones starting from those centroids."""
    table = playlist_table(spark, root, (ID, "line", "created_at"))
    before = F.unix_micros("created_at") < F.lit(utc_micros(cutoff))
    old = read_sets(table.filter(before), ID)
    new = read_sets(table.filter(~before), ID)
    first = fit_clusters(old, ID, k=K, max_iter=MAX_ITER, threshold=THRESHOLD, seed=SEED)
    start = fit_centroids(first)
    second = fit_clusters(new, ID, k=K, max_iter=MAX_ITER, threshold=THRESHOLD, init=start)
    return fit_rows(second)


def monthly_playlist_clusters(spark: SparkSession, root: str, min_size: int = K) -> DataFrame:
    """One independent fit per calendar month (UTC) with at least ``min_size`` playlists."""
    table = playlist_table(spark, root, (ID, "line", "created_at"))
    day = F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int")
    month = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), day), "yyyy-MM")
    sets = read_sets(table.withColumn("month", month), ID, keep=("month",))
    months = sets.groupBy("month").count().filter(F.col("count") >= min_size).select("month").orderBy("month").collect()
    ids = {row["month"]: i for i, row in enumerate(months)}
    if not ids:
        return sets.select("month", ID, F.lit(None).cast("int").alias("cluster_id"), F.lit(0.0).alias("similarity"),
                           F.lit(0).alias("iterations"), F.lit(None).cast("string").alias("stop_reason")).limit(0)
    run_map = F.create_map(*[x for m, i in ids.items() for x in (F.lit(m), F.lit(i))])
    runs = sets.withColumn("_run", F.element_at(run_map, F.col("month"))).filter(F.col("_run").isNotNull())
    fit = fit_runs(runs, ID, [RunSpec(i, K, SEED) for i in ids.values()], run_col="_run", threshold=THRESHOLD, max_iter=MAX_ITER)
    spark_meta = spark.createDataFrame(
        [(i, m, fit.runs[i].iterations, fit.runs[i].stop_reason) for m, i in ids.items()],
        "run INT, month STRING, iterations INT, stop_reason STRING",
    )
    return fit.assignments.join(F.broadcast(spark_meta), on=RUN).select(
        "month", ID, "cluster_id", "similarity", "iterations", "stop_reason"
    )


def resume_playlist_fit(spark: SparkSession, root: str, pause_after: int = 3, state_dir: str | None = None) -> DataFrame:
    """Stop a fit after ``pause_after`` rounds, then resume it from the saved state."""
    state_dir = state_dir or new_state_dir(spark, "playlist-fit-state")
    fit_playlists(spark, root, state_dir=state_dir, stop_after=pause_after)
    resumed = fit_playlists(spark, root, state_dir=state_dir)
    return fit_rows(resumed)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant restates what the query of the same name returns, over the
# input tables registered as views; tests compare the Spark result with it.

_SETS = PLAYLIST_SETS_CTE
_SEEDS = seeds_cte("sets", K, SEED)
_SEED_ASSIGN = assign_cte("a1", "sets", "seeds")

READ_PLAYLIST_SETS_SQL = f"WITH {_SETS} SELECT id AS playlist_id, items FROM sets"

SAMPLE_PLAYLISTS_SQL = (
    f"WITH {_SETS} SELECT id AS playlist_id, items FROM sets "
    "WHERE ('0x' || substr(md5('sample:42:' || id::VARCHAR), 1, 8))::UBIGINT::DOUBLE < 0.1 * 4294967296.0"
)

SEED_PLAYLIST_CENTROIDS_SQL = f"WITH {_SETS}, {_SEEDS} SELECT cluster_id, id AS playlist_id, items FROM seeds"

SCORE_PLAYLISTS_AGAINST_SEEDS_SQL = (
    f"WITH {_SETS}, {_SEEDS}, g AS (SELECT s.id, c.cluster_id, len(list_intersect(s.items, c.items)) AS n_common, "
    "len(list_distinct(list_concat(s.items, c.items))) AS n_total FROM sets s CROSS JOIN seeds c) "
    "SELECT id AS playlist_id, cluster_id, n_common::INTEGER AS n_common, n_total::INTEGER AS n_total, "
    "CASE WHEN n_total = 0 THEN NULL ELSE n_common::DOUBLE / n_total END AS similarity FROM g"
)

ASSIGN_PLAYLISTS_TO_SEEDS_SQL = (
    f"WITH {_SETS}, {_SEEDS}, {_SEED_ASSIGN} SELECT id AS playlist_id, cluster_id, similarity FROM a1"
)

CLUSTERED_PLAYLISTS_SQL = (
    f"WITH {_SETS}, {_SEEDS}, {_SEED_ASSIGN} "
    "SELECT id AS playlist_id, cluster_id, similarity, items FROM a1 WHERE cluster_id IS NOT NULL"
)

SEED_CLUSTER_MEMBERS_SQL = (
    f"WITH {_SETS}, {_SEEDS}, {_SEED_ASSIGN} SELECT cluster_id, id AS playlist_id, items FROM a1 WHERE cluster_id = 0"
)

SEED_CLUSTER_ITEM_COUNTS_SQL = (
    f"WITH {_SETS}, {_SEEDS}, {_SEED_ASSIGN} SELECT cluster_id, item, count(*) AS n FROM "
    "(SELECT cluster_id, unnest(items) AS item FROM a1 WHERE cluster_id IS NOT NULL) GROUP BY ALL"
)

SEED_CLUSTER_TOP_COUNTS_SQL = (
    f"WITH {_SETS}, {_SEEDS}, {_SEED_ASSIGN}, "
    "counts AS (SELECT cluster_id, item, count(*) AS n FROM (SELECT cluster_id, unnest(items) AS item FROM a1 "
    "WHERE cluster_id IS NOT NULL) GROUP BY ALL), "
    "tops AS (SELECT cluster_id, max(n) AS max_n FROM counts GROUP BY cluster_id), "
    "members AS (SELECT cluster_id, count(*) AS members FROM a1 WHERE cluster_id IS NOT NULL GROUP BY cluster_id) "
    "SELECT g.cluster_id::INTEGER AS cluster_id, coalesce(t.max_n, 0)::BIGINT AS max_n, coalesce(m.members, 0)::BIGINT AS members "
    "FROM range(10) g(cluster_id) LEFT JOIN tops t ON g.cluster_id = t.cluster_id LEFT JOIN members m ON g.cluster_id = m.cluster_id"
)

SEED_CLUSTER_SIZES_SQL = f"WITH {_SETS}, {_SEEDS}, {_SEED_ASSIGN} " + sizes_sql('a1', K)

FIRST_ROUND_CENTROIDS_SQL = (
    f"WITH {_SETS}, {_SEEDS}, {_SEED_ASSIGN}, {update_cte('c1', 'a1', K, THRESHOLD)} SELECT cluster_id, items FROM c1"
)

FIRST_ROUND_CONVERGENCE_SQL = (
    f"WITH {_SETS}, {_SEEDS}, {_SEED_ASSIGN}, {update_cte('c1', 'a1', K, THRESHOLD)}, "
    "p AS (SELECT o.items AS a, n.items AS b FROM seeds o JOIN c1 n USING (cluster_id)) "
    "SELECT coalesce(sum(CASE WHEN len(list_distinct(list_concat(a, b))) = 0 THEN NULL "
    "ELSE len(list_intersect(a, b))::DOUBLE / len(list_distinct(list_concat(a, b))) END), 0.0) AS similarity_sum, "
    "count(*) FILTER (WHERE a = b) AS n_unchanged, count(*) FILTER (WHERE len(a) = 0 AND len(b) = 0) AS n_both_empty FROM p"
)

_ITEM_COUNTS = "counts AS (SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM sets) GROUP BY item)"

PLAYLIST_ITEM_COUNTS_SQL = f"WITH {_SETS}, {_ITEM_COUNTS} SELECT item, n FROM counts"

PLAYLIST_TOP_ITEM_COUNT_SQL = f"WITH {_SETS}, {_ITEM_COUNTS} SELECT max(n) AS max_n FROM counts"

PLAYLIST_AVERAGE_SET_SQL = (
    f"WITH {_SETS}, {_ITEM_COUNTS} SELECT item, n FROM counts "
    "WHERE n::DOUBLE >= (SELECT max(n) FROM counts)::DOUBLE * 0.3::DOUBLE"
)

PLAYLIST_PAIR_SIMILARITY_SQL = (
    f"WITH {_SETS}, p AS (SELECT id, items, lag(id) OVER (ORDER BY id) AS other_id FROM sets), "
    "j AS (SELECT p.id, p.other_id, len(list_intersect(p.items, o.items)) AS c, "
    "len(list_distinct(list_concat(p.items, o.items))) AS t FROM p JOIN sets o ON o.id = p.other_id) "
    "SELECT id AS playlist_id, other_id, c::INTEGER AS n_common, t::INTEGER AS n_total, "
    "CASE WHEN t = 0 THEN NULL ELSE c::DOUBLE / t END AS similarity FROM j"
)

PLAYLIST_DUPLICATE_LINES_SQL = (
    "SELECT line, count(*) AS n, list_sort(list(playlist_id)) AS playlist_ids, min(created_at) AS first_created "
    "FROM playlists GROUP BY line HAVING count(*) >= 2"
)

_FIT = fit_ctes("sets", K, SEED, THRESHOLD, MAX_ITER, True)
_FIT_FULL = fit_ctes("sets", K, SEED, THRESHOLD, MAX_ITER, False)

FIT_PLAYLIST_CLUSTERS_SQL = (
    f"WITH {_SETS}, {_FIT} SELECT id AS playlist_id, cluster_id, similarity, iterations, stop_reason FROM final"
)

RESUME_PLAYLIST_FIT_SQL = FIT_PLAYLIST_CLUSTERS_SQL

FIT_PLAYLIST_CLUSTERS_FULL_SQL = (
    f"WITH {_SETS}, {_FIT_FULL} SELECT id AS playlist_id, cluster_id, similarity, iterations, stop_reason FROM final"
)

FIT_PLAYLIST_CENTROIDS_SQL = f"WITH {_SETS}, {_FIT} SELECT cluster_id, items FROM final_centroids"

FIT_RUN_SUMMARY_SQL = (
    f"WITH {_SETS}, {_FIT} SELECT count(*) AS data_count, 10 AS k, any_value(iterations) AS iterations, "
    "count(*) FILTER (WHERE cluster_id IS NULL) AS unclustered, any_value(stop_reason) AS stop_reason FROM final"
)

FIT_CLUSTER_SIZES_SQL = f"WITH {_SETS}, {_FIT} " + sizes_sql('final', K)

# One block per round r of the unrolled fit: c<r-1> in, c<r> out, a<r> assignment.
_HISTORY_ROUNDS = " UNION ALL ".join(
    f"SELECT {r} AS round, o.cluster_id, coalesce(s.size, 0) AS size, len(o.items) AS n_in, len(n.items) AS n_out, "
    f"len(list_intersect(o.items, n.items)) AS common FROM c{r - 1} o JOIN c{r} n ON o.cluster_id = n.cluster_id "
    f"LEFT JOIN (SELECT cluster_id, count(*) AS size FROM a{r} WHERE cluster_id IS NOT NULL GROUP BY cluster_id) s "
    f"ON s.cluster_id = o.cluster_id WHERE {r} <= (SELECT r FROM stop)"
    for r in range(1, MAX_ITER + 1)
)

PLAYLIST_FIT_HISTORY_SQL = (
    f"WITH {_SETS}, {_FIT}, hist AS ({_HISTORY_ROUNDS}) "
    "SELECT round::INTEGER AS round, cluster_id::INTEGER AS cluster_id, size::BIGINT AS size, "
    "n_in::INTEGER AS n_items_in, n_out::INTEGER AS n_items_out, "
    "CASE WHEN n_in + n_out - common = 0 THEN NULL ELSE common::DOUBLE / (n_in + n_out - common) END AS similarity FROM hist"
)

_LABELS = "labels AS (SELECT cluster_id, cluster_id::VARCHAR || ': {' || array_to_string(items, ', ') || '}' AS label FROM final_centroids)"

CENTROID_LABELS_SQL = f"WITH {_SETS}, {_FIT}, {_LABELS} SELECT cluster_id, label FROM labels"

CLUSTER_REPORT_SQL = (
    f"WITH {_SETS}, {_FIT}, {_LABELS}, "
    f"sizes AS ({sizes_sql('final', K)}), "
    "summary AS (SELECT count(*) AS n, any_value(iterations) AS it, count(*) FILTER (WHERE cluster_id IS NULL) AS u FROM final) "
    "SELECT 0 AS line_no, '' AS line UNION ALL SELECT 1, 'CLUSTERING RESULTS' "
    "UNION ALL SELECT 2, 'Dataset Size = ' || n FROM summary UNION ALL SELECT 3, 'K = 10' "
    "UNION ALL SELECT 4, 'Iterations = ' || it FROM summary UNION ALL SELECT 5, '    ' UNION ALL SELECT 6, 'Summary:' "
    "UNION ALL SELECT 7 + cluster_id, cluster_id || ': ' || size || '(' || pct || '%)' FROM sizes "
    "UNION ALL SELECT 17, 'Unclustered: ' || u FROM summary UNION ALL SELECT 18, '' UNION ALL SELECT 19, 'Centroids: ' "
    "UNION ALL SELECT 20 + cluster_id, label FROM labels"
)

_FRESH = assign_cte("fresh", "sets", "final_centroids")

FRESH_PLAYLIST_ASSIGNMENTS_SQL = (
    f"WITH {_SETS}, {_FIT}, {_FRESH} SELECT id AS playlist_id, cluster_id, similarity FROM fresh"
)

FIT_CLUSTER_COHESION_SQL = (
    f"WITH {_SETS}, {_FIT}, {_FRESH} SELECT g.cluster_id::INTEGER AS cluster_id, count(f.id) AS n_members, "
    "avg(f.similarity) AS mean_similarity, min(f.similarity) AS min_similarity "
    "FROM range(10) g(cluster_id) LEFT JOIN fresh f ON f.cluster_id = g.cluster_id GROUP BY g.cluster_id"
)

CENTROID_PAIR_SIMILARITY_SQL = (
    f"WITH {_SETS}, {_FIT}, p AS (SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, "
    "len(list_intersect(a.items, b.items)) AS c, len(list_distinct(list_concat(a.items, b.items))) AS t "
    "FROM final_centroids a JOIN final_centroids b ON a.cluster_id < b.cluster_id) "
    "SELECT cluster_a, cluster_b, c::INTEGER AS n_common, t::INTEGER AS n_total, "
    "CASE WHEN t = 0 THEN NULL ELSE c::DOUBLE / t END AS similarity FROM p"
)

CLUSTER_PLAYLISTS_SQL = (
    f"WITH all_sets AS (SELECT playlist_id AS id, {set_sql('line')} AS items FROM playlists), "
    "sets AS (SELECT * FROM all_sets WHERE ('0x' || substr(md5('sample:42:' || id::VARCHAR), 1, 8))::UBIGINT::DOUBLE "
    f"< 0.1 * 4294967296.0), {_FIT} SELECT id AS playlist_id, cluster_id, similarity, iterations, stop_reason FROM final"
)


# ---------------------------------------------------------------- similar pairs


def _pair_columns(pairs: DataFrame, a: str, b: str, counts: bool = True) -> DataFrame:
    cols = [F.col("id_a").alias(a), F.col("id_b").alias(b)]
    if counts:
        cols += [F.col("n_common").cast("int").alias("n_common"), F.col("n_total").cast("int").alias("n_total")]
    return pairs.select(*cols, "similarity")


def similar_playlist_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Every pair of playlists with Jaccard similarity >= 0.8, equal lines included."""
    return _pair_columns(similar_pairs(read_playlist_sets(spark, root), ID, threshold), "playlist_a", "playlist_b")


def approx_similar_playlist_pairs(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    """Near-duplicate playlist pairs by MinHash LSH, each with its exact similarity."""
    pairs = approx_similar_pairs(read_playlist_sets(spark, root), ID, threshold)
    return _pair_columns(pairs, "playlist_a", "playlist_b", counts=False)


SIMILAR_PLAYLIST_PAIRS_SQL = (
    f"WITH {_SETS}, p AS (SELECT a.id AS playlist_a, b.id AS playlist_b, len(list_intersect(a.items, b.items)) AS c, "
    "len(list_distinct(list_concat(a.items, b.items))) AS t FROM sets a JOIN sets b ON a.id < b.id) "
    "SELECT playlist_a, playlist_b, c::INTEGER AS n_common, t::INTEGER AS n_total, c::DOUBLE / t AS similarity "
    "FROM p WHERE t > 0 AND c::DOUBLE / t >= 0.8"
)


# ---------------------------------------------------------------- streaming


def stream_assign_playlists(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Fit first, then label playlists read as a stream against the fitted centroids."""
    from setfold.streaming import playlists as stream

    folder = folder or new_output_folder(spark, "playlist-labels")
    centroids = stream.fixed_centroids(spark, f"{folder}/centroids", lambda: fit_centroids(fit_playlists(spark, root)))
    arriving = stream_table(spark, root, "playlists", "playlist_id BIGINT, line STRING, created_at TIMESTAMP")
    query = stream.start_labelling(
        arriving, centroids, f"{folder}/labels", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return stream.current_labels(spark, f"{folder}/labels")


STREAM_ASSIGN_PLAYLISTS_SQL = FRESH_PLAYLIST_ASSIGNMENTS_SQL


def approx_assign_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Assign playlists to the fitted centroids through MinHash candidates instead of scoring every centroid."""
    centroids = fit_centroids(fit_playlists(spark, root))
    return approx_assign_clusters(read_playlist_sets(spark, root), centroids, ID)
