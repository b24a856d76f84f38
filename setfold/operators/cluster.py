"""Clustering operators over sets: seeding, scoring, assignment and centroid update.

Similarity is Jaccard. A set joins the centroid it is most similar to, ties to
the lowest cluster id, and joins none when it shares no item with any centroid
(so an empty set never joins). A centroid is the set of items whose member
count reaches ``threshold`` times the cluster's top item count.

Assignment is a relational plan, not a per-row loop: sets and centroids are
exploded into (id, item) rows, equi-joined on the item, and the overlap count
per (set, centroid) pair gives the similarity ``c / (n + m - c)``. Pairs with
no overlap never appear, which is exactly "no cluster". When the sets are
hash-partitioned on their id, the aggregation per pair, the pick of the best
centroid and the join back to the sets all stay inside the partition.

Every function accepts ``keys``: extra grouping columns (such as a run id) so
that several independent clusterings run in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setfold.functions.hashing import seeded_order_key
from setfold.functions.similarity import overlap_similarity, ratio

CENTROID_SCHEMA = "cluster_id INT, items ARRAY<STRING>"


def seed_order(sets: DataFrame, id_col: str, seed: int) -> DataFrame:
    """The sets with their seeded draw key ``_draw`` (md5 of '<seed>:<id>')."""
    return sets.withColumn("_draw", seeded_order_key(id_col, seed))


def init_centroids(sets: DataFrame, id_col: str, k: int = 10, seed: int = 42, items_col: str = "items") -> DataFrame:
    """The ``k`` starting centroids: the first ``k`` sets by md5('<seed>:<id>'), then id.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps its own
    best ``k`` rows before anything is shuffled. Rows, not distinct sets, are
    drawn, so equal sets may both become centroids. ``cluster_id`` is 0..k-1 in
    draw order. Raises ``ValueError`` when there are fewer than ``k`` sets.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    drawn = seed_order(sets.select(id_col, items_col), id_col, seed).orderBy("_draw", id_col).limit(k).collect()
    if len(drawn) < k:
        raise ValueError(f"cannot draw {k} centroids from {len(drawn)} sets")
    spark = sets.sparkSession
    schema = T.StructType(
        [
            T.StructField("cluster_id", T.IntegerType(), False),
            sets.schema[id_col],
            T.StructField("items", T.ArrayType(T.StringType()), True),
        ]
    )
    return spark.createDataFrame([(i, r[id_col], list(r[items_col])) for i, r in enumerate(drawn)], schema)


def centroids_frame(spark: SparkSession, centroids: Sequence[Sequence[str]], keys: dict | None = None) -> DataFrame:
    """A centroid table ``(*keys, cluster_id, items)`` from local lists, in index order."""
    keys = keys or {}
    fields = [T.StructField(name, T.IntegerType(), False) for name in keys]
    fields += [T.StructField("cluster_id", T.IntegerType(), False), T.StructField("items", T.ArrayType(T.StringType()), False)]
    rows = [(*keys.values(), i, sorted(set(c))) for i, c in enumerate(centroids)]
    return spark.createDataFrame(rows, T.StructType(fields))


def explode_sets(sets: DataFrame, id_col: str, keys: Sequence[str] = (), items_col: str = "items") -> DataFrame:
    """``(*keys, id, item, n)`` with ``n`` the set size; empty sets give no rows."""
    return sets.select(*keys, id_col, F.explode(items_col).alias("item"), F.size(items_col).alias("n"))


def explode_centroids(centroids: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, cluster_id, item, m)`` with ``m`` the centroid size."""
    return centroids.select(*keys, "cluster_id", F.explode("items").alias("item"), F.size("items").alias("m"))


def overlap_counts(
    points_x: DataFrame,
    centroids_x: DataFrame,
    id_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``(*keys, id, cluster_id, n, m, n_common)`` for every pair sharing at least one item.

    A key that only the centroids have splits the centroids alone: each set meets all of them.
    Spark chooses the join from the size of the centroid table.
    """
    shared = [key for key in keys if key in points_x.columns]
    return (
        points_x.join(centroids_x, on=[*shared, "item"])
        .groupBy(*keys, id_col, "cluster_id", "n", "m")
        .agg(F.count("*").alias("n_common"))
    )


def best_centroid(overlaps: DataFrame, id_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, id, cluster_id, similarity)``: highest similarity, ties to the lowest cluster id.

    A row-number window with a literal bound plans as a window group limit:
    each partition keeps one row per set before any sort-merge.
    """
    sim = overlap_similarity(F.col("n_common"), F.col("n"), F.col("m"))
    scored = overlaps.select(*keys, id_col, "cluster_id", sim.alias("similarity"))
    w = Window.partitionBy(*keys, id_col).orderBy(F.col("similarity").desc(), F.col("cluster_id").asc())
    return scored.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(
        *keys, id_col, F.col("cluster_id").cast("int").alias("cluster_id"), "similarity"
    )


def assign_clusters(
    sets: DataFrame,
    centroids: DataFrame,
    id_col: str,
    keys: Sequence[str] = (),
    items_col: str = "items",
    keep_items: bool = False,
) -> DataFrame:
    """Every set with its closest centroid: ``(*keys, id, cluster_id, similarity[, items])``.

    ``cluster_id`` is null and ``similarity`` 0 when the set overlaps no
    centroid. The sets are hash-partitioned on ``(*keys, id)`` once; the
    overlap aggregation, the best-centroid pick and the join back then need
    no further shuffle.
    """
    points = sets.select(*keys, id_col, F.col(items_col).alias("items")).repartition(id_col)
    best = best_centroid(
        overlap_counts(explode_sets(points, id_col, keys), explode_centroids(centroids, keys), id_col, keys),
        id_col,
        keys,
    )
    cols = [*keys, id_col, "cluster_id", F.coalesce("similarity", F.lit(0.0)).alias("similarity")]
    if keep_items:
        cols.append("items")
    return points.join(best, on=[*keys, id_col], how="left").select(*cols)


def score_centroids(
    sets: DataFrame,
    centroids: DataFrame,
    id_col: str,
    k: int,
    items_col: str = "items",
) -> DataFrame:
    """Every set against every centroid, zeros included: ``(id, cluster_id, n_common, n_total, similarity)``.

    The output has ``k`` rows per set by definition. The ``k`` rows are made
    with ``explode(sequence(0, k-1))`` on each set (no join), the overlaps come
    from the item join, and the centroid sizes from a ``k``-row broadcast table.
    """
    points = sets.select(id_col, F.col(items_col).alias("items")).repartition(id_col)
    overlaps = overlap_counts(explode_sets(points, id_col), explode_centroids(centroids), id_col).select(
        id_col, "cluster_id", "n_common"
    )
    sizes = F.broadcast(centroids.select("cluster_id", F.size("items").alias("m")))
    grid = points.select(id_col, F.size("items").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster_id"))
    scored = grid.join(overlaps, on=[id_col, "cluster_id"], how="left").join(sizes, on="cluster_id", how="left")
    common = F.coalesce("n_common", F.lit(0)).cast("int")
    total = (F.col("n") + F.coalesce("m", F.lit(0)) - common).cast("int")
    return scored.select(
        id_col,
        F.col("cluster_id").cast("int").alias("cluster_id"),
        common.alias("n_common"),
        total.alias("n_total"),
        ratio(common, total).alias("similarity"),
    )


def filter_clustered(assignments: DataFrame) -> DataFrame:
    """Drop sets that belong to no cluster."""
    return assignments.filter(F.col("cluster_id").isNotNull())


def cluster_members(assignments: DataFrame, cluster_id: int | None = None) -> DataFrame:
    """The members of one cluster, or of all of them, as a data set.

    This is a filter: members stay in the partitions they are in, however large their cluster is.
    """
    clustered = filter_clustered(assignments)
    if cluster_id is not None:
        return clustered.filter(F.col("cluster_id") == F.lit(int(cluster_id)))
    return clustered


def cluster_grid(spark: SparkSession, k: int) -> DataFrame:
    """``(cluster_id)`` for 0..k-1, the frame every per-cluster report is completed against."""
    return spark.range(k).select(F.col("id").cast("int").alias("cluster_id"))


def complete_clusters(per_cluster: DataFrame, k: int, defaults: dict) -> DataFrame:
    """Left-join a per-cluster table onto ids 0..k-1 and fill missing clusters with ``defaults``."""
    grid = cluster_grid(per_cluster.sparkSession, k)
    joined = grid.join(per_cluster, on="cluster_id", how="left")
    cols = []
    for name in per_cluster.columns:
        if name == "cluster_id":
            continue
        cols.append(F.coalesce(F.col(name), defaults[name]).alias(name) if name in defaults else F.col(name))
    return joined.select("cluster_id", *cols).orderBy("cluster_id")


def member_item_counts(assignments: DataFrame, keys: Sequence[str] = (), items_col: str = "items") -> DataFrame:
    """``(*keys, cluster_id, item, n)``: member sets per cluster holding each item."""
    members = filter_clustered(assignments)
    return (
        members.select(*keys, "cluster_id", F.explode(items_col).alias("item"))
        .groupBy(*keys, "cluster_id", "item")
        .agg(F.count("*").alias("n"))
    )


def centroid_items(counts: DataFrame, threshold: float = 0.65, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, cluster_id, item)``: items with ``n >= max_n * threshold`` in their cluster.

    The top counts are a grouped maximum, one row per cluster, joined back to the
    counts: no task needs all items of a cluster. Callers for whom the counts are
    dear to make persist them first.
    """
    groups = [*keys, "cluster_id"]
    top = counts.groupBy(*groups).agg((F.max("n").cast("double") * F.lit(float(threshold))).alias("_bar"))
    # One row per cluster of every run: bounded by k.
    return counts.join(F.broadcast(top), on=groups).filter(F.col("n").cast("double") >= F.col("_bar")).select(*groups, "item")


def update_centroids(assignments: DataFrame, k: int, threshold: float = 0.65, items_col: str = "items") -> DataFrame:
    """New centroids ``(cluster_id, items)`` for ids 0..k-1; a cluster without members gets ``[]``."""
    kept = centroid_items(member_item_counts(assignments, items_col=items_col), threshold)
    per_cluster = kept.groupBy("cluster_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return complete_clusters(per_cluster, k, {"items": F.array().cast("array<string>")})


def centroid_convergence(old: DataFrame, new: DataFrame) -> DataFrame:
    """How far centroids moved: ``(similarity_sum, n_unchanged, n_both_empty)``.

    Pairs old and new centroids by ``cluster_id``. The sum leaves out pairs of
    two empty centroids (their similarity is undefined); two empty centroids
    still count as unchanged.
    """
    o = old.select("cluster_id", F.col("items").alias("_old"))
    n = new.select("cluster_id", F.col("items").alias("_new"))
    pairs = o.join(n, on="cluster_id", how="full")
    old_items = F.coalesce("_old", F.array().cast("array<string>"))
    new_items = F.coalesce("_new", F.array().cast("array<string>"))
    common = F.size(F.array_intersect(old_items, new_items))
    total = F.size(F.array_union(old_items, new_items))
    both_empty = total == 0
    return pairs.agg(
        F.coalesce(F.sum(ratio(common, total)), F.lit(0.0)).alias("similarity_sum"),
        F.count_if(F.sort_array(old_items) == F.sort_array(new_items)).alias("n_unchanged"),
        F.count_if(both_empty).alias("n_both_empty"),
    )


def ranked_draws(sets: DataFrame, id_col: str, run_col: str, seeds: dict, ks: dict, items_col: str = "items") -> DataFrame:
    """Starting centroids for several runs at once: per run, its first ``k`` sets by its own seed.

    A row-number filter with a literal bound plans as a window group limit, so
    each partition keeps only the best rows per run before the shuffle.
    """
    seed_map = F.create_map(*[x for r, s in seeds.items() for x in (F.lit(r), F.lit(str(s)))])
    k_map = F.create_map(*[x for r, k in ks.items() for x in (F.lit(r), F.lit(int(k)))])
    keyed = sets.select(run_col, id_col, items_col).withColumn("_draw", seeded_order_key(id_col, F.element_at(seed_map, F.col(run_col))))
    w = Window.partitionBy(run_col).orderBy("_draw", id_col)
    ranked = keyed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= max(ks.values()))
    return ranked.filter(F.col("_rank") <= F.element_at(k_map, F.col(run_col))).select(
        run_col, (F.col("_rank") - 1).cast("int").alias("cluster_id"), id_col, items_col
    )


def minhash_signatures(sets: DataFrame, id_col: str, bands: int, rows: int, seed: int = 42, items_col: str = "items") -> DataFrame:
    """``(id, band, sig)``: MinHash band signatures of each non-empty set."""
    n_hash = bands * rows
    exploded = sets.select(id_col, F.explode(items_col).alias("_item"))
    hashes = exploded.select(id_col, *[F.xxhash64(F.lit(seed + i), "_item").alias(f"_h{i}") for i in range(n_hash)])
    mins = hashes.groupBy(id_col).agg(*[F.min(f"_h{i}").alias(f"_h{i}") for i in range(n_hash)])
    per_band = [
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"_h{b * rows + r}") for r in range(rows)]).alias("sig"))
        for b in range(bands)
    ]
    return mins.select(id_col, F.explode(F.array(*per_band)).alias("_s")).select(id_col, "_s.band", "_s.sig")


def approx_assign_clusters(
    sets: DataFrame, centroids: DataFrame, id_col: str, bands: int = 64, rows: int = 1, seed: int = 42
) -> DataFrame:
    """Assign each set among the centroids that share a MinHash band signature with it.

    For very many centroids this scores a set only against hashed candidates
    instead of every centroid sharing an item. The chosen candidate's
    similarity is exact; a set whose best centroid is not a candidate may get
    a worse one or none (similarity 0).
    """
    set_sigs = minhash_signatures(sets, id_col, bands, rows, seed)
    cent_sigs = minhash_signatures(centroids.filter(F.size("items") > 0), "cluster_id", bands, rows, seed)
    pairs = set_sigs.join(cent_sigs, on=["band", "sig"]).select(id_col, "cluster_id").distinct()
    a = sets.select(id_col, F.col("items").alias("_a"))
    c = centroids.select("cluster_id", F.col("items").alias("_c"))
    scored = pairs.join(a, on=id_col).join(c, on="cluster_id").select(
        id_col, "cluster_id", ratio(F.size(F.array_intersect("_a", "_c")), F.size(F.array_union("_a", "_c"))).alias("similarity")
    ).filter(F.col("similarity") > 0)
    w = Window.partitionBy(id_col).orderBy(F.col("similarity").desc(), F.col("cluster_id"))
    best = scored.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    return sets.select(id_col).join(best, on=id_col, how="left").select(
        id_col, F.col("cluster_id").cast("int"), F.coalesce("similarity", F.lit(0.0)).alias("similarity")
    )
