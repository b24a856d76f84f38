"""Set k-means: alternate assignment and centroid update until the centroids settle.

One call fits one or many independent runs (different k, seeds, subsets or
starting centroids) in the same Spark jobs: every table carries a ``run`` key,
so a k sweep or a per-month fit costs one job per round, not one per run.

Per round, on sets that are hash-partitioned by id and persisted:

1. explode the sets and join them on the item to the centroid items, a table
   read from the shared folder, which Spark broadcasts if it is small;
2. count the overlap per (set, centroid), keep the best centroid per set;
3. join the members back to their items, count items per (run, cluster)
   with map-side partial aggregation, keep items at ``threshold`` of the top;
4. write the new centroids to the shared folder, where the next round reads
   them; only sizes and overlaps per cluster come to the driver.

The item counts are shuffled, and the top count of each cluster. The loop ends for a run after round
``r`` on the first of: a centroid empty before and after the round
(``empty_cluster``, unless ``stop_on_empty=False``), all centroids unchanged
(``converged``), ``r`` reaching ``max_iter`` (``max_iter``; a cap below 1
still runs one round). The returned assignment is the last round's, made
against that round's input centroids; the returned centroids are its output,
so the two agree only on convergence.

The centroids that every round ends with are saved in ``state_dir`` (round 0:
those the run starts from), and a later call with the same ``state_dir``
resumes where the last one ended.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.functions.similarity import overlap_similarity
from setfold.functions.text import item_set
from setfold.operators.cluster import (
    best_centroid,
    centroid_items,
    explode_sets,
    overlap_counts,
    ranked_draws,
)
from setfold.sources.tables import SharedFiles, shared_folder

RUN = "run"
STATE_SCHEMA = "run INT, cluster_id INT, item STRING, m INT"


@dataclass
class RunSpec:
    """One clustering run: ``k`` clusters seeded by ``seed`` unless ``init`` gives the start,
    as item lists or as a table ``(cluster_id, items)``."""

    run: int
    k: int = 10
    seed: int = 42
    init: list[list[str]] | DataFrame | None = None


@dataclass
class RunResult:
    run: int
    k: int
    iterations: int
    stop_reason: str | None
    n_empty: int = 0


@dataclass
class ClusterFit:
    """The outcome of :func:`fit_runs`.

    ``assignments`` has one row per input set: ``(run, id, cluster_id, similarity, items)``;
    ``centroids`` one row per run and cluster: ``(run, cluster_id, items)``.
    """

    runs: dict[int, RunResult]
    assignments: DataFrame
    centroids: DataFrame
    points: DataFrame
    id_col: str
    finished: bool = True
    _cached: list = field(default_factory=list)

    def summary(self) -> DataFrame:
        """``(run, k, iterations, stop_reason, data_count, unclustered)`` per run."""
        spark = self.assignments.sparkSession
        meta = spark.createDataFrame(
            [(r.run, r.k, r.iterations, r.stop_reason) for r in self.runs.values()],
            "run INT, k INT, iterations INT, stop_reason STRING",
        )
        counts = self.assignments.groupBy(RUN).agg(
            F.count("*").alias("data_count"),
            F.count_if(F.col("cluster_id").isNull()).alias("unclustered"),
        )
        return F.broadcast(meta).join(counts, on=RUN, how="left").select(
            RUN,
            "k",
            "iterations",
            "stop_reason",
            F.coalesce("data_count", F.lit(0)).alias("data_count"),
            F.coalesce("unclustered", F.lit(0)).alias("unclustered"),
        )

    def keep_assignments(self) -> None:
        """Persist the assignments for callers that read them more than once."""
        self._cached.append(self.assignments.persist(StorageLevel.MEMORY_AND_DISK))

    def release(self) -> None:
        """Unpersist what the fit cached."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def _decide(stats: list[tuple[int, int, int]], r: int, max_iter: int, stop_on_empty: bool) -> str | None:
    """Why a run ends after round ``r``, from (old size, new size, common items) per cluster."""
    if stop_on_empty and any(o == 0 and n == 0 for o, n, _ in stats):
        return "empty_cluster"
    if all(o == n == c for o, n, c in stats):
        return "converged"
    if r >= max_iter:
        return "max_iter"
    return None


def _split_keys(points: DataFrame) -> list[str]:
    """``[run]`` when every run has its own sets, empty when all runs read the same ones."""
    return [RUN] if RUN in points.columns else []


def _item_counts(points: DataFrame, centroids: DataFrame, id_col: str) -> DataFrame:
    """``(run, cluster_id, item, n)``: members of each cluster holding each item, after one assignment.

    The points are hash-partitioned by id, and by run where they have one; joins
    and groupings keep to that partitioning, so only the counts shuffle.
    """
    keys = _split_keys(points)
    px = explode_sets(points, id_col, keys)
    best = best_centroid(overlap_counts(px, centroids, id_col, [RUN]), id_col, [RUN])
    # Both sides are partitioned on (*keys, id): a hash join per partition, never a broadcast of the sets.
    # Sets are joined whole and taken apart afterwards, so the join has a row per set, not one per item.
    members = points.join(best.select(RUN, id_col, "cluster_id").hint("shuffle_hash"), on=[*keys, id_col])
    members = members.select(RUN, "cluster_id", F.explode("items").alias("item"))
    return members.groupBy(RUN, "cluster_id", "item").agg(F.count("*").alias("n"))


def _with_size(items: DataFrame) -> DataFrame:
    """Centroid items ``(run, cluster_id, item)``, each with its centroid's size ``m``."""
    sizes = items.groupBy(RUN, "cluster_id").agg(F.count("*").cast("int").alias("m"))
    return items.join(sizes, on=[RUN, "cluster_id"]).select(RUN, "cluster_id", "item", "m")


def _saved_centroids(spark: SparkSession, state_dir: str, r: int) -> DataFrame:
    """``(run, cluster_id, item, m)`` that round ``r`` ended with."""
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/centroids/round={r}")


def _compare(spark: SparkSession, state_dir: str, r: int, ks: dict[int, int]) -> dict[int, list[tuple[int, int, int]]]:
    """Per run and cluster of round ``r``: (old size, new size, common items)."""
    old = _saved_centroids(spark, state_dir, r - 1).select(RUN, "cluster_id", "item", F.lit(1).alias("side"))
    both = old.unionByName(_saved_centroids(spark, state_dir, r).select(RUN, "cluster_id", "item", F.lit(2).alias("side")))
    per_item = both.groupBy(RUN, "cluster_id", "item").agg(F.sum("side").alias("side"))
    stats = per_item.groupBy(RUN, "cluster_id", "side").agg(F.count("*").alias("n"))
    counts = {(s[RUN], s["cluster_id"], s["side"]): s["n"] for s in stats.collect()}
    out = {}
    for run, k in ks.items():
        parts = [[counts.get((run, cluster, side), 0) for side in (1, 2, 3)] for cluster in range(k)]
        out[run] = [(gone + kept, come + kept, kept) for gone, come, kept in parts]
    return out


def _load_state(spark: SparkSession, state_dir: str) -> dict[int, dict] | None:
    """The last completed round of every run, or None before the first one.

    A round counts once its metadata is there, which is written last.
    """
    files = SharedFiles(spark, f"{state_dir}/meta")
    # Every run keeps its own last round: a finished run is not saved again.
    latest = {m["run"]: m for name in sorted(files.names(), key=int) for m in json.loads(files.read(name))}
    return latest or None


def prepare_points(
    sets: DataFrame, id_col: str, run_col: str | None = None, items_col: str = "items", reliable: bool = False
) -> DataFrame:
    """``([run,] id, items, n)``, items normalised, hash-partitioned by the keys that
    every round joins and groups on: ``(run, id)`` with a ``run_col``, else the id.

    With ``reliable`` and a checkpoint folder set, the normalised sets are first
    written as a checkpoint in the shared folder: that cuts the lineage back to
    the raw inputs, so a lost executor costs a re-read, not a re-run of the
    preparation. The hash partitioning is applied after it, where Spark can
    see it.
    """
    run = [F.col(run_col).cast("int").alias(RUN)] if run_col else []
    pts = sets.select(*run, F.col(id_col), item_set(F.col(items_col)).alias("items"))
    pts = pts.withColumn("n", F.size("items"))
    if reliable and sets.sparkSession.sparkContext.getCheckpointDir():
        pts = pts.checkpoint(eager=True)
    return pts.repartition(RUN, id_col) if run_col else pts.repartition(id_col)


def _starting_items(points: DataFrame, id_col: str, specs: list[RunSpec]) -> DataFrame:
    """``(run, cluster_id, item)`` that the runs start from: given centroids or the first sets by seeded hash."""
    spark = points.sparkSession
    parts = []
    to_draw = [s for s in specs if s.init is None]
    for s in specs:
        if s.init is None:
            continue
        given = s.init
        if isinstance(given, list):
            if len(given) != s.k:
                raise ValueError(f"run {s.run}: {len(given)} starting centroids for k={s.k}")
            given = spark.createDataFrame(list(enumerate(given)), "cluster_id INT, items ARRAY<STRING>")
        items = given.select(F.lit(s.run).alias(RUN), "cluster_id", F.explode(item_set(F.col("items"))).alias("item"))
        parts.append(items)
    if to_draw:
        split = RUN in points.columns
        got = {r[RUN]: r["count"] for r in points.groupBy(RUN).count().collect()} if split else dict.fromkeys([s.run for s in to_draw], points.count())
        for s in to_draw:
            if got.get(s.run, 0) < s.k:
                raise ValueError(f"run {s.run}: cannot draw {s.k} centroids from {got.get(s.run, 0)} sets")
        if not split:
            points = points.withColumn(RUN, F.explode(F.array(*[F.lit(s.run) for s in to_draw])))
        draws = ranked_draws(points, id_col, RUN, {s.run: s.seed for s in to_draw}, {s.run: s.k for s in to_draw})
        parts.append(draws.select(RUN, "cluster_id", F.explode("items").alias("item")))
    return reduce(DataFrame.unionByName, parts)


def fit_runs(
    sets: DataFrame,
    id_col: str,
    specs: Sequence[RunSpec],
    run_col: str | None = None,
    items_col: str = "items",
    threshold: float = 0.65,
    max_iter: int = 50,
    stop_on_empty: bool = True,
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> ClusterFit:
    """Fit one clustering per spec over the sets whose ``run_col`` equals its ``run``.

    Without ``run_col`` every run clusters all sets, of which one copy is kept.
    ``stop_after`` ends this call after that many rounds, leaving unfinished
    runs saved in ``state_dir`` for a later call to resume.
    """
    spark = sets.sparkSession
    specs = list(specs)
    ks = {s.run: s.k for s in specs}
    if any(k < 1 for k in ks.values()):
        raise ValueError("k must be at least 1")
    points = prepare_points(sets, id_col, run_col, items_col, reliable=True).persist(StorageLevel.MEMORY_AND_DISK)

    latest = _load_state(spark, state_dir) if state_dir else None
    state_dir = state_dir or new_state_dir(spark)
    if latest is not None:
        results = {run: RunResult(**m) for run, m in latest.items()}
        r = max(m["iterations"] for m in latest.values())
    else:
        results = {s.run: RunResult(s.run, s.k, 0, None) for s in specs}
        r = 0
        start = _with_size(_starting_items(points, id_col, specs))
        start.write.mode("overwrite").parquet(f"{state_dir}/centroids/round=0")

    active = sorted(run for run, res in results.items() if not res.stop_reason)
    rounds_here = 0
    meta = SharedFiles(spark, f"{state_dir}/meta")
    while active and (stop_after is None or rounds_here < stop_after):
        current = _saved_centroids(spark, state_dir, r)
        if len(active) < len(ks):
            current = current.filter(F.col(RUN).isin(active))
        r += 1
        rounds_here += 1
        act_points = points.filter(F.col(RUN).isin(active)) if run_col and len(active) < len(ks) else points
        counts = _item_counts(act_points, current, id_col).persist(StorageLevel.MEMORY_AND_DISK)
        _with_size(centroid_items(counts, threshold, [RUN])).write.mode("overwrite").parquet(f"{state_dir}/centroids/round={r}")
        counts.unpersist()
        stats = _compare(spark, state_dir, r, {run: ks[run] for run in active})
        for run in active:
            res = results[run]
            res.iterations, res.stop_reason = r, _decide(stats[run], r, max_iter, stop_on_empty)
            res.n_empty = sum(not n for _, n, _ in stats[run])
        # The metadata comes last: a round without it is done again.
        meta.write(str(r), json.dumps([asdict(results[run]) for run in active]))
        active = [run for run in active if not results[run].stop_reason]

    finished = all(res.stop_reason for res in results.values())
    assignments, centroids = _final_tables(spark, points, id_col, results, state_dir)
    # What is still to be read comes from the checkpoint of the sets.
    points.unpersist()
    return ClusterFit(results, assignments, centroids, points, id_col, finished)


def _final_tables(spark, points: DataFrame, id_col: str, results: dict[int, RunResult], state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Assignments against each run's last input centroids, and its last output centroids."""
    ends: dict[int, list[int]] = {}
    for run, res in results.items():
        ends.setdefault(res.iterations, []).append(run)

    def last(before: int) -> DataFrame:
        return reduce(DataFrame.unionByName, [_saved_centroids(spark, state_dir, max(r - before, 0)).filter(F.col(RUN).isin(runs)) for r, runs in ends.items()])

    px = explode_sets(points, id_col, _split_keys(points))
    best = best_centroid(overlap_counts(px, last(1), id_col, [RUN]), id_col, [RUN])
    if RUN in points.columns:
        assigned = points.join(best, on=[RUN, id_col], how="left")
    elif len(results) == 1:
        assigned = points.withColumn(RUN, F.lit(next(iter(results)))).join(best.drop(RUN), on=id_col, how="left")
    else:
        per_run = points.withColumn(RUN, F.explode(F.array(*[F.lit(run) for run in results])))
        assigned = per_run.join(best, on=[RUN, id_col], how="left")
    assignments = assigned.select(
        RUN, id_col, "cluster_id", F.coalesce("similarity", F.lit(0.0)).alias("similarity"), "items"
    )
    grid = spark.createDataFrame([(run, cid) for run, res in results.items() for cid in range(res.k)], "run INT, cluster_id INT")
    grouped = last(0).groupBy(RUN, "cluster_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    centroids = grid.join(grouped, on=[RUN, "cluster_id"], how="left").select(
        RUN, "cluster_id", F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
    return assignments, centroids


def fit_clusters(
    sets: DataFrame,
    id_col: str,
    k: int = 10,
    max_iter: int = 50,
    threshold: float = 0.65,
    seed: int = 42,
    init: list[list[str]] | DataFrame | None = None,
    stop_on_empty: bool = True,
    items_col: str = "items",
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> ClusterFit:
    """One clustering of all ``sets``: see the module notes for the rules."""
    return fit_runs(
        sets,
        id_col,
        [RunSpec(0, k, seed, init)],
        items_col=items_col,
        threshold=threshold,
        max_iter=max_iter,
        stop_on_empty=stop_on_empty,
        state_dir=state_dir,
        stop_after=stop_after,
    )


def fit_history(fit: ClusterFit, state_dir: str, run: int = 0) -> DataFrame:
    """How one run moved, from the rounds saved in ``state_dir``.

    One row per round and cluster: ``(round, cluster_id, size, n_items_in,
    n_items_out, similarity)``. ``size`` counts the sets that round assigned to
    the cluster (against its input centroids); ``similarity`` is the Jaccard
    similarity of the round's input and output centroid, null when both are
    empty. All rounds are assigned in one job: the sets are exploded once and
    joined on the item to every round's input centroid items, so a fit of r
    rounds costs one pass over the sets, not r.
    """
    spark = fit.points.sparkSession
    res = fit.runs[run]
    id_col = fit.id_col
    saved = spark.read.parquet(f"{state_dir}/centroids").filter((F.col(RUN) == run) & (F.col("round") <= res.iterations))
    ins = saved.filter(F.col("round") < res.iterations).withColumn("round", F.col("round") + 1).withColumn("role", F.lit("in"))
    saved = ins.unionByName(saved.filter(F.col("round") > 0).withColumn("role", F.lit("out")))
    grid = spark.createDataFrame(
        [(r, c) for r in range(1, res.iterations + 1) for c in range(res.k)], "round INT, cluster_id INT"
    )

    inputs = saved.filter(F.col("role") == "in").select("round", "cluster_id", "item")
    in_sizes = inputs.groupBy("round", "cluster_id").agg(F.count("*").cast("int").alias("m"))
    cx = inputs.join(in_sizes, on=["round", "cluster_id"])
    px = explode_sets(fit.points.filter(F.col(RUN) == run) if _split_keys(fit.points) else fit.points, id_col)
    overlaps = px.join(cx, on="item").groupBy("round", id_col, "cluster_id", "n", "m").agg(F.count("*").alias("n_common"))
    sizes = best_centroid(overlaps, id_col, ["round"]).groupBy("round", "cluster_id").agg(F.count("*").alias("size"))

    per_item = saved.groupBy("round", "cluster_id", "item").agg(
        F.max(F.col("role") == "in").alias("_in"), F.max(F.col("role") == "out").alias("_out")
    )
    moves = per_item.groupBy("round", "cluster_id").agg(
        F.count_if("_in").cast("int").alias("n_items_in"),
        F.count_if("_out").cast("int").alias("n_items_out"),
        F.count_if(F.col("_in") & F.col("_out")).cast("int").alias("_common"),
    )
    n_in, n_out = F.coalesce("n_items_in", F.lit(0)), F.coalesce("n_items_out", F.lit(0))
    common = F.coalesce("_common", F.lit(0))
    return (
        grid.join(moves, on=["round", "cluster_id"], how="left")
        .join(sizes, on=["round", "cluster_id"], how="left")
        .select(
            "round",
            "cluster_id",
            F.coalesce("size", F.lit(0)).alias("size"),
            n_in.alias("n_items_in"),
            n_out.alias("n_items_out"),
            overlap_similarity(common, n_in, n_out).alias("similarity"),
        )
    )


def new_state_dir(spark: SparkSession, name: str = "fit-state") -> str:
    """A fresh folder for saved rounds under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
