"""Reports of a clustering: sizes, run summary, centroid labels and the text report.

Everything is a small DataFrame derived from the assignments (one row per set)
and the centroids (k rows); the data set size is a scalar subquery, so no
report joins or collects the sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.operators.cluster import complete_clusters


def cluster_sizes(assignments: DataFrame, k: int) -> DataFrame:
    """``(cluster_id, size, pct)`` for ids 0..k-1 in order, empty clusters included.

    ``pct`` is ``(size / N) * 100`` in double, truncated toward zero, where N
    counts every set, unclustered ones included: 29 of 100 gives 28.
    """
    total = assignments.select(F.count("*")).scalar()
    sizes = assignments.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(F.count("*").alias("size"))
    full = complete_clusters(sizes, k, {"size": F.lit(0).cast("bigint")})
    pct = ((F.col("size").cast("double") / total.cast("double")) * F.lit(100.0)).cast("int")
    return full.select("cluster_id", "size", pct.alias("pct"))


def run_summary(assignments: DataFrame, k: int, iterations: int, stop_reason: str | None) -> DataFrame:
    """One row: ``(data_count, k, iterations, unclustered, stop_reason)``."""
    return assignments.agg(
        F.count("*").alias("data_count"),
        F.lit(int(k)).alias("k"),
        F.lit(int(iterations)).alias("iterations"),
        F.count_if(F.col("cluster_id").isNull()).alias("unclustered"),
        F.lit(stop_reason).cast("string").alias("stop_reason"),
    )


def label_centroids(centroids: DataFrame) -> DataFrame:
    """``(cluster_id, label)`` with labels such as ``0: {a, b}``; items sorted, not escaped."""
    label = F.format_string("%d: {%s}", F.col("cluster_id"), F.array_join(F.sort_array("items"), ", "))
    return centroids.select("cluster_id", label.alias("label"))


def cluster_report(summary: DataFrame, sizes: DataFrame, labels: DataFrame, k: int) -> DataFrame:
    """The text report as ``(line_no, line)``.

    Layout: a blank line, ``CLUSTERING RESULTS``, the data set size, K, the
    iterations, a line of four spaces, ``Summary:``, one ``c: size(pct%)`` line
    per cluster, ``Unclustered: U``, a blank line, ``Centroids: `` and one label
    per cluster.
    """
    head = summary.select(
        F.posexplode(
            F.array(
                F.lit(""),
                F.lit("CLUSTERING RESULTS"),
                F.format_string("Dataset Size = %d", "data_count"),
                F.format_string("K = %d", "k"),
                F.format_string("Iterations = %d", "iterations"),
                F.lit("    "),
                F.lit("Summary:"),
            )
        ).alias("line_no", "line")
    )
    n_head = 7
    size_lines = sizes.select(
        (F.lit(n_head) + F.col("cluster_id")).alias("line_no"),
        F.format_string("%d: %d(%d%%)", "cluster_id", "size", "pct").alias("line"),
    )
    middle = summary.select(
        F.posexplode(F.array(F.format_string("Unclustered: %d", "unclustered"), F.lit(""), F.lit("Centroids: "))).alias(
            "line_no", "line"
        )
    ).withColumn("line_no", F.col("line_no") + F.lit(n_head + k))
    label_lines = labels.select((F.lit(n_head + k + 3) + F.col("cluster_id")).alias("line_no"), F.col("label").alias("line"))
    lines = head.unionByName(size_lines).unionByName(middle).unionByName(label_lines)
    return lines.select(F.col("line_no").cast("int").alias("line_no"), "line").orderBy("line_no")


def report_lines(report: DataFrame) -> DataFrame:
    """The lines of the report (there are k + 20) as ``(line)``, in order and in one part."""
    return report.orderBy("line_no").coalesce(1).select("line")


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as one text file."""
    report_lines(report).write.mode("overwrite").text(path)
