"""The two batch jobs over plain text files, runnable with ``spark-submit``.

``prepare`` turns a play log, a mismatch log and a track catalog (text files
or folders) into a set file of listener title sets; ``cluster`` reads any set
file, samples it, fits the set k-means and saves the assignments, centroids,
run summary and text report::

    spark-submit setfold/plans/jobs.py prepare PLAYS MISMATCHES CATALOG OUT
    spark-submit setfold/plans/jobs.py cluster SETS OUT --k 10 --fraction 0.1

Both are the same lazy plans the table jobs use; only the readers differ.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.functions.hashing import sample_keep
from setfold.plans.fit import ClusterFit, fit_clusters
from setfold.plans.listeners import listener_sets
from setfold.plans.playlists import playlist_table, save_fit
from setfold.plans.sql_parts import fit_ctes, set_sql
from setfold.sources.set_files import read_set_file, write_set_file
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder

SET_ID = "set_id"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with ``record_no``, an orderable position: file path, split start,
    then the row's place in its split (files are taken in path order)."""
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("record_no"),
        F.col("value").alias("line"),
    )


def prepare_text_logs(spark: SparkSession, plays: str, mismatches: str, catalog: str, out_path: str) -> DataFrame:
    """Write one line of distinct current titles per listener to ``out_path``.

    When a song id has several valid catalog records, the last one in file
    order gives its title. Fails if ``out_path`` exists. Returns the sets,
    persisted, for a fit that follows in the same session.
    """
    sets = listener_sets(_lines(spark, plays), _lines(spark, mismatches), _numbered_lines(spark, catalog))
    sets = sets.persist(StorageLevel.MEMORY_AND_DISK)
    write_set_file(sets, out_path)
    return sets


def cluster_set_file(
    spark: SparkSession,
    path: str,
    out_dir: str,
    fraction: float = 0.1,
    k: int = 10,
    max_iter: int = 50,
    threshold: float = 0.65,
    seed: int = 42,
    line_ends: str = "any",
) -> ClusterFit:
    """Sample ``fraction`` of the sets in the set file at ``path``, fit ``k``
    clusters and save the results in the store ``out_dir`` (replacing earlier ones).

    Sets are known by their lines, so neither the order of the lines nor the
    split into files changes a result. Pass ``line_ends="lf"`` for files of
    this library whose items may hold carriage returns.
    """
    sets = read_set_file(spark, path, line_ends=line_ends)
    if fraction < 1.0:
        sets = sets.filter(sample_keep(SET_ID, fraction, seed))
    fit = fit_clusters(sets, SET_ID, k=k, max_iter=max_iter, threshold=threshold, seed=seed)
    save_fit(fit, out_dir, SET_ID)
    return fit


def cluster_playlist_file(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all playlist lines to a text file, without their ids, and cluster the file: one row per file line."""
    folder = folder or new_output_folder(spark, "playlist-file")
    playlist_table(spark, root, ("line",)).write.option("lineSep", "\n").text(f"{folder}/lines")
    fit = cluster_set_file(spark, f"{folder}/lines", f"{folder}/clusters", fraction=1.0)
    lines = read_set_file(spark, f"{folder}/lines", line_ends="any", keep=("line",)).select(SET_ID, "line")
    rows = TableStore(spark, f"{folder}/clusters").read("assignments")
    fit.release()
    return lines.join(rows, SET_ID).select(SET_ID, "line", "cluster_id", "similarity", "iterations", "stop_reason")


CLUSTER_PLAYLIST_FILE_SQL = (
    "WITH parts AS (SELECT string_split(regexp_replace(line || chr(10), '\r\n|\r', chr(10), 'g'), chr(10)) AS l FROM playlists), "
    "lines AS (SELECT unnest(l[:-2]) AS line FROM parts), "
    "file AS MATERIALIZED (SELECT line, md5(line) || ':' || row_number() OVER (PARTITION BY line) AS id FROM lines), "
    f"sets AS MATERIALIZED (SELECT id, {set_sql('line')} AS items FROM file), {fit_ctes('sets')} "
    "SELECT id AS set_id, line, cluster_id, similarity, iterations, stop_reason FROM final JOIN file USING (id)"
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="setfold")
    jobs = parser.add_subparsers(dest="job", required=True)
    prep = jobs.add_parser("prepare", help="build listener title sets from raw logs")
    prep.add_argument("plays")
    prep.add_argument("mismatches")
    prep.add_argument("catalog")
    prep.add_argument("out")
    fit = jobs.add_parser("cluster", help="cluster the sets of a set file")
    fit.add_argument("sets")
    fit.add_argument("out")
    fit.add_argument("--k", type=int, default=10)
    fit.add_argument("--fraction", type=float, default=0.1)
    fit.add_argument("--max-iter", type=int, default=50)
    fit.add_argument("--threshold", type=float, default=0.65)
    fit.add_argument("--seed", type=int, default=42)
    fit.add_argument("--line-ends", choices=("any", "lf"), default="any")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"setfold-{args.job}").getOrCreate()
    if args.job == "prepare":
        prepare_text_logs(spark, args.plays, args.mismatches, args.catalog, args.out)
    else:
        result = cluster_set_file(
            spark, args.sets, args.out, args.fraction, args.k, args.max_iter, args.threshold, args.seed, args.line_ends
        )
        run = result.runs[0]
        print(f"{run.iterations} rounds, stopped: {run.stop_reason}; results in {args.out}")


if __name__ == "__main__":
    main()
