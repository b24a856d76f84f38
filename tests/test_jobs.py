import os

from pyspark.sql import functions as F

from setfold.plans.jobs import cluster_set_file, main, prepare_text_logs
from setfold.sources.set_files import read_set_lines
from setfold.sources.store import TableStore

SEP = "<SEP>"


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _logs(scratch):
    # Made-up plays, mismatch lines and catalog records, with malformed lines mixed in.
    plays = _write(scratch, "plays.txt", ["u1,s1,3", "u1,s2,1", "u1,s2,1", "u2,s1,2", "u2,s3,5", "u3,s9,1", "bad", "u4,s3,1"])
    mismatches = _write(scratch, "mismatches.txt", ["ERROR: <s3 TR3> no match", "no id here"])
    catalog = _write(scratch, "catalog.txt", [
        SEP.join(["t1", "s1", "artist", "Old One"]),
        SEP.join(["t2", "s2", "artist", "Two"]),
        SEP.join(["broken", "s2"]),
        SEP.join(["t1b", "s1", "artist", "One"]),
    ])
    return plays, mismatches, catalog


def test_prepare_text_logs(spark, scratch):
    plays, mismatches, catalog = _logs(scratch)
    out = os.path.join(scratch, "sets")
    prepare_text_logs(spark, plays, mismatches, catalog, out)
    lines = sorted(r["line"] for r in read_set_lines(spark, out).collect())
    assert lines == sorted([f"One{SEP}Two", "One", "s9"])


def test_cluster_set_file_saves_results(spark, scratch):
    path = _write(scratch, "sets.txt", [f"a{SEP}b", f"a{SEP}b{SEP}c", "a", f"x{SEP}y", f"x{SEP}y{SEP}z", "y", "q"])
    out = os.path.join(scratch, "out")
    fit = cluster_set_file(spark, path, out, fraction=1.0, k=2, seed=7)
    assert fit.runs[0].stop_reason is not None
    saved = TableStore(spark, out)
    summary = saved.read("summary").first()
    assert summary["data_count"] == 7
    assignments = saved.read("assignments")
    assert assignments.count() == 7
    assert assignments.filter(F.col("cluster_id").isNull()).count() == summary["unclustered"]
    assert saved.read("centroids").count() == 2
    assert [r["value"] for r in saved.read("report").collect()][1:4] == ["CLUSTERING RESULTS", "Dataset Size = 7", "K = 2"]


def test_command_line(spark, scratch):
    plays, mismatches, catalog = _logs(scratch)
    sets = os.path.join(scratch, "cli-sets")
    main(["prepare", plays, mismatches, catalog, sets])
    out = os.path.join(scratch, "cli-out")
    main(["cluster", sets, out, "--k", "2", "--fraction", "1"])
    assert TableStore(spark, out).read("assignments").count() == 3
