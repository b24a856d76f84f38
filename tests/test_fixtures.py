"""Hand-worked cases: preparation, set lines, similarity, average, fits, report, edges."""

import pytest

from setfold.functions.similarity import jaccard
from setfold.functions.text import parse_set_line
from setfold.operators.cluster import assign_clusters, update_centroids
from setfold.operators.prepare import prepare_sets
from setfold.operators.report import cluster_report, cluster_sizes, label_centroids, run_summary
from setfold.operators.sets import frequent_items, item_counts, set_average
from setfold.plans.fit import fit_clusters
from setfold.plans.playlists import predecessor_ids
from setfold.sources import logs
from setfold.sources.set_files import read_set_file, write_set_file

SEP = "<SEP>"


def lines_df(spark, lines, key="line_no"):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], f"{key} BIGINT, line STRING")


def test_preparation(spark):
    log = ["u1,S1,3", "u1,S2,1", "u1,S1,7", "u1,S9,2", "u2,S2,1", "u2,S3,4", "u2,S4", "u3,S9,5", "u4,S5,1", "u4,S6,1", "u4,S7,2"]
    blocklist = ["ERROR: <S9 T9> wrong match", "ERROR: <S9 T8> listed twice"]
    catalog = [
        "T1<SEP>S1<SEP>A<SEP>Alpha",
        "T2<SEP>S2<SEP>A<SEP>Old",
        "T3<SEP>S2<SEP>B<SEP>Beta",
        "T4<SEP>S3<SEP>C<SEP>Beta",
        "T5<SEP>S5<SEP>D<SEP>",
        "T6<SEP>S6<SEP>E<SEP>Six<SEP>extra",
        "T7<SEP>S7<SEP>F<SEP>Seven<SEP>",
        "T9<SEP>S9<SEP>G<SEP>Nine",
    ]
    plays = logs.parse_plays(lines_df(spark, log, "event_id"), keep=())
    ids = logs.parse_mismatch_log(lines_df(spark, blocklist))
    titles = logs.current_titles(logs.parse_track_catalog(lines_df(spark, catalog, "record_no")))
    got = {r["user_id"]: r["items"] for r in prepare_sets(plays, ids, titles).collect()}
    assert got == {"u1": ["Alpha", "Beta"], "u2": ["Beta", "S4"], "u4": ["S5", "S6", "Seven"]}


@pytest.mark.parametrize(
    "line,items",
    [
        ("a<SEP>b", ["a", "b"]),
        ("a<SEP>b<SEP>", ["a", "b"]),
        ("a<SEP>b<SEP><SEP>", ["a", "b"]),
        ("<SEP>a", ["", "a"]),
        ("a<SEP><SEP>b", ["", "a", "b"]),
        ("", [""]),
        ("<SEP>", []),
        ("<SEP><SEP>", []),
        ("a<SEP>a", ["a"]),
        ("a<SEP>A<SEP> a", [" a", "A", "a"]),
        ("a<SEP> ", ["a", " "]),
        ("<SEP>\u0085", ["", "\u0085"]),
    ],
)
def test_set_lines(spark, line, items):
    df = spark.createDataFrame([(line,)], "line STRING")
    assert df.select(parse_set_line("line").alias("s")).first()["s"] == items


def test_jaccard_cases(spark):
    rows = [(["a", "b", "c"], ["b", "c", "d"], 0.5), (["a"], ["a"], 1.0), (["a"], ["b"], 0.0), (["a"], [], 0.0), ([], [], None)]
    df = spark.createDataFrame(rows, "a ARRAY<STRING>, b ARRAY<STRING>, want DOUBLE")
    for r in df.select(jaccard("a", "b").alias("j"), "want").collect():
        assert r["j"] == r["want"]


def test_average_threshold_is_relative_to_top_item(spark):
    sets = [["a", "b", "c"]] * 12 + [["a", "b"]] + [["a"]] * 7 + [["d"]] * 5
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "id INT, items ARRAY<STRING>")
    assert set_average(df, threshold=0.65).first()["items"] == ["a", "b"]
    assert set_average(df, threshold=0.3).first()["items"] == ["a", "b", "c"]
    kept = {r["item"] for r in frequent_items(item_counts(df), threshold=0.65).collect()}
    assert kept == {"a", "b"}


F4_SETS = [(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, ["a", "b", "d"]), (4, ["x", "y", "z"]), (5, ["x", "y"]),
           (6, ["w", "x", "y"]), (7, ["q"]), (8, ["a", "x"])]


def f4(spark):
    return spark.createDataFrame(F4_SETS, "set_id INT, items ARRAY<STRING>")


def centroid_lists(fit):
    return [r["items"] for r in fit.centroids.orderBy("cluster_id").collect()]


def test_fit_converges(spark):
    fit = fit_clusters(f4(spark), "set_id", k=2, init=[["a", "b", "c"], ["x", "y", "z"]])
    res = fit.runs[0]
    assert (res.iterations, res.stop_reason) == (2, "converged")
    assert centroid_lists(fit) == [["a", "b"], ["x", "y"]]
    got = {r["set_id"]: r["cluster_id"] for r in fit.assignments.collect()}
    assert got == {1: 0, 2: 0, 3: 0, 8: 0, 4: 1, 5: 1, 6: 1, 7: None}


@pytest.mark.parametrize("cap", [1, 0, -3])
def test_fit_cap_still_runs_one_round(spark, cap):
    fit = fit_clusters(f4(spark), "set_id", k=2, init=[["a", "b", "c"], ["x", "y", "z"]], max_iter=cap)
    assert (fit.runs[0].iterations, fit.runs[0].stop_reason) == (1, "max_iter")


def f5(spark):
    rows = [(i, ["a"]) for i in (1, 2)] + [(i, ["a", "b"]) for i in range(3, 7)]
    rows += [(i, ["b", "c"]) for i in range(7, 17)] + [(17, ["c"])]
    return spark.createDataFrame(rows, "set_id INT, items ARRAY<STRING>")


def test_empty_cluster_stops_early(spark):
    fit = fit_clusters(f5(spark), "set_id", k=2, init=[["a"], ["a"]])
    res = fit.runs[0]
    assert (res.iterations, res.stop_reason) == (2, "empty_cluster")
    assert centroid_lists(fit) == [["b", "c"], []]
    assert res.n_empty == 1
    got = {r["set_id"]: r["cluster_id"] for r in fit.assignments.collect()}
    assert got[1] == 0 and got[2] == 0 and got[17] is None
    assert sum(1 for v in got.values() if v == 0) == 16


def test_without_early_stop(spark):
    fit = fit_clusters(f5(spark), "set_id", k=2, init=[["a"], ["a"]], stop_on_empty=False)
    assert (fit.runs[0].iterations, fit.runs[0].stop_reason) == (3, "converged")
    sizes = fit.assignments.groupBy("cluster_id").count().collect()
    assert {r["cluster_id"]: r["count"] for r in sizes} == {0: 15, None: 2}


def test_starting_centroids_may_be_a_table(spark):
    start = spark.createDataFrame([(0, ["a", "b", "c"]), (1, ["x", "y", "z"])], "cluster_id INT, items ARRAY<STRING>")
    fit = fit_clusters(f4(spark), "set_id", k=2, init=start)
    assert (fit.runs[0].iterations, fit.runs[0].stop_reason) == (2, "converged")
    assert centroid_lists(fit) == [["a", "b"], ["x", "y"]]


@pytest.mark.parametrize("unfinished_round", [False, True])
def test_resumed_fit_matches_uninterrupted(spark, scratch, unfinished_round):
    whole = fit_clusters(f5(spark), "set_id", k=2, init=[["a"], ["a"]], stop_on_empty=False)
    state = f"{scratch}/state"
    first = fit_clusters(f5(spark), "set_id", k=2, init=[["a"], ["a"]], stop_on_empty=False, state_dir=state, stop_after=1)
    assert not first.finished
    if unfinished_round:  # centroids written, stopped before the round's metadata
        half = spark.createDataFrame([(0, "out", 0, "wrong", 1)], "run INT, role STRING, cluster_id INT, item STRING, m INT")
        half.write.parquet(f"{state}/centroids/round=2")
    rest = fit_clusters(f5(spark), "set_id", k=2, init=[["a"], ["a"]], stop_on_empty=False, state_dir=state)
    assert rest.finished
    assert (rest.runs[0].iterations, rest.runs[0].stop_reason) == (whole.runs[0].iterations, whole.runs[0].stop_reason)
    cols = ["set_id", "cluster_id", "similarity"]
    assert sorted(rest.assignments.select(cols).collect()) == sorted(whole.assignments.select(cols).collect())
    assert sorted(rest.centroids.collect()) == sorted(whole.centroids.collect())


def test_report_layout(spark):
    fit = fit_clusters(f4(spark), "set_id", k=2, init=[["a", "b", "c"], ["x", "y", "z"]])
    res = fit.runs[0]
    a = fit.assignments
    cents = fit.centroids.select("cluster_id", "items")
    report = cluster_report(run_summary(a, 2, res.iterations, res.stop_reason), cluster_sizes(a, 2), label_centroids(cents), 2)
    lines = [r["line"] for r in report.orderBy("line_no").collect()]
    assert lines == ["", "CLUSTERING RESULTS", "Dataset Size = 8", "K = 2", "Iterations = 2", "    ",
                     "Summary:", "0: 4(50%)", "1: 3(37%)", "Unclustered: 1", "", "Centroids: ", "0: {a, b}", "1: {x, y}"]


def test_percentage_truncates(spark):
    rows = [(i, 0 if i < 29 else None) for i in range(100)]
    df = spark.createDataFrame(rows, "set_id INT, cluster_id INT")
    assert cluster_sizes(df, 1).first()["pct"] == 28


def test_malformed_play_lines(spark):
    df = lines_df(spark, ["u1", "u1,", "", "u1,,3", "u,s\r", " "], "event_id")
    parsed = {r["event_id"]: r["song_id"] for r in logs.parse_plays(df).collect()}
    assert parsed == {3: "", 4: "s\r"}
    assert {r["event_id"] for r in logs.play_log_rejects(df).collect()} == {0, 1, 2, 5}
    with pytest.raises(Exception):
        logs.parse_plays(df, on_malformed="fail").collect()


def test_malformed_mismatch_lines(spark):
    df = lines_df(spark, ["x <S7>", "S8 no bracket", "ERROR: <S1 T1> a", "<  x", "WARNING: <S2 T2>", ""])
    assert {r["song_id"] for r in logs.parse_mismatch_log(df).collect()} == {"S1", "", "S2"}
    assert {r["line_no"] for r in logs.mismatch_log_rejects(df).collect()} == {0, 1, 5}


def test_k_bounds(spark):
    with pytest.raises(ValueError):
        fit_clusters(f4(spark), "set_id", k=9)
    with pytest.raises(ValueError):
        fit_clusters(f4(spark), "set_id", k=0)


def test_empty_set_is_unclustered(spark):
    df = spark.createDataFrame([(1, []), (2, ["a"])], "set_id INT, items ARRAY<STRING>")
    cents = spark.createDataFrame([(0, []), (1, ["a"])], "cluster_id INT, items ARRAY<STRING>")
    got = {r["set_id"]: (r["cluster_id"], r["similarity"]) for r in assign_clusters(df, cents, "set_id").collect()}
    assert got == {1: (None, 0.0), 2: (1, 1.0)}


def test_update_gives_empty_centroid_to_memberless_cluster(spark):
    df = spark.createDataFrame([(1, 0, ["a"]), (2, None, ["b"])], "set_id INT, cluster_id INT, items ARRAY<STRING>")
    got = {r["cluster_id"]: r["items"] for r in update_centroids(df, 3).collect()}
    assert got == {0: ["a"], 1: [], 2: []}


def test_set_file_round_trip_and_rejects(spark, scratch):
    sets = spark.createDataFrame([(1, ["b", "a"]), (2, ["a", "b"]), (3, ["x\r"])], "id INT, items ARRAY<STRING>")
    path = f"{scratch}/sets"
    write_set_file(sets, path)
    back = sorted(tuple(r["items"]) for r in read_set_file(spark, path).collect())
    assert back == [("a", "b"), ("a", "b"), ("x\r",)]
    with pytest.raises(Exception):
        write_set_file(sets, path)
    for bad in ([], ["a<SEP>b"]):
        df = spark.createDataFrame([(1, bad)], "id INT, items ARRAY<STRING>")
        with pytest.raises(ValueError):
            write_set_file(df, f"{scratch}/bad")


def test_equal_lines_keep_separate_ids(spark, scratch):
    path = f"{scratch}/lines"
    spark.createDataFrame([("a<SEP>b",), ("a<SEP>b",)], "value STRING").coalesce(1).write.text(path)
    ids = [r["set_id"] for r in read_set_file(spark, path).collect()]
    assert len(set(ids)) == 2


def test_label_has_no_escaping(spark):
    df = spark.createDataFrame([(3, []), (0, ["a, b", " c"])], "cluster_id INT, items ARRAY<STRING>")
    got = {r["cluster_id"]: r["label"] for r in label_centroids(df).collect()}
    assert got == {3: "3: {}", 0: "0: { c, a, b}"}



@pytest.mark.parametrize("n_buckets", [1, 3, 50])
def test_predecessor_ids_on_sparse_ids(spark, n_buckets):
    import random

    rng = random.Random(5)
    ids = [-(2**62), -5, 0, 3, 3, 2**40, 2**62, 2**62 + 1, 2**62 + 1, None]
    ids += [rng.randrange(-(2**63), 2**63) for _ in range(300)] + list(range(1000, 1100))
    df = spark.createDataFrame([(i,) for i in ids], "playlist_id BIGINT")
    got = sorted(tuple(r) for r in predecessor_ids(df, "playlist_id", n_buckets=n_buckets).collect())
    s = sorted(i for i in ids if i is not None)
    assert got == sorted((s[i], s[i - 1]) for i in range(1, len(s)))
