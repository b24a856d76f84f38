"""Streaming jobs survive a restart and end equal to the batch jobs."""

import os
from datetime import datetime


from setfold.plans.listeners import listener_sets
from setfold.operators.sets import item_counts
from setfold.streaming import listeners as stream
from setfold.streaming import playlists as pstream
from setfold.operators.cluster import assign_clusters
from setfold.sources.set_files import read_sets

SCHEMA = "event_id BIGINT, line STRING, played_at TIMESTAMP, received_at TIMESTAMP"


def _batch(spark, rows, folder, name):
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_listener_stream_restarts_without_loss_or_double_count(spark, scratch):
    t = datetime(2026, 1, 5, 10)
    late = datetime(2026, 1, 1)
    # Invented play lines: a redelivery, a malformed line, a late row and a null play time.
    first = [(1, "u1,S1,1", t, t), (2, "u1,S2,1", t, t), (3, "u2", t, t), (4, "u2,S1,2", None, t)]
    second = [(2, "u1,S2,1", t, t), (5, "u3,S9,1", late, datetime(2026, 1, 9)), (6, "u2,S3,1", t, t), (7, "u1,S1,4", t, t)]
    mismatch = spark.createDataFrame([(0, "ERROR: <S9 T9> x")], "line_no BIGINT, line STRING")
    catalog = spark.createDataFrame(
        [(0, "T1<SEP>S1<SEP>A<SEP>One"), (1, "T3<SEP>S3<SEP>C<SEP>One")], "record_no BIGINT, line STRING"
    )
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    _batch(spark, first, source, "b1")
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")

    def run():
        plays = stream.play_log_stream(spark, source, pattern="*.parquet")
        for q in stream.start_listener_stream(plays, mismatch, catalog, store, ck):
            q.awaitTermination()

    run()
    after_first = {r["user_id"]: r["items"] for r in stream.current_listener_sets(spark, store).collect()}
    _batch(spark, second, source, "b2")
    run()
    run()
    everything = spark.createDataFrame(first + second, SCHEMA)
    want_sets = listener_sets(everything, mismatch, catalog)
    got = {r["user_id"]: r["items"] for r in stream.current_listener_sets(spark, store).collect()}
    assert got == {r["user_id"]: r["items"] for r in want_sets.collect()}
    assert all(set(v) <= set(got[u]) for u, v in after_first.items())
    counts = {r["item"]: r["n"] for r in stream.current_title_counts(spark, store).collect()}
    assert counts == {r["item"]: r["n"] for r in item_counts(want_sets).collect()}
    assert {r["event_id"] for r in stream.current_rejects(spark, store).collect()} == {3}


def test_many_small_files_are_read_in_few_batches(spark, scratch):
    t = datetime(2026, 1, 5, 10)
    source, store = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    for k in range(6):
        # Invented play lines: every file repeats a pair of the one before.
        _batch(spark, [(k, f"u1,S{k},1", t, t), (k + 10, f"u1,S{k + 1},1", t, t)], source, f"b{k}")
    nothing = spark.createDataFrame([], "line_no BIGINT, line STRING"), spark.createDataFrame([], "record_no BIGINT, line STRING")

    def run(**options):
        plays = stream.play_log_stream(spark, source, **options)
        queries = stream.start_listener_stream(plays, *nothing, store, os.path.join(scratch, "ck"))
        for q in queries:
            q.awaitTermination()
        return sum(p["numInputRows"] > 0 for p in queries[0].recentProgress)

    assert run() == 1
    for k in (6, 7):
        _batch(spark, [(k, f"u1,S{k},1", t, t), (k + 10, f"u2,S{k - 1},1", t, t)], source, f"b{k}")
    assert run(batch_bytes=1) == 2
    assert [tuple(r) for r in stream.current_listener_sets(spark, store).orderBy("user_id").collect()] == [
        ("u1", [f"S{k}" for k in range(8)]),
        ("u2", ["S5", "S6"]),
    ]
    assert {r["item"]: r["n"] for r in stream.current_title_counts(spark, store).collect()} == {f"S{k}": 1 + (k in (5, 6)) for k in range(8)}


def test_playlist_labels_match_batch_assignment(spark, scratch):
    source = os.path.join(scratch, "pl")
    rows = [(i, line, datetime(2026, 1, 1)) for i, line in enumerate(["a<SEP>b", "b<SEP>c", "x", "", "a<SEP>a<SEP>"])]
    for i in range(0, 5, 2):
        spark.createDataFrame(rows[i : i + 2], "playlist_id BIGINT, line STRING, created_at TIMESTAMP").write.parquet(
            os.path.join(source, f"p{i}")
        )
    cents = spark.createDataFrame([(0, ["a", "b"]), (1, ["c"])], "cluster_id INT, items ARRAY<STRING>")
    q = pstream.start_labelling(pstream.playlist_stream(spark, source), cents, os.path.join(scratch, "labels"), os.path.join(scratch, "ck"))
    q.awaitTermination()
    got = sorted(pstream.current_labels(spark, os.path.join(scratch, "labels")).collect())
    sets = read_sets(spark.createDataFrame(rows, "playlist_id BIGINT, line STRING, created_at TIMESTAMP"), "playlist_id")
    want = sorted(assign_clusters(sets, cents, "playlist_id").collect())
    assert got == want
