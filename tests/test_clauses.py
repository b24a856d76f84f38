"""Rules that hold whatever the file layout and the session's time zone are."""

import os
import time

from setfold.functions.text import field_count, split_fields
from setfold.plans import listeners, playlists
from setfold.sources.logs import parse_plays
from setfold.sources.set_files import read_set_file
from setfold.sources.store import TableStore
from tests.helpers import data_root


def _as_folders(spark, scratch, *names):
    """The small tables, each written as a folder of three part files."""
    root = os.path.join(scratch, "tables")
    for name in names:
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_tables_of_several_files(spark, scratch):
    root = _as_folders(spark, scratch, "play_log", "mismatch_log", "track_catalog", "playlists")
    want = listeners.prepare_listener_sets(spark, root)
    assert sorted(listeners.stream_listener_sets(spark, root).collect()) == sorted(want.select("user_id", "items").collect())
    store = os.path.join(scratch, "labels")
    first = sorted(playlists.stream_assign_playlists(spark, root, store).collect())
    assert [r["playlist_id"] for r in first] == sorted(r["playlist_id"] for r in playlists.read_playlist_sets(spark, root).collect())
    # A restart labels with the saved centroids.
    assert sorted(playlists.stream_assign_playlists(spark, root, store).collect()) == first


def test_text_set_ids_do_not_depend_on_file_splits(spark, scratch):
    path = os.path.join(scratch, "sets")
    lines = [f"a{i % 70}<SEP>b" for i in range(400)]
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(path)
    whole = sorted(read_set_file(spark, path).collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert sorted(read_set_file(spark, path).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r["set_id"] for r in whole}) == len(lines)


def test_plays_with_very_many_empty_fields_are_read_at_once(spark):
    # Invented lines: a long run of separators inside, and none, one or many at the end.
    lines = [f"u{k},S{k}{',' * 300_000}x{end}" for k, end in enumerate(["", ",", "," * 300_000])]
    plays = spark.createDataFrame([(line,) for line in lines], "line STRING")
    start = time.monotonic()
    assert sorted(map(tuple, parse_plays(plays, keep=()).collect())) == [("u0", "S0"), ("u1", "S1"), ("u2", "S2")]
    assert plays.select(field_count(split_fields("line", ",")).alias("n")).distinct().collect() == [(300_002,)]
    assert time.monotonic() - start < 30


def test_months_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        months = {r["month"] for r in playlists.monthly_playlist_clusters(spark, data_root("sf0.01")).select("month").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert months and min(months) >= "2026-01"


def test_merging_the_same_plays_twice_changes_nothing(spark, scratch):
    root, store = data_root("sf0.001"), os.path.join(scratch, "store")
    once = sorted(listeners.refresh_listener_sets(spark, root, store=store).select("user_id", "items").collect())
    assert sorted(listeners.refresh_listener_sets(spark, root, store=store).select("user_id", "items").collect()) == once
    assert TableStore(spark, store).version() == 2
