"""Jobs that turn the raw play log into listener title sets, and jobs over those sets.

Inputs are three raw text tables: ``play_log`` (``user_id,song_id,count``
lines), ``mismatch_log`` (song ids to leave out) and ``track_catalog``
(``track<SEP>song<SEP>artist<SEP>title`` records). Each public function takes
a SparkSession and the folder holding them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setfold.operators.cluster import assign_clusters
from setfold.operators.pairs import similar_pairs
from setfold.operators.report import cluster_sizes
from setfold.operators.prepare import (
    build_sets,
    exclude_items,
    item_play_stats,
    prepare_sets,
    translate_items,
)
from setfold.operators.prepare import shared_titles as titles_shared_by_ids
from setfold.operators.sets import frequent_items, item_counts
from setfold.operators.sketches import distinct_per_key, heaviest_keys
from setfold.plans import playlists
from setfold.plans.fit import fit_clusters
from setfold.plans.sql_parts import (
    CATALOG_CTE,
    LISTENER_SETS_CTE,
    MISMATCH_IDS_CTE,
    PLAY_FIELDS_CTE,
    PLAYLIST_SETS_CTE,
    PLAYS_CTE,
    assign_cte,
    fit_ctes,
    sizes_sql,
)
from setfold.sources import logs
from setfold.sources.set_files import read_set_lines, write_set_file
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder, read_table, stream_table, utc_micros

USER = "user_id"
K = 10
# Plays received before this instant form the existing table in the refresh job.
REFRESH_CUTOFF = "2026-03-01 00:00:00"


PLAY_LOG_SCHEMA = "event_id BIGINT, line STRING, played_at TIMESTAMP, received_at TIMESTAMP"


def play_log_table(spark: SparkSession, root: str, columns=("event_id", "line")) -> DataFrame:
    return read_table(spark, root, "play_log", list(columns), PLAY_LOG_SCHEMA)


def mismatch_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mismatch_log", schema="line_no BIGINT, line STRING")


def catalog_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_catalog", schema="record_no BIGINT, line STRING")


def parse_play_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered, well-formed play."""
    return logs.parse_play_log(play_log_table(spark, root, ("event_id", "line", "played_at", "received_at")))


def _quarantine(rejects: DataFrame, name: str) -> DataFrame:
    path = new_output_folder(rejects.sparkSession, name)
    rejects.write.parquet(path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def play_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the play lines that do not hold a listener and a song, one row per event_id, to a quarantine table."""
    return _quarantine(logs.play_log_rejects(play_log_table(spark, root)), "play-log-rejects")


def dedupe_play_log(spark: SparkSession, root: str) -> DataFrame:
    """The play log with redelivered rows removed."""
    return logs.dedupe_play_log(play_log_table(spark, root, ("event_id", "line", "played_at", "received_at")))


def parse_mismatch_log(spark: SparkSession, root: str) -> DataFrame:
    """The distinct song ids to leave out."""
    return logs.parse_mismatch_log(mismatch_table(spark, root))


def mismatch_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the mismatch lines that name no song id to a quarantine table."""
    return _quarantine(logs.mismatch_log_rejects(mismatch_table(spark, root)), "mismatch-log-rejects")


def parse_track_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Valid catalog records with their song id and title."""
    return logs.parse_track_catalog(catalog_table(spark, root))


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records that are not exactly four fields."""
    return logs.catalog_rejects(catalog_table(spark, root))


def current_song_titles(spark: SparkSession, root: str) -> DataFrame:
    """One current title per song id: its last valid record's."""
    return logs.current_titles(parse_track_catalog(spark, root))


def shared_titles(spark: SparkSession, root: str) -> DataFrame:
    """Current titles held by several song ids; the preparation merges them."""
    return titles_shared_by_ids(current_song_titles(spark, root))


def exclude_mismatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Delivered plays whose song id is not listed in the mismatch log."""
    plays = parse_play_log(spark, root).select("event_id", USER, "song_id")
    return exclude_items(plays, parse_mismatch_log(spark, root)).select("event_id", USER, "song_id")


def translate_plays(spark: SparkSession, root: str) -> DataFrame:
    """Kept plays with the song id replaced by its current title (or kept as is)."""
    return translate_items(exclude_mismatched_plays(spark, root), current_song_titles(spark, root)).select(
        "event_id", USER, "item"
    )


def listener_song_id_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's distinct song ids, before exclusion and translation."""
    plays = logs.parse_plays(play_log_table(spark, root), keep=())
    return build_sets(plays, USER, "song_id", "song_ids")


def listener_sets(play_log: DataFrame, mismatch_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listener title sets from the three raw tables, as one lazy plan."""
    plays = logs.parse_plays(play_log, keep=())
    return prepare_sets(
        plays,
        logs.parse_mismatch_log(mismatch_log),
        logs.current_titles(logs.parse_track_catalog(catalog)),
    )


def prepared_sets(spark: SparkSession, root: str, play_filter=None) -> DataFrame:
    play_log = play_log_table(spark, root, ("event_id", "line", "received_at"))
    if play_filter is not None:
        play_log = play_log.filter(play_filter)
    return listener_sets(play_log, mismatch_table(spark, root), catalog_table(spark, root))


def run_preparation(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The preparation job: quarantine bad lines, build the sets, write the set file.

    Writes ``rejects/play_log`` and ``rejects/mismatch_log`` (parquet) and
    ``sets`` (the text set file). Returns the sets, persisted, since the set
    file and any later fit both read them.
    """
    logs.play_log_rejects(play_log_table(spark, root)).write.mode("overwrite").parquet(f"{out_dir}/rejects/play_log")
    logs.mismatch_log_rejects(mismatch_table(spark, root)).write.mode("overwrite").parquet(f"{out_dir}/rejects/mismatch_log")
    sets = prepared_sets(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    write_set_file(sets, f"{out_dir}/sets")
    return sets


def prepare_listener_sets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One set of current titles per listener; also writes the set file and the quarantine."""
    return run_preparation(spark, root, out_dir or new_output_folder(spark, "listener-sets"))


def write_listener_set_file(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the listener sets as a set file and return its lines read back."""
    path = path or new_output_folder(spark, "listener-set-file")
    write_set_file(prepared_sets(spark, root), path)
    return read_set_lines(spark, path)


def listener_set_sizes(spark: SparkSession, root: str) -> DataFrame:
    """The number of distinct titles in each listener's set."""
    return prepared_sets(spark, root).select(USER, F.size("items").cast("int").alias("n_items"))


def listener_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many listeners hold each title."""
    return item_counts(prepared_sets(spark, root))


def listener_top_titles(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` titles held by the most listeners, ties broken by title."""
    counts = listener_title_counts(spark, root)
    ranked = counts.orderBy(F.col("n").desc(), F.col("item").asc()).limit(top)
    w = Window.orderBy(F.col("n").desc(), F.col("item").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "item", "n")


def listener_average_set(spark: SparkSession, root: str, threshold: float = 0.65) -> DataFrame:
    """The frequent-title set of all listeners: one row with the sorted items."""
    kept = frequent_items(item_counts(prepared_sets(spark, root)), threshold=threshold)
    return kept.agg(F.sort_array(F.collect_list("item")).alias("items"))


def mismatched_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per listed song id: the plays and listeners the exclusion removes (0 when unplayed)."""
    ids = parse_mismatch_log(spark, root)
    plays = parse_play_log(spark, root).select("event_id", USER, "song_id").join(ids, on="song_id", how="left_semi")
    stats = item_play_stats(plays)
    zero = F.lit(0).cast("bigint")
    return ids.join(stats, on="song_id", how="left").select(
        "song_id", F.coalesce("n_plays", zero).alias("n_plays"), F.coalesce("n_listeners", zero).alias("n_listeners")
    )


def untitled_song_plays(spark: SparkSession, root: str) -> DataFrame:
    """Played, non-excluded song ids with no current title: they stay bare ids in the sets."""
    kept = exclude_mismatched_plays(spark, root)
    titles = current_song_titles(spark, root).select("song_id")
    return item_play_stats(kept.join(titles, on="song_id", how="left_anti"))


def merge_new_sets(store: TableStore, new_sets: DataFrame) -> DataFrame:
    """Add the items of ``new_sets`` (user_id, items) to the stored ``sets``.

    Returns the listeners who are new or gained an item: ``(user_id, old_items, items)``, ``old_items`` null for new ones. Only
    their rows are written. When nobody gained anything the store stays as it is.
    """
    stored = store.read("sets").select(USER, F.col("items").alias("old_items"))
    merged = F.sort_array(F.array_union("items", F.coalesce("old_items", F.array().cast("array<string>"))))
    grown = new_sets.join(stored, USER, "left").select(USER, "old_items", merged.alias("items"))
    grown = store.draft(grown.where(F.col("old_items").isNull() | (F.size("items") > F.size("old_items"))))
    if not grown.isEmpty():
        store.commit(merge={"sets": (grown.select(USER, "items"), USER)})
    return grown


def refresh_listener_sets(spark: SparkSession, root: str, cutoff: str = REFRESH_CUTOFF, store: str | None = None) -> DataFrame:
    """Merge the plays received from ``cutoff`` on into the stored set table.

    A store that does not exist yet is first built from the earlier plays. A merge changes the table in one step: one that is
    killed can be repeated, and one that is repeated changes nothing.
    """
    kept = TableStore(spark, store or new_output_folder(spark, "listener-set-table"))
    before = F.unix_micros("received_at") < F.lit(utc_micros(cutoff))
    if "sets" not in kept.names():
        kept.commit(replace={"sets": prepared_sets(spark, root, before)})
    merge_new_sets(kept, prepared_sets(spark, root, ~before))
    return kept.read("sets")


def cluster_listener_sets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the listener sets, then cluster all of them into ten groups."""
    out_dir = out_dir or new_output_folder(spark, "cluster-listeners")
    sets = run_preparation(spark, root, f"{out_dir}/prepared")
    fit = fit_clusters(sets, USER, k=K, max_iter=playlists.MAX_ITER, threshold=playlists.THRESHOLD, seed=playlists.SEED)
    playlists.save_fit(fit, f"{out_dir}/clusters", USER)
    return playlists.fit_rows(fit, USER)


def listener_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size and truncated percentage of each cluster when all prepared listener
    sets are clustered into ten groups, empty clusters included."""
    fit = fit_clusters(
        prepared_sets(spark, root), USER, k=K, max_iter=playlists.MAX_ITER, threshold=playlists.THRESHOLD, seed=playlists.SEED
    )
    return cluster_sizes(fit.assignments, K)


def assign_listeners_to_playlist_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each listener placed in the playlist cluster whose final centroid fits best."""
    centroids = playlists.fit_centroids(playlists.fit_playlists(spark, root))
    return assign_clusters(prepared_sets(spark, root), centroids, USER)


def suggest_cluster_titles(spark: SparkSession, root: str) -> DataFrame:
    """For each placed listener, the centroid titles of their cluster they do not hold yet."""
    centroids = playlists.fit_centroids(playlists.fit_playlists(spark, root))
    placed = assign_clusters(prepared_sets(spark, root), centroids, USER, keep_items=True).filter(
        F.col("cluster_id").isNotNull()
    )
    # The centroid table has one row per cluster: a bounded broadcast.
    cents = F.broadcast(centroids.select("cluster_id", F.col("items").alias("_centroid")))
    return placed.join(cents, on="cluster_id").select(
        USER, "cluster_id", F.sort_array(F.array_except("_centroid", "items")).alias("items")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant restates what the query of the same name returns, over the
# input tables registered as views; tests compare the Spark result with it.

PARSE_PLAY_LOG_SQL = (
    f"WITH {PLAY_FIELDS_CTE} SELECT DISTINCT event_id, f[1] AS user_id, f[2] AS song_id, played_at, received_at "
    "FROM fields WHERE len(f) >= 2"
)

PLAY_LOG_REJECTS_SQL = f"WITH {PLAY_FIELDS_CTE} SELECT DISTINCT event_id, line FROM fields WHERE len(f) < 2"

DEDUPE_PLAY_LOG_SQL = "SELECT DISTINCT event_id, line, played_at, received_at FROM play_log"

PARSE_MISMATCH_LOG_SQL = f"WITH {MISMATCH_IDS_CTE} SELECT song_id FROM mismatched"

MISMATCH_LOG_REJECTS_SQL = "SELECT line_no, line FROM mismatch_log WHERE NOT regexp_matches(line, '^[^<]*<[^ ]* ')"

PARSE_TRACK_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT record_no, song_id, title FROM valid"

CATALOG_REJECTS_SQL = f"WITH {CATALOG_CTE} SELECT record_no, line, len(f)::INTEGER AS n_fields FROM records WHERE len(f) <> 4"

CURRENT_SONG_TITLES_SQL = f"WITH {CATALOG_CTE} SELECT song_id, title, record_no FROM titles"

SHARED_TITLES_SQL = (
    f"WITH {CATALOG_CTE} SELECT title, count(*)::INTEGER AS n_song_ids, list_sort(list(song_id)) AS song_ids "
    "FROM titles GROUP BY title HAVING count(*) >= 2"
)

EXCLUDE_MISMATCHED_PLAYS_SQL = f"WITH {LISTENER_SETS_CTE} SELECT event_id, user_id, song_id FROM kept"

TRANSLATE_PLAYS_SQL = f"WITH {LISTENER_SETS_CTE} SELECT event_id, user_id, item FROM named"

LISTENER_SONG_ID_SETS_SQL = (
    f"WITH {PLAYS_CTE} SELECT user_id, list_sort(list_distinct(list(song_id))) AS song_ids FROM plays GROUP BY user_id"
)

PREPARE_LISTENER_SETS_SQL = f"WITH {LISTENER_SETS_CTE} SELECT user_id, items FROM listener_sets"

REFRESH_LISTENER_SETS_SQL = PREPARE_LISTENER_SETS_SQL

WRITE_LISTENER_SET_FILE_SQL = (
    f"WITH {LISTENER_SETS_CTE} SELECT array_to_string(items, '<SEP>') AS line FROM listener_sets"
)

LISTENER_SET_SIZES_SQL = f"WITH {LISTENER_SETS_CTE} SELECT user_id, len(items)::INTEGER AS n_items FROM listener_sets"

_TITLE_COUNTS = "title_counts AS (SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM listener_sets) GROUP BY item)"

LISTENER_TITLE_COUNTS_SQL = f"WITH {LISTENER_SETS_CTE}, {_TITLE_COUNTS} SELECT item, n FROM title_counts"

LISTENER_TOP_TITLES_SQL = (
    f"WITH {LISTENER_SETS_CTE}, {_TITLE_COUNTS} SELECT (row_number() OVER (ORDER BY n DESC, item))::INTEGER AS rank, "
    "item, n FROM title_counts QUALIFY rank <= 20"
)

LISTENER_AVERAGE_SET_SQL = (
    f"WITH {LISTENER_SETS_CTE}, {_TITLE_COUNTS} SELECT list_sort(list(item)) AS items FROM title_counts "
    "WHERE n::DOUBLE >= (SELECT max(n) FROM title_counts)::DOUBLE * 0.65::DOUBLE"
)

MISMATCHED_PLAY_COUNTS_SQL = (
    f"WITH {PLAYS_CTE}, {MISMATCH_IDS_CTE} SELECT m.song_id, count(p.event_id) AS n_plays, "
    "count(DISTINCT p.user_id) AS n_listeners FROM mismatched m LEFT JOIN plays p ON p.song_id = m.song_id GROUP BY m.song_id"
)

UNTITLED_SONG_PLAYS_SQL = (
    f"WITH {LISTENER_SETS_CTE} SELECT song_id, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners FROM kept "
    "WHERE song_id NOT IN (SELECT song_id FROM titles) GROUP BY song_id"
)

_LISTENER_FIT_SETS = "sets AS (SELECT user_id AS id, items FROM listener_sets)"

CLUSTER_LISTENER_SETS_SQL = (
    f"WITH {LISTENER_SETS_CTE}, {_LISTENER_FIT_SETS}, {fit_ctes('sets')} "
    "SELECT id AS user_id, cluster_id, similarity, iterations, stop_reason FROM final"
)

LISTENER_CLUSTER_SIZES_SQL = f"WITH {LISTENER_SETS_CTE}, {_LISTENER_FIT_SETS}, {fit_ctes('sets')} " + sizes_sql("final", K)

_PLAYLIST_FIT = (
    f"{PLAYLIST_SETS_CTE.replace('sets AS', 'psets AS', 1)}, {fit_ctes('psets')}"
)

ASSIGN_LISTENERS_TO_PLAYLIST_CLUSTERS_SQL = (
    f"WITH {LISTENER_SETS_CTE}, {_LISTENER_FIT_SETS}, {_PLAYLIST_FIT}, {assign_cte('placed', 'sets', 'final_centroids')} "
    "SELECT id AS user_id, cluster_id, similarity FROM placed"
)

SUGGEST_CLUSTER_TITLES_SQL = (
    f"WITH {LISTENER_SETS_CTE}, {_LISTENER_FIT_SETS}, {_PLAYLIST_FIT}, {assign_cte('placed', 'sets', 'final_centroids')} "
    "SELECT p.id AS user_id, p.cluster_id, list_sort(list_filter(c.items, lambda x: NOT list_contains(p.items, x))) AS items "
    "FROM placed p JOIN final_centroids c ON p.cluster_id = c.cluster_id"
)


def similar_listener_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Every pair of listeners whose title sets have Jaccard similarity >= 0.8."""
    pairs = similar_pairs(prepared_sets(spark, root), USER, threshold)
    return pairs.select(
        F.col("id_a").alias("user_a"),
        F.col("id_b").alias("user_b"),
        F.col("n_common").cast("int").alias("n_common"),
        F.col("n_total").cast("int").alias("n_total"),
        "similarity",
    )


SIMILAR_LISTENER_PAIRS_SQL = (
    f"WITH {LISTENER_SETS_CTE}, p AS (SELECT a.user_id AS user_a, b.user_id AS user_b, len(list_intersect(a.items, b.items)) AS c, "
    "len(list_distinct(list_concat(a.items, b.items))) AS t FROM listener_sets a JOIN listener_sets b ON a.user_id < b.user_id) "
    "SELECT user_a, user_b, c::INTEGER AS n_common, t::INTEGER AS n_total, c::DOUBLE / t AS similarity "
    "FROM p WHERE t > 0 AND c::DOUBLE / t >= 0.8"
)


# ---------------------------------------------------------------- streaming


def _run_listener_stream(spark: SparkSession, root: str, folder: str | None) -> str:
    from setfold.streaming import listeners as stream

    folder = folder or new_output_folder(spark, "listener-stream")
    plays = stream_table(spark, root, "play_log", PLAY_LOG_SCHEMA)
    queries = stream.start_listener_stream(
        plays, mismatch_table(spark, root), catalog_table(spark, root), f"{folder}/store", f"{folder}/checkpoint"
    )
    for q in queries:
        q.awaitTermination()
    return f"{folder}/store"


def stream_listener_sets(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Listener sets maintained from the play log read as a stream."""
    from setfold.streaming import listeners as stream

    return stream.current_listener_sets(spark, _run_listener_stream(spark, root, folder))


def stream_listener_title_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Listeners per title maintained from the play log read as a stream."""
    from setfold.streaming import listeners as stream

    return stream.current_title_counts(spark, _run_listener_stream(spark, root, folder))


STREAM_LISTENER_SETS_SQL = PREPARE_LISTENER_SETS_SQL
STREAM_LISTENER_TITLE_COUNTS_SQL = LISTENER_TITLE_COUNTS_SQL


# ---------------------------------------------------------------- approximate counts


def approx_listeners_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Estimated listeners per title, in one pass over the log; exact up to 16,384 listeners."""
    play_log = play_log_table(spark, root)
    plays = logs.parse_plays(play_log, keep=())
    kept = exclude_items(plays, logs.parse_mismatch_log(mismatch_table(spark, root)))
    named = translate_items(kept, current_song_titles(spark, root))
    return distinct_per_key(named, "item", "user_id")


def approx_top_played_songs(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The most played song ids, counted by distinct delivery, without de-duplicating the whole log."""
    plays = logs.parse_plays(play_log_table(spark, root), keep=("event_id",))
    heavy = heaviest_keys(plays, "song_id", "event_id", top)
    return heavy.select("rank", "song_id", F.col("count").alias("plays_est"))


