"""Which saved playlists nearly repeat earlier ones, found as new playlists arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.operators.pair_index import add_to_pair_index, create_pair_index
from setfold.plans.playlists import ID, playlist_table
from setfold.plans.sql_parts import PLAYLIST_SETS_CTE
from setfold.sources.set_files import read_sets
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder, utc_micros

# Playlists saved before the first instant are indexed; the others arrive in a batch up to each further one, and a last batch.
ARRIVALS = ("2026-02-01 00:00:00", "2026-03-01 00:00:00")


def similar_new_playlists(spark: SparkSession, root: str, folder: str | None = None, arrivals: tuple[str, ...] = ARRIVALS) -> DataFrame:
    """Pairs of playlists with a similarity of 0.8 or more of which at least one is new.

    The index in ``folder`` is created from the stored playlists if it does not exist; then every batch is looked up in it and
    added. Playlists without a save time come with the last batch.
    """
    store = TableStore(spark, folder or new_output_folder(spark, "playlist-pair-index"))
    saved = F.unix_micros("created_at")
    part = sum((F.when(saved < utc_micros(moment), 0).otherwise(1) for moment in arrivals), F.lit(0))
    table = playlist_table(spark, root, (ID, "line", "created_at")).withColumn("part", part)
    if "members" not in store.names():
        create_pair_index(store, read_sets(table.where("part = 0"), ID), ID)
    for batch in range(1, len(arrivals) + 1):
        add_to_pair_index(store, read_sets(table.where(F.col("part") == batch), ID), ID)
    return store.read("pairs").withColumnsRenamed({"id_a": "playlist_a", "id_b": "playlist_b"})


SIMILAR_NEW_PLAYLISTS_SQL = (
    f"WITH {PLAYLIST_SETS_CTE}, stored AS (SELECT playlist_id FROM playlists WHERE created_at < TIMESTAMP '{ARRIVALS[0]}'), "
    "p AS (SELECT a.id AS playlist_a, b.id AS playlist_b, len(list_intersect(a.items, b.items)) AS c, "
    "len(list_distinct(list_concat(a.items, b.items))) AS t FROM sets a JOIN sets b ON a.id < b.id) "
    "SELECT playlist_a, playlist_b, c::INTEGER AS n_common, t::INTEGER AS n_total, c::DOUBLE / t AS similarity FROM p WHERE t > 0 AND c::DOUBLE / t >= 0.8 "
    "AND NOT (playlist_a IN (SELECT playlist_id FROM stored) AND playlist_b IN (SELECT playlist_id FROM stored))"
)
