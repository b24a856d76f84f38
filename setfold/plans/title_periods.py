"""How many listeners a title had in any period, from stored daily summaries of the play log.

A summary is a sketch of the listeners a title had on one day. Sketches of several days merge into
one for the period, in which a listener of many days counts once. They hold hashes of the listeners
themselves up to ``2 ** SKETCH_BITS``, so counts up to there are exact; beyond it they are estimates
with a standard error of 0.8 %.

Taking the same plays in twice, or late ones in a later step, needs no care: their listeners merge too.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.operators.prepare import exclude_items, translate_items
from setfold.operators.sketches import distinct_sketch
from setfold.plans import listeners
from setfold.plans.sql_parts import CATALOG_CTE, MISMATCH_IDS_CTE, PLAY_FIELDS_CTE
from setfold.sources import logs
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder

SKETCH_BITS = 14
MICROS_A_DAY = 86_400_000_000
PERIODS = (
    (date(2026, 1, 1), date(2026, 1, 31)),
    (date(2026, 1, 20), date(2026, 2, 16)),
    (date(2026, 1, 1), date(2026, 3, 31)),
)


def utc_day(moment: str) -> Column:
    """The UTC day of a timestamp column, whatever the session's time zone is."""
    return F.date_add(F.lit(date(1970, 1, 1)), F.floor(F.unix_micros(moment) / MICROS_A_DAY).cast("int"))


def titled_plays(spark: SparkSession, root: str) -> DataFrame:
    """The plays that the preparation keeps, redeliveries included, with their titles: ``(user_id, item, played_at)``."""
    plays = logs.parse_plays(listeners.play_log_table(spark, root, ("line", "played_at")), keep=("played_at",))
    kept = exclude_items(plays, listeners.parse_mismatch_log(spark, root))
    return translate_items(kept, listeners.current_song_titles(spark, root)).select("user_id", "item", "played_at")


def add_daily_listeners(store: TableStore, plays: DataFrame) -> None:
    """Store a summary per day and item of ``plays`` (user_id, item, played_at); plays without a time belong to no day.

    Days are UTC days. Rows are laid out by day, so a period reads little more than its own days.
    """
    daily = plays.where("played_at is not null").groupBy(utc_day("played_at").alias("day"), "item").agg(distinct_sketch("user_id", SKETCH_BITS).alias("listeners"))
    daily = daily.repartitionByRange("day", "item").sortWithinPartitions("day")
    store.commit(**{"append" if "daily_listeners" in store.names() else "replace": {"daily_listeners": daily}})


def listeners_in_periods(store: TableStore, periods: tuple[tuple[date, date], ...]) -> DataFrame:
    """``(first_day, last_day, item, n_est)`` for every period, first and last day included, and item played in it."""
    daily = store.read("daily_listeners")

    def period(first: date, last: date) -> DataFrame:
        merged = daily.where(F.col("day").between(first, last)).groupBy("item").agg(F.theta_union_agg("listeners", SKETCH_BITS).alias("listeners"))
        return merged.select(F.lit(first).alias("first_day"), F.lit(last).alias("last_day"), "item", F.theta_sketch_estimate("listeners").cast("double").alias("n_est"))

    return reduce(DataFrame.unionByName, [period(*days) for days in periods])


def listeners_per_title_by_period(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The listeners of every title in three overlapping periods, answered from the summaries in ``folder``, made if missing."""
    store = TableStore(spark, folder or new_output_folder(spark, "daily-listeners"))
    if "daily_listeners" not in store.names():
        add_daily_listeners(store, titled_plays(spark, root))
    return listeners_in_periods(store, PERIODS)


_PERIOD_ROWS = ", ".join(f"(DATE '{first}', DATE '{last}')" for first, last in PERIODS)

LISTENERS_PER_TITLE_BY_PERIOD_SQL = (
    f"WITH {PLAY_FIELDS_CTE}, {MISMATCH_IDS_CTE}, {CATALOG_CTE}, periods(first_day, last_day) AS (VALUES {_PERIOD_ROWS}), "
    "plays AS (SELECT played_at::DATE AS day, f[1] AS user_id, f[2] AS song_id FROM fields WHERE len(f) >= 2), "
    "named AS (SELECT day, user_id, coalesce(title, p.song_id) AS item FROM plays p LEFT JOIN titles t ON t.song_id = p.song_id "
    "WHERE p.song_id NOT IN (SELECT song_id FROM mismatched)) "
    "SELECT first_day, last_day, item, count(DISTINCT user_id)::DOUBLE AS n_est FROM periods JOIN named ON day BETWEEN first_day AND last_day GROUP BY ALL"
)
