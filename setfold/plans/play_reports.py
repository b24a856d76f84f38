"""Reports over the play log: what the preparation keeps of each day, and the weekly title chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setfold.functions.text import field, field_count, split_fields
from setfold.plans import listeners
from setfold.plans.sql_parts import CATALOG_CTE, MISMATCH_IDS_CTE, PLAY_FIELDS_CTE
from setfold.plans.title_periods import titled_plays, utc_day
from setfold.sources.logs import PLAY_SEPARATOR

CHART_LENGTH = 20


def daily_preparation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of receipt, how many play log rows the set preparation drops for each reason, and how many it keeps.

    A row counts under the first reason that fits: redelivered, malformed, mismatched, untitled (kept as a bare song id), titled.
    """
    log = listeners.play_log_table(spark, root, ("event_id", "line", "received_at"))
    # Rows of one delivery id are equal, so they merge before the shuffle.
    events = log.groupBy("event_id").agg(F.count("*").alias("copies"), F.first("line").alias("line"), F.first("received_at").alias("received_at"))
    fields = events.select(utc_day("received_at").alias("day"), "copies", split_fields(F.col("line"), PLAY_SEPARATOR).alias("f"))
    formed = F.coalesce(field_count("f") >= 2, F.lit(False))
    rows = fields.select("day", "copies", formed.alias("formed"), F.when(formed, field("f", 0)).alias("user_id"), F.when(formed, field("f", 1)).alias("song_id"))
    listed = listeners.parse_mismatch_log(spark, root).withColumn("listed", F.lit(True))
    titles = listeners.current_song_titles(spark, root).select("song_id", F.lit(True).alias("has_title"))
    rows = rows.join(listed, "song_id", "left").join(titles, "song_id", "left")
    kept = F.col("formed") & F.col("listed").isNull()
    return rows.groupBy("day").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_redelivered"),
        F.count_if(~F.col("formed")).alias("n_malformed"),
        F.count_if(F.col("formed") & F.col("listed").isNotNull()).alias("n_mismatched"),
        F.count_if(kept & F.col("has_title").isNull()).alias("n_untitled"),
        F.count_if(kept & F.col("has_title").isNotNull()).alias("n_titled"),
        F.count_distinct(F.when(kept, F.col("user_id"))).alias("n_listeners"),
    )


def weekly_title_chart(spark: SparkSession, root: str) -> DataFrame:
    """The titles with the most listeners of every week (Monday to Sunday, UTC), with their course through the charts so far.

    Ties go to the lower title by code point. A play counts in the week it was played, however late it arrives.
    """
    day = utc_day("played_at")
    plays = titled_plays(spark, root).where("played_at is not null").select(F.date_sub(day, F.weekday(day)).alias("week"), "item", "user_id")
    counts = plays.groupBy("week", "item").agg(F.count_distinct("user_id").alias("n_listeners"))
    order = Window.partitionBy("week").orderBy(F.desc("n_listeners"), "item")
    chart = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CHART_LENGTH)
    course = Window.partitionBy("item").orderBy("week")
    last_week = F.lag("week").over(course) == F.date_sub("week", 7)
    return chart.select(
        "week",
        "rank",
        "item",
        "n_listeners",
        F.when(last_week, F.lag("rank").over(course)).alias("previous_rank"),
        F.row_number().over(course).alias("weeks_on_chart"),
        F.min("rank").over(course).alias("peak_rank"),
    )


DAILY_PREPARATION_REPORT_SQL = (
    f"WITH {PLAY_FIELDS_CTE}, {MISMATCH_IDS_CTE}, {CATALOG_CTE}, "
    "numbered AS (SELECT received_at::DATE AS day, f, row_number() OVER (PARTITION BY event_id) AS copy FROM fields), "
    "reasons AS (SELECT day, f[1] AS user_id, CASE WHEN copy > 1 THEN 'redelivered' WHEN f IS NULL OR len(f) < 2 THEN 'malformed' "
    "WHEN f[2] IN (SELECT song_id FROM mismatched) THEN 'mismatched' WHEN f[2] IN (SELECT song_id FROM titles) THEN 'titled' ELSE 'untitled' END AS reason FROM numbered) "
    "SELECT day, count(*) AS n_rows, count(*) FILTER (reason = 'redelivered') AS n_redelivered, count(*) FILTER (reason = 'malformed') AS n_malformed, "
    "count(*) FILTER (reason = 'mismatched') AS n_mismatched, count(*) FILTER (reason = 'untitled') AS n_untitled, count(*) FILTER (reason = 'titled') AS n_titled, "
    "count(DISTINCT user_id) FILTER (reason IN ('untitled', 'titled')) AS n_listeners FROM reasons GROUP BY day"
)

WEEKLY_TITLE_CHART_SQL = (
    f"WITH {PLAY_FIELDS_CTE}, {MISMATCH_IDS_CTE}, {CATALOG_CTE}, "
    "plays AS (SELECT date_trunc('week', played_at::DATE)::DATE AS week, f[1] AS user_id, f[2] AS song_id FROM fields WHERE len(f) >= 2 AND played_at IS NOT NULL), "
    "counts AS (SELECT week, coalesce(title, p.song_id) AS item, count(DISTINCT user_id) AS n_listeners FROM plays p LEFT JOIN titles t ON t.song_id = p.song_id "
    "WHERE p.song_id NOT IN (SELECT song_id FROM mismatched) GROUP BY ALL), "
    "chart AS (SELECT *, (row_number() OVER (PARTITION BY week ORDER BY n_listeners DESC, item))::INTEGER AS rank FROM counts QUALIFY rank <= 20) "
    "SELECT c.week, c.rank, c.item, c.n_listeners, (SELECT rank FROM chart b WHERE b.item = c.item AND b.week = c.week - 7) AS previous_rank, "
    "(SELECT count(*)::INTEGER FROM chart b WHERE b.item = c.item AND b.week <= c.week) AS weeks_on_chart, "
    "(SELECT min(rank) FROM chart b WHERE b.item = c.item AND b.week <= c.week) AS peak_rank FROM chart c"
)
