"""Keep listener title sets and per-title listener counts up to date from a streaming play log.

The play log arrives as files. Each micro-batch is parsed, cleared of mismatched
songs and translated to titles; the (listener, title) pairs that no earlier batch
stored are new. The stored pairs are all the state there is: nothing is held in
memory between batches, and no row is ever too late. A batch compares its pairs
with all stored ones, so a backlog is read in few large batches.

The sink appends each micro-batch's new pairs, and the per-title count
increments they imply, under a folder named by the batch id; a batch that is
re-run after a failure overwrites its own folder, so restarts neither lose nor
double count. Malformed lines go to a quarantine folder through a file sink of
their own. Readers fold the appended batches into the current tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setfold.operators.prepare import distinct_pairs, exclude_items, translate_items
from setfold.sources import logs
from setfold.sources.tables import BATCH_BYTES

PAIR_SCHEMA = "user_id STRING, item STRING"


def play_log_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The play log files under ``folder`` as a stream, oldest files first."""
    schema = "event_id BIGINT, line STRING, played_at TIMESTAMP, received_at TIMESTAMP"
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def title_pairs(plays: DataFrame, mismatch_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct ``(user_id, item)`` pairs of raw play lines."""
    pairs = distinct_pairs(logs.parse_plays(plays, keep=()), "user_id", "song_id")
    kept = exclude_items(pairs, logs.parse_mismatch_log(mismatch_log))
    named = translate_items(kept, logs.current_titles(logs.parse_track_catalog(catalog)))
    return distinct_pairs(named, "user_id", "item")


def _write_batch(store: str, mismatch_log: DataFrame, catalog: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # What a stopped run may have left of this batch is not among the earlier ones.
        known = _read(spark, f"{store}/pairs", f"{PAIR_SCHEMA}, batch_id BIGINT").where(F.col("batch_id") < batch_id)
        new = title_pairs(batch, mismatch_log, catalog).join(known, ["user_id", "item"], "left_anti")
        new.write.mode("overwrite").parquet(f"{store}/pairs/batch_id={batch_id}")
        written = spark.read.schema(PAIR_SCHEMA).parquet(f"{store}/pairs/batch_id={batch_id}")
        increments = written.groupBy("item").agg(F.count("*").alias("n"))
        increments.write.mode("overwrite").parquet(f"{store}/counts/batch_id={batch_id}")

    return write


def start_listener_stream(
    plays: DataFrame,
    mismatch_log: DataFrame,
    catalog: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the pair stream and the quarantine stream; returns both queries.

    ``store`` receives ``pairs/``, ``counts/`` and ``rejects/``; ``checkpoint``
    holds the two queries' progress.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    main = (
        plays.select("line")
        .writeStream.foreachBatch(_write_batch(store, mismatch_log, catalog))
        .option("checkpointLocation", f"{checkpoint}/pairs")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    rejects = (
        plays.filter(~logs.play_is_wellformed("line"))
        .select("event_id", "line")
        .writeStream.format("parquet")
        .option("path", f"{store}/rejects")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .trigger(**trigger)
        .start()
    )
    return [main, rejects]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A batch folder set, or an empty table before the first batch has landed."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def current_listener_sets(spark: SparkSession, store: str) -> DataFrame:
    """The listener sets as of the last completed batch: ``(user_id, items)``."""
    pairs = _read(spark, f"{store}/pairs", PAIR_SCHEMA)
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_set("item")).alias("items"))


def current_title_counts(spark: SparkSession, store: str) -> DataFrame:
    """Listeners per title as of the last completed batch: ``(item, n)``."""
    counts = _read(spark, f"{store}/counts", "item STRING, n BIGINT")
    return counts.groupBy("item").agg(F.sum("n").cast("bigint").alias("n"))


def current_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined play lines, one row per event id."""
    return _read(spark, f"{store}/rejects", "event_id BIGINT, line STRING").dropDuplicates(["event_id"])
