"""Label playlists as they are saved, against the centroids of a finished fit.

The centroids are saved before the stream first starts and reused after every
restart; each micro-batch of new playlists is assigned with the same
rules as the batch fit and appended under a folder named by its batch id, so a
re-run batch replaces its own output. A label never changes once written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from setfold.operators.cluster import assign_clusters
from setfold.sources.set_files import read_sets
from setfold.sources.tables import BATCH_BYTES


def playlist_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    schema = "playlist_id BIGINT, line STRING, created_at TIMESTAMP"
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def fixed_centroids(spark: SparkSession, folder: str, fit) -> DataFrame:
    """The centroids saved in ``folder``; before the first start they are fitted by ``fit()`` and saved."""
    try:
        return spark.read.schema("cluster_id INT, items ARRAY<STRING>").parquet(folder)
    except AnalysisException:
        fit().select("cluster_id", "items").write.parquet(folder)
        return spark.read.schema("cluster_id INT, items ARRAY<STRING>").parquet(folder)


def start_labelling(
    playlists: DataFrame, centroids: DataFrame, store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Assign each arriving playlist to its closest centroid; labels go to ``store``."""
    fixed = centroids.select("cluster_id", "items").persist()

    def write(batch: DataFrame, batch_id: int) -> None:
        sets = read_sets(batch, "playlist_id")
        labels = assign_clusters(sets, fixed, "playlist_id")
        labels.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        playlists.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def current_labels(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select("playlist_id", "cluster_id", "similarity")
