"""What goes with what: titles that people save together, and titles to add to a playlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.operators.associations import frequent_pairs, learn_companions, popular_items, suggest_items
from setfold.plans.playlists import ID, read_playlist_sets
from setfold.plans.sql_parts import PLAYLIST_SETS_CTE
from setfold.sources.store import TableStore
from setfold.sources.tables import new_output_folder


def titles_saved_together(spark: SparkSession, root: str) -> DataFrame:
    """Title pairs that at least 5 playlists, and one in 1,000, hold: how strongly one title predicts the other."""
    pairs = frequent_pairs(read_playlist_sets(spark, root), ID)
    return pairs.select(F.col("item").alias("title"), F.col("other_item").alias("other_title"), "n_both", "confidence", "lift")


TITLES_SAVED_TOGETHER_SQL = (
    f"WITH {PLAYLIST_SETS_CTE}, total AS (SELECT count(*) AS n FROM sets), held AS (SELECT id, unnest(items) AS item FROM sets), "
    "counts AS (SELECT item, count(*) AS n FROM held GROUP BY item), "
    "pairs AS (SELECT a.item AS title, b.item AS other_title, count(*) AS n_both FROM held a JOIN held b ON a.id = b.id AND a.item <> b.item "
    "GROUP BY ALL HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT n FROM total)) "
    "SELECT title, other_title, n_both, n_both / x.n::DOUBLE AS confidence, (n_both / x.n::DOUBLE) / (y.n::DOUBLE / (SELECT n FROM total)) AS lift "
    "FROM pairs JOIN counts x ON x.item = title JOIN counts y ON y.item = other_title"
)


def hide_titles(sets: DataFrame, least: int = 5) -> DataFrame:
    """``(playlist_id, items, hidden)``: from each playlist of ``least`` titles or more one is hidden, the first by md5 of '<id>:<title>', then by title."""
    order = F.transform("items", lambda t: F.struct(F.md5(F.concat_ws(":", F.col(ID).cast("string"), t).cast("binary")).alias("draw"), t.alias("title")))
    hidden = F.when(F.size("items") >= least, F.array_min(order)["title"])
    return sets.select(ID, "items", hidden.alias("hidden")).select(
        ID, F.when(F.col("hidden").isNull(), F.col("items")).otherwise(F.array_except("items", F.array("hidden"))).alias("items"), "hidden"
    )


def complete_playlists(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ten further titles for every playlist that has a visible title, from a model of all visible titles.

    The store in ``folder`` gets the ``model``, the ``suggestions`` and a ``report``: how many hidden titles are among the ten, beside
    the number that suggesting the most popular titles finds.
    """
    store = TableStore(spark, folder or new_output_folder(spark, "playlist-completion"))
    store.commit(replace={"playlists": hide_titles(read_playlist_sets(spark, root))})
    visible = store.read("playlists")
    store.commit(replace={"model": learn_companions(visible, ID)})
    model = store.read("model")
    store.commit(replace={"suggestions": suggest_items(visible, ID, model).withColumnRenamed("item", "title")})
    tested = visible.where("hidden is not null")
    popular = popular_items(tested, ID, model.select("item", "n"), 10).select(ID, F.col("item").alias("title"))
    found = [
        rows.join(tested.select(ID, F.col("hidden").alias("title")), [ID, "title"], "left_semi").agg(F.lit(rule).alias("rule"), F.count("*").alias("hidden_found"))
        for rule, rows in (("companions", store.read("suggestions").select(ID, "title")), ("popularity", popular))
    ]
    store.commit(replace={"report": found[0].unionByName(found[1]).withColumn("hidden", F.lit(tested.count()))})
    return store.read("suggestions").select(ID, "rank", "title")
