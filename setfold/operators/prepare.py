"""Set preparation: exclude listed items, translate ids to names, gather one set per entity.

The order is fixed: exclusion works on raw ids, translation happens after it,
and de-duplication is by name, so two ids sharing a name merge into one item.
Nothing is collected to the driver; the block list and the dictionary are
joined as tables, and Spark picks broadcast or sort-merge from their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.sources.logs import current_titles


def exclude_items(interactions: DataFrame, blocklist: DataFrame, item_col: str = "song_id") -> DataFrame:
    """Anti-join: drop rows whose item id equals (exactly) a listed id."""
    listed = blocklist.select(F.col(blocklist.columns[0]).alias(item_col)).filter(F.col(item_col).isNotNull())
    return interactions.join(listed, on=item_col, how="left_anti")


def translate_items(
    interactions: DataFrame,
    titles: DataFrame,
    item_col: str = "song_id",
    out_col: str = "item",
) -> DataFrame:
    """Replace each item id by its current title, falling back to the id itself.

    ``titles`` has one row per id (see :func:`setfold.sources.logs.current_titles`),
    so the left join never multiplies rows.
    """
    names = titles.select(F.col("song_id").alias("_tid"), F.col("title").alias("_title"))
    joined = interactions.join(names, interactions[item_col] == names["_tid"], "left")
    others = [c for c in interactions.columns if c != item_col]
    return joined.select(*others, F.coalesce("_title", item_col).alias(out_col))


def build_sets(named: DataFrame, entity_col: str, item_col: str = "item", out_col: str = "items") -> DataFrame:
    """One row per entity with its distinct items, sorted by code point.

    ``collect_set`` merges partial sets on the map side, so an entity that holds
    a large share of all rows still ships only its distinct items; the final set
    is bounded by the item vocabulary, not by the number of rows.
    """
    return (
        named.filter(F.col(entity_col).isNotNull() & F.col(item_col).isNotNull())
        .groupBy(entity_col)
        .agg(F.sort_array(F.collect_set(item_col)).alias(out_col))
    )


def distinct_pairs(interactions: DataFrame, entity_col: str, item_col: str) -> DataFrame:
    """Distinct (entity, item) pairs; repeats carry no weight in any set."""
    return interactions.select(entity_col, item_col).distinct()


def prepare_sets(
    plays: DataFrame,
    blocklist: DataFrame,
    titles: DataFrame,
    entity_col: str = "user_id",
    item_col: str = "song_id",
    out_col: str = "items",
) -> DataFrame:
    """Exclude, translate and gather, as one lazy plan.

    Repeated plays are collapsed first (with map-side partial aggregation), so
    the joins see each listener's song once however often it was played.
    """
    pairs = distinct_pairs(plays, entity_col, item_col)
    kept = exclude_items(pairs, blocklist, item_col)
    named = translate_items(kept, titles, item_col, "_item")
    return build_sets(named, entity_col, "_item", out_col)


def outdated_names(records: DataFrame) -> DataFrame:
    """What no longer is a current title, with the title to use instead: ``(item, new_name, n_songs)``.

    ``records`` are the valid catalog records ``(record_no, song_id, title)``. Listed are song ids and former titles. A
    former title leads to the current title of the songs that ever had it; ``new_name`` is null if these differ. What is
    both a song id and a former title counts as the song id.
    """
    current = current_titles(records).select("song_id", F.col("title").alias("new_name"))
    former = records.select("song_id", F.col("title").alias("item")).distinct().join(current, "song_id")
    # A common title may have very many songs, so only the first and last of their titles are kept.
    merged = former.groupBy("item").agg(F.min("new_name").alias("first"), F.max("new_name").alias("last"), F.count("*").alias("n_songs"))
    former = merged.select("item", F.when(F.col("first") == F.col("last"), F.col("first")).alias("new_name"), "n_songs", F.lit(1).alias("rule"))
    ids = current.select(F.col("song_id").alias("item"), "new_name", F.lit(1).cast("bigint").alias("n_songs"), F.lit(0).alias("rule"))
    names = ids.unionByName(former).groupBy("item").agg(F.min_by(F.struct("new_name", "n_songs"), "rule").alias("to"))
    return names.join(current.select(F.col("new_name").alias("item")), "item", "left_anti").select("item", "to.*")


def rename_items(sets: DataFrame, id_col: str, names: DataFrame, items_col: str = "items") -> DataFrame:
    """The sets with items replaced as ``names`` (item, new_name) says: ``(id, items, n_replaced)``.

    Items that become equal merge. Only replaced items are gathered again; the rest of a set never leaves its row.
    """
    held = sets.select(id_col, F.explode(items_col).alias("item"))
    found = held.join(names.where("new_name is not null").select("item", "new_name"), "item")
    changes = found.groupBy(id_col).agg(F.collect_list("item").alias("_old"), F.collect_set("new_name").alias("_new"))
    items = F.when(F.col("_old").isNull(), F.col(items_col)).otherwise(F.sort_array(F.array_union(F.array_except(items_col, "_old"), "_new")))
    replaced = F.when(F.col("_old").isNull(), 0).otherwise(F.size("_old"))
    return sets.join(changes, id_col, "left").select(id_col, items.alias("items"), replaced.alias("n_replaced"))


def shared_titles(titles: DataFrame) -> DataFrame:
    """Current titles held by two or more song ids, with those ids sorted."""
    return (
        titles.groupBy("title")
        .agg(
            F.count("*").cast("int").alias("n_song_ids"),
            F.sort_array(F.collect_list("song_id")).alias("song_ids"),
        )
        .filter(F.col("n_song_ids") >= 2)
    )


def item_play_stats(plays: DataFrame, item_col: str = "song_id") -> DataFrame:
    """Per item id: distinct plays (event ids) and distinct listeners."""
    return plays.groupBy(item_col).agg(
        F.count_distinct("event_id").alias("n_plays"),
        F.count_distinct("user_id").alias("n_listeners"),
    )
