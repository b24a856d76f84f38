"""Which items stand together in sets: pair counts, and suggestions learned from them.

Items that few sets hold are left out before pairing, so the pairs of even a very long set stay
bounded by the number of frequent items. Long sets are cut into blocks whose pairs are dealt out
over all tasks.

Frequent items are few, because an item must be in a certain share of the sets to be one. So they are
numbered, and pairs are counted and moved as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setfold.operators.sets import item_counts

BLOCK_ITEMS = 128


def _numbered(items: DataFrame) -> DataFrame:
    """``(item, number)`` of frequent items; numbers follow the order of the items."""
    return items.select("item", F.row_number().over(Window.orderBy("item")).alias("number"))


def _number_pairs(sets: DataFrame, id_col: str, numbers: DataFrame, items_col: str) -> DataFrame:
    """``(a, b, n_both)`` with ``a < b``: the sets that hold both items, given by their numbers."""
    held = sets.select(id_col, F.explode(items_col).alias("item")).join(F.broadcast(numbers), "item")
    kept = held.groupBy(id_col).agg(F.sort_array(F.collect_list("number")).alias("kept")).where(F.size("kept") > 1)
    blocks = kept.selectExpr(f"transform(sequence(0, (size(kept) - 1) div {BLOCK_ITEMS}), b -> slice(kept, 1 + cast(b as int) * {BLOCK_ITEMS}, {BLOCK_ITEMS})) as blocks")
    first = blocks.selectExpr("blocks", "posexplode(blocks) as (i, left)")
    both = first.selectExpr("left", "explode(slice(blocks, i + 1, size(blocks))) as right")
    # Dealt out evenly, whichever set the blocks come from.
    pairs = both.repartition(sets.sparkSession.sparkContext.defaultParallelism * 4).selectExpr("right", "explode(left) as a").selectExpr("a", "explode(right) as b")
    return pairs.where("a < b").groupBy("a", "b").agg(F.count("*").alias("n_both"))


def _named(rows: DataFrame, numbers: DataFrame, number: str, name: str) -> DataFrame:
    """``rows`` with the item ``name`` of each ``number``."""
    return rows.join(F.broadcast(numbers.select(F.col("number").alias(number), F.col("item").alias(name))), number)


def pair_counts(sets: DataFrame, id_col: str, counts: DataFrame, items_col: str = "items") -> DataFrame:
    """``(item_a, item_b, n_both)`` with ``item_a < item_b``: the sets that hold both, for the frequent items listed in ``counts``."""
    numbers = _numbered(counts)
    pairs = _number_pairs(sets, id_col, numbers, items_col)
    return _named(_named(pairs, numbers, "a", "item_a"), numbers, "b", "item_b").select("item_a", "item_b", "n_both")


def frequent_pairs(sets: DataFrame, id_col: str, least: int = 5, per_sets: int = 1000, items_col: str = "items") -> DataFrame:
    """How strongly one item of a frequent pair predicts the other: ``item, other_item, n_both, confidence, lift``.

    A pair is frequent if at least ``least`` sets, and at least one in ``per_sets``, hold both items. Each has two rows, one per
    direction. ``confidence`` is the share of the sets with ``item`` that hold ``other_item`` too, ``lift`` that share over
    the share among all sets, empty ones included.
    """
    total = sets.count()
    bar = max(least, -(-total // per_sets))
    counts = item_counts(sets, items_col=items_col).where(F.col("n") >= bar)
    pairs = pair_counts(sets, id_col, counts, items_col).where(F.col("n_both") >= bar)
    directions = F.explode(F.array(F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("other_item")), F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("other_item"))))
    rows = pairs.select(directions.alias("pair"), "n_both").select("pair.*", "n_both")
    rows = rows.join(counts.withColumnRenamed("n", "n_item"), "item").join(counts.select(F.col("item").alias("other_item"), F.col("n").alias("n_other")), "other_item")
    both, total = F.col("n_both").cast("double"), F.lit(float(total))
    # One product over another, so that both directions get the very same lift.
    lift = both * total / (F.col("n_item").cast("double") * F.col("n_other").cast("double"))
    return rows.select("item", "other_item", "n_both", (both / F.col("n_item")).alias("confidence"), lift.alias("lift"))


def learn_companions(sets: DataFrame, id_col: str, most: int = 50, least: int = 2, per_sets: int = 10_000, items_col: str = "items") -> DataFrame:
    """A suggestion model: ``item, n, companions``, one row per item of any set.

    ``companions`` are the up to ``most`` items that the largest shares of the sets with ``item`` hold too, as structs of
    ``weight`` (that share) and ``other``. Items that fewer than ``least`` sets or one in ``per_sets`` hold have none.
    """
    counts = item_counts(sets, items_col=items_col)
    bar = max(least, -(-sets.count() // per_sets))
    numbers = _numbered(counts.where(F.col("n") >= bar))
    pairs = _number_pairs(sets, id_col, numbers, items_col)
    rows = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "n_both").select("pair.*", "n_both")
    best = Window.partitionBy("a").orderBy(F.desc("n_both"), "b")
    near = rows.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    near = _named(_named(near, numbers, "a", "item"), numbers, "b", "other").join(counts, "item")
    near = near.groupBy("item").agg(F.collect_list(F.struct((F.col("n_both") / F.col("n")).alias("weight"), "other")).alias("companions"))
    return counts.join(near, "item", "left")


def _most_popular(sets: DataFrame, counts: DataFrame, answers: int) -> DataFrame:
    """One row: ``popular``, as many of the items that most sets hold as the longest set can hold already, and ``answers`` more."""
    longest = sets.agg(F.max(F.size("items"))).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "item").limit(longest + answers)
    order = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "item")))
    return F.broadcast(top.agg(order["item"].alias("popular")))


def _lacking(popular: str, held: F.Column, answers: int | F.Column) -> F.Column:
    """The first ``answers`` of the ``popular`` items that are not ``held``."""
    return F.slice(F.array_except(F.slice(popular, F.lit(1), F.size(held) + answers), held), F.lit(1), F.lit(answers) if isinstance(answers, int) else answers)


def popular_items(sets: DataFrame, id_col: str, counts: DataFrame, answers: int) -> DataFrame:
    """For each set the ``answers`` items that most sets hold and it does not: ``(id, item, place)``, places from 1. Ties go by item."""
    offered = sets.crossJoin(_most_popular(sets, counts, answers)).select(id_col, _lacking("popular", F.col("items"), answers).alias("offered"))
    return offered.select(id_col, F.posexplode("offered").alias("place", "item")).select(id_col, "item", (F.col("place") + 1).alias("place"))


def suggest_items(sets: DataFrame, id_col: str, model: DataFrame, answers: int = 10) -> DataFrame:
    """The ``answers`` items that each non-empty set lacks most: ``(id, rank, item)``, best first.

    An item scores the sum of its weights as a companion of the set's items. Where companions run out,
    the items that most sets hold follow.

    Only frequent items have companions, so the model goes to the sets: these are dealt out by id once, and
    the many scores of a set never leave its task.
    """
    learned = model.where("companions is not null").select("item", F.explode("companions").alias("c")).select("item", "c.other", "c.weight")
    numbers = _numbered(learned.select("item").union(learned.select("other")).distinct())
    # An item is no suggestion to sets that hold it, whatever else speaks for it.
    itself = numbers.select("item", F.col("item").alias("other"), F.lit(float("-inf")).alias("weight"))
    coded = learned.unionByName(itself).join(numbers.withColumnRenamed("item", "other"), "other")
    coded = coded.groupBy("item").agg(F.collect_list(F.struct("number", "weight")).alias("companions"))

    points = sets.where(F.size("items") > 0).select(id_col, "items").repartition(id_col)
    near = points.select(id_col, F.explode("items").alias("item")).join(F.broadcast(coded), "item").select(id_col, F.explode("companions").alias("c"))
    # Rounded, because the order of a sum may move its last digits.
    scored = near.groupBy(id_col, F.col("c.number").alias("number")).agg(F.sum("c.weight").alias("score")).where(F.col("score") > float("-inf"))
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(F.round("score", 9).desc(), "number"))
    found = _named(scored.withColumn("place", place).where(F.col("place") <= answers), numbers, "number", "item")
    found = found.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("place", "item")))["item"].alias("found"))

    rows = points.join(found.hint("merge"), id_col, "left").crossJoin(_most_popular(sets, model.select("item", "n"), 2 * answers))
    rows = rows.select(id_col, "items", "popular", F.coalesce("found", F.array().cast("array<string>")).alias("found"))
    rest = _lacking("popular", F.concat("items", "found"), F.lit(answers) - F.size("found"))
    return rows.select(id_col, F.posexplode(F.concat("found", rest)).alias("rank", "item")).select(id_col, (F.col("rank") + 1).alias("rank"), "item")


def distinctive_items(assigned: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` items that lead each cluster: ``(cluster_id, rank, item, n_members, cluster_share, overall_share)``.

    An item leads by the share of the cluster's sets that hold it less the share of all sets that do, those without a
    cluster included. Leads are compared exactly, ties go by item, and leads of 0 or below rank too.
    """
    wide = "decimal(18,0)"
    in_clusters = assigned.select("cluster_id", F.explode("items").alias("item")).groupBy("item", "cluster_id").agg(F.count("*").alias("n_members"))
    # At most one row per cluster and item is left, so no window over an item is large.
    counts = in_clusters.withColumn("n_all", F.sum("n_members").over(Window.partitionBy("item"))).where("cluster_id is not null")
    sizes = assigned.groupBy("cluster_id").agg(F.count("*").alias("size")).withColumn("total", F.sum("size").over(Window.partitionBy()))
    rows = counts.join(sizes, "cluster_id")
    lead = F.col("n_members").cast(wide) * F.col("total").cast(wide) - F.col("n_all").cast(wide) * F.col("size").cast(wide)
    rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy(lead.desc(), "item"))
    shares = (F.col("n_members") / F.col("size")).alias("cluster_share"), (F.col("n_all") / F.col("total")).alias("overall_share")
    return rows.withColumn("rank", rank).where(F.col("rank") <= most).select("cluster_id", "rank", "item", "n_members", *shares)
