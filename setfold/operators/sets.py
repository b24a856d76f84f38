"""Statistics over a bag of sets: item counts, the top count, the frequent-item average.

Sets are rows ``(…, items ARRAY<STRING>)`` with distinct items. Counting
explodes the arrays and aggregates with a partial (map-side) step, so only one
row per distinct (group, item) and partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.functions.similarity import common_count, ratio, union_count


def explode_items(sets: DataFrame, keep: Sequence[str] = (), items_col: str = "items", out_col: str = "item") -> DataFrame:
    """One row per (set, item); empty sets give no rows."""
    return sets.select(*keep, F.explode(items_col).alias(out_col))


def item_counts(sets: DataFrame, by: Sequence[str] = (), items_col: str = "items") -> DataFrame:
    """``(*by, item, n)``: the number of sets in each group that contain the item."""
    return explode_items(sets, by, items_col).groupBy(*by, "item").agg(F.count("*").alias("n"))


def max_item_count(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, max_n)``: the count of the most common item; which item does not matter."""
    return counts.groupBy(*by).agg(F.max("n").alias("max_n"))


def frequent_items(counts: DataFrame, by: Sequence[str] = (), threshold: float = 0.3) -> DataFrame:
    """Rows of ``counts`` with ``n >= max_n * threshold`` in double precision.

    The bar is relative to the top item's count, not to the number of sets,
    and inclusive. Without grouping keys the top count is a scalar subquery;
    with keys it is joined back on them (one row per group).
    """
    bar = F.lit(float(threshold))
    if not by:
        top = max_item_count(counts).scalar()
        return counts.filter(F.col("n").cast("double") >= top.cast("double") * bar)
    tops = max_item_count(counts, by)
    return counts.join(tops, on=list(by)).filter(F.col("n").cast("double") >= F.col("max_n").cast("double") * bar).drop("max_n")


def set_average(sets: DataFrame, by: Sequence[str] = (), threshold: float = 0.3, items_col: str = "items") -> DataFrame:
    """``(*by, items)``: the frequent-item average set of each group, sorted by code point."""
    kept = frequent_items(item_counts(sets, by, items_col), by, threshold)
    return kept.groupBy(*by).agg(F.sort_array(F.collect_list("item")).alias("items"))


def jaccard_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add ``n_common``, ``n_total`` and ``similarity`` for two set columns of each row."""
    return (
        pairs.withColumn("n_common", common_count(left, right))
        .withColumn("n_total", union_count(left, right))
        .withColumn("similarity", ratio(F.col("n_common"), F.col("n_total")))
    )
