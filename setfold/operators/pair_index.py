"""A stored index for finding the similar sets of new ones, batch by batch.

Building all pairs anew for every batch would compare the stored sets with each other again. The
index keeps the prefix items of every distinct set instead (see :mod:`setfold.operators.pairs`), and
only the prefixes of a batch are looked up in it.

Two similar sets share a prefix item only if both prefixes follow the same order of items. The order
is therefore fixed when the index is created: by how many of the first sets hold an item, unknown
items first. Build the index anew when most common items of the day were unknown then: results stay
right without it, but more candidates are looked at.

Tables in the store: ``settings``, ``item_counts`` (the order), ``members`` (id and set of every
indexed row), ``sets`` (distinct sets), ``prefixes`` and ``pairs`` (all pairs found so far).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.operators.pairs import can_be_similar, distinct_sets, item_frequencies, keyed_sets, near_bands, prefix_side, prefixes, verify_pairs
from setfold.sources.store import TableStore

PAIR_COLUMNS = "n_common INT, n_total INT, similarity DOUBLE"


def _keyed(sets: DataFrame, id_col: str) -> DataFrame:
    return keyed_sets(sets, id_col).dropDuplicates([id_col])


def create_pair_index(store: TableStore, sets: DataFrame, id_col: str, threshold: float = 0.8) -> None:
    """Index ``sets`` (id, items) without looking for pairs among them. Empty sets and null ids take no part.

    Ids must be unique; of rows with the same id one is indexed.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    spark = sets.sparkSession
    keyed = store.draft(_keyed(sets, id_col))
    distinct = store.draft(distinct_sets(keyed))
    counts = store.draft(item_frequencies(distinct))
    kind = sets.schema[id_col].dataType.simpleString()
    store.commit(
        replace={
            "settings": spark.createDataFrame([(float(threshold),)], "threshold DOUBLE"),
            "item_counts": counts,
            "members": keyed.select(id_col, "rep"),
            "sets": distinct,
            "prefixes": prefixes(distinct, counts, threshold),
            "pairs": spark.createDataFrame([], f"id_a {kind}, id_b {kind}, {PAIR_COLUMNS}"),
        }
    )


def add_to_pair_index(store: TableStore, sets: DataFrame, id_col: str) -> None:
    """Find the pairs of ``sets`` (id, items) with indexed rows and with each other, and index them, in one step.

    Rows whose id is indexed already are passed over, so a batch can be taken in twice.
    """
    threshold = store.read("settings").first()["threshold"]
    members, known = store.read("members"), store.read("sets")
    batch = store.draft(_keyed(sets, id_col).join(members, id_col, "left_anti"))
    if batch.isEmpty():
        return
    own = distinct_sets(batch)
    fresh = store.draft(own.join(known, "rep", "left_anti"))
    looked_up = store.draft(prefixes(own, store.read("item_counts"), threshold))
    added = looked_up.join(fresh, "rep", "left_semi")

    # The batch is the smaller side: its prefixes are copied to the neighbouring bands, the index is only read.
    index = store.read("prefixes").unionByName(added)
    met = prefix_side(looked_up, "a", near_bands()).join(prefix_side(index, "b"), ["item", "band"])
    candidates = met.where((F.col("rep_a") != F.col("rep_b")) & can_be_similar(threshold)).select("rep_a", "rep_b").distinct()
    similar = verify_pairs(candidates, known.unionByName(fresh), threshold, own)
    equal = own.select(F.col("rep").alias("rep_a"), F.col("rep").alias("rep_b"), F.col("size").alias("n_common"), F.col("size").alias("n_total"), F.lit(1.0).alias("similarity"))

    new = batch.select(F.col(id_col).alias("_new"), F.col("rep").alias("rep_a"))
    every = members.withColumn("_both_new", F.lit(False)).unionByName(batch.select(id_col, "rep", F.lit(True).alias("_both_new")))
    every = every.select(F.col(id_col).alias("_other"), F.col("rep").alias("rep_b"), "_both_new")
    # Two rows of the batch meet from both sides; one of the two meetings counts.
    pairs = similar.unionByName(equal).join(new, "rep_a").join(every, "rep_b").where(~F.col("_both_new") | (F.col("_new") < F.col("_other")))
    pairs = pairs.select(F.least("_new", "_other").alias("id_a"), F.greatest("_new", "_other").alias("id_b"), "n_common", "n_total", "similarity")
    store.commit(append={"members": batch.select(id_col, "rep"), "sets": fresh, "prefixes": added, "pairs": pairs})
