"""All pairs of sets with Jaccard similarity at or above a threshold.

Exact search (:func:`similar_pairs`) uses prefix filtering: order items from
rarest to most common; two sets with similarity >= t must share one of the
first ``|A| - ceil(t |A|) + 1`` items of each (their prefixes). Only prefix
items are joined, and only between sets whose sizes can reach t (sizes are
bucketed into geometric length bands, and a set meets only its own and the
neighbouring bands).

Common items bring together ever more sets that have little else in common. Two
cheap bounds rule nearly all of these out before any pair is shuffled: how many
items can still follow the shared one in both orders, and how many bits differ
between the sets' parity sketches (each item flips one of 128 bits, so similar
sets differ in few). What is left is verified exactly. For speed, prefixes hold
hashes of items; a shared hash can only add a candidate.

Equal sets are collapsed first into one representative, so a set saved many
times is searched once; the pairs among its copies, and between the copies of
two similar sets, are produced by joins at the end, where every joined row is
an output row.

Approximate search (:func:`approx_similar_pairs`) replaces prefixes by MinHash
band signatures; candidates are verified exactly, so every returned pair has its
exact similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setfold.functions.similarity import ratio

# Slack for floating-point products in the filters; filters only widen with it.
_EPS = 1e-9

# Common items each make up at least one in so many of all items in sets, so there are no more of them than this.
_MOST_COMMON = 1 << 21


def keyed_sets(sets: DataFrame, id_col: str) -> DataFrame:
    """``(id, rep, size, items)`` of the non-empty sets with an id; equal sets have the same ``rep``, 128 bits of a digest of their sorted items."""
    items = F.sort_array("items")
    rep = F.unhex(F.substring(F.sha2(F.to_json(items), 256), 1, 32))
    return sets.where((F.size("items") > 0) & F.col(id_col).isNotNull()).select(id_col, rep.alias("rep"), F.size("items").alias("size"), items.alias("items"))


def distinct_sets(keyed: DataFrame) -> DataFrame:
    """``(rep, size, items)``, one row per distinct set."""
    # The size comes last: so every reader needs the same columns, and Spark shuffles the sets once for all of them.
    # For the same reason the null test that joins add stands here already.
    return keyed.select("rep", "items").where("rep is not null").dropDuplicates(["rep"]).select("rep", F.size("items").alias("size"), "items")


def _representatives(sets: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``(rep, size, items)`` per distinct non-empty set and ``(id, rep, size)`` per set."""
    keyed = keyed_sets(sets, id_col)
    return distinct_sets(keyed), keyed.select(id_col, "rep", "size")


def verify_pairs(candidates: DataFrame, reps: DataFrame, threshold: float, first: DataFrame | None = None) -> DataFrame:
    """Exact similarity of candidate representative pairs ``(rep_a, rep_b)``; keeps those >= threshold.

    ``first`` are the sets that ``rep_a`` may name, if not all ``reps``.
    """
    a = (reps if first is None else first).select(F.col("rep").alias("rep_a"), F.col("items").alias("_a"))
    b = reps.select(F.col("rep").alias("rep_b"), F.col("items").alias("_b"))
    j = candidates.join(a, on="rep_a").join(b, on="rep_b")
    common = F.size(F.array_intersect("_a", "_b"))
    total = F.size(F.array_union("_a", "_b"))
    scored = j.select("rep_a", "rep_b", common.alias("n_common"), total.alias("n_total"))
    scored = scored.withColumn("similarity", ratio(F.col("n_common"), F.col("n_total")))
    return scored.filter(F.col("similarity") >= F.lit(float(threshold)))


def _expand(rep_pairs: DataFrame, members: DataFrame, id_col: str) -> DataFrame:
    """Turn representative pairs into id pairs, and add the pairs among equal copies."""
    ma = members.select(F.col(id_col).alias("_ia"), F.col("rep").alias("rep_a"))
    mb = members.select(F.col(id_col).alias("_ib"), F.col("rep").alias("rep_b"))
    across = rep_pairs.join(ma, on="rep_a").join(mb, on="rep_b").select(
        F.least("_ia", "_ib").alias("id_a"),
        F.greatest("_ia", "_ib").alias("id_b"),
        "n_common",
        "n_total",
        "similarity",
    )
    copies = (
        members.alias("x")
        .join(members.alias("y"), on="rep")
        .filter(F.col(f"x.{id_col}") < F.col(f"y.{id_col}"))
        .select(
            F.col(f"x.{id_col}").alias("id_a"),
            F.col(f"y.{id_col}").alias("id_b"),
            F.col("x.size").alias("n_common"),
            F.col("x.size").alias("n_total"),
            F.lit(1.0).alias("similarity"),
        )
    )
    return across.unionByName(copies)


def _band(size_col, threshold: float):
    """Geometric length band: sizes that can reach the threshold lie in the same or a neighbouring band."""
    if threshold >= 1.0:
        return size_col.cast("int")
    # The slack keeps exact powers of 1 / threshold in the band they begin.
    return F.floor(F.log(size_col.cast("double")) / F.lit(math.log(1.0 / threshold)) + F.lit(_EPS)).cast("int")


def _hashed_items(reps: DataFrame) -> DataFrame:
    return reps.select("rep", "size", F.explode("items").alias("item")).select("rep", "size", F.xxhash64("item").alias("item"))


def item_frequencies(reps: DataFrame) -> DataFrame:
    """``(item, freq)``: how many sets hold each item, given by its hash."""
    return _hashed_items(reps).groupBy("item").agg(F.count("*").alias("freq"))


def common_frequencies(reps: DataFrame) -> DataFrame:
    """The frequencies of common items alone: a bounded table, small enough to be sent to every task."""
    total = reps.agg(F.sum("size").alias("total"))
    common = item_frequencies(reps).join(F.broadcast(total), F.col("freq") * F.lit(_MOST_COMMON) >= F.col("total"))
    return common.select("item", "freq")


def prefixes(reps: DataFrame, freq: DataFrame, threshold: float) -> DataFrame:
    """``(rep, size, item, pos, low, high, band)``: the first items of each set by ``freq`` (item, freq), rarest first, items it lacks before all.

    ``pos`` is the item's place in that order, from 1; ``low`` and ``high`` are the set's parity sketch.
    """
    ranked = _hashed_items(reps).join(freq, on="item", how="left").withColumn("freq", F.coalesce("freq", F.lit(0)))
    prefix_len = F.col("size") - F.ceil(F.col("size").cast("double") * F.lit(threshold) - F.lit(_EPS)) + 1
    whole = Window.partitionBy("rep")
    slot = F.shiftrightunsigned("item", 32).bitwiseAND(127).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63))
    low, high = (F.bit_xor(F.when(half, bit).otherwise(F.lit(0).cast("bigint"))).over(whole) for half in (slot < 64, slot >= 64))
    return (
        ranked.select("rep", "size", "item", low.alias("low"), high.alias("high"), F.row_number().over(whole.orderBy("freq", "item")).alias("pos"))
        .filter(F.col("pos") <= prefix_len)
        .select("rep", "size", "item", "pos", "low", "high", _band(F.col("size"), threshold).alias("band"))
    )


def prefix_side(prefix: DataFrame, side: str, band: Column | str = "band") -> DataFrame:
    """Prefixes as one side of a join on ``item`` and ``band``; the other columns end in ``_<side>``."""
    named = [F.col(c).alias(f"{c}_{side}") for c in ("rep", "size", "pos", "low", "high")]
    return prefix.select("item", (F.col(band) if isinstance(band, str) else band).alias("band"), *named)


def near_bands() -> Column:
    """The band of a set and its two neighbours, as rows."""
    return F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))


def can_be_similar(threshold: float) -> Column:
    """Whether two sets that meet at a prefix item can be as similar as ``threshold``. True for similar sets at the first item they share."""
    a, b, t = F.col("size_a").cast("double"), F.col("size_b").cast("double"), float(threshold)
    sizes = (b >= a * F.lit(t) - F.lit(_EPS)) & (a >= b * F.lit(t) - F.lit(_EPS))
    common = F.ceil((a + b) * F.lit(t / (1.0 + t)) - F.lit(_EPS))
    follow = F.least(F.col("size_a") - F.col("pos_a"), F.col("size_b") - F.col("pos_b")) + 1
    differ = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    return sizes & (follow >= common) & (differ <= a + b - 2 * common)


def _prefix_candidates(reps: DataFrame, threshold: float) -> DataFrame:
    """Candidate representative pairs ``(rep_a, rep_b)`` by prefix filtering within size bands."""
    # With the common items at hand in every task, sets stay where they are; the others all count as rare, in a fixed order.
    prefix = prefixes(reps, F.broadcast(common_frequencies(reps)), threshold)
    # The first set of a pair is the larger one, so the second is of its band or the one below.
    smaller = prefix_side(prefix, "b", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    met = prefix_side(prefix, "a").join(smaller, on=["item", "band"])
    ordered = (F.col("size_a") > F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("rep_a") < F.col("rep_b")))
    return met.filter(ordered & can_be_similar(threshold)).select("rep_a", "rep_b").distinct()


def similar_pairs(sets: DataFrame, id_col: str, threshold: float = 0.8) -> DataFrame:
    """``(id_a, id_b, n_common, n_total, similarity)`` for every pair with ``id_a < id_b``
    and Jaccard similarity >= ``threshold`` (0 < threshold <= 1). Two empty sets never pair.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    reps, members = _representatives(sets, id_col)
    return _expand(verify_pairs(_prefix_candidates(reps, threshold), reps, threshold), members, id_col)


def approx_similar_pairs(
    sets: DataFrame,
    id_col: str,
    threshold: float = 0.6,
    bands: int = 30,
    rows: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Near-duplicate pairs by MinHash LSH: ``(id_a, id_b, n_common, n_total, similarity)``.

    Each distinct set gets ``bands * rows`` seeded min-hashes; two sets become
    candidates when all ``rows`` hashes of some band agree. The probability
    that a pair of similarity ``s`` is found is ``1 - (1 - s**rows)**bands``
    (0.996 at s = 0.8 with 30 bands of 8). Candidates are verified
    exactly and kept at ``similarity >= threshold``; hashing is seeded, so the
    result is repeatable.

    With eight hashes to a band, only sets that are largely the same share a bucket, and equal
    sets are one there, so buckets stay small and their size does not change the result.
    """
    reps, members = _representatives(sets, id_col)
    n_hash = bands * rows
    exploded = reps.select("rep", F.explode("items").alias("item"))
    hashes = exploded.select("rep", *[F.xxhash64(F.lit(seed + i), "item").alias(f"h{i}") for i in range(n_hash)])
    mins = hashes.groupBy("rep").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(n_hash)])
    signatures = mins.select(
        "rep",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("sig"))
                    for b in range(bands)
                ]
            )
        ).alias("_s"),
    ).select("rep", "_s.band", "_s.sig")
    a = signatures.select(F.col("rep").alias("rep_a"), "band", "sig")
    b = signatures.select(F.col("rep").alias("rep_b"), "band", "sig")
    candidates = a.join(b, on=["band", "sig"]).filter(F.col("rep_a") < F.col("rep_b")).select("rep_a", "rep_b").distinct()
    return _expand(verify_pairs(candidates, reps, threshold), members, id_col)
