"""Document fingerprints from spot signatures.

A signature is a common word (the anchor) with the content words that follow it.
Where no anchor's chain reaches, as in lists and tables, every word is an anchor too, so
the set of a document's signatures covers its whole text. Documents are compared by the
Jaccard similarity of these sets. Two sets can only be as similar as the smaller is
to the larger in size: sets are dealt out by length, and pairs too far apart in
length are never compared. All of this runs in built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setfold.llm.tables import quantile_range

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux avec ce dans des du elle en est et il la le les par pas pour que qui sur un une "
    "como con de del el es las lo los no para por se su una y"
).split()
CHAIN = 3
#: The most ranges that documents are dealt into by id.
MOST_RANGES = 4096

_MARK = "\u0001"
_ANCHOR = "(?:" + "|".join(sorted(set(ANCHORS))) + ")"


def with_signatures(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the sorted distinct 64-bit signatures of column ``text``.

    Case and punctuation do not count. A word that no chain from a common word covers is an anchor
    itself; only the words just before it decide that, so an edit changes no signature far away. A text
    without letters or digits is its own single signature. Null and empty texts have none.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}]+", " "))
    # "on the mat" becomes "on<mark>the<mark>mat": one item per content word, with the anchors before it.
    marked = F.regexp_replace(plain, rf"(?<!\S)({_ANCHOR}) ", f"$1{_MARK}")
    words = F.col(f"{name}_words")

    def chain(word: Column, at: Column) -> Column:
        return F.xxhash64(F.substring_index(word, _MARK, -2), *(F.substring_index(F.get(words, at + n), _MARK, -1) for n in range(1, CHAIN)))

    def reached(at: Column) -> Column:
        """Whether the chain of a common word further back covers this word."""
        return F.greatest(*(F.coalesce(F.contains(F.get(words, at - n), F.lit(_MARK)), F.lit(False)) for n in range(1, CHAIN)))

    spots = F.transform(words, lambda word, at: F.when(F.contains(word, F.lit(_MARK)) | ~reached(at), chain(word, at)))
    found = F.when(F.get(words, F.lit(0)) == "", F.array(F.xxhash64(text))).otherwise(F.array_compact(spots))
    df = df.withColumn(f"{name}_words", F.split(marked, " ")).withColumn(name, found)
    chosen = F.when(F.coalesce(F.length(text), F.lit(0)) == 0, F.array().cast("array<long>")).otherwise(F.col(name))
    return df.withColumn(name, F.sort_array(F.array_distinct(chosen))).drop(f"{name}_words")


def fingerprint(signatures: Column) -> Column:
    """The signature set as text: 8 hexadecimal digits of each, in order; empty for an empty set."""
    return F.array_join(F.transform(signatures, lambda s: F.substring(F.lpad(F.hex(s), 16, "0"), 1, 8)), "")


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones.

    Where the lengths alone rule out ``least``, the sets are not compared and the result is 0.
    """
    small, large = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    common = F.size(F.array_intersect(left, right))
    return F.when(large == 0, 1.0).when((small == 0) | (small < F.lit(least) * large), 0.0).otherwise(common / (small + large - common))


def rarest_signatures(sets: DataFrame, least: float) -> DataFrame:
    """(set, key) for the rarest signatures of each row of (set, spots): so many that sets sharing none cannot reach ``least``."""
    each = sets.select("set", F.explode("spots").alias("key"))
    counted = each.join(each.groupBy("key").agg(F.count("*").alias("n")), "key")
    ranked = counted.groupBy("set").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("ranked"))
    size = F.size("ranked")
    rarest = F.slice("ranked", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)
    return ranked.select("set", F.explode(rarest).alias("rare")).select("set", "rare.key")


def similar_documents(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(a, b, similarity): the signature sets, each named by its smallest id, that are at least this similar.

    Equal sets are one set here. Sets are partitioned by length so that only neighbouring partitions
    can hold similar ones, and meet there over their rarest signatures, so that a frequent one does
    not pair all sets that hold it. Empty sets are similar to nothing.
    """
    sets = with_signatures(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "spots")
    sets = sets.where(F.size("spots") > 0).groupBy("spots").agg(F.min("id").alias("id"))
    size = F.size("spots")
    level = F.floor(F.log(size.cast("double")) / math.log(1 / least) + 1e-9)
    sets = sets.withColumn("level", level).withColumn("set", F.xxhash64("spots"))
    keys = sets.join(rarest_signatures(sets, least), "set").select("id", "spots", "level", "key")
    left = keys.select(F.col("id").alias("a"), F.col("spots").alias("left"), "key", F.explode(F.array(F.col("level"), F.col("level") + 1)).alias("level"), F.col("level").alias("own"))
    right = keys.select(F.col("id").alias("b"), F.col("spots").alias("right"), "key", "level")
    pairs = left.join(right, ["level", "key"]).where((F.col("own") < F.col("level")) | (F.col("a") < F.col("b")))
    scored = pairs.withColumn("similarity", likeness(F.col("left"), F.col("right"), least)).where(F.col("similarity") >= least)
    return scored.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").distinct()


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """Columns (doc_id, text) plus ``next_text`` and ``part``: the text of the next id, after the last the first's.

    Ids are cut into ranges at quantiles. The first row of every range is also sent to the range
    before it, so each range finds all its neighbours itself.
    """
    own, bounds = quantile_range(docs, "doc_id", ranges)
    first = docs.agg(F.min("doc_id").alias("low"), F.count_if(F.col("doc_id").isNull()).alias("nulls")).first()

    def place(part: Column, rank: int) -> Column:
        return F.struct(part.cast("int").alias("part"), F.lit(rank).alias("rank"))

    places = F.array_compact(F.array(
        place(own, 0),
        F.when(F.col("doc_id").isin(bounds), place(own - 1, 1)),
        F.when(F.col("doc_id").eqNullSafe(F.lit(None if first["nulls"] else first["low"])), place(F.lit(len(bounds)), 2)),
    ))
    dealt = docs.withColumn("place", F.explode(places)).select("doc_id", "text", "place.part", "place.rank")
    following = Window.partitionBy("part").orderBy("rank", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    return dealt.withColumn("next_text", F.lead("text").over(following))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with that copy and with the next document.

    In the copy, the last half of the characters gives way to as many from the start of the next
    document by id (after the last one: the first). Null texts count as empty. Repeated ids follow one
    another in a fixed order; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = max(1, min(MOST_RANGES, rows.count() // 1000))
    rows = with_next_text(rows, ranges)
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.left("text", F.col("n_chars").cast("int") - half)
    rows = rows.withColumn("edited", F.concat(kept, F.left(F.coalesce("next_text", F.lit("")), half)))
    rows = with_signatures(with_signatures(rows, "text", "spots"), "edited", "edited_spots")
    following = Window.partitionBy("part").orderBy("rank", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    rows = rows.withColumn("next_spots", F.lead("spots").over(following)).where("rank = 0")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"), fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.coalesce("next_spots", F.array().cast("array<long>"))).alias("near_next"),
    )
