"""Mixing sources to target weights.

The corpus is cut, per source and in shuffled document order, into blocks of equal
size. The mix is a row of slots: the point of slot i in a golden-ratio sequence falls
into one source's share of the unit interval, and the slot's rank among that source's
slots names the block it takes; after the last block the source begins anew. The
points spread evenly, so every stretch of the mix is close to the target weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setfold.llm.tables import stored

GOLDEN = 0.6180339887498949
CHUNK_SLOTS = 1 << 16
#: Documents that one shuffling range of a source holds, about.
RANGE_DOCS = 2_000


def target_sizes(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3.0) -> dict[str | None, float]:
    """Share the total size of all sources by weight.

    Sources in code point order, null last, take the weights in turn. No target exceeds
    ``most_repeats`` times its source's size; the excess is shared again, by weight, among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[k % len(weights)]) for k, s in enumerate(order)}
    total, full = float(sum(sizes.values())), {s: 0.0 for s in order if not sizes[s]}
    while True:
        left = total - sum(full.values())
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        above = {s: most_repeats * sizes[s] for s in rest if share[s] > most_repeats * sizes[s]}
        if not above:
            return {s: full.get(s, share.get(s, 0.0)) for s in order}
        full |= above


def schedule_slots(spark, blocks: pd.DataFrame) -> DataFrame:
    """(slot, source_no, block) for sources given as rows (source_no, n_blocks, n_slots, most_slots).

    A slot is left out only where its source's rank reaches ``most_slots``.
    """
    slots = blocks["n_slots"].to_numpy(float)
    total = int(round(slots.sum()))
    edges = np.cumsum(slots) / max(slots.sum(), 1e-300)
    names, n_blocks, most = (blocks[c].to_numpy(np.int64) for c in ("source_no", "n_blocks", "most_slots"))

    def sources_of(chunk: int) -> np.ndarray:
        inside = np.arange(min(CHUNK_SLOTS, total - chunk * CHUNK_SLOTS))
        points = (chunk * ((CHUNK_SLOTS * GOLDEN) % 1.0) + inside * GOLDEN) % 1.0
        return np.minimum(np.searchsorted(edges, points, side="right"), len(edges) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["id"].to_pylist():
                n = np.bincount(sources_of(chunk), minlength=len(edges))
                columns = [pa.array(np.full(len(n), chunk)), pa.array(np.arange(len(n))), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "k", "n"])

    chunks = spark.range(-(-total // CHUNK_SLOTS))
    ahead = Window.partitionBy("k").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ranks = chunks.mapInArrow(count, "chunk long, k long, n long").withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
    starts = ranks.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("k", "before")))["before"].alias("before"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, before in zip(batch["chunk"].to_pylist(), batch["before"].to_pylist()):
                source = sources_of(chunk)
                order = np.argsort(source, kind="stable")
                n = np.bincount(source, minlength=len(edges))
                rank = np.empty(len(source), np.int64)
                rank[order] = np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n)
                rank += np.array(before, np.int64)[source]
                keep = np.flatnonzero(rank < most[source])
                columns = [pa.array(chunk * CHUNK_SLOTS + keep), pa.array(names[source[keep]]), pa.array((rank % n_blocks[source])[keep])]
                yield pa.RecordBatch.from_arrays(columns, ["slot", "source_no", "block"])

    return starts.mapInArrow(fill, "slot long, source_no long, block long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, block_words: int = 4096,
                least_blocks: int = 512, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables: every row with what the mix takes of it, the slots, and what each block holds.

    Rows: (row, doc_id, source_no, size, source_size, target, taken), sizes in words between ASCII white
    space; a null text has size 0. Slots: (slot, source_no, block). Blocks: (source_no, block, row, words).
    ``row`` numbers the rows of this run. Null ids and null sources are ordinary values, repeated rows
    count each; other columns are ignored. Sources are listed in one process, so they must be few
    compared to the documents.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
    rows = stored(plain.withColumn("row", F.monotonically_increasing_id()), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    sources = {None if pd.isna(s) else s: (int(z), int(n)) for s, z, n in totals.itertuples(index=False)}
    targets = target_sizes({s: z for s, (z, _) in sources.items()}, weights, most_repeats) if sources else {}
    plan = pd.DataFrame([(s, k, *sources[s], t) for k, (s, t) in enumerate(targets.items())], columns=["source", "source_no", "source_size", "n", "target"])
    held = plan["source_size"].clip(lower=1)
    plan["block_size"] = np.minimum(block_words, -(-held // least_blocks))
    plan["n_blocks"] = -(-held // plan["block_size"])
    plan["n_slots"] = plan["target"] * plan["n_blocks"] / held
    plan["most_slots"] = most_repeats * plan["n_blocks"]
    known = spark.createDataFrame(
        [tuple(r) for r in plan[["source", "source_no", "source_size", "n", "target", "block_size"]].astype(object).to_numpy()],
        "source string, source_no long, source_size long, n long, target double, block_size long",
    )
    rows = rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["source"])).drop("source")

    # Place of each row in its source's shuffled word stream: ranges of the hash order first, rows inside them second.
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    ranges = F.ceil(F.col("n") / RANGE_DOCS)
    rows = rows.withColumn("draw", draw).withColumn("range", F.floor(F.col("draw") / (F.lit(float(1 << 40)) / ranges)).cast("long"))
    ahead = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source_no", "range").agg(F.sum("size").alias("held"))
    starts = starts.select("source_no", "range", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_no", "range").orderBy("draw", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["source_no", "range"])
    placed = stored(placed.withColumn("start", F.col("start") + F.col("inside")), "placed")

    # All blocks of a source have block_size words; only its last one may have fewer.
    touched = F.expr("explode(sequence(start div block_size, (start + size - 1) div block_size))")
    words = F.expr("least(start + size, (block + 1) * block_size) - greatest(start, block * block_size)")
    blocks = placed.where("size > 0").withColumn("block", touched).select("source_no", "block", "row", words.alias("words"))
    slots = schedule_slots(spark, plan[plan["n_slots"] > 0])
    times = slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = blocks.join(times, ["source_no", "block"]).groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    result = placed.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return result.select("row", "doc_id", "source_no", "size", "source_size", "target", "taken"), slots, blocks
