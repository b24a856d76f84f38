"""SimHash near-duplicates: 64-bit text fingerprints that differ in a few bits at most.

Fingerprints within ``max_bits`` are found without comparing all pairs. They are
cut into ``max_bits + 2`` bit blocks, so two of the blocks agree in every pair
sought; each pair of blocks deals the fingerprints into buckets. Inside a bucket
they are sorted by Gray rank, which puts similar bit patterns side by side, and a
tree is built over the order: a node keeps the bits that all fingerprints below it
share. Two nodes are compared by their shared bits, and the differences found there
hold for everything below them, so whole groups are passed over, or linked, at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.llm.components import connected_components
from setfold.llm.tables import stored

HASH_SEED = 42
FANOUT = 8
#: Buckets with more fingerprints are dealt out as pairs of parts of this size.
PART_ROWS = 20_000

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """The unsigned 64-bit SimHash of every text.

    Words are what stands between ASCII white space, A-Z in lower case; shingles are hashed with XXH64
    and count as often as they occur. A text with fewer words is one shingle; one without any has 0.
    """
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for k, text in enumerate(texts):
        words = _WORDS.findall(text.translate(_LOWER)) if text else []
        if not words:
            continue
        runs = map(" ".join, zip(*(words[n:] for n in range(shingle_words)))) if len(words) > shingle_words else [" ".join(words)]
        hashes = np.fromiter((digest(r.encode("utf-8", "surrogatepass"), HASH_SEED) for r in runs), np.uint64)
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int32)
        out[k] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the binary-reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_links(bucket: np.ndarray, side: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of positions that link all codes within ``max_bits`` of each other in the same bucket.

    ``side`` is 0 in ordinary buckets; where it is 1 or 2, pairs are formed across both sides only.
    The pairs join the same codes as all near pairs would, but groups are joined by fewer of them.
    """
    if not len(codes):
        return np.zeros((0, 2), np.int64)
    order = np.lexsort((gray_rank(codes), side, bucket))
    bucket, side, codes = bucket[order], side[order], codes[order]
    head = np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (side[1:] != side[:-1])])
    group = np.cumsum(head) - 1
    place = np.arange(len(codes)) - np.flatnonzero(head)[group]
    # Levels of the tree: first child, number of children, bits set everywhere and bits set anywhere.
    first, count, every, some = np.arange(len(codes)), np.ones(len(codes), np.int64), codes, codes
    levels = [(first, count, every, some)]
    while place.any():
        place = place // FANOUT
        starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (place[1:] != place[:-1])]))
        every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
        levels.append((starts, np.diff(np.append(starts, len(group))), every, some))
        group, place = group[starts], place[starts]
    roots_bucket, roots_side = bucket[np.flatnonzero(head)], side[np.flatnonzero(head)]
    n = len(group)
    alone = np.flatnonzero(roots_side == 0)
    across = np.flatnonzero((roots_side[: n - 1] == 1) & (roots_side[1:] == 2) & (roots_bucket[: n - 1] == roots_bucket[1:]))
    leaf = [np.arange(len(codes))]  # first code below every node, per level
    for starts, _, _, _ in levels[1:]:
        leaf.append(leaf[-1][starts])
    found = []
    todo = [(len(levels) - 1, np.concatenate([alone, across]), np.concatenate([alone, across + 1]))]
    while todo:
        level, a, b = todo.pop()
        starts, sizes, every, some = levels[level]
        shared = ~((every[a] ^ some[a]) | (every[b] ^ some[b]))
        different = every[a] ^ every[b]
        near = np.bitwise_count(different & shared) <= max_bits
        whole = near & (np.bitwise_count(different | ~shared) <= max_bits)
        # All codes below both nodes are near each other: link them to the first one.
        same = a == b
        for x, y in ((a[whole], a[whole]), (a[whole & ~same], b[whole & ~same])):
            low, high = leaf[level][y], np.append(leaf[level], len(codes))[y + 1]
            members = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            found.append(np.stack([np.repeat(leaf[level][x], high - low), members], axis=1))
        rest = np.flatnonzero(near & ~whole)
        if level and len(rest):
            for at in range(0, len(rest), 20_000):
                x, y = a[rest[at : at + 20_000]], b[rest[at : at + 20_000]]
                pairs = sizes[x] * sizes[y]
                owner = np.repeat(np.arange(len(x)), pairs)
                k = np.arange(len(owner)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
                i, j = starts[x][owner] + k // sizes[y][owner], starts[y][owner] + k % sizes[y][owner]
                keep = (x != y)[owner] | (i <= j)
                todo.append((level - 1, i[keep], j[keep]))
    pairs = np.concatenate(found)
    return order[pairs[pairs[:, 0] != pairs[:, 1]]]


def _spanning(pairs: np.ndarray, n: int) -> np.ndarray:
    """A forest with the same components as the pairs, every node linked to the first of its component."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, pairs[:, 0], low[pairs[:, 1]])
        np.minimum.at(low, pairs[:, 1], low[pairs[:, 0]])
        low = low[low]
        if (low == before).all():
            break
    members = np.flatnonzero(low != np.arange(n))
    return np.stack([low[members], members], axis=1)


def near_fingerprints(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b): links between different values of ``codes.fp`` (signed long) that join all within ``max_bits``."""
    parts = max_bits + 2
    cuts = [64 * k // parts for k in range(parts + 1)]
    block = [((1 << cuts[k + 1]) - (1 << cuts[k])) for k in range(parts)]
    masks = [block[i] | block[j] for i, j in combinations(range(parts), 2)]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]  # as signed longs
    dealt = codes.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("way", "bits"))
    full = dealt.groupBy("way", "bits").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    parts_of = F.ceil(F.col("n") / PART_ROWS).cast("int")
    rows = dealt.join(full, ["way", "bits"]).withColumn("parts", parts_of)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.xxhash64("way", "bits", F.least("part", "other"), F.greatest("part", "other"))
    side = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    rows = rows.select(cell.alias("cell"), side.cast("byte").alias("side"), "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def links(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            bucket, side, fp = columns
            pairs = near_links(bucket, side, fp.view(np.uint64), max_bits)
            pairs = _spanning(pairs, len(fp)) if len(pairs) else pairs
            return pa.RecordBatch.from_arrays([pa.array(fp[pairs[:, 0]]), pa.array(fp[pairs[:, 1]])], ["a", "b"])

        for batch in batches:
            held.append(tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("cell", "side", "fp")))
            if sum(len(h[0]) for h in held) >= 200_000:
                joined = tuple(np.concatenate(c) for c in zip(*held))
                last = np.searchsorted(joined[0], joined[0][-1])  # the last bucket may go on in the next batch
                if last:
                    yield links(tuple(c[:last] for c in joined))
                held = [tuple(c[last:] for c in joined)]
        if held:
            yield links(tuple(np.concatenate(c) for c in zip(*held)))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is the SimHash in 16 hexadecimal digits; ``component_id`` the smallest id reachable
    over fingerprints within ``max_bits``, the row's own included. Null and empty texts have fingerprint
    zero and link like any other. A null id never names a group unless all its ids are null. Repeated
    rows give repeated results; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = fingerprints(batch["text"].to_pylist(), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes)], ["doc_id", "fp"])

    hashed = stored(rows.mapInArrow(hash_texts, f"doc_id {kind}, fp long"), "simhash")
    values = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-values")
    roots = connected_components(near_fingerprints(values.select("fp"), max_bits))
    rooted = values.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return hashed.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
