"""Near-duplicate embeddings: all pairs of vectors with at least a given cosine.

On the unit sphere a cosine is a distance, so balls can be ruled out by their radii.
Vectors are dealt into blocks around pivots; two blocks meet only if their covering
radii leave room for a pair. A meeting builds a cover tree over each block (levels of
centres whose radii halve) and walks both trees at once, dropping every pair of nodes
whose centres are further apart than both radii and the distance sought. What remains
is compared vector by vector, so the links are exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.llm.components import connected_components
from setfold.llm.tables import stored

BLOCK_ROWS = 8192
#: Smaller nodes are not divided; neither are nodes whose points lie too far apart to be covered by this many centres.
LEAF_ROWS = 64
MOST_CENTRES = 64


@dataclass
class Node:
    """Some vectors of a block, all within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2.0 - 2.0 * (a @ b.T), 0.0))


def cover_tree(units: np.ndarray, rows: np.ndarray | None = None, centre: np.ndarray | None = None, reach: float = 2.0) -> Node:
    """Tree over unit vectors: the children of a node cover its points with balls of half its reach."""
    rows = np.arange(len(units)) if rows is None else rows
    centre = units[rows[0]] if centre is None else centre
    node = Node(rows, centre, float(_distances(units[rows], centre[None]).max()), [])
    reach = min(reach, 2 * node.radius) / 2
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    left, balls = rows, []
    while len(left) and len(balls) < MOST_CENTRES:
        middle = units[left[0]] if balls else centre
        inside = _distances(units[left], middle[None])[:, 0] <= reach
        if inside.any():
            balls.append((left[inside], middle))
        else:
            balls.append((left[:1], units[left[0]]))
            inside[0] = True
        left = left[~inside]
    if len(left) > len(rows) // 2:  # spread too thinly: no ball of this size holds many
        return node
    node.children = [cover_tree(units, own, middle, reach) for own, middle in balls]
    if len(left):
        node.children.append(Node(left, centre, float(_distances(units[left], centre[None]).max()), []))
    return node


def near_pairs(a: np.ndarray, b: np.ndarray | None, least: float):
    """Arrays of positions (i, j) of vectors with a cosine of at least ``least``; without ``b``, i < j within ``a``."""
    reach = math.sqrt(2.0 - 2.0 * least) + 1e-9
    left = cover_tree(a)
    right = left if b is None else cover_tree(b)
    other = a if b is None else b
    todo = [(left, right)]
    while todo:
        x, y = todo.pop()
        if x is not y and _distances(x.centre[None], y.centre[None])[0, 0] > x.radius + y.radius + reach:
            continue
        if not x.children and not y.children:
            for at in range(0, len(x.rows), 1024):
                rows = x.rows[at : at + 1024]
                i, j = np.nonzero(a[rows] @ other[y.rows].T >= least)
                i, j = rows[i], y.rows[j]
                keep = i < j if x is y else slice(None)
                yield i[keep], j[keep]
        elif x is y:
            todo += [(p, q) for k, p in enumerate(x.children) for q in x.children[k:]]
        elif x.children and (not y.children or x.radius >= y.radius):
            todo += [(p, y) for p in x.children]
        else:
            todo += [(x, q) for q in y.children]


def _units(raw: pd.Series) -> np.ndarray:
    rows = np.frombuffer(b"".join(raw), "<f8").reshape(len(raw), -1)
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def _meet(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links found between two blocks, or inside one: per vector their number and a common root."""
    sides = [group[group["side"] == s] for s in (0, 1)]
    both = pd.concat(sides)
    copies, links, root = both["copies"].to_numpy(), np.zeros(len(both), np.int64), np.arange(len(both))
    units = [_units(s["raw"]) for s in sides if len(s)]
    shift = len(sides[0]) if len(units) == 2 else 0
    found = []
    for i, j in near_pairs(units[0], units[1] if shift else None, least):
        j = j + shift
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        # Only what joins groups not joined yet is kept for the components.
        fresh = root[i] != root[j]
        found.append((i[fresh], j[fresh]))
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
    changed = True
    while changed and found:
        before = root.copy()
        for i, j in found:
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
        root = root[root]
        changed = (before != root).any()
    code = both["code"].to_numpy()
    keep = links > 0
    return pd.DataFrame({"code": code[keep], "links": links[keep], "root": code[root[keep]]})


def similar_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors are linked if their cosine, in double precision, is at least ``least``. ``component_id`` is
    the smallest id that links lead to, the row's own included, and ``kept`` marks the row that has it.
    Null, empty and zero vectors and those with null or non-finite components link with nothing; so do
    vectors of different lengths. Repeated rows are linked copies; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))

    def pack(batches):
        for batch in batches:
            packed = []
            for v in batch["v"]:
                x = v.values.to_numpy(zero_copy_only=False) if v.is_valid and len(v) else np.zeros(0)
                x = x / np.abs(x).max() if len(x) and np.isfinite(x).all() and x.any() else None
                packed.append(None if x is None else (x + 0.0).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["vec_id"], pa.array(packed, pa.binary())], ["row", "vec_id", "raw"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    rows = stored(rows.mapInArrow(pack, f"row long, vec_id {kind}, raw binary"), "vectors")
    usable = rows.where("raw is not null")
    values = usable.groupBy("raw").agg(F.min("row").alias("code"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    values = stored(values.withColumn("size", F.length("raw")), "vector-values")

    # Pivots: about one per block, chosen by hash; their number is the input's divided by the block size.
    total = values.count()
    share = int(min(1.0, 1.0 / BLOCK_ROWS) * (1 << 30))
    chosen = values.where(F.pmod(F.xxhash64(F.lit("pivot"), "raw"), F.lit(1 << 30)) < share) if total > BLOCK_ROWS else values.limit(0)
    pivots: dict[int, np.ndarray] = {size: _units(own["raw"]) for size, own in chosen.select("raw", "size").toPandas().groupby("size")}
    held = spark.sparkContext.broadcast(pivots)

    def nearest(batches):
        for batch in batches:
            frame = batch.to_pandas()
            cell = np.zeros(len(frame), np.int64)
            for size, own in frame.groupby("size").indices.items():
                if size in held.value:
                    cell[own] = (_units(frame["raw"].iloc[own]) @ held.value[size].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    placed = values.select("code", "copies", "raw", "size").mapInArrow(nearest, "code long, copies long, raw binary, size int, cell long")
    placed = stored(placed, "vector-cells")
    cells = placed.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    blocks = placed.join(cells, ["size", "cell"]).withColumn("part", F.pmod(F.xxhash64("code"), F.col("parts")))

    def cover(group: pd.DataFrame) -> pd.DataFrame:
        units = _units(group["raw"])
        centre = units.mean(axis=0)
        radius = float(np.sqrt(((units - centre) ** 2).sum(axis=1)).max())
        return pd.DataFrame({"size": [int(group["size"].iloc[0])], "cell": [int(group["cell"].iloc[0])], "part": [int(group["part"].iloc[0])], "centre": [centre], "radius": [radius]})

    # One ball per block, so a block's partners can be told without its vectors.
    balls = blocks.groupBy("size", "cell", "part").applyInPandas(cover, "size int, cell long, part long, centre array<double>, radius double").toPandas()
    reach, partners = math.sqrt(2.0 - 2.0 * least) + 1e-9, []
    for size, own in balls.groupby("size"):
        centres, radii = np.stack(own["centre"].tolist()), own["radius"].to_numpy()
        for k, (cell, part) in enumerate(zip(own["cell"], own["part"])):
            near = np.sqrt(((centres - centres[k]) ** 2).sum(axis=1)) <= radii + radii[k] + reach
            partners.append((int(size), int(cell), int(part), k, [int(n) for n in np.flatnonzero(near)]))
    plan = spark.createDataFrame(partners, "size int, cell long, part long, block long, partners array<long>")
    meetings = blocks.join(F.broadcast(plan), ["size", "cell", "part"]).withColumn("other", F.explode("partners"))
    meetings = meetings.select(
        "size", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "code", "copies", "raw",
    )
    found = meetings.groupBy("size", "a", "b").applyInPandas(lambda group: _meet(group, least), "code long, links long, root long")
    found = stored(found, "vector-links")
    links = found.groupBy("code").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("code", "root"), "code", "root").withColumnRenamed("node", "code")
    named = values.join(links, "code", "left").join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(groups, "root").select("raw", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.join(named, "raw", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
