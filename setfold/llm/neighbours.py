"""Approximate nearest neighbours from hierarchical navigable small-world graphs.

Vectors are dealt into shards by hash. Every shard gets a graph of its own: each vector links to near
ones that lie in different directions, and a random few of them stand on higher levels too, each level
with about a sixteenth of the one below. A search enters at the top, walks to the nearest vector there
and goes down from it; on the lowest level it keeps a list of the nearest ones seen and stops when all
of them have been looked at. The answers of the shards are merged.

A graph is one row of a table: vectors and links are flat arrays. Rows with equal vectors share one
node, because links among many copies would cut a graph apart. A node keeps the smallest ids of its
rows, as many as an answer can hold. Vectors are inserted and searched many at a time, in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setfold.llm.tables import stored

LINKS = 16
_WAVE = 256


def _distances(vectors: np.ndarray, norms: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Squared distances, short of the query's own norm, of each query to its row of ``nodes``."""
    return norms[nodes] - 2 * np.matmul(vectors[nodes], queries[:, :, None])[:, :, 0]


def walk(vectors: np.ndarray, norms: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``width`` nearest nodes found for each query, nearest first (-1 where there are fewer), and their distances.

    All queries take a step at the same time: each looks at the links of the ``steps`` nearest nodes on its list that it has not looked at yet.
    """
    count = np.arange(len(queries))[:, None]
    seen = np.full((len(queries), len(links)), -1, np.int16)
    seen[count, start] = 0
    nodes = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), np.inf, np.float32)
    nodes[:, : start.shape[1]] = start
    near[:, : start.shape[1]] = _distances(vectors, norms, queries, start)
    looked = nodes < 0
    while True:
        turn = np.argsort(looked, axis=1, kind="stable")[:, :steps]
        open_ = ~np.take_along_axis(looked, turn, 1)
        if not open_.any():
            break
        np.put_along_axis(looked, turn, True, 1)
        found = np.where(open_[:, :, None], links[np.take_along_axis(nodes, turn, 1)], -1).reshape(len(queries), -1)
        fresh = (found >= 0) & (seen[count, found] < 0)
        found[~fresh] = -1
        # Of a node found twice in one step, only the place that wrote last stays.
        place = np.broadcast_to(np.arange(found.shape[1], dtype=np.int16), found.shape)
        row, column = np.nonzero(fresh)
        seen[row, found[row, column]] = place[row, column]
        fresh[row, column] = seen[row, found[row, column]] == place[row, column]
        away = np.where(fresh, _distances(vectors, norms, queries, found), np.inf)
        every = np.concatenate([near, away], 1)
        order = np.argsort(every, axis=1, kind="stable")[:, :width]
        near = np.take_along_axis(every, order, 1)
        nodes = np.take_along_axis(np.concatenate([nodes, found], 1), order, 1)
        looked = np.take_along_axis(np.concatenate([looked, ~fresh], 1), order, 1)
        nodes[np.isinf(near)], looked[np.isinf(near)] = -1, True
    return nodes, near


def _choose(vectors: np.ndarray, norms: np.ndarray, own: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links for each node of ``own`` among its candidates: the nearest first, passing over those nearer to a chosen one than to it.

    Places still free go to the nearest of those passed over. Candidates may repeat; -1 stands for none.
    """
    away = np.where((nodes >= 0) & (nodes != own[:, None]), _distances(vectors, norms, vectors[own], nodes) + norms[own][:, None], np.inf)
    order = np.argsort(away, axis=1, kind="stable")[:, : 3 * most]
    nodes, away = np.take_along_axis(nodes, order, 1), np.take_along_axis(away, order, 1)
    held = vectors[nodes]
    between = norms[nodes][:, :, None] + norms[nodes][:, None, :] - 2 * np.matmul(held, held.transpose(0, 2, 1))
    taken = np.zeros(nodes.shape, bool)
    rank = np.full(nodes.shape, 2, np.int8)
    for k in range(nodes.shape[1]):
        repeated = (nodes[:, :k] == nodes[:, k : k + 1]).any(1)
        real = np.isfinite(away[:, k]) & ~repeated
        apart = ~(taken[:, :k] & (between[:, k, :k] < away[:, k : k + 1])).any(1)
        taken[:, k] = real & apart
        rank[:, k] = np.where(taken[:, k], 0, np.where(real, 1, 2))
    best = np.argsort(rank, axis=1, kind="stable")[:, :most]
    chosen = np.where(np.take_along_axis(rank, best, 1) < 2, np.take_along_axis(nodes, best, 1), -1)
    return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)


def build_graph(vectors: np.ndarray, seed: int, width: int = 64) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of the nodes and, from the lowest level up, the links of each level: one row of ``2 * LINKS`` or ``LINKS`` nodes, -1 for none.

    Nodes that reach higher come first, so that a level holds the first so many of them.
    """
    heights = np.minimum(np.random.default_rng(seed).exponential(1 / np.log(LINKS), len(vectors)).astype(int), 8)
    order = np.argsort(-heights, kind="stable")
    vectors, heights = vectors[order].astype(np.float32), heights[order]
    norms = np.einsum("nd,nd->n", vectors, vectors)
    levels = [np.full((int((heights >= level).sum()), LINKS if level else 2 * LINKS), -1) for level in range(heights.max(initial=0) + 1)]
    done = 1
    while done < len(vectors):
        wave = np.arange(done, min(len(vectors), 2 * done, done + _WAVE))
        start = np.zeros((len(wave), 1), int)
        for level in range(len(levels) - 1, -1, -1):
            links = levels[level]
            held = wave[wave < len(links)]
            # Nodes that do not stand on this level only pass through it.
            found, _ = walk(vectors[:done], norms[:done], links[:done], vectors[wave], start, width if len(held) else 4)
            if len(held):
                mates = np.broadcast_to(held, (len(held), len(held)))
                _link(vectors, norms, links, held, np.concatenate([found[: len(held)], mates], 1))
            start = np.where(found[:, :4] < 0, found[:, :1], found[:, :4])
        done += len(wave)
    return order, levels


def _link(vectors: np.ndarray, norms: np.ndarray, links: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> None:
    """Link the nodes ``own`` to the best of their candidates, and those back to them."""
    most = links.shape[1]
    links[own, :LINKS] = _choose(vectors, norms, own, candidates, LINKS)
    target, source = links[own].ravel(), np.repeat(own, most)
    target, source = target[target >= 0], source[target >= 0]
    away = norms[source] - 2 * np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((away, target))
    target, source = target[order], source[order]
    named, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff(first, append=len(target)))
    # Of the nodes that link to one, the nearest compete for a link back.
    back = np.full((len(named), most), -1)
    near = place < most
    back[np.searchsorted(named, target[near]), place[near]] = source[near]
    links[named] = _choose(vectors, norms, named, np.concatenate([links[named], back], 1), most)


def search_graph(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """The up to ``width`` nodes found nearest to each query, -1 for none."""
    norms = np.einsum("nd,nd->n", vectors, vectors)
    start = np.zeros((len(queries), 1), int)
    for links in levels[:0:-1]:
        found, _ = walk(vectors, norms, links, queries, start, 4)
        start = np.where(found < 0, found[:, :1], found)
    return walk(vectors, norms, levels[0], queries, start, width)[0]


def usable(vector: str) -> str:
    """SQL condition: the vector is not null or zero and holds only finite numbers."""
    return f"{vector} is not null and forall({vector}, x -> x is not null and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0)"


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", answers: int = 10, shard_rows: int = 8192) -> DataFrame:
    """A search index of all usable vectors: one row per shard, written to the shared folder.

    Shards hold about ``shard_rows`` different vectors of one length. Rows with a null id, and vectors that are null, zero
    or hold null or non-finite numbers, are left out. The index can answer with up to ``answers`` rows per query.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(f"id is not null and {usable('vector')}")
    # Equal vectors are equally near to everything: only the smallest ids can be answers, one more than asked for because a query skips itself.
    ranked = rows.withColumn("place", F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= answers + 1)
    nodes = stored(ranked.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "distinct-vectors")
    sizes = nodes.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = nodes.withColumn("size", F.size("vector")).join(F.broadcast(sizes), "size")
    dealt = dealt.select("size", F.expr("pmod(xxhash64(vector), shards)").alias("shard"), "vector", "ids")

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(first=part["ids"].str[0]).sort_values("first", ignore_index=True)
        held = np.stack(part["vector"].to_list()).astype(np.float64)
        order, levels = build_graph(held, int(key[1]))
        ids = part["ids"].iloc[order]
        return pd.DataFrame(
            {
                "size": [key[0]],
                "shard": [key[1]],
                "vectors": [held[order].tobytes()],
                "links": [[level.astype(np.int32).tobytes() for level in levels]],
                "ids": [np.concatenate(ids.to_list()).tolist()],
                "copies": [ids.str.len().tolist()],
            }
        )

    schema = "size INT, shard BIGINT, vectors BINARY, links ARRAY<BINARY>, ids ARRAY<BIGINT>, copies ARRAY<INT>"
    return stored(dealt.groupBy("size", "shard").applyInPandas(build, schema), "vector-index")


class _Shard:
    def __init__(self, row: dict):
        self.exact = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["size"])
        self.vectors = self.exact.astype(np.float32)
        self.levels = [np.frombuffer(links, np.int32).reshape(-1, LINKS if level else 2 * LINKS) for level, links in enumerate(row["links"])]
        self.ids, self.ends = np.array(row["ids"]), np.cumsum(row["copies"])

    def answer(self, query_ids: np.ndarray, queries: np.ndarray, answers: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, row id and distance of the nearest rows found, at most ``answers`` for each query."""
        found = search_graph(self.vectors, self.levels, queries.astype(np.float32), width)
        apart = self.exact[found] - queries[:, None, :]
        away = np.where(found < 0, np.inf, np.sqrt(np.einsum("qnd,qnd->qn", apart, apart)))
        out = []
        for number, query in enumerate(query_ids):
            near = np.argsort(away[number], kind="stable")
            near = near[np.isfinite(away[number][near])]
            # With ties to the last node that could matter, so that ids can decide among them.
            near = near[away[number][near] <= away[number][near[min(answers, len(near) - 1)]]]
            nodes = found[number][near]
            copies = np.diff(self.ends, prepend=0)[nodes]
            places = np.concatenate([np.arange(self.ends[n] - c, self.ends[n]) for n, c in zip(nodes, copies)])
            ids, scores = self.ids[places], np.repeat(away[number][near], copies)
            order = np.lexsort((ids, scores))
            order = order[ids[order] != query][:answers]
            out.append((np.full(len(order), query), ids[order], scores[order]))
        return tuple(np.concatenate(column) for column in zip(*out))


def _answer_rows(batches: Iterator[pa.RecordBatch], answers: int, width: int) -> Iterator[pa.RecordBatch]:
    """Answers to the queries that follow each shard's graph in the sorted rows."""
    shard = None
    for batch in batches:
        graphs = np.flatnonzero(batch.column("query_id").is_null())
        for start, end in zip([0, *graphs], [*graphs, batch.num_rows]):
            part = batch.slice(start, end - start)
            if part.num_rows and not part.column("query_id")[0].is_valid:
                shard = _Shard(part.slice(0, 1).to_pylist()[0])
                part = part.slice(1)
            for first in range(0, part.num_rows, _WAVE):
                block = part.slice(first, _WAVE)
                queries = block.column("query").flatten().to_numpy().reshape(block.num_rows, -1)
                columns = shard.answer(block.column("query_id").to_numpy(), queries, answers, width)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "vec_id", "score"])


def nearest(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", answers: int = 10, width: int = 160, block_rows: int = 50_000) -> DataFrame:
    """The ``answers`` rows found nearest to each query: ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id.

    The score is the Euclidean distance of the original vectors in double precision. A query never finds rows of its own
    id. Queries that :func:`build_index` would leave out have no answers; an id that names several vectors is answered
    once, with what is nearest to any of them. ``width`` is how many nodes a search keeps on its list: more find more.
    """
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("query"))
    asked = asked.where(f"query_id is not null and {usable('query')}")
    blocks = max(1, -(-asked.count() // block_rows))
    # Every shard meets the queries in blocks; a block is sorted behind a copy of the shard's graph.
    shards = index.select("size", "shard")
    asked = asked.withColumn("size", F.size("query")).join(shards.groupBy("size").agg(F.collect_list("shard").alias("shards")), "size")
    asked = asked.select("size", F.explode("shards").alias("shard"), F.expr(f"pmod(xxhash64(query_id), {blocks})").alias("block"), "query_id", "query")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    rows = graphs.unionByName(asked, allowMissingColumns=True)
    rows = rows.repartition("size", "shard", "block").sortWithinPartitions("size", "shard", "block", F.col("query_id").asc_nulls_first())
    found = rows.mapInArrow(lambda batches: _answer_rows(batches, answers, width), "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= answers).select("query_id", "rank", "vec_id", "score")
