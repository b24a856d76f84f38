"""Packing tokenized documents into training sequences of fixed length.

Sum-of-squares packing: the packer keeps, for every residual gap, the number of
open sequences with that gap, and puts each piece where the sum of the squares of
these counts becomes smallest. That keeps gaps of all sizes at hand, so later
pieces find one that they fill exactly. Pieces are packed in groups of bounded
size, each in its own task; a group leaves about one sequence partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.llm.tables import stored
from setfold.llm.tokens import encoder_for, text_slices

GROUP_PIECES = 10_000


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 2048,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens with ``end_id`` after them,
    whole if they fit into ``length``, else cut into pieces of it. A null or empty text is one piece
    that holds the end id only. ``tokenizer`` is the content of the tokenizer file."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    held = docs.sparkSession.sparkContext.broadcast(encoder_for(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held.value
        for whole in batches:
            for batch in text_slices(whole):
                ids, ends = encoder.encode_all(batch["text"], end_id)
                ids = np.ascontiguousarray(ids, "<u4")
                tokens = np.diff(ends, prepend=0)
                pieces = -(-tokens // length)
                owner = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sizes = np.minimum(length, tokens[owner] - piece * length)
                starts = (ends - tokens)[owner] + piece * length
                sums = [zlib.crc32(ids[at : at + n]) for at, n in zip(starts.tolist(), sizes.tolist())]
                columns = [batch["doc_id"].take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(piece * length), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])
        pa.default_memory_pool().release_unused()  # the process lives on and may next do something else

    return rows.mapInArrow(cut, schema)


def sum_of_squares(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; a new sequence is begun only where no open one has room.

    Larger pieces are placed first. Equal choices go to the smallest gap.
    """
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_count = np.zeros(length + 1, np.int64)
    open_with: list[list[int]] = [[] for _ in range(length + 1)]
    begun = 0
    for k in np.argsort(-sizes, kind="stable"):
        size = int(sizes[k])
        # Taking a sequence with gap g changes the sum by 2 * (count[g - size] - count[g]) + 2; a full one no longer counts.
        before = open_count[size:]
        change = open_count[: length + 1 - size] - before
        change[0] = -before[0] - 1
        change[before == 0] = length * len(sizes)
        gap = int(change.argmin()) + size
        if open_count[gap]:
            number = open_with[gap].pop()
            open_count[gap] -= 1
        else:
            number, gap, begun = begun, length, begun + 1
        sequence[k], offset[k] = number, length - gap
        if gap > size:
            open_with[gap - size].append(number)
            open_count[gap - size] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of ``document_pieces`` with the sequence each lies in and its offset there.

    Every row of ``docs`` is packed, repeated and null ones included; other columns are ignored.
    """
    pieces = stored(document_pieces(docs, tokenizer, end_id, length, id_col, text_col), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["group"].iloc[0])
        rows = rows.drop(columns="group").sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=sequence + (number << 32), offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, schema)
