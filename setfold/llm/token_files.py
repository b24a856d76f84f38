"""Token files: the ids of a corpus in document order, in a compact byte-aligned coding.

Ids are replaced by their frequency rank over the corpus, so common ones are small
numbers, and each rank takes one to four bytes. Its length minus one stands in two
bits of a separate stream of control bytes, four ids to a byte, which lets a reader
find all borders with one table lookup per control byte instead of a loop.

A set of token files is a folder with ``blocks`` (rows of binary streams, each for
some documents in ascending id order) and ``codebook`` (the id of every rank). Both
are written by Spark, so any store that Spark writes to can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.llm.tokens import encoder_for, text_slices
from setfold.sources.tables import new_output_folder

#: Byte lengths that each control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BLOCK_TOKENS = 1 << 20


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) streams of unsigned 32-bit numbers."""
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    parts = np.ascontiguousarray(ranks, "<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), parts[np.arange(4) < sizes[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``encode_ranks`` was given."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(sizes) - sizes
    padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    out = padded[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        out[longer] |= padded[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, put ``end_id`` after it and write all ids under ``path``, which must not exist.

    Null and empty texts hold the end id only; null ids come first and repeated rows are kept.
    ``tokenizer`` is the content of the tokenizer file. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    held = spark.sparkContext.broadcast(encoder_for(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held.value
        for batch in batches:
            for part in text_slices(batch):
                ids, ends = encoder.encode_all(part["text"], end_id)
                flat = ids.astype("<u4" if ids.max(initial=0) > 0xFFFF else "<u2")
                # Large offsets hold any block; Spark takes plain binary rows.
                offsets = np.append(0, ends * flat.itemsize)
                raw = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
                width = pa.array(np.full(len(ends), flat.itemsize, np.int32))
                yield pa.RecordBatch.from_arrays([part["doc_id"], width, raw.cast(pa.binary())], ["doc_id", "width", "ids"])
        pa.default_memory_pool().release_unused()  # the process lives on and may next do something else

    plain = new_output_folder(spark, "token-ids")
    encoded = rows.mapInArrow(encode, f"doc_id {kind}, width int, ids binary")
    encoded.write.option("compression", "zstd").parquet(plain)
    encoded = spark.read.schema(encoded.schema).parquet(plain)

    def ids_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(i, f"<u{w}") for i, w in zip(batch["ids"].to_pylist(), batch["width"].to_pylist())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for width in (2, 4):
                every = b"".join(batch.filter(pc.equal(batch["width"], width))["ids"].to_pylist())
                seen = np.bincount(np.frombuffer(every, f"<u{width}"))
                total = np.pad(total, (0, max(0, len(seen) - len(total))))
                total[: len(seen)] += seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    # One row per token id: bounded by the vocabulary.
    counts = encoded.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    book = counts.toPandas().sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)
    rank_of = np.zeros(int(book.max()) + 1 if len(book) else 1, np.uint32)
    rank_of[book] = np.arange(len(book), dtype=np.uint32)
    ranks = spark.sparkContext.broadcast(rank_of)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, block = TaskContext.get().partitionId(), 0, 0
        owners, texts = [], []

        def flush() -> pa.RecordBatch:
            nonlocal start, block
            flat = np.concatenate(texts)
            control, data = encode_ranks(ranks.value[flat])
            sizes = pa.array([[len(t) for t in texts]], pa.list_(pa.int64()))
            keys = pa.ListArray.from_arrays([0, len(owners)], pa.concat_arrays(owners))
            columns = [pa.array([v], k) for v, k in ((shard, pa.int32()), (block, pa.int32()), (start, pa.int64()), (len(flat), pa.int64()))]
            start, block = start + len(flat), block + 1
            return pa.RecordBatch.from_arrays([*columns, keys, sizes, pa.array([control]), pa.array([data])], names)

        held_tokens = 0
        for batch in batches:
            for k, ids in enumerate(ids_of(batch)):
                owners.append(batch["doc_id"].slice(k, 1))
                texts.append(ids)
                held_tokens += len(ids)
                if held_tokens >= BLOCK_TOKENS:
                    yield flush()
                    owners, texts, held_tokens = [], [], 0
        if texts:
            yield flush()

    names = ["shard", "block", "start", "n_tokens", "doc_ids", "sizes", "control", "data"]
    schema = f"shard int, block int, start long, n_tokens long, doc_ids array<{kind}>, sizes array<long>, control binary, data binary"
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, schema).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(bytearray(book.astype("<u4").tobytes()),)], "ids binary").coalesce(1).write.parquet(f"{path}/codebook")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over the document's ids as
    little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    book = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{path}/codebook").first()["ids"]))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_of = np.frombuffer(book.value, "<u4")
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch[c][k] for c in batch.schema.names}
                ids = id_of[decode_ranks(row["control"].as_py(), row["data"].as_py(), row["n_tokens"].as_py())]
                sizes = row["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, sizes)]
                columns = [row["doc_ids"].values, pa.array(ends - sizes + row["start"].as_py()), pa.array(sizes), pa.array(sums, pa.int64())]
                shard = pa.array(np.full(len(sizes), row["shard"].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays([*columns, shard], ["doc_id", "local", "n_tokens", "ids_crc32", "shard"])

    found = blocks.mapInArrow(decode, f"doc_id {kind}, local long, n_tokens long, ids_crc32 long, shard int")
    # One row per shard: as many as the files were written by tasks.
    totals = {r["shard"]: r["n"] for r in blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()}
    before, starts = 0, []
    for shard in sorted(totals):
        starts.append((shard, before))
        before += totals[shard]
    offsets = spark.createDataFrame(starts, "shard int, before long")
    return found.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("local") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
