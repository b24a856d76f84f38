"""Helpers shared by the corpus operators: written intermediates and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from setfold.sources.tables import new_output_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = new_output_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, parts: int) -> Column:
    """crc32 of a key written as text, modulo ``parts``: a split that never depends on row order."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def bounded_sample(df: DataFrame, key: str, rows: int, group: str | None = None) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``key``; all rows if there are fewer. With ``group``, so many for each of its values."""
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    if group:
        shares = df.groupBy(group).agg((F.lit(rows) / F.count("*") * (1 << 30)).alias("sample_share"))
        return df.join(F.broadcast(shares), group).where(place < F.col("sample_share")).select(*df.columns)
    total = df.count()
    if total <= rows:
        return df
    return df.where(place < int(rows / total * (1 << 30)))


def quantile_range(df: DataFrame, column: str, ranges: int) -> tuple[Column, list]:
    """Number of the quantile range that a value of ``column`` lies in, and the first value of every range but the lowest.

    Nulls lie in the lowest range. Equal values share a range, so it may hold more rows than others.
    """
    kind = df.schema[column].dataType.simpleString()
    cuts = [k / ranges for k in range(1, ranges)] or [0.5]
    found = df.agg(F.percentile_approx(column, cuts, 100 * ranges).alias("cuts"), F.min(column).alias("low")).first()
    bounds = sorted({c for c in found["cuts"] or [] if c > found["low"]})
    held = (F.lit(bounds) if bounds else F.array()).cast(f"array<{kind}>")
    return F.size(F.filter(held, lambda c: c <= F.col(column))), bounds


def append_columns(df: DataFrame, column: str, make: Callable[[list], list[pa.Array]], added: dict[str, str], rows: int = 500) -> DataFrame:
    """``df`` with the columns ``added`` (name to type), which ``make`` gives for every ``rows`` values of ``column``."""
    schema = StructType(list(df.schema.fields))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([*part.columns, *make(part.column(at).to_pylist())], [*part.schema.names, *added])
        pa.default_memory_pool().release_unused()  # the process lives on and may next do something else

    return df.mapInArrow(run, schema)
