"""Approximate counting in one pass: distinct counts per key, and the heaviest keys.

A theta sketch keeps hashes of the distinct values it saw, up to ``2 ** bits`` of them. Counts up to there
are exact; beyond it the standard error is ``1 / sqrt(2 ** bits)``. Every task sketches its own rows first, so a
key held by most rows costs the shuffle one sketch per task, and no row is ever shuffled for its own sake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_sketch(value: str, bits: int) -> Column:
    """The aggregate that sketches the distinct values of a column; nulls do not count, the empty text does."""
    # The sketch itself would skip empty texts.
    return F.theta_sketch_agg(F.when(F.col(value).isNotNull(), F.xxhash64(value)), bits)


def distinct_per_key(rows: DataFrame, key: str, value: str, bits: int = 14) -> DataFrame:
    """``(key, n_est)``: distinct values per key, a whole number. Exact up to 16,384, with a standard error of 0.8 % above."""
    return rows.groupBy(key).agg(F.theta_sketch_estimate(distinct_sketch(value, bits)).cast("double").alias("n_est"))


def heaviest_keys(rows: DataFrame, key: str, row_id: str, k: int = 20, bits: int = 16) -> DataFrame:
    """``(rank, key, count)``: the ``k`` keys with the most distinct ``row_id``s, ties by key.

    Exact up to 65,536 ids a key, with a standard error of 0.4 % above.
    """
    top = distinct_per_key(rows, key, row_id, bits).withColumnRenamed("n_est", "count").orderBy(F.desc("count"), key).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), key)).cast("int").alias("rank"), key, "count")
