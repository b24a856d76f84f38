"""Jaccard similarity of two set-valued columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def common_count(a: Column | str, b: Column | str) -> Column:
    """Size of the intersection of two sets."""
    return F.size(F.array_intersect(_col(a), _col(b)))


def union_count(a: Column | str, b: Column | str) -> Column:
    """Size of the union of two sets."""
    return F.size(F.array_union(_col(a), _col(b)))


def ratio(common: Column, total: Column) -> Column:
    """``common / total`` in double; null when ``total`` is 0 (two empty sets)."""
    return F.when(total == 0, F.lit(None).cast("double")).otherwise(
        common.cast("double") / total.cast("double")
    )


def jaccard(a: Column | str, b: Column | str) -> Column:
    """|A ∩ B| / |A ∪ B| in double precision, null for two empty sets."""
    return ratio(common_count(a, b), union_count(a, b))


def overlap_similarity(common: Column, n: Column, m: Column) -> Column:
    """Jaccard similarity from an overlap count and the two set sizes."""
    return ratio(common, n + m - common)
