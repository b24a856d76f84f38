"""Seeded, repeatable hashes of row ids.

Random draws are decided by an md5 of the seed and the row id, so they do not
depend on partitioning, row order or the number of executors, and another SQL
engine can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_order_key(id_col: Column | str, seed: int | Column) -> Column:
    """Lower-case hex md5 of ``'<seed>:<id>'``; rows drawn first sort first."""
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat(seed_text, F.lit(":"), _col(id_col).cast("string")))


def sample_keep(id_col: Column | str, fraction: float, seed: int) -> Column:
    """Bernoulli keep-flag: the first 8 hex digits of md5('sample:<seed>:<id>'),
    read as an unsigned 32-bit integer, fall below ``fraction * 2**32``."""
    digest = F.md5(F.concat(F.lit(f"sample:{seed}:"), _col(id_col).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double")
    return bucket < F.lit(float(fraction) * 4294967296.0)
