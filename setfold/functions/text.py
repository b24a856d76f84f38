"""Column expressions for delimited text.

Raw inputs are split the way the original command-line tools split them: on a
literal separator, keeping leading and inner empty fields but dropping trailing
empty ones. Everything stays a built-in expression so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator between items of a set file and between fields of a catalog record.
SET_SEPARATOR = "<SEP>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(sep: str) -> str:
    """A Java regular expression that matches ``sep`` literally."""
    if not sep:
        raise ValueError("separator must not be empty")
    return re.escape(sep)


def split_fields(text: Column | str, sep: str) -> Column:
    """Split ``text`` on the literal ``sep`` and drop trailing empty fields.

    An empty string gives ``[""]``; a string made only of separators gives
    ``[]``; a trailing separator adds nothing; ``\\z`` anchors at the very end,
    so a final Unicode line separator is kept as text. Null stays null.
    """
    pat = literal_pattern(sep)
    col = _col(text)
    # Few texts end in a separator, so most are not searched. A search tries every run of separators once, from its start.
    trimmed = F.when(col.endswith(sep), F.regexp_replace(col, f"(?<!{pat})(?:{pat})+\\z", "")).otherwise(col)
    return (
        F.when(col.rlike(f"^(?:{pat})+\\z"), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pat, -1))
    )


def field_count(fields: Column | str) -> Column:
    """Number of fields, with null input counted as zero fields."""
    return F.coalesce(F.size(_col(fields)), F.lit(0))


def field(fields: Column | str, index: int) -> Column:
    """The 0-based ``index``-th field, or null when there are fewer fields."""
    return F.get(_col(fields), index)


def item_set(items: Column | str) -> Column:
    """Normalise an array into a set value: null-free, distinct, sorted by code point.

    ``array_except`` against ``[null]`` drops nulls and repeats in one
    code-generated step; ``sort_array`` orders strings by their UTF-8 bytes,
    which is code point order.
    """
    no_nulls = F.array(F.lit(None).cast("string"))
    return F.sort_array(F.array_except(_col(items), no_nulls))


def parse_set_line(line: Column | str, sep: str = SET_SEPARATOR) -> Column:
    """One line of a set file as a set of items."""
    return item_set(split_fields(line, sep))


def word_set(text: Column | str) -> Column:
    """The distinct maximal runs of non-white-space characters, exact text."""
    # One pass drops nulls, repeats and the empty words beside outer white space.
    words = F.split(_col(text), r"\p{IsWhite_Space}+", -1)
    return F.sort_array(F.array_except(words, F.array(F.lit(None).cast("string"), F.lit(""))))
