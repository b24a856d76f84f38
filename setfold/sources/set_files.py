"""Set files: one set per text line, items joined by a literal separator.

Lines carry no id. A table of lines (``playlists``) brings its own id column;
a plain text file gets ids from the lines themselves, see :func:`read_set_file`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.functions.text import SET_SEPARATOR, parse_set_line


def read_sets(lines: DataFrame, id_col: str, line_col: str = "line", sep: str = SET_SEPARATOR, keep=()) -> DataFrame:
    """``(id, items, *keep)`` with one row per input row; repeated items collapse, equal lines stay two rows."""
    return lines.select(F.col(id_col), parse_set_line(F.col(line_col), sep).alias("items"), *keep)


def read_set_file(spark: SparkSession, path: str, sep: str = SET_SEPARATOR, line_ends: str = "lf", keep=()) -> DataFrame:
    """Read text set files as ``(set_id, items)``, with the ``line`` itself where ``keep`` names it.

    ``set_id`` is the line's md5, a colon and a number that counts equal lines
    from 1. It depends on the lines alone, not on their order or on how the
    files are split. Equal lines are counted before they are numbered, so a
    line that is repeated very often is never gathered. ``line_ends`` are those
    of :func:`read_set_lines`.
    """
    lines = read_set_lines(spark, path, line_ends).groupBy("line").agg(F.count("*").alias("copies"))
    numbered = lines.select("line", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    set_id = F.concat_ws(":", F.md5("line"), F.col("copy").cast("string"))
    return numbered.select(set_id.alias("set_id"), parse_set_line(F.col("line"), sep).alias("items"), *keep)


# Files written here end each line with a bare line feed; a carriage return stays part of the text.
LINE_SEPARATOR = "\n"


def invalid_set_rows(sets: DataFrame, items_col: str = "items", sep: str = SET_SEPARATOR) -> DataFrame:
    """Rows that cannot be written and read back: empty sets, or items holding the
    separator or a line feed."""
    items = F.col(items_col)
    unreadable = F.exists(items, lambda x: F.contains(x, F.lit(sep)) | F.contains(x, F.lit(LINE_SEPARATOR)))
    return sets.filter((F.size(items) == 0) | unreadable | items.isNull())


def read_set_lines(spark: SparkSession, path: str, line_ends: str = "lf") -> DataFrame:
    """The raw lines of set files as ``(line)``.

    With ``line_ends`` "lf" only a line feed ends a line, as in files that :func:`write_set_file` wrote. With "any", as in files
    from elsewhere, a carriage return does too, and both together end one line.
    """
    if line_ends not in ("lf", "any"):
        raise ValueError("line_ends must be 'lf' or 'any'")
    reader = spark.read.option("lineSep", LINE_SEPARATOR) if line_ends == "lf" else spark.read
    return reader.text(path).select(F.col("value").alias("line"))


def write_set_file(sets: DataFrame, path: str, items_col: str = "items", sep: str = SET_SEPARATOR) -> None:
    """Write one line per set, sorted items joined by ``sep``, no id and no escaping.

    Fails without writing if ``path`` exists, if a set is empty or if an item
    contains the separator, since such lines would not read back as the same set.
    The check is a filter with an early exit; callers persist ``sets`` when it
    is expensive to recompute.
    """
    if not invalid_set_rows(sets, items_col, sep).isEmpty():
        raise ValueError("cannot write empty sets or items containing the separator")
    line = F.array_join(F.sort_array(F.col(items_col)), sep)
    sets.select(line.alias("value")).write.mode("errorifexists").option("lineSep", LINE_SEPARATOR).text(path)
