"""Readers for the three raw inputs of set preparation.

* the play log: ``user_id,song_id[,ignored...]`` lines,
* the mismatch log: ``... <song_id track_id> ...`` lines naming songs to leave out,
* the track catalog: ``track_id<SEP>song_id<SEP>artist<SEP>title`` records.

Each reader takes the raw lines as a DataFrame (a table with a ``line`` column,
or ``spark.read.text`` output) and only adds narrow projections and filters, so
Catalyst pushes column pruning into the scan and the parse runs inside
whole-stage code generation. Malformed lines are either dropped or returned by
the matching ``*_rejects`` function for quarantine; with ``on_malformed="fail"``
the job stops on the first one instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setfold.functions.text import SET_SEPARATOR, field, field_count, split_fields

PLAY_SEPARATOR = ","

# A mismatch line names a song id between its first '<' and the first space after it.
MISMATCH_ID_PATTERN = r"^[^<]*<([^ ]*) "


def _on_malformed(ok: Column, on_malformed: str, what: str) -> Column:
    if on_malformed == "drop":
        return ok
    if on_malformed == "fail":
        return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"malformed {what} line")))
    raise ValueError("on_malformed must be 'drop' or 'fail'")


def _play_fields(line: Column) -> Column:
    return split_fields(line, PLAY_SEPARATOR)


def play_is_wellformed(line: Column | str = "line") -> Column:
    """True when a play line has at least a listener and a song field."""
    line = F.col(line) if isinstance(line, str) else line
    return field_count(_play_fields(line)) >= 2


def parse_plays(play_log: DataFrame, on_malformed: str = "drop", keep=("event_id",)) -> DataFrame:
    """Well-formed play lines as ``(*keep, user_id, song_id)``; values are exact text.

    Redelivered rows are not removed here: set building is idempotent, so the
    preparation never pays for a shuffle on the delivery id.
    """
    fields = _play_fields(F.col("line"))
    parsed = play_log.select(*keep, fields.alias("_fields"))
    ok = _on_malformed(field_count("_fields") >= 2, on_malformed, "play log")
    return parsed.filter(ok).select(
        *keep,
        field("_fields", 0).alias("user_id"),
        field("_fields", 1).alias("song_id"),
    )


def dedupe_play_log(play_log: DataFrame) -> DataFrame:
    """One row per delivery id; a redelivery repeats the whole row, so any copy will do."""
    return play_log.dropDuplicates(["event_id"])


def parse_play_log(play_log: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """One row per delivered play: ``(event_id, user_id, song_id, played_at, received_at)``.

    The parse is narrow; the only shuffle is the de-duplication on event_id, run
    after the projection so long junk lines never cross the network.
    """
    plays = parse_plays(play_log, on_malformed, keep=("event_id", "played_at", "received_at"))
    return dedupe_play_log(plays).select("event_id", "user_id", "song_id", "played_at", "received_at")


def play_log_rejects(play_log: DataFrame) -> DataFrame:
    """Play lines with fewer than two fields, one row per event_id, line as received."""
    bad = play_log.filter(~play_is_wellformed("line")).select("event_id", "line")
    return bad.dropDuplicates(["event_id"])


def mismatch_is_wellformed(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(MISMATCH_ID_PATTERN), F.lit(False))


def parse_mismatch_log(mismatch_log: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """The distinct song ids named by the mismatch log, as ``(song_id)``."""
    ok = _on_malformed(mismatch_is_wellformed("line"), on_malformed, "mismatch log")
    return (
        mismatch_log.filter(ok)
        .select(F.regexp_extract("line", MISMATCH_ID_PATTERN, 1).alias("song_id"))
        .distinct()
    )


def mismatch_log_rejects(mismatch_log: DataFrame) -> DataFrame:
    """Mismatch lines that name no song id: no '<', or no space after the first '<'."""
    return mismatch_log.filter(~mismatch_is_wellformed("line")).select("line_no", "line")


def _catalog_fields(catalog: DataFrame, sep: str) -> DataFrame:
    return catalog.select("record_no", "line", split_fields(F.col("line"), sep).alias("_fields"))


def parse_track_catalog(catalog: DataFrame, sep: str = SET_SEPARATOR) -> DataFrame:
    """Valid catalog records (exactly four fields) as ``(record_no, song_id, title)``."""
    return (
        _catalog_fields(catalog, sep)
        .filter(field_count("_fields") == 4)
        .select("record_no", field("_fields", 1).alias("song_id"), field("_fields", 3).alias("title"))
    )


def catalog_rejects(catalog: DataFrame, sep: str = SET_SEPARATOR) -> DataFrame:
    """Records that are not exactly four fields, with their field count."""
    return (
        _catalog_fields(catalog, sep)
        .withColumn("n_fields", field_count("_fields").cast("int"))
        .filter(F.col("n_fields") != 4)
        .select("record_no", "line", "n_fields")
    )


def current_titles(valid_records: DataFrame) -> DataFrame:
    """One title per song id: the title of its valid record with the highest record_no.

    A grouped ``max_by`` aggregates partially on the map side, so a song listed
    many times costs no more shuffle than a song listed once.
    """
    return valid_records.groupBy("song_id").agg(
        F.max_by("title", "record_no").alias("title"),
        F.max("record_no").alias("record_no"),
    )

