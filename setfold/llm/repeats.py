"""Periodic runs: places where a text repeats the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal) that
repeats at least ``repeats`` times, spans at least ``least`` words, and that no neighbouring word extends.

Runs are found by seed and extend. Within a run the words from one place on return ``q`` words later,
and this overlap has a guaranteed length. K-grams of that length are indexed, and each is paired with
its next occurrence in the same document. All lags up to 16 (for the default limits) share 16-grams,
and every doubling of the lag doubles the k-gram, so a document is searched in few steps however long
its periods are. A pair whose predecessor has the same lag lies on a diagonal that is covered already;
only the first one is extended, to the end of the cover.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from setfold.llm.tables import append_columns

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def find_runs(words: np.ndarray, document: np.ndarray, least: int = 24, repeats: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` and ``document`` number the word and the document at each place; a run lies within one document.
    """
    if repeats < 3:
        raise ValueError("runs must repeat at least three times")
    reach = min(max(least - lag, (repeats - 1) * lag) for lag in range(1, least + 1))
    first_size = 1 << (reach.bit_length() - 1)
    count = len(words)
    # The number of the k-gram at each place, or -1 where it does not occur again in its document.
    grams = np.full(count, -1, np.int64)
    at, keys, size, found = np.arange(count), document.astype(np.int64) * (words.max(initial=0) + 1) + words, 1, []
    while len(at):
        codes = pd.factorize(keys)[0]
        again = np.bincount(codes)[codes] > 1
        at, codes = at[again], codes[again]
        if size >= first_size:
            order = np.argsort(codes, kind="stable")
            place, lag = at[order[:-1]], np.diff(at[order])
            seeds = (np.diff(codes[order]) == 0) & (lag <= size) & ((lag > size // 2) | (size == first_size))
            found.append(_extend(place[seeds], lag[seeds], size, least, repeats))
        grams[:] = -1
        grams[at] = codes
        at = at[at + size < count]
        at = at[grams[at + size] >= 0]
        keys = grams[at] * count + grams[at + size]
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extend(place: np.ndarray, lag: np.ndarray, size: int, least: int, repeats: int) -> np.ndarray:
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    covered = np.append(False, (np.diff(place) == 1) & (np.diff(lag) == 0)) if len(place) else np.zeros(0, bool)
    first = np.flatnonzero(~covered)
    start, period = place[first], lag[first]
    length = np.diff(first, append=len(place)) - 1 + size + period
    return np.column_stack([start, length, period])[length >= np.maximum(least, repeats * period)]


def _search(texts: list[str | None], least: int, repeats: int) -> list[pa.Array]:
    split = [(text or "").encode().split() for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(sizes)
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(word, len(numbers)) for part in split for word in part), np.int64, sizes.sum())
    runs = find_runs(words, np.repeat(np.arange(len(split)), sizes), least, repeats)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    first = np.searchsorted(owner, np.arange(len(split) + 1))
    # Every run opens its repeats after the first period and closes them at its end.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    left = []
    for number, part in enumerate(split):
        if first[number] < first[number + 1]:
            begin = ends[number] - sizes[number]
            part = [part[k] for k in np.flatnonzero(kept[begin : ends[number]])]
        left.append(b" ".join(part))
    rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - (ends - sizes)[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows), pa.array(left, pa.binary()).cast(pa.string())]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """Per row of ``docs``: ``id_col``, its ``runs`` and the ``collapsed`` text, in which only the first period of each run is left.

    Words are what white space (space, tab and line ends) separates; runs count them from 0 and come by start, then
    period. The collapsed text joins the kept words by single spaces. A null text counts as empty: no runs, an empty
    text. Equal rows stay separate rows, and other columns are left out.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("collapsed_from"))
    found = append_columns(rows, "collapsed_from", lambda texts: _search(texts, least, repeats), {"runs": RUNS, "collapsed": StringType()}, rows=500)
    return found.select(id_col, "runs", "collapsed")
