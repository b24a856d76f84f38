"""Language identification by word, for texts that may mix languages.

Every word gets one score per language from letter n-grams. The word's script
first narrows the languages to those that use it. A Viterbi pass then labels the
words of a text: changing language between two words costs a penalty, so single
odd words stay in the span around them. The text's language is the one whose
spans hold the most letters.

The model is learned from a bounded, hash-chosen sample of labelled texts
(``sample_rows``); every text is labelled whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.llm.tables import append_columns, bounded_sample

#: First code point of each run of letters in one script, and the script's name.
SCRIPT_RANGES = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x3040, "kana"),
    (0x3400, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
]
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_SCRIPT_NAMES = sorted({name for _, name in SCRIPT_RANGES})
_SCRIPT_OF_RANGE = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPT_RANGES])

BUCKETS = 1 << 16
LONGEST_GRAM = 4
#: Distinct words that a task counts before it passes its counts on, and words whose n-grams are made at a time.
_MOST_WORDS = 200_000
_WORDS_AT_ONCE = 20_000
_LETTERS = re.compile(r"[^\W\d_]+")


def _has_letter(words: list[str]) -> bool:
    """Whether any of the words does not only hold signs for numbers, such as fractions, which the pattern lets pass."""
    return any(c.isalpha() for word in words for c in word)


@dataclass
class LanguageModel:
    """Log-likelihoods of hashed letter n-grams per language, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray  # [BUCKETS, languages]
    scripts: np.ndarray  # [scripts, languages] of bool
    penalty: float
    words: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None

    def __getstate__(self):
        return {**self.__dict__, "words": {}, "table": None}


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each word with its borders, and the word each belongs to."""
    joined = np.array([ord(c) for w in words for c in f" {w} "], dtype=np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    hashes, owners = [], []
    rolling = np.zeros(len(joined), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        size = len(joined) - n + 1
        if size <= 0:
            break
        rolling = rolling[:size] * np.uint64(1_000_003) + joined[n - 1 :]
        whole = owner[:size] == owner[n - 1 :]
        mixed = rolling * np.uint64(0x9E3779B97F4A7C15)
        hashes.append((mixed >> np.uint64(48))[whole])
        owners.append(owner[:size][whole])
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes).astype(np.int64), np.concatenate(owners)


def _parts(words: list[str], weight: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
    """The words and their weights, so many at a time that their n-grams take little memory."""
    for k in range(0, len(words), _WORDS_AT_ONCE):
        yield words[k : k + _WORDS_AT_ONCE], weight[k : k + _WORDS_AT_ONCE]


def _scripts(words: list[str]) -> np.ndarray:
    first = np.array([ord(w[0]) for w in words])
    return _SCRIPT_OF_RANGE[np.searchsorted(_SCRIPT_STARTS, first, side="right") - 1]


def _slots_of(lang: str, words: Counter) -> pa.RecordBatch:
    """How often each hashed n-gram and each script occurs in counted words of a language."""
    counts = np.zeros(BUCKETS + len(_SCRIPT_NAMES))
    for texts, weight in _parts(list(words), np.array(list(words.values()), np.float64)):
        grams, owner = _grams(texts)
        counts[:BUCKETS] += np.bincount(grams, weight[owner], BUCKETS)
        counts[BUCKETS:] += np.bincount(_scripts(texts), weight, len(_SCRIPT_NAMES))
    slots = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(counts[slots].astype(np.int64))], ["lang", "slot", "n"])


def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, slot, n) of all texts; a slot may come several times, because only so many words are held at once."""
    seen: dict[str, Counter] = {}
    held = 0
    for batch in batches:
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            words = seen.setdefault(lang, Counter())
            held -= len(words)
            words.update(_LETTERS.findall(text.lower()))
            held += len(words)
            if held > _MOST_WORDS:
                yield from (_slots_of(*found) for found in seen.items())
                seen, held = {}, 0
    yield from (_slots_of(*found) for found in seen.items())


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_rows: int = 20_000, penalty: float = 6.0) -> LanguageModel:
    """Learn from at most about ``sample_rows`` labelled texts of each language. Rows without text or label are left out;
    without any labelled text the model has no languages and labels everything ``und``."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = bounded_sample(rows.where("text is not null and lang is not null"), "id", sample_rows, "lang")

    # One row per language and hash slot: bounded whatever the corpus holds.
    found = rows.select("text", "lang").mapInArrow(count_slots, "lang string, slot long, n long")
    table = found.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + len(_SCRIPT_NAMES), len(languages)))
    for k, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        counts[own["slot"], k] = own["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    scores = np.log(grams / grams.sum(axis=0)) if languages else grams
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    used[~used.any(axis=1)] = True  # a script no language uses says nothing about the language
    return LanguageModel(languages, scores.astype(np.float32), used, penalty)


def _word_ids(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Rows of the model's word table; new words are scored together and remembered."""
    known = model.words
    new = list({w for w in words if w not in known})
    if new:
        if len(known) + len(new) > 300_000:
            known.clear()
            model.table = None
            new = list(set(words))
        start = len(known)
        known.update(zip(new, range(start, start + len(new))))
        if model.table is None:
            model.table = np.empty((0, len(model.languages)), np.float32)
        if start + len(new) > len(model.table):
            grown = np.empty((max(2 * len(model.table), start + len(new)), len(model.languages)), np.float32)
            grown[:start] = model.table[:start]
            model.table = grown
        for words_now, rows in _parts(new, np.arange(start, start + len(new))):
            grams, owner = _grams(words_now)
            scores = np.stack([np.bincount(owner, model.scores[grams, k], len(words_now)) for k in range(len(model.languages))], axis=1)
            scores[~model.scripts[_scripts(words_now)]] = -1e4
            model.table[rows] = scores
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def label_words(model: LanguageModel, texts: list[list[str]]) -> list[np.ndarray]:
    """The language index of every word of every text, by one Viterbi pass over all texts side by side."""
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    flat = _word_ids(model, [w for k in order for w in texts[k]])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else sizes
    emit = model.table[flat] if len(flat) else np.zeros((0, len(model.languages)), np.float32)
    places = np.min_scalar_type(len(model.languages))
    back = np.zeros((len(flat), len(model.languages)), places)
    active = int((sizes > 0).sum())
    best = emit[starts[:active]].astype(np.float64)
    final = np.zeros(len(sizes), np.int64)
    stay = np.arange(len(model.languages), dtype=places)
    for step in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
        left = int(np.searchsorted(-sizes, -step, side="left"))  # texts with more than `step` words
        final[left:active] = best[left:active].argmax(axis=1)
        best, active = best[:left], left
        if not left:
            break
        top = best.argmax(axis=1)
        switched = best[np.arange(left), top] - model.penalty
        change = switched[:, None] > best
        at = starts[:left] + step
        back[at] = np.where(change, top[:, None], stay)
        best = np.where(change, switched[:, None], best) + emit[at]
    labels: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
    path = np.zeros(len(flat), np.int64)
    now = final.copy()
    for step in range(int(sizes[0]) - 1 if len(sizes) else -1, -1, -1):
        live = int(np.searchsorted(-sizes, -step, side="left"))
        at = starts[:live] + step
        path[at] = now[:live]
        now[:live] = back[at, now[:live]]  # at the first word this is unused
    for k, start, size in zip(order, starts, sizes):
        labels[k] = path[start : start + size]
    return labels


def language_spans(model: LanguageModel, text: str | None) -> list[tuple[str, int, int]]:
    """(language, first character, end) of each run of words in one language; empty without letters."""
    found = [m for m in _LETTERS.finditer(text or "") if _has_letter([m.group()])]
    if not found or not model.languages:
        return []
    labels = label_words(model, [[m.group().lower() for m in found]])[0]
    spans: list[tuple[str, int, int]] = []
    for m, k in zip(found, labels):
        lang = model.languages[k]
        if spans and spans[-1][0] == lang:
            spans[-1] = (lang, spans[-1][1], m.end())
        else:
            spans.append((lang, m.start(), m.end()))
    return spans


def with_language(docs: DataFrame, model: LanguageModel, lang_name: str, score_name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the language of every text and the share of letters in spans of that language.

    A null text or one without letters gets ``und`` and 0. Equal shares go to the language that sorts first.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def label(values: list[str | None]) -> list[pa.Array]:
        m = held.value
        texts = [_LETTERS.findall(t.lower()) if t else [] for t in values]
        texts = [words if _has_letter(words) else [] for words in texts]
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        for k, path in enumerate(label_words(m, texts)) if m.languages else ():
            if len(path):
                letters = np.bincount(path, [len(w) for w in texts[k]], len(m.languages))
                names[k], scores[k] = m.languages[letters.argmax()], float(letters.max() / letters.sum())
        return [pa.array(names), pa.array(scores)]

    return append_columns(docs, text_col, label, {lang_name: "string", score_name: "double"})


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row, as in ``with_language``. Repeated rows give repeated results;
    other columns of ``docs`` are ignored."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_language(rows, model, "lang_pred", "score").drop("text")
