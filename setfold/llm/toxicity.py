"""Toxicity scores for texts whose insults may be disguised.

A disguised word ("1d10t", "i d i o t", "iidioot" for the same insult) is read as
a noisy channel: every character position offers the letters it may stand for,
separators inside a word may stand for nothing and repeated letters for fewer. Among
letters set apart one by one, a separator may also be the border between two words.
A Viterbi search over this lattice, under a letter model counted over the whole
corpus, restores the likeliest spelling. The restored words are then looked up
in a lexicon of words and word beginnings learned from labelled texts.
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

from setfold.llm.tables import append_columns, bounded_sample, stored

#: Letters that a sign may stand for inside a disguised word.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "*": "aeiou",
}
#: Signs that may be put between the letters of a word.
SEPARATORS = "._-~'`*"
#: Cost, as a log-probability, of each sign replaced, separator skipped and repeated letter dropped.
CHANNEL_COST = 0.5
#: Tokens longer than this, stretched letters counted once, are keys, numbers or links, not disguised words.
LONGEST_WORD = 40

ORDER = 4
BUCKETS = 1 << 18
STEMS = (4, 5, 6)

#: Tokens that a process remembers before it starts anew.
_MOST_TOKENS = 400_000

_EDGES = "".join(sorted(set("!?.,;:\"'()[]{}<>|/\\#%&*$~`_-+=…“”„«»¿¡")))
#: Signs that end a word inside a token. Those that are read as letters end one only where they are repeated.
_INNER = re.compile(r"[^\w@$!|+€£(*]+|([@$!|+€£(*])\1+")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_DOUBLE = re.compile(r"([^\W\d_])\1+")
_STRETCHED = re.compile(r"(\S)\1{2,}")
_SPACED = re.compile(r"(?<!\S)[^\W_](?:[ ._*-]{1,2}[^\W_]){2,}(?![^\s.,;:!?])")


@dataclass
class ToxicityModel:
    """A letter model (hashed n-gram counts), the lexicon and the share of toxic texts it does not explain."""

    letters: np.ndarray
    lexicon: dict[str, float]
    base: float
    seen: dict[str, str] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "seen": {}}


def _slot(gram: str) -> int:
    h = len(gram)
    for c in gram:
        h = (h * 1_000_003 + ord(c)) & 0xFFFFFFFFFFFFFFFF
    return ((h * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF) >> 46


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each hashed n-gram of letters occurs in the words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        words: Counter = Counter()

        def add() -> None:
            every = [w for w in words if w.isalpha()]
            for start in range(0, len(every), 20_000):
                plain = every[start : start + 20_000]
                codes = np.array([ord(c) for w in plain for c in f" {w} "], np.uint64)
                owner = np.repeat(np.arange(len(plain)), [len(w) + 2 for w in plain])
                weight = np.array([words[w] for w in plain], np.float64)[owner]
                for n in range(1, ORDER + 1):
                    size = len(codes) - n + 1
                    h = np.full(size, n, np.uint64)
                    for k in range(n):
                        h = h * np.uint64(1_000_003) + codes[k : k + size]
                    whole = owner[:size] == owner[n - 1 :]
                    slots = ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46))[whole]
                    total[:] += np.bincount(slots.astype(np.int64), weight[:size][whole], BUCKETS).astype(np.int64)
            words.clear()

        for batch in batches:
            for text in batch["text"].to_pylist():
                words.update(text.lower().split())
                if len(words) > 200_000:
                    add()
        add()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["slot", "n"])

    rows = docs.select(F.col(text_col).alias("text")).where("text is not null")
    table = rows.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.float32)
    counts[table["slot"]] = table["n"]
    return counts


def _step_score(letters: np.ndarray, context: str, char: str) -> float:
    """Log-probability of a letter after up to three others, shorter contexts filling in for rare ones."""
    total = float(letters[_slot(" ")]) + 1.0
    p = (float(letters[_slot(char)]) + 1.0) / (50.0 * total)
    for n in range(1, len(context) + 1):
        before = context[-n:]
        seen = float(letters[_slot(before)])
        p = (float(letters[_slot(before + char)]) + 4.0 * min(p, 1.0)) / (seen + 4.0)
    return float(np.log(min(max(p, 1e-12), 1.0)))


def decode(letters: np.ndarray, word: str, borders: bool = False) -> str:
    """The likeliest plain spelling of a disguised word: Viterbi over (last three letters) states.

    With ``borders``, separators may also end a word; the result then has a space between words.
    """
    states: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}  # what was made: (all before, last letter)
    for sign in word:
        options = [(sign, 0.0)] if sign.isalpha() else [(c, -CHANNEL_COST) for c in LEET.get(sign, "")]
        skip = sign in SEPARATORS or sign.isspace() or not options
        repeats = {c for c, _ in options}
        following: dict[str, tuple[float, tuple | None]] = {}
        for context, (score, made) in states.items():
            choices = [*options, ("", -CHANNEL_COST)] if skip or context[-1] in repeats else options
            if borders and skip and context != " ":
                choices = [*choices, (" ", -CHANNEL_COST)]
            for c, cost in choices:
                s = score + cost + (_step_score(letters, context, c) if c else 0.0)
                key = " " if c == " " else (context + c)[-(ORDER - 1) :]
                if key not in following or s > following[key][0]:
                    following[key] = (s, (made, c) if c else made)
        states = following
    ends = [(score + _step_score(letters, context, " "), made) for context, (score, made) in states.items() if made]
    made, found = max(ends, key=lambda end: end[0])[1] if ends else None, []
    while made:
        made, c = made
        found.append(c)
    return "".join(reversed(found))


def spaced_words(letters: np.ndarray, text: str) -> set[str]:
    """The words that letters set apart one by one make in a lower-case text, and each run of such letters as one word."""
    runs = {m.group() for m in _SPACED.finditer(text)}
    return {w for run in runs for w in (decode(letters, run), *decode(letters, run, borders=True).split())}


def entry_weight(lexicon: dict[str, float], word: str) -> float:
    """The highest weight among the entries for a whole word and for its first letters; 0 without any."""
    return max([lexicon.get(word + " ", 0.0), *(lexicon.get(word[:n], 0.0) for n in STEMS if len(word) >= n)])


def restore_word(letters: np.ndarray, word: str, lexicon: dict[str, float]) -> str:
    """A lower-case token without its outer punctuation; disguised spellings are decoded.

    A word of letters only is kept as it is unless a letter stands three times in a row, or unless
    reading its outer signs as letters or dropping doubled letters leads to an entry of the lexicon.
    """
    core = word.strip(_EDGES)
    if len(core) > LONGEST_WORD:
        if len(_STRETCHED.sub(r"\1", core)) > LONGEST_WORD:
            return core
        word = _STRETCHED.sub(r"\1\1\1", word)
        core = word.strip(_EDGES)
    if not core:
        return core
    if core.isalpha():
        made = decode(letters, core) if _TRIPLE.search(core) else core
        if lexicon and len(word) > len(core):
            start = word.index(core)
            if start and word[start - 1] in LEET or len(word) == start + len(core) + 1 and word[-1] in "$@|+":
                other = decode(letters, word[max(start - 1, 0) : start + len(core) + 1].strip(".,;:?!"))
                made = other if entry_weight(lexicon, other) > entry_weight(lexicon, made) else made
        if lexicon and _DOUBLE.search(made) and not entry_weight(lexicon, made):
            single = _DOUBLE.sub(r"\1", made)
            made = single if single + " " in lexicon else made
        return made
    if sum(not c.isalpha() for c in core) > 0.67 * len(core) + 1:
        return core
    made = decode(letters, core)
    single = _DOUBLE.sub(r"\1", made)
    return single if single + " " in lexicon else made


def token_words(letters: np.ndarray, token: str, lexicon: dict[str, float]) -> set[str]:
    """What a lower-case token may say: the word it makes as a whole, and those that signs inside it set apart."""
    parts = [part for part in _INNER.split(token) if part and len(part) >= min(STEMS)]
    whole = restore_word(letters, token, lexicon)
    return {whole, *(restore_word(letters, part, lexicon) for part in parts if len(part) < len(token))}


def restored_words(model: ToxicityModel, text: str) -> set[str]:
    """Distinct words of a text after restoring; letters set apart by spaces or dots are also read together."""
    low, seen = text.lower(), model.seen
    if len(seen) > _MOST_TOKENS:
        seen.clear()
    out = set()
    for w in set(low.split()):
        r = seen.get(w)
        if r is None:
            r = seen[w] = restore_word(model.letters, w, model.lexicon)
        out.add(r)
    return out | spaced_words(model.letters, low)


def _lower_bound(hits: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Wilson lower bound of a share (z = 1.64)."""
    z2 = 1.64**2
    p, n = hits / np.maximum(total, 1), np.maximum(total, 1)
    return (p + z2 / (2 * n) - 1.64 * np.sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)


def fit_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = 12_000, least_weight: float = 0.65) -> ToxicityModel:
    """Letter model from all ``docs``; lexicon from at most about ``sample_rows`` texts of each label.

    Candidates are whole restored words and word beginnings. A word counts once per word that stands
    before it, so what copies of one toxic text share is not taken for an insult, and a beginning
    counts once per word that has it, so one frequent insult does not mark words like it. An entry's
    weight is the lower bound of its share of toxic occurrences; entries below ``least_weight``, and
    those that chance could explain among so many candidates, are left out. Without toxic texts the lexicon is empty and every text gets the base score.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("y"))
    rows = rows.where("text is not null and y is not null")
    toxic, clean = [stored(bounded_sample(rows.where(F.col("y") == y), "id", sample_rows), "toxicity-sample") for y in (1, 0)]
    model = ToxicityModel(letter_counts(docs, text_col), {}, 0.0)
    session = docs.sparkSession.sparkContext
    held = session.broadcast(model)

    def places(frame: DataFrame, among: set[str] | None = None) -> DataFrame:
        """(feature, n): how many words a whole word follows, or begin with these letters."""
        wanted = session.broadcast(among)

        def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m, found = held.value, set()

            def rows() -> pa.RecordBatch:
                columns = [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)]
                found.clear()
                return pa.RecordBatch.from_arrays(columns, ["feature", "beside"])

            for batch in batches:
                for text in batch["text"].to_pylist():
                    if len(found) > 200_000:
                        yield rows()
                    if len(m.seen) > _MOST_TOKENS:
                        m.seen.clear()
                    before = ""
                    for token in text.lower().split():
                        word = m.seen.get(token)
                        if word is None:
                            word = m.seen[token] = restore_word(m.letters, token, m.lexicon)
                        for feature, beside in [(word + " ", before), *((word[:n], word) for n in STEMS if len(word) >= n)]:
                            if wanted.value is None or feature in wanted.value:
                                found.add((feature, beside))
                        before = word
            yield rows()

        made = frame.select("text").mapInArrow(make, "feature string, beside string")
        return made.distinct().groupBy("feature").agg(F.count("*").alias("n"))

    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic:
        return model
    # What reaches this process is bounded by the samples.
    hits = places(toxic).where("n >= 4").toPandas().set_index("feature")["n"]
    misses = places(clean, set(hits.index)).toPandas().set_index("feature")["n"].reindex(hits.index).fillna(0)
    h, m = hits.to_numpy(float), misses.to_numpy(float)
    base, share = n_toxic / (n_toxic + n_clean), h / (h + m)
    # The more candidates there are, the more of them stand in toxic texts by chance alone.
    evidence = h * np.log(share / base) + m * np.log(np.maximum(1 - share, 1e-300) / max(1 - base, 1e-9))
    sure = (share > base) & (evidence > np.log(1000 * max(len(h), 1)))
    weights = np.where(sure, _lower_bound(h, h + m), 0.0)
    model.lexicon = {f: float(w) for f, w in zip(hits.index, weights) if w >= least_weight and len(f.strip()) > 2}
    model.base = 0.05 * n_toxic / (n_toxic + n_clean)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, score_name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a score from 0 to 1: the chance that at least one lexicon entry found means what it did in training.

    Null and empty texts, and texts without any entry, get the base score.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    harmless: set[str] = set()  # tokens known to lead to no entry

    def score(texts: list[str | None]) -> list[pa.Array]:
        m, out = held.value, []
        if len(harmless) > _MOST_TOKENS:
            harmless.clear()
        for text in texts:
            words, low = set(), (text or "").lower()
            for token in set(low.split()) - harmless:
                found = {w for w in token_words(m.letters, token, m.lexicon) if entry_weight(m.lexicon, w)}
                words |= found
                if not found:
                    harmless.add(token)
            words |= spaced_words(m.letters, low)
            spared = 1.0 - m.base
            for word in words:
                spared *= 1.0 - entry_weight(m.lexicon, word)
            out.append(1.0 - spared)
        return [pa.array(out, pa.float64())]

    return append_columns(docs, text_col, score, {score_name: "double"})


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row, as in ``with_toxicity``. Repeated rows give repeated results; other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_toxicity(rows, model, "score").drop("text")
