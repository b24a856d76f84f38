"""Collocations: phrases whose parts stand together far more often than chance explains.

The frequent words of each language are counted first and numbered, since no other word can be part of
a frequent phrase. Phrases are then mined in the manner of Toivonen. A sample of the documents proposes
the frequent phrases. One pass over all documents counts every proposed phrase and the border around
them: all phrases that are not proposed though both phrases one word shorter are. If a border phrase
turns out frequent, longer phrases around it may have been missed, and an expansion counts all of those,
which closes the set. The sample only decides how much work it takes, never what is found.

Tasks give out phrases as packed word numbers, which tell them apart exactly and take less room than
texts; only phrases found to be frequent are written out in words, once each. Which phrases matter to a
pass is told to the tasks by bit tables of fixed size; a phrase taken in by mistake is counted for
nothing, and none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setfold.llm.tables import stored

#: Only A-Z change case. Signs and line ends that end a piece all become commas, which no word can hold.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".;:!?\n\v\f\r\t", bytes(range(97, 123)) + b"," * 9 + b" ")
_BLOCK_WORDS = 1_000_000
_CHUNK_BYTES = 2_000_000
_MOST_WORDS = 500_000


class PhraseBits:
    """A set of phrases as a bit table of fixed size, told apart by a hash of their words' numbers."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


    def __or__(self, other: "PhraseBits") -> "PhraseBits":
        return PhraseBits(self.bits | other.bits)


def phrase_bits(phrases: DataFrame, log2_bits: int = 26) -> PhraseBits:
    """The bit table of the hashes ``h``. It has ``2 ** log2_bits`` bits however many they are."""
    slot = F.col("h").bitwiseAND((1 << log2_bits) - 1)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63).cast("int"))
    words = phrases.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toPandas()
    bits = np.zeros(1 << (log2_bits - 6), np.uint64)
    bits[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return PhraseBits(bits)


class Vocabulary:
    """The frequent words of all languages, numbered from 1. A word has a number of its own in each language.

    There are at most as many as the corpus has words, divided by the least count, and in natural text far fewer.
    """

    def __init__(self, words: DataFrame):
        found = words.select("lang", "word", "n").toArrow().sort_by([("lang", "ascending"), ("n", "descending"), ("word", "ascending")])
        self.words = pa.concat_arrays([pa.array([], pa.string()), *found["word"].chunks])
        runs = found["lang"].value_counts().to_pylist()
        self.langs = sorted((run["values"] for run in runs), key=str.encode)
        sizes = {run["values"]: run["counts"] for run in runs}
        self.starts = np.cumsum([0, *(sizes[lang] for lang in self.langs)])
        self.bits = max(1, len(self.words).bit_length())

    def numbers(self, lang: str, words: pa.Array) -> np.ndarray:
        """The number of each word, 0 for those that are not frequent in the language."""
        if lang not in self.langs:
            return np.zeros(len(words), np.int64)
        start, end = self.starts[self.langs.index(lang) :][:2]
        at = pc.index_in(words, self.words.slice(start, end - start)).fill_null(-1).to_numpy()
        return np.where(at < 0, 0, at + start + 1)

    def columns(self, longest: int) -> list[str]:
        """The names of the numbers that a phrase of up to ``longest`` words is packed into."""
        return [f"c{k}" for k in range(-(-longest // (63 // self.bits)))]

    def packed(self, words: list[np.ndarray], longest: int) -> list[np.ndarray]:
        """Phrases, given as the numbers of their first words, second words and so on, packed into few numbers."""
        each = 63 // self.bits
        columns = [np.zeros(len(words[0]), np.int64) for _ in self.columns(longest)]
        for k, numbers in enumerate(words):
            columns[k // each] |= numbers << (k % each * self.bits)
        return columns

    def unpacked(self, columns: list[np.ndarray], longest: int) -> list[np.ndarray]:
        """What ``packed`` was given, with 0 for the words that a phrase does not have."""
        each = 63 // self.bits
        return [columns[k // each] >> (k % each * self.bits) & ((1 << self.bits) - 1) for k in range(longest)]


def _next(flags: np.ndarray) -> np.ndarray:
    return np.append(flags[1:], False)


def _mixed(hashes: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases, given those of all their words but the last and the number of that."""
    own = words.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes ^ own ^ own >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(29)


class Block:
    """Texts as word numbers (0 between pieces), collected until there are enough to count."""

    def __init__(self):
        self.clear()
        self.numbers: dict[bytes, int] = {b",": 0}
        self.langs: dict[str, int] = {}

    def clear(self) -> None:
        self.words: list[np.ndarray] = []
        self.lang_of: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, texts: list[bytes]) -> None:
        """Take in texts of one language; a piece never reaches from one text into the next."""
        found = b",".join([b"", *texts, b""]).translate(_PLAIN).replace(b",", b" , ").split()
        try:
            words = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        except KeyError:
            if not self.size and len(self.numbers) > _MOST_WORDS:
                self.numbers = {b",": 0}
            new = set(found).difference(self.numbers)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            words = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        self.words.append(words)
        self.lang_of.append(np.full(len(words), self.langs.setdefault(lang, len(self.langs)), np.int64))
        self.size += len(words)

    def join(self) -> None:
        """Make single arrays of what was collected."""
        self.all_words, self.all_langs = np.concatenate(self.words), np.concatenate(self.lang_of)

    def word_counts(self) -> Iterator[pa.RecordBatch]:
        """How often each word occurs in each language; with a null word, how many words the language has."""
        self.join()
        names, texts = pa.array(list(self.langs), pa.string()), self.texts()
        yield _counted({"lang": names, "word": pa.nulls(len(names), pa.string())}, np.bincount(self.all_langs[self.all_words > 0], minlength=len(names)))
        keys, counts = np.unique((self.all_langs * len(self.numbers) + self.all_words)[self.all_words > 0], return_counts=True)
        langs, words = np.divmod(keys, len(self.numbers))
        yield _counted({"lang": names.take(pa.array(langs)), "word": texts.take(pa.array(words))}, counts)

    def texts(self) -> pa.Array:
        return pa.array(list(self.numbers), pa.binary()).cast(pa.string())

    def number(self, vocabulary: Vocabulary) -> None:
        """Join what was collected, with the words' numbers in ``vocabulary``. Other words end a piece like signs do."""
        self.join()
        texts = self.texts()
        for lang, k in self.langs.items():
            at = np.flatnonzero(self.all_langs == k)
            words = self.all_words[at]
            used = np.flatnonzero(np.bincount(words))
            new = np.zeros(len(texts), np.int64)
            new[used] = vocabulary.numbers(lang, texts.take(pa.array(used)))
            self.all_words[at] = new[words]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size up to ``longest``: the hash of the phrase that starts at each word, and whether one piece holds it."""
        words = np.concatenate([self.all_words, np.zeros(longest, np.int64)])
        hashes, whole = np.zeros(len(self.all_words), np.uint64), np.ones(len(self.all_words), bool)
        for size in range(1, longest + 1):
            last = words[size - 1 : size - 1 + len(hashes)]
            hashes = _mixed(hashes, last)
            whole &= last > 0
            yield size, hashes, whole

    def hash_counts(self, vocabulary: Vocabulary, sizes: range, known: PhraseBits | None) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases of ``sizes`` words, by hash, whose parts of fewer words than those are all known."""
        self.number(vocabulary)
        open_to = np.ones(len(self.all_words), bool)
        for size, hashes, whole in self.phrases(sizes[-1]):
            open_to &= _next(open_to) & whole if size > 1 else whole
            if size in sizes:
                found = np.sort(hashes[open_to])
                starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
                yield _counted({"h": pa.array(found[starts].view(np.int64))}, np.diff(starts, append=len(found)))
            elif size > 1:
                open_to &= known.holds(hashes)

    def phrase_counts(self, vocabulary: Vocabulary, longest: int, known: PhraseBits) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases of two words and more whose parts are all known."""
        self.number(vocabulary)
        open_to = np.ones(len(self.all_words), bool)
        for size, hashes, whole in self.phrases(longest):
            open_to &= _next(open_to) & whole if size > 1 else whole
            if size > 1:
                yield self.counted_at(np.flatnonzero(open_to), hashes, size, vocabulary, longest)
                open_to &= known.holds(hashes)

    def missed_counts(self, vocabulary: Vocabulary, longest: int, known: PhraseBits, frequent: PhraseBits, missed: PhraseBits) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases around ``missed`` ones that :meth:`phrase_counts` leaves out and that may be frequent.

        Those of their parts that it counts are all ``frequent``.
        """
        self.number(vocabulary)
        open_to, possible = np.ones(len(self.all_words), bool), np.ones(len(self.all_words), bool)
        around = np.zeros(len(self.all_words), bool)
        for size, hashes, whole in self.phrases(longest):
            if size == 1:
                open_to &= whole
                possible &= whole
                continue
            open_to &= _next(open_to) & whole
            around |= _next(around)
            possible &= _next(possible) & whole & np.where(open_to, frequent.holds(hashes), around)
            yield self.counted_at(np.flatnonzero(possible & ~open_to), hashes, size, vocabulary, longest)
            around |= missed.holds(hashes)
            open_to &= known.holds(hashes)

    def counted_at(self, at: np.ndarray, hashes: np.ndarray, size: int, vocabulary: Vocabulary, longest: int) -> pa.RecordBatch:
        """Counts of the phrases of ``size`` words at the places ``at``."""
        codes, first = self.same_phrases(hashes[at], at, size)
        columns = vocabulary.packed([self.all_words[first + k] for k in range(size)], longest)
        return _counted(dict(zip(vocabulary.columns(longest), map(pa.array, columns))), np.bincount(codes, minlength=len(first)))

    def same_phrases(self, hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A number for the phrase at each place of ``at``, the same for equal ones, and one place of each phrase."""

        def places(codes: np.ndarray) -> np.ndarray:
            first = np.zeros(codes.max(initial=-1) + 1, np.int64)
            first[codes] = at
            return first

        words, langs = self.all_words, self.all_langs
        codes = pd.factorize(hashes)[0]
        first = places(codes)
        like = first[codes]
        if (langs[at] != langs[like]).any() or any((words[at + k] != words[like + k]).any() for k in range(size)):
            # Two phrases share a hash: number them by their words instead.
            codes = langs[at]
            for k in range(size):
                codes = pd.factorize(codes * len(self.numbers) + words[at + k])[0]
            first = places(codes)
        return codes, first


def _counted(keys: dict[str, pa.Array], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*keys.values(), pa.array(counts, pa.int64())], [*keys, "n"])


def _summed(parts: Iterator[pa.RecordBatch], most_rows: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The word counts of all blocks of a task, equal words added up; given out when more than ``most_rows`` have come together."""
    held, rows = [], 0

    def added() -> list[pa.RecordBatch]:
        total = pa.Table.from_batches(held).group_by(["lang", "word"], use_threads=False).aggregate([("n", "sum")])
        return total.select(["lang", "word", "n_sum"]).rename_columns(["lang", "word", "n"]).to_batches(max_chunksize=100_000)

    for part in parts:
        held.append(part)
        rows += part.num_rows
        if rows > most_rows:
            held = added()
            rows = sum(batch.num_rows for batch in held)
            if rows > most_rows // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from added()


def _in_blocks(docs: DataFrame, count: Callable[..., Iterator[pa.RecordBatch]], rules: tuple, schema: str, join: Callable = iter) -> DataFrame:
    """The rows that ``count`` gives for each block of ``docs`` (lang, text), with ``rules`` as its further arguments.

    ``join`` gets the rows of all blocks of a task and may put them together.
    """
    sent = docs.sparkSession.sparkContext.broadcast(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                chunk, size = [], 0
                for text in batch.column(1).filter(pc.equal(langs.indices, number)).cast(pa.binary()):
                    chunk.append(text.as_py())
                    size += len(chunk[-1])
                    if size > _CHUNK_BYTES:
                        block.add(lang, chunk)
                        chunk, size = [], 0
                        if block.size >= _BLOCK_WORDS:
                            yield from count(block, *sent.value)
                            block.clear()
                block.add(lang, chunk)
        if block.size:
            yield from count(block, *sent.value)

    return docs.select("lang", "text").mapInArrow(lambda batches: join(run(batches)), schema)


def _frequent(docs: DataFrame, least: int, count: Callable[..., Iterator[pa.RecordBatch]], rules: tuple, keys: list[str]) -> DataFrame:
    """(keys, n) of the phrases that ``count`` finds ``least`` times or more in all."""
    counts = _in_blocks(docs, count, rules, ", ".join(f"{k} BIGINT" for k in [*keys, "n"]))
    # Blocks have summed up equal phrases already: dealing the rows out first spares a second sum before the shuffle.
    return counts.repartition(*keys).groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _written_out(packed: DataFrame, vocabulary: Vocabulary, longest: int, known: PhraseBits) -> DataFrame:
    """(lang, words, phrase, n, h, proposed) of packed phrases: their texts, hashes and whether ``known`` holds them."""
    sent = packed.sparkSession.sparkContext.broadcast((vocabulary, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = sent.value
        langs = pa.array(vocabulary.langs, pa.string())
        for batch in batches:
            numbers = vocabulary.unpacked([column.to_numpy() for column in batch.columns[:-1]], longest)
            sizes = sum((n > 0).astype(np.int32) for n in numbers)
            lang = langs.take(pa.array(np.searchsorted(vocabulary.starts, numbers[0] - 1, "right") - 1))
            texts = [vocabulary.words.take(pa.array(n - 1, mask=n == 0)) for n in numbers]
            phrase = pc.binary_join_element_wise(*texts, " ", null_handling="skip")
            hashes, each = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            for size, n in enumerate(numbers, 1):
                each = _mixed(each, n)
                hashes[sizes == size] = each[sizes == size]
            yield pa.RecordBatch.from_arrays(
                [lang, pa.array(sizes), phrase, batch.column(batch.num_columns - 1), pa.array(hashes.view(np.int64)), pa.array(known.holds(hashes))],
                ["lang", "words", "phrase", "n", "h", "proposed"],
            )

    return packed.mapInArrow(run, "lang STRING, words INT, phrase STRING, n BIGINT, h BIGINT, proposed BOOLEAN")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, share: float = 0.125, slack: float = 2.0) -> DataFrame:
    """(lang, words, phrase, n): phrases of up to ``longest`` words that occur ``least`` times or more in their language.

    The documents of a fixed ``share``, chosen by a hash of their text, propose phrases. There the least count is
    lowered in proportion and by ``slack`` standard deviations more. One row per language with a null phrase of no
    words tells how many words it has.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = _in_blocks(docs, Block.word_counts, (), "lang STRING, word STRING, n BIGINT", _summed).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(words.where((F.col("n") >= least) | F.col("word").isNull()), "frequent-words")
    vocabulary = Vocabulary(words.where(F.col("word").isNotNull()))
    mean = least * share
    lowered = max(2, round(mean - slack * mean**0.5))
    sample = docs.where(F.pmod(F.xxhash64(F.lit("phrases"), "text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    known = PhraseBits(np.zeros(1, np.uint64))
    # Pairs first, then all longer ones at once.
    for sizes in (range(2, 3), range(3, longest)):
        if sizes and sizes[0] < longest:
            found = phrase_bits(_frequent(sample, lowered, Block.hash_counts, (vocabulary, sizes, known), ["h"]))
            known = found | known
    keys = vocabulary.columns(longest)
    counted = _frequent(docs, least, Block.phrase_counts, (vocabulary, longest, known), keys)
    counted = stored(_written_out(counted, vocabulary, longest, known), "frequent-phrases")
    columns = ["lang", "words", "phrase", "n"]
    found = words.select("lang", F.when(F.col("word").isNull(), 0).otherwise(1).alias("words"), F.col("word").alias("phrase"), "n")
    found = found.unionByName(counted.select(*columns))
    missed = counted.where(~F.col("proposed") & (F.col("words") < longest))
    if missed.isEmpty():
        return found
    # Phrases left out so far lie around a border phrase that turned out frequent.
    rules = (vocabulary, longest, known, phrase_bits(counted), phrase_bits(missed))
    rest = _written_out(_frequent(docs, least, Block.missed_counts, rules, keys), vocabulary, longest, known)
    return found.unionByName(stored(rest, "missed-phrases").select(*columns))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, kept_percent: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored. ``a`` is how often the
    phrase occurs, ``l`` and ``r`` its first and last part at the cut where it holds together least, ``n`` the words of the
    language. The score ``1000 * a * n / (l * r)``, rounded down, compares ``a`` with what chance would give. Phrases inside
    a longer one that occurs at least ``kept_percent`` % as often are left out. Equal scores go by ``a``, then by the phrase.
    A language without frequent phrases has no rows.
    """
    counts = frequent_phrases(docs, least, longest)
    parts = counts.where("words > 0").select("lang", "phrase", "n")
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("list"))

    def joined(start: int | F.Column, length: int | F.Column) -> F.Column:
        return F.array_join(F.slice("list", start, length), " ")

    size = F.size("list")
    # Counts only fall from a phrase to longer ones around it, so those one word longer tell about all.
    inside = phrases.where(size > 2).select("lang", "a", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"))
    fullest = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(fullest, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < kept_percent * F.col("a")))
    cuts = alone.select("lang", "phrase", "a", "list", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(1, F.col("cut")).alias("head"), joined(F.col("cut") + 1, size - F.col("cut")).alias("tail"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    # One row per language.
    cuts = cuts.join(counts.where("words = 0").select("lang", "n"), "lang")
    # 38 digits hold every product, which 64 bits do not.
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("at"))
    ranked = best.select("lang", "phrase", "at.a", "at.l", "at.r", "at.n", "at.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
