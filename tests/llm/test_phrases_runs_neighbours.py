"""Collocations, periodic runs and nearest neighbours against brute force, odd rows included.

All texts and vectors here are made up for these tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from setfold.llm import neighbours, phrases, queries, repeats

ODD = [None, "", " \n\t ", ".,;", "x", "x", "é" * 5000, "a\x1cb c", "안녕 세계 wörter 😀", "İ İ ẞ Ǆ " * 9]


def plain_collocations(rows, least, longest, top):
    """The rule of the operator, stated phrase by phrase."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        of = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                of.update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, of in counts.items():
        held = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {p[k : k + size] for p, a in held.items() for size in range(2, len(p)) for k in range(len(p) - size + 1) if a >= held[p[k : k + size]]}
        ranked = []
        for p, a in held.items():
            if p not in inside:
                score, cut = min((1000 * a * words[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def some_texts(seed, count):
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(5)] + ["The", "OF", "é"]
    return [(draw.choice(["xa", "xb", None]), "".join(draw.choice(vocabulary) + draw.choice("    \t \t.,\n\r") for _ in range(draw.randrange(80)))) for _ in range(count)]


@pytest.mark.parametrize("share,slack", [(0.125, 2.0), (0.0, 0.0), (1.0, 0.0)])
def test_collocations_equal_brute_force_whatever_the_sample_proposes(spark, share, slack, monkeypatch):
    rows = [*some_texts(1, 150), *[("xa", t) for t in ODD], (None, "solo solo " * 40)]
    docs = spark.createDataFrame([(lang, text, 1, "p") for lang, text in rows], "lang STRING, text STRING, n INT, phrase STRING").repartition(5)
    mine = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda docs, least, longest: mine(docs, least, longest, share, slack))
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=12, longest=4, top=50).collect())
    assert got == plain_collocations(rows, 12, 4, 50) and len(got) > 60


def test_frequent_phrases_are_written_out_once_not_by_every_task(spark, monkeypatch):
    docs = spark.createDataFrame([("xa", text) for _, text in some_texts(2, 40)] * 12, "lang STRING, text STRING").repartition(12)
    passes, in_blocks = [], phrases._in_blocks
    monkeypatch.setattr(phrases, "_in_blocks", lambda *given: passes.append(in_blocks(*given)) or passes[-1])
    # The sample is all documents here, so that it proposes every frequent phrase.
    found = phrases.frequent_phrases(docs, 24, 4, 1.0, 0.0).where("words > 1")
    written = sum(rows.count() for rows in passes if "phrase" in rows.columns)
    assert written <= found.count() == found.select("phrase").distinct().count() > 100


def test_missed_phrases_are_counted_without_those_counted_before(spark):
    words = phrases.Vocabulary(spark.createDataFrame([("xa", "a", 3), ("xa", "b", 3), ("xa", "c", 3)], "lang STRING, word STRING, n BIGINT"))
    none, every = phrases.PhraseBits(np.zeros(1, np.uint64)), phrases.PhraseBits(~np.zeros(1, np.uint64))

    def places(count, *rules):
        """How many phrases of two, three and four words are counted, repeats included."""
        block = phrases.Block()
        block.add("xa", [b"a b c a b c, b c a"])
        return [sum(batch["n"].to_pylist()) for batch in count(block, words, 4, *rules)]

    assert places(phrases.Block.phrase_counts, every) == [7, 5, 3]
    assert places(phrases.Block.phrase_counts, none) == [7, 0, 0]
    assert places(phrases.Block.missed_counts, every, every, every) == [0, 0, 0]
    assert places(phrases.Block.missed_counts, none, every, every) == [0, 5, 3]


def test_collocations_of_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang STRING, text STRING")).count() == 0


def test_phrases_that_share_a_hash_are_counted_apart():
    block = phrases.Block()
    block.add("xa", [b"a b a b c a b"])
    block.join()
    at = np.flatnonzero(block.all_words)[:-1]
    codes, first = block.same_phrases(np.zeros(len(at), np.uint64), at, 2)
    assert sorted(np.bincount(codes)) == [1, 1, 1, 3] or sorted(np.bincount(codes)) == [1, 1, 2, 2]
    assert len(first) == len(set(codes))


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 3 * 10**12, 10**13 + 7, 4 * 10**12 + 1, 3 * 10**12 + 9
    counted = [("xa", 0, None, n), ("xa", 1, "b", left), ("xa", 1, "c", right), ("xa", 2, "b c", a)]
    table = spark.createDataFrame(counted, "lang STRING, words INT, phrase STRING, n BIGINT")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "frequent_phrases", lambda *_: table)
        assert phrases.collocations(table.select("lang", F.col("phrase").alias("text"))).first()["score"] == 1000 * a * n // (left * right)


def plain_runs(words, least, repeats_):
    found = []
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // repeats_ + 1):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            if len(stretch) >= max(least, repeats_ * period) and all(stretch[q:] != stretch[:-q] for q in range(1, period)):
                found.append((start, len(stretch), period))
    return found


def repeating_texts(seed, count):
    draw = random.Random(seed)
    out = []
    for _ in range(count):
        words = []
        while len(words) < draw.randrange(1, 160):
            unit = draw.choices("abcd", k=draw.choice([1, 1, 2, 3, 7, 8, 9, 16, 17, 20, 33]))
            words += (unit * draw.choice([1, 2, 3, 4, 9]))[: draw.randrange(1, 140)]
        out.append(words)
    return out


@pytest.mark.parametrize("least,times", [(24, 3), (5, 3), (40, 5)])
def test_runs_equal_brute_force(least, times):
    texts = repeating_texts(least, 120)
    numbers = np.array([ord(w) for t in texts for w in t])
    document = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    begins = np.cumsum([0, *map(len, texts)])
    want = [(begins[k] + start, length, period) for k, t in enumerate(texts) for start, length, period in plain_runs(t, least, times)]
    assert [tuple(r) for r in repeats.find_runs(numbers, document, least, times)] == want and len(want) > 20


def test_texts_are_collapsed_to_the_first_period(spark):
    texts = [*ODD, "so it goes " * 8 + "on", "x " * 23, "x " * 24, "go " * 30 + "on", " ".join(f"w{k}" for k in range(3000)) + " end" * 30]
    rows = [(None if k == 3 else max(k, 1), t, "r", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, runs STRING, collapsed INT")
    got = repeats.periodic_runs(docs).collect()
    assert [r["doc_id"] for r in got] == [r[0] for r in rows]
    assert got[0]["runs"] == [] and got[0]["collapsed"] == "" and got[7]["collapsed"] == "a\x1cb c"
    assert [[tuple(run) for run in r["runs"]] for r in got[10:]] == [[(0, 24, 3)], [], [(0, 24, 1)], [(0, 30, 1)], [(3000, 30, 1)]]
    assert [r["collapsed"] for r in got[10:14]] == ["so it goes on", " ".join("x" * 23), "x", "go on"]
    report = queries.report_runs(docs.select("doc_id", "text")).collect()
    assert report[0]["start"] is None and report[0]["n_runs"] == 0 and report[10]["exponent_milli"] == 8000
    assert queries.report_runs(docs.select("doc_id", "text").limit(0)).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:900] = vectors[7]
    vectors[1000:1200] = vectors[1000] + draw.normal(size=(200, 24)) * 0.01
    rows = [(k, v.tolist(), 1.5, 2) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(5000 + k, v, 0.0, 1) for k, v in enumerate(odd)] + [(None, vectors[3].tolist(), 0.0, 1), rows[40], rows[40]]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, score DOUBLE, shard INT")
    asked = table.where("vec_id % 20 = 0 or vec_id >= 5000")
    found = neighbours.nearest(neighbours.build_index(table, shard_rows=700), asked, block_rows=60).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert set(got) == set(range(0, 3000, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, answers in got.items():
        away = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        away[query] = np.inf
        want = np.lexsort((np.arange(3000), away))[:10]
        assert answers == sorted(answers) and len(answers) == 10
        assert np.allclose([s for s, _ in answers], away[[v for _, v in answers]])
        hits += len(set(want) & {v for _, v in answers})
    assert hits >= 0.95 * 10 * len(got)
    assert [v for _, v in got[200]] == [7, *range(100, 109)]


def test_nearest_vectors_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 1.0])], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = neighbours.nearest(neighbours.build_index(few), few).orderBy("query_id", "rank").collect()
    assert [(r[0], r[2]) for r in found] == [(1, 2), (1, 3), (2, 3), (2, 1), (3, 2), (3, 1)]
    assert neighbours.nearest(neighbours.build_index(few.limit(0)), few).count() == 0
    assert neighbours.nearest(neighbours.build_index(few), few.limit(0)).count() == 0
