"""Corpus operators against brute force, exact round trips and held-out texts, odd rows included.

All texts, insults and pages here are made up for these tests.
"""

import hashlib
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from setfold.llm import embeddings, html_text, language, mixing, packing, revisits, simhash, spot_signatures, token_files, tokens, toxicity
from setfold.llm.tokens import encoder_for, tokenizer_definition

ODD = [None, "", " \n ", "x", "x", "12 34 !!", "The cat sat on the mat with a very old hat and the dog ran from it", "é" * 5000, "a\x1cb c", "안녕 세계 wörter 😀"]


def documents(spark, texts):
    """Documents with a null and a repeated id and columns whose names the operators use inside."""
    rows = [(None if k == 3 else max(k, 1), t, "s", 1.5, "p") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, score DOUBLE, part STRING")


def groups_of(pairs, names):
    root = {n: n for n in names}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in names}


def test_spot_signatures(spark):
    docs = documents(spark, ODD)
    got = spot_signatures.compare_with_edits(docs).collect()
    assert len(got) == len(ODD) and spot_signatures.compare_with_edits(docs.limit(0)).count() == 0
    plain = spark.createDataFrame(list(enumerate(ODD)), "doc_id BIGINT, text STRING")
    by_id = {r["doc_id"]: r for r in spot_signatures.compare_with_edits(plain).collect()}
    texts = [t or "" for t in ODD]
    for k, (text, following) in enumerate(zip(texts, texts[1:] + texts[:1])):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert by_id[k]["n_chars"] == len(text)
        assert by_id[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= by_id[k]["near_edited"] <= 1
    assert by_id[3]["fingerprint"] == by_id[4]["fingerprint"] and by_id[3]["near_next"] == 1
    assert by_id[0]["fingerprint"] == "" and by_id[5]["near_next"] == 0


def test_signatures_cover_lists_with_few_common_words(spark):
    items = [f"item{k}" for k in range(100)]
    texts = [" ".join(items), " ".join([*items, "of", "steel"]), " ".join([*items[:50], "the", *items[50:]]), " ".join([*items[:99], "other"])]
    rows = spot_signatures.with_signatures(spark.createDataFrame([(t,) for t in texts], "text STRING"), "text", "spots").collect()
    sets = [set(r["spots"]) for r in rows]
    assert all(len(s) > 90 and len(s & sets[0]) > 0.9 * len(s | sets[0]) for s in sets)


def test_similar_documents_equal_brute_force(spark):
    draw = random.Random(1)
    words = [f"w{k}" for k in range(40)] + ["the", "of", "and"] * 8
    texts = [" ".join(draw.choices(words, k=draw.randint(5, 60))) for _ in range(30)]
    texts += [t + " the end w1" for t in texts[:20]] + texts[:5] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    sets = {}
    for r in spot_signatures.with_signatures(docs, "text", "spots").orderBy("doc_id").collect():
        if r["spots"]:
            sets.setdefault(frozenset(r["spots"]), r["doc_id"])
    want = {tuple(sorted((i, j))) for a, i in sets.items() for b, j in sets.items() if i < j and len(a & b) >= 0.8 * len(a | b)}
    got = [(r["a"], r["b"]) for r in spot_signatures.similar_documents(docs).collect()]
    assert set(got) == want and len(got) == len(want) and want


def test_frequent_signatures_do_not_pair_sets(spark):
    sets = spark.createDataFrame([(k, [-5, *range(100 * k, 100 * k + 9)]) for k in range(1, 30)], "set BIGINT, spots ARRAY<BIGINT>")
    keys = [r["key"] for r in spot_signatures.rarest_signatures(sets, 0.8).collect()]
    assert len(keys) == 29 * 3 and -5 not in keys


def test_rare_languages_are_learned_beside_frequent_ones(spark):
    rows = [(k, f"the river and the table {k}", "en") for k in range(3000)] + [(3000 + k, "der Fluss und das Haus", "de") for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    assert language.fit_languages(docs, sample_rows=20).languages == ["de", "en"]


def test_different_texts_with_equal_ids_stay(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(80)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (None, texts[4])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])])


def test_languages_of_mixed_and_odd_texts(spark):
    draw = random.Random(2)
    own = {"xa": ["baro", "tilo", "meko", "saru"], "xb": ["schund", "krölz", "pfant", "wurg"], "xc": ["дом", "лес", "мир"]}
    rows = [(k, " ".join(draw.choices(own[lang], k=20)), lang) for k, lang in enumerate(sorted(own) * 20)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"))
    assert language.language_spans(model, "baro meko saru tilo, schund pfant krölz wurg") == [("xa", 0, 19), ("xb", 21, 44)]
    assert [s[0] for s in language.language_spans(model, "лес дом")] == ["xc"]
    got = language.predict_languages(documents(spark, [*ODD, "tilo meko baro"]), model).collect()
    assert len(got) == len(ODD) + 1
    assert [r["lang_pred"] for r in got[:3]] == ["und"] * 3 and got[-1]["lang_pred"] == "xa"
    nothing = language.fit_languages(spark.createDataFrame([], "doc_id BIGINT, text STRING, lang STRING"))
    assert {r["lang_pred"] for r in language.predict_languages(documents(spark, ODD), nothing).collect()} == {"und"}


def test_disguised_insults_are_restored(spark):
    draw = random.Random(3)
    plain = ["table", "river", "window", "garden", "letter", "summer", "bridge", "market"]
    rows = []
    for k in range(400):
        words = draw.choices(plain, k=12)
        if k % 4 == 0:
            words.insert(draw.randrange(12), "grumbolt")
            words.insert(draw.randrange(12), f"{draw.choice(plain)}{draw.randrange(9)}")
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    model = toxicity.fit_toxicity(docs, docs)
    texts = ["you grumbolt", "gr0mb a table", "you GRUMB0LT!", "g r u m b o l t", "grumbooolt", "gruumbolt river", "summer table", None, ""]
    scores = [r["score"] for r in toxicity.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING"), model).collect()]
    assert [s >= 0.3 for s in scores] == [True, False, True, True, True, True, False, False, False]
    hidden = [
        "this is a g r u m b o l t table", "t h e r i v e r i s a g r u m b o l t i n s u m m e r b y t h e b r i d g e", "gr" + "u" * 30 + "mb" + "o" * 30 + "lt",
        "t h e r i v e r", "a b c d e f g h", "1 2 3 4 5 " * 2000, "k" * 60,
    ]
    found = toxicity.score_texts(spark.createDataFrame(list(enumerate(hidden)), "doc_id INT, text STRING"), model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.3 for r in found] == [True, True, True, False, False, False, False]
    none = toxicity.fit_toxicity(docs, docs.where("toxic = 0"))
    assert toxicity.score_texts(documents(spark, ODD), none).where("score < 0.3").count() == len(ODD)


def test_token_files_round_trip(spark, scratch):
    definition = tokenizer_definition()
    texts = [*ODD, "it's <|endoftext|> WE'RE İSTANBUL ΑΣ ﬁ ½", *(f"word{k}, and more" for k in range(50))]
    docs = spark.createDataFrame([(k * 3, t) for k, t in enumerate(texts)], "doc_id BIGINT, text STRING").repartition(5)
    token_files.write_token_files(docs, f"{scratch}/tokens", definition)
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    start, tokenizer = 0, encoder_for(definition).tokenizer
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[3 * k])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1] * 3, np.uint32)
    assert (token_files.decode_ranks(*token_files.encode_ranks(numbers), len(numbers)) == numbers).all()
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", definition)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("part_rows", [3, 20_000])
def test_simhash_links_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    draw = np.random.default_rng(4)
    base = draw.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [np.uint64(1) << draw.integers(0, 64, 60).astype(np.uint64) for _ in range(12)]
    codes = np.unique(np.concatenate([base, *(base ^ a ^ b for a, b in zip(flips[::2], flips[1::2]))]))
    near = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes[None]) <= 3, 1))
    want = groups_of(near.tolist(), range(len(codes)))
    signed = codes.view(np.int64).tolist()
    table = spark.createDataFrame([(c,) for c in signed], "fp BIGINT")
    links = [(signed.index(r["a"]), signed.index(r["b"])) for r in simhash.near_fingerprints(table).collect()]
    assert groups_of(links, range(len(codes))) == want


def test_simhash_of_texts(spark):
    got = simhash.simhash_groups(documents(spark, ODD)).collect()
    assert len(got) == len(ODD) and sum(r["fingerprint"] == "0" * 16 for r in got) == 3
    code = simhash.fingerprints(["A b\tC d"], 3)[0]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d")]
    assert int(code) == hashes[0] & hashes[1]
    assert int(simhash.fingerprints(["A b"], 3)[0]) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.simhash_groups(documents(spark, ODD).limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 8))
    vectors = np.concatenate([centres + 0.25 * draw.normal(size=(20, 8)) for _ in range(12)]).astype("f4")
    vectors[5] = vectors[4]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate([*vectors.tolist(), *odd])]
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")).collect()}
    units = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
    near = np.argwhere(np.triu(units @ units.T >= 0.9, 1))
    want = groups_of(near.tolist(), range(len(rows)))
    assert {k: r["component_id"] for k, r in got.items()} == want
    links = np.bincount(near.ravel(), minlength=len(rows))
    assert [got[k]["n_links"] for k in range(len(rows))] == links.tolist()


def test_packing_is_gapless_and_tight(spark):
    docs = documents(spark, [*ODD, *("word " * n for n in range(1, 300, 7)), "long " * 5000])
    pieces = packing.pack_documents(docs, tokenizer_definition(), length=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (pieces["offset"] == ends - pieces["length"]).all() and ends.max() <= 256
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 256) + 1
    assert packing.pack_documents(docs.limit(0), tokenizer_definition()).count() == 0


def test_mix_reaches_its_targets(spark):
    rows = [(k, None if k % 9 == 0 else f"s{k % 4}", "w " * (k % 50)) for k in range(3000)] + [(None, "s1", None), (7, "tiny", "one two")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING")
    result, slots, _ = mixing.mix_sources(docs)
    table = result.toPandas()
    assert len(table) == len(rows) and (table["taken"] <= 3 * table["size"]).all()
    by_source = table.groupby("source_no").agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.02 * by_source["target"] + 2).all()
    assert by_source["target"].sum() == pytest.approx(table["size"].sum())
    assert slots.count() == slots.select("slot").distinct().count()
    again = mixing.mix_sources(docs.repartition(7))[0].toPandas()
    assert sorted(zip(again["doc_id"].fillna(-1), again["taken"])) == sorted(zip(table["doc_id"].fillna(-1), table["taken"]))
    assert mixing.target_sizes({"a": 10, "b": 10, None: 100}) == {"a": 30.0, "b": 30.0, None: 60.0}


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Home</a></nav><div class='cookie-notice'>Cookies</div>"
        "<article><h1>News &amp; more</h1><p>One <b>two</b>&nbsp;\n three<p>Four<ul><li>five</ul><section id=comments><p>Nice!</section></article><footer>F</footer>"
    )
    shared = "<div>Read our other pages on this site every day of the week</div>"
    plain = [f"<body>{shared}<p>Page number {k} tells of {' '.join(f'x{k}y{n}' for n in range(12))}.</p></body>" for k in range(6)]
    rows = [(k, f"http://a.example/{k}", h) for k, h in enumerate([page, None, "", *plain])]
    got = {r["page_id"]: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert got[0]["text"] == "News & more\nOne two three\nFour\nfive" and got[0]["n_chars"] == 35
    assert got[1]["text"] == got[2]["text"] == "" and len(got) == len(rows)
    assert all(got[3 + k]["text"].startswith(f"Page number {k} tells") for k in range(6))


def test_shared_notice_goes_whatever_the_size_of_the_host(spark):
    notice = "This old notice stands on a few pages of the site only"
    own = [" ".join(f"x{k}y{n}" for n in range(12)) for k in range(1200)]
    rows = [(k, "http://b.example/", f"<div>{notice}</div><p>{own[k]}</p>" if k % 150 == 0 else f"<p>{own[k]}</p>") for k in range(1200)]
    rows += [(1200 + k, "http://b.example/", f"<div>{notice}</div><article>{notice}</article><p>Seen {k}</p>") for k in range(3)]
    rows += [(2000 + k, "http://c.example/", "<p>The same page saved under many names is still one page</p>") for k in range(5)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert [got[k] for k in range(1200)] == own
    assert [got[1200 + k] for k in range(3)] == [f"{notice}\nSeen {k}" for k in range(3)]
    assert all(got[2000 + k].startswith("The same page") for k in range(5))


def test_only_shared_words_are_cut_from_a_block(spark):
    shared = " ".join(f"s{n}" for n in range(60))
    own = [" ".join(f"x{k}y{n}" for n in range(40)) for k in range(4)]
    menu = "".join(f"<li>m{n}</li>" for n in range(8))
    rows = [(k, "http://d.example/", f"<ul>{menu}</ul><p>Today {own[k]} {shared}</p>") for k in range(4)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert got == {k: f"Today {own[k]}" for k in range(4)}


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><article><p>Body</p></article><div class=sidebar><p>Links</p><article>Teaser</article></div></div>",
    "<div class='site has-sidebar'><div class=share>Share</div><main><p>Body</p><div class=related><article>Teaser</article></div></main></div>",
    "<form id=page><nav>Menu</nav><article class='post category-social'>Body</article><div id=comments><article class=comment>Nice</article></div></form>",
    "<div class='site has-sidebar'><div>Body</div><div id=comments><article class=comment>Nice</article></div><span class=ad>Buy <b>now</b></span></div>",
])
def test_articles_inside_elements_with_aside_names(page):
    assert [text for text, kind in html_text.page_blocks(page) if kind != "aside"] == ["Body"]


def test_revisits_take_the_latest_earlier_response(spark):
    rows, draw = [], random.Random(6)
    for k in range(300):
        full = draw.random() < 0.4
        url = draw.choice(["http://WWW.a.example:80/p/?b=2&a=1#x", "https://a.example/p?a=1&b=2", "http://b.example/", None])
        rows.append((k, url, draw.randrange(1, 80), "response" if full else "revisit", 200 if full else 304, {"ETag": f'"{k % 3}"', "Age": str(k)}))
    frame = spark.createDataFrame(rows, "record_id INT, url STRING, t INT, kind STRING, status INT, headers MAP<STRING,STRING>")
    frame = frame.withColumn("fetched_at", F.timestamp_seconds("t")).withColumn("payload_digest", F.when(F.col("kind") == "response", F.col("record_id").cast("string")))
    got = {r["record_id"]: r for r in revisits.resolve_revisits(frame).collect()}
    site = {None: None, "http://b.example/": "b"}
    assert len(got) == sum(r[3] == "revisit" for r in rows)
    for k, r in got.items():
        _, url, t, *_ = rows[k]
        earlier = [(o[2], o[0]) for o in rows if o[3] == "response" and url and site.get(o[1], "a") == site.get(url, "a") and o[2] < t]
        if not earlier:
            assert r["outcome"] == "missing"
        elif max(earlier)[1] % 3 != k % 3:
            assert r["outcome"] == "changed" and r["response_id"] is None
        else:
            assert (r["outcome"], r["response_id"], r["headers"]["age"]) == ("resolved", max(earlier)[1], str(k))


def plain_viterbi(emit, penalty):
    """The best path of languages by comparing every pair of languages at every word."""
    best, back = list(map(float, emit[0])), []
    for row in emit[1:]:
        came = [max(range(len(best)), key=lambda j: (best[j] - (0 if j == k else penalty), j == k)) for k in range(len(best))]
        back.append(came)
        best = [best[j] - (0 if j == k else penalty) + float(row[k]) for k, j in enumerate(came)]
    path = [best.index(max(best))]
    for came in reversed(back):
        path.append(came[path[-1]])
    return path[::-1], max(best)


def test_labels_equal_a_plain_search_with_200_languages():
    draw = np.random.default_rng(1)
    words = [f"w{k}" for k in range(60)]
    model = language.LanguageModel([f"l{k:03}" for k in range(200)], np.zeros((1, 200), np.float32), np.ones((1, 200), bool), 2.0)
    model.words, model.table = dict(zip(words, range(60))), draw.normal(size=(60, 200)).astype(np.float32) * 2
    texts = [[words[k] for k in draw.integers(0, 60, size)] for size in (0, 1, 5, 30, 30)]
    for text, labels in zip(texts, language.label_words(model, texts)):
        if text:
            emit = model.table[[model.words[w] for w in text]]
            score = sum(float(emit[k, label]) for k, label in enumerate(labels)) - 2.0 * int((np.diff(labels) != 0).sum())
            assert score == pytest.approx(plain_viterbi(emit, 2.0)[1])


def test_signs_for_numbers_are_no_letters(spark):
    model = language.fit_languages(spark.createDataFrame([(1, "der Fluss", "de"), (2, "le fleuve", "fr")], "doc_id BIGINT, text STRING, lang STRING"))
    texts = ["½ 12", "² ① Ⅷ ٣", "½ le fleuve"]
    found = language.predict_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "fr"]


def test_insults_joined_by_signs_are_found(spark):
    letters = np.ones(toxicity.BUCKETS, np.float32)
    model = toxicity.ToxicityModel(letters, {"grumbolt ": 0.9}, 0.01)
    texts = ["river,grumbolt", "river/grumbolt", "table...grumbolt", "river-grumbolt", "river--grumbolt!!table", "x" * 60 + "/grumbolt", "river,table", "grum bolt"]
    found = toxicity.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING"), model).orderBy("doc_id").collect()
    assert [r["score"] > 0.3 for r in found] == [True] * 6 + [False] * 2


def test_batches_of_texts_encode_like_single_ones():
    encoder = encoder_for(tokenizer_definition())
    ids, ends = encoder.encode_all([*ODD, "it's 3 words"], 2)
    assert ids.tolist() == [i for t in [*ODD, "it's 3 words"] for i in [*encoder.encode(t).tolist(), 2]]
    assert ends[-1] == len(ids) and (ids[ends - 1] == 2).all()


@pytest.mark.parametrize("part, kept", [
    ("<p class='share-price'>Up 3 %</p>", "Up 3 %"),
    ("<p class='notice-period'>One month</p>", "One month"),
    ("<h2 class='search-results'>Found</h2>", "Found"),
    ("<div class='c-social-history'><p>Since 1900</p></div>", "Since 1900"),
    ("<p>So <math><mi>a</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>a=\\frac12</annotation></math> holds</p>", "So a=12 holds"),
    ("<div class='share-buttons'>Share</div>", None),
    ("<div id='comment-12'>Nice</div>", None),
    ("<div class='article__related-posts'>More</div>", None),
    ("<section class='newsletter signup'>Join</section>", None),
])
def test_names_inside_articles(part, kept):
    blocks = html_text.page_blocks(f"<article><p>Start</p>{part}<p>End</p></article>")
    assert [text for text, kind in blocks if kind == "article"] == ["Start", *([kept] if kept else []), "End"]


def test_common_words_are_remembered_when_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_WORDS", 20)
    encoder = tokens.TextEncoder(tokenizer_definition())
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda new: (learned.extend(new), learn(new)))
    encoder.encode("the house")
    for k in range(60):
        # Invented words, each seen once.
        text = f"the house x{k}y, Größe{k} {'ab' * (k + 1)}."
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert learned.count("the") == learned.count("house") == 1
    assert len(encoder.words) < 30


def test_new_words_are_encoded_together():
    encoder = tokens.TextEncoder(tokenizer_definition())
    whole, alone = encoder.tokenizer, []

    class Watched:
        model = whole.model

        def encode(self, text, **rules):
            alone.append(text)
            return whole.encode(text, **rules)

        def encode_batch_fast(self, texts, **rules):
            return whole.encode_batch_fast(texts, **rules)

    encoder.tokenizer = Watched()
    # Invented words; only those that hold the border between words are encoded alone.
    text = " ".join(f"Wort{k} it's-{k} Größe, ÉTÉ?! a!b ! <|endoftext|> {k}. ... İx 안녕 é" for k in range(1200))
    ids, ends = encoder.encode_all([text, None, "!"], 2)
    assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2, 2, *whole.encode("!", add_special_tokens=False).ids, 2]
    assert sorted(alone) == ["!", "?!", "a!b"] and ends[-1] == len(ids)


def test_language_counting_makes_n_grams_of_few_words_at_a_time(monkeypatch):
    texts = [" ".join("".join(chr(97 + k // 26**n % 26) for n in range(4)) for k in range(start, start + 15_000)) for start in range(0, 60_000, 10_000)]
    sizes, grams = [], language._grams
    monkeypatch.setattr(language, "_grams", lambda words: (sizes.append(len(words)), grams(words))[1])
    monkeypatch.setattr(language, "_MOST_WORDS", 30_000)
    batch = pa.RecordBatch.from_pydict({"text": [*texts, "12", ""], "lang": ["xx"] * 4 + ["yy"] * 4})
    found = Counter()
    for part in language.count_slots(iter([batch])):
        for lang, slot, n in zip(*part.to_pydict().values()):
            found[lang, slot] += n
    plain = Counter((lang, slot) for lang, own in (("xx", texts[:4]), ("yy", texts[4:])) for text in own for slot in grams(text.split())[0].tolist())
    assert {k: n for k, n in found.items() if k[1] < language.BUCKETS} == plain
    assert sum(n for (_, slot), n in found.items() if slot >= language.BUCKETS) == 6 * 15_000
    model = language.LanguageModel(["xx", "yy"], np.zeros((language.BUCKETS, 2), np.float32), np.ones((len(language._SCRIPT_NAMES), 2), bool), 6.0)
    language.label_words(model, [text.split() for text in texts])
    assert max(sizes) <= 20_000


def test_each_word_of_a_batch_is_looked_up_once():
    encoder = tokens.TextEncoder(tokenizer_definition())

    class Watched(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    encoder.words = Watched(encoder.words)
    text = "The house, the HOUSE. " * 500
    ids, ends = encoder.encode_all([text, None, text], 2)
    whole = [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert ids.tolist() == [*whole, 2, *whole] and ends.tolist() == [len(whole), len(whole) + 1, 2 * len(whole) + 1]
    assert encoder.words.asked <= 5


def test_texts_are_encoded_in_slices_of_bounded_size(monkeypatch):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 100)
    texts = ["a" * n for n in (10, 0, 80, 20, 500, 5)] + [None] * 3 + ["b" * 60] * 5
    slices = [part["text"].to_pylist() for part in tokens.text_slices(pa.RecordBatch.from_pydict({"text": texts}))]
    assert [text for part in slices for text in part] == texts
    assert all(len(part) == 1 or sum(len(t or "") for t in part[1:]) <= 100 for part in slices)


def test_encoders_are_sent_without_the_words_they_remember():
    encoder = tokens.TextEncoder(tokenizer_definition())
    encoder.encode("Many invented wordlets")
    sent = pickle.loads(pickle.dumps(encoder))
    assert len(sent.words) == 1 and sent.encode("Many wordlets").tolist() == encoder.encode("Many wordlets").tolist()
