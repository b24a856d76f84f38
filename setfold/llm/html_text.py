"""Main text of web pages.

Markup decides first: text in menus, footers, forms, adverts and the like goes, and
text in an element marked as the article stays, whole, even where other pages repeat
it. For all other text the site decides: every run of a few tokens outside articles is
hashed and its pages counted over the whole host, and what runs on several pages cover
is cut out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setfold.llm.tables import stored

#: A shared run has this many tokens and lies on at least this many pages of a host, however large the host is.
RUN_TOKENS = 8
LEAST_PAGES = 3

SKIPPED = {"script", "style", "noscript", "template", "title", "svg", "annotation", "annotation-xml", "iframe", "object", "textarea", "select", "canvas", "audio", "video"}
ASIDE = {"nav", "footer", "aside", "menu", "dialog", "button"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# The parts of a formula stand in its line of text.
INLINE |= set("math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark an element as something beside the article.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disclaimer "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget contentinfo complementary search".split()
)
#: Words that say nothing about an element's topic. Inside an article a name marks an aside only if it has no other words
#: beside those above: "share-buttons" does, "share-price" is a topic of the article.
PART_WORDS = set(
    "area article bar block body bottom box button buttons container content div entry form google gpt group header icons inline inner item items "
    "label left link links list outer page panel post posts right section site slot stories text title top unit wrap wrapper".split()
)
ARTICLE_WORDS = {"main", "articlebody"}
#: Names that begin so tell what the page has, not what the element is: "has-sidebar".
LAYOUT_WORDS = {"has", "no", "with", "without"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?:[\s=]|\Z)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)


def _kind(tag: str, attributes: str, in_article: bool) -> str | None:
    """``aside`` or ``article`` if the element starts such a part of the page; ``named`` if only its name or a form says aside."""
    if tag in ASIDE or tag == "header" and not in_article:
        return "aside"
    named = [(n.lower(), v.strip("\"'").lower()) for n, v in _NAMES.findall(attributes)] if attributes else []
    if attributes and _HIDDEN.search(attributes):
        return "aside"
    article = tag in ("article", "main") or any(v in ARTICLE_WORDS for n, v in named if n in ("role", "itemprop"))
    names = [re.split(r"[_-]+", name) for n, v in named if n != "itemprop" for name in v.split()]
    # An article's names also list its topics ("category-social"): only their first words tell what it is.
    names = [name[:1] if article else name for name in names if name[0] not in LAYOUT_WORDS]
    if in_article:
        names = [name for name in names if all(w in ASIDE_WORDS or w in PART_WORDS or len(w) < 2 or w.isdigit() for w in name)]
    words = {w for name in names for w in name}
    if tag not in ("body", "html", "main") and words & ASIDE_WORDS:
        return "aside" if article or in_article else "named"
    if tag == "form":
        return "aside" if in_article else "named"
    return "article" if article else None


def page_blocks(page: str | None) -> list[tuple[str, str | None]]:
    """The text blocks of a page in order, each with ``article``, ``aside`` or None for neither.

    An element that only its name makes an aside is none if it holds the article. Of several articles
    in such elements, those in the fewest count; the others are teasers in a sidebar and the like.
    """
    blocks: list[tuple[str, str | None, tuple[int, ...]]] = []
    parts: list[str] = []
    # Elements with the kind that holds inside them and the places of the named asides around.
    open_tags: list[tuple[str, str | None, tuple[int, ...]]] = []
    kind: str | None = None
    around: tuple[int, ...] = ()
    page = page or ""
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, kind, around))
        parts.clear()

    while True:
        m = _MARKUP.search(page, at)
        parts.append(page[at : m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in SKIPPED:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at) if not m[1] and not m[3].endswith("/") else None
            at = end.end() if end else len(page) if tag in ("script", "style") and not m[1] else at
            continue
        own = None if m[1] or kind == "aside" else _kind(tag, m[3], kind == "article")
        if tag in INLINE and own not in ("aside", "named") and (not m[1] or (tag, kind, around) != (open_tags[-1] if open_tags else None)):
            if tag in ("br", "img", "wbr"):
                parts.append(" " if tag == "br" else "")
            continue
        close_block()
        if m[1]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    del open_tags[k:]
                    break
        elif tag not in VOID and tag not in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or own:
            open_tags.append((tag, kind, (*around, at)) if own == "named" else (tag, own or kind, around))
        _, kind, around = open_tags[-1] if open_tags else ("", None, ())
    close_block()
    articles = [a for _, k, a in blocks if k == "article"]
    fewest = min(map(len, articles), default=0)
    wrappers = {place for a in articles if len(a) == fewest for place in a}
    return [(text, k if wrappers.issuperset(a) else "aside") for text, k, a in blocks]


def page_runs(texts: list[str], kinds: list[str | None], site: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of tokens outside the articles of a page; equal runs of one site have equal hashes.

    The end of a block counts as a token, so a menu of short items has runs too. No run crosses an article.
    """
    starts, runs, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for in_article, part in groupby(zip(texts, kinds), lambda block: block[1] == "article"):
        if in_article:
            continue
        tokens = np.array([xxhash.xxh3_64_intdigest(w) for text, _ in part for w in (*text.split(), "\n")], np.uint64)
        size = len(tokens) - RUN_TOKENS + 1
        if size > 0:
            run = np.full(size, site & 0xFFFFFFFFFFFFFFFF, np.uint64)
            for k in range(RUN_TOKENS):
                run = (run ^ (run >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + tokens[k : k + size]
            starts.append(np.arange(at, at + size))
            runs.append(run)
        at += len(tokens)
    return np.concatenate(starts), np.concatenate(runs).view(np.int64)


def without_shared(texts: list[str], kinds: list[str | None], shared: list[int]) -> str:
    """Main text of a page: its articles whole, and of its other blocks what no shared run covers.

    ``shared`` holds the starts of shared runs, as in ``page_runs``. A run that goes on into another block
    takes only blocks that lie in such runs from end to end, not the first or last words of their neighbours.
    """
    words = [[] if kind == "article" else [*text.split(), "\n"] for text, kind in zip(texts, kinds)]
    ends = np.cumsum([len(w) for w in words])
    across, inside = np.zeros((2, int(ends[-1]) + 1), np.int64)
    for start in shared:
        stop = start + RUN_TOKENS
        within = stop < ends[np.searchsorted(ends, start, side="right")]
        for depth in (across, inside) if within else (across,):
            depth[start] += 1
            depth[stop] -= 1
    across, inside = np.cumsum(across) > 0, np.cumsum(inside) > 0
    kept = []
    for text, kind, block, end in zip(texts, kinds, words, ends):
        if kind == "article":
            kept.append(text)
        elif kind is None:
            start, stop = end - len(block), end - 1
            if not across[start:stop].all():
                kept.append(" ".join(w for w, cut in zip(block, inside[start:stop]) if not cut))
    return "\n".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every page: its main blocks joined by line breaks.

    Character references are decoded and white space inside a block becomes one space. Null and empty
    pages, and pages without main text, have the empty text. Pages of a host with the same text count as
    one page; a null url is a host of its own. Repeated rows stay; other columns are ignored.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#:]*)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.xxhash64(host).alias("site"), F.col(html_col).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, versions, texts, kinds = [], [], [], []
            for page in batch["html"].to_pylist():
                found = page_blocks(page)
                settled = all(k for _, k in found)  # markup says it all
                done.append("\n".join(t for t, k in found if k == "article") if settled else None)
                versions.append(xxhash.xxh3_64_intdigest("\n".join(t for t, _ in found)) - (1 << 63))
                texts.append(["" if settled and k == "article" else t for t, k in found])
                kinds.append([k for _, k in found])
            strings = pa.list_(pa.string())
            columns = [pa.array(done, pa.string()), pa.array(versions, pa.int64()), pa.array(texts, strings), pa.array(kinds, strings)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["site"], *columns], ["page_id", "url", "site", "text", "version", "texts", "kinds"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(page, run, start) for each run, or for each distinct one if ``page`` is the version of the text."""
        for batch in batches:
            once = "version" in batch.schema.names
            for first in range(0, batch.num_rows, 100):
                part = batch.slice(first, 100)
                found = [page_runs(*page) for page in zip(*(part[c].to_pylist() for c in ("texts", "kinds", "site")))]
                if once:
                    found = [(starts[at], run) for starts, values in found for run, at in [np.unique(values, return_index=True)]]
                page = np.repeat(part[0].to_numpy(), [len(run) for _, run in found])
                columns = [page, np.concatenate([run for _, run in found]), np.concatenate([starts for starts, _ in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["page", "run", "start"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(*(batch[c].to_pylist() for c in ("texts", "kinds", "starts")))
            texts = [without_shared(texts, kinds, starts or []) for texts, kinds, starts in pages]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    parsed = rows.mapInArrow(parse, f"page_id {kind}, url string, site long, text string, version long, texts array<string>, kinds array<string>")
    parsed = stored(parsed.withColumn("row", F.monotonically_increasing_id()), "pages")
    form = "page long, run long, start long"
    on_pages = parsed.select("version", "site", "texts", "kinds").mapInArrow(runs, form).groupBy("run").agg(F.count_distinct("page").alias("pages"))
    shared = on_pages.where(F.col("pages") >= LEAST_PAGES).select("run")
    unsettled = parsed.where("text is null")
    places = unsettled.select("row", "site", "texts", "kinds").mapInArrow(runs, form).join(shared, "run")
    covered = places.groupBy(F.col("page").alias("row")).agg(F.collect_list("start").alias("starts"))
    opened = unsettled.join(covered, "row", "left").select("page_id", "url", "texts", "kinds", "starts").mapInArrow(cut, f"page_id {kind}, url string, text string")
    texts = parsed.where("text is not null").select("page_id", "url", "text").unionByName(opened)
    return texts.withColumn("n_chars", F.length("text").cast("long"))
