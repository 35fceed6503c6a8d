"""Extract the main text of web pages with a style tree per site.

The pages of a host are merged by the path of tags and classes that leads to each block of
text.  The importance of a place in this tree is the chance that what one page has there is
missing from another page with that place, whatever the number of pages.  Places below
``MIN_IMPORTANCE`` are cut from every page, along with the branches that page markup itself
declares to be navigation, adverts, forms and the like.  An element around the article is
never such a branch, whatever its name.  What stands in an ``article`` element
is never judged by its importance, and copies of a page count once.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.documents import saved, with_share
from pricecast.llm.tokens import slices

MIN_PAGES = 20  # fewer pages of a host say nothing about a place
MIN_IMPORTANCE = 0.2

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
RAW = set("script style textarea title xmp noscript iframe noembed".split())
# elements that never hold the article itself
ASIDE = set("head nav footer aside form button select option dialog menu svg math canvas object audio video template".split())
# words in classes, ids and roles that name such parts
LABELS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal "
    "newsletter subscribe subscription signup login social share sharing sidebar widget widgets menu navigation nav navbar breadcrumb breadcrumbs "
    "pagination pager footer comment comments disqus replies related recommended recommendations complementary contentinfo search alert dialog toolbar".split())
ADVERTS = set("ad ads advert adverts advertisement advertising sponsored promo".split())
# words that make a name speak of something else's part, as in has-sidebar
MODIFIERS = set("has have with without no not is show hide".split())
# parts of a text, which an article may mark as notices or related terms
TEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figure figcaption caption".split())
_WORDS = re.compile(r"[a-z]+")
_EDGE = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\b|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)", re.S | re.I)


def _declared_aside(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    if name in ASIDE or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if not in_article and (name == "header" or "header" in attributes.values()):
        return True
    if name in ("html", "body", "main", "article") or name in INLINE:
        return False
    labels = ADVERTS if in_article and name in TEXT else LABELS
    names = [set(_WORDS.findall(n)) for v in attributes.values() for n in v.split()]
    return any(words & labels and not words & MODIFIERS for words in names)


def _around_article(page: str) -> set[int]:
    """Where the elements begin that hold the page's article.

    That is its longest ``article`` element, inside ``main`` if there is one, or else its longest
    ``main``, or the first ``h1`` outside menus and page headers.  An element that is never
    closed reaches to the end of the page.
    """
    opened: dict[str, list[int]] = {}
    spans: list[tuple[int, int, str]] = []
    heading, parts = None, 0
    for tag in _EDGE.finditer(page):
        name = (tag["name"] or "").lower()
        if not name or name in VOID or name in INLINE:
            continue
        part = name == "header" or name in ASIDE and name != "form"
        if not tag["end"]:
            opened.setdefault(name, []).append(tag.start())
            parts += part
            if name == "h1" and not parts and heading is None:
                heading = tag.start()
        elif opened.get(name):
            spans.append((opened[name].pop(), tag.start(), name))
            parts -= part
    spans += [(at, len(page), name) for name, starts in opened.items() for at in starts]
    longest = lambda name, low=0, high=len(page): max((s for s in spans if s[2] == name and low <= s[0] < high), key=lambda s: s[1] - s[0], default=None)
    main = longest("main")
    core = longest("article", *main[:2]) or main if main else longest("article")
    at = core[0] if core else heading
    return {low for low, high, _ in spans if at is not None and low <= at < high}


def blocks(page: str) -> Iterator[tuple[int | None, str]]:
    """(place in the style tree, text) of every block outside declared asides, in page order.

    The place is None inside an ``article`` element.
    """
    # open elements: name, place, inside an aside, inside an article
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    counts: dict[str, int] = {}
    pieces: list[str] = []
    at = 0
    last = page.rfind(">")
    around: set[int] | None = None

    def close(depth: int) -> None:
        for name, *_ in stack[depth:]:
            counts[name] -= 1
        del stack[depth:]

    def flush(place: int) -> Iterator[tuple[int | None, str]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield None if counts.get("article") else place, text

    def block_place() -> int:
        return next(p for n, p, *_ in reversed(stack) if n not in INLINE)

    while at < len(page):
        tag = _TAG.search(page, at) if at <= last else None
        if not stack[-1][2]:
            pieces.append(page[at : tag.start() if tag else len(page)])
        if tag is None:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
        else:
            yield from flush(block_place())
        if tag["end"]:
            if counts.get(name):
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        if name not in INLINE and counts.get("p") and name != "p" or name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
            # a block ends an open paragraph, and an item the one before it
            ended = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}.get(name, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ended:
                    close(i)
                    if name != "tr":
                        break
                elif stack[i][0] not in INLINE and stack[i][0] != "p":
                    break
        _, place, aside, in_article = stack[-1]
        attributes = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(tag["attributes"])} if tag["attributes"] else {}
        if name not in INLINE or attributes:
            place = xxhash.xxh3_64_intdigest(f"{place} {name} {attributes.get('class', '')}") >> 1
        in_article = in_article or name in ("article", "main")
        if not aside and _declared_aside(name, attributes, in_article):
            if around is None:
                around = _around_article(page)
            aside = tag.start() not in around
        stack.append((name, place, aside, in_article))
        counts[name] = counts.get(name, 0) + 1
    yield from flush(block_place())


def main_text(page: str | None, unimportant: frozenset[int] = frozenset()) -> str:
    """Blocks of a page joined by empty lines, without declared asides and unimportant places."""
    found = list(blocks(page or ""))
    return "\n\n".join(text for place, text in found if place not in unimportant)


def _contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        rows = []
        for host, digest, share, page in zip(*(batch[c].to_pylist() for c in ("host", "page", "_share", "html")), strict=True):
            seen: set[int] = set()
            for place, text in set(blocks(page or "")):
                if place is not None:
                    rows.append((host, digest, place, xxhash.xxh3_64_intdigest(text) >> 1, share, 0.0 if place in seen else share))
                    seen.add(place)
        columns = list(zip(*rows, strict=True)) if rows else [()] * 6
        kinds = [pa.string(), *[pa.int64()] * 3, *[pa.float64()] * 2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "page", "place", "content", "found", "pages"])


def unimportant_places(pages: DataFrame) -> DataFrame:
    """(page, places): the parts of each page that repeat over its site."""
    contents = saved(with_share(pages, "page").select("host", "page", "_share", "html").mapInArrow(
        _contents, "host string, page bigint, place bigint, content bigint, found double, pages double"), "contents")
    # f of the m pages that have the place share a content
    spread = contents.groupBy("host", "place", "content").agg(F.round(F.sum("found")).alias("f"), F.sum("pages").alias("m"))
    places = spread.groupBy("host", "place").agg(F.round(F.sum("m")).alias("m"), F.sum("f").alias("n"), F.sum(F.col("f") * F.col("f")).alias("common"))
    low = (F.col("m") >= MIN_PAGES) & (1 - F.col("common") / F.col("n") / F.col("m") < MIN_IMPORTANCE)
    repeated = saved(places.where(low).select("host", "place"), "unimportant")
    return contents.join(repeated, ["host", "place"]).groupBy("page").agg(F.collect_set("place").alias("places"))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page, frozenset(places or ())) for page, places in zip(batch["html"].to_pylist(), batch["places"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``: the article's blocks in page order, joined by empty lines.

    White space inside a block is one space and character references are decoded.  Null
    html gives an empty text; pages without a url form a site of their own that has no
    style tree; repeated rows get the same text; an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    sites = pages.select("page_id", "url", "html", host.alias("host")).withColumn("page", F.xxhash64("host", "html"))
    cut = saved(unimportant_places(sites.where("host <> ''")), "style-tree")
    kind = pages.schema["page_id"].dataType.simpleString()
    return sites.join(cut, "page", "left").select("page_id", "url", "html", "places").mapInArrow(_extract, f"page_id {kind}, url string, text string")
