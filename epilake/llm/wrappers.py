"""Main text of web pages through wrappers inferred for each host.

Pages of one host come from few templates.  Their streams of tags and texts are
aligned one after another into a wrapper, a regular expression without
alternatives over nested elements: an element that some pages lack becomes
optional, neighbours of the same kind become a repeated group, and text that
differs between pages becomes a slot.  The wrapper then tells where the host keeps
its articles, and which notices there are part of the template.  Other text of an
article stays, also if all pages share it.

Each task folds the pages it reads into one wrapper per host; only these partial
wrappers are shuffled and merged.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.joins import broadcast_if_few
from epilake.llm.url_rules import url_host

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|$)"
    # A quotation mark opens a value only after an equals sign.
    r"|<!?(/?)([a-z][^\s/>]*)((?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr !doctype".split())

#: Elements whose text stands within the text around them.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

#: Elements that end an open element of the first kind.
CLOSES_P = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
CLOSES_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements and words of class, id or role that never belong to an article.
OTHER_TAGS = set("nav footer aside form button select dialog menu".split())
OTHER_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form login menu nav navbar navigation newsletter notice notices pagination popup promo "
    "related respond search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside these in a name.  With any other word, as in
#: "share-price" or "social-history", the name tells what a text is about.
PLACE_WORDS = set(
    "area bar block bottom box button buttons center column container content group head heading icon icons inline inner "
    "item items large leaderboard left link links list main mobile module outer page panel post posts primary right row "
    "secondary section sign signup site slot small text title top unit up widget wrap wrapper".split()
)
HEADER_WORDS = {"header", "masthead", "banner"}
ARTICLE_WORDS = set("article articlebody content entry main post story text".split())

#: Words for elements that hold notices or parts of an article; those whose text
#: is the same on all pages are notices.
NOTICE_WORDS = {"box"}

#: Pages that must share such a text before it counts as part of their template: a
#: single page does not tell.
TEMPLATE_PAGES = 2


def label(tag: str, attributes: str) -> str:
    """Tag and names of an element, without the numbers in them."""
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""
    return tag + "." + re.sub(r"\d+", "0", names.lower()) if names else tag


def words_of(name: str) -> set[str]:
    return set(re.findall(r"[a-z]+", name.partition(".")[2]))


def _is_other_name(name: str) -> bool:
    words = set(re.findall(r"[a-z]+", name))
    return not OTHER_WORDS.isdisjoint(words) and words <= OTHER_WORDS | PLACE_WORDS


def is_other(name: str) -> bool:
    tag, _, names = name.partition(".")
    return tag in OTHER_TAGS or any(_is_other_name(x) for x in names.split())


def is_header(name: str) -> bool:
    return name.partition(".")[0] == "header" or not HEADER_WORDS.isdisjoint(words_of(name))


def stream(page: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """The page's blocks in order: the labels of the open block elements, and the
    raw text up to the next block; None marks the start of an element."""
    opened: list[str] = []  # labels, with inline elements left out
    tags: list[str] = []
    text: list[str] = []
    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if text:
            yield tuple(opened), "".join(text)
            text = []
        if closing:
            if tag in tags:
                while tags.pop() != tag:
                    opened.pop()
                opened.pop()
            continue
        if tag in VOID:
            continue
        ends = {"head"} | ({"p"} if tag in CLOSES_P else CLOSES_SAME.get(tag, set()))
        while tags and tags[-1] in ends:
            tags.pop()
            opened.pop()
        tags.append(tag)
        opened.append(label(tag, token[4]))
        yield tuple(opened), None
    if at < len(page):
        text.append(page[at:])
    if text:
        yield tuple(opened), "".join(text)


def new_item() -> dict:
    """An element of a wrapper: how many pages have it, whether it repeats, a hash
    of its whole text if that is the same everywhere (else None), characters, and
    children."""
    return {"pages": 0, "repeats": False, "text": "", "chars": 0, "in": {}}


def page_wrapper(page: str) -> dict:
    """The wrapper of a single page; neighbours of one kind are one item."""
    root = new_item()
    root["pages"] = 1
    for path, text in stream(page):
        item = root
        for name in path:
            item = item["in"].setdefault(name, new_item())
        if text is None:
            item["repeats"] |= item["pages"] > 0
            item["pages"] = 1
        elif text := " ".join(text.split()):
            item["text"] = blake2b(f"{item['text']} {text}".encode("utf-8", "replace"), digest_size=12).hexdigest()
            item["chars"] += len(text)
    return root


def align(wrapper: dict, other: dict) -> dict:
    """Widens ``wrapper`` so that it also describes what ``other`` does.

    An item is optional where it has fewer pages than the item around it.
    """
    if wrapper["text"] != other["text"]:
        wrapper["text"] = None
    wrapper["repeats"] |= other["repeats"]
    wrapper["pages"] += other["pages"]
    wrapper["chars"] += other["chars"]
    for name, item in other["in"].items():
        if name in wrapper["in"]:
            align(wrapper["in"][name], item)
        else:
            wrapper["in"][name] = item
    return wrapper


def places(wrapper: dict) -> dict:
    """Where the articles are, and which items there hold notices only."""
    found: list[tuple[float, list[str], dict]] = []

    def visit(path: list[str], item: dict) -> int:
        chars = item["chars"]
        for name, child in item["in"].items():
            if not is_other(name) and (not is_header(name) or inside(path)):
                chars += visit([*path, name], child)
        if path:
            tag, words = path[-1].partition(".")[0], words_of(path[-1])
            worth = 8 if tag == "article" else 4 if tag == "main" or "main" in words else 2 if words & ARTICLE_WORDS else 1
            found.append((worth * chars, path, item))
        return chars

    visit([], wrapper)
    if not found:
        return {"article": [], "template": []}
    # Of equally good elements the innermost one; without a sign, all of the body.
    best = max(found, key=lambda x: (x[0], len(x[1])))
    while best[1][-1].partition(".")[0] not in CLOSES_P - {"p", "pre"} | {"body", "td", "main"} and len(best[1]) > 1:
        best = next(x for x in found if x[1] == best[1][:-1])
    template: list[list[str]] = []

    def literals(path: list[str], item: dict, notice: bool) -> None:
        if notice and item["text"] and item["pages"] >= TEMPLATE_PAGES and not item["repeats"]:
            template.append(path)
        for name, child in item["in"].items():
            literals([*path, name], child, notice or not NOTICE_WORDS.isdisjoint(words_of(name)))

    if slots(best[2]):
        literals(best[1], best[2], False)
    return {"article": best[1], "template": template}


def inside(path: list[str]) -> bool:
    return any(x.partition(".")[0] in ("article", "main") or words_of(x) & ARTICLE_WORDS for x in path)


def slots(item: dict) -> bool:
    """Whether the item holds text that differs between pages."""
    return item["text"] is None or any(map(slots, item["in"].values()))


def main_text(page: str, article: list[str], template: set[tuple[str, ...]]) -> str:
    """The article's blocks, one per line."""
    blocks = []
    depth = len(article)
    for path, text in stream(page):
        if text is None or list(path[:depth]) != article or path in template:
            continue
        if not any(is_other(x) for x in path[depth:]):
            if block := " ".join(html.unescape(text).split()):
                blocks.append(block)
    return "\n".join(blocks)


def extract_text(pages: DataFrame, most_broadcast: int = 50_000) -> DataFrame:
    """``pages`` with ``text`` instead of ``html``, and ``n_chars``, its code points.

    A null, empty or textless page has an empty text.  A page without its host's
    usual place for articles is read by a wrapper of its own.  Pages without a
    host share one wrapper.  Columns named ``text``, ``n_chars`` or like a helper
    column (``wrapper_host``, ``places``) are replaced; others and repeated rows
    stay.  The wrappers are broadcast up to ``most_broadcast`` hosts and joined
    by a shuffle beyond.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = page_wrapper(page.as_py())
                found[host] = align(found[host], own) if host in found else own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([json.dumps(x) for x in found.values()], pa.string())],
            ["wrapper_host", "part"],
        )

    def merge(parts: pa.Table) -> pa.Table:
        wrapper, *others = (json.loads(x) for x in sorted(parts.column("part").to_pylist()))
        for other in others:
            align(wrapper, other)
        return pa.table({"wrapper_host": parts.column("wrapper_host")[:1], "places": [json.dumps(places(wrapper))]})

    own = pages.drop("text", "n_chars", "wrapper_host", "places").withColumn("wrapper_host", url_host(F.col("url")))
    wrappers = broadcast_if_few(
        own.where("html IS NOT NULL")
        .select("wrapper_host", "html")
        .mapInArrow(fold, "wrapper_host string, part string")
        .groupBy("wrapper_host")
        .applyInArrow(merge, "wrapper_host string, places string"),
        most_broadcast,
    )
    kept = [x for x in own.columns if x not in ("html", "wrapper_host")]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.select(*kept).schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list[str], set[tuple[str, ...]]]] = {}
        for batch in batches:
            texts = []
            for page, where in zip(batch.column("html"), batch.column("places").to_pylist(), strict=True):
                page = page.as_py() or ""
                if where and where not in known:
                    found = json.loads(where)
                    known[where] = found["article"], {tuple(x) for x in found["template"]}
                text = main_text(page, *known[where]) if where else ""
                if page and not text:
                    text = main_text(page, places(page_wrapper(page))["article"], set())
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(texts, pa.string())], [*kept, "text"]
            )

    return (
        own.join(wrappers, "wrapper_host", "left")
        .select(*kept, "html", "places")
        .mapInArrow(extract, f"{types}, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
