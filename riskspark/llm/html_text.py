"""The main text of web pages, with each site's template removed.

Every element subtree that could be part of a template is hashed.  Spark counts
on how many different pages of a host each hash occurs, and subtrees found on many
of them, and on a good share of all, are deleted.  Elements that say what they are (navigation, forms, adverts) go in
any case, so that hosts with few pages are cleaned as well.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from riskspark.llm.stored import stored

#: A subtree is part of a template when at least so many different pages of its host have it.
MIN_PAGES = 10
#: They must also be this share of the host's different pages, which leaves room for a few kinds of pages with a template each.
MIN_SHARE = 0.2

#: Elements without text for readers of the page.
UNREAD = frozenset("script style template noscript iframe object svg canvas audio video select textarea button".split())
#: Elements that hold something else than the main text.
ASIDE = frozenset("nav aside footer form menu dialog".split())
#: Words that say the same when a class, id or role consists of them.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu nav
    navbar navigation newsletter notice notices popup promo promoted related respond share sharing sidebar signup social sponsor sponsored subscribe
    complementary contentinfo search""".split())
#: Words that may come before and after these in a name.  With any other, as in "no-sidebar" or "comments-open", a name says something else.
BEFORE = "site page main post entry article primary secondary top bottom global mobile widget"
AFTER = "area bar block body box button buttons container form inner item items links list panel section slot text title unit widget wrap wrapper"
ASIDE_NAME = re.compile("(?:(?:{})-)*(?:{aside})(?:-(?:{aside}))*(?:-(?:{}))*".format(*(w.replace(" ", "|") for w in (BEFORE, AFTER)), aside="|".join(sorted(ASIDE_WORDS))))
#: Elements that hold the main text of a page.
MAIN = frozenset(["article", "main"])
#: A form around one of these holds the page rather than fields to fill in.
PAGE_PARTS = MAIN | frozenset("nav header footer aside h1".split())
#: Elements large enough to be a piece of template by themselves.
CONTAINERS = frozenset("div section ul ol dl table header figure details fieldset".split())
#: Elements within a line; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    math mfrac mi mn mo mroot mrow ms msqrt msub msup mtext""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that neither begin nor end a block, so text on both sides of them belongs together.
WITHIN_LINE = INLINE | UNREAD | frozenset("area embed img input link meta param source track".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe".split())
#: Elements whose end tag may be missing, and the start tags that then end them.
OPEN_ENDED = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}

MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z))""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose classes mark the parts of program text.
CODE = frozenset(["pre", "code", "samp", "kbd"])
WORDS = re.compile(r"[A-Za-z]+")
#: White space, no-break spaces included.
SPACES = re.compile(r"\s+")


class AsideNames(dict):
    """Whether a class, id or role attribute names something else than main text, by its value."""

    def __missing__(self, names: str) -> bool:
        says = any(ASIDE_NAME.fullmatch("-".join(WORDS.findall(name.lower()))) for name in names.split())
        if len(self) < 1 << 16:
            self[names] = says
        return says


def _named_aside(tag: str, attributes: str, aside: AsideNames) -> bool:
    """Whether a class, id or role says that the element is not main text.  Ids of
    headings and inline elements are often made of their text, so they do not count."""
    counted = ("class", "role") if tag in INLINE or tag in HEADING else ("class", "role", "id")
    return any(m[1].lower() in counted and aside[m[m.lastindex]] for m in ATTRIBUTE.finditer(attributes))


@dataclass(slots=True)
class _Element:
    tag: str
    start: int
    up: _Element | None
    dropped: bool
    main: bool
    first: int  # piece
    paragraph: int  # depth of the open paragraph that a new block would end, or -1
    end: int = 0
    last: int = 0
    gone: bool = False  # dropped, or in an element that is


def _inherit(elements: list[_Element]) -> None:
    for element in elements:
        element.gone = element.dropped or element.up is not None and element.up.gone


def _subtrees(page: str, elements: list[_Element], kept: list[int]) -> list[tuple[int, int, int]]:
    """(hash, first piece, end) of the elements with text among the pieces ``kept``.

    The hash of an element covers its markup, with each element inside in the form
    of its own hash, so that every character is read once however deep it lies.
    """
    found: list[tuple[int, int, int]] = []
    open_: list[tuple[_Element, list[str], int]] = []  # element, what is hashed of it, place among those found
    at = 0

    def close(end: int) -> None:
        nonlocal at
        while open_ and open_[-1][0].end <= end:
            element, hashed, place = open_.pop()
            hashed.append(page[at : element.end])
            key, at = xxh3_64_intdigest("".join(hashed)) - (1 << 63), element.end
            found[place] = (key, *found[place][1:])
            if open_:
                open_[-1][1].append(f"\0{key}\0")

    for element in elements:
        first, last = bisect_left(kept, element.first), bisect_left(kept, element.last)
        if first < last:
            close(element.start)
            if open_:
                open_[-1][1].append(page[at : element.start])
            at = element.start
            open_.append((element, [], len(found)))
            found.append((0, first, last))
    close(len(page))
    return found


def page_pieces(page: str, aside: AsideNames | None = None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Readable text in page order, in pieces, and the containers around them as
    (hash, first piece, end).  A page with an article keeps only what is in it.
    Time and memory grow with the length of the page, not with its depth.

    The longest article or main element is the page's own and stays, whatever it or
    what surrounds it is called, unless it is a mere teaser beside a longer text.
    Other articles can be comments and go with the elements around them.
    """
    aside = AsideNames() if aside is None else aside
    texts: list[tuple[str, _Element | None]] = []
    elements: list[_Element] = []
    stack: list[_Element] = []
    at = size = code = 0
    own, longest = None, 0

    def text(raw: str) -> None:
        nonlocal size
        if raw:
            texts.append((html.unescape(raw) if "&" in raw else raw, stack[-1] if stack else None))
            size += len(raw)

    def close(depth: int, end: int, ended: bool = False) -> None:
        nonlocal own, longest
        while len(stack) > depth:
            element = stack.pop()
            element.end, element.last = end, len(texts)
            depths[element.tag] -= 1
            if forms and forms[-1] is element:
                forms.pop()
            if (element.tag in INLINE or element.tag in HEADING) and not (ended and len(stack) == depth):
                element.dropped = False  # without its end tag it would take all that follows
            if element.tag in MAIN and (length := size - sizes.pop()) >= longest:
                own, longest = element, length

    sizes: list[int] = []  # text before each open article or main element
    depths: Counter[str] = Counter()  # open elements of each tag
    forms: list[_Element] = []  # open forms that hold no part of the page so far
    while found := MARKUP.search(page, at):
        text(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in WITHIN_LINE:
            text(" ")
        if found[1]:
            code -= tag in CODE and code > 0
            if depths[tag]:
                close(next(k for k in range(len(stack) - 1, -1, -1) if stack[k].tag == tag), at, True)
            continue
        if tag in VOID or found[3].endswith("/") and tag not in RAW_TEXT:
            continue
        if stack and stack[-1].tag in OPEN_ENDED and tag in OPEN_ENDED[stack[-1].tag]:
            close(len(stack) - 1, found.start())
        if tag in RAW_TEXT:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        code += tag in CODE
        if tag in PAGE_PARTS:
            for element in forms:
                element.dropped = False
            forms.clear()
        if tag not in INLINE and tag not in UNREAD and stack and stack[-1].paragraph >= 0:  # a new block ends an open paragraph
            close(stack[-1].paragraph, found.start())
        named = bool(found[3]) and not code and tag not in ("html", "body") and _named_aside(tag, found[3], aside)
        light = tag in INLINE or tag == "p" or tag in HEADING
        if light and not named and not (stack and (stack[-1].tag in INLINE or stack[-1].tag == "p" or stack[-1].tag in HEADING)):
            continue  # these need no nesting: their text belongs to the element around them
        up = stack[-1] if stack else None
        main = tag in MAIN or up is not None and up.main
        dropped = tag in UNREAD or tag in ASIDE or (tag == "header" and not main) or named
        paragraph = len(stack) if tag == "p" else up.paragraph if up and tag in INLINE else -1
        stack.append(_Element(tag, found.start(), up, dropped, main, len(texts), paragraph))
        elements.append(stack[-1])
        depths[tag] += 1
        if tag == "form":
            forms.append(stack[-1])
        if tag in MAIN:
            sizes.append(size)
    text(page[at:])
    close(0, len(page))

    if own:
        own.dropped = False
    _inherit(elements)
    if own and own.gone and longest >= sum(len(t) for t, element in texts if not (element and element.gone)):
        while own:
            own.dropped = own.tag in UNREAD
            own = own.up
        _inherit(elements)
    kept = [k for k, (_, element) in enumerate(texts) if not (element and element.gone)]
    kept = [k for k in kept if texts[k][1] and texts[k][1].main] or kept
    containers = [element for element in elements if element.tag in CONTAINERS and not element.gone]
    return [texts[k][0] for k in kept], _subtrees(page, containers, kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(``id_col``, ``url_col``, text) for each row of ``pages``.

    Character references are decoded, white space within and between blocks is one
    space.  A null or empty page has an empty text.  Repeated rows return as often
    as they come.  Pages of a host with equal text, such as copies under several
    addresses, count as one page.  Pages with a null URL share a host.
    """
    kinds = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (id_col, url_col)]
    schema = StructType.fromDDL(", ".join(kinds) + ", text string, pieces array<string>, subtrees array<struct<subtree: long, first: int, end: int>>, content long")
    cleaned_schema = StructType.fromDDL(", ".join(kinds) + ", text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, aside = pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])), AsideNames()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, texts, open_, around, contents = batch.slice(at, 256), [], [], [], []
                for page in part.column(2).to_pylist():
                    pieces, subtrees = page_pieces(page or "", aside)
                    text = SPACES.sub(" ", "".join(pieces)).strip(" ")
                    contents.append(xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63))
                    texts.append(None if subtrees else text)
                    open_.append(pieces if subtrees else None)
                    around.append([dict(zip(("subtree", "first", "end"), found, strict=True)) for found in subtrees] or None)
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(open_, pa.list_(pa.string())), pa.array(around, kind), pa.array(contents, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for pieces, removed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                edges = np.zeros(len(pieces) + 1, np.int64)
                for span in removed or ():
                    edges[span["first"]] += 1
                    edges[span["end"]] -= 1
                gone = np.cumsum(edges) > 0
                texts.append(SPACES.sub(" ", "".join(t for t, out in zip(pieces, gone[:-1].tolist(), strict=True) if not out)).strip(" "))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=cleaned_schema.names)

    parsed = pages.select(id_col, url_col, F.col(html_col).cast("string")).mapInArrow(run, schema)
    parsed = stored(parsed.withColumn("row", F.monotonically_increasing_id()), "page_pieces")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#]*)", 1)).alias("host")
    # pages without containers have no subtrees to count, but are pages of their host
    n_pages = parsed.select(host, "content").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    undecided = parsed.where("pieces is not null")
    held = undecided.select("row", "content", host, F.inline("subtrees"))
    found = held.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    template = found.join(n_pages, "host").where(F.col("n") >= min_share * F.col("n_pages")).select("host", "subtree")
    removed = held.join(template, ["host", "subtree"]).groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("removed"))
    cleaned = undecided.join(removed, "row", "left").select(id_col, url_col, "pieces", "removed").mapInArrow(cut, cleaned_schema)
    return parsed.where("pieces is null").select(id_col, url_col, "text").unionByName(cleaned)
