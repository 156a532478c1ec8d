"""Main text of web pages by template deduction.

Pages of one host come from one or more templates.  Tokens are elements at
their place and texts in them.  How often a token occurs on each page of a host
is its occurrence vector; tokens with equal vectors form an equivalence class,
and the classes that most pages have are the template.  They nest by the
elements that hold them, and what varies between them are its slots.  The slot
with most text over all pages is the article's, and the element around it is
extracted.  Where pages name their article, that is taken.

Vectors are never built: a sum of one hash per page and count stands for each,
so tokens of any host are counted by one aggregate.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from meterflow.llm.common import slices, stored

LEAST_PAGES = 3

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|object|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|</[^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that stand inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends.
SELF_CLOSING = set("p li dt dd tr td th option".split())
# Elements that never hold an article's text.
NOISE = set("head nav footer aside form button select dialog menu menuitem".split())
# Class names, ids and roles of parts beside the article.  They are only hints: an article inside such a part still counts.
NOISE_NAMES = set("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs combobox complementary consent "
                  "contentinfo cookie cookies cookie-banner cookie-consent cookie-notice copyright footer form gdpr login masthead "
                  "menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion "
                  "related related-posts search share share-buttons sharing sidebar signup site-footer site-header social "
                  "social-share sponsor sponsored subscribe toolbar widget".split())
# Those of reader comments, which are often article elements themselves.
COMMENT_NAMES = set("comment comments commentlist comment-list comments-area disqus disqus_thread replies reply respond".split())
HINT, NOISY = 1, 2
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold an article's sentences.
PROSE = HEADINGS | set("p li dt dd td th blockquote pre figcaption".split())
# Elements that lay out a page.
FRAME = ARTICLE | set("div table section header footer nav aside form".split())


@dataclass
class Element:
    name: str
    block: str  # name of the nearest element that isn't inline
    role: str  # labels of the elements around it, inline ones left out
    main: bool
    noise: int  # 0, HINT or NOISY
    link: bool
    hidden: int = 0  # number of the article around it that stands in a part with a noise name
    article: bool = False
    own: int = 0  # number of the nearest element that isn't inline, in the order of start tags
    around: int = 0  # number of the one that holds it


def open_element(name: str, rest: str, above: Element) -> Element:
    """The element that a start tag opens under ``above``."""
    names = [(m[0].lower(), n) for m in NAMES.findall(rest) for n in "".join(m[1:]).lower().split()] if "=" in rest else []
    main = above.main or name in ARTICLE or ("role", "main") in names or ("id", "main") in names
    noise = above.noise
    article = above.article or name == "article"
    if name in NOISE:
        noise = max(noise, HINT if name == "form" else NOISY)
    elif name not in ARTICLE and name not in ("html", "body"):
        # Ids of headings, and of sections in an article, are often made from their titles.
        marks = {n for kind, n in names if kind != "id" or (name not in HEADINGS and (not above.main or n in COMMENT_NAMES))}
        if marks & COMMENT_NAMES:
            noise = NOISY
        elif marks & NOISE_NAMES or (name == "header" and not above.main):
            noise = max(noise, HINT)
    if name in INLINE:
        return Element(name, above.block, above.role, main, noise, above.link or name == "a", above.hidden, article, above.own, above.around)
    labels = [n for kind, n in names if kind != "id" and not re.search(r"\d", n)][:2]
    return Element(name, name, f"{above.role}>{name}{''.join('.' + n for n in labels)}", main, noise, above.link, above.hidden, article)


def page_tokens(page: str, ends: list[int]) -> Iterator[tuple[Element, str | None]]:
    """Start tags and block ends (with text None) and texts of a page, each with the element around it.

    ``ends`` gets, for each element that isn't inline, the number of the first one behind it.
    """
    stack = [Element("", "", "", False, 0, False)]
    ends.append(1 << 30)
    hidden = 0

    def close(at: int) -> None:
        for e in stack[at:]:
            if e.name not in INLINE:
                ends[e.own] = len(ends)
        del stack[at:]

    for m in TOKEN.finditer(page):
        text, name = m["text"], m["name"]
        if text is not None:
            yield stack[-1], html.unescape(text)
        elif name is not None:
            name = name.lower()
            if m["end"]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
                if at:
                    close(at)
                if name not in INLINE:
                    yield stack[-1], None
                continue
            if name in SELF_CLOSING:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name not in INLINE), 0)
                if stack[at].name == name:
                    close(at)
            element = open_element(name, m["rest"], stack[-1])
            if name in ARTICLE and element.noise == HINT:
                hidden += 1
                element.noise, element.hidden = 0, element.hidden or hidden
            if name not in INLINE:
                element.own, element.around = len(ends), stack[-1].own
                ends.append(1 << 30 if name not in VOID else len(ends) + 1)
                yield element, None
            if name not in VOID and not m["rest"].endswith("/"):
                stack.append(element)


def number(*parts: object) -> int:
    """A 64-bit number for a group of pages or a token."""
    return int.from_bytes(blake2b("\n".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@dataclass
class Page:
    """What may be article text on a page, block by block, and what tells its template.

    A block goes if its ``key`` or ``role`` number is one of the template's.
    """

    groups: list[int]  # the host, and the layout by the page's frame and by the text it begins with
    texts: list[str]
    keys: list[int]
    roles: list[int]
    slots: list[int]  # its place; 0 where the page names its article, and for links
    owns: list[int]  # number of its element
    begins: list[int]  # range of the elements in the one around it
    ends: list[int]
    titles: list[bool]
    tokens: Counter[int]  # empty for a page that breaks off


def read_page(host: str, page: str | None) -> Page:
    page = page or ""
    ends: list[int] = []
    found = list(page_tokens(page, ends))
    hidden: dict[int, set[str]] = defaultdict(set)
    for e, _ in found:
        if e.hidden and e.name in ARTICLE:
            hidden[e.hidden].add(e.name)
    # Several articles in parts with noise names are teasers; a single one is the page's article.
    shown = not any(e.name == "article" and not e.noise and not e.hidden for e, _ in found) and (
        len(hidden) == 1 or any("main" in names for names in hidden.values()))

    def usable(e: Element) -> bool:
        return not e.noise and (shown or not e.hidden)

    named = any(e.main and usable(e) for e, _ in found)
    article = any(e.article and usable(e) for e, _ in found)
    blocks: list[tuple[Element, str, bool]] = []
    frame: set[str] = set()
    tokens: Counter[int] = Counter()
    begin = ""
    parts: list[tuple[Element, str]] = []
    for e, text in [*found, (Element("", "", "", False, 0, False), None)]:
        if text is not None:
            if usable(e) and (e.main or not named):
                parts.append((e, text))
            if not begin and not e.main and e.block not in HEADINGS | {"p"}:
                begin = " ".join(text.split())
            continue
        if e.name in FRAME and not e.main and e.role.count(">") <= 4:
            frame.add(e.role)
        tokens[number("element", e.role)] += 1
        whole = " ".join("".join(t for _, t in parts).split())
        if whole:
            linked = sum(len(t.strip()) for e, t in parts if e.link)
            blocks.append((next(e for e, t in parts if t.strip()), whole, 2 * linked > len(whole)))
        parts = []

    at_place: dict[str, list[str]] = defaultdict(list)
    links: dict[str, int] = defaultdict(int)
    for e, text, linked in blocks:
        at_place[e.role].append(text)
        links[e.role] += len(text) if linked else -len(text)
    together = {role: number("texts", role, *texts) for role, texts in at_place.items()}
    keys, roles = [], []
    for e, text, linked in blocks:
        prose = e.main and e.block in PROSE and not linked
        if prose and (e.article or not article):
            keys.append(0)  # headings and sentences of an article stay, whatever other pages have
        else:
            # Beside an article, sentences go if everything at their place is the same on other pages.
            keys.append(together[e.role] if prose else number("text", e.role, text))
        roles.append(number("links", e.role) if not e.main and links[e.role] > 0 else 0)
    tokens.update(k for k in keys if k)
    tokens.update({r for r in roles if r})
    groups = [number(host), number(host, "frame", *sorted(frame)), number(host, "begin", begin)]
    slots = [0 if named or linked else number("slot", e.role) for e, _, linked in blocks]
    around = [e.around for e, *_ in blocks]
    return Page(groups, [text for _, text, _ in blocks], keys, roles, slots, [e.own for e, *_ in blocks], around, [ends[i] for i in around],
                [e.block == "h1" and not linked for e, _, linked in blocks], Counter() if breaks_off(page) else tokens)


def breaks_off(page: str) -> bool:
    """Whether a page has a start tag of the whole page or its body and no end tag of either."""
    page = page.lower()
    return ("<html" in page or "<body" in page) and "</html" not in page and "</body" not in page


def article_text(page: dict, template: list[int], slot: int | None) -> str:
    """The blocks of a parsed page that aren't the template's.

    If the page has the article's slot, only titles count outside the elements
    that hold it.
    """
    known = set(template)
    keep = [key not in known and role not in known for key, role in zip(page["keys"], page["roles"])]
    holds = np.array([s == slot for s in page["slots"]], bool)
    if slot and holds.any():
        begins, ends = np.array(page["begins"])[holds], np.array(page["ends"])[holds]
        order = np.argsort(begins, kind="stable")
        # Elements nest or lie apart: one begun before is still open if the furthest end lies behind.
        furthest = np.r_[0, np.maximum.accumulate(ends[order])]
        inside = furthest[np.searchsorted(begins[order], page["owns"], "right")] > page["owns"]
        keep = [k and (i or title) for k, i, title in zip(keep, inside.tolist(), page["titles"])]
    return " ".join(text for text, k in zip(page["texts"], keep) if k)


def extract_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html",
                  least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per page: ``page_id``, ``url`` and the ``text`` of its article.

    Left out are menus, page headers, footers, side bars, notices, adverts,
    forms, scripts, styles, markup and reader comments.  Character references
    are decoded.  Templates come from all pages of a host and of each of its
    layouts but those that break off; pages with the same text count once, and
    what fewer than ``least_pages`` share is no template.  Pages without a url
    share a host.  A null or empty page has an empty text; repeated rows and
    null ids keep a row each; other columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host, F.col(page).alias("html"))
    blocks = ["texts", "keys", "roles", "slots", "owns", "begins", "ends", "titles"]
    kinds = {"texts": pa.string(), "titles": pa.bool_()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [read_page(*row) for row in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())]
            lists = [pa.array([getattr(p, c) for p in found], pa.list_(kinds.get(c, pa.int64()))) for c in ("groups", *blocks)]
            tokens = [pa.array([[*side] for side in sides], pa.list_(pa.int64()))
                      for sides in ([p.tokens.keys() for p in found], [p.tokens.values() for p in found])]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array([number(*p.texts) for p in found]), *lists, *tokens],
                                             parsed.names)

    numbers = ArrayType(LongType())
    special = {"texts": ArrayType(StringType()), "titles": ArrayType(BooleanType())}
    parsed = StructType([StructField("page_id", pages.schema[page_id].dataType), StructField("url", StringType()), StructField("mark", LongType()),
                         *(StructField(c, special.get(c, numbers)) for c in ("groups", *blocks, "tokens", "times"))])
    parsed_pages = stored(rows.mapInArrow(read, parsed).withColumn("row", F.monotonically_increasing_id()), "parsed-pages")
    # Where an article is named and all of it stays, no template can change the text, and the page needs no join.
    open_ = F.exists(F.concat("keys", "roles", "slots"), lambda n: n != 0)
    settled = parsed_pages.filter(~open_).select("page_id", "url", *blocks, F.lit(None).cast(numbers).alias("template"), F.lit(None).cast("long").alias("slot"))
    found = parsed_pages.filter(open_).join(page_templates(parsed_pages, open_, least_pages), "row", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [article_text(page, page["template"] or [], page["slot"]) for page in part.select([*blocks, "template", "slot"]).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return found.select("page_id", "url", *blocks, "template", "slot").union(settled).mapInArrow(
        extract, StructType([parsed["page_id"], parsed["url"], StructField("text", StringType())]))


def page_templates(pages: DataFrame, open_: Column, least_pages: int) -> DataFrame:
    """Per ``row`` of the parsed pages that are ``open_``: the ``template`` tokens of its host and layouts, and the ``slot`` of its layout's article."""
    seen = pages.filter(F.size("tokens") > 0).select("groups", "mark", "tokens", "times").dropDuplicates(["groups", "mark"])
    seen = seen.withColumn("of", F.explode("groups"))
    sizes = seen.groupBy("of").agg(F.count(F.lit(1)).alias("pages"))
    counts = seen.select("of", "mark", F.explode(F.arrays_zip("tokens", "times")).alias("x")).groupBy("of", F.col("x.tokens").alias("token")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("mark", "x.times")).alias("vector"))
    counts = stored(counts.filter(F.col("n") >= least_pages), "page-tokens")
    # A class of one token says nothing about a template.
    classes = counts.join(sizes, "of").filter("2 * n > pages").groupBy("of", "n", "vector").agg(F.collect_list("token").alias("class"))
    templates = stored(classes.filter(F.size("class") > 1).groupBy("of").agg(F.flatten(F.collect_list("class")).alias("template")), "page-templates")

    layout = F.col("groups")[1].alias("layout")
    places = pages.select(layout, F.explode(F.arrays_zip("slots", "keys", F.transform("texts", F.length).alias("size"))).alias("x"))
    # What many pages repeat counts once.
    slots = places.filter("x.slots != 0").groupBy("layout", F.col("x.slots").alias("slot"), "x.keys").agg(F.max("x.size").alias("size"))
    slots = slots.groupBy("layout", "slot").agg(F.sum("size").alias("size"))
    slots = slots.groupBy("layout").agg(F.max_by("slot", F.struct("size", "slot")).alias("slot"))

    pages = pages.filter(open_)
    own = pages.select("row", F.explode("groups").alias("of")).join(templates, "of").groupBy("row").agg(F.flatten(F.collect_list("template")).alias("template"))
    return pages.select("row", layout).join(slots, "layout", "left").select("row", "slot").join(own, "row", "left")
