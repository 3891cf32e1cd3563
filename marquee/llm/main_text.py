"""Extract the main text of web pages with a style tree per site.

Pages of one host share templates. Their element trees are merged: elements with the same chain of
tags, classes and ids are one node. A node's presentation is how many blocks of text it shows on a page,
its content is that text. Where both hardly vary over the host's pages -- low entropy -- the
node belongs to the template and is cut from every page; a branch counts as much as its most
important node, so it goes once all its nodes are cut. Elements whose tag, role or class names a menu, advert, form, comment section and the like are cut as well,
which also covers hosts with too few pages to tell. Names never cut the page, its main part or an
article, nor what is wrapped around them; comments and related articles are cut all the same.

Counts are aggregated before they are shuffled, and only cut nodes are joined back to the pages.

Defined results: null or empty html has empty text; a null or malformed url belongs to a host of
its own, the empty string; repeated pages are extracted once each, and pages with the same article
count once in the tree, whatever surrounds it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.texts import map_rows
from marquee.session import materialize

#: A host's tree is judged once it has this many different pages.
MIN_PAGES = 10
#: Entropy, as a share of its maximum, below which a node is template.
MIN_IMPORTANCE = 0.1

_OPEN = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_STOP = re.compile("[\"'>]")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
OUTSIDE = RAW | set("head nav footer aside button select label legend dialog menu svg object".split())
#: A form that holds most of a page's text, and at least so many characters, is wrapped around the page.
PAGE_FORM = 250
#: Words in a class, id or role that mark such an element.
OUTSIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion related reply replies share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Words that join such a name in a hyphenated class, as in "site-footer" or "comment-list".
LAYOUT_NAMES = set(
    "area bar block bottom box button buttons column container global group header inner item items left link links "
    "list main media outer page panel primary right secondary section site slot text title top unit wrap wrapper".split()
)
#: Those of the names that hold articles of their own, next to the main one.
ASIDE_NAMES = set("comment comments disqus related reply replies".split())
#: Elements that no name marks.
WRAPPERS = {"html", "body", "main", "article"}
#: A page header is outside, the heading of an article is not.
ARTICLE = {"article", "main"}
#: Elements that end an open one among them when they start; every block ends a paragraph.
_ITEMS = {"li", "dt", "dd", "tr", "td", "th", "option"}


def _key(parent: int, tag: str, names: str) -> int:
    """63 bits, so that nodes of even the largest site do not meet by chance."""
    return xxh64_intdigest(f"{tag} {names}".encode("utf-8", "replace"), parent) >> 1


def _outside(names: str) -> set[str]:
    """The names of elements outside the main text among some classes.

    A hyphenated class counts if all its words are such names or layout, so "market-share" does not.
    """
    parts = [set(re.split("[-_]+", name)) for name in names.split()]
    return {x for p in parts if p <= OUTSIDE_NAMES | LAYOUT_NAMES for x in p & OUTSIDE_NAMES}


def _next_tag(html: str, at: int, quoted: bool) -> tuple[re.Match, int, bool] | None:
    """The start of the next tag or comment from ``at``, the place after it, and ``quoted`` from then on.

    A tag ends at the first ``>`` outside quotes. Once quotes do not match up they no longer count
    (``quoted`` is false), so a page is read once however broken it is.
    """
    m = _OPEN.search(html, at)
    if m and m[0] == "<!--":
        end = html.find("-->", m.end())
        return m, len(html) if end < 0 else end + 3, quoted
    end = m.end() if m else 0
    while m and quoted:
        stop = _STOP.search(html, end)
        if stop and stop[0] == ">":
            return m, stop.end(), True
        end = html.find(stop[0], stop.end()) + 1 if stop else 0
        quoted = end > 0
    end = html.find(">", m.end()) if m else -1
    return None if end < 0 else (m, end + 1, False)


def walk(html: str | None) -> Iterator[tuple[int, str, bool]]:
    """Blocks of text in page order, each with the key of its node before and whether it is in an article after.

    Text in elements that never hold main text is left out.
    """
    html = html or ""
    # Open elements: tag, key, whether outside the main text, whether in an article, marks by name around it.
    open_: list[tuple[str, int, bool, bool, tuple[int, ...]]] = [("", 0, False, False, ())]
    depth: Counter[str] = Counter()
    parts: list[tuple[str, tuple[int, ...]]] = []
    blocks: list[tuple[int, bool, list[tuple[str, tuple[int, ...]]]]] = []
    # Marks are places in the page, negative for names that hold articles of their own.
    lifted: set[int] = set()
    forms: set[int] = set()
    at, quoted = 0, True

    def block() -> None:
        if parts:
            around = next(e for e in reversed(open_) if e[0] not in INLINE)
            blocks.append((around[1], around[3], parts.copy()))
            parts.clear()

    def close(last: int) -> None:
        depth.subtract(e[0] for e in open_[last:])
        del open_[last:]

    while found := _next_tag(html, at, quoted):
        m, end, quoted = found
        if not open_[-1][2]:
            parts.append((html[at : m.start()], open_[-1][4]))
        at, tag, attributes = end, (m[2] or "").lower(), html[m.end() : end - 1]
        if not tag:
            continue
        if tag in VOID:
            if tag == "hr":
                block()
            elif tag == "br":
                parts.append((" ", ()))
            continue
        if m[1]:
            if tag in INLINE:
                if open_[-1][0] == tag:
                    close(len(open_) - 1)
            elif depth[tag] > 0:
                block()
                last = len(open_) - 1
                while open_[last][0] != tag:
                    last -= 1
                close(last)
            continue
        if tag in RAW:
            over = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = over.end() if over else len(html)
            continue
        if tag not in INLINE:
            block()
            last = len(open_) - 1
            while open_[last][0] in INLINE:
                last -= 1
            if open_[last][0] == "p" or tag in _ITEMS and open_[last][0] in _ITEMS:
                close(last)
            elif tag == "body":
                close(1)
        named = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attributes)} if attributes else {}
        names = " ".join(sorted(" ".join(named.values()).lower().split()))
        _, parent, outside, inside, marks = open_[-1]
        marked = tag in OUTSIDE or tag == "header" and not inside
        if tag in WRAPPERS:
            lifted.update(x for x in marks if x > 0 or tag != "article")
        elif tag == "form":
            forms.add(at)
            marks += (at,)
        elif names and (marking := _outside(names)):
            marks += (at if ASIDE_NAMES.isdisjoint(marking) else -at,)
        if not attributes.endswith("/"):
            open_.append((tag, _key(parent, tag, names), outside or marked, inside or tag in ARTICLE, marks))
            depth[tag] += 1
    if not open_[-1][2]:
        parts.append((html[at:], open_[-1][4]))
    block()
    if forms - lifted:
        # Some servers wrap the whole page in a form; its own fields are left out in any case.
        held: Counter[int] = Counter()
        for _, _, pieces in blocks:
            for text, marks in pieces:
                size = len(text.strip())
                held[0] += size
                held.update({x: size for x in marks if x in forms and lifted.union(forms).issuperset(marks)})
        lifted.update(x for x in forms if held[x] >= max(PAGE_FORM, held[0] / 2))
    for node, inside, pieces in blocks:
        text = " ".join(unescape("".join(t for t, marks in pieces if lifted.issuperset(marks))).split())
        if text:
            yield node, text, inside


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z]+://([^/?#:]+)", 1)
    return pages.select("page_id", "url", "html", host.alias("host"))


def site_nodes(pages: DataFrame) -> DataFrame:
    """Per host and node: ``pages`` that show it, and its ``importance`` from 0 to 1.

    The importance is the larger of two entropies over the host's pages, of the node's number of
    blocks and of its text, each as a share of the largest possible.
    """

    def each(host: str, html: str | None) -> Iterator[tuple]:
        shown: dict[int, tuple[int, int]] = {}
        blocks = list(walk(html))
        for node, text, _ in blocks:
            n, content = shown.get(node, (0, 0))
            shown[node] = n + 1, zlib.crc32(text.encode("utf-8", "replace"), content)
        article = [text for _, text, inside in blocks if inside] or [text for _, text, _ in blocks]
        page = zlib.crc32("\n".join(article).encode("utf-8", "replace"))
        for node, (n, content) in shown.items():
            yield host, node, page, n, content

    schema = "host string, node long, page long, style long, content long"
    shows = map_rows(pages, ["host", "html"], each, schema)
    seen = shows.groupBy("host", "node", "page").agg(F.min(F.struct("style", "content")).alias("s")).select("host", "node", "page", "s.*")

    def entropy(value: str) -> DataFrame:
        counts = seen.groupBy("host", "node", value).agg(F.count(F.lit(1)).alias("n"))
        total, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
        share = F.when(total > 1, (F.log(total) - spread / total) / F.log(total)).otherwise(1.0)
        return counts.groupBy("host", "node").agg(total.alias("pages"), share.alias(value))

    return (
        entropy("style")
        .join(entropy("content").drop("pages"), ["host", "node"])
        .select("host", "node", "pages", F.greatest("style", "content").alias("importance"))
    )


def extract(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page."""
    hosted = _with_host(pages)
    template = site_nodes(hosted).where((F.col("pages") >= min_pages) & (F.col("importance") < min_importance))
    cut = materialize(
        template.groupBy("host").agg(F.array_sort(F.collect_set("node")).alias("cut")), "template_nodes"
    )

    def each(page_id: int | None, url: str | None, html: str | None, cut: list[int] | None) -> Iterator[tuple]:
        low = set(cut or ())
        yield page_id, url, "\n\n".join(text for node, text, _ in walk(html) if node not in low)

    return map_rows(
        hosted.join(cut, "host", "left"), ["page_id", "url", "html", "cut"], each, "page_id long, url string, text string"
    )
