"""Main text of web pages, from the container that most pages of a host have theirs in."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.scratch import saved

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|xmp)\b.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?:(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)|[^>]*(?:>|\Z))"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that start a new block of text; those of the first line may also contain an article.
CONTAINERS = frozenset("html body main article section div center table tbody tr td th ul ol li dl dd blockquote header footer nav aside form menu dialog fieldset details figure svg select button".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 pre hr dt address caption thead tfoot figcaption summary legend option".split())

#: Elements that an open one of the same list ends when it begins.
_CLOSED_BY = {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "li": {"li"}, "dd": {"dd"}}

#: Elements, and words in a class, id or role, that mark what isn't part of an article.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog svg select button".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice notification alert popup modal "
    "comment comments disqus respond sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related "
    "recommended newsletter subscribe subscription signup login search widget widgets toolbar pagination pager contentinfo complementary".split()
)
#: Words before one of these that make it tell something about the page, as in "has-sidebar".
_ABOUT = frozenset("has with no without".split())

#: Containers nested deeper count as the one above them.
DEPTH = 64

#: Share of a page's text that its main container holds at least.
MAIN_SHARE = 0.8


def _is_aside(name: str, labels: list[str], in_article: bool) -> bool:
    if name in ASIDE_TAGS or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main", "article") and not any(label in ("comment", "comments", "ad") for label in labels):
        return False
    for label in labels:
        words = [w for w in re.split("[^a-z]+", label) if w]
        if words and words[0] not in _ABOUT and (words[0] in ASIDE_WORDS or words[-1] in ASIDE_WORDS):
            return True
    return False


def blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """``(path, text, link_chars)`` for each block of text that may belong to an article, in page order.

    ``path`` lists the containers around it with their classes, without digits, so that pages made from one template
    share it. Tags needn't be closed. References are decoded and white space becomes single spaces.
    """
    path, asides = "", 0
    stack: list[tuple[str, str, bool]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    in_link = link_chars = at = 0

    def close() -> None:
        nonlocal path, asides
        name, path, aside = stack.pop()
        opened[name] -= 1
        asides -= aside

    for tag in [*_TAG.finditer(html), None]:
        if not asides:
            text = html[at : tag.start() if tag else None]
            if text:
                text = unescape(text) if "&" in text else text
                parts.append(text)
                link_chars += len(text) * in_link
        at = tag.end() if tag else len(html)
        name = tag["name"].lower() if tag and tag["name"] else ""
        if name == "a":
            in_link = int(not tag["end"])
        elif name == "br":
            parts.append(" ")
        if parts and (tag is None or name in BLOCKS):
            text = " ".join("".join(parts).split())
            if text:
                yield path, text, min(link_chars, len(text))
            parts, in_link, link_chars = [], 0, 0
        if name not in CONTAINERS:
            continue
        if tag["end"]:
            while opened[name]:
                ended = stack[-1][0]
                close()
                if ended == name:
                    break
            continue
        if name in _CLOSED_BY:
            while stack and stack[-1][0] in _CLOSED_BY[name]:
                close()
        attributes = tag["attributes"] or ""
        if name == "svg" and attributes.endswith("/"):
            continue
        labels = [label for found in _NAMES.findall(attributes) for label in "".join(found).lower().split()]
        aside = _is_aside(name, labels, opened["article"] > 0)
        stack.append((name, path, aside))
        opened[name] += 1
        asides += aside
        if len(stack) <= DEPTH:
            path += ">" + ".".join([name, *(re.sub(r"\d+", "", label) for label in labels)])


def main_container(html: str | None) -> str | None:
    """Path of the innermost container with most of a page's text, links not counted; the article around it if there is one."""
    sizes: dict[str, int] = defaultdict(int)
    for path, text, link_chars in blocks(html or ""):
        sizes[path] += max(0, len(text) - 2 * link_chars)
    inside: dict[str, int] = defaultdict(int)
    for path, size in sizes.items():
        steps = path.split(">")
        for depth in range(1, len(steps) + 1):
            inside[">".join(steps[:depth])] += size
    if not inside.get(""):
        return None
    best = max((path for path, size in inside.items() if size >= MAIN_SHARE * inside[""]), key=lambda path: path.count(">"))
    steps = best.split(">")
    articles = [i for i, step in enumerate(steps) if step.split(".")[0] == "article"]
    return ">".join(steps[: articles[-1] + 1]) if articles else best


def text_within(html: str | None, container: str | None) -> str:
    """The blocks inside a container, one a line; inside the page's own main container if it lacks that one."""
    found = list(blocks(html or ""))

    def lines(path: str | None) -> list[str]:
        return [] if path is None else [text for own, text, _ in found if own == path or own.startswith(path + ">")]

    return "\n".join(lines(container) or lines(main_container(html)))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with their main text in ``text`` instead of the HTML.

    Every page votes for the container of its own text; the host's pages then give what they have in the one with the
    most votes, the first by name of equal ones. Pages without a URL vote together. A page without text, or without
    HTML, has an empty text. An existing column ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    vote = F.arrow_udf(lambda html: pa.array(map(main_container, html.to_pylist()), pa.string()), "string")
    votes = pages.select(host.alias("host"), vote(html_col).alias("container")).where("container IS NOT NULL").groupBy("host", "container").count()
    chosen = votes.groupBy("host").agg(F.min_by("container", F.struct(-F.col("count"), "container")).alias("container"))
    # A written table has a known size, so Spark broadcasts it only if it is small.
    chosen = saved(chosen, "containers")
    rows = pages.select(F.struct(*(c for c in pages.columns if c not in ("text", html_col))).alias("row"), F.col(html_col).alias("html"), host.alias("host"))
    extract = F.arrow_udf(lambda html, path: pa.array(map(text_within, html.to_pylist(), path.to_pylist()), pa.string()), "string")
    return rows.join(chosen, "host", "left").select("row.*", extract("html", "container").alias("text"))
