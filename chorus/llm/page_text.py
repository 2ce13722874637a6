"""Extract the main text of web pages by what each host's pages have in common.

A page is read as blocks of text, each with the path of elements that it
lies in. A text that nearly all pages of a host have in the same place is
template, however many other texts stand beside it. So are parts that are
named as menus, notices, comments and the like, unless they hold most of
the page. The article is then chosen on every page by itself, as pages of
one host have different layouts: the article or main element with the
most remaining text, or else the innermost part that holds most of it.

Every page takes part. Texts are counted by host and place with grouping
that sums up within each task first, so a host of any size is spread over
all tasks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from functools import wraps
from hashlib import blake2b
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.functions.sizing import bounded_broadcast
from chorus.llm.columns import free_names
from chorus.session import cut_lineage

# A comment, a tag with its attributes, or a declaration. Only a quote right after an equals sign opens a quoted value.
MARKUP = r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?][^>]*>"""
# Elements whose content is no text of the page. Without an end tag, those of the second kind are read as text.
HIDDEN = frozenset("script style textarea title iframe noscript template svg select".split())
OPEN_HIDDEN = frozenset("noscript template svg select".split())
NAMES = r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)"
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of these ends when another of them begins.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
TEMPLATE_TAGS = frozenset("nav footer aside button menu dialog".split())
TEMPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|cookies?|consent|disqus|footer|login|masthead|menu|modal|nav\w*|newsletter|notice"
    r"|pagination|pager|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|signup|site-?header|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
DISCUSSION_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|comment-?list|disqus|related|replies|reply|respond)(?:$|[\s_-])")
# Elements whose names tell pages of a kind apart, not parts of a page.
WHOLE = frozenset("html body article main".split())
# Elements that divide a page; others, such as lists and quotes, are parts of a text.
PARTS = frozenset("html body div section article main td center form".split())


class PageReader:
    """Reads pages into blocks of text, each with the path of elements that it lies in."""

    def __init__(self) -> None:
        self.markup = re.compile(MARKUP, re.S | re.I)
        self.names = re.compile(NAMES, re.I)

    def blocks(self, page: str) -> list[tuple[str, str, int]]:
        """(path, text, characters in links) of each block."""
        found, path, parts, unended = [], [], [], set()
        linked, link_chars, at = False, 0, 0

        def end_block() -> None:
            nonlocal parts, link_chars
            text = " ".join("".join(parts).split())
            if text:
                found.append((">".join(path), text, link_chars))
            parts, link_chars = [], 0

        def leave(names: str) -> None:
            for i in range(len(path) - 1, -1, -1):
                tag = path[i].partition(".")[0]
                if tag in names.split():
                    del path[i:]
                    return
                if tag in ("table", "ul", "ol", "dl", "article", "div", "section") and names not in (tag,):
                    return

        def end_of(tag: str, start: int) -> int:
            """Where the hidden element ``tag`` ends whose content begins at ``start``."""
            end = None if tag in unended else re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, start)
            if end:
                return end.end()
            unended.add(tag)
            return start if tag in OPEN_HIDDEN else len(page)

        while m := self.markup.search(page, at):
            if m.start() > at:
                text = html.unescape(page[at : m.start()])
                parts.append(text)
                link_chars += len(text.strip()) * linked
            at, tag = m.end(), (m[2] or "").lower()
            if tag in HIDDEN and not m[1] and not m[3].endswith("/"):
                at = end_of(tag, at)
            if not tag or tag in HIDDEN or tag == "head":
                continue
            if tag in INLINE:
                linked = not m[1] if tag == "a" else linked
                parts.append(" " if tag == "br" else "")
                continue
            end_block()
            linked = False
            if m[1]:
                if any(x.partition(".")[0] == tag for x in path):
                    while path.pop().partition(".")[0] != tag:
                        pass
                continue
            if tag in SIBLINGS:
                leave(SIBLINGS[tag])
            elif path and path[-1] == "p":
                path.pop()  # a paragraph ends where another block begins
            names = " ".join(x.strip("\"'") for x in self.names.findall(m[3])).lower()
            step = f"{tag}.{re.sub(r'[^a-z_ -]+', '', names)}" if names else tag
            if tag not in EMPTY:
                path.append(step)
        parts.append(html.unescape(page[at:]))
        end_block()
        return found


def remembered(use: Callable) -> Callable:
    """``use`` with its results for the latest paths kept; unlike the standard cache, it can be sent to tasks by value."""
    known = {}

    @wraps(use)
    def look(path: str):
        if path not in known:
            if len(known) >= 100_000:
                known.clear()
            known[path] = use(path)
        return known[path]

    return look


@remembered
def place_of(path: str) -> str:
    """The path without the names of elements that most pages name differently."""
    return ">".join(tag if (tag := x.partition(".")[0]) in WHOLE else x for x in path.split(">"))


@remembered
def parts_of(path: str) -> tuple[str, ...]:
    """The path of every element that ``path`` lies in, outermost first, and ``path`` itself."""
    steps = path.split(">")
    return tuple(">".join(steps[:i]) for i in range(1, len(steps) + 1))


@remembered
def in_template_tag(path: str) -> bool:
    """Whether an element of the path is of a kind that holds no article."""
    tags = [x.partition(".")[0] for x in path.split(">")]
    outer = tags[: next((i for i, x in enumerate(tags) if x in ("article", "main")), len(tags))]
    return "header" in outer or not TEMPLATE_TAGS.isdisjoint(tags)


@remembered
def is_discussion(part: str) -> bool:
    """Whether the path's last element is named as comments or links to other articles."""
    return bool(DISCUSSION_NAMES.search(part.rpartition(">")[2].partition(".")[2]))


@remembered
def suspects(path: str) -> tuple[str, ...]:
    """The elements of the path that are forms or named as something other than the article."""

    def suspect(part: str) -> bool:
        tag, _, names = part.rpartition(">")[2].partition(".")
        return tag == "form" or (tag not in ("html", "body") and bool(TEMPLATE_NAMES.search(names)))

    return tuple(x for x in parts_of(path) if suspect(x))


def sizes(blocks: list[tuple[str, str, int]]) -> dict[str, int]:
    """Characters of text in every element."""
    texts, found = {}, {}
    for path, text, _ in blocks:
        texts[path] = texts.get(path, 0) + len(text)
    for path, chars in texts.items():
        for part in parts_of(path):
            found[part] = found.get(part, 0) + chars
    return found


def heading(blocks: list[tuple[str, str, int]]) -> str | None:
    """Path of the first heading of the highest rank."""
    ranks = [(tag, i) for i, (path, _, _) in enumerate(blocks) if re.fullmatch(r"h[1-6]", tag := path.rpartition(">")[2].partition(".")[0])]
    return blocks[min(ranks)[1]][0] if ranks else None


def headline(blocks: list[tuple[str, str, int]]) -> int | None:
    """Which of ``blocks`` is the heading that an article or main element begins with, if any."""
    for i, (path, _, _) in enumerate(blocks):
        tags = [x.partition(".")[0] for x in path.split(">")]
        if "article" in tags or "main" in tags:
            return i if tags[-1] in ("h1", "h2") else None
    return None


def article_start(blocks: list[tuple[str, str, int]]) -> str:
    """Path of the first block in an article or main element that is no part of a discussion, else of the main heading."""
    for path, _, _ in blocks:
        for part in parts_of(path):
            if part.rpartition(">")[2].partition(".")[0] in ("article", "main"):
                return path
            if is_discussion(part):
                break
    return heading(blocks) or ""


def without_named_parts(blocks: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
    """``blocks`` outside elements that are named as something other than the article.

    The name of an element that holds most of the page says nothing. A
    discussion can be longer than its article, so it counts as one unless
    the article begins in it.
    """
    if not any(suspects(x[0]) for x in blocks):
        return blocks
    begin = parts_of(article_start(blocks))
    own = [x for x in blocks if all(part in begin or not is_discussion(part) for part in suspects(x[0]))]
    inside, whole = sizes(own), sum(len(x[1]) for x in own)
    return [x for x in own if all(2 * inside[part] > whole for part in suspects(x[0]))]


def text_key(host: str, path: str, text: str = "") -> int:
    """Equal for equal texts in the same place of a host's pages."""
    return int.from_bytes(blake2b("\n".join((host, place_of(path), text)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def article_blocks(blocks: list[tuple[str, str, int]], host: str = "", fixed: frozenset[int] | set[int] = frozenset()) -> list[str]:
    """Texts of the article among a page's ``blocks``; ``fixed`` has the keys of the host's template texts."""
    rest = [x for x in blocks if not in_template_tag(x[0])]
    rest = without_named_parts(rest)
    own = headline(rest)  # however many pages share it
    varied = [x for i, x in enumerate(rest) if i == own or text_key(host, x[0], x[1]) not in fixed] if fixed else rest
    # A page without any text of its own says nothing about the template.
    varied = [(place_of(path), text, links) for path, text, links in varied or rest]
    is_link = lambda x: x[2] >= 0.6 * len(x[1])
    told = [x for x in varied if not is_link(x)] or varied
    inside, whole, head = sizes(told), sum(len(x[1]) for x in told), heading(varied)
    tag = lambda part: part.rpartition(">")[2].partition(".")[0]
    named = [x for x in inside if tag(x) in ("article", "main")]
    if named:
        best = max(named, key=lambda x: (inside[x], len(x)))
    else:
        most = [x for x in inside if inside[x] >= 0.7 * whole and tag(x) in PARTS and (head is None or x in parts_of(head))]
        best = max(most, key=len, default="")
    if tag(best) in ("", "html", "body"):  # no part stands out, so lists of links may be menus
        return [x[1] for x in varied if not is_link(x) or re.fullmatch(r"h[1-6]", tag(x[0]))]
    return [text for path, text, _ in varied if path == best or path.startswith(f"{best}>")]


def host_of(url: str | None) -> str:
    """The host that a page is from; an empty name for a missing or broken address."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def template_texts(pages: DataFrame, min_pages: int = 3, min_share: float = 0.8) -> DataFrame:
    """``host`` and the keys of its template's texts, ``fixed``, from all rows of ``pages``.

    A text is template when at least ``min_pages`` different pages of its
    host have it, and ``min_share`` of those that have any text in its place.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader()
        for batch in batches:
            rows = []
            for url, source, page in zip(*(x.to_pylist() for x in batch.columns)):
                host = host_of(url)
                found = {(path, text) for path, text, _ in reader.blocks(source or "") if not in_template_tag(path)}
                places = {path: text_key(host, path) for path, _ in found}
                rows += {(host, x, None, page) for x in places.values()} | {(host, places[path], text_key(host, path, text), page) for path, text in found}
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), *[pa.int64()] * 3))], ["host", "place", "key", "page"])

    found = pages.select("url", "html", F.xxhash64("html").alias("page")).mapInArrow(read, "host string, place long, key long, page long")
    counts = found.distinct().groupBy("host", "place", "key").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages)
    counts = cut_lineage(pages.sparkSession, counts, "page-text-counts")
    places = counts.filter(F.col("key").isNull()).select("place", F.col("n").alias("of"))
    fixed = counts.filter(F.col("key").isNotNull()).join(places, "place").filter(F.col("n") >= min_share * F.col("of"))
    return fixed.groupBy("host").agg(F.collect_set("key").alias("fixed"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article's blocks in page order, one a line.

    Character references are decoded, and white space within a block is
    one space. A null or empty page, or one without an article, has an
    empty text. Pages without a valid address count as one host's. Columns
    named ``text`` are replaced, all others are kept.
    """
    names = free_names(pages, "page_host", "of_host", "template")
    page_host, of_host, template = names

    @F.arrow_udf("string")
    def host(url: pa.Array) -> pa.Array:
        return pa.array([host_of(x) for x in url.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def extract(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        reader = PageReader()
        for page, hosts, fixed in columns:
            texts = []
            for source, name, known in zip(page, hosts, fixed):
                blocks = reader.blocks(source.as_py() or "")
                texts.append("\n".join(article_blocks(blocks, name.as_py(), set(known.as_py() or ()))))
            yield pa.array(texts, pa.string())

    templates = cut_lineage(pages.sparkSession, template_texts(pages), "page-templates").select(F.col("host").alias(of_host), F.col("fixed").alias(template))
    named = pages.withColumn(page_host, host("url"))
    joined = named.join(bounded_broadcast(templates, 20_000), F.col(page_host) == F.col(of_host), "left")
    return joined.withColumn("text", extract("html", page_host, template)).drop(*names)


ship_by_value(__name__)
