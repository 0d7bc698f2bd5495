"""Main text of web pages by tag-path ratios.

All text of a page that hangs on the same root-to-leaf path of tags is judged
together: article paragraphs share a path, and so do menu entries. Per path, text
length and punctuation per block are fused into one ratio. Ratios are smoothed in
page order, which carries headings and short items along with the running text
around them, and paths well below the page's typical text are dropped. Elements
that never hold article text by their tag are left out before the ratios are taken.
So are menus, forms, headers and the like, and elements with a telling word in their
class or id, unless they hold most of the page's running text: a wrapper "with-sidebar"
is not a sidebar, and a form around the whole page holds the article.

Entries of lists and tables are short, so their paths alone say little. A list or table
stays where the element around it holds chosen running text; one made of links, as menus
are, only between such text.

A page is one row and needs no other row, so pages never move between tasks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.session import ship_package
from farelab.sources.tables import read_table

# Elements without article text.
BOILERPLATE_TAGS = frozenset(
    "head title script style noscript template svg iframe object canvas button select textarea".split()
)
# Elements that hold none either, unless a page puts its article inside.
MARGIN_TAGS = frozenset("nav header footer aside form menu dialog".split())
# Words of a class or id that mark menus, notices, adverts, forms and reader comments.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice popup promo related replies respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that start and end a block of text. All others run within one.
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
    "html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | BOILERPLATE_TAGS | MARGIN_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts closes an open one of these inside the same container.
CLOSES = {
    "p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"},
}
CONTAINERS = frozenset("article blockquote body div dl main ol section table td th ul".split())

LISTS = frozenset("dl ol table ul".split())

# Elements that hold running text and the lists and tables that belong to it.
HOMES = frozenset("article blockquote body dd div li main section td th".split())

SMOOTHING = (1, 2, 4, 2, 1)
LEAST_SHARE = 0.1

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)                                            # comment
      | <(?P<raw>script|style|textarea|title|noscript|template)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+)>
      | <[/!?a-z][^>]*+(?:>|\Z)                                       # declarations and broken tags
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？]")


class Group(NamedTuple):
    """An open margin, list or table, known by where its tag ends in the page, and the one around it."""

    at: int
    around: Group | None
    homes: tuple[int, ...] = ()  # for lists and tables, the containers next around them


class Element(NamedTuple):
    """An open element. What lies around it is linked, not copied, so depth costs no memory."""

    tag: str = ""
    path: int = 0  # number of its path of tags and names
    skip: bool = False  # boilerplate by tag
    article: bool = False  # in an element that marks the article
    margin: Group | None = None
    lists: Group | None = None
    home: int = 0  # next container around it other than lists and tables
    outer: int = 0  # next one around that


class Block(NamedTuple):
    """A block of text, the element it stands in, and how many of its characters are links."""

    text: str
    element: Element
    linked: int

    @property
    def path(self) -> int:
        return self.element.path


def _with_inner(own: list[tuple[Group, list[int]]]) -> dict[int, list[int]]:
    """Sums by group, each with those of the groups inside it."""
    sums: dict[int, list[int]] = {}
    groups = {}
    for group, values in own:
        sums[group.at] = list(values)
        while group and group.at not in groups:
            groups[group.at] = group
            group = group.around
    # A group inside another one starts later.
    for at in sorted(groups, reverse=True):
        values, around = sums.setdefault(at, [0, 0]), groups[at].around
        if around:
            outer = sums.setdefault(around.at, [0, 0])
            outer[0] += values[0]
            outer[1] += values[1]
    return sums


def page_blocks(page: str) -> list[Block]:
    """Each block of text outside boilerplate elements, in page order."""
    blocks: list[Block] = []
    stack = [Element()]
    paths: dict[tuple[int, str], int] = {}
    in_link, linked = False, 0
    pending: list[str] = []

    def flush():
        nonlocal linked
        text = " ".join(html.unescape("".join(pending)).split())
        if text and not stack[-1].skip:
            blocks.append(Block(text, stack[-1], linked))
        pending.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        pending.append(page[at : token.start()])
        linked += in_link * len(pending[-1].strip())
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        if tag == "br":
            pending.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        flush()
        if token["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        closes = CLOSES.get(tag, {"p"})
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closes:
                del stack[depth:]
                break
            if stack[depth].tag in CONTAINERS:
                break
        if tag in VOID_TAGS:
            continue
        names = " ".join(_NAMES.findall(token["attrs"]))
        words = {w.lower() for w in _WORD.findall(names)}
        around = stack[-1]
        margin, lists, home, outer = around.margin, around.lists, around.home, around.outer
        beside = tag in MARGIN_TAGS and not (tag == "header" and around.article)
        if beside or (tag not in ("html", "body") and words & BOILERPLATE_WORDS):
            margin = Group(at, margin)
        if tag in LISTS:
            # Tables often have a wrapper of their own.
            lists = Group(at, lists, (outer, home) if tag == "table" else (home,))
        elif tag in HOMES:
            home, outer = at, home
        path = paths.setdefault((around.path, f"{tag} {names}"), len(paths) + 1)
        article = around.article or tag in ("article", "main")
        stack.append(Element(tag, path, around.skip or tag in BOILERPLATE_TAGS, article, margin, lists, home, outer))
    pending.append(page[at:])
    flush()
    return _without_margins(blocks)


def _without_margins(blocks: list[Block]) -> list[Block]:
    """Leave out margins that hold no more than half of the running text."""
    total, own = 0, {}
    marked = any(block.element.article for block in blocks)
    for block in blocks:
        # Where the page marks its article, only that counts as running text.
        runs = block.element.article if marked else len(_PUNCTUATION.findall(block.text)) > 1
        running = len(block.text) if runs else 0
        total += running
        if block.element.margin:
            own.setdefault(block.element.margin.at, (block.element.margin, [0, 0]))[1][0] += running
    inside = _with_inner(list(own.values()))
    # The innermost margin around a block holds the least.
    return [b for b in blocks if not b.element.margin or 2 * inside[b.element.margin.at][0] > total]


def _belonging(blocks: list[Block], running: list[bool]) -> list[bool]:
    """Whether each block is in a list or table whose surrounding element holds running text of its own."""
    spans: dict[int, tuple[int, int]] = {}
    own: dict[int, tuple[Group, list[int]]] = {}
    for i, block in enumerate(blocks):
        if running[i]:
            home = block.element.home
            spans[home] = (spans.get(home, (i, i))[0], i)
        if block.element.lists:
            size = own.setdefault(block.element.lists.at, (block.element.lists, [0, 0]))[1]
            size[0] += len(block.text)
            size[1] += block.linked
    sizes = _with_inner(list(own.values()))

    def belongs(i: int, at: int, home: int) -> bool:
        if home not in spans:
            return False
        length, linked = sizes[at]
        return 2 * linked <= length or spans[home][0] < i < spans[home][1]

    def in_any(i: int, group: Group | None) -> bool:
        while group and not any(belongs(i, group.at, home) for home in group.homes):
            group = group.around
        return group is not None

    return [in_any(i, block.element.lists) for i, block in enumerate(blocks)]


def main_text(page: str | None) -> str:
    """The blocks whose tag path holds running text, joined by blank lines."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    texts = [(block.text, block.path) for block in blocks]
    sums: dict[int, list[int]] = {}
    for text, path in texts:
        entry = sums.setdefault(path, [0, 0, 0])
        entry[0] += 1
        entry[1] += len(text)
        entry[2] += len(_PUNCTUATION.findall(text))
    ratio = {path: (length / n) * (1 + marks / n) for path, (n, length, marks) in sums.items()}
    values, half = [ratio[path] for _, path in texts], len(SMOOTHING) // 2
    smooth = []
    for i in range(len(values)):
        near = [(w, values[j]) for w, j in zip(SMOOTHING, range(i - half, i + half + 1)) if 0 <= j < len(values)]
        smooth.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    typical = sum(v * len(text) for v, (text, _) in zip(smooth, texts)) / sum(len(text) for text, _ in texts)
    totals: dict[int, float] = {}
    for value, (_, path) in zip(smooth, texts):
        totals[path] = totals.get(path, 0.0) + value
    chosen = {path for path, total in totals.items() if total / sums[path][0] >= LEAST_SHARE * typical}
    running = [path in chosen and ratio[path] >= LEAST_SHARE * typical for _, path in texts]
    belonging = _belonging(blocks, running)
    return "\n\n".join(text for (text, path), belongs in zip(texts, belonging) if belongs or path in chosen)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = pa.array([main_text(page) for page in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"), "text": texts})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``, read from ``page_id``, ``url`` and ``html``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. Null and empty pages and
    pages without any text outside boilerplate give an empty text. Repeated rows
    give repeated results.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    return pages.mapInArrow(_extract, "page_id bigint, url string, text string")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
