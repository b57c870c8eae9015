"""Main text of web pages by template deduction.

Pages of one host come from a template. Tokens (tags at their place in the page, and texts of
whole blocks) that occur equally often on every page of a host form an equivalence class. Classes
that hold on enough pages are the template; what differs from page to page stands between them.
The main text is what differs, without the parts marked as something else. Article elements narrow
it down where they hold most of it.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.sources.tables import read_table

#: A class belongs to the template when it occurs on this many pages and this share of the host's.
LEAST_PAGES = 4
LEAST_SHARE = 0.5
#: Parts in which the pages of a host meet its template.
HOST_PARTS = 64

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|title|svg|iframe)\b(?:[^'">]|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that hold parts of a page, and elements that end a block of text.
_SECTIONS = {"html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "figure", "table"}
_BLOCKS = _SECTIONS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "tr", "caption", "blockquote", "pre", "hr", "address", "figcaption", "fieldset", "details", "summary"}
#: Elements and words of class names, ids and roles that mark parts beside the article.
_BESIDE = {"head", "nav", "footer", "aside", "button", "dialog", "menu"}
#: Names such as no-sidebar describe the layout around a part, not the part.
_BESIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|side-?bar|nav(?:bar|igation)?|menu|breadcrumbs?|"
    r"footer|site-?header|page-?header|masthead|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"comments?|replies|respond|disqus|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)


class Block(NamedTuple):
    """A block of text: its place (the path of sections around it), the outermost article around it
    (0 for none), whether it lies in an element that is never part of one, the forms and the elements
    with telling names around it, and its text. Elements are numbered in page order."""

    place: str
    article: int
    beside: bool
    marks: frozenset[int]
    text: str


def parse(page: str) -> tuple[list[str], list[Block], dict[int, frozenset[int]]]:
    """The section tags of a page, each with its path, and its blocks of text, both in page order,
    and the marks around each outermost article.

    Lenient: unclosed elements end with the section around them, stray end tags are ignored.
    """
    tags: list[str] = []
    blocks: list[Block] = []
    around: dict[int, frozenset[int]] = {}
    stack = [("", "", 0, False, frozenset())]  # element, then as in a block
    text: list[str] = []

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append(Block(*stack[-1][1:], joined))

    at = 0
    for m in _TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name in _BLOCKS:
            end_block()
        elif name in ("br", "td", "th", "img"):
            text.append(" ")
        if name not in _SECTIONS:
            continue
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), None)
            if depth is not None:
                tags.append(f"{stack[depth][1]}/")
                del stack[depth:]
            continue
        marks = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4]))
        _, path, article, beside, marked = stack[-1]
        number = len(tags) + 1
        if not article and name in ("article", "main"):
            article = number
            around[article] = marked
        # a header inside an article holds its headline
        beside = beside or name in _BESIDE or (name == "header" and not article)
        if name == "form" or name not in ("html", "body") and _BESIDE_WORDS.search(marks):
            marked = marked | {number}
        stack.append((name, f"{path}/{name}.{marks}" if marks else f"{path}/{name}", article, beside, marked))
        tags.append(stack[-1][1])
    text.append(page[at:])
    end_block()
    return tags, blocks, around


def _hash(token: str) -> int:
    return int.from_bytes(hashlib.blake2b(token.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def host_of(url: str) -> Column:
    """The host of a URL in lower case; NULL when there is none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, page, token, is_text, n, place) for ``pages`` (host, page, html): how often each token
    occurs on a page, and where first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, page in enumerate(batch["html"]):
                tags, blocks, _ = parse(page.as_py() or "")
                found = [(t, False) for t in tags] + [(f"{b.place}\n{b.text}", True) for b in blocks]
                first: dict = {}
                for place, token in enumerate(found):
                    first.setdefault(token, place)
                rows += [(k, _hash(t), is_text, n, first[t, is_text]) for (t, is_text), n in Counter(found).items()]
            of, token, is_text, n, place = zip(*rows) if rows else ((),) * 5
            of = pa.array(of, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["host"].take(of), batch["page"].take(of), pa.array(token, pa.int64()), pa.array(is_text, pa.bool_()), pa.array(n, pa.int32()), pa.array(place, pa.int32())],
                ["host", "page", "token", "is_text", "n", "place"],
            )

    return pages.select("host", "page", "html").mapInArrow(
        count, "host string, page long, token long, is_text boolean, n int, place int"
    )


def templates(pages: DataFrame) -> DataFrame:
    """(host, template): the hashes of the block texts that belong to the template of each host.

    A token's occurrence vector, its count on every page of the host, is reduced to a sum of
    hashes, so no vector is ever gathered. Texts join the template when they share the vector of
    at least one tag: they then stand on each page where that part of the template stands.
    """
    tokens = page_tokens(pages)
    vectors = tokens.groupBy("host", "token", "is_text").agg(
        F.count(F.lit(1)).alias("support"),
        F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector"),
    )
    host_pages = pages.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    wide = vectors.where(F.col("support") >= LEAST_PAGES).join(host_pages, "host").where(F.col("support") >= LEAST_SHARE * F.col("pages"))
    valid = wide.groupBy("host", "vector").agg(F.count_if(~F.col("is_text")).alias("tags")).where("tags > 0")
    constant = wide.where("is_text").join(valid, ["host", "vector"])
    # each stands on half of the pages at least, so there are at most twice as many as blocks on a page
    return constant.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list("token"))).alias("template"))


def _size(blocks: Iterable[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def main_blocks(page: str, template: frozenset[int] | set[int]) -> list[str]:
    """The texts of the main text's blocks in page order: those that are neither marked as something
    else nor part of the template, and of these only the articles' if they hold at least half.

    A mark does not count around most of a page that has next to nothing outside of marks, nor around
    the longest article if no other is left and it is longer than all that is: such an element wraps
    the page.
    """
    _, blocks, around = parse(page)
    blocks = [b for b in blocks if not b.beside]
    own = [b for b in blocks if not template or _hash(f"{b.place}\n{b.text}") not in template]
    # an article that mostly recurs is one published at several addresses, not a part of the template
    if 2 * _size(b for b in own if b.article) < _size(b for b in blocks if b.article):
        own = [b for b in blocks if b.article or b in own]
    wraps: set[int] = set()
    while True:
        kept = [b for b in own if b.marks <= wraps]
        if 10 * _size(kept) >= _size(own):
            break
        held = Counter()
        for b in own:
            for mark in b.marks - wraps:
                held[mark] += len(b.text)
        # the outermost of them comes first
        most = min((mark for mark, n in held.items() if 2 * n > _size(own)), default=None)
        if most is None:
            break
        wraps.add(most)
    if around and not any(b.article for b in kept):
        longest = max(around, key=lambda k: _size(b for b in own if b.article == k))
        if _size(b for b in own if b.article == longest) > _size(kept):
            wraps |= around[longest]
            kept = [b for b in own if b.marks <= wraps]
    articles = [b for b in kept if b.article]
    return [b.text for b in (articles if 2 * _size(articles) >= _size(kept) else kept)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    ``text`` holds the main text's blocks, one per line; it is empty for pages without any, and for
    NULL html. Pages without a host, and hosts with few pages, have no template and go by their
    own marks alone.
    """
    pages = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    deduced = templates(pages.select("host", F.xxhash64("page_id", "url").alias("page"), "html").where("host is not null"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, frozenset[int]] = {None: frozenset()}
        for batch in batches:
            texts = []
            for page, template in zip(batch["html"], batch["template"]):
                template = template.as_py()
                if template not in known:
                    known.clear()
                    known[None] = frozenset()
                    known[template] = frozenset(json.loads(template))
                texts.append("\n".join(main_blocks(page.as_py() or "", known[template])))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # one host may hold a large part of all pages: its pages are dealt to several tasks
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).alias("part")
    deduced = deduced.select("host", "template", F.explode(F.expr(f"sequence(0L, {HOST_PARTS - 1}L)")).alias("part"))
    joined = pages.select("*", salt).join(deduced, ["host", "part"], "left").select("page_id", "url", "html", "template")
    kind = pages.schema["page_id"].dataType.simpleString()
    out = joined.mapInArrow(extract, f"page_id {kind}, url string, text string")
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
