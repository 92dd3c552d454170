"""Main text of web pages, with each site's recurring parts removed.

Pages of one site share menus, notices and other furniture.  Every block
element of every page is hashed, and Spark counts per host in how many
different surroundings each one turns up.  Elements found on a large share of
a host's pages are that site's template and are deleted, together with
elements whose name or class says that they aren't part of an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_table
from .text import text_blocks

# Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split())
# Elements that never hold the text of an article.
FURNITURE = frozenset("aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
# Words in a class, id or role that say the same.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer gdpr header login"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that end an open paragraph or list item.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Element:
    name: str
    start: int
    labels: str = ""
    end: int = 0
    parts: list[Element | str] = field(default_factory=list)

    def is_furniture(self) -> bool:
        if self.name in FURNITURE:
            return True
        if not self.labels or self.name in ("html", "body", "main", "article"):
            return False
        return not FURNITURE_WORDS.isdisjoint(re.split(r"[\s_-]+", self.labels.lower()))


def parse(html: str) -> Element:
    """Element tree of a page; unclosed elements end with the element around them."""
    root = Element("", 0)
    stack, at = [root], 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            stack[-1].parts.append(html[at : m.start()])
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        if m["close"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
        elif name in ENDS_PARAGRAPH or name == "li":
            depth = _open_before(stack, "li" if name == "li" else "p")
        else:
            depth = 0
        if depth:
            for e in stack[depth:]:
                e.end = m.end() if m["close"] else m.start()
            del stack[depth:]
        if not m["close"]:
            labels = " ".join("".join(found) for found in _LABEL.findall(m["rest"])) if m["rest"] else ""
            new = Element(name, m.start(), labels, m.end())
            stack[-1].parts.append(new)
            if name not in VOID:
                stack.append(new)
    if at < len(html):
        stack[-1].parts.append(html[at:])
    for e in stack:
        e.end = len(html)
    return root


def _open_before(stack: list[Element], name: str) -> int:
    """Depth of the open element that a new sibling ends; none beyond the enclosing container."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].name == name:
            return k
        if stack[k].name not in INLINE and stack[k].name != "p":
            return 0
    return 0


def subtree_hash(html: str, e: Element) -> int:
    return xxhash.xxh3_64_intdigest(html[e.start : e.end]) - (1 << 63)


def block_hashes(html: str) -> set[tuple[int, int]]:
    """Hash of every block element below the page's frame, with the hash of the element around it."""
    found, queue = set(), [parse(html)]
    while queue:
        e = queue.pop()
        around = subtree_hash(html, e)
        for part in e.parts:
            if isinstance(part, Element) and part.name not in INLINE and part.name not in VOID:
                queue.append(part)
                # A page's frame or article can only recur if the page itself does.
                if part.name not in ("html", "body", "main", "article", "head"):
                    found.add((subtree_hash(html, part), around))
    return found


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """Text of the page's articles, or of its main parts or body if it marks none."""
    root = parse(html)
    # A form around most of the page is its frame, not something to fill in.
    dropped = lambda e: e.is_furniture() and not (e.name == "form" and 2 * (e.end - e.start) > len(html))
    articles: list[Element] = []
    mains: list[Element] = []
    queue = [(root, False)]
    while queue:
        e, in_main = queue.pop()
        if e.name == "article":
            articles.append(e)
            continue
        if e.name == "main" and not in_main:
            mains.append(e)
        inside = in_main or e.name == "main"
        queue += [(part, inside) for part in reversed(e.parts) if isinstance(part, Element) and not dropped(part)]
    out: list[str] = []
    stack: list[Element | str] = list(reversed(articles or mains or [root]))
    while stack:
        e = stack.pop()
        if isinstance(e, str):
            out.append(e)
        elif not dropped(e) and not (template and e.name not in INLINE and subtree_hash(html, e) in template):
            edge = [] if e.name in INLINE else [" "]
            stack += edge + e.parts[::-1] + edge
    return " ".join(unescape("".join(out)).split())


def host_of(url: Column) -> Column:
    """Lower-case host of an address; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.5) -> DataFrame:
    """Hashes of the elements that belong to each host's template: host, template (an array).

    An element counts once for each different element around it, so copies of
    one article don't make its paragraphs look like furniture.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "html"):
            host, inner, outer = [], [], []
            for h, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                for a, b in block_hashes(html):
                    host.append(h), inner.append(a), outer.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(inner, pa.int64()), pa.array(outer, pa.int64())], ["host", "element", "around"])

    known = pages.select(host_of(F.col("url")).alias("host"), "html").where("host is not null and html is not null")
    size = known.groupBy("host").agg(F.count("*").alias("pages"))
    seen = known.mapInArrow(run, "host string, element bigint, around bigint").groupBy("host", "element", "around").agg(F.lit(1).alias("one"))
    often = seen.groupBy("host", "element").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    # At most 1 / min_share times the elements of an average page remain for a host.
    return often.join(size, "host").where(F.col("n") >= min_share * F.col("pages")).groupBy("host").agg(F.collect_set("element").alias("template"))


def extract_main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.5) -> DataFrame:
    """Every page's page_id, url, main ``text`` and its length ``n_chars`` in code points.

    A null or empty page has an empty text.  Pages without a host are cleaned
    by element names only.  Repeated rows give repeated results, an empty table
    gives an empty one, and other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "html"):
            rows = zip(part.column("html").to_pylist(), part.column("template").to_pylist())
            texts = [main_text(html, frozenset(template or ())) if html else "" for html, template in rows]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    spark = pages.sparkSession
    templates = write_table(site_templates(pages, min_pages, min_share), run_path(spark, "site_templates"))
    joined = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(templates, "host", "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "template").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
