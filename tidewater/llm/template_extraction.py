"""Main text of web pages, from templates deduced per host.

Tokens are the blocks of text of a page, told apart by the path of areas they lie in. Tokens with the same occurrence
vector, that is on the same pages of a host, form an equivalence class. The classes on most pages are valid: each lies on
nearly all pages of the next larger one, so they nest into the host's template of menus, footers and notices. What the
template leaves are slots, and their text is extracted in page order.

Names help where a host has too few pages or an area changes from page to page: areas that call themselves menu, advert
and the like are left out, and text inside an `article` or `main` element never counts as template.

An occurrence vector is kept as one number, the exclusive or of a hash for each page, so hosts of any size aggregate in
parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_path
from tidewater.sources.tables import table_path

#: Elements that divide a page into areas.
AREAS = frozenset("html body div section article main nav header footer aside ul ol dl table form figure blockquote fieldset details".split())
#: Elements inside a line of text. All others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Areas that never belong to an article, by element and by a word of their class, id or role.
ASIDE = frozenset("nav footer aside form fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Elements that hold an article, and the class names of areas inside one that still don't belong to it.
ARTICLE = frozenset("article main".split())
INNER_ASIDE = frozenset("ad ads advert adverts advertisement comments newsletter sponsored".split())
#: Share of a host's different pages that a template class is on, and how many there must be.
MOST_PAGES = 0.8
FEWEST_PAGES = 4
#: Template blocks of all hosts up to which templates are sent to the pages; beyond, pages are joined by host.
SENT_BLOCKS = 1_000_000

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|title|select|button|textarea|object)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """The blocks of text of a page in order: path of areas, whether one of them is aside, and the text.

    Character references are decoded and white space is one space. A closing tag without its opening one is ignored.
    """
    path: list[tuple[str, bool]] = []
    text: list[str] = []
    done = 0
    html = _UNSEEN.sub(" ", html)

    def block() -> Iterator[tuple[tuple[str, ...], bool, str]]:
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            yield tuple(name for name, _ in path), any(aside for _, aside in path), line

    for tag in _TAG.finditer(html):
        text.append(html[done : tag.start()])
        done = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name or name in INLINE:
            continue
        yield from block()
        if name not in AREAS or tag[3].endswith("/"):
            continue
        if not closing:
            names = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(tag[3])).lower()
            words = set(_WORDS.findall(names))
            inside = any(area.partition(".")[0] in ARTICLE for area, _ in path)
            named = bool(INNER_ASIDE & set(names.split()) if inside else ASIDE_WORDS & words)
            aside = name in ASIDE or (name == "header" and not inside) or (named and name not in ("html", "body", *ARTICLE))
            path.append((".".join([name, *sorted(words)]), aside))
        elif any(area.partition(".")[0] == name for area, _ in path):
            while path.pop()[0].partition(".")[0] != name:
                pass
    text.append(html[done:])
    yield from block()


def _token(path: tuple[str, ...], line: str) -> int | None:
    """The number of a block that may belong to a template; None inside an article."""
    if any(area.partition(".")[0] in ARTICLE for area in path):
        return None
    return int.from_bytes(blake2b("\n".join([*path, line]).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different tokens of each page."""
    for batch in batches:
        found = [{_token(path, line) for path, aside, line in blocks(html) if not aside} - {None} for html in batch["html"].to_pylist()]
        rows = pa.array([i for i, tokens in enumerate(found) for _ in tokens], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["host"].take(rows), batch["page"].take(rows), pa.array([t for tokens in found for t in tokens], pa.int64())], ["host", "page", "token"])


def _article(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, slots = [], []
        for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True):
            known = set(template or ())
            kept = [(path, line) for path, aside, line in blocks(html) if not aside and not (known and _token(path, line) in known)]
            texts.append("\n".join(line for _, line in kept))
            first, last = min((path for path, _ in kept), default=()), max((path for path, _ in kept), default=())
            shared = next((i for i, (a, b) in enumerate(zip(first, last, strict=False)) if a != b), min(len(first), len(last)))
            slots.append(">".join(first[:shared]))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(slots, pa.string())], ["page_id", "url", "text", "slot"])


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of each host of `pages` (host, page, html), where it has one: host and template, the tokens in it.

    `page` tells different pages apart; copies of a page count once.
    """
    tokens = pages.mapInArrow(_tokens, "host string, page bigint, token bigint").distinct()
    vectors = tokens.groupBy("host", "token").agg(F.bit_xor(F.xxhash64("page")).alias("vector"), F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= FEWEST_PAGES)
    sizes = pages.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    classes = vectors.join(sizes, "host").where(F.col("pages") >= MOST_PAGES * F.col("all_pages")).groupBy("host", "vector").agg(F.collect_list("token").alias("members"))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("members")).alias("template"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page of `pages` (page_id, url, html): page_id, url, text, n_chars and slot.

    `slot` is the path of the innermost area that holds all of the text. Blocks are joined by line breaks. Null html
    counts as empty and gives an empty text; pages without a url share one host. Repeated rows each give a row, other
    columns are ignored, and an empty table gives no rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), html.alias("html"))
    path = work_path(pages.sparkSession, "templates")
    host_templates(pages.select("host", F.xxhash64("html").alias("page"), "html")).write.parquet(path)
    templates = pages.sparkSession.read.parquet(path)
    blocks_in_all = templates.agg(F.sum(F.size("template"))).first()[0] or 0
    joined = pages.join(F.broadcast(templates) if blocks_in_all <= SENT_BLOCKS else templates, "host", "left")
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    texts = joined.select("page_id", "url", "html", "template").mapInArrow(_article, f"{kinds}, text string, slot string")
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "slot")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages below `root`."""
    return extract_articles(spark.read.parquet(table_path(root, "pages")))
