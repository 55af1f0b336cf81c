"""Main text of web pages, found by agreement between the pages of a host.

Pages of a host share templates, so their articles stand at the same place. Each
page scores its containers and votes for the one that holds most of its running
text. Containers are named by a path of tags and classes with the numbers in class
names left out. Votes are added up by host. Then each page is read again and its text
taken from the host's winning path. So a page whose comments are longer than its
article follows the other pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir

#: A child container replaces its parent if it has this share of the parent's running text.
MAIN_SHARE = 0.7
#: A path counts for a host if at least this share of the host's pages vote for it.
LEAST_VOTES = 0.05
#: Containers nested deeper than this belong to the one at this depth.
MAX_DEPTH = 40

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article center div main section table tbody td tr".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html legend li menu nav ol option p pre summary tfoot th thead title ul".split())
#: Elements that hold no article text.
OTHER_CONTENT = frozenset(
    "aside audio button canvas dialog footer form head header iframe input label menu nav noscript object script select "
    "style svg template textarea title video".split())
#: Words in class names, ids and roles of such elements.
OTHER_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification outbrain pager pagination paywall popup promo promotion recommended "
    "related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "taboola toolbar widget widgets".split())
#: ``post-header`` holds a title, ``has-sidebar`` is not a sidebar.
ARTICLE_WORDS = frozenset("article entry post story".split())
ABOUT_PAGE = frozenset("has is no with without".split())
#: An open element that ends when another one begins, unless one of the last group lies between them.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: A part of a class name that holds a digit, such as a number or a hash.
NUMBERED = re.compile("[^-_\\s]*[0-9][^-_\\s]*")


def _names_other_content(name: str) -> bool:
    words = [w.lower() for w in NAME_WORDS.findall(name)]
    if not words or words[0] in ABOUT_PAGE:
        return False
    named = OTHER_WORDS.intersection(words)
    return bool(named - {"header"} if ARTICLE_WORDS.intersection(words) else named)


class PageReader(HTMLParser):
    """Splits a page into pieces of possible article text, each with the path of its container."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[tuple[str, str, bool]] = []  # path, text, whether it is a link
        self.open: list[tuple[str, str, int, bool, bool]] = []  # tag, and path, depth, skipping and link before it
        self.count = Counter()
        self.path, self.depth, self.skipping, self.link, self.gap = "", 0, False, False, False
        self.title, self.heading = "", None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.gap = self.gap or tag in BLOCKS
        if tag in VOID:
            return
        if tag in BLOCKS and self.count["p"]:
            self._end("p")
        if tag in IMPLIED_ENDS:
            ends, within = IMPLIED_ENDS[tag]
            inner = next((t for t, *_ in reversed(self.open) if t in ends or t in within), None)
            if inner in ends:
                self._end(inner)
        self.open.append((tag, self.path, self.depth, self.skipping, self.link))
        self.count[tag] += 1
        if self.skipping:
            return
        attrs = dict(attrs)
        classes = (attrs.get("class") or "").split()
        if tag in OTHER_CONTENT or "hidden" in attrs:
            self.skipping = True
        elif tag not in ("html", "body", "main", "article"):
            names = [*classes, attrs.get("id") or "", attrs.get("role") or ""]
            self.skipping = any(map(_names_other_content, names)) or "display:none" in (attrs.get("style") or "").replace(" ", "")
        self.link = self.link or tag == "a"
        if tag in CONTAINERS and self.depth < MAX_DEPTH:
            step = f"{tag}.{NUMBERED.sub('#', classes[0].replace('/', ''))}" if classes else tag
            self.path, self.depth = f"{self.path}/{step}", self.depth + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # outside of foreign content the slash means nothing

    def handle_endtag(self, tag):
        self.gap = self.gap or tag in BLOCKS
        if self.count[tag]:
            self._end(tag)

    def _end(self, tag: str) -> None:
        ended = None
        while ended != tag:
            ended, self.path, self.depth, self.skipping, self.link = self.open.pop()
            self.count[ended] -= 1

    def handle_data(self, data):
        if self.skipping:
            if self.count["title"] and not self.title:
                self.title = " ".join(data.split())
            return
        if self.count["h1"] and self.heading is None:
            text = " ".join(data.split())
            if text and self.title and (self.title.startswith(text) or text.startswith(self.title)):
                self.heading = self.path
        self.pieces.append((self.path, f" {data}" if self.gap else data, self.link))
        self.gap = False

    def best_path(self) -> str | None:
        """Path of the smallest container with most of the running text and the page's title; None without text.

        Running text is text outside of links. Containers with the same path count as one.
        """
        held: dict[str, int] = defaultdict(int)
        for path, text, link in self.pieces:
            held[path] += 0 if link else len(text.strip())
        below: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        total = sum(held.values())
        for path, size in held.items():
            while path:
                parent = path.rpartition("/")[0]
                below[parent][path] += size
                path = parent
        if not total:
            return None
        best = ""
        while below[best]:
            size, child = max((size, path) for path, size in below[best].items())
            if size < MAIN_SHARE * total or not within(self.heading, child):
                break
            best, total = child, size
        return best

    def text_of(self, path: str) -> str:
        """Text of all containers with a path, with one space for any white space and between blocks."""
        return " ".join("".join(text if within(at, path) else " " for at, text, _ in self.pieces).split())


def within(path: str | None, outer: str) -> bool:
    """Whether a path lies in another one; no path lies in all."""
    return path is None or path == outer or path.startswith(f"{outer}/")


def page_text(html: str | None, host_paths: list[str]) -> str:
    """Main text of a page: from the first of its host's paths that has text here, else from its own best one."""
    page = PageReader(html or "")
    for path in host_paths:
        text = page.text_of(path)
        if text:
            return text
    best = page.best_path()
    return page.text_of(best or "")


def host_of(url: Column) -> Column:
    """Host of an address in small letters, without user and port; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), "^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = Counter((host, PageReader(html or "").best_path()) for host, html in
                        zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()))
        rows = [(host, path, n) for (host, path), n in votes.items() if path is not None]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                         names=["host", "path", "votes"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [page_text(html, paths or []) for html, paths in
                 zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def host_paths(pages: DataFrame) -> DataFrame:
    """Per host the paths that enough of its pages vote for, the most frequent first.

    At most 1 / LEAST_VOTES paths remain per host, however many pages it has.
    """
    spark, path = pages.sparkSession, fresh_work_dir(pages.sparkSession, "page-text")
    pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html")) \
        .mapInArrow(_vote, "host string, path string, votes bigint") \
        .groupBy("host", "path").agg(F.sum("votes").alias("votes")).write.parquet(f"{path}/votes")
    votes = spark.read.parquet(f"{path}/votes")
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    votes.join(totals, "host").where(F.col("votes") >= LEAST_VOTES * F.col("total")) \
        .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path"))).alias("ranked")) \
        .select("host", F.col("ranked.path").alias("paths")).write.parquet(f"{path}/paths")
    return spark.read.parquet(f"{path}/paths")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its number of characters.

    The text is taken from the whole page, without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments.
    Character references are decoded. Pages without an address vote as one host. A
    null or empty page has an empty text, text without any markup is kept whole,
    repeated rows are kept, an empty table gives no rows, and other columns are ignored.
    """
    found = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_of(F.col("url")).alias("host")) \
        .join(host_paths(pages), "host", "left").select("page_id", "url", "html", "paths")
    types = dict(found.dtypes)
    return found.mapInArrow(_extract, f"page_id {types['page_id']}, url {types['url']}, text string") \
        .withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all rows of ``pages``."""
    return extract_text(Tables(spark, tables_dir).pages)
