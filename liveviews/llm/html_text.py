"""Main text of web pages by markup and by differencing with the nearest page.

A page is read as blocks of text. Menus, headers, footers, sidebars, notices,
adverts, forms, scripts and reader comments are recognised by their elements and
class names.

Every page is compared with another one of its site. The distinct pages of a host
stand in order of their paths, so the page nearest by URL stands beside each page. The
lines of both are aligned by their longest common subsequence, and the shared lines,
which belong to the site's template, are deleted.

Where a page marks its article (or its main part), the differing lines tell which of
the marked elements is the page's own. That one is kept whole, since pages of one site do
repeat sentences in their articles; one that the other page has too, such as a
teaser or a standing notice, goes. On other pages, menus and adverts that change from
page to page are short, and the article is where the running text differs. So only the
innermost part of the page that holds most of this text is kept.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.llm.tables import read, stored
from liveviews.llm.url_filter import host_of, path_of

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
NOT_CONTENT = set(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
#: Whole class, id and role names that mark what is not the article.
NOT_CONTENT_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies disclaimer "
    "footer header menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar social "
    "sponsored subscribe toolbar widget".split()
)
#: Elements of these names may hold articles that are not the page's own.
OTHER_ARTICLES_NAMES = {"comment", "comments", "related"}
#: Elements that need no end tag: those that the next one ends with all they hold.
SELF_CLOSING = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "p": {"p"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
#: The search for the open element passes these, besides inline elements.
PASSED = dict.fromkeys(("dd", "dt", "li"), {"address", "div", "p"})
#: In tables it passes everything up to the table itself.
CELLS = {"td", "th", "tr"}
#: Elements that may hold a whole article.
PARTS = set("article body center div main section table td".split())
#: Words of a line beyond this many are running text; menus, buttons and notices are shorter.
SHORT_LINE = 10
#: Share of the differing running text that the article's part of a page holds. Above one half, so that such parts are nested.
MOST_TEXT = 0.8


class _Blocks(HTMLParser):
    """Collects ``(text, place, part, element)`` for each block; place is 2 inside an article,
    1 inside the main part and 0 elsewhere. ``part`` numbers the innermost of
    :data:`PARTS` around it, and ``outer`` has the part around each part. ``element`` is the
    part that the outermost article, or else main part, around the block makes.

    Text under an unwanted name waits for the end of the page, since an element
    that turns out to hold the article or the main part is not hidden. One that
    may hold other articles (reader comments, teasers inside an article) is
    shown only if the page marks no text besides."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, int, int]] = []
        self.outer = [0]
        self.part = 0
        self.hidden = 0
        self.articles = self.mains = 0
        self.article = self.main = 0
        self.words: list[tuple[str, tuple[int, ...]]] = []
        self.waiting: list[tuple[list[tuple[str, tuple[int, ...]]], int, int, int]] = []
        # Elements with unwanted names are numbered: the open ones, those that may hold other
        # articles, those that hold the page's own, and those that hold any.
        self.names = 0
        self.named: tuple[int, ...] = ()
        self.doubtful: set[int] = set()
        self.holders: set[int] = set()
        self.last_resort: set[int] = set()

    def _end_block(self) -> None:
        if self.words:
            place, element = (2, self.article) if self.articles else (1, self.main) if self.mains else (0, 0)
            self.waiting.append((self.words, place, self.part, element))
            self.words = []

    def _shown(self, holders: set[int]) -> list[tuple[str, int, int, int]]:
        joined = (("".join(w for w, named in words if holders.issuperset(named)), *where) for words, *where in self.waiting)
        return [(text, *where) for raw, *where in joined if (text := " ".join(raw.split()))]

    def _leave(self, upto: int) -> None:
        if upto < len(self.open):
            self.part = self.open[upto][3]
        for tag, hides, name, _ in self.open[upto:]:
            self.hidden -= hides
            self.articles -= tag == "article"
            self.mains -= tag == "main"
            if name:
                self.named = self.named[:-1]
        del self.open[upto:]

    def _end_open(self, tag: str) -> None:
        """Ends the nearest open element that ``tag`` replaces."""
        passed = PASSED.get(tag, ())
        for i in range(len(self.open) - 1, -1, -1):
            other = self.open[i][0]
            if other in SELF_CLOSING[tag]:
                self._leave(i)
                return
            if other == "table" or not (tag in CELLS or other in INLINE or other in passed):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        elif tag == "br":
            self.words.append((" ", ()))
        if tag in VOID:
            return
        if tag in SELF_CLOSING:
            self._end_open(tag)
        hides = tag in NOT_CONTENT and not (tag == "header" and self.articles)
        names = set(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()) if attrs else set()
        if self.articles:
            names.discard("header")  # an article's own header has its title
        name = 0
        if tag not in ("html", "body", "main") and not NOT_CONTENT_NAMES.isdisjoint(names):
            self.names = name = self.names + 1
            self.named += (name,)
            if self.articles or not OTHER_ARTICLES_NAMES.isdisjoint(names):
                self.doubtful.add(name)
        if tag in ("article", "main") and not self.hidden:
            self.holders.update(n for n in self.named if tag == "main" or n not in self.doubtful)
            self.last_resort.update(self.named)
        self.open.append((tag, hides, name, self.part))
        if tag in PARTS:
            self.outer.append(self.part)
            self.part = len(self.outer) - 1
        if tag == "article" and not self.articles:
            self.article = self.part
        if tag == "main" and not self.mains:
            self.main = self.part
        self.hidden += hides
        self.articles += tag == "article"
        self.mains += tag == "main"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash of <p/> means nothing

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._leave(i)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append((data, self.named))

    def close(self) -> None:
        super().close()
        self._end_block()
        self.blocks = self._shown(self.holders)
        if not any(place for _, place, _, _ in self.blocks):
            self.blocks = self._shown(self.last_resort)


class Page(NamedTuple):
    """The text lines of one page, which of them are its main text, whether its markup says so,
    the part of the page that holds each line, the part around each part, and the marked element
    that holds each line."""

    all_lines: list[str]
    chosen: list[bool]
    marked: bool
    parts: list[int]
    outer: list[int]
    elements: list[int]

    @property
    def lines(self) -> list[str]:
        return [line for line, chosen in zip(self.all_lines, self.chosen) if chosen]


def read_page(html: str) -> Page:
    """Chooses the lines of the article if the page marks one, else of its main
    part, else of the whole page without what is recognised as no content."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    lines, places, parts, elements = (list(c) for c in zip(*parser.blocks)) if parser.blocks else ([], [], [], [])
    place = max(places, default=0)
    return Page(lines, [p == place for p in places], place > 0, parts, parser.outer, elements)


def shared_lines(ours: list[Hashable], theirs: list[Hashable]) -> set[int]:
    """Indexes in ``ours`` of a longest common subsequence of lines. Each row of
    the table is one integer with a bit per line of ``theirs``."""
    places: dict[Hashable, int] = {}
    for i, line in enumerate(theirs):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(theirs)) - 1
    rows = [full]
    for line in ours:
        row = rows[-1]
        hit = row & places.get(line, 0)
        rows.append(((row + hit) | (row - hit)) & full)
    found, j = set(), len(theirs)
    for i in range(len(ours), 0, -1):
        # A zero bit in a row marks where the common length grows by one.
        while j and rows[i] >> (j - 1) & 1:
            j -= 1
        if j and rows[i - 1] >> (j - 1) & 1:
            found.add(i - 1)
            j -= 1
    return found


def differing_text(lines: list[str], parts: list[int], outer: list[int], shared: set[int]) -> list[str]:
    """The lines that another page does not share, from the innermost part of the
    page that holds most of their running text. A page without running text is one part."""
    running = [0] * len(outer)
    for i, (line, part) in enumerate(zip(lines, parts)):
        if i not in shared:
            running[part] += max(0, line.count(" ") + 1 - SHORT_LINE)
    for part in range(len(outer) - 1, 0, -1):  # a part is numbered after those around it
        running[outer[part]] += running[part]
    article = max(part for part, words in enumerate(running) if words >= MOST_TEXT * running[0]) if running[0] else 0
    inside = [article == 0] * len(outer)
    for part in range(1, len(outer)):
        inside[part] = part == article or inside[outer[part]]
    return [line for i, (line, part) in enumerate(zip(lines, parts)) if i not in shared and inside[part]]


def own_elements(page: Page, shared: set[int]) -> list[str]:
    """The chosen lines of the marked elements that differ from another page, each
    element whole; of all of them if none differs, as when one article has two addresses."""
    own = {e for i, (e, chosen) in enumerate(zip(page.elements, page.chosen)) if chosen and i not in shared}
    return [line for line, e, chosen in zip(page.all_lines, page.elements, page.chosen) if chosen and (e in own or not own)]


def main_text(page: Page, shared: set[int]) -> str:
    """The main text of a page, given which of its lines the nearest page has too."""
    return "\n".join(own_elements(page, shared) if page.marked else differing_text(page.all_lines, page.parts, page.outer, shared))


#: How a :class:`Page` is handed on, besides the columns of its row.
PAGE_FIELDS = {
    "all_lines": pa.list_(pa.string()),
    "chosen": pa.list_(pa.bool_()),
    "marked": pa.bool_(),
    "parts": pa.list_(pa.int32()),
    "outer": pa.list_(pa.int32()),
    "elements": pa.list_(pa.int32()),
}


def _read_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = ["page_id", "url", "host", "path"]
    for whole in batches:
        for start in range(0, whole.num_rows, 512):
            batch = whole.slice(start, 512)
            pages = [read_page(html or "") for html in batch.column("html").to_pylist()]
            columns = [*(batch.column(c) for c in kept), *(pa.array([getattr(p, f) for p in pages], t) for f, t in PAGE_FIELDS.items())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *PAGE_FIELDS])


def _choose_nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others = []
        for page in batch.to_pylist():
            beside = [p for p in (page["before"], page["after"]) if p and p["host"] == page["host"]]
            nearest = max(beside, key=lambda p: len(commonprefix([p["path"], page["path"]])), default=None)
            others.append(nearest["row"] if nearest else page["row"])
        columns = [*(batch.column(c) for c in ("host", "digest", "row")), pa.array(others, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "digest", "row", "other"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("lines").to_pylist(), batch.column("other_lines").to_pylist())
        shared = pa.array([sorted(shared_lines(ours, theirs)) for ours, theirs in pairs], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("digest"), shared], names=["host", "digest", "shared"])


def _main_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 512):
            batch = whole.slice(start, 512)
            pages = map(Page, *(batch.column(f).to_pylist() for f in PAGE_FIELDS))
            texts = [main_text(page, set(shared or ())) for page, shared in zip(pages, batch.column("shared").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def nearest_pages(parsed: DataFrame) -> DataFrame:
    """``(host, digest, row, other)`` for each distinct page with text: its first
    row, and that of the nearest different page of the host or, without one, its own.

    Pages are put in order over all partitions. A partition's first and last page
    find their neighbours in a table of the other partitions' ends, so neither a
    large host nor the number of partitions matters."""
    order = ["host", "path", "row"]
    distinct = (
        parsed.filter(F.size("lines") > 0)
        .groupBy("host", "digest")
        .agg(F.min(F.struct("path", "row")).alias("first"))
        .select("host", "digest", "first.path", "first.row")
    )
    ordered = stored(distinct.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    page = F.struct(*order)
    ends = ordered.groupBy("part").agg(F.min(page).alias("first"), F.max(page).alias("last")).orderBy("part").collect()
    lasts, firsts = [None, *(e["last"] for e in ends)], [*(e["first"] for e in ends[1:]), None]
    kind = "struct<host:string,path:string,row:bigint>"
    beyond = parsed.sparkSession.createDataFrame(
        [(e["part"], last, first) for e, last, first in zip(ends, lasts, firsts)],
        f"part int, last_before {kind}, first_after {kind}",
    )
    within = Window.partitionBy("part").orderBy(*order)
    return (
        ordered.withColumn("before", F.lag(page).over(within))
        .withColumn("after", F.lead(page).over(within))
        .join(F.broadcast(beyond), "part")
        .select(
            *order,
            "digest",
            F.coalesce("before", "last_before").alias("before"),
            F.coalesce("after", "first_after").alias("after"),
        )
        .mapInArrow(_choose_nearest, "host string, digest long, row long, other long")
    )


def extracted(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` to ``(page_id, url, text, n_chars)``.

    White space inside a block is one space; blocks are joined by a line break.
    A null or empty page has an empty text. One row per input row; rows without
    url count as one host. A page whose host has no different page loses no shared
    lines. Other columns are ignored."""
    placed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "html",
    )
    schema = (
        "page_id long, url string, host string, path string, all_lines array<string>, chosen array<boolean>, marked boolean, "
        "parts array<int>, outer array<int>, elements array<int>"
    )
    parsed = placed.mapInArrow(_read_pages, schema).withColumn("digest", F.xxhash64("all_lines"))
    # Pages are compared by hashes of their lines and read again for the text. That takes less disk than to store all lines.
    hashed = stored(
        parsed.select("host", "path", "digest", F.transform("all_lines", lambda line: F.xxhash64(line)).alias("lines"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    pairs = stored(nearest_pages(hashed)).filter("other != row")
    theirs = hashed.select(F.col("row").alias("other"), F.col("lines").alias("other_lines"))
    shared = (
        pairs.join(theirs, "other")
        .join(hashed.select("row", "lines"), "row")
        .select("host", "digest", "lines", "other_lines")
        .mapInArrow(_compare, "host string, digest long, shared array<int>")
    )
    texts = (
        parsed.join(shared, ["host", "digest"], "left")
        .select("page_id", "url", *PAGE_FIELDS, "shared")
        .mapInArrow(_main_texts, "page_id long, url string, text string")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted(read(spark, source_dir, "pages"))
