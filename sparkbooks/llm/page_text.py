"""Main text of web pages by removing what a site repeats.

Every element is hashed with all it holds. Hashes are counted per host, over
pages that differ, and elements that recur on a large share of a host's pages
are deleted as its template, inside the main part as well as outside. Menus,
footers, adverts, forms and the like are also known by their tag, role or class,
which covers hosts with few pages. What is left of the main part (or of the
body, where no main part is marked) is returned as blocks of text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.llm.names import unused
from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

#: An element on at least this share of a host's different pages is part of its template,
SHARE = 0.5
#: if these are at least so many pages.
MANY_PAGES = 10

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("button canvas dialog footer head iframe menu nav noscript object script search select style svg template textarea title video audio aside".split())
NO_TEXT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
NO_TEXT_CLASSES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices notification alert popup modal"
    " newsletter subscribe subscription signup login menu nav navbar navigation breadcrumb breadcrumbs footer sidebar widget related recommended share"
    " sharing social comment comments disqus replies respond pagination pager toolbar".split()
)
#: Words that stand beside those in compounds such as comment-list or share-buttons.
BESIDE = frozenset(
    "area article bar block body bottom box btn button buttons container count desktop fixed floating footer form forms global group header heading icon icons"
    " inner item items left link links list main media message mobile outer page panel post posts primary right secondary section site slot sticky text title"
    " top unit wrap wrapper".split()
)
#: A form that holds one of these, as server frameworks write them, encloses the page and is no form of it.
PAGE_PARTS = frozenset("article footer h1 header main nav".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Inside the main part these are deleted with what is around them, not alone: many articles share a heading, a label or an ingredient.
PARTS = HEADINGS | frozenset("caption dd dt figcaption legend li summary tbody td tfoot th thead tr".split())
#: The search for an element that a new one ends goes no further up than these.
STOPS = BLOCKS | {"td", "th", "option"}
#: These end an open paragraph, list item or cell of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(100_000)
def _no_text(name: str) -> bool:
    """Whether a class or id names a part without text: market-share does not, share-buttons does."""
    words = [w.lower() for w in re.findall(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+", name)]
    if words[-1:] == ["content"]:  # related-content, but not content-sidebar, which holds the content too
        words.pop()
    words = set(words)
    return not words.isdisjoint(NO_TEXT_CLASSES) and words <= NO_TEXT_CLASSES | BESIDE


class _Element:
    """An open or closed element, with the nearest elements above it (or itself) that later steps ask for."""

    __slots__ = ("tag", "parent", "depth", "dropped", "main", "sure", "digest", "key", "id", "block", "heading", "named", "form", "cut")

    def __init__(self, tag: str, parent: _Element | None, attributes: dict[str, str | None]):
        self.tag, self.parent, self.key = tag, parent, None
        role = attributes.get("role") or ""
        inside = parent is not None and parent.main
        self.sure = tag == "main" or role == "main" or (parent is not None and parent.sure)
        self.main = inside or tag == "article" or self.sure
        self.depth = 0 if parent is None else parent.depth + 1
        whole = tag in ("html", "body", "article", "main")
        own = attributes.get("id") or ""
        by_id = not whole and tag not in HEADINGS and _no_text(own)
        named = not whole and any(map(_no_text, (attributes.get("class") or "").split())) or by_id and tag not in BLOCKS
        # The id of a block counts when the block ends, unless it was made from a title in it.
        self.id = own if by_id else None
        top = tag == "header" and not inside
        self.dropped = (parent is not None and parent.dropped) or tag in NO_TEXT or top or role in NO_TEXT_ROLES or named or "hidden" in attributes
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)
        for slot, own in (("block", tag in STOPS), ("heading", tag in HEADINGS), ("named", self.id), ("form", tag == "form")):
            setattr(self, slot, self if own else getattr(parent, slot, None))


class Page(HTMLParser):
    """Blocks of text of one page, each with the elements it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.all: list[_Element] = []  # parents before their children
        self.tags: Counter[str] = Counter()  # of the open elements
        self.page_forms: set[_Element] = set()
        self.counted: list[_Element] = []
        self.rest = hashlib.blake2b(digest_size=8)  # all that stands in no element
        self.blocks: list[tuple[str, _Element | None]] = []
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self._close_to(0)
        self._end_block()  # text outside any element

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            element = self.open[-1] if self.open else None
            self.blocks.append((text, element))
            element = element and element.heading
            element = element and element.named
            while element is not None and not element.id:
                element = element.parent and element.parent.named
            if element is not None and re.findall(r"[^\W_]+", text.lower()) == re.findall(r"[^\W_]+", element.id.lower()):
                element.id = None

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open[-1]
            if element.tag in BLOCKS:
                self._end_block()
            self.open.pop()
            self.tags[element.tag] -= 1
            element.dropped = element.dropped or bool(element.id)
            if element.dropped:
                continue
            # The last bit tells elements of the main part.
            element.key = int.from_bytes(element.digest.digest(), "big", signed=True) & ~1 | element.main
            (self.open[-1].digest if self.open else self.rest).update(element.digest.digest())
            if element.tag in BLOCKS and not (element.main and element.tag in PARTS):
                self.counted.append(element)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes = {"p"} if tag in BLOCKS else set()
        closes |= CLOSES.get(tag, set())
        above = self.open[-1].block if self.open else None
        if above is not None and above.tag in closes:
            self._close_to(above.depth)
        if tag in BLOCKS:
            self._end_block()
        if tag == "br" or tag in ("td", "th"):
            self.parts.append(" ")
        if tag not in VOID:
            element = _Element(tag, self.open[-1] if self.open else None, dict(attrs))
            form = element.form
            while (tag in PAGE_PARTS or element.sure) and form is not None and form not in self.page_forms:
                self.page_forms.add(form)
                form = form.parent and form.parent.form
            self.open.append(element)
            self.all.append(element)
            self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            while self.open[-1].tag != tag:
                self._close_to(len(self.open) - 1)
            self._close_to(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].dropped):
            (self.open[-1].digest if self.open else self.rest).update(data.encode("utf-8", "replace"))
            self.parts.append(data)

    def keys(self) -> list[list[int]]:
        """Hashes of the elements outside and inside the main part, each once; these begin with 0 and 1, which stand for the part itself."""
        keys = {e.key for e in self.counted}
        outside = {k for k in keys if not k & 1} | {int.from_bytes(self.rest.digest(), "big", signed=True) & ~1}
        inside = {k for k in keys if k & 1}
        return [[0, *sorted(outside)], *([[1, *sorted(inside)]] if inside else [])]

    def text(self, template: set[int]) -> str:
        """The blocks left without the template, those of the main part if the page has one.

        An article is the main part if it has at least half of this text; with
        less it is a teaser beside it.
        """
        for e in self.all:
            form = e.tag == "form" and e not in self.page_forms
            e.cut = e.dropped or form or e.key in template or (e.parent is not None and e.parent.cut)
        blocks = [(text, e) for text, e in self.blocks if e is None or not e.cut]
        main = [text for text, e in blocks if e is not None and e.main]
        sure = any(e is not None and e.sure for _, e in blocks)
        if sure or 2 * sum(map(len, main)) >= sum(len(text) for text, _ in blocks):
            return "\n\n".join(main)
        return "\n\n".join(text for text, _ in blocks)


def with_main_text(pages: DataFrame, many: int = MANY_PAGES, share: float = SHARE) -> DataFrame:
    """Add the main ``text`` of every page (columns url and html); empty where there is none.

    An element is deleted where at least ``many`` pages of the host and this
    ``share`` of them have it. A null page is empty; pages without a valid url
    count as one host. Equal pages of a host count once, and so do equal main
    parts, so a copied article is not taken for a template. A column already
    named ``text`` is replaced.
    """
    spark, columns = pages.sparkSession, pages.columns
    own_host, own_template = unused(pages, "host", "template")
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))

    @F.arrow_udf("array<array<long>>")
    def keys(pages: pa.Array) -> pa.Array:
        return pa.array([Page(p.as_py() or "").keys() for p in pages], pa.list_(pa.list_(pa.int64())))

    @F.arrow_udf("string")
    def text(pages: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([Page(p.as_py() or "").text(set(t.as_py() or ())) for p, t in zip(pages, template, strict=True)], pa.string())

    keyed = pages.withColumn(own_host, host)
    different = keyed.select(F.col(own_host).alias("_host"), F.explode(keys("html")).alias("parts")).distinct()
    counts = different.select("_host", F.explode("parts").alias("part")).groupBy("_host", "part").count().where(F.col("count") >= many)
    counts = write_and_read(spark, counts, job_dir(spark, "page-parts"))
    inside = F.col("part").bitwiseAND(1).alias("inside")
    sizes = counts.where("part in (0, 1)").select("_host", inside, F.col("count").alias("size"))
    often = counts.where("part not in (0, 1)").select("_host", inside, "part", "count").join(sizes, ["_host", "inside"])
    # A page has few elements, so few can be on a large share of a host's pages: the list is short for hosts of any size.
    template = often.where(F.col("count") >= F.col("size") * share).groupBy("_host").agg(F.collect_list("part").alias("_template"))
    template = write_and_read(spark, template, job_dir(spark, "templates"))
    joined = keyed.join(template.withColumnsRenamed({"_host": own_host, "_template": own_template}), own_host, "left")
    return joined.withColumn("text", text("html", own_template)).select(*columns, *(["text"] if "text" not in columns else []))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page under ``root``."""
    found = with_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
