"""Main text of web pages by a style tree of each site.

The pages of a host are merged into one tree of presentation styles: a branch is an
element with its class and id below its ancestors, and every page that has the branch
adds there what it says and how it is laid out.  A branch that differs from page to page
carries information; one that shows the same few contents in the same few layouts
everywhere (a notice, a teaser, a menu) does not.  Its importance is the entropy of its
contents or of its layouts, whichever is higher, relative to the most it could be.

Paragraphs, headings and list items are judged with the branch around them, so a heading
that all articles of a site share stays with the text below it.

Branches that HTML itself marks as something else than content (menus, page headers
and footers, sidebars, forms, scripts, comments, adverts) count as unimportant on any
site.  The tree decides about all others; in an article it takes a lower importance to remove a branch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

MIN_PAGES = 8
MIN_IMPORTANCE = 0.6
MIN_IN_ARTICLE = 0.3
_ASIDE_TAGS = frozenset(
    "head title script style noscript template iframe object svg canvas nav footer aside form button select textarea input dialog menu".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
_MAIN_TAGS = frozenset(("article", "main"))
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe "
    "comment-list comments-area cookie-banner cookie-consent cookie-notice main-navigation related-posts site-footer site-header widget-area comment-thread promo-box".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADINGS | frozenset("address blockquote caption dd dt figcaption hr legend li p pre tbody td tfoot th thead tr".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_PARAGRAPH = _BLOCK_TAGS - {"html", "body"}
_ROWS = 256
BLOCKS = "blocks array<struct<branches: array<bigint>, style: string, role: int, text: string>>"


def _branch(parent: int, style: str) -> int:
    return int.from_bytes(blake2b(f"{parent}>{style}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class _Blocks(HTMLParser):
    """Text blocks of a page in order, each with the branches around it that can be removed, its style and its role.

    The role is 2 for a heading in an article, 1 for other text there and 0 outside.  An article itself is never removed.

    Branches beside the content have a negative role while they are open, and their text is not collected: -1 if that is final,
    -2 if only a class name says so, which an article inside overrules.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[dict] = []
        self.open: list[tuple[str, str, int, tuple[int, ...]]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                _, _, role, branches = self.open[-1] if self.open else ("", "", 0, ())
                tag, style = next(((e[0], e[1]) for e in reversed(self.open) if e[0] in _BLOCK_TAGS), ("", ""))
                self.blocks.append({"branches": branches, "style": style, "role": 2 if role and tag in _HEADINGS else role, "text": text})
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in _HEAD_TAGS:
            self.open.pop()  # its end tag may be left out
        if tag in _ENDS_PARAGRAPH:
            self.flush()
            self._close("p", within=_BLOCK_TAGS - {"p"})
        if tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
            self._close(tag, within=frozenset(("ul", "ol", "table", "dl", "select")))
        if tag in _VOID_TAGS:
            if tag == "br":
                self.text.append(" ")
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        style = f"{tag}.{names}" if names else tag
        role, branches = self.open[-1][2:] if self.open else (0, ())
        if tag in _MAIN_TAGS and role != -1:
            role, branches = 1, ()
        elif tag in _ASIDE_TAGS or tag == "header" and role == 0:
            role = -1
        elif role >= 0 and tag not in ("html", "body") and not _ASIDE_NAMES.isdisjoint(names.split()):
            role = -1 if role else -2
        elif tag in _BLOCK_TAGS - {"html", "body"} and (tag not in _TEXT_TAGS or names and role == 0):
            branches = (*branches, _branch(branches[-1] if branches else role, style))
        self.open.append((tag, style, role, branches))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _ASIDE_TAGS and self.open and self.open[-1][0] == tag:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.flush()
        self._close(tag, within=frozenset() if tag in _BLOCK_TAGS else _BLOCK_TAGS)

    def _close(self, tag: str, within: frozenset[str]) -> None:
        """Ends the innermost open ``tag``, unless one of ``within`` stands inside it; ends without a start are ignored."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][2] >= 0:
            self.text.append(data)


def page_blocks(html: str | None) -> list[dict]:
    """The blocks of one page.  A page that breaks off keeps all text before the break."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def _host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("branches", pa.list_(pa.int64())), ("style", pa.string()), ("role", pa.int32()), ("text", pa.string())]))
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(at, _ROWS)
            hosts = pa.array([_host(u) for u in batch.column("url").to_pylist()], pa.string())
            blocks = pa.array([page_blocks(h) for h in batch.column("html").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), hosts, blocks], names=["page_id", "url", "host", "blocks"])


def unimportant_branches(blocks: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """One row per host with the branches to remove.  A branch on fewer than ``min_pages`` pages is never judged.

    The contents of a branch on one page are taken together, as are the styles of its blocks, and pages of equal blocks count
    once.  With m pages and shares p of the distinct values, an entropy is the sum of -p log p over log m: 1 if all pages
    differ, 0 if all agree.  A branch in an article that holds headings alone stays.
    """
    block = blocks.select("page_id", "host", F.xxhash64("blocks").alias("page"), F.explode("blocks").alias("b"))
    inside = block.select("page_id", "host", "page", F.explode("b.branches").alias("branch"), "b.style", "b.role", "b.text")
    branch = ["host", "branch", "in_article"]

    def together(column: str) -> Column:
        return F.sum(F.xxhash64(column).cast("decimal(38,0)"))

    per_page = inside.groupBy("host", "branch", (F.col("role") > 0).alias("in_article"), "page_id", "page").agg(
        F.array(together("text"), together("style")).alias("seen"), F.max(F.col("role") < 2).alias("has_text")
    )
    values = per_page.drop("page_id").distinct().select(*branch, "has_text", F.posexplode("seen").alias("kind", "value"))
    counts = values.groupBy(*branch, "kind", "value").agg(F.count("*").alias("n"), F.max("has_text").alias("has_text"))
    kinds = counts.groupBy(*branch, "kind").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("inner"), F.max("has_text").alias("has_text"))
    entropy = 1 - F.col("inner") / F.col("pages") / F.log("pages")
    judged = kinds.where(F.col("pages") >= max(min_pages, 2)).groupBy(*branch).agg(F.max(entropy).alias("importance"), F.max("has_text").alias("has_text"))
    least = F.when(F.col("in_article"), min(MIN_IN_ARTICLE, min_importance)).otherwise(min_importance)
    poor = judged.where((F.col("importance") < least) & (F.col("has_text") | ~F.col("in_article")))
    return poor.groupBy("host").agg(F.collect_set("branch").alias("removed"))


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """page_id, url, text and n_chars of each page (page_id, url, html; other columns are ignored).

    Character references are decoded, white space inside a block becomes one blank, and blocks are joined by line ends.  A null
    or empty page has an empty text.  Pages whose address names no host are taken as one site.  Repeated rows each give a row,
    and an empty table gives none.
    """
    ids = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(pages.select("page_id", "url", "html").mapInArrow(_parsed, f"page_id {ids}, url string, host string, {BLOCKS}"), "page-blocks")
    removed = stored(unimportant_branches(parsed, min_pages, min_importance), "site-styles")
    joined = parsed.join(removed, "host", "left")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap("removed", b["branches"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
