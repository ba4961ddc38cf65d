"""Extracts the main text of web pages by the template that pages of one host share.

Pages of a host are filled into the same template. Its elements show in how often they occur:

* Every element has an occurrence vector, its number on each page of the host. Elements with
  equal vectors form an equivalence class. A class is valid if its elements stand once on nearly
  every page that has them; a few exceptions, such as a page with two articles, are tolerated.
* The classes of the whole page and of its article are the template; the other valid classes on
  at least half of all pages nest in it as optional fragments. Elements that repeat or are rare belong to the slot around them.
* A host may have several layouts, each with an article of its own; a page takes the first one
  that it has. Where no element is marked as an article, it is the smallest one that still holds
  most of the text that differs from page to page.
* The slot of the article is extracted. Within it, slots and fragments are left out that hold
  mostly links or the same text on every page, and so is whatever its name marks as a menu,
  notice, advert, form or comment.

Only elements are template tokens, never words: copies of an article within a host would make
its words look like a part of the template. Vectors are compared by 64-bit hashes that tasks
sum up by element before anything is shuffled, so a host with very many pages is no hot group.

Pages without a URL count as one host. A null or empty page has an empty text. Pages whose
template has no article, and pages that lack it, give all text that isn't left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_columns, saved

#: Pages that must show a slot or fragment before its links or constant text count against it.
SUPPORT = 10
#: Times that an element may stand on the pages that have it, on average.
ONCE = 1.1
#: Share of a host's varying text that its article must hold.
MOST = 0.7
#: Rows that a task sums up before it hands them on.
HELD = 200_000

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]++|=)*+)>|<[!?/][^>]*>""", re.DOTALL
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "noscript", "iframe")}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that a new one of the given kind ends, besides a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements and names (parts of class, id and role) that hold no main text.
LEFT_OUT = set("head nav footer aside form button select dialog menu svg object canvas template".split())
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices nav "
    "navbar navigation menu sidebar breadcrumb breadcrumbs masthead footer comment comments disqus share sharing social related "
    "recommended newsletter subscribe signup login popup modal pagination pager toolbar".split()
)


class Element:
    """An open element: its path and that of the element around it as hashes, and the text found
    in it so far."""

    __slots__ = ("around", "chars", "inside", "key", "kind", "links", "skip", "tag", "text")

    def __init__(self, tag: str, key: int, kind: int, skip: bool, inside: bool, around: int = 0) -> None:
        self.tag, self.key, self.kind, self.skip, self.inside, self.around = tag, key, kind, skip, inside, around
        self.chars = self.links = self.text = 0


class Page:
    """Reads a page into ``blocks`` of text, each with whether it is inside the main element,
    and ``elements``. ``main`` and ``dropped`` are paths that its template has."""

    def __init__(self, source: str, main: int | None = None, dropped: frozenset[int] = frozenset()) -> None:
        self.main, self.dropped = main, dropped
        self.blocks: list[tuple[str, bool]] = []
        self.elements: list[Element] = []
        self.stack = [Element("", 0, 0, False, False)]
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.links, self.in_link, at = 0, False, 0
        while tag := TAG.search(source, at):
            self.add(source[at : tag.start()])
            at = tag.end()
            if tag[2]:
                name = tag[2].lower()
                if name in RAW and not tag[1]:
                    end = RAW[name].search(source, at)
                    at = end.start() if end else len(source)
                else:
                    self.read_tag(name, bool(tag[1]), tag[3])
        self.add(source[at:])
        self.end_block()
        while self.stack:
            self.close()

    def add(self, text: str) -> None:
        if text and not self.stack[-1].skip:
            self.parts.append(html.unescape(text))
            self.links += len(text) * self.in_link

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                inner = self.stack[-1]
                self.blocks.append((text, inner.inside))
                inner.chars += len(text)
                inner.links += min(self.links, len(text))
                inner.text ^= xxhash.xxh64_intdigest(text, len(self.blocks))
            self.parts, self.links = [], 0

    def read_tag(self, name: str, ends: bool, attributes: str) -> None:
        if name in INLINE:
            if name == "a":
                self.in_link = not ends
            elif name == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if ends:
            if self.open[name]:
                self.in_link = False
                while self.stack[-1].tag != name:
                    self.close()
                self.close()
        elif name not in VOID:
            ended = ENDS.get(name, set())
            while self.stack[-1].tag == "p" or self.stack[-1].tag in ended:
                self.close()
            self.open_element(name, attributes)

    def open_element(self, name: str, attributes: str) -> None:
        around = self.stack[-1]
        named = " ".join("".join(n) for n in NAMES.findall(attributes)).lower() if attributes else ""
        kind = 3 if name == "article" or "articlebody" in named else 2 if name == "main" else 1 if name in HEADINGS else 0
        key = xxhash.xxh64_intdigest(f"{name} {re.sub(r'[0-9]+', '', named)}", around.key) >> 1
        skip = around.skip or name in LEFT_OUT or key in self.dropped or (name == "header" and not around.inside and not self.open["article"])
        if named and not skip and name not in ("html", "body", "main", "article"):
            words = (w for n in named.split() if not n.startswith(("has-", "with-", "no-")) for w in re.split(r"[-_]+", n))
            skip = not LEFT_OUT_NAMES.isdisjoint(words)
        if key == self.main:
            skip = False
        self.open[name] += 1
        self.stack.append(Element(name, key, kind, skip, around.inside or key == self.main, around.key))

    def close(self) -> None:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        self.elements.append(element)
        if self.stack:
            around = self.stack[-1]
            around.chars += element.chars
            around.links += element.links
            around.text ^= element.text


def main_text(source: str | None, mains: Sequence[int], dropped: frozenset[int]) -> str:
    """The blocks of a page's main text, with an empty line between them: what stands in the
    first element of ``mains`` that the page has, or everything if it has none."""
    for main in [*mains, None]:
        page = Page(source or "", main, dropped)
        if main is None or any(e.key == main for e in page.elements):
            break
    return "\n\n".join(text for text, inside in page.blocks if inside or main is None)


COUNTS = "host string, element long, around long, kind int, pages long, total long, vector long, chars long, links long, least long, most long"


def count_elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each host and element: pages with it, its number on them, a hash of its occurrence
    vector, the text and link text in it, and the least and greatest hash of that text."""
    sums: dict[tuple[str, int], list[int]] = {}

    def rows() -> pd.DataFrame:
        return pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=[c.split()[0] for c in COUNTS.split(", ")])

    for batch in batches:
        for host, source in zip(batch["host"], batch["html"], strict=True):
            held, name = Page(source or "").elements, xxhash.xxh64_intdigest(source or "")
            times = Counter(e.key for e in held)
            for e in held:
                n, text = times.pop(e.key, 0), e.text >> 1
                s = sums.setdefault((host, e.key), [e.around, e.kind, 0, 0, 0, 0, 0, text, text])
                if n:
                    s[2:5] = s[2] + 1, s[3] + n, s[4] ^ (xxhash.xxh64_intdigest(str(n), name) >> 1)
                s[5:] = s[5] + e.chars, s[6] + e.links, min(s[7], text), max(s[8], text)
            if len(sums) > HELD:
                yield rows()
                sums.clear()
    yield rows()


def unmarked_articles(counts: DataFrame, valid: DataFrame) -> DataFrame:
    """Per host, the smallest element that holds most of the text that differs between pages."""
    varying = counts.where("varies").select("host", F.col("element").alias("around"))
    # Constant text is counted where it begins, below an element that varies.
    constant = counts.where("not varies and element != 0").join(varying, ["host", "around"]).groupBy("host").agg(F.sum("chars").alias("constant"))
    total = counts.where("element = 0 and varies").select("host", F.col("chars").alias("all_chars")).join(constant, "host", "left")
    large = valid.where("varies and 2 * links < chars and 2 * pages >= all_pages").join(total, "host")
    large = large.where(F.col("chars") >= MOST * (F.col("all_chars") - F.coalesce("constant", F.lit(0))))
    return large.groupBy("host").agg(F.min_by(F.struct("element", "varies", "vector"), F.struct("chars", "element")).alias("unmarked"))


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host (pages has host and html): host, mains (the elements of its
    articles, the most usual one first) and dropped (slots and fragments without main text)."""
    counts = pages.mapInPandas(count_elements, COUNTS).groupBy("host", "element").agg(
        F.max("kind").alias("kind"),
        F.max("around").alias("around"),
        *(F.sum(c).alias(c) for c in ("pages", "total", "chars", "links")),
        F.bit_xor("vector").alias("vector"),
        (F.min("least") < F.max("most")).alias("varies"),
    )
    counts = saved(counts, "page-elements")
    whole = counts.where("element = 0").select("host", F.col("pages").alias("all_pages"), F.col("varies").alias("page_varies"))
    valid = counts.join(whole, "host").where((F.col("element") != 0) & (F.col("total") <= ONCE * F.col("pages")))
    # A host has as many of these as layouts.
    marked = F.collect_list(F.struct("kind", "pages", "chars", "element", "varies", "vector"))
    marked = valid.where("kind >= 2").groupBy("host").agg(F.reverse(F.array_sort(marked)).alias("marked"))
    main = whole.select("host").join(marked, "host", "left").join(unmarked_articles(counts, valid), "host", "left").select(
        "host",
        F.coalesce(F.transform("marked", lambda m: m["element"]), F.array("unmarked.element")).alias("mains"),
        F.coalesce(F.get("marked", F.lit(0)).dropFields("kind", "pages", "chars"), "unmarked").alias("main"),
    )

    # The page's and the article's class bound slots of their own; others are judged as a whole.
    slot = F.when((F.col("pages") == F.col("all_pages")) | (F.col("vector") == F.col("main.vector")), F.col("element"))
    outer = F.max_by(F.struct("element", "kind", "chars", "links", "varies"), F.struct("chars", "element")).alias("outer")
    varies = F.coalesce("main.varies", "page_varies").alias("main_varies")
    shown = valid.where((F.col("pages") >= SUPPORT) & (2 * F.col("pages") >= F.col("all_pages"))).join(main, "host", "left")
    judged = shown.groupBy("host", varies, "pages", "vector", slot.alias("slot")).agg(outer).select("host", "main_varies", "outer.*")
    idle = ((F.col("kind") == 0) & (2 * F.col("links") > F.col("chars"))) | (~F.col("varies") & F.col("main_varies"))
    dropped = judged.where(idle & (F.col("chars") > 0)).groupBy("host").agg(F.collect_set("element").alias("dropped"))
    return main.select("host", F.array_compact("mains").alias("mains")).join(dropped, "host", "left")


def host(url: Column | str) -> Column:
    """The host of a URL in lower case, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract(pages: DataFrame) -> DataFrame:
    """All rows and columns of ``pages`` (url, html and others) with their main text as
    ``text``, which replaces a column of that name."""

    @F.pandas_udf("string")
    def texts(source: pd.Series, mains: pd.Series, dropped: pd.Series) -> pd.Series:
        columns = zip(source, mains, dropped, strict=True)
        return pd.Series([main_text(s, () if m is None else m.tolist(), frozenset() if d is None else frozenset(d)) for s, m, d in columns], dtype="object")

    shared = saved(templates(pages.select(host("url").alias("host"), "html")), "page-templates")
    rows = pages.select(F.struct("*").alias("row"), host("url").alias("host")).join(shared, "host", "left")
    found = rows.select("row", texts("row.html", "mains", "dropped").alias("found"))
    return found.select(*(F.col("row")[c].alias(c) for c in pages.columns if c != "text"), F.col("found").alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars."""
    pages = read_columns(spark, tables, "pages", page_id="long", url="string", html="string")
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
