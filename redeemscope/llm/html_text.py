"""Main text of web pages, with the site's template removed.

What recurs across most pages of one host is template, not article. Each page's
container elements (``div``, ``ul``, ``nav``, ``footer``, ...) are hashed by the
markup in them, Spark counts on how many different pages of the host each hash
occurs, and the recurring subtrees are deleted, unless they lie in an ``article``
or hold most of a page's text. The words of menus, adverts and footers change from
page to page, so they are left out of the hash. Those of paragraphs and headings
count: a subtree with an article's text is template only if all pages show the same
text. Repeated neighbours, such as the items of a menu, count once.

Elements whose tag or class names them as furniture (menus, adverts, forms,
comments, ...) go as well, for sites of which only one page is known.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.llm.url_filter import url_host
from redeemscope.session import job_dir
from redeemscope.sources.tables import read_table

#: A subtree on several different pages of a host, and on at least this share of
#: them, is template.
TEMPLATE_SHARE = 0.5
#: Stands for the whole page among the subtrees, to count a host's pages.
WHOLE_PAGE = 0

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S
)
CONTAINERS = frozenset(
    "aside details dialog div fieldset figure footer form header menu nav ol section table ul".split()
)
#: Elements that end the text block before them and after them.
BLOCKS = CONTAINERS | frozenset(
    "address article blockquote body caption center dd dl dt figcaption h1 h2 h3 h4 h5 h6 head hr html "
    "legend li main p pre summary tbody tfoot thead tr".split()
)
#: Elements whose words tell subtrees apart.
PROSE = frozenset("blockquote dd figcaption h1 h2 h3 h4 h5 h6 p pre td th".split())
CELLS = frozenset(("br", "td", "th"))
#: Blocks that a new block of the named kinds closes, as their end tag is optional.
CLOSED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",)}
RAW = frozenset("iframe math noscript object script select style svg template textarea title".split())
FURNITURE_TAGS = frozenset("aside button dialog footer form head menu nav".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login menu modal nav navbar navigation newsletter notice notification pagination popup "
    "promo recommended related respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _names(attributes: str) -> list[str]:
    """Lower-case class names, id and role of an element."""
    if "=" not in attributes:
        return []
    return [name for found in NAMED.finditer(attributes) for name in (found[1] or found[2] or found[3] or "").lower().split()]


def _is_furniture(tag: str, attributes: str, names: list[str], in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    if re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes):
        return True
    for name in names:
        # Part of a name is enough for a container; an article or a paragraph may be about
        # "share-prices".
        parts = re.split("[-_]+", name) if tag in CONTAINERS else [name]
        if not {"has", "with", "no"} & set(parts) and {parts[0], parts[-1]} & FURNITURE_NAMES:
            return True
    return False


class _Element:
    """An open element: what its hash is made of, and where it belongs."""

    __slots__ = ("tag", "dropped", "in_article", "prose", "container", "parts")

    def __init__(self, tag: str, dropped: bool, in_article: bool, prose: bool, container: int, parts: list):
        self.tag, self.dropped, self.in_article, self.prose = tag, dropped, in_article, prose
        self.container, self.parts = container, parts

    def add(self, part) -> None:
        """Add a tag, text or child's hash, unless it repeats the one before."""
        if self.parts[-1] != part:
            self.parts.append(part)


class Page:
    """Text blocks of one page and the containers around them.

    The work grows with the length of the page, however deep its elements nest."""

    def __init__(self, source: str):
        #: Text, innermost container (or -1) and whether it lies in an article.
        self.blocks: list[tuple[str, int, bool]] = []
        #: Of each container, its hash and the container around it (or -1).
        self.hashes: list[int] = []
        self.parents: list[int] = []
        stack = [_Element("", False, False, False, -1, [""])]
        opened: Counter[str] = Counter()
        words: list[str] = []
        at = 0

        def end_block() -> None:
            text = " ".join("".join(words).split())
            words.clear()
            if text and not stack[-1].dropped:
                self.blocks.append((text, stack[-1].container, stack[-1].in_article))

        def close() -> None:
            element = stack.pop()
            opened[element.tag] -= 1
            held = "\0".join(map(str, element.parts)).encode("utf-8", "replace")
            found = int.from_bytes(blake2b(held, digest_size=8).digest(), "big", signed=True)
            stack[-1].add(found)
            if element.tag in CONTAINERS:
                self.hashes[element.container] = found

        while True:
            found = MARKUP.search(source, at)
            text = source[at : found.start() if found else len(source)]
            if text:
                text = entities.unescape(text) if "&" in text else text
                words.append(text)
                if stack[-1].prose and text.strip():
                    stack[-1].add(" ".join(text.split()))
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag in RAW:
                if not found[1] and not found[3].endswith("/"):
                    end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(source, at)
                    at = end.end() if end else len(source)
                continue
            if tag in CELLS:
                words.append(" ")
                stack[-1].add(tag)
                continue
            if found[1]:
                if tag in BLOCKS:
                    end_block()
                if opened[tag]:
                    last = next(element for element in reversed(stack) if element.tag == tag)
                    if last.dropped:
                        end_block()
                    while stack[-1] is not last:
                        close()
                    close()
                continue
            names = _names(found[3])
            drops = _is_furniture(tag, found[3], names, stack[-1].in_article)
            if tag not in BLOCKS and not drops:
                stack[-1].add(tag)
                continue
            end_block()
            if stack[-1].tag == "p" and tag in BLOCKS or tag in CLOSED_BY_NEXT.get(stack[-1].tag, ()):
                close()
            if tag == "hr" or found[3].endswith("/"):
                continue
            parent = stack[-1]
            container = parent.container
            if tag in CONTAINERS:
                container = len(self.hashes)
                self.hashes.append(0)
                self.parents.append(parent.container)
            opened[tag] += 1
            # Numbers in names, such as an article's id, differ from page to page.
            parts = [" ".join([tag, *sorted(name.rstrip("0123456789") for name in names)])]
            stack.append(_Element(
                tag, parent.dropped or drops, parent.in_article or tag == "article", parent.prose or tag in PROSE, container, parts
            ))
        end_block()
        while len(stack) > 1:
            close()

    def text(self, template: set[int]) -> str:
        """All blocks outside the template; those of an article are never in it."""
        # The outermost recurring subtree around each container decides on it.
        outermost: list[int | None] = []
        for subtree, parent in zip(self.hashes, self.parents, strict=True):
            above = outermost[parent] if parent >= 0 else None
            outermost.append(above if above is not None else subtree if subtree in template else None)
        recurring = [None if in_article or inside < 0 else outermost[inside] for _, inside, in_article in self.blocks]
        held = Counter()
        for (text, _, _), subtree in zip(self.blocks, recurring, strict=True):
            held[subtree] += len(text)
        most = held.total() / 2
        return "\n".join(
            text
            for (text, _, _), subtree in zip(self.blocks, recurring, strict=True)
            if subtree is None or held[subtree] > most
        )


def page_subtrees(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """One row per page and container, and one per page for the whole of it: ``page``,
    ``host``, ``subtree`` and ``content`` (a hash of the page's text, equal for
    copies of a page)."""

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for page, host, source in zip(frame["page"].tolist(), frame["host"], frame["html"], strict=True):
                parsed = Page(source or "")
                content = blake2b(parsed.text(set()).encode("utf-8", "replace"), digest_size=8).digest()
                rows += [
                    (page, host, subtree, int.from_bytes(content, "big", signed=True))
                    for subtree in dict.fromkeys([WHOLE_PAGE, *parsed.hashes])
                ]
            yield pd.DataFrame(rows, columns=["page", "host", "subtree", "content"])

    kind = pages.schema[key].dataType.simpleString()
    source = pages.where(F.col(key).isNotNull()).select(
        F.col(key).alias("page"), url_host(F.col(url)).alias("host"), F.col(html).alias("html")
    )
    return source.mapInPandas(hashes, f"page {kind}, host string, subtree long, content long")


def extract_text(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
    template_share: float = TEMPLATE_SHARE,
) -> DataFrame:
    """Return ``key``, ``url``, ``text`` and ``n_chars`` of every page.

    White space inside a block becomes one space and blocks are joined by line
    feeds. Null, empty and text-free pages give an empty text. Copies of a page
    count once towards the template, repeated rows are kept, a page without a
    URL belongs to the host without a name, and one without a key keeps its
    recurring subtrees. Broken markup is read as far as it goes.
    """
    folder = job_dir(pages.sparkSession, "page-subtrees")
    page_subtrees(pages, key, url, html).write.parquet(f"{folder}/subtrees")
    subtrees = pages.sparkSession.read.parquet(f"{folder}/subtrees")
    counts = subtrees.select("host", "subtree", "content").distinct().groupBy("host", "subtree").count()
    whole = F.col("subtree") == WHOLE_PAGE
    hosts = counts.where(whole).select("host", F.col("count").alias("pages"))
    template = (
        counts.where(~whole & (F.col("count") > 1)).join(hosts, "host")
        .where(F.col("count") >= template_share * F.col("pages")).select("host", "subtree")
    )
    # From storage its size is known: a site's menu is on all its pages, and a small side
    # can be sent to them.
    template.write.parquet(f"{folder}/template")
    template = pages.sparkSession.read.parquet(f"{folder}/template")
    found = (
        subtrees.join(template, ["host", "subtree"], "left_semi")
        .groupBy(F.col("page")).agg(F.collect_set("subtree").alias("template"))
    )
    source = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.col(html).alias("html"))

    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for source, template in zip(frame["html"], frame["template"], strict=True):
                text = Page(source or "").text(set() if template is None else set(template))
                rows.append((text, len(text)))
            out = pd.DataFrame(rows, columns=["text", "n_chars"])
            yield pd.concat([frame[["page", "url"]].reset_index(drop=True), out], axis=1)

    kind = pages.schema[key].dataType.simpleString()
    return source.join(found, "page", "left").mapInPandas(
        texts, f"page {kind}, url string, text string, n_chars long"
    ).withColumnRenamed("page", key)


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_table(spark, base, "pages"))
