"""Extracts the main text of web pages with a style tree per site.

Pages of one host share a template.  Their DOMs are merged into one tree of
style nodes (tag and class paths), and the importance of each node is the
entropy of what stands there: content that is the same on most pages, in the
same presentation, is unimportant.  Such branches are removed from every page,
also inside an article, which only adds to the importance of what it holds.
Elements whose tag or role makes them menus, headers, footers or notices are
removed too, and so are forms, unless one wraps the page's article or, on pages
without an article, most of the text.  A class name or id that says so only
lowers the importance of a branch, and says nothing about one that holds the
page's article or most of its text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pathweave.session import cut_lineage

#: Elements that never hold main text.
NOISE_TAGS = frozenset("aside audio button canvas datalist dialog footer head header iframe input label menu nav noframes noscript object select style script svg template textarea title video".split())
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Words in class names and ids that hint at page furniture.
NOISE_NAMES = frozenset(
    """ad ads adbox adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    commentlist consent cookie cookies copyright discussion disqus footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices notification outbrain pager pagination popup promo promoted promotion related
    reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription taboola
    toolbar topbar""".split()
)
#: Words that content carries as often; they only tip the scales for branches that repeat across a site.
LAYOUT_NAMES = frozenset(["header", "widget"])
LAYOUT_WEIGHT = 0.6
#: Importance of branches that a site's pages say nothing about, in shares of the least that is kept.
UNKNOWN = 2.0
#: Stands for a form among the words that hint at page furniture.
FORM = "<form>"
MAIN_TAGS = frozenset(["article", "main"])
#: What standing in an article multiplies the importance of a branch by.
MAIN_WEIGHT = 1.2
#: Inline elements do not end a block of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img link meta param source track".split())
#: An element that closes an open one of the same kind before it.
CLOSES_ITSELF = frozenset("dd dt li option p td th tr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Branch:
    """An element of a page: its style path, the element around it and what its markup multiplies its importance by.

    ``path`` is a digest of its tag and classes and of the path around it,
    ``names`` are the words in its class and id that hint at furniture,
    ``size`` is the length of its text.
    """

    path: int
    name: str = ""
    parent: Branch | None = None
    weight: float = 1.0
    main: bool = False
    names: frozenset[str] = frozenset()
    size: int = 0

    def outward(self) -> Iterator[Branch]:
        """The branch and those around it, without the page itself."""
        branch = self
        while branch.parent is not None:
            yield branch
            branch = branch.parent


#: A block of text in its innermost branch; an empty text is the start of the branch.
Block = tuple[Branch, str]


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), signed=True)


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)} if text.strip(" /") else {}


def _is_noise(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    if tag in NOISE_TAGS and not (tag == "header" and in_main):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if attributes.get("role", "").lower() in NOISE_ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(re.search(r"display\s*:\s*none", attributes.get("style", ""), re.IGNORECASE))


def _hints(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Words in the class and id of an element that hint at furniture, and ``FORM`` for forms."""
    form = frozenset([FORM]) if tag == "form" or attributes.get("role", "").lower() == "form" else frozenset()
    if not attributes or tag in MAIN_TAGS or tag in ("html", "body"):
        return form
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return form | frozenset(name.lower() for name in _NAME.findall(names)) & (NOISE_NAMES | LAYOUT_NAMES)


def _weigh_names(blocks: list[Block]) -> None:
    """Lowers the weight of forms and of branches whose names hint at furniture.

    Names do not count for a branch with the page's article, the longest one,
    or most of its text, nor do words whose branches together hold most of it.
    Where there is an article, a form counts by whether it holds that.
    """
    # Elements start before those inside them, so sizes add up from the end.
    for branch, text in reversed(blocks):
        if text:
            branch.size += len(text)
        elif branch.parent is not None:
            branch.parent.size += branch.size
    branches = [branch for branch, text in blocks if not text and branch.size]
    named = [b for b in branches if b.names]
    if not named:
        return
    total = sum(len(text) for _, text in blocks)
    article = max((b for b in branches if b.main), key=lambda b: b.size, default=None)
    exempt = set(article.outward()) if article else set()
    exempt.update(b for b in named if 2 * b.size > total and not (article and FORM in b.names))
    # All words that hold for a branch, its own and those around it.
    holding: dict[Branch | None, frozenset[str]] = {None: frozenset()}
    marked: dict[str, int] = {}
    for branch, text in blocks:
        if branch not in holding:
            around = holding.get(branch.parent, frozenset())
            holding[branch] = around | branch.names if branch.names and branch not in exempt else around
        for name in holding[branch] if text else ():
            marked[name] = marked.get(name, 0) + len(text)
    for branch in named:
        names = {name for name in branch.names if name == FORM or 2 * marked.get(name, 0) <= total}
        if branch not in exempt and names:
            branch.weight *= LAYOUT_WEIGHT if names <= LAYOUT_NAMES else 0


def _stands_out(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    return _is_noise(tag, attributes, in_main) or bool(_hints(tag, attributes) & NOISE_NAMES)


def page_blocks(page: str) -> list[Block]:
    """The innermost branch and the text of every block outside page furniture, and the start of every branch, in order.

    Broken markup is read leniently: an end tag closes what is open inside its
    element, and end tags without a start are skipped.
    """
    blocks: list[Block] = []
    # Open elements: tag, branch, whether it or an element around it is furniture, is the main part.
    opened = [("", Branch(0), False, False)]
    depth: Counter[str] = Counter()
    pieces: list[str] = []

    def flush() -> None:
        _, branch, noise, _ = opened[-1]
        if pieces and not noise:
            text = " ".join("".join(pieces).split())
            if text:
                blocks.append((branch, text))
        pieces.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at and not opened[-1][2]:
            pieces.append(html.unescape(page[at : token.start()]))
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                pieces.append(" ")
            continue
        if tag in INLINE_TAGS and not token["end"] and not (token["attributes"] and _stands_out(tag, _attributes(token["attributes"]), opened[-1][3])):
            continue
        if token["end"]:
            if depth[tag]:
                flush()
                while (closed := opened.pop()[0]) != tag:
                    depth[closed] -= 1
                depth[tag] -= 1
            continue
        flush()
        if tag in CLOSES_ITSELF and opened[-1][0] == tag:
            opened.pop()
            depth[tag] -= 1
        _, around, noise, main = opened[-1]
        attributes = _attributes(token["attributes"])
        name = tag + "".join(f".{c}" for c in sorted(attributes.get("class", "").split()))
        article = tag in MAIN_TAGS or attributes.get("role") == "main"
        main = main or article
        noise = noise or _is_noise(tag, attributes, main)
        branch = around
        if not noise:
            branch = Branch(_digest(f"{around.path}>{name}"), name, around, MAIN_WEIGHT if main else 1.0, article, _hints(tag, attributes))
            blocks.append((branch, ""))
        opened.append((tag, branch, noise, main))
        depth[tag] += 1
    if not opened[-1][2]:
        pieces.append(html.unescape(page[at:]))
    flush()
    _weigh_names(blocks)
    return blocks


def _texts(column: pa.Array) -> list[str]:
    return [x or "" for x in column.to_pylist()]


def style_nodes(blocks: list[Block]) -> dict[int, tuple[int, int]]:
    """Digests of the content and of the presentation of every style path with text on a page."""
    inside: dict[Branch, list[tuple[str, str]]] = {}
    nodes: dict[int, list[tuple[int, int]]] = {}
    # From the end, a branch is complete when its start is met.
    for branch, text in reversed(blocks):
        if text:
            inside.setdefault(branch, []).append((text, ""))
        elif parts := inside.pop(branch, None):
            content, shape = (_digest("\n".join(part)) for part in zip(*parts))
            nodes.setdefault(branch.path, []).append((content, shape))
            inside.setdefault(branch.parent, []).append((f"<{branch.name} {content}", f"<{branch.name} {shape}"))
    return {path: found[0] if len(found) == 1 else tuple(_digest(str(x)) for x in zip(*found)) for path, found in nodes.items()}


def _style_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every style node of a page: digests of the whole page's text, of its content and of its presentation."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
            blocks = page_blocks(page)
            whole = _digest("\n".join(text for _, text in blocks if text))
            rows += [(host, path, whole, *digests) for path, digests in style_nodes(blocks).items()]
        columns = [pa.array([r[i] for r in rows], pa.int64() if i else pa.string()) for i in range(5)]
        yield pa.RecordBatch.from_arrays(columns, ["host", "path", "page", "content", "presentation"])


def host_of(url: Column) -> Column:
    """Host name of a URL without ``www.``; null where there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?(?:www\.)?([^/:?#]+)", 1)
    return F.when(host != "", host)


def unimportant_styles(pages: DataFrame, page_html: str = "html", url: str = "url", usual_pages: int = 5, least_importance: float = 0.5, content_weight: float = 0.9) -> DataFrame:
    """``host`` and ``styles``: its style nodes that may be removed, with their importance as a share of ``least_importance``.

    Importance is the entropy of a node's content over the pages that have
    it, as a share of the largest possible, mixed with that of its
    presentation.  The fewer pages have a node, the less they say: as much
    weight as ``usual_pages`` pages goes to its being important.
    Pages with the same text count once, so copies do not make it unimportant.
    """
    nodes = pages.select(host_of(F.col(url)).alias("host"), F.col(page_html).alias("html")).where("host IS NOT NULL")
    nodes = cut_lineage(nodes.mapInArrow(_style_rows, "host string, path long, page long, content long, presentation long").dropDuplicates(["host", "path", "page"]))

    def entropy(feature: str) -> DataFrame:
        counts = nodes.groupBy("host", "path", feature).agg(F.count("*").alias("n"))
        spread = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same")).where("pages > 1")
        return spread.select("host", "path", "pages", (1 - F.col("same") / (F.col("pages") * F.log("pages"))).alias(f"{feature}_entropy"))

    importance = content_weight * F.col("content_entropy") + (1 - content_weight) * F.col("presentation_entropy")
    blended = (F.col("pages") * importance / least_importance + usual_pages * UNKNOWN) / (F.col("pages") + usual_pages)
    both = entropy("content").join(entropy("presentation").drop("pages"), ["host", "path"])
    low = both.select("host", "path", blended.alias("importance")).where(F.col("importance") < 1 / LAYOUT_WEIGHT)
    return low.groupBy("host").agg(F.collect_list(F.struct("path", "importance")).alias("styles"))


def main_text(blocks: list[Block], importance: dict[int, float]) -> str:
    """The blocks outside unimportant branches.

    ``importance`` has the style paths of the site, 1 being the least that is
    kept; paths that it lacks are important.
    """
    kept: dict[Branch, bool] = {}
    for innermost, _ in blocks:
        unknown = []
        around = True
        for branch in innermost.outward():
            if branch in kept:
                around = kept[branch]
                break
            unknown.append(branch)
        for branch in reversed(unknown):
            around = kept[branch] = around and importance.get(branch.path, UNKNOWN) * branch.weight >= 1
    return " ".join(text for branch, text in blocks if text and kept.get(branch, True))


@F.arrow_udf(StringType())
def _extract(page: pa.Array, styles: pa.Array) -> pa.Array:
    return pa.array([main_text(page_blocks(p), {x["path"]: x["importance"] for x in s or ()}) for p, s in zip(_texts(page), styles.to_pylist())], pa.string())


def extract_pages(pages: DataFrame, page_html: str = "html", url: str = "url", **settings) -> DataFrame:
    """All pages with ``page`` (their columns) and ``text``, the main text.

    Null and empty pages have an empty text.  Pages without a host are read
    on their own.  Repeated rows count as pages of their own.
    """
    styles = cut_lineage(unimportant_styles(pages, page_html, url, **settings)).withColumnRenamed("host", "of")
    packed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), F.col(page_html).alias("html"), host_of(F.col(url)).alias("host"))
    joined = packed.join(styles, F.col("host") == F.col("of"), "left")
    return joined.select("page", _extract("html", "styles").alias("text"))
