"""Main text of web pages with a style tree per site.

The pages of a host share their layout. Their DOMs are merged into one style
tree whose nodes are paths of elements with their classes. A branch that holds
the same content on page after page has a low entropy and is furniture; content
differs. Branches of low importance are removed from every page of the host,
except where one holds most of a page's text. Copies of a page count once.

Elements that say what they are (navigation, footers, forms, advertising,
comments) go by their tag, class, id or role. A name counts as a whole only
("sidebar", not "has-sidebar"), and not on an element around an article or most
of the page's text, nor does "header" inside an article. Where a page has an
``article`` or ``main`` element, only its blocks count, and the style tree judges
them like all others.

Defined results: a null or empty page has the text ""; unclosed elements end
with their parent; a page without a host is a site of its own kind.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.operators.joins import sized_broadcast
from shelfledger.sources.tables import materialize, scratch_folder

#: Different pages of a host with a branch from which its entropy says anything.
MIN_PAGES = 10
#: Entropy of a branch's contents, as a share of the largest possible, below which it is removed.
MIN_IMPORTANCE = 0.3
#: Hosts whose removed branches are broadcast.
BROADCAST_HOSTS = 200_000

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_UNREAD = frozenset("script style noscript template title textarea svg iframe object".split())
_FURNITURE = frozenset("head nav footer aside form button select menu dialog".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
_ENDS_PARAGRAPH = frozenset("p div ul ol dl table section article aside header footer h1 h2 h3 h4 h5 h6 pre blockquote form nav main hr figure".split())
_SAME_ENDS = {"li": "ul ol", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr", "th": "tr", "option": "select"}
_HEADER = r"header|masthead"
_FURNITURE_NAME = (
    r"(?:(?:site|page|main|top|bottom|global|primary|secondary)[_-])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|"
    r"popup|modal|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|footer|contentinfo|sidebar|complementary|widgets?|related|"
    r"share|sharing|social|comments?|respond|disqus\w*|login|signup|search|pagination|pager|toolbar|alert{more})"
    r"(?:[_-](?:area|banner|bar|box|buttons?|container|form|icons?|links?|list|menu|notice|posts|section|wrapper|\d+))*"
)
#: Names of furniture, outside and inside an article.
_NAMES = {inside: re.compile(rf"(?<!\S)(?:{_FURNITURE_NAME.replace('{more}', '' if inside else '|' + _HEADER)})(?!\S)", re.I) for inside in (False, True)}

_ENDINGS = r"(?:[_-](?:area|banner|bar|box|container|form|link|list|section|text|thread|wrapper|\d+))*(?!\S)"
#: Names of reader comments, which are left out however long they are.
_COMMENTS = re.compile(rf"(?<!\S)(?:comments?|respond|disqus\w*){_ENDINGS}", re.I)
#: Names of adverts within a line.
_ADVERTS = re.compile(rf"(?<!\S)(?:ads?|advert\w*|sponsor\w*|promo\w*){_ENDINGS}", re.I)


def _named(attributes: str) -> list[tuple[str, str]]:
    """Classes, id and role of an element."""
    return [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMED.finditer(attributes)]


def blocks(page: str | None) -> Iterator[tuple[str, bool, str]]:
    """Each block of text that isn't furniture: style path, whether it is in an
    article, and the text."""
    page = page or ""
    # tag, path, furniture, in an article, open elements with a furniture name
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    pieces: list[str] = []
    found_blocks: list[tuple[str, bool, str, tuple[int, ...]]] = []
    held: list[int] = []  # characters in each element with a furniture name
    around_article: set[int] = set()
    at = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, path, _, article, named = stack[-1]
            found_blocks.append((path, article, text, named))
            for element in named:
                held[element] += len(text)

    def closed(tag: str, limits: str = "") -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == tag:
                del stack[depth:]
                return
            if stack[depth][0] in limits.split():
                return

    while at < len(page):
        found = _TAG.search(page, at)
        if not stack[-1][2]:
            pieces.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        if tag in _INLINE:
            _, path, furniture, article, named = stack[-1]
            within = stack[-1][0] == tag  # inline elements are only kept track of within an advert
            if ends and within:
                stack.pop()
            elif not ends and (within or any(_ADVERTS.search(value) for _, value in _named(found[3]))):
                stack.append((tag, path, True, article, named))
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        flush()
        if ends:
            closed(tag)
            continue
        if tag in _UNREAD:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in _VOID:
            continue
        if tag in _ENDS_PARAGRAPH:
            closed("p", "td th li blockquote article section div")
        if tag in _SAME_ENDS:
            closed(tag, _SAME_ENDS[tag])
        names = _named(found[3])
        _, path, furniture, article, named = stack[-1]
        furniture = furniture or tag in _FURNITURE or (tag == "header" and not article) or bool(_HIDDEN.search(found[3]))
        furniture = furniture or (tag not in ("html", "body", "article", "main") and any(_COMMENTS.search(value) for _, value in names))
        if tag in ("article", "main"):
            around_article.update(named)
        elif tag not in ("html", "body") and any(_NAMES[article].search(value) for _, value in names):
            named = (*named, len(held))
            held.append(0)
        style = ".".join([tag, *(value for name, value in names if name == "class")])
        stack.append((tag, f"{path}/{style}", furniture, article or tag in ("article", "main"), named))
    flush()
    total = sum(len(text) for _, _, text, _ in found_blocks)
    for path, article, text, named in found_blocks:
        if all(element in around_article or 2 * held[element] > total for element in named):
            yield path, article, text


def main_text(page: str | None, removed: frozenset[str] = frozenset()) -> str:
    """The article's blocks, or where the page marks none, all blocks, less those in a removed branch."""
    found = list(blocks(page))
    found = [block for block in found if block[1]] or found
    sizes: Counter[str] = Counter()
    for path, _, text in found:
        sizes[path] += len(text)
    most = {path for path, size in sizes.items() if 2 * size > sizes.total()}
    return "\n\n".join(text for path, _, text in found if path not in removed or path in most)


def _digest(texts: Iterable[str]) -> str:
    return hashlib.blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=16).hexdigest()


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the branches' contents: ``host, page, path, content``.

    ``page`` is a digest of all the page's text, which copies share."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            contents: dict[str, list[str]] = {}
            found = list(blocks(page.as_py()))
            digest = _digest(text for _, _, text in found)
            for path, _, text in found:
                contents.setdefault(path, []).append(text)
            rows += [{"host": host, "page": digest, "path": path, "content": _digest(texts)} for path, texts in contents.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, pa.string()) for n in ("host", "page", "path", "content")]))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """Branches to remove per host, from the merged style tree: ``host, removed``."""
    contents = pages.mapInArrow(_branches, "host string, page string, path string, content string")
    contents = contents.select("host", "page", "path", F.xxhash64("content").alias("content")).distinct()
    seen = contents.groupBy("host", "path", "content").count()
    nodes = seen.groupBy("host", "path").agg(
        F.sum("count").alias("n_pages"), F.sum(F.col("count") * F.log(F.col("count"))).alias("repeats")
    )
    entropy = F.log("n_pages") - F.col("repeats") / F.col("n_pages")
    low = nodes.filter(F.col("n_pages") >= MIN_PAGES).filter(entropy < MIN_IMPORTANCE * F.log("n_pages"))
    return low.groupBy("host").agg(F.collect_list("path").alias("removed"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed = batch.column("removed").to_pylist()
        texts = [main_text(page.as_py(), frozenset(paths or ())) for page, paths in zip(batch.column("html"), removed, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``)."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    low = materialize(unimportant_branches(pages.select("host", "html")), scratch_folder(pages.sparkSession, "site-styles"))
    joined = pages.join(sized_broadcast(low, BROADCAST_HOSTS), "host", "left").select("page_id", "url", "html", "removed")
    return joined.mapInArrow(_extract, "page_id long, url string, text string")
