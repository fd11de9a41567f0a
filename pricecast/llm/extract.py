"""The main text of web pages, found by composite text density.

Every element's density is its number of characters per tag, weighted down as
more of the characters lie in links. The element whose children have the largest
sum of densities is densest; the lowest density on the path from it to the body
is the page's threshold. Of all elements that reach the threshold, the one with
the largest sum holds the main text. If it lies in an article or main element,
that element is taken whole. On other pages, the parts around the densest one
belong to the article too, such as its title, a lead or further sections. Parts
below the threshold are left out if at least half of their text is links, or if
they close the page without a heading or a sentence, as a date or a name does.
Tags that only format text inside a block do not count as elements.

Menus, headers, footers, sidebars, notices, adverts, forms, comments of readers
and everything that is not text are left out before densities are compared. They
are known by their element or by a word of their class, id or role. Such a word
may also describe the layout around the article, as in ``has-sidebar``, and a form
may hold the whole page. So a form or an element with such a word is kept if most
of the page's unlinked text is its own, that is, not in a further one inside it;
all around it is kept too. Two things never count as the article, however long
they are: comments in an article or after other text, and what stands beside the
page's article and main elements. An id that repeats the heading below it, as in
``comments-on-the-treaty``, names a topic and marks nothing.

Defined results: a null or empty page has an empty text. Unclosed elements end
where their parents do, and a paragraph ends where the next block starts. Pages
are read whole, in time that grows with their length, however deep they nest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "aside button canvas dialog footer head header iframe map menu nav noscript object script select style svg template textarea title".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
#: Words in a class, id or role that mark an element as not part of the article.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo related replies search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar".split())
#: Those of them that mark what follows an article and can be longer than it.
AFTERWORDS = frozenset("comment comments disqus related replies".split())
#: Last words of headings over lists of other pages, as in "Related articles".
LISTS = frozenset("articles content links news posts reading stories topics".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: So many unlinked characters before an element with an afterword are the text that it follows.
LEAD_CHARS = 200
#: Elements that a new one of the same group closes.
SIBLINGS = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}
_SPACE = re.compile(r"\s+")
_SENTENCE_END = re.compile(r"[.!?…。！？]")
_NO_LETTERS = re.compile(r"[^a-z]+")


class _Element:
    __slots__ = ("name", "parent", "parts", "dropped", "marks", "topic", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: _Element | None, dropped: bool):
        self.name, self.parent, self.dropped = name, parent, dropped
        self.marks: set[str] = set()
        self.topic: list[str] = []
        self.parts: list[str | _Element] = []


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body = _Element("body", None, False)
        self.open = [self.body]
        self.depths: dict[str, list[int]] = {}  # where elements of each name are open

    def _innermost(self, names: Iterable[str]) -> int:
        return max((self.depths[x][-1] for x in names if self.depths.get(x)), default=0)

    def _close(self, names: Iterable[str], within: Iterable[str] = ()) -> None:
        """End the innermost open element of these names, unless one of ``within`` is open inside it."""
        depth = self._innermost(names)
        if depth > self._innermost(within):
            while len(self.open) > depth:
                self.depths[self.open.pop().name].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close(("p",), ("table", "td", "th", "button", "object"))
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], ("ul", "ol", "dl", "table", "select"))
        parent = self.open[-1]
        inner = _Element(tag, parent, tag in DROPPED)
        parent.parts.append(inner)
        if tag in VOID:
            inner.dropped = False
            return
        words = {name: [x for x in _NO_LETTERS.split(value.lower()) if x] for name, value in attrs if value and name in ("class", "id", "role")}
        inner.marks = BOILERPLATE.intersection(sum(words.values(), [])) | ({tag} if tag == "form" else set())
        if inner.marks and BOILERPLATE.isdisjoint(words.get("class", []) + words.get("role", [])):
            inner.topic = words.get("id", [])
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(inner)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,))

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _names_topic(at: _Element) -> bool:
    """Whether the id of a marked element only repeats the heading that it starts with."""
    if len(at.topic) < 2 or at.topic[-1] in BOILERPLATE | LISTS:
        return False
    first = next((x for x in at.parts if isinstance(x, _Element) or x.strip()), None)
    return isinstance(first, _Element) and first.name in HEADINGS and [x for x in _NO_LETTERS.split(_text(first).lower()) if x] == at.topic


def _drop_boilerplate(body: _Element) -> None:
    """Drop all marked elements but the one that most of the unlinked text belongs to, and those around it."""
    own, after, marked, articles, seen = {body: 0}, set(), [], set(), 0
    stack: list[tuple[str | _Element, _Element, _Element | None, bool, bool]] = [(body, body, None, False, False)]
    while stack:
        at, owner, article, inside, linked = stack.pop()
        if isinstance(at, str):
            if not linked and (size := len(at.strip())):
                own[owner] += size
                seen += size
                if article and owner not in after:
                    articles.add(article)
        elif not at.dropped:
            if at.marks and not _names_topic(at):
                follows = seen >= LEAD_CHARS or inside
                if owner in after or follows and at.name not in ("article", "main") and not at.marks.isdisjoint(AFTERWORDS):
                    after.add(at)
                marked.append(at)
                own[at], owner = 0, at
            article = at if at.name in ("article", "main") else article
            inside = inside or at.name == "article"
            stack += [(x, owner, article, inside, linked or at.name == "a") for x in reversed(at.parts)]
    rivals = {x: n for x, n in own.items() if x not in after}
    most = max(rivals, key=rivals.get)
    around = set(_path(most))
    above = set()
    for at in articles:
        while at and at not in above:
            above.add(at)
            at = at.parent
    beside = articles and around.isdisjoint(articles) and most not in above
    kept = around if 2 * rivals[most] > sum(rivals.values()) and not beside else set()
    for at in marked:
        at.dropped = at not in kept


def _in_order(top: _Element) -> list[_Element]:
    """All kept elements, parents before their children."""
    found, stack = [], [top]
    while stack:
        found.append(at := stack.pop())
        stack += [x for x in reversed(at.parts) if isinstance(x, _Element) and not x.dropped]
    return found


def _weigh(elements: list[_Element]) -> None:
    for at in reversed(elements):
        inner = [x for x in at.parts if isinstance(x, _Element) and not x.dropped]
        own = sum(len(x.strip()) for x in at.parts if isinstance(x, str))
        at.chars = own + sum(x.chars for x in inner)
        at.tags = sum(x.tags + (x.name in BLOCKS or x.name == "a") for x in inner)
        link = at.name == "a"
        at.link_chars = at.chars if link else sum(x.link_chars for x in inner)
        at.link_tags = sum(x.link_tags for x in inner) + link
    body = elements[0]
    body_share = body.link_chars / max(body.chars, 1)
    for at in reversed(elements):
        if not at.chars:
            at.density = at.total = 0.0
            continue
        plain = max(at.chars - at.link_chars, 1)
        base = math.log(at.chars * at.link_chars / plain + body_share * at.chars + math.e)
        spread = at.chars / max(at.link_chars, 1) * max(at.tags, 1) / max(at.link_tags, 1)
        at.density = at.chars / max(at.tags, 1) * math.log1p(spread) / math.log1p(base)
        own = sum(len(x.strip()) for x in at.parts if isinstance(x, str))
        inner = [x for x in at.parts if isinstance(x, _Element) and not x.dropped]
        at.total = own + sum(x.density if x.name in BLOCKS else x.total for x in inner)


def _path(at: _Element | None) -> list[_Element]:
    """The element and all around it, up to the body."""
    found = []
    while at:
        found.append(at)
        at = at.parent
    return found


def _text(top: _Element) -> str:
    blocks, run, stack = [], [], [top]
    while stack:
        at = stack.pop()
        if at is None:
            blocks.append("".join(run))
            run = []
        elif isinstance(at, str):
            run.append(at)
        elif at.name == "br":
            run.append(" ")
        elif not at.dropped:
            edge = [None] if at.name in BLOCKS else []
            stack += [*edge, *reversed(at.parts), *edge]
    blocks.append("".join(run))
    return "\n".join(x for x in (_SPACE.sub(" ", b).strip() for b in blocks) if x)


def _says_something(top: _Element) -> bool:
    return any(x.name in HEADINGS for x in _in_order(top)) or bool(_SENTENCE_END.search(_text(top)))


def main_text(html: str) -> str:
    """The article of a page: one line per block, white space in blocks as single spaces."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_boilerplate(tree.body)
    elements = _in_order(tree.body)
    _weigh(elements)
    nodes = [x for x in elements if x.name in BLOCKS or not x.parent]
    at = max(nodes, key=lambda x: x.total)
    threshold = min(x.density for x in _path(at))
    at = max((x for x in nodes if x.density >= threshold), key=lambda x: x.total)
    path = _path(at)
    for article in reversed(path):
        if article.name in ("article", "main"):
            return _text(article)
    for outer, inner in zip(path[1:], path):
        closing = False
        for x in outer.parts:
            if x is inner:
                closing = True
            elif isinstance(x, _Element) and not x.dropped and x.chars and x.density < threshold:
                x.dropped = 2 * x.link_chars >= x.chars or closing and not _says_something(x)
    return _text(tree.body)


def extract_main_text(pages: DataFrame, page_id="page_id", html="html") -> DataFrame:
    """One row per page: ``page_id, text``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py() or "") for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in range(len(batch.columns)) if k != 1], texts], [*kept, "text"])

    kept = [page_id, *[c for c in pages.columns if c not in (page_id, html, "text")]]
    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    return pages.select(page_id, F.col(html).cast("string"), *kept[1:]).mapInArrow(scan, f"{fields}, text string")
