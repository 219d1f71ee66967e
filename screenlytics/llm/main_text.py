"""The main text of web pages, by a minimum cut.

A page is cut into text blocks. Each block has a cost for calling it content and one for
calling it boilerplate, from its mark-up and words; neighbouring blocks, and blocks of the
same element, cost something to tell apart. The cheapest labelling of the page is a minimum
cut between the two labels, found by a maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>")
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

# Elements whose content is no text of the page.
UNSEEN = frozenset("script style template noscript title textarea iframe svg math object canvas audio video select datalist".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody tfoot thead tr ul".split()
)
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": BLOCKS - {"body", "html", "head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option", "optgroup"},
}
# These hold text themselves. Only a name that says nothing else makes one boilerplate.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
PAGE_PARTS = frozenset("nav footer aside menu dialog button search".split())
PAGE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
# Words of class names and ids. Like forms, these may also stand around the main text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments commentlist consent cookie cookies copyright "
    "discussion disqus donate feedback footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice notification "
    "outbrain overlay pager pagination paywall popup privacy promo promoted promotion rail recommended recommendations related replies respond reviews share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription taboola teaser toolbar topbar tracking widget widgets".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text".split())

# Costs. A part of the page that its mark-up names outweighs everything around it, unless the page has no text without it.
NAMED, IN_ARTICLE, IN_CONTENT, LINKS, UNMARKED, MOST_WORDS = 400, 60, 25, 40, 10, 40
NEXT_BLOCK, SAME_ELEMENT = 6, 8

# Elements nested deeper are read as part of this depth, as browsers do.
DEEPEST = 512


class Element:
    __slots__ = ("tag", "boilerplate", "named", "content", "last_block", "mark")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag = tag
        self.boilerplate = parent is not None and parent.boilerplate
        self.content = parent.content if parent else 0
        self.last_block = -1
        self.named = tag == "form"
        self.mark = parent.mark if parent else -1  # the nearest named element around its text
        if tag in PAGE_PARTS or (tag == "header" and self.content < IN_ARTICLE):
            self.boilerplate = True
        elif tag in ("article", "main"):
            self.content = IN_ARTICLE
        if attributes and tag not in ("html", "body"):
            self.read(attributes)

    def read(self, attributes: str) -> None:
        for m in ATTRIBUTE.finditer(attributes):
            name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
            if name == "role":
                self.boilerplate |= value in PAGE_ROLES
                self.named |= value == "form"
                if value in ("main", "article"):
                    self.content = IN_ARTICLE
            elif name in ("class", "id"):
                names = value.split()
                is_post = self.tag == "article" or "post" in names or "hentry" in names
                for one in names:
                    words = set(re.split(r"[^a-z]+", one)) - {""}
                    if is_post and one.startswith(("category-", "tag-")):
                        continue  # it tells of the subject
                    if words & {"has", "with", "no", "without"}:
                        continue  # it tells of another element
                    if words <= BOILERPLATE_NAMES if self.tag in TEXT_BLOCKS else words & BOILERPLATE_NAMES:
                        self.named = True
                    elif words & CONTENT_NAMES:
                        self.content = max(self.content, IN_CONTENT)
            elif name == "style":
                self.boilerplate |= bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value))
            elif name == "hidden" or (name == "aria-hidden" and value == "true"):
                self.boilerplate = True


class Page:
    """Reads a page's blocks: texts, the costs of both labels, and the edges between blocks."""

    def __init__(self, source: str):
        self.texts: list[str] = []
        self.content_gain: list[int] = []  # cost of boilerplate less cost of content
        self.edges: list[tuple[int, int, int]] = []
        self.marks: list[tuple[int, str]] = []  # named elements: the one around each, and its tag
        self.marked: list[tuple[int, bool]] = []  # for each block, the named element around it, and whether it is in an article
        self.parts: list[str] = []
        self.linked = 0
        self.open = [Element("", "", None)]
        self.read(source)

    def read(self, source: str) -> None:
        at, end = 0, len(source)
        while at < end:
            mark = source.find("<", at)
            if mark < 0:
                mark = end
            if mark > at:
                self.text(source[at:mark])
            if mark == end:
                break
            following = source[mark + 1 : mark + 2]
            if source.startswith("<!--", mark):
                stop = source.find("-->", mark + 4)
                at = end if stop < 0 else stop + 3
            elif following in ("!", "?"):
                stop = source.find(">", mark)
                at = end if stop < 0 else stop + 1
            elif tag := TAG.match(source, mark):
                at = self.element(tag, source)
            elif following.isalpha() or following == "/" and source[mark + 2 : mark + 3].isalpha():
                break  # the page ends inside a tag
            else:
                self.text("<")
                at = mark + 1
        self.block()
        self.weigh_marks()

    def text(self, raw: str) -> None:
        self.parts.append(raw)
        if any(e.tag == "a" for e in self.open[-4:]):
            self.linked += len(raw)

    def element(self, tag: re.Match, source: str) -> int:
        name, at = tag[2].lower(), tag.end()
        if name in BLOCKS:
            self.block()
        elif name in ("br", "td", "th"):
            self.parts.append(" ")
        if tag[1]:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == name:
                    del self.open[i:]
                    break
        elif name in ("svg", "math") and tag[3].endswith("/"):
            pass  # only these can be closed at once
        elif name in UNSEEN:
            stop = re.compile(f"</{re.escape(name)}[^a-zA-Z]", re.I).search(source, at)
            if not stop:
                return len(source)
            at = source.find(">", stop.end() - 1) + 1 or len(source)
        elif name not in EMPTY:
            for i in range(len(self.open) - 1, 0, -1):
                if name in ENDED_BY.get(self.open[i].tag, ()):
                    del self.open[i:]
                    break
                if self.open[i].tag in BLOCKS:
                    break
            if len(self.open) < DEEPEST:
                self.open.append(Element(name, tag[3], self.open[-1]))
                if self.open[-1].named:
                    self.marks.append((self.open[-1].mark, name))
                    self.open[-1].mark = len(self.marks) - 1
        return at

    def block(self) -> None:
        """End the current block, if it has text."""
        text = " ".join(html.unescape("".join(self.parts)).split()) if self.parts else ""
        linked, self.linked, self.parts = self.linked, 0, []
        if not text:
            return
        inside = next(e for e in reversed(self.open) if e.tag in BLOCKS or not e.tag)
        gain = inside.content - UNMARKED + min(text.count(" ") + 1, MOST_WORDS) - LINKS * (2 * linked > len(text))
        if inside.boilerplate:
            gain = -NAMED
        now = len(self.texts)
        if now:
            self.edges.append((now - 1, now, NEXT_BLOCK))
        # Siblings stand in the same element below the one that holds the text itself.
        around = self.open[max(0, self.open.index(inside) - 1)]
        if around.last_block >= 0:
            self.edges.append((around.last_block, now, SAME_ELEMENT))
        around.last_block = now
        self.texts.append(text)
        self.content_gain.append(gain)
        self.marked.append((inside.mark, inside.content >= IN_ARTICLE))

    def weigh_marks(self) -> None:
        """Count named elements as boilerplate, but for those around the main text.

        These are the ones around the heaviest part of a page that has little text or no article elsewhere.
        """
        weights, articles = [0] * (len(self.marks) + 1), [False] * (len(self.marks) + 1)  # the last is for text outside of all
        for gain, (mark, in_article) in zip(self.content_gain, self.marked):
            if gain > 0:
                weights[mark] += gain
                articles[mark] |= in_article
        heaviest = max(range(len(self.marks)), key=lambda m: (articles[m], weights[m]), default=-1)
        around = {-1}
        if weights[heaviest] > weights[-1] and (weights[-1] < IN_ARTICLE or articles[heaviest] > articles[-1]):
            if self.marks[heaviest][1] == "article":
                around |= {m for m, mark in enumerate(self.marks) if mark == self.marks[heaviest]}
            while heaviest >= 0:
                around.add(heaviest)
                heaviest = self.marks[heaviest][0]
        self.content_gain = [gain if mark in around else -NAMED for gain, (mark, _) in zip(self.content_gain, self.marked)]


def content_side(gains: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """For each block, whether the minimum cut leaves it on the content side.

    A gain is the capacity from the source (content) if positive, else to the sink. A
    maximum flow sends each gain over the edges to the nearest losses it can still reach. What a block reaches without
    finding one is closed: no flow can leave it any more. Blocks that can't reach an unmet loss afterwards are content.
    """
    left = list(gains)
    room: list[dict[int, int]] = [{} for _ in gains]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    closed: set[int] = set()
    for source in range(len(gains)):
        while left[source] > 0 and source not in closed:
            came_from, queue, loss = {source: source}, deque([source]), None
            while queue and loss is None:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 0 and b not in came_from and b not in closed:
                        came_from[b] = a
                        queue.append(b)
                        if left[b] < 0:
                            loss = b
                            break
            if loss is None:
                closed.update(came_from)
                break
            path = [loss]
            while path[-1] != source:
                path.append(came_from[path[-1]])
            flow = min(left[source], -left[loss], *(room[a][b] for b, a in zip(path, path[1:])))
            left[source] -= flow
            left[loss] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    reaching = {i for i, x in enumerate(left) if x < 0}
    queue = deque(reaching)
    while queue:
        b = queue.popleft()
        for a in room[b]:
            if a not in reaching and room[a][b] > 0:
                reaching.add(a)
                queue.append(a)
    return [i not in reaching for i in range(len(gains))]


def page_text(source: str | None) -> str:
    """The main text of one page: its content blocks in order, an empty line between them."""
    page = Page(source or "")
    kept = content_side(page.content_gain, page.edges)
    return "\n\n".join(text for text, keep in zip(page.texts, kept) if keep)


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html), with its length.

    The whole page is read. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments of readers are left out. White space inside a block becomes one
    space. A null or empty page, or one without content, has the empty text; repeated rows
    each have their own result, and other columns are ignored.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(source) for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return columns.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
