"""Main text of web pages by composite text density.

A page is read into a tree. Parts that state their purpose in their tag, role, class or id (menus, forms, adverts, comments and
the like) are pruned, unless they wrap the article: layout elements are often named after the sidebar or comments that they also hold. Within the article, a name that only has
such a word in it counts if the element is mostly links or very short.
Each remaining element's density is its characters per tag, lowered by the share of characters in links. An
element's score is the sum of its children's densities, so the parent of many dense paragraphs wins over any single one. From the
winner, the choice climbs towards the body while the parent is denser than the whole page, and stops at an
``article`` or ``main`` element.

Blocks of the chosen subtree are joined by an empty line. Character references are decoded, white space within a block becomes
one space, and nothing else is dropped. Null, empty and tagless input is one block of text, or none.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
}
PRUNED = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select", "style",
    "svg", "template", "textarea",
}
#: Share of the text that an element holds if it wraps the article.
WRAPPED = 0.8
ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "navigation", "search"}
#: Words in a class or id that mark what is not the article.
LABELS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|"
    r"respond|sidebar|aside|widget|related|recommended|share|sharing|social|breadcrumbs?|menu|nav|navbar|navigation|masthead|footer|pagination|"
    r"site-header|page-header|topbar)(?![a-z])")
#: Those of readers' comments, which have as much text as an article.
REPLIES = re.compile(r"(?<![a-z])(comments?|disqus|replies|respond)(?![a-z])")
#: Characters that a block with a doubtful name must have to count as text, unless it is a paragraph or a heading.
TEXT_LENGTH = 80
#: Tags that an opening tag closes, as their closing tags are optional; the search stops at the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "caption", "tbody", "thead", "tfoot", "tr", "td", "th"}


class Element:
    __slots__ = ("tag", "parent", "parts", "pruned", "wrapper", "doubtful", "chars", "linked", "tags")

    def __init__(self, tag: str, parent: Element | None, pruned: bool = False):
        self.tag, self.parent, self.pruned = tag, parent, pruned
        self.wrapper = False  # pruned for a reason that doesn't hold if it wraps the article
        self.doubtful = False  # part of the article by its place, but not by a part of its name
        self.parts: list[Element | str] = []
        self.chars = self.linked = self.tags = 0

    def density(self) -> float:
        """Characters per tag; the more of them stand in links, the less each counts."""
        free = self.chars - self.linked
        return free / (self.tags + 1) * math.log2(2 + free / (self.linked + 1)) if free > 0 else 0.0


class Reader(HTMLParser):
    """Builds the tree. Unclosed and stray tags are taken as browsers take them, as far as text is concerned."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.order = [self.root]

    def close_up_to(self, tags: set[str], bounds: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in bounds:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.at is not self.root and self.at.tag != "html":
            self.close_up_to({"head"}, set())
        if tag in ENDS_PARAGRAPH:
            self.close_up_to({"p"}, {"div", "article", "section", "main", "td", "li", "blockquote", "body"})
        if tag in CLOSES:
            self.close_up_to(*CLOSES[tag])
        found = dict(attrs)
        labels = f"{found.get('class') or ''} {found.get('id') or ''}".lower()
        named = tag not in ("article", "main", "body", "html") and LABELS.search(labels) is not None
        # Within the article a word may also belong to its subject, such as share-price or related-work.
        doubtful = named and not REPLIES.search(labels) and not any(map(LABELS.fullmatch, labels.split())) and self.inside({"article", "main"})
        pruned = (tag in PRUNED or found.get("role") in ROLES or "hidden" in found or named and not doubtful
                  or tag == "header" and not self.inside({"article", "main"}))
        node = Element(tag, self.at, pruned)
        node.doubtful = doubtful and not pruned
        node.wrapper = pruned and (tag not in PRUNED or tag == "form") and "hidden" not in found
        self.at.parts.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside SVG a slash at the end of a tag means nothing

    def inside(self, tags: set[str]) -> bool:
        node = self.at
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent and node.tag == tag:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def keep_wrappers(order: list[Element]) -> None:
    """Undo the pruning of elements that wrap the article; what is pruned inside them stays so."""
    held, dropped = {}, set()
    for node in order:  # parents come before their children
        if node.pruned and not node.wrapper or node.parent in dropped:
            dropped.add(node)
    for node in reversed(order):
        own = 0 if node in dropped or node.tag == "a" else sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
        held[node] = own + (0 if node.tag == "a" else sum(held[x] for x in node.parts if isinstance(x, Element)))

    def wrapped(node: Element) -> bool:
        while node and not node.pruned:
            node = node.parent
        return node is not None

    # The main element, or else an article outside of pruned parts, or else the longest one.
    tops = [x for x in order if x.tag in ("main", "article") and held[x] and x not in dropped]
    top = max(tops, key=lambda x: (x.tag == "main", not wrapped(x), held[x]), default=order[0])
    above = top.parent
    while above:
        above.pruned = above.pruned and not above.wrapper
        above = above.parent
    inside = {top}
    for node in order:
        if node.parent in inside:
            inside.add(node)
            if node.wrapper and held[node] >= WRAPPED * held[top] > 0:
                node.pruned = False


def settle_doubtful(order: list[Element]) -> None:
    """Prune elements with a doubtful name that are mostly links or hold little text."""
    chars, linked = dict.fromkeys(order, 0), dict.fromkeys(order, 0)
    for node in reversed(order):
        chars[node] += sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
        if node.tag == "a":
            linked[node] = chars[node]
        if node.doubtful:
            short = chars[node] < TEXT_LENGTH and node.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "span", "li", "td")
            node.pruned = short or 2 * linked[node] >= chars[node]
        if node.parent:
            chars[node.parent] += chars[node]
            linked[node.parent] += linked[node]


def main_text(html: str | None) -> str:
    """The article of a page, or an empty text."""
    reader = Reader()
    reader.feed(html or "")
    reader.close()
    whole = reader.root
    if any(node.doubtful for node in reader.order):
        settle_doubtful(reader.order)
    if any(node.wrapper for node in reader.order):
        keep_wrappers(reader.order)
    for node in reader.order:  # parents come before their children
        node.pruned = node.pruned or node.parent is not None and node.parent.pruned
    for node in reversed(reader.order):
        if not node.pruned:
            node.chars += sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
            if node.tag == "a":
                node.linked = node.chars
            if node.parent:
                node.parent.chars += node.chars
                node.parent.linked += node.linked
                node.parent.tags += node.tags + 1
    best, most = whole, -1.0
    for node in reader.order:
        # Text that stands in an element itself counts like a child.
        own = sum(len(x) for x in node.parts if isinstance(x, str))
        total = 0.0 if node.pruned else sum((x.density() for x in node.parts if isinstance(x, Element) and not x.pruned), float(own))
        if total > most:
            best, most = node, total
    while best.tag not in ("article", "main", "body") and best.parent and best.parent.density() > whole.density():
        best = best.parent
    return "\n\n".join(blocks(best))


def blocks(top: Element) -> list[str]:
    """Texts of the blocks below an element, in page order."""
    found, line, stack = [], [], [iter([top])]
    opened: list[Element] = []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if opened and opened.pop().tag in BLOCKS:
                end_block()
        elif isinstance(part, str):
            line.append(part)
        elif not part.pruned:
            if part.tag in BLOCKS:
                end_block()
            elif part.tag == "br":
                line.append(" ")
            opened.append(part)
            stack.append(iter(part.parts))
    end_block()
    return found


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text_col``, which is replaced if it exists."""

    @F.pandas_udf("string")
    def extracted(html):
        return html.map(main_text)

    return pages.withColumn(text_col, extracted(F.coalesce(F.col(html_col), F.lit(""))))


def html_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each of ``pages``."""
    found = with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
