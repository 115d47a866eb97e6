"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where many of its characters
and tags belong to links.  An element's density sum adds up those of its children.  The element with
the largest sum holds the article; the lowest density on its way up to the body is the threshold
that any other element must reach to count as content.
"""

from __future__ import annotations

import html
import math
import re

from pyspark.sql import DataFrame

from trackscope.llm.frames import map_rows, text_bytes

# A tag ends at the first > outside quoted attribute values.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>|<[!?][^>]*>""", re.S)
TAG_START = re.compile(r"<(?=[a-zA-Z/!?])")
RAW = frozenset("script style noscript template textarea title iframe svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
CONTROLS = frozenset("button select".split())
PAGE_PARTS = frozenset("head nav header footer aside form menu dialog".split())
#: Names, in class, id or role, of what surrounds an article.
AROUND = re.compile(
    r"(?<![^\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disclaimer|disqus|footer|header|menu|modal|nav\w*|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![^\s_-])",
    re.I,
)
#: Parts that may hold more text than the article they stand beside.
OUTGROWING = re.compile(r"(?:ads?|advert\w*|aside|comments?|consent|cookies?|disclaimer|disqus|footer|modal|dialog|related|repl(?:y|ies))\Z", re.I)
#: Names that tell for sure, whatever follows them; ``related-work`` or ``social-history`` may be a section of an article.
CERTAIN = re.compile(r"(?:.*[_-])?(?:ads?|advert\w*|comments?|consent|cookies?|disqus|repl(?:y|ies))\Z", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that end an open paragraph when they start.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
ARTICLE = frozenset(("article", "main"))
ENDS_ALIKE = frozenset("li dt dd tr td th option".split())


class Element:
    """An element with its text pieces and children in page order, and counts of all it holds."""

    __slots__ = ("tag", "parent", "named", "doubtful", "weight", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, names: frozenset[str] = frozenset(), doubtful: bool = False):
        self.tag, self.parent = tag, parent
        #: Whether its name may mean surroundings or a section; then its density decides.
        self.doubtful = doubtful
        #: The names, as of what surrounds an article, of this element and those around it, outermost first.
        self.named: tuple[frozenset[str], ...] = parent.named if parent else ()
        #: What a character counts when the article is looked for: more in an article element, nothing in a link.
        self.weight = parent.weight if parent else 1.0
        if names:
            self.named += (names,)
            self.weight /= 10 if any(map(OUTGROWING.match, names)) else 1
        if tag == "a":
            self.weight = 0.0
        elif tag in ARTICLE and not _within(parent, ARTICLE):
            self.weight *= 10
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def parse(page: str) -> Element:
    """Element tree of a page without scripts, styles, comments and the parts around an article.

    Unclosed elements end where their parent does; a tag that the page breaks off in is no text.
    """
    root = at = Element("body", None)
    end = 0
    while tag := TAG.search(page, end):
        if tag.start() > end:
            at.parts.append(page[end : tag.start()])
        end = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if tag[1]:
            at = _close(at, name)
        elif name in RAW:
            closing = re.compile(rf"</{name}[^>]*>", re.I).search(page, end)
            end = closing.end() if closing else len(page)
        elif name in VOID:
            at.parts.append(" ")
            at.tags += 1
        else:
            at = _close_open(at, name)
            names = _surrounding_names(name, tag[3], at)
            doubtful = bool(names) and all(n[-1] == "-" and not CERTAIN.match(n[:-1]) for n in names) and _within(at, ARTICLE)
            child = Element(name, at, frozenset(n.rstrip("-") for n in names), doubtful)
            if name not in CONTROLS:
                at.parts.append(child)
            at = child
    at.parts.append(TAG_START.split(page[end:], maxsplit=1)[0])
    _drop_surroundings(root)
    return root


def _surrounding_names(name: str, attributes: str, at: Element) -> frozenset[str]:
    """Names of an element that what surrounds an article has, each up to the telling word.

    A hyphen at the end tells that the name goes on after it.
    The header of an article belongs to it, and an article may be named after its topic (``tag-social``).
    """
    if name in PAGE_PARTS:
        return frozenset() if name == "header" and _within(at, ARTICLE) else frozenset((name,))
    words = [word for x in NAMES.findall(attributes) for word in "".join(x).split()]
    found = [(word, m) for word in words for m in AROUND.finditer(word)]
    return frozenset(word[: m.end()].lower() + "-" * (m.end() < len(word)) for word, m in found if name not in ARTICLE or not m.start())


def _drop_surroundings(root: Element) -> None:
    """Remove the elements named as surroundings, except those that hold the article.

    Page frames (``with-sidebar``), forms around whole pages and building blocks (``elementor-widget``) have
    such names too.  Text is added up by the names around it, and what has the most is the article.  Where a
    part of an article only may have such a name, it stays if its text is about as dense as the article's.
    """
    nodes = in_order(root)
    if not any(n.named for n in nodes):
        return
    sizes: dict[tuple[frozenset[str], ...], float] = {(): 0.0}
    for node in nodes:
        if node.weight:
            chars = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
            sizes[node.named] = sizes.get(node.named, 0.0) + node.weight * chars
    article = max(sizes, key=sizes.__getitem__)
    usual = plain_density([n for n in nodes if n.named == article])

    def stays(part: Element) -> bool:
        own_name = part.parent is None or part.named != part.parent.named
        return not own_name or part.named == article[: len(part.named)] or (part.doubtful and 2 * plain_density(in_order(part)) >= usual)

    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or stays(p)]


def plain_density(nodes: list[Element]) -> float:
    """Characters for each of some elements, those in links counted against it."""
    chars = sum((1 if n.weight else -1) * len(p.strip()) for n in nodes for p in n.parts if isinstance(p, str))
    return chars / max(1, len(nodes))


def _close(at: Element, name: str) -> Element:
    """Where the page goes on after a closing tag; one without an open element changes nothing."""
    node: Element | None = at
    while node is not None and node.tag != name:
        node = node.parent
    return at if node is None else node.parent or at


def _within(node: Element | None, tags: frozenset[str]) -> bool:
    while node is not None:
        if node.tag in tags:
            return True
        node = node.parent
    return False


def _close_open(at: Element, name: str) -> Element:
    """Where a new element goes: a paragraph, list item or cell may end without its closing tag."""
    ends = "p" if name in ENDS_PARAGRAPH else name if name in ENDS_ALIKE else ""
    node = at
    while ends and node is not None and (node.tag in INLINE or node.tag == ends):
        if node.tag == ends:
            return node.parent or at
        node = node.parent
    return at


def in_order(root: Element) -> list[Element]:
    """All elements, each before those inside it."""
    found, open_ = [], [root]
    while open_:
        node = open_.pop()
        found.append(node)
        open_ += reversed(node.children())
    return found


def weigh(root: Element) -> None:
    """Fill in counts, densities and density sums of a tree."""
    nodes = in_order(root)
    for node in reversed(nodes):
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    share = root.link_chars / max(1, root.chars)
    for node in nodes:
        if node.chars:
            tags, plain = max(1, node.tags), max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            links = node.chars / max(1, node.link_chars) * tags / max(1, node.link_tags)
            node.density = node.chars / tags * max(0.0, math.log(max(1.0, links)) / math.log(max(base, math.e)))
    for node in nodes:
        node.total = sum(c.density for c in node.children())


def content(root: Element) -> list[str]:
    """Text blocks of the densest subtree and of whatever else reaches the threshold."""
    best = max(in_order(root), key=lambda n: n.total)
    threshold, node = best.density, best
    while node is not None:
        threshold = min(threshold, node.density)
        if node.tag in ARTICLE:
            best = node
        node = node.parent
    found, line = [], []
    open_: list[tuple[Element | str | None, bool]] = [(root, False)]
    while open_:
        part, inside = open_.pop()
        if isinstance(part, str):
            line.append(html.unescape(part))
        elif part is not None and part.tag in INLINE:
            open_ += [(p, inside) for p in reversed(part.parts)]
        else:
            if text := " ".join("".join(line).split()):
                found.append(text)
            line.clear()
            if part is not None and (inside or part is best or part.density >= threshold):
                open_.append((None, inside))
                open_ += [(p, inside or part is best) for p in reversed(part.parts)]
    return found


def main_text(page: str) -> str:
    """The article of a page, its blocks separated by an empty line; empty if there is none."""
    root = parse(page)
    weigh(root)
    return "\n\n".join(content(root))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page (``page_id, url, html``; others are ignored).

    Null and empty pages, and pages without an article, give an empty text.  Repeated rows are
    extracted once each.  Nothing of the article is dropped or capped.
    """

    def work(ids, urls, sources):
        texts = [main_text(s.decode()) for s in sources]
        return [ids, urls, texts, list(map(len, texts))]

    return map_rows(pages.select("page_id", "url", text_bytes("html")), "page_id long, url string, text string, n_chars long", work)
