"""Parse a web page into text blocks, each with its position in the tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Self

from xxhash import xxh64_intdigest

# Node kinds: body text (including lists, tables and figures) and the container elements that group it.
TEXT = "text"
BOX = "box"
SECTION = "section"
ARTICLE = "article"
MAIN = "main"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements treated as part of their parent's text, unless a class distinguishes them.
FLOW_TAGS = HEADINGS | frozenset("p pre hr".split())
# Repeating elements, whose sibling index is not meaningful.
SERIES_TAGS = FLOW_TAGS | frozenset("blockquote li dt dd tr".split())
TEXT_TAGS = SERIES_TAGS | frozenset(
    "address caption details dl figcaption figure hgroup ol summary table tbody td tfoot th thead ul".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
# Elements whose content is not rendered as page text.
NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Elements with optional end tags, mapped to the open siblings they close and the ancestors that limit that scope.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
# Tags, and words in a class, id or ARIA role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = (
    "ad advert advertisement banner breadcrumb comment complementary consent contentinfo cookie footer menu nav "
    "navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe"
).split()
# The only other words allowed in a boilerplate name: `comment-list` matches, `has-comments` and `related-work` do not.
LAYOUT_WORDS = (
    "area article bar block bottom box button container form global item left link list main page post primary reader "
    "right section site slot top unit user widget wrap wrapper"
).split()

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_FURNITURE, _LAYOUT = (
    "(?:{})s?".format("|".join(words)) for words in (BOILERPLATE_WORDS, LAYOUT_WORDS)
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:{_LAYOUT})*{_FURNITURE}(?:{_FURNITURE}|{_LAYOUT})*"
)


def parse_page(
    html: str, site: int, trust_markup: bool = True
) -> tuple[list[dict], list[dict]]:
    """Return a page's ordered text blocks, with character references decoded and whitespace collapsed, and its outline.

    The outline contains the root and every element with text, plus leaves for each element's heading levels and
    remaining text. A ``node`` is identified by its path hash, which is stable across pages of the same ``site``, and
    its ``parent`` is an index into the outline. If ``trust_markup`` is false, no node is flagged as boilerplate
    (``is_furniture``).

    Each block records its ``node``, that node's outline index (``place``) and its ``parent`` node. The first block of
    each parent carries the parent's ``style``, a hash of its sequence of children on this page. ``is_new`` is false if
    the same text already appeared in the same node.
    """
    parser = _PageParser(site, trust_markup)
    # The standard parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    root, *elements = parser.elements
    _propagate_element_properties(root, elements)

    outline, node_indices = [], {}

    def get_or_add_node(
        node: int,
        parent: int,
        selector: str,
        kind: str = TEXT,
        is_boilerplate: bool = False,
    ) -> int:
        if node_indices.setdefault(node, len(outline)) == len(outline):
            properties = {
                "look": selector,
                "kind": kind,
                "is_furniture": is_boilerplate,
            }
            outline.append({"node": node, "parent": node_indices[parent]} | properties)
        return node_indices[node]

    for element in [
        root,
        *(element for element in elements if element.n_chars and not element.is_plain),
    ]:
        get_or_add_node(
            element.path,
            (element.parent or root).path,
            element.look,
            element.kind,
            element.is_furniture,
        )

    styles = {
        path: _hash(" ".join(children)) for path, children in parser.children_of.items()
    }
    blocks, seen = [], set()
    for element, text, link_chars in parser.blocks:
        selector = element.tag if element.tag in HEADINGS else "p"
        node, parent = _hash(f"#{selector}", element.path), element.path
        location = {
            "node": node,
            "parent": parent,
            "place": get_or_add_node(node, parent, selector),
        }
        flags = {
            "in_furniture": element.in_furniture,
            "is_new": (node, text) not in seen,
        }
        blocks.append(
            location
            | flags
            | {
                "style": styles.pop(parent, None),
                "link_chars": link_chars,
                "text": text,
            }
        )
        seen.add((node, text))
    return blocks, outline


def _hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that fits in a ``bigint``."""
    return xxh64_intdigest(text.encode(), seed) >> 1


@dataclass
class _Element:
    """A block-level element. If ``is_plain`` is set, it has no node of its own and shares its parent's path."""

    tag: str
    path: int
    parent: Self | None = None
    look: str = ""
    kind: str = BOX
    is_plain: bool = False
    is_furniture: bool = False
    in_furniture: bool = False
    in_article: bool = False
    holds_main: bool = False
    n_chars: int = 0
    n_children: Counter = field(default_factory=Counter)


def _propagate_element_properties(root: _Element, elements: list[_Element]) -> None:
    """Aggregate content properties bottom-up, then propagate boilerplate flags top-down.

    Parents must precede their children in ``elements``.
    """
    for element in reversed(elements):
        element.parent.n_chars += element.n_chars
        element.parent.holds_main |= element.holds_main
    for element in elements:
        wraps_page = element.holds_main and 2 * element.n_chars > root.n_chars
        element.is_furniture &= not wraps_page
        element.in_furniture = element.is_furniture or element.parent.in_furniture


class _PageParser(HTMLParser):
    def __init__(self, site: int, trust_markup: bool) -> None:
        super().__init__()
        self._trust_markup = trust_markup
        self.elements = [_Element("", site)]
        self.blocks: list[tuple[_Element, str, int]] = []
        self.children_of: dict[int, list[str]] = {site: []}
        self._open = list(self.elements)
        self._depths_of: dict[str, list[int]] = {}
        self._unseen: list[str] = []
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in NON_CONTENT_TAGS:
            if not self._unseen or tag == self._unseen[0]:
                self._unseen.append(tag)
        elif tag in BLOCK_TAGS and not self._unseen:
            self.end_block()
            self._close_implied(tag)
            self._open_element(tag, {name: value or "" for name, value in attrs})
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[-1]:
                self._unseen.pop()
        elif tag == "a":
            self._in_link = False
        elif depth := self._innermost({tag}):
            self.end_block()
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            element.n_chars += len(text)
            self.blocks.append(
                (
                    element,
                    text,
                    0 if element.tag == "h1" else min(self._link_chars, len(text)),
                )
            )
        self._parts, self._link_chars = [], 0

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        name_attrs = (
            ("class", "role") if tag in SERIES_TAGS else ("class", "role", "id")
        )
        names = [
            _NAME_WORD_PATTERN.findall(name)
            for key in name_attrs
            for name in attributes.get(key, "").split()
        ]
        words = {word.lower() for name in names for word in name} | (
            {"hidden"} & attributes.keys()
        )
        selector = ".".join([tag, *sorted(words)])
        parent.n_children[selector] += 1
        path_segment = (
            selector
            if tag in SERIES_TAGS
            else f"{selector}[{parent.n_children[selector]}]"
        )
        is_plain = selector in FLOW_TAGS
        element = _Element(
            tag,
            parent.path if is_plain else _hash(path_segment, parent.path),
            parent,
            selector,
            is_plain=is_plain,
        )
        self.children_of[parent.path].append(selector)
        self.children_of.setdefault(element.path, [])

        semantic_tag = MAIN if attributes.get("role") == MAIN else tag
        element.kind = (
            semantic_tag
            if semantic_tag in (SECTION, ARTICLE, MAIN)
            else TEXT if tag in TEXT_TAGS else BOX
        )
        element.in_article = parent.in_article or element.kind in (ARTICLE, MAIN)
        element.holds_main = semantic_tag in ("h1", MAIN)
        if parent.tag == "td":
            parent.kind = BOX
        if self._trust_markup and not is_plain:
            is_page_header = (
                tag == "header" or "header" in words
            ) and not parent.in_article
            has_boilerplate_name = any(
                _BOILERPLATE_NAME_PATTERN.fullmatch("".join(name).lower())
                for name in names
            )
            element.is_furniture = (
                tag in BOILERPLATE_TAGS
                or "hidden" in attributes
                or is_page_header
                or has_boilerplate_name
            )

        self._depths_of.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self.elements.append(element)
        if tag == "hr":
            self._close_from(len(self._open) - 1)

    def _close_implied(self, tag: str) -> None:
        if self._open[-1].tag == "p":
            self._close_from(len(self._open) - 1)
        siblings, parents = IMPLIED_END_TAGS.get(tag, ((), ()))
        if siblings and self._innermost(siblings) > self._innermost(parents):
            self._close_from(self._innermost(siblings))

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths_of.get(tag))),
            default=0,
        )

    def _close_from(self, depth: int) -> None:
        self._in_link = False
        while len(self._open) > depth:
            self._depths_of[self._open.pop().tag].pop()
