"""A lenient HTML parser that builds a tree of block elements with subtree hashes."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# HTML tag categories: block-level elements, void elements (no end tag), and elements whose content
# is code or is not rendered.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset("audio button canvas object select svg template video".split())
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Every branch succeeds once its prefix matches, so malformed markup still parses in linear time.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate numeric character references, since Python rejects integers with thousands of digits.
# Eight digits are enough to keep an oversized code point out of range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Node:
    """A block element or, if ``tag`` is empty, a text node with inline markup stripped.

    ``chars`` and ``link_chars`` are totals for the subtree. ``hash`` covers its tags and text but
    not attributes, which often vary across a site's pages without changing the visible content.
    """

    tag: str
    parent: Node | None
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    hash: int = 0


def parse(page: str) -> list[Node]:
    """Parse an HTML page and return the nodes that contain text, in pre-order."""
    builder = _TreeBuilder()
    position = 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            end = _RAW_END[tag].search(page, position)
            position = (
                position
                if attributes.endswith("/")
                else end.end() if end else len(page)
            )
        else:
            builder.start(tag, attributes)
    builder.add_text(page[position:])
    return builder.finished()


class _TreeBuilder:
    def __init__(self) -> None:
        self.current = Node("page", None)
        self.nodes = [self.current]
        self.open = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.after_break = False
        self.silenced_by: tuple[str, Node] | None = None

    def add_text(self, text: str) -> None:
        if self.silenced_by:
            return
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self.pieces.append(text)
        if self.in_link:
            self.link_chars += len(text.strip())
        if self.after_break and not text.isspace():
            self.after_break = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_text()
            while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            if tag not in VOID_TAGS:
                matches = _ATTRIBUTE.findall(attributes) if attributes else ()
                values = {name.lower(): "".join(value) for name, *value in matches}
                self.current = Node(tag, self.current, values)
                self.nodes.append(self.current)
                self.open[tag] += 1
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self.after_break:
                self._end_text()
            self.pieces.append(" ")
            self.after_break = True
        elif (
            tag in IGNORED_TAGS
            and not self.silenced_by
            and not attributes.endswith("/")
        ):
            self.silenced_by = (tag, self.current)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_text()
            target_depth = self.open[tag] - 1
            while 0 <= target_depth < self.open[tag]:
                self._leave()
            self.in_link = False
        elif tag == "a":
            self.in_link = False
        elif self.silenced_by and tag == self.silenced_by[0]:
            self.silenced_by = None

    def finished(self) -> list[Node]:
        """Aggregate hashes and character counts bottom-up, then return the non-empty nodes."""
        self._end_text()
        for node in reversed(self.nodes):
            if node.chars:
                node.hash = xxh3_64_intdigest(
                    (node.tag or node.text).encode(), node.hash
                )
                if parent := node.parent:
                    parent.hash = xxh3_64_intdigest(
                        node.hash.to_bytes(8, "little"), parent.hash
                    )
                    parent.chars += node.chars
                    parent.link_chars += node.link_chars
        return [node for node in self.nodes if node.chars]

    def _leave(self) -> None:
        if self.silenced_by and self.current is self.silenced_by[1]:
            self.silenced_by = None
        self.open[self.current.tag] -= 1
        self.current = self.current.parent

    def _end_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.nodes.append(
                    Node("", self.current, {}, text, len(text), self.link_chars)
                )
            self.pieces, self.link_chars, self.after_break = [], 0, False
