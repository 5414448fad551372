"""Classify the regions of a page as article or boilerplate based on its markup.

Frequency-based template detection misses adverts and comments that differ on every page, and finds
nothing on hosts with only one or two known pages. These heuristics cover those cases.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from shopgauge.llm.html_tree import Node

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright foot footer masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing side sidebar social "
    "sponsor sponsored subscribe topbar widget".split()
)
# A block with at least this link density is a menu, unless it is part of a marked article.
MENU_LINK_DENSITY = 0.7

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-cookies" describe the page rather than identify a region.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def with_descendants(nodes: list[Node], predicate: Callable[[Node], bool]) -> set[Node]:
    """Return the nodes matching ``predicate`` and all their descendants."""
    selected = set()
    for node in nodes:
        if node.parent in selected or predicate(node):
            selected.add(node)
    return selected


def marked_regions(nodes: list[Node]) -> tuple[set[Node], set[Node]]:
    """Return the nodes marked as the article (possibly none) and the boilerplate nodes."""
    wrappers = _find_content_wrappers(nodes)
    boilerplate = with_descendants(
        nodes, lambda node: node not in wrappers and _is_boilerplate(node)
    )
    candidates = [node for node in nodes if node not in boilerplate]
    for is_marked in (_is_article, _is_main):
        article = with_descendants(candidates, is_marked)
        # Teasers are marked as articles too, but they have neither the title nor much of the text.
        has_title = any(node.tag == "h1" for node in article)
        if article and (
            has_title or 3 * count_text_chars(article) >= count_text_chars(candidates)
        ):
            return article, set(nodes) - article
    return set(), boilerplate | with_descendants(
        candidates, lambda node: node not in wrappers and _is_menu(node)
    )


def count_text_chars(nodes: Iterable[Node]) -> int:
    """Return the total number of text characters in ``nodes``."""
    return sum(len(node.text) for node in nodes)


def _is_article(node: Node) -> bool:
    return node.tag == "article" or node.attributes.get("itemprop") == "articleBody"


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _is_menu(node: Node) -> bool:
    is_header = node.tag == "header" or "header" in _name_words(node)
    return (
        is_header or not node.tag and node.link_chars >= MENU_LINK_DENSITY * node.chars
    )


def _name_words(node: Node) -> set[str]:
    names = f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}"
    return {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }


def _is_boilerplate(node: Node) -> bool:
    if node.tag in BOILERPLATE_TAGS:
        return True
    return bool(node.attributes) and (
        node.attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in node.attributes
        or bool(_HIDDEN_STYLE.search(node.attributes.get("style", "")))
        or not BOILERPLATE_WORDS.isdisjoint(_name_words(node))
    )


def _find_content_wrappers(nodes: list[Node]) -> set[Node]:
    """Find elements containing the main region, or the title and most text, regardless of name."""
    main_wrappers, title_wrappers = set(), set()
    for node in reversed(nodes):
        if node in main_wrappers or node.tag in ("html", "body") or _is_main(node):
            main_wrappers.update((node, node.parent))
        if node in title_wrappers or node.tag == "h1":
            title_wrappers.add(node.parent)
    return main_wrappers | {
        node for node in title_wrappers if node and 2 * node.chars > nodes[0].chars
    }
