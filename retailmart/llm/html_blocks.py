"""Split an HTML page into DOM leaf blocks and extract features for each block.

A leaf block is a run of text and inline markup that no block-level tag interrupts. Malformed markup
is handled much as in a browser, and parsing time is linear in the page size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

# Tags grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section select summary table tbody td tfoot th thead tr ul".split()
)
SKIPPED_TAGS = frozenset(
    "iframe noframes noscript script style svg template textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open tags that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Page sections and the keywords that identify them in tags, classes, ids and roles.
CONTENT = "content"
SECTION_KEYWORDS = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead banner logo",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail complementary widget related teaser share social",
    "notice": "notice cookie cookies consent gdpr alert dialog popup modal newsletter subscribe",
    "advert": "ad ads adsense advert adverts advertisement promo sponsor sponsored",
    "form": "form button select search login signup",
    "comments": "comment comments commentlist reply replies respond discussion disqus",
    CONTENT: "article main content post entry story",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Skip modifier classes such as "has-sidebar" or "tag-cookies", which do not identify a section.
_ATTRIBUTE_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)-\S*|([A-Z]+(?![a-z])|[A-Za-z][a-z]*)"
)
# No valid code point has this many digits, and Python refuses to parse very long integers.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with non-link character counts for its subtree and direct children."""

    tag: str
    attributes: str
    parent: Element | None
    chars: int = 0
    own_chars: int = 0
    has_headline: bool = False
    article: Element | None = None
    context: frozenset[str] = frozenset()

    @property
    def look(self) -> tuple[str, str]:
        return self.tag, self.attributes


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element

    @property
    def container(self) -> Element:
        """The element that contains this block and its sibling paragraphs."""
        return self.element.parent or self.element

    @property
    def declared_main(self) -> bool:
        """Whether the block is inside a content section and outside all boilerplate sections."""
        return (
            f"part:{CONTENT}" in self.element.context
            and "furniture" not in self.element.context
        )


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the leaf blocks that have visible text, in document order."""
    elements = [Element("body", "", None)]
    blocks, fragments, open_tags = [], [], Counter()
    current, in_link, link_chars = elements[0], False, 0

    def close_element() -> str:
        nonlocal current
        closed, current = current, current.parent
        open_tags[closed.tag] -= 1
        return closed.tag

    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        fragments.append(text)
        link_chars += len(text.strip()) if in_link else 0
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        elif tag in BLOCK_TAGS:
            if text := " ".join("".join(fragments).split()):
                blocks.append(Block(text, min(link_chars, len(text)), current))
            fragments, link_chars = [], 0
            if is_end_tag:
                in_link = False
                tag = current.tag if {tag, current.tag} <= HEADINGS else tag
                while open_tags[tag] and close_element() != tag:
                    continue
            elif tag != "hr":
                while current.tag == "p" or current.tag in IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                current = Element(tag, attributes, current, has_headline=tag == "h1")
                elements.append(current)
                open_tags[tag] += 1
    _add_context(elements, blocks)
    return blocks


def extract_block_features(blocks: list[Block]) -> Iterator[tuple[str, ...]]:
    """Yield the ancestor and text features of each block in a single page."""
    candidates = [block for block in blocks if "furniture" not in block.element.context]
    declared_blocks = [block for block in candidates if block.declared_main]
    main_container = max(
        (block.container for block in declared_blocks or candidates),
        key=_score_container,
        default=None,
    )
    for block in blocks:
        element = block.element
        region = (
            "inside"
            if block.declared_main
            else "outside" if declared_blocks else "undeclared"
        )
        position = (
            _relative_position(block, main_container) if main_container else "far"
        )
        link_density_bin = -(-3 * block.link_chars // len(block.text))
        features = (
            f"parent:{element.tag}",
            position,
            f"{position}:{element.tag}",
            f"{position}:links:{link_density_bin}",
            f"length:{min(len(block.text).bit_length(), 10)}",
            f"sentence:{block.text[-1] in '.!?。'}",
            f"copyright:{'©' in block.text}",
        )
        yield region, *element.context, *(f"{region}:{feature}" for feature in features)


def _score_container(container: Element) -> int:
    """Score a container by its direct text length, boosted if it falls under the page headline."""
    parent = container.parent
    near_headline = container.has_headline or (
        parent and parent.parent and parent.has_headline
    )
    return container.own_chars * (4 if near_headline else 1)


def _relative_position(block: Block, main_container: Element) -> str:
    """Classify a block's DOM position relative to the page's highest-scoring container."""
    element = block.element
    container = block.container
    if main_container in (element, container):
        return "central"
    if container.parent is main_container:
        return "nested"
    if main_container.article and element.article is main_container.article:
        return "same article"
    if (
        container.parent is main_container.parent
        and container.look == main_container.look
    ):
        return f"sibling {container.tag}"
    return "above" if container is main_container.parent else "far"


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with the decoded text that precedes it.

    A blank line (consecutive ``<br>`` tags) and the end of the page are emitted as ``hr``.
    """
    position, tag = 0, ""
    while markup := _MARKUP_PATTERN.search(page, position):
        slash, name, attributes = markup.groups("")
        text = _decode_entities(page[position : markup.start()])
        previous_tag = tag
        tag = name.lower()
        is_blank_line = previous_tag == tag == "br" and not text.strip()
        yield text, bool(slash), "hr" if is_blank_line else tag, attributes
        position = markup.end()
        if tag in SKIPPED_TAGS and not slash and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.start() if end_tag else len(page)
    yield _decode_entities(page[position:]), False, "hr", ""


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("&#xFFFD;", text))
        if "&" in text
        else text
    )


def _classify_section(tag: str, attributes: str) -> str | None:
    """Infer an element's page section from keywords. Boilerplate takes precedence over content."""
    words = (
        _ATTRIBUTE_WORD_PATTERN.findall(
            " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(attributes))
        )
        if attributes
        else ()
    )
    sections = [
        _SECTION_BY_KEYWORD[word]
        for word in (tag, *map(str.lower, words))
        if word in _SECTION_BY_KEYWORD
    ]
    return min(sections, key=lambda section: section == CONTENT, default=None)


def _add_context(elements: list[Element], blocks: list[Block]) -> None:
    for block in blocks:
        block.element.chars += len(block.text) - block.link_chars
        block.container.own_chars += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
    for element in elements[1:]:
        # An element with the headline and most of the text is a page wrapper, whatever its name.
        is_page_wrapper = element.has_headline and 2 * element.chars > elements[0].chars
        section = _classify_section(*element.look)
        if (
            is_page_wrapper
            and element.tag in ("div", "form")
            and section not in (CONTENT, "header")
        ):
            section = None
        element.context = _inherit_context(element.parent.context, element.tag, section)
        element.article = (
            element if element.tag == "article" else element.parent.article
        )


@lru_cache(maxsize=4096)
def _inherit_context(
    context: frozenset[str], tag: str, section: str | None
) -> frozenset[str]:
    sections = {
        feature.removeprefix("part:")
        for feature in context
        if feature.startswith("part:")
    }
    if tag in HEADINGS and sections == {CONTENT, "header"}:
        # A heading in an article's own header is content, not boilerplate.
        context -= {"part:header", "in:header", "furniture"}
    new_features = [
        f"in:{tag}",
        section and f"part:{section}",
        section not in (None, CONTENT) and "furniture",
    ]
    return context.union(filter(None, new_features))
