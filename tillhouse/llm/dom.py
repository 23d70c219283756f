"""Parse possibly malformed HTML into a tree of the block elements that contain text."""

import html
import re
from collections import Counter

# The attribute that labels an element as main content ("yes" or "no"); children inherit the label.
LABEL_ATTRIBUTE = "data-main"

# HTML elements that break the flow of text.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup label legend li main menu nav ol p pre section "
    "summary table td th tr ul".split()
)
# HTML elements whose content is not part of the page text.
_SKIPPED_TAGS = (
    "iframe noscript script select style svg template textarea title".split()
)
# The open elements that each start tag implicitly closes. Every block also closes a paragraph.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    name: group
    for group in ({"dd", "dt"}, {"td", "th"}, _HEADING_TAGS)
    for name in group
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE) for name in _SKIPPED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STEM_LENGTH = 5


class Node:
    """A block element, or a text node between blocks. Only leaves have ``text``."""

    __slots__ = (
        "parent",
        "tag",
        "tokens",
        "is_main",
        "text",
        "link_chars",
        "inline_tags",
    )

    def __init__(self, parent: int, tag: str, tokens: tuple[str, ...], is_main: bool):
        self.parent = parent
        self.tag = tag
        self.tokens = tokens
        self.is_main = is_main
        self.text = ""
        self.link_chars = 0
        self.inline_tags = 0


class _TreeBuilder:
    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self._open = [len(nodes)]
        self._open_tags = Counter()
        self._run = []
        self._link_chars = 0
        self.inline_tags = 0
        self._link_depth = 0
        nodes.append(Node(len(nodes), "#page", (), False))

    def add_text(self, text: str) -> None:
        self._run.append(text)
        self._link_chars += len(text) if self._link_depth else 0

    def set_link(self, in_link: bool) -> None:
        self._link_depth = len(self._open) if in_link else 0

    def end_run(self) -> None:
        # bytes.split() only splits on ASCII whitespace, which preserves non-breaking spaces.
        text = (
            b" ".join("".join(self._run).encode().split()).decode() if self._run else ""
        )
        if text and not text.isspace():
            text_node = Node(
                self._open[-1], "#text", (), self._nodes[self._open[-1]].is_main
            )
            text_node.text, text_node.inline_tags = text, self.inline_tags
            text_node.link_chars = min(self._link_chars, len(text))
            self._nodes.append(text_node)
        self._run, self._link_chars, self.inline_tags = [], 0, 0

    def start(self, tag: str, attributes: str) -> None:
        self.end_run()
        while (
            parent := self._nodes[self._open[-1]]
        ).tag == "p" or parent.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        tokens, label = _parse_attributes(attributes) if attributes else ((), None)
        is_main = parent.is_main if label is None else label
        self._nodes.append(Node(self._open[-1], tag, tokens, is_main))
        self._open.append(len(self._nodes) - 1)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.end_run()
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def finish(self) -> None:
        self.end_run()
        while len(self._open) > 1:
            self._pop()

    def _pop(self) -> str:
        """Close an element. Drop it if empty; if its only child is a text node, merge the two."""
        index = self._open.pop()
        node, last = self._nodes[index], self._nodes[-1]
        if last is node or (len(self._nodes) == index + 2 and last.tag == "#text"):
            node.text = last.text
            node.link_chars, node.inline_tags = last.link_chars, last.inline_tags
            self._nodes.pop()
        if self._link_depth > len(self._open):
            self._link_depth = 0
        self._open_tags[node.tag] -= 1
        return node.tag


def parse_pages(pages: list[str]) -> list[Node]:
    """Parse pages into one node list in document order. Each page's root is its own ``parent``."""
    nodes = []
    for page in pages:
        builder, position = _TreeBuilder(nodes), 0
        while markup := _MARKUP_PATTERN.search(page, position):
            if markup.start() > position:
                builder.add_text(_unescape_html(page[position : markup.start()]))
            closing, tag, attributes = markup.groups("")
            tag, position = tag.lower(), markup.end()
            if tag in _BLOCK_TAGS or "-" in tag:
                if closing:
                    builder.end(tag)
                else:
                    builder.start(tag, attributes)
            elif (
                tag in _SKIPPED_TAG_END_PATTERNS
                and not closing
                and not attributes.endswith("/")
            ):
                end_tag = _SKIPPED_TAG_END_PATTERNS[tag].search(page, position)
                position = end_tag.end() if end_tag else len(page)
            elif tag == "br":
                builder.add_text(" ")
            elif tag == "hr":
                builder.end_run()
            else:
                builder.inline_tags += not closing
                if tag == "a":
                    builder.set_link(not closing)
        builder.add_text(_unescape_html(page[position:]))
        builder.finish()
    return nodes


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits is not a valid code point.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool | None]:
    """Return stemmed tokens from an element's identifying attributes, and its label if any."""
    tokens, label = [], None
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role", "itemprop", "aria-label"):
            tokens += _NAME_PART_PATTERN.findall(value)
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            tokens.append("hidden")
        elif key == LABEL_ATTRIBUTE:
            label = "yes" in value
    return tuple(token[:_STEM_LENGTH].lower() for token in tokens), label
