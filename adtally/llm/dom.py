"""HTML parsing into a tree of block elements, with runs of visible text as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Standard HTML elements, grouped by how they affect visible text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Text nested deeper than this is attached to the enclosing element, which bounds recursion depth.
MAX_DEPTH = 100

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class TextRun:
    """Text between two block boundaries.

    `place` is its index in document order and `linked` is the number of characters inside links.
    """

    place: int
    text: str
    linked: int


@dataclass(eq=False)
class Element:
    """A block element. `names` holds the tokens from its class, id and role attributes."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Element] = field(default_factory=list)
    runs: list[TextRun] = field(default_factory=list)

    def walk(self) -> Iterator[Element]:
        """Yield this element and all its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def _tokenize_attributes(attributes: dict[str, str | None]) -> frozenset[str]:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        attribute_text += " hidden"
    return frozenset(
        token.lower() for token in _NAME_WORD_PATTERN.findall(attribute_text)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("body")]
        self.parts: list[str] = []
        self.places = self.linked = 0
        self.in_link = False
        self.unseen: str | None = None
        self.open_unseen: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            self.open_unseen[tag] += 1
        elif tag in BLOCK_TAGS:
            self.end_run()
            while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.open.pop()
            if len(self.open) < MAX_DEPTH:
                element = (
                    Element(tag, _tokenize_attributes(dict(attrs)))
                    if attrs
                    else Element(tag)
                )
                self.open[-1].children.append(element)
                self.open.append(element)
        elif tag == "a":
            self.in_link = "href" in dict(attrs)
        elif tag in ("br", "hr"):
            self.parts.append(" ")
        elif tag in IGNORED_TAGS:
            self.unseen = tag

    def handle_endtag(self, tag: str) -> None:
        if self.unseen and not self.end_unseen(tag):
            return
        if tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_run()
            self.in_link = False
            matching_tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in matching_tags:
                    del self.open[depth:]
                    break

    def end_unseen(self, tag: str) -> bool:
        """Close the ignored element on its own or an ancestor's end tag; return True if closed."""
        if self.open_unseen[tag]:
            self.open_unseen[tag] -= 1
        elif tag in (self.unseen, "head") or any(
            block.tag == tag for block in self.open
        ):
            self.unseen = None
            self.open_unseen.clear()
        return not self.unseen

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.in_link else 0

    def end_run(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.open[-1].runs.append(
                    TextRun(self.places, text, min(self.linked, len(text)))
                )
                self.places += 1
            self.parts, self.linked = [], 0


def parse_page(html: str) -> Element:
    """Parse any text into a tree, ignoring unmatched end tags and closing open elements at EOF."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but some HTMLParser versions raise on them.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_run()
    return builder.open[0]
