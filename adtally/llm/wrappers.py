"""Wrapper induction: infer a site's template from its pages and extract their main text.

Each page is aligned with the template by simple tree matching (Yang, 1991), and unmatched nodes
are inserted, as in the partial tree alignment of Zhai and Liu (2005). Each template node records
the text that every page has at that position. Constant text is boilerplate. Among the nodes that
vary, the main content is the region with most of the prose. Menus, ads and comments vary too, so
nodes with high link density or boilerplate markup are excluded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from adtally.llm.dom import HEADING_TAGS, Element, TextRun

# Tags and class, id or role tokens that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer header hidden
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
LANDMARK_TAGS = frozenset({"article", "main"})

# Siblings with one of these tags form a variable-length list and share a node if their names match.
# The same applies to any other siblings that repeat more often than a page layout would need.
LISTED_TAGS = HEADING_TAGS | {
    "article",
    "blockquote",
    "dd",
    "dt",
    "figure",
    "li",
    "p",
    "pre",
    "tr",
}
_LAYOUT_SIBLINGS = 8

_CONSTANT_RATIO = 0.7
_MAIN_CONTENT_RATIO = 0.6
_LINK_DENSITY_THRESHOLD = 0.5


@dataclass(eq=False)
class TemplateNode:
    """A position in a template, with each page's element count and text runs at that position."""

    tag: str
    names: frozenset[str]
    furniture: bool
    elements: dict[int, int]
    runs: list[tuple[int, TextRun]]
    children: list[TemplateNode] = field(default_factory=list)

    def walk(self) -> Iterator[TemplateNode]:
        """Yield this node and its descendants, skipping boilerplate (`furniture`) subtrees."""
        if not self.furniture:
            yield self
            for child in self.children:
                yield from child.walk()


def layout(root: Element, page_id: int) -> TemplateNode:
    """Build a template from one page, collapsing each list of similar siblings into one node."""

    def wraps_main_content(element: Element) -> bool:
        """Check whether an element encloses the main content, as a form or unclosed menu can."""
        if not any(el.tag in LANDMARK_TAGS or el.tag == "h1" for el in element.walk()):
            return False
        inside = set(element.walk())
        outside = [el for el in root.walk() if el not in inside]
        inner_len, outer_len = (
            sum(len(run.text) for el in region for run in el.runs)
            for region in (inside, outside)
        )
        return inner_len > outer_len and not any(
            el.tag in LANDMARK_TAGS or el.tag == "h1" for el in outside
        )

    def build_node(elements: list[Element]) -> TemplateNode:
        first = elements[0]
        has_marker = first.tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(
            first.names
        )
        runs = [(page_id, run) for element in elements for run in element.runs]
        is_boilerplate = has_marker and not wraps_main_content(first)
        node = TemplateNode(
            first.tag, first.names, is_boilerplate, {page_id: len(elements)}, runs
        )
        if children := [child for element in elements for child in element.children]:
            counts = Counter((child.tag, child.names) for child in children)
            groups: dict[object, list[Element]] = {}
            for child in children:
                key = child.tag, child.names
                is_list = (
                    child.tag in LISTED_TAGS
                    or child.names
                    or counts[key] > _LAYOUT_SIBLINGS
                )
                groups.setdefault(
                    key if is_list or len(elements) > 1 else child, []
                ).append(child)
            node.children = [build_node(group) for group in groups.values()]
        return node

    return build_node([root])


def match_trees(left: TemplateNode, right: TemplateNode) -> tuple[int, list[tuple]]:
    """Return the score and pairs of the best ordered, top-down alignment (simple tree matching).

    Each pair holds the indices of two matched children and the pairs of their subtrees. Nodes need
    the same tag to match, and score higher if their names or first text runs are also equal.
    """
    same_text = bool(
        left.runs and right.runs and left.runs[0][1].text == right.runs[0][1].text
    )
    node_score = 1 + 2 * (left.names == right.names) + 2 * same_text
    # Each DP cell holds the best score so far and a linked list of pairs for backtracking.
    row = [(0, None)] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        prev_row, row = row, row[:1]
        for j, right_child in enumerate(right.children):
            cell = prev_row[j + 1] if prev_row[j + 1][0] >= row[-1][0] else row[-1]
            if _are_comparable(left_child, right_child):
                score, child_pairs = match_trees(left_child, right_child)
                if prev_row[j][0] + score > cell[0]:
                    cell = prev_row[j][0] + score, ((i, j, child_pairs), prev_row[j][1])
            row.append(cell)
    (score, backpointer), pairs = row[-1], []
    while backpointer:
        pair, backpointer = backpointer
        pairs.append(pair)
    return node_score + score, pairs[::-1]


def _are_comparable(left: TemplateNode, right: TemplateNode) -> bool:
    if left.tag != right.tag or left.furniture != right.furniture:
        return False
    return not (left.names and right.names and left.names.isdisjoint(right.names))


def merge_into_template(
    template: TemplateNode, page: TemplateNode, pairs: list[tuple]
) -> None:
    """Merge an aligned page's text runs into the template and insert unmatched nodes in order."""
    template.elements |= page.elements
    template.runs += page.runs
    children, template_pos, page_pos = [], 0, 0
    for i, j, child_pairs in pairs:
        merge_into_template(template.children[i], page.children[j], child_pairs)
        children += [*template.children[template_pos:i], *page.children[page_pos:j]]
        children.append(template.children[i])
        template_pos, page_pos = i + 1, j + 1
    template.children = [
        *children,
        *template.children[template_pos:],
        *page.children[page_pos:],
    ]


class SiteTemplate:
    """A template inferred from pages of one site. Pages are numbered in input order."""

    def __init__(self, pages: Sequence[Element]) -> None:
        self.root = TemplateNode("body", frozenset(), False, {}, [])
        for page_id, page in enumerate(pages):
            tree = layout(page, page_id)
            merge_into_template(self.root, tree, match_trees(self.root, tree)[1])
        self.prose: dict[TemplateNode, float] = {}
        self.varying: dict[TemplateNode, list[tuple[int, TextRun]]] = {}
        self._weigh(self.root)

    def texts(self) -> list[str]:
        """Return each page's main text by joining its content runs in document order."""
        page_runs: list[list[TextRun]] = [[] for _ in self.root.elements]
        for node, pages in self._content(self.root, set(self.root.elements)):
            for page, run in self.varying[node]:
                if page in pages:
                    page_runs[page].append(run)
        return [
            " ".join(r.text for r in sorted(runs, key=lambda r: r.place))
            for runs in page_runs
        ]

    @cached_property
    def _articles(self) -> dict[int, str]:
        """Each page's most distinctive text run, used to deduplicate copies of an article.

        This is the longest run in the page's article element or, if there is none, a long run that
        appears on few pages.
        """
        runs = [entry for node in self.root.walk() for entry in node.runs]
        doc_freq = Counter(text for _, text in {(page, run.text) for page, run in runs})
        runs.sort(key=lambda entry: len(entry[1].text) / doc_freq[entry[1].text] ** 2)
        articles = (node for node in self.root.walk() if node.tag == "article")
        article_runs = [
            entry
            for article in articles
            for node in article.walk()
            for entry in node.runs
        ]
        article_runs.sort(key=lambda entry: len(entry[1].text))
        return {page: run.text for page, run in runs + article_runs}

    def _constant(self, node: TemplateNode) -> set[str]:
        """Return the texts that most articles share at a node.

        Two articles may share a heading or one of many paragraphs by chance, so those cases use a
        higher minimum count.
        """
        article_texts = {(self._articles[page], run.text) for page, run in node.runs}
        num_articles = len({article for article, _ in article_texts})
        counts = Counter(text for _, text in article_texts)
        is_ambiguous = node.tag in HEADING_TAGS or 1 in counts.values()
        min_count = max(_CONSTANT_RATIO * num_articles, 4 if is_ambiguous else 2)
        return {text for text, count in counts.items() if count >= min_count}

    def _weigh(self, node: TemplateNode) -> float:
        """Record each node's varying text runs and score its subtree by prose character count."""
        if node.furniture:
            return 0
        constant_texts = self._constant(node)
        runs = [
            (page, run) for page, run in node.runs if run.text not in constant_texts
        ]
        text_len = sum(len(r.text) for _, r in runs)
        link_len = sum(r.linked for _, r in runs)
        is_menu = (
            link_len > _LINK_DENSITY_THRESHOLD * text_len
            and node.tag not in HEADING_TAGS
        )
        self.varying[node] = [] if is_menu and (node.tag != "p" or node.names) else runs
        prose_len = (0 if is_menu else text_len - link_len) + sum(
            map(self._weigh, node.children)
        )
        # Score a list of records, such as comments or teasers, as a single average record.
        avg_records = (
            sum(node.elements.values()) / len(node.elements) if node.children else 1
        )
        self.prose[node] = prose_len / avg_records
        return self.prose[node]

    def _content(
        self, node: TemplateNode, pages: set[int]
    ) -> Iterator[tuple[TemplateNode, set[int]]]:
        """Yield content nodes with the pages they apply to, as a site may have several layouts."""
        pages_by_child: dict[TemplateNode | None, set[int]] = {}
        blocks = [child for child in node.children if self.prose.get(child)]
        scores = {block: self.prose[block] / len(block.elements) for block in blocks}
        landmarks = [
            block
            for block in blocks
            if any(n.tag in LANDMARK_TAGS for n in block.walk())
        ]
        own_score = sum(len(run.text) for _, run in self.varying[node]) / max(
            len(node.elements), 1
        )
        for page in pages:
            page_blocks = [block for block in blocks if page in block.elements]
            page_landmarks = [block for block in landmarks if page in block.elements]
            best = max(page_landmarks or page_blocks, key=scores.get, default=None)
            total = own_score + sum(scores[block] for block in page_blocks)
            is_container = best and best.children and best.tag in ("div", "section")
            is_main = (
                page_landmarks
                or is_container
                and scores[best] >= _MAIN_CONTENT_RATIO * total
            )
            has_prose = (
                any(b.tag == "p" and not b.names for b in page_blocks)
                and not page_landmarks
            )
            should_descend = is_main and not has_prose and node.tag != "article"
            pages_by_child.setdefault(best if should_descend else None, set()).add(page)
        for best, page_group in pages_by_child.items():
            if best:
                yield from (
                    (b, page_group) for b in blocks if b.tag == "h1" and b is not best
                )
                yield from self._content(best, page_group)
            else:
                yield from ((content_node, page_group) for content_node in node.walk())
