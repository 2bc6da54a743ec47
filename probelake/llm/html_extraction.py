"""Extract article text from web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with a weight that decays at each level. An element's score is discounted by its link density. The
highest-scoring container is selected, along with any siblings that appear to continue the article.
Pages are independent, so extraction is a single pass over the table without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.llm import tables
from probelake.llm.batches import map_values
from probelake.llm.columns import text_or_empty
from probelake.llm.html_tree import (
    GROUP_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 3, 1 / 6, 1 / 9)
FULL_PARAGRAPH_CHARS = 25
# Score bonus for elements marked as article content, and score multiplier inside boilerplate.
ARTICLE_BONUS, FURNITURE_DISCOUNT = 5, 0.001
# Score multiplier for paragraphs that share a container with an h1.
HEADLINE_FACTOR = 2
# Single-paragraph wrappers count as paragraphs if together they hold this share of parent text.
BOXED_SHARE = 2 / 3
# Sibling thresholds: minimum relative and absolute score to be substantial, minimum relative score
# to be comparable, and maximum link density. Relative scores are shares of the best container's.
SIBLING_SHARE = 0.2
SIBLING_POINTS = 10
COMPARABLE_SHARE = 0.4
SIBLING_LINK_DENSITY = 0.25
# Link density above which a list or container inside the article is treated as navigation.
MENU_LINK_DENSITY = 0.5

_WHOLE_PAGE = ("root", "html", "body")
_BOXES = ("div", "section")


def _score_block(block: Block) -> float:
    comma_count = sum(map(block.text.count, ",，、،"))
    length = len(block.text)
    base_score = (
        min(length / FULL_PARAGRAPH_CHARS, 1) + min(length / 100, 3) + comma_count
    )
    return base_score * (1 - block.link_chars / length)


@dataclass(eq=False)
class _Node:
    """An element with text, link and score totals for its subtree, excluding boilerplate."""

    element: Element
    parent: Self | None
    # Boilerplate is down-weighted, not removed, because some sites wrap whole pages in a form.
    weight: float = 1.0
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    boxed_blocks: int = 0
    boxed_chars: int = 0
    largest_child: Self | None = None
    # The innermost node containing all of this node's text, and the nearest non-paragraph node.
    core: Self | None = None
    container: Self | None = None
    has_headline: bool = False
    points: float = 0.0
    own_points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 1.0

    @property
    def score(self) -> float:
        article_bonus = ARTICLE_BONUS * self.weight * self.element.is_article
        headline_bonus = (HEADLINE_FACTOR - 1) * self.own_points * self.has_headline
        return (self.points + article_bonus + headline_bonus) * (1 - self.link_density)

    @property
    def is_paragraph(self) -> bool:
        """Whether this node propagates its score without decay, as paragraphs and lists do."""
        if self.element.tag in PARAGRAPH_TAGS or self.element.tag in GROUP_TAGS:
            return True
        if (
            self.element.tag not in _BOXES
            or self.blocks != 1
            or self.parent.boxed_blocks < 2
        ):
            return False
        return self.parent.boxed_chars >= BOXED_SHARE * (
            self.parent.chars - self.parent.link_chars
        )

    @property
    def is_clutter(self) -> bool:
        """Whether this node is boilerplate or navigation, even if it is inside the article."""
        is_menu = (
            self.element.tag not in PARAGRAPH_TAGS
            and self.link_density > MENU_LINK_DENSITY
        )
        return self.element.is_furniture or is_menu


def _build_node_stats(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[_Node]:
    """Build the node tree and aggregate text and link counts bottom-up."""
    nodes = [_Node(elements[0], None)]
    for element in elements[1:]:
        parent = nodes[element.parent]
        discount = FURNITURE_DISCOUNT if element.is_furniture else 1
        nodes.append(_Node(element, parent, parent.weight * discount))
    for block in blocks:
        block_node = nodes[block.element]
        block_node.chars += len(block.text)
        block_node.link_chars += block.link_chars
        block_node.blocks += 1
    for node in reversed(nodes):
        child, parent = node.largest_child, node.parent
        node.core = child.core if child and child.chars == node.chars else node
        if parent and not node.element.is_furniture:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.blocks += node.blocks
            if node.blocks == 1:
                parent.boxed_blocks += 1
                parent.boxed_chars += node.chars - node.link_chars
            if not parent.largest_child or node.chars > parent.largest_child.chars:
                parent.largest_child = node
    return nodes


def _propagate_scores(nodes: Sequence[_Node], blocks: Sequence[Block]) -> None:
    for node in nodes:
        node.container = node.parent.container if node.is_paragraph else node
    for block in blocks:
        block_node = nodes[block.element]
        block_score = _score_block(block) * block_node.weight
        node = block_node.container
        node.has_headline |= block_node.element.tag == "h1"
        for target in {block_node, node}:
            target.own_points += block_score
        for weight in ANCESTOR_WEIGHTS:
            node.points += weight * block_score
            if not node.parent:
                break
            node = node.parent.container


def _find_best_container(nodes: Sequence[_Node]) -> _Node:
    """Return the top-scoring container, expanded to its enclosing article or outermost wrapper."""
    best = node = max(
        (node for node in nodes if node.container is node), key=attrgetter("score")
    )
    while node and node.element.tag != "article":
        node = node.parent
    if node and node.weight == best.weight:
        return node
    while best.parent and best.parent.core is best.core:
        best = best.parent
    return best


def _is_article_continuation(best: _Node, sibling: _Node, comes_first: bool) -> bool:
    """Return whether a sibling of the best container belongs to the same article."""
    element = sibling.element
    best_element = best.element
    parent = best.parent.element
    if element.is_furniture or sibling.link_density > SIBLING_LINK_DENSITY:
        return False
    if best_element.tag == "article" and element.tag != "article":
        return comes_first and element.tag == "h1"
    if sibling.core.element.tag in HEADING_TAGS:
        is_title_candidate = (
            element.tag in HEADING_TAGS or parent.tag not in _WHOLE_PAGE
        )
        return comes_first and is_title_candidate and not best.core.has_headline
    if parent.is_article and sibling.is_paragraph:
        return True

    score = sibling.core.own_points
    best_score = best.core.own_points
    is_substantial = score >= max(SIBLING_POINTS, SIBLING_SHARE * best_score)
    is_comparable = score >= COMPARABLE_SHARE * best_score > 0
    if (element.tag, element.classes) == (best_element.tag, best_element.classes):
        is_section = element.tag == "section" or bool(
            element.is_article and element.classes
        )
        return (
            is_substantial
            or is_comparable
            or is_section
            and 2 * score > sibling.core.points
        )
    has_content_markup = element.is_article or sibling.is_paragraph
    return is_substantial and (
        has_content_markup or is_comparable and parent.tag not in _WHOLE_PAGE
    )


def main_text(html: str) -> str:
    """Return a page's article text, one block per line."""
    elements, blocks = parse_page(html)
    nodes = _build_node_stats(elements, blocks)
    _propagate_scores(nodes, blocks)
    best = _find_best_container(nodes)
    if best.link_density >= 1:
        return ""
    selected: set[_Node] = set()
    for node in nodes:
        if node.parent is best.parent:
            is_content = node is best or _is_article_continuation(
                best, node, comes_first=best not in selected
            )
        else:
            is_content = node.parent in selected and not node.is_clutter
        if is_content:
            selected.add(node)
    return "\n".join(block.text for block in blocks if nodes[block.element] in selected)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each page's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and link-only pages produce an empty string. Malformed markup is
    parsed on a best-effort basis, with no limit on page length or depth. Score ties go to the first
    container. Duplicate rows and null ids are preserved.
    """
    return pages.withColumn(
        "text", map_values(main_text, text_or_empty("html"), pa.string())
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    extracted_df = extract_main_text(tables.pages(spark, data_dir)).select(
        "page_id", "url", "text"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
