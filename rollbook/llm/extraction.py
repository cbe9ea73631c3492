"""Extract the main text of web pages using composite text density.

The metric comes from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011):
characters per tag, discounted by the proportion of link text. The article is the subtree with the
highest sum of child densities. The minimum density on the path from that subtree to the body is
the threshold for including additional content.

Markup hints never select the subtree directly. They only weight the character counts: explicitly
marked boilerplate counts as link text, and text outside the likely content area is down-weighted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import make_row_udf
from rollbook.llm.dom import Node, parse

# Floor for the page link ratio. Below it, the metric would stop favouring longer blocks.
MIN_PAGE_LINK_RATIO = 0.2
MENU_LINK_RATIO = 0.7

# Character weights inside a container whose name suggests boilerplate, and outside each of these,
# if present: the headline's container, any <article> or <main>, the <main>, and an <article>
# containing the headline.
SUSPECT_CONTAINER_WEIGHT = 0.5
OUTSIDE_HEADLINE_CONTAINER_WEIGHT = 0.2
OUTSIDE_LANDMARKS_WEIGHT = 0.25
OUTSIDE_MAIN_WEIGHT = 0.1
OUTSIDE_HEADED_ARTICLE_WEIGHT = 0.05
# Fraction of the article's density a differently styled container needs to count as a continuation.
SIMILAR_DENSITY_RATIO = 0.75

# Tags for article content, as opposed to the containers that wrap it.
_PROSE_TAGS = frozenset(
    "#text blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody "
    "tfoot thead tr ul".split()
)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's article as ``text`` and its length as ``n_chars``, without a shuffle.

    Blocks appear in document order, one per line, with character references decoded and whitespace
    collapsed. Null or empty HTML and boilerplate-only pages produce an empty string. Pages are
    parsed in full regardless of length or depth, duplicate rows are processed independently, and
    density ties resolve to the earlier subtree. Existing columns with the output names are
    overwritten. Empty input produces empty output.
    """
    text = make_row_udf(extract_main_text, "STRING")(pages[html_col].cast("string"))
    return pages.withColumns({"text": text, "n_chars": F.length(text).cast("long")})


def extract_main_text(html: str | None) -> str:
    """Extract the article text from a single HTML page."""
    page = Densities(parse(html or ""))
    runs = {
        run.number: run.text for part in page.article_parts() for run in page.runs(part)
    }
    return "\n".join(runs[index] for index in sorted(runs))


def compute_composite_density(
    chars: float, link_chars: float, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to zero for link-only text."""
    if link_chars >= chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = chars / (chars - link_chars) * link_chars + page_link_ratio * chars
    inverse_link_ratio = (chars + 1) / (link_chars + 1) * (tags + 1) / (link_tags + 1)
    return chars / tags * math.log(inverse_link_ratio, math.log(link_weight + math.e))


def compute_character_weights(nodes: list[Node]) -> list[float]:
    """Compute each node's character weight from markup hints."""
    content = [
        node for node in nodes if not node.is_furniture and node.chars > node.link_chars
    ]
    landmarks = [node for node in content if node.is_landmark]
    hints = (
        (
            OUTSIDE_HEADLINE_CONTAINER_WEIGHT,
            [n.parent for n in content if n.tag == "h1" and _has_siblings(n)],
        ),
        (OUTSIDE_LANDMARKS_WEIGHT, landmarks),
        (OUTSIDE_MAIN_WEIGHT, [n for n in landmarks if n.is_main]),
        (
            OUTSIDE_HEADED_ARTICLE_WEIGHT,
            [n for n in landmarks if n.tag == "article" and n.has_headline],
        ),
    )
    suspect_mask = _is_within(nodes, [node for node in nodes if node.is_doubtful])
    weights = [
        SUSPECT_CONTAINER_WEIGHT if is_suspect else 1.0 for is_suspect in suspect_mask
    ]
    for penalty, containers in hints:
        if containers:
            pairs = zip(weights, _is_within(nodes, containers), strict=True)
            weights = [
                weight if is_within else weight * penalty for weight, is_within in pairs
            ]
    return weights


def _has_siblings(node: Node) -> bool:
    return len(node.parent.children) > 1


def _is_within(nodes: list[Node], containers: list[Node]) -> list[bool]:
    mask = [False] * len(nodes)
    for container in containers:
        if not mask[container.number]:
            mask[container.number : container.end] = [True] * (
                container.end - container.number
            )
    return mask


class Densities:
    """Per-node ``density`` and ``density_sum`` scores for a page, and its ``densest`` subtree."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes, self.body = nodes, nodes[0]
        self.link_share = max(
            self.body.link_chars / max(self.body.chars, 1), MIN_PAGE_LINK_RATIO
        )
        self.density, self.density_sum, weighted_chars = (
            dict.fromkeys(nodes, 0.0) for _ in range(3)
        )
        self.furniture_chars, self.link_chars = (
            dict.fromkeys(nodes, 0) for _ in range(2)
        )
        for node, weight in zip(
            reversed(nodes), reversed(compute_character_weights(nodes)), strict=True
        ):
            if node.text and node.is_furniture:
                self.furniture_chars[node] = node.chars
            elif node.text:
                self.link_chars[node] = node.link_chars
                weighted_chars[node] = weight * (node.chars - node.link_chars)
            self.density[node] = self._density_with(node, weighted_chars[node])
            if node.parent is not None:
                self.density_sum[node.parent] += self.density[node]
                for counts in (self.furniture_chars, self.link_chars, weighted_chars):
                    counts[node.parent] += counts[node]
        self.densest = max(nodes, key=self.density_sum.get)

    def article_parts(self) -> Iterator[Node]:
        """Yield the densest subtree's container, its headline, and continuations within ``<main>``.

        The threshold uses unweighted densities because markup hints penalise continuations.
        """
        if not self.density_sum[self.densest]:
            return
        threshold = min(map(self._unweighed_density, self.densest.path()))
        main = self._box_around(self.densest)
        yield main
        if main is self.body:
            return
        if not (main.is_landmark or main.has_headline):
            preceding = self.nodes[main.parent.number : main.number]
            yield from [
                node for node in preceding if node.tag == "h1" and not node.is_furniture
            ][-1:]
        stack = [next((node for node in main.path() if node.is_main), self.body)]
        while stack:
            node = stack.pop()
            if node is main or self._unweighed_density(node) < threshold:
                continue
            if not node.holds(main) and self._stands_apart(node, main):
                continue
            if not node.holds(main) and self._continues(node, main):
                yield node
            else:
                stack.extend(node.children)

    def runs(self, part: Node) -> Iterator[Node]:
        """Yield the text runs in an article part, skipping boilerplate and link lists."""
        index = part.number
        while index < part.end:
            node = self.nodes[index]
            if node.is_furniture or (node is not part and self._is_menu(node)):
                index = node.end
                continue
            if node.text:
                yield node
            index += 1

    def _density_with(self, node: Node, plain_chars: float) -> float:
        noise_chars = self.furniture_chars[node] + self.link_chars[node]
        return compute_composite_density(
            plain_chars + noise_chars,
            noise_chars,
            node.tags,
            node.link_tags,
            self.link_share,
        )

    def _unweighed_density(self, node: Node) -> float:
        return self._density_with(node, self._plain_chars(node))

    def _box_around(self, densest: Node) -> Node:
        """Expand a long list, quotation or section to its enclosing article container.

        If one article contributes at least half of a wrapper's density sum, return that article.
        """
        for node in (*densest.path(), *self._dominant_line(densest)):
            if node.tag == "article":
                return node
        return next(
            node
            for node in densest.path()
            if node.tag not in _PROSE_TAGS
            and (node.tag != "section" or node.parent is self.body)
        )

    def _dominant_line(self, node: Node) -> Iterator[Node]:
        while node.children:
            node = max(node.children, key=self.density.get)
            if 2 * self.density[node] < self.density_sum[node.parent]:
                return
            yield node

    def _stands_apart(self, node: Node, main: Node) -> bool:
        """Return whether a node has a suspect name, or a heading without being the next section."""
        is_next_section = (
            node.parent is main.parent
            and (node.tag, node.style) == (main.tag, main.style)
            and not (main.has_headline or main.is_landmark)
            and main.parent.has_headline
        )
        return node.is_doubtful or (node.has_heading and not is_next_section)

    def _continues(self, node: Node, main: Node) -> bool:
        """Return whether a container is a continuation of the main one.

        It must have the same style, or at least half as much prose at a similar density. If a page
        has both ``<main>`` and ``<article>``, its markup is trusted to delimit the article.
        """
        if node.style and (node.tag, node.style) == (main.tag, main.style):
            return True
        if self.body.has_main and main.tag == "article" != node.tag:
            return False
        paragraphs = (
            child
            for child in node.children
            if child.tag in _PROSE_TAGS or not child.tags
        )
        lengths = list(filter(None, map(self._plain_chars, paragraphs)))
        return (
            len(lengths) > 1
            and 2 * sum(lengths) >= self._plain_chars(main)
            and self._unweighed_density(node)
            >= SIMILAR_DENSITY_RATIO * self._unweighed_density(main)
        )

    def _plain_chars(self, node: Node) -> int:
        return node.chars - self.furniture_chars[node] - self.link_chars[node]

    def _is_menu(self, node: Node) -> bool:
        nav_link_chars = self.link_chars[node] - node.cited_chars
        max_link_ratio = MENU_LINK_RATIO * (
            SUSPECT_CONTAINER_WEIGHT if node.is_doubtful else 1
        )
        if nav_link_chars <= max_link_ratio * (node.chars - self.furniture_chars[node]):
            return False
        # Headings, list items and cells can be links. A container or a series of links is a menu.
        return node.link_tags > 2 or (
            node.tag not in _PROSE_TAGS and node.tag not in ("td", "th")
        )
