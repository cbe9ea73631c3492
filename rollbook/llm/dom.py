"""Parse HTML into a tree of blocks and flag boilerplate based on the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

# Every alternative can also end at the end of input, so malformed markup is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s>])
             (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?。！？][\"'”’)]*\Z")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories. Any other element is treated as a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input "
    "ins kbd link mark math meta mi mn mo mrow nobr param picture q rp rt ruby s samp small source "
    "span strike strong sub sup time track tt u var wbr".split()
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset("body br head hr html".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Tags, ARIA roles and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup related replies reply share sharing side sidebar signup social subscribe "
    "toolbar topbar".split()
)
# Words that only describe a block's position or shape, and name prefixes that denote page state.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry form icons inline "
    "item items leaderboard left links list main page panel post posts primary reader right "
    "section site slot stories story thread top unit user widget wrap wrapper".split()
)
_STATE_WORDS = frozenset("category has is no tag with".split())
# Words that mark a block as possible boilerplate wherever they appear in a class name or id.
_SUSPECT_WORDS = _BOILERPLATE_WORDS - {"header"} | {"teaser", "widget"}
# Headings that introduce boilerplate sections.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies)( \(\d+\))?:?|leave a (comment|reply)|advertisement"
    r"|related (articles|links|posts|stories)",
    re.IGNORECASE,
)


class Node:
    """A block element, or a ``#text`` node holding one text run between block boundaries.

    ``chars``, ``link_chars``, ``tags`` and ``link_tags`` are subtree totals. Formatting tags such
    as ``<b>`` are not counted, since they do not indicate a block's purpose. ``cited_chars`` counts
    link text within sentences. ``is_furniture`` flags boilerplate, and ``is_doubtful`` flags a
    class name or id that at least partly suggests boilerplate.
    """

    text = style = ""
    chars = link_chars = cited_chars = tags = link_tags = 0
    is_furniture = is_doubtful = is_header = is_landmark = is_main = False
    has_headline = has_heading = has_main = has_paragraph = False

    def __init__(self, tag: str, parent: Node | None, number: int) -> None:
        self.tag = tag
        self.parent = parent
        self.number = number
        self.children: list[Node] = []
        self.end = number + 1

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node is not None:
            yield node
            node = node.parent

    def holds(self, other: Node) -> bool:
        """Return whether ``other`` is this node or one of its descendants."""
        return self.number <= other.number < self.end


def parse(html: str) -> list[Node]:
    """Return all nodes in document order, body first. A subtree is ``nodes[node.number : node.end]``."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6)), strict=True
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_run()
    _aggregate_subtree_stats(builder.nodes)
    _mark_boilerplate_by_heading(builder.nodes)
    _propagate_boilerplate(builder.nodes)
    return builder.nodes


class _TreeBuilder:
    """Builds the node tree, handling missing or unmatched end tags as browsers do."""

    def __init__(self) -> None:
        self.nodes = [Node("body", None, 0)]
        self.block, self.is_muted = self.nodes[0], False
        self.stack: list[tuple[str, Node, bool]] = []
        self.open_tags: Counter[str] = Counter()
        self.run: list[str] = []
        self.run_links: list[str] = []

    def open(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_self_closing = raw_attributes.endswith("/") and tag != "a"
        if tag in _CONTROL_TAGS:
            if not is_self_closing:
                self._push(tag, self.block, True)
        elif tag in _INLINE_TAGS:
            if tag == "a":
                self.close("a")
            if (tag == "span" and not is_self_closing) or (
                tag == "a" and "href" in attributes
            ):
                is_advert = not _ADVERT_WORDS.isdisjoint(
                    _match_boilerplate_names(_tokenise_class_and_id(attributes))
                )
                self._push(tag, self.block, is_advert or _is_hidden(attributes))
        elif tag in _BREAK_TAGS or is_self_closing:
            self.end_run()
        else:
            self._open_block(tag, attributes)

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        if not self.open_tags["svg"]:
            while self.block.tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ) and not tag.startswith("opt"):
                self.close(self.block.tag)
        self.end_run()
        node = self._add_node(tag)
        node.style = attributes.get("class", "")
        node.has_headline = tag == "h1"
        node.has_heading = node.has_headline or tag in _SUBHEADING_TAGS
        node.is_main = node.has_main = tag == "main" or attributes.get("role") == "main"
        node.is_landmark = node.has_main or tag == "article"
        token_sets = _tokenise_class_and_id(attributes)
        node.is_doubtful = not node.is_landmark and any(
            _SUSPECT_WORDS & tokens for tokens in token_sets
        )
        boilerplate_signals = _BOILERPLATE_TAGS & {tag} | _BOILERPLATE_ROLES & {
            attributes.get("role")
        }
        boilerplate_signals |= _match_boilerplate_names(token_sets)
        node.is_header = boilerplate_signals == {"header"}
        is_in_landmark = self.open_tags["article"] or self.open_tags["main"]
        node.is_furniture = bool(boilerplate_signals) and not (
            node.is_header and is_in_landmark
        )
        self._push(tag, node, _is_hidden(attributes))

    def close(self, tag: str) -> None:
        if not self.open_tags[tag]:
            if tag == "p":
                self.end_run()
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, outer_block, was_muted = self.stack.pop()
            self.open_tags[closed_tag] -= 1
            if outer_block is not self.block:
                self.end_run()
            self.block, self.is_muted = outer_block, was_muted

    def add_text(self, raw_text: str) -> None:
        if not self.is_muted:
            self.run.append(unescape(raw_text))
            if self.open_tags["a"] and (words := self.run[-1].split()):
                self.run_links.append(" ".join(words))

    def end_run(self) -> None:
        if not self.run or self.is_muted:
            return
        if text := " ".join("".join(self.run).split()):
            node = self._add_node("#text")
            node.text, node.chars = text, len(text)
            node.link_chars = sum(map(len, self.run_links))
            node.tags = node.link_tags = len(self.run_links)
            if self.run_links and _is_sentence(text, self.run_links):
                node.cited_chars = node.link_chars
        self.run, self.run_links = [], []

    def _push(self, tag: str, block: Node, suppress_text: bool) -> None:
        self.stack.append((tag, self.block, self.is_muted))
        self.open_tags[tag] += 1
        self.block, self.is_muted = block, self.is_muted or suppress_text

    def _add_node(self, tag: str) -> Node:
        node = Node(tag, self.block, len(self.nodes))
        self.block.children.append(node)
        self.nodes.append(node)
        return node


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_sentence(text: str, link_texts: list[str]) -> bool:
    """Return whether the text ends with sentence punctuation and has letters outside its links."""
    if not _SENTENCE_END_PATTERN.search(text[-4:]):
        return False
    return sum(map(str.isalpha, text)) > sum(map(str.isalpha, "".join(link_texts)))


def _tokenise_class_and_id(attributes: dict[str, str]) -> list[set[str]]:
    """Split each class name and the id into lowercase words, skipping names with a state prefix."""
    if not attributes:
        return []
    raw_names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenised_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for name in raw_names
    )
    return [
        set(words) for words in tokenised_names if _STATE_WORDS.isdisjoint(words[:1])
    ]


def _match_boilerplate_names(token_sets: list[set[str]]) -> set[str]:
    """Return the boilerplate words from names made up of only boilerplate and layout words.

    For example, "share-bar" matches but "share-price" does not.
    """
    keyword_sets = (tokens - _LAYOUT_WORDS for tokens in token_sets)
    return {
        word
        for keywords in keyword_sets
        if keywords <= _BOILERPLATE_WORDS
        for word in keywords
    }


def _aggregate_subtree_stats(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.end = max(parent.end, node.end)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.cited_chars += node.cited_chars
        # Count a text node with siblings as an implicit paragraph.
        parent.tags += node.tags + (not node.text or len(parent.children) > 1)
        parent.link_tags += node.link_tags
        parent.has_headline |= node.has_headline
        parent.has_heading |= node.has_heading
        parent.has_main |= node.has_main
        parent.has_paragraph |= node.tag == "p"


def _mark_boilerplate_by_heading(nodes: list[Node]) -> None:
    """Flag blocks that start with a heading such as "3 comments" as boilerplate."""
    for block, heading, text_node in zip(nodes[1:], nodes[2:], nodes[3:], strict=False):
        if (
            heading.tag in _SUBHEADING_TAGS
            and heading.parent is block
            and text_node.parent is heading
        ):
            block.is_furniture |= bool(
                _BOILERPLATE_HEADING_PATTERN.fullmatch(text_node.text)
            )


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate the boilerplate flag to descendants, unless the element wraps the main content.

    An element wraps the content if it contains ``<main>``, or contains the headline and is either
    most of the page or an ``<article>``. So does a form or div covering most of a page with no
    unflagged text and no ``<article>`` elsewhere. A header that contains the headline and has
    sibling paragraphs is treated as content.
    """
    in_boilerplate = {nodes[0]: False}
    for node in nodes[1:]:
        in_boilerplate[node] = node.is_furniture or in_boilerplate[node.parent]
    has_no_article = all(
        in_boilerplate[node] for node in nodes if node.text or node.is_landmark
    )
    for node in nodes[1:]:
        if node.parent.is_furniture:
            node.is_furniture = True
        elif node.has_main or (
            node.has_headline and (node.is_landmark or _is_content_header(node))
        ):
            node.is_furniture = False
        elif (
            node.is_furniture
            and node.tag != "header"
            and node.chars > nodes[0].chars / 2
        ):
            is_fallback_content = (
                has_no_article and node.tag in ("div", "form") and node.tags > 1
            )
            node.is_furniture = not (node.has_headline or is_fallback_content)
            has_no_article = False


def _is_content_header(node: Node) -> bool:
    return (
        node.is_header and node.parent.has_paragraph and node.parent.parent is not None
    )
