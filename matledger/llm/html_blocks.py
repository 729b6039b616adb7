"""Extract features from each leaf block of an HTML page for a sequence model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from matledger.llm.html_hints import (
    CONTENT_HINT,
    BOILERPLATE_HINTS,
    LANDMARK_HINTS,
    parse_caption_hint,
)
from matledger.llm.html_tree import ROOT, Element, Leaf, Tree

# Blocks inside these elements are treated as direct children of the enclosing element.
_GROUPING_TAGS = frozenset("blockquote dd dl li ol ul".split())
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_CONTENT_HINTS = LANDMARK_HINTS | {CONTENT_HINT}
_SITE_HEADER_HINTS = frozenset({"in:header", "named:header"})
# These may wrap a whole page, so they are weaker signals around an article than inside or beside it.
_WRAPPER_HINTS = {"in:form": _CONTENT_HINTS, "named:sidebar": LANDMARK_HINTS}


class Block(NamedTuple):
    """Text with no nested block-level tags. ``context`` holds hints inherited from ancestors."""

    text: str
    tag: str
    context: frozenset[str]
    container: int
    link_share: float

    @property
    def in_landmark(self) -> bool:
        """Whether the block is inside an article landmark and has no boilerplate hints."""
        return (
            bool(self.context & LANDMARK_HINTS) and not self.context & BOILERPLATE_HINTS
        )


class Page:
    """Any string parsed into HTML ``blocks``. ``story`` is the index range of the main article."""

    def __init__(self, html: str):
        self._tree = tree = Tree(html)
        _clear_wrapper_hints(tree)
        self.blocks = list(_blocks(tree))
        prose_chars = Counter[int]()
        self._links_over_prose = Counter[int]()
        for block, leaf in zip(self.blocks, tree.leaves):
            prose_chars[block.container] += (
                0 if block.context & BOILERPLATE_HINTS else leaf.plain_chars
            )
            self._links_over_prose[block.container] += (
                len(leaf.text) - 2 * leaf.plain_chars
            )
        self._fullest = max(+prose_chars, key=prose_chars.get, default=None)
        self._headline = self._find_headline()
        article = self._find_story()
        self.story = range(article.first, article.end)

    def features(self) -> Iterator[list[str]]:
        """Yield feature names describing each block's ancestors, text and position in the page."""
        body_indices = [
            i for i, block in enumerate(self.blocks) if block.container == self._fullest
        ]
        has_landmark = any(block.in_landmark for block in self.blocks)
        content_hint_only = not has_landmark and any(
            CONTENT_HINT in block.context for block in self.blocks
        )
        headline_idx = self._headline
        for idx, (text, tag, context, container, link_share) in enumerate(self.blocks):
            base_features = [
                *context,
                f"tag:{tag}",
                f"words:{min(text.count(' ').bit_length(), 7)}",
                f"links:{round(link_share * 3)}",
                f"sentence:{text[-1] in '.!?。'}",
            ]
            flags = {
                "headline": idx == headline_idx,
                "in_furniture": context & BOILERPLATE_HINTS,
                "outside_story": idx not in self.story,
                "outside_headed_story": headline_idx is not None
                and idx not in self.story,
                "in_headed_story": headline_idx is not None and idx in self.story,
                "outside_landmark": has_landmark and not context & LANDMARK_HINTS,
                "outside_content": content_hint_only and CONTENT_HINT not in context,
                "before_headline": headline_idx is not None and idx < headline_idx,
                "in_fullest_container": container == self._fullest,
                "before_fullest_container": body_indices and idx < body_indices[0],
                "after_fullest_container": body_indices and idx > body_indices[-1],
                "among_links": self._links_over_prose[container] > 0,
                "repeats_title": _matches_title(self._tree, text),
                "copyright": "©" in text,
            }
            yield base_features + [flag for flag, is_set in flags.items() if is_set]

    def _find_headline(self) -> int | None:
        """Return the block index of the heading most likely to be the article's headline."""
        scores = {
            idx: (score, block.in_landmark)
            for idx, (block, leaf) in enumerate(zip(self.blocks, self._tree.leaves))
            if (score := _score_headline(self._tree, leaf))
            > bool(block.context & _SITE_HEADER_HINTS)
            and not block.context & BOILERPLATE_HINTS
        }
        return max(scores, key=scores.get, default=None)

    def _find_story(self) -> Element:
        """Return the headline's article, else an element containing the headline and main text."""
        tree, headline_idx = self._tree, self._headline
        ancestors = list(tree.outward(self._fullest or ROOT))
        if headline_idx is not None:
            for element in tree.outward(tree.leaves[headline_idx].element):
                if "in:article" in element.hints and element.end > headline_idx + 1:
                    return element
            ancestors = [
                element
                for element in ancestors
                if element.first <= headline_idx < element.end
            ]
        hinted = [element for element in ancestors if element.hints & LANDMARK_HINTS]
        hinted += [element for element in ancestors if CONTENT_HINT in element.hints]
        return next(
            element for element in hinted + ancestors if element.tag != "section"
        )


def _blocks(tree: Tree) -> Iterator[Block]:
    contexts, containers = [frozenset[str]()], [ROOT]
    for element in tree.elements[1:]:
        parent = element.parent
        contexts.append(_merge_context(element.hints, contexts[parent]))
        containers.append(
            containers[parent]
            if tree.elements[parent].tag in _GROUPING_TAGS
            else parent
        )
    caption_ends = Counter[str]()
    for leaf_idx, (text, element_idx, link_share) in enumerate(tree.leaves):
        tag = tree.elements[element_idx].tag
        context = contexts[element_idx]
        if tag not in ("h1", "li", "td", "th") and (hint := parse_caption_hint(text)):
            caption_ends[hint] = max(
                caption_ends[hint], _find_caption_scope_end(tree, leaf_idx, hint)
            )
        if active_hints := [
            hint for hint, end in caption_ends.items() if leaf_idx < end
        ]:
            context = context.union(active_hints)
        yield Block(text, tag, context, containers[element_idx], link_share)


def _find_caption_scope_end(tree: Tree, leaf_idx: int, hint: str) -> int:
    """Return the exclusive end index of the blocks a caption applies to.

    A caption applies to the container it starts; a comments heading, to the rest of its container.
    """
    leaf = tree.leaves[leaf_idx]
    container = next(
        (e for e in tree.outward(leaf.element) if e.end > leaf_idx + 1),
        tree.elements[ROOT],
    )
    precedes_headline = any(
        _score_headline(tree, next_leaf)
        for next_leaf in tree.leaves[leaf_idx + 1 : leaf_idx + 2]
    )
    starts_container = (
        container.first == leaf_idx
        and not container.hints & _CONTENT_HINTS
        and container.tag not in ("body", "html")
    )
    is_comments_heading = (
        hint == "named:comment" and tree.elements[leaf.element].tag in _SUBHEADING_TAGS
    )
    extends_scope = (
        (starts_container or is_comments_heading)
        and not precedes_headline
        and not leaf.link_share
    )
    return container.end if extends_scope else leaf_idx + 1


def _clear_wrapper_hints(tree: Tree) -> None:
    """Remove boilerplate hints from article wrappers, such as ``<div class="page nav-open">``.

    Each boilerplate element forms a region, as does the rest of the page. A boilerplate region is
    taken to contain the article if it has more prose than the rest and at least as good a headline.
    """
    regions = [ROOT]
    for element_idx, element in enumerate(tree.elements[1:], 1):
        regions.append(
            element_idx
            if element.hints & BOILERPLATE_HINTS
            else regions[element.parent]
        )
    scores = Counter[int]()
    prose_chars = Counter[int]()
    for leaf in tree.leaves:
        region = regions[leaf.element]
        scores[region] = max(scores[region], _score_headline(tree, leaf))
        prose_chars[region] += leaf.plain_chars
    candidates = [
        r
        for r in +scores
        if scores[r] >= scores[ROOT] and prose_chars[r] > prose_chars[ROOT]
    ]
    for element in tree.outward(
        max(candidates, key=lambda r: (scores[r], prose_chars[r]), default=ROOT)
    ):
        if element.hints & BOILERPLATE_HINTS:
            element.hints = element.hints - BOILERPLATE_HINTS | {"wrapped"}


def _score_headline(tree: Tree, leaf: Leaf) -> int:
    """Score a headline candidate: 2 for a heading matching the page title, plus 1 for ``h1``."""
    tag = tree.elements[leaf.element].tag
    is_heading = tag == "h1" or tag in _SUBHEADING_TAGS
    return 2 * (is_heading and _matches_title(tree, leaf.text)) + (tag == "h1")


def _matches_title(tree: Tree, text: str) -> bool:
    return 2 * len(text) >= len(tree.title) and text in tree.title


def _merge_context(hints: set[str], parent_context: frozenset[str]) -> frozenset[str]:
    """Merge ``hints`` into the parent context, relabeling those whose meaning nesting changes."""
    if not hints:
        return parent_context
    if parent_context & _CONTENT_HINTS:
        hints = {
            "article_header" if name in _SITE_HEADER_HINTS else name for name in hints
        }
    wrapper_hints = {
        name
        for name in parent_context
        if not hints.isdisjoint(_WRAPPER_HINTS.get(name, ()))
    }
    return (parent_context - wrapper_hints).union(
        hints, ["wrapped"] if wrapper_hints else ()
    )
