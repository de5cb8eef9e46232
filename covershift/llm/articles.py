"""Extract the main article from a page by scoring its slot tree against the host's template.

A slot is a container element. Slots in the template are scored by their mean content across the
host's pages, excluding fixed template text. A long legal notice therefore never outscores a short
article, and a slot that is a menu on the host's other pages is treated as one here too. Slots
missing from the template are scored from the current page alone.

An element is excluded based on its tag or name only if it does not wrap the page's content.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Set
from typing import NamedTuple

from covershift.llm.markup import HEADING_TAGS, Block, Element, ElementKind, Page

# Tags that label the content after them, and tags for list items and table cells.
_LABEL_TAGS = HEADING_TAGS | {"caption", "dt", "summary", "th"}
_ITEM_TAGS = {"dd", "li", "td"}
# Strength of the markup signal that an element contains the main content.
_ARTICLE, _HEADLINE, _CERTAIN = 1, 2, 3


class Template(NamedTuple):
    """A host's ``fixed`` tokens, and the mean prose and link text length of its ``slots``."""

    fixed: Set[int] = frozenset()
    slots: Mapping[int, tuple[float, float]] = {}


class _Slot:
    """A container node with its own ``prose`` length and aggregates over its subtree."""

    def __init__(self, element: Element, parent: "_Slot | None"):
        self.element = element
        self.parent = parent
        self.children = []
        self.prose = self.all_prose = self.all_links = self.n_links = self.n_filled = 0
        self.tags, self.all_tags = set(), set()
        self.mark = self.free_mark = 0
        self.is_live = True

    def ancestors(self) -> Iterator["_Slot"]:
        """Yield this slot and its ancestors, innermost first."""
        slot = self
        while slot:
            yield slot
            slot = slot.parent

    @property
    def is_menu(self) -> bool:
        """Whether the slot is mostly links. Requires several, unless its name is also suspect."""
        has_enough_links = self.n_links > (self.element.kind is ElementKind.PLAIN)
        return (
            has_enough_links
            and self.all_links > self.all_prose
            and "td" not in self.all_tags
        )


def _build_slot_tree(page: Page, template: Template) -> dict[Element, _Slot]:
    slots, blocks_by_slot = {}, defaultdict(list)
    for element in page.elements:
        if element.slot is element:
            slots[element] = slot = _Slot(
                element, element.parent and slots[element.parent.slot]
            )
            if slot.parent:
                slot.parent.children.append(slot)
    for block in page.blocks:
        blocks_by_slot[block.element.slot].append(block)
    for element, slot in reversed(slots.items()):
        blocks = blocks_by_slot[element]
        content = [block for block in blocks if block.token not in template.fixed]
        lengths = sum(block.prose for block in content), sum(
            block.link_chars for block in content
        )
        slot.prose, link_chars = template.slots.get(element.token, lengths)
        if element.article and not slot.prose:
            slot.prose = sum(block.prose for block in blocks)
        slot.tags = {block.element.tag for block in blocks}
        slot.all_tags |= slot.tags
        slot.all_prose += slot.prose
        slot.all_links += link_chars
        slot.n_links += sum(block.n_links for block in blocks)
        slot.n_filled += len(content)
        signal = _score_article_tag(element.tag, slot.all_tags)
        slot.mark, slot.free_mark = max(slot.mark, signal), max(slot.free_mark, signal)
        if (parent := slot.parent) and element.kind is not ElementKind.HIDDEN:
            parent.mark = max(parent.mark, slot.mark)
            parent.all_prose += slot.all_prose
            if element.kind < ElementKind.LAYOUT:
                parent.free_mark = max(parent.free_mark, slot.free_mark)
                parent.all_tags |= slot.all_tags
                parent.all_links += slot.all_links
                parent.n_links += slot.n_links
                parent.n_filled += slot.n_filled
    return slots


def _score_article_tag(tag: str, subtree_tags: set[str]) -> int:
    has_headline = "h1" in subtree_tags and not subtree_tags <= HEADING_TAGS
    return (
        _CERTAIN
        if tag == "main"
        else _ARTICLE * (tag == "article") + _HEADLINE * has_headline
    )


def _mark_boilerplate(root: _Slot, descendants: list[_Slot]) -> None:
    """Mark boilerplate, except slots with most of the prose and no stronger signal outside."""
    best_signals = {root: root.free_mark}
    for slot in descendants:
        kind = slot.element.kind
        outer_signal = best_signals[slot.parent]
        slot.is_live = slot.parent.is_live and kind is not ElementKind.HIDDEN
        if slot.is_live and kind >= ElementKind.LAYOUT:
            if kind is ElementKind.LAYOUT:
                may_wrap = (
                    slot.mark > outer_signal
                    or not outer_signal
                    and "p" in slot.all_tags
                )
            else:
                may_wrap = slot.mark > max(outer_signal, _ARTICLE)
            has_most_prose = 2 * slot.all_prose > root.all_prose
            slot.is_live = may_wrap and (has_most_prose or slot.mark == _CERTAIN)
        best_signals[slot] = max(outer_signal, slot.free_mark)


def _score_slot(slot: _Slot) -> float:
    """Score a slot by its own and its children's prose. Tags and names only scale the score."""
    children = slot.children if slot.parent else []
    score = slot.prose + sum(child.prose for child in children if child.is_live) / 2
    score *= (4 if slot.element.article else 1) * (2 if "h1" in slot.tags else 1)
    return score if slot.element.kind is ElementKind.PLAIN else score / 2


def _is_continuation(sibling: _Slot, part: _Slot) -> bool:
    """Return whether ``sibling`` is structured like ``part`` and so continues the article."""
    if (
        not sibling.is_live
        or sibling.is_menu
        or sibling.element.role != part.element.role
    ):
        return False
    if "p" in part.all_tags:
        return "p" in sibling.all_tags and sibling.all_prose > 0
    return 4 * sibling.all_prose >= part.all_prose


def _parts(best_slot: _Slot) -> list[_Slot]:
    """Expand the top-scoring slot into the list of slots that make up the article."""
    ancestors = [*best_slot.ancestors()][:-1]
    for tag in ("article", "main"):
        if matches := [slot for slot in ancestors if slot.element.tag == tag]:
            return matches[-1:]
    part = next((slot for slot in ancestors if "h1" in slot.tags), best_slot)
    if part.element.tag == "td":
        is_layout = part.all_tags != {"td"} or part.n_filled > 1
        return [part if is_layout else part.parent]
    while (
        part.parent and part.parent.parent and part.parent.all_prose == part.all_prose
    ):
        part = part.parent
    siblings = part.parent.children if part.parent else [part]
    parts = [slot for slot in siblings if slot is part or _is_continuation(slot, part)]
    if not any("h1" in slot.all_tags for slot in parts):
        preceding = [
            slot for slot in siblings[: siblings.index(parts[0])] if slot.is_live
        ][-1:]
        parts[:0] = [
            slot for slot in preceding if "h1" in slot.all_tags and slot.n_filled
        ]
    return parts


def _remove_template_text(
    blocks: list[Block], slots: dict[Element, _Slot], fixed: Set[int]
) -> list[Block]:
    """Remove template text around the article and template-only containers within it.

    Subheadings, items and paragraphs that merely recur across the host's articles are kept.
    """
    content = [block for block in blocks if block.token not in fixed]
    if len(content) == len(blocks):
        return blocks
    if 2 * sum(len(block.text) for block in content) < sum(
        len(block.text) for block in blocks
    ):
        # Mostly fixed text with article markup means the host's pages are versions of one article.
        if any(
            b.element.article or b.element.tag == "h1" and b.token in fixed
            for b in blocks
        ):
            return blocks
    body_idx = [
        i
        for i, b in enumerate(blocks)
        if b.token not in fixed and b.element.tag != "h1"
    ]
    first = min(body_idx, default=0)
    last = max(body_idx, default=0)
    item_parents = {
        block.element.parent for block in content if block.element.tag in _ITEM_TAGS
    }

    def should_keep(index: int, element: Element) -> bool:
        if element.tag in _LABEL_TAGS:
            return index < last
        if element.tag in _ITEM_TAGS:
            return element.parent in item_parents or first < index < last
        return first < index < last and slots[element.slot].n_filled > 0

    return [
        b
        for i, b in enumerate(blocks)
        if b.token not in fixed or should_keep(i, b.element)
    ]


def main_text(source: str, template: Template = Template()) -> str:
    """Extract a page's article text, joining its blocks with single spaces."""
    page = Page(source)
    slots = _build_slot_tree(page, template)
    root, *descendants = slots.values()
    _mark_boilerplate(root, descendants)
    best_slot = max((slot for slot in slots.values() if slot.is_live), key=_score_slot)
    parts = _parts(best_slot)
    ancestors = set(best_slot.ancestors())
    for slot in descendants:
        slot.is_live &= slot.parent.is_live and (slot in ancestors or not slot.is_menu)

    def get_live_blocks(start: int, end: int) -> list[Block]:
        return [
            block
            for block in page.blocks[start:end]
            if slots[block.element.slot].is_live
        ]

    blocks = [
        b
        for p in parts
        for b in get_live_blocks(p.element.first_block, p.element.end_block)
    ]
    if blocks and not any(block.element.tag == "h1" for block in blocks):
        before = get_live_blocks(0, parts[0].element.first_block)
        headlines = [
            b for b in before if b.element.tag == "h1" and b.token not in template.fixed
        ]
        blocks[:0] = headlines[-1:]
    return " ".join(
        block.text for block in _remove_template_text(blocks, slots, template.fixed)
    )
