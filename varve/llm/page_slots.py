"""Locate a page's article among the slots (variable regions) of its host's template."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from varve.llm.page_tree import CONTAINER_TAGS, Block, Element, Page

# A container is the article if it outweighs all other kinds combined, or each by a factor of _LEAD.
# It must also outweigh its same-kind siblings by _LEAD_OVER_LIKE, or they are parts of one article.
_LEAD, _LEAD_OVER_LIKE = 1.5, 4
# If paragraphs outside containers exceed this share, the sibling containers are article parts.
_LOOSE = 0.15
# Weights for a slot's host-wide average prose (relative to one page's) and for the container
# holding the headline.
_HOST_WEIGHT, _HEADLINE_WEIGHT = 3, 2
_HEADINGS = frozenset({"h1", "h2", "h3"})


class TemplateToken(NamedTuple):
    """A token that is frequent on a host, with its parent element and average prose length."""

    token: int
    parent: int | None
    is_text: bool
    equivalence_class: int
    is_ordered: bool
    prose: float


class Template:
    """A host's valid equivalence classes: consistently ordered, with at most one parent class."""

    def __init__(self, tokens: Iterable[TemplateToken] = ()):
        entries = {entry.token: entry for entry in tokens}
        parent_classes = defaultdict(set)
        for entry in entries.values():
            parent = entries.get(entry.parent)
            if (
                parent
                and not entry.is_text
                and parent.equivalence_class != entry.equivalence_class
            ):
                parent_classes[entry.equivalence_class].add(parent.equivalence_class)
        self._classes = {
            token: entry.equivalence_class
            for token, entry in entries.items()
            if entry.is_ordered and len(parent_classes[entry.equivalence_class]) <= 1
        }
        self._variable_prose = self._without_fixed_texts(entries)

    def usual_prose(self, element: Element) -> float:
        """Return the slot's average prose length per page, or 0 if the slot is unknown."""
        return max(0, self._variable_prose.get(element.token, 0))

    def emits(self, block: Block) -> bool:
        """Return whether a block is template text, i.e. always co-occurs with an enclosing element.

        A paragraph that is merely shared by many articles has no such element, so it is kept.
        """
        return self._comes_with(
            block.token,
            (element.token for element in _self_and_ancestors(block.element)),
        )

    def _without_fixed_texts(
        self, entries: Mapping[int, TemplateToken]
    ) -> dict[int, float]:
        """Return each slot's average non-template prose length, at least that of any nested slot."""

        def iter_ancestors(entry: TemplateToken) -> Iterator[int]:
            while entry := entries.get(entry.parent):
                yield entry.token

        prose = {
            token: entry.prose for token, entry in entries.items() if not entry.is_text
        }
        for text in entries.values():
            if text.is_text and self._comes_with(text.token, iter_ancestors(text)):
                for token in iter_ancestors(text):
                    prose[token] -= text.prose
        for descendant in prose:
            for token in iter_ancestors(entries[descendant]):
                prose[token] = max(prose[token], prose[descendant])
        return prose

    def _comes_with(self, token: int, ancestors: Iterable[int]) -> bool:
        return token in self._classes and self._classes[token] in map(
            self._classes.get, ancestors
        )


def extract_article_blocks(page: Page, template: Template) -> list[Block]:
    """Return the headline and the blocks in the article slot, excluding template text.

    If the template text exceeds the slot's average prose length, the host's pages are duplicates of
    one article and the template is unreliable, so extraction is retried without it. The threshold
    is much higher for a page with no text of its own, since it may simply have no article.
    """
    content_blocks = non_boilerplate_blocks(page)
    variable_blocks = [block for block in content_blocks if not template.emits(block)]
    slots = _Slots(page, variable_blocks, template)
    slot = slots.article()
    widgets = slots.widgets(slot, labels=filter(template.emits, content_blocks))
    subtree = _subtree_elements(
        page, slot, _find_link_lists(page, content_blocks) | widgets
    )
    article = [block for block in variable_blocks if block.element in subtree]
    template_chars = _prose_length(
        block for block in content_blocks if block.element in subtree
    ) - _prose_length(article)
    if template_chars > template.usual_prose(slot) * (
        1 if article else _LEAD_OVER_LIKE
    ):
        return extract_article_blocks(page, Template())
    ancestors = set(_self_and_ancestors(slot))
    return [
        block
        for block in variable_blocks
        if block.element in subtree
        or block.element.tag == "h1"
        and block.element.parent in ancestors
    ]


def non_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the blocks that are not marked up as menus, ads, comments or similar boilerplate."""
    subtree = _subtree_elements(
        page, page.elements[0], {e for e in page.elements if e.is_furniture}
    )
    return [block for block in page.blocks if block.element in subtree]


def subtree_prose_lengths(page: Page, blocks: list[Block]) -> Mapping[Element, int]:
    """Count the non-link characters of ``blocks`` in each element's subtree.

    Same-kind siblings with several blocks each are treated as repeated records, such as comments,
    and only the largest is counted.
    """
    n_blocks = _subtree_totals(page, ((block.element, 1) for block in page.blocks))
    lengths = defaultdict(int)
    max_record_lengths = defaultdict(int)
    for block in blocks:
        lengths[block.element] += len(block.text) - block.link_chars
    for element in reversed(page.elements[1:]):
        if increment := lengths.get(element):
            if n_blocks[element] > 1:
                increment = max(
                    0, increment - max_record_lengths[element.parent, element.kind]
                )
                max_record_lengths[element.parent, element.kind] += increment
            lengths[element.parent] += increment
    return lengths


class _Slots:
    """A page's nested slots, weighted by their prose length on this page and across the host."""

    def __init__(self, page: Page, variable_blocks: list[Block], template: Template):
        self._root = page.elements[0]
        self._template = template
        self._own = subtree_prose_lengths(page, variable_blocks)
        headlines = (
            block.element for block in variable_blocks if block.element.tag == "h1"
        )
        self._headed = set(_self_and_ancestors(next(headlines, None)))

    def article(self) -> Element:
        """Find the article slot by descending while one container holds most of the prose."""
        slot = self._root
        while slot.tag != "article":
            weights, non_container_weight = self._weights(slot)
            best = max(weights, key=weights.get, default=None)
            total = non_container_weight + sum(weights.values())
            if best is None or not (best.children or self._template.usual_prose(best)):
                break
            if not _is_dominant(best, weights):
                break
            if (
                best.tag not in ("article", "main")
                and non_container_weight > total * _LOOSE
            ):
                break
            slot = best
        return slot

    def widgets(self, slot: Element, labels: Iterable[Block]) -> set[Element]:
        """Return a slot's minor containers that start with a template label or repeat a record."""
        weights, non_container_weight = self._weights(slot)
        by_kind = _sums_by_kind(weights)
        max_weight = max([non_container_weight, *by_kind.values()])
        candidates = (
            child
            for child in weights
            if by_kind[child.kind] < max_weight and child.tag != "table"
        )
        labelled = {
            element
            for label in labels
            for depth, element in zip((1, 2), _self_and_ancestors(label.element))
            if element.position + depth == label.position
        }
        return {
            child
            for child in candidates
            if child in labelled or _has_repeated_records(child)
        }

    def _weights(self, slot: Element) -> tuple[dict[Element, float], float]:
        """Return the weight of each child container, and the weight of the text outside them."""
        children = [child for child in slot.children if not child.is_furniture]
        host_weights = {
            c.token: _HOST_WEIGHT * self._template.usual_prose(c) for c in children
        }
        weights = {
            c: self._own[c] + host_weights[c.token]
            for c in children
            if c.tag in CONTAINER_TAGS
        }
        non_container_weight = (
            self._own[slot] + sum(host_weights.values()) - sum(weights.values())
        )
        for container in self._headed.intersection(weights):
            weights[container] *= _HEADLINE_WEIGHT
        return weights, non_container_weight


def _is_dominant(best: Element, weights: Mapping[Element, float]) -> bool:
    by_kind = _sums_by_kind(weights)
    same_kind_weight = by_kind.pop(best.kind) - weights[best]
    other_kinds_threshold = min(
        by_kind.total(), _LEAD * max(by_kind.values(), default=0)
    )
    return weights[best] > max(
        other_kinds_threshold, _LEAD_OVER_LIKE * same_kind_weight
    )


def _sums_by_kind(weights: Mapping[Element, float]) -> Counter:
    sums = Counter()
    for container, weight in weights.items():
        sums[container.kind] += weight
    return sums


def _has_repeated_records(container: Element) -> bool:
    """Return whether a container holds several records of the same kind.

    A record is a child container with parts of different kinds and, unlike a section, no heading.
    """
    record_counts = Counter(
        child.kind
        for child in container.children
        if child.tag in ("article", "div")
        and len({part.kind for part in child.children}) + child.has_text > 1
        and _HEADINGS.isdisjoint(part.tag for part in child.children)
    )
    return max(record_counts.values(), default=0) > 1


def _find_link_lists(page: Page, blocks: list[Block]) -> set[Element]:
    """Find lists and containers that are mostly link text, i.e. menus not marked up as such."""
    link_excess = _subtree_totals(
        page, ((b.element, 2 * b.link_chars - len(b.text)) for b in blocks)
    )
    return {
        e
        for e, excess in link_excess.items()
        if excess > 0 and (e.children or e.tag in CONTAINER_TAGS)
    }


def _prose_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _subtree_elements(
    page: Page, root: Element, excluded: set[Element]
) -> set[Element]:
    subtree = {root}
    for element in page.elements:
        if element.parent in subtree and element not in excluded:
            subtree.add(element)
    return subtree


def _subtree_totals(
    page: Page, amounts: Iterable[tuple[Element, int]]
) -> Mapping[Element, int]:
    totals = defaultdict(int)
    for element, amount in amounts:
        totals[element] += amount
    for element in reversed(page.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals
