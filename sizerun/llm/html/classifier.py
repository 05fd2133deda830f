"""A logistic classifier that scores each block of a page by its log-odds of being main content."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from sizerun.llm.html.blocks import Block, Element, parse_page

# Initial weights for the text and structure features.
_TEXT_WEIGHTS = {
    "constant": -2.0,
    "log_words": 0.8,
    "link_share": -6.0,
    "ends_sentence": 0.8,
    "is_heading": 1.0,
    "is_title": 2.0,
    "reads_as_notice": -2.0,
}
_STRUCTURE_WEIGHTS = {
    "in_furniture": -16.0,
    "in_marked_content": 3.0,
    "outside_marked_content": -5.0,
    "in_main_element": 3.5,
    "outside_main_element": -3.0,
}

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_TEXT_TAGS = frozenset(
    [*_HEADINGS, "blockquote", "dd", "dl", "dt", "li", "ol", "p", "pre", "ul"]
)
_SENTENCE_ENDS = tuple('.!?:"”»。')
_NOTICE = re.compile(
    r"©|\b(?:advertisement|all rights reserved|log in|newsletter|privacy policy|sign up|sponsored"
    r"|subscribe|terms of (?:service|use)|uses? cookies)\b"
)
_NOTICE_CHARS = 200

# Ignore boilerplate markup on an element containing the title and this fraction of the page's text.
_WRAPPER_SHARE = 0.5

# Trust content markup if it covers the title or this fraction of the non-boilerplate text.
_MARKED_CONTENT_SHARE = 0.2


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic model with weights for `text_features` and `structure_features`."""

    text_weights: tuple[float, ...] = tuple(_TEXT_WEIGHTS.values())
    place_weights: tuple[float, ...] = tuple(_STRUCTURE_WEIGHTS.values())

    def log_odds(
        self, blocks: Sequence[Block], elements: Sequence[Element]
    ) -> np.ndarray:
        """Return the log-odds that each block of a page is main content."""
        text_logits = text_features(blocks) @ self.text_weights
        return text_logits + structure_features(blocks, elements) @ self.place_weights

    def fit(self, pages: Iterable[str], l2_penalty: float = 0.05) -> Self:
        """Fit the text weights, using content and boilerplate markup as weak labels.

        Structure features are excluded from the fit, so the weights generalize to pages without
        such markup. They are regularized towards the current weights, which are left unchanged if
        no block is labelled.
        """
        samples, labels = [], []
        for blocks, elements in map(parse_page, pages):
            is_boilerplate, is_content = structure_features(blocks, elements).T[:2] > 0
            samples.extend(text_features(blocks)[is_boilerplate | is_content])
            labels.extend(is_content[is_boilerplate | is_content])
        if not labels:
            return self
        features = np.array(samples)
        prior = np.array(self.text_weights)
        # This is an upper bound on the Hessian of the logistic loss, so every step improves the fit.
        hessian_bound = features.T @ features / (4 * len(labels)) + l2_penalty * np.eye(
            len(prior)
        )
        weights = prior
        for _ in range(100):
            errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
            gradient = features.T @ errors / len(labels) + l2_penalty * (
                weights - prior
            )
            weights = weights - np.linalg.solve(hessian_bound, gradient)
        return replace(self, text_weights=tuple(weights.tolist()))


def text_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature row per block, derived from its own text."""
    rows = [
        (
            1,
            math.log(min(block.text.count(" ") + 1, 60)),
            block.link_share**2,
            block.text.endswith(_SENTENCE_ENDS),
            block.element.container.tag in _HEADINGS,
            block.element.container.tag == "h1",
            len(block.text) < _NOTICE_CHARS
            and bool(_NOTICE.search(block.text.lower())),
        )
        for block in blocks
    ]
    return np.array(rows, float).reshape(-1, len(_TEXT_WEIGHTS))


def structure_features(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> np.ndarray:
    """Return one feature row per block, derived from its enclosing elements."""
    boilerplate = _collect_subtrees(
        elements, _find_boilerplate_elements(blocks, elements)
    )
    non_boilerplate = [block for block in blocks if block.element not in boilerplate]
    marked_content = _find_marked_content(non_boilerplate, elements)
    candidates = [
        block for block in non_boilerplate if block.element in marked_content
    ] or non_boilerplate
    main_subtree = _collect_subtrees(
        elements, _find_main_elements(candidates, elements)
    )
    rows = [
        (
            (True, False, False, False, False)
            if (element := block.element) in boilerplate
            else (
                False,
                element in marked_content,
                bool(marked_content) and element not in marked_content,
                element in main_subtree,
                element not in main_subtree and element not in marked_content,
            )
        )
        for block in blocks
    ]
    return np.array(rows, float).reshape(-1, len(_STRUCTURE_WEIGHTS))


def _find_boilerplate_elements(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return elements marked as boilerplate, excluding whole-page wrappers such as some forms."""
    n_chars = _subtree_totals(
        elements, ((block.element, _non_link_length(block)) for block in blocks)
    )
    n_main_tags = _subtree_totals(
        elements, ((e, 1) for e in elements if e.tag in ("h1", "main"))
    )
    content_elements = {
        element for element in elements if element.says_content and n_chars[element]
    }
    n_content_elements = _subtree_totals(
        elements, ((element, 1) for element in content_elements)
    )
    n_blocks = _subtree_totals(elements, ((block.element, 1) for block in blocks))
    root = elements[0]
    return {
        element
        for element in elements
        if element.says_furniture
        if not (
            n_main_tags[element]
            and n_blocks[element] > 1
            and n_content_elements[element] >= min(n_content_elements[root], 1)
            and n_chars[element] > _WRAPPER_SHARE * n_chars[root]
        )
    }


def _find_marked_content(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return the elements in `article` subtrees, falling back to weaker content markers.

    In either case, the subtrees must contain the title or enough of the text.
    """
    total_chars = sum(map(_non_link_length, blocks))
    for roots in (
        {element for element in elements if element.tag == "article"},
        {element for element in elements if element.says_content},
    ):
        marked_elements = _collect_subtrees(elements, roots)
        marked_blocks = [block for block in blocks if block.element in marked_elements]
        has_title = len(marked_blocks) > 1 and any(
            block.element.container.tag == "h1" for block in marked_blocks
        )
        if (
            has_title
            or sum(map(_non_link_length, marked_blocks))
            > _MARKED_CONTENT_SHARE * total_chars
        ):
            return marked_elements
    return set()


def _find_main_elements(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Find the element whose paragraphs contain the most non-link text.

    Paragraphs in child containers get a lower weight, and the title's container scores double.
    """
    parent_containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        parent = element.parent.container
        parent_containers[element] = (
            parent_containers[parent] if parent.tag in _TEXT_TAGS else parent
        )
    scores: Counter[Element] = Counter()
    for block in blocks:
        container = parent_containers[block.element.container]
        scores[container] += _non_link_length(block)
        if parent_containers[container].tag not in ("", "html", "body"):
            scores[parent_containers[container]] += 0.6 * _non_link_length(block)
    title_containers = {
        parent_containers[element] for element in elements if element.tag == "h1"
    }
    scores.update({element: scores[element] for element in title_containers})
    return {element for element, _ in scores.most_common(1)}


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _collect_subtrees(elements: Sequence[Element], roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _subtree_totals(
    elements: Sequence[Element], amounts: Iterable[tuple[Element, float]]
) -> dict[Element | None, float]:
    totals = dict.fromkeys([None, *elements], 0.0)
    for element, amount in amounts:
        totals[element] += amount
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals
