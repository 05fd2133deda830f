"""Main-text extraction for a DataFrame of web pages.

A classifier alone drops short headings and list items, and keeps isolated sentences in menus, so
a page's blocks are labelled jointly with a graph cut. Classifier costs connect each block to a
content and a boilerplate terminal, smoothness edges connect blocks that are close in page order
and in the element tree, and the minimum cut assigns the labels. Pages are labelled map-side,
without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.llm.html.blocks import Block, Element, parse_page
from sizerun.llm.html.classifier import BlockClassifier
from sizerun.llm.html.min_cut import min_cut_source_side
from sizerun.llm.tasks import bounded_sample, map_values
from sizerun.llm.text import text_or_empty

# Edge capacities are integers, in hundredths of a log-odds unit.
_CAPACITY_UNIT = 100

# Connect each block to the next _NEIGHBOURS blocks if they share an ancestor within _LEVELS levels.
_NEIGHBOURS, _LEVELS = 2, 4


def fit_classifier(
    pages: DataFrame, max_pages: int = 500, max_page_chars: int = 200_000
) -> BlockClassifier:
    """Fit the block classifier on a sample of up to `max_pages` pages of bounded length."""
    html = F.when(F.length("html") <= max_page_chars, F.col("html")).otherwise("")
    return BlockClassifier().fit(bounded_sample(pages, html, max_pages))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier, smoothness: float = 1.0
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from `html` for each row.

    The text has one line per block, in page order. It is empty if the HTML is null, empty or
    entirely boilerplate. Null and duplicate IDs pass through, and other columns are ignored.
    `smoothness` is the penalty, in log-odds, for labelling two adjacent siblings differently.
    """
    return map_values(
        pages,
        ["page_id", "url"],
        text_or_empty("html"),
        lambda batch: [
            [main_text(html, classifier, smoothness) for html in batch.to_pylist()]
        ],
        "text string",
    )


def main_text(html: str, classifier: BlockClassifier, smoothness: float = 1.0) -> str:
    """Extract the main text of a single page."""
    blocks, elements = parse_page(html)
    scores = (
        (classifier.log_odds(blocks, elements) * _CAPACITY_UNIT).round().astype(int)
    )
    is_content = min_cut_source_side(
        scores.tolist(), _build_smoothness_edges(blocks, smoothness)
    )
    return "\n".join(block.text for block in compress(blocks, is_content))


def _build_smoothness_edges(
    blocks: Sequence[Block], smoothness: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges whose weights decay with block distance and halve with each extra tree step."""
    block_distances = [_ancestor_distances(block.element.container) for block in blocks]
    for right, distances in enumerate(block_distances):
        for left in range(max(right - _NEIGHBOURS, 0), right):
            ancestor = next(
                (element for element in distances if element in block_distances[left]),
                None,
            )
            if ancestor:
                extra_steps = max(
                    distances[ancestor] + block_distances[left][ancestor] - 2, 0
                )
                weight = smoothness / (right - left) ** 2 / 2**extra_steps
                yield left, right, round(weight * _CAPACITY_UNIT)


def _ancestor_distances(element: Element) -> dict[Element, int]:
    """Map an element and its nearest block-level ancestors to their distance from the element."""
    distances = {element: 0}
    while element.parent and len(distances) <= _LEVELS:
        element = element.parent.container
        distances[element] = len(distances)
    return distances
