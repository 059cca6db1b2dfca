"""Extract the main text of pages, and train the block classifier on the corpus itself.

Each block is a graph node whose classifier costs are its capacities to the two terminals, content
and boilerplate. Edges connect consecutive blocks and DOM siblings, with higher weights for closer
blocks. The minimum cut therefore keeps a short line between paragraphs and drops an isolated
sentence between menus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.html_text.blocks import Block, parse_blocks
from hourlake.llm.html_text.classifier import (
    PRIOR_WEIGHTS,
    BlockClassifier,
    extract_block_features,
    marks_content,
)
from hourlake.llm.html_text.markup import Zone
from hourlake.llm.html_text.min_cut import find_min_cut_labels
from hourlake.llm.support.batches import iter_text_chunks
from hourlake.llm.support.documents import sample_by_hash, null_to_empty

MAX_TRAINING_PAGES = 1_000
MAX_TRAINING_BLOCKS = 20_000

# Cut costs in log-odds, for adjacent blocks with the same parent and for non-adjacent siblings.
_NEIGHBOUR_EDGE_WEIGHT = 1.75
_SIBLING_EDGE_WEIGHT = 0.5
# Scale factor from log-odds to integer capacities, which keep the flow computation exact.
_WEIGHT_SCALE = 100


def main_text(html: Column | str, classifier: BlockClassifier) -> Column:
    """Extract all content blocks of a page, in document order and joined by newlines.

    Character references are decoded and whitespace within a block is collapsed. Pages are processed
    independently, without a shuffle. Null, empty and content-free pages return an empty string.
    """

    @F.arrow_udf("string")
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in iter_text_chunks(batches):
            yield pa.array(
                [_extract_content(page, classifier) for page in pages.to_pylist()],
                pa.string(),
            )

    return extract_main_text(F.make_valid_utf8(null_to_empty(html)))


def learn_block_classifier(
    pages_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> BlockClassifier:
    """Train a classifier on the pages (``page_id``, ``html``) whose markup identifies their content.

    The markup supplies the block labels, and the learned feature weights generalize to pages
    without such markup. Training uses at most ``max_blocks`` blocks from up to ``max_pages`` page
    IDs, both sampled by hash. With no training data, the classifier keeps its prior weights.
    """
    sampled_ids_df = sample_by_hash(pages_df.select("page_id"), "page_id", max_pages)
    sample_df = pages_df.select("page_id", "html").join(
        F.broadcast(sampled_ids_df), "page_id", "left_semi"
    )
    blocks = (
        sample_df.select(F.make_valid_utf8(null_to_empty("html")).alias("html"))
        .mapInArrow(
            _extract_labelled_blocks,
            "text string, features array<double>, is_content boolean",
        )
        .select(F.xxhash64("text").alias("order"), "features", "is_content")
        .orderBy("order", "features", "is_content")
        .limit(max_blocks)
        .toArrow()
    )
    features = np.array(blocks["features"].to_pylist()).reshape(
        len(blocks), len(PRIOR_WEIGHTS)
    )
    return BlockClassifier.fit(features, blocks["is_content"].to_numpy())


def _extract_content(html: str, classifier: BlockClassifier) -> str:
    if not (blocks := parse_blocks(html)):
        return ""
    scores = np.rint(classifier.log_odds(blocks) * _WEIGHT_SCALE).astype(int).tolist()
    edges = (
        (u, v, round(weight * _WEIGHT_SCALE)) for u, v, weight in _build_edges(blocks)
    )
    labels = find_min_cut_labels(scores, edges)
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, labels, strict=True)
        if is_content
    )


def _build_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    latest_sibling: dict[tuple[int, str], int] = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, _NEIGHBOUR_EDGE_WEIGHT * 2 / max(block.hops, 2)
        if (sibling := latest_sibling.get((block.parent, block.tag), i - 1)) < i - 1:
            yield sibling, i, _SIBLING_EDGE_WEIGHT
        latest_sibling[block.parent, block.tag] = i


def _extract_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in iter_text_chunks(batch["html"] for batch in batches):
        labelled_pages = filter(marks_content, map(parse_blocks, pages.to_pylist()))
        if blocks := [block for page in labelled_pages for block in page]:
            columns = {
                "text": [block.text for block in blocks],
                "features": [extract_block_features(block) for block in blocks],
                "is_content": [block.zone is Zone.CONTENT for block in blocks],
            }
            yield pa.record_batch(columns)
