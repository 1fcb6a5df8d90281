"""Score DOM nodes with boosted trees and decode the best selection consistent with the DOM tree."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tableferry.llm.columns import (
    make_batch_udf,
    prepare_executors,
    iter_slices,
    sanitize_text,
)
from tableferry.llm.extraction.boosting import BoostedTrees
from tableferry.llm.extraction.dom import Forest
from tableferry.llm.extraction.features import feature_matrix

# Limit memory use: dense markup has a node every 10 bytes, and each node has about 70 features.
_HTML_BATCH_BYTES = 512 << 10


def train_extractor(
    labelled_df: DataFrame, *, max_nodes: int = 100_000
) -> BoostedTrees:
    """Train on pages with `html` and `main_text` columns; see `practice_pages` for sample data.

    A node is labelled 1 if any text node in its subtree occurs in the main text. Features are
    computed on the executors, and at most `max_nodes` nodes are collected to the driver, taken from
    the pages with the lowest hashes. Pages are deduplicated first.

    Raises:
        ValueError: If the input has no pages.
    """
    prepare_executors(labelled_df.sparkSession)
    pages = labelled_df.select(
        *(sanitize_text(name).alias(name) for name in ("html", "main_text")),
        xxhash64("html", "main_text").alias("draw"),
    ).distinct()
    sample = (
        pages.mapInArrow(
            _build_training_examples,
            "draw long, place long, label boolean, features binary",
        )
        .orderBy("draw", "place")
        .limit(max_nodes)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("there are no labelled pages to train on")
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    return BoostedTrees.fit(
        features.reshape(len(sample), -1).T.copy(), sample["label"].to_numpy()
    )


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    *,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with the main text of each full HTML page, without a shuffle.

    The main text is the article and its headline, excluding menus, headers, footers, sidebars,
    notices, ads, forms, scripts, styles and reader comments. Character references are decoded, and
    whitespace and block boundaries are collapsed to single spaces.

    Null or empty pages, and pages without an article, produce an empty string. Malformed markup is
    parsed on a best-effort basis. A node with zero log-odds is dropped. Rows are processed
    independently, so duplicates get the same result and empty input returns no rows. All other
    columns pass through, but an existing `text_column` is overwritten.
    """
    extract_udf = make_batch_udf(partial(_extract_batch, model), "string")
    return pages.withColumn(text_column, extract_udf(sanitize_text(html_column)))


def extract_main_texts(model: BoostedTrees, pages: list[str]) -> list[str]:
    """Return the main text of each page. Requires at least one page."""
    forest = Forest(pages)
    selected_indices = np.flatnonzero(
        decode(forest, model.log_odds(feature_matrix(forest)))
    )
    indices_by_page = np.split(
        selected_indices, np.searchsorted(selected_indices, forest.roots[1:])
    )
    return [forest.text_of(indices.tolist()) for indices in indices_by_page]


def decode(forest: Forest, log_odds: np.ndarray) -> list[bool]:
    """Return a mask of the most likely node selection that satisfies the tree constraints.

    A node can be selected only if its parent is, and a selected element must contain selected text.
    A bottom-up pass computes the maximum score of each subtree given that its root is selected,
    then a top-down pass recovers the selection.
    """
    nodes, scores = forest.nodes, log_odds.tolist()
    child_score_sums = [0.0] * len(nodes)
    best_child = [-1] * len(nodes)
    for index in reversed(range(len(nodes))):
        if best_child[index] >= 0:
            scores[index] += child_score_sums[index] or scores[best_child[index]]
        elif not nodes[index].text:
            scores[index] = -math.inf
        parent = nodes[index].parent
        if parent != index:
            child_score_sums[parent] += max(scores[index], 0.0)
            if best_child[parent] < 0 or scores[index] >= scores[best_child[parent]]:
                best_child[parent] = index

    is_selected = []
    for index, node in enumerate(nodes):
        if node.parent == index:
            is_selected.append(scores[index] > 0)
        else:
            is_candidate = scores[index] > 0 or best_child[node.parent] == index
            is_selected.append(is_candidate and is_selected[node.parent])
    return is_selected


def label_nodes(forest: Forest, main_text: list[str]) -> np.ndarray:
    """Return whether each node's subtree contains any of its page's main text."""
    is_main = []
    for root, target_text in zip(forest.roots, main_text):
        target_text = f" {' '.join(target_text.split())} "
        for node in forest.nodes[root : forest.ends[root]]:
            is_main.append(
                bool(node.text) and f" {' '.join(node.text.split())} " in target_text
            )
    prefix_sums = np.append(0, np.cumsum(is_main))
    return prefix_sums[forest.ends] > prefix_sums[:-1]


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages in (
            batch[row_slice]
            for row_slice in iter_slices(batch["html"], _HTML_BATCH_BYTES)
        ):
            forest = Forest(pages["html"].to_pylist())
            node_counts = np.diff([*forest.roots, len(forest.nodes)])
            yield pa.record_batch(
                {
                    "draw": np.repeat(pages["draw"].to_numpy(), node_counts),
                    "place": np.arange(len(forest.nodes))
                    - np.repeat(forest.roots, node_counts),
                    "label": label_nodes(forest, pages["main_text"].to_pylist()),
                    "features": [node.tobytes() for node in feature_matrix(forest).T],
                }
            )


def _extract_batch(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    chunks = (
        pages[row_slice].to_pylist()
        for row_slice in iter_slices(pages, _HTML_BATCH_BYTES)
    )
    return pa.concat_arrays(
        [pa.array(extract_main_texts(model, chunk), pa.string()) for chunk in chunks]
    )
