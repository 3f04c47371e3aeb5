"""Extract the main text of web pages by classifying each block from ``html_blocks`` with a decision tree.

MLlib fits the tree on a small table of labelled pages. The tree is small enough to ship in the task closure, so
pages are parsed, classified and reassembled in a single pass, without a shuffle.

Edge cases: null or empty HTML and pages without main text produce an empty string. Malformed markup is
tolerated, and long or deeply nested pages are not truncated. Rows are processed independently, regardless of id
and URL. Empty input produces an empty result. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.batches import Columns, map_batches, map_texts
from kinetrace.llm.html_blocks import block_features, extract_text_blocks
from kinetrace.storage import materialize_to_parquet

_LEAF = -1


@dataclass(frozen=True)
class BlockTree:
    """A decision tree stored as arrays indexed by node. A block goes left if its ``feature`` is at most ``threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    """Index of the left child, or ``_LEAF`` for a leaf. The right child is at the next index."""
    is_main: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(len(features), np.int64)
        while len(active_rows := np.flatnonzero(self.left[node_ids] != _LEAF)):
            active_nodes = node_ids[active_rows]
            node_ids[active_rows] = self.left[active_nodes] + (
                features[active_rows, self.feature[active_nodes]]
                > self.threshold[active_nodes]
            )
        return self.is_main[node_ids]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, the main ``text`` from ``html``, ``n_blocks`` and ``n_main_blocks`` per row."""
        df = pages.select(
            "page_id",
            F.col("url").cast("string"),
            F.make_valid_utf8("html").alias("text"),
        )
        return map_texts(
            df, self._extract_pages, "text string, n_blocks int, n_main_blocks int"
        )

    def _extract_pages(self, html_pages: pa.Array) -> Columns:
        page_blocks = [
            extract_text_blocks(page_html) for page_html in html_pages.to_pylist()
        ]
        predictions = iter(
            self.predict(
                np.vstack([block_features(blocks) for blocks in page_blocks])
            ).tolist()
        )
        main_blocks = [
            list(compress(blocks, list(islice(predictions, len(blocks)))))
            for blocks in page_blocks
        ]
        return {
            "text": [
                " ".join(block.text for block in blocks) for blocks in main_blocks
            ],
            "n_blocks": [len(blocks) for blocks in page_blocks],
            "n_main_blocks": [len(blocks) for blocks in main_blocks],
        }


def labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return ``features`` and ``label`` for each block in ``html``. The label is 1 if its text occurs in ``main_text``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features, labels = [], []
            for page_html, main_text in zip(*batch.to_pydict().values()):
                blocks, padded_main_text = (
                    extract_text_blocks(page_html),
                    f" {' '.join(main_text.split())} ",
                )
                features += block_features(blocks).tolist()
                labels += [
                    float(f" {block.text} " in padded_main_text) for block in blocks
                ]
            yield {"features": features, "label": labels}

    return map_batches(
        pages.select("html", "main_text").dropna(),
        label_batches,
        "features array<double>, label double",
    )


def fit_block_tree(pages: DataFrame, max_depth: int = 10) -> BlockTree:
    """Fit a decision tree on pages with ``html`` and ``main_text``. At least one page must contain a text block."""
    blocks = materialize_to_parquet(
        labelled_blocks(pages), "labelled-blocks"
    ).withColumn("features", array_to_vector("features"))
    if blocks.isEmpty():
        raise ValueError("no labelled page has a block of text")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=4,
        impurity="entropy",
        seed=1,
    )
    # PySpark has no accessor for a fitted tree's nodes, so traverse the JVM model breadth-first.
    nodes = [classifier.fit(blocks)._java_obj.rootNode()]
    rows = []
    for node in nodes:
        if node.numDescendants():
            rows.append(
                (
                    node.split().featureIndex(),
                    node.split().threshold(),
                    len(nodes),
                    False,
                )
            )
            nodes += [node.leftChild(), node.rightChild()]
        else:
            rows.append((0, 0.0, _LEAF, node.prediction() == 1))
    return BlockTree(*map(np.array, zip(*rows)))
