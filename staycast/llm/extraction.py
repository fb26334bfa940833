"""Main text of web pages.

Gradient-boosted trees judge every node of a page from its subtree's text
density, attribute words, depth and siblings. Decoding then takes the most
likely choice for the whole tree in which no kept node stands below a dropped
one, and the text left is joined in page order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from staycast.llm.html_tree import PageTree, node_features
from staycast.llm.page_layouts import ASIDE, MAIN, PageWriter

EXAMPLE_PAGES = 600
TREES = 20
DEPTH = 5
PAGES_AT_ONCE = 100


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as flat tables; a leaf points to itself. Values are weighted leaf scores."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: tuple[int, ...]
    depth: int

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Half the log odds that a node holds article text."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = self.children[at, (rows[each, self.feature[at]] > self.threshold[at]).astype(int)]
            total += self.value[at]
        return total


def flattened(model: GBTClassificationModel, depth: int) -> BoostedTrees:
    """The fitted trees in a form that tasks can apply to many nodes at once."""
    rows: list[list] = []

    def add(node, weight: float) -> int:
        at = len(rows)
        rows.append([0, 0.0, [at, at], weight * node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2] = [add(node.leftChild(), weight), add(node.rightChild(), weight)]
        return at

    roots = tuple(add(tree._call_java("rootNode"), w) for tree, w in zip(model.trees, model.treeWeights, strict=True))
    return BoostedTrees(*(np.array(c) for c in zip(*rows, strict=True)), roots, depth)


def main_text_labels(tree: PageTree) -> list[bool]:
    """Whether each node of an example page holds article text."""
    inside, labels = [False] * len(tree.tag), [False] * len(tree.tag)
    for i in range(1, len(tree.tag)):
        marks = tree.attributes[i]
        inside[i] = MAIN in marks or (inside[tree.parent[i]] and ASIDE not in marks)
        labels[i] = inside[i] and tree.tag[i] == "#text"
    for i in range(len(tree.tag) - 1, 0, -1):
        labels[tree.parent[i]] |= labels[i]
    return labels


def fit_extractor(spark: SparkSession, pages: int = EXAMPLE_PAGES, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Fit the trees on ``pages`` labelled example pages of many layouts."""
    def examples(seeds: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in seeds:
            for seed in batch.column(0).to_pylist():
                tree = PageTree(PageWriter(seed).page())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node_features(tree), pa.list_(pa.float64())),
                     pa.array(np.array(main_text_labels(tree), dtype=np.float64))], ["row", "label"])

    rows = spark.range(pages, numPartitions=4).mapInArrow(examples, "row array<double>, label double").collect()
    table = spark.createDataFrame([(Vectors.dense(r["row"]), r["label"]) for r in rows], ["features", "label"])
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5).fit(table.coalesce(1).cache())
    return flattened(fitted, depth)


def kept_nodes(parent: list[int], margin: np.ndarray) -> list[bool]:
    """The most likely keep-or-drop choice with every kept node's parent kept too."""
    keep, drop = (-np.logaddexp(0, -2 * margin)).tolist(), (-np.logaddexp(0, 2 * margin)).tolist()
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    chosen = [True] * len(parent)
    for i in range(1, len(parent)):
        chosen[i] = chosen[parent[i]] and keep[i] > drop[i]
    return chosen


def main_text_column(html: Column, model: BoostedTrees) -> Column:
    """The article text of a page, one line per block; empty if there is none or ``html`` is null."""
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for first in range(0, len(batch), PAGES_AT_ONCE):
                trees = [PageTree(page.as_py() or "") for page in batch[first:first + PAGES_AT_ONCE]]
                margin = model.margin(np.array([row for tree in trees for row in node_features(tree)]))
                at = 0
                for tree in trees:
                    kept = kept_nodes(tree.parent, margin[at:at + len(tree.tag)])
                    texts.append("\n".join(t for t, k in zip(tree.text, kept, strict=True) if t and k))
                    at += len(tree.tag)
            yield pa.array(texts, pa.string())

    extract.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(extract, "string").asNondeterministic()(html.cast("string"))
