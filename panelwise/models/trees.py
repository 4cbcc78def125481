"""Regression tree split selection from aggregated histograms, and export of trees to MLlib."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from panelwise.models.histograms import POSITIVES, RESIDUALS, ROWS, SQUARES
from panelwise.sources.storage import passing_folder
from panelwise.sources.tables import create_local_df

# Leaf values are not regularised, so enforce a minimum leaf size instead.
MIN_LEAF_ROWS = 10
# Relative tolerance below which a difference is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-12

_NODE_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurity double,
    impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class Ensemble(GBTClassificationModel):
    """MLlib GBT model that skips the thousands of JVM calls needed to wrap its trees in Python."""

    # PySpark's Param discovery evaluates every attribute except plain properties.
    trees = property(GBTClassificationModel.trees.__get__)

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(GBTClassificationModel.read()._jread.load(path))


@dataclass
class Node:
    """Tree node statistics: row count, total weight, mean residual and variance reduction."""

    n_rows: int
    weight: float
    value: float
    gain: float = -1.0


class GrowingTree:
    """A regression tree grown level by level from the histograms of the nodes in `asked`.

    Only the smaller sibling's histogram is requested; the other is derived by subtracting it from
    the parent's. `sample_features(n)` returns the candidate features for the n-th split attempt.
    """

    def __init__(
        self,
        depth: int,
        positive_weight: float,
        scale: float,
        sample_features: Callable[[int], list[int]],
    ):
        self.nodes, self.splits, self.asked = [], [], [0]
        self._levels_left = depth
        self._positive_weight = positive_weight
        self._unit = scale
        self._offer = sample_features
        self._n_offers = 0
        self._parents = []

    def grow(self, histograms: np.ndarray) -> None:
        """Split each node on the deepest level if doing so reduces the variance."""
        level = []
        if not self.nodes:
            self.nodes.append(self._node(histograms[0, :, 0].sum(axis=1)))
            level.append((0, histograms[0]))
        for (left, parent_hist), child_id, hist in zip(
            self._parents, self.asked, histograms
        ):
            level += [
                (n, hist if n == child_id else parent_hist - hist)
                for n in (left, left + 1)
            ]
        self.asked, self._parents = [], []
        self._levels_left -= 1
        for node_id, histogram in reversed(level) if self._levels_left >= 0 else ():
            self._split(node_id, histogram)

    def _split(self, node_id: int, histogram: np.ndarray) -> None:
        node = self.nodes[node_id]
        mean_square = histogram[SQUARES, 0, 0] * self._unit / node.weight
        if mean_square - node.value**2 <= ROUNDING_TOLERANCE * mean_square:
            return
        features = self._offer(self._n_offers)
        self._n_offers += 1
        left = histogram[:, features].cumsum(axis=2)
        right = left[:, :, -1:] - left
        valid_splits = np.flatnonzero(
            np.minimum(left[ROWS], right[ROWS]) >= MIN_LEAF_ROWS
        )
        left, right = (
            side.reshape(len(side), -1)[:, valid_splits] for side in (left, right)
        )
        w_left = self._weight(left)
        w_right = self._weight(right)
        delta = (left[RESIDUALS] / w_left - right[RESIDUALS] / w_right) * (
            self._unit / node.weight
        )
        gains = w_left * w_right * delta**2
        if not (max_gain := gains.max(initial=0)):
            return
        best = np.argmax(gains >= max_gain * (1 - ROUNDING_TOLERANCE))
        left_id = len(self.nodes)
        feature_idx, split_bin = divmod(int(valid_splits[best]), histogram.shape[2])
        node.gain = float(gains[best])
        self.splits.append((node_id, features[feature_idx], split_bin, left_id))
        self.nodes += [self._node(left[:, best]), self._node(right[:, best])]
        if self._levels_left:
            self.asked.append(left_id + int(right[ROWS, best] < left[ROWS, best]))
            self._parents.append((left_id, histogram))

    def _weight(self, stats: np.ndarray) -> np.ndarray:
        return stats[ROWS] - stats[POSITIVES] + self._positive_weight * stats[POSITIVES]

    def _node(self, stats: np.ndarray) -> Node:
        weight = float(self._weight(stats)) or 1.0
        return Node(
            int(stats[ROWS]), weight, float(stats[RESIDUALS]) * self._unit / weight
        )


def to_ensemble(
    spark: SparkSession,
    trees: Sequence[GrowingTree],
    weights: Sequence[float],
    edges: Sequence[np.ndarray],
) -> Ensemble:
    """Write the weighted trees in MLlib's model format and load them back for JVM scoring."""

    def build_metadata(cls: str, **extra) -> str:
        header = {
            "class": f"org.apache.spark.ml.{cls}",
            "uid": uuid.uuid4().hex,
            "timestamp": 0,
        }
        parameters = {"impurity": "variance", "weightCol": "weight"}
        options = {"paramMap": parameters, "defaultParamMap": {}}
        return json.dumps(header | options | {"sparkVersion": spark.version} | extra)

    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    model_rows = [
        {"value": build_metadata("classification.GBTClassificationModel", **sizes)}
    ]
    tree_rows = [
        {
            "treeID": n,
            "metadata": build_metadata("regression.DecisionTreeRegressionModel"),
            "weights": w,
        }
        for n, w in enumerate(weights)
    ]
    node_rows = [
        {"treeID": n, "nodeData": node}
        for n, tree in enumerate(trees)
        for node in _serialize_nodes(tree, edges)
    ]
    with passing_folder(spark, "trees") as tmp_dir:
        for name, fmt, rows, schema in (
            ("metadata", "text", model_rows, "value string"),
            (
                "treesMetadata",
                "parquet",
                tree_rows,
                "treeID int, metadata string, weights double",
            ),
            ("data", "parquet", node_rows, _NODE_SCHEMA),
        ):
            create_local_df(spark, rows, schema).coalesce(1).write.save(
                f"{tmp_dir}/{name}", fmt
            )
        return Ensemble.load(tmp_dir)


def _serialize_nodes(tree: GrowingTree, edges: Sequence[np.ndarray]) -> list[tuple]:
    splits_by_node = {
        parent: (left, left + 1, (feature, [float(edges[feature][split_bin])], -1))
        for parent, feature, split_bin, left in tree.splits
    }
    return [
        (
            n,
            node.value,
            0.0,
            [node.weight, node.weight * node.value, 0.0],
            node.n_rows,
            node.gain,
        )
        + splits_by_node.get(n, (-1, -1, (-1, [], -1)))
        for n, node in enumerate(tree.nodes)
    ]
