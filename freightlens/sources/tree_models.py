"""Convert fitted trees to a native Spark ML model for scoring in the JVM and standard model persistence."""

import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from freightlens.session import get_shared_dir
from freightlens.sources.files import HadoopDirectory

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class Node(NamedTuple):
    """A tree node with its row count and target sum. The split fields are set only on internal nodes."""

    rows: float
    total: float
    feature: int = -1
    last_left_bin: int = -1
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.total / self.rows


# Nodes keyed by binary heap index: the root is 1, and the children of n are 2n and 2n + 1.
type Tree = dict[int, Node]


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Tree],
    weights: Sequence[float],
    bin_edges: Sequence,
) -> GBTClassificationModel:
    """Build a GBT model from weighted trees and the estimator's params.

    Spark can only construct the model from its persisted format, so it is written to a temporary directory and loaded.
    """
    param_map = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": estimator.uid, "paramMap": params, "defaultParamMap": {}}
            | extra_fields
        )

    model_meta = build_metadata(
        "classification.GBTClassificationModel",
        param_map,
        numFeatures=len(bin_edges),
        numTrees=len(trees),
    )
    tree_meta = build_metadata("regression.DecisionTreeRegressionModel", {})
    tables = {
        "treesMetadata": (
            [(i, tree_meta, weight) for i, weight in enumerate(weights)],
            _TREES_SCHEMA,
        ),
        "data": (
            [
                (i, node)
                for i, tree in enumerate(trees)
                for node in _serialize_nodes(tree, bin_edges)
            ],
            _NODES_SCHEMA,
        ),
    }
    with HadoopDirectory(spark, get_shared_dir(spark)).temporary() as temp_dir:
        HadoopDirectory(spark, f"{temp_dir}/metadata").add_text(
            "part-00000", model_meta
        )
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(
                spark.sparkContext.parallelize(rows, 1), schema
            ).write.parquet(f"{temp_dir}/{name}")
        return GBTClassificationModel.load(temp_dir)


def _serialize_nodes(tree: Tree, bin_edges: Sequence) -> Iterator[tuple]:
    """Yield a ``nodeData`` tuple per node. Variances are NaN because predictions and feature importances do not use them."""
    node_ids = {heap_index: node_id for node_id, heap_index in enumerate(sorted(tree))}
    for heap_index, node in sorted(tree.items()):
        thresholds = (
            [float(bin_edges[node.feature][node.last_left_bin])]
            if 2 * heap_index in tree
            else []
        )
        stats = (
            node.mean,
            math.nan,
            [node.rows, node.total, math.nan],
            int(node.rows),
            node.gain,
        )
        child_ids = (
            node_ids.get(2 * heap_index, -1),
            node_ids.get(2 * heap_index + 1, -1),
        )
        yield node_ids[heap_index], *stats, *child_ids, (node.feature, thresholds, -1)
