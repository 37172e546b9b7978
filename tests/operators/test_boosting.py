"""Boosting in blocks against Spark's own estimator."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from freightlens.operators import boosting
from freightlens.session import checkpoint_to_shared_dir
from freightlens.sources.tree_models import Node


def make_training_df(spark, num_rows):
    feature_exprs = {
        "a": "randn(1)",
        "b": "floor(rand(2) * 5)",
        "c": "greatest(randn(3), 0)",
        "d": "7",
    }
    features_df = spark.range(0, num_rows, numPartitions=3).selectExpr(
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    )
    labelled_df = features_df.selectExpr(
        "*", "int(a * (b - 2) + c + randn(4) > 0.5) AS label"
    )
    return checkpoint_to_shared_dir(
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features").transform(
            labelled_df
        )
    )


@pytest.mark.parametrize("rows", [25, 900, 30_000])
def test_model_matches_spark_estimator(spark, monkeypatch, rows):
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 8_000)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    train_df = make_training_df(spark, rows)
    estimator = GBTClassifier(maxIter=4, maxDepth=4, minInstancesPerNode=40, seed=42)
    actual = boosting.fit_in_blocks(estimator, train_df)
    expected = estimator.fit(train_df)
    probabilities = [
        [row[0][1] for row in model.transform(train_df).select("probability").collect()]
        for model in (actual, expected)
    ]
    np.testing.assert_allclose(*probabilities, atol=1e-12, rtol=0)
    assert (actual.treeWeights, actual.totalNumNodes) == (
        expected.treeWeights,
        expected.totalNumNodes,
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_each_iteration_reads_packed_rows_from_uncompressed_cache(spark, monkeypatch):
    original_grow, calls = boosting._grow, []

    def spy_grow(blocks, *args, **kwargs):
        calls.append(
            (
                blocks.getStorageLevel().deserialized,
                blocks.map(lambda block: block[0].shape).collect(),
            )
        )
        return original_grow(blocks, *args, **kwargs)

    monkeypatch.setattr(boosting, "_grow", spy_grow)
    boosting.fit_in_blocks(
        GBTClassifier(maxIter=2, maxDepth=2), make_training_df(spark, 900)
    )
    assert calls == [(True, [(2, 900)])] * 2


@pytest.mark.parametrize("depth", [0, 1, 6, 10])
def test_packed_histograms_and_margins_match_unpacked_columns(depth):
    rng = np.random.default_rng(depth)
    bins_per_feature = [128, 1, 2, 33, 32, 5, 32, 1]
    num_rows = 3_000
    bins = np.array(
        [rng.integers(num_bins, size=num_rows) for num_bins in bins_per_feature]
    )
    bit_fields = boosting._allocate_bit_fields(
        [np.arange(num_bins - 1) for num_bins in bins_per_feature], depth
    )
    block = boosting._Block(
        boosting._pack_bins(bins, bit_fields),
        rng.choice(np.int8([-1, 1]), num_rows),
        rng.random(num_rows),
    )
    leaves = list(range(2**depth, 2 ** (depth + 1)))
    tree = {leaf: Node(1, leaf) for leaf in leaves}
    row_node_ids = np.ones(num_rows, int)
    for node_id in range(1, 2**depth):
        feature = int(rng.integers(len(bins_per_feature)))
        tree[node_id] = Node(
            1, 0, feature, int(rng.integers(bins_per_feature[feature]))
        )
        row_node_ids = np.where(
            row_node_ids == node_id,
            2 * node_id + (bins[feature] > tree[node_id].last_left_bin),
            row_node_ids,
        )

    selected_leaves = leaves[::-3]
    sub_blocks = map(block.take, np.array_split(np.arange(num_rows), 2))
    for leaf_id, (counts, totals) in zip(
        selected_leaves,
        boosting._build_histograms(tree, selected_leaves, bit_fields, sub_blocks),
        strict=True,
    ):
        leaf_bins, targets = (
            bins[:, row_node_ids == leaf_id],
            block.targets()[row_node_ids == leaf_id],
        )
        np.testing.assert_array_equal(
            counts, [np.bincount(column, None, 128) for column in leaf_bins]
        )
        np.testing.assert_allclose(
            totals,
            [np.bincount(column, targets, 128) for column in leaf_bins],
            atol=1e-9,
            rtol=0,
        )
    np.testing.assert_array_equal(
        boosting._update_margins(tree, 0.5, bit_fields, block).margins,
        block.margins + row_node_ids / 2,
    )


@pytest.mark.parametrize(
    "options", [{"subsamplingRate": 0.5}, {"weightCol": "d"}, {"maxBins": 300}]
)
def test_rejects_unsupported_params(spark, options):
    with pytest.raises(ValueError, match="Boosting in blocks"):
        boosting.fit_in_blocks(GBTClassifier(**options), spark.range(1))
