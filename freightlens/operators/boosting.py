"""Gradient-boosted trees for binary classification, trained on cached blocks of binned columns.

The model matches Spark's ``GBTClassifier``: the same bins, loss, splits and leaves. That estimator iterates over one
object per row for each level of each tree. Here a row is cached as a few bit-packed words with its label and margin.
A word holds the bins of several features, so one addition updates the histograms of all of them. Only the smaller of
two sibling nodes is aggregated; the other's histogram is obtained by subtraction from the parent. Every tree is
trained on all rows, and tasks return only histograms.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from freightlens.session import get_shared_dir
from freightlens.sources.tree_models import Node, Tree, build_gbt_model

_BIN_SAMPLE_ROWS = 10_000
# Sized so that a block's working arrays fit in the CPU cache.
_ROWS_PER_BLOCK = 2**16
# One word's histogram, with a cell per word value and node of a level, should also fit in the CPU cache.
_CELL_BITS = 16
_WORD_BITS = 12
_ROWS_PER_TASK = 2**18
_REDUCE_FAN_IN = 128
_TREES_PER_CHECKPOINT = 20
# Gains within this relative tolerance count as tied, so that rounding error does not decide the split.
_TIE_TOLERANCE = 1e-12


class _BitField(NamedTuple):
    """The location of a feature's bin in a packed row: word index, bit offset and bit width."""

    word: int
    shift: int
    bits: int

    def bins(self, words: np.ndarray) -> np.ndarray:
        return (words[self.word] >> self.shift).astype(np.uint8) & (2**self.bits - 1)


class _Block(NamedTuple):
    """A block of rows: packed bins by word, labels as -1 or 1, and margins (the weighted sum of the trees so far)."""

    words: np.ndarray
    signs: np.ndarray
    margins: np.ndarray | None = None

    def take(self, rows: np.ndarray) -> Self:
        return self._make(
            None if column is None else column.take(rows, axis=-1) for column in self
        )

    def targets(self) -> np.ndarray:
        """Return the next tree's targets: the labels for the first tree, then the negative gradient of the log loss."""
        return (
            self.signs
            if self.margins is None
            else 4 * self.signs / (1 + np.exp(2 * self.signs * self.margins))
        )


def fit_in_blocks(
    learner: GBTClassifier, train_df: DataFrame
) -> GBTClassificationModel:
    """Fit the same model as ``learner.fit(train_df)``, for continuous features without weights, sampling or validation."""
    uses_sampling = (
        learner.getSubsamplingRate() != 1 or learner.getFeatureSubsetStrategy() != "all"
    )
    if uses_sampling or any(
        map(
            learner.isSet,
            ("weightCol", "validationIndicatorCol", "minWeightFractionPerNode"),
        )
    ):
        raise ValueError("Boosting in blocks takes all rows and features, unweighted.")
    if learner.getMaxBins() > 128:
        raise ValueError("Boosting in blocks takes at most 128 bins.")
    train_df = train_df.select(
        learner.getLabelCol(), vector_to_array(learner.getFeaturesCol())
    ).toDF("label", "values")
    row_count = train_df.count()
    bin_edges = _compute_bin_edges(
        train_df, row_count, learner.getMaxBins(), learner.getSeed()
    )
    fields = _allocate_bit_fields(bin_edges, learner.getMaxDepth())
    weights = [1.0] + [learner.getStepSize()] * (learner.getMaxIter() - 1)
    trees = []
    get_shared_dir(train_df.sparkSession)
    blocks = previous_blocks = _blocks(train_df, row_count, bin_edges, fields)
    try:
        for iteration, weight in enumerate(weights):
            # Blocks are already bytes. A serialised storage level would compress them and decompress them on every pass.
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            trees.append(_grow(blocks, learner, fields))
            if iteration:
                previous_blocks.unpersist()
            previous_blocks, blocks = blocks, blocks.map(
                partial(_update_margins, trees[-1], weight, fields)
            )
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return build_gbt_model(train_df.sparkSession, learner, trees, weights, bin_edges)


def _compute_bin_edges(
    train_df: DataFrame, rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from the same seeded sample that ``GBTClassifier`` uses."""
    spark, max_bins = train_df.sparkSession, min(max_bins, rows)
    fraction = min(max(max_bins**2, _BIN_SAMPLE_ROWS) / rows, 1.0)
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
        sampled_rdd = train_df._jdf.javaRDD().sample(False, fraction, seed)
        train_df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, train_df._jdf.schema()),
            spark,
        )
    sample = _to_feature_major(train_df.toArrow()["values"].combine_chunks())
    return [_quantile_edges(values, fraction * rows, max_bins) for values in sample]


def _quantile_edges(
    sample: np.ndarray, expected_size: float, max_bins: int
) -> np.ndarray:
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    if zero_count > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(np.float64), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    bin_edges = []
    cumulative_counts = np.cumsum(counts)
    target_count = expected_size / max_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts[:-1], cumulative_counts[1:], strict=True
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            bin_edges.append(midpoint)
            target_count += expected_size / max_bins
    return np.array(bin_edges)


def _to_feature_major(values: pa.ListArray) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), -1).T


def _allocate_bit_fields(
    bin_edges: Sequence[np.ndarray], depth: int
) -> list[_BitField]:
    """Assign each feature a bit field by first-fit decreasing packing. Deeper trees get narrower words."""
    capacity = min(_WORD_BITS, _CELL_BITS - (depth - 2))
    fields, used_bits = {}, [0] * len(bin_edges)
    for feature in sorted(
        range(len(bin_edges)), key=lambda feature: -len(bin_edges[feature])
    ):
        bits = len(bin_edges[feature]).bit_length()
        word = next(
            word
            for word, used in enumerate(used_bits)
            if not used or used + bits <= capacity
        )
        fields[feature] = _BitField(word, used_bits[word], bits)
        used_bits[word] += bits
    return [fields[feature] for feature in range(len(bin_edges))]


def _word_count(fields: Sequence[_BitField]) -> int:
    return max(field.word for field in fields) + 1


def _pack_bins(bins: Sequence[np.ndarray], fields: Sequence[_BitField]) -> np.ndarray:
    words = np.zeros((_word_count(fields), len(bins[0])), np.uint16)
    for column, field in zip(bins, fields, strict=True):
        words[field.word] |= column.astype(np.uint16) << field.shift
    return words


def _blocks(
    train_df: DataFrame,
    rows: int,
    bin_edges: Sequence[np.ndarray],
    fields: Sequence[_BitField],
) -> RDD:
    """Build an RDD of binned row blocks, distributed evenly over at most one partition per core."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words = _pack_bins(
                [*map(np.searchsorted, bin_edges, _to_feature_major(batch["values"]))],
                fields,
            )
            yield pa.record_batch(
                {
                    "piece": [
                        np.array(
                            [batch["label"].to_numpy(), *words], np.uint16
                        ).tobytes()
                    ]
                }
            )

    def build_block(chunks: list[np.ndarray]) -> _Block:
        columns = np.hstack(chunks)
        return _Block(columns[1:], 2 * columns[0].astype(np.int8) - 1)

    def merge_chunks(chunks: Iterable[tuple[bytes]]) -> Iterator[_Block]:
        buffer = []
        for (chunk,) in chunks:
            buffer.append(
                np.frombuffer(chunk, np.uint16).reshape(_word_count(fields) + 1, -1)
            )
            if sum(columns.shape[1] for columns in buffer) >= _ROWS_PER_BLOCK:
                yield build_block(buffer)
                buffer = []
        if buffer:
            yield build_block(buffer)

    num_partitions = min(
        train_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows / _ROWS_PER_TASK),
    )
    return (
        train_df.mapInArrow(bin_batches, "piece binary")
        .repartition(num_partitions)
        .rdd.mapPartitions(merge_chunks)
    )


def _grow(blocks: RDD, learner: GBTClassifier, fields: Sequence[_BitField]) -> Tree:
    """Grow one regression tree, with one pass over the blocks per level."""

    def aggregate_histograms(nodes: list[int]) -> np.ndarray:
        build_histograms = partial(_build_histograms, dict(tree), nodes, fields)
        partition_histograms = blocks.mapPartitions(
            lambda partition: [build_histograms(partition)]
        )
        return partition_histograms.treeReduce(
            np.add, depth=2 if blocks.getNumPartitions() > _REDUCE_FAN_IN else 1
        )

    tree, min_leaf_rows = {}, learner.getMinInstancesPerNode()
    level_histograms = {1: aggregate_histograms([1])[0]}
    tree[1] = Node(*level_histograms[1][:, 0].sum(axis=1).tolist())
    for remaining_levels in reversed(range(learner.getMaxDepth())):
        for node, histogram in level_histograms.items():
            tree |= _find_best_split(
                node, tree[node], histogram, min_leaf_rows, learner.getMinInfoGain()
            )
        smaller = [
            2 * node + (tree[2 * node + 1].rows < tree[2 * node].rows)
            for node in level_histograms
            if 2 * node in tree
        ]
        smaller = [node for node in smaller if tree[node ^ 1].rows >= 2 * min_leaf_rows]
        if not (smaller and remaining_levels):
            break
        computed = dict(zip(smaller, aggregate_histograms(smaller), strict=True))
        level_histograms = computed | {
            node ^ 1: level_histograms[node // 2] - histogram
            for node, histogram in computed.items()
        }
    return tree


def _find_best_split(
    number: int, node: Node, histogram: np.ndarray, leaf_rows: int, min_gain: float
) -> Tree:
    """Return the node and its children for the first split with the highest variance reduction, or ``{}`` if none qualifies."""
    left_rows, left_totals = np.cumsum(histogram, axis=2)
    right_rows = node.rows - left_rows
    mean_diff = left_totals / np.maximum(left_rows, 1) - (
        node.total - left_totals
    ) / np.maximum(right_rows, 1)
    gains = (
        mean_diff**2
        * left_rows
        * right_rows
        / node.rows**2
        * (np.minimum(left_rows, right_rows) >= leaf_rows)
    )
    best = np.unravel_index(
        np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE)), gains.shape
    )
    if gains[best] <= 0 or gains[best] < min_gain:
        return {}
    left = Node(float(left_rows[best]), float(left_totals[best]))
    split = node._replace(
        feature=int(best[0]), last_left_bin=int(best[1]), gain=float(gains[best])
    )
    return {
        number: split,
        2 * number: left,
        2 * number + 1: Node(node.rows - left.rows, node.total - left.total),
    }


def _leaf_indices(
    tree: Tree, nodes: list[int], fields: Sequence[_BitField], block: _Block
) -> np.ndarray:
    """Return the index in ``nodes`` of the leaf that each row reaches, or ``len(nodes)`` for any other leaf."""
    index_type = np.min_scalar_type(len(nodes)).type
    indices = dict.fromkeys(tree, index_type(len(nodes))) | {
        node_id: index_type(index) for index, node_id in enumerate(nodes)
    }
    internal_nodes = [
        (node_id, node)
        for node_id, node in sorted(tree.items(), reverse=True)
        if 2 * node_id in tree
    ]
    bins = {
        feature: fields[feature].bins(block.words)
        for feature in {node.feature for _, node in internal_nodes}
    }
    for node_id, node in internal_nodes:
        left = indices.pop(2 * node_id)
        right = indices.pop(2 * node_id + 1)
        # Branchless equivalent of ``np.where``.
        indices[node_id] = left ^ (bins[node.feature] > node.last_left_bin).view(
            np.uint8
        ) * (left ^ right)
    return np.broadcast_to(indices[1], block.signs.shape)


def _build_histograms(
    tree: Tree, nodes: list[int], fields: Sequence[_BitField], blocks: Iterable[_Block]
) -> np.ndarray:
    """Compute each node's row count and target sum by feature and bin."""
    word_bits = max(field.shift + field.bits for field in fields)
    # The real part counts the rows and the imaginary part sums their targets, so one addition does both.
    word_histograms = np.zeros(
        (_word_count(fields), len(nodes) << word_bits), np.complex128
    )
    for block in blocks:
        offsets = np.intp(0)
        if tree:
            leaf_indices = _leaf_indices(tree, nodes, fields, block)
            row_indices = np.flatnonzero(leaf_indices < len(nodes))
            block = block.take(row_indices)
            offsets = leaf_indices.take(row_indices).astype(np.intp) << word_bits
        increments = np.ones(len(block.signs), np.complex128)
        increments.imag = block.targets()
        for word_histogram, word in zip(word_histograms, block.words, strict=True):
            np.add.at(word_histogram, offsets + word, increments)
    histograms = np.zeros(
        (len(nodes), len(fields), 2 ** max(field.bits for field in fields)),
        np.complex128,
    )
    for feature, (word, shift, bits) in enumerate(fields):
        histograms[:, feature, : 2**bits] = (
            word_histograms[word]
            .reshape(len(nodes), -1, 2**bits, 2**shift)
            .sum(axis=(1, 3))
        )
    return np.stack([histograms.real, histograms.imag], axis=1)


def _update_margins(
    tree: Tree, weight: float, fields: Sequence[_BitField], block: _Block
) -> _Block:
    leaves = [node_id for node_id in tree if 2 * node_id not in tree]
    updates = np.array([weight * tree[node_id].mean for node_id in leaves]).take(
        _leaf_indices(tree, leaves, fields, block)
    )
    return block._replace(
        margins=updates if block.margins is None else block.margins + updates
    )
