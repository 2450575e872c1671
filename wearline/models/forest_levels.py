"""Train all trees of a shallow random forest level-wise, with one Spark job per level.

Tasks build partial histograms from their blocks, but only for the smaller node of each sibling pair. These are
aggregated by node group (``brood``), the children of a run of adjacent nodes in one tree. The larger sibling is then
derived from its parent by histogram subtraction. Histograms stay on the cluster; only the best splits are collected.

Histograms are indexed as ``(statistic, feature, node, bin)``. The statistics are the sums of weights, weighted labels
and weighted squared labels. They are exact for integer labels, so summation order does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.functions.memory import reuse_freed_memory
from wearline.models.forest_samples import unpack_blocks
from wearline.storage import staged

# A forest is a flat node array with the roots first. A row is routed to node ``left``, or to ``left + 1`` if its
# ``feature`` exceeds ``bin``. Leaves point to themselves and use this sentinel bin, which no row exceeds.
_LEAF_BIN = 255
NODE = np.dtype(
    [
        ("tree_no", "<i4"),
        ("feature", "<i4"),
        ("bin", "u1"),
        ("left", "<i8"),
        ("mean", "<f8"),
        ("decrease", "<f8"),
    ]
)

# Result of the split search for one node. ``smaller`` identifies the smaller child: 0 for left, 1 for right.
_VERDICT = np.dtype(
    [
        ("node", "<i8"),
        *((name, NODE[name]) for name in ("feature", "bin", "mean", "decrease")),
    ]
    + [("child_means", "<f8", 2), ("smaller", "u1")]
)

# Maximum parents per node group and node groups per task. Together these bound a task's memory use.
_BROOD_PARENTS = 256
_TASK_BROODS = 64

# The top levels have so few nodes that a full column scan per node is faster than a node lookup per row.
_SWEPT_LEVELS = 6

# Limits for packing two exact sums into one double: the total weight (low bits) and each integer label (high bits).
_PACKED_WEIGHT, _PACKED_LABEL = 2**23, 2**7

_COUNTED_SCHEMA = "brood bigint, is_parent boolean, histograms binary"
_LEVEL_SCHEMA = "brood bigint, verdicts binary, histograms binary"

# Maps a group ID to its node IDs, one row per sibling pair with the smaller node first. Each root is its own group.
NodeGroups = Mapping[int, np.ndarray]

# (number of features, maximum number of bins per feature)
Shape = tuple[int, int]


class TreeRouter:
    """Routes binned rows through the trees. Indices are always in range; ``wrap`` is used only because it is fastest."""

    def __init__(self, nodes: np.ndarray, depth: int):
        self._features = np.intp(nodes["feature"])
        self._bins = nodes["bin"].copy()
        self._left = nodes["left"].copy()
        self._depth = depth

    def reached(
        self, bins: np.ndarray, rows_by_tree: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """For each pair of tree number and row indices into ``bins``, yield the IDs of the nodes those rows end in."""
        feature_offsets = self._features * bins.shape[1]
        for tree_no, row_idx in rows_by_tree:
            level_nodes, positions = self._swept(bins, tree_no)
            nodes = level_nodes.take(positions.take(row_idx, mode="wrap"), mode="wrap")
            for _ in range(_SWEPT_LEVELS, self._depth):
                values = bins.take(
                    feature_offsets.take(nodes, mode="wrap") + row_idx, mode="wrap"
                )
                nodes = self._left.take(nodes, mode="wrap") + (
                    values > self._bins.take(nodes, mode="wrap")
                )
            yield nodes

    def _swept(self, bins: np.ndarray, tree_no: int) -> tuple[np.ndarray, np.ndarray]:
        """Traverse a tree's top levels with column scans. Return the next level's nodes and each row's index into them."""
        level_nodes = np.array([tree_no])
        positions = np.zeros(bins.shape[1], np.uint8)
        for _ in range(min(self._depth, _SWEPT_LEVELS)):
            split_bins = self._bins[level_nodes]
            left = self._left[level_nodes]
            goes_right = np.zeros(len(positions), bool)
            for position, (feature, split_bin) in enumerate(
                zip(self._features[level_nodes].tolist(), split_bins.tolist())
            ):
                if split_bin < _LEAF_BIN:
                    goes_right |= (positions == position) & (bins[feature] > split_bin)
            positions += positions + goes_right.view(np.uint8)
            level_nodes = np.column_stack(
                [left, left + (split_bins < _LEAF_BIN)]
            ).ravel()
        return level_nodes, positions


def grow_nodes(
    blocks_df: DataFrame, shape: Shape, n_trees: int, max_depth: int, min_leaf: int
) -> np.ndarray:
    """Grow the trees on the output of :func:`wearline.models.forest_samples.build_bagged_blocks` and return their nodes."""
    nodes = _make_leaves(0, np.arange(n_trees), 0.0)
    parent_dfs = []
    node_groups = {-1 - tree_no: np.array([[tree_no]]) for tree_no in range(n_trees)}
    for depth in range(max(max_depth, 1)):
        histogram_fn = partial(_build_histograms, nodes=nodes, depth=depth, shape=shape)
        group_batches = map(dict, batched(node_groups.items(), _TASK_BROODS))
        histogram_dfs = [
            blocks_df.mapInArrow(partial(histogram_fn, broods=batch), _COUNTED_SCHEMA)
            for batch in group_batches
        ]
        level_df = staged(
            _evaluate_sibling_splits(
                [*histogram_dfs, *parent_dfs],
                node_groups,
                shape,
                min_leaf if max_depth else np.inf,
            )
        )
        parent_dfs = [
            level_df.filter("histograms IS NOT NULL").selectExpr(
                "brood", "true AS is_parent", "histograms"
            )
        ]
        nodes, node_groups = _expand_level(
            nodes, sorted(level_df.select("brood", "verdicts").collect())
        )
        if not node_groups:
            break
    return nodes


def _make_leaves(
    first_node_id: int, tree_nos: np.ndarray, means: np.ndarray | float
) -> np.ndarray:
    nodes = np.zeros(len(tree_nos), NODE)
    nodes["tree_no"], nodes["mean"] = tree_nos, means
    nodes["bin"], nodes["left"] = _LEAF_BIN, first_node_id + np.arange(len(tree_nos))
    return nodes


def _expand_level(
    nodes: np.ndarray, level_splits: Sequence[tuple[int, bytes]]
) -> tuple[np.ndarray, NodeGroups]:
    """Apply one level's splits and return the extended node array and the next level's node groups."""
    nodes = nodes.copy()
    node_arrays = [nodes]
    n_nodes = len(nodes)
    node_groups = {}
    for group_id, serialized in level_splits:
        splits = np.frombuffer(serialized, _VERDICT)
        for name in ("feature", "bin", "mean", "decrease"):
            nodes[name][splits["node"]] = splits[name]
        if len(valid_splits := splits[splits["bin"] < _LEAF_BIN]):
            nodes["left"][valid_splits["node"]] = left = n_nodes + 2 * np.arange(
                len(valid_splits)
            )
            node_groups[group_id] = np.column_stack(
                [left + valid_splits["smaller"], left + 1 - valid_splits["smaller"]]
            )
            node_arrays.append(
                _make_leaves(
                    n_nodes,
                    nodes["tree_no"][valid_splits["node"]].repeat(2),
                    valid_splits["child_means"].ravel(),
                )
            )
            n_nodes += 2 * len(valid_splits)
    return np.concatenate(node_arrays), node_groups


def _build_histograms(
    batches: Iterator[pa.RecordBatch],
    nodes: np.ndarray,
    depth: int,
    shape: Shape,
    broods: NodeGroups,
) -> Iterator[pa.RecordBatch]:
    """Build partial histograms over a task's blocks for each node group's root or smaller siblings."""
    reuse_freed_memory()
    n_features, n_bins = shape
    target_nodes = np.concatenate([siblings[:, 0] for siblings in broods.values()])
    router = TreeRouter(nodes, depth)
    tree_nos = np.unique(nodes["tree_no"][target_nodes])
    node_offsets = np.full(len(nodes), -1)
    node_offsets[target_nodes] = np.arange(len(target_nodes)) * n_bins
    # Packing all three sums into a complex number accumulates them in one pass. Unpackable labels need a second pass.
    sums, fallback_sums = (
        np.zeros((n_features, len(target_nodes) * n_bins), dtype)
        for dtype in (complex, float)
    )

    def emit_histograms() -> Iterator[pa.RecordBatch]:
        for group_id, siblings in broods.items():
            group_slice = slice(
                node_offsets[siblings[0, 0]], node_offsets[siblings[-1, 0]] + n_bins
            )
            packed = sums[:, group_slice].real
            label_sums = np.floor(packed / _PACKED_WEIGHT)
            histograms = np.stack(
                [
                    packed - label_sums * _PACKED_WEIGHT,
                    label_sums + fallback_sums[:, group_slice],
                    sums[:, group_slice].imag,
                ]
            )
            yield pa.record_batch(
                {
                    "brood": [group_id],
                    "is_parent": [False],
                    "histograms": [_serialize_sparse_histograms(histograms)],
                }
            )

    total_weight = 0
    for bins, weights, labels in unpack_blocks(batches):
        block_weight = int(weights.sum(axis=1, dtype=np.uint32).max())
        if (total_weight := total_weight + block_weight) >= _PACKED_WEIGHT:
            yield from emit_histograms()
            sums[:], fallback_sums[:], total_weight = 0, 0, block_weight
        can_pack = (
            np.array_equal(labels, labels.round())
            and np.abs(labels).max() < _PACKED_LABEL
        )
        row_stats = 1 + labels * (can_pack * _PACKED_WEIGHT) + 1j * (labels * labels)
        in_bag_rows = [
            (tree_no, np.flatnonzero(weights[tree_no] > 0)) for tree_no in tree_nos
        ]
        for (tree_no, row_idx), node_ids in zip(
            in_bag_rows, router.reached(bins, in_bag_rows)
        ):
            offsets = node_offsets.take(node_ids, mode="wrap")
            target_idx = np.flatnonzero(offsets >= 0)
            row_idx = row_idx.take(target_idx, mode="wrap")
            offsets = offsets.take(target_idx, mode="wrap")
            row_weights = weights[tree_no].take(row_idx, mode="wrap")
            weighted_stats = row_stats.take(row_idx, mode="wrap") * row_weights
            for feature_sums, feature_fallback_sums, feature_bins in zip(
                sums, fallback_sums, bins
            ):
                slots = offsets + feature_bins.take(row_idx, mode="wrap")
                np.add.at(feature_sums, slots, weighted_stats)
                if not can_pack:
                    np.add.at(
                        feature_fallback_sums, slots, row_weights * labels.take(row_idx)
                    )
    yield from emit_histograms()


def _serialize_sparse_histograms(histograms: np.ndarray) -> bytes:
    """Serialise histograms as the sums of their non-empty bins, followed by a bitmap marking those bins."""
    non_empty = histograms[0].ravel() > 0
    return (
        histograms.reshape(3, -1).compress(non_empty, axis=1).tobytes()
        + np.packbits(non_empty).tobytes()
    )


def _accumulate_histograms(histograms: np.ndarray, serialized: pa.Buffer) -> None:
    bitmap_offset = len(serialized) - math.ceil(histograms[0].size / 8)
    slots = np.flatnonzero(
        np.unpackbits(np.frombuffer(serialized[bitmap_offset:], np.uint8)).view(bool)
    )
    for total, partial_sums in zip(
        histograms.reshape(3, -1),
        np.frombuffer(serialized[:bitmap_offset]).reshape(3, -1).copy(),
    ):
        np.add.at(total, slots, partial_sums)


def _evaluate_sibling_splits(
    histograms: Sequence[DataFrame], broods: NodeGroups, shape: Shape, min_leaf: float
) -> DataFrame:
    """Return one row per next-level node group: its candidate parents' best splits, and histograms for those that split."""
    n_features, n_bins = shape

    def evaluate_group(partials: pa.Table) -> pa.Table:
        reuse_freed_memory()
        siblings = broods[partials["brood"][0].as_py()]
        sibling_hists = np.zeros(
            (siblings.shape[1], 3, n_features, len(siblings), n_bins)
        )
        for is_parent, serialized in zip(
            partials["is_parent"].to_pylist(), partials["histograms"]
        ):
            _accumulate_histograms(
                sibling_hists[int(is_parent)], serialized.as_buffer()
            )
        sibling_hists[1:] -= sibling_hists[0]
        node_ids = siblings.T.ravel()
        node_hists = np.concatenate(sibling_hists, axis=2)
        results = []
        for group_slice in (
            slice(start, start + _BROOD_PARENTS)
            for start in range(0, len(node_ids), _BROOD_PARENTS)
        ):
            splits = _find_best_splits(
                node_ids[group_slice], node_hists[:, :, group_slice], min_leaf
            )
            parent_hists = node_hists[:, :, group_slice].compress(
                splits["bin"] < _LEAF_BIN, axis=2
            )
            results.append(
                (
                    int(node_ids[group_slice.start]),
                    splits.tobytes(),
                    (
                        _serialize_sparse_histograms(parent_hists)
                        if parent_hists.size
                        else None
                    ),
                )
            )
        schema = pa.schema(
            {"brood": pa.int64(), "verdicts": pa.binary(), "histograms": pa.binary()}
        )
        return pa.table(list(zip(*results)), schema=schema)

    partials_df = reduce(DataFrame.unionByName, histograms)
    n_tasks = min(partials_df.sparkSession.sparkContext.defaultParallelism, len(broods))
    return (
        partials_df.repartition(n_tasks, "brood")
        .groupBy("brood")
        .applyInArrow(evaluate_group, _LEVEL_SCHEMA)
    )


def _find_best_splits(
    nodes: np.ndarray, histograms: np.ndarray, min_leaf: float
) -> np.ndarray:
    """Find the split with the largest variance reduction for each node. Ties go to the lowest feature, then bin."""
    left = histograms.swapaxes(1, 2).cumsum(axis=-1).reshape(3, len(nodes), -1)
    total = left[..., -1:]
    right = total - left
    splits = np.zeros(len(nodes), _VERDICT)
    with np.errstate(divide="ignore", invalid="ignore"):
        parent_variance = _variance(total)
        gains = (
            parent_variance
            - left[0] / total[0] * _variance(left)
            - right[0] / total[0] * _variance(right)
        )
        gains[
            (np.minimum(left[0], right[0]) < min_leaf)
            | (np.abs(parent_variance) < np.finfo(float).eps)
        ] = 0
        best = np.arange(len(nodes)), gains.argmax(axis=1)
        splits["mean"] = np.nan_to_num(total[1] / total[0])[:, 0]
        splits["child_means"] = means = np.column_stack(
            [child[1][best] / child[0][best] for child in (left, right)]
        )
    is_split = gains[best] > 0
    splits["node"], splits["smaller"] = nodes, right[0][best] < left[0][best]
    splits["feature"], splits["bin"] = np.divmod(best[1], histograms.shape[-1])
    splits["bin"][~is_split] = _LEAF_BIN
    # If both children have the same mean, any gain is just rounding error.
    splits["decrease"] = np.where(
        is_split & (means[:, 0] != means[:, 1]), gains[best] * total[0, :, 0], 0
    )
    return splits


def _variance(sums: np.ndarray) -> np.ndarray:
    weight_sum, label_sum, sum_of_squares = sums
    return (sum_of_squares - label_sum * label_sum / weight_sum) / weight_sum
