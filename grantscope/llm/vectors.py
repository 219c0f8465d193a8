"""Shared helpers for embedding operators: matrix conversion and a locality-preserving sort key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POWER_ITERATIONS = 8
_MIN_LEAF_VECTORS = 16
_SIGN_BITS = 32


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the elements of all lists into one NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = float
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padded to ``dim`` columns."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = flatten_lists(vectors)
    return matrix


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = as_matrix(vectors, dim)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_bisection_tree(
    sample: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's centroid and principal axis. Node ``n`` splits into ``2n``, ``2n + 1``."""
    centroids, axes = np.zeros((2, 2 << depth, sample.shape[1]))
    node_ids = np.ones(len(sample), np.int64)
    for node in range(1, len(centroids)):
        if (in_node := node_ids == node).any():
            centroids[node] = sample[in_node].mean(axis=0)
            centred = sample[in_node] - centroids[node]
            axes[node] = centred[0]
            for _ in range(_POWER_ITERATIONS):
                axes[node] = centred.T @ (centred @ axes[node])
                axes[node] /= np.linalg.norm(axes[node]) or 1
            node_ids[in_node] = 2 * node + (centred @ axes[node] > 0)
    return centroids, axes


def locality_key(df: DataFrame, dim: int, sample_size: int) -> Column:
    """Return a sort key that places similar non-zero ``vector`` values of ``df`` close together.

    The space is recursively bisected along the principal axes of about ``sample_size`` sampled
    vectors. The key encodes a vector's path through that tree, followed by the sign bits of its
    offset from the leaf centroid.
    """
    sample_df = df.select("vector", F.xxhash64("vector").alias("draw"))
    sample_df = sample_df.filter(F.pmod("draw", F.lit(df.count() + 1)) < sample_size)
    sample = _to_unit_vectors(sample_df.toArrow().sort_by("draw")["vector"], dim)
    depth = max(len(sample) // _MIN_LEAF_VECTORS, 1).bit_length() - 1
    centroids, axes = _build_bisection_tree(sample, depth)

    @F.arrow_udf("long")
    def compute_key(vectors: pa.Array) -> pa.Array:
        points = _to_unit_vectors(vectors, dim)
        node_ids = np.ones(len(vectors), np.int64)
        for _ in range(depth):
            node_ids = 2 * node_ids + (
                ((points - centroids[node_ids]) * axes[node_ids]).sum(axis=1) > 0
            )
        for sign_bit in (points > centroids[node_ids]).T[:_SIGN_BITS]:
            node_ids = 2 * node_ids + sign_bit
        return pa.array(node_ids)

    return compute_key("vector")
