"""Build an inner-product nearest neighbour graph with NN-descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass therefore joins every node's
neighbourhood (its forward and reverse neighbours, passed as ``circles``) with the member vectors,
compares the members pairwise, and merges the candidate edges into the graph. A neighbourhood has at
most ``2 * degree`` members, so the cost per node is independent of graph size and in-degree.

Similar vectors get nearby node ids, and a *block* of consecutive nodes is the unit of work. Its
neighbourhoods overlap heavily, and it fetches each member once, quantized to one byte per
component. Edges are shuffled in *edge batches*: single rows with all of a task's edges for a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.vectors import as_matrix, flatten_lists, locality_key
from grantscope.operators.skew import (
    group_for_cogroup,
    enable_skew_join,
    with_running_total,
)
from grantscope.workspace import (
    LoopState,
    materialize,
    materialize_bucketed,
    materialize_and_count,
    scratch_scope,
)

_INITIAL_NEIGHBOURHOOD_SIZE = 4096
_NUM_SHORTCUTS = 2
_PAIR_BATCH_SIZE = 1 << 20
# Upper bound on the vector components of a block's members, even if no neighbourhoods overlap.
_BLOCK_COMPONENTS = 1 << 25
# Use more buckets than blocks to reduce collisions. The maximum is Spark's bucket limit.
_BUCKETS_PER_BLOCK, _MAX_BUCKETS = 3, 100_000
_EDGE_BATCH_SCHEMA = """block long, node array<long>, other array<long>, score array<float>,
    fresh array<boolean>"""
_STORED_BLOCK_SCHEMA = (
    "block long, members array<long>, vectors binary, links array<int>, ends array<int>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index backed by DataFrames.

    Attributes:
        rows: The indexed ``vec_id`` and ``vector``.
        nodes: Each distinct ``vector`` with its ``node`` id, from 0 to ``size - 1``.
        blocks: One row per ``block``, bucketed by block, with everything needed to search it: the
            ``members`` its nodes link to, their packed ``vectors``, the ``links`` as indices into
            ``members``, and the end offset of each node's adjacency list in ``ends``.
        size: The number of nodes.
        block_size: The number of nodes per block.
        dimension: The length of the longest vector.
    """

    rows: DataFrame
    nodes: DataFrame
    blocks: DataFrame
    size: int
    block_size: int
    dimension: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows whose ``embedding`` is finite and non-zero.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the lowest vector.
    """
    vector = F.col("vector")
    return (
        df.select(df["vec_id"].cast("long"), df["embedding"].alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.exists(vector, lambda x: x != 0))
        .filter(F.forall(vector, lambda x: F.abs(x) < math.inf))
        .groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
    )


def _find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(
        np.diff(values, prepend=values[:1] - 1, append=values[-1:] - 1)
    )
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


class _Edges(NamedTuple):
    """Edges from ``node`` to ``other``. An edge is ``fresh`` until used in a neighbourhood."""

    node: np.ndarray
    other: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    @classmethod
    def unpacked(cls, edge_batches: pa.Table | pa.RecordBatch) -> _Edges:
        """Flatten edge batches into a single edge list."""
        return cls(*(flatten_lists(edge_batches[name]) for name in cls._fields))

    @classmethod
    def joined(cls, edge_lists: Iterable[_Edges]) -> _Edges:
        """Concatenate edge lists."""
        empty = (np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float32, bool))
        return cls(*map(np.concatenate, zip(empty, *edge_lists)))

    def take(self, selector: np.ndarray | slice) -> _Edges:
        """Select edges by index array, boolean mask or slice."""
        return _Edges(*(column[selector] for column in self))

    def distinct(self) -> _Edges:
        """Deduplicate edges and sort them by node and descending score.

        An edge stays fresh only if all of its duplicates are fresh.
        """
        hashes = self.node.view(np.uint64) * _HASH_MULTIPLIER + self.other.view(
            np.uint64
        )
        order = np.argsort(hashes << 1 | self.fresh)
        deduped = self.take(
            np.delete(order, np.flatnonzero(np.diff(hashes[order]) == 0) + 1)
        )
        return deduped.take(np.lexsort((-deduped.score, deduped.node)))

    def best(self, degree: int) -> _Edges:
        """Return the top ``degree`` distinct edges per node by score."""
        edges = self.distinct()
        return edges.take(
            np.arange(len(edges.node)) - edges.node.searchsorted(edges.node) < degree
        )

    def parcels(self, block_size: int) -> pa.Table:
        """Pack edges into one row per block. The edges must be sorted by node."""
        starts = np.array(
            [run.start for run in _find_equal_runs(self.node // block_size)], np.int32
        )
        offsets = np.append(starts, np.int32(len(self.node)))
        list_columns = (pa.ListArray.from_arrays(offsets, column) for column in self)
        return pa.table(
            [self.node[starts] // block_size, *list_columns], ["block", *self._fields]
        )


class _GraphParams(NamedTuple):
    """The graph ``degree`` and the size parameters documented in ``NeighbourGraph``."""

    degree: int
    size: int
    block_size: int
    dimension: int


def _propose_candidate_edges(
    members: pa.Table,
    circles: Iterable[tuple[np.ndarray, np.ndarray]],
    shape: _GraphParams,
) -> pa.Table:
    """Propose edges within each neighbourhood that score above the source node's ``floor``.

    Each item in ``circles`` holds a neighbourhood's row indices into ``members`` and their fresh
    flags. Pairs with no fresh member have already been compared and are skipped.
    """
    nodes, scales, thresholds = (
        members[name].to_numpy() for name in ("node", "scale", "floor")
    )
    codes = as_matrix(members["code"], shape.dimension, np.int8)
    candidates = []
    num_pending = 0
    for rows, fresh in circles:
        vectors, chunk_size = (
            codes[rows] * scales[rows, None],
            _PAIR_BATCH_SIZE // len(rows) + 1,
        )
        for chunk in (
            slice(i, i + chunk_size) for i in range(0, len(rows), chunk_size)
        ):
            scores = vectors[chunk] @ vectors.T
            np.fill_diagonal(scores[:, chunk], -np.inf)
            if len(rows) > 2 * shape.degree:
                pruned_indices = np.argpartition(scores, -shape.degree)[
                    :, : -shape.degree
                ]
                np.put_along_axis(scores, pruned_indices, -np.inf, 1)
            pairs = np.nonzero(
                (scores > thresholds[rows[chunk], None]) & (fresh[chunk, None] | fresh)
            )
            src = nodes[rows[chunk][pairs[0]]]
            dst = nodes[rows[pairs[1]]]
            candidates.append(_Edges(src, dst, scores[pairs], np.ones(len(src), bool)))
            if (num_pending := num_pending + len(src)) > _PAIR_BATCH_SIZE + len(
                candidates[0].node
            ):
                candidates = [_Edges.joined(candidates).best(shape.degree)]
                num_pending = 0
    return _Edges.joined(candidates).best(shape.degree).parcels(shape.block_size)


def _max_abs_component() -> Column:
    return F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")


def _quantize_vectors(nodes: DataFrame, global_max_abs: float) -> DataFrame:
    """Quantize each ``node``'s vector to an int8 ``code`` with a ``scale`` from 0 to 1."""
    max_abs = F.col("top")
    code = F.transform("vector", lambda x: F.rint(x / max_abs * 127).cast("byte"))
    return nodes.withColumn("top", _max_abs_component()).select(
        "node",
        code.alias("code"),
        (max_abs / global_max_abs).cast("float").alias("scale"),
    )


def _generate_initial_candidates(coded: DataFrame, shape: _GraphParams) -> DataFrame:
    """Seed candidates from two large neighbourhoods per node: one by id range and one by hash."""

    def compare_members(members: pa.Table) -> pa.Table:
        neighbourhood = np.argsort(members["node"].to_numpy()), np.ones(
            len(members), bool
        )
        return _propose_candidate_edges(members, [neighbourhood], shape)

    node = F.col("node")
    num_groups = shape.size // _INITIAL_NEIGHBOURHOOD_SIZE + 1
    range_group = F.floor(node / _INITIAL_NEIGHBOURHOOD_SIZE)
    hash_group = F.pmod(F.xxhash64(node), num_groups)
    return (
        coded.withColumn(
            "circle", F.explode(F.array(range_group, num_groups + hash_group))
        )
        .withColumn("floor", F.lit(-math.inf))
        .groupBy("circle")
        .applyInArrow(compare_members, _EDGE_BATCH_SCHEMA)
    )


def _select_best_edges(candidates: DataFrame, shape: _GraphParams) -> DataFrame:
    """Keep each node's top candidate edges, merging incrementally to bound memory per block."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = _Edges.joined([])
        for batch in batches:
            edges = _Edges.joined([edges, _Edges.unpacked(batch)]).best(shape.degree)
        yield from edges.parcels(shape.block_size).to_batches()

    return candidates.groupBy("block").applyInArrow(merge_batches, _EDGE_BATCH_SCHEMA)


def _filter_active_neighbourhoods(circles: _Edges, shape: _GraphParams) -> _Edges:
    return circles.take(np.isin(circles.node, circles.node[circles.fresh]))


def _add_connectivity_edges(circles: _Edges, shape: _GraphParams) -> _Edges:
    """Add self-loops, plus a ring and random shortcuts that connect isolated clusters."""
    nodes = np.unique(circles.node)
    shortcuts = np.random.default_rng(nodes[0]).integers(
        shape.size, size=(_NUM_SHORTCUTS, len(nodes))
    )
    defaults = np.zeros(len(nodes), np.float32), np.zeros(len(nodes), bool)
    extra_edges = (
        _Edges(nodes, dst, *defaults)
        for dst in (nodes, (nodes + 1) % shape.size, *shortcuts)
    )
    return _Edges.joined([circles, *extra_edges])


def _build_neighbourhoods(
    edges: DataFrame,
    shape: _GraphParams,
    transform: Callable[[_Edges, _GraphParams], _Edges],
) -> DataFrame:
    """Return edges from each node to its forward neighbours and its nearest reverse neighbours."""

    def reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst, score, fresh = _Edges.unpacked(batch)
            reversed_edges = _Edges(dst, src, score, fresh).best(shape.degree)
            yield from reversed_edges.parcels(shape.block_size).to_batches()

    def merge_edges(out_edges: pa.Table, in_edges: pa.Table) -> pa.Table:
        merged = _Edges.joined(map(_Edges.unpacked, (out_edges, in_edges)))
        merged = merged._replace(score=np.zeros_like(merged.score))
        return transform(merged, shape).distinct().parcels(shape.block_size)

    in_edges = _select_best_edges(
        edges.mapInArrow(reverse_edges, _EDGE_BATCH_SCHEMA), shape
    )
    return (
        group_for_cogroup(edges, "block")
        .cogroup(group_for_cogroup(in_edges, "block"))
        .applyInArrow(merge_edges, _EDGE_BATCH_SCHEMA)
    )


def _apply_to_neighbourhoods(
    circles: DataFrame, nodes: DataFrame, work: Callable, schema: str
) -> DataFrame:
    """Apply ``work`` to each block's neighbourhoods and their member rows from ``nodes``."""
    member_keys = circles.select(
        "block", F.explode(F.array_distinct("other")).alias("node")
    )
    members = member_keys.join(enable_skew_join(nodes), "node")
    return (
        group_for_cogroup(circles, "block")
        .cogroup(group_for_cogroup(members, "block"))
        .applyInArrow(work, schema)
    )


def _next_offers(coded: DataFrame, edges: DataFrame, shape: _GraphParams) -> DataFrame:
    """Generate candidate edges from every neighbourhood that has a fresh member.

    Once a node has ``degree`` neighbours, its lowest score becomes its threshold (``floor``).
    """

    def compare_members(edge_batch: pa.Table, members: pa.Table) -> pa.Table:
        block_edges = _Edges.unpacked(edge_batch)
        members = members.sort_by("node")
        rows = members["node"].to_numpy().searchsorted(block_edges.other)
        neighbourhoods = (
            (rows[run], block_edges.fresh[run])
            for run in _find_equal_runs(block_edges.node)
        )
        return _propose_candidate_edges(members, neighbourhoods, shape)

    def compute_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for node, _, score, _ in map(_Edges.unpacked, batches):
            is_last = np.arange(len(node)) - node.searchsorted(node) == shape.degree - 1
            yield pa.record_batch({"node": node[is_last], "floor": score[is_last]})

    thresholds = edges.mapInArrow(compute_thresholds, "node long, floor float")
    nodes_with_thresholds = coded.join(thresholds, "node", "left").fillna(
        {"floor": -math.inf}
    )
    active_neighbourhoods = materialize(
        _build_neighbourhoods(edges, shape, _filter_active_neighbourhoods)
    )
    return _apply_to_neighbourhoods(
        active_neighbourhoods,
        nodes_with_thresholds,
        compare_members,
        _EDGE_BATCH_SCHEMA,
    )


def _materialize_blocks(
    nodes: DataFrame, edges: DataFrame, shape: _GraphParams
) -> DataFrame:
    def pack_block(edge_batch: pa.Table, members: pa.Table) -> pa.Table:
        links = _Edges.unpacked(edge_batch)
        members = members.sort_by("node")
        node_ids = members["node"].to_numpy()
        vectors = members["vector"]
        dtype = np.float32 if vectors.type.value_type == pa.float32() else np.float64
        row = {
            "block": edge_batch["block"][0].as_py(),
            "members": node_ids,
            "vectors": as_matrix(vectors, shape.dimension, dtype).tobytes(),
            "links": node_ids.searchsorted(links.other).astype(np.int32),
            "ends": np.array(
                [run.stop for run in _find_equal_runs(links.node)], np.int32
            ),
        }
        return pa.Table.from_pylist([row])

    if shape.size == 1:
        edges = nodes.selectExpr(
            "0L", "array(0L)", "array(0L)", "array(0F)", "array(false)"
        )
    links = materialize(
        _build_neighbourhoods(
            edges.toDF("block", *_Edges._fields), shape, _add_connectivity_edges
        )
    )
    num_buckets = min(
        _BUCKETS_PER_BLOCK * (shape.size // shape.block_size + 1), _MAX_BUCKETS
    )
    return materialize_bucketed(
        _apply_to_neighbourhoods(links, nodes, pack_block, _STORED_BLOCK_SCHEMA),
        "block",
        num_buckets,
    )


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.2,
    max_passes: int = 12,
    sample_size: int = 8192,
) -> NeighbourGraph:
    """Index the ``vec_id`` and ``embedding`` rows that pass ``filter_valid_vectors``.

    Identical vectors share a node, so duplicates cannot displace other neighbours. Shorter vectors
    are treated as zero-padded. Empty input produces an empty graph.

    Args:
        embeddings: The vectors to index.
        degree: The number of neighbours to keep per node.
        convergence_threshold: Stop once a pass updates at most this fraction of the edges.
        max_passes: The maximum number of passes. Each is written to the checkpoint directory.
        sample_size: The number of vectors sampled to learn the node ordering.
    """
    valid_vectors = materialize(filter_valid_vectors(embeddings))
    dimension, global_max_abs = valid_vectors.agg(
        F.max(F.size("vector")), F.max(_max_abs_component())
    ).first()
    dimension = dimension or 1
    distinct = materialize(valid_vectors.select("vector").distinct())
    keyed = distinct.withColumn("key", locality_key(distinct, dimension, sample_size))
    numbered = with_running_total(keyed, "place", F.lit(1), ["key", "vector"])
    nodes, num_nodes = materialize_and_count(
        numbered.selectExpr("place - 1 AS node", "vector")
    )

    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    block_size = (
        min(num_nodes // parallelism, _BLOCK_COMPONENTS // (2 * degree * dimension)) + 1
    )
    shape = _GraphParams(degree, num_nodes, block_size, dimension)
    state = LoopState()
    quantized = materialize(_quantize_vectors(nodes, global_max_abs))
    edges, _ = state.advance(
        _select_best_edges(_generate_initial_candidates(quantized, shape), shape)
    )
    for _ in range(max_passes):
        num_updated = (
            edges.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0] or 0
        )
        if num_updated <= convergence_threshold * num_nodes * degree:
            break
        with scratch_scope():
            old_edges = edges.withColumn(
                "fresh", F.array_repeat(F.lit(False), F.size("fresh"))
            )
            candidates = old_edges.union(_next_offers(quantized, edges, shape))
            edges, _ = state.advance(_select_best_edges(candidates, shape))
    return NeighbourGraph(
        valid_vectors, nodes, _materialize_blocks(nodes, edges, shape), *shape[1:]
    )
