"""Find approximate nearest neighbours by greedy beam search over a neighbour graph.

Each search keeps a *beam* of the best nodes visited so far. At each step, every search expands the
nodes newly added to its beam. A search terminates when its beam stops changing.

Each graph block stores the vectors of all nodes it links to, so one request scores all links from
a search's frontier in that block. Each step reads the requested blocks in place and shuffles only
requests and responses. If recall is too low at the maximum beam width, a full scan is used instead.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grantscope.llm.neighbour_graph import NeighbourGraph, filter_valid_vectors
from grantscope.llm.vectors import as_matrix, flatten_lists
from grantscope.operators.skew import (
    top_n_per_group,
    group_for_cogroup,
    enable_skew_join,
)
from grantscope.workspace import LoopState, materialize

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = pa.schema(
    {
        "search": pa.int64(),
        "nodes": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_ENTRY_NODES = 8
_RECALL_SAMPLE_SIZE = 200
# Replicate a block across tasks when its requests exceed this many vector components.
_REQUEST_COMPONENTS = 1 << 23
# Up to this many requested blocks are selected with an IN filter, pruning the rest from the scan.
_MAX_LISTED_BLOCKS = 10_000
_BEAM_NODES_PER_TASK = 1 << 16
# Relative tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-9


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return np.split(
        flatten_lists(column), np.cumsum(column.combine_chunks().value_lengths())
    )[:-1]


def _search_blocks(
    blocks: DataFrame,
    requests: DataFrame,
    keys: list[str],
    graph: NeighbourGraph,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` best nodes linked from each request's ``frontier``, including ties.

    Only nodes scoring at least the request's ``floor`` are returned. An empty frontier searches
    all of the block's own nodes.
    """
    block_size = graph.block_size
    dimension = graph.dimension

    def search_block(block: pa.Table, block_requests: pa.Table) -> pa.Table:
        members = flatten_lists(block["members"])
        first_node = block["block"][0].as_py() * block_size
        packed = block["vectors"][0].as_buffer()
        dtype = f"f{len(packed) // len(members) // dimension}"
        vectors = np.frombuffer(packed, dtype).reshape(-1, dimension)
        links = np.split(flatten_lists(block["links"]), flatten_lists(block["ends"]))[
            :-1
        ]
        local_indices = members.searchsorted(first_node) + np.arange(len(links))
        nodes = []
        scores = []
        queries = as_matrix(block_requests["vector"], dimension)
        thresholds = block_requests["floor"].to_numpy()
        for query, threshold, frontier in zip(
            queries, thresholds, _lists(block_requests["frontier"])
        ):
            candidates = np.sort(
                np.concatenate(
                    [links[node] for node in frontier - first_node] or [local_indices]
                )
            )
            candidates = candidates[np.diff(candidates, prepend=-1) > 0]
            products = vectors.take(candidates, axis=0) @ query
            if len(candidates) > top_n:
                cutoff = np.partition(products, -top_n)[-top_n]
                threshold = max(threshold, cutoff - _ROUNDING_TOLERANCE * abs(cutoff))
            nodes.append(members[candidates[products >= threshold]])
            scores.append(products[products >= threshold])
        return pa.table(
            [block_requests["search"], nodes, scores], schema=_RESPONSE_SCHEMA
        )

    cogrouped = group_for_cogroup(blocks, *keys).cogroup(
        group_for_cogroup(requests, *keys)
    )
    return cogrouped.applyInArrow(search_block, from_arrow_schema(_RESPONSE_SCHEMA))


def _dispatch_requests(
    requests: DataFrame, graph: NeighbourGraph, top_n: int
) -> DataFrame:
    """Run ``_search_blocks`` on blocks in place, salting and replicating hot ones to limit skew."""
    block = F.col("block")
    requests_per_task = _REQUEST_COMPONENTS // graph.dimension + 1
    request_counts = (
        requests.groupBy(block)
        .count()
        .orderBy(F.desc("count"))
        .take(_MAX_LISTED_BLOCKS + 1)
    )
    blocks = graph.blocks
    task_counts = {
        block_id: math.ceil(n / requests_per_task) for block_id, n in request_counts
    }
    if len(task_counts) <= _MAX_LISTED_BLOCKS:
        blocks = blocks.where(block.isin(list(task_counts)))
    if not (
        hot_blocks := {block_id: n for block_id, n in task_counts.items() if n > 1}
    ):
        return _search_blocks(blocks, requests, ["block"], graph, top_n)
    is_hot = block.isin(list(hot_blocks))
    num_salts = F.map_from_arrays(
        F.lit(list(hot_blocks)), F.lit(list(hot_blocks.values()))
    )[block.cast("int")]
    replicas = blocks.where(is_hot).withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_requests = requests.where(is_hot).withColumn(
        "part", F.pmod(F.hash("search"), num_salts)
    )
    cold_responses = _search_blocks(
        blocks.where(~is_hot), requests.where(~is_hot), ["block"], graph, top_n
    )
    return cold_responses.union(
        _search_blocks(replicas, salted_requests, ["block", "part"], graph, top_n)
    )


def _expand_frontiers(
    searches: DataFrame, num_active: int, graph: NeighbourGraph, width: int
) -> DataFrame:
    """Expand each ``frontier`` by one hop. Nodes that enter a beam form its next frontier."""

    def update_beams(beams: pa.Table, responses: pa.Table) -> pa.Table:
        responses, updated = responses.sort_by("search"), {
            "nodes": [],
            "scores": [],
            "frontier": [],
        }
        search_ids = np.repeat(
            responses["search"], [len(ids) for ids in _lists(responses["nodes"])]
        )
        candidates = flatten_lists(responses["nodes"])
        candidate_scores = flatten_lists(responses["scores"])
        beam_rows = zip(
            beams["search"].to_numpy(), _lists(beams["nodes"]), _lists(beams["scores"])
        )
        for search_id, nodes, scores in beam_rows:
            span = slice(
                search_ids.searchsorted(search_id),
                search_ids.searchsorted(search_id, "right"),
            )
            unique_nodes, first_indices = np.unique(
                np.append(nodes, candidates[span]), return_index=True
            )
            scores = np.append(scores, candidate_scores[span])[first_indices]
            best = np.argsort(-scores, kind="stable")[:width]
            updated["nodes"].append(unique_nodes[best])
            updated["scores"].append(scores[best])
            updated["frontier"].append(
                unique_nodes[best[first_indices[best] >= len(nodes)]]
            )
        return pa.table(
            {"search": beams["search"], "vector": beams["vector"], **updated}
        )

    def get_block_id(node: Column) -> Column:
        return F.floor(node / graph.block_size)

    def group_by_search_hash(df: DataFrame) -> GroupedData:
        num_groups = num_active * width // _BEAM_NODES_PER_TASK + 1
        return group_for_cogroup(
            df.withColumn("group", F.pmod(F.xxhash64("search"), num_groups)), "group"
        )

    active = searches.where(F.size("frontier") > 0)
    requests = (
        active.withColumn(
            "block", F.explode(F.array_distinct(F.transform("frontier", get_block_id)))
        )
        .withColumn("floor", F.coalesce(F.get("scores", width - 1), F.lit(-math.inf)))
        .select("block", "search", "vector", "floor", "frontier")
        .withColumn(
            "frontier",
            F.filter("frontier", lambda node: get_block_id(node) == F.col("block")),
        )
    )
    cogrouped = group_by_search_hash(active).cogroup(
        group_by_search_hash(_dispatch_requests(requests, graph, width))
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in searches.dtypes)
    return cogrouped.applyInArrow(update_beams, schema).union(
        searches.where(F.size("frontier") == 0)
    )


def _brute_force_search(
    searches: DataFrame, graph: NeighbourGraph, top_n: int
) -> DataFrame:
    """Return the ``top_n`` best ``nodes`` and their ``scores`` for each search and block."""
    block_ids = F.sequence(
        F.lit(0).cast("long"), F.lit((graph.size - 1) // graph.block_size)
    )
    requests = searches.select(
        "search", "vector", "frontier", F.explode(block_ids).alias("block")
    )
    return _dispatch_requests(
        requests.withColumn("floor", F.lit(-math.inf)), graph, top_n
    )


def _compute_recall(searches: DataFrame, graph: NeighbourGraph, k: int) -> float:
    """Estimate recall@k by comparing a sample of searches with brute-force results."""
    sample = (
        searches.select("search", "vector", F.slice("scores", 1, k).alias("scores"))
        .orderBy(F.xxhash64("search"))
        .limit(_RECALL_SAMPLE_SIZE)
        .toArrow()
    )
    if not len(sample):
        return 1.0
    dimension = graph.dimension
    beam_scores = _lists(sample["scores"])
    vectors = as_matrix(sample["vector"], dimension)

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best = np.empty((len(vectors), 0))
        for batch in batches:
            scores = vectors @ as_matrix(batch["vector"], dimension).T
            best = np.sort(np.hstack([best, scores]))[:, -k:]
        yield pa.record_batch(
            {"row": np.indices(best.shape)[0].ravel(), "score": best.ravel()}
        )

    exact = graph.nodes.select("vector").mapInArrow(
        compute_top_scores, "row long, score double"
    )
    cutoffs = (
        top_n_per_group(exact, ["row"], [F.desc("score")], k)
        .groupBy("row")
        .min("score")
    )
    hits = (
        sum(beam_scores[row] >= cutoff - _ROUNDING_TOLERANCE * abs(cutoff))
        for row, cutoff in cutoffs.collect()
    )
    return sum(hits) / (len(sample) * min(k, graph.size))


def _inner_product(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(F.array_compact(products), F.lit(0.0), lambda acc, x: acc + x)


def _rank_results(
    queries: DataFrame,
    candidates: DataFrame,
    graph: NeighbourGraph,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Map candidate nodes back to indexed rows and return the top ``k`` per query.

    Intermediate steps keep ``k + 1`` results, since one may be a self-match. Scores that are equal
    in single precision are treated as ties until they are recomputed exactly.
    """
    order = [F.desc("score"), "vec_id"]
    by_score = F.col("scores").cast("float").desc()
    vector_ids = top_n_per_group(graph.rows, ["vector"], ["vec_id"], k + 1).drop("rank")
    distinct_queries = queries.where(F.col("query_id") == F.col("search")).select(
        "search", "query"
    )
    scored = (
        candidates.select("search", F.inline(F.arrays_zip("nodes", "scores")))
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("search").orderBy(by_score))
        )
        .where(F.col("rank") <= k + 1)
        .join(distinct_queries, "search")
        .join(graph.nodes, F.col("nodes") == F.col("node"))
        .select(
            "search",
            "vector",
            _inner_product(F.col("query"), F.col("vector")).alias("score"),
        )
        .join(enable_skew_join(vector_ids), "vector")
        .drop("vector")
    )
    top_matches = top_n_per_group(scored, ["search"], order, k + 1).drop("rank")
    results = queries.drop("query").join(enable_skew_join(top_matches), "search")
    if exclude_self:
        results = results.where(F.col("query_id") != F.col("vec_id"))
    ranked = top_n_per_group(results, ["query_id"], order, k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _initialize_searches(queries: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Create empty beams that start from the query's own node, if any, and random entry nodes."""
    entry_nodes = (
        F.pmod(F.xxhash64("search", F.lit(n)), graph.size) for n in range(_ENTRY_NODES)
    )
    return (
        queries.where((F.col("query_id") == F.col("search")) & F.lit(graph.size > 0))
        .join(graph.nodes, F.col("query") == F.col("vector"), "left")
        .select(
            "search",
            F.slice("query", 1, graph.dimension).alias("vector"),
            F.array().cast("array<long>").alias("nodes"),
            F.array().cast("array<double>").alias("scores"),
            F.array_compact(F.array("node", *entry_nodes)).alias("frontier"),
        )
    )


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    beam_width: int = 200,
    min_recall: float = 0.92,
    max_beam_width: int = 6400,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The result has columns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact
    inner product in double precision, with ties broken by the smaller id. If the index has fewer
    than ``k`` rows, all are returned. Queries dropped by ``filter_valid_vectors`` produce no rows,
    and an empty graph produces an empty result.

    Args:
        graph: The index to search.
        queries: Rows of ``vec_id`` and ``embedding``. Identical vectors share one search.
        k: The number of neighbours.
        exclude_self: Whether to exclude the row with the query's own id from its results.
        beam_width: The number of nodes kept per search. Wider beams improve recall but are slower.
        min_recall: The target recall, measured against brute force on 200 of the queries. While
            recall is below this, all searches continue with double the beam width.
        max_beam_width: The width at which doubling stops. If recall is still too low, all queries
            fall back to an exact brute-force search.
    """
    valid_queries = filter_valid_vectors(queries).toDF("query_id", "query")
    distinct_queries = valid_queries.groupBy("query").agg(
        F.min("query_id").alias("search")
    )
    keyed_queries = materialize(
        valid_queries.join(enable_skew_join(distinct_queries), "query")
    )
    state = LoopState()
    searches = _initialize_searches(keyed_queries, graph)
    width = max(beam_width, k + 1)
    while True:
        searches, num_active = state.advance(searches, F.size("frontier") > 0)
        if num_active:
            searches = _expand_frontiers(searches, num_active, graph, width)
            continue
        recall = _compute_recall(searches, graph, k + 1)
        log.info("A beam of %d nodes has a recall of %.3f", width, recall)
        if recall >= min_recall:
            return _rank_results(keyed_queries, searches, graph, k, exclude_self)
        if width >= max_beam_width:
            log.warning("The recall is only %.3f, so all nodes are scanned", recall)
            return _rank_results(
                keyed_queries,
                _brute_force_search(searches, graph, k + 1),
                graph,
                k,
                exclude_self,
            )
        searches = searches.withColumn("frontier", F.col("nodes"))
        width = 2 * width
