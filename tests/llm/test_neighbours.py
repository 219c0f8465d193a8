"""Tests for graph-based nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import partial
from unittest import mock

import numpy as np
import pytest

from grantscope.llm import neighbour_graph, neighbour_search
from grantscope.llm.neighbour_graph import build_graph
from grantscope.llm.neighbour_search import find_nearest_neighbours
from tests.llm.corpus import create_df, add_conflicting_columns
from tests.support import run_in_parallel, get_physical_plan, rows

RNG = np.random.default_rng(0)
# Vectors with varying norms. Every third one is a duplicate of the first.
VECTORS = (RNG.normal(size=(4500, 16)) * RNG.uniform(0.7, 1.3, (4500, 1))).astype(
    np.float32
)
VECTORS[::3] = VECTORS[0]
EXTERNAL_QUERY_VECTORS = RNG.normal(size=(30, 16)).astype(np.float32)
EDGE_CASE_RECORDS = [
    (1, [1, 0]),
    (1, [1, 0]),
    (2, [2, 0]),
    (3, [2, 5]),
    (4, [-1, 0]),
    (5, [0, -0.0]),
    (6, None),
    (7, [1, None]),
    (8, [math.nan, 1]),
    (9, [math.inf, 1]),
    (10, []),
    (11, [1, 1, 1]),
    (None, [9, 9]),
]


def table(spark, records):
    return add_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", records)
    )


@pytest.fixture(scope="module")
def answers(spark):
    def search(records: list, queries: list, k: int, degree: int = 32, **options):
        graph = build_graph(table(spark, records), degree)
        return rows(find_nearest_neighbours(graph, table(spark, queries), k, **options))

    indexed = list(enumerate(VECTORS.tolist()))
    queries = indexed[::50] + list(
        enumerate(EXTERNAL_QUERY_VECTORS.tolist(), len(indexed))
    )
    tasks = {
        "random": partial(
            search, indexed, queries, 10, degree=12, beam_width=11, min_recall=0.97
        ),
        "odd": partial(search, EDGE_CASE_RECORDS, EDGE_CASE_RECORDS, 5),
        "one vector": partial(search, [(1, [2]), (2, [2])], [(1, [2]), (9, [3, 1])], 5),
        "empty": partial(search, [], EDGE_CASE_RECORDS, 5),
    }
    return {name: future.result() for name, future in run_in_parallel(tasks).items()}


@pytest.fixture(scope="module")
def clustered(spark):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(60, 16)), (100, 1)) + rng.normal(
        5, 0.2, (6000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return build_graph(
        table(spark, enumerate(vectors.tolist())), degree=16, max_passes=1
    )


def test_beam_widens_until_min_recall_is_met(answers):
    query_vectors = np.vstack([VECTORS, EXTERNAL_QUERY_VECTORS]).astype(np.float64)
    neighbours_by_query = defaultdict(list)
    for query_id, *neighbour in answers["random"]:
        neighbours_by_query[query_id].append(neighbour)
    assert len(neighbours_by_query) == 120
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = (VECTORS * query_vectors[query_id]).sum(axis=1)
        ranks, ids, actual_scores = zip(*neighbours)
        assert ranks == tuple(range(1, 11)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert sorted(neighbours, key=lambda row: (-row[2], row[1])) == neighbours
        top_ids = [
            idx for idx in np.argsort(-scores, kind="stable")[:11] if idx != query_id
        ]
        hits += len(set(top_ids[:10]) & set(ids))
    assert hits >= 0.95 * 10 * len(neighbours_by_query)


def test_falls_back_to_exact_search_when_recall_is_low_at_max_beam_width(spark):
    # Integer components produce many tied scores.
    vectors = np.random.default_rng(1).choice([-2.0, -1.0, 1.0, 2.0], (1500, 12))
    vectors[::7] = vectors[0]
    indexed = list(enumerate(vectors.tolist()))
    graph = build_graph(table(spark, indexed), degree=1, max_passes=0)
    queries_df = table(spark, indexed[::30])
    expected = []
    for query_id, vector in indexed[::30]:
        scores = vectors @ vector
        top_ids = [
            idx for idx in np.argsort(-scores, kind="stable") if idx != query_id
        ][:10]
        expected += [
            (query_id, rank, idx, scores[idx]) for rank, idx in enumerate(top_ids, 1)
        ]
    result_df = find_nearest_neighbours(
        graph, queries_df, 10, beam_width=11, max_beam_width=11
    )
    assert rows(result_df) == expected


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(answers):
    assert {row[0] for row in answers["odd"]} == {1, 2, 3, 4, 11}
    assert [row[2:] for row in answers["odd"] if row[0] == 1] == [
        (2, 2),
        (3, 2),
        (11, 1),
        (4, -1),
    ]
    assert len(answers["odd"]) == 20


def test_shorter_vectors_are_zero_padded(answers):
    assert [row[2:] for row in answers["odd"] if row[0] == 11] == [
        (3, 7),
        (2, 2),
        (1, 1),
        (4, -1),
    ]
    assert answers["one vector"] == [(1, 1, 2, 4), (9, 1, 1, 6), (9, 2, 2, 6)]


def test_search_step_prunes_buckets_and_does_not_shuffle_blocks(clustered):
    requests_df = clustered.nodes.filter("node = 0").selectExpr(
        "node AS search",
        "vector",
        "array(node) AS frontier",
        "0L AS block",
        "0D AS floor",
    )
    plan = get_physical_plan(
        neighbour_search._dispatch_requests(requests_df, clustered, 5)
    )
    assert "SelectedBucketsCount: 1 out of" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_nn_descent_stops_on_convergence(spark):
    original_next_offers = neighbour_graph._next_offers
    with mock.patch.object(
        neighbour_graph, "_next_offers", wraps=original_next_offers
    ) as spy:
        build_graph(table(spark, enumerate(EXTERNAL_QUERY_VECTORS.tolist())), degree=4)
    assert spy.call_count == 1


def test_blocks_colocate_neighbours(clustered):
    local_edge_ratios = [
        np.mean(np.take(members, links) // clustered.block_size == block)
        for block, members, links in rows(clustered.blocks, "block", "members", "links")
    ]
    assert np.mean(local_edge_ratios) > 0.7


def test_replicating_hot_blocks_preserves_results(clustered, monkeypatch):
    requests_df = clustered.nodes.filter("node < 300").selectExpr(
        "node AS search",
        "vector",
        "bigint(node < 10) AS block",
        f"array(bigint(node < 10) * {clustered.block_size}) AS frontier",
        "0D AS floor",
    )
    expected = rows(neighbour_search._dispatch_requests(requests_df, clustered, 5))
    monkeypatch.setattr(
        neighbour_search, "_REQUEST_COMPONENTS", 50 * clustered.dimension
    )
    result_df = neighbour_search._dispatch_requests(requests_df, clustered, 5)
    assert "Union" in get_physical_plan(result_df) and rows(result_df) == expected


def test_empty_index_returns_no_neighbours(answers):
    assert answers["empty"] == []
