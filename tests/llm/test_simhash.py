"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grantscope.llm import hamming, simhash
from tests.llm.corpus import create_documents_df, create_df, prose, words
from tests.support import get_physical_plan, rows

BASE_WORDS = words(400, 0)
TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "one TWO\vthree",
    "ÉCOLE école\u00a0École x y z",
    "a b c d e",
    "ha " * 70_000,
    prose(40_000, 1),
    *(
        " ".join([*BASE_WORDS[:i], "changed", *BASE_WORDS[i + 1 :]])
        for i in range(0, 400, 10)
    ),
    *(prose(30, seed) for seed in range(2, 12)),
]


def find_connected_components(nodes: list[int], edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_pairs(fingerprints: list[int], radius: int):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


@pytest.fixture(scope="module")
def grouped(spark):
    return rows(
        simhash.find_near_duplicate_groups(create_documents_df(spark, enumerate(TEXTS)))
    )


def test_fingerprints_match_bitwise_majority_of_spark_xxhash64(spark, grouped):
    shingles = []
    for doc_id, text in enumerate(TEXTS):
        tokens = [word.decode() for word in (text or "").encode().lower().split()]
        starts = range(max(len(tokens) - 3, bool(tokens)))
        shingles += [(doc_id, " ".join(tokens[i : i + 4])) for i in starts]
    agg_exprs = [
        F.avg(F.getbit(F.xxhash64("shingle"), F.lit(bit))) for bit in range(64)
    ]
    bit_means = rows(
        create_df(spark, "id long, shingle string", shingles)
        .groupBy("id")
        .agg(*agg_exprs)
    )
    expected = {
        i: sum((means[bit] > 0.5) << bit for bit in range(64))
        for i, *means in bit_means
    }
    assert [row[1] % 2**64 for row in grouped] == [
        expected.get(i, 0) for i in range(len(TEXTS))
    ]


def test_connected_components_match_brute_force(grouped):
    fingerprints = [row[1] for row in grouped]
    components = find_connected_components(
        fingerprints, find_near_pairs(fingerprints, 4)
    )
    expected = [
        min(row[0] for row in grouped if row[1] in components[fp])
        for fp in fingerprints
    ]
    assert [row[2] for row in grouped] == expected
    assert expected[:3] == [0, 0, 0] and max(map(len, components.values())) > 10


@pytest.mark.parametrize(
    "radius, assumed_count", [(4, 1), (4, 10**6), (4, 10**10), (0, 1), (7, 1)]
)
def test_each_segmentation_matches_brute_force_components(spark, radius, assumed_count):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            flipped_bits = rng.sample(range(64), rng.randint(radius, radius + 1))
            fingerprint ^= sum(1 << bit for bit in flipped_bits)
            fingerprints.add(fingerprint - 2**63)
    nodes = [*fingerprints, *range(128)]
    fingerprints_df = create_df(spark, "fingerprint long", zip(nodes))
    edges = rows(
        simhash.find_fingerprint_edges(
            fingerprints_df, assumed_count, radius, block_size=16
        )
    )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_pairs(nodes, radius)
    )
    assert len(edges) < 2 * len(nodes)


def test_segment_radii_always_cover_the_search_radius():
    for radius in range(12):
        for segments in hamming.list_segmentations(64, radius):
            assert sum(segment.radius + 1 for segment in segments) > radius
            assert all(
                a.start + a.width == b.start for a, b in zip(segments, segments[1:])
            )
    with pytest.raises(ValueError):
        hamming.list_segmentations(64, 64)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (prose(50, seed) for seed in range(4))
    docs_df = create_documents_df(
        spark,
        [
            (5, text_a),
            (3, text_a.upper()),
            (None, text_a),
            (7, text_b),
            (7, text_b),
            (7, text_c),
            (None, text_d),
        ]
        + [(None, text_d), (9, None), (8, "")],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    expected = {(3, text_a.upper()), (7, text_b), (7, text_c), (None, text_d), (8, "")}
    assert sorted(rows(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        rows(simhash.find_near_duplicate_groups(create_documents_df(spark, []))) == []
    )


@pytest.fixture
def broadcasting(spark):
    """Return a session with automatic broadcast joins enabled at Spark's default threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    return session


def test_probes_are_not_broadcast_for_small_input_files(broadcasting, monkeypatch):
    fingerprints_df = simhash.materialize(broadcasting.range(50).toDF("fingerprint"))
    monkeypatch.setattr(simhash, "materialize", lambda df: df)
    assert "Broadcast" not in get_physical_plan(
        simhash.find_fingerprint_edges(fingerprints_df, 300_000, 4)
    )


def test_groups_are_joined_to_documents_without_broadcast(broadcasting):
    docs_df = broadcasting.range(6).selectExpr(
        "id AS doc_id", "concat('word', id % 2) AS text"
    )
    groups_df = simhash.find_near_duplicate_groups(docs_df)
    assert "Broadcast" not in get_physical_plan(groups_df)
    assert rows(groups_df, "doc_id", "component_id") == [(i, i % 2) for i in range(6)]
