"""Tests for hard negative mining and coordinate pruning against brute-force pairwise scoring."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantscope.llm.coordinate_pruning import PruningIndex, Query
from grantscope.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpus import create_df, add_conflicting_columns
from tests.support import run_in_parallel, rows

RNG = np.random.default_rng(0)
# Vectors with widely varying norms. A third are identical, and half share the same label.
VARIED_NORM_VECTORS = (
    RNG.normal(size=(1500, 8)) * RNG.lognormal(0, 1, (1500, 1))
).astype(np.float32)
VARIED_NORM_VECTORS[::3] = VARIED_NORM_VECTORS[0]
# Small integers produce many tied scores, and many scores exactly on a band boundary.
TIED_VECTORS = RNG.integers(-2, 3, (600, 5)) / 256
LABELS = np.maximum(RNG.integers(-5, 6, 1500), 0).tolist()
VALID_RECORDS = [
    *[
        (1, [1, 0], 0),
        (2, [1, 0], 0),
        (3, [0.5, 9], 1),
        (4, [0.75], 1),
        (5, [0.75, 0, 3], 2),
    ],
    *[
        (6, [0, 0], 3),
        (7, [], 3),
        (8, [-1, 0], 4),
        (9, [1, 0], 4),
        (10, [-0.001, 0], 5),
    ],
]
INVALID_RECORDS = [
    *[
        (11, None, 1),
        (12, [0.9, None], 1),
        (13, [0.9, math.nan], 1),
        (14, [0.9, -math.inf], 1),
    ],
    *[(15, [0.9, 0], None), (None, [0.9, 0], 1), (3, [0.5, 9], 1)],
]


def make_labelled_records(vectors: np.ndarray) -> list[tuple]:
    return list(zip(range(len(vectors)), vectors.tolist(), LABELS))


CASES = {
    "uneven": (make_labelled_records(VARIED_NORM_VECTORS), 10, MiningConfig()),
    "many tiles": (
        make_labelled_records(VARIED_NORM_VECTORS),
        10,
        MiningConfig(block_components=500, band=(20, 100)),
    ),
    "tied": (
        make_labelled_records(TIED_VECTORS),
        5,
        MiningConfig(positives=30, negatives=4),
    ),
    "beyond double precision": (
        make_labelled_records(VARIED_NORM_VECTORS[:300]),
        5,
        MiningConfig(scale=1 << 25),
    ),
}


def table(spark, records):
    return add_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>, label int", records)
    )


def mine_negatives_brute_force(
    records: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, vector, _ in records
    }
    triplets, (low, high) = [], config.band
    for anchor, _, anchor_label in (
        record for record in records if record[0] % anchor_stride == 0
    ):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[anchor], quantized[vec_id]))
            for vec_id in quantized
        }
        ranked = sorted(
            (-scores[vec_id], vec_id, label)
            for vec_id, _, label in records
            if vec_id != anchor
        )
        for positive in [
            vec_id for _, vec_id, label in ranked if label == anchor_label
        ][: config.positives]:
            pos_score, candidates = scores[positive], (
                vec_id for _, vec_id, label in ranked if label != anchor_label
            )
            in_band = [
                vec_id
                for vec_id in candidates
                if low * pos_score <= 100 * scores[vec_id] <= high * pos_score
            ]
            for rank, negative in enumerate(in_band[: config.negatives], 1):
                triplets.append(
                    (anchor, positive, rank, negative, pos_score, scores[negative])
                )
    return sorted(triplets)


@pytest.fixture(scope="module")
def mined(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def run_mining(
        records: list, anchor_stride: int, config: MiningConfig = MiningConfig()
    ):
        embeddings_df = table(session, records)
        anchors_df = embeddings_df.filter(embeddings_df.vec_id % anchor_stride == 0)
        return rows(mine_hard_negatives(embeddings_df, anchors_df, config))

    tasks = {name: partial(run_mining, *case) for name, case in CASES.items()}
    tasks |= {
        "odd": partial(run_mining, VALID_RECORDS + INVALID_RECORDS, 1),
        "no rows": partial(run_mining, [], 1),
    }
    tasks |= {"no anchors": partial(run_mining, VALID_RECORDS, 99)}
    return {name: future.result() for name, future in run_in_parallel(tasks).items()}


@pytest.mark.parametrize("name", CASES)
def test_negatives_match_brute_force(mined, name):
    assert len(mined[name]) > 300 and mined[name] == mine_negatives_brute_force(
        *CASES[name]
    )


def test_skips_invalid_rows_but_keeps_zero_and_short_vectors(mined):
    assert mined["odd"] == mine_negatives_brute_force(VALID_RECORDS, 1, MiningConfig())
    assert [row[3] for row in mined["odd"] if row[0] == 1] == [4, 5, 3]
    assert [row[1:] for row in mined["odd"] if row[0] == 6] == [
        (7, n, n, 0, 0) for n in (1, 2, 3)
    ]
    assert mined["no rows"] == mined["no anchors"] == []


def test_raises_when_scores_could_overflow(spark):
    overflow_df = table(spark, [(0, [1e30], 0)])
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(overflow_df, overflow_df)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10_000), st.integers(1, 5), st.integers(-40, 40), st.integers(0, 40)
)
def test_pruning_is_exact_at_any_threshold(seed, dim, low, band_width):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-4, 5, (300, dim))
    query = rng.integers(-4, 5, dim)
    eligible = rng.random(300) < 0.8
    scores = vectors @ query
    in_band = np.flatnonzero(eligible & (scores >= low) & (scores <= low + band_width))
    for top_k in (3, 300):
        search = partial(
            PruningIndex(vectors).best_in_bands, Query.of(query, 3), eligible
        )
        ((actual, _),) = search([(low, low + band_width)], top_k)
        assert actual.tolist() == sorted(in_band, key=lambda row: -scores[row])[:top_k]


def test_norm_and_coordinate_pruning_each_skip_most_candidates():
    unit_vectors = np.random.default_rng(1).normal(size=(50_000, 6))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)

    def get_verified_fraction(norms: np.ndarray | int, focus: int) -> float:
        vectors = np.floor(unit_vectors * norms)
        index = PruningIndex(vectors)
        all_eligible = np.ones(len(vectors), bool)
        for query in vectors[-20:]:
            index.best_in_bands(Query.of(query, focus), all_eligible, [(0, 10**9)], 5)
        return index.verified / 20 / len(vectors)

    assert (
        get_verified_fraction(1000, focus=0) > 0.9
        and get_verified_fraction(1000, focus=4) < 0.1
    )
    assert get_verified_fraction(np.geomspace(10, 1000, 50_000)[:, None], focus=0) < 0.1
