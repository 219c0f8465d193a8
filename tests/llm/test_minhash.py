"""Tests for MinHash grouping against brute-force pairwise comparison of synthetic near-duplicates."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantscope.llm import minhash
from grantscope.llm.minhash import BandingConfig, find_minhash_groups
from grantscope.llm.shingle_sets import SimilarityConfig
from tests.llm.corpus import create_documents_df, prose, words
from tests.support import run_in_parallel, rows


def replace_random_words(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_indices = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"x{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(tokens)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate borderline near-duplicates, a long edit chain, and small groups sharing boilerplate."""
    rng, base, chain, boilerplate = (
        random.Random(0),
        words(120, 0),
        words(200, 1),
        words(80, 2),
    )
    token_lists = [
        replace_random_words(base, rng.randrange(12), rng) for _ in range(150)
    ]
    token_lists += [chain := replace_random_words(chain, 3, rng) for _ in range(60)]
    token_lists += [
        boilerplate + replace_random_words(words(30, 10 + i % 50), i % 3, rng)
        for i in range(120)
    ]
    token_lists += [base[: rng.randrange(60, 120)] for _ in range(30)]
    rng.shuffle(token_lists)
    return [" ".join(tokens) for tokens in token_lists]


NEAR_DUPLICATE_TEXTS = make_near_duplicate_texts()
LONG_TEXT = prose(150_000, 5)
EDGE_CASE_RECORDS = [
    *[(1, "a b c d e f"), (2, "A\tB  c\nd\ve"), (3, "a b c d"), (4, "É b c d e f")],
    *[
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "one"),
        (9, "ONE "),
        (10, "one one"),
        (11, "one " * 50),
    ],
    *[
        (12, LONG_TEXT),
        (13, f"{LONG_TEXT[5000:]} end"),
        (8, "one"),
        (None, "a b c d e f"),
        (None, "no id"),
    ],
]
CASES = {
    "word pairs": (SimilarityConfig(2), BandingConfig()),
    "tiny blocks": (SimilarityConfig(2), BandingConfig(block_shingles=1000)),
    "five words": (SimilarityConfig(), BandingConfig(seed=1)),
}


def shingles(text: str, shingle_size: int) -> set[tuple]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def find_duplicates_brute_force(
    texts: list[str], likeness: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingles(text, likeness.shingle_words) for text in texts]
    component_ids = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(a & b) >= likeness.min_percent * len(a | b):
            component_ids[component_ids == component_ids[[i, j]].max()] = component_ids[
                [i, j]
            ].min()
    return [
        (doc_id, len(shingle_sets[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in enumerate(component_ids)
    ]


@pytest.fixture(scope="module")
def groups(spark):
    def run_minhash(records, *configs):
        return rows(find_minhash_groups(create_documents_df(spark, records), *configs))

    tasks = {
        name: partial(run_minhash, list(enumerate(NEAR_DUPLICATE_TEXTS)), *case)
        for name, case in CASES.items()
    }
    tasks |= {
        "odd": partial(run_minhash, EDGE_CASE_RECORDS, SimilarityConfig(2)),
        "empty": partial(run_minhash, []),
    }
    return {name: future.result() for name, future in run_in_parallel(tasks).items()}


@pytest.mark.parametrize("name", CASES)
def test_groups_match_brute_force(groups, name):
    expected = find_duplicates_brute_force(NEAR_DUPLICATE_TEXTS, CASES[name][0])
    assert groups[name] == expected and 50 < sum(row[3] for row in expected) < 250


def test_handles_edge_case_rows_and_exact_threshold(groups):
    assert groups["odd"][:-2] == [
        (None, 1, None, True),
        (None, 5, 1, False),
        (1, 5, 1, True),
        (2, 4, 1, False),
        (3, 3, 3, True),
        (4, 5, 4, True),
        *((doc_id, 0, doc_id, True) for doc_id in (5, 6, 7)),
        *[(8, 1, 8, True)] * 2,
        (9, 1, 8, False),
        (10, 1, 10, True),
        (11, 1, 10, False),
    ]
    assert groups["odd"][-2][1:] == (len(shingles(LONG_TEXT, 2)), 12, True)
    assert groups["odd"][-1][2:] == (12, False) and groups["empty"] == []


@settings(deadline=None)
@given(st.text("aAbÉé \n\xa0"), st.text("aAbÉé \n\xa0"), st.integers(1, 4))
def test_hashing_preserves_shingle_overlap(text_a, text_b, shingle_size):
    hashes_a, hashes_b = (
        set(SimilarityConfig(shingle_size).shingles(text.encode()))
        for text in (text_a, text_b)
    )
    assert len(hashes_a) == len(shingles(text_a, shingle_size))
    assert len(hashes_a & hashes_b) == len(
        shingles(text_a, shingle_size) & shingles(text_b, shingle_size)
    )


def test_half_band_collision_rate_matches_miss_probability_model(spark):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"{pair_id}-{i}" for i in range(start, start + 45))

    docs_df = create_documents_df(
        spark,
        enumerate(
            make_text(pair_id, start) for pair_id in range(1000) for start in (0, 5)
        ),
    )
    sketches_df = docs_df.select(
        "doc_id", minhash.minhash_sketch(docs_df.text, SimilarityConfig(1))["halves"]
    )
    half_bands = np.array([row[1] for row in rows(sketches_df)])
    collisions = (half_bands[::2] == half_bands[1::2]).sum(axis=1)
    collision_prob = 0.8**4
    assert (
        half_bands.shape[1] == 2 * 24
        and 2 * (1 - collision_prob) ** 24 < BandingConfig().max_miss
    )
    assert collisions.mean() == pytest.approx(48 * collision_prob, rel=0.03)
    assert collisions.var() == pytest.approx(
        48 * collision_prob * (1 - collision_prob), rel=0.2
    )


def test_large_duplicate_and_boilerplate_groups_avoid_row_explosion(spark, monkeypatch):
    rng = random.Random(1)
    base = words(100, 3)
    round_stats = []
    original_links = minhash._links

    def links_spy(members_df, *args):
        probe_counts = rows(members_df.filter("asks").groupBy("pivot").count(), "count")
        round_stats.append((members_df.count(), max(probe_counts)[0]))
        return original_links(members_df, *args)

    monkeypatch.setattr(minhash, "_links", links_spy)
    near_duplicates = [
        " ".join(replace_random_words(base, 1, rng)) for _ in range(2000)
    ]
    boilerplate_texts = [
        " ".join(words(80, 4) + replace_random_words(words(20, 5), 20, rng))
        for _ in range(2000)
    ]
    docs_df = create_documents_df(spark, enumerate(near_duplicates + boilerplate_texts))
    groups_df = find_minhash_groups(
        docs_df, SimilarityConfig(2), BandingConfig(block_shingles=2000)
    )
    assert rows(groups_df, "component_id") == [(0,)] * 2000 + list(
        zip(range(2000, 4000))
    )
    (member_count, _), (_, max_probes_per_pivot) = round_stats
    assert member_count < 10 * 4000 and max_probes_per_pivot < 100
