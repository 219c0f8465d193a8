"""Test that decontamination detects injected benchmark items without flagging clean documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscope.llm import sliding_simhash as sliding
from grantscope.llm.decontamination import (
    MatchingConfig,
    find_benchmark_passages,
    build_contamination_report,
)
from grantscope.workspace import materialize
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import run_in_parallel, get_physical_plan, rows

ITEM_LENGTHS = [1, 2, 4, 5, 7, 8, 13, 14, 15, 16, 31, 59, 63, 64, 150, 500]
TEMPLATE = words(36, 900)
LONG_TEMPLATE = words(40, 950)
BENCHMARK_ITEMS = {
    length: words(length, length, "ду" if length < 5 else "ka")
    for length in ITEM_LENGTHS
}
BENCHMARK_ITEMS |= {700 + i: TEMPLATE + words(4, 901 + i) for i in range(8)}
BENCHMARK_ITEMS |= {800 + i: LONG_TEMPLATE + words(24, 951 + i) for i in range(20)}
BENCHMARK_ITEMS[16][::3] = ["straße"] * 6
BENCHMARK_ITEMS |= {600: BENCHMARK_ITEMS[31], 602: []}


def make_contaminated_text(passage: list[str], before: int, after: int = 9) -> str:
    return " ".join([*words(before, 1, "él"), *passage, *words(after, 2, "él")])


EXACT_MATCH_CASES = [
    (length, offset) for length in ITEM_LENGTHS for offset in (0, 1, 2, 3, 61, 4090)
]
CASES = {
    "shouted": make_contaminated_text(
        [f"{word.upper()},!\n" for word in BENCHMARK_ITEMS[16]], 3
    ),
    "at the end of a long text": make_contaminated_text(
        BENCHMARK_ITEMS[15], 30_001, after=0
    ),
    "edited": make_contaminated_text(
        [*BENCHMARK_ITEMS[59][:30], "other", *BENCHMARK_ITEMS[59][31:]], 6
    ),
    "most of a long item": make_contaminated_text(
        BENCHMARK_ITEMS[500][50:], 5, after=0
    ),
    "a third of a long item": make_contaminated_text(BENCHMARK_ITEMS[150][100:], 5),
    "half": make_contaminated_text(BENCHMARK_ITEMS[59][:30], 5, after=40),
    "backwards": make_contaminated_text(BENCHMARK_ITEMS[31][::-1], 5),
    # Matches 32 of the 36 shingles in each of eight items, but shared shingles have low IDF weight.
    "template only": make_contaminated_text(TEMPLATE, 5),
    "template of long items only": make_contaminated_text(LONG_TEMPLATE, 5, after=40),
    "part of a short item": make_contaminated_text(BENCHMARK_ITEMS[4][:3], 5),
    "clean": prose(5000, 77),
    "repetitive": "ka " * 3000,
    "empty": "",
    "null": None,
}
RECORDS = [
    *(
        (doc_id, make_contaminated_text(BENCHMARK_ITEMS[length], offset))
        for doc_id, (length, offset) in enumerate(EXACT_MATCH_CASES)
    ),
    *((1000 + i, text) for i, text in enumerate(CASES.values())),
    *[(None, make_contaminated_text(BENCHMARK_ITEMS[13], 2))] * 2,
]
EDITED_ITEMS = {
    length: words(length, length) for length in (15, 29, 32, 40, 54, 56, 63, 64, 120)
}
EDITED_ITEMS |= {
    700: BENCHMARK_ITEMS[700],
    701: BENCHMARK_ITEMS[701],
    702: words(6, 502) * 5,
}
MATCHING_CONFIGS = [
    MatchingConfig(),
    MatchingConfig(shingle_words=3, min_similarity=0.5),
]


def make_edited_copies() -> list[list[str]]:
    """Generate tokenized texts that each contain a perturbed copy of a benchmark item."""
    rng, texts = random.Random(0), []
    for item in [*EDITED_ITEMS.values()] * 5:
        i, j = sorted(rng.sample(range(len(item)), 2))
        for variant in (
            [*item[:i], "x", *item[i + 1 :]],
            [*item[:i], "x", *item[i + 1 : j], "y", *item[j + 1 :]],
            item[: -(len(item) // 6)],
            item[len(item) // 6 :],
            [*item[:i], *item[i + 1 :]],
            [*item[1:j], "x", "y", *item[j:-1]],
            [*item[j:], *item[:j]],
        ):
            offset = rng.randrange(70) + (4040 if len(texts) % 20 == 0 else 0)
            texts.append(
                make_contaminated_text(variant, offset, rng.choice([0, 20])).split()
            )
    return texts


def create_benchmark_df(spark, items: dict):
    records = [
        (item_id, " ".join(passage) or None) for item_id, passage in items.items()
    ]
    return add_conflicting_columns(
        create_df(spark, "item_id long, text string", records + records[:1])
    )


@pytest.fixture(scope="module")
def results(spark):
    def collect_matches(
        records: list, items: dict, matching: MatchingConfig = MatchingConfig()
    ):
        matches_df = find_benchmark_passages(
            create_documents_df(spark, records),
            create_benchmark_df(spark, items),
            matching,
        )
        return rows(
            matches_df,
            "document.doc_id",
            "item_id",
            "first_word",
            "n_words",
            "similarity",
        )

    def collect_report(records: list, items: dict):
        return rows(
            build_contamination_report(
                create_documents_df(spark, records), create_benchmark_df(spark, items)
            )
        )

    item_subset = {item_id: BENCHMARK_ITEMS[item_id] for item_id in (13, 14)}
    two_item_text = make_contaminated_text(BENCHMARK_ITEMS[14] + BENCHMARK_ITEMS[13], 4)
    edited_records = list(enumerate(map(" ".join, make_edited_copies())))
    tasks = {
        "all": partial(collect_matches, RECORDS, BENCHMARK_ITEMS),
        "shuffled": partial(
            collect_matches, RECORDS, item_subset, MatchingConfig(broadcast_entries=0)
        ),
        "report": partial(
            collect_report, [(1, two_item_text), (2, None), (2, "x")], item_subset
        ),
        "no items": partial(collect_report, [(1, "a b c d e f")], {}),
        **{
            matching: partial(collect_matches, edited_records, EDITED_ITEMS, matching)
            for matching in MATCHING_CONFIGS
        },
    }
    return {name: future.result() for name, future in run_in_parallel(tasks).items()}


def get_case_matches(results: dict, case: str) -> list[tuple]:
    return [
        row[1:] for row in results["all"] if row[0] == 1000 + list(CASES).index(case)
    ]


def create_hashed_texts_df(spark, texts: list[str]):
    tokenized_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", sliding.hashed_words(F.col("text")).alias("words")
    )
    return tokenized_df.withColumn("pairs", sliding.hashed_bigrams(tokenized_df.words))


@pytest.mark.parametrize("sizes", [[1, 2, 5, 6, 20, 64], [160]])
def test_window_fingerprints_equal_bitwise_majority_of_bigram_hashes(spark, sizes):
    texts_df = create_hashed_texts_df(spark, [prose(130, 3) + " same" * 170, ""])
    _, word_hashes, bigram_hashes = rows(texts_df)[0]

    def compute_simhash(start: int, size: int) -> int:
        hashes = bigram_hashes[start + 1 : start + size] or [word_hashes[start]]
        bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(60)]
        return sum(
            (2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts)
        )

    all_windows = sorted(
        (start, size, compute_simhash(start, size))
        for size in sizes
        for start in range(301 - size)
    )
    strided_windows = [
        row for row in all_windows if row[0] % sliding.window_stride(row[1]) == 0
    ]
    columns = "place", "size", "fingerprint"
    assert (
        rows(sliding.window_fingerprints(texts_df, sizes), *columns) == strided_windows
    )
    sized_df = texts_df.select("*", F.posexplode(F.lit(sizes)).alias("item", "size"))
    assert (
        rows(sliding.rolling_fingerprints(sized_df, "item", sizes), *columns)
        == all_windows
    )


def test_window_covers_most_of_item_and_fits_at_every_alignment(spark):
    lengths_df = spark.range(1, 5000)
    for length, size in rows(
        lengths_df.select("id", sliding.window_size(lengths_df.id))
    ):
        assert 0.6 * length <= size <= length - sliding.window_stride(size) + 1


@pytest.mark.parametrize("radius, broadcast", [(16, True), (21, False), (0, True)])
def test_index_matches_brute_force_hamming_search(spark, radius, broadcast):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(1 << 60, size=200)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(60)[: i % 25]) for i in range(3000)
    ]
    queries = np.resize(indexed, len(flip_masks)) ^ flip_masks

    def create_windows_df(fingerprints: np.ndarray):
        records = [(4 + i % 3, value) for i, value in enumerate(fingerprints.tolist())]
        return create_df(spark, "size int, fingerprint long", records)

    neighbor_pairs = np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    expected = sorted(
        (4 + a % 3, queries[a], indexed[b]) for a, b in neighbor_pairs if a % 3 == b % 3
    )
    index = sliding.WindowIndex(create_windows_df(indexed), len(indexed), radius)
    assert (
        expected
        and rows(index.search(create_windows_df(queries), broadcast)) == expected
    )


def test_radius_is_derived_from_min_similarity():
    radii = [
        MatchingConfig(min_similarity=threshold).radius
        for threshold in (1, 0.9, 0.8, 0.5)
    ]
    assert radii == [0, 12, 16, 25]


def test_finds_exact_matches_of_any_length_at_every_alignment_and_across_chunks(
    results,
):
    expected = [
        (doc_id, item_id, offset, length, 1.0)
        for doc_id, (length, offset) in enumerate(EXACT_MATCH_CASES)
        for item_id in ([31, 600] if length == 31 else [length])
    ]
    assert [row for row in results["all"] if row[0] in range(1000)] == expected


def test_matching_is_robust_to_case_punctuation_length_and_small_edits(results):
    assert get_case_matches(results, "shouted") == [(16, 3, 16, 1.0)]
    assert get_case_matches(results, "at the end of a long text") == [
        (15, 30_001, 15, 1.0)
    ]
    assert get_case_matches(results, "edited") == [(59, 6, 59, pytest.approx(50 / 55))]
    assert get_case_matches(results, "most of a long item") == [
        (500, 5, 450, pytest.approx(446 / 496))
    ]


def find_closest_brute_force(
    texts: list[list[str]], items: dict, matching: MatchingConfig
) -> dict:
    def get_shingles(tokens: list[str]) -> list[tuple]:
        return list(zip(*(tokens[offset:] for offset in range(matching.shingle_words))))

    item_shingles = {
        item_id: Counter(get_shingles(item)) for item_id, item in items.items()
    }
    item_freq = Counter(
        shingle for counts in item_shingles.values() for shingle in counts
    )

    def sum_idf_weights(counts: Counter) -> float:
        return sum(
            count * math.log1p(len(items) / item_freq[shingle])
            for shingle, count in counts.items()
        )

    matches = {}
    for doc_id, doc_shingles in enumerate(map(get_shingles, texts)):
        for item_id, counts in item_shingles.items():
            starts = (
                start for start, shingle in enumerate(doc_shingles) if shingle in counts
            )
            windows = (
                Counter(doc_shingles[start : start + counts.total()])
                for start in starts
            )
            max_similarity = round(
                max((sum_idf_weights(window & counts) for window in windows), default=0)
                / sum_idf_weights(counts),
                12,
            )
            if max_similarity >= matching.min_similarity:
                matches[doc_id, item_id] = max_similarity
    return matches


@pytest.mark.parametrize("matching", MATCHING_CONFIGS)
def test_edited_and_truncated_copies_match_brute_force(results, matching):
    expected = find_closest_brute_force(make_edited_copies(), EDITED_ITEMS, matching)
    assert len(expected) > 300
    assert {row[:2]: row[-1] for row in results[matching]} == pytest.approx(expected)


@pytest.mark.parametrize("case", list(CASES)[4:])
def test_clean_documents_are_not_flagged(results, case):
    assert get_case_matches(results, case) == []


def test_duplicate_rows_with_null_id_are_reported_once(results):
    assert [row for row in results["all"] if row[0] is None] == [(None, 13, 2, 13, 1.0)]


def test_shuffle_join_matches_broadcast_join(results):
    assert results["shuffled"] == [row for row in results["all"] if row[1] in (13, 14)]


def test_report_has_one_row_per_input_row(results):
    assert results["report"] == [
        (1, True, 1.0, [13, 14]),
        (2, False, 0.0, []),
        (2, False, 0.0, []),
    ]
    assert results["no items"] == [(1, False, 0.0, [])]


def test_empty_corpus_is_scanned_once_without_python_udfs_or_cross_joins(spark):
    empty_df = materialize(create_documents_df(spark, []))
    matches_df = find_benchmark_passages(
        empty_df,
        create_benchmark_df(spark, {8: BENCHMARK_ITEMS[8], 64: BENCHMARK_ITEMS[64]}),
    )
    plan = get_physical_plan(matches_df)
    assert "bit_count" in plan and plan.count("ReadSchema: struct<doc_id") == 1
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    assert rows(matches_df) == []
