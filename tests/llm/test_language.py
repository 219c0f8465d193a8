"""Tests for language identification against a reference out-of-place distance and held-out data."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from grantscope.llm import language, queries
from tests.llm.corpus import SYLLABLES, create_documents_df, prose
from tests.support import rows, get_sample_dir

EXAMPLES = [
    (doc_id, prose(80, doc_id, lang), None, lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 12)
] + [
    (None, None, None, "ka"),
    (90, "123", None, "digits"),
    (91, "unlabelled", None, None),
]
TEXTS = [
    prose(num_words, 100 + num_words, lang)
    for lang in SYLLABLES
    for num_words in (3, 40, 900)
]
TEXTS += ["KAKI, TOTA!", "12 " * 200_000 + prose(60_000, 5, "ду"), "漢字"]


def count_ngrams(text: str) -> Counter:
    padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    ngrams = (padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    return Counter(ngram for ngram in ngrams if ngram.strip())


def rank_ngrams(counts: Counter, profile_size: int) -> dict[str, int]:
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size])}


@pytest.fixture(scope="module")
def profiles(spark):
    return language.learn_profiles(
        create_documents_df(spark, EXAMPLES), profile_size=150
    )


def run_language_detection(spark, profiles, texts: list, **options) -> list[tuple]:
    docs_df = create_documents_df(spark, enumerate(texts))
    predictions_df = docs_df.select(
        "doc_id", profiles.identify(docs_df.text, **options).alias("found")
    )
    return [row[1:] for row in rows(predictions_df, "doc_id", "found.*")]


def test_scores_match_full_text_out_of_place_distance(spark, profiles):
    counts_by_lang = {lang: Counter() for lang in SYLLABLES}
    for _, text, _, lang in EXAMPLES:
        counts_by_lang.get(lang, Counter()).update(count_ngrams(text or ""))
    ranks_by_lang = {
        lang: rank_ngrams(counts, 150) for lang, counts in counts_by_lang.items()
    }

    def out_of_place_distance(
        text_ranks: dict[str, int], lang_ranks: dict[str, int]
    ) -> int:
        return sum(
            abs(lang_ranks[ngram] - text_ranks[ngram]) if ngram in lang_ranks else 150
            for ngram in text_ranks
        )

    expected = []
    for text in TEXTS:
        text_ranks = rank_ngrams(count_ngrams(text), 100)
        distance, lang = min(
            (out_of_place_distance(text_ranks, ranks_by_lang[lang]), lang)
            for lang in ranks_by_lang
        )
        expected.append((lang, pytest.approx(1 - distance / 150 / len(text_ranks))))
    assert (
        run_language_detection(spark, profiles, TEXTS, text_profile_size=100)
        == expected
    )
    assert [lang for lang, _ in expected[:11]] == [
        *sorted([*SYLLABLES] * 3),
        "ka",
        "ду",
    ]


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert (
        run_language_detection(spark, profiles, [None, "", " 42 ² _ 😀"])
        == [("und", 0.0)] * 3
    )


def test_breaks_ties_by_name_and_returns_undetermined_without_profiles(spark):
    tied_profiles = language.learn_profiles(
        create_documents_df(spark, [(1, "abc", None, lang) for lang in "yx"])
    )
    assert run_language_detection(spark, tied_profiles, ["abc"]) == [("x", 1.0)]
    empty_profiles = language.learn_profiles(create_documents_df(spark, []))
    assert run_language_detection(spark, empty_profiles, ["abc"]) == [("und", 0.0)]
    assert run_language_detection(spark, empty_profiles, []) == []


def test_language_filter_preserves_matching_rows_and_schema(spark, profiles):
    ka_record = (1, prose(500, 1))
    other_record = (None, prose(500, 1, "él"))
    docs_df = create_documents_df(
        spark, [ka_record, ka_record, other_record, (3, "漢字"), (4, None)]
    )
    filtered_df = language.filter_by_language(docs_df, profiles)
    assert filtered_df.schema == docs_df.schema and rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    assert rows(language.filter_by_language(docs_df, profiles, ["él"]), "doc_id") == [
        (None,)
    ]


def test_accuracy_on_held_out_sample_documents(spark):
    sample_dir = get_sample_dir("sf0.01")
    predictions_df = queries.document_languages(spark, sample_dir)
    labelled_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = [
        pred == label
        for pred, label in rows(labelled_df.filter("held_out"), "lang_pred", "lang")
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.98 * len(is_correct)
