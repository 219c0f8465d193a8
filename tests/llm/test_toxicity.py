"""Tests for the toxicity model on held-out texts. All insults and target groups are fictional."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from grantscope.llm import queries
from grantscope.llm.factorization import FactorizationMachine, TermSets, TrainingConfig
from grantscope.llm.sampling import is_held_out, sample_per_class
from grantscope.llm.toxicity import (
    HashedTermSpace,
    ToxicityModel,
    drop_toxic,
    learn_toxicity,
)
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    prose,
    add_conflicting_columns,
)
from tests.support import run_in_parallel, rows, get_sample_dir

# Each insult is toxic only when paired with its target group, so no single word predicts the label.
TOXIC_PAIRS = {("blorp", "wuggles"), ("snarf", "zibbers")}


def example(doc_id: int, length: int) -> tuple[int, str, int]:
    rng = random.Random(doc_id)
    pair = rng.choice(["blorp", "snarf"]), rng.choice(["wuggles", "zibbers"])
    return (
        doc_id,
        f"{pair[0].upper()}! {prose(length, doc_id)} {pair[1]}",
        int(pair in TOXIC_PAIRS),
    )


EXAMPLES = {
    length: [example(doc_id, length) for doc_id in range(1000)] for length in (8, 200)
}


def learned(spark, examples: list[tuple], **options):
    docs_df = create_documents_df(spark, [row[:2] for row in examples])
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(row[0], row[2]) for row in examples]
    )
    return learn_toxicity(docs_df, labels_df, **options)


def score_texts(spark, model, texts: list) -> list[float]:
    docs_df = create_documents_df(spark, enumerate(texts))
    return [row[1] for row in rows(docs_df.select("doc_id", model.score(docs_df.text)))]


@pytest.fixture(scope="module")
def models(spark):
    labels = enumerate([1, 0, 0, 0] * 50)
    valid_rows = [(i, prose(30, i) + " grelvish" * toxic, toxic) for i, toxic in labels]
    invalid_rows = [
        (None, "x", 1),
        (300, None, 1),
        (301, "grelvish", None),
        (302, "grelvish", 7),
    ]
    tasks = {
        **{
            (length, rank): partial(
                learned, spark, examples[:800], training=TrainingConfig(rank=rank)
            )
            for length, examples in EXAMPLES.items()
            for rank in (0, 4)
        },
        "few buckets": partial(
            learned, spark, valid_rows, space=HashedTermSpace(buckets=64)
        ),
        "plain": partial(learned, spark, valid_rows),
        "plain with odd rows": partial(
            learned, spark, invalid_rows + valid_rows[::-1] + valid_rows[:9]
        ),
        "one label": partial(learned, spark, [(1, "a b", 1), (2, "a b", 1)]),
        "no labels": partial(learned, spark, []),
    }
    return {name: future.result() for name, future in run_in_parallel(tasks).items()}


def test_linear_time_interaction_sum_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(3, 5))
    machine = FactorizationMachine(np.arange(5) * 10, np.array([0.3]), weights, factors)
    indices = [0, 2, 3]
    interactions = sum(
        factors[:, a] @ factors[:, b] for a in indices for b in indices if a < b
    )
    logits = np.array([0.3 + weights[indices].sum() + interactions, 0.3])
    term_rows = [
        machine.rows_of(np.array(terms, int))
        for terms in ([30, 0, 20, 20, 7, -5, 99], [])
    ]
    assert machine.probabilities(TermSets.of(term_rows)) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def compute_accuracy(spark, model, examples: list[tuple]) -> float:
    scores = score_texts(spark, model, [row[1] for row in examples])
    return np.mean([(score >= 0.5) == row[2] for score, row in zip(scores, examples)])


@pytest.mark.parametrize("length", EXAMPLES)
def test_factors_learn_interactions_that_linear_model_cannot(spark, models, length):
    held_out = EXAMPLES[length][800:]
    assert compute_accuracy(spark, models[length, 4], held_out) > 0.95
    assert compute_accuracy(spark, models[length, 0], held_out) < 0.65


def test_interactions_generalise_to_much_longer_texts(spark, models):
    assert (
        compute_accuracy(
            spark, models[200, 4], [example(-i, 10_000) for i in range(1, 13)]
        )
        == 1
    )


def test_scores_match_brute_force_sum_of_weights_and_interactions(spark):
    rng = np.random.default_rng(1)
    space = HashedTermSpace(buckets=500)
    weights = rng.normal(0, 0.2, 500)
    factors = rng.normal(0, 0.05, (3, 500))
    machine = FactorizationMachine(np.arange(500), np.array([-0.2]), weights, factors)
    texts = [prose(length, length).title() + "!" for length in (1, 2, 30, 120)]
    tokenized = [text[:-1].lower().split() for text in texts]
    term_sets = [
        {term for word in words for term in (word, word[:4])} for words in tokenized
    ]
    terms_df = create_df(spark, "term string", zip(set().union(*term_sets)))
    bucket_by_term = {
        term: term_hash % 500
        for term, term_hash in rows(terms_df.selectExpr("term", "hash(term)"))
    }

    def compute_expected_score(terms: set[str]) -> float:
        buckets = list({bucket_by_term[term] for term in terms})
        interactions = sum(
            factors[:, a] @ factors[:, b] for a, b in combinations(buckets, 2)
        )
        return 1 / (1 + np.exp(0.2 - weights[buckets].sum() - interactions))

    actual = score_texts(spark, ToxicityModel(machine, space), texts)
    assert actual == pytest.approx(
        [compute_expected_score(terms) for terms in term_sets]
    )


def test_model_size_is_bounded_by_bucket_count(models):
    assert 0 < len(models["few buckets"].machine.terms) <= 64


def test_toxicity_threshold_is_inclusive(spark):
    untrained_model = ToxicityModel(
        FactorizationMachine.blank(np.arange(3), rank=2), HashedTermSpace()
    )
    assert score_texts(spark, untrained_model, ["ka"]) == [0.5]
    assert (
        rows(drop_toxic(create_documents_df(spark, [(1, "ka")]), untrained_model)) == []
    )


def test_detects_inflected_insult_at_end_of_long_text(spark, models):
    long_text = prose(60_000, 1, "él")
    texts = [long_text, f"{long_text} grelvishly", None, ""]
    clean_score, toxic_score, null_score, empty_score = score_texts(
        spark, models["plain"], texts
    )
    assert (
        0 <= clean_score < 0.5 <= toxic_score <= 1
        and 0 < null_score == empty_score < 0.5
    )


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark, models):
    texts = [prose(20, 500), "grelvish"]
    expected = score_texts(spark, models["plain"], texts)
    assert score_texts(spark, models["plain with odd rows"], texts) == expected


def test_single_class_or_empty_training_set_gives_constant_prediction(spark, models):
    assert min(score_texts(spark, models["one label"], ["a", "z", None])) >= 0.5
    assert max(score_texts(spark, models["no labels"], ["a", None])) < 0.5
    assert score_texts(spark, models["no labels"], []) == []


def test_drop_toxic_preserves_non_toxic_rows(spark, models):
    docs_df = create_documents_df(
        spark, [(1, "ka"), (1, "ka"), (2, "a grelvish one"), (None, None)]
    )
    filtered_df = drop_toxic(docs_df, models["plain"])
    assert filtered_df.schema == docs_df.schema and rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]


def test_sample_per_class_downsamples_only_large_classes(spark):
    labelled_df = add_conflicting_columns(
        spark.range(5000).selectExpr("id AS doc_id", "int(id < 30) AS label")
    )
    class_counts = dict(
        rows(sample_per_class(labelled_df, "label", 200).groupBy("label").count())
    )
    assert class_counts[1] == 30 and 150 < class_counts[0] < 250
    assert 900 < labelled_df.filter(is_held_out(labelled_df.doc_id)).count() < 1100


def test_sample_per_class_handles_high_cardinality_labels(spark):
    labelled_df = spark.range(9000).selectExpr(
        "id AS doc_id", "string(least(id, 3000)) AS label"
    )
    assert 3005 < sample_per_class(labelled_df, "label", 20).count() < 3040


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark):
    data_dir = get_sample_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions = rows(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    assert np.mean([predicted for toxic, predicted in predictions if toxic]) > 0.88
    assert np.mean([predicted for toxic, predicted in predictions if not toxic]) < 0.01
