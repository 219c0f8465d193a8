"""Toxicity scoring with a factorization machine over hashed terms.

An additive model cannot distinguish an insult that co-occurs with a group mention from the same
word in a harmless context. A factorization machine can, because it also scores pairwise term
interactions using a low-dimensional latent vector per term.

Spark tokenizes the text and hashes the terms. The model is trained on a bounded sample of labelled
documents and then scores each full text map-side, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.documents import normalized_words
from grantscope.llm.factorization import (
    FactorizationMachine,
    TermSets,
    TrainingConfig,
    fit,
)
from grantscope.llm.sampling import sample_per_class
from grantscope.operators.skew import materialize_keys

THRESHOLD = 0.5
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class HashedTermSpace:
    """A fixed-size feature hashing space. It needs no vocabulary and covers every term.

    Attributes:
        buckets: Number of hash buckets, which bounds model size. Colliding terms share a feature.
        stem_length: Length of the word prefix added as an extra term, shared by inflected forms.
    """

    buckets: int = 1 << 24
    stem_length: int = 4

    def terms(self, text: Column) -> Column:
        """Return the hash buckets of the text's distinct words and their stems."""

        def hash_word_and_stem(word: Column) -> Column:
            terms = word, F.substring(word, 1, self.stem_length)
            return F.array(
                *(F.pmod(F.hash(term), F.lit(self.buckets)) for term in terms)
            )

        return F.flatten(
            F.transform(F.array_distinct(normalized_words(text)), hash_word_and_stem)
        )


def _to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    return np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths()))[:-1]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization ``machine`` and the hashed term ``space`` it was trained on."""

    machine: FactorizationMachine
    space: HashedTermSpace

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the full text is toxic.

        Text that is null, empty or contains only unseen words is scored from the bias alone.
        Identical texts get identical scores.
        """
        broadcast_params = SparkSession.active().sparkContext.broadcast(
            tuple(self.machine)
        )

        @F.arrow_udf("double")
        def predict_probabilities(terms: pa.Array) -> pa.Array:
            model = FactorizationMachine(*broadcast_params.value)
            scores = np.empty(len(terms))
            for start in range(0, len(terms), _TEXT_BATCH_SIZE):
                term_sets = [
                    model.rows_of(doc_terms)
                    for doc_terms in _to_numpy_arrays(
                        terms.slice(start, _TEXT_BATCH_SIZE)
                    )
                ]
                scores[start : start + len(term_sets)] = model.probabilities(
                    TermSets.of(term_sets)
                )
            return pa.array(scores)

        return predict_probabilities(self.space.terms(text))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 6000,
    space: HashedTermSpace = HashedTermSpace(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Samples about ``examples_per_label`` documents per class, or the whole class if it is no larger,
    and collects only their hashed terms. Other label values, null ids and null texts are ignored.
    Rows are deduplicated, and a document with both labels is treated as toxic. With a single class,
    the model always predicts that class; with no labels, it never predicts toxic. The result is
    deterministic regardless of input partitioning.
    """
    valid_labels_df = labels.filter(labels["toxic"].isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels_df = materialize_keys(
        sample_per_class(doc_labels_df, "toxic", examples_per_label)
    )
    examples = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "toxic", space.terms(F.col("text")).alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = [
        doc_terms
        for chunk in examples["terms"].chunks
        for doc_terms in _to_numpy_arrays(chunk)
    ]
    return ToxicityModel(fit(terms, examples["toxic"].to_numpy(), training), space)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns.

    Rows exactly at the threshold are dropped. See ``score`` for null, empty and very long texts.
    Duplicate rows are kept or dropped together, and empty input returns an empty DataFrame.
    """
    return docs.filter(model.score(docs["text"]) < threshold)
