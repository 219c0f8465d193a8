"""Pipeline that turns raw documents into a training data mix.

Each stage consumes the previous stage's output. Models are trained on the labelled tables in the
corpus directory, so a document's score does not depend on upstream stages. The four filter stages
preserve all input columns, regardless of their names. Every stage processes text of any length
without truncation and returns empty output for empty input. Duplicate rows are kept or dropped
together until they are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.llm import queries
from grantscope.llm.decontamination import drop_contaminated
from grantscope.llm.language import filter_by_language
from grantscope.llm.simhash import drop_near_duplicates
from grantscope.llm.toxicity import drop_toxic
from grantscope.workspace import LoopState, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents matching a trained language profile. Drop null text and text with no letters."""
    return filter_by_language(
        docs, queries.learn_corpus_language_profiles(spark, sf_dir)
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty text is scored as out-of-vocabulary."""
    return drop_toxic(docs, queries.learn_corpus_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty text never matches."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample in training order, with ``mix_epoch`` and ``mix_position``.

    Null is treated as its own source, blank texts are never sampled, and duplicate rows count once.
    """
    return queries.training_mix(docs).rows(docs)


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage as Parquet.

    As soon as a stage completes, its temporary tables and the previous stage's output are deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    loop_state = LoopState()
    for _, stage in STAGES:
        with scratch_scope():
            docs, _ = loop_state.advance(stage(spark, docs, sf_dir))
    return docs
