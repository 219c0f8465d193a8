"""Predict a project's product from its name and the groups that have access to it.

A broker family has about as many products as teams, far too many classes for a dense classifier.
Instead, each feature votes for the product it most often co-occurs with, so model size and scoring
cost scale only with the number of features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import broker_family
from grantscope.operators.skew import enable_skew_join
from grantscope.sources.schemas import PROJECT_KEY

_FEATURE_KEY = ["broker_family", "feature"]
# Constant feature on every project, so any family with a label has a fallback suggestion.
_ANY_PROJECT = ""
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def extract_features(projects: DataFrame, project_entries: DataFrame) -> DataFrame:
    """Return one row per project and ``feature``: name words, bigrams and groups with an entry."""
    words = F.col("words")
    bigrams = F.transform(
        words,
        lambda word, idx: F.concat_ws(" ", F.get(words, idx - 1), F.lit(">"), word),
    )
    name_features_df = projects.withColumn(
        "words", F.regexp_extract_all(F.lower("project"), F.lit(_WORD_PATTERN), 0)
    ).select(
        *projects.columns,
        F.explode(F.array_append(F.array_union(words, bigrams), _ANY_PROJECT)).alias(
            "feature"
        ),
    )
    groups_df = project_entries.select(*PROJECT_KEY, "group_id").dropna().distinct()
    group_features_df = projects.join(groups_df, PROJECT_KEY).select(
        *projects.columns, F.concat_ws("#", "broker", "group_id")
    )
    return name_features_df.union(group_features_df).withColumn(
        "broker_family", broker_family("broker")
    )


def train(labelled_features: DataFrame) -> DataFrame:
    """Train the model by finding the most frequent ``product`` per feature of labelled projects.

    ``reliability`` is that product's share of the feature's examples, smoothed for small counts.
    """
    top_product = F.max(F.struct("count", "product"))
    return (
        labelled_features.groupBy(*_FEATURE_KEY, "product")
        .count()
        .groupBy(*_FEATURE_KEY)
        .agg(
            top_product["product"].alias("suggested_product"),
            (top_product["count"] / (F.sum("count") + 0.5)).alias("reliability"),
        )
    )


def suggest(model: DataFrame, project_features: DataFrame) -> DataFrame:
    """Predict each project's ``suggested_product`` and ``confidence`` from its extracted features.

    Confidence is the top product's vote share times the reliability of its best feature.
    """
    # A high exponent lets one strong feature outweigh many weak ones. Decimal sums are reproducible.
    vote = (F.pow("reliability", 4) + 1e-9).cast("decimal(20, 12)")
    top_product = F.max(F.struct("votes", "reliability", "suggested_product"))
    vote_share = top_product["votes"].cast("double") / F.sum("votes").cast("double")
    return (
        project_features.join(enable_skew_join(model), _FEATURE_KEY)
        .groupBy(*PROJECT_KEY, "suggested_product")
        .agg(F.sum(vote).alias("votes"), F.max("reliability").alias("reliability"))
        .groupBy(*PROJECT_KEY)
        .agg(
            top_product["suggested_product"].alias("suggested_product"),
            (vote_share * top_product["reliability"]).alias("confidence"),
        )
    )
