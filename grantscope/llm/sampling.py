"""Deterministic holdout splits and stratified sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.skew import materialize_keys

_HASH_BUCKETS = 1 << 40


def is_held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document is in the evaluation fold. Null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % num_folds == 0, F.lit(False))


def sample_per_class(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows per non-null label, keeping smaller classes in full.

    Rows are selected by a hash of ``doc_id``, so the sample is independent of partitioning. Any
    number of classes is supported.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    limits = (
        labelled.groupBy(label_col)
        .agg(sample_size / F.count("*") * _HASH_BUCKETS)
        .toDF("class", "limit")
    )
    limits = materialize_keys(limits)
    is_sampled = (
        F.pmod(F.xxhash64(labelled["doc_id"]), F.lit(_HASH_BUCKETS)) < limits["limit"]
    )
    return labelled.join(
        limits, (labelled[label_col] == limits["class"]) & is_sampled, "left_semi"
    )
