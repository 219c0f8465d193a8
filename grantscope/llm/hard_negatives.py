"""Hard negative mining for contrastive training.

An anchor's positives are its nearest neighbours with the same label. Each positive defines a score
band, and the top-scoring rows with other labels in that band are its negatives. The band lies below
the positive's own score because a row that scores as high as a positive is probably mislabelled.

Both searches are exact. Rows are range-partitioned by label and norm into blocks of bounded size,
so a hot label spans many blocks. An anchor probes only the blocks that contain its label, or whose
maximum norm is large enough to reach its bands, and each block is searched by coordinate pruning.
Nothing is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from grantscope.llm.coordinate_pruning import PruningIndex, Query
from grantscope.llm.vectors import as_matrix
from grantscope.operators.skew import (
    top_n_per_group,
    select_distinct_keys,
    enable_skew_join,
    with_running_total,
)
from grantscope.workspace import materialize, materialize_and_count

_MAX_SCORE = 2**63 - 1
# Score dtypes, fastest first, each with the bound up to which it represents integers exactly.
_EXACT_TYPES = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, _MAX_SCORE))
# Norms are inflated by this factor so that score bounds hold despite floating-point error.
_HEADROOM = 1 + 1e-9
_TILE_KEYS = ["block", "batch"]
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "band", "vec_id", "score"], pa.int64())
)


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        scale: A component ``x`` is quantized to ``floor(scale * x)`` so that scores are integers.
        positives: The number of positives per anchor.
        negatives: The number of negatives per positive.
        band: The minimum and maximum score of a negative, as percentages of its positive's score.
        focus: The number of anchor coordinates used for pruning. Does not affect results.
        block_components: The target maximum number of vector components per task, applied
            separately to rows and anchors. Does not affect results.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    band: tuple[int, int] = (50, 95)
    focus: int = 4
    block_components: int = 1 << 21


class _EmbeddingBlocks(NamedTuple):
    """Embedding ``rows`` with a ``block`` column, the ``total`` block count and the score dtype."""

    rows: DataFrame
    total: int
    score_type: type


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id``, ``label``, quantized ``vector`` and L2 norm (``length``) per valid id."""
    embedding = F.col("embedding")
    vector = F.transform("row.embedding", lambda x: F.floor(x.cast("double") * scale))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        embeddings.select(embeddings["vec_id"].cast("long"), "label", embedding)
        .dropna()
        .filter(F.forall(embedding, lambda x: F.abs(x) < math.inf))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", embedding)).alias("row"))
        .select("vec_id", "row.label", vector.alias("vector"))
        .withColumn("length", F.sqrt(squared_norm) * _HEADROOM)
    )


def _search_top_k(
    blocks: _EmbeddingBlocks,
    probes: DataFrame,
    k: int,
    same_label: bool,
    n_pruning_dims: int,
) -> DataFrame:
    """Return the top ``k`` rows from the probed blocks for each ``anchor_id`` and band."""
    score_type = blocks.score_type

    def search_tile(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows, hits = rows.sort_by("vec_id"), []
        dim = max(np.max(table["width"].to_numpy()) for table in (rows, anchors))
        index = PruningIndex(as_matrix(rows["vector"], dim, score_type))
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].combine_chunks().dictionary_encode()
        codes = labels.indices.to_numpy()
        label_to_code = {
            label: code for code, label in enumerate(labels.dictionary.to_pylist())
        }
        anchor_records = anchors.select(["anchor_id", "label", "bands"]).to_pylist()
        for vector, anchor in zip(
            as_matrix(anchors["vector"], dim, score_type), anchor_records
        ):
            eligible = (codes == label_to_code.get(anchor["label"], -1)) == same_label
            eligible &= ids != anchor["anchor_id"]
            top_k = index.best_in_bands(
                Query.of(vector, n_pruning_dims), eligible, anchor["bands"], k
            )
            for band, (indices, scores) in enumerate(top_k):
                hits += (
                    (anchor["anchor_id"], band, *hit)
                    for hit in zip(ids[indices], scores)
                )
        return pa.table(
            list(np.array(hits, np.int64).reshape(-1, len(_RESULT_SCHEMA)).T),
            schema=_RESULT_SCHEMA,
        )

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        # Cast the keys: cogroup does not coerce key types, and int and long hash differently.
        tile = F.struct(
            *(F.col(name).cast("long").alias(name) for name in _TILE_KEYS)
        ).alias("tile")
        dim = F.size("vector").alias("width")
        return df.select(tile, "label", "vector", dim, *columns).groupBy("tile")

    rows = group_by_tile(
        blocks.rows.join(select_distinct_keys(probes, *_TILE_KEYS), "block"), "vec_id"
    )
    anchors = group_by_tile(probes, "anchor_id", "bands")
    schema_ddl = ", ".join(f"{name} long" for name in _RESULT_SCHEMA.names)
    hits = rows.cogroup(anchors).applyInArrow(search_tile, schema_ddl)
    return top_n_per_group(hits, ["anchor_id", "band"], [F.desc("score"), "vec_id"], k)


def _find_positives(
    blocks: _EmbeddingBlocks, anchors: DataFrame, config: MiningConfig
) -> DataFrame:
    unbounded_bands = F.array(F.array(F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE)))
    probes = anchors.join(select_distinct_keys(blocks.rows, "label", "block"), "label")
    probes = materialize(probes.withColumn("bands", unbounded_bands))
    return _search_top_k(blocks, probes, config.positives, True, config.focus).select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )


def _score_band(score: Column, percents: tuple[int, int]) -> Column:
    """Return the minimum and maximum integer score within the given percentages of ``score``."""
    low, high = (score.cast("decimal(19)") * percent / 100 for percent in percents)
    return F.array(F.ceil(low), F.floor(high)).cast("array<long>")


def _find_negatives(
    blocks: _EmbeddingBlocks,
    anchors: DataFrame,
    positives: DataFrame,
    config: MiningConfig,
) -> DataFrame:
    limits = F.col("limits")
    with_limits = positives.withColumn(
        "limits", _score_band(F.col("positive_score"), config.band)
    )
    bands = materialize(
        with_limits.filter(limits[0] <= limits[1])
        .groupBy("anchor_id")
        .agg(
            F.collect_list(F.struct(limits, "positive_id", "positive_score")).alias(
                "pairs"
            )
        )
    )
    max_norms = blocks.rows.groupBy("block").agg(F.max("length").alias("longest"))
    probes = (
        anchors.join(
            bands.select("anchor_id", F.col("pairs.limits").alias("bands")), "anchor_id"
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks.total - 1))))
        .join(enable_skew_join(max_norms), "block")
        .filter(F.col("length") * F.col("longest") >= F.array_min("bands")[0])
    )
    pairs = bands.select("anchor_id", F.posexplode("pairs").alias("band", "pair"))
    return (
        _search_top_k(blocks, probes, config.negatives, False, config.focus)
        .join(pairs, ["anchor_id", "band"])
        .select(
            "anchor_id",
            "pair.positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "pair.positive_score",
            F.col("score").alias("negative_score"),
        )
    )


def mine_hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find the top-scoring negatives within the score band of each anchor-positive pair.

    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Ties are broken by the smaller id. If fewer rows qualify than requested,
    all are returned. A positive with a score below 0 has an empty band and produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Zero
    vectors are kept, and shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lowest label and vector. The result is empty if either input is empty.

    Args:
        embeddings: A DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        anchors: A DataFrame with the ``vec_id`` of each row to mine negatives for.
        config: The number of positives and negatives, and the score band.

    Raises:
        ValueError: If a vector's norm is so large that a score could overflow 64 bits.
    """
    quantized, row_count = materialize_and_count(
        _quantize_embeddings(embeddings, config.scale)
    )
    dim, max_norm = quantized.agg(F.max(F.size("vector")), F.max("length")).first()
    exact_types = [
        dtype for dtype, bound in _EXACT_TYPES if (max_norm or 0) ** 2 <= bound
    ]
    if not exact_types:
        raise ValueError(
            f"Scores at the scale {config.scale} may exceed 64 bits; take a lower one"
        )
    rows_per_task = math.ceil(config.block_components / (dim or 1))
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    block_count = max(parallelism, math.ceil(row_count / rows_per_task))
    numbered = with_running_total(
        quantized, "place", F.lit(1), ["label", "length", "vec_id"]
    )
    block = F.floor((F.col("place") - 1) / (row_count // block_count + 1))
    blocks = _EmbeddingBlocks(
        materialize(numbered.withColumn("block", block)), block_count, exact_types[0]
    )

    queries, anchor_count = materialize_and_count(
        quantized.join(select_distinct_keys(anchors, "vec_id"), "vec_id", "left_semi")
    )
    batch = F.pmod(F.xxhash64("vec_id"), F.lit(anchor_count // rows_per_task + 1))
    queries = queries.withColumn("batch", batch).withColumnRenamed(
        "vec_id", "anchor_id"
    )
    return _find_negatives(
        blocks, queries, _find_positives(blocks, queries, config), config
    )
