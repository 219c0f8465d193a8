"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

1. Compute two small collections of *half keys* per text, each key combining a few min-hashes. Texts
   are deduplicated by shingle set, so a group of exact duplicates takes a single row.
2. Pair each left half key with each right one to form one key per hash table. Half keys unique to
   one text cannot be part of a shared key, so they are filtered out before pairing.
3. Pick the most connected text in each bucket as its *pivot*, and merge buckets with the same pivot
   into a *candidate group*. Texts that share a key then share a group, without materializing pairs.
4. Compare each member with its pivot, which links most duplicates in linear time. Members still
   outside their group's largest component are then compared with the entire group.

Every edge is verified against the full shingle sets. A member that is compared with the rest of its
group is a *probe*, flagged by the ``asks`` column. Large groups are split into blocks across tasks.
In groups skewed by boilerplate, pairs where both members have many unique shingles can be skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from grantscope.llm.documents import document_key
from grantscope.llm.shingle_sets import SimilarityConfig, verified_links
from grantscope.operators.components import connected_components
from grantscope.operators.skew import (
    select_distinct_keys,
    materialize_keys,
    filter_by_keys,
    enable_skew_join,
)
from grantscope.workspace import materialize, materialize_and_count

_SHINGLE_BATCH_SIZE = 1024
# Fixed task cost per member, in shingles, added to the member's own shingle count.
_MEMBER_OVERHEAD = 64
# Above this many probe blocks, counting a group's shingles is cheaper than pairing all the blocks.
_SKEW_THRESHOLD_BLOCKS = 8


@dataclass(frozen=True)
class BandingConfig:
    """LSH candidate generation settings. None of them can cause dissimilar texts to be linked.

    Attributes:
        half_hashes: Number of min-hashes per half key. Higher values reduce random collisions.
        max_miss: Maximum probability that two texts at the similarity threshold share no key.
        seed: Random seed for the hash functions.
        block_shingles: Approximate number of shingles per block of a candidate group. Does not
            affect results.
    """

    half_hashes: int = 4
    max_miss: float = 1e-5
    seed: int = 0
    block_shingles: int = 1 << 20

    def collection_size(self, likeness: SimilarityConfig) -> int:
        """Return the number of half keys per collection. Its square is the number of hash tables.

        Two texts share a key if at least one half key matches in each collection.
        """
        mismatch_prob = 1 - (likeness.min_percent / 100) ** self.half_hashes
        return (
            math.ceil(math.log(self.max_miss / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )


def minhash_sketch(
    text: Column,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: BandingConfig = BandingConfig(),
) -> Column:
    """Compute the ``size``, 128-bit ``digest`` and half keys (``halves``) of a text's shingle set.

    Half keys at even indices form the left collection, and those at odd indices form the right.
    """
    shape = (2 * banding.collection_size(likeness), banding.half_hashes)
    rng = np.random.default_rng(banding.seed)
    hash_coeffs = rng.integers(1 << 32, size=(math.prod(shape), 1), dtype=np.uint32) | 1
    band_coeffs = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1

    @F.arrow_udf("size long, digest binary, halves array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sizes, digests = [], []
        signatures = np.full(
            (len(texts), len(hash_coeffs)), np.iinfo(np.uint32).max, np.uint32
        )
        for text, signature in zip(texts, signatures):
            shingles = likeness.shingles(text.as_py())
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles))
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(signature, (hash_coeffs * batch).min(axis=1), out=signature)
        half_keys = (
            (signatures.reshape(-1, *shape) * band_coeffs).sum(axis=2).view(np.int64)
        )
        columns = {
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "halves": pa.array(list(half_keys), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return compute_sketches(text.cast("binary"))


def _find_candidates(shingle_sets: DataFrame) -> DataFrame:
    """Return sets with shared half keys in both collections, listed in ``left`` and ``right``.

    Sets with more half-key collisions get lower ``node`` ids.
    """
    half_keys = shingle_sets.select(
        "set_id", F.posexplode("halves").alias("place", "half")
    )
    shared_keys = half_keys.groupBy("half").count().filter(F.col("count") > 1)

    def collect_keys(parity: int) -> Column:
        return F.collect_list(F.when(F.col("place") % 2 == parity, F.col("half")))

    return materialize(
        half_keys.join(enable_skew_join(shared_keys), "half")
        .groupBy("set_id")
        .agg(
            collect_keys(0).alias("left"),
            collect_keys(1).alias("right"),
            F.sum("count").alias("met"),
        )
        .filter((F.size("left") > 0) & (F.size("right") > 0))
        .join(shingle_sets.drop("halves"), "set_id")
        .orderBy(F.desc("met"), "digest")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Assign each ``node``, with its ``size``, to the ``pivot`` of every bucket it shares."""
    bucket_entries = (
        candidates.select("node", "right", F.explode("left").alias("one"))
        .select("node", "one", F.explode("right").alias("other"))
        .select(F.xxhash64("one", "other").alias("key"), "node")
    )
    pivots = (
        bucket_entries.groupBy("key")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    members = (
        bucket_entries.join(enable_skew_join(pivots), "key")
        .select("pivot", "node")
        .distinct()
    )
    return materialize(members.join(candidates.select("node", "size"), "node"))


def _links(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_size: int
) -> DataFrame:
    """Compare each probe with the rest of its group, one block pair at a time, and return edges.

    Probes are assigned to the first blocks, so only pairs involving those blocks are generated.
    """
    cost = F.col("size") + _MEMBER_OVERHEAD
    is_probe = F.col("asks")
    block = F.col("block")
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(is_probe, cost)) / block_size).alias("asking"),
        F.ceil(F.sum(cost) / block_size).alias("blocks"),
    )
    num_eligible_blocks = F.when(is_probe, F.col("asking")).otherwise(F.col("blocks"))
    num_paired_blocks = F.when(block < F.col("asking"), F.col("blocks")).otherwise(
        F.col("asking")
    )
    low = F.least(block, "partner").alias("low")
    high = F.greatest(block, "partner").alias("high")
    return (
        members.join(
            enable_skew_join(block_counts.filter(F.col("asking") > 0)), "pivot"
        )
        .join(texts, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_eligible_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(
            F.struct("pivot", low, high).alias("tile"),
            "node",
            "root",
            block,
            is_probe,
            "text",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(partial(verified_links, likeness=likeness), "high long, low long")
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots.toDF("node", "root"), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _find_unresolved_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-pivot members of groups where those members span multiple components.

    Members outside their group's largest component are marked as probes.
    """
    members = _with_roots(groups.filter(F.col("node") != F.col("pivot")), roots)
    unresolved = (
        members.groupBy("pivot", "root")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    is_probe = F.col("root") != F.col("largest.root")
    return members.join(enable_skew_join(unresolved), "pivot").select(
        *members.columns, is_probe.alias("asks")
    )


def _reduce_probe_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_size: int
) -> DataFrame:
    """In skewed groups, use members with few unique shingles as the probes if that is cheaper.

    A shingle unique to one member counts against its similarity to every other member. In any
    similar pair, at least one member's unique shingles must therefore fit within its half of the
    allowed difference.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        hashes = [likeness.shingles(text.as_py()).view(np.int64) for text in batch]
        return pa.array(hashes, pa.list_(pa.int64()))

    def sum_cost(flag_col: str) -> Column:
        return F.sum(
            F.when(F.col(flag_col), F.col("size") + _MEMBER_OVERHEAD).otherwise(0)
        )

    costs = members.groupBy("pivot").agg(sum_cost("asks").alias("load"))
    skewed_pivots = select_distinct_keys(
        costs.filter(F.col("load") > _SKEW_THRESHOLD_BLOCKS * block_size), "pivot"
    )
    if skewed_pivots.isEmpty():
        return members
    unique_shingle_counts = (
        filter_by_keys(members, skewed_pivots)
        .join(texts, "node")
        .select(
            "pivot", "node", F.explode_outer(hash_shingles("text")).alias("shingle")
        )
        .groupBy("pivot", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("pivot", "node")
        .count()
    )
    has_few_unique = likeness.allows(F.col("size"), F.coalesce("count", F.lit(0)))
    flagged = members.join(unique_shingle_counts, ["pivot", "node"], "left")
    flagged = materialize(flagged.withColumn("is_common", has_few_unique))
    swap_flags = flagged.groupBy("pivot").agg(
        (sum_cost("is_common") < sum_cost("asks")).alias("swaps")
    )
    is_probe = F.when(F.col("swaps"), F.col("is_common")).otherwise(F.col("asks"))
    return flagged.join(enable_skew_join(swap_flags), "pivot").withColumn(
        "asks", is_probe
    )


def _find_connected_components(
    docs: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
    banding: BandingConfig,
) -> DataFrame:
    """Return edges from each linked node to the smallest node id in its connected component."""
    groups = _build_candidate_groups(candidates)
    members = candidates.join(groups, "node", "left_semi").select("document", "node")
    texts = materialize(
        docs.select(document_key(docs), docs["text"].cast("binary"))
        .join(materialize_keys(members), "document")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    compare_args = texts, likeness, banding.block_shingles
    pivot_pass = groups.withColumns(
        {"root": F.col("node"), "asks": F.col("node") == F.col("pivot")}
    )
    roots = connected_components(materialize(_links(pivot_pass, *compare_args)))
    unresolved = _reduce_probe_members(
        materialize(_find_unresolved_groups(groups, roots)), *compare_args
    )
    new_edges, num_new_edges = materialize_and_count(_links(unresolved, *compare_args))
    return connected_components(roots.union(new_edges)) if num_new_edges else roots


def find_minhash_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates, and the
    row with that id is marked as kept. The similarity threshold is inclusive. Null and blank texts
    have no shingles and are never linked. Texts are never truncated. Every input row, including
    duplicates, produces an output row. Rows with a null id are linked as usual, but are kept only
    if all ids in their component are null. Empty input gives empty output.
    """
    sketches = docs.select(
        document_key(docs), minhash_sketch(docs["text"], likeness, banding).alias("of")
    )
    sketches = materialize(sketches.select("document", "of.*"))
    shingle_sets = materialize(
        sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("document.doc_id"), F.min("document"), F.any_value("halves"))
        .toDF("digest", "size", "first_id", "document", "halves")
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    candidates = _find_candidates(shingle_sets)
    components = _with_roots(
        candidates, _find_connected_components(docs, candidates, likeness, banding)
    )
    min_ids = components.groupBy("root").agg(F.min("first_id").alias("leader_id"))
    component_ids = components.join(enable_skew_join(min_ids), "root").select(
        "digest", "leader_id"
    )
    labelled = shingle_sets.select("digest", "first_id").join(
        component_ids, "digest", "left"
    )
    component_id = F.coalesce("leader_id", "first_id", "document.doc_id")
    return sketches.join(enable_skew_join(labelled), "digest", "left").select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("document.doc_id")).alias("kept"),
    )
