"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of exact duplicates contributes one row regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from grantscope.llm import hamming
from grantscope.llm.documents import document_key, exclude_documents
from grantscope.operators.components import connected_components
from grantscope.operators.skew import materialize_keys, enable_skew_join
from grantscope.workspace import materialize, materialize_and_count

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    votes, num_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * votes > num_shingles).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash by bitwise majority vote over its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Shingles are weighted by
    frequency, and ties resolve to 0. A text with fewer than ``shingle_words`` words forms a single
    shingle; null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(text.cast("binary"))


def _contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite the edges so each non-root node points to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (roots_differ := root[endpoints[0]] != root[endpoints[1]]).any():
        endpoints = root[endpoints[:, roots_differ]]
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root][is_leaf]


def _iter_spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = batch["matches"]
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), matches.value_lengths().to_numpy()
        )
        high, low = _contract_to_stars(probes, matches.flatten().to_numpy())
        yield pa.record_batch({"high": high, "low": low})


def _force_sort_merge_join(side: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates a relation's size from its files and ignores that each fingerprint explodes into
    dozens of probes. Broadcasting a file of a few megabytes could exhaust driver memory.
    """
    return enable_skew_join(side).hint("merge")


def find_fingerprint_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    block_size: int = 256,
) -> DataFrame:
    """Return ``(high, low)`` edges that transitively connect all pairs within ``max_distance``.

    Each of the ``num_fingerprints`` distinct ``fingerprint`` values probes the buckets in its
    segments' Hamming balls and verifies the full distance to each candidate. Segments widen with
    ``num_fingerprints``, which keeps false positives rare without affecting the result. Buckets are
    split into blocks of about ``block_size`` that are searched in parallel. Each task reduces its
    matches to a spanning forest, so the pairs within a duplicate group are never all materialized.
    """
    segments = min(
        hamming.list_segmentations(64, max_distance),
        key=lambda candidate: hamming.count_probe_buckets(candidate)
        + hamming.estimate_false_positives(candidate, num_fingerprints),
    )
    fingerprint = F.col("fingerprint")
    home_bucket = F.col("own")
    bucket = F.col("bucket")
    entries = fingerprints.select(
        fingerprint,
        F.explode(hamming.segment_buckets(fingerprint, segments)).alias("own"),
    )
    bucket_sizes = _force_sort_merge_join(
        entries.groupBy(home_bucket.alias("bucket")).count()
    )
    block_count = F.ceil(F.col("count") / block_size)
    blocks = (
        entries.select(fingerprint, home_bucket.alias("bucket"))
        .join(bucket_sizes, "bucket")
        .groupBy(bucket, F.pmod(F.xxhash64(fingerprint), block_count).alias("block"))
        .agg(F.collect_list(fingerprint).alias("stored"))
    )
    # Matching is symmetric, so only probe from the higher bucket of each pair.
    probes = (
        entries.withColumn(
            "mask", F.explode(hamming.hamming_ball_masks(home_bucket, segments))
        )
        .withColumn("bucket", home_bucket.bitwiseXOR(F.col("mask")))
        .filter(bucket <= home_bucket)
        .select(
            fingerprint, bucket, (bucket == home_bucket).cast("int").alias("itself")
        )
        .join(bucket_sizes, "bucket")
        .filter(F.col("count") > F.col("itself"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), block_count - 1)))
    )
    matches = F.filter(
        "stored",
        lambda other: hamming.hamming_distance(fingerprint, other).between(
            1, max_distance
        ),
    )
    # A retried task may produce a different forest, so materialize the edges before any shuffle.
    return materialize(
        probes.join(_force_sort_merge_join(blocks), ["bucket", "block"])
        .select(fingerprint, matches.alias("matches"))
        .mapInArrow(_iter_spanning_edges, "high long, low long")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group representative (``leader``)."""
    fingerprinted = materialize(
        docs.select(
            document_key(docs),
            simhash(docs["text"], shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    unique_fingerprints, num_fingerprints = materialize_and_count(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )
    roots = connected_components(
        find_fingerprint_edges(unique_fingerprints, num_fingerprints, max_distance)
    )
    roots = _force_sort_merge_join(roots.toDF("fingerprint", "root"))
    components = unique_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = components.groupBy("root").agg(
        F.min("senior")["document"].alias("leader")
    )
    assignments = components.join(
        _force_sort_merge_join(representatives), "root"
    ).select("fingerprint", "leader")
    return fingerprinted.join(_force_sort_merge_join(assignments), "fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is
    the smallest id in the connected component. Null and blank texts share fingerprint 0 and are
    grouped together. Duplicate rows are preserved. Rows with a null id are matched like any other,
    and a group with only null ids has a null ``component_id``. Empty input gives an empty result.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with null ids ordered last. If that row has exact
    duplicates, only one copy is kept.
    """
    duplicates = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("document", (F.col("document") == F.col("leader")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_representatives = duplicates.filter("stays")
    if repeated_representatives.isEmpty():
        return unique_docs
    keys = materialize_keys(repeated_representatives.select("document"))
    exact_duplicates = docs.join(
        keys, document_key(docs) == keys["document"], "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))
