"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Compute SimHash fingerprints of sliding windows over each document, at each item window size.
2. Look up each fingerprint's blocks in a multi-index of item fingerprints to find all item windows
   of the same size within the Hamming radius.
3. Verify the passages around each hit against the full item by exact weighted shingle overlap.

Window sizes are rounded down from item lengths, so a copy contains a full document window wherever
it starts, and the index includes an item window at every word offset. A verbatim copy of any length
is therefore always found, at distance 0. The corpus is searched once, regardless of benchmark size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm import hamming
from grantscope.llm.documents import document_key, exclude_documents
from grantscope.llm.sliding_simhash import (
    FINGERPRINT_BITS,
    WindowIndex,
    rolling_fingerprints,
    hashed_words,
    window_fingerprints,
    window_size,
    hashed_bigrams,
)
from grantscope.operators.skew import enable_skew_join
from grantscope.workspace import materialize, materialize_and_count

# Weights are fixed-point multiples of this unit, so sums are exact and order-independent.
_WEIGHT_UNIT = 2**-30
_MIN_CHUNK_WORDS = 4096


@dataclass(frozen=True)
class MatchingConfig:
    """Match thresholds and search settings for benchmark contamination detection.

    Attributes:
        shingle_words: Number of words per shingle in the exact comparison. A shorter item is
            treated as a single shingle.
        min_similarity: Minimum fraction of an item's shingle weight that a passage must contain.
        window_recall: Probability that a single window is selected for verification when only
            ``min_similarity`` of its bigrams come from the item. Determines ``radius``.
        broadcast_entries: Maximum number of index entries (8 bytes each) to broadcast. A larger
            index uses a shuffle join, with the same result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    window_recall: float = 0.9
    broadcast_entries: int = 1 << 23

    def __post_init__(self) -> None:
        if self.shingle_words < 2:
            raise ValueError("A shingle has at least 2 words")
        if not (0 < self.min_similarity <= 1 and 0 < self.window_recall < 1):
            raise ValueError(
                "The least similarity and the recall of a window lie between 0 and 1"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance between document and item window fingerprints.

        Each bit differs with probability ``theta / pi``, where ``theta`` is the angle between the
        two bigram sets (Charikar, 2002).
        """
        flip_prob = math.acos(self.min_similarity) / math.pi
        bits = FINGERPRINT_BITS
        pmf = (
            math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
            for n in range(bits)
        )
        return sum(
            cumulative_prob < self.window_recall for cumulative_prob in accumulate(pmf)
        )


class _BenchmarkTables(NamedTuple):
    """Lookup tables for the deduplicated benchmark items, with surrogate key ``item``.

    Attributes:
        items: Each item's ``item_id``, ``length``, shingle ``width`` in words, total shingle weight
            (``mass``), bigrams (``item_pairs``) and minimum bigram count for a match (``needs``).
        shingles: Each ``shingle`` of an item, its occurrence count (``times``) and its ``weight``.
        windows: Each item window's ``size`` and ``fingerprint``, and the ``previous`` fingerprint.
    """

    items: DataFrame
    shingles: DataFrame
    windows: DataFrame


def _shingle_hash(position: Column) -> Column:
    return F.xxhash64(F.slice("words", position + 1, F.col("width"))).alias("shingle")


def _deduplicate_items(items: DataFrame, shingle_words: int) -> DataFrame:
    length = F.size("words")
    return (
        items.select("item_id", hashed_words(items["text"]).alias("words"))
        .distinct()
        .filter(length > 0)
        .select(
            "*",
            F.monotonically_increasing_id().alias("item"),
            hashed_bigrams(F.col("words")).alias("pairs"),
            length.alias("length"),
            F.least(length, F.lit(shingle_words)).alias("width"),
            window_size(length).alias("size"),
        )
    )


def _build_benchmark_tables(
    unique_items: DataFrame, item_count: int, sizes: list[int], min_similarity: float
) -> _BenchmarkTables:
    """Compute shingle weights and window fingerprints for the deduplicated items.

    Shingles are IDF-weighted as ``ln(1 + item_count / items containing the shingle)``, which
    down-weights boilerplate shared by many items, such as a question template.
    """
    shingle_counts = (
        unique_items.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
        )
        .groupBy("item", _shingle_hash(F.col("place")))
        .agg(F.count("*").cast("int").alias("times"))
    )
    weight = F.ceil(F.log1p(item_count / F.count("*")) / _WEIGHT_UNIT).alias("weight")
    shingles = materialize(
        shingle_counts.join(
            enable_skew_join(shingle_counts.groupBy("shingle").agg(weight)), "shingle"
        )
    )
    total_weight = F.sum(F.col("weight") * F.col("times"))
    totals = shingles.groupBy("item").agg(
        total_weight.alias("mass"),
        F.floor(min_similarity * total_weight / F.max("weight")).alias("fewest"),
    )
    items = unique_items.join(totals, "item").select(
        *("item", "item_id", "length", "width", "mass"),
        F.col("pairs").alias("item_pairs"),
        (F.col("fewest") + F.col("width") - 2).alias("needs"),
    )
    prev_fingerprint = F.lag("fingerprint").over(
        Window.partitionBy("item").orderBy("place")
    )
    windows = rolling_fingerprints(unique_items, "item", sizes).withColumn(
        "previous", prev_fingerprint
    )
    return _BenchmarkTables(
        materialize(items), shingles, materialize(windows.drop("place"))
    )


def _chunk_documents(docs: DataFrame, max_item_length: int) -> DataFrame:
    """Split each document's ``words`` into overlapping chunks so a hit's context fits in one chunk.

    Chunk offsets are multiples of every stride, so chunks yield the same windows as the full text.
    """
    step = max(_MIN_CHUNK_WORDS, 8 << max_item_length.bit_length())
    return (
        docs.select(document_key(docs), hashed_words(docs["text"]).alias("words"))
        .withColumn("text_length", F.size("words"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), "text_length", F.lit(step)))
        )
        .withColumn(
            "words", F.slice("words", F.col("offset") + 1, step + 2 * max_item_length)
        )
        .withColumn("pairs", hashed_bigrams(F.col("words")))
    )


def _find_item_hits(
    candidates: DataFrame, benchmark: _BenchmarkTables, radius: int
) -> DataFrame:
    """Join candidates to their items, keeping the first of consecutive matching item windows."""
    prev_fingerprint = F.col("previous")
    return (
        candidates.join(
            benchmark.windows.withColumnRenamed("fingerprint", "near"), ["size", "near"]
        )
        .filter(
            prev_fingerprint.isNull()
            | (
                hamming.hamming_distance(F.col("fingerprint"), prev_fingerprint)
                > radius
            )
        )
        .join(benchmark.items, "item")
    )


def _find_matching_shingles(hits: DataFrame, benchmark: _BenchmarkTables) -> DataFrame:
    """Find the positions (``places``) of item shingles in all passages covering a hit's midpoint.

    Most hits are false positives and are pruned here because too few nearby bigrams match the item.
    This is safe because at least half of any such passage is within half its length of the midpoint.
    """
    midpoint = F.col("place") + F.shiftright("size", 1)
    half_length = F.shiftright("length", 1)
    start = F.greatest(midpoint - F.col("length") + 1, F.lit(0))
    end = F.least(midpoint + F.col("length"), F.size("words"))
    nearby_bigrams = F.slice(
        "pairs", F.greatest(midpoint - half_length, F.lit(0)) + 1, 2 * half_length + 1
    )
    max_overlap = F.size(nearby_bigrams) - F.size(
        F.array_except(nearby_bigrams, "item_pairs")
    )
    return (
        hits.filter(max_overlap >= F.col("needs") - half_length)
        .withColumn("start", F.explode(F.sequence(start, end - F.col("width"))))
        .select(
            *("document", "text_length", "item"),
            _shingle_hash(F.col("start")),
            (F.col("offset") + F.col("start")).alias("place"),
        )
        .join(benchmark.shingles, ["item", "shingle"])
        .groupBy("document", "text_length", "item", "shingle", "times", "weight")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )


def _score_passages(matched_shingles: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``similarity`` for each item-length passage that starts at a matching shingle.

    Each shingle occurrence contributes to an interval of start positions: those whose passage
    includes it without exceeding the shingle's count in the item. A running sum adds its weight at
    the start of that interval and subtracts it at the end.
    """
    weight = F.col("weight")
    delta = F.col("change")
    start = F.col("first_word")

    def build_interval_events(position: Column, index: Column) -> Column:
        min_start = F.get("places", index - F.col("times")) + 1
        interval_start = F.greatest(
            position - F.col("length") + F.col("width"), min_start
        )
        return F.array(
            F.struct(interval_start.alias("first_word"), weight.alias("change")),
            F.struct(position.alias("first_word"), (-weight).alias("change")),
        )

    window_spec = Window.partitionBy("document", "item").orderBy(start, delta.desc())
    return (
        matched_shingles.join(items, "item")
        .select("*", F.inline(F.flatten(F.transform("places", build_interval_events))))
        .withColumn(
            "similarity", (F.sum(delta).over(window_spec) - delta) / F.col("mass")
        )
        .filter(delta < 0)
        .withColumn("n_words", F.least("length", F.col("text_length") - start))
    )


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return the best matching passage per document and item, breaking ties by earliest position.

    ``items`` has ``item_id`` and ``text`` columns. The result has the ``document`` key, ``item_id``,
    zero-based ``first_word``, ``n_words`` and ``similarity``. Matching ignores case, punctuation and
    whitespace, and never truncates documents or items. Null and empty texts never match, duplicate
    rows count once, identical items with different ids are all reported, and null ids are
    preserved. The result is empty if either input is empty.
    """
    unique_items, item_count = materialize_and_count(
        _deduplicate_items(items, config.shingle_words)
    )
    # Safe to collect: each doubling of item length adds only a few window sizes.
    sizes, max_item_length = unique_items.agg(
        F.collect_set("size"), F.max("length")
    ).first()
    sizes = sizes or [1]
    max_item_length = max_item_length or 1
    benchmark = _build_benchmark_tables(
        unique_items, item_count, sizes, config.min_similarity
    )
    index = WindowIndex(benchmark.windows, benchmark.windows.count(), config.radius)
    chunks = _chunk_documents(docs, max_item_length)
    # The index has many entries per item word, so its size also bounds the other tables.
    if index.entries <= config.broadcast_entries:
        benchmark = _BenchmarkTables(*map(F.broadcast, benchmark))
        candidates = index.search(window_fingerprints(chunks, sizes), broadcast=True)
        hits = _find_item_hits(candidates, benchmark, config.radius)
    else:
        chunks = materialize(chunks)
        windows = window_fingerprints(chunks, sizes).drop(
            "words", "pairs", "text_length"
        )
        candidates = index.search(windows, broadcast=False)
        hits = _find_item_hits(candidates, benchmark, config.radius).join(
            chunks, ["document", "offset"]
        )
    passage = F.struct("first_word", "n_words", "similarity")
    best_passage = F.min_by(passage, F.struct(-F.col("similarity"), passage))
    return (
        _score_passages(_find_matching_shingles(hits, benchmark), benchmark.items)
        .filter(F.col("similarity") >= config.min_similarity)
        .groupBy("document", "item_id")
        .agg(best_passage.alias("passage"))
        .select("document", "item_id", "passage.*")
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its matching benchmark items.

    ``item_ids`` lists the matched items and ``similarity`` is the best passage score, or 0 if there
    is no match. See ``find_benchmark_passages`` for edge cases.
    """
    matches = (
        find_benchmark_passages(docs, items, config)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("ids"),
            F.max("similarity").alias("best"),
        )
    )
    return (
        docs.select(document_key(docs))
        .join(enable_skew_join(matches), "document", "left")
        .select(
            "document.doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("best", F.lit(0.0)).alias("similarity"),
            F.coalesce("ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop documents matched by ``find_benchmark_passages``, preserving all columns."""
    return exclude_documents(docs, find_benchmark_passages(docs, items, config))
