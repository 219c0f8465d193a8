"""Sliding-window SimHash fingerprints and Hamming distance search.

Each bit of a window's fingerprint is the majority vote over its bigram hashes. A single-word window
uses that word's hash. Only built-in Spark functions are used.

Votes are pre-aggregated into *cells* of 4, 16, 64 and more words, each summing four cells from the
level below. A window spans a few cells and its stride grows with its size, so thousand-word windows
cost no more per word of text than ten-word windows.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm import hamming
from grantscope.llm.documents import normalized_words

# 60 is divisible by many counter widths, and counter sums never overflow into the sign bit.
FINGERPRINT_BITS = 60
# A window spans at least this many strides (unless the stride is 1) and fewer than twice as many.
_MIN_STRIDES = 3
_PARTS_PER_CELL = 4
# Counter widths, in bits, for the smallest cells. Larger cells use the window's counter width.
_NARROW_COUNTER_WIDTHS = {1: 1, _PARTS_PER_CELL: 3}
_WINDOW_COUNTER_WIDTHS = (3, 6, 12, 15, 30)
# The index enumerates each block's full Hamming ball, so the radius must stay small.
_MAX_BLOCK_RADIUS = 2
_FINGERPRINTS_PER_SHARD = 1 << 16


def _counter_lsb_mask(width: int) -> int:
    return sum(1 << bit for bit in range(0, FINGERPRINT_BITS, width))


class _VoteCells(NamedTuple):
    """Layout of the vote counts for cells of ``words`` words, stored in ``width`` arrays of longs.

    Each long packs ``width``-bit counters. Array (or *lane*) ``n`` counts the votes for bit ``n``
    of each ``width``-bit group in the hash.
    """

    words: int
    width: int

    @classmethod
    def of(cls, num_words: int, window_width: int) -> _VoteCells:
        """Create the layout for this cell size, with counters wide enough to avoid overflow."""
        return cls(num_words, _NARROW_COUNTER_WIDTHS.get(num_words, window_width))

    def column(self, lane: int) -> str:
        """Return the name of the array column for ``lane``."""
        return "pairs" if self.words == 1 else f"cells_{self.words}_{lane}"

    def source(self, lane: int, width: int) -> tuple[str, int, int]:
        """Return the column name, shift and mask that extract ``lane`` for wider counters."""
        source_lane = lane % self.width
        return (
            self.column(source_lane),
            lane - source_lane,
            _counter_lsb_mask(width) * (2**self.width - 1),
        )


def _majority_bits(votes: Column, size: Column, lane: int, width: int) -> Column:
    """Return one lane's majority bits, biasing each counter so that a majority sets its top bit."""
    msb = 1 << width - 1
    lsb_mask = F.lit(_counter_lsb_mask(width)).cast("long")
    bias = (msb - 1 - F.shiftright(size - 1, 1)) * lsb_mask
    return F.shiftrightunsigned(
        (votes + bias).bitwiseAND(lsb_mask * msb), width - 1 - lane
    )


def _packed_votes(bigram_hash: Column, lane: int, width: int) -> Column:
    return F.shiftrightunsigned(bigram_hash, lane).bitwiseAND(_counter_lsb_mask(width))


def _counter_width(sizes: Collection[int]) -> int:
    return next(width for width in _WINDOW_COUNTER_WIDTHS if max(sizes) <= 1 << width)


def hashed_words(text: Column) -> Column:
    """Hash each of a text's ``normalized_words``."""
    return F.transform(normalized_words(text), lambda word: F.xxhash64(word))


def hashed_bigrams(word_hashes: Column) -> Column:
    """Return the hash of the bigram ending at each position of ``word_hashes``."""

    def hash_bigram(word_hash: Column, index: Column) -> Column:
        return F.shiftrightunsigned(
            F.coalesce(F.get(word_hashes, index - 1), word_hash), 1
        ).bitwiseXOR(word_hash)

    return F.transform(word_hashes, hash_bigram)


def window_stride(size: int) -> int:
    """Return the stride, in words, between consecutive windows of this size."""
    return 1 << max(size // _MIN_STRIDES, 1).bit_length() - 1


def window_size(length: Column) -> Column:
    """Return the largest size for which any span of ``length`` words contains a full window."""
    exponent = F.length(F.bin(F.floor((length + 1) / (_MIN_STRIDES + 1)))) - 1
    stride = F.call_function("shiftleft", F.lit(1), exponent)
    num_strides = F.least(
        F.floor((length + 1) / stride) - 1, F.lit(2 * _MIN_STRIDES - 1)
    )
    return (num_strides * stride).cast("int")


def _bitwise_or_all(columns: Iterable[Column]) -> Column:
    return reduce(lambda acc, column: acc.bitwiseOR(column), columns)


def _finalize_fingerprint(majority_bits: Column) -> Column:
    word_hash = F.get("words", F.col("place")).bitwiseAND((1 << FINGERPRINT_BITS) - 1)
    return (
        F.when(F.col("size") == 1, word_hash)
        .otherwise(majority_bits)
        .alias("fingerprint")
    )


def _with_cell_votes(
    texts: DataFrame, child_cells: _VoteCells, cells: _VoteCells
) -> DataFrame:
    def aggregate_lane(lane: int) -> Column:
        source_col, shift, mask = child_cells.source(lane, cells.width)

        def sum_children(start: Column) -> Column:
            indices = [start, *(start + offset for offset in range(1, _PARTS_PER_CELL))]
            child_votes = (
                F.shiftrightunsigned(F.get(source_col, i), shift) for i in indices
            )
            return reduce(
                operator.add, (votes.bitwiseAND(mask) for votes in child_votes)
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(source_col), F.lit(_PARTS_PER_CELL)),
            sum_children,
        )

    return texts.withColumns(
        {cells.column(lane): aggregate_lane(lane) for lane in range(cells.width)}
    )


def _window_level(cells: _VoteCells, sizes: list[int], width: int) -> Column:
    """Build a struct of one cell level's window shapes and each lane's array, shift and mask."""
    shapes = ((size, window_stride(size), size // cells.words) for size in sizes)
    shapes = F.array(*(F.struct(*map(F.lit, shape)) for shape in shapes))
    fields = {
        "cell_words": F.lit(cells.words),
        "shapes": shapes.cast("array<struct<size: int, stride: int, count: int>>"),
    }
    for lane in range(width):
        source_col, shift, mask = cells.source(lane, width)
        fields |= {f"cells_{lane}": F.col(source_col), f"shift_{lane}": F.lit(shift)}
        fields["mask"] = F.lit(mask)
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _with_majority_bits(
    window_starts: DataFrame, cell_counts: Collection[int], width: int
) -> DataFrame:
    """Add a ``bits_<count>`` column for each count in ``cell_counts``.

    Each column contains the majority bits of ``count`` consecutive cells, starting at ``cell``.
    """

    def get_votes(lane: int, offset: int) -> Column:
        shift_args = F.get(f"cells_{lane}", F.col("cell") + offset), F.col(
            f"shift_{lane}"
        )
        return F.call_function("shiftrightunsigned", *shift_args).bitwiseAND(
            F.col("mask")
        )

    for lane in range(width):
        # Exclude the bigram ending at the window's first word, since it starts outside the window.
        excluded_votes = _packed_votes(F.get("pairs", F.col("place")), lane, width)
        cell_votes = (get_votes(lane, offset) for offset in range(max(cell_counts)))
        prefix_sums = list(accumulate(cell_votes, initial=-excluded_votes))
        bit_columns = {}
        for count in cell_counts:
            lane_bits = _majority_bits(
                prefix_sums[count], F.col("cell_words") * count, lane, width
            )
            bit_columns[f"bits_{count}"] = (
                lane_bits.bitwiseOR(F.col(f"bits_{count}")) if lane else lane_bits
            )
        # Spark codegen starts a new method at each generator, keeping each small enough to compile.
        window_starts = window_starts.withColumns(bit_columns).withColumn(
            "cell", F.explode(F.array("cell"))
        )
    return window_starts


def window_fingerprints(texts: DataFrame, sizes: Collection[int]) -> DataFrame:
    """Return one row per window, with its ``place`` (start offset), ``size`` and ``fingerprint``.

    ``texts`` must have ``words`` and ``pairs`` columns, and ``sizes`` must come from
    ``window_size``. For each size, a window starts at every multiple of its ``window_stride`` where
    it fits within the text.
    """
    width = _counter_width(sizes)
    position = F.col("place")
    aggregated, cells, levels, cell_counts = texts, _VoteCells.of(1, width), [], set()
    while cells.words <= window_stride(max(sizes)):
        parent_cells = _VoteCells.of(cells.words * _PARTS_PER_CELL, width)
        if level_sizes := [
            size
            for size in sizes
            if cells.words <= window_stride(size) < parent_cells.words
        ]:
            levels.append(_window_level(cells, level_sizes, width))
            cell_counts |= {size // cells.words for size in level_sizes}
        aggregated, cells = (
            _with_cell_votes(aggregated, cells, parent_cells),
            parent_cells,
        )
    window_starts = (
        aggregated.select(*texts.columns, F.inline(F.array(*levels)))
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.size("cells_0"))))
        .withColumn("place", F.col("cell") * F.col("cell_words"))
    )
    bits = F.coalesce(
        *(F.when(F.col("count") == n, F.col(f"bits_{n}")) for n in cell_counts)
    )
    return (
        _with_majority_bits(window_starts, cell_counts, width)
        .select("*", F.inline("shapes"))
        .filter(position.bitwiseAND(F.col("stride") - 1) == 0)
        .filter(position + F.col("size") <= F.size("words"))
        .select(*texts.columns, position, "size", _finalize_fingerprint(bits))
    )


def rolling_fingerprints(
    texts: DataFrame, key_col: str, sizes: Collection[int]
) -> DataFrame:
    """Return the ``place`` (start offset) and ``fingerprint`` of every window, per ``key_col``.

    Each text's ``size`` column sets its window size. Votes are a running sum: each step adds the
    bigram entering the window and subtracts the one leaving it.
    """
    width = _counter_width(sizes)
    end_position = F.col("last")
    position = F.col("place")
    running_window = Window.partitionBy(key_col).orderBy(position)

    def compute_lane_bits(lane: int) -> Column:
        added, removed = (
            _packed_votes(F.col(name), lane, width) for name in ("entering", "leaving")
        )
        return _majority_bits(
            F.sum(added - removed).over(running_window), F.col("size"), lane, width
        )

    return (
        texts.select("*", F.posexplode("pairs").alias("last", "entering"))
        .withColumn("place", end_position - F.col("size") + 1)
        .withColumn("leaving", F.coalesce(F.get("pairs", position), F.lit(0)))
        .select(
            key_col,
            "size",
            position,
            "entering",
            "leaving",
            _finalize_fingerprint(F.lit(0)).alias("bits"),
        )
        .withColumn(
            "fingerprint",
            _bitwise_or_all([F.col("bits"), *map(compute_lane_bits, range(width))]),
        )
        .filter(position >= 0)
        .select(key_col, "size", position, "fingerprint")
    )


class WindowIndex:
    """A multi-index hash table for finding all windows within a Hamming radius of a query window.

    Attributes:
        entries: Upper bound on the number of fingerprints stored across all buckets.
    """

    def __init__(self, windows: DataFrame, num_windows: int, radius: int) -> None:
        """Build the index from ``num_windows`` rows of ``size`` and ``fingerprint``."""
        segmentations = hamming.list_segmentations(FINGERPRINT_BITS, radius)
        self._blocks = next(
            segments
            for segments in segmentations
            if segments[0].radius <= _MAX_BLOCK_RADIUS
        )
        self._radius, self.entries = radius, num_windows * hamming.count_probe_buckets(
            self._blocks
        )
        shard = F.pmod(
            F.xxhash64("fingerprint"), F.lit(num_windows // _FINGERPRINTS_PER_SHARD + 1)
        )
        self._buckets = (
            self._with_buckets(windows.select("size", "fingerprint").distinct())
            .withColumn(
                "mask",
                F.explode(hamming.hamming_ball_masks(F.col("bucket"), self._blocks)),
            )
            .groupBy(self._key(F.col("bucket").bitwiseXOR(F.col("mask"))), shard)
            .agg(F.collect_list("fingerprint").alias("stored"))
            .select("key", "stored")
        )

    def _with_buckets(self, windows: DataFrame) -> DataFrame:
        buckets = hamming.segment_buckets(F.col("fingerprint"), self._blocks)
        return windows.select("*", F.posexplode(buckets).alias("block", "bucket"))

    def _key(self, bucket: Column) -> Column:
        offset = F.col("size").cast("long") * hamming.bucket_count(self._blocks)
        return (offset + bucket).alias("key")

    def search(self, windows: DataFrame, broadcast: bool) -> DataFrame:
        """Join ``windows`` to indexed fingerprints of the same size within the Hamming radius.

        The result has one row per match, with the indexed fingerprint in the ``near`` column.
        """
        query = F.col("fingerprint")
        candidate = F.col("near")
        return (
            self._with_buckets(windows)
            .select("*", self._key(F.col("bucket")))
            .join(F.broadcast(self._buckets) if broadcast else self._buckets, "key")
            .withColumn("near", F.explode("stored"))
            .filter(hamming.hamming_distance(query, candidate) <= self._radius)
            .filter(
                F.col("block")
                == hamming.first_matching_segment(query, candidate, self._blocks)
            )
            .select(*windows.columns, candidate)
        )
