"""Multi-index hashing: finding all fingerprints within a Hamming radius using equi-joins.

A fingerprint is split into segments, each with its own radius. If the sum of ``radius + 1`` over
the segments exceeds the search radius, then any two fingerprints within the search radius are
within the segment radius on at least one segment (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits at offset ``start``, searched within a Hamming ``radius``."""

    start: int
    width: int
    radius: int

    @property
    def ball_size(self) -> int:
        """The number of values in the segment's Hamming ball."""
        return sum(comb(self.width, flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        """Return the XOR masks that enumerate a value's Hamming ball, including the zero mask."""
        return [
            sum(1 << bit for bit in bits)
            for flips in range(self.radius + 1)
            for bits in combinations(range(self.width), flips)
        ]


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (i < total % n_parts) for i in range(n_parts)]


def list_segmentations(bits: int, radius: int) -> list[list[Segment]]:
    """List even segmentations with full recall, from few large-radius segments to many exact ones."""
    if not 0 <= radius < bits:
        raise ValueError(
            f"The radius must lie between 0 and {bits - 1}, not at {radius}"
        )
    segmentations = []
    for n_segments in range(2, max(radius, 1) + 2):
        widths, exclusive_radii = _split_evenly(bits, n_segments), _split_evenly(
            radius + 1, n_segments
        )
        segmentations.append(
            [
                Segment(sum(widths[:i]), widths[i], exclusive_radius - 1)
                for i, exclusive_radius in enumerate(exclusive_radii)
                if exclusive_radius
            ]
        )
    return segmentations


def count_probe_buckets(segments: Sequence[Segment]) -> int:
    """Return the number of buckets probed per fingerprint."""
    return sum(segment.ball_size for segment in segments)


def estimate_false_positives(segments: Sequence[Segment], table_size: float) -> float:
    """Estimate the false positives per query among ``table_size`` unrelated fingerprints."""
    return table_size * sum(
        segment.ball_size / 2**segment.width for segment in segments
    )


def bucket_count(segments: Sequence[Segment]) -> int:
    """Return the total number of buckets.

    A bucket id stores the segment value in its low bits and the segment index in its high bits.
    """
    return len(segments) << segments[0].width


def segment_buckets(fingerprint: Column, segments: Sequence[Segment]) -> Column:
    """Return an array with the bucket id of each segment of a fingerprint."""
    return F.array(
        *(
            F.shiftrightunsigned(fingerprint, segment.start)
            .bitwiseAND((1 << segment.width) - 1)
            .bitwiseOR(i << segments[0].width)
            for i, segment in enumerate(segments)
        )
    )


def hamming_ball_masks(bucket: Column, segments: Sequence[Segment]) -> Column:
    """Return the array of XOR masks that map ``bucket`` to the buckets in its Hamming ball."""
    balls = (", ".join(f"{mask}L" for mask in segment.ball()) for segment in segments)
    masks_by_segment = F.array(*(F.expr(f"array({ball})") for ball in balls))
    return masks_by_segment[F.shiftright(bucket, segments[0].width).cast("int")]


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def first_matching_segment(
    left: Column, right: Column, segments: Sequence[Segment]
) -> Column:
    """Return the index of the first segment that matches within its radius, or null if none do."""

    def is_match(segment: Segment) -> Column:
        mask = (1 << segment.width) - 1 << segment.start
        return (
            hamming_distance(left.bitwiseAND(mask), right.bitwiseAND(mask))
            <= segment.radius
        )

    return F.coalesce(
        *(F.when(is_match(segment), i) for i, segment in enumerate(segments))
    )
