"""Exact maximum inner product search over a single task's vectors (Teflioudi et al., 2015).

Vectors are sorted and bucketed by norm. Within a bucket, a score threshold implies a minimum cosine
similarity to the query, which bounds each coordinate of the normalized vector. Each bucket has a
sorted index per coordinate, so a feasible range is a contiguous slice. The slices for the query's
largest coordinates are intersected, and inner products are computed only for those candidates.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Near 1, arccos is accurate only to the square root of the rounding error. Widen ranges by this.
_TOLERANCE = 1e-6
# A bucket ends when norms fall below this fraction of its maximum, once it has the minimum rows.
_LENGTH_SHARE, _MIN_BUCKET_ROWS = 0.9, 64
_MAX_BUCKET_ROWS = 2048


class Query(NamedTuple):
    """A query ``vector``, its norm (``length``), and its ``angles`` to the ``focus`` axes."""

    vector: np.ndarray
    length: float
    focus: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray, focus_count: int) -> Query:
        """Build a query focused on the largest coordinates, whose feasible ranges are narrowest."""
        coords = vector.astype(np.float64)
        norm = np.linalg.norm(coords)
        focus = np.argsort(-abs(coords))[:focus_count]
        return cls(
            vector, norm, focus, np.arccos(np.clip(coords[focus] / (norm or 1), -1, 1))
        )


class LengthBucket:
    """Vectors of similar norm, with a sorted index of their directions for each coordinate."""

    def __init__(
        self, rows: np.ndarray, vectors: np.ndarray, norms: np.ndarray
    ) -> None:
        self.rows, self.vectors = rows, vectors
        self.longest = norms.max()
        self._shortest = norms.min()
        directions = vectors.T / np.where(norms > 0, norms, 1)
        self._lists = np.argsort(directions, axis=1).astype(np.int16)
        self._values = np.take_along_axis(directions, self._lists, axis=1)

    def candidates(self, query: Query, threshold: float) -> np.ndarray:
        """Return a mask of the vectors within the feasible range of every focus coordinate.

        The largest norm gives the loosest bound for a positive threshold, and the smallest norm
        for a negative one.
        """
        feasible = np.ones(len(self.rows), bool)
        norm_product = query.length * (
            self.longest if threshold > 0 else self._shortest
        )
        if threshold <= -norm_product:
            return feasible
        max_angle = math.acos(threshold / max(norm_product, threshold)) + _TOLERANCE
        for axis, angle in zip(query.focus, query.angles):
            lower_bound = math.cos(min(angle + max_angle, math.pi)) - _TOLERANCE
            upper_bound = math.cos(max(angle - max_angle, 0)) + _TOLERANCE
            start, end = self._values[axis].searchsorted((lower_bound, upper_bound))
            feasible[self._lists[axis, :start]] = feasible[self._lists[axis, end:]] = (
                False
            )
        return feasible


class PruningIndex:
    """Index of integer ``vectors`` bucketed by norm. Their dtype must represent all scores exactly.

    Attributes:
        verified: Number of inner products computed across all searches.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        remaining = np.argsort(-norms, kind="stable")
        self._buckets, self.verified = [], 0
        while len(remaining):
            top_norms = norms[remaining[:_MAX_BUCKET_ROWS]]
            bucket_size = max(
                np.count_nonzero(top_norms >= _LENGTH_SHARE * top_norms[0]),
                _MIN_BUCKET_ROWS,
            )
            rows = remaining[:bucket_size]
            remaining = remaining[bucket_size:]
            self._buckets.append(LengthBucket(rows, vectors[rows], norms[rows]))

    def best_in_bands(
        self, query: Query, eligible: np.ndarray, bands: list[tuple[int, int]], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` eligible rows and their scores for each ``(low, high)`` score band.

        Ties are broken by lowest row index. Once a band has ``k`` results, its lowest score becomes
        its threshold for later buckets. The search stops at the first bucket whose norms are too
        small to meet any band's threshold.
        """
        results = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in bands]
        thresholds = [low for low, _ in bands]
        for bucket in self._buckets:
            if query.length * bucket.longest * (1 + _TOLERANCE) < min(thresholds):
                break
            is_candidate = (
                bucket.candidates(query, min(thresholds)) & eligible[bucket.rows]
            )
            scores = (
                bucket.vectors.compress(is_candidate, axis=0) @ query.vector
            ).astype(np.int64)
            rows = bucket.rows[is_candidate]
            self.verified += len(rows)
            for band, (_, high) in enumerate(bands):
                if (in_band := (scores >= thresholds[band]) & (scores <= high)).any():
                    band_rows, band_scores = map(
                        np.concatenate,
                        zip(results[band], (rows[in_band], scores[in_band])),
                    )
                    top_k = np.lexsort((band_rows, -band_scores))[:k]
                    results[band] = band_rows[top_k], band_scores[top_k]
                    if len(top_k) == k:
                        thresholds[band] = int(band_scores[top_k[-1]])
        return results
