"""Word shingling and exact Jaccard comparison of a bounded number of shingle sets per task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BITMAP_WORD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two texts as near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace and only A-Z
            is lowercased. A text with fewer words forms a single shingle.
        min_percent: Minimum Jaccard similarity of the two shingle sets, as a percentage.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and a similarity is 1 to 100%"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of all distinct shingles in ``text``."""
        # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            mixed = hashes[:-1] * _HASH_MULTIPLIER
            hashes = (mixed ^ mixed >> 32) + word_hashes[offset:]
        hashes.sort()
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def allows[Counts](self, total_size: Counts, diff_size: Counts) -> Counts:
        """Return whether two sets meet the Jaccard similarity threshold.

        ``total_size`` is the sum of their sizes and ``diff_size`` is the size of their symmetric
        difference.
        """
        return 100 * (total_size - diff_size) >= self.min_percent * (
            total_size + diff_size
        )


def _build_parity_bitmaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitmap for each set, in which every shingle flips one bit (Sandes et al., 2020).

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    num_bits = 64 * (
        sum(map(len, shingle_sets)) // len(shingle_sets) // _SHINGLES_PER_BITMAP_WORD
        + 1
    )
    parities = (
        np.bincount((hashes % num_bits).view(np.int64), minlength=num_bits) & 1
        for hashes in shingle_sets
    )
    return np.array([np.packbits(parity).view(np.uint64) for parity in parities])


def _find_tile_edges(
    rows: list[dict], likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    nodes, roots, blocks, is_probe = (
        np.array([row[name] for row in rows])
        for name in ("node", "root", "block", "asks")
    )
    shingle_sets = [likeness.shingles(row["text"]) for row in rows]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    bitmaps = _build_parity_bitmaps(shingle_sets)
    is_diagonal = rows[0]["tile"]["low"] == rows[0]["tile"]["high"]
    is_pending = np.ones(len(rows), bool)
    for i in np.flatnonzero(is_probe):
        is_pending[i] = False
        total_sizes = sizes + sizes[i]
        is_eligible = (
            is_pending & (roots != roots[i]) & (is_diagonal | (blocks != blocks[i]))
        )
        candidates = np.flatnonzero(
            is_eligible & likeness.allows(total_sizes, abs(sizes - sizes[i]))
        )
        min_diff_sizes = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[likeness.allows(total_sizes[candidates], min_diff_sizes)]:
            if roots[j] != roots[i] and likeness.allows(
                total_sizes[j],
                len(np.setxor1d(shingle_sets[i], shingle_sets[j], assume_unique=True)),
            ):
                roots[roots == roots[j]] = roots[i]
                yield max(nodes[i], nodes[j]), min(nodes[i], nodes[j])


def verified_links(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield ``(high, low)`` edges that connect the near-duplicates within each tile.

    Rows must be sorted by ``tile``, which identifies a pair of blocks, ``low`` and ``high``. Each
    ``node`` with ``asks`` set is compared with the nodes in the other ``block`` (or its own, if the
    two are the same) using the full shingle sets of their ``text``. The size and bitmap filters
    only prune pairs that cannot match. Nodes that share a ``root`` or are already connected are
    skipped, so the edges form a forest.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, tile_rows in groupby(rows, itemgetter("tile")):
        if edges := list(_find_tile_edges(list(tile_rows), likeness)):
            yield pa.record_batch(list(np.array(edges).T), ["high", "low"])
