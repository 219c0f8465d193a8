"""Count and locate the lines, words or characters of UTF-8 texts, eight bytes at a time.

The bytes are viewed as 64-bit words, and bitwise arithmetic sets the high bit of each byte that
ends a unit. A prefix sum of per-word popcounts gives the number of units before a byte (rank), and
a binary search over it finds the word in which a given unit ends (select; Vigna, 2008). The text is
never decoded or split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_LOWS = 0x7F * _BYTE_LSB_MASK
_TOPS = 0x80 * _BYTE_LSB_MASK


def _mask_bytes_below(words: np.ndarray, limit: int) -> np.ndarray:
    """Return a high-bit mask of bytes below ``limit`` (at most 128). Carries never cross bytes."""
    return ~((words & _LOWS) + (0x80 - limit) * _BYTE_LSB_MASK | words) & _TOPS


def _mask_bytes_equal(words: np.ndarray, byte: int) -> np.ndarray:
    return _mask_bytes_below(words ^ byte * _BYTE_LSB_MASK, 1)


def _shift_to_next_byte(words: np.ndarray) -> np.ndarray:
    """Replace each byte with the byte that follows it."""
    return words >> 8 | np.roll(words, -1) << 56


def _mask_line_ends(words: np.ndarray) -> np.ndarray:
    return _mask_bytes_equal(words, ord("\n"))


def _mask_word_ends(words: np.ndarray) -> np.ndarray:
    whitespace_mask = _mask_bytes_equal(words, ord(" ")) | _mask_bytes_below(
        words, ord("\r") + 1
    ) & ~_mask_bytes_below(words, ord("\t"))
    return whitespace_mask & ~_shift_to_next_byte(whitespace_mask)


def _mask_character_ends(words: np.ndarray) -> np.ndarray:
    continuation_mask = words & ~(words << 1)
    return ~_shift_to_next_byte(continuation_mask) & _TOPS


# A line includes its line feed, and a word includes its trailing ASCII whitespace.
UNIT_BOUNDARY_FINDERS = {
    "line": _mask_line_ends,
    "word": _mask_word_ends,
    "character": _mask_character_ends,
}


class UnitIndex:
    """Rank/select index of unit boundaries in a batch of texts. A text's last byte ends a unit.

    Attributes:
        counts: The number of units in each text.
    """

    def __init__(self, texts: pa.Array, unit: str) -> None:
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        total_bytes = offsets[-1] - offsets[0]
        words = np.zeros(total_bytes // 8 + 1, "<u8")
        words.view(np.uint8)[:total_bytes] = np.frombuffer(
            data or b"", np.uint8, total_bytes, offsets[0]
        )

        self._marks = UNIT_BOUNDARY_FINDERS[unit](words)
        popcounts = np.bitwise_count(self._marks)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._starts = offsets[:-1] - offsets[0]
        self._sizes = np.diff(offsets)
        self._skipped = self._rank(self._starts)
        last_byte_offsets = self._starts + np.maximum(self._sizes - 1, 0)
        self.counts = self._rank(last_byte_offsets) - self._skipped + (self._sizes > 0)

    def _rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of boundaries before each byte offset."""
        word_idx = offsets >> 3
        lower_bytes_mask = (1 << 8 * (offsets & 7).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._marks[word_idx] & lower_bytes_mask
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the boundaries with the given 1-based ranks.

        Multiplying by ``_BYTE_LSB_MASK`` gives a per-byte prefix sum of the boundaries in a word.
        The offset within the word is the number of bytes whose sum is below the target rank.
        """
        word_idx = np.searchsorted(self._before, ranks) - 1
        rank_in_word = (ranks - self._before[word_idx]).astype(np.uint64)
        prefix_sums = (self._marks[word_idx] >> 7) * _BYTE_LSB_MASK
        return 8 * word_idx + np.bitwise_count(
            ~((prefix_sums | _TOPS) - rank_in_word * _BYTE_LSB_MASK) & _TOPS
        )

    def bytes_of(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the byte length of the first ``unit_counts`` units of each text."""
        sizes = np.where(unit_counts > 0, self._sizes, 0)
        is_partial = (unit_counts > 0) & (unit_counts < self.counts)
        sizes[is_partial] = (
            self._select((self._skipped + unit_counts)[is_partial])
            + 1
            - self._starts[is_partial]
        )
        return sizes
