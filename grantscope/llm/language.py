"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language in descending frequency.
The out-of-place distance between a text and a language is the sum of the rank differences of the
text's n-grams. N-grams missing from the language profile receive the maximum penalty.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.documents import sanitize_text
from grantscope.llm.sampling import sample_per_class
from grantscope.operators.skew import top_n_per_group

UNDETERMINED = "und"

# An n-gram of one to three code points packs losslessly into a 63-bit integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARACTERS_PER_CHUNK = 1 << 18


def _encode_letter_runs(text: str) -> np.ndarray:
    """Encode lowercased runs of letters as code points, with a space around each run."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    follows_letter = np.concatenate([[True], is_letter[:-1]])
    return np.where(is_letter, code_points, _SPACE)[is_letter | follows_letter]


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unigrams = code_points.astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    unigrams = unigrams[:_CHARACTERS_PER_CHUNK]
    bigrams = bigrams[:_CHARACTERS_PER_CHUNK]
    ngrams = np.concatenate([unigrams[unigrams != _SPACE], bigrams, trigrams])
    return np.unique(ngrams, return_counts=True)


def _count_text_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams and their counts, sorted by length and then code point.

    Long texts are processed in chunks that overlap by two characters, so trigrams spanning a chunk
    boundary are counted.
    """
    code_points = _encode_letter_runs(text)
    chunk_counts = [
        _count_ngrams(code_points[start : start + _CHARACTERS_PER_CHUNK + 2])
        for start in range(0, len(code_points), _CHARACTERS_PER_CHUNK)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _build_profile(text: str, size: int) -> np.ndarray:
    ngrams, counts = _count_text_ngrams(text)
    return ngrams[np.argsort(-counts, kind="stable")[:size]]


def _count_ngrams_batch(texts: pa.Array) -> pa.Array:
    ngrams, counts = zip(*(_count_text_ngrams(text.as_py()) for text in texts))
    offsets = np.cumsum([0, *map(len, ngrams)], dtype=np.int32)
    columns = [np.concatenate(ngrams), np.concatenate(counts)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["gram", "count"])
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained n-gram profiles for a set of languages.

    Attributes:
        languages: Sorted language names.
        grams: Sorted n-grams from all profiles, repeated for each profile that contains them.
        owners: Index into ``languages`` for each entry in ``grams``.
        ranks: Zero-based rank of each entry in ``grams`` within its profile.
        size: Maximum profile length, which is also the penalty for a missing n-gram.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, entries: Iterable[tuple[str, int, int]], size: int) -> LanguageProfiles:
        """Build profiles from ``(language, n-gram, rank)`` entries."""
        entries = sorted(entries, key=lambda entry: (entry[1], entry[0]))
        languages, language_ids = np.unique(
            [entry[0] for entry in entries], return_inverse=True
        )
        ngrams, ranks = (
            np.array([entry[1:] for entry in entries], np.int64).reshape(-1, 2).T.copy()
        )
        return cls(tuple(languages.tolist()), ngrams, language_ids, ranks, size)

    def _nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score.

        Each n-gram starts at the maximum penalty, which is reduced for languages that contain it.
        """
        if not len(profile) or not self.languages:
            return UNDETERMINED, 0.0
        starts, ends = (
            self.grams.searchsorted(profile, side) for side in ("left", "right")
        )
        text_ranks = np.repeat(np.arange(len(profile)), ends - starts)
        match_indices = (
            np.arange(len(text_ranks)) + (ends - np.cumsum(ends - starts))[text_ranks]
        )
        reductions = self.size - np.abs(self.ranks[match_indices] - text_ranks)
        total_reductions = np.bincount(
            self.owners[match_indices], reductions, len(self.languages)
        )
        distances = self.size * len(profile) - total_reductions
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            self.size * len(profile)
        )

    def identify(self, text: Column, text_profile_size: int = 300) -> Column:
        """Return a struct of the nearest ``language`` and its ``score``, using the full text.

        The score is ``1 - distance / max_distance``, so text in a script that no profile covers
        scores 0. The result is ``und`` with score 0 if the text is null or has no letters, or if no
        languages were trained. N-gram frequency ties are broken by length and then code point, and
        distance ties by language name, all in ascending order.
        """
        size = min(text_profile_size, self.size)
        result_type = pa.struct({"language": pa.string(), "score": pa.float64()})

        @F.arrow_udf("language string, score double")
        def detect_language(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._nearest(_build_profile(value.as_py(), size)) for value in texts],
                result_type,
            )

        return detect_language(sanitize_text(text))


def learn_profiles(
    examples: DataFrame, profile_size: int = 1000, examples_per_language: int = 2000
) -> LanguageProfiles:
    """Train a profile for each ``lang`` from the n-gram counts of its ``text``.

    Samples about ``examples_per_language`` full texts per language by ``doc_id``, or uses all of
    them if the language is within that limit. Rows with no language or no letters contribute no
    n-grams, and duplicate rows are counted each time. Only the profiles are collected to the driver.
    """
    labelled = examples.select(
        "doc_id", sanitize_text(examples["text"]).alias("text"), "lang"
    )
    sample = sample_per_class(labelled, "lang", examples_per_language)
    count_ngrams_udf = F.arrow_udf(
        _count_ngrams_batch, "array<struct<gram: long, count: long>>"
    )
    ngram_counts = (
        sample.select("lang", F.inline_outer(count_ngrams_udf("text")))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 0)
    )
    ranked = top_n_per_group(
        ngram_counts, ["lang"], [F.desc("count"), "gram"], profile_size
    )
    entries = ranked.select("lang", "gram", F.col("rank") - 1).collect()
    return LanguageProfiles.of(entries, profile_size)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    allowed_languages: Iterable[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows whose ``text`` is in one of ``allowed_languages`` (default: all trained languages).

    Drops null texts, texts without letters and texts scoring below ``min_score``. Texts are never
    truncated, duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    detected = profiles.identify(docs["text"])
    languages = list(
        profiles.languages if allowed_languages is None else allowed_languages
    )
    return docs.filter(
        detected["language"].isin(languages) & (detected["score"] >= min_score)
    )
