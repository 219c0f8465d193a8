"""Fill-in-the-middle training examples (Bavarian et al., 2022).

Each text is split at two points and its middle is moved to the end, so that a left-to-right model
learns to generate text between a prefix and a suffix. All randomness comes from a hash of the
document id, so results are deterministic regardless of partitioning. The transform runs in a single
pass without a shuffle; Python only computes the two byte offsets, and Spark slices and concatenates
the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.unit_index import UNIT_BOUNDARY_FINDERS, UnitIndex

_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the fill-in-the-middle transform.

    Attributes:
        unit: The split granularity: ``line``, ``word`` or ``character``.
        seed: The random seed for split points and output forms.
        percent: The percentage of texts to transform. The rest keep the ``plain`` form.
        spm_percent: The percentage of transformed texts in suffix-prefix-middle (``spm``) rather
            than prefix-suffix-middle (``psm``) order.
        sentinels: The tokens inserted before the prefix, the suffix and the middle.
    """

    unit: str = "line"
    seed: int = 0
    percent: int = 100
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_FINDERS:
            raise ValueError(
                f"The unit is one of {sorted(UNIT_BOUNDARY_FINDERS)}, not {self.unit!r}"
            )
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        overlapping = any(
            right.startswith(left[offset:])
            for left, right in product(self.sentinels, repeat=2)
            for offset in range(1, len(left))
        )
        if nested or overlapping:
            raise ValueError(
                "Sentinels that hold or overlap each other cannot be found again"
            )


def _seeded_random_values(doc_id: Column, seed: int) -> Column:
    """Derive four pseudorandom 32-bit integers from the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    hex_chunks = (F.substring(digest, start, 8) for start in range(1, 32, 8))
    return F.array(*(F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks))


def _split_offsets(
    text_bytes: Column, first_draw: Column, second_draw: Column, unit: str
) -> Column:
    """Return ``n_units`` and the middle span's byte offsets, as chosen by two random draws."""

    @F.arrow_udf("n_units long, start long, end long")
    def find_offsets(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.array([first_draws, second_draws])
        result = np.empty((3, len(texts)), np.int64)
        for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _TEXT_BATCH_SIZE)
            index = UnitIndex(texts[batch], unit)
            split_points = np.sort(draws[:, batch] % (index.counts + 1), axis=0)
            result[:, batch] = index.counts, *map(index.bytes_of, split_points)
        return pa.StructArray.from_arrays(list(result), ["n_units", "start", "end"])

    return find_offsets(text_bytes, first_draw, second_draw)


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Convert each document into a fill-in-the-middle training example.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix``, ``middle``, ``suffix`` and ``output``.

    The two split points are sampled independently from 0 to ``n_units`` inclusive, so any of the
    three parts may be empty. A ``plain`` text is passed through unchanged and has null parts. Texts
    that are empty or contain a sentinel are plain, and null text is treated as empty. Every byte is
    preserved regardless of text length. Duplicate rows produce duplicate results, a null id hashes
    like an empty string, and empty input produces no rows.
    """
    text = F.col("text")
    draws = F.col("draws")
    form = F.col("form")
    text_bytes = text.cast("binary")
    start = F.col("cuts.start")
    end = F.col("cuts.end")
    is_plain = (text == "") | (draws[2] % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    order = F.when(draws[3] % 100 < config.spm_percent, "spm").otherwise("psm")

    def slice_text(begin: Column, stop: Column) -> Column:
        return F.when(
            form != "plain",
            F.substring(text_bytes, begin + 1, stop - begin).cast("string"),
        )

    parts = {
        "prefix": slice_text(F.lit(0), start),
        "middle": slice_text(start, end),
        "suffix": slice_text(end, F.octet_length(text)),
    }
    prefix, suffix, middle = (
        F.concat(F.lit(sentinel), name)
        for sentinel, name in zip(config.sentinels, ("prefix", "suffix", "middle"))
    )
    output = (
        F.when(form == "psm", F.concat(prefix, suffix, middle))
        .when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return (
        docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))
        .withColumn("draws", _seeded_random_values(F.col("doc_id"), config.seed))
        .withColumn("cuts", _split_offsets(text_bytes, draws[0], draws[1], config.unit))
        .withColumn("form", F.when(is_plain, "plain").otherwise(order))
        .withColumns(parts)
        .select("doc_id", "cuts.n_units", form, *parts, output.alias("output"))
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` of ``fill_in_middle``."""
    prefix, suffix, middle = config.sentinels

    def between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    infill = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == "psm",
            F.concat(between(prefix, suffix), infill, between(suffix, middle)),
        )
        .when(
            form == "spm",
            F.concat(between(prefix, middle), infill, between(suffix, prefix)),
        )
        .otherwise(output)
    )
