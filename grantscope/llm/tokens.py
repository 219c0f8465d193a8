"""Exact token counts without materializing each document's token ids.

A byte-level BPE tokenizer splits text into pre-tokens and only merges bytes within a pre-token.
Each distinct pre-token in the corpus is therefore tokenized once, and a document's token count is
the sum of its pre-tokens' counts, weighted by frequency.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantscope.llm.documents import document_key
from grantscope.workspace import materialize

# The pre-tokenization pattern used by byte-level BPE tokenizers.
_PRE_TOKEN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Splits on whitespace only. These boundaries are valid even for characters newer than Java's
# Unicode tables, which the tokenizer may treat as letters; it applies the remaining splits itself.
_PRE_TOKEN_RUN = r"(?U) ?\S+|\s+(?!\S)|\s+"

_MAX_BROADCAST_PRE_TOKEN_BYTES = 48
_SAMPLE_ONE_IN = 8


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A tokenizer's JSON ``definition`` and its ``added`` tokens, which count as one token each."""

    definition: str
    added: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | Path) -> ByteLevelTokenizer:
        """Load a ``tokenizers`` file, rejecting it if counts are not additive over pre-tokens."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or config["normalizer"]
            or config["model"].get("dropout")
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        definition = json.dumps(config | {"truncation": None, "padding": None})
        return cls(definition, tuple(token["content"] for token in added_tokens))

    def pre_tokens(self, text: Column) -> Column:
        """Return the text's pre-tokens, followed by any added tokens it contains."""
        pattern = F.when(text.rlike(r"\p{Cn}"), _PRE_TOKEN_RUN).otherwise(_PRE_TOKEN)
        plain_pre_tokens = F.regexp_extract_all(text, pattern, 0)
        if not self.added:
            return plain_pre_tokens
        added_pattern = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        segment_pre_tokens = F.transform(
            F.split(text, added_pattern),
            lambda segment: F.regexp_extract_all(segment, F.lit(_PRE_TOKEN_RUN), 0),
        )
        with_added_tokens = F.concat(
            F.flatten(segment_pre_tokens),
            F.regexp_extract_all(text, F.lit(added_pattern), 0),
        )
        return F.when(text.rlike(added_pattern), with_added_tokens).otherwise(
            plain_pre_tokens
        )

    def piece_count(self, pre_token: Column) -> Column:
        """Return the number of tokens a pre-token encodes to."""
        definition = self.definition

        @F.arrow_udf("long")
        def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = Tokenizer.from_str(definition).encode
            for batch in batches:
                counts = [
                    len(encode(text, add_special_tokens=False))
                    for text in batch.to_pylist()
                ]
                yield pa.array(counts, pa.int64())

        return count_pieces(pre_token)


def _count_pre_tokens(texts_df: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """Compute the ``frequency`` of each distinct pre-token in each row, without a shuffle.

    One empty pre-token is appended to every row as a sentinel. It encodes to zero tokens, keeps
    empty texts in the result, and is used to count duplicate rows.
    """
    sorted_pre_tokens = F.col("ordered")
    ends_col = F.col("ends")
    with_sentinel = F.array_append(tokenizer.pre_tokens(F.col("text")), "")
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(sorted_pre_tokens)),
        lambda end: ~F.get(sorted_pre_tokens, end - 1).eqNullSafe(
            F.get(sorted_pre_tokens, end)
        ),
    )
    run_start = F.coalesce(F.get(ends_col, F.col("run") - 1), F.lit(0))
    return (
        texts_df.withColumn("ordered", F.sort_array(with_sentinel))
        .withColumn("ends", run_ends)
        .select("*", F.posexplode_outer(ends_col).alias("run", "end"))
        .select(
            *texts_df.drop("text").columns,
            F.get(sorted_pre_tokens, F.col("end") - 1).alias("pre_token"),
            (F.col("end") - run_start).alias("frequency"),
        )
    )


def _get_top_pre_tokens(
    texts_df: DataFrame, tokenizer: ByteLevelTokenizer, limit: int
) -> DataFrame:
    """Return up to ``limit`` most frequent short pre-tokens, using a histogram to avoid a sort."""
    counts_df = materialize(
        texts_df.select(
            F.explode(tokenizer.pre_tokens(F.col("text"))).alias("pre_token")
        )
        .filter(F.octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES)
        .groupBy("pre_token")
        .count()
    )
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return counts_df.filter(bucket.isin(top_buckets)).select("pre_token")


def count_tokens(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, broadcast_limit: int = 400_000
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 length ``n_bytes`` and ``n_tokens``.

    The count matches tokenizing the full text without BOS/EOS tokens, truncation or padding; an
    added token within the text counts as one. Null or empty text has zero bytes and zero tokens.
    Rows are deduplicated by id and text, and null ids are kept. Empty input returns an empty
    DataFrame.

    Up to ``broadcast_limit`` frequent pre-tokens, including the hot keys, are broadcast-joined and
    aggregated map-side. The rest use a shuffle join. Frequencies are estimated from a one-in-eight
    sample of the documents, which affects only the join strategy and never the counts.
    """
    key_cols = ["doc_id", "text_hash", "n_bytes"]
    text = F.coalesce(docs["text"], F.lit(""))
    texts_df = docs.select(document_key(docs), text.alias("text")).select(
        "document.*", "text", F.octet_length("text").cast("long").alias("n_bytes")
    )
    pre_token = F.col("pre_token")
    pieces = F.col("pieces")
    frequency = F.col("frequency")

    def with_piece_counts(pre_tokens_df: DataFrame) -> DataFrame:
        return materialize(
            pre_tokens_df.withColumn("pieces", tokenizer.piece_count(pre_token))
        )

    sample_df = texts_df.filter(F.xxhash64("doc_id", "text_hash") % _SAMPLE_ONE_IN == 0)
    frequent_df = with_piece_counts(
        _get_top_pre_tokens(sample_df, tokenizer, broadcast_limit)
    )
    # Aggregate a document's frequent pre-tokens under the sentinel; rare ones keep one row each.
    partial_counts_df = materialize(
        _count_pre_tokens(texts_df, tokenizer)
        .join(F.broadcast(frequent_df), "pre_token", "left")
        .groupBy(
            *key_cols,
            F.when(pieces.isNull(), pre_token).otherwise("").alias("pre_token"),
        )
        .agg(
            F.sum(frequency).alias("frequency"),
            F.sum(frequency * pieces).alias("tokens"),
            F.count_if(pre_token == "").alias("copies"),
        )
    )
    rare_df = partial_counts_df.filter(pre_token != "")
    rare_counts_df = rare_df.join(
        with_piece_counts(rare_df.select(pre_token).distinct()), "pre_token"
    )
    return (
        partial_counts_df.filter(pre_token == "")
        .union(
            rare_counts_df.withColumn("tokens", frequency * pieces).select(
                *partial_counts_df.columns
            )
        )
        .groupBy(*key_cols)
        .agg(F.expr("coalesce(sum(tokens), 0) div sum(copies)").alias("n_tokens"))
        .drop("text_hash")
    )
