"""Shared helpers for tokenizing, keying and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.skew import materialize_keys


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def normalized_words(text: Column) -> Column:
    """Tokenize ``text`` into case-folded sequences of letters, combining marks and digits."""
    lowered = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_count(text: Column) -> Column:
    """Count the tokens separated by ASCII whitespace, returning 0 for null text."""
    token_count = F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    return token_count.cast("long")


def document_key(docs: DataFrame) -> Column:
    """Build the non-null composite key ``document``, a struct of ``doc_id`` and the text hash.

    The key distinguishes different texts with the same or a null id. Duplicate rows share a key.
    """
    text_hash = F.xxhash64(docs["text"]).alias("text_hash")
    return F.struct(docs["doc_id"], text_hash).alias("document")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the keys in ``excluded.document``, leaving other rows unchanged."""
    keys = materialize_keys(excluded.select("document").distinct())
    return docs.join(keys, document_key(docs) == keys["document"], "left_anti")
