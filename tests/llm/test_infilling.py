"""Tests that fill-in-the-middle splits match a regex reference and round-trip exactly."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantscope.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from grantscope.llm.unit_index import UnitIndex
from tests.llm.corpus import create_documents_df, prose
from tests.support import get_physical_plan, rows

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]*[ \t-\r]+|[^ \t-\r]+",
    "character": "(?s).",
}
# Covers the line feed byte, its adjacent byte values, and bytes that differ only in the high bit.
EDGE_CASE_CHARS = "\n\n\t\x08\x0b\r\x0e\x00 a\x7fĊ\x8a\xa0€😀"
TEXTS = [
    *(
        None,
        "",
        "\n",
        "\n\n\n",
        "one",
        "a\r\nb\rc d\n",
        "has <M> in it\nx",
        "<\nP>\n<S\n>",
    ),
    "é😀\n" * 100_000,
    *(prose(i, i, "ду").replace("ра", "\n") for i in range(600)),
]
RECORDS = [
    *enumerate(TEXTS),
    (4, "one"),
    (-5, "a\nb\nc"),
    (2**40, "a\nb\nc"),
    (None, "a\nb\nc"),
]
INFILLING_CONFIGS = [
    InfillingConfig(seed=7),
    InfillingConfig("word", percent=60, spm_percent=20),
    InfillingConfig("character", sentinels=("<|pre|>", "<|suf|>", "<|mid|>")),
]


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=8), st.integers(0, 30))
def test_unit_boundaries_match_regex(unit, texts, max_units):
    units_per_text = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    index = UnitIndex(pa.array(["not\nthis", *texts], pa.string())[1:], unit)
    assert index.counts.tolist() == [len(units) for units in units_per_text]
    byte_lengths = index.bytes_of(np.minimum(index.counts, max_units))
    assert byte_lengths.tolist() == [
        len("".join(units[:max_units]).encode()) for units in units_per_text
    ]


def build_expected_example(
    doc_id: int | None, text: str, config: InfillingConfig
) -> tuple:
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).digest()
    hash_values = np.frombuffer(digest, ">u4").tolist()
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if not text or has_sentinel or hash_values[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    segments = dict(
        zip("psm", map(str.__add__, config.sentinels, (prefix, suffix, middle)))
    )
    form = "spm" if hash_values[3] % 100 < config.spm_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        prefix,
        middle,
        suffix,
        "".join(map(segments.get, form)),
    )


@pytest.mark.parametrize("choice", INFILLING_CONFIGS, ids=lambda config: config.unit)
def test_examples_match_reference_and_round_trip(spark, choice):
    examples_df = fill_in_middle(
        create_documents_df(spark, RECORDS).withColumn("form", F.lit(1)), choice
    )
    actual = rows(
        examples_df.select(
            "*", restore_text(examples_df.output, examples_df.form, choice)
        )
    )
    expected = [
        (*build_expected_example(doc_id, text or "", choice), text or "")
        for doc_id, text in RECORDS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_preserves_invalid_utf8_bytes(spark):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.range(20).selectExpr(
        "id AS doc_id", "string(x'ff0ac30a80e282') AS text"
    )
    examples_df = fill_in_middle(docs_df)
    assert set(
        rows(
            examples_df.select(
                F.hex(restore_text(examples_df.output, examples_df.form))
            )
        )
    ) == {("FF0AC30A80E282",)}


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert rows(fill_in_middle(create_documents_df(spark, []))) == []
    assert "Exchange" not in get_physical_plan(
        fill_in_middle(create_documents_df(spark, RECORDS[:3]))
    )


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("<a>", "a", "b"), ("|a|", "b", "c")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError):
        InfillingConfig(sentinels=sentinels)
