"""Tests that token counts match the result of encoding each full text with the tokenizer."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from grantscope.llm import queries
from grantscope.llm.tokens import ByteLevelTokenizer, count_tokens
from tests.llm.corpus import create_documents_df, prose
from tests.support import rows, get_sample_dir

TEXT_FRAGMENTS = [
    *"ab1 \n\t'.é漢😀²\u0301\u00a0\u2028\x1c\x85\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]
RNG = random.Random(0)
CHARACTERS = [chr(code) for code in range(0x32400) if not 0xD800 <= code < 0xE000]
TEXTS = [
    None,
    "",
    " ",
    "It's 12,345 o'clock.\n\n  Don't   stop ",
    "one  <|endoftext|><|endoftext|> two",
    "\U00010570's \U0001e4f0'll",
    "a" * 30_000,
    prose(50_000, 0),
    *("".join(RNG.choices(TEXT_FRAGMENTS, k=12)) for _ in range(1500)),
    *(f"{char}'s{char}  {char}1" for char in RNG.sample(CHARACTERS, 3000)),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def count_bytes_and_tokens(tokenizer_path: str, texts: list) -> list[tuple[int, int]]:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (len(text.encode()), len(encoding)) for text, encoding in zip(texts, encodings)
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 50, 100_000])
def test_counts_are_exact_for_any_pre_token_broadcast_limit(
    spark, path, broadcast_limit
):
    docs_df = create_documents_df(spark, enumerate(TEXTS))
    counts_df = count_tokens(
        docs_df, ByteLevelTokenizer.from_file(path), broadcast_limit
    )
    assert [row[1:] for row in rows(counts_df)] == count_bytes_and_tokens(path, TEXTS)


def test_deduplicates_rows_and_handles_empty_input(spark, path):
    tokenizer = ByteLevelTokenizer.from_file(path)
    docs_df = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (1, "a"), (None, "a b c"), (None, None)]
    )
    assert rows(count_tokens(docs_df, tokenizer)) == [
        (None, 0, 0),
        (None, 5, 3),
        (1, 1, 1),
        (1, 3, 2),
    ]
    assert rows(count_tokens(create_documents_df(spark, []), tokenizer)) == []


def test_rejects_tokenizer_with_normaliser():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_counts_sample_tokens_and_flags_documents_over_context_limit(spark, path):
    docs_df = queries.read_table(spark, get_sample_dir("sf0.001"), "documents")
    ids, texts = zip(*rows(docs_df, "doc_id", "text"))
    sizes = count_bytes_and_tokens(path, texts)
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 512)
        for doc_id, (n_bytes, n_tokens) in zip(ids, sizes)
    ]
    assert rows(queries.token_counts(spark, get_sample_dir("sf0.001"))) == expected
