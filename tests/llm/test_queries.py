"""Check each corpus query's schema and compare its sample-data results with a simple reference."""

from __future__ import annotations

import re
import zlib
from functools import partial

import duckdb
import numpy as np
import pytest
from xxhash import xxh64_intdigest

from grantscope.llm import queries
from tests.support import run_in_parallel, rows, get_sample_dir

EXPECTED_SCHEMAS = {
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.minhash_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,similarity:double",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.document_licences: "doc_id:bigint,licences:array<string>,kind:string",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.infilling_examples: (
        "doc_id:bigint,n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,"
        "output_sha256:string,restored_sha256:string"
    ),
}
SQL_STATEMENTS = {
    queries.minhash_duplicates: queries.MINHASH_DUPLICATES_SQL,
    queries.infilling_examples: queries.INFILLING_EXAMPLES_SQL,
}


def sql(statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            path = f"{get_sample_dir('sf0.01')}/{table}.parquet"
            connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return connection.sql(f"FROM ({statement}) ORDER BY 1").fetchall()


@pytest.fixture(scope="module")
def results(spark):
    def run_query(query) -> tuple[str, list[tuple]]:
        result_df = query(spark, get_sample_dir("sf0.01"))
        return result_df.schema.simpleString(), rows(result_df)

    return run_in_parallel(
        {query: partial(run_query, query) for query in EXPECTED_SCHEMAS}
    )


@pytest.fixture(scope="module")
def rows_of(results):
    return lambda query: results[query].result()[1]


@pytest.fixture(scope="module")
def texts():
    return dict(sql("SELECT doc_id, coalesce(text, '') FROM documents"))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_all_ids(results, query):
    schema, actual = results[query].result()
    assert schema.startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    id_sql = {
        "doc_id": "SELECT doc_id FROM documents",
        "page_id": "SELECT page_id FROM pages",
        "query_id": "SELECT vec_id FROM embeddings, range(20) WHERE vec_id % 20 = 0",
    }
    assert [row[:1] for row in actual] == sql(
        id_sql[EXPECTED_SCHEMAS[query].partition(":")[0]]
    )


@pytest.mark.parametrize("query", SQL_STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(rows_of, query):
    assert rows_of(query) == sql(SQL_STATEMENTS[query])


def test_embedding_neighbours_have_high_recall(rows_of):
    ids, vectors = map(np.array, zip(*sql("SELECT vec_id, embedding FROM embeddings")))
    scores = vectors @ vectors.T - 9 * np.eye(len(ids))
    exact_neighbours = dict(zip(ids, ids[np.argsort(-scores)[:, :20]]))
    actual = rows_of(queries.embedding_neighbours)
    assert np.mean([row[2] in exact_neighbours[row[0]] for row in actual]) > 0.95


def test_fingerprints_are_16_digit_hex_simhashes(rows_of, texts):
    for doc_id, fingerprint, component_id in rows_of(queries.near_duplicates):
        tokens = texts[doc_id].encode().lower().split()
        starts = range(max(len(tokens) - 3, bool(tokens)))
        hashes = np.array(
            [xxh64_intdigest(b" ".join(tokens[i : i + 4]), 42) for i in starts], "u8"
        )
        bit_counts = (hashes[:, None] >> np.arange(64, dtype="u8") & 1).sum(axis=0)
        expected = sum(
            1 << int(bit) for bit in np.flatnonzero(2 * bit_counts > len(hashes))
        )
        assert fingerprint == f"{expected:016x}" and component_id <= doc_id


def test_flags_only_documents_containing_benchmark_items(rows_of, texts):
    def normalise(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalise(text) for (text,) in sql("SELECT text FROM benchmark")]
    expected = [
        any(item in text for item in items) for text in map(normalise, texts.values())
    ]
    assert (
        any(expected)
        and [row[1] for row in rows_of(queries.benchmark_contamination)] == expected
    )


def test_source_mix_upsamples_to_150_percent_with_at_most_two_copies(rows_of, texts):
    _, sizes, _, _, sampled_sizes, *_ = map(np.array, zip(*rows_of(queries.source_mix)))
    assert sizes.tolist() == [len(text.encode().split()) for text in texts.values()]
    assert 0 <= 1.5 * sizes.sum() - sampled_sizes.sum() < sizes.max() and all(
        sampled_sizes <= 2 * sizes
    )


@pytest.mark.parametrize("query", [queries.document_languages, queries.toxicity_scores])
def test_holds_out_one_fifth_of_documents_by_id_checksum(rows_of, texts, query):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts]
    assert [row[1] for row in rows_of(query)] == held_out


def test_detects_licences_only_in_documents_with_a_notice(rows_of, texts):
    has_notice = [
        bool(re.search("(?i)licen[cs]e|rights reserved", text))
        for text in texts.values()
    ]
    assert (
        any(has_notice)
        and [bool(row[1]) for row in rows_of(queries.document_licences)] == has_notice
    )
