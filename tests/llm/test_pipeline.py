"""Pipeline tests on a corpus with injected bad records. All texts and the insult are synthetic."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from grantscope.workspace import materialize
from tests.llm.corpus import create_documents_df, create_df, prose
from tests.support import run_in_parallel, rows

BENCHMARK_ITEM = prose(20, 999)
CLEAN_RECORDS = [
    (i, prose(200, i, lang), f"s{i % 3}", lang)
    for i, lang in enumerate(["ka", "él"] * 30)
] + [(None, prose(200, 70), None, None), (71, prose(30_000, 71, "él"), "s0", "él")]
# Records that each of the four filter stages should remove, in stage order.
BAD_RECORD_GROUPS = [
    [(100, None, "s0", "ka"), (101, "", "s0", None), (102, "1 2 3", None, None)],
    [(200 + i, f"{prose(200, 200 + i)} grelvish", "s1", "ka") for i in range(20)],
    [
        CLEAN_RECORDS[0],
        (300, CLEAN_RECORDS[2][1].upper(), "s2", "ka"),
        (301, CLEAN_RECORDS[-1][1] + " ou", "s1", "él"),
    ],
    [(400, f"{prose(90, 400)} {BENCHMARK_ITEM} {prose(90, 401)}", "s1", "ka")],
]
RECORDS = CLEAN_RECORDS + [record for group in BAD_RECORD_GROUPS for record in group]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(record[0], int(record in BAD_RECORD_GROUPS[1])) for record in RECORDS]
    for name, df in {
        "documents": create_documents_df(spark, RECORDS),
        "labels": create_df(spark, "doc_id long, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]
        ),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")

    def run_stages(records: list) -> list:
        results = [create_documents_df(spark, records)]
        for _, stage in corpus_pipeline.STAGES:
            results.append(materialize(stage(spark, results[-1], data_dir)))
        return results

    tasks = {
        "stages": partial(run_stages, RECORDS),
        "empty": partial(run_stages, []),
        "run": partial(corpus_pipeline.run, spark, data_dir),
    }
    return {name: future.result() for name, future in run_in_parallel(tasks).items()}


@pytest.mark.parametrize("stage", range(4))
def test_each_filter_removes_only_expected_records(outcomes, stage):
    input_df, output_df = outcomes["stages"][stage : stage + 2]
    assert output_df.columns == input_df.columns
    before, after = (
        Counter(row[:4] for row in rows(df)) for df in (input_df, output_df)
    )
    assert before - after == Counter(BAD_RECORD_GROUPS[stage]) and not after - before


def test_mix_upsamples_clean_documents_within_budget(outcomes):
    mixed_rows = rows(outcomes["run"], "mix_position", "doc_id", "text")
    assert mixed_rows == rows(outcomes["stages"][-1], "mix_position", "doc_id", "text")
    counts = Counter(row[1:] for row in mixed_rows)
    assert (
        counts.keys() <= {record[:2] for record in CLEAN_RECORDS}
        and max(counts.values()) == 2
    )
    budget = 1.5 * sum(len(record[1].split()) for record in CLEAN_RECORDS)
    assert budget - 30_000 < sum(len(row[2].split()) for row in mixed_rows) <= budget


def test_all_stages_handle_empty_input(outcomes):
    assert all(df.isEmpty() for df in outcomes["empty"])
