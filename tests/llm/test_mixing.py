"""Tests for data mixing against a sequential fair queueing simulation and hand-computed targets."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from grantscope.llm import mixing
from grantscope.llm.queries import training_mix
from tests.llm.corpus import create_documents_df
from tests.support import run_in_parallel, rows

# Sources in code point order are B, a, é and null, with weights 3, 1, 2 and 3 and a 9,000-word total budget.
# B is capped at 400 and null at 1,600; a and é split the remaining 7,000, with é capped at 4,000.
SOURCE_SIZES = {"B": 200, "a": 3000, "é": 2000, None: 800}
SOURCE_TARGETS = {"B": 400, "a": 3000, "é": 4000, None: 1600}
EDGE_CASE_RECORDS = [
    (1, "a b", "x"),
    (1, "a b", "y"),
    (1, "c", "x"),
    (None, "d e f", "x"),
]
EDGE_CASE_RECORDS.append((2, "g " * 90_000, "z"))


def make_corpus() -> list[tuple]:
    rng, records = random.Random(0), []
    for source, remaining in SOURCE_SIZES.items():
        while remaining:
            size = min(remaining, rng.randint(1, 40))
            records.append((len(records), "w\t" * size, source))
            remaining -= size
    return [*records, (-1, None, "a"), (-2, " \n", "a")]


@pytest.fixture(scope="module")
def mixes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = create_documents_df(session, make_corpus())
    plan_half_budget = partial(
        mixing.plan_mix, weigh=mixing.named_weights({"a": 2, "é": 1}), budget_share=0.5
    )
    tasks = {
        "capped": partial(training_mix, docs_df),
        "half": partial(plan_half_budget, docs_df),
        "reordered": partial(
            plan_half_budget,
            create_documents_df(spark, make_corpus()[::-1]).repartition(5),
        ),
        "odd": partial(
            mixing.plan_mix,
            create_documents_df(spark, EDGE_CASE_RECORDS),
            mixing.named_weights({}, others=1),
        ),
        "empty": partial(training_mix, create_documents_df(spark, [])),
    }
    return {name: future.result() for name, future in run_in_parallel(tasks).items()}


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(mixes):
    usage = rows(
        mixes["capped"].usage(), "source", "source_size", "target", "size", "taken"
    )
    assert len(usage) == len(make_corpus())
    assert {row[0]: row[1] for row in usage} == SOURCE_SIZES
    assert {row[0]: row[2] for row in usage} == pytest.approx(SOURCE_TARGETS)
    assert all(taken in (0, size, 2 * size) for *_, size, taken in usage)
    for source, target in SOURCE_TARGETS.items():
        assert abs(sum(row[4] for row in usage if row[0] == source) - target) < 40


def simulate_fair_queue(plan: mixing.MixPlan, budget: int) -> list[tuple]:
    epochs_df = plan.sized.withColumn("epoch", F.explode(F.lit([0, 1])))
    sort_key = F.xxhash64("document", "epoch", F.lit(0))
    words_by_source, queue = Counter(), []
    for epoch, _, doc_id, source, size, target in rows(
        epochs_df.select(
            "epoch", sort_key, "document.doc_id", "source", "size", "target"
        )
    ):
        if size and words_by_source[source] < target:
            words_by_source[source] += size
            queue.append((words_by_source[source] / target, doc_id, epoch, size))
    position, schedule = 0, []
    for _, doc_id, epoch, size in sorted(queue):
        if position + size > budget:
            break
        schedule.append((position, doc_id, epoch))
        position += size
    return schedule


@pytest.mark.parametrize(
    "name, like, budget",
    [("half", "half", 3000), ("reordered", "half", 3000), ("capped", "capped", 9000)],
)
def test_schedule_matches_sequential_fair_queue(mixes, name, like, budget):
    actual = rows(mixes[name].schedule, "position", "document.doc_id", "epoch")
    assert actual == simulate_fair_queue(mixes[like], budget)


def test_rows_follow_schedule_and_overwrite_existing_mix_columns(mixes):
    docs_df = create_documents_df(mixes["capped"].sized.sparkSession, make_corpus())
    docs_df = docs_df.withColumns({"mix_position": F.lit("old"), "mix_epoch": F.lit(7)})
    mixed_df = mixes["capped"].rows(docs_df)
    assert mixed_df.columns == docs_df.columns
    actual = [
        (row.mix_position, row.doc_id, row.mix_epoch) for row in mixed_df.collect()
    ]
    assert actual == simulate_fair_queue(mixes["capped"], 9000)


def test_every_output_prefix_has_target_proportions(mixes):
    docs_df = create_documents_df(mixes["half"].sized.sparkSession, make_corpus())
    mixed_df = mixes["half"].rows(docs_df)
    assert mixed_df.columns == [*docs_df.columns, "mix_epoch", "mix_position"]
    words_by_source = Counter()
    for row in mixed_df.collect():
        assert row.mix_position == words_by_source.total() and row.epoch == "epoch"
        words_by_source[row.source] += len(row.text.split())
        assert abs(words_by_source["a"] - 2 * words_by_source["é"]) <= 80


def test_deduplicates_rows_and_allows_null_or_non_unique_ids(spark, mixes):
    mixed_df = mixes["odd"].rows(create_documents_df(spark, EDGE_CASE_RECORDS))
    assert Counter(rows(mixed_df, "doc_id", "text")) == Counter(
        {record[:2] for record in EDGE_CASE_RECORDS}
    )
    assert rows(mixes["odd"].usage(), "doc_id", "source", "size", "taken") == [
        (None, "x", 3, 3),
        (1, "x", 1, 1),
        (1, "x", 2, 2),
        (2, "z", 90_000, 90_000),
    ]


def test_empty_input_returns_empty_mix(mixes):
    assert rows(mixes["empty"].usage()) == []
