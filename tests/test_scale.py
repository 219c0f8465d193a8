"""Scalability tests for physical query plans and data skew handling."""

from __future__ import annotations

import re
import shutil
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope import Estate
from grantscope.operators import grants, skew
from grantscope.plans import sql
from grantscope.plans.catalog import JOBS
from grantscope.session import stream_partitions
from grantscope.sources import filesystem
from grantscope.workspace import (
    LoopState,
    materialize,
    materialize_bucketed,
    scratch_scope,
)
from tests.support import get_physical_plan, rows


@pytest.fixture
def large_scale(spark):
    """Return a session that simulates large tables: no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def lopsided(large_scale):
    """Return a skewed DataFrame of 6,000 rows, half of which have key 0."""
    return large_scale.range(0, 6_000, 1, 6).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 200) AS key"
    )


@pytest.mark.parametrize(
    "job", ["access_drift", "blocked_approvals", "contact_rule_usage"]
)
def test_plans_avoid_non_equi_joins_python_udfs_and_single_partitions(
    large_scale, messy_dir, job
):
    plan = get_physical_plan(JOBS[job](large_scale, messy_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|SinglePartition", plan
    )


def test_grant_rule_pushes_down_filters_and_prunes_tables_and_columns(spark, messy_dir):
    plan = get_physical_plan(JOBS["grant_state_admin"](spark, messy_dir))
    assert "EqualTo(entry_kind,state)" in plan
    assert not re.search("state_processes|can_secure|can_execute|added_at", plan)


def test_salted_join_distributes_hot_key_across_partitions(large_scale, lopsided):
    right_df = large_scale.range(600).selectExpr("id AS other", "id % 200 AS key")
    joined_df = skew.salted_join(
        lopsided, right_df, skew.find_hot_keys(lopsided, ["key"], 50), "id"
    )
    assert rows(joined_df, "id", "other") == rows(
        lopsided.join(right_df, "key"), "id", "other"
    )
    partition_counts = Counter(rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_counts.values()) < partition_counts.total() / 4


def test_aggregated_input_needs_enable_skew_join_to_split_hot_key(lopsided):
    def uses_skew_join(lookup_df: DataFrame) -> bool:
        joined_df = lopsided.withColumn("ballast", F.sha2(F.hex("id"), 256)).join(
            lookup_df, "key"
        )
        joined_df.collect()
        return "skew=true" in get_physical_plan(joined_df)

    counts_df = lopsided.groupBy("key").count()
    assert not uses_skew_join(counts_df)
    assert uses_skew_join(skew.enable_skew_join(counts_df))


def test_banded_ranking_matches_window_function(lopsided):
    band = F.pmod(F.hash("id"), 9)
    order = [F.desc("id")]
    window = Window.partitionBy("key")
    expected_df = lopsided.withColumns(
        {
            "place": F.row_number().over(window.orderBy(band, *order)),
            "size": F.count("*").over(window),
        }
    )
    assert rows(skew.numbered(lopsided, ["key"], band, order)) == rows(
        expected_df.drop("size")
    )
    quota_df = skew.take_quota_per_group(
        lopsided, ["key"], band, order, lambda size: F.ceil(size / 7)
    )
    assert rows(quota_df) == rows(
        expected_df.where("place <= ceil(size / 7)").drop("place")
    )


def test_range_partitioned_running_total_matches_window_function(lopsided):
    df = lopsided.withColumn("key", F.nullif("key", F.lit(0)))
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    actual_df = skew.with_running_total(df, "total", F.col("id"), ["id"], ["key"])
    assert rows(actual_df) == rows(expected_df)


def test_keys_are_broadcast_only_when_count_is_within_limit(lopsided, monkeypatch):
    def is_broadcast(limit: int) -> bool:
        monkeypatch.setattr(skew, "BROADCAST_KEYS", limit)
        keys = skew.materialize_keys(lopsided.select("id").where("id < 10"))
        return "BroadcastHashJoin" in get_physical_plan(
            skew.filter_by_keys(lopsided, keys)
        )

    assert is_broadcast(10) and not is_broadcast(9)


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    large_scale, messy_dir, monkeypatch
):
    def fake_total_bytes(_, path: str) -> int:
        return 0 if "employees" in path else 8 << 30

    def get_shuffle_partitions(*tables: str) -> int:
        Estate.load(large_scale, messy_dir).require(*tables)
        return int(large_scale.conf.get("spark.sql.shuffle.partitions"))

    monkeypatch.setattr("grantscope.session.total_bytes", fake_total_bytes)
    cores = large_scale.sparkContext.defaultParallelism
    assert get_shuffle_partitions("accounts") == 8
    large_scale.conf.unset("spark.sql.shuffle.partitions")
    assert get_shuffle_partitions("employees") == cores
    assert get_shuffle_partitions("accounts", "projects", "accounts") == 2048
    with stream_partitions(large_scale):
        assert get_shuffle_partitions() == cores
    assert get_shuffle_partitions() == 2048


def test_loop_state_retains_only_latest_table(spark):
    loop = LoopState()
    first_df, _ = loop.advance(spark.range(3))
    second_df, count = loop.advance(first_df.where("id > 0"))
    assert (rows(second_df), count) == ([(1,), (2,)], 2)
    assert not any(filesystem.exists(spark, file) for file in first_df.inputFiles())


def test_only_folders_created_by_this_application_can_be_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_scope_cleans_up_on_failure_and_preserves_outer_loop_state(spark):
    loop = LoopState()
    outer_df = materialize(spark.range(1))
    with pytest.raises(KeyError), scratch_scope():
        inner_df = materialize(spark.range(3))
        loop_df, _ = loop.advance(inner_df)
        raise KeyError
    assert not any(filesystem.exists(spark, file) for file in inner_df.inputFiles())
    assert (loop_df.count(), outer_df.count()) == (3, 1)


def test_bucketed_scratch_table_aggregates_without_shuffle_or_catalog_changes(spark):
    tables_before = spark.catalog.listTables()
    bucketed_df = materialize_bucketed(
        spark.range(9).selectExpr("id % 3 AS key"), "key", 4
    )
    counts_df = bucketed_df.groupBy("key").count()
    assert rows(counts_df) == [
        (0, 3),
        (1, 3),
        (2, 3),
    ] and "Exchange" not in get_physical_plan(counts_df)
    assert spark.catalog.listTables() == tables_before
