"""Streaming jobs that consume the rows loaded into the shared review table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions.text import is_unmapped
from grantscope.operators.campaign import build_simple_campaign
from grantscope.operators.history import with_load_time
from grantscope.streaming.sinks import (
    BatchTable,
    RunningJob,
    append_to_folder,
    for_each_batch,
)
from grantscope.workspace import materialize

# Range partitioning in this order colocates each project's rows, so repeated strings compress well.
_FEED_KEY = ["project", "broker", "username", "state_name", "application"]
_DEDUP_ORDER_COLUMNS = [
    "loaded_at",
    "user_attributes",
    "contact_email",
    "entitlement_attributes",
    "app_instance",
]
_SOURCE_KEY = ["application", "broker"]


def newest_rows(feed: DataFrame) -> DataFrame:
    """Return the latest row for each feed key, breaking timestamp ties on the string columns."""
    window_spec = Window.partitionBy(*_FEED_KEY).orderBy(
        *map(F.desc, _DEDUP_ORDER_COLUMNS)
    )
    partitioned_df = feed.repartitionByRange(*_FEED_KEY)
    return (
        partitioned_df.withColumn("age", F.row_number().over(window_spec))
        .filter("age = 1")
        .drop("age")
    )


def mirror_feed(feed: DataFrame, job_dir: str, every: str | None = None) -> RunningJob:
    """Maintain an up-to-date copy of the review table. Late rows never overwrite newer ones."""
    feed = with_load_time(feed)
    mirror_table = BatchTable(
        feed.sparkSession, f"{job_dir}/current_feed", feed.schema, newest_rows
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Range partitioning adds a sampling pass, so materialize to read the source only once.
        mirror_table.upsert(batch_id, newest_rows(materialize(batch_df)))

    return RunningJob(
        for_each_batch(feed, job_dir, upsert_batch, every),
        mirror_table.read,
        mirror_table.compact,
    )


def emit_campaign_items(
    feed: DataFrame, job_dir: str, config: ReviewConfig, every: str | None = None
) -> RunningJob:
    """Emit each review item to a running campaign once, when it is first seen."""
    return append_to_folder(
        build_simple_campaign(feed, config), job_dir, "items", every
    )


def _to_load_intervals(feed: DataFrame) -> DataFrame:
    """Convert each feed row to a zero-length load interval with a row count of one."""
    return feed.select(
        *_SOURCE_KEY,
        F.col("loaded_at").alias("first_at"),
        F.col("loaded_at").alias("last_at"),
        F.lit(1).cast("long").alias("row_count"),
        F.when(is_unmapped("username"), 1)
        .otherwise(0)
        .cast("long")
        .alias("unmapped_rows"),
    )


def _aggregate_intervals(intervals: DataFrame, grouping_key: Column) -> DataFrame:
    return (
        intervals.withColumn("label", grouping_key)
        .groupBy(*_SOURCE_KEY, "label")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("unmapped_rows").alias("unmapped_rows"),
        )
        .drop("label")
    )


def merge_loads(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize intervals by application and broker, merging those at most ``max_gap`` apart.

    Intervals that start in the same ``max_gap``-wide time bucket always belong to the same session,
    so they are pre-aggregated. The window functions then process one row per bucket, regardless of
    how many rows a broker loads.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    buckets = _aggregate_intervals(
        intervals,
        F.unix_micros("first_at") - F.pmod(F.unix_micros("first_at"), gap_micros),
    )
    window_spec = Window.partitionBy(*_SOURCE_KEY).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets.withColumn(
        "is_start", F.unix_micros("first_at") - F.unix_micros(previous_end) > gap_micros
    )
    return _aggregate_intervals(flagged_df, F.count_if("is_start").over(window_spec))


def track_loads(
    feed: DataFrame,
    job_dir: str,
    max_gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> RunningJob:
    """Maintain a table of each broker's loads. A late row can extend a load or merge two loads."""
    intervals = _to_load_intervals(with_load_time(feed))
    loads_table = BatchTable(feed.sparkSession, f"{job_dir}/loads", intervals.schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        loads_table.replace(
            batch_id, merge_loads(loads_table.read(batch_id).union(batch_df), max_gap)
        )

    return RunningJob(
        for_each_batch(intervals, job_dir, merge_batch, every), loads_table.read
    )
