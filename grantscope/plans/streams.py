"""Backfills that replay a stored table through a streaming job and return the final result.

Rerun a backfill with the same ``output_dir`` to resume it. To process live data instead, pass a
stream from ``arrivals.read_file_stream`` and a trigger interval to the functions in
``grantscope.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.sources.estate import Estate
from grantscope.streaming import alerts, feed
from grantscope.streaming.arrivals import replay_table_as_stream
from grantscope.streaming.entitlements import maintain_entitlements
from grantscope.workspace import resolve_output_dir


def _load_streaming_estate(
    spark: SparkSession, data_dir: str, folder: str, *tables: str
) -> Estate:
    """Load the estate from ``data_dir`` with ``tables`` replaced by streaming DataFrames."""
    estate = Estate.load(spark, data_dir).require(*tables)
    return estate.replace(
        **{
            table: replay_table_as_stream(spark, data_dir, table, folder)
            for table in tables
        }
    )


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of feed rows into a copy of the review table."""
    folder = resolve_output_dir(spark, output_dir, "stream_feed_upsert")
    estate = _load_streaming_estate(spark, data_dir, folder, "stored_feed")
    return feed.mirror_feed(estate.stored_feed, folder).finish()


def stream_campaign_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each new review item once to a running campaign as feed rows arrive."""
    folder = resolve_output_dir(spark, output_dir, "stream_campaign_items")
    estate = _load_streaming_estate(spark, data_dir, folder, "stored_feed")
    return feed.emit_campaign_items(estate.stored_feed, folder, estate.config).finish()


def stream_feed_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the size of each review table load to help detect incomplete or missing loads."""
    folder = resolve_output_dir(spark, output_dir, "stream_feed_loads")
    estate = _load_streaming_estate(spark, data_dir, folder, "stored_feed")
    return feed.track_loads(estate.stored_feed, folder).finish()


def stream_entitlements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the entitlement table as group memberships arrive."""
    folder = resolve_output_dir(spark, output_dir, "stream_entitlements")
    estate = _load_streaming_estate(spark, data_dir, folder, "memberships")
    return maintain_entitlements(estate, folder).finish()


def stream_privileged_grants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a new membership or access entry grants privileged access to a project."""
    folder = resolve_output_dir(spark, output_dir, "stream_privileged_grants")
    estate = _load_streaming_estate(
        spark, data_dir, folder, "memberships", "access_entries"
    )
    return alerts.alert_on_privileges(estate, folder).finish()


def stream_orphan_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue orphan accounts for disabling as account exports arrive from the brokers."""
    folder = resolve_output_dir(spark, output_dir, "stream_orphan_accounts")
    estate = _load_streaming_estate(spark, data_dir, folder, "accounts")
    directory_df = estate.directory_accounts
    return alerts.queue_orphan_accounts(
        estate.accounts, directory_df, folder, estate.config
    ).finish()


def stream_bulk_additions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag groups that gained five or more members within an hour."""
    folder = resolve_output_dir(spark, output_dir, "stream_bulk_additions")
    estate = _load_streaming_estate(spark, data_dir, folder, "memberships")
    return alerts.flag_bulk_additions(estate.memberships, folder).finish()
