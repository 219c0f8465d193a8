"""Jobs that report on the stored review table's contents, change history and user distribution."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import feed, history, sketches
from grantscope.operators.entitlements import get_normalized_member_rights
from grantscope.operators.report import build_reviewed_projects
from grantscope.operators.skew import KeyLookup
from grantscope.sources.estate import Estate
from grantscope.sources.versioned import save
from grantscope.streaming.sinks import BatchTable
from grantscope.workspace import resolve_output_dir


def unpack_feed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse this application's packed feed attributes into columns, flagging malformed rows."""
    estate = Estate.load(spark, data_dir)
    return feed.unpack_attributes(estate.stored_feed, estate.config)


def access_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """Return the validity periods of each user's rights on each project.

    Upserts the stored feed into the ``timeline`` table in ``output_dir``. Use the same directory
    for subsequent loads, which may arrive in any order; merging a load is idempotent. Only the
    entitlements in the current load are shuffled and written. Missing timestamps default to
    ``loaded_at`` (UTC), and fail the job if it is not provided.
    """
    estate = Estate.load(spark, data_dir)
    default_time = (
        datetime.fromisoformat(loaded_at).replace(tzinfo=UTC) if loaded_at else None
    )
    feed_df = history.with_load_time(estate.stored_feed, default_time)
    observations = history.parse_observations(feed_df, estate.config)
    path = f"{resolve_output_dir(spark, output_dir, 'access_history')}/timeline"
    schema = (
        history.build_timeline(observations).withColumn("merge_no", F.lit(0)).schema
    )
    table = BatchTable(spark, path, schema, history.newest_timelines)
    existing_df = None
    if merge_no := table.next_batch():
        existing_df = table.lookup(KeyLookup(observations.select(*history.HISTORY_KEY)))
    merged_df = history.build_timeline(observations, existing_df)
    table.upsert(merge_no, merged_df.withColumn("merge_no", F.lit(merge_no)))
    return history.build_validity_periods(table.read())


def access_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect entitlements added, removed or changed since the feed was last published."""
    estate = Estate.load(spark, data_dir)
    return history.detect_drift(
        history.parse_observations(estate.stored_feed, estate.config),
        get_normalized_member_rights(
            estate, feed.publishable(build_reviewed_projects(estate))
        ),
    )


def approx_distinct_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users in the review table per broker, per application and overall.

    Writes the mergeable sketches used for all three estimates to ``user_summaries``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "approx_distinct_users")
    user_sketches = sketches.build_user_sketches(
        Estate.load(spark, data_dir).stored_feed
    )
    return sketches.estimate_distinct_users(
        save(user_sketches, f"{job_dir}/user_summaries")
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter accounts with enough review table rows to need a separate review."""
    return sketches.find_heavy_hitter_accounts(
        Estate.load(spark, data_dir).stored_feed, share
    )
