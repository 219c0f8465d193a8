"""Streaming alerts for orphan accounts, new privileges and bulk additions to a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions import rules as R
from grantscope.operators.accounts import (
    ACCOUNT_IDENTITY_COLUMNS,
    find_orphan_accounts,
    require_directory,
)
from grantscope.operators.grants import active_projects
from grantscope.operators.members import filter_enabled_accounts, find_skewed_groups
from grantscope.operators.skew import KeyLookup, salted_join
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import ACCOUNT_KEY, GROUP_KEY, PROJECT_KEY
from grantscope.streaming.sinks import (
    BatchTable,
    RunningJob,
    append_to_folder,
    for_each_batch,
)

_WINDOW_KEY = [*GROUP_KEY, "window_start", "window_end"]


def queue_orphan_accounts(
    accounts: DataFrame,
    directory: DataFrame,
    job_dir: str,
    config: ReviewConfig,
    every: str | None = None,
) -> RunningJob:
    """Check a stream of accounts against the directory, and queue the orphans for disabling."""
    require_directory(directory)
    orphans = find_orphan_accounts(accounts, directory, config).select(
        *ACCOUNT_IDENTITY_COLUMNS
    )
    return append_to_folder(orphans, job_dir, "orphans", every)


def alert_on_privileges(
    estate: Estate, job_dir: str, every: str | None = None
) -> RunningJob:
    """Alert once for each account that gains SECURE or ADMIN on a project through a group.

    The estate's ``memberships`` and ``access_entries`` must be streams. Either side can arrive
    arbitrarily late, so both are retained indefinitely. They are stored as tables because
    stream-stream join state would put all members of a group in one partition. Each micro-batch
    shuffles only the stored rows for the groups it affects.
    """
    privileges = F.array(
        *(
            F.when(F.expr(rule.condition), rule.access)
            for rule in (R.PROJECT_SECURE, R.PROJECT_ADMIN)
        )
    )
    member_stream = estate.memberships.select(*ACCOUNT_KEY, "group_id")
    entry_stream = (
        estate.entries("project")
        .select(*PROJECT_KEY, "group_id", F.explode(privileges).alias("access"))
        .dropna()
    )
    alert_columns = [*PROJECT_KEY, "user_id", "group_id", "access"]
    events = member_stream.unionByName(entry_stream, allowMissingColumns=True).select(
        *alert_columns
    )
    spark = events.sparkSession
    members_table = BatchTable(
        spark, f"{job_dir}/members", member_stream.schema, order=GROUP_KEY
    )
    entries_table = BatchTable(
        spark, f"{job_dir}/entries", entry_stream.schema, order=GROUP_KEY
    )
    alerts_table = BatchTable(spark, f"{job_dir}/alerts", events.schema)

    def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
        enabled_members = batch_df.select(*member_stream.columns).join(
            filter_enabled_accounts(estate.accounts), ACCOUNT_KEY, "left_semi"
        )
        active_entries = batch_df.select(*entry_stream.columns).join(
            active_projects(estate.projects), PROJECT_KEY, "left_semi"
        )
        old_members, new_members = members_table.add_unseen(batch_id, enabled_members)
        old_entries, new_entries = entries_table.add_unseen(batch_id, active_entries)

        def join_on_group(members: DataFrame, entries: DataFrame) -> DataFrame:
            skewed_groups = find_skewed_groups(members)
            return salted_join(members, entries, skewed_groups, "user_id").select(
                *alert_columns
            )

        def lookup_groups(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
            return KeyLookup(new_df.select(*GROUP_KEY)).pick(stored_df)

        member_alerts = join_on_group(
            new_members, lookup_groups(new_members, old_entries.union(new_entries))
        )
        entry_alerts = join_on_group(
            lookup_groups(new_entries, old_members), new_entries
        )
        alerts_table.upsert(batch_id, member_alerts.union(entry_alerts))

    query = for_each_batch(events, job_dir, emit_alerts, every)
    return RunningJob(query, alerts_table.read)


def _get_max_window_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_WINDOW_KEY).agg(F.max("users_added").alias("users_added"))


def flag_bulk_additions(
    memberships: DataFrame,
    job_dir: str,
    min_users: int = 5,
    window_duration: str = "1 hour",
    slide_duration: str = "30 minutes",
    every: str | None = None,
) -> RunningJob:
    """Maintain a table of sliding windows in which a group gained at least ``min_users`` users."""
    flagged_windows = (
        memberships.select(
            *GROUP_KEY, "user_id", F.window("added_at", window_duration, slide_duration)
        )
        .select(*GROUP_KEY, "window.start", "window.end", "user_id")
        .toDF(*_WINDOW_KEY, "user_id")
        .dropDuplicates()
        .groupBy(*_WINDOW_KEY)
        .agg(F.count("*").alias("users_added"))
        .filter(F.col("users_added") >= min_users)
    )
    windows_table = BatchTable(
        flagged_windows.sparkSession,
        f"{job_dir}/windows",
        flagged_windows.schema,
        _get_max_window_counts,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if windows_table.has(batch_id):
            # Spark commits state as a batch is consumed, so a retried batch must still be read.
            batch_df.write.format("noop").mode("append").save()
        windows_table.upsert(batch_id, batch_df)

    query = for_each_batch(flagged_windows, job_dir, upsert_batch, every)
    return RunningJob(query, windows_table.read, windows_table.compact)
