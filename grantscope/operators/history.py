"""Access history derived from successive loads of the review table.

Entitlements are keyed by broker, lowercase project name and normalized login.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions.rules import sorted_rights
from grantscope.functions.text import (
    normalize_login,
    joined,
    null_to_empty,
    sorted_token_set,
    split_tokens,
)
from grantscope.operators.entitlements import ALL_STATES
from grantscope.operators.feed import unpack_attributes

HISTORY_KEY = ["username", "project", "broker"]


def with_load_time(feed: DataFrame, default: datetime | None = None) -> DataFrame:
    """Fill null ``loaded_at`` values with ``default``. Without a default, a null fails the job.

    The review system sets the timestamps, so a newly published table does not have them yet.
    ``feed`` may be a streaming DataFrame.
    """
    missing_time_error = F.raise_error(
        "A feed row has no loaded_at, so its place in time is unknown"
    )
    fallback = F.lit(default) if default else missing_time_error
    return feed.withColumn("loaded_at", F.coalesce("loaded_at", fallback))


def parse_observations(feed: DataFrame, config: ReviewConfig) -> DataFrame:
    """Extract the entitlement key, load time and rights from well-formed, project-wide feed rows."""
    return (
        unpack_attributes(feed, config)
        .filter(F.col("well_formed") & (F.col("state_name") == ALL_STATES))
        .dropna(subset=HISTORY_KEY)
        .select(
            "broker",
            F.lower("project").alias("project"),
            normalize_login("username").alias("username"),
            "loaded_at",
            "rights",
        )
    )


def _union_rights() -> Column:
    return sorted_token_set(joined(F.collect_set("rights")))


def build_timeline(
    observations: DataFrame, previous_timeline: DataFrame | None = None
) -> DataFrame:
    """Return one row per entitlement and load time, flagging changes from the previous rights.

    Unchanged rows are kept because a late-arriving load may fall between any two of them. This
    makes merging ``observations`` into ``previous_timeline`` exact, order-independent and
    idempotent. Rows are deduplicated first, so a task gets about one row per entitlement and load.
    """
    if previous_timeline is not None:
        observations = observations.unionByName(
            previous_timeline.select(*observations.columns)
        )
    time_window = Window.partitionBy(*HISTORY_KEY).orderBy("loaded_at")
    next_change = F.expr("lead(IF(starts_run, loaded_at, NULL)) IGNORE NULLS")
    return (
        observations.distinct()
        .repartition(*HISTORY_KEY)
        .sortWithinPartitions(*HISTORY_KEY, "loaded_at")
        .groupBy(*HISTORY_KEY, "loaded_at")
        .agg(_union_rights().alias("rights"))
        .withColumn(
            "starts_run", ~F.lag("rights").over(time_window).eqNullSafe(F.col("rights"))
        )
        .withColumn("valid_to", next_change.over(time_window))
    )


def newest_timelines(merged: DataFrame) -> DataFrame:
    """Return the timeline version with the highest ``merge_no`` for each entitlement."""
    newest_first = Window.partitionBy(*HISTORY_KEY).orderBy(F.desc("merge_no"))
    return (
        merged.withColumn("age", F.rank().over(newest_first))
        .filter("age = 1")
        .drop("age")
    )


def build_validity_periods(timeline: DataFrame) -> DataFrame:
    """Return one row per period of unchanged rights. ``valid_to`` is null for the current one."""
    return timeline.filter("starts_run").select(
        "broker",
        "project",
        "username",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        "rights",
    )


def detect_drift(observations: DataFrame, grants: DataFrame) -> DataFrame:
    """Return entitlements whose latest observed rights differ from their current grants.

    Takes the outputs of ``parse_observations`` and ``get_normalized_member_rights``.
    """
    newest_first = Window.partitionBy(*HISTORY_KEY).orderBy(F.desc("loaded_at"))
    observed_rights = (
        observations.distinct()
        .withColumn("age", F.rank().over(newest_first))
        .filter("age = 1")
        .groupBy(*HISTORY_KEY)
        .agg(_union_rights().alias("old"))
    )
    current_rights = (
        grants.withColumns(
            {"project": F.col("project_key"), "username": normalize_login("username")}
        )
        .groupBy(*HISTORY_KEY)
        .agg(F.bit_or("rules").alias("rules"))
        .select(*HISTORY_KEY, sorted_rights().alias("new"))
    )

    def rights_difference(left_col: str, right_col: str) -> Column:
        return joined(
            F.array_except(
                split_tokens(null_to_empty(left_col)),
                split_tokens(null_to_empty(right_col)),
            )
        )

    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        observed_rights.join(current_rights, HISTORY_KEY, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "broker",
            "project",
            "username",
            change_kind.alias("change_kind"),
            rights_difference("new", "old").alias("gained"),
            rights_difference("old", "new").alias("lost"),
        )
    )
