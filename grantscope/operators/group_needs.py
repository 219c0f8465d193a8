"""Determine which group memberships an account needs to retain its rights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import rules as R
from grantscope.operators.grants import compute_member_rights
from grantscope.operators.members import get_group_members
from grantscope.operators.skew import group_without_partial_agg
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import ACCOUNT_KEY
from grantscope.workspace import LoopState, materialize

_MEMBERSHIP_KEY = [*ACCOUNT_KEY, "group_id"]


def count_rights_by_group_set(estate: Estate) -> DataFrame:
    """Count each account's ``rights`` (project-right pairs) by the set of ``groups`` granting them.

    Only the granting groups matter here, so an administrator's rights on a million projects
    aggregate to a few rows.
    """
    sources = F.sort_array(F.collect_set(F.struct("group_id", "rules"))).alias(
        "sources"
    )
    masks = (R.rules_to_bitmask(R.get_rules_granting(right)) for right in R.RIGHTS)
    granting_groups_sql = ", ".join(
        f"array_distinct(filter(sources, s -> s.rules & {mask} != 0).group_id)"
        for mask in masks
    )
    return (
        group_without_partial_agg(
            compute_member_rights(estate), [*ACCOUNT_KEY, "project_id"]
        )
        .agg(sources)
        .select(
            *ACCOUNT_KEY,
            F.explode(F.expr(f"array({granting_groups_sql})")).alias("groups"),
        )
        .filter(F.size("groups") > 0)
        .groupBy(*ACCOUNT_KEY, "groups")
        .agg(F.count("*").alias("rights"))
    )


def compute_removal_impact(estate: Estate) -> DataFrame:
    """Count the rights each membership grants, and those that would be lost by removing it."""
    exclusive_rights = F.when(F.size("groups") == 1, F.col("rights"))
    right_counts = (
        count_rights_by_group_set(estate)
        .withColumn("group_id", F.explode("groups"))
        .groupBy(*_MEMBERSHIP_KEY)
        .agg(
            F.sum("rights").alias("rights_given"),
            F.sum(exclusive_rights).alias("rights_sole"),
        )
    )
    verdict = (
        F.when(F.col("rights_given") == 0, "idle")
        .when(F.col("rights_sole") == 0, "redundant")
        .otherwise("needed")
    )
    return (
        get_group_members(estate)
        .select(*_MEMBERSHIP_KEY)
        .join(right_counts, _MEMBERSHIP_KEY, "left")
        .fillna(0, ["rights_given", "rights_sole"])
        .withColumn("verdict", verdict)
    )


def greedy_set_cover(group_sets: DataFrame) -> DataFrame:
    """Compute a greedy set cover of each account's rights: most new rights first, then lowest ID.

    ``group_sets`` comes from ``count_rights_by_group_set``. Each iteration selects every group that
    ranks first in all the sets containing it. The marginal gains of competing groups can only
    decrease, so the sequential algorithm would select it too, with the same gain. A few iterations
    therefore suffice for an account with hundreds of groups, and sorting by gain restores the
    sequential order. An account has few group sets, so each iteration shuffles once, by account,
    for all its window functions.
    """
    group_window = Window.partitionBy(*_MEMBERSHIP_KEY)
    group_set_window = Window.partitionBy(*ACCOUNT_KEY, "bundle")
    priority = F.struct("gain", F.bitwise_not("group_id").alias("lower_id"))
    is_uncovered = ~F.col("covered")
    # Key each set by its hash to avoid repeating the group array on every exploded row.
    group_set_hash = F.unhex(F.sha2(F.col("groups").cast("string"), 256))
    hashed = group_sets.repartition(*ACCOUNT_KEY).withColumn("bundle", group_set_hash)
    candidates = hashed.select(
        *ACCOUNT_KEY, "bundle", "rights", F.explode("groups").alias("group_id")
    )
    selections, loop = [], LoopState()
    while True:
        scored, remaining = loop.advance(
            candidates.withColumn("gain", F.sum("rights").over(group_window))
            .withColumn("leads", priority == F.max(priority).over(group_set_window))
            .withColumn("picked", F.min("leads").over(group_window))
            .withColumn("covered", F.max("picked").over(group_set_window))
            .filter(F.col("picked") | is_uncovered),
            is_uncovered,
        )
        selections.append(
            materialize(
                scored.filter("picked").select(*_MEMBERSHIP_KEY, "gain").distinct()
            )
        )
        if not remaining:
            break
        candidates = (
            scored.filter(is_uncovered)
            .select(*candidates.columns)
            .repartition(*ACCOUNT_KEY)
        )
    gain_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(F.desc("gain"), "group_id")
    pick_order = F.row_number().over(gain_window)
    return reduce(DataFrame.union, selections).select(
        *_MEMBERSHIP_KEY,
        pick_order.alias("pick_order"),
        F.col("gain").alias("rights_added"),
    )
