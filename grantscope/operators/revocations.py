"""Apply reviewer revocations by removing the memberships that grant the revoked entitlements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions import rules as R
from grantscope.functions.text import LIST_SEPARATOR, normalize_name
from grantscope.operators.entitlements import (
    ENTITLEMENT_KEY,
    merge_rules,
    normalize_names,
)
from grantscope.operators.grants import compute_member_rights
from grantscope.operators.skew import select_distinct_keys, filter_by_keys
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import ACCOUNT_KEY

MEMBERSHIP_KEY = [*ACCOUNT_KEY, "group_id"]


def get_revoked_entitlements(decisions: DataFrame) -> DataFrame:
    """Return distinct entitlement keys built from ``broker``, ``project`` and ``username``."""
    return decisions.select(
        normalize_name("username").alias("username"),
        normalize_name("project").alias("project_key"),
        "broker",
    ).distinct()


def get_affected_user_grants(
    estate: Estate, revoked: DataFrame, group_rights: DataFrame
) -> DataFrame:
    """Return the normalized member rights of users with a revocation; no others can lose access.

    ``group_rights`` is the output of ``get_normalized_group_rights`` for this estate, or for one
    with additional memberships.
    """
    accounts = estate.accounts.withColumn("username", normalize_name("username"))
    affected_accounts = filter_by_keys(
        accounts, select_distinct_keys(revoked, "broker", "username")
    )
    grants = compute_member_rights(
        estate, group_rights, normalize_names(affected_accounts)
    )
    return grants.select(*MEMBERSHIP_KEY, "username", "project_key", "rules")


def find_memberships_to_remove(grants: DataFrame, revoked: DataFrame) -> DataFrame:
    """Return each membership that grants a revoked entitlement, once per affected ``project``."""
    revoked_grants = filter_by_keys(grants, revoked)
    return revoked_grants.select(
        *MEMBERSHIP_KEY, F.col("project_key").alias("project")
    ).distinct()


def remove_memberships(memberships: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop all membership rows that match ``removals``, including duplicates."""
    remaining = memberships.join(
        select_distinct_keys(removals, *MEMBERSHIP_KEY), MEMBERSHIP_KEY, "left_anti"
    )
    return remaining.select(*memberships.columns)


def _rights(rules_col: str, but_not: str | None = None) -> Column:
    def has_right(column: str, right: str) -> Column:
        return (
            F.col(column).bitwiseAND(R.rules_to_bitmask(R.get_rules_granting(right)))
            != 0
        )

    def should_include(right: str) -> Column:
        return (
            has_right(rules_col, right) & ~has_right(but_not, right)
            if but_not
            else has_right(rules_col, right)
        )

    return F.concat_ws(
        LIST_SEPARATOR, *(F.when(should_include(right), right) for right in R.RIGHTS)
    )


def find_access_losses(
    grants_before: DataFrame, grants_after: DataFrame, revoked: DataFrame
) -> DataFrame:
    """Return entitlements that lose a right between two sets of grants, ``requested`` or not."""
    return (
        merge_rules(grants_before)
        .join(
            merge_rules(grants_after).withColumnRenamed("rules", "left_over"),
            ENTITLEMENT_KEY,
            "left",
        )
        .join(revoked.withColumn("requested", F.lit(True)), ENTITLEMENT_KEY, "left")
        .fillna({"left_over": 0, "requested": False})
        .select(
            "broker",
            F.col("project_key").alias("project"),
            "username",
            "requested",
            _rights("rules", but_not="left_over").alias("lost"),
            _rights("left_over").alias("kept"),
        )
        .filter("lost != ''")
    )
