"""Group membership and the execute access required to run processes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import matches_any_name
from grantscope.operators.skew import flag_matches, find_hot_keys, salted_join
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import ACCOUNT_KEY, GROUP_KEY, PROJECT_KEY

# Groups with more members than this are salted to spread the rights join across tasks.
MEMBERS_PER_SALT_BUCKET = 2_000

_IDS_NOT_NULL = "broker IS NOT NULL AND user_id IS NOT NULL AND group_id IS NOT NULL"


def filter_enabled_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts that can log in. Accounts without a status record count as disabled."""
    return accounts.filter("is_disabled = 'N'")


def deduplicate_memberships(memberships: DataFrame) -> DataFrame:
    """Return distinct (account, group) pairs."""
    # Apply the null filters that joins would infer so this subplan is identical everywhere and
    # Spark can reuse the shuffle when it appears twice.
    return memberships.select(*ACCOUNT_KEY, "group_id").filter(_IDS_NOT_NULL).distinct()


def find_skewed_groups(memberships: DataFrame) -> DataFrame:
    """Return the groups that need salting, in the format ``salted_join`` expects."""
    return find_hot_keys(memberships, GROUP_KEY, MEMBERS_PER_SALT_BUCKET)


def get_group_members(estate: Estate) -> DataFrame:
    """Return one row per existing group and enabled member, with the login lowercased."""
    return (
        deduplicate_memberships(estate.memberships)
        .join(estate.user_groups, GROUP_KEY)
        .join(filter_enabled_accounts(estate.accounts), ACCOUNT_KEY)
        .select(
            *GROUP_KEY,
            "user_id",
            "group_name",
            F.lower("username").alias("username"),
            "is_external",
            "realname",
        )
    )


def get_team_members(estate: Estate) -> DataFrame:
    """Return ``get_group_members`` rows, excluding built-in groups, which do not represent teams."""
    config = estate.config
    built_in_groups = (
        config.public_group,
        config.administrator_group,
        config.owner_group,
    )
    return get_group_members(estate).filter(
        ~matches_any_name("group_name", *built_in_groups)
    )


def get_execute_access_groups(estate: Estate) -> DataFrame:
    """Return groups with execute access on an existing project, active or not.

    The result may contain duplicates.
    """
    return (
        estate.entries("project")
        .filter("can_execute = 'Y'")
        .join(estate.projects, PROJECT_KEY)
        .select(*GROUP_KEY, "project_id", "is_active")
    )


def execute_gate(estate: Estate) -> DataFrame:
    """Return accounts with execute access and the number of projects that grant it.

    Execute access on any one project satisfies the execute check for all of the broker's projects.
    """
    members = deduplicate_memberships(estate.memberships).join(
        estate.accounts, ACCOUNT_KEY, "left_semi"
    )
    entries = get_execute_access_groups(estate).drop("is_active").distinct()
    return (
        salted_join(members, entries, find_skewed_groups(estate.memberships), "user_id")
        .groupBy(*ACCOUNT_KEY)
        .agg(F.count_distinct("project_id").alias("project_count"))
    )


def get_members_with_execute_flag(
    accounts: DataFrame, memberships: DataFrame, execute_groups: DataFrame | None
) -> DataFrame:
    """Return one row per membership of an enabled account, with a ``passes_gate`` flag.

    The flag is true if the account belongs to any of ``execute_groups``, and always false if that
    is None. All ``accounts`` columns are kept. A single shuffle by account covers deduplication,
    the flag and the join. The aggregation collects only each account's own distinct group ids.
    """
    enabled_accounts = filter_enabled_accounts(accounts).drop("is_disabled")
    if execute_groups is None:
        members = deduplicate_memberships(memberships).join(
            enabled_accounts, ACCOUNT_KEY
        )
        return members.withColumn("passes_gate", F.lit(False))
    membership_keys = memberships.select(*ACCOUNT_KEY, "group_id").filter(_IDS_NOT_NULL)
    attribute_cols = enabled_accounts.drop(*ACCOUNT_KEY).columns
    return (
        flag_matches(
            membership_keys,
            "opens_gate",
            execute_groups.select(*GROUP_KEY),
            *map(F.col, GROUP_KEY),
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.collect_set("group_id").alias("group_ids"),
            F.max("opens_gate").alias("passes_gate"),
        )
        .join(enabled_accounts, ACCOUNT_KEY)
        .select(
            *ACCOUNT_KEY,
            F.explode("group_ids").alias("group_id"),
            *attribute_cols,
            "passes_gate",
        )
    )
