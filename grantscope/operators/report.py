"""The entitlement report: entitlements with their owners, retirements and unmapped users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions.text import (
    UNMAPPED_MARKER,
    normalize_name,
    is_flag_set,
    is_unmapped,
)
from grantscope.operators.contact_rules import INACTIVE
from grantscope.operators.entitlements import (
    aggregate_entitlements,
    get_normalized_member_rights,
)
from grantscope.operators.grants import active_projects
from grantscope.operators.ownership import assign_from_registry
from grantscope.operators.skew import flag_matches
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import PROJECT_KEY

# Project and account columns carried through to the report rows.
_INHERITED_COLUMNS = ("product", "status", "contact", "retired", "unknown")


def mark_retired(
    assignments: DataFrame, deactivations: DataFrame | None = None
) -> DataFrame:
    """Add a ``retired`` flag to projects with assigned contacts.

    ``deactivations`` lists the ``broker`` and ``project`` name of each deactivation the brokers
    have completed; if omitted, all are assumed complete. An end-of-life project missing from the
    list is still accessible, so it is not retired and stays under review.
    """
    is_inactive = F.col("status") == INACTIVE
    if deactivations is None:
        return assignments.withColumn("retired", is_inactive)
    join_key = (F.col("broker"), normalize_name("project"))
    flagged = flag_matches(
        assignments, "retired", deactivations.select(*join_key), *join_key
    )
    return flagged.withColumn("retired", F.col("retired") & is_inactive)


def build_reviewed_projects(
    estate: Estate, deactivations: DataFrame | None = None
) -> DataFrame:
    """Return active projects with their product, status, contact and ``retired`` flag."""
    return mark_retired(
        assign_from_registry(estate, active_projects(estate.projects)), deactivations
    )


def build_reviewed_entitlements(accounts: DataFrame, directory: DataFrame) -> DataFrame:
    """Flag as ``unknown`` the normalized logins not in the directory and not yet marked unmapped."""
    login = normalize_name("username")
    flagged = flag_matches(accounts, "unknown", directory, login)
    return flagged.withColumn("unknown", ~F.col("unknown") & ~is_unmapped(login))


def reviewed_entitlements(
    estate: Estate, projects: DataFrame, by_state: bool = False
) -> DataFrame:
    """Return entitlements on ``build_reviewed_projects`` rows, enriched for the report.

    Owners are joined to projects and the directory to accounts before the fan-out join between
    them, so the entitlements are shuffled only once.
    """
    accounts = build_reviewed_entitlements(estate.accounts, estate.directory_accounts)
    grants = get_normalized_member_rights(estate, projects, accounts, by_state=by_state)
    return aggregate_entitlements(grants, _INHERITED_COLUMNS).drop("groups")


def with_server(df: DataFrame, brokers: DataFrame) -> DataFrame:
    """Add ``app_instance``, the server of each row's broker, or null if it is not listed."""
    return df.join(brokers, "broker", "left")


def marked_username(is_marked: Column) -> Column:
    """Append the unmapped marker to ``username`` where ``is_marked`` is true."""
    return F.concat("username", F.when(is_marked, UNMAPPED_MARKER).otherwise("")).alias(
        "username"
    )


def flag_unmapped(entitlements: DataFrame) -> DataFrame:
    """Add ``unmapped`` to ``reviewed_entitlements``: true for unknown users with a non-retired row.

    Non-retired rows need no lookup. Only the few retired rows of unknown users need a join, so only
    those are shuffled. ``entitlements`` is scanned three times; pass a materialized table.
    """
    user_key = (F.col("broker"), F.col("username"))
    is_unknown = F.col("unknown")
    is_retired = F.col("retired")
    live_unknown_users = entitlements.filter(is_unknown & ~is_retired).select(*user_key)
    flagged_directly = entitlements.filter(~(is_unknown & is_retired)).withColumn(
        "unmapped", is_unknown
    )
    flagged_by_lookup = flag_matches(
        entitlements.filter(is_unknown & is_retired),
        "unmapped",
        live_unknown_users,
        *user_key,
    )
    return flagged_directly.unionByName(flagged_by_lookup)


def build_report_rows(
    entitlements: DataFrame, brokers: DataFrame, config: ReviewConfig
) -> DataFrame:
    """Build the twelve report columns from ``reviewed_entitlements``. ``app`` is empty if retired."""
    return with_server(flag_unmapped(entitlements), brokers).select(
        F.when(F.col("retired"), "").otherwise(config.application).alias("app"),
        "app_instance",
        "broker",
        "product",
        "project",
        "state_name",
        "contact",
        marked_username(F.col("unmapped")),
        "is_external",
        "realname",
        "access",
        "group_names",
    )


def unmapped_users(estate: Estate) -> DataFrame:
    """Return users the report marks as unmapped, with their live and retired entitlement counts."""
    unknown_accounts = build_reviewed_entitlements(
        estate.accounts, estate.directory_accounts
    ).filter("unknown")
    return (
        aggregate_entitlements(
            get_normalized_member_rights(
                estate, build_reviewed_projects(estate), unknown_accounts
            ),
            ["retired"],
        )
        .groupBy("broker", "username")
        .agg(
            F.count_if(~F.col("retired")).alias("live_rows"),
            F.count_if("retired").alias("retired_rows"),
            F.max(is_flag_set("is_external")).alias("any_external"),
        )
        .filter("live_rows > 0")
    )


def retire_projects(projects: DataFrame, retirements: DataFrame) -> DataFrame:
    """Return the updated projects table, with newly deactivated rows flagged as ``retired``.

    Projects are matched by name: each ``broker`` and ``project_key`` in ``retirements``
    deactivates every active project with that name on that broker.
    """
    retirement_keys = retirements.select("broker", "project_key")
    flagged = flag_matches(
        projects, "retired", retirement_keys, F.col("broker"), normalize_name("project")
    )
    should_deactivate = F.col("retired") & is_flag_set("is_active")
    return flagged.select(
        *PROJECT_KEY,
        "project",
        F.when(should_deactivate, "N").otherwise(F.col("is_active")).alias("is_active"),
        should_deactivate.alias("retired"),
    )
