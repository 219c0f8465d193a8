"""Build the two extracts used to launch a review campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions import labels
from grantscope.sources.schemas import FEED_COLUMNS


def campaign_scope(feed: DataFrame, config: ReviewConfig) -> DataFrame:
    """Filter the feed to the configured application and the servers under review."""
    return feed.filter(
        (F.col("application") == config.application)
        & F.lower("app_instance").startswith(config.server_prefix.lower())
    )


def build_simple_campaign(feed: DataFrame, config: ReviewConfig) -> DataFrame:
    """Return distinct (entitlement, reviewer, account label) rows. ``feed`` may be a stream."""
    return (
        campaign_scope(feed, config)
        .select(
            labels.short_entitlement_label().alias("entitlement"),
            labels.primary_reviewer(config.mail_domain).alias("contact"),
            labels.account_label().alias("user_label"),
        )
        .distinct()
    )


def get_review_items(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, treating rows that differ only in rights or groups as one item."""
    items = feed.select(*FEED_COLUMNS).drop("user_attributes")
    # Range partitioning keeps a project's rows together, so their repeated strings compress well.
    return items.repartitionByRange("broker", "project", "username").distinct()


def with_employees(items: DataFrame, employees: DataFrame) -> DataFrame:
    """Left-join items to employees, repeating an item for each matching employee record.

    Unmapped logins keep their marker, so they never match. Both sides are reshuffled for this
    join, which lets AQE split the skewed partition of a service account that dominates the feed.
    """
    return items.join(employees, F.lower("username") == F.lower("account"), "left")


def with_employee_defaults(df: DataFrame, config: ReviewConfig) -> DataFrame:
    """Derive the campaign's display columns from the employee columns, filling in defaults."""
    default = F.lit(config.default_organization)
    return df.withColumns(
        {
            "organization": F.coalesce("company", default),
            "organization_type": F.coalesce("department", default),
            "manager_name": F.lit("N/A"),
            "status": F.concat(F.lit("Active ("), "status", F.lit(")")),
        }
    )


def build_full_campaign(
    feed: DataFrame, employees: DataFrame, config: ReviewConfig
) -> DataFrame:
    """Build the 14-column extract. ``manager_id`` is the first approver, who signs off."""
    # Compute the labels before the join, since they are shorter than their source strings.
    items = get_review_items(campaign_scope(feed, config)).select(
        labels.primary_reviewer().alias("res_name3"),
        labels.first_contact_login().alias("manager_id"),
        labels.full_entitlement_label().alias("res_name1"),
        "username",
    )
    return with_employee_defaults(with_employees(items, employees), config).select(
        "res_name1",
        F.lit("-").alias("res_name2"),
        "res_name3",
        labels.person_id().alias("person_id"),
        labels.display_name().alias("user_name"),
        "organization",
        "organization_type",
        "email",
        "manager_id",
        "manager_name",
        "title",
        "first_name",
        "last_name",
        "status",
    )
