"""Intermediate steps of the larger jobs, runnable individually to preview or explain a result.

None of these steps writes output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.functions import labels, text
from grantscope.functions import rules as R
from grantscope.operators import (
    accounts,
    campaign,
    entitlements,
    feed,
    findings,
    grants,
    hierarchy,
    members,
    report,
)
from grantscope.operators.contact_rules import parse_registry_rules
from grantscope.sources import exports
from grantscope.sources.estate import Estate, table_path
from grantscope.sources.formats import PARQUET
from grantscope.sources.schemas import GROUP_KEY, PROCESS_KEY, PROJECT_KEY, STATE_KEY

_FEED_ROW_KEY = ["broker", "project", "username"]


def scan_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts in the company directory."""
    Estate.load(spark, data_dir).require("directory_accounts")
    return exports.scan_directory(
        spark, table_path(data_dir, "directory_accounts"), PARQUET
    )


def enabled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that can log in."""
    return members.filter_enabled_accounts(Estate.load(spark, data_dir).accounts)


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enabled external accounts that are missing from the directory."""
    estate = Estate.load(spark, data_dir)
    orphans_df = accounts.find_orphan_accounts(
        estate.accounts, estate.directory_accounts, estate.config
    )
    return orphans_df.select(*accounts.ACCOUNT_IDENTITY_COLUMNS)


def _reconcile_accounts(estate: Estate) -> DataFrame:
    return accounts.disable_orphans(
        estate.accounts, estate.directory_accounts, estate.config
    )


def disable_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the accounts table after reconciliation."""
    return accounts.apply_account_actions(
        _reconcile_accounts(Estate.load(spark, data_dir)), purge=False
    )


def purge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts a purge would remove, including those it would disable first."""
    purgeable_df = _reconcile_accounts(Estate.load(spark, data_dir)).filter(
        accounts.is_purgeable()
    )
    return purgeable_df.select(*accounts.ACCOUNT_IDENTITY_COLUMNS)


def purge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the accounts table after a purge."""
    return accounts.apply_account_actions(
        _reconcile_accounts(Estate.load(spark, data_dir)), purge=True
    )


def active_projects(
    spark: SparkSession, data_dir: str, pattern: str = "%"
) -> DataFrame:
    """Return the active projects whose name matches ``pattern``."""
    return grants.active_projects(Estate.load(spark, data_dir).projects, pattern)


def project_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifecycle states of active projects."""
    estate = Estate.load(spark, data_dir)
    projects_df = grants.active_projects(estate.projects)
    return grants.join_project_states(
        projects_df, estate.lifecycle_states, by_state=True
    )


def global_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups that can access each project through broker-wide rights."""
    group_rights_df = grants.compute_group_rights(
        Estate.load(spark, data_dir), rules=R.SYSTEM_RULES
    )
    return group_rights_df.select(
        *PROJECT_KEY, "group_id", "group_name", R.sorted_rights().alias("rights")
    )


def process_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual processes in active projects that grant each account a right."""
    estate = Estate.load(spark, data_dir)
    process_rights_df = (
        grants.process_rights(estate, R.GATED_RULES)
        .join(project_states(spark, data_dir), STATE_KEY, "left_semi")
        .join(estate.user_groups, GROUP_KEY, "left_semi")
        .distinct()
    )
    return (
        grants.compute_member_rights(estate, process_rights_df)
        .select(*PROCESS_KEY, "user_id")
        .distinct()
    )


def normalize_grants(
    spark: SparkSession, data_dir: str, by_state: bool = False
) -> DataFrame:
    """Return the distinct grants per user and group, with names normalized as in the report."""
    return entitlements.get_distinct_grants(Estate.load(spark, data_dir), by_state)


def merge_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each entitlement's groups both by full name and, as in legacy reports, by substring."""
    legacy_groups_col = text.merge_tokens_by_substring("groups").alias("legacy_groups")
    entitlements_df = entitlements.build_all_entitlements(Estate.load(spark, data_dir))
    return entitlements_df.select(*_FEED_ROW_KEY, "group_names", legacy_groups_col)


def mark_retired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entitlements, flagging those that end because their project is retired."""
    estate = Estate.load(spark, data_dir)
    entitlements_df = report.reviewed_entitlements(
        estate, report.build_reviewed_projects(estate)
    )
    return entitlements_df.select(*_FEED_ROW_KEY, "retired")


def publishable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entitlements to review, excluding retired and exempt ones."""
    published_df = feed.published_entitlements(Estate.load(spark, data_dir))
    return published_df.select(*_FEED_ROW_KEY, "product", "contact", "access")


def pack_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entitlement's groups and attribute string, which omits the groups if too long."""
    estate = Estate.load(spark, data_dir)
    attributes_col = feed.user_attributes(estate.config.max_attribute_length).alias(
        "user_attributes"
    )
    return entitlements.build_all_entitlements(estate).select(
        *_FEED_ROW_KEY, "group_names", attributes_col
    )


def approver_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses that receive each project's review."""
    estate = Estate.load(spark, data_dir)
    emails_col = feed.approver_emails(estate.config).alias("contact_email")
    return feed.publishable(report.build_reviewed_projects(estate)).select(
        *PROJECT_KEY, "contact", emails_col
    )


def campaign_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feed rows that are in scope for a campaign."""
    estate = Estate.load(spark, data_dir)
    return campaign.campaign_scope(estate.stored_feed, estate.config)


def distinct_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a campaign's feed rows into review items, ignoring rights and groups."""
    return campaign.get_review_items(campaign_scope(spark, data_dir))


def entitlement_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the short and full display labels for each project in a campaign."""
    short_label_col = labels.short_entitlement_label()
    full_label_col = labels.full_entitlement_label()
    scoped_df = campaign_scope(spark, data_dir)
    return scoped_df.select(
        short_label_col.alias("short_label"), full_label_col.alias("full_label")
    ).distinct()


def primary_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary reviewer for each contact list in a campaign."""
    contacts_df = campaign_scope(spark, data_dir).select("contact_email").distinct()
    return contacts_df.withColumn("reviewer", labels.primary_reviewer())


def classify_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each username in a campaign as internal, personal or generic."""
    usernames_df = campaign_scope(spark, data_dir).select("username").distinct()
    return usernames_df.withColumn("user_label", labels.account_label())


def enrich_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each username in a campaign to its matching employee records."""
    usernames_df = campaign_scope(spark, data_dir).select("username").distinct()
    return campaign.with_employees(usernames_df, Estate.load(spark, data_dir).employees)


def display_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person ID and display name for each username in a campaign."""
    return enrich_employees(spark, data_dir).select(
        "username",
        labels.person_id().alias("person_id"),
        labels.display_name().alias("user_name"),
    )


def employee_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's organisation and status, with campaign defaults applied."""
    estate = Estate.load(spark, data_dir)
    employees_df = campaign.with_employee_defaults(estate.employees, estate.config)
    return employees_df.select(
        "account", "organization", "organization_type", "manager_name", "status"
    )


def manager_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the manager's username from each employee's manager distinguished name."""
    employees_df = Estate.load(spark, data_dir).employees
    return employees_df.select(
        "account", "manager_dn", hierarchy.manager_name().alias("manager_name")
    )


def products_without_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for products that have no approver."""
    estate = Estate.load(spark, data_dir)
    rules_df = parse_registry_rules(estate.contact_lines, estate.config)
    return findings.products_without_contact(
        rules_df, findings.get_reported_projects(estate)
    )


def brokers_without_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for brokers that no rule covers."""
    reported_projects_df = findings.get_reported_projects(Estate.load(spark, data_dir))
    return findings.brokers_without_contact(reported_projects_df)


def retired_project_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for projects that a report run would retire."""
    reported_projects_df = findings.get_reported_projects(Estate.load(spark, data_dir))
    return findings.build_retired_project_findings(reported_projects_df)
