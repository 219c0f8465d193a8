"""Jobs for auditors and campaign planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import audit, integrity, sketches, summaries
from grantscope.operators.entitlements import (
    build_entitlement_rules,
    merge_rules,
    get_normalized_member_rights,
)
from grantscope.operators.feed import published_entitlements
from grantscope.operators.report import build_reviewed_projects
from grantscope.sources.estate import Estate
from grantscope.sources.versioned import save
from grantscope.workspace import resolve_output_dir


def broken_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count references to accounts, groups, projects, states or processes that no longer exist.

    Writes the violating rows, with the reason, to ``quarantine/<table>``.
    """
    estate = Estate.load(spark, data_dir)
    quarantine_dir = (
        f"{resolve_output_dir(spark, output_dir, 'broken_references')}/quarantine"
    )
    violations = {
        table: save(
            integrity.find_foreign_key_violations(estate, table),
            f"{quarantine_dir}/{table}",
        )
        for table in integrity.FOREIGN_KEYS
    }
    return integrity.count_foreign_key_violations(violations)


def reviewer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each first approver's workload for the upcoming review campaign."""
    estate = Estate.load(spark, data_dir)
    return summaries.reviewer_workload(published_entitlements(estate), estate.config)


def self_review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entitlements that would be self-reviewed, and suggest an alternate approver."""
    return audit.find_self_reviews(Estate.load(spark, data_dir))


def duty_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who can both change and approve work in the same lifecycle state."""
    return audit.duty_conflicts(Estate.load(spark, data_dir))


def execute_gate_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find process rights that a user has only because of execute access on another project."""
    return audit.find_execute_access_leaks(Estate.load(spark, data_dir))


def blocked_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approval steps with no eligible approver, now or once orphan accounts are disabled."""
    return audit.blocked_approvals(Estate.load(spark, data_dir))


def peer_outliers(
    spark: SparkSession, data_dir: str, min_department_size: int = 10
) -> DataFrame:
    """Find access that no department peer shares, such as access retained after a transfer."""
    return audit.peer_outliers(Estate.load(spark, data_dir), min_department_size)


def audit_sample(spark: SparkSession, data_dir: str, one_in: int = 20) -> DataFrame:
    """Draw a reproducible audit sample of entitlements, stratified by broker and product."""
    return audit.audit_sample(Estate.load(spark, data_dir), one_in)


def person_access_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize access across all brokers, with one row per username."""
    estate = Estate.load(spark, data_dir)
    return summaries.build_user_profiles(
        build_entitlement_rules(estate), estate.employees
    )


def access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of each right's holders per product, per broker and overall."""
    estate = Estate.load(spark, data_dir)
    grants = get_normalized_member_rights(estate, build_reviewed_projects(estate))
    return summaries.access_rollup(merge_rules(grants, ["product"]))


def approx_access_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of projects a user can access in each broker."""
    return sketches.estimate_access_quantiles(
        build_entitlement_rules(Estate.load(spark, data_dir))
    )
