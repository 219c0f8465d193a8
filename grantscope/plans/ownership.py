"""Jobs that assign project reviewers and validate the ownership rule files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import hierarchy, ownership
from grantscope.operators.contact_rules import (
    MAPPING_LAYOUT,
    REGISTRY_LAYOUT,
    parse_mapping_rules,
    parse_registry_rules,
)
from grantscope.operators.grants import active_projects
from grantscope.sources.estate import Estate
from grantscope.sources.versioned import save
from grantscope.workspace import resolve_output_dir


def load_contact_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the contact registry into ordered ownership rules.

    Writes the rules to ``rules`` and unparseable lines to ``rejected_lines``.
    """
    estate = Estate.load(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "load_contact_registry")
    save(
        REGISTRY_LAYOUT.rejected_lines(estate.contact_lines), f"{folder}/rejected_lines"
    )
    rules_df = parse_registry_rules(estate.contact_lines, estate.config)
    return save(rules_df.orderBy("rule_order"), f"{folder}/rules")


def load_contact_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the legacy owner mapping into ordered ownership rules.

    Writes the rules to ``rules`` and unparseable lines to ``rejected_lines``.
    """
    estate = Estate.load(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "load_contact_mapping")
    save(
        MAPPING_LAYOUT.rejected_lines(estate.contact_lines), f"{folder}/rejected_lines"
    )
    rules_df = parse_mapping_rules(estate.contact_lines, estate.config).drop(
        "product", "releases"
    )
    return save(rules_df.orderBy("rule_order"), f"{folder}/rules")


def contact_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's matching registry rules and whether their releases keep it active."""
    estate = Estate.load(spark, data_dir)
    rules_df = parse_registry_rules(estate.contact_lines, estate.config)
    return ownership.match_contact_rules(estate.projects.drop("is_active"), rules_df)


def assign_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each project's product and approvers from the contact registry."""
    estate = Estate.load(spark, data_dir)
    return ownership.assign_from_registry(
        estate, estate.projects.drop("is_active")
    ).drop("prefix")


def assign_owners_from_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each project's owner from the legacy mapping."""
    estate = Estate.load(spark, data_dir)
    rules_df = parse_mapping_rules(estate.contact_lines, estate.config)
    assigned_df = ownership.assign_contacts(estate.projects.drop("is_active"), rules_df)
    return assigned_df.drop("prefix", "product")


def contact_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registry rules are effective, unmatched or always shadowed by other rules."""
    estate = Estate.load(spark, data_dir)
    rules_df = parse_registry_rules(estate.contact_lines, estate.config)
    return ownership.compute_rule_usage(active_projects(estate.projects), rules_df)


def ownership_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active projects whose ownership differs between the registry and the legacy mapping."""
    estate = Estate.load(spark, data_dir)
    return ownership.find_ownership_mismatches(
        active_projects(estate.projects),
        parse_registry_rules(estate.contact_lines, estate.config),
        parse_mapping_rules(estate.contact_lines, estate.config),
    )


def departed_approvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approvers who are no longer in the directory and count the projects left unreviewed."""
    estate = Estate.load(spark, data_dir)
    return ownership.departed_approvers(
        ownership.assign_from_registry(estate, active_projects(estate.projects)),
        ownership.get_available_reviewers(estate.directory_accounts, estate.config),
    )


def reviewer_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate departed approvers' reviews to the nearest available manager."""
    estate = Estate.load(spark, data_dir)
    return hierarchy.escalate_reviews(
        ownership.assign_from_registry(estate, active_projects(estate.projects)),
        ownership.get_available_reviewers(estate.directory_accounts, estate.config),
        estate.employees,
        estate.config,
    )
