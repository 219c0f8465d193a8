"""Jobs for the entitlement report, project retirement and compliance findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.operators import findings, report
from grantscope.operators.contact_rules import parse_registry_rules
from grantscope.plans.outputs import report_metrics, write_listing
from grantscope.sources.estate import Estate
from grantscope.sources.exports import scan_confirmations
from grantscope.sources.formats import JSON, TSV
from grantscope.sources.versioned import save
from grantscope.workspace import materialize, materialize_and_count, resolve_output_dir


def write_report(
    estate: Estate,
    entitlements_df: DataFrame,
    folder: str,
    per_family: bool = False,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``report`` and ``report_counts`` from the output of ``reviewed_entitlements``."""
    report_df = report.build_report_rows(entitlements_df, estate.brokers, estate.config)
    file_format = TSV.compressed(estate.config.text_compression)
    write_listing(
        report_df,
        f"{folder}/report",
        per_family=per_family,
        mode=mode,
        file_format=file_format,
    )
    counts_df = entitlements_df.groupBy("broker").agg(
        F.count("*").alias("entitlements_read")
    )
    report_metrics(counts_df, f"{folder}/report_counts")
    return report_df


def write_retirements(
    estate: Estate, reported_projects_df: DataFrame, folder: str
) -> DataFrame:
    """Write the updated ``projects`` table and ``retired_projects``."""
    projects_df = materialize(
        report.retire_projects(estate.projects, reported_projects_df.filter("retired"))
    )
    save(projects_df.drop("retired"), f"{folder}/projects")
    save(
        projects_df.filter("retired").drop("is_active", "retired"),
        f"{folder}/retired_projects",
    )
    return projects_df


def write_notice(notice_df: DataFrame, folder: str) -> DataFrame:
    """Write a single- or multi-part notice to ``outbox``, unless it is empty."""
    notice_df, row_count = materialize_and_count(notice_df)
    if row_count:
        save(notice_df, f"{folder}/outbox", JSON)
    return notice_df


def entitlement_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_family: bool = False,
    mode: str = "overwrite",
    confirmed: str | None = None,
    by_state: bool = False,
) -> DataFrame:
    """Report each project's entitlements and approvers, flagging retirements and departed users.

    Writes the tab-separated ``report``, and the number of rows read per broker to ``report_counts``.

    Args:
        spark: The Spark session.
        data_dir: The directory containing the input tables.
        output_dir: The output directory. Defaults to a new one in the shared checkpoint directory.
        per_family: Whether to partition the output by broker family.
        mode: ``overwrite`` an existing report in the output directory, or ``append`` to it.
        confirmed: Path to the list of completed deactivations. By default all count as completed.
        by_state: Whether to report each lifecycle state separately.
    """
    estate = Estate.load(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "entitlement_report")
    projects_df = report.build_reviewed_projects(
        estate, scan_confirmations(spark, confirmed)
    )
    entitlements_df = report.reviewed_entitlements(estate, projects_df, by_state)
    entitlements_df = materialize(
        entitlements_df.drop("project_key", "state_key", "rules", "status")
    )
    return write_report(estate, entitlements_df, folder, per_family, mode)


def entitlement_report_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_family: bool = False,
    mode: str = "overwrite",
) -> DataFrame:
    """Report entitlements per lifecycle state to show who has production access."""
    return entitlement_report(
        spark, data_dir, output_dir, per_family, mode, by_state=True
    )


def unmapped_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who have active access but are missing from the company directory."""
    return report.unmapped_users(Estate.load(spark, data_dir))


def retire_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deactivate end-of-life projects that at least one user can still access.

    Writes the updated ``projects`` table and ``retired_projects``.
    """
    estate = Estate.load(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "retire_projects")
    return write_retirements(estate, findings.get_reported_projects(estate), folder)


def compliance_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products without a contact, brokers without any rule, and retired projects."""
    estate = Estate.load(spark, data_dir)
    rules_df = parse_registry_rules(estate.contact_lines, estate.config)
    return findings.build_all_findings(
        rules_df, materialize(findings.get_reported_projects(estate))
    )


def findings_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize a run's findings in a single notice for administrators.

    Writes the notice to ``outbox`` as JSON; nothing is sent.
    """
    notice_df = findings.digest(
        compliance_findings(spark, data_dir), ReviewConfig.from_session(spark)
    )
    return write_notice(
        notice_df, resolve_output_dir(spark, output_dir, "findings_digest")
    )
