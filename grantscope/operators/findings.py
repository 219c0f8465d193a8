"""Findings from a report run, and the digest that reports them to administrators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions.text import broker_family, escape_html
from grantscope.operators.contact_rules import UNASSIGNED
from grantscope.operators.entitlements import get_projects_with_entitlements
from grantscope.operators.ownership import assign_from_registry
from grantscope.operators.report import mark_retired
from grantscope.operators.skew import select_distinct_keys, with_running_total
from grantscope.sources.estate import Estate

PRODUCT_WITHOUT_CONTACT = "product_without_contact"
BROKER_WITHOUT_CONTACT = "broker_without_contact"
PROJECT_RETIRED = "project_retired"

FINDING_KEY = ["kind", "broker_family", "product", "project"]
REPORTED_PROJECT_COLUMNS = ["broker", "project_key", "product", "status", "retired"]

_GREETING = "<p>Hello,</p>\n<p>The latest access review needs your attention on these points:</p>"
_CLOSING = "<p>Thank you,<br>the access review team</p>"
_KIND_BY_COUNT_COLUMN = {
    "products_without_contact": PRODUCT_WITHOUT_CONTACT,
    "brokers_without_contact": BROKER_WITHOUT_CONTACT,
    "projects_retired": PROJECT_RETIRED,
}
_COUNT_COLUMNS = ["finding_count", *_KIND_BY_COUNT_COLUMN]
_FINDINGS_PER_PART = 5_000


def get_reported_projects(
    estate: Estate, confirmed: DataFrame | None = None
) -> DataFrame:
    """Return projects that have report rows, with their assignments, without building the report."""
    projects = get_projects_with_entitlements(estate).withColumn(
        "project", F.col("project_key")
    )
    return mark_retired(assign_from_registry(estate, projects), confirmed).select(
        *REPORTED_PROJECT_COLUMNS
    )


def _build_findings(
    df: DataFrame, kind: str, message: Column, **key_columns: Column
) -> DataFrame:
    defaults = {"product": F.lit(""), "project": F.lit("")}
    return (
        df.withColumns({"kind": F.lit(kind), **defaults, **key_columns})
        .select(*FINDING_KEY)
        .distinct()
        .withColumn("message", message)
    )


def products_without_contact(
    rules: DataFrame, reported_projects: DataFrame
) -> DataFrame:
    """Find products with no approver, within the broker families that have report rows."""
    families = select_distinct_keys(
        reported_projects, broker_family("broker").alias("broker_family")
    )
    return _build_findings(
        rules.filter("uses_fallback").join(families, "broker_family", "left_semi"),
        PRODUCT_WITHOUT_CONTACT,
        F.format_string(
            "The product %s names no approver, so the fallback reviews it.", "product"
        ),
        product=F.col("product"),
    )


def brokers_without_contact(reported_projects: DataFrame) -> DataFrame:
    """Find brokers that have report rows, none of which matches a contact rule."""
    all_unassigned = F.bool_and(F.col("status") == UNASSIGNED).alias("unclaimed")
    return _build_findings(
        reported_projects.groupBy("broker").agg(all_unassigned).filter("unclaimed"),
        BROKER_WITHOUT_CONTACT,
        F.format_string(
            "No contact rule covers any project of the broker %s.", "broker_family"
        ),
        broker_family=broker_family("broker"),
    )


def build_retired_project_findings(reported_projects: DataFrame) -> DataFrame:
    """Build findings for the projects that the run deactivates."""
    return _build_findings(
        reported_projects.filter("retired"),
        PROJECT_RETIRED,
        F.format_string(
            "The project %s of the broker %s has reached its end of life and was retired.",
            "project",
            "broker_family",
        ),
        broker_family=broker_family("broker"),
        product=F.col("product"),
        project=F.col("project_key"),
    )


def build_all_findings(rules: DataFrame, reported_projects: DataFrame) -> DataFrame:
    """Union all three kinds of findings. Each scans ``reported_projects``, so materialize it first."""
    return (
        products_without_contact(rules, reported_projects)
        .union(brokers_without_contact(reported_projects))
        .union(build_retired_project_findings(reported_projects))
    )


def _concat_in_order(text: Column, *order_by: str) -> Column:
    """Aggregate ``text`` into a newline-separated ``items`` column, sorted by ``order_by``."""
    sorted_items = F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))
    return F.concat_ws("\n", sorted_items["text"]).alias("items")


def _render_parts(findings: DataFrame, part_size: int) -> DataFrame:
    """Return counts and HTML ``items`` per ``part_no``. Sorting and rendering are distributed."""
    list_item = F.concat(F.lit("<li>"), escape_html("message"), F.lit("</li>"))
    numbered = with_running_total(findings, "place", F.lit(1), FINDING_KEY)
    return numbered.groupBy(F.ceil(F.col("place") / part_size).alias("part_no")).agg(
        F.count("*").alias("finding_count"),
        *(
            F.count_if(F.col("kind") == kind).alias(name)
            for name, kind in _KIND_BY_COUNT_COLUMN.items()
        ),
        _concat_in_order(list_item, *FINDING_KEY),
    )


def _notice_columns(config: ReviewConfig) -> list[Column | str]:
    """Return the notification columns: subject, counts and a body built from ``items``."""
    body = F.concat_ws(
        "\n", F.lit(f"{_GREETING}\n<ul>"), "items", F.lit(f"</ul>\n{_CLOSING}")
    )
    subject = f"Notification of {config.application} Governance Problems and Changes"
    return [F.lit(subject).alias("subject"), *_COUNT_COLUMNS, body.alias("body")]


def digest(findings: DataFrame, config: ReviewConfig) -> DataFrame:
    """Return one HTML notification listing all findings, or no rows if there are none.

    Only pre-rendered parts are combined in a single task. The body is still a single value, which
    cannot exceed 2 GB; ``build_digest_parts`` has no such limit.
    """
    combined = _render_parts(findings, _FINDINGS_PER_PART).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        _concat_in_order(F.col("items"), "part_no"),
    )
    return combined.filter("finding_count > 0").select(*_notice_columns(config))


def build_digest_parts(
    findings: DataFrame, config: ReviewConfig, part_size: int = _FINDINGS_PER_PART
) -> DataFrame:
    """Split the digest into notifications of up to ``part_size`` findings, numbered by ``part_no``."""
    return _render_parts(findings, part_size).select(
        "part_no", *_notice_columns(config)
    )
