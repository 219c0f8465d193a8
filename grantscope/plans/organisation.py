"""Jobs based on the management hierarchy in the employees table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import hierarchy
from grantscope.operators.entitlements import build_entitlement_rules
from grantscope.operators.summaries import compute_access_totals
from grantscope.sources.estate import Estate


def resolve_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's manager from a distinguished name to an employee account."""
    return hierarchy.resolve_managers(Estate.load(spark, data_dir).employees)


def manager_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each reporting line to its root and flag cycles."""
    return hierarchy.manager_chains(Estate.load(spark, data_dir).employees)


def manager_access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the access of each manager's direct and indirect reports for sign-off."""
    estate = Estate.load(spark, data_dir)
    access_totals_df = compute_access_totals(
        build_entitlement_rules(estate), "username"
    ).select(F.col("username").alias("account"), "entitlements", "privileged")
    return hierarchy.roll_up_by_manager(
        hierarchy.build_reporting_lines(estate.employees), access_totals_df
    )
