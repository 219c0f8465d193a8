"""Exact access counts per user, leaver, reviewer and right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions import rules as R
from grantscope.functions.labels import UNKNOWN
from grantscope.functions.text import (
    substring_before,
    normalize_name,
    is_unmapped,
    null_to_empty,
)
from grantscope.operators.accounts import find_accounts_to_disable
from grantscope.operators.entitlements import merge_rules, get_normalized_member_rights
from grantscope.operators.feed import approver_emails
from grantscope.operators.hierarchy import deduplicate_employees
from grantscope.operators.report import marked_username
from grantscope.sources.estate import Estate
from grantscope.workspace import materialize


def compute_access_totals(entitlements: DataFrame, *keys: str) -> DataFrame:
    """Count total, privileged and writable entitlements per key, and OR their ``rules`` masks."""
    return entitlements.groupBy(*keys).agg(
        F.count("*").alias("entitlements"),
        F.count_if(R.is_privileged()).alias("privileged"),
        F.count_if(R.holds("UPDATE")).alias("writable"),
        F.bit_or("rules").alias("rules"),
    )


def build_user_profiles(entitlements: DataFrame, employees: DataFrame) -> DataFrame:
    """Summarize each user's access across all brokers."""
    return (
        compute_access_totals(entitlements, "username", "broker")
        .groupBy("username")
        .agg(
            F.count("*").alias("broker_count"),
            F.sum("entitlements").alias("entitlements"),
            F.sum("privileged").alias("privileged"),
            F.bit_or("rules").alias("rules"),
        )
        .join(
            deduplicate_employees(employees),
            F.col("username") == F.col("account"),
            "left",
        )
        .select(
            "username",
            "department",
            "broker_count",
            "entitlements",
            "privileged",
            R.sorted_rights().alias("rights"),
        )
    )


def leaver_exposure(estate: Estate) -> DataFrame:
    """Summarize the remaining access of each account that reconciliation would disable."""
    user_keys = ["broker", "username"]
    to_disable = find_accounts_to_disable(
        estate.accounts, estate.directory_accounts, estate.config
    )
    leavers = materialize(
        to_disable.select(
            "broker", normalize_name("username").alias("username")
        ).distinct()
    )
    accounts = estate.accounts.withColumn("username", normalize_name("username"))
    entitlements = merge_rules(
        get_normalized_member_rights(
            estate, accounts=accounts.join(leavers, user_keys, "left_semi")
        )
    )
    return (
        leavers.join(compute_access_totals(entitlements, *user_keys), user_keys, "left")
        .fillna(0)
        .withColumn("rights", R.sorted_rights())
        .drop("rules")
    )


def reviewer_workload(entitlements: DataFrame, config: ReviewConfig) -> DataFrame:
    """Aggregate the output of ``published_entitlements`` into workload counts per reviewer."""
    emails = approver_emails(config)
    reviewer = F.when(emails == "", UNKNOWN).otherwise(
        F.lower(substring_before(emails, "@"))
    )
    return (
        entitlements.withColumns(
            {"reviewer": reviewer, "username": marked_username(F.col("unknown"))}
        )
        .groupBy("reviewer")
        .agg(
            F.count("*").alias("entitlements"),
            F.count_distinct("broker", "project_key").alias("project_count"),
            F.count_distinct("username").alias("user_count"),
            F.count_if(R.is_privileged()).alias("privileged"),
            F.count_if(is_unmapped("username")).alias("unmapped"),
        )
    )


def access_rollup(entitlements: DataFrame) -> DataFrame:
    """Count entitlements, users and projects per right at product, broker and overall grain.

    ``entitlements`` must include ``product``. It is read once and pre-aggregated to one row per
    user and one per project, with a count column for each right. Only these rows are rolled up to
    the coarser grains. Rights are unpivoted last, when the table is smallest.
    """
    grain_cols = ["broker", "product"]
    entity_cols = ["username", "project_key", "project_broker"]
    entity_counts = (
        entitlements.withColumn("project_broker", F.col("broker"))
        .groupingSets(
            [[*grain_cols, "username"], [*grain_cols, *entity_cols[1:]]],
            *grain_cols,
            *entity_cols,
        )
        .agg(*(F.count_if(R.holds(right)).alias(right) for right in R.RIGHTS))
    )
    grain_counts = entity_counts.groupingSets(
        [[*grain_cols[:depth], *entity_cols] for depth in (2, 1, 0)],
        *grain_cols,
        *entity_cols,
    ).agg(*(F.sum(right).alias(right) for right in R.RIGHTS))

    def build_metrics(right: str) -> Column:
        has_right = F.col(right) > 0
        is_user = F.col("username").isNotNull()
        return F.struct(
            F.lit(right).alias("access_right"),
            F.sum(F.when(is_user, F.col(right))).alias("entitlements"),
            F.count_if(has_right & is_user).alias("user_count"),
            F.count_if(has_right & ~is_user).alias("project_count"),
        )

    grain = (
        F.when(F.col("broker").isNull(), "all")
        .when(F.col("product").isNull(), "broker")
        .otherwise("product")
    )
    return (
        grain_counts.groupBy(*grain_cols)
        .agg(F.array(*map(build_metrics, R.RIGHTS)).alias("figures"))
        .select(
            grain.alias("grain"),
            *(null_to_empty(name).alias(name) for name in grain_cols),
            F.inline("figures"),
        )
        .filter("entitlements > 0")
    )
