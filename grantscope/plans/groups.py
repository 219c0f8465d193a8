"""Jobs that analyze groups and memberships for cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import clusters, group_needs, group_overlap
from grantscope.operators.members import get_group_members
from grantscope.sources.estate import Estate


def membership_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each membership as needed, redundant or idle based on the rights only it grants."""
    return group_needs.compute_removal_impact(Estate.load(spark, data_dir))


def minimal_group_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select a small subset of each account's groups that covers all its rights."""
    return group_needs.greedy_set_cover(
        group_needs.count_rights_by_group_set(Estate.load(spark, data_dir))
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that have identical enabled members and could be merged."""
    estate = Estate.load(spark, data_dir)
    return group_overlap.duplicate_groups(get_group_members(estate), estate.user_groups)


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of groups that share at least 80% of their members."""
    return group_overlap.similar_groups(get_group_members(Estate.load(spark, data_dir)))


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked by shared team groups, for independent review or migration."""
    return clusters.cluster_accounts(Estate.load(spark, data_dir))
