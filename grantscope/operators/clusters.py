"""Cluster accounts that are connected through shared team groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.components import connected_components
from grantscope.operators.members import filter_enabled_accounts, get_team_members
from grantscope.operators.skew import enable_skew_join
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import ACCOUNT_KEY
from grantscope.workspace import materialize


def cluster_accounts(estate: Estate) -> DataFrame:
    """Return each enabled account with its cluster's id (the lowest user id in it) and size.

    Connected components runs on groups, which are fewer than accounts: each account links its
    groups to its lowest group id. This needs one edge per membership, not one per pair of members.
    """
    memberships = materialize(
        get_team_members(estate).select(*ACCOUNT_KEY, F.col("group_id").alias("high"))
    )
    min_groups = memberships.groupBy(*ACCOUNT_KEY).agg(F.min("high").alias("low"))
    edges = memberships.join(enable_skew_join(min_groups), ACCOUNT_KEY).filter(
        F.col("high") != F.col("low")
    )
    roots = connected_components(
        materialize(edges.select("broker", "high", "low").distinct())
    )
    account_roots = materialize(
        min_groups.join(
            roots.toDF("broker", "low", "root"), ["broker", "low"], "left"
        ).select(*ACCOUNT_KEY, F.coalesce("root", "low").alias("root"))
    )
    clusters = account_roots.groupBy("broker", "root").agg(
        F.min("user_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        filter_enabled_accounts(estate.accounts)
        .join(
            account_roots.join(enable_skew_join(clusters), ["broker", "root"]),
            ACCOUNT_KEY,
            "left",
        )
        .select(
            *ACCOUNT_KEY,
            F.coalesce("cluster_id", "user_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
