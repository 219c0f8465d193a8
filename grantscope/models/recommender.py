"""Recommend the groups an account is likely to need next, using item-based nearest neighbours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import matches_any_name
from grantscope.operators.members import filter_enabled_accounts
from grantscope.operators.skew import (
    top_n_per_group,
    flag_matches,
    find_hot_keys,
    numbered,
    salted_join,
    enable_skew_join,
    with_running_total,
)
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import ACCOUNT_KEY, GROUP_KEY
from grantscope.workspace import materialize

# Accounts in more groups than this are salted to spread the self-join across tasks.
GROUPS_PER_SALT_BUCKET = 256
# Smoothing pseudocount added to each group's size, so that tiny groups carry little weight.
_PRIOR_MEMBERS = 2

_MEMBERSHIP_KEY = [*ACCOUNT_KEY, "group_id"]
# Decimal sums, unlike floating-point sums, do not depend on row order.
_WEIGHT_TYPE = "decimal(24, 12)"


def split_memberships(estate: Estate, cutoff: datetime) -> DataFrame:
    """Return enabled accounts' non-public memberships, flagging those ``known`` by ``cutoff``."""
    non_public_groups_df = estate.user_groups.filter(
        ~matches_any_name("group_name", estate.config.public_group)
    )
    is_known = F.col("added_at").isNull() | (F.col("added_at") < cutoff)
    return (
        estate.memberships.join(non_public_groups_df, GROUP_KEY, "left_semi")
        .groupBy(*_MEMBERSHIP_KEY)
        .agg(F.max(is_known).alias("known"))
        .join(filter_enabled_accounts(estate.accounts), ACCOUNT_KEY, "left_semi")
    )


def _count_by_keys(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    return enable_skew_join(df.groupBy(*keys).agg(F.count("*").alias(count_col)))


def compute_group_neighbours(memberships: DataFrame) -> DataFrame:
    """Return each pair of groups that share a member, with its ``affinity`` and rank (``place``).

    Affinity is the probability of a random walk reaching the neighbour via a random member and one
    of that member's other groups. Accounts in many groups are salted across several tasks.
    """
    with_counts_df = materialize(
        memberships.select(*_MEMBERSHIP_KEY).join(
            _count_by_keys(memberships, ACCOUNT_KEY, "groups"), ACCOUNT_KEY
        )
    )
    neighbours_df = with_counts_df.select(
        *ACCOUNT_KEY, F.col("group_id").alias("neighbour_id")
    )
    affinity = F.col("weight").cast("double") / (F.col("members") + _PRIOR_MEMBERS)
    affinities_df = materialize(
        salted_join(
            with_counts_df,
            neighbours_df,
            find_hot_keys(with_counts_df, ACCOUNT_KEY, GROUPS_PER_SALT_BUCKET),
            "group_id",
        )
        .filter(F.col("group_id") != F.col("neighbour_id"))
        .groupBy(*GROUP_KEY, "neighbour_id")
        .agg(F.sum((1 / (F.col("groups") - 1)).cast(_WEIGHT_TYPE)).alias("weight"))
        .join(_count_by_keys(memberships, GROUP_KEY, "members"), GROUP_KEY)
        .select(*GROUP_KEY, "neighbour_id", affinity.alias("affinity"))
    )
    affinity_order = [F.desc("affinity"), "neighbour_id"]
    return with_running_total(
        affinities_df, "place", F.lit(1), affinity_order, GROUP_KEY
    )


def _select_top_new_groups(
    scored_df: DataFrame, memberships: DataFrame, top_n: int
) -> DataFrame:
    new_groups_df = scored_df.join(memberships, _MEMBERSHIP_KEY, "left_anti")
    return top_n_per_group(
        new_groups_df, ACCOUNT_KEY, [F.desc("score"), "group_id"], top_n
    ).select(
        *ACCOUNT_KEY,
        F.col("rank").alias("pick_order"),
        "group_id",
        F.col("score").cast("double"),
    )


def recommend(
    memberships: DataFrame, neighbours: DataFrame, fallback: DataFrame, top_n: int = 3
) -> DataFrame:
    """Recommend new groups per account, ranked by maximum affinity to its current groups.

    An account in k groups needs only the first k - 1 + ``top_n`` neighbours of each: at least
    ``top_n`` of those are new to it and outrank all later ones. If there are too few candidates,
    ``fallback`` recommendations fill the remaining positions with negative scores.
    """
    ranks = F.explode(F.sequence(F.lit(1), F.col("groups") - 1 + top_n)).alias("place")
    candidates_df = (
        memberships.join(
            _count_by_keys(memberships, ACCOUNT_KEY, "groups"), ACCOUNT_KEY
        )
        .select(*_MEMBERSHIP_KEY, ranks)
        .join(neighbours, [*GROUP_KEY, "place"])
        .select(*ACCOUNT_KEY, "neighbour_id", "affinity")
    )
    scored_df = (
        candidates_df.toDF(*_MEMBERSHIP_KEY, "affinity")
        .unionByName(fallback, allowMissingColumns=True)
        .groupBy(*_MEMBERSHIP_KEY)
        .agg(F.coalesce(F.max("affinity"), -F.min("pick_order")).alias("score"))
    )
    return _select_top_new_groups(scored_df, memberships, top_n)


def recommend_largest(memberships: DataFrame, top_n: int = 3) -> DataFrame:
    """Recommend the broker's largest groups that an account is not in, as a popularity baseline.

    For an account in k groups these are among the k + ``top_n`` largest, so only those are joined.
    """
    # Rank equal-sized groups in blocks of 65,536 ids to bound the size of each sort.
    sort_bucket = F.struct(
        (-F.col("score")).alias("size"), F.shiftright("group_id", 16).alias("block")
    )
    ranked_groups_df = numbered(
        _count_by_keys(memberships, GROUP_KEY, "score"),
        ["broker"],
        sort_bucket,
        ["group_id"],
    )
    ranks = F.explode(F.sequence(F.lit(1), F.col("groups") + top_n))
    candidate_ranks_df = _count_by_keys(memberships, ACCOUNT_KEY, "groups").withColumn(
        "place", ranks
    )
    scored_df = candidate_ranks_df.join(ranked_groups_df, ["broker", "place"])
    return _select_top_new_groups(scored_df, memberships, top_n)


def count_hits(
    held_out: DataFrame, recommendations_by_method: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row with the ``held_out`` pair count and how many each method recommended."""
    for name, recommendations_df in recommendations_by_method.items():
        held_out = flag_matches(
            held_out,
            name,
            recommendations_df.select(*_MEMBERSHIP_KEY),
            *map(F.col, _MEMBERSHIP_KEY),
        )
    hit_counts = (
        F.count_if(name).alias(f"{name}_hits") for name in recommendations_by_method
    )
    return held_out.agg(F.count("*").alias("held_out"), *hit_counts)
