"""Find duplicate and near-duplicate groups without collecting a member list into a single row."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.sets import set_fingerprint
from grantscope.operators.members import find_skewed_groups
from grantscope.operators.skew import (
    find_hot_keys,
    take_quota_per_group,
    salted_join,
    enable_skew_join,
)
from grantscope.sources.schemas import ACCOUNT_KEY, GROUP_KEY
from grantscope.workspace import materialize

# Self-join keys with more rows than this are salted.
_ROWS_PER_SALT_BUCKET = 200
# Number of hash bands used to break ties between members with the same frequency.
_TIE_BANDS = 256


def group_by_member_set(members: DataFrame) -> DataFrame:
    """Return each group's ``member_count``, and its member set's ``keeper_id`` and ``twin_count``."""
    member_set_key = ["broker", "member_count", "fingerprint"]
    groups = materialize(
        members.groupBy(*GROUP_KEY).agg(
            F.count("*").alias("member_count"),
            set_fingerprint("user_id").alias("fingerprint"),
        )
    )
    member_sets = groups.groupBy(*member_set_key).agg(
        F.min("group_id").alias("keeper_id"), F.count("*").alias("twin_count")
    )
    return groups.join(enable_skew_join(member_sets), member_set_key).drop(
        "fingerprint"
    )


def duplicate_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Find groups with exactly the same members as another group of the same broker."""
    return (
        group_by_member_set(members)
        .filter("twin_count > 1")
        .join(groups, GROUP_KEY)
        .select(*GROUP_KEY, "group_name", "member_count", "keeper_id", "twin_count")
    )


def _meets_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator


def _find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the group pairs that could reach ``threshold``, with ``size`` and ``other_size``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With members ordered by ascending
    frequency, the prefixes of two similar groups must overlap. An account that is in many groups
    sorts last in all of them, and so generates no candidate pairs.
    """
    frequencies = members.groupBy(*ACCOUNT_KEY).agg(F.count("*").alias("group_count"))
    max_distance = 1 - threshold
    prefixes = materialize(
        take_quota_per_group(
            materialize(members.join(enable_skew_join(frequencies), ACCOUNT_KEY)),
            GROUP_KEY,
            band=F.col("group_count") * _TIE_BANDS
            + F.pmod(F.hash("user_id"), _TIE_BANDS),
            order=["user_id"],
            quota=lambda size: F.floor(
                size * max_distance.numerator / max_distance.denominator
            )
            + 1,
        ).select(*ACCOUNT_KEY, "group_id", F.col("group_size").alias("size"))
    )
    other_prefixes = prefixes.toDF(*ACCOUNT_KEY, "other_id", "other_size")
    return (
        salted_join(
            prefixes,
            other_prefixes,
            find_hot_keys(prefixes, ACCOUNT_KEY, _ROWS_PER_SALT_BUCKET),
            "group_id",
        )
        .filter(F.col("group_id") < F.col("other_id"))
        .filter(
            _meets_ratio(
                F.least("size", "other_size"),
                F.greatest("size", "other_size"),
                threshold,
            )
        )
        .drop("user_id")
        .distinct()
    )


def _find_similar_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct member sets with a Jaccard similarity of at least ``threshold``."""
    candidates = _find_candidate_pairs(members, threshold)
    other_members = members.withColumnRenamed("group_id", "other_id")
    intersection_size = F.col("shared_members")
    union_size = F.col("size") + F.col("other_size") - intersection_size
    return (
        salted_join(members, candidates, find_skewed_groups(members), "user_id")
        .join(other_members, [*ACCOUNT_KEY, "other_id"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_members"))
        .filter(_meets_ratio(intersection_size, union_size, threshold))
        .select(
            *GROUP_KEY, "other_id", intersection_size, intersection_size / union_size
        )
    )


def similar_groups(
    members: DataFrame, threshold: Fraction = Fraction(4, 5), min_members: int = 3
) -> DataFrame:
    """Find all group pairs within a broker with a Jaccard similarity of at least ``threshold``.

    The result is exact. Duplicate groups are searched once, through their canonical group
    (``keeper_id``), and are expanded only in the final result.
    """
    members = materialize(members.select(*GROUP_KEY, "user_id"))
    eligible_groups = materialize(
        group_by_member_set(members).filter(F.col("member_count") >= min_members)
    )
    canonical_groups = eligible_groups.filter(F.col("group_id") == F.col("keeper_id"))
    self_pairs = canonical_groups.filter("twin_count > 1").select(
        *GROUP_KEY, "keeper_id", "member_count", F.lit(1.0)
    )
    similar_sets = (
        _find_similar_pairs(
            materialize(members.join(canonical_groups, GROUP_KEY, "left_semi")),
            threshold,
        )
        .union(self_pairs)
        .toDF("broker", "one_set", "other_set", "shared_members", "similarity")
    )

    def expand_to_groups(pairs: DataFrame, side: str) -> DataFrame:
        groups_by_set = eligible_groups.select("broker", "keeper_id", "group_id").toDF(
            "broker", f"{side}_set", side
        )
        hot_keys = find_hot_keys(
            groups_by_set, ["broker", f"{side}_set"], _ROWS_PER_SALT_BUCKET
        )
        return salted_join(groups_by_set, pairs, hot_keys, side)

    return (
        expand_to_groups(expand_to_groups(similar_sets, "one"), "other")
        .filter(
            (F.col("one_set") != F.col("other_set")) | (F.col("one") < F.col("other"))
        )
        .select(
            "broker",
            F.least("one", "other").alias("group_id"),
            F.greatest("one", "other").alias("other_group_id"),
            "shared_members",
            "similarity",
        )
    )
