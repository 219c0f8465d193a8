"""Fuzzy name matching of orphan accounts to employees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import (
    substring_after,
    substring_before,
    normalize_name,
    trimmed,
)
from grantscope.operators.hierarchy import normalize_employees
from grantscope.operators.skew import select_distinct_keys, enable_skew_join
from grantscope.sources.schemas import ACCOUNT_KEY
from grantscope.workspace import materialize


def normalize_display_name(name_col: str) -> Column:
    """Normalize a ``First Last`` or ``Last, First`` display name to lowercase ``first last``."""
    name = normalize_name(name_col)
    reordered = F.concat(
        trimmed(substring_after(name, ",")),
        F.lit(" "),
        trimmed(substring_before(name, ",")),
    )
    return F.coalesce(reordered, name)


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Hash each distinct name and all of its single-character deletion variants."""
    name = F.col(names.columns[0])
    prefix_length = F.col("kept")
    variant = F.concat(F.left(name, prefix_length), F.substr(name, prefix_length + 2))
    return (
        names.distinct()
        .withColumn("kept", F.explode(F.sequence(F.lit(0), F.length(name))))
        .select(name, F.xxhash64(variant).alias("variant"))
    )


def match_names_within_one_edit(
    left_names: DataFrame, right_names: DataFrame
) -> DataFrame:
    """Return all name pairs from two single-column DataFrames with an edit ``distance`` of 0 or 1.

    Such names are equal after deleting at most one character from each, so an equi-join on deletion
    variants finds every pair. Few distinct names share a variant, even when a name is common.
    """
    left_col = left_names.columns[0]
    right_col = right_names.columns[0]
    return (
        _hash_deletion_variants(left_names)
        .join(_hash_deletion_variants(right_names), "variant")
        .select(
            left_col, right_col, F.levenshtein(left_col, right_col, 1).alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )


def match_employees(
    orphans: DataFrame, employees: DataFrame, directory: DataFrame
) -> DataFrame:
    """Match each orphan's real name to the closest current employee within one edit, if any."""
    orphan_names = materialize(
        orphans.dropna(subset="realname").select(
            *ACCOUNT_KEY, "username", normalize_display_name("realname").alias("name")
        )
    )
    full_name = F.lower(F.concat("first_name", F.lit(" "), "last_name"))
    candidates = (
        normalize_employees(employees)
        .select("account", full_name.alias("employee_name"))
        .dropna()
        .join(
            select_distinct_keys(directory, F.lower("account").alias("account")),
            "account",
            "left_semi",
        )
    )
    name_matches = match_names_within_one_edit(
        orphan_names.select("name"), candidates.select("employee_name")
    )
    best_matches = (
        name_matches.join(candidates, "employee_name")
        .groupBy("name", "distance")
        .agg(
            F.min("account").alias("account"),
            F.count_distinct("account").alias("accounts"),
        )
        .groupBy("name")
        .agg(F.min(F.struct("distance", "account", "accounts")).alias("best"))
    )
    return orphan_names.join(enable_skew_join(best_matches), "name").select(
        *ACCOUNT_KEY,
        "username",
        F.col("best.account").alias("employee_account"),
        "best.distance",
        F.col("best.accounts").alias("candidate_count"),
    )
