"""Entitlements: a user's rights on a project, aggregated into one row.

Projects, states and users are keyed by trimmed, case-insensitive name here, because the review
system identifies them by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions import rules as R
from grantscope.functions.rules import ALL_RULES, GrantRule
from grantscope.functions.text import (
    normalize_list_separators,
    normalize_name,
    joined,
    merge_tokens,
    merge_tokens_by_substring,
    null_to_empty,
    split_tokens,
    trimmed,
)
from grantscope.operators.grants import (
    compute_group_rights,
    compute_member_rights,
    with_any_holder_flag,
)
from grantscope.operators.members import (
    get_execute_access_groups,
    get_members_with_execute_flag,
)
from grantscope.operators.skew import group_without_partial_agg
from grantscope.sources.estate import Estate

# Sentinel state name for an entitlement that covers the whole project.
ALL_STATES = "***All***"

ENTITLEMENT_KEY = ["username", "project_key", "broker"]

# Columns that may differ among the grants of an entitlement, in tie-breaking order.
_DISPLAY_COLUMNS = ("project", "realname", "is_external", "state_name")


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalize the name columns present in ``df`` for use in entitlements.

    Strings are trimmed, nulls become empty strings and the username is lowercased. Project and
    state keep their case, and ``project_key`` and ``state_key`` are added as comparison keys.
    """
    display_columns = (*_DISPLAY_COLUMNS, "group_name")
    key_by_column = {
        "username": "username",
        "project": "project_key",
        "state_name": "state_key",
    }
    input_columns = set(df.columns)
    return df.withColumns(
        {
            name: null_to_empty(trimmed(name))
            for name in display_columns
            if name in input_columns
        }
        | {
            key: null_to_empty(normalize_name(name))
            for name, key in key_by_column.items()
            if name in input_columns
        }
    )


def get_normalized_group_rights(
    estate: Estate,
    projects: DataFrame | None = None,
    rules: Sequence[GrantRule] = ALL_RULES,
    by_state: bool = False,
) -> DataFrame:
    """Return the output of ``compute_group_rights`` with normalized names."""
    return normalize_names(compute_group_rights(estate, projects, rules, by_state))


def get_normalized_member_rights(
    estate: Estate,
    projects: DataFrame | None = None,
    accounts: DataFrame | None = None,
    rules: Sequence[GrantRule] = ALL_RULES,
    by_state: bool = False,
) -> DataFrame:
    """Run ``compute_member_rights`` with names normalized before the join fans out to members."""
    accounts = normalize_names(estate.accounts if accounts is None else accounts)
    return compute_member_rights(
        estate,
        get_normalized_group_rights(estate, projects, rules, by_state),
        accounts,
        rules,
    )


def get_distinct_grants(estate: Estate, by_state: bool = False) -> DataFrame:
    """Return the distinct grants, formatted for aggregation into entitlements.

    Names are normalized, commas in ``group_name`` and ``access`` become the list separator, and
    the state is ``ALL_STATES`` unless ``by_state`` is set.
    """
    grants = get_normalized_member_rights(estate, by_state=by_state).withColumn(
        "group_name", normalize_list_separators("group_name")
    )
    holder_columns = ["username", "is_external", "realname", "group_name"]
    key = ["broker", "project", *holder_columns, *(["state_name"] if by_state else [])]
    # Merge rule bitmasks before exploding, so individual grants are never shuffled or held in memory.
    merged = group_without_partial_agg(grants, key).agg(
        F.bit_or("rules").alias("rules")
    )
    state_column = "state_name" if by_state else F.lit(ALL_STATES).alias("state_name")
    exploded = merged.select(
        "broker",
        "project",
        state_column,
        *holder_columns,
        R.explode_access_texts().alias("access"),
    )
    return exploded.withColumn("access", normalize_list_separators("access"))


def merge_rules(
    grants: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``get_normalized_member_rights`` output into one ``rules`` bitmask per entitlement.

    This is sufficient for counting. ``passthrough_columns`` are also kept, and must be functionally
    dependent on the project name or username. A user's entitlements are contiguous in the output.
    """
    grouped = group_without_partial_agg(
        grants, ["broker", "username", "project_key"], passthrough_columns
    )
    return grouped.agg(F.bit_or("rules").alias("rules")).select(
        *ENTITLEMENT_KEY, *passthrough_columns, "rules"
    )


def aggregate_entitlements(
    grants: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate like ``merge_rules``, adding display columns and grouping by state if present.

    Grants are ordered by access text, then by group. The ``access`` and ``group_names`` lists keep
    first-seen order, and the last grant supplies the display values. Only an entitlement's
    distinct group names are collected, which is no more than its output row contains.
    The key combines user and project, so no single large broker, group, project or user causes skew.
    """
    state_columns = ["state_key"] if "state_key" in grants.columns else []
    key = ["broker", "project_key", "username", *state_columns]
    display_columns = [name for name in _DISPLAY_COLUMNS if name in grants.columns]
    first_rank = R.access_rank().alias("rank")
    last_rank = R.access_rank(last=True).alias("rank")
    ranked_groups = F.sort_array(F.collect_set(F.struct(first_rank, "group_name")))
    key_by_column = {"project": "project_key", "state_name": "state_key"}
    derived_keys = {
        key_by_column[name]: F.lower(name)
        for name in display_columns
        if key_by_column.get(name) in key
    }
    # Put user-specific columns last, so rows of the same group and project differ in few places
    # and compress better.
    user_columns = ("rules", "is_external", "username", "realname")
    ordered_columns = sorted(
        grants.drop(*derived_keys).columns, key=lambda name: name in user_columns
    )
    merged = group_without_partial_agg(
        grants.select(*ordered_columns), key, passthrough_columns, **derived_keys
    ).agg(
        F.bit_or("rules").alias("rules"),
        ranked_groups["group_name"].alias("groups"),
        F.max(F.struct(last_rank, "group_name", *display_columns)).alias("last"),
    )
    display_exprs = {
        "state_name": F.lit(ALL_STATES),
        **{name: F.col(f"last.{name}") for name in display_columns},
        "access": R.rights_in_grant_order(),
        "group_names": merge_tokens("groups"),
    }
    return merged.withColumns(display_exprs).drop("key_hash", "last")


def build_all_entitlements(estate: Estate) -> DataFrame:
    """Build entitlements for all users and projects, with the ``aggregate_entitlements`` schema."""
    return aggregate_entitlements(get_normalized_member_rights(estate))


def build_entitlement_rules(estate: Estate) -> DataFrame:
    """Build entitlements for all users and projects, with the ``merge_rules`` schema."""
    return merge_rules(get_normalized_member_rights(estate))


def select_published_columns(entitlements: DataFrame) -> DataFrame:
    """Select the published entitlement columns."""
    return entitlements.select(
        "broker",
        "project",
        "state_name",
        "username",
        "is_external",
        "realname",
        "access",
        "group_names",
    )


def find_substring_merge_losses(entitlements: DataFrame) -> DataFrame:
    """Find entitlements for which the legacy substring-based list merge drops a group."""
    lost_groups = F.array_except(
        split_tokens("group_names"), split_tokens("legacy_groups")
    )
    return (
        entitlements.filter(F.size("groups") > 1)
        .withColumn("legacy_groups", merge_tokens_by_substring("groups"))
        .withColumn("lost_groups", joined(lost_groups))
        .filter("lost_groups != ''")
        .select(
            "broker",
            "project",
            "username",
            "group_names",
            "legacy_groups",
            "lost_groups",
        )
    )


def get_projects_with_entitlements(estate: Estate) -> DataFrame:
    """Return the distinct ``broker`` and ``project_key`` pairs with at least one entitlement."""
    members = get_members_with_execute_flag(
        estate.accounts, estate.memberships, get_execute_access_groups(estate)
    )
    return (
        with_any_holder_flag(
            get_normalized_group_rights(estate), members, "passes_gate"
        )
        .filter(R.apply_execute_gate(F.col("passes_gate")) != 0)
        .select("broker", "project_key")
        .distinct()
    )
