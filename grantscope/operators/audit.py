"""Audit checks: segregation of duties, anomalous access, blocked approvals and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions import rules as R
from grantscope.functions.text import normalize_name, is_flag_set, split_tokens
from grantscope.operators.accounts import flag_for_disabling
from grantscope.operators.contact_rules import ACTIVE
from grantscope.operators.entitlements import (
    aggregate_entitlements,
    get_normalized_member_rights,
    normalize_names,
)
from grantscope.operators.grants import (
    active_projects,
    compute_group_rights,
    compute_member_rights,
    process_rights,
    with_any_holder_flag,
)
from grantscope.operators.hierarchy import deduplicate_employees
from grantscope.operators.members import (
    get_execute_access_groups,
    get_members_with_execute_flag,
)
from grantscope.operators.ownership import assign_from_registry, first_approver
from grantscope.operators.skew import (
    select_distinct_keys,
    take_quota_per_group,
    enable_skew_join,
)
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import (
    ACCOUNT_KEY,
    GROUP_KEY,
    PROCESS_KEY,
    PROJECT_KEY,
    STATE_KEY,
)
from grantscope.workspace import materialize

_PROJECT_KEY = ["broker", "project_key"]


def _build_slim_entitlements(grants: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate entitlements without groups and account details, which are expensive to merge."""
    entitlements = aggregate_entitlements(
        grants.drop("realname", "is_external"), extra_columns
    )
    return entitlements.select(
        *_PROJECT_KEY, "project", "username", "access", *extra_columns
    )


def find_self_reviews(estate: Estate) -> DataFrame:
    """Find entitlements whose holder is also the reviewer, with the next approver on the list."""
    reviewer = first_approver()
    other_approvers = F.array_remove(split_tokens(F.lower("contact")), reviewer)
    alternate = F.coalesce(
        F.get(other_approvers, 0), F.lit(estate.config.fallback_approver)
    )
    projects = materialize(
        assign_from_registry(estate, active_projects(estate.projects))
        .filter(F.col("status") == ACTIVE)
        .withColumns({"reviewer": reviewer, "alternate": alternate})
    )
    reviewers = estate.accounts.join(
        select_distinct_keys(projects, "reviewer"),
        normalize_name("username") == F.col("reviewer"),
        "left_semi",
    )
    self_reviewed_grants = get_normalized_member_rights(
        estate, projects, reviewers
    ).filter(F.col("username") == F.col("reviewer"))
    return _build_slim_entitlements(self_reviewed_grants, "product", "alternate").drop(
        "project_key"
    )


def duty_conflicts(estate: Estate) -> DataFrame:
    """Find users who can both update and approve work in the same lifecycle state."""
    rules = R.get_rules_granting("UPDATE", "APPROVE", "PROMOTE")
    project_state_key = ["broker", "project", "state_name"]
    user_state_key = [*project_state_key, "username"]
    rights = compute_group_rights(estate, rules=rules, by_state=True)
    rights = materialize(
        rights.withColumns(
            {name: normalize_name(name) for name in project_state_key[1:]}
        )
    )
    # Most states have no approval step, so filter them out before expanding groups to members.
    approval_state_rights = rights.join(
        select_distinct_keys(rights.filter(R.holds("APPROVE")), *project_state_key),
        project_state_key,
        "left_semi",
    )
    has_conflict = R.holds("UPDATE") & R.holds("APPROVE")
    return (
        compute_member_rights(
            estate, approval_state_rights, normalize_names(estate.accounts)
        )
        .groupBy(*user_state_key, "group_name")
        .agg(F.bit_or("rules").alias("rules"))
        .groupBy(*user_state_key)
        .agg(
            F.bit_or("rules").alias("rules"), F.max(has_conflict).alias("single_group")
        )
        .filter(has_conflict)
        .select(
            *user_state_key, R.holds("PROMOTE").alias("can_promote"), "single_group"
        )
    )


def find_execute_access_leaks(estate: Estate) -> DataFrame:
    """Find process rights on projects where the holder has no execute access.

    Execute access is carried through the group-to-member expansion as an extra bit in the
    ``rules`` bitmask, so a single aggregation covers both.
    """
    execute_groups = get_execute_access_groups(estate)
    rights = compute_group_rights(estate, rules=R.GATED_RULES).select(
        *GROUP_KEY, "project_id", "named_user_id", "rules"
    )
    execute_access = execute_groups.select(
        *GROUP_KEY, "project_id", F.lit(R.SPARE_BIT).alias("rules")
    ).distinct()
    leaks = (
        compute_member_rights(
            estate, rights.unionByName(execute_access, allowMissingColumns=True)
        )
        .groupBy(*PROJECT_KEY, "user_id")
        .agg(F.bit_or("rules").alias("rules"))
        .filter(F.col("rules").bitwiseAND(R.SPARE_BIT) == 0)
    )
    active_execute_groups = select_distinct_keys(
        execute_groups.filter(is_flag_set("is_active")), *GROUP_KEY
    )
    active_execute_accounts = (
        estate.memberships.join(active_execute_groups, GROUP_KEY, "left_semi")
        .select(*ACCOUNT_KEY, F.lit(False).alias("only_inactive"))
        .distinct()
    )
    return (
        leaks.join(enable_skew_join(active_execute_accounts), ACCOUNT_KEY, "left")
        .fillna({"only_inactive": True})
        .select(
            *PROJECT_KEY, "user_id", R.sorted_rights().alias("rights"), "only_inactive"
        )
    )


def blocked_approvals(estate: Estate) -> DataFrame:
    """Find approval steps that have no eligible approver, either now or after reconciliation."""
    accounts = flag_for_disabling(
        estate.accounts, estate.directory_accounts, estate.config
    )
    members = get_members_with_execute_flag(
        accounts, estate.memberships, get_execute_access_groups(estate)
    )
    approvers = with_any_holder_flag(
        process_rights(estate, [R.APPROVE]).join(
            estate.user_groups, GROUP_KEY, "left_semi"
        ),
        members.filter("passes_gate").withColumn("stays", ~F.col("to_disable")),
        "stays",
    )
    approver_status = (
        estate.entries("approver")
        .select(*PROCESS_KEY)
        .unionByName(approvers.select(*PROCESS_KEY, "stays"), allowMissingColumns=True)
        .groupBy(*PROCESS_KEY)
        .agg(F.lit(True).alias("has_list"), F.max("stays").alias("someone_stays"))
    )
    reason = (
        F.when(F.col("has_list").isNull(), "no_list")
        .when(F.col("someone_stays").isNull(), "no_approver")
        .when(~F.col("someone_stays"), "only_orphans")
    )
    return (
        estate.state_processes.filter(R.APPROVE.condition)
        .join(estate.lifecycle_states, STATE_KEY)
        .join(active_projects(estate.projects), PROJECT_KEY, "left_semi")
        .join(approver_status, PROCESS_KEY, "left")
        .select(*PROCESS_KEY, "project_id", "state_id", reason.alias("reason"))
        .dropna(subset="reason")
    )


def peer_outliers(estate: Estate, min_department_size: int = 10) -> DataFrame:
    """Find entitlements on projects that nobody else in the holder's department can access."""
    employees = (
        deduplicate_employees(estate.employees).select("account", "department").dropna()
    )
    department_sizes = (
        employees.groupBy("department")
        .agg(F.count("*").alias("department_size"))
        .filter(F.col("department_size") >= min_department_size)
    )
    accounts = estate.accounts.join(
        enable_skew_join(employees),
        normalize_name("username") == F.col("account"),
        "left",
    )
    entitlements = materialize(
        _build_slim_entitlements(
            get_normalized_member_rights(estate, accounts=accounts), "department"
        )
    )
    peer_key = [*_PROJECT_KEY, "department"]
    single_holder_keys = entitlements.groupBy(*peer_key).count().filter("count = 1")
    project_user_counts = entitlements.groupBy(*_PROJECT_KEY).agg(
        F.count("*").alias("project_users")
    )
    return (
        entitlements.join(enable_skew_join(single_holder_keys), peer_key, "left_semi")
        .join(enable_skew_join(department_sizes), "department")
        .join(enable_skew_join(project_user_counts), _PROJECT_KEY)
        .select(
            "broker",
            "project",
            "username",
            "access",
            "department",
            "department_size",
            "project_users",
        )
    )


def audit_sample(estate: Estate, one_in: int = 20) -> DataFrame:
    """Sample one in ``one_in`` entitlements, stratified by broker and product and rounded up.

    The rows with the smallest SHA-256 digest of ``broker|project|username`` are selected, so the
    sample can be verified without Spark.
    """
    projects = assign_from_registry(estate, active_projects(estate.projects))
    digest = F.sha2(F.concat_ws("|", "broker", "project_key", "username"), 256)
    entitlements = _build_slim_entitlements(
        get_normalized_member_rights(estate, projects), "product"
    )
    first_16_bits = F.conv(F.substring(digest, 1, 4), 16, 10).cast("int")
    hashed = materialize(entitlements.withColumn("digest_start", first_16_bits))
    # Keep the histogram small: narrow bands up to twice the sampling fraction, one for the rest.
    band = F.least(F.col("digest_start"), F.lit(2 * (1 << 16) // one_in))
    sample = take_quota_per_group(
        hashed,
        ["broker", "product"],
        band,
        [digest, "project_key"],
        lambda n: F.ceil(n / one_in),
    )
    return sample.select(
        "broker",
        "project",
        "username",
        "product",
        "access",
        F.col("group_size").alias("stratum_size"),
    )
