"""Derive each account's rights on each project from the access entries.

Processing stays at group level for as long as possible. All rules are first aggregated to one row
per group and project (``compute_group_rights``); only then does a single join fan those rows out
to the group members (``expand_to_members``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions import rules as R
from grantscope.functions.rules import ALL_RULES, GrantRule
from grantscope.functions.text import matches_any_name
from grantscope.operators.members import (
    deduplicate_memberships,
    get_execute_access_groups,
    find_skewed_groups,
    get_members_with_execute_flag,
)
from grantscope.operators.skew import (
    find_hot_keys,
    select_distinct_keys,
    salted_join,
    enable_skew_join,
)
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import (
    ACCOUNT_KEY,
    GROUP_KEY,
    PROCESS_KEY,
    PROJECT_KEY,
    STATE_KEY,
    union_by_name,
)
from grantscope.workspace import materialize

# Brokers with more projects than this are salted in the join with their broker-wide groups.
PROJECTS_PER_SALT_BUCKET = 50_000
# Approve lists with at most this many named accounts are joined to every group that runs the process.
SHORT_APPROVE_LIST_THRESHOLD = 32
# Sorted extracts are range-partitioned so that each task sorts at most roughly this many grants.
GRANTS_PER_RANGE_PARTITION = 500_000


def active_projects(projects: DataFrame, pattern: str = "%") -> DataFrame:
    """Return the active projects whose name matches a case-insensitive LIKE pattern."""
    active = projects.filter("is_active = 'Y'").drop("is_active")
    return active if pattern == "%" else active.filter(F.col("project").ilike(pattern))


def join_project_states(df: DataFrame, states: DataFrame, by_state: bool) -> DataFrame:
    """Keep rows whose project has a lifecycle state, with one row per state if ``by_state``."""
    if by_state:
        return df.join(states, PROJECT_KEY)
    return df.join(select_distinct_keys(states, *PROJECT_KEY), PROJECT_KEY, "left_semi")


def expand_to_all_projects(groups: DataFrame, projects: DataFrame) -> DataFrame:
    """Join each row of ``groups`` to every active project of its broker, excluding templates."""
    project_keys = (
        active_projects(projects).filter("project_id > 0").select(*PROJECT_KEY)
    )
    hot_keys = find_hot_keys(project_keys, ["broker"], PROJECTS_PER_SALT_BUCKET)
    return salted_join(project_keys, groups, hot_keys, "project_id")


def _evaluate_rules(
    df: DataFrame, rules: Sequence[GrantRule], *columns: str
) -> DataFrame:
    return df.select(
        "broker", *columns, R.matching_rules_bitmask(rules).alias("rules")
    ).filter("rules != 0")


def _get_system_rights(estate: Estate, rules: Sequence[GrantRule]) -> DataFrame:
    is_administrator = matches_any_name("group_name", estate.config.administrator_group)
    groups = estate.user_groups.withColumn("is_administrator", is_administrator)
    return expand_to_all_projects(
        _evaluate_rules(groups, rules, "group_id"), estate.projects
    )


def _get_project_rights(estate: Estate, rules: Sequence[GrantRule]) -> DataFrame:
    return _evaluate_rules(estate.entries("project"), rules, "project_id", "group_id")


def _get_state_rights(estate: Estate, rules: Sequence[GrantRule]) -> DataFrame:
    return _evaluate_rules(estate.entries("state"), rules, "state_id", "group_id")


def get_named_approvers(estate: Estate) -> DataFrame:
    """Return the accounts named on each approve list. The result may contain duplicates."""
    return estate.entries("approver").select(*PROCESS_KEY, "user_id").dropna()


def _resolve_approve_lists(estate: Estate) -> DataFrame:
    """Return each list's approvers and the ``via_group`` they must run the process through.

    A null ``via_group`` matches any group. A named account is normally joined to every group that
    may run the process, and checked for membership later. For a long list that would be a large
    Cartesian product, so each of its accounts is restricted to its own groups instead.
    """
    unpivoted_approvers = F.expr(
        "inline(array(struct(group_id AS via_group, NULL AS user_id),"
        " struct(NULL AS via_group, user_id)))"
    )
    approvers = estate.entries("approver").select(*PROCESS_KEY, unpivoted_approvers)
    approvers = approvers.dropna(how="all", subset=["via_group", "user_id"])
    long_lists = find_hot_keys(
        get_named_approvers(estate), PROCESS_KEY, SHORT_APPROVE_LIST_THRESHOLD
    )
    if not long_lists.isEmpty():
        flagged = approvers.join(
            F.broadcast(materialize(long_lists)), PROCESS_KEY, "left"
        )
        needs_group_lookup = F.col("parts").isNotNull() & F.col("user_id").isNotNull()
        resolved = (
            flagged.filter(needs_group_lookup)
            .distinct()
            .join(deduplicate_memberships(estate.memberships), ACCOUNT_KEY)
            .withColumn("via_group", F.col("group_id"))
        )
        approvers = union_by_name(
            [flagged.filter(~needs_group_lookup), resolved]
        ).select(*approvers.columns)
    return approvers.withColumnRenamed("user_id", "named_user_id").distinct()


def get_process_runners(estate: Estate, rules: Sequence[GrantRule]) -> DataFrame:
    """Return processes matching any of ``rules``, with their state and each group that may run them."""
    execute_entries = (
        estate.entries("process")
        .filter("can_execute = 'Y'")
        .select(*PROCESS_KEY, "group_id")
    )
    return execute_entries.join(
        _evaluate_rules(estate.state_processes, rules, "process_id", "state_id"),
        PROCESS_KEY,
    )


def process_rights(estate: Estate, rules: Sequence[GrantRule]) -> DataFrame:
    """Return the ``rules`` that each group matches through each process it may run.

    An approve process applies to the whole group if its list names that group. An account on the
    list gets a row with ``named_user_id``, which applies to that member only. The caller must
    check that the group, the state and its project exist.
    """
    non_approve_rules = [rule for rule in rules if rule != R.APPROVE]
    rights = (
        [get_process_runners(estate, non_approve_rules)] if non_approve_rules else []
    )
    if R.APPROVE in rules:
        # Wrap the join key in a struct to make the join null-safe.
        join_keys = F.expr(
            "explode(array(struct(group_id AS via_group), struct(NULL AS via_group)))"
        )
        approvers = _resolve_approve_lists(estate).withColumn(
            "route", F.struct("via_group")
        )
        runners = get_process_runners(estate, [R.APPROVE]).withColumn(
            "route", join_keys
        )
        rights.append(
            runners.join(approvers, [*PROCESS_KEY, "route"]).drop("route", "via_group")
        )
    return union_by_name(rights)


def _union_scope_rights(
    estate: Estate, rules: Sequence[GrantRule], **builders
) -> DataFrame | None:
    """Run each builder on its scope's rules and union the results; return None if no rules apply."""
    frames = [
        build(estate, scope_rules)
        for scope, build in builders.items()
        if (scope_rules := [rule for rule in rules if rule.scope == scope])
    ]
    return union_by_name(frames) if frames else None


def compute_group_rights(
    estate: Estate,
    projects: DataFrame | None = None,
    rules: Sequence[GrantRule] = ALL_RULES,
    by_state: bool = False,
) -> DataFrame:
    """Compute the bitmask of rules that each group matches per project or per lifecycle state.

    Args:
        estate: The broker tables.
        projects: The active projects to include; defaults to all. Their columns are kept, which is
            far cheaper than joining them after the expansion to members.
        rules: The rules to apply. Only the tables they need are read.
        by_state: Add ``state_id`` and ``state_name``. A project-level right applies to all its states.

    Returns:
        The columns of ``projects``, plus ``group_id``, ``group_name``, ``named_user_id`` (see
        ``process_rights``) and ``rules``.
    """
    states = estate.lifecycle_states
    project_rights = _union_scope_rights(
        estate, rules, system=_get_system_rights, project=_get_project_rights
    )
    state_rights = _union_scope_rights(
        estate, rules, state=_get_state_rights, process=process_rights
    )
    frames = []
    if project_rights is not None:
        frames.append(
            join_project_states(project_rights, states, True)
            if by_state
            else project_rights
        )
    if state_rights is not None:
        frames.append(state_rights.join(states, STATE_KEY))
    rights = union_by_name(frames)
    if R.APPROVE not in rules:
        rights = rights.withColumn("named_user_id", F.lit(None).cast("long"))

    if projects is None:
        projects = active_projects(estate.projects)
    if project_rights is not None and not by_state:
        projects = join_project_states(projects, states, False)
    state_columns = ["state_id", "state_name"] if by_state else []
    return (
        rights.groupBy(*PROJECT_KEY, *state_columns, "group_id", "named_user_id")
        .agg(F.bit_or("rules").alias("rules"))
        .join(estate.user_groups.select(*GROUP_KEY, "group_name"), GROUP_KEY)
        .join(enable_skew_join(projects), PROJECT_KEY)
    )


def expand_to_members(
    rights: DataFrame, members: DataFrame, skewed_groups: DataFrame
) -> DataFrame:
    """Join each row from ``compute_group_rights`` to the members of its group.

    ``members`` comes from ``get_members_with_execute_flag`` and ``skewed_groups`` from
    ``find_skewed_groups``. An account may get two rows for a group and project: one as a member,
    and one as a named approver.
    """
    return (
        salted_join(
            members, rights, skewed_groups, "user_id", addressed_to="named_user_id"
        )
        .withColumn("rules", R.apply_execute_gate(F.col("passes_gate")))
        .filter("rules != 0")
        .drop("named_user_id", "passes_gate")
    )


def with_any_holder_flag(
    rights: DataFrame, members: DataFrame, flag_column: str
) -> DataFrame:
    """Keep rights held by any of ``members``, and add whether any holder has ``flag_column`` set.

    Members are aggregated first, so the join does not fan out to one row per right and member.
    """
    null_or_user_id = F.explode(F.array(F.lit(None), F.col("user_id"))).alias(
        "holder_id"
    )
    holders = (
        members.select(*GROUP_KEY, null_or_user_id, flag_column)
        .groupBy(*GROUP_KEY, "holder_id")
        .agg(F.max(flag_column))
        .toDF("holder_broker", "holder_group_id", "holder_id", flag_column)
    )
    join_condition = (
        (F.col("broker") == F.col("holder_broker"))
        & (F.col("group_id") == F.col("holder_group_id"))
        & F.col("named_user_id").eqNullSafe(F.col("holder_id"))
    )
    return rights.join(enable_skew_join(holders), join_condition).select(
        *rights.columns, flag_column
    )


def compute_member_rights(
    estate: Estate,
    rights: DataFrame | None = None,
    accounts: DataFrame | None = None,
    rules: Sequence[GrantRule] = ALL_RULES,
) -> DataFrame:
    """Compute the ``rules`` that each enabled account matches, per project and granting group.

    ``rights`` defaults to the output of ``compute_group_rights`` and ``accounts`` to all accounts.
    Filter either to restrict the result; the columns of both are kept. ``rules`` must include all
    rules in ``rights``. Execute access is computed only if one of ``rules`` requires it.
    """
    rights = compute_group_rights(estate, rules=rules) if rights is None else rights
    accounts = estate.accounts if accounts is None else accounts
    execute_groups = (
        get_execute_access_groups(estate)
        if R.rules_to_bitmask(rules) & R.rules_to_bitmask(R.GATED_RULES)
        else None
    )
    members = get_members_with_execute_flag(
        accounts, estate.memberships, execute_groups
    )
    return expand_to_members(rights, members, find_skewed_groups(estate.memberships))


def _estimate_range_partitions(rights: DataFrame, memberships: DataFrame) -> int:
    """Estimate the range partition count for the grants from ``rights``; at least one per core.

    Grants are counted per group without being expanded, assuming that every member holds them.
    """
    group_sizes = (
        deduplicate_memberships(memberships)
        .groupBy(*GROUP_KEY)
        .agg(F.count("*").alias("members"))
    )
    is_group_wide = F.col("named_user_id").isNull().alias("to_all")
    rule_counts = rights.groupBy(*GROUP_KEY, is_group_wide).agg(
        F.sum(F.bit_count("rules")).alias("each")
    )
    holder_count = F.when(F.col("to_all"), F.col("members")).otherwise(1)
    grant_count = (
        rule_counts.join(group_sizes, GROUP_KEY)
        .agg(F.sum(holder_count * F.col("each")))
        .first()[0]
        or 0
    )
    return max(
        grant_count // GRANTS_PER_RANGE_PARTITION + 1,
        rights.sparkSession.sparkContext.defaultParallelism,
    )


def list_grants(
    estate: Estate,
    rules: Sequence[GrantRule] = ALL_RULES,
    pattern: str = "%",
    by_state: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Return one row per rule, project, user and granting group, deduplicated by name.

    With ``ordered``, rows are sorted by broker, project, state, real name, access and group. A
    single shuffle then serves both sorting and deduplication, and moves rule bitmasks rather than
    individual grants. Shuffle size is a poor proxy for the number of grants, so the range
    partitions are sized by an estimated grant count.
    """
    rights = compute_group_rights(
        estate, active_projects(estate.projects, pattern), rules, by_state
    )
    accounts = estate.accounts.withColumn("username", F.lower("username"))
    resource_columns = ["broker", "project", *(["state_name"] if by_state else [])]
    holder_columns = ["username", "is_external", "realname", "group_name"]
    if ordered:
        rights = materialize(rights.drop("project_id", "state_id"))
    member_rights = compute_member_rights(estate, rights, accounts, rules).select(
        *resource_columns, *holder_columns, "rules"
    )
    if ordered:
        member_rights = member_rights.repartitionByRange(
            _estimate_range_partitions(rights, estate.memberships),
            *resource_columns,
            "realname",
        )
    merged = member_rights.groupBy(*resource_columns, *holder_columns).agg(
        F.bit_or("rules").alias("rules")
    )
    if ordered:
        # Pre-sort before the explode, while there are fewer rows, to make the final sort cheap.
        merged = merged.sortWithinPartitions(*resource_columns, "realname")
    grants = merged.select(
        R.explode_rule_ids(rules).alias("rule_id"), *resource_columns, *holder_columns
    )
    grants = grants.withColumn("access", R.lookup_access_by_rule_id())
    if ordered:
        return grants.sortWithinPartitions(
            *resource_columns, "realname", "access", "group_name"
        )
    return grants
