"""Resolve reporting lines to any depth, even when the employee table contains cycles.

The hierarchy is traversed by pointer doubling. Each iteration doubles the distance covered from
every employee, so a depth of d takes about log2(d) joins, and no ancestor list is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions.text import substring_before
from grantscope.operators.contact_rules import ACTIVE
from grantscope.operators.ownership import first_approver
from grantscope.operators.skew import enable_skew_join
from grantscope.sources.schemas import PROJECT_KEY
from grantscope.workspace import LoopState, materialize


def normalize_employees(employees: DataFrame) -> DataFrame:
    """Drop records with a null account and lowercase the ``account`` column."""
    return employees.dropna(subset="account").withColumn("account", F.lower("account"))


def deduplicate_employees(employees: DataFrame) -> DataFrame:
    """Return one row per account, taking the minimum department and title on conflict."""
    return (
        normalize_employees(employees)
        .groupBy("account")
        .agg(F.min("department").alias("department"), F.min("title").alias("title"))
    )


def manager_name() -> Column:
    """Extract the lowercased login from ``manager_dn``; empty if the DN contains no comma."""
    dn = F.lower("manager_dn")
    login = F.trim(F.replace(substring_before(dn, ","), F.lit("cn="), F.lit("")))
    return F.when(dn.contains(","), login).when(dn.isNotNull(), "")


def resolve_managers(employees: DataFrame) -> DataFrame:
    """Return each account's distinct manager names, with ``manager_account`` if an employee matches."""
    normalized = normalize_employees(employees)
    accounts = normalized.filter("account != ''").select(
        F.col("account").alias("manager_account")
    )
    manager_names = normalized.select(
        "account", manager_name().alias("manager_name")
    ).distinct()
    join_condition = F.col("manager_name") == F.col("manager_account")
    return manager_names.join(
        enable_skew_join(accounts.distinct()), join_condition, "left"
    )


def build_reporting_lines(employees: DataFrame) -> DataFrame:
    """Return one ``manager`` per ``account``: the minimum excluding self-references, or null."""
    non_self_manager = F.nullif("manager_account", "account")
    return (
        resolve_managers(employees)
        .groupBy("account")
        .agg(F.min(non_self_manager).alias("manager"))
    )


def resolve_hierarchy_roots(reporting_lines: DataFrame) -> DataFrame:
    """Add ``root``, ``depth`` and ``hits_loop`` to the output of ``build_reporting_lines``.

    If a path reaches a cycle, its root is the cycle's minimum account and its depth is null.
    A cycle is detected when two consecutive path segments have the same minimum account. Resolved
    rows are materialized separately, so each iteration rewrites only the unresolved ones.
    """
    is_root = F.col("manager").isNull()
    loop = LoopState()
    state, pending = loop.advance(
        reporting_lines.withColumns(
            {
                "root": F.coalesce("manager", "account"),
                "depth": (~is_root).cast("long"),
                "smallest": F.col("manager"),
                "hits_loop": F.lit(False),
                "done": is_root,
            }
        ),
        ~F.col("done"),
    )
    closes_cycle = ~F.col("above.done") & (
        F.col("here.smallest") == F.col("above.smallest")
    )
    resolved_batches: list[DataFrame] = []
    while pending:
        all_nodes = reduce(DataFrame.union, resolved_batches, state)
        next_state = (
            state.filter(~F.col("done"))
            .alias("here")
            .join(
                all_nodes.alias("above"), F.col("here.root") == F.col("above.account")
            )
            .select(
                *(f"here.{name}" for name in reporting_lines.columns),
                F.when(closes_cycle, F.col("here.smallest")).otherwise(
                    F.col("above.root")
                ),
                F.col("here.depth") + F.col("above.depth"),
                F.least("here.smallest", "above.smallest"),
                F.col("above.hits_loop") | closes_cycle,
                F.col("above.done") | closes_cycle,
            )
        )
        resolved_batches.append(materialize(state.filter("done")))
        state, pending = loop.advance(next_state.toDF(*state.columns), ~F.col("done"))
    depth = F.when(~F.col("hits_loop"), F.col("depth").cast("int"))
    all_nodes = reduce(DataFrame.union, resolved_batches, state)
    return all_nodes.select(
        *reporting_lines.columns, "root", depth.alias("depth"), "hits_loop"
    )


def manager_chains(employees: DataFrame) -> DataFrame:
    """Return each employee's manager, hierarchy root and depth below that root."""
    top_account = F.when(~F.col("hits_loop"), F.col("root"))
    chains = resolve_hierarchy_roots(build_reporting_lines(employees))
    return chains.select(
        "account", "manager", top_account.alias("top_account"), "depth", "hits_loop"
    )


def escalate_reviews(
    assignments: DataFrame,
    active_accounts: DataFrame,
    employees: DataFrame,
    config: ReviewConfig,
) -> DataFrame:
    """Find the nearest active manager for each project whose reviewer has left.

    Only the reporting lines of inactive accounts are traversed, each up to its first active manager.
    """
    inactive_lines = materialize(
        build_reporting_lines(employees).join(active_accounts, "account", "left_anti")
    )
    active_managers = (
        inactive_lines.select(F.col("manager").alias("account"))
        .dropna()
        .distinct()
        .join(inactive_lines, "account", "left_anti")
        .withColumn("is_present", F.lit(True))
    )
    hierarchy = resolve_hierarchy_roots(
        inactive_lines.unionByName(active_managers, allowMissingColumns=True)
    )
    active_roots = hierarchy.filter("is_present").select(F.col("account").alias("root"))
    substitutes = hierarchy.join(active_roots, "root", "left_semi").withColumnRenamed(
        "account", "reviewer"
    )
    return (
        assignments.filter(F.col("status") == ACTIVE)
        .select(*PROJECT_KEY, first_approver().alias("reviewer"))
        .join(active_accounts.toDF("reviewer"), "reviewer", "left_anti")
        .join(substitutes, "reviewer", "left")
        .select(
            *PROJECT_KEY,
            "reviewer",
            F.coalesce("root", F.lit(config.fallback_approver)).alias("substitute"),
            F.col("depth").alias("hops"),
        )
    )


def _aggregate_subtrees(forest: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``account`` and its descendants. ``above`` must not form cycles.

    After k iterations a total covers 2**k levels, and ``above`` points that many levels up.
    """
    has_ancestor = F.col("above").isNotNull()
    loop = LoopState()
    state, pending = loop.advance(
        forest.select("account", "above", *measures), has_ancestor
    )
    while pending:
        target_account = F.explode(F.array("account", "above")).alias("account")
        totals = (
            state.select(target_account, *measures)
            .dropna(subset="account")
            .groupBy("account")
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        edges = state.filter(has_ancestor).select("account", "above")
        two_hop_edges = (
            edges.toDF("account", "via")
            .join(edges.toDF("via", "above"), "via")
            .drop("via")
        )
        state, pending = loop.advance(
            totals.join(two_hop_edges, "account", "left"), has_ancestor
        )
    return state.drop("above")


def roll_up_by_manager(reporting_lines: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count each manager's reports and sum the ``metrics`` of those reports.

    Each cycle is broken by removing the edge from its minimum account to that account's manager,
    which leaves a forest. Every cycle member manages the entire resulting tree, and the members
    are identified as the detached manager and that manager's ancestors.

    Args:
        reporting_lines: The output of ``build_reporting_lines``.
        metrics: At most one row per ``account``; all other columns are counts.
    """
    measures = ["all_reports", *(name for name in metrics.columns if name != "account")]
    hierarchy = resolve_hierarchy_roots(reporting_lines)
    is_cycle_root = F.col("hits_loop") & (F.col("account") == F.col("root"))
    detached_managers = hierarchy.filter(is_cycle_root).select(
        F.col("manager").alias("account"), F.lit(1).alias("loops")
    )
    forest = materialize(
        hierarchy.join(metrics, "account", "left")
        .join(detached_managers, "account", "left")
        .withColumns(
            {"above": F.when(~is_cycle_root, F.col("manager")), "all_reports": F.lit(1)}
        )
        .fillna(0, [*measures, "loops"])
    )
    totals = _aggregate_subtrees(forest, [*measures, "loops"])

    def pack_measures(
        df: DataFrame, struct_name: str, *columns: Column | str
    ) -> DataFrame:
        return df.select(*columns, F.struct(*measures).alias(struct_name))

    in_cycle = F.col("loops") > 0
    managed_totals = F.when(in_cycle, F.col("tree")).otherwise(F.col("subtree"))
    direct_report_counts = forest.groupBy(F.col("manager").alias("account")).agg(
        F.count("*").alias("direct_reports")
    )
    return (
        direct_report_counts.join(
            pack_measures(forest, "own", "account", "root"), "account"
        )
        .join(pack_measures(totals, "subtree", "account", "loops"), "account")
        .join(
            pack_measures(
                totals.filter(in_cycle), "tree", F.col("account").alias("root")
            ),
            "root",
            "left",
        )
        .select(
            F.col("account").alias("manager"),
            "direct_reports",
            *(
                (managed_totals[name] - F.col("own")[name]).cast("long").alias(name)
                for name in measures
            ),
        )
    )
