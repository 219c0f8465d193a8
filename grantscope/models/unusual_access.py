"""Anomaly scores for entitlements, based on the access of each holder's peers.

A user's peer groups within a broker are their department, users with the same title, and each of
their teams. Each peer group gives the probability that a peer has comparable access to the project.
Among teams, only the one with the highest probability is used. The score is the mean surprisal, in
bits, over the department, the title and that team.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.rules import is_privileged, rights_in_grant_order
from grantscope.functions.text import normalize_name
from grantscope.operators.entitlements import merge_rules, get_normalized_member_rights
from grantscope.operators.hierarchy import deduplicate_employees
from grantscope.operators.members import filter_enabled_accounts, get_team_members
from grantscope.operators.skew import (
    build_band_histogram,
    find_hot_keys,
    materialize_keys,
    enable_skew_join,
)
from grantscope.sources.estate import Estate
from grantscope.workspace import materialize, materialize_and_count

# Pseudo-count that smooths each peer group towards the broker average, so tiny groups count less.
_PRIOR_PEERS = 2
# A project's holders are compared in a single task unless their count exceeds this threshold.
_HOLDERS_PER_TASK = 50_000
_USER_KEY = ["broker", "username"]
_PROJECT_KEY = ["broker", "project_key"]
_PROBABILITY_COLUMNS = ["department_chance", "title_chance", "team_chance"]


def _with_peer_group_size(users: DataFrame, circle: str) -> DataFrame:
    """Add the size of each row's peer group, given by column ``circle``; null if it has none."""
    sizes = users.groupBy("broker", circle).agg(F.count("*").alias(f"{circle}_size"))
    return users.join(enable_skew_join(sizes), ["broker", circle], "left")


def _build_peer_groups(users: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each user's department, title and list of ``teams``, all with their sizes."""
    team = F.struct("team_id", F.col("team_id_size").alias("team_size"))
    teams_by_user = (
        _with_peer_group_size(teams, "team_id")
        .groupBy(*_USER_KEY)
        .agg(F.collect_list(team).alias("teams"))
    )
    return _with_peer_group_size(
        _with_peer_group_size(users, "department"), "title"
    ).join(teams_by_user, _USER_KEY, "left")


def _peer_holder_count(holder_count: Column, privileged_count: Column) -> Column:
    """Count peers holding the project as ``others``; privileged peers only for a privileged row."""
    return (
        F.when(is_privileged(), privileged_count).otherwise(holder_count) - 1
    ).alias("others")


def _count_peers_by_window(held: DataFrame, circle: Sequence[str]) -> DataFrame:
    """Add ``others`` using a window, which needs no shuffle if rows are partitioned by project."""
    peer_window = Window.partitionBy(*_PROJECT_KEY, *circle)
    holder_count = F.count("*").over(peer_window)
    privileged_count = F.count_if(is_privileged()).over(peer_window)
    return held.select("*", _peer_holder_count(holder_count, privileged_count))


def _count_peers_by_join(held: DataFrame, circle: Sequence[str]) -> DataFrame:
    """Add ``others`` using a skew join, which can split a project of any size across tasks."""
    join_keys = [*_PROJECT_KEY, *circle]
    counts = held.groupBy(*join_keys).agg(
        F.count("*").alias("holders"), F.count_if(is_privileged()).alias("controllers")
    )
    return held.join(enable_skew_join(counts), join_keys, "left").select(
        *held.columns, _peer_holder_count(F.col("holders"), F.col("controllers"))
    )


def _peer_probability(size_column: str) -> Column:
    """Estimate the probability that a peer has comparable access; use the prior if no group."""
    peer_holders = F.when(F.col(size_column).isNotNull(), F.col("others")).otherwise(0)
    peer_count = F.coalesce(F.col(size_column) - 1, F.lit(0))
    return (peer_holders + _PRIOR_PEERS * F.col("prior")) / (peer_count + _PRIOR_PEERS)


def _mean_surprisal(probability_columns: Sequence[str]) -> Column:
    return F.round(-sum(map(F.log2, probability_columns)) / len(probability_columns), 2)


def _compute_scores(
    held: DataFrame, count_peers: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    """Score ``held``: all entitlements of a set of projects, joined to their holders' peer groups."""
    for name, circle, probability in (
        ("prior", [], (F.col("others") + 0.5) / F.col("broker_size")),
        ("department_chance", ["department"], _peer_probability("department_size")),
        ("title_chance", ["title"], _peer_probability("title_size")),
    ):
        held = count_peers(held, circle).withColumn(name, probability).drop("others")
    group_columns = [
        *_PROJECT_KEY,
        "username",
        "rules",
        "department",
        "title",
        *_PROBABILITY_COLUMNS[:2],
    ]
    team_counts = count_peers(
        held.select(*group_columns, "prior", F.inline_outer("teams")), ["team_id"]
    )
    probability = F.when(F.isnull("team_id"), F.col("prior")).otherwise(
        _peer_probability("team_size")
    )
    return (
        team_counts.groupBy(*group_columns)
        .agg(F.max(F.struct(probability.alias("team_chance"), "team_id")).alias("best"))
        .select(*group_columns, "best.*")
        .select(
            "broker",
            F.col("project_key").alias("project"),
            "username",
            rights_in_grant_order().alias("access"),
            "department",
            "title",
            "team_id",
            *_PROBABILITY_COLUMNS,
            _mean_surprisal(_PROBABILITY_COLUMNS).alias("score"),
        )
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Add each score's ``rank`` within its broker, using a histogram to avoid a full sort."""
    histogram = build_band_histogram(
        scored.withColumn("band", -F.col("score")), ["broker"], "band"
    )
    ranks = histogram.selectExpr("broker", "-band AS score", "rows_before + 1 AS rank")
    return scored.join(materialize_keys(ranks), ["broker", "score"]).select(
        *scored.columns, "rank"
    )


def score_entitlements(estate: Estate) -> DataFrame:
    """Return every entitlement with its peer group probabilities, ``score`` and ``rank``."""
    login = normalize_name("username").alias("username")
    accounts = filter_enabled_accounts(estate.accounts).withColumn("username", login)
    employees = enable_skew_join(
        deduplicate_employees(estate.employees).withColumnRenamed("account", "username")
    )
    users = materialize(
        accounts.select(*_USER_KEY).distinct().join(employees, "username", "left")
    )
    teams = materialize(
        get_team_members(estate)
        .select("broker", login, F.col("group_id").alias("team_id"))
        .distinct()
    )
    entitlements = materialize(
        merge_rules(
            get_normalized_member_rights(
                estate, accounts=accounts.dropna(subset=_USER_KEY)
            )
        )
    )
    # Safe to broadcast: one row per broker, and the number of brokers is fixed.
    broker_sizes = F.broadcast(
        users.groupBy("broker").agg(F.count("*").alias("broker_size"))
    )
    peer_groups = enable_skew_join(_build_peer_groups(users, teams))

    hot_keys, hot_key_count = materialize_and_count(
        find_hot_keys(entitlements, _PROJECT_KEY, _HOLDERS_PER_TASK)
    )
    regular_rows = entitlements.join(
        F.broadcast(hot_keys), _PROJECT_KEY, "left_anti"
    ).join(peer_groups, _USER_KEY)
    scored = _compute_scores(
        regular_rows.repartition(*_PROJECT_KEY).join(broker_sizes, "broker"),
        _count_peers_by_window,
    )
    if hot_key_count:
        skewed_rows = entitlements.join(
            F.broadcast(hot_keys), _PROJECT_KEY, "left_semi"
        ).join(peer_groups, _USER_KEY)
        scored = scored.union(
            _compute_scores(
                materialize(skewed_rows.join(broker_sizes, "broker")),
                _count_peers_by_join,
            )
        )
    return _rank_scores(materialize(scored))
