"""Tests that validate sketches against exact counts and ML models against holdout data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from grantscope.models import products, roles
from grantscope.plans import audits, feed_analysis, learning
from grantscope.sources.versioned import VersionedFolder
from tests.support import (
    make_timestamp,
    make_access_entry,
    run_in_parallel,
    rows,
    run_sql,
    get_sample_dir,
    fetch_sql_rows,
)

DATASETS = ["messy", "sf0.01"]
ML_JOBS = [
    learning.mine_roles,
    learning.recommend_memberships,
    learning.suggest_products,
]


@pytest.fixture(scope="module")
def folders(messy_dir):
    return {
        "messy": messy_dir,
        "sf0.01": get_sample_dir("sf0.01"),
        "sf0.1": get_sample_dir("sf0.1"),
    }


@pytest.fixture(scope="module")
def learned(spark, folders, tmp_path_factory):
    """Return a function mapping an ML job and dataset to its result rows and an output reader."""

    def run_job(job, dataset: str, output_dir: str):
        result = rows(job(spark, folders[dataset], output_dir))
        return (
            result,
            lambda name: VersionedFolder(spark, f"{output_dir}/{name}").read(),
        )

    cases = [(job, dataset) for job in ML_JOBS for dataset in DATASETS]
    futures = run_in_parallel(
        {
            case: partial(run_job, *case, str(tmp_path_factory.mktemp("model")))
            for case in cases
        }
    )
    return lambda *case: futures[case].result()


@pytest.mark.parametrize("tables", ["messy", "sf0.1"])
def test_approx_distinct_users_is_within_five_percent(spark, folders, tables):
    query = """
        SELECT ['broker', 'application', '', 'all'][grouping(application, broker) + 1],
            coalesce(application, ''), coalesce(broker, ''),
            count(*), count(DISTINCT rtrim(lower(username), '?'))
        FROM stored_feed
        WHERE application IS NOT NULL AND broker IS NOT NULL AND username IS NOT NULL
        GROUP BY ROLLUP (application, broker)
    """
    exact = {row[:4]: row[4] for row in run_sql(query, folders[tables])[1]}
    estimates = rows(feed_analysis.approx_distinct_users(spark, folders[tables]))
    assert [row[:4] for row in estimates] == sorted(exact)
    assert all(
        row[4] == pytest.approx(exact[row[:4]], rel=0.05, abs=2) for row in estimates
    )


@pytest.mark.parametrize("tables", ["messy", "sf0.1"])
def test_approx_heavy_accounts_finds_all_heavy_hitters(spark, folders, tables):
    query = "SELECT rtrim(lower(username), '?'), count(username) FROM stored_feed GROUP BY 1"
    exact = dict(run_sql(query, folders[tables])[1])
    total = sum(exact.values())
    heavy_hitters = rows(feed_analysis.approx_heavy_accounts(spark, folders[tables]))
    assert {row[0] for row in heavy_hitters} >= {
        name for name in exact if exact[name] >= 0.005 * total
    }
    for name, estimate, total_rows in heavy_hitters:
        assert total_rows == total and exact[name] >= 0.004 * total
        assert abs(estimate - exact[name]) <= 0.001 * total


def test_approx_access_quantiles_are_within_rank_error_tolerance(spark, folders):
    entitlement_counts = defaultdict(Counter)
    for broker, username in fetch_sql_rows(
        "collapse_entitlements", folders["sf0.01"], "broker, username"
    ):
        entitlement_counts[broker][username] += 1
    estimates = rows(audits.approx_access_quantiles(spark, folders["sf0.01"]))
    assert [row[0] for row in estimates] == sorted(entitlement_counts)
    for broker, user_count, *quantiles, max_value in estimates:
        values = np.array(list(entitlement_counts[broker].values()))
        assert (user_count, max_value) == (len(values), values.max())
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (values < value).sum() <= (probability + 0.005) * user_count + 1
            assert (
                value in values
                and (values <= value).sum() >= (probability - 0.005) * user_count - 1
            )


@pytest.mark.parametrize("tables", DATASETS)
def test_mined_roles_have_bounded_count_low_inertia_and_exact_distances(
    learned, folders, tables
):
    result, read_output = learned(learning.mine_roles, tables)
    projects_by_user = defaultdict(set)
    for *user_key, project in fetch_sql_rows(
        "held_rights", folders[tables], "broker, username, project_key"
    ):
        projects_by_user[tuple(user_key)].add(project)
    assert [row[:2] for row in result] == sorted(projects_by_user)
    shares = {
        row[:3]: row[3]
        for row in rows(read_output("roles"), "broker", "role_id", "project", "share")
    }

    single_role_inertia = 0.0
    for broker in {row[0] for row in result}:
        users = [row for row in result if row[0] == broker]
        projects = sorted(set().union(*(projects_by_user[row[:2]] for row in users)))
        vectors = np.array(
            [
                [project in projects_by_user[row[:2]] for project in projects]
                for row in users
            ],
            float,
        )
        role_ids = np.array([row[2] for row in users])
        assert len(set(role_ids)) <= math.ceil(len(users) / 10)
        for vector, (_, _, role_id, project_count, distance) in zip(vectors, users):
            centroid = vectors[role_ids == role_id].mean(axis=0)
            assert set(role_ids[(vectors == vector).all(axis=1)]) == {role_id}
            assert (project_count, distance) == pytest.approx(
                (vector.sum(), ((vector - centroid) ** 2).sum())
            )
            assert np.allclose(
                [shares.get((broker, role_id, project), 0) for project in projects],
                centroid,
            )
        single_role_inertia += vectors.var(axis=0).sum() * len(users)
    if len(result) >= 1000:
        assert sum(row[4] for row in result) <= 0.2 * single_role_inertia


@pytest.mark.parametrize("tables", DATASETS)
def test_recommendations_outperform_popularity_baseline(learned, folders, tables):
    result, read_output = learned(learning.recommend_memberships, tables)
    query = """
        SELECT broker, user_id, group_id, bool_or(added_at IS NULL OR added_at < '2025-06-01')
        FROM memberships JOIN user_groups USING (broker, group_id)
        JOIN accounts USING (broker, user_id)
        WHERE is_disabled = 'N' AND lower(rtrim(group_name, ' ')) <> 'public'
        GROUP BY ALL
    """
    memberships = run_sql(query, folders[tables])[1]
    train, holdout = (
        {row[:3] for row in memberships if row[3] is is_train}
        for is_train in (True, False)
    )
    group_sizes = Counter((broker, group) for broker, _, group in train)
    ranked_groups = sorted(group_sizes, key=lambda group: (-group_sizes[group], group))
    baseline = set()
    for broker, user in {pair[:2] for pair in train}:
        candidates = [
            (broker, user, group)
            for group_broker, group in ranked_groups
            if group_broker == broker
        ]
        baseline |= set([pair for pair in candidates if pair not in train][:3])

    recommended = {(broker, user, group) for broker, user, _, group, _ in result}
    assert len(recommended) == len(result) and not recommended & train
    for previous, row in zip([(None, None), *result], result):
        same_user = previous[:2] == row[:2]
        assert (
            (row[2] == previous[2] + 1 <= 3 and row[4] <= previous[4])
            if same_user
            else row[2] == 1
        )
    hits = len(recommended & holdout)
    baseline_hits = len(baseline & holdout)
    assert rows(read_output("evaluation")) == [(len(holdout), hits, baseline_hits)]
    if len(holdout) >= 500:
        assert hits >= 2 * baseline_hits


@pytest.mark.parametrize("tables", DATASETS)
def test_product_suggestions_are_accurate_on_holdout_projects(learned, folders, tables):
    result, read_output = learned(learning.suggest_products, tables)
    assignments = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(
            "assign_contacts",
            folders[tables],
            "broker, project_id, rule_order, product",
        )
    }
    rule_matches = fetch_sql_rows(
        "contact_rule_matches",
        folders[tables],
        "broker, project_id, rule_order, prefix",
    )
    labelled = {
        row[:2] for row in rule_matches if row[3] and row[2] == assignments[row[:2]][0]
    }
    expected = [
        (*project, "holdout")
        for project in labelled
        if project[1] > 0 and project[1] % 5 == 1
    ]
    expected += [
        (*project, "unassigned")
        for project in assignments
        if assignments[project][0] is None
    ]
    assert [row[:3] for row in result] == sorted(expected)
    assert all(row[4] is None if row[3] is None else 0 <= row[4] <= 1 for row in result)

    is_correct = [
        row[3] == assignments[row[:2]][1] for row in result if row[2] == "holdout"
    ]
    assert rows(read_output("evaluation")) == [
        (len(is_correct), pytest.approx(np.mean(is_correct)))
    ]
    if len(is_correct) >= 50:
        assert np.mean(is_correct) >= 0.8


def test_saved_product_model_scores_new_project(learned, estate_of):
    model_df = learned(learning.suggest_products, "sf0.01")[1]("model")
    reliable_words_df = model_df.filter(
        "feature RLIKE '^[a-z]{7,}$' AND reliability > 0.8"
    )
    family, word, product = rows(
        reliable_words_df, "broker_family", "feature", "suggested_product"
    )[0]
    estate = estate_of(projects=[(family, 1, f"Archive - {word.upper()}", "Y")])
    features_df = products.extract_features(estate.projects, estate.entries("project"))
    assert rows(products.suggest(model_df, features_df), "suggested_product") == [
        (product,)
    ]


def test_access_retained_after_transfer_has_highest_anomaly_score(spark, data_dir_of):
    users = range(24)
    data_dir = data_dir_of(
        accounts=[("b", user, f" U{user}", None, "Y", "N") for user in users],
        employees=[
            {"account": f"u{user}", "department": f"D{user % 2}"} for user in users[:-1]
        ]
        * 2,
        user_groups=[("b", group, "Team") for group in range(3)],
        memberships=[("b", user, user % 2) for user in users] + [("b", 4, 2)],
        projects=[("b", project, f"P{project}", "Y") for project in range(2)],
        lifecycle_states=[("b", project, project, "Dev") for project in range(2)],
        access_entries=[
            make_access_entry("project", min(group, 1), group, can_view="Y")
            for group in range(3)
        ],
    )
    scored = rows(
        learning.score_unusual_access(spark, data_dir),
        "rank",
        "username",
        "project",
        "score",
    )
    assert len(scored) == 25 and scored[0][:3] == (1, "u4", "p1")
    assert [row[0] for row in scored] == [
        1 + sum(other[3] > row[3] for other in scored) for row in scored
    ]
    assert scored[0][3] > scored[1][3] + 1


def test_smaller_secondary_group_is_used_as_peer_group(spark, data_dir_of):
    users, pilot_users = range(40), range(8)
    members = {0: users, 1: pilot_users, 2: [39]}
    data_dir = data_dir_of(
        accounts=[("b", user, f"u{user}", None, "Y", "N") for user in users],
        employees=[{"account": f"u{user}", "department": "D"} for user in users],
        user_groups=[("b", 0, "Everyone"), ("b", 1, "Pilot"), ("b", 2, "Leftover")],
        memberships=[
            ("b", user, group) for group in members for user in members[group]
        ],
        projects=[("b", 1, "P", "Y")],
        lifecycle_states=[("b", 1, 1, "Dev")],
        access_entries=[
            make_access_entry("project", 1, group, can_view="Y") for group in (1, 2)
        ],
    )
    scored = rows(
        learning.score_unusual_access(spark, data_dir), "rank", "username", "team_id"
    )
    assert scored[0][:2] == (1, "u39") and scored[1:] == [
        (2, f"u{user}", 1) for user in pilot_users
    ]


def make_disjoint_teams(team_count: int, projects_per_team: int) -> np.ndarray:
    """Build an access matrix: each user has 95% of their team's projects and one common to all."""
    rng = random.Random(0)
    access_matrix = np.zeros((2000, team_count * projects_per_team + 1))
    access_matrix[:, -1] = 1
    for user, row in enumerate(access_matrix):
        team_projects = range(
            user % team_count * projects_per_team,
            (user % team_count + 1) * projects_per_team,
        )
        row[rng.sample(team_projects, projects_per_team * 95 // 100)] = 1
    return access_matrix


def make_overlapping_teams(team_count: int) -> np.ndarray:
    """Build a 100-project access matrix: each user has 18 of their team's 20 and one at random."""
    rng = random.Random(0)
    access_matrix = np.zeros((2000, 100))
    projects_by_team = [rng.sample(range(100), 20) for _ in range(team_count)]
    for user, row in enumerate(access_matrix):
        row[
            [*rng.sample(projects_by_team[user % team_count], 18), rng.randrange(100)]
        ] = 1
    return access_matrix


def spread_left_by_roles(spark, reach: np.ndarray) -> float:
    """Return the mined roles' inertia (sum of squared distances) relative to a single role's."""
    users, project_keys = (indices.astype(str) for indices in reach.nonzero())
    table = pa.table(
        {"broker": ["b"] * len(users), "username": users, "project_key": project_keys}
    )
    assignments = rows(
        roles.mine_roles(spark.createDataFrame(table)).users, "role_id", "distance"
    )
    assert (
        len(assignments) == len(reach)
        and len({role_id for role_id, _ in assignments}) <= len(reach) / 10
    )
    return (
        sum(distance for _, distance in assignments)
        / reach.var(axis=0).sum()
        / len(reach)
    )


def test_role_mining_fits_noisy_teams_of_varying_size_and_overlap(spark):
    cases = [(make_disjoint_teams(*shape), 0.15) for shape in [(2, 100), (200, 20)]]
    cases += [(make_overlapping_teams(team_count), 0.18) for team_count in (150, 190)]
    tasks = {
        i: partial(spread_left_by_roles, spark, matrix)
        for i, (matrix, _) in enumerate(cases)
    }
    for case_index, future in run_in_parallel(tasks).items():
        assert future.result() <= cases[case_index][1]


def test_recommends_team_groups_despite_small_unrelated_groups(spark, data_dir_of, out):
    users = range(2000)
    team_memberships = [
        (
            "b",
            user,
            user % 10 * 3 + offset,
            make_timestamp(days=200 if offset == user // 10 % 3 else 0),
        )
        for user in users
        for offset in range(3)
    ]
    noise_memberships = [("b", user, 1000 + user // 2) for user in users]
    noise_memberships += [("b", user, 2000 + (user + 1) % 2000 // 2) for user in users]
    data_dir = data_dir_of(
        accounts=[("b", user, f"u{user}", None, "Y", "N") for user in users],
        user_groups=[("b", group, "Team") for group in range(3000)],
        memberships=team_memberships + noise_memberships,
    )
    learning.recommend_memberships(spark, data_dir, out)
    ((holdout_count, hits, _),) = rows(
        VersionedFolder(spark, f"{out}/evaluation").read()
    )
    assert holdout_count == 2000 and hits > 0.9 * holdout_count
