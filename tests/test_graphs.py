"""Tests that compare the iterative jobs with single-machine reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from grantscope.plans import groups, organisation, sql
from tests.support import assert_matches_sql, make_access_entry, rows, fetch_sql_rows


def make_cyclic_hierarchy() -> list[dict]:
    """Build a hierarchy with a deep chain, varied-length cycles with tails, and random reports."""
    rng = random.Random(5)
    names = [f"e{i}" for i in rng.sample(range(1000), 160)]
    managers = {i: i + 1 for i in range(110)} | {
        40: 40,
        42: 41,
        45: 43,
        53: 46,
        109: 90,
    }
    managers |= {i: rng.randrange(i) for i in range(110, 160)}
    return [
        {"account": names[employee], "manager_dn": f"CN={names[manager]},OU=x"}
        for employee, manager in managers.items()
    ]


@pytest.mark.parametrize(
    "job", [organisation.manager_chains, organisation.manager_access_rollup]
)
def test_hierarchy_jobs_handle_deep_chains_and_cycles(spark, data_dir_of, job):
    data_dir = data_dir_of(employees=make_cyclic_hierarchy())
    assert assert_matches_sql(
        job(spark, data_dir), sql.build_query(job.__name__), data_dir
    )


def test_account_clusters_match_reference_connected_components(spark, data_dir_of):
    rng = random.Random(2)
    users = rng.sample(range(-50, 500), 120)
    group_ids = rng.sample(range(1, 500), 110)
    edges = [(users[i + offset], group_ids[i]) for i in range(60) for offset in (0, 1)]
    edges += [(rng.choice(users[61:]), rng.choice(group_ids[60:])) for _ in range(60)]
    disabled_user = users[20]
    data_dir = data_dir_of(
        accounts=[
            (broker, user, "x", None, "Y", "Y" if user == disabled_user else "N")
            for broker in "bc"
            for user in users
        ],
        user_groups=[
            ("b", 0, "PUBLIC "),
            *(("b", group_id, "Team") for group_id in group_ids),
        ],
        memberships=[("b", *edge) for edge in edges + [(user, 0) for user in users]],
    )

    components = {user: {user} for user in users if user != disabled_user}
    for group_id in group_ids:
        merged = set().union(
            *(
                components[user]
                for user, group in edges
                if group == group_id and user in components
            )
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        ("b", user, min(components[user]), len(components[user])) for user in components
    ]
    expected += [("c", user, user, 1) for user in components]
    assert rows(groups.account_clusters(spark, data_dir)) == sorted(expected)


def run_sequential_greedy(data_dir: str) -> list[tuple]:
    group_rights_by_account = defaultdict(lambda: defaultdict(set))
    for broker, user, group, *right in fetch_sql_rows("membership_rights", data_dir):
        group_rights_by_account[broker, user][group].add(tuple(right))
    selected_groups = []
    for account, uncovered in group_rights_by_account.items():
        for order in range(1, len(uncovered) + 1):
            group, new_rights = min(
                uncovered.items(), key=lambda item: (-len(item[1]), item[0])
            )
            if new_rights:
                selected_groups.append((*account, group, order, len(new_rights)))
                uncovered = {
                    candidate: rights - new_rights
                    for candidate, rights in uncovered.items()
                }
    return sorted(selected_groups)


@pytest.fixture
def overlapping_dir(data_dir_of):
    rng = random.Random(3)
    return data_dir_of(
        accounts=[("b", user, "x", None, "Y", "N") for user in range(20)],
        user_groups=[("b", group, "Team") for group in range(25)],
        memberships=[
            ("b", user, group)
            for user in range(20)
            for group in rng.sample(range(25), user)
        ],
        projects=[("b", project, "P", "Y") for project in range(30)],
        lifecycle_states=[("b", project, project, "Dev") for project in range(30)],
        access_entries=[
            make_access_entry(
                "project",
                rng.randrange(30),
                rng.randrange(25),
                can_view="Y",
                can_update=rng.choice("YNN"),
            )
            for _ in range(110)
        ],
    )


@pytest.mark.parametrize("tables", ["messy_dir", "overlapping_dir"])
def test_group_cover_matches_sequential_greedy_set_cover(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert rows(groups.minimal_group_cover(spark, data_dir)) == run_sequential_greedy(
        data_dir
    )


def test_similar_groups_finds_all_pairs_among_near_duplicates(spark, data_dir_of):
    rng = random.Random(4)
    base_groups = [rng.sample(range(60), size) for size in (3, 4, 5, 9, 10, 16, 40)]
    member_sets = [
        {*members[rng.randrange(3) :], *rng.sample(range(60), rng.randrange(3))}
        for members in base_groups * 9
    ]
    data_dir = data_dir_of(
        accounts=[("b", user, "x", None, "Y", "N") for user in range(60)],
        user_groups=[("b", group, "Team") for group in range(len(member_sets))],
        memberships=[
            ("b", user, group)
            for group, members in enumerate(member_sets)
            for user in members
        ],
    )
    similar_df = groups.similar_groups(spark, data_dir)
    assert (
        assert_matches_sql(similar_df, sql.build_query("similar_groups"), data_dir) > 50
    )
