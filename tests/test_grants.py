"""Tests for grant rules and merging grants into entitlements, with manually computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grantscope.functions import rules as R
from grantscope.functions.text import merge_tokens, merge_tokens_by_substring
from grantscope.operators.entitlements import build_all_entitlements
from grantscope.operators.grants import list_grants
from tests.support import make_access_entry, rows


@pytest.fixture
def team(estate_of):
    """Return an estate factory. By default ann and bob are in group 1 and project 1 has state 1."""
    base_tables = {
        "accounts": [
            ("b", i, name, "Pat Doe", "Y", "N")
            for i, name in enumerate(["ann", "bob", "cy"])
        ],
        "user_groups": [("b", 1, "Team")],
        "memberships": [("b", 0, 1), ("b", 1, 1)],
        "projects": [("b", 1, "X", "Y"), ("b", 2, "Y", "N")],
        "lifecycle_states": [("b", 1, 1, "Dev")],
    }
    return lambda **overrides: estate_of(**base_tables | overrides)


EXECUTE_GATE_ENTRY = make_access_entry("project", 2, 1, can_execute="Y")


def test_administrators_can_access_projects_with_positive_id_and_lifecycle_state(team):
    estate = team(
        user_groups=[("b", 1, "ADMINISTRATOR ")],
        memberships=[("b", 0, 1)],
        projects=[
            ("b", 0, "Template", "Y"),
            ("b", 1, "X", "Y"),
            ("b", 2, "Stateless", "Y"),
            ("c", 1, "Far", "Y"),
        ],
        lifecycle_states=[("b", 1, 1, "Dev"), ("b", 2, 0, "Dev"), ("c", 1, 1, "Dev")],
    )
    assert rows(list_grants(estate), "project", "username", "access") == [
        ("X", "ann", "SECURE,ADMIN,UPDATE,READ,UDP,VIEW,PROMOTE")
    ]


def test_checkout_modes_determine_read_and_update_access(team):
    modes = ["NNN", "NNY", "YNY"]
    estate = team(
        memberships=[("b", 0, 1)],
        lifecycle_states=[("b", i, 1, mode) for i, mode in enumerate(modes)],
        state_processes=[
            ("b", i, i, "CheckOutProcess", *mode) for i, mode in enumerate(modes)
        ],
        access_entries=[
            EXECUTE_GATE_ENTRY,
            *(make_access_entry("process", i, 1, can_execute="Y") for i in range(3)),
        ],
    )
    grants_df = list_grants(estate, R.CHECKOUT_RULES, by_state=True)
    assert rows(grants_df, "state_name", "access") == [
        ("NNN", "READ"),
        ("NNN", "UPDATE"),
        ("YNY", "UPDATE"),
    ]


def test_execute_access_on_inactive_project_satisfies_execute_gate(team):
    estate = team(
        memberships=[("b", 0, 1), ("b", 1, 1), ("b", 1, 7)],
        state_processes=[("b", 1, 1, "PromoteProcess")],
        access_entries=[
            make_access_entry("project", 2, 7, can_execute="Y"),
            make_access_entry("process", 1, 1, can_execute="Y"),
        ],
    )
    assert rows(list_grants(estate, [R.PROMOTE]), "project", "username") == [
        ("X", "bob")
    ]


def test_approval_requires_approver_entry_and_execute_access(team):
    approver_entries = [
        make_access_entry("approver", 1, user_id=0),
        make_access_entry("approver", 1, user_id=2),
    ]
    estate = team(
        state_processes=[("b", 1, 1, "ApproveProcess")],
        access_entries=[
            EXECUTE_GATE_ENTRY,
            make_access_entry("process", 1, 1, can_execute="Y"),
            *approver_entries,
        ],
    )
    assert rows(list_grants(estate, [R.APPROVE]), "username") == [("ann",)]


def test_project_pattern_is_case_insensitive_and_does_not_affect_execute_gate(team):
    estate = team(
        memberships=[("b", 0, 1)],
        projects=[("b", 1, "alpha", "Y"), ("b", 2, "Beta", "Y")],
        lifecycle_states=[("b", 1, 1, "Dev"), ("b", 2, 2, "Dev")],
        state_processes=[("b", 1, 1, "UDPProcess")],
        access_entries=[
            EXECUTE_GATE_ENTRY,
            make_access_entry("process", 1, 1, can_execute="Y"),
        ],
    )
    assert rows(list_grants(estate, pattern="A%"), "project", "access") == [
        ("alpha", "UDP")
    ]


def test_users_with_same_real_name_have_separate_entitlements(team):
    estate = team(
        user_groups=[("b", 1, "Ops,Build"), ("b", 2, "G2")],
        memberships=[("b", 0, 1), ("b", 1, 2)],
        access_entries=[
            make_access_entry("project", 1, group, can_update="Y") for group in (1, 2)
        ],
    )
    assert rows(
        build_all_entitlements(estate), "username", "access", "group_names"
    ) == [
        ("ann", "ADMIN;VIEW", "Ops;Build"),
        ("bob", "ADMIN;VIEW", "G2"),
    ]


def test_every_rule_bitmask_decodes_to_deduplicated_rights_of_sorted_grants(spark):
    bitmasks_df = spark.range(2, 1 << 16, 2).select(
        F.col("id").cast("int").alias("rules")
    )
    for bitmask, in_grant_order, in_name_order in rows(
        bitmasks_df.select("rules", R.rights_in_grant_order(), R.sorted_rights())
    ):
        access_strings = sorted(
            rule.access for rule in R.ALL_RULES if bitmask & rule.bit
        )
        expected = list(dict.fromkeys(",".join(access_strings).split(",")))
        assert (in_grant_order.split(";"), in_name_order.split(";")) == (
            expected,
            sorted(expected),
        )


def test_only_substring_merge_drops_token_contained_in_another(spark):
    token_lists = F.lit(["CM Administrator", "Administrator,,Dev"])
    merged_df = spark.range(1).select(
        merge_tokens(token_lists), merge_tokens_by_substring(token_lists)
    )
    assert rows(merged_df) == [
        ("CM Administrator;Administrator;Dev", "CM Administrator;Dev")
    ]
