"""Tests for the audit checks, with manually computed expected results."""

from __future__ import annotations

from grantscope.plans import accounts, audits
from grantscope.sources.versioned import VersionedFolder
from tests.support import make_access_entry, rows

STAYER, LEAVER = 1, 2
TEAM, DELETED_GROUP = 1, 9
BASE_TABLES = {
    "accounts": [
        ("b", STAYER, "ann", None, "Y", "N"),
        ("b", LEAVER, "bob", None, "Y", "N"),
    ],
    "directory_accounts": [("ann",)],
    "user_groups": [("b", TEAM, "Team")],
    "memberships": [
        ("b", STAYER, TEAM),
        ("b", LEAVER, TEAM),
        ("b", STAYER, DELETED_GROUP),
    ],
    "projects": [("b", 1, "Live", "Y"), ("b", 2, "Closed", "N")],
    "lifecycle_states": [("b", 1, 1, "Dev"), ("b", 2, 1, "Prod")],
}
EXECUTE_GATE_ENTRY = make_access_entry("project", 2, TEAM, can_execute="Y")


def make_process_execute_entry(process_id: int, group_id: int = TEAM) -> dict:
    return make_access_entry("process", process_id, group_id, can_execute="Y")


def test_blocked_approvals_reports_each_reason(spark, data_dir_of):
    data_dir = data_dir_of(
        **BASE_TABLES,
        state_processes=[
            ("b", process_id, 1, "ApproveProcess") for process_id in range(1, 5)
        ],
        access_entries=[
            EXECUTE_GATE_ENTRY,
            make_process_execute_entry(1),
            *(make_process_execute_entry(2), make_access_entry("approver", 2, TEAM)),
            *(
                make_process_execute_entry(3),
                make_access_entry("approver", 3, user_id=LEAVER),
            ),
            *(
                make_process_execute_entry(4, DELETED_GROUP),
                make_access_entry("approver", 4, DELETED_GROUP),
            ),
        ],
    )
    assert rows(audits.blocked_approvals(spark, data_dir), "process_id", "reason") == [
        (1, "no_list"),
        (3, "only_orphans"),
        (4, "no_approver"),
    ]


def test_execute_access_via_deleted_group_is_not_reported_as_leak(spark, data_dir_of):
    data_dir = data_dir_of(
        **BASE_TABLES,
        state_processes=[("b", 1, 1, "PromoteProcess")],
        access_entries=[
            EXECUTE_GATE_ENTRY,
            make_process_execute_entry(1),
            make_access_entry("project", 1, DELETED_GROUP, can_execute="Y"),
        ],
    )
    assert rows(audits.execute_gate_leaks(spark, data_dir)) == [
        ("b", 1, LEAVER, "PROMOTE", True)
    ]


def test_rows_with_invalid_foreign_keys_are_quarantined_with_reason(
    spark, data_dir_of, out
):
    data_dir = data_dir_of(
        **BASE_TABLES | {"memberships": [("b", 7, 9), ("b", 7, 9), ("b", STAYER, TEAM)]}
    )
    assert rows(audits.broken_references(spark, data_dir, out)) == [
        ("memberships", "group_id", "b", 9, 2),
        ("memberships", "user_id", "b", 7, 2),
    ]
    quarantined_df = VersionedFolder(spark, f"{out}/quarantine/memberships").read()
    assert rows(quarantined_df.groupBy("reason").count()) == [
        ("group_id 9 is not in user_groups", 2),
        ("user_id 7 is not in accounts", 2),
    ]


def test_orphan_accounts_match_names_within_one_code_point_edit(spark, data_dir_of):
    names = ["LÉE, Ann", "An Lée", "Ann Lee", "Ann Lé😀e", "Nan Lée"]
    data_dir = data_dir_of(
        accounts=[("b", i, f"old{i}", name, "Y", "N") for i, name in enumerate(names)],
        directory_accounts=[("ann",)],
        employees=[("ANN", "Ann", "Lée"), ("gone", "Ann", "Lee")],
    )
    matches_df = accounts.orphan_identity_matches(spark, data_dir)
    assert rows(matches_df, "user_id", "distance") == [(0, 0), (1, 1), (2, 1), (3, 1)]
