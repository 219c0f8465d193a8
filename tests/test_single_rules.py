"""Tests for each grant rule, using one account per matching or non-matching condition."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import pytest

from grantscope.plans.catalog import JOBS
from tests.support import make_access_entry, run_in_parallel, rows, write_tables

UPDATE_PROCESS_NAMES = (
    """CheckIn DeleteVersions CreatePackage ConcurrentMerge CrossEnvMerge DeletePackage
    Demote InteractiveMerge MoveItem MovePackage MovePath RemoveItem RemovePath RenameItem
    RenamePath SwitchPackage TakeSnapshot""".split()
)
OTHER_PROCESSES = ["CompareView", "ListVersion", "Promote", "UDP", "Notify", "Unheard"]
# Job name -> (access granted, expected accounts). Each account is named after its condition.
EXPECTED = {
    "grant_administrator": (
        "SECURE,ADMIN,UPDATE,READ,UDP,VIEW,PROMOTE",
        ["administrator"],
    ),
    "grant_global_secure": ("SECURE", ["sys_secure"]),
    "grant_global_admin": ("ADMIN", ["sys_admin_project", "sys_admin_user"]),
    "grant_global_view": ("VIEW", ["sys_admin_user", "sys_view_project"]),
    "grant_project_secure": ("SECURE", ["can_secure"]),
    "grant_project_admin": ("ADMIN", ["can_update"]),
    "grant_project_view": (
        "VIEW",
        ["can_execute", "can_secure", "can_update", "can_view"],
    ),
    "grant_state_admin": ("ADMIN", ["Ops,Build"]),
    "grant_process_read": ("READ", ["CompareView", "ListVersion"]),
    "grant_checkout_read": ("READ", ["NNN"]),
    "grant_process_update": ("UPDATE", UPDATE_PROCESS_NAMES),
    "grant_checkout_update": ("UPDATE", ["NNN", "NYY", "YNY"]),
    "grant_promote": ("PROMOTE", ["Promote"]),
    "grant_udp": ("UDP", ["Notify", "UDP"]),
}


def make_account_per_condition() -> dict[str, list]:
    tables = defaultdict(list)
    tables["projects"] = [("b", 1, " Kit ", "Y"), ("b", 2, "Gate", "N")]
    tables["lifecycle_states"] = [("b", 1, 1, "Dev")]
    entries = tables["access_entries"] = [
        make_access_entry("project", 2, -1, can_execute="Y")
    ]

    def add_account(name: str, has_execute_access: bool = False, **flags: str) -> int:
        user_id = len(tables["accounts"])
        tables["accounts"].append(("b", user_id, name, None, "Y", "N"))
        tables["user_groups"].append(
            dict(flags, broker="b", group_id=user_id, group_name=name)
        )
        tables["memberships"] += [
            ("b", user_id, group) for group in [user_id] + [-1] * has_execute_access
        ]
        return user_id

    def add_process_account(
        name: str,
        *process_fields: str | None,
        has_execute_access: bool = True,
        can_execute: str = "Y",
    ):
        user_id = add_account(name, has_execute_access)
        tables["state_processes"].append(("b", user_id, 1, *process_fields))
        entries.append(
            make_access_entry("process", user_id, user_id, can_execute=can_execute)
        )

    add_account("Administrator")
    for flag in (
        "sys_secure",
        "sys_admin_project",
        "sys_admin_user",
        "sys_view_project",
    ):
        add_account(flag, **{flag: "Y"})
        add_account(f"not {flag}", **{flag: "y"})
    for flag in ("can_secure", "can_update", "can_view", "can_execute"):
        entries.append(
            make_access_entry("project", 1, add_account(flag), **{flag: "Y"})
        )
        entries.append(
            make_access_entry("project", 1, add_account(f"not {flag}"), **{flag: "N"})
        )
    entries.append(
        make_access_entry("state", 1, add_account("Ops,Build"), can_update="Y")
    )
    entries.append(
        make_access_entry("state", 1, add_account("state viewer"), can_view="Y")
    )
    for process_type in UPDATE_PROCESS_NAMES + OTHER_PROCESSES:
        add_process_account(process_type, f"{process_type}Process")
    for modes in ("NNN", "NNY", "NYY", "YNY"):
        add_process_account(modes, "CheckOutProcess", *modes)
    add_process_account("no modes", "CheckOutProcess")
    add_process_account("outside the gate", "PromoteProcess", has_execute_access=False)
    add_process_account("may not run", "PromoteProcess", can_execute="N")
    return tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rules"), **make_account_per_condition()
    )


@pytest.fixture(scope="module")
def granted(spark, data_dir):
    def run_job(job: str) -> list[tuple]:
        return rows(JOBS[job](spark, data_dir), "username", "access")

    return run_in_parallel({job: partial(run_job, job) for job in EXPECTED})


@pytest.mark.parametrize("job", EXPECTED)
def test_rule_grants_access_only_to_matching_accounts(granted, job):
    access, names = EXPECTED[job]
    assert granted[job].result() == sorted((name.lower(), access) for name in names)


@pytest.mark.parametrize("by_state, state", [(False, "***All***"), (True, "Dev")])
def test_normalized_grants_are_trimmed_and_use_semicolons(
    spark, data_dir, by_state, state
):
    grants_df = JOBS["normalize_grants"](spark, data_dir, by_state)
    all_rights = "SECURE;ADMIN;UPDATE;READ;UDP;VIEW;PROMOTE"
    assert rows(grants_df.filter("username IN ('administrator', 'ops,build')")) == [
        ("b", "Kit", state, "administrator", "Y", "", "Administrator", all_rights),
        ("b", "Kit", state, "ops,build", "Y", "", "Ops;Build", "ADMIN"),
    ]
