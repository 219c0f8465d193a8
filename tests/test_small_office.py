"""Tests that run jobs on a small office dataset with hand-computed expected rows.

In broker ``b``, ann and bob are developers on Kit and ann is the lead. Only release 2 of Kit is
active. The guest accounts cy and gone have update access to Web, whose reviewer has left the
company. In ``c_east``, ann has view access to Far.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pytest

from grantscope.plans.catalog import JOBS
from grantscope.sources.versioned import VersionedFolder
from tests.support import (
    make_timestamp,
    make_access_entry,
    make_feed_row,
    run_in_parallel,
    registry,
    rows,
    write_tables,
)

LEAD = "APPROVE;PROMOTE;SECURE;UPDATE;VIEW"
DEVELOPER = "APPROVE;UPDATE;VIEW"
MANAGERS = {
    "Ann": "LEFT",
    "bob": "boss",
    "left": "mid",
    "mid": "boss",
    "x": "y",
    "y": "x",
}
CONTACT_MAPPING_LINES = [
    "BROKER,PROJECT,OWNER,STATUS",
    "b,Kit R2*,zoe,active",
    "b,K*,BOB,active",
    "b,W*,,active",
    "C_east,,cy,EOL",
    "b,short",
]


def make_published_row(project: str, username: str, access: str, **fields) -> dict:
    attributes = f"external=Y;access={access}"
    return make_feed_row(
        project=project, username=username, user_attributes=attributes, **fields
    )


OFFICE_TABLES = {
    "brokers": [("b", "prod-1")],
    "directory_accounts": [("ann",), ("bob",), ("Boss",)],
    "accounts": [
        ("b", 1, "ann", "Ann", "Y", "N"),
        ("b", 2, "Bob", "Bob", "Y", "N"),
        ("b", 3, "cy", "Cy", "N", "N"),
        ("b", 4, "dee", "Dee", "Y", "Y"),
        ("b", 5, "gone", None, "Y", "N"),
        ("c_east", 1, "ann", "Ann", "Y", "N"),
    ],
    "user_groups": [
        ("b", 1, "Devs"),
        ("b", 2, "Leads"),
        ("b", 3, "CM Administrator"),
        ("b", 4, "Guests"),
        ("c_east", 1, "Devs"),
    ],
    "memberships": [
        *(("b", user, 1) for user in (1, 1, 2, 4)),
        *(("b", 1, group) for group in (2, 3)),
        *(("b", user, 4) for user in (3, 5)),
        ("c_east", 1, 1),
    ],
    "projects": [
        ("b", 1, "Kit R1", "Y"),
        ("b", 2, "Kit R2", "Y"),
        ("b", 3, "Web", "Y"),
        ("b", 4, "Zed", "Y"),
        ("b", 5, "Old", "N"),
        ("c_east", 1, "Far", "Y"),
    ],
    "lifecycle_states": [
        ("b", 1, 1, "Dev"),
        ("b", 2, 2, "Dev"),
        ("b", 3, 2, "Prod"),
        ("b", 4, 3, "Dev"),
        ("c_east", 1, 1, "Dev"),
    ],
    "state_processes": [
        ("b", 1, 2, "CheckInProcess"),
        ("b", 2, 2, "ApproveProcess"),
        ("b", 3, 3, "PromoteProcess"),
        ("b", 4, 3, "ApproveProcess"),
    ],
    "access_entries": [
        *(
            make_access_entry("project", *pair, can_view="Y")
            for pair in [(1, 1), (2, 3)]
        ),
        *(
            make_access_entry("project", project, 1, can_execute="Y")
            for project in (2, 2, 5, 99)
        ),
        *(
            make_access_entry("project", *pair, can_secure="Y")
            for pair in [(2, 2), (4, 2), (4, 4), (5, 2)]
        ),
        make_access_entry("project", 3, 4, can_update="Y"),
        *(
            make_access_entry("process", *pair, can_execute="Y")
            for pair in [(1, 1), (2, 2), (3, 2), (4, 1)]
        ),
        make_access_entry("approver", 2, 2),
        make_access_entry("approver", 4, user_id=2),
        make_access_entry("project", 1, 1, can_view="Y", broker="c_east"),
    ],
    "contact_lines": [
        *registry(
            "Kit|b/kit*|Ann;left;bob|Y|R2;r3",
            "Early|b/web|x|Y|",
            "Site|b/w*|Left|Y|",
            "Ghost|b/none*||E|",
            "Away|d||Y|",
        ),
        *(
            ("mapping.csv", line_no, f"{line}\r")
            for line_no, line in enumerate(CONTACT_MAPPING_LINES, 1)
        ),
    ],
    "employees": [
        {
            "account": "boss",
            "company": "Acme",
            "status": "Staff",
            "manager_dn": "no comma",
        },
        *(
            {"account": name, "manager_dn": f"CN={MANAGERS[name]},OU=People"}
            for name in MANAGERS
        ),
        *({"account": name, "department": "Dev"} for name in ("ann", "bob")),
    ],
    "stored_feed": [
        make_published_row("Kit R1", "ann", "VIEW"),
        make_published_row("Kit R2", "ann", "ADMIN"),
        make_published_row(
            "Kit R2",
            "ann",
            "VIEW;READ;VIEW;group=A;B",
            loaded_at=make_timestamp(days=1),
        ),
        make_published_row("KIT R2", "bob", DEVELOPER, app_instance="test-1"),
        make_published_row("Web", "cy?", "VIEW;ADMIN", app_instance="PROD-2"),
        make_published_row("Web", "gone", "VIEW;ADMIN", application="Other"),
        make_feed_row(
            username="odd", user_attributes="access=VIEW", entitlement_attributes="X"
        ),
    ],
}
# Groups 1 and 2 share four of five members; group 3 shares only three. All members of group 1
# are added within 25 minutes.
GROUP_TABLES = {
    "accounts": [("b", user, f"u{user}", None, "Y", "N") for user in range(5)],
    "user_groups": [("b", group, "Team") for group in (1, 2, 3)],
    "memberships": [
        ("b", user, group, make_timestamp(minutes=20 + 6 * user))
        for group in (1, 2, 2, 3)
        for user in range(6 - group)
    ],
}


class JobCase(NamedTuple):
    """A job's ``expected`` rows after filtering by ``where`` and selecting ``columns``."""

    expected: list[tuple]
    columns: str = ""
    where: str = "true"


def get_min_hash_entitlement(
    projects: list[str], users: list[str]
) -> tuple[str, str, str]:
    entitlements = [("b", project, user) for project in projects for user in users]
    return min(
        entitlements,
        key=lambda fields: sha256("|".join(fields).lower().encode()).digest(),
    )


OWNERSHIP_CASES = {
    "load_contact_mapping": JobCase(
        [
            (2, "b", "kit r2", "active", "zoe", False),
            (3, "b", "k", "active", "BOB", False),
            (4, "b", "w", "active", "fallback", True),
            (5, "c", None, "inactive", "cy", False),
        ]
    ),
    "contact_rule_matches": JobCase(
        [(1, 1, "inactive"), (2, 1, "active"), (3, 2, "active"), (3, 3, "active")],
        "project_id rule_order status",
    ),
    "assign_owners_from_mapping": JobCase(
        [
            ("Far", 5, "inactive", "inactive"),
            ("Kit R1", 3, "active", "BOB"),
            ("Kit R2", 3, "active", "BOB"),
            ("Old", None, "unassigned", ""),
            ("Web", 4, "active", "fallback"),
            ("Zed", None, "unassigned", ""),
        ],
        "project rule_order status contact",
    ),
    "ownership_disagreements": JobCase(
        [
            ("b", 1, "Kit R1", "lifecycle", "inactive", "BOB"),
            ("b", 3, "Web", "owner", "Left", "fallback"),
            ("c_east", 1, "Far", "mapping_only", "", "inactive"),
        ]
    ),
    "contact_rule_usage": JobCase(
        [
            (1, "Kit", 2, 2, "effective"),
            (2, "Early", 1, 0, "shadowed"),
            (3, "Site", 1, 1, "effective"),
            (4, "Ghost", 0, 0, "unused"),
            (5, "Away", 0, 0, "unused"),
        ]
    ),
    "departed_approvers": JobCase([("left", 2, 1, 1)]),
    "reviewer_escalation": JobCase([("b", 3, "left", "boss", 2)]),
    "project_owners": JobCase([("b", "Kit R2", "ann"), ("b", "Zed", "ann")]),
    "products_without_contact": JobCase(
        [("b", "Ghost", "")], "broker_family product project"
    ),
    "brokers_without_contact": JobCase(
        [("c", "", "")], "broker_family product project"
    ),
    "retire_projects": JobCase(
        [("b", 1, "Kit R1", "N", True), ("b", 5, "Old", "N", False)],
        where="retired OR is_active != 'Y'",
    ),
}
ACCESS_CASES = {
    "execute_gate": JobCase([("b", 1, 2), ("b", 2, 2), ("b", 4, 2)]),
    "unmapped_users": JobCase([("b", "cy", 1, 0, False), ("b", "gone", 1, 0, True)]),
    "entitlement_report_by_state": JobCase(
        [
            ("Dev", "ann", "APPROVE;SECURE;UPDATE;VIEW", "Leads;Devs;CM Administrator"),
            ("Dev", "bob", "UPDATE;VIEW", "Devs"),
            ("Prod", "ann", "PROMOTE;SECURE;VIEW", "Leads;CM Administrator;Devs"),
            ("Prod", "bob", "APPROVE;VIEW", "Devs"),
        ],
        "state_name username access group_names",
        "project = 'Kit R2'",
    ),
    "duty_conflicts": JobCase([("b", "kit r2", "dev", "ann", False, False)]),
    "leaver_exposure": JobCase([("b", "gone", 1, 1, 0, "ADMIN;VIEW")]),
    "self_review_conflicts": JobCase([("b", "Kit R2", "ann", LEAD, "Kit", "left")]),
    "peer_outliers": JobCase([("c_east", "Far", "ann", "VIEW", "Dev", 2, 1)]),
    "reviewer_workload": JobCase(
        [("Unknown", 1, 1, 1, 0, 0), ("ann", 2, 1, 2, 1, 0), ("left", 2, 1, 2, 2, 2)]
    ),
    "person_access_profile": JobCase(
        [
            ("ann", "Dev", 2, 3, 1, LEAD),
            ("bob", "Dev", 1, 2, 0, DEVELOPER),
            ("cy", None, 1, 1, 1, "ADMIN;VIEW"),
            ("gone", None, 1, 1, 1, "ADMIN;VIEW"),
        ]
    ),
    "access_rollup": JobCase(
        [
            ("all", "", "", "VIEW", 7, 4, 4),
            ("broker", "b", "", "VIEW", 6, 4, 3),
            ("broker", "c_east", "", "VIEW", 1, 1, 1),
            ("product", "b", "Kit", "VIEW", 4, 2, 2),
            ("product", "b", "Site", "VIEW", 2, 2, 1),
            ("product", "c_east", "", "VIEW", 1, 1, 1),
        ],
        where="access_right = 'VIEW'",
    ),
    "audit_sample": JobCase(
        [
            (*get_min_hash_entitlement(["Kit R1", "Kit R2"], ["ann", "bob"]), 4),
            (*get_min_hash_entitlement(["Web"], ["cy", "gone"]), 2),
            ("c_east", "Far", "ann", 1),
        ],
        "broker project username stratum_size",
    ),
    "stream_privileged_grants": JobCase(
        [
            ("b", 2, 1, 2, "SECURE"),
            ("b", 3, 3, 4, "ADMIN"),
            ("b", 3, 5, 4, "ADMIN"),
            ("b", 4, 1, 2, "SECURE"),
            ("b", 4, 3, 4, "SECURE"),
            ("b", 4, 5, 4, "SECURE"),
        ]
    ),
    "duplicate_groups": JobCase(
        [("b", 2, "Leads", 1, 2, 2), ("b", 3, "CM Administrator", 1, 2, 2)]
    ),
    "membership_removal_impact": JobCase(
        [
            ("b", 1, 1, 3, 2, "needed"),
            ("b", 1, 2, 4, 3, "needed"),
            ("b", 1, 3, 1, 0, "redundant"),
            ("b", 2, 1, 4, 4, "needed"),
            ("b", 3, 4, 2, 2, "needed"),
            ("b", 5, 4, 2, 2, "needed"),
            ("c_east", 1, 1, 1, 1, "needed"),
        ]
    ),
}
STAFF_CASES = {
    "manager_account": JobCase(
        [("Ann", "left"), ("ann", None), ("boss", "")],
        "account manager_name",
        "lower(account) IN ('ann', 'boss')",
    ),
    "resolve_managers": JobCase(
        [("ann", None, None), ("ann", "left", "left"), ("boss", "", None)],
        where="account IN ('ann', 'boss')",
    ),
    "employee_defaults": JobCase(
        [
            ("ann", "Unassigned", "Dev", "N/A", None),
            ("boss", "Acme", "Unassigned", "N/A", "Active (Staff)"),
        ],
        where="account IN ('ann', 'boss')",
    ),
    "manager_chains": JobCase(
        [
            ("ann", "left", "boss", 3, False),
            ("bob", "boss", "boss", 1, False),
            ("boss", None, "boss", 0, False),
            ("left", "mid", "boss", 2, False),
            ("mid", "boss", "boss", 1, False),
            ("x", "y", None, None, True),
            ("y", "x", None, None, True),
        ]
    ),
    "manager_access_rollup": JobCase(
        [
            ("boss", 2, 4, 5, 1),
            ("left", 1, 1, 3, 1),
            ("mid", 1, 2, 3, 1),
            ("x", 1, 1, 0, 0),
            ("y", 1, 1, 0, 0),
        ]
    ),
}
FEED_CASES = {
    "campaign_scope": JobCase(
        [("ann",), ("ann",), ("ann",), ("cy?",), ("odd",)], "username"
    ),
    "distinct_feed": JobCase([("Kit R1",), ("Kit R2",), ("P",), ("Web",)], "project"),
    "unpack_feed_attributes": JobCase(
        [
            (None, False, None, None, None),
            ("X", True, "Y", "ADMIN", None),
            ("X", True, "Y", "READ;VIEW", "A;B"),
        ],
        "product well_formed is_external rights group_names",
        "project IN ('Kit R2', 'P') OR username = 'gone'",
    ),
    "access_drift": JobCase(
        [
            ("b", "kit r1", "ann", "removed", "", "VIEW"),
            ("b", "kit r2", "ann", "changed", "APPROVE;PROMOTE;SECURE;UPDATE", "READ"),
            ("b", "web", "gone", "added", "ADMIN;VIEW", ""),
            ("c_east", "far", "ann", "added", "VIEW", ""),
        ]
    ),
}
GROUP_CASES = {
    "similar_groups": JobCase([("b", 1, 2, 4, 0.8)]),
    "stream_bulk_additions": JobCase(
        [("b", 1, make_timestamp(minutes=0), make_timestamp(minutes=60), 5)]
    ),
}
CASES = OWNERSHIP_CASES | ACCESS_CASES | STAFF_CASES | FEED_CASES | GROUP_CASES


@pytest.fixture(scope="module")
def office_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("office"), **OFFICE_TABLES)


@pytest.fixture(scope="module")
def results(spark, office_dir, tmp_path_factory):
    groups_dir = write_tables(tmp_path_factory.mktemp("crowd"), **GROUP_TABLES)

    def run_job(job: str, case: JobCase) -> list[tuple]:
        options = {"min_department_size": 2} if job == "peer_outliers" else {}
        result = JOBS[job](
            spark, groups_dir if job in GROUP_CASES else office_dir, **options
        )
        return rows(result.filter(case.where), *case.columns.split())

    return run_in_parallel(
        {job: partial(run_job, job, case) for job, case in CASES.items()}
    )


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == CASES[job].expected


def test_revocation_cascades_to_other_group_rights_and_execute_access(
    spark, office_dir, tmp_path, out
):
    revoked_path = tmp_path / "revoked.tsv"
    revoked_path.write_text(
        "broker\tproject\tusername\nb\tKIT R1 \tAnn\nb\tkit r1\tann\nb\tFar\tbob\n"
    )
    assert rows(
        JOBS["apply_revocations"](spark, office_dir, str(revoked_path), out)
    ) == [
        ("b", "kit r1", "ann", True, "VIEW", ""),
        ("b", "kit r2", "ann", False, "APPROVE;PROMOTE;UPDATE", "SECURE;VIEW"),
    ]
    removed_df = VersionedFolder(spark, f"{out}/removed_memberships").read()
    remaining_df = VersionedFolder(spark, f"{out}/memberships").read()
    assert rows(removed_df) == [("b", 1, 1, "kit r1")]
    assert remaining_df.count() == len(OFFICE_TABLES["memberships"]) - 2
