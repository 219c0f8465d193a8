"""Generate a small synthetic dataset in which nearly every row covers an edge case."""

from __future__ import annotations

import random
from collections import defaultdict

from grantscope.functions.rules import (
    READ_PROCESSES,
    UPDATE_PROCESSES,
    USER_DEFINED_PROCESSES,
)
from tests.support import make_timestamp

LISTED_BROKERS = [
    "depot10",
    "depot1",
    "Depot2_east",
    "depot2_west",
    "a b/c=%d",
    "007",
    "idle",
]
BROKERS = [*LISTED_BROKERS[:-1], "unlisted"]
LOGINS = [
    *(f"{name}{number:02d}" for name in ("abcde", "fg$hi") for number in range(9)),
    *(
        "ABCDE01",
        " abcde02\t",
        "abcde03?",
        "who?ever??",
        "Mixed04",
        "SVCRELAY",
        "svcrelay",
    ),
    *("build", "émile07", "abcde05\n", "", "fallback"),
]
REAL_NAMES = [
    *(
        "Ann Lee",
        "ann lee ",
        "Lee, Ann",
        "An Lee",
        "Ann Lée",
        "Bo 😀ng",
        "Bo Ong",
        "Ong ,\tBo, Jr",
    ),
    *(
        None,
        "",
        " ",
        'Q "the" \\N\r\nline',
        "\ttab\tbed\r",
        "\uff21",
        "x" * 300,
        "#",
        '"',
        ",",
    ),
]
GROUP_NAMES = [
    *(
        "Administrator",
        "CM Administrator",
        "Public",
        "ADMINISTRATOR  ",
        " Administrator",
    ),
    *(
        "cm administrator ",
        "Dev",
        "Dev Leads",
        " Dev ",
        "Ops,Build",
        "Ops; night,",
        ";",
        "",
        "😀",
    ),
    *("\uff21", "Long " + "é" * 205, "Leads", "Dev\x00"),
]
PROJECT_NAMES = [
    *(
        "Alpha r1.0",
        "ALPHA R1.0",
        " Alpha r1.0\t",
        "Alpha Web r2.0",
        "alpha",
        "A_B 1",
        "AxB 1",
    ),
    *(
        "Beta <b>&'\"",
        "Beta 100%",
        "Émile r1.0",
        "",
        "  ",
        "Gamma|x",
        'Gamma, "two"\nlines',
        "Old",
    ),
]
PATTERNS = [
    "Alpha*",
    "alpha w*",
    "al*",
    "*",
    "",
    "a_b*",
    " Beta * ",
    "*Gam*ma",
    "É*",
    "old",
    "a/b",
]
FAMILIES = ["depot10", "DEPOT1 ", "depot2", "depot2_east", "unlisted", "idle", ""]
APPROVERS = [
    "abcde01",
    "ABCDE02; abcde01",
    "",
    " ; ",
    "FallBack;gone",
    "gone;gone",
    "exempt1",
    "a@b",
]
PROCESS_TYPES = [
    *(READ_PROCESSES + UPDATE_PROCESSES + USER_DEFINED_PROCESSES),
    *["CheckOutProcess", "ApproveProcess", "PromoteProcess"] * 7,
    *(None, "checkinprocess"),
]
USER_ATTRIBUTES = [
    *(
        "external=Y;access=VIEW;READ;group=A;B",
        "external=;access=READ;VIEW;;READ",
        None,
        "",
    ),
    *(
        "external=N;access=;group=",
        "external=Y;access=ADMIN;group=x;group=y\nz",
        "access=VIEW",
    ),
    *(
        "external=Y;x;access=VIEW",
        "External=Y;access=VIEW",
        "external=Y;access=odd;group",
    ),
]


def _add_broker_rows(pick, broker: str, tables: dict[str, list]) -> None:
    def pick_flag(*extra_values: str) -> str | None:
        return pick(["Y", "N", None, *extra_values])

    def make_ids(count: int) -> list[int]:
        """Return IDs reused across brokers. The last has no row, creating dangling foreign keys."""
        return [-1, 0, *range(1, count - 2), 2**40, 9999]

    users = make_ids(28)
    groups = make_ids(16)
    projects = make_ids(18)
    states = make_ids(26)
    processes = make_ids(50)
    for user in users[:-1]:
        account = (
            pick(LOGINS),
            pick(REAL_NAMES),
            pick_flag("Y", "Y", "y"),
            pick_flag(*"N" * 9),
        )
        tables["accounts"].append((broker, user, *account))
    for i, group in enumerate(groups[:-1]):
        name = GROUP_NAMES[i] if i < 3 else pick(GROUP_NAMES)
        tables["user_groups"].append(
            (broker, group, name, *(pick_flag(*"N" * 20) for _ in range(4)))
        )
    memberships = [(pick(users), pick(groups[:-6] + groups[-2:])) for _ in range(45)]
    memberships += [(user, groups[2]) for user in users]
    memberships += [
        (user, groups[-3 - i]) for i in range(4) for user in users[i // 2 : 9]
    ]
    for user, group in memberships + memberships[:5]:
        added_at = pick(
            [
                None,
                make_timestamp(days=170),
                *(make_timestamp(minutes=offset) for offset in (0, 29, 30, 60)),
            ]
        )
        tables["memberships"].append((broker, user, group, added_at))
    for project in projects[:-1]:
        tables["projects"].append(
            (broker, project, pick(PROJECT_NAMES), pick_flag(*"Y" * 6))
        )
    for state in states[:-1]:
        name = pick(["Dev", "DEV", " Dev", "Prod", ""])
        tables["lifecycle_states"].append((broker, state, pick(projects), name))
    for process in processes[:-1]:
        details = (
            pick(states),
            pick(PROCESS_TYPES),
            pick_flag("N"),
            pick_flag("N"),
            pick_flag("N"),
        )
        tables["state_processes"].append((broker, process, *details))
    kinds = (
        ["project"] * 22
        + ["state"] * 8
        + ["process"] * 130
        + ["approver"] * 170
        + ["Project"]
    )
    for kind in kinds:
        foreign_keys = (
            pick([*ids, None]) for ids in (projects, states, processes, groups, users)
        )
        flags = (
            pick_flag(),
            pick_flag(),
            pick_flag(),
            pick_flag(*("YY" if kind == "process" else "")),
        )
        tables["access_entries"] += [(broker, kind, *foreign_keys, *flags)] * pick(
            [1, 1, 2]
        )


def _add_sparse_broker(pick, broker: str, tables: dict[str, list]) -> None:
    """Add an unlisted broker, dropping about a third of its rows for more dangling foreign keys."""
    full_tables: dict[str, list] = defaultdict(list)
    _add_broker_rows(pick, broker, full_tables)
    for table, records in full_tables.items():
        tables[table] += [record for record in records if pick([True, True, False])]


def _make_contact_lines(pick) -> list[tuple]:
    def make_location() -> str:
        return pick(FAMILIES) + pick(
            ["", f"/{pick(PATTERNS)}", f"/{pick(PATTERNS)},{pick(PATTERNS)}"]
        )

    registry = [
        "Product\tLocation\tApprover\tActive\tRelease",
        "",
        "too\tshort",
        "a\tb\tc\td\te\tf",
    ]
    mapping = ["BROKER,PROJECT,OWNER,STATUS\r", "\r", "too,short\r", "a,b,c,d,e\r"]
    for _ in range(40):
        fields = [
            pick(["Kit", " <i>Tool</i> & Co", "", "kit"]),
            f"{make_location()};{make_location()}",
        ]
        fields += [
            pick([*APPROVERS, *LOGINS[:18]]),
            pick(["Y", "Y", "N", "E", "n", " N "]),
        ]
        registry.append("\t".join([*fields, pick(["", "", "R1.; web", " ; "])]))
    for _ in range(16):
        fields = [
            pick(FAMILIES),
            pick(PATTERNS),
            pick(APPROVERS),
            pick(["active", "EOL", "?"]),
        ]
        mapping.append(",".join(fields) + "\r")
    files = {
        "registry.tsv": registry,
        "mapping.csv": mapping,
        "notes.txt": registry[4:6],
    }
    return [
        (name, 3 * i - 9, line) for name in files for i, line in enumerate(files[name])
    ]


def _make_employees(pick) -> list[tuple]:
    employees = []
    for account in [*LOGINS, *LOGINS[:4], None]:
        manager = pick([*LOGINS, "stranger"])
        dn_variants = [
            f"CN={manager},OU=People",
            f"cn= {manager.upper()} ,ou=x",
            f"CN={manager}\\, Jr,OU=x",
        ]
        names = (pick(["Ann", "Bo", "", None]), pick(["Lee", "Ong", "LEE", None]))
        job = (
            pick(["Works", None]),
            pick([*"AAAB", "", None]),
            None,
            pick(["Dev", "Lead", None]),
        )
        manager_dn = pick(
            [*dn_variants[:2] * 5, dn_variants[2], f"CN={manager}", None, ",", ""]
        )
        employees += [
            (account, *names, *job, pick(["Staff", None]), manager_dn)
        ] * pick([1, 1, 1, 2])
    return employees


def _make_feed_row(pick) -> tuple:
    return (
        pick(["SCM"] * 6 + ["scm", "Other", None]),
        pick(["prod-1", "PROD-2", "prod-1", "test-1", None]),
        pick(
            ["depot10", "depot10", "depot1", "depot100", "idle", "unlisted", "", None]
        ),
        pick([*PROJECT_NAMES[:3], "Old", "", None]),
        pick(["***All***"] * 4 + ["Dev", None]),
        pick(
            [
                "product=Kit",
                "product=Kit  ",
                "product= ",
                "product=",
                "short",
                "visible=yes",
                None,
            ]
        ),
        pick(
            ["a@example.org;b@example.org", "A@B", "@x", "nobody", "", "  ", "\t", None]
        ),
        pick([*LOGINS[:2], *LOGINS[18:], "abcde01?", "abcde01??", None]),
        pick(USER_ATTRIBUTES),
        make_timestamp(
            minutes=pick([0, 30, 60, 200, 215, 900]), microseconds=pick([0, 0, 1])
        ),
    )


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate all input tables. Only primary key and NOT NULL constraints are guaranteed."""
    pick = random.Random(seed).choice
    tables: dict[str, list] = defaultdict(list)
    for broker in BROKERS:
        _add_broker_rows(pick, broker, tables)
    feed = [_make_feed_row(pick) for _ in range(1500)]
    directory_logins = [pick(LOGINS) for _ in range(18)] + ["SvcRelay", "Mixed04", None]
    tables |= {
        "brokers": [
            (broker, pick(["prod-1", "PROD-2", "test-3"])) for broker in LISTED_BROKERS
        ],
        "directory_accounts": [(account,) for account in directory_logins],
        "employees": _make_employees(pick),
        "contact_lines": _make_contact_lines(pick),
        "stored_feed": feed + feed[:50],
    }
    for i in range(24):
        _add_sparse_broker(pick, f"depot{i % 3}_lab{i}", tables)
    return tables
