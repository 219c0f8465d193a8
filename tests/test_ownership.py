"""Tests for contact rule parsing and rule precedence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grantscope.operators.ownership import assign_from_registry
from grantscope.plans import ownership
from grantscope.sources.versioned import VersionedFolder
from tests.support import registry, rows


def get_matched_line_numbers(
    estate_of, names: list[str], locations: list[str]
) -> list[int | None]:
    """Return the line number of the registry rule assigned to each project name."""
    estate = estate_of(
        projects=[
            ("b_east", project_id, name, "Y") for project_id, name in enumerate(names)
        ],
        contact_lines=registry(*(f"P|{location}|owner|Y|" for location in locations)),
    )
    assigned_df = assign_from_registry(estate, estate.projects)
    return [line_no for _, line_no in rows(assigned_df, "project_id", "rule_order")]


def test_assigns_last_matching_prefix_and_falls_back_to_first_default(estate_of):
    locations = ["b/alpha w*", "b/al*", "b", "b", "b/a_b*"]
    assert get_matched_line_numbers(
        estate_of, ["Alpha Web", "A_B 1", "AxB 1"], locations
    ) == [2, 5, 3]


def test_bare_wildcard_is_a_prefix_rule_and_overrides_earlier_rules(estate_of):
    assert get_matched_line_numbers(
        estate_of, ["Alpha", ""], ["b/alpha*", "b/*", "b", "other/*"]
    ) == [2, 2]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    names=st.lists(st.text("aAb_% é", max_size=4), min_size=20, max_size=40),
    patterns=st.lists(st.text("aAb_%* é", max_size=3), min_size=5, max_size=15),
)
def test_assignment_matches_sequential_reference_implementation(
    estate_of, names, patterns
):
    def get_expected_line_number(name: str) -> int | None:
        lines = list(enumerate((pattern.strip().lower() for pattern in patterns), 1))
        name = name.strip().lower()
        prefix_matches = [
            n for n, text in lines if text and name.startswith(text.replace("*", ""))
        ]
        return max(
            prefix_matches,
            default=min((n for n, text in lines if not text), default=None),
        )

    locations = [f"b/{pattern}" for pattern in patterns]
    assert get_matched_line_numbers(estate_of, names, locations) == [
        get_expected_line_number(name) for name in names
    ]


def test_rejects_lines_with_wrong_field_count(spark, data_dir_of, out):
    lines = registry("Kit|b||E|", " | ", "short|line", "a|b|c|d|e|f")
    rules_df = ownership.load_contact_registry(
        spark, data_dir_of(contact_lines=lines), out
    )
    assert rows(rules_df) == [(1, "b", None, "Kit", "exempt", "fallback", "", True)]
    rejected_df = VersionedFolder(spark, f"{out}/rejected_lines").read()
    assert rows(rejected_df, "line_no", "field_count") == [(3, 2), (4, 6)]
