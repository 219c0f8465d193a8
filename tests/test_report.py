"""Tests for report markers, output files, sorted extracts and the findings digest."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grantscope import ReviewConfig
from grantscope.operators import findings, report
from grantscope.plans import access, cycle, reporting
from grantscope.plans.outputs import write_listing
from grantscope.session import scoped_defaults
from grantscope.sources.formats import TSV
from grantscope.sources.versioned import VersionedFolder
from tests.support import make_access_entry, get_physical_plan, registry, rows

PROJECTS = ["Live", "Old <1>", "Old 2", "Vault"]
TABLES = {
    "accounts": [
        ("b", i, name, None, "Y", "N")
        for i, name in enumerate(["ABCDE01", "mixed02", "gone"])
    ],
    "directory_accounts": [("abcde01",), ("Mixed02",)],
    "user_groups": [("b", 1, "All"), ("b", 2, "Archive")],
    "memberships": [("b", 0, 1), ("b", 1, 1), ("b", 2, 2)],
    "projects": [("b", i, name, "Y") for i, name in enumerate(PROJECTS)],
    "lifecycle_states": [("b", i, i, "Dev") for i in range(4)],
    "access_entries": [
        make_access_entry("project", 1, 2, can_view="Y"),
        *(make_access_entry("project", i, 1, can_view="Y") for i in range(4)),
    ],
    "contact_lines": registry(
        "Kit|b|exempt1;Fallback|Y|", "Legacy|b/old*||N|", "Safe|b/vault|x|E|"
    ),
}


def test_unmapped_users_are_marked_on_all_rows_if_any_row_is_active(
    spark, data_dir_of, out
):
    result = reporting.entitlement_report(spark, data_dir_of(**TABLES), out)
    assert rows(result.filter("project = 'Old <1>'"), "app", "contact", "username") == [
        ("", "inactive", "abcde01"),
        ("", "inactive", "gone"),
        ("", "inactive", "mixed02?"),
    ]
    assert rows(
        VersionedFolder(spark, f"{out}/report", TSV).read(result.schema)
    ) == rows(result)
    assert rows(VersionedFolder(spark, f"{out}/report_counts").read()) == [("b", 9)]


def test_write_listing_supports_family_partitioning_append_and_overwrite(
    spark, estate_of, out
):
    def write_and_read(mode: str, *brokers: str) -> list[str]:
        listing_df = estate_of(brokers=[(name, "prod") for name in brokers]).brokers
        write_listing(listing_df, out, per_family=True, mode=mode)
        return [
            name
            for name, _ in rows(
                VersionedFolder(spark, out, TSV).read(listing_df.schema)
            )
        ]

    assert write_and_read("overwrite", "A_east", "a_west", "b") == [
        "A_east",
        "a_west",
        "b",
    ]
    assert {path.name for path in Path(out).glob("*/*=*")} == {
        "broker_family=a",
        "broker_family=b",
    }
    assert write_and_read("append", "c") == ["A_east", "a_west", "b", "c"]
    assert write_and_read("overwrite", "d") == ["d"]


@pytest.mark.parametrize(
    "job, order",
    [
        (
            access.effective_grants_by_state,
            "broker project state_name realname access group_name",
        ),
    ],
)
def test_extracts_are_sorted_within_and_across_files(spark, messy_dir, out, job, order):
    with scoped_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        job(spark, messy_dir, out)
    files = sorted(Path(out).glob("*/*/part-*.parquet"))
    records = [
        row
        for file in files
        for row in pq.read_table(file, columns=order.split()).to_pylist()
    ]
    sort_keys = [
        [(value is not None, value) for value in record.values()] for record in records
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_digest_escapes_html_and_is_written_to_outbox(spark, data_dir_of, out):
    reporting.findings_digest(spark, data_dir_of(**TABLES), out)
    (file,) = Path(out).glob("outbox/*/part-*.json")
    digest = json.loads(file.read_text())
    assert digest["projects_retired"] == digest["body"].count("<li>") == 2
    assert "old &lt;1&gt;" in digest["body"]


def test_no_digest_is_written_without_findings(spark, data_dir_of, out):
    data_dir = data_dir_of(**TABLES | {"contact_lines": registry("Kit|b|x|Y|")})
    assert reporting.findings_digest(spark, data_dir, out).isEmpty()
    assert not Path(out, "outbox").exists()


def test_digest_parts_preserve_item_order(spark, messy_dir):
    def parse_items(body: str) -> list[str]:
        return [item.partition("</li>")[0] for item in body.split("<li>")[1:]]

    findings_df = reporting.compliance_findings(spark, messy_dir)
    all_items = parse_items(findings.digest(findings_df, ReviewConfig()).first().body)
    parts = rows(
        findings.build_digest_parts(findings_df, ReviewConfig(), part_size=4),
        "part_no",
        "body",
    )
    expected = [all_items[start : start + 4] for start in range(0, len(all_items), 4)]
    assert len(parts) > 2 and [parse_items(body) for _, body in parts] == expected


def test_large_digest_is_concatenated_from_rendered_parts(spark):
    projects_df = spark.range(12_000).selectExpr(
        "'b' AS broker",
        "string(id) AS project_key",
        "'Kit' AS product",
        "true AS retired",
    )
    findings_df = findings.build_retired_project_findings(projects_df)
    digest_df = findings.digest(findings_df, ReviewConfig())
    (digest_row,) = digest_df.collect()
    assert digest_row.finding_count == digest_row.projects_retired == 12_000
    items = [
        f"<li>{message}</li>" for _, message in rows(findings_df, "project", "message")
    ]
    assert digest_row.body.split("\n")[3:-2] == items
    assert "collect_list(struct(part_no" in get_physical_plan(digest_df)


def test_unconfirmed_retirement_keeps_project_active_and_under_review(
    spark, data_dir_of, tmp_path, out
):
    confirmed_path = tmp_path / "confirmed.tsv"
    confirmed_path.write_text(
        "broker\tproject\nb\t OLD 2\nb\tOld 2\nb\tLive\nc\tOld <1>\n"
    )
    result = cycle.settle_retirements(
        spark, data_dir_of(**TABLES), str(confirmed_path), out
    )
    assert rows(result) == [
        ("b", "old 2", "Legacy", True, 2, 1, 0, None),
        ("b", "old <1>", "Legacy", False, 3, 2, 3, "inactive@example.org"),
    ]

    def read_output(name: str, *columns: str) -> set[tuple]:
        return set(rows(VersionedFolder(spark, f"{out}/{name}").read(), *columns))

    assert read_output("projects", "project_id", "is_active") == {
        (0, "Y"),
        (1, "Y"),
        (2, "N"),
        (3, "Y"),
    }
    assert read_output("review_table", "project") == {("Live",), ("Old <1>",)}
    assert read_output("findings", "kind", "project") == {("project_retired", "old 2")}
