"""Tests for importing brokers that use their own thirteen-table source schema."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from grantscope import Estate
from grantscope.cli import main
from grantscope.plans.ingest import import_broker_layout
from grantscope.sources.layout import SOURCE_TABLE_COLUMNS, SourceLayout
from grantscope.sources.schemas import InputError
from tests.support import rows

SOURCES = {
    table: {
        "table": f"t_{table}",
        "columns": {f"c_{name}": name for name in columns} | {"note": None},
    }
    for table, columns in SOURCE_TABLE_COLUMNS.items()
}
RECORDS = {
    "users": [(1, "ann", ""), (2, "bob", None)],
    "user_status": [(1, "Y", "N"), (9, "Y", "Y")],
    "state_entries": [(5, 7, "Y"), (5, 7, "Y")],
    "approver_entries": [(6, None, 1)],
}


def assert_imported(estate: Estate) -> None:
    assert rows(estate.accounts) == [
        ("north", 1, "ann", "", "Y", "N"),
        ("north", 2, "bob", None, None, None),
    ]
    assert rows(
        estate.access_entries, "entry_kind", "state_id", "process_id", "user_id"
    ) == [
        ("approver", None, 6, 1),
        ("state", 5, None, None),
        ("state", 5, None, None),
    ]


@pytest.fixture
def layout_file(tmp_path):
    (tmp_path / "layout.json").write_text(json.dumps(SOURCES))
    return str(tmp_path / "layout.json")


@pytest.fixture
def run_import(spark, data_dir_of, tmp_path, layout_file, out):
    """Return a function that writes and imports exports for a populated and an empty broker.

    ``south_users_header`` is the header of the empty broker's users export; ``None`` omits the file.
    """

    def run(south_users_header: str | None):
        for broker in ("north", "south"):
            for table, source in SOURCES.items():
                header = "\t".join(source["columns"])
                lines = [
                    (
                        south_users_header
                        if (broker, table) == ("south", "users")
                        else header
                    )
                ]
                for record in RECORDS.get(table, []) if broker == "north" else []:
                    fields = (
                        "" if value is None else f'"{value}"'
                        for value in (*record, "x")
                    )
                    lines.append("\t".join(fields))
                if lines[0]:
                    partition_dir = (
                        tmp_path / "exports" / source["table"] / f"broker={broker}"
                    )
                    partition_dir.mkdir(parents=True)
                    (partition_dir / "export.tsv").write_text("\n".join(lines) + "\n")
        data_dir = data_dir_of(brokers=[("north", "prod-1"), ("south", "prod-1")])
        return import_broker_layout(
            spark, data_dir, str(tmp_path / "exports"), layout_file, out
        )

    return run


def test_exports_are_mapped_to_broker_tables(spark, run_import, out):
    imported_df = run_import("\t".join(SOURCES["users"]["columns"]))
    assert rows(imported_df.groupBy("table_name").count()) == [
        ("access_entries", 3),
        ("accounts", 2),
    ]
    assert_imported(Estate.load(spark, out))


def test_missing_table_is_reported_with_broker_before_any_write(run_import, out):
    with pytest.raises(InputError, match="t_users.*south"):
        run_import(None)
    assert not Path(out).exists()


def test_missing_column_error_includes_table_and_broker(run_import):
    with pytest.raises(Exception, match="t_users/broker=south"):
        run_import("c_user_id\tc_username\tnote")


def test_incomplete_layout_is_rejected():
    with pytest.raises(InputError, match="users"):
        SourceLayout({})
