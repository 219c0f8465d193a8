"""Round-trip tests for files, versioned folders and an embedded database."""

from __future__ import annotations

import itertools
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from grantscope import Estate
from grantscope.plans.ingest import ingest_broker_exports
from grantscope.session import scoped_defaults
from grantscope.sources import filesystem
from grantscope.sources.exports import (
    ConsolidatedTable,
    scan_contact_file,
    scan_directory,
    scan_exports,
)
from grantscope.sources.formats import CSV, TSV, TSV_LINES
from grantscope.sources.schemas import get_source_schema
from grantscope.sources.versioned import ConcurrentWriteError, VersionedFolder, save
from grantscope.workspace import get_checkpoint_dir
from tests.messy import LISTED_BROKERS
from tests.support import run_in_parallel, rows

HEADER = "project_id\tproject\tis_active\n"


def write_exports(folder: Path, **text_by_broker: str) -> str:
    for broker, text in text_by_broker.items():
        (folder / f"broker={broker}").mkdir(parents=True)
        (folder / f"broker={broker}" / "export.tsv").write_text(text)
    return str(folder)


@pytest.mark.parametrize(
    "file_format", [TSV, CSV, TSV_LINES], ids=["tsv", "csv", "lines"]
)
def test_special_characters_round_trip_unchanged(estate_of, out, file_format):
    special_chars = 'a \t\r\n"\\,#\x00\ufeff😀%N'
    texts = [
        None,
        "%0A%25",
        *(
            "".join(chars)
            for size in range(4)
            for chars in itertools.product(special_chars, repeat=size)
        ),
    ]
    df = estate_of(brokers=[(text, text) for text in texts]).brokers
    assert rows(save(df, out, file_format)) == rows(df)


def test_failed_write_keeps_previous_version_current(spark, out):
    folder = VersionedFolder(spark, out)
    folder.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        folder.write(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert rows(folder.read()) == [(0,), (1,)]
    folder.write(spark.range(5, 6), "append")
    assert rows(folder.read()) == [(0,), (1,), (5,)]
    assert rows(folder.read(as_of=1)) == [(0,), (1,)]


def test_draft_is_not_visible_until_committed(spark, out):
    folder = VersionedFolder(spark, out)
    folder.write(spark.range(1))
    draft = folder.begin(spark.range(5, 7))
    assert rows(folder.read()) == [(0,)]
    draft.complete(draft.rows.selectExpr("sum(id) AS id"))
    assert rows(folder.read()) == [(5,), (6,), (11,)]


def test_second_commit_from_same_base_version_is_rejected(spark, out):
    folder = VersionedFolder(spark, out)
    slow_draft = folder.begin(spark.range(1))
    fast_draft = folder.begin(spark.range(1, 2))
    fast_draft.complete(spark.range(0))
    with pytest.raises(ConcurrentWriteError):
        slow_draft.complete(spark.range(0))
    assert rows(folder.read()) == [(1,)]


def test_exactly_one_concurrent_claim_succeeds(spark, out):
    for path in (f"{out}/{i}" for i in range(20)):
        futures = run_in_parallel(
            {
                writer: partial(filesystem.claim, spark, path, writer)
                for writer in "abcde"
            }
        )
        assert sum(future.result() for future in futures.values()) == 1


def test_writer_crash_after_claim_does_not_block_later_writes(spark, out, monkeypatch):
    folder = VersionedFolder(spark, out)
    original_claim = filesystem.claim
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(filesystem, "claim", lambda *args: original_claim(*args) / 0)
        folder.begin(spark.range(1), note={"by": "first"}).complete(spark.range(0))
    assert folder.latest() == 0
    folder.begin(spark.range(5, 6)).complete(spark.range(0))
    assert (rows(folder.read(as_of=1)), folder.note(1)) == ([(0,)], {"by": "first"})
    assert (rows(folder.read()), folder.note()) == ([(5,)], {})


def test_folder_fingerprint_changes_when_nested_files_change(spark, out):
    fingerprints = []
    for _ in range(2):
        spark.range(2).selectExpr("id", "id AS part").write.parquet(
            out, "append", "part"
        )
        fingerprints += [
            filesystem.get_content_fingerprint(spark, out) for _ in range(2)
        ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] == fingerprints[3]


@pytest.mark.parametrize("table", ["accounts", "memberships"])
def test_exports_of_listed_brokers_are_ingested_unchanged(
    spark, messy_dir, tmp_path, table
):
    source_df = Estate.load(spark, messy_dir).table(table)
    export_dir = str(tmp_path / "exports")
    TSV.writer(source_df).partitionBy("broker").save(export_dir)
    ingested_df = ingest_broker_exports(spark, messy_dir, export_dir, table=table)
    assert rows(ingested_df, *source_df.columns) == rows(
        source_df.filter(source_df.broker.isin(LISTED_BROKERS))
    )


def test_selective_overwrite_replaces_matching_rows_atomically(spark, estate_of, out):
    def make_brokers_df(*records: tuple):
        return estate_of(brokers=records).brokers

    folder = VersionedFolder(spark, out)
    folder.write(make_brokers_df(("", "old"), ("a", "old"), (None, "old")))
    draft = folder.begin(make_brokers_df(("", "new")), only={"broker": ""})
    assert rows(folder.read(), "app_instance") == [("old",)] * 3
    draft.complete(make_brokers_df())
    folder.write(make_brokers_df(("", "added")), "append")
    assert rows(folder.read()) == [
        (None, "old"),
        ("", "added"),
        ("", "new"),
        ("a", "old"),
    ]


def test_large_export_file_is_split_across_partitions(spark, estate_of, out):
    projects_df = estate_of(
        projects=[("5%", i, "two\nlines", "Y") for i in range(500)]
    ).projects
    TSV_LINES.writer(projects_df, partition_by=["broker"]).save(out)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    result = scan_exports(
        session, ["5%"], out, "projects", get_source_schema("projects"), TSV_LINES
    )
    assert rows(result, *projects_df.columns) == rows(projects_df)
    assert (
        len(result.inputFiles())
        == 1
        < len(set(rows(result.select(F.spark_partition_id()))))
    )


def test_single_broker_can_be_reloaded_and_read_independently(
    spark, data_dir_of, tmp_path, out
):
    data_dir = data_dir_of(
        brokers=[("A_1", "prod-1"), ("b", "prod-2"), ("c", "prod-3")]
    )
    initial_export_dir = write_exports(
        tmp_path / "1", A_1=HEADER + "1\tX\tY\n", b=HEADER + "1\tY\tY\n", other="junk"
    )
    assert (
        ingest_broker_exports(
            spark, data_dir, initial_export_dir, out, "projects"
        ).count()
        == 2
    )
    assert rows(
        ConsolidatedTable(spark, f"{out}/projects", "projects").read(["b"]), "project"
    ) == [("Y",)]

    empty_export_dir = write_exports(tmp_path / "2", b=HEADER)
    reloaded_df = ingest_broker_exports(
        spark, data_dir, empty_export_dir, out, "projects", broker="b"
    )
    assert rows(reloaded_df) == [("A_1", "a", "prod-1", 1, "X", "Y")]


# These synthetic exports are deliberately malformed.
@pytest.mark.parametrize(
    "text",
    [
        HEADER + "one\tX\tY\n",
        HEADER + "1\tX\n",
        HEADER + "1\tX\tY\textra\n",
        "project_id\tis_active\tproject\n1\tY\tX\n",
    ],
    ids=["type", "short", "long", "header"],
)
def test_export_schema_mismatch_error_includes_broker_name(
    spark, data_dir_of, tmp_path, out, text
):
    export_dir = write_exports(tmp_path / "exports", depot7=text)
    with pytest.raises(Exception, match="depot7"):
        ingest_broker_exports(
            spark, data_dir_of(brokers=[("depot7", "x")]), export_dir, out, "projects"
        )
    assert ConsolidatedTable(spark, f"{out}/projects", "projects").read().isEmpty()


def test_rule_file_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    lines = [
        f"depot,P{line_no}*,owner,active\r" if line_no % 7 else ""
        for line_no in range(1, 300)
    ]
    (tmp_path / "rules").write_bytes("\n".join(lines).encode())
    with scoped_defaults(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result = rows(scan_contact_file(spark, str(tmp_path / "rules"), "mapping.csv"))
    assert result == [
        ("mapping.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]


def test_directory_export_preserves_case_and_whitespace(spark, tmp_path):
    (tmp_path / "directory.tsv").write_text("account\nann\nann\n Bob \n\n")
    assert rows(scan_directory(spark, str(tmp_path / "directory.tsv"))) == [
        (" Bob ",),
        ("ann",),
    ]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/x/"})
        )
        == "/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
