"""Tests for the scheduled run: modes, input validation, recovery and the CLI."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grantscope import Estate, ReviewConfig
from grantscope.cli import main
from grantscope.plans import cycle, sql
from grantscope.plans.catalog import JOBS
from grantscope.plans.cycle import Mode, ReviewSeries
from grantscope.session import scoped_defaults
from grantscope.sources.formats import TSV
from grantscope.sources.schemas import BROKER_TABLES, InputError
from grantscope.sources.versioned import VersionedFolder
from tests.support import create_arrow_table, rows


def test_run_mode_precedence_is_report_then_attest_then_purge():
    assert Mode.chosen_by() is Mode.RECONCILE
    assert Mode.chosen_by(purge=True) is Mode.PURGE
    assert Mode.chosen_by(attest=True, purge=True) is Mode.ATTEST
    assert Mode.chosen_by(report=True, attest=True, purge=True) is Mode.REPORT


def test_invalid_schema_fails_run_before_any_write(spark, data_dir_of, out, caplog):
    data_dir = data_dir_of(directory_accounts=[("a",)])
    pq.write_table(
        create_arrow_table("projects", []).drop("is_active"),
        f"{data_dir}/projects.parquet",
    )
    assert main(["run", data_dir, out, "--report"]) == 1
    assert "projects.is_active is missing" in caplog.text
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "job, table, column",
    [
        ("stream_entitlements", "memberships", "group_id"),
    ],
)
def test_missing_column_fails_job_before_any_write(
    spark, data_dir_of, out, job, table, column
):
    data_dir = data_dir_of()
    pq.write_table(
        create_arrow_table(table, []).drop(column), f"{data_dir}/{table}.parquet"
    )
    with pytest.raises(InputError, match=f"{table}.{column} is missing"):
        JOBS[job](spark, data_dir, out)
    assert not Path(out).exists()


def test_next_run_resumes_from_last_completed_run_and_is_idempotent(
    spark, messy_dir, out, monkeypatch
):
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    cycle.next_review_run(spark, messy_dir, out)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cycle, "publish", raise_interrupted)
        cycle.next_review_run(spark, messy_dir, out)
    series = ReviewSeries(spark, out)
    assert series.ledger.latest() == 1

    ledger_df = cycle.next_review_run(spark, messy_dir, out)
    first_run, second_run = ledger_df.groupBy("run_no").sum().sort("run_no").collect()
    assert second_run["sum(feed_deleted)"] == first_run["sum(feed_inserted)"] > 0
    for metric in ("accounts_disabled", "accounts_purged", "projects_retired"):
        assert first_run[f"sum({metric})"] > second_run[f"sum({metric})"] == 0
    for output in ("accounts", "projects", "review_table"):
        before, after = (
            VersionedFolder(spark, f"{series.run_dir(run_no)}/{output}")
            for run_no in (1, 2)
        )
        assert rows(after.read()) == rows(before.read())


def test_attest_mode_does_not_modify_tables(spark, messy_dir, out):
    assert main(["run", messy_dir, out, "--attest", "--purge"]) == 0
    assert {path.name for path in Path(out).iterdir()} == {"attestation", "finished"}


def test_job_command_accepts_options_and_saves_result(spark, data_dir_of, out):
    data_dir = data_dir_of(projects=[("b", 1, "Alpha", "Y"), ("b", 2, "Beta", "Y")])
    assert main(["job", "active_projects", data_dir, out, "pattern=a%"]) == 0
    assert pq.read_table(next(Path(out, "result").iterdir()))[
        "project"
    ].to_pylist() == ["Alpha"]
    assert main(["job", "active_projects", data_dir, out, "colour=red"]) == 1


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_review_config_is_loaded_from_spark_conf(spark):
    settings = {
        "mail_domain": "example.net",
        "max_attribute_length": "80",
        "account_aliases": "A, b",
    }
    with scoped_defaults(
        spark, {f"spark.grantscope.{key}": settings[key] for key in settings}
    ):
        config = ReviewConfig.from_session(spark)
    assert config == ReviewConfig(
        mail_domain="example.net", max_attribute_length=80, account_aliases=("A", "b")
    )


def test_collect_command_ingests_text_exports(spark, messy_dir, tmp_path, out):
    source_estate = Estate.load(spark, messy_dir).only_broker("depot1")
    for table in BROKER_TABLES:
        TSV.writer(source_estate.table(table)).partitionBy("broker").save(
            str(tmp_path / "exports" / table)
        )
    files = {
        "brokers": "broker\tapp_instance\ndepot1\tprod-1\n",
        "directory": "account\nann\n",
    }
    files |= {"registry": "Kit\tdepot1\tann\tY\t\n", "mapping": "depot1,*,ann,eol\r\n"}
    command = ["collect", out, "--broker-exports", str(tmp_path / "exports")]
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
        command += [f"--{name}", str(tmp_path / name)]

    assert main(command) == main(command) == 0
    ingested_estate = Estate.load(spark, out)
    for table in BROKER_TABLES:
        assert rows(ingested_estate.table(table)) == rows(source_estate.table(table))
    assert rows(ingested_estate.contact_lines, "file_name", "line_no") == [
        ("mapping.csv", 1),
        ("registry.tsv", 1),
    ]
