"""Tests for reconciling accounts with the directory."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from grantscope.plans import accounts
from grantscope.sources.schemas import InputError
from grantscope.sources.versioned import VersionedFolder
from tests.support import rows

DIRECTORY = [("abcde01",), ("Mixed02",), ("SvcRelay",)]
ACCOUNTS = [
    ("b", 1, "ABCDE01", None, "Y", "N"),
    ("b", 2, "mixed02", None, "Y", "N"),
    ("b", 3, "MIXED02", None, "N", "N"),
    ("b", 4, "build", None, "N", "N"),
    ("b", 5, "SVCRELAY", None, "Y", "N"),
    ("b", 6, "abcde01", None, "Y", "Y"),
    ("c", 2, "mixed02", None, "N", "N"),
]


def test_purge_removes_newly_and_previously_disabled_accounts_and_is_idempotent(
    spark, data_dir_of, out
):
    data_dir = data_dir_of(accounts=ACCOUNTS, directory_accounts=DIRECTORY)
    actions_df = accounts.reconcile_and_purge_accounts(spark, data_dir, out)
    assert rows(actions_df, "user_id", "action") == [
        (2, "disable"),
        (2, "purge"),
        (3, "disable"),
        (6, "purge"),
    ]
    assert rows(VersionedFolder(spark, f"{out}/account_counts").read()) == [("b", 2, 2)]

    remaining = rows(VersionedFolder(spark, f"{out}/accounts").read())
    assert remaining == [
        ACCOUNTS[0],
        ("b", 3, "MIXED02", None, "N", "Y"),
        *ACCOUNTS[3:5],
        ACCOUNTS[6],
    ]
    rerun_dir = data_dir_of(accounts=remaining, directory_accounts=DIRECTORY)
    assert accounts.reconcile_and_purge_accounts(spark, rerun_dir).isEmpty()


def test_empty_directory_is_rejected_before_any_write(spark, data_dir_of, out):
    data_dir = data_dir_of(accounts=ACCOUNTS, directory_accounts=[("",), (None,)])
    with pytest.raises(InputError, match="directory"):
        accounts.reconcile_accounts(spark, data_dir, out)
    assert not Path(out).exists()


def test_attestation_is_sorted_and_readable_without_spark(spark, messy_dir, out):
    attestation_df = accounts.account_attestation(spark, messy_dir, out)
    records = []
    for path in sorted(Path(out).glob("attestation/*/part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file, delimiter="\t")
        assert header == attestation_df.columns
        records += lines
    assert records == sorted(records, key=lambda record: (record[0], record[2]))
    assert sorted(records) == sorted(
        [value or "" for value in row] for row in rows(attestation_df)
    )
