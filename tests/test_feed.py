"""Tests for campaign labels and for merging feed loads into the access history."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grantscope import ReviewConfig
from grantscope.operators import campaign
from grantscope.plans import feed_analysis
from grantscope.sources.versioned import VersionedFolder
from tests.support import make_timestamp, make_feed_row, rows

CONFIG = ReviewConfig()


def test_campaign_labels(estate_of):
    estate = estate_of(
        stored_feed=[
            make_feed_row(
                username="ab$de01", contact_email="a@example.org;b@example.org"
            ),
            make_feed_row(
                username="build?", contact_email="", entitlement_attributes="product="
            ),
            make_feed_row(username="svc_9", contact_email="nobody", project=None),
        ],
        employees=[("AB$DE01", "Ann", None)],
    )
    assert rows(campaign.build_simple_campaign(estate.stored_feed, CONFIG)) == [
        (None, None, "Generic: svc_9"),
        ("Product:Unknown/Broker:b/Project:P", "Unknown", "Internal: build"),
        ("Product:X/Broker:b/Project:P", "a@example.org", "User: ab$de01"),
    ]
    full_campaign_df = campaign.build_full_campaign(
        estate.stored_feed, estate.employees, CONFIG
    )
    assert rows(
        full_campaign_df, "user_name", "res_name1", "res_name3", "manager_id"
    ) == [
        ("Generic: svc_9- (svc_9)", "Product: X/Broker: b", None, None),
        (
            "Internal: build- (build)",
            "Product: Unknown/Broker: b/Project: P",
            "Unknown",
            None,
        ),
        ("ab$de01- (ab$de01)", "Product: X/Broker: b/Project: P", "a", "a"),
    ]


def test_late_arriving_load_splits_validity_interval_and_is_idempotent(
    spark, data_dir_of, out
):
    def write_feed(*days_and_rights: tuple[int, str]) -> str:
        return data_dir_of(
            stored_feed=[
                make_feed_row(
                    loaded_at=make_timestamp(days=day),
                    user_attributes=f"external=Y;access={rights}",
                )
                for day, rights in days_and_rights
            ]
        )

    def merge_history(data_dir: str) -> list[tuple]:
        return rows(
            feed_analysis.access_history(spark, data_dir, out),
            "valid_from",
            "valid_to",
            "rights",
        )

    assert merge_history(write_feed((1, "VIEW;READ"), (3, "READ;VIEW"))) == [
        (make_timestamp(days=1), None, "READ;VIEW")
    ]
    late_load_dir = write_feed((2, "ADMIN"))
    expected = [
        (make_timestamp(days=1), make_timestamp(days=2), "READ;VIEW"),
        (make_timestamp(days=2), make_timestamp(days=3), "ADMIN"),
        (make_timestamp(days=3), None, "READ;VIEW"),
    ]
    assert merge_history(late_load_dir) == merge_history(late_load_dir) == expected


def test_merge_requires_load_timestamp_and_writes_only_affected_entitlements(
    spark, data_dir_of, out
):
    initial_dir = data_dir_of(
        stored_feed=[make_feed_row(username=name) for name in "abc"]
    )
    feed_analysis.access_history(spark, initial_dir, out)
    undated_row = make_feed_row(
        username="a", user_attributes="external=Y;access=ADMIN", loaded_at=None
    )
    incremental_dir = data_dir_of(stored_feed=[undated_row])
    with pytest.raises(Exception, match="no loaded_at"):
        feed_analysis.access_history(spark, incremental_dir, out)

    merged_df = feed_analysis.access_history(spark, incremental_dir, out, "2025-01-03")
    assert rows(merged_df, "username", "valid_from", "valid_to", "rights") == [
        ("a", make_timestamp(days=0), make_timestamp(days=2), "VIEW"),
        ("a", make_timestamp(days=2), None, "ADMIN"),
        ("b", make_timestamp(days=0), None, "VIEW"),
        ("c", make_timestamp(days=0), None, "VIEW"),
    ]
    latest_version_path = VersionedFolder(spark, f"{out}/timeline").versions()[-1].path
    assert set(pq.read_table(latest_version_path)["username"].to_pylist()) == {"a"}
