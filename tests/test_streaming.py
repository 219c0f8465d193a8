"""Tests that streams match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import multiprocessing
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from grantscope.operators.skew import KeyLookup
from grantscope.plans import sql, streams
from grantscope.sources.filesystem import list_names
from grantscope.sources.schemas import InputError
from grantscope.streaming import feed
from grantscope.streaming.arrivals import replay_table_as_stream, read_file_stream
from grantscope.streaming.sinks import BatchTable
from tests.support import (
    create_arrow_table,
    make_timestamp,
    make_access_entry,
    make_feed_row,
    get_physical_plan,
    rows,
)


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash between the sink write and Spark's checkpoint commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def test_late_arriving_row_merges_two_loads(spark, data_dir_of, out):
    timestamps = [
        make_timestamp(minutes=0),
        make_timestamp(minutes=60),
        make_timestamp(minutes=90, microseconds=1),
        make_timestamp(minutes=30),
    ]
    data_dir = data_dir_of(
        stored_feed=[make_feed_row(loaded_at=ts) for ts in timestamps]
    )
    job = feed.track_loads(
        replay_table_as_stream(spark, data_dir, "stored_feed", out, batches=4), out
    )
    assert rows(job.finish(), "first_at", "last_at", "row_count") == [
        (timestamps[0], timestamps[1], 3),
        (timestamps[2], timestamps[2], 1),
    ]
    assert [progress.numInputRows for progress in job.query.recentProgress] == [
        1,
        1,
        1,
        1,
    ]


def test_compaction_preserves_current_and_previous_snapshots(spark, out):
    table = BatchTable(spark, out, "id long", compact_every=2)
    for batch_id in (0, 1, 2, 2, 3):
        existing_df, new_df = table.add_unseen(batch_id, spark.range(batch_id + 1))
        assert (existing_df.count(), rows(new_df)) == (batch_id, [(batch_id,)])
    assert rows(table.read()) == [(0,), (1,), (2,), (3,)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_key_lookup_pushes_down_filter_to_sorted_compacted_table(spark, out):
    table = BatchTable(spark, out, "id long", order=["id"])
    for batch_id in range(2):
        table.upsert(batch_id, spark.range(batch_id, 400_000, 2).orderBy(F.hash("id")))
    table.compact()
    matched_df = table.lookup(KeyLookup(spark.range(7, 400_000, 300_000)))
    assert rows(matched_df) == [
        (7,),
        (300_007,),
    ] and "PushedFilters: [In(id" in get_physical_plan(matched_df)
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in sorted(table.read().inputFiles())
    ]
    assert sum(ids_per_file, []) == list(range(400_000))


def test_orphan_account_stream_rejects_empty_account_directory(spark, data_dir_of, out):
    with pytest.raises(InputError):
        streams.stream_orphan_accounts(
            spark, data_dir_of(accounts=[("b", 1, "a", "", "Y", "N")]), out
        )
    assert not Path(out, "orphans").exists()


def test_running_stream_output_is_readable_between_micro_batches(spark, tmp_path, out):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    job = feed.mirror_feed(
        read_file_stream(spark, str(input_dir), "stored_feed"), out, every="1 second"
    )
    try:
        for day, latest_day in [(5, 5), (2, 5), (7, 7)]:
            staged_file = tmp_path / f"{day}.parquet"
            pq.write_table(
                create_arrow_table(
                    "stored_feed", [make_feed_row(loaded_at=make_timestamp(days=day))]
                ),
                staged_file,
            )
            staged_file.rename(input_dir / staged_file.name)
            job.query.processAllAvailable()
            assert rows(job.read(), "loaded_at") == [(make_timestamp(days=latest_day),)]
    finally:
        job.query.stop()


USERS, TEAMS = range(3000), range(300)
TEAM_TABLES = {
    "accounts": [("b", user, f"u{user}", None, "Y", "N") for user in USERS],
    "user_groups": [("b", team, "Team") for team in TEAMS],
    "projects": [("b", team, f"P{team}", "Y") for team in TEAMS],
    "lifecycle_states": [("b", team, team, "Dev") for team in TEAMS],
    "access_entries": [
        make_access_entry("project", team, team, can_update="Y") for team in TEAMS
    ],
}
STATEFUL_STREAMS = ["collapse_entitlements", "privileged_grants"]


def write_input_batch(folder: Path, batch_id: int, **tables: list) -> None:
    for table, records in tables.items():
        (folder / table).mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(table, records), folder / f"{table}.parquet")
        (folder / f"{table}.parquet").rename(folder / table / f"{batch_id}.parquet")
