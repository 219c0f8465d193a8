"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import contextlib
import io
import json
import os
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from grantscope.plans import sql
from grantscope.session import build_session
from grantscope.sources.schemas import SCHEMAS

Rows = Iterable[Sequence | Mapping]


def create_local_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a local Spark session with minimal logging, tuned for many small jobs."""
    defaults = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for short jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[*]", {**defaults, **(settings or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_timestamp(**offset: float) -> datetime:
    """Return 2025-01-01 UTC plus an offset given as ``timedelta`` keyword arguments."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(**offset)


def create_arrow_table(table: str, records: Rows) -> pa.Table:
    """Build an Arrow input table from tuples or dicts. Omitted columns are null."""
    columns = SCHEMAS[table].names
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(SCHEMAS[table]))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def make_access_entry(
    kind: str, target_id: int, group_id: int | None = None, **fields
) -> dict:
    """Build an access entry on broker ``b`` for the project, state or process ``target_id``."""
    id_column = "process_id" if kind == "approver" else f"{kind}_id"
    return {
        "broker": "b",
        "entry_kind": kind,
        id_column: target_id,
        "group_id": group_id,
        **fields,
    }


def registry(*lines: str) -> list[tuple]:
    """Build ``contact_lines`` rows for the registry file, replacing ``|`` with tabs."""
    return [
        ("registry.tsv", i, line.replace("|", "\t")) for i, line in enumerate(lines, 1)
    ]


def make_feed_row(**overrides) -> dict:
    """Build a default ``stored_feed`` row with optional field overrides."""
    base_values = (
        "SCM",
        "prod-1",
        "b",
        "P",
        "***All***",
        "product=X",
        "own@example.org",
        "abcde01",
    )
    remaining_values = ("external=Y;access=VIEW;group=G", make_timestamp(days=0))
    return (
        dict(zip(SCHEMAS["stored_feed"].names, base_values + remaining_values))
        | overrides
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(event_log: Path) -> Counter[str]:
    """Count the shuffle records written per job group, such as a streaming query run."""
    job_group_by_stage = {}
    records_written = Counter()
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_group = event.get("Properties", {}).get("spark.jobGroup.id")
                job_group_by_stage[event["Stage Info"]["Stage ID"]] = job_group
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                metrics = event["Task Metrics"]["Shuffle Write Metrics"]
                records_written[job_group_by_stage[event["Stage ID"]]] += metrics[
                    "Shuffle Records Written"
                ]
    return records_written


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(query)
        return relation.columns, relation.fetchall()


def fetch_sql_rows(query_name: str, data_dir: str, columns: str = "*") -> list[tuple]:
    """Run one of the library's SQL queries in DuckDB and return its rows."""
    return run_sql(f"SELECT {columns} FROM ({sql.build_query(query_name)})", data_dir)[
        1
    ]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that columns and rows match ``query``, including duplicates. Return the row count."""
    columns, records = run_sql(query, data_dir)
    assert df.columns == columns
    actual = Counter(rows(df))
    expected = Counter(records)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    return len(records)


def run_in_parallel(
    tasks: Mapping[Hashable, Callable[[], object]],
) -> dict[Hashable, Future]:
    """Run small Spark jobs concurrently, since each one alone leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}
