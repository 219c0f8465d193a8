"""Referential integrity checks for the broker tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.sources.estate import Estate

TABLE_BY_ID_COLUMN = {
    "user_id": "accounts",
    "group_id": "user_groups",
    "project_id": "projects",
    "state_id": "lifecycle_states",
    "process_id": "state_processes",
}
FOREIGN_KEYS = {
    "memberships": ("user_id", "group_id"),
    "lifecycle_states": ("project_id",),
    "state_processes": ("state_id",),
    "access_entries": ("project_id", "state_id", "process_id", "group_id", "user_id"),
}


def find_foreign_key_violations(estate: Estate, table: str) -> DataFrame:
    """Return rows of ``table`` once per violated foreign key, with its column, id and ``reason``.

    Null foreign keys are not violations. They account for most access entries and are filtered
    out at the scan.
    """
    child_df = estate.table(table)

    def find_violations(column: str) -> DataFrame:
        parent_table = TABLE_BY_ID_COLUMN[column]
        return (
            child_df.filter(F.col(column).isNotNull())
            .join(estate.table(parent_table), ["broker", column], "left_anti")
            .select(
                *child_df.columns,
                F.lit(column).alias("column_name"),
                F.col(column).alias("missing_id"),
                F.format_string(f"{column} %s is not in {parent_table}", column).alias(
                    "reason"
                ),
            )
        )

    return reduce(DataFrame.union, map(find_violations, FOREIGN_KEYS[table]))


def count_foreign_key_violations(
    violations_by_table: Mapping[str, DataFrame],
) -> DataFrame:
    """Count ``find_foreign_key_violations`` rows by table, column, broker and missing id."""
    violation_dfs = [
        df.select(
            F.lit(table).alias("table_name"), "column_name", "broker", "missing_id"
        )
        for table, df in violations_by_table.items()
    ]
    all_violations = reduce(DataFrame.union, violation_dfs)
    return all_violations.groupBy(*all_violations.columns).agg(
        F.count("*").alias("row_count")
    )
