"""Map a broker's thirteen source tables to the seven input tables of a review.

A broker stores account flags, group flags and checkout modes in side tables, and has four separate
access lists. Source names vary, so each site defines the mapping in a JSON file::

    {"users": {"table": "usr", "columns": {"id": "user_id", "login": "username",
                                           "phone": null, "full_name": "realname"}}, ...}

``columns`` maps source columns to target columns, with null for unused ones. For text exports it
must list every column in order. For databases, ``table`` may be an aliased subquery.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from grantscope.sources.schemas import (
    BROKER_TABLES,
    ENTRY_TARGET_COLUMNS,
    TEXT,
    InputError,
    union_by_name,
)

_GROUP_FLAGS = ("sys_secure", "sys_admin_project", "sys_admin_user", "sys_view_project")
_PROJECT_FLAGS = ("can_secure", "can_update", "can_view", "can_execute")
# Target columns for each source table. The first column of a side table is its join key.
SOURCE_TABLE_COLUMNS = {
    "users": ("user_id", "username", "realname"),
    "user_status": ("user_id", "is_external", "is_disabled"),
    "groups": ("group_id", "group_name"),
    "group_flags": ("group_id", *_GROUP_FLAGS),
    "memberships": ("user_id", "group_id", "added_at"),
    "projects": ("project_id", "project", "is_active"),
    "lifecycle_states": ("state_id", "project_id", "state_name"),
    "processes": ("process_id", "state_id", "process_type"),
    "checkout_modes": ("process_id", "update_mode", "concurrent_mode", "reserve_mode"),
    "project_entries": ("project_id", "group_id", *_PROJECT_FLAGS),
    "state_entries": ("state_id", "group_id", "can_update"),
    "process_entries": ("process_id", "group_id", "can_execute"),
    "approver_entries": ("process_id", "group_id", "user_id"),
}
# Tables built by joining a main table to a side table.
JOINED_TABLES = {
    "accounts": ("users", "user_status"),
    "user_groups": ("groups", "group_flags"),
    "state_processes": ("processes", "checkout_modes"),
}
_COLUMN_TYPES = {
    field.name: field.dataType for schema in BROKER_TABLES.values() for field in schema
}

# Reads the given columns of a source table from all brokers and adds a ``broker`` column.
SourceReader = Callable[[str, StructType], DataFrame]


@dataclass(frozen=True)
class SourceTable:
    """A source table and its source-to-target column mapping, with None for unused columns."""

    table: str
    columns: Mapping[str, str | None]


@dataclass(frozen=True)
class SourceLayout:
    """Maps each entry in ``SOURCE_TABLE_COLUMNS`` to its source table."""

    sources: Mapping[str, SourceTable]

    def __post_init__(self) -> None:
        for name, required in SOURCE_TABLE_COLUMNS.items():
            mapped = self.sources[name].columns.values() if name in self.sources else ()
            if sorted(filter(None, mapped)) != sorted(required):
                raise InputError(
                    f"The layout must give {name} the columns {list(required)}"
                )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> SourceLayout:
        """Load the layout from a JSON file."""
        config = json.loads(spark.read.text(path, wholetext=True).first().value)
        return cls({name: SourceTable(**source) for name, source in config.items()})

    def _part(self, source_name: str, read: SourceReader) -> DataFrame:
        table = self.sources[source_name].table
        columns = self.sources[source_name].columns
        fields = [
            StructField(name, _COLUMN_TYPES.get(target, TEXT))
            for name, target in columns.items()
        ]
        renamed = (
            F.col(name).alias(target) for name, target in columns.items() if target
        )
        return read(table, StructType(fields)).select("broker", *renamed)

    def assemble(self, table: str, read: SourceReader) -> DataFrame:
        """Build one of the seven broker tables. Flags and modes are null for unmatched rows."""
        if table in JOINED_TABLES:
            main_table, side_table = JOINED_TABLES[table]
            join_keys = ["broker", SOURCE_TABLE_COLUMNS[side_table][0]]
            df = self._part(main_table, read).join(
                self._part(side_table, read), join_keys, "left"
            )
        elif table == "access_entries":
            df = union_by_name(
                self._part(f"{kind}_entries", read).withColumn(
                    "entry_kind", F.lit(kind)
                )
                for kind in ENTRY_TARGET_COLUMNS
            )
        else:
            df = self._part(table, read)
        return df.select(*BROKER_TABLES[table].names)
