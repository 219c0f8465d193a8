"""Declared schemas of the input tables, used to validate stored tables.

IDs are unique only within a broker, so every join between broker tables includes ``broker``.
Flags are ``Y``, ``N`` or null, and null counts as neither ``Y`` nor ``N``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

Schema = StructType | str

TEXT = StringType()
NUMBER = LongType()
TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


FEED_COLUMNS = (
    "application",
    "app_instance",
    "broker",
    "project",
    "state_name",
    "entitlement_attributes",
    "contact_email",
    "username",
    "user_attributes",
)

# The seven tables in every broker database.
BROKER_TABLES = {
    "accounts": _schema(
        broker=TEXT,
        user_id=NUMBER,
        username=TEXT,
        realname=TEXT,
        is_external=TEXT,
        is_disabled=TEXT,
    ),
    "user_groups": _schema(
        broker=TEXT,
        group_id=NUMBER,
        group_name=TEXT,
        sys_secure=TEXT,
        sys_admin_project=TEXT,
        sys_admin_user=TEXT,
        sys_view_project=TEXT,
    ),
    "memberships": _schema(broker=TEXT, user_id=NUMBER, group_id=NUMBER, added_at=TIME),
    "projects": _schema(broker=TEXT, project_id=NUMBER, project=TEXT, is_active=TEXT),
    "lifecycle_states": _schema(
        broker=TEXT, state_id=NUMBER, project_id=NUMBER, state_name=TEXT
    ),
    "state_processes": _schema(
        broker=TEXT,
        process_id=NUMBER,
        state_id=NUMBER,
        process_type=TEXT,
        update_mode=TEXT,
        concurrent_mode=TEXT,
        reserve_mode=TEXT,
    ),
    "access_entries": _schema(
        broker=TEXT,
        entry_kind=TEXT,
        project_id=NUMBER,
        state_id=NUMBER,
        process_id=NUMBER,
        group_id=NUMBER,
        user_id=NUMBER,
        can_secure=TEXT,
        can_update=TEXT,
        can_view=TEXT,
        can_execute=TEXT,
    ),
}

SCHEMAS = {
    **BROKER_TABLES,
    "brokers": _schema(broker=TEXT, app_instance=TEXT),
    "directory_accounts": _schema(account=TEXT),
    "employees": _schema(
        account=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        company=TEXT,
        department=TEXT,
        email=TEXT,
        title=TEXT,
        status=TEXT,
        manager_dn=TEXT,
    ),
    "contact_lines": _schema(file_name=TEXT, line_no=NUMBER, line_text=TEXT),
    "stored_feed": _schema(**dict.fromkeys(FEED_COLUMNS, TEXT), loaded_at=TIME),
}

# The review system sets this on insert, so it is absent from review tables written by a run.
_OPTIONAL_COLUMNS = {"loaded_at"}
# Alternative stored type accepted for each declared type.
_COMPATIBLE_TYPES = {NUMBER: IntegerType(), TIME: TimestampNTZType()}

# Maps each access entry kind to the ID column of its target.
ENTRY_TARGET_COLUMNS = {
    "project": "project_id",
    "state": "state_id",
    "process": "process_id",
    "approver": "process_id",
}

# Composite keys of the broker tables.
ACCOUNT_KEY = ["broker", "user_id"]
GROUP_KEY = ["broker", "group_id"]
PROJECT_KEY = ["broker", "project_id"]
STATE_KEY = ["broker", "state_id"]
PROCESS_KEY = ["broker", "process_id"]


class InputError(ValueError):
    """An input is missing, malformed or too incomplete to process safely."""


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_source_schema(table: str) -> StructType:
    """Return a broker table's schema as stored at the source, without the ``broker`` column."""
    if table not in BROKER_TABLES:
        raise ValueError(
            f"{table!r} is not one of the broker tables {list(BROKER_TABLES)}"
        )
    return StructType(
        [field for field in BROKER_TABLES[table] if field.name != "broker"]
    )


def find_schema_errors(table: str, actual_schema: StructType) -> list[str]:
    """List missing columns and type mismatches in ``actual_schema``. Extra columns are allowed."""
    types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in types:
            if field.name not in _OPTIONAL_COLUMNS:
                errors.append(f"{table}.{field.name} is missing")
        elif types[field.name] not in (
            field.dataType,
            _COMPATIBLE_TYPES.get(field.dataType),
        ):
            actual = types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{table}.{field.name} is {actual}, not {expected}")
    return errors
