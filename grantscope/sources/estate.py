"""Lazy, schema-validated access to the input tables of a review."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.session import ShufflePartitionTuner, apply_defaults
from grantscope.sources.filesystem import get_file_fingerprint
from grantscope.sources.schemas import (
    BROKER_TABLES,
    SCHEMAS,
    InputError,
    find_schema_errors,
)

_checked_files: dict[tuple[str, str], tuple[int, int] | None] = {}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _validate_table_schema(spark: SparkSession, path: str, table: str) -> None:
    try:
        errors = find_schema_errors(table, spark.read.parquet(path).schema)
    except AnalysisException as error:
        raise InputError(f"{table} cannot be read ({error.getCondition()})") from error
    if errors:
        raise InputError("; ".join(errors))


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Raise ``InputError`` if it is invalid or unreadable.

    Without validation, a missing column would be read as nulls and look like a loss of all access.
    Validation reads only a Parquet footer and is not repeated for an unchanged file.
    """
    fingerprint = get_file_fingerprint(spark, path)
    if fingerprint is None or _checked_files.get((path, table)) != fingerprint:
        _validate_table_schema(spark, path, table)
        _checked_files[path, table] = fingerprint
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _table(name: str) -> property:
    return property(lambda estate: estate.table(name), doc=f"The ``{name}`` table.")


class Estate:
    """Container for the broker tables, company reference tables and site configuration.

    Tables are loaded and validated on first access, so a job needs only the tables it reads.
    """

    brokers = _table("brokers")
    accounts = _table("accounts")
    user_groups = _table("user_groups")
    memberships = _table("memberships")
    projects = _table("projects")
    lifecycle_states = _table("lifecycle_states")
    state_processes = _table("state_processes")
    access_entries = _table("access_entries")
    directory_accounts = _table("directory_accounts")
    employees = _table("employees")
    contact_lines = _table("contact_lines")
    stored_feed = _table("stored_feed")

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        config: ReviewConfig = ReviewConfig(),
    ) -> None:
        self.table = cache(load_table)
        self.config = config

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Estate:
        """Create an estate from the Parquet tables in ``data_dir`` and the session's site config.

        Unset Spark settings get the job defaults, and partition counts scale as tables are loaded.
        """
        apply_defaults(spark)
        tuner = ShufflePartitionTuner(spark, multiplies=True)

        def load_table(name: str) -> DataFrame:
            tuner.add_input(table_path(data_dir, name))
            return read_table(spark, table_path(data_dir, name), name)

        return cls(load_table, ReviewConfig.from_session(spark))

    def require(self, *tables: str) -> Estate:
        """Validate ``tables`` eagerly, so a job fails on invalid input before writing anything."""
        errors = []
        for table in tables:
            try:
                self.table(table)
            except InputError as error:
                errors.append(str(error))
        if errors:
            raise InputError("; ".join(errors))
        return self

    def replace(self, **tables: DataFrame) -> Estate:
        """Return a copy with the given tables replaced, e.g. by the accounts left after a purge."""
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"Unknown tables: {sorted(unknown)}")
        return Estate(
            lambda name: tables[name] if name in tables else self.table(name),
            self.config,
        )

    def only_broker(self, broker: str) -> Estate:
        """Return a copy with the broker tables filtered to one broker via predicate pushdown."""

        def load_table(name: str) -> DataFrame:
            df = self.table(name)
            return df.filter(F.col("broker") == broker) if name in BROKER_TABLES else df

        return Estate(load_table, self.config)

    def entries(self, kind: str) -> DataFrame:
        """Return access entries of one kind: ``project``, ``state``, ``process``, ``approver``."""
        return self.access_entries.filter(F.col("entry_kind") == kind)
