"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss and downstream
steps read only the columns and row groups they need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantscope.session import scoped_defaults
from grantscope.sources.filesystem import make_temporary_folder, remove_temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Shuffle files are never reused once a table is materialized, so they can be deleted immediately.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="grantscope-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return (
        f"{get_checkpoint_dir(spark)}/grantscope-output/{job_name}-{uuid.uuid4().hex}"
    )


class _ScratchScope:
    """A set of scratch directories that are cleaned up together."""

    def __init__(self) -> None:
        self._folders: dict[str, SparkSession] = {}

    def add(self, spark: SparkSession) -> str:
        parent_dir = f"{get_checkpoint_dir(spark)}/grantscope-scratch"
        path = make_temporary_folder(spark, parent_dir, uuid.uuid4().hex)
        self._folders[path] = spark
        return path

    def remove(self, path: str) -> None:
        remove_temporary_folder(self._folders.pop(path), path)

    def clear(self) -> None:
        for path in list(self._folders):
            self.remove(path)


_scope = ContextVar("scratch scope", default=_ScratchScope())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables this thread creates in the block when it exits, even on error.

    Data needed afterwards must be written elsewhere, or to a ``LoopState`` created outside the
    block.
    """
    scope = _ScratchScope()
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        scope.clear()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when its scope or the application exits."""
    return _scope.get().add(spark)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with scoped_defaults(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_and_count(
    df: DataFrame, path: str, condition: Column | None
) -> tuple[DataFrame, int]:
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count(F.when(condition, 1))
    materialized_df = _write_and_reload(
        df.observe(observation, count_expr.alias("rows")), path
    )
    return materialized_df, observation.get["rows"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage."""
    return _write_and_reload(df, create_scratch_dir(df.sparkSession))


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count all rows, or those matching ``condition``, in a single pass."""
    return _write_and_count(df, create_scratch_dir(df.sparkSession), condition)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins and aggregations on it don't shuffle ``df``.

    Bucketing requires a catalog table, so one is registered and then dropped once it is loaded.
    """
    spark = df.sparkSession
    table_name = f"grantscope_scratch_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(num_buckets, key)
    with scoped_defaults(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        writer.saveAsTable(table_name, path=f"{create_scratch_dir(spark)}/buckets")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class LoopState:
    """A scratch table rewritten on each loop iteration. Only the latest version is retained."""

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._folder: str | None = None

    def advance(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``materialize_and_count``, but also delete the table from the previous call."""
        previous_path, self._folder = self._folder, self._scope.add(df.sparkSession)
        result = _write_and_count(df, self._folder, condition)
        if previous_path:
            self._scope.remove(previous_path)
        return result
