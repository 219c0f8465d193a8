"""Idempotent streaming sinks that neither lose nor duplicate rows on restart.

After a restart, Spark retries the unfinished micro-batch with the same ID and the same rows. Every
write is keyed by that ID and skipped if it has already been committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grantscope.operators.skew import KeyLookup
from grantscope.session import scoped_defaults, stream_partitions
from grantscope.sources.schemas import Schema
from grantscope.sources.versioned import VersionedFolder
from grantscope.workspace import scratch_scope

# These jobs must not drop late rows, so they use no watermarks and their state is unbounded.
# RocksDB keeps the state on disk, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class RunningJob(NamedTuple):
    """A started streaming query, with functions to read and compact its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    compact: Callable[[], None] | None = None

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then return its output, compacted if supported."""
        self.query.awaitTermination()
        if self.compact:
            self.compact()
        return self.read()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with scoped_defaults(spark, _STATE_STORE_DEFAULTS), stream_partitions(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{job_dir}/checkpoint"
        )


def for_each_batch(
    stream: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``stream``, calling ``process_batch`` with each batch's new or updated rows and its ID.

    Scratch tables are deleted after each batch, so the stream can run indefinitely.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    return _start_query(stream.sparkSession, writer, job_dir, every)


def append_to_folder(
    stream: DataFrame, job_dir: str, output_name: str, every: str | None = None
) -> RunningJob:
    """Append ``stream`` to a Parquet directory using Spark's built-in exactly-once file sink."""
    spark = stream.sparkSession
    path = f"{job_dir}/{output_name}"
    query = _start_query(
        spark, stream.writeStream.format("parquet").option("path", path), job_dir, every
    )
    return RunningJob(query, lambda: spark.read.schema(stream.schema).parquet(path))


class BatchTable:
    """A merge-on-read table that each micro-batch updates exactly once.

    A batch writes only new or changed rows, and ``merge_fn`` resolves duplicate keys at read time.
    Every ``compact_every`` batches, the table is compacted into a snapshot sorted by the ``order``
    columns, so that selective lookups on those columns can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_every: int = 32,
        order: Sequence[str] = (),
    ) -> None:
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._merge = merge_fn
        self._compact_every = compact_every
        self._order = order

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current table, or its state just before batch ``before_batch``."""
        return self.lookup(None, before_batch)

    def lookup(
        self, keys: KeyLookup | None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the rows that match ``keys``, filtering out the rest before any shuffle."""
        versions = self._folder.versions(as_of=before_batch)
        df = self._folder.read_versions(versions, self._schema)
        df = df if keys is None else keys.pick(df)
        return self._merge(df) if len(versions) > 1 else df

    def compact(self, before_batch: int | None = None) -> None:
        """Rewrite the table as a single snapshot that can be read without merging."""
        versions = self._folder.versions(as_of=before_batch)
        if len(versions) > 1:
            df = self.read(before_batch)
            df = df.orderBy(*self._order) if self._order else df
            self._folder.write(df, "overwrite", number=versions[-1].number)

    def next_batch(self) -> int:
        """Return the ID of the first batch that has not been written."""
        return self._folder.latest()

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been written."""
        return self.next_batch() > batch_id

    def _write_once(self, batch_id: int, df: DataFrame, mode: str) -> None:
        if not self.has(batch_id):
            self._folder.write(df, mode, number=batch_id + 1)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write_once(batch_id, df, "overwrite")

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. ``merge_fn`` resolves conflicts."""
        if len(self._folder.versions(as_of=batch_id)) >= self._compact_every:
            self.compact(before_batch=batch_id)
        self._write_once(batch_id, df, "append")

    def add_unseen(self, batch_id: int, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Insert the rows of ``df`` not yet in the table and return (existing rows, new rows)."""
        batch_keys = KeyLookup(df)
        new_df = batch_keys.keys
        if batch_id:
            new_df = new_df.join(
                self.lookup(batch_keys, batch_id), df.columns, "left_anti"
            )
        self.upsert(batch_id, new_df)
        added_versions = self._folder.versions(as_of=batch_id + 1)[-1:]
        return self.read(batch_id), self._folder.read_versions(
            added_versions, self._schema
        )
