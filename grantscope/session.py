"""Spark session defaults and shuffle partition tuning."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from grantscope.sources.filesystem import total_bytes

SQL_DEFAULTS = {
    # ID tables compress to a few bytes per row, so file size is a poor estimate of broadcast size.
    # Broadcast only tiny files at planning time and let AQE decide the rest from runtime stats.
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "8m",
    # Use smaller input splits than usual for the same reason.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Rows of names take up to 10x their shuffle size in memory, so target smaller partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A broker-wide group has a right on every project, and each right fans out to every member.
    # Treat a join partition as skewed at twice the advisory size, well below Spark's 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # Use single-pass sort aggregation when the input is already sorted.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}

# Applied only to sessions created by this library.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A single report plan generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AUTO_SHUFFLE_PARTITIONS_KEY = "spark.grantscope.chosenShufflePartitions"
# The largest shuffle is about 10x the size of the compressed input tables.
_INPUT_BYTES_PER_PARTITION = 8 << 20
_MAX_PARTITIONS = 200_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AUTO_INITIAL_PARTITIONS_KEY = "spark.grantscope.chosenShufflePieces"
# Joining rights to members can take 100x the input file size in memory.
_INPUT_BYTES_PER_INITIAL_PARTITION = 1 << 20
# Above this partition count, shuffle blocks become too small to fetch efficiently.
_MAX_INITIAL_PARTITIONS = 4_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the spark-submit value."""
    conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("grantscope").config(map=conf)
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding values set by the cluster or the caller."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _has_partition_override(spark: SparkSession) -> bool:
    return spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) not in (
        None,
        spark.conf.get(_AUTO_SHUFFLE_PARTITIONS_KEY, None),
    )


def _set_shuffle_partitions(spark: SparkSession, num_partitions: int) -> None:
    for key in (_SHUFFLE_PARTITIONS_KEY, _AUTO_SHUFFLE_PARTITIONS_KEY):
        spark.conf.set(key, num_partitions)


def _set_initial_partitions(spark: SparkSession, num_partitions: int) -> None:
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) not in (
        None,
        spark.conf.get(_AUTO_INITIAL_PARTITIONS_KEY, None),
    ):
        return
    exceeds_shuffle_partitions = num_partitions > int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    for key in (_INITIAL_PARTITIONS_KEY, _AUTO_INITIAL_PARTITIONS_KEY):
        if exceeds_shuffle_partitions:
            spark.conf.set(key, num_partitions)
        else:
            spark.conf.unset(key)


class ShufflePartitionTuner:
    """Scales the shuffle partition count with input size, unless it is explicitly configured.

    Set ``multiplies`` for jobs with row fan-out, where no single count suits every shuffle. These
    start with more partitions, which AQE coalesces by runtime size, so per-task load does not grow
    with the input. An explicitly configured ``initialPartitionNum`` is preserved.
    """

    def __init__(self, spark: SparkSession, multiplies: bool = False) -> None:
        self._spark = spark
        self._max_pieces = _MAX_INITIAL_PARTITIONS if multiplies else 0
        self._input_bytes = 0

    def add_input(self, path: str) -> None:
        """Add a table's size to the input total and update the partition counts."""
        self._input_bytes += total_bytes(self._spark, path)
        if not _has_partition_override(self._spark):
            num_partitions = min(
                self._input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS
            )
            cores = self._spark.sparkContext.defaultParallelism
            _set_shuffle_partitions(self._spark, max(num_partitions, cores))
        initial_partitions = min(
            self._input_bytes // _INPUT_BYTES_PER_INITIAL_PARTITION, self._max_pieces
        )
        _set_initial_partitions(self._spark, initial_partitions)


@contextmanager
def stream_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one shuffle partition per core for streams started in this block, unless overridden.

    A stream permanently keeps one state store per partition, and its micro-batches are much
    smaller than the tables a batch job is sized for.
    """
    if _has_partition_override(spark):
        yield
        return
    previous_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    _set_shuffle_partitions(spark, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        _set_shuffle_partitions(spark, previous_partitions)


@contextmanager
def scoped_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of the block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
