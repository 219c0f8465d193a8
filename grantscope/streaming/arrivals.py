"""Read input tables as streams of Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from grantscope.sources.estate import table_path
from grantscope.sources.schemas import SCHEMAS
from grantscope.sources.versioned import VersionedFolder

# Replayed batches are split into files of at most this many rows so they can be read in parallel.
_ROWS_PER_FILE = 100_000
# Limits how much data is reprocessed after a restart.
_MAX_FILES_PER_BATCH = 5_000


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files that land in ``source_dir`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def replay_table_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, job_dir: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``batches`` micro-batches, or more if it is very large.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files
    under ``job_dir``. The split happens only once, so a restarted job sees the same files.
    """
    source_dir = table_path(data_dir, table_name)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(source_dir)
    if len(df.inputFiles()) < max(batches, 2):
        staging_folder = VersionedFolder(spark, f"{job_dir}/replayed_{table_name}")
        if not staging_folder.latest():
            rows_per_batch = max(math.ceil(df.count() / batches), 1)
            rows_per_file = math.ceil(
                rows_per_batch / math.ceil(rows_per_batch / _ROWS_PER_FILE)
            )
            staging_folder.write(df, maxRecordsPerFile=rows_per_file)
        source_dir = staging_folder.versions()[0].path
        df = staging_folder.read(df.schema)
    files_per_batch = math.ceil(len(df.inputFiles()) / batches) or 1
    return read_file_stream(
        spark, source_dir, table_name, min(files_per_batch, _MAX_FILES_PER_BATCH)
    )
