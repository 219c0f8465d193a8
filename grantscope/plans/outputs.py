"""Writers for job outputs: human-readable listings, input tables and run metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from grantscope.functions.text import broker_family
from grantscope.sources.estate import table_path
from grantscope.sources.formats import PARQUET, TSV, FileFormat
from grantscope.sources.schemas import SCHEMAS
from grantscope.sources.versioned import VersionedFolder, save

log = logging.getLogger("grantscope")

_MAX_LOGGED_ROWS = 1_000


def write_listing(
    df: DataFrame,
    path: str,
    order: Sequence[str] = (),
    per_family: bool = False,
    mode: str = "overwrite",
    file_format: FileFormat = TSV,
) -> None:
    """Write ``df`` as delimited files with a header to the versioned directory ``path``.

    Args:
        df: The DataFrame to write.
        path: The output directory.
        order: Columns to sort by. The sort is global, both across and within files.
        per_family: Whether to partition the output by broker family.
        mode: ``overwrite`` supersedes the existing data; ``append`` adds to it.
        file_format: The output format. Defaults to TSV.
    """
    partition_by = ["broker_family"] if per_family else []
    if per_family:
        df = df.withColumn("broker_family", broker_family("broker"))
    if order:
        df = df.orderBy(*partition_by, *order)
    elif per_family:
        df = df.hint("rebalance", "broker_family")
    VersionedFolder(df.sparkSession, path, file_format).write(df, mode, partition_by)


def write_input_table(df: DataFrame, data_dir: str, table: str) -> None:
    """Write ``df`` as a new input table under ``data_dir``. Fails if the table already exists."""
    PARQUET.writer(df.select(*SCHEMAS[table].names)).save(table_path(data_dir, table))


def report_metrics(metrics_df: DataFrame, path: str) -> DataFrame:
    """Save a small table of run metrics to ``path`` and log its rows."""
    saved_df = save(metrics_df, path)
    if log.isEnabledFor(logging.INFO):
        for row in saved_df.take(_MAX_LOGGED_ROWS):
            log.info("%s: %s", path.rpartition("/")[2], row.asDict())
    return saved_df
