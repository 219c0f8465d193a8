"""Readers for text exports: per-broker tables, the company directory and contact files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantscope.functions.text import broker_family, null_to_empty
from grantscope.sources import filesystem
from grantscope.sources.formats import PARQUET, TSV, FileFormat
from grantscope.sources.schemas import (
    SCHEMAS,
    TEXT,
    InputError,
    create_empty_df,
    get_source_schema,
)
from grantscope.sources.versioned import VersionedFolder

_CORRUPT_RECORD_COLUMN = "_misfit_record"
# The folder name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_broker_servers(brokers_df: DataFrame) -> dict[str, str]:
    """Collect a broker-to-server mapping. The broker list is config and does not grow with data."""
    return dict(brokers_df.select("broker", "app_instance").collect())


def list_exported_brokers(spark: SparkSession, export_dir: str) -> set[str]:
    """Return the brokers that have a partition folder in ``export_dir``."""
    partitions = (
        name.partition("=") for name in filesystem.list_names(spark, export_dir)
    )
    broker_names = (
        unquote(value) for column, _, value in partitions if column == "broker"
    )
    return {"" if name == _HIVE_DEFAULT_PARTITION else name for name in broker_names}


def tag_with_source(df: DataFrame, brokers_df: DataFrame) -> DataFrame:
    """Filter to the listed brokers and prepend the broker, broker family and server columns."""
    return df.join(brokers_df, "broker").select(
        "broker",
        broker_family("broker").alias("broker_family"),
        "app_instance",
        *(name for name in df.columns if name != "broker"),
    )


def scan_exports(
    spark: SparkSession,
    brokers: Collection[str],
    export_dir: str,
    table: str,
    source_schema: StructType,
    file_format: FileFormat = TSV,
) -> DataFrame:
    """Read ``<export_dir>/broker=<name>`` with ``source_schema`` plus the ``broker`` column.

    All exports are read in one scan, and partitions of unlisted brokers are pruned. A broker
    without an export adds no rows. A header or record that does not match the schema fails the job
    with an error that names the broker.
    """
    schema = (
        StructType([*source_schema])
        .add(_CORRUPT_RECORD_COLUMN, TEXT)
        .add("broker", TEXT)
    )
    reader = file_format.reader(spark, schema)
    raw_df = reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    ).load(export_dir)
    df = (
        file_format.unescaped(raw_df, partition_by=["broker"])
        .withColumn("broker", null_to_empty("broker"))
        .filter(F.col("broker").isin(list(brokers)))
    )
    # Reference every field so Spark parses them all, whichever columns the caller selects.
    error_message = F.format_string(
        "The %s export of broker %s does not fit its schema: read %s from %s",
        F.lit(table),
        "broker",
        F.to_json(F.struct(*source_schema.names)),
        _CORRUPT_RECORD_COLUMN,
    )
    return df.filter(
        F.assert_true(F.col(_CORRUPT_RECORD_COLUMN).isNull(), error_message).isNull()
    ).drop(_CORRUPT_RECORD_COLUMN)


def scan_broker_exports(
    brokers_df: DataFrame, export_dir: str, table: str, file_format: FileFormat = TSV
) -> DataFrame:
    """Read a broker table's exports for all listed brokers and tag each row with its source."""
    spark = brokers_df.sparkSession
    brokers = collect_broker_servers(brokers_df)
    df = scan_exports(
        spark, brokers, export_dir, table, get_source_schema(table), file_format
    )
    return tag_with_source(df, brokers_df)


class ConsolidatedTable:
    """A table partitioned by broker, so each broker can be read or reloaded independently.

    Each load is a version of ``rows/`` with one partition per broker. The small ``loads/`` manifest
    maps each broker to its current load; writing the manifest commits the load.
    """

    _LOADS_SCHEMA = "broker string, load long"

    def __init__(self, spark: SparkSession, path: str, table: str) -> None:
        self._spark = spark
        self._table = table
        self._rows = VersionedFolder(spark, f"{path}/rows")
        self._loads = VersionedFolder(spark, f"{path}/loads")

    def _current_loads(self) -> DataFrame:
        return self._loads.read(self._LOADS_SCHEMA)

    def reload(self, brokers_df: DataFrame, df: DataFrame) -> None:
        """Overwrite only the brokers in ``brokers_df``, including any with no rows in ``df``."""
        load_number = self._rows.write(df, "append", partition_by=["broker"]).number
        reloaded_df = brokers_df.select(
            "broker", F.lit(load_number).cast("long").alias("load")
        )
        self._loads.write(
            self._current_loads()
            .join(brokers_df, "broker", "left_anti")
            .union(reloaded_df)
        )

    def read(self, brokers: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows of ``brokers`` (default: all), scanning only their partitions."""
        loads_df = self._current_loads()
        if brokers is not None:
            loads_df = loads_df.filter(F.col("broker").isin(list(brokers)))
        brokers_by_load = dict(
            loads_df.groupBy("load").agg(F.collect_list("broker")).collect()
        )
        schema = get_source_schema(self._table)
        columns = ["broker", "broker_family", "app_instance", *schema.names]
        schema = (
            schema.add("broker_family", TEXT)
            .add("app_instance", TEXT)
            .add("broker", TEXT)
        )
        dfs = [
            PARQUET.reader(self._spark, schema)
            .load(version.path)
            .withColumn("broker", null_to_empty("broker"))
            .filter(F.col("broker").isin(brokers_by_load[version.number]))
            for version in self._rows.versions()
            if version.number in brokers_by_load
        ]
        return reduce(
            DataFrame.unionByName, dfs, create_empty_df(self._spark, schema)
        ).select(*columns)


def scan_table(
    spark: SparkSession, path: str, table: str, file_format: FileFormat
) -> DataFrame:
    """Read a full export of an input table."""
    return file_format.unescaped(file_format.reader(spark, SCHEMAS[table]).load(path))


def scan_directory(
    spark: SparkSession, path: str, file_format: FileFormat = TSV
) -> DataFrame:
    """Read the distinct non-null accounts of a directory export without normalising them."""
    return (
        scan_table(spark, path, "directory_accounts", file_format).dropna().distinct()
    )


def scan_list(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings. A ``.tsv`` path is TSV with a header; any other is Parquet."""
    try:
        df = (TSV if path.endswith(".tsv") else PARQUET).reader(spark).load(path)
    except AnalysisException as error:
        raise InputError(f"{path} cannot be read ({error.getCondition()})") from error
    if missing := [name for name in columns if name not in df.columns]:
        raise InputError(f"{path} lacks the columns {missing}")
    return df.select(*(F.col(name).cast(TEXT) for name in columns))


def scan_confirmations(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read ``broker`` and ``project`` of confirmed deactivations. Return None without a path."""
    return scan_list(spark, path, ["broker", "project"]) if path else None


def scan_contact_file(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Read a manually maintained rule file as ``contact_lines`` rows tagged with ``file_name``.

    Line order determines rule precedence. Large files are split into blocks, so lines are numbered
    within each block and then offset by the line count of the preceding blocks.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file", "block")
        .count()
        .select(
            "file",
            "block",
            (F.sum("count").over(file_window) - F.col("count")).alias("skip"),
        )
    )
    block_line_no = F.row_number().over(
        Window.partitionBy("file", "block").orderBy("position")
    )
    return lines_df.join(offsets_df, ["file", "block"]).select(
        F.lit(file_name).alias("file_name"),
        (F.col("skip") + block_line_no).alias("line_no"),
        "line_text",
    )
