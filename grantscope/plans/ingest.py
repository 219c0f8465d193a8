"""Jobs that ingest and consolidate per-broker exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantscope.plans.outputs import write_input_table
from grantscope.sources import exports
from grantscope.sources.estate import Estate
from grantscope.sources.formats import EXPORT_FORMATS, FileFormat
from grantscope.sources.layout import SourceLayout, SourceReader
from grantscope.sources.schemas import BROKER_TABLES, InputError, union_by_name
from grantscope.workspace import resolve_output_dir

_ID_COLUMNS = ["user_id", "group_id", "project_id", "state_id", "process_id"]


def make_export_reader(
    brokers: DataFrame, export_dir: str, file_format: FileFormat
) -> SourceReader:
    """Return a reader for ``<export_dir>/<table>/broker=<name>`` (must exist, may be empty)."""
    spark = brokers.sparkSession
    broker_names = exports.collect_broker_servers(brokers).keys()

    def read_table(table: str, schema: StructType) -> DataFrame:
        table_dir = f"{export_dir}/{table}"
        if missing := broker_names - exports.list_exported_brokers(spark, table_dir):
            raise InputError(
                f"The table {table} is missing for the brokers {sorted(missing)}"
            )
        return exports.scan_exports(
            spark, broker_names, table_dir, table, schema, file_format
        )

    return read_table


def ingest_broker_exports(
    spark: SparkSession,
    data_dir: str,
    export_dir: str,
    output_dir: str | None = None,
    table: str = "accounts",
    broker: str | None = None,
    export_format: str = "tsv",
) -> DataFrame:
    """Ingest one table from the text exports of all listed brokers, tagged by source broker.

    Reads ``<export_dir>/broker=<name>``, writes to ``<output_dir>/<table>`` and returns the updated
    table. Pass ``broker`` to reload only that broker and preserve the other brokers' rows. Use the
    ``tsv-lines`` format for large exports, since its files are splittable across tasks.
    """
    brokers = Estate.load(spark, data_dir).brokers
    if broker is not None:
        brokers = brokers.filter(F.col("broker") == broker)
    folder = resolve_output_dir(spark, output_dir, "ingest_broker_exports")
    exports_df = exports.scan_broker_exports(
        brokers, export_dir, table, EXPORT_FORMATS[export_format]
    )
    target_table = exports.ConsolidatedTable(spark, f"{folder}/{table}", table)
    target_table.reload(brokers, exports_df)
    return target_table.read()


def import_broker_layout(
    spark: SparkSession,
    data_dir: str,
    export_dir: str,
    layout: str | SourceLayout,
    output_dir: str | None = None,
    export_format: str = "tsv",
) -> DataFrame:
    """Rebuild the seven broker tables from the thirteen source tables each listed broker exports.

    ``layout`` describes the source tables, either directly or as a path to a JSON file. The tables
    are written so that other jobs can use ``output_dir`` as their input directory. Returns the
    union of the rebuilt tables, with a ``table_name`` column.
    """
    layout = SourceLayout.read(spark, layout) if isinstance(layout, str) else layout
    brokers = Estate.load(spark, data_dir).brokers
    reader = make_export_reader(brokers, export_dir, EXPORT_FORMATS[export_format])
    folder = resolve_output_dir(spark, output_dir, "import_broker_layout")
    for table, df in {
        table: layout.assemble(table, reader) for table in BROKER_TABLES
    }.items():
        write_input_table(df, folder, table)
    imported_estate = Estate.load(spark, folder)
    df = union_by_name(
        imported_estate.table(table).withColumn("table_name", F.lit(table))
        for table in BROKER_TABLES
    )
    return df.select(
        *dict.fromkeys(["table_name", "broker", *_ID_COLUMNS, *df.columns])
    )
