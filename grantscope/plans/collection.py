"""Extract input tables from the source systems into a data directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators.contact_rules import MAPPING_LAYOUT, REGISTRY_LAYOUT
from grantscope.plans.ingest import make_export_reader
from grantscope.plans.outputs import log, write_input_table
from grantscope.sources import exports, filesystem, jdbc
from grantscope.sources.estate import table_path
from grantscope.sources.formats import EXPORT_FORMATS
from grantscope.sources.layout import SourceLayout
from grantscope.sources.schemas import BROKER_TABLES, InputError


@dataclass(frozen=True)
class Origins:
    """Input source configuration. Text files are TSV with a header, except ``mapping``.

    Attributes:
        brokers: Path to the list of brokers and their servers.
        directory: Path to the company directory export.
        broker_url: JDBC URL template with ``{broker}`` and ``{app_instance}`` placeholders.
        broker_exports: Directory of ``<table>/broker=<name>`` exports, instead of ``broker_url``.
        layout: Path to a JSON file describing the brokers' source tables. If omitted, they are
            assumed to match the input schemas.
        export_format: ``tsv``, or ``tsv-lines`` for exports too large to be read by one task each.
        registry: Path to the contact registry.
        mapping: Path to the legacy comma-separated owner mapping.
        employees: Path to the employee table.
        stored_feed: Path to an export of the shared review table.
        login: Connection properties for the brokers, such as ``user`` and ``password``.
    """

    brokers: str
    directory: str
    broker_url: str | None = None
    broker_exports: str | None = None
    layout: str | None = None
    export_format: str = "tsv"
    registry: str | None = None
    mapping: str | None = None
    employees: str | None = None
    stored_feed: str | None = None
    login: Mapping[str, str] = field(default_factory=dict, repr=False)


def _make_broker_reader(
    brokers: DataFrame, sources: Origins
) -> Callable[[str], DataFrame]:
    if bool(sources.broker_url) == bool(sources.broker_exports):
        raise InputError(
            "Give either the brokers' JDBC address or the folder of their exports"
        )
    spark = brokers.sparkSession
    file_format = EXPORT_FORMATS[sources.export_format]

    def make_jdbc_source(broker: str, app_instance: str) -> jdbc.BrokerSource:
        url = sources.broker_url.format(broker=broker, app_instance=app_instance)
        return jdbc.BrokerSource(
            broker, app_instance, jdbc.Database(url, sources.login)
        )

    def scan_export(table: str) -> DataFrame:
        export_dir = f"{sources.broker_exports}/{table}"
        return exports.scan_broker_exports(brokers, export_dir, table, file_format)

    if sources.broker_url:
        jdbc_sources = [
            make_jdbc_source(*entry)
            for entry in exports.collect_broker_servers(brokers).items()
        ]
        reader = partial(jdbc.scan_broker_databases, spark, jdbc_sources)
    elif sources.layout:
        reader = make_export_reader(brokers, sources.broker_exports, file_format)
    else:
        reader = scan_export
    if sources.layout:
        return partial(SourceLayout.read(spark, sources.layout).assemble, read=reader)
    return reader


def _make_readers(
    spark: SparkSession, sources: Origins
) -> dict[str, Callable[[], DataFrame]]:
    file_format = EXPORT_FORMATS[sources.export_format]

    def scan_text_table(table: str, path: str) -> DataFrame:
        return exports.scan_table(spark, path, table, file_format)

    def scan_contact_lines() -> DataFrame:
        paths = {
            REGISTRY_LAYOUT.name: sources.registry,
            MAPPING_LAYOUT.name: sources.mapping,
        }
        contact_dfs = (
            exports.scan_contact_file(spark, paths[name], name)
            for name in paths
            if paths[name]
        )
        return reduce(DataFrame.union, contact_dfs)

    broker_reader = _make_broker_reader(
        scan_text_table("brokers", sources.brokers), sources
    )
    readers = {table: partial(broker_reader, table) for table in BROKER_TABLES}
    readers["directory_accounts"] = partial(
        exports.scan_directory, spark, sources.directory, file_format
    )
    for table in ("brokers", "employees", "stored_feed"):
        if path := getattr(sources, table):
            readers[table] = partial(scan_text_table, table, path)
    if sources.registry or sources.mapping:
        readers["contact_lines"] = scan_contact_lines
    return readers


def collect_inputs(spark: SparkSession, sources: Origins, data_dir: str) -> None:
    """Write every input table configured in ``sources`` to ``data_dir``.

    Jobs then run against a static snapshot, so the live databases are read only once. Tables that
    are already complete in ``data_dir`` are skipped; a partially written table raises an error.
    """
    for table, reader in _make_readers(spark, sources).items():
        if filesystem.is_complete(spark, table_path(data_dir, table)):
            log.info("Table %s is already collected", table)
        else:
            write_input_table(reader(), data_dir, table)
