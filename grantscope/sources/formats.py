"""File formats with matching read and write options for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from grantscope.sources.schemas import Schema

_LINE_BREAK_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def _replace_in_string_columns(
    df: DataFrame, replacements: Sequence[tuple[str, str]], skip: Sequence[str]
) -> DataFrame:
    if not replacements:
        return df
    columns = {
        name: df[name] for name, dtype in df.drop(*skip).dtypes if dtype == "string"
    }
    for old, new in replacements:
        columns = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in columns.items()
        }
    return df.withColumns(columns)


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its read and write options."""

    source: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)
    escapes: Sequence[tuple[str, str]] = ()

    def compressed(self, codec: str) -> FileFormat:
        """Return a copy that writes with ``codec`` (e.g. gzip). Readers infer it by extension."""
        return replace(self, write_options={**self.write_options, "compression": codec})

    def writer(
        self,
        df: DataFrame,
        mark_complete: bool = True,
        partition_by: Sequence[str] = (),
    ) -> DataFrameWriter:
        """Return a writer for ``df`` that creates a ``_SUCCESS`` marker by default."""
        return (
            _replace_in_string_columns(df, self.escapes, skip=partition_by)
            .write.format(self.source)
            .partitionBy(*partition_by)
            .options(**self.write_options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_complete)
        )

    def reader(
        self, spark: SparkSession, schema: Schema | None = None
    ) -> DataFrameReader:
        """Return a reader. Text formats require ``schema``; Parquet files embed their own."""
        reader = spark.read.format(self.source).options(**self.read_options)
        return reader if schema is None else reader.schema(schema)

    def unescaped(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Unescape the non-partition string columns of a DataFrame loaded with ``reader``."""
        inverse_escapes = [(new, old) for old, new in reversed(self.escapes)]
        return _replace_in_string_columns(df, inverse_escapes, skip=partition_by)


def make_delimited_format(separator: str) -> FileFormat:
    """Create a delimited text format with a header and RFC 4180 quoting.

    Leading and trailing whitespace, separators, quotes and line breaks in values are preserved.
    Null is written as an empty field and the empty string as ``""``.
    """
    common_options = {
        "sep": separator,
        "lineSep": "\n",
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    read_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Empty fields are read as null regardless of this option. A sentinel that never occurs in
        # the data stops Spark from also reading "" as null.
        "nullValue": uuid.uuid4().hex,
    }
    return FileFormat("csv", common_options, common_options | read_options)


def make_single_line_format(separator: str) -> FileFormat:
    """Like ``make_delimited_format``, but with one record per line so that files are splittable.

    In values, ``%``, line feed and carriage return are escaped as ``%25``, ``%0A`` and ``%0D``.
    Every field is quoted, and null is written as ``%N``.
    """
    base_format = make_delimited_format(separator)
    null_option = {"nullValue": "%N"}
    return FileFormat(
        "csv",
        {**base_format.write_options, **null_option, "quoteAll": True},
        {**base_format.read_options, **null_option, "multiLine": False},
        _LINE_BREAK_ESCAPES,
    )


PARQUET = FileFormat("parquet")
JSON = FileFormat("json")
TSV = make_delimited_format("\t")
CSV = make_delimited_format(",")
TSV_LINES = make_single_line_format("\t")

# Export formats by name. Plain ``tsv`` is not splittable, so each file is read by a single task.
EXPORT_FORMATS = {"tsv": TSV, "tsv-lines": TSV_LINES}
