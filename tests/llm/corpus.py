"""Helpers for building small, fully synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "ka": "ka ki ku to ta shi no mi ra su".split(),
    "él": "él ou on eau ère ien que ç oi ré".split(),
    "ду": "ду ра ни ко ст ов ть ль же ы".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    document text_hash fingerprint words size weight target epoch position row range rank count
    score terms toxic language vector node search digest lines pre_token n_bytes key part host
""".split()


def create_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def create_documents_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source, lang)`` tuples, plus conflicting columns."""
    schema = "doc_id long, text string, source string, lang string"
    return add_conflicting_columns(create_df(spark, schema, records))


def words(num_words: int, seed: int, language: str = "ka") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def prose(num_words: int, seed: int, language: str = "ka") -> str:
    """Return the output of ``words`` as a space-separated string."""
    return " ".join(words(num_words, seed, language))
