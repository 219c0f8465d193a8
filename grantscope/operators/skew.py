"""Skew-resistant joins, aggregations and rankings.

Adaptive query execution (AQE) splits join partitions with large *input*. It does not detect joins
where a small input produces a large output, and it never splits window partitions. These helpers
cover both cases. The skew handling only changes how rows are partitioned; it never drops rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from grantscope.workspace import materialize, materialize_and_count

# Maximum number of keys to salt, largest first. This keeps the hot key table small enough to
# broadcast; any key beyond the limit holds less than 1/50,000 of the rows.
MAX_SALTED_KEYS = 50_000

# Maximum number of keys (a few bytes each) to broadcast; larger sets use a shuffle join.
BROADCAST_KEYS = 1_000_000

# Maximum number of keys to also push down to the scan as an IN filter.
MAX_IN_LIST_KEYS = 200

# Exceeds any job's partition count, so coalescing to this number merges no partitions.
_ALL_PARTITIONS = 1 << 24


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Return keys with over ``rows_per_bucket`` rows, with their salt bucket count as ``parts``."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_bucket)
        .select(
            *keys, F.ceil(F.col("count") / rows_per_bucket).cast("int").alias("parts")
        )
        .orderBy(F.desc("parts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )


def salted_join(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_keys: DataFrame,
    salt_by: str,
    addressed_to: str | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting each hot key to spread it across tasks.

    Args:
        skewed_df: The side whose rows are distributed across their key's salt buckets.
        replicated_df: The side whose rows are replicated to all of their key's salt buckets.
        hot_keys: The result of ``find_hot_keys``; its key columns are the join keys.
        salt_by: The column of ``skewed_df`` that is hashed to compute the salt.
        addressed_to: An optional column of ``replicated_df``. Where it is non-null, the row only
            matches rows with that ``salt_by`` value, so it is sent to a single bucket.
    """
    join_keys = [name for name in hot_keys.columns if name != "parts"]
    num_buckets = F.coalesce("parts", F.lit(1))

    def compute_salt(column: str) -> Column:
        return F.pmod(F.hash(column), num_buckets)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(F.broadcast(hot_keys), join_keys, "left").select(
            *df.columns, salt.alias("part")
        )

    salts = F.sequence(F.lit(0), num_buckets - 1)
    match_condition = F.lit(True)
    if addressed_to:
        matches_all = F.col(addressed_to).isNull()
        salts = F.when(matches_all, salts).otherwise(
            F.array(compute_salt(addressed_to))
        )
        match_condition = matches_all | (F.col(addressed_to) == F.col(salt_by))
    return (
        with_salt(skewed_df, compute_salt(salt_by))
        .join(with_salt(replicated_df, F.explode(salts)), [*join_keys, "part"])
        .filter(match_condition)
        .drop("part")
    )


def enable_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key with a potentially skewed DataFrame.

    AQE only splits skewed partitions if both sides come directly from a shuffle, but Spark would
    reuse the aggregate's partitioning instead. This discards that partitioning without moving any
    data. The lookup is then shuffled, and broadcast if runtime statistics show it is small.
    """
    return lookup_df.coalesce(_ALL_PARTITIONS)


def select_distinct_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the distinct ``keys`` of ``df`` for the right side of a semi or anti join.

    AQE cannot split that side, so all duplicates of a key would go to one task.
    """
    return enable_skew_join(df.select(*keys).distinct())


def broadcast_if_small(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint to a table of short keys if ``key_count`` is within the threshold."""
    return F.broadcast(keys_df) if key_count <= BROADCAST_KEYS else keys_df


def materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize a table of short keys, adding a broadcast hint if it is small enough.

    AQE would only learn its size after starting to shuffle the other side.
    """
    return broadcast_if_small(*materialize_and_count(keys_df))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a semi join on all columns of ``keys_df``."""
    return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)


class KeyLookup:
    """A materialized set of distinct keys for filtering large tables.

    Small key sets are also pushed down as scan filters. If the table is sorted by those keys,
    only the files and pages that may contain a match are read.

    Attributes:
        keys: The distinct keys as a DataFrame.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self.keys, self._count = materialize_and_count(keys_df.distinct())
        self._filters = []
        if self._count <= MAX_IN_LIST_KEYS:
            rows = self.keys.collect()
            self._filters = [
                F.col(c).isin({row[c] for row in rows}) for c in keys_df.columns
            ]

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a key on all key columns."""
        filtered_df = reduce(
            lambda acc, condition: acc.filter(condition), self._filters, df
        )
        return filter_by_keys(filtered_df, broadcast_if_small(self.keys, self._count))


def group_without_partial_agg(
    df: DataFrame,
    keys: Sequence[str],
    dependent_cols: Sequence[str] = (),
    **derived_keys: Column,
) -> GroupedData:
    """Group without partial aggregation, for collecting lists over keys with few rows each.

    A key's rows are spread across tasks, so map-side aggregation would add a second sort for
    almost no benefit. Instead, rows are sorted once by the key's hash, which is cheap to compare.
    ``dependent_cols`` are columns determined by the key. Drop ``key_hash`` from the result.

    Rows sharing the first two ``keys``, such as broker and project, stay adjacent in the shuffle
    and the result, so repeated values compress well. Range partitioning on the full key still
    spreads a very large project across many tasks. ``derived_keys`` are computed from other
    columns on both sides of the shuffle instead of being shuffled.
    """
    sort_cols = ["key_hash", *keys, *dependent_cols]
    prefix_hash = F.xxhash64(*keys[:2])
    full_hash = F.xxhash64(*keys)
    key_hash = F.shiftleft(prefix_hash, 32).bitwiseOR(
        F.shiftrightunsigned(full_hash, 32)
    )
    partitioned_df = df.repartitionByRange(
        *(derived_keys.get(key, key) for key in keys)
    )
    hashed_df = partitioned_df.withColumns(derived_keys).withColumn(
        "key_hash", key_hash
    )
    return hashed_df.sortWithinPartitions(*sort_cols).groupBy(*sort_cols)


def group_for_cogroup(df: DataFrame, *keys: str) -> GroupedData:
    """Group one side of a cogroup, with new column IDs so both sides can share a source table."""
    return df.toDF(*df.columns).groupBy(*keys)


def flag_matches(
    df: DataFrame, flag_col: str, others: DataFrame, *values: Column
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``values`` match a row of ``others``."""
    names = [f"other_{position}" for position in range(len(values))]
    lookup_df = others.toDF(*names).distinct().withColumn(flag_col, F.lit(True))
    conditions = [value == F.col(name) for value, name in zip(values, names)]
    return (
        df.join(enable_skew_join(lookup_df), conditions, "left")
        .drop(*names)
        .fillna({flag_col: False})
    )


def build_band_histogram(df: DataFrame, keys: Sequence[str], band: str) -> DataFrame:
    """Compute ``count``, ``rows_before`` and ``group_size`` for each group and ``band`` value."""
    window = Window.partitionBy(*keys)
    rows_before = F.sum("count").over(window.orderBy(band)) - F.col("count")
    counts = df.groupBy(*keys, band).count()
    return counts.withColumns(
        {"rows_before": rows_before, "group_size": F.sum("count").over(window)}
    )


def _row_number_in_band(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys, "band").orderBy(*order))


def numbered(
    df: DataFrame, keys: Sequence[str], band: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, a 1-based row number per group, without sorting a whole group in one task.

    Rows are ordered by ``band``, a coarse sort key with few values and few rows per value, and
    then by ``order``. Each band is sorted separately. ``df`` is read twice.
    """
    banded_df = df.withColumn("band", band)
    offsets = enable_skew_join(build_band_histogram(banded_df, keys, "band"))
    row_number = F.col("rows_before") + _row_number_in_band(keys, order)
    return banded_df.join(offsets, [*keys, "band"]).select(
        *df.columns, row_number.alias("place")
    )


def take_quota_per_group(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
    quota: Callable[[Column], Column],
) -> DataFrame:
    """Return the first ``quota(group_size)`` rows of each group, ordered as in ``numbered``.

    A histogram identifies the band in which each quota is reached. Later bands are filtered out
    before sorting, so they can be any size. The quota must be between 1 and ``group_size``, which
    is added as an output column.
    """
    banded_df = df.withColumn("band", band)
    cutoff_bands = (
        build_band_histogram(banded_df, keys, "band")
        .withColumn("places_left", quota(F.col("group_size")) - F.col("rows_before"))
        .filter(F.col("places_left").between(1, F.col("count")))
        .select(*keys, F.col("band").alias("last_band"), "places_left", "group_size")
    )
    return (
        banded_df.join(enable_skew_join(cutoff_bands), list(keys))
        .filter(F.col("band") <= F.col("last_band"))
        .withColumn("place", _row_number_in_band(keys, order))
        .filter(
            (F.col("band") < F.col("last_band"))
            | (F.col("place") <= F.col("places_left"))
        )
        .select(*df.columns, "group_size")
    )


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the inclusive running total of ``value`` per ``keys`` group.

    Range partitioning spreads a large group across many partitions. Each partition's running total
    is computed locally, then offset by the group's total in preceding partitions. Only the first
    group in a partition can have started earlier, so at most one row per partition is broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("range", F.spark_partition_id())
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment = F.struct("range", *keys).alias("segment")
    offsets = (
        partitioned_df.groupBy("range", *keys)
        .agg(F.sum(value).alias("subtotal"))
        .select(segment, F.sum("subtotal").over(offset_window).alias("carry"))
        .filter(F.col("carry").isNotNull())
    )
    local_window = Window.partitionBy("range", *keys).orderBy(*order)
    local_total = F.sum(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.select("*", segment)
        .join(F.broadcast(offsets), "segment", "left")
        .select(*df.columns, (local_total + F.coalesce("carry", F.lit(0))).alias(name))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark
    also applies the limit before the shuffle, so few rows are shuffled even for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
