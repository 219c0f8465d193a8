"""Sketch-based approximate aggregations for metrics that do not justify a full table shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import normalize_login, null_to_empty

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# This many counters keep the frequency error below 0.04% of the total row count.
_TRACKED_ITEMS = 10_000


def build_user_sketches(feed: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of users per application and broker."""
    user_hash = F.xxhash64(normalize_login("username"))
    return (
        feed.dropna(subset=["application", "broker", "username"])
        .groupBy("broker", "application")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(user_hash, _HLL_PRECISION).alias("users"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per broker, per application and overall from ``build_user_sketches``."""
    grain = (
        F.when(F.grouping("application") == 1, "all")
        .when(F.grouping("broker") == 1, "application")
        .otherwise("broker")
    )
    totals = sketches.rollup("application", "broker").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )
    dimension_cols = (
        null_to_empty(name).alias(name) for name in ("application", "broker")
    )
    return totals.select("grain", *dimension_cols, "row_count", "approx_users")


def estimate_access_quantiles(entitlements: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of accessible projects per user for each broker."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("count", probabilities, _QUANTILE_ACCURACY)
    return (
        entitlements.groupBy("broker", "username")
        .count()
        .groupBy("broker")
        .agg(
            F.count("*").alias("user_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("count").alias("max_reach"),
        )
    )


def find_heavy_hitter_accounts(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find logins with at least ``min_share`` of the review table's rows, in one pass with no sort.

    The threshold is 10% below ``min_share``. That margin exceeds the sketch's error bound, so there
    are no false negatives.
    """
    threshold = 0.9 * min_share
    num_counters = max(_TRACKED_ITEMS, math.ceil(50 / min_share))
    top_logins = F.expr(
        f"approx_top_k(login, {math.ceil(1.25 / min_share)}, {num_counters})"
    )
    return (
        feed.dropna(subset="username")
        .select(normalize_login("username").alias("login"))
        .agg(top_logins.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("username", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= threshold * F.col("total_rows"))
    )
