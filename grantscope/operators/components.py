"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.skew import enable_skew_join
from grantscope.workspace import LoopState


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewire edges ``(high, low)`` until each points to the minimum node of its component.

    Any other columns identify the graph an edge belongs to, e.g. ``broker`` for broker-local ids.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The number of
    iterations is logarithmic in the component size, and the edge count never increases.
    """
    graph_key = [name for name in edges.columns if name not in ("high", "low")]
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("lowest")

    def with_min_neighbour(df: DataFrame, endpoint: str, how: str) -> DataFrame:
        min_neighbours = (
            df.groupBy(*graph_key, "high")
            .agg(F.min("low"))
            .toDF(*graph_key, endpoint, "lowest")
        )
        return df.join(enable_skew_join(min_neighbours), [*graph_key, endpoint], how)

    state = LoopState()
    while True:
        large_star = with_min_neighbour(edges, "low", "left").select(
            *graph_key,
            "high",
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_star = with_min_neighbour(large_star, "high", "inner").select(
            *graph_key,
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (F.col("moved") | (low != min_neighbour)).alias("moved"),
        )
        deduplicated = small_star.groupBy(*graph_key, "high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges, changed_count = state.advance(deduplicated, F.col("moved"))
        edges = edges.drop("moved")
        if not changed_count:
            return edges
