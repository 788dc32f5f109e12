"""Approximate aggregates that run in one pass with bounded memory per task.

All of them are Spark's built-in mergeable sketches, so partial sketches are built before the
shuffle and merged after it; the state per group is fixed by the accuracy, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(column: str, lg_config_k: int = 16) -> Column:
    """HyperLogLog distinct count from a mergeable sketch of ``2**lg_config_k`` buckets.

    The relative standard error is about ``1.04 / sqrt(2**lg_config_k)`` (0.4% for 16). The
    sketch is one binary buffer per task, merged after the shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k))


def heavy_hitters(df: DataFrame, column: str, threshold: float, max_items: int = 4096) -> DataFrame:
    """Values holding at least about ``threshold`` of the rows, with estimated counts.

    A frequent-items sketch tracking ``max_items`` items estimates every count within about
    ``3.5 * N / max_items`` of the truth. Values whose estimate reaches half the threshold are
    reported, so every value at or above the threshold is included and none below a quarter of
    it is, as long as the error stays under a quarter of the threshold.
    """
    k = max(1, int(1.0 / threshold) * 4)
    summary = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({column}, {k}, {max_items})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= F.col("_n") * F.lit(threshold / 2.0)).select(
        F.col("_item.item").alias(column), F.col("_item.count").cast("bigint").alias("documents")
    )


def approx_quantiles(
    df: DataFrame, group: Sequence[str], column: str, quantiles: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Per group: the exact count and approximate quantiles (rank error about 1 / accuracy)."""
    q = F.percentile_approx(column, list(quantiles), accuracy)
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("_count"), q.alias("_q"))
