"""One value or one row per key, chosen deterministically.

Lookups that take "the first match" pick a fixed representative instead: the smallest or
greatest value per key through a partial (map-side) aggregate, or the first row by an explicit
order through a window that Spark limits per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_per_key(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """The greatest non-null ``value`` per key (strings compare as UTF-8 bytes)."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.max(value).alias(alias or value))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order_by`` (ties broken by the given order only)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_row_per_key(df: DataFrame, keys: Sequence[str], copies: bool = True) -> DataFrame:
    """One row per key, keeping the column order of ``df``.

    With ``copies`` (rows of a key are exact copies) each column is taken separately, which lets
    Catalyst drop columns that later steps do not read. Otherwise the whole row is taken at
    once, so columns of different rows are never mixed.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    if copies:
        grouped = df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others])
        return grouped.select(*df.columns)
    grouped = df.groupBy(*keys).agg(F.any_value(F.struct(*others)).alias("_row"))
    return grouped.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
