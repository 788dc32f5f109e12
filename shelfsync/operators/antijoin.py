"""Null-aware exclusion, the semantics of SQL ``NOT IN (subquery)``.

A plain ``left_anti`` join differs from ``NOT IN`` when the list holds a NULL: then ``NOT IN`` is
never true and nothing is kept. Spark's own null-aware anti join broadcasts the list, which does
not hold for a large one. Here the exclusion is a ``left_anti`` join that Catalyst may shuffle,
plus an uncorrelated ``EXISTS`` guard that Spark evaluates once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` is ``NOT IN`` the values of ``right_key``."""
    values = right.select(F.col(right_key).alias("_not_in_key"))
    has_null = values.where(F.col("_not_in_key").isNull()).exists()
    non_empty = values.exists()
    kept = left.join(
        values.where(F.col("_not_in_key").isNotNull()).distinct(),
        left[left_key] == F.col("_not_in_key"),
        "left_anti",
    )
    # A NULL left key is unknown against a non-empty list and kept against an empty one.
    return kept.where(~has_null & (F.col(left_key).isNotNull() | ~non_empty))
