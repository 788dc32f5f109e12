"""Key validation: which keys exist in a table, flagged per key.

Existence checks are joins against the distinct keys of the table, never collected lists, so
they scale with both sides. Catalyst broadcasts the key side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise; adaptive execution splits a
hot key (one book is a tenth of all requested ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(table: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-null keys of ``table``."""
    alias = alias or key
    return table.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def flag_exists(df: DataFrame, key: str, table: DataFrame, table_key: str, flag: str = "exists") -> DataFrame:
    """``df`` with a boolean ``flag`` telling whether ``key`` equals some ``table_key``.

    A NULL key is flagged false. ``df`` is never multiplied: the table side is made distinct.
    """
    present = distinct_keys(table, table_key, "_present_key").withColumn("_present", F.lit(True))
    joined = df.join(present, df[key] == present["_present_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_present"), F.lit(False))).drop("_present_key", "_present")
