"""Uniform sampling without replacement within groups.

Every row gets an independent random key; per group the ``k`` smallest keys are kept, which is
a uniform sample of size ``min(k, group size)``. Spark pushes the ``row_number() <= k`` limit
below the shuffle (a per-partition group limit), so a group holding a third of all rows sends
at most ``k`` rows per map task instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: Sequence[str], k: int, seed: int | None = None, tiebreak: str | None = None) -> DataFrame:
    keyed = df.withColumn("_draw", F.rand(seed))
    order = [F.col("_draw")] + ([F.col(tiebreak)] if tiebreak else [])
    w = Window.partitionBy(*group).orderBy(*order)
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_draw", "_rank")
