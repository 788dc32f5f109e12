from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)

from made_up import SCHEMA, TEXTS


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i if i != 3 else None, t, "en", "s0" if i % 2 else None, len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).withColumn("component", F.lit("clash")).withColumn("N_words", F.lit(1))


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
