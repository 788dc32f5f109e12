"""Column expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# What parts words: white space alone, or every ASCII character but letters and digits.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
NOT_ALPHANUMERIC = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


# Rows that Spark hands to a Python worker at once. Whole texts are long, and a batch is copied a few
# times, so this bounds a worker's memory more than anything else.
BATCH_ROWS = 500


def use_short_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to ``BATCH_ROWS``, before Python reads whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column, separators: str) -> Column:
    """The words of ``text`` between runs of separators; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")
