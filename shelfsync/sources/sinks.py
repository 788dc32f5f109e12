"""Report and result writers.

Reports are CSV datasets with a header row and a fixed column order (the workbook exports of
the original services become datasets that any tool can read). Nested results are JSON lines
that keep null fields. Every writer publishes a new version (see ``snapshots``), so the
previous output stays readable until the new one is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsync.sources import snapshots

# Display headers of the book report, in report order: book id, course id, title, course name,
# level, path, domain, legal name, zip version.
BOOK_REPORT_HEADERS = [
    "Kitap ID",
    "Ders ID",
    "Kitap Adı",
    "Ders Adı",
    "Seviye",
    "Path",
    "Domain",
    "Kurumsal Ad",
    "Zip Versiyon",
]

# Values are written as they are: white space stays, and a quote inside a value is doubled.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class EmptyReportError(ValueError):
    """Raised when a report that must not be empty has no rows."""


def write_report(
    df: DataFrame,
    root: str,
    columns: Sequence[str],
    headers: Sequence[str] | None = None,
    allow_empty: bool = True,
    partition_by: str | Sequence[str] | None = None,
) -> str:
    """Write a CSV report with a header row and ``columns`` in order; returns its path.

    An empty result still produces a report (a header-only file) unless ``allow_empty`` is
    false, in which case it raises ``EmptyReportError``. With ``partition_by`` (one column or
    several) every value combination gets its own report folder.
    """
    headers = list(headers or columns)
    partitions = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    selected = [F.col(c).alias(h) for c, h in zip(columns, headers)] + [F.col(p) for p in partitions]
    out = df.select(*selected)
    if not allow_empty and out.isEmpty():
        raise EmptyReportError("the report has no rows")
    path = f"{root.rstrip('/')}/{snapshots.VERSION_PREFIX}{snapshots.new_version()}"
    writer = out.write.format("csv").options(**CSV_OPTIONS)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.save(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType, headers: Sequence[str] | None = None) -> DataFrame:
    """Read a report written by ``write_report`` back with declared types and column names."""
    names = [f.name for f in schema.fields]
    file_schema = StructType(
        [field.__class__(h, field.dataType, True) for field, h in zip(schema.fields, headers or names)]
    )
    df = spark.read.format("csv").options(**CSV_OPTIONS, multiLine="true").schema(file_schema).load(path)
    return df.toDF(*names)


def write_json_result(df: DataFrame, root: str) -> str:
    """Write nested results as JSON lines, null fields kept, as a new version of ``root``."""
    return snapshots.publish(df, root, fmt="json", ignoreNullFields="false", encoding="UTF-8")


def write_failures(df: DataFrame, root: str) -> str:
    """Write failed attempts as UTF-8 JSON that replaces the previous run's, even when empty.

    Non-ASCII letters are written as they are. An empty run publishes an empty version, so the
    current output never shows an older run's failures.
    """
    return snapshots.publish(df, root, fmt="json", ignoreNullFields="false", encoding="UTF-8")
