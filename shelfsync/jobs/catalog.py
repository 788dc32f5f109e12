"""Catalog request jobs: validation, enrichment, export, info reports and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import schemas, session
from shelfsync.plans import catalog
from shelfsync.sources import requests as req
from shelfsync.sources import report_files, sinks, snapshots
from shelfsync.sources.tables import Lake


def parse_id_requests(spark: SparkSession, root: str) -> DataFrame:
    """The id lists of validate and export requests, with malformed requests flagged."""
    return req.parse_id_requests(Lake(spark, root).api_requests)


def validate_book_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per validate request: valid and invalid distinct ids with counts."""
    return catalog.validate_book_requests(Lake(spark, root))


def enrich_books(spark: SparkSession, root: str) -> DataFrame:
    """Report fields and archive path of every book whose course exists."""
    return catalog.enrich_books(Lake(spark, root))


def missing_path_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Per enriched book: which archive path inputs are missing."""
    return catalog.missing_path_inputs(catalog.enrich_books(Lake(spark, root)))


def request_id_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per well-formed request and distinct id: occurrences and whether the book exists."""
    return catalog.request_id_flags(Lake(spark, root))


def name_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report file name of every export request."""
    return catalog.name_reports(Lake(spark, root))


def diagnose_books(spark: SparkSession, root: str) -> DataFrame:
    """Per debug request: existence, raw catalog row, enriched row count and path."""
    return catalog.diagnose_books(Lake(spark, root))


def export_books(spark: SparkSession, root: str) -> DataFrame:
    """Export answers, written as one nested JSON line per request (nulls kept) and read back."""
    answers = catalog.export_books(Lake(spark, root))
    path = sinks.write_json_result(answers, session.work_path(spark, "exports"))
    return spark.read.schema(answers.schema).json(path)


def _write_reports(rows: DataFrame, root: str) -> None:
    """One file per request, under the name of its report. Requests may share a name, so each has a folder."""
    file = F.concat_ws("/", F.concat(F.lit("request_id="), F.col("request_id").cast("string")), "report_name")
    report_files.write_files(rows, root, catalog.REPORT_COLUMNS, file, sinks.BOOK_REPORT_HEADERS)


def book_report(spark: SparkSession, root: str) -> DataFrame:
    """Info answers; each ok answer is also written as its own report file, in a folder of its request."""
    answers = catalog.book_report(Lake(spark, root))
    saved = snapshots.publish(answers, session.work_path(spark, "book_reports", "answers"))
    answers = spark.read.schema(answers.schema).parquet(saved)
    _write_reports(answers.where(F.col("status") == "ok"), session.work_path(spark, "book_reports", "files"))
    return answers


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Copy the seven catalog tables with declared types; one summary row per table."""
    lake = Lake(spark, root)
    base = session.work_path(spark, "catalog_snapshot")
    summaries = []
    for name in schemas.CATALOG_TABLES:
        path = snapshots.publish(lake.table(name), f"{base}/{name}")
        written = spark.read.schema(schemas.TABLES[name]).parquet(path)
        first = schemas.TABLES[name].fields[0].name
        # A struct of all columns is never NULL and groups NULL fields as equal, so it counts
        # distinct rows including rows with NULLs.
        whole_row = F.struct(*[F.col(f.name) for f in schemas.TABLES[name].fields])
        summaries.append(
            written.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(whole_row).alias("distinct_rows"),
                F.count_if(F.col(first).isNull()).alias("null_first"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "null_first")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def export_report_files(spark: SparkSession, root: str) -> DataFrame:
    """One report file per answered export request, named by the report-name rule, with the
    nine report columns under their display headers; returns one row per written report."""
    rows = snapshots.materialize(catalog.export_report_rows(Lake(spark, root)), session.work_path(spark, "export_reports", "rows"))
    _write_reports(rows, session.work_path(spark, "export_reports", "files"))
    return rows.groupBy("request_id", "report_name").agg(
        F.count(F.lit(1)).alias("books"), F.min("book_id").alias("first_book_id"), F.max("book_id").alias("last_book_id")
    )
