"""Catalog requests: validate id lists, enrich books with report fields and archive paths,
answer export, info and debug requests.

Requests arrive as a table, and every step is a join or an aggregate over all of them at once:
the ids of all requests are exploded, checked against the distinct catalog keys in one join
and regrouped per request. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import naming, paths
from shelfsync.operators.keys import flag_exists
from shelfsync.operators.lookup import max_per_key
from shelfsync.sources import requests as req
from shelfsync.sources.tables import Lake

DEFAULT_ROOT = "\\\\files.example\\vhosts"
DEFAULT_SHARED_DOMAIN = "shared.example"
DEFAULT_AS_OF = "2024-01-02 03:04:05"

REPORT_COLUMNS = ["book_id", "course_id", "title", "course_name", "level", "path", "domain", "legal_name", "zip_version"]
SUMMARY_COLUMNS = ["total_requested", "total_valid", "total_invalid", "valid_ids", "invalid_ids"]


def enrich_books(lake: Lake, root: str = DEFAULT_ROOT, shared_domain: str = DEFAULT_SHARED_DOMAIN) -> DataFrame:
    """Report fields and archive path of every book whose course exists.

    The course supplies the name and the level (the book's own level is not used); the
    publisher (by non-zero id) supplies domain and legal name; the zip version is the greatest
    of the book's settings rows, so several settings rows never multiply a book.
    """
    courses = lake.courses.select(
        "course_id", "course_name", F.col("course_level").alias("level")
    )
    publishers = lake.publishers.select(
        F.col("publisher_id").alias("_publisher_key"), "domain", "legal_name"
    )
    zip_versions = max_per_key(lake.ebook_settings, ["book_id"], "zip_version")
    books = lake.books.select("book_id", "title", "course_id", "publisher_id")
    joined = (
        books.join(courses, "course_id")
        .join(publishers, F.nullif(F.col("publisher_id"), F.lit(0)) == F.col("_publisher_key"), "left")
        .join(zip_versions, "book_id", "left")
    )
    return joined.select(
        "book_id",
        "course_id",
        "title",
        F.when(F.col("course_id") != 0, F.col("course_name")).alias("course_name"),
        "level",
        paths.archive_path(F.col("domain"), F.col("book_id"), F.col("zip_version"), root, shared_domain).alias("path"),
        "domain",
        "legal_name",
        "zip_version",
    )


def missing_path_inputs(enriched: DataFrame) -> DataFrame:
    """Which archive path inputs are missing, per enriched book."""
    return enriched.select(
        "book_id", paths.missing_path_inputs(F.col("domain"), F.col("book_id"), F.col("zip_version")).alias("missing")
    )


def request_id_flags(lake: Lake, routes: tuple[str, ...] = req.LIST_ROUTES) -> DataFrame:
    """Per well-formed request and distinct id: occurrences and whether the book exists."""
    parsed = req.parse_id_requests(lake.api_requests, routes)
    return flag_exists(req.requested_ids(parsed), "book_id", lake.books, "book_id")


def _flagged_ids(parsed: DataFrame, books: DataFrame) -> DataFrame:
    """Every request once per distinct id, malformed requests as one row with a NULL id.

    ``explode_outer`` keeps requests without ids, so the answers need no join back to the log.
    """
    exploded = parsed.select("request_id", "well_formed", F.explode_outer(req.distinct_id_counts(F.col("ids"))).alias("_e"))
    per_id = exploded.select(
        "request_id", "well_formed", "_e.book_id", F.coalesce(F.col("_e.occurrences"), F.lit(0)).alias("occurrences")
    )
    return flag_exists(per_id, "book_id", books, "book_id")


def _summary_columns() -> list:
    """Aggregates of ``_flagged_ids`` rows per request: totals and sorted id lists."""
    valid = F.sort_array(F.collect_list(F.when(F.col("exists"), F.col("book_id"))))
    invalid = F.sort_array(F.collect_list(F.when(~F.col("exists") & F.col("book_id").isNotNull(), F.col("book_id"))))
    return [F.sum("occurrences").alias("total_requested"), valid.alias("valid_ids"), invalid.alias("invalid_ids")]


def _answer(grouped: DataFrame, *extra: str) -> DataFrame:
    ok = F.col("well_formed")
    counted = grouped.withColumn("total_valid", F.size("valid_ids").cast("bigint")).withColumn(
        "total_invalid", F.size("invalid_ids").cast("bigint")
    )
    return counted.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_request")).alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in SUMMARY_COLUMNS],
        *extra,
    )


def validate_book_requests(lake: Lake) -> DataFrame:
    """Per validate request: valid and invalid ids with counts; malformed ones are bad requests."""
    parsed = req.parse_id_requests(lake.api_requests, ("validate",))
    grouped = _flagged_ids(parsed, lake.books).groupBy("request_id", "well_formed").agg(*_summary_columns())
    return _answer(grouped)


def export_books(lake: Lake, root: str = DEFAULT_ROOT, shared_domain: str = DEFAULT_SHARED_DOMAIN) -> DataFrame:
    """Per export request: the summary plus the enriched rows of its valid books, by book id.

    Valid ids take their enriched row in the same pass that builds the summary, so each request
    is answered by one aggregate.
    """
    parsed = req.parse_id_requests(lake.api_requests, ("export",))
    enriched = enrich_books(lake, root, shared_domain).select(
        F.col("book_id").alias("_enriched_id"), F.struct(*[F.col(c) for c in REPORT_COLUMNS]).alias("_row")
    )
    flagged = _flagged_ids(parsed, lake.books)
    with_rows = flagged.join(enriched, flagged["book_id"] == enriched["_enriched_id"], "left")
    grouped = with_rows.groupBy("request_id", "well_formed").agg(
        *_summary_columns(), F.sort_array(F.collect_list(F.when(F.col("exists"), F.col("_row")))).alias("_books")
    )
    answered = _answer(grouped, "_books")
    status = (
        F.when(F.col("status") == "bad_request", F.lit("bad_request"))
        .when(F.col("total_valid") == 0, F.lit("none_valid"))
        .when(F.size("_books") == 0, F.lit("no_rows"))
        .otherwise(F.lit("ok"))
    )
    return answered.select(
        "request_id",
        status.alias("status"),
        *SUMMARY_COLUMNS,
        F.when(status == "ok", F.col("_books")).alias("books"),
    )


def book_report(
    lake: Lake,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    root: str = DEFAULT_ROOT,
    shared_domain: str = DEFAULT_SHARED_DOMAIN,
    extension: str = naming.DEFAULT_EXTENSION,
) -> DataFrame:
    """Per info request: the book's report row and report file name, or not found."""
    asked = req.parse_single_id_requests(lake.api_requests, "info")
    enriched = enrich_books(lake, root, shared_domain).withColumn("_found", F.lit(True))
    joined = asked.join(enriched, "book_id", "left")
    status = (
        F.when(F.col("book_id").isNull(), F.lit("bad_request"))
        .when(F.col("_found").isNull(), F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return joined.select(
        "request_id",
        status.alias("status"),
        F.when(ok, naming.single_report_name(F.col("book_id"), as_of, extension)).alias("report_name"),
        "book_id",
        *[F.when(ok, F.col(c)).alias(c) for c in REPORT_COLUMNS if c != "book_id"],
    )


def diagnose_books(lake: Lake, root: str = DEFAULT_ROOT, shared_domain: str = DEFAULT_SHARED_DOMAIN) -> DataFrame:
    """Per debug request: existence, the raw catalog row and the enriched row count and path."""
    asked = req.parse_single_id_requests(lake.api_requests, "debug")
    raw = lake.books.select(
        "book_id",
        F.lit(True).alias("_exists"),
        F.col("title").alias("raw_title"),
        F.col("course_id").alias("raw_course_id"),
        F.col("publisher_id").alias("raw_publisher_id"),
        F.col("book_level").alias("raw_book_level"),
    )
    enriched = enrich_books(lake, root, shared_domain).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("enriched_count"), F.max("path").alias("path")
    )
    joined = asked.join(raw, "book_id", "left").join(enriched, "book_id", "left")
    return joined.select(
        "request_id",
        "book_id",
        F.coalesce(F.col("_exists"), F.lit(False)).alias("exists"),
        "raw_title",
        "raw_course_id",
        "raw_publisher_id",
        "raw_book_level",
        F.coalesce(F.col("enriched_count"), F.lit(0)).cast("bigint").alias("enriched_count"),
        "path",
    )


def name_reports(lake: Lake, as_of: dt.datetime | str = DEFAULT_AS_OF, extension: str = naming.DEFAULT_EXTENSION) -> DataFrame:
    """The report file name of every export request (NULL for malformed ones)."""
    parsed = req.parse_id_requests(lake.api_requests, ("export",))
    return parsed.select("request_id", naming.report_name(F.col("ids"), as_of, extension).alias("report_name"))


# DuckDB statements of the catalog queries, over views named as the tables. Backslashes are
# written as chr(92) so that neither engine's string escaping applies.
ENRICHED_CTE = """enriched AS (
  SELECT b.book_id, b.course_id, b.title,
         CASE WHEN b.course_id <> 0 THEN c.course_name END AS course_name,
         c.course_level AS level,
         CASE WHEN p.domain IS NOT NULL AND p.domain <> '' AND b.book_id <> 0
                   AND z.zip_version IS NOT NULL AND z.zip_version <> ''
              THEN chr(92) || chr(92) || 'files.example' || chr(92) || 'vhosts' || chr(92)
                   || replace(p.domain, 'www.', '') || chr(92)
                   || CASE WHEN replace(p.domain, 'www.', '') = 'shared.example' THEN replace(p.domain, 'www.', '') ELSE 'httpdocs' END
                   || chr(92) || 'Uploads' || chr(92) || 'ZKitapZip' || chr(92) || b.book_id::VARCHAR || '-' || z.zip_version
         END AS path,
         p.domain, p.legal_name, z.zip_version
  FROM books b
  JOIN courses c ON c.course_id = b.course_id
  LEFT JOIN publishers p ON p.publisher_id = nullif(b.publisher_id, 0)
  LEFT JOIN (SELECT book_id, max(zip_version COLLATE "binary") AS zip_version FROM ebook_settings
             WHERE zip_version IS NOT NULL GROUP BY book_id) z ON z.book_id = b.book_id)"""

ENRICH_BOOKS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

MISSING_PATH_INPUTS_SQL = f"""WITH {ENRICHED_CTE}
SELECT book_id, list_filter([CASE WHEN domain IS NULL OR domain = '' THEN 'domain' END,
                             CASE WHEN book_id = 0 THEN 'book_id' END,
                             CASE WHEN zip_version IS NULL OR zip_version = '' THEN 'zip_version' END],
                            lambda x: x IS NOT NULL) AS missing
FROM enriched"""

FLAGS_CTE = """flags AS (
  SELECT r.request_id, r.book_id, count(*) AS occurrences,
         r.book_id IN (SELECT book_id FROM books WHERE book_id IS NOT NULL) AS "exists"
  FROM (SELECT request_id, unnest(ids) AS book_id FROM id_requests WHERE ids IS NOT NULL) r
  GROUP BY r.request_id, r.book_id)"""

REQUEST_ID_FLAGS_SQL = f"""WITH {{id_requests}}, {FLAGS_CTE}
SELECT request_id, book_id, occurrences, "exists" FROM flags"""


def _summary_sql(route: str) -> str:
    return f"""summary AS (
  SELECT q.request_id, q.ids IS NOT NULL AS ok,
         (SELECT sum(occurrences) FROM flags f WHERE f.request_id = q.request_id) AS total_requested,
         coalesce((SELECT list_sort(list(book_id)) FROM flags f WHERE f.request_id = q.request_id AND f."exists"), []) AS valid_ids,
         coalesce((SELECT list_sort(list(book_id)) FROM flags f WHERE f.request_id = q.request_id AND NOT f."exists"), []) AS invalid_ids
  FROM id_requests q WHERE q.route = '{route}')"""


VALIDATE_BOOK_REQUESTS_SQL = f"""WITH {{id_requests}}, {FLAGS_CTE}, {_summary_sql('validate')}
SELECT request_id, CASE WHEN ok THEN 'ok' ELSE 'bad_request' END AS status,
       CASE WHEN ok THEN total_requested END AS total_requested,
       CASE WHEN ok THEN len(valid_ids) END AS total_valid,
       CASE WHEN ok THEN len(invalid_ids) END AS total_invalid,
       CASE WHEN ok THEN valid_ids END AS valid_ids,
       CASE WHEN ok THEN invalid_ids END AS invalid_ids
FROM summary"""

EXPORT_BOOKS_SQL = f"""WITH {{id_requests}}, {FLAGS_CTE}, {_summary_sql('export')}, {ENRICHED_CTE},
rows AS (
  SELECT f.request_id, list(e ORDER BY e.book_id) AS books
  FROM flags f JOIN enriched e ON e.book_id = f.book_id WHERE f."exists" GROUP BY f.request_id),
answered AS (
  SELECT s.*, r.books,
         CASE WHEN NOT s.ok THEN 'bad_request' WHEN len(s.valid_ids) = 0 THEN 'none_valid'
              WHEN r.books IS NULL THEN 'no_rows' ELSE 'ok' END AS status
  FROM summary s LEFT JOIN rows r ON r.request_id = s.request_id)
SELECT request_id, status,
       CASE WHEN ok THEN total_requested END AS total_requested,
       CASE WHEN ok THEN len(valid_ids) END AS total_valid,
       CASE WHEN ok THEN len(invalid_ids) END AS total_invalid,
       CASE WHEN ok THEN valid_ids END AS valid_ids,
       CASE WHEN ok THEN invalid_ids END AS invalid_ids,
       CASE WHEN status = 'ok' THEN books END AS books
FROM answered"""

NAME_REPORTS_SQL = """WITH {id_requests}
SELECT request_id,
       CASE WHEN ids IS NULL THEN NULL
            WHEN len(ids) = 1 THEN 'kitap_' || ids[1]::VARCHAR || '_20240102_030405.xlsx'
            ELSE 'kitaplar_' || len(ids)::VARCHAR || '_adet_20240102_030405.xlsx' END AS report_name
FROM id_requests WHERE route = 'export'"""

BOOK_REPORT_SQL = f"""WITH {ENRICHED_CTE},
asked AS (SELECT request_id, {{single_id}} AS book_id FROM api_requests WHERE route = 'info')
SELECT a.request_id,
       CASE WHEN a.book_id IS NULL THEN 'bad_request' WHEN e.book_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN e.book_id IS NOT NULL THEN 'kitap_' || a.book_id::VARCHAR || '_20240102_030405.xlsx' END AS report_name,
       a.book_id, e.course_id, e.title, e.course_name, e.level, e.path, e.domain, e.legal_name, e.zip_version
FROM asked a LEFT JOIN enriched e ON e.book_id = a.book_id"""

DIAGNOSE_BOOKS_SQL = f"""WITH {ENRICHED_CTE},
asked AS (SELECT request_id, {{single_id}} AS book_id FROM api_requests WHERE route = 'debug')
SELECT a.request_id, a.book_id, b.book_id IS NOT NULL AS "exists",
       b.title AS raw_title, b.course_id AS raw_course_id, b.publisher_id AS raw_publisher_id,
       b.book_level AS raw_book_level,
       (SELECT count(*) FROM enriched e WHERE e.book_id = a.book_id) AS enriched_count,
       (SELECT max(path) FROM enriched e WHERE e.book_id = a.book_id) AS path
FROM asked a LEFT JOIN books b ON b.book_id = a.book_id"""


def export_report_rows(lake: Lake, as_of: dt.datetime | str = DEFAULT_AS_OF, root: str = DEFAULT_ROOT,
                       shared_domain: str = DEFAULT_SHARED_DOMAIN, extension: str = naming.DEFAULT_EXTENSION) -> DataFrame:
    """The rows of every export request's report file: report name plus the nine report columns.

    A request gets a report when it is well formed and some valid book has an enriched row;
    each valid book appears once, however often it was asked.
    """
    parsed = req.parse_id_requests(lake.api_requests, ("export",))
    flags = flag_exists(req.requested_ids(parsed), "book_id", lake.books, "book_id")
    names = parsed.select("request_id", naming.report_name(F.col("ids"), as_of, extension).alias("report_name"))
    rows = flags.where("exists").select("request_id", "book_id").join(enrich_books(lake, root, shared_domain), "book_id")
    return rows.join(names, "request_id").select("request_id", "report_name", *REPORT_COLUMNS)


EXPORT_REPORT_FILES_SQL = f"""WITH {{id_requests}}, {FLAGS_CTE}, {ENRICHED_CTE},
names AS (
  SELECT request_id,
         CASE WHEN len(ids) = 1 THEN 'kitap_' || ids[1]::VARCHAR || '_20240102_030405.xlsx'
              ELSE 'kitaplar_' || len(ids)::VARCHAR || '_adet_20240102_030405.xlsx' END AS report_name
  FROM id_requests WHERE route = 'export' AND ids IS NOT NULL)
SELECT n.request_id, n.report_name, count(*) AS books, min(e.book_id) AS first_book_id, max(e.book_id) AS last_book_id
FROM flags f JOIN enriched e ON e.book_id = f.book_id JOIN names n ON n.request_id = f.request_id
WHERE f."exists" GROUP BY n.request_id, n.report_name"""
