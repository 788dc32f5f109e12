"""Marking dispatch: submit books to the marking service and account for every attempt.

Each valid request becomes one attempt per configured confidence. Attempts are sent once through
``operators.remote`` (replies saved before anything is derived) and then split: only status 200
is a success; 201, 202 and 204 are failures, and a call that fails outright is a failure with a
NULL status.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.functions.http import marking_body, marking_url
from shelfsync.operators import remote
from shelfsync.sources import requests as req

DEFAULT_CONFIDENCES = (0.97,)
DEFAULT_BASE_URL = "https://marking.example/api/v1/Books/books/{id}/acquisition-marking"
DEFAULT_FOLDER = "F:/exports/marking"
ATTEMPT_KEY = ["request_id", "attempt_no"]


def parse_mark_requests(api_requests: DataFrame) -> DataFrame:
    """Per mark request: 'ok' with the parsed book id, or 'bad_request'."""
    parsed = req.parse_single_id_requests(api_requests, "mark")
    return parsed.select(
        "request_id",
        F.when(F.col("book_id").isNotNull(), F.lit("ok")).otherwise(F.lit("bad_request")).alias("status"),
        "book_id",
    )


def expand_confidence_grid(parsed: DataFrame, confidences: Sequence[float] = DEFAULT_CONFIDENCES) -> DataFrame:
    """One attempt per ok request and confidence position (``attempt_no`` from 1)."""
    grid = F.array(*[F.lit(float(c)) for c in confidences])
    return parsed.where(F.col("status") == "ok").select(
        "request_id", "book_id", F.posexplode(grid).alias("_pos", "confidence")
    ).select("request_id", (F.col("_pos") + 1).cast("bigint").alias("attempt_no"), "book_id", "confidence")


def idempotency_key(*parts) -> F.Column:
    return F.sha2(F.concat_ws(":", *[p.cast("string") for p in parts]), 256)


def build_marking_payloads(
    attempts: DataFrame, base_url: str = DEFAULT_BASE_URL, folder: str = DEFAULT_FOLDER
) -> DataFrame:
    """Attempts with the request URL and JSON body."""
    return attempts.select(
        *ATTEMPT_KEY,
        "book_id",
        "confidence",
        marking_url(base_url, F.col("book_id")).alias("url"),
        marking_body(F.col("book_id"), F.col("confidence"), folder).alias("body"),
    )


def dispatch(
    payloads: DataFrame,
    store: str,
    client_factory: Callable[[], remote.BatchClient],
    partitions: int | None = None,
    waves: int = 1,
    pace: remote.Pace = remote.Pace(),
) -> DataFrame:
    """Send every attempt without a saved reply; return every attempt with its outcome."""
    inputs = payloads.withColumn("idempotency_key", idempotency_key(F.col("request_id"), F.col("attempt_no")))
    replies = remote.call_and_save(inputs, ATTEMPT_KEY, store, schemas.MARKING_REPLIES, client_factory, partitions, waves, pace)
    return outcomes(payloads, replies)


def outcomes(payloads: DataFrame, replies: DataFrame) -> DataFrame:
    """Attempts joined to their saved replies, split into success and failure fields."""
    joined = payloads.select(*ATTEMPT_KEY, "book_id", "confidence").join(replies, ATTEMPT_KEY)
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    failed_call = F.coalesce(F.col("call_failed"), F.lit(False))
    return joined.select(
        *ATTEMPT_KEY,
        "book_id",
        "confidence",
        ok.alias("ok"),
        F.when(~failed_call, F.col("status_code")).alias("status_code"),
        F.when(ok, F.col("body")).alias("response"),
        F.when(~ok & ~failed_call, F.coalesce(F.col("body"), F.lit(""))).alias("error_message"),
    )


def summarize_attempts(parsed: DataFrame, dispatched: DataFrame) -> DataFrame:
    counts = dispatched.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if("ok").alias("successful_attempts"),
        F.count_if(~F.col("ok")).alias("failed_attempts"),
    )
    return parsed.where(F.col("status") == "ok").select("request_id", "book_id").join(counts, "request_id", "left").select(
        "request_id",
        "book_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_attempts", "successful_attempts", "failed_attempts")],
    )


def collect_attempts(parsed: DataFrame, dispatched: DataFrame) -> DataFrame:
    """Per ok request: successful and failed attempt lists by attempt number; NULL when empty."""
    success = F.struct(F.col("book_id").alias("bookId"), "confidence", "response")
    failure = F.struct(F.col("book_id").alias("bookId"), "confidence", "status_code", "error_message")
    lists = dispatched.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("ok"), F.struct("attempt_no", success.alias("e"))))).alias("_s"),
        F.sort_array(F.collect_list(F.when(~F.col("ok"), F.struct("attempt_no", failure.alias("e"))))).alias("_f"),
    )
    lists = lists.select(
        "request_id",
        F.when(F.size("_s") > 0, F.transform("_s", lambda x: x["e"])).alias("successful_results"),
        F.when(F.size("_f") > 0, F.transform("_f", lambda x: x["e"])).alias("failed_results"),
    )
    return parsed.where(F.col("status") == "ok").select("request_id").join(lists, "request_id", "left")


def mark_books(parsed: DataFrame, dispatched: DataFrame) -> DataFrame:
    """Per mark request: overall status, attempt accounting and the attempt lists."""
    summary = summarize_attempts(parsed, dispatched)
    lists = collect_attempts(parsed, dispatched)
    joined = parsed.select("request_id", F.col("status").alias("_parsed")).join(summary, "request_id", "left").join(
        lists, "request_id", "left"
    )
    status = (
        F.when(F.col("_parsed") == "bad_request", F.lit("bad_request"))
        .when(F.col("successful_attempts") > 0, F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        "book_id",
        "total_attempts",
        "successful_attempts",
        "failed_attempts",
        "successful_results",
        "failed_results",
    )


def failed_attempts(dispatched: DataFrame) -> DataFrame:
    return dispatched.where(~F.col("ok")).select(
        F.col("book_id").alias("bookId"), "confidence", "status_code", "error_message"
    )


# DuckDB statements of the marking queries over the request view. ``replies`` states the
# dry-run service's rule (see ``clients.DryRunMarking``) for the default confidence 0.97.
ATTEMPTS_CTE = """parsed AS (
  SELECT request_id, {single_id} AS book_id FROM api_requests WHERE route = 'mark'),
attempts AS (
  SELECT request_id, 1::BIGINT AS attempt_no, book_id, 0.97::DOUBLE AS confidence FROM parsed WHERE book_id IS NOT NULL),
replies AS (
  SELECT *, CASE (((book_id + round(confidence * 100)::BIGINT) % 5) + 5) % 5 WHEN 0 THEN 500 WHEN 1 THEN 202 ELSE 200 END AS status_code
  FROM attempts),
outcomes AS (
  SELECT request_id, attempt_no, book_id, confidence, status_code = 200 AS ok, status_code,
         CASE WHEN status_code = 200 THEN '{"ok":true}' END AS response,
         CASE status_code WHEN 500 THEN '{"error":"internal"}' WHEN 202 THEN '' END AS error_message
  FROM replies)"""

PARSE_MARK_REQUESTS_SQL = """WITH {attempts}
SELECT request_id, CASE WHEN book_id IS NULL THEN 'bad_request' ELSE 'ok' END AS status, book_id FROM parsed"""

EXPAND_CONFIDENCE_GRID_SQL = "WITH {attempts} SELECT * FROM attempts"

DISPATCH_MARKING_SQL = "WITH {attempts} SELECT * FROM outcomes"

SUMMARIZE_ATTEMPTS_SQL = """WITH {attempts}
SELECT request_id, book_id, count(*) AS total_attempts, count(*) FILTER (WHERE ok) AS successful_attempts,
       count(*) FILTER (WHERE NOT ok) AS failed_attempts
FROM outcomes GROUP BY request_id, book_id"""

MARK_BOOKS_SQL = """WITH {attempts},
lists AS (
  SELECT request_id, count(*) AS total_attempts, count(*) FILTER (WHERE ok) AS successful_attempts,
         count(*) FILTER (WHERE NOT ok) AS failed_attempts,
         list({'bookId': book_id, 'confidence': confidence, 'response': response} ORDER BY attempt_no) FILTER (WHERE ok) AS successful_results,
         list({'bookId': book_id, 'confidence': confidence, 'status_code': status_code, 'error_message': error_message} ORDER BY attempt_no) FILTER (WHERE NOT ok) AS failed_results
  FROM outcomes GROUP BY request_id)
SELECT p.request_id,
       CASE WHEN p.book_id IS NULL THEN 'bad_request' WHEN l.successful_attempts > 0 THEN 'ok' ELSE 'failed' END AS status,
       p.book_id, l.total_attempts, l.successful_attempts, l.failed_attempts,
       CASE WHEN len(l.successful_results) > 0 THEN l.successful_results END AS successful_results,
       CASE WHEN len(l.failed_results) > 0 THEN l.failed_results END AS failed_results
FROM parsed p LEFT JOIN lists l ON l.request_id = p.request_id"""

WRITE_FAILED_ATTEMPTS_SQL = """WITH {attempts}
SELECT book_id AS bookId, confidence, status_code, error_message FROM outcomes WHERE NOT ok"""
