"""Marking dispatch jobs. Replies are saved once per run and every output reads them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import clients, schemas, session
from shelfsync.operators import remote
from shelfsync.plans import marking as mk
from shelfsync.sources import sinks
from shelfsync.sources.tables import Lake


@dataclass
class MarkingRun:
    """One marking run: its reply store, failure output and client."""

    store: str
    failures_root: str
    client_factory: Callable[[], remote.BatchClient] = clients.DryRunMarking
    confidences: Sequence[float] = mk.DEFAULT_CONFIDENCES
    base_url: str = mk.DEFAULT_BASE_URL
    folder: str = mk.DEFAULT_FOLDER
    partitions: int | None = None
    waves: int = 1
    pace: remote.Pace = remote.Pace()

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "marking", failures_root: str | None = None, **kwargs) -> "MarkingRun":
        """A run with its own replies. All runs of one name share the failure output, so that each
        run replaces the one before."""
        base = session.work_path(spark, name, session.new_run_id())
        return cls(f"{base}/replies", failures_root or session.work_path(spark, name, "failures"), **kwargs)


def dispatch_requests(api_requests: DataFrame, run: MarkingRun) -> tuple[DataFrame, DataFrame]:
    """(parsed requests, dispatched attempts) with every attempt sent at most once per store."""
    parsed = mk.parse_mark_requests(api_requests)
    payloads = mk.build_marking_payloads(mk.expand_confidence_grid(parsed, run.confidences), run.base_url, run.folder)
    return parsed, mk.dispatch(payloads, run.store, run.client_factory, run.partitions, run.waves, run.pace)


def mark_and_record(spark: SparkSession, api_requests: DataFrame, run: MarkingRun) -> tuple[DataFrame, str]:
    """Answer every mark request and write the run's failure output; returns (answers, failure path)."""
    parsed, dispatched = dispatch_requests(api_requests, run)
    failure_path = sinks.write_failures(mk.failed_attempts(dispatched), run.failures_root)
    return mk.mark_books(parsed, dispatched), failure_path


def parse_mark_requests(spark: SparkSession, root: str) -> DataFrame:
    """The book id of every marking request, or a bad request."""
    return mk.parse_mark_requests(Lake(spark, root).api_requests)


def expand_confidence_grid(spark: SparkSession, root: str) -> DataFrame:
    """One attempt per valid marking request and configured confidence."""
    return mk.expand_confidence_grid(mk.parse_mark_requests(Lake(spark, root).api_requests))


def build_marking_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The URL and JSON body of every marking attempt."""
    attempts = mk.expand_confidence_grid(mk.parse_mark_requests(Lake(spark, root).api_requests))
    return mk.build_marking_payloads(attempts).select(*mk.ATTEMPT_KEY, "url", "body")


def dispatch_marking(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt sent once to the marking service, with its saved reply."""
    _, dispatched = dispatch_requests(Lake(spark, root).api_requests, MarkingRun.fresh(spark))
    return dispatched


def summarize_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Per valid marking request: attempts, successes and failures."""
    parsed, dispatched = dispatch_requests(Lake(spark, root).api_requests, MarkingRun.fresh(spark))
    return mk.summarize_attempts(parsed, dispatched)


def collect_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Per valid marking request: lists of successful and failed attempts."""
    parsed, dispatched = dispatch_requests(Lake(spark, root).api_requests, MarkingRun.fresh(spark))
    return mk.collect_attempts(parsed, dispatched)


def mark_books(spark: SparkSession, root: str) -> DataFrame:
    """Per marking request: overall outcome and attempt accounting; writes the failure output."""
    answers, _ = mark_and_record(spark, Lake(spark, root).api_requests, MarkingRun.fresh(spark))
    return answers


def write_failed_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The run's failure output, as written (the newest complete version of the output root)."""
    run = MarkingRun.fresh(spark)
    _, path = mark_and_record(spark, Lake(spark, root).api_requests, run)
    return spark.read.schema(schemas.FAILURE_ENTRY).json(path)


def retry_failed_marking(
    spark: SparkSession,
    root: str,
    max_rounds: int = 3,
    client_factory: Callable[[], remote.BatchClient] = lambda: clients.DryRunMarking(by_round=True),
) -> DataFrame:
    """Send every attempt, then resend failures in rounds until success or ``max_rounds``.

    Each round's replies are saved in their own store, and the next round's attempts are read
    from the saved failures, so no round is ever sent twice.
    """
    attempts = mk.expand_confidence_grid(mk.parse_mark_requests(Lake(spark, root).api_requests))
    payloads = mk.build_marking_payloads(attempts)
    base = session.work_path(spark, "marking_retry", session.new_run_id())
    pending = payloads
    sends = None
    for round_no in range(1, max_rounds + 1):
        inputs = pending.withColumn("round_no", F.lit(round_no).cast("bigint")).withColumn(
            "idempotency_key", mk.idempotency_key(F.col("request_id"), F.col("attempt_no"), F.lit(round_no))
        )
        replies = remote.call_and_save(inputs, mk.ATTEMPT_KEY, f"{base}/round={round_no}", schemas.MARKING_ROUND_REPLIES, client_factory)
        sends = replies if sends is None else sends.unionByName(replies)
        failed = replies.where(F.coalesce(F.col("status_code") != 200, F.lit(True))).select(*mk.ATTEMPT_KEY)
        pending = payloads.join(failed, mk.ATTEMPT_KEY, "left_semi")
        if pending.isEmpty():
            break
    last = F.max_by(F.struct("status_code", "call_failed"), "round_no")
    per_attempt = sends.groupBy(*mk.ATTEMPT_KEY).agg(F.count(F.lit(1)).alias("rounds"), last.alias("_last"))
    status = F.when(~F.coalesce(F.col("_last.call_failed"), F.lit(False)), F.col("_last.status_code"))
    return per_attempt.select(
        *mk.ATTEMPT_KEY,
        "rounds",
        F.coalesce(status == 200, F.lit(False)).alias("ok"),
        status.alias("status_code"),
    )
