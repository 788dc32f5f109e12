"""Physical plans keep work on the JVM and push scans down; outputs round-trip and resume."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from shelfsync import clients, schemas
from shelfsync.jobs import analytics, catalog, gaps, quality
from shelfsync.operators import remote
from shelfsync.plans import backfill as bf
from shelfsync.plans import gaps as gaps_plan
from shelfsync.sources import questions, sinks, snapshots
from shelfsync.sources.tables import Lake


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_in_relational_jobs(spark, sf001):
    jobs = [
        gaps.eligible_catalog_rows,
        gaps.stale_index_books,
        catalog.validate_book_requests,
        catalog.enrich_books,
        catalog.request_id_flags,
        analytics.questions_per_publisher,
        quality.catalog_orphans,
    ]
    for job in jobs:
        text = plan_text(job(spark, sf001))
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in text, (job.__name__, forbidden)


def test_scans_are_pruned_and_filtered(spark, sf001):
    lake = Lake(spark, sf001)
    text = plan_text(gaps_plan.eligible_catalog_rows(lake))
    assert "PushedFilters: [IsNotNull(ebook_version)" in text or "IsNotNull(ebook_version)" in text
    books_scan = [line for line in text.splitlines() if "books.parquet" in line][0]
    assert "book_level" not in books_scan
    assert "EqualTo(is_deleted,false)" in text or "Not(EqualTo(is_deleted,true))" in text


def test_null_aware_exclusion_without_broadcasting_the_list(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    values = spark.createDataFrame([(2,)], "v long")
    with_null = spark.createDataFrame([(2,), (None,)], "v long")
    empty = spark.createDataFrame([], "v long")
    from shelfsync.operators.antijoin import anti_join_not_in

    assert sorted(r.k for r in anti_join_not_in(left, "k", values, "v").collect()) == [1]
    assert anti_join_not_in(left, "k", with_null, "v").count() == 0
    assert sorted((r.k is None, r.k) for r in anti_join_not_in(left, "k", empty, "v").collect()) == [(False, 1), (False, 2), (True, None)]


def test_report_round_trip_keeps_empty_strings_nulls_and_letters(spark, tmp_path):
    # Made-up report rows with an empty title, a NULL version, backslashes and Turkish letters.
    rows = [(1, "www.İğ.example", 10, "", False, None, "3", True, None, "v1"), (1, None, 11, "Şç\\x", None, 5, None, None, "", None)]
    df = spark.createDataFrame(rows, "publisher_id long, domain string, book_id long, title string, creates_mock_exam boolean, ebook_id long, zip_version string, is_ebook boolean, ebook_version string, publisher_name string")
    path = sinks.write_report(df, str(tmp_path / "report"), gaps_plan.GAP_COLUMNS)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == ",".join(gaps_plan.GAP_COLUMNS)
    assert "Şç\\x" in text and "İğ" in text
    empty = sinks.write_report(df.limit(0), str(tmp_path / "empty"), gaps_plan.GAP_COLUMNS)
    assert snapshots.is_complete(spark, empty)
    back = sinks.read_report(spark, empty, schemas.GAP_REPORT)
    assert back.count() == 0


def test_failures_output_is_replaced_even_when_empty(spark, tmp_path):
    root = str(tmp_path / "failures")
    failed = spark.createDataFrame([(1, 0.97, 500, "ç")], "bookId long, confidence double, status_code long, error_message string")
    first = sinks.write_failures(failed, root)
    assert "ç" in "".join(open(os.path.join(first, f), encoding="utf-8").read() for f in os.listdir(first) if f.endswith(".json"))
    second = sinks.write_failures(failed.limit(0), root)
    assert snapshots.current_version(spark, root).endswith(os.path.basename(second))
    assert snapshots.read_current(spark, root, schemas.FAILURE_ENTRY, fmt="json").count() == 0


class CountingModel:
    """Counts calls through an accumulator."""

    def __init__(self, counter):
        self.counter = counter
        self.inner = clients.DryRunModel()

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.counter.add(len(batch))
        return self.inner.call(batch)


def test_saved_replies_are_never_resent(spark, tmp_path, sf001):
    lake = Lake(spark, sf001)
    docs = questions.documents(lake.questions)
    routed = bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(lake.outcome_history))
    requests = bf.prediction_requests(routed)
    pairs = requests.count()
    store = str(tmp_path / "replies")
    first, second = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    half = requests.where(F.pmod(F.xxhash64("course_id", "question_text"), F.lit(2)) == 0)
    remote.call_and_save(half.select(*bf.PAIR, "request_url"), bf.PAIR, store, schemas.MODEL_REPLIES, lambda: CountingModel(first))
    labels = bf.predict_labels(requests, store, lambda: CountingModel(second), waves=3)
    assert labels.count() == pairs
    assert first.value + second.value == pairs
    again = spark.sparkContext.accumulator(0)
    bf.predict_labels(requests, store, lambda: CountingModel(again)).count()
    assert again.value == 0


class FlakyModel:
    """Fails every task's first attempt after answering, as a lost executor would."""

    def __init__(self):
        self.inner = clients.DryRunModel()

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        from pyspark import TaskContext

        replies = self.inner.call(batch)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost after sending")
        return replies


def test_lost_tasks_leave_one_reply_per_input(spark, tmp_path, sf001):
    lake = Lake(spark, sf001)
    docs = questions.documents(lake.questions)
    routed = bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(lake.outcome_history))
    requests = bf.prediction_requests(routed)
    flaky = bf.predict_labels(requests, str(tmp_path / "flaky"), FlakyModel)
    steady = bf.predict_labels(requests, str(tmp_path / "steady"), clients.DryRunModel)
    from rows import as_rows

    assert as_rows(flaky.collect()) == as_rows(steady.collect())
    saved = remote.reply_store(spark, str(tmp_path / "flaky"), schemas.MODEL_REPLIES).read()
    assert saved.count() == requests.count()
