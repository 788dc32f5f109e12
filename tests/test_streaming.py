"""Streams split into many batches, stopped and restarted, end where the batch jobs end."""

from __future__ import annotations

import os

import pytest
from rows import as_rows
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.operators import remote
from shelfsync.plans import backfill as bf
from shelfsync.plans import catalog, gaps
from shelfsync.sources import questions
from shelfsync.sources.tables import Lake
from shelfsync.streaming import streams as st

PARTS = 5


def _split(df, folder: str, parts: int = PARTS) -> list[str]:
    """Write ``df`` as ``parts`` files in arrival order (row order kept by a running index)."""
    indexed = df.withColumn("_pos", F.monotonically_increasing_id())
    bounds = indexed.agg(F.min("_pos"), F.max("_pos")).first()
    step = (bounds[1] - bounds[0] + parts) // parts
    paths = []
    for i in range(parts):
        part = indexed.where((F.col("_pos") >= bounds[0] + i * step) & (F.col("_pos") < bounds[0] + (i + 1) * step))
        path = os.path.join(folder, f"staging/part{i:02d}")
        part.drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, staged: list[str], inbox: str, upto: int) -> None:
    """Move the first ``upto`` staged parts into the inbox, one file each."""
    for i, path in enumerate(staged[:upto]):
        target = os.path.join(inbox, f"batch{i:02d}.parquet")
        if not os.path.exists(target):
            files = [f for f in os.listdir(path) if f.endswith(".parquet")]
            os.link(os.path.join(path, files[0]), target)


def _run_twice(spark, tmp_path, table, start, reader, paths):
    """Run a stream over the first half of the parts, stop, add the rest and restart it."""
    staged = _split(Lake(spark, paths["root"]).table(table), str(tmp_path))
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _arrive(spark, staged, inbox, PARTS // 2)
    stream = st.read_stream(spark, inbox, table, max_files_per_trigger=1)
    for query in (lambda r: r if isinstance(r, list) else [r])(start(stream)):
        query.awaitTermination()
    _arrive(spark, staged, inbox, PARTS)
    stream = st.read_stream(spark, inbox, table, max_files_per_trigger=1)
    for query in (lambda r: r if isinstance(r, list) else [r])(start(stream)):
        query.awaitTermination()
    return reader()


@pytest.fixture
def odd_paths(odd):
    return {"root": odd}


def test_stream_ingest_equals_batch(spark, tmp_path, odd):
    paths = st.StreamPaths(str(tmp_path / "ingest"))
    got = _run_twice(spark, tmp_path, "questions", lambda s: st.start_ingest(s, paths, late_after=None), lambda: st.read_ingested(spark, paths), {"root": odd})
    lines = Lake(spark, odd).questions
    assert as_rows(got.collect()) == as_rows(questions.documents(lines).collect())
    bad = st.read_ingested(spark, paths, "quarantine")
    assert as_rows(bad.collect()) == as_rows(questions.quarantine(lines).collect())


def test_stream_backfill_equals_batch(spark, tmp_path, odd):
    lake = Lake(spark, odd)
    paths = st.StreamPaths(str(tmp_path / "backfill"))
    got = _run_twice(
        spark, tmp_path, "questions", lambda s: st.start_backfill(s, lake.outcome_history, paths, late_after=None), lambda: st.read_backfill(spark, paths), {"root": odd}
    )
    docs = questions.documents(lake.questions)
    routed = bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(lake.outcome_history))
    expected = bf.backfill_labels(routed, bf.predict_labels(bf.prediction_requests(routed), str(tmp_path / "batch_replies"), __import__("shelfsync.clients", fromlist=["DryRunModel"]).DryRunModel))
    assert as_rows(got.collect()) == as_rows(expected.collect())
    replies = remote.reply_store(spark, paths.out("model_replies"), schemas.MODEL_REPLIES).read()
    assert replies.count() == replies.select("course_id", "question_text").distinct().count()


def test_stream_validation_and_hourly(spark, tmp_path, odd):
    lake = Lake(spark, odd)
    paths = st.StreamPaths(str(tmp_path / "validate"))
    got = _run_twice(
        spark, tmp_path, "api_requests", lambda s: st.start_validation(s, lake.books, paths), lambda: st.read_validation(spark, paths), {"root": odd}
    )
    assert as_rows(got.collect()) == as_rows(catalog.validate_book_requests(lake).collect())


def test_stream_hourly_counts(spark, tmp_path, odd):
    lake = Lake(spark, odd)
    paths = st.StreamPaths(str(tmp_path / "hourly"))
    got = _run_twice(spark, tmp_path, "questions", lambda s: st.start_indexed_per_hour(s, paths, late_after=None), lambda: st.read_indexed_per_hour(spark, paths), {"root": odd})
    docs = questions.documents(lake.questions)
    expected = docs.groupBy(F.date_trunc("hour", "indexed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("outcome_id").isNull() | (F.col("outcome_id") == 0)).alias("unlabelled"),
    )
    assert as_rows(got.collect()) == as_rows(expected.collect())


def test_stream_gap_watch(spark, tmp_path, sf001):
    lake = Lake(spark, sf001)
    paths = st.StreamPaths(str(tmp_path / "gaps"))
    got = _run_twice(spark, tmp_path, "questions", lambda s: st.start_gap_watch(s, lake, paths), lambda: st.read_gap_watch(spark, paths), {"root": sf001})
    expected = gaps.find_index_gaps(lake, questions.documents(lake.questions))
    assert as_rows(got.collect()) == as_rows(expected.collect())


def test_watermarked_ingest_in_arrival_order(spark, tmp_path, sf01):
    """In arrival order (no line more than ten days late) the bounded state is exact too."""
    paths = st.StreamPaths(str(tmp_path / "ingest"))
    got = _run_twice(spark, tmp_path, "questions", lambda s: st.start_ingest(s, paths), lambda: st.read_ingested(spark, paths), {"root": sf01})
    assert as_rows(got.collect()) == as_rows(questions.documents(Lake(spark, sf01).questions).collect())


class CountingMarking:
    """The dry-run marking service, counting every attempt it is sent."""

    def __init__(self, counter):
        from shelfsync import clients

        self.counter = counter
        self.inner = clients.DryRunMarking()

    def call(self, batch):
        self.counter.add(len(batch))
        return self.inner.call(batch)


def test_stream_marking_sends_each_attempt_once(spark, tmp_path, sf01):
    from shelfsync.plans import marking as mk

    lake = Lake(spark, sf01)
    counter = spark.sparkContext.accumulator(0)
    paths = st.StreamPaths(str(tmp_path / "mark"))
    got = _run_twice(
        spark,
        tmp_path,
        "api_requests",
        lambda s: st.start_marking(s, paths, client_factory=lambda: CountingMarking(counter)),
        lambda: st.read_marking(spark, paths),
        {"root": sf01},
    )
    parsed = mk.parse_mark_requests(lake.api_requests)
    attempts = mk.expand_confidence_grid(parsed).count()
    assert counter.value == attempts
    from shelfsync import clients

    payloads = mk.build_marking_payloads(mk.expand_confidence_grid(parsed))
    batch = mk.mark_books(parsed, mk.dispatch(payloads, str(tmp_path / "batch"), clients.DryRunMarking))
    columns = [f.name for f in st.MARK_ANSWERS.fields]
    assert as_rows(got.collect()) == as_rows(batch.select(*columns).collect())
    failures = st.read_marking_failures(spark, paths)
    assert failures.count() == batch.where("failed_attempts > 0").agg(F.sum("failed_attempts")).first()[0]
