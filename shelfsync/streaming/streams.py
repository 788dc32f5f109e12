"""Streaming jobs. Each ``start_*`` function returns the started ``StreamingQuery`` handles;
``read_*`` functions read the current result of a stream's output folders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfsync import clients, schemas
from shelfsync.jobs.backfill import DECISIONS
from shelfsync.operators import remote
from shelfsync.operators.lookup import one_row_per_key
from shelfsync.plans import backfill as bf
from shelfsync.plans import catalog, gaps
from shelfsync.plans import marking as mk
from shelfsync.sources import questions, snapshots
from shelfsync.sources.tables import Lake


def read_stream(
    spark: SparkSession, folder: str, table: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the parquet files of ``table`` arriving in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _new_lines(lines: DataFrame, late_after: str | None = None) -> DataFrame:
    """Lines not seen before: repeated lines are exact copies, so (doc_id, indexed_at) is the key.

    Every id is remembered, so no line is lost in any order of arrival and the state grows with the
    ids. Where lines are promised to be late by a bounded time at most, ``late_after`` (longer than
    that, such as ``"11 days"``) bounds the state; lines that come later still are dropped.
    """
    if late_after is None:
        return lines.dropDuplicates(["doc_id"])
    return lines.withWatermark("indexed_at", late_after).dropDuplicates(["doc_id", "indexed_at"])


def stream_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of a snapshot folder as a stream, whether it is one file or a folder of part files."""
    name = f"{table}.parquet"
    if snapshots.is_folder(spark, f"{root.rstrip('/')}/{name}"):
        return read_stream(spark, f"{root.rstrip('/')}/{name}", table)
    return read_stream(spark, root, table, file_pattern=name)


@dataclass
class StreamPaths:
    """Output and checkpoint folders of one stream."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_ingest(
    lines: DataFrame, paths: StreamPaths, available_now: bool = True, late_after: str | None = None
) -> StreamingQuery:
    """Typed documents and quarantined lines from one parse, through one exactly-once file sink.

    The sink is partitioned by ``is_document``: the ``true`` partition is the document table,
    the ``false`` partition the quarantine.
    """
    parsed = questions.parse_lines(_new_lines(lines, late_after))
    out = parsed.select(
        *questions.DOCUMENT_COLUMNS,
        F.when(~F.col("is_document"), F.col("body")).alias("body"),
        "is_document",
    )
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("is_document")
        .option("path", paths.out("lines"))
        .option("checkpointLocation", paths.checkpoint("lines"))
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def read_ingested(spark: SparkSession, paths: StreamPaths, name: str = "documents") -> DataFrame:
    """The documents (``name='documents'``) or the quarantine written by ``start_ingest``."""
    schema = schemas.DOCUMENTS if name == "documents" else schemas.QUARANTINE
    if not snapshots.exists(spark, paths.out("lines")):
        return spark.createDataFrame([], schema)
    written = spark.read.parquet(paths.out("lines"))
    wanted = written.where(F.col("is_document") == (name == "documents"))
    return wanted.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _batch_part(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows once and return them: a replayed batch whose part is complete writes nothing."""
    batch_root = f"{root}/batch={batch_id}"
    path = snapshots.current_version(df.sparkSession, batch_root)
    if path is None:
        path = snapshots.publish(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_root)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _complete_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of every complete batch part below ``root`` (one version per batch), or None."""
    parts = snapshots.complete_versions(spark, f"{root}/batch=*")
    if not parts:
        return None
    newest = {}
    for path in parts:
        newest[path.rsplit("/", 1)[0]] = path
    return spark.read.parquet(*sorted(newest.values()))


def _read_parts(spark: SparkSession, root: str, schema, key: list[str]) -> DataFrame:
    rows = _complete_parts(spark, root)
    if rows is None:
        return spark.createDataFrame([], schema)
    return one_row_per_key(rows.select(*[f.name for f in schema.fields]), key, copies=False)


def start_backfill(
    lines: DataFrame,
    history: DataFrame,
    paths: StreamPaths,
    client_factory: Callable[[], remote.BatchClient] = clients.DryRunModel,
    model_url: str = bf.DEFAULT_MODEL_URL,
    available_now: bool = True,
    late_after: str | None = None,
) -> StreamingQuery:
    """Route and label each new document once; model replies persist across restarts."""
    spark = lines.sparkSession
    history_labels = bf.first_history_label(history)
    store = paths.out("model_replies")
    decisions_root = paths.out("decisions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = questions.parse_lines(batch).where("is_document").select(*questions.DOCUMENT_COLUMNS)
        # Several actions follow; the written copy spares them the parsing and the joins.
        routed = snapshots.materialize(bf.route_questions(bf.select_unlabelled(docs), history_labels), f"{paths.out('routed')}/batch={batch_id}")
        predictions = bf.predict_labels(bf.prediction_requests(routed, model_url), store, client_factory)
        _batch_part(bf.backfill_labels(routed, predictions), decisions_root, batch_id)

    writer = _new_lines(lines, late_after).writeStream.foreachBatch(handle).option(
        "checkpointLocation", paths.checkpoint("backfill")
    )
    return _trigger(writer, available_now).start()


def read_backfill(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_parts(spark, paths.out("decisions"), DECISIONS, ["doc_id"])


VALIDATION = schemas.struct_of(
    ("request_id", schemas.LongType()),
    ("status", schemas.StringType()),
    ("total_requested", schemas.LongType()),
    ("total_valid", schemas.LongType()),
    ("total_invalid", schemas.LongType()),
    ("valid_ids", schemas.ArrayType(schemas.LongType())),
    ("invalid_ids", schemas.ArrayType(schemas.LongType())),
)


def start_validation(requests: DataFrame, books: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Answer each validate request of each micro-batch against the fixed catalog."""
    spark = requests.sparkSession
    root = paths.out("validations")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lake = Lake(spark, None, api_requests=batch, books=books)
        _batch_part(catalog.validate_book_requests(lake), root, batch_id)

    writer = requests.where(F.col("route") == "validate").writeStream.foreachBatch(handle).option(
        "checkpointLocation", paths.checkpoint("validate")
    )
    return _trigger(writer, available_now).start()


def read_validation(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_parts(spark, paths.out("validations"), VALIDATION, ["request_id"])


MARK_ANSWERS = schemas.struct_of(
    ("request_id", schemas.LongType()),
    ("status", schemas.StringType()),
    ("book_id", schemas.LongType()),
    ("total_attempts", schemas.LongType()),
    ("successful_attempts", schemas.LongType()),
    ("failed_attempts", schemas.LongType()),
)


def start_marking(
    requests: DataFrame,
    paths: StreamPaths,
    client_factory: Callable[[], remote.BatchClient] = clients.DryRunMarking,
    confidences=mk.DEFAULT_CONFIDENCES,
    available_now: bool = True,
) -> StreamingQuery:
    """Dispatch each new mark request's attempts once; replies persist across restarts."""
    store = paths.out("marking_replies")
    root = paths.out("mark_answers")
    failures_root = paths.out("failures")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = mk.parse_mark_requests(batch)
        payloads = mk.build_marking_payloads(mk.expand_confidence_grid(parsed, confidences))
        dispatched = snapshots.materialize(mk.dispatch(payloads, store, client_factory), f"{paths.out('dispatched')}/batch={batch_id}")
        answers = mk.mark_books(parsed, dispatched).select(*[f.name for f in MARK_ANSWERS.fields])
        _batch_part(answers, root, batch_id)
        failed = dispatched.where(~F.col("ok")).select(
            *mk.ATTEMPT_KEY, F.col("book_id").alias("bookId"), "confidence", "status_code", "error_message"
        )
        _batch_part(failed, failures_root, batch_id)

    writer = requests.where(F.col("route") == "mark").writeStream.foreachBatch(handle).option(
        "checkpointLocation", paths.checkpoint("mark")
    )
    return _trigger(writer, available_now).start()


def read_marking(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_parts(spark, paths.out("mark_answers"), MARK_ANSWERS, ["request_id"])


def read_marking_failures(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every failed attempt of the run so far (bookId, confidence, status_code, error_message)."""
    keyed = schemas.struct_of(
        ("request_id", schemas.LongType()),
        ("attempt_no", schemas.LongType()),
        *[(f.name, f.dataType) for f in schemas.FAILURE_ENTRY.fields],
    )
    rows = _read_parts(spark, paths.out("failures"), keyed, mk.ATTEMPT_KEY)
    return rows.select(*[f.name for f in schemas.FAILURE_ENTRY.fields])


HOURLY = schemas.struct_of(
    ("window_start", schemas.TimestampType()), ("documents", schemas.LongType()), ("unlabelled", schemas.LongType())
)


def start_indexed_per_hour(
    lines: DataFrame, paths: StreamPaths, available_now: bool = True, late_after: str | None = None
) -> StreamingQuery:
    """Per hour of indexing time: documents and unlabelled documents, updated as lines arrive.

    Repeated lines are dropped as in ``_new_lines``. With ``late_after`` an hour's state is
    kept until the newest line is that much younger, so lines up to ``late_after`` late still
    land in their own hour; with ``None`` every hour is kept (one small row per hour). Each
    micro-batch writes the windows it changed; the newest row per window is the current count.
    """
    docs = questions.parse_lines(_new_lines(lines, late_after)).where("is_document")
    unlabelled = F.col("outcome_id").isNull() | (F.col("outcome_id") == 0)
    counts = docs.groupBy(F.window("indexed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(unlabelled).alias("unlabelled")
    )
    root = paths.out("hourly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _batch_part(batch.select(F.col("w.start").alias("window_start"), "documents", "unlabelled"), root, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option(
        "checkpointLocation", paths.checkpoint("hourly")
    )
    return _trigger(writer, available_now).start()


def read_indexed_per_hour(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    parts = _complete_parts(spark, paths.out("hourly"))
    if parts is None:
        return spark.createDataFrame([], HOURLY)
    latest = F.max_by(F.struct("documents", "unlabelled"), "batch_id")
    return parts.groupBy("window_start").agg(latest.alias("c")).select("window_start", "c.documents", "c.unlabelled")


def start_gap_watch(lines: DataFrame, lake: Lake, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Republish the gap report after every micro-batch of index lines.

    The report starts as the eligible rows without the books of earlier runs. Each batch then takes its own
    books out of the last report, so late batches cost what early ones do, and a repeated one changes nothing.
    """
    spark = lines.sparkSession
    seen_root = paths.out("indexed_books")
    report_root = paths.out("report")
    eligible = gaps.eligible_catalog_rows(lake)
    seen = _complete_parts(spark, seen_root)
    if seen is not None:
        eligible = eligible.join(seen.select("book_id").distinct(), "book_id", "left_anti")
    snapshots.publish(eligible.select(*gaps.GAP_COLUMNS), report_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        books = questions.parse_lines(batch).where("is_document").where(F.col("book_id").isNotNull()).select("book_id").distinct()
        books = _batch_part(books, seen_root, batch_id)
        report = snapshots.read_current(spark, report_root, schemas.GAP_REPORT)
        snapshots.publish(report.join(books, "book_id", "left_anti").select(*gaps.GAP_COLUMNS), report_root)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint("gaps"))
    return _trigger(writer, available_now).start()


def read_gap_watch(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return snapshots.read_current(spark, paths.out("report"), schemas.GAP_REPORT).orderBy("publisher_id", "book_id")


# DuckDB statement of the final hourly counts over a ``documents`` CTE.
INDEXED_PER_HOUR_SQL = """WITH {documents}
SELECT date_trunc('hour', indexed_at) AS window_start, count(*) AS documents,
       count(*) FILTER (WHERE outcome_id IS NULL OR outcome_id = 0) AS unlabelled
FROM documents GROUP BY 1"""
