"""Every job that SQL can state gives the same rows as its DuckDB statement."""

from __future__ import annotations

import pytest
from rows import as_rows, duckdb_rows
from sql_statements import complete

from shelfsync.jobs import analytics, backfill, catalog, gaps, marking, quality, reviews, upkeep
from shelfsync.plans import analytics as analytics_plan
from shelfsync.plans import backfill as backfill_plan
from shelfsync.plans import catalog as catalog_plan
from shelfsync.plans import gaps as gaps_plan
from shelfsync.plans import marking as marking_plan
from shelfsync.plans import quality as quality_plan
from shelfsync.plans import reviews as reviews_plan
from shelfsync.plans import upkeep as upkeep_plan
from shelfsync.sources.questions import INGEST_QUESTIONS_SQL
from shelfsync.sources.requests import PARSE_ID_REQUESTS_SQL

CASES = [
    (quality.ingest_questions, INGEST_QUESTIONS_SQL),
    (catalog.parse_id_requests, PARSE_ID_REQUESTS_SQL),
    *[(getattr(gaps, n), getattr(gaps_plan, n.upper() + "_SQL")) for n in (
        "eligible_catalog_rows", "find_index_gaps", "distinct_indexed_books", "live_test_books",
        "indexed_legacy_books", "stale_index_books", "gap_summary_by_publisher", "unindexed_live_tests")],
    *[(getattr(catalog, n), getattr(catalog_plan, n.upper() + "_SQL")) for n in (
        "enrich_books", "missing_path_inputs", "request_id_flags", "validate_book_requests", "export_books",
        "name_reports", "book_report", "diagnose_books", "export_report_files")],
    *[(getattr(backfill, n), getattr(backfill_plan, n.upper() + "_SQL")) for n in (
        "first_history_label", "select_unlabelled_questions", "route_questions", "route_counts_by_course",
        "predict_labels", "backfill_labels", "apply_label_updates", "backfill_summary",
        "history_label_conflicts", "history_index_agreement", "label_sources_by_publisher",
        "backfill_summary_by_scope")],
    *[(getattr(marking, n), getattr(marking_plan, n.upper() + "_SQL")) for n in (
        "parse_mark_requests", "expand_confidence_grid", "dispatch_marking", "summarize_attempts", "mark_books",
        "write_failed_attempts")],
    *[(getattr(quality, n), getattr(quality_plan, n.upper() + "_SQL")) for n in (
        "repeated_question_lines", "duplicate_question_keys", "publisher_archive_hosts", "settings_fanout_books",
        "catalog_orphans", "orphan_index_documents", "test_question_count_mismatch")],
    *[(getattr(analytics, n), getattr(analytics_plan, n.upper() + "_SQL")) for n in (
        "unlabelled_share_by_book", "questions_per_publisher", "question_text_stats", "course_outcome_counts",
        "label_backlog_by_day", "top_books_by_questions", "top_invalid_ids", "catalog_summary_by_publisher",
        "index_coverage_by_course", "requests_per_day", "book_request_counts")],
    *[(getattr(upkeep, n), getattr(upkeep_plan, n.upper() + "_SQL")) for n in (
        "fill_missing_courses", "remove_retired_books", "save_labels_to_history", "refresh_index")],
    *[(getattr(reviews, n), getattr(reviews_plan, n.upper() + "_SQL")) for n in (
        "locate_missing_books", "book_status_report", "index_catalog_mismatches", "outcome_coverage_by_book",
        "evaluate_label_model", "mark_books_left_unlabelled")],
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    columns, expected = duckdb_rows(root, complete(sql))
    got = as_rows(job(spark, root).select(*columns).collect())
    assert got == expected
