"""Small made-up catalogs that pin down the rules of paths, requests, gaps, backfill and dispatch."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from shelfsync import schemas
from shelfsync.plans import backfill as bf
from shelfsync.plans import catalog, gaps
from shelfsync.plans import marking as mk
from shelfsync.sources.tables import Lake

ROOT = "\\\\files.example\\vhosts"
T = "Uploads\\ZKitapZip"


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


@pytest.mark.parametrize(
    "domain,book_id,zip_version,expected",
    [
        ("www.acme.example", 10, "3", f"{ROOT}\\acme.example\\httpdocs\\{T}\\10-3"),
        ("www.shared.example", 10, "3", f"{ROOT}\\shared.example\\shared.example\\{T}\\10-3"),
        ("www.a.www.b.example", 10, "3", f"{ROOT}\\a.b.example\\httpdocs\\{T}\\10-3"),
        ("WWW.acme.example", 10, "3", f"{ROOT}\\WWW.acme.example\\httpdocs\\{T}\\10-3"),
        ("www.", 10, "3", f"{ROOT}\\\\httpdocs\\{T}\\10-3"),
        ("acme.example", 10, "0", f"{ROOT}\\acme.example\\httpdocs\\{T}\\10-0"),
        (None, 10, "3", None),
        ("", 10, "3", None),
        ("acme.example", 0, "", None),
    ],
)
def test_archive_paths(spark, domain, book_id, zip_version, expected):
    lake = Lake(
        spark,
        books=frame(spark, "books", [(book_id, "t", 1, 5, "9", None, False)]),
        courses=frame(spark, "courses", [(1, "c", "9")]),
        publishers=frame(spark, "publishers", [(5, "p", "legal", domain, True)]),
        ebook_settings=frame(spark, "ebook_settings", [(book_id, zip_version, True, "v1")]),
    )
    row = catalog.enrich_books(lake, ROOT, "shared.example").first()
    assert row.path == expected
    missing = catalog.missing_path_inputs(catalog.enrich_books(lake, ROOT, "shared.example")).first().missing
    assert (missing == []) == (expected is not None)


def _request_lake(spark, payloads):
    books = frame(spark, "books", [(1, "one", 1, 5, "9", None, False), (2, "two", None, 5, "9", None, True)])
    return Lake(
        spark,
        books=books,
        courses=frame(spark, "courses", [(1, "c", "9")]),
        publishers=frame(spark, "publishers", [(5, "p", "legal", "www.acme.example", True)]),
        ebook_settings=frame(spark, "ebook_settings", [(1, "3", True, "v1")]),
        api_requests=frame(
            spark,
            "api_requests",
            [(i, dt.datetime(2025, 1, 1), route, p) for i, (route, p) in enumerate(payloads)],
        ),
    )


@pytest.mark.parametrize(
    "ids,counts,rows,status",
    [
        ([1, 1, 9, 9], (4, 1, 1), 1, "ok"),
        ([1, 2], (2, 2, 0), 1, "ok"),
        ([2], (1, 1, 0), 0, "no_rows"),
        ([9], (1, 0, 1), 0, "none_valid"),
        ([1, "abc"], None, 0, "bad_request"),
        ([], None, 0, "bad_request"),
    ],
)
def test_export_requests(spark, ids, counts, rows, status):
    lake = _request_lake(spark, [("export", json.dumps({"kitap_ids": ids}))])
    row = catalog.export_books(lake, ROOT, "shared.example").first()
    assert row.status == status
    if counts is None:
        assert row.total_requested is None and row.valid_ids is None
    else:
        assert (row.total_requested, row.total_valid, row.total_invalid) == counts
    assert len(row.books or []) == rows


def test_validate_keeps_empty_lists(spark):
    lake = _request_lake(spark, [("validate", '{"kitap_ids": [9, 9]}'), ("validate", "nonsense")])
    rows = {r.request_id: r for r in catalog.validate_book_requests(lake).collect()}
    assert rows[0].status == "ok" and rows[0].valid_ids == [] and rows[0].invalid_ids == [9]
    assert rows[0].total_requested == 2
    assert rows[1].status == "bad_request" and rows[1].total_requested is None


def test_book_report_and_names(spark):
    lake = _request_lake(
        spark,
        [("info", " 1 "), ("info", "2"), ("info", "12.0"), ("export", '{"kitap_ids": [1]}'), ("export", '{"kitap_ids": [1, 1, 2]}')],
    )
    report = {r.request_id: r for r in catalog.book_report(lake).collect()}
    assert report[0].status == "ok" and report[0].report_name == "kitap_1_20240102_030405.xlsx"
    assert report[1].status == "not_found" and report[1].book_id == 2 and report[1].title is None
    assert report[2].status == "bad_request" and report[2].book_id is None
    names = {r.request_id: r.report_name for r in catalog.name_reports(lake).collect()}
    assert names[3] == "kitap_1_20240102_030405.xlsx"
    assert names[4] == "kitaplar_3_adet_20240102_030405.xlsx"


def _gap_lake(spark, **overrides):
    base = dict(
        books=frame(spark, "books", [(1, "b", 1, 5, "9", 100, False)]),
        publishers=frame(spark, "publishers", [(5, "p", "legal", "www.acme.example", True)]),
        ebook_settings=frame(spark, "ebook_settings", [(1, "3", True, "v1")]),
        book_details=frame(spark, "book_details", [(1, False, None)]),
        tests=frame(spark, "tests", [(10, 1, False, 4)]),
        legacy_books=frame(spark, "legacy_books", [(77,)]),
        questions=frame(spark, "questions", [("d1", dt.datetime(2025, 1, 1), '{"KitapId": 2}')]),
    )
    base.update({k: frame(spark, k, v) for k, v in overrides.items()})
    return Lake(spark, **base)


def _gap_rows(spark, **overrides):
    from shelfsync.sources import questions

    lake = _gap_lake(spark, **overrides)
    return gaps.find_index_gaps(lake, questions.documents(lake.questions)).count()


@pytest.mark.parametrize(
    "overrides,expected",
    [
        ({}, 1),
        ({"tests": [(10, 1, False, 4), (11, 1, False, 2), (12, 1, False, 9)]}, 1),
        ({"ebook_settings": [(1, "3", True, "v1"), (1, "3", True, "v1")]}, 1),
        ({"ebook_settings": [(1, "3", True, "v1"), (1, "4", True, "v2")]}, 2),
        ({"questions": [("d1", dt.datetime(2025, 1, 1), '{"TestId": 3}')]}, 1),
        ({"questions": [("d1", dt.datetime(2025, 1, 1), '{"KitapId": "1"}')]}, 0),
        ({"legacy_books": []}, 1),
        ({"legacy_books": [(77,), (None,)]}, 0),
        ({"legacy_books": [(1,)]}, 0),
        ({"publishers": [(117, "p", "legal", "x", True)], "books": [(1, "b", 1, 117, "9", 100, False)]}, 0),
        ({"publishers": [(5, "p", "legal", "x", False)]}, 0),
        ({"publishers": [(5, "p", "legal", "x", None)]}, 0),
        ({"books": [(1, "b", 1, 5, "9", 100, True)]}, 0),
        ({"book_details": []}, 0),
        ({"tests": [(10, 1, False, 0), (11, 1, True, 5), (12, 1, None, 5)]}, 0),
        ({"book_details": [(1, False, "")]}, 0),
        ({"ebook_settings": [(1, "3", True, "")]}, 1),
        ({"ebook_settings": [(1, "3", True, None)]}, 0),
    ],
)
def test_gap_rules(spark, overrides, expected):
    assert _gap_rows(spark, **overrides) == expected


class FixedModel:
    """A model client with fixed replies per question text."""

    def __init__(self, replies):
        self.replies = replies

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = [self.replies[t] for t in batch["question_text"]]
        return pd.DataFrame(
            {
                "course_id": batch["course_id"],
                "question_text": batch["question_text"],
                "status": [s for s, _ in out],
                "body": [b for _, b in out],
            }
        )


def test_backfill_routes(spark, tmp_path):
    t = dt.datetime(2025, 1, 1)
    docs = spark.createDataFrame(
        [
            ("labelled", t, 3, 1, 1, 1, "x", 7),
            ("no_book", t, 3, 0, 1, 1, "x", None),
            ("zero_key", t, None, 2, 0, 0, "x", 0),
            ("complete", t, 3, 3, 1, 1, "x", None),
            ("course_zero", t, 0, 4, 1, 1, "x", None),
            ("null_text", t, 3, 5, 1, 1, None, None),
            ("absent_text", t, 3, 6, 1, 1, "", None),
            ("fails", t, 3, 7, 1, 1, "boom", None),
            ("no_key", t, 3, 8, 1, 1, "nokey", None),
            ("null_label", t, 3, 9, 1, 1, "nothing", 0),
        ],
        schemas.DOCUMENTS,
    )
    history = spark.createDataFrame(
        [(1, 1, 1, 5), (0, 1, 1, 5), (2, 0, 0, 5), (3, 1, 1, None), (3, 1, 1, 0), (3, 1, 1, 9), (3, 1, 1, 5), (4, 1, 1, 0)],
        schemas.OUTCOME_HISTORY,
    )
    replies = {
        "": (200, '{"result":{"kazanim_id":42}}'),
        "boom": (500, "oops"),
        "nokey": (200, "{}"),
        "nothing": (200, '{"result":{"kazanim_id":null}}'),
    }
    routed = bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(history))
    predictions = bf.predict_labels(bf.prediction_requests(routed), str(tmp_path / "replies"), lambda: FixedModel(replies))
    got = {r.doc_id: (r.route, r.new_label, r.updated) for r in bf.backfill_labels(routed, predictions).collect()}
    assert "labelled" not in got
    assert got["no_book"] == ("skip_key", None, False)
    assert got["zero_key"] == ("history", 5, True)
    assert got["complete"] == ("history", 5, True)
    assert got["course_zero"] == ("skip_course", None, False)
    assert got["null_text"] == ("null_text", 0, True)
    assert got["absent_text"] == ("model", 42, True)
    assert got["fails"] == ("model", 0, True)
    assert got["no_key"] == ("model", 0, True)
    assert got["null_label"] == ("model", None, True)
    decisions = bf.backfill_labels(routed, predictions)
    updated = {r.doc_id: r.outcome_id for r in bf.apply_label_updates(docs, decisions).collect()}
    assert updated["labelled"] == 7 and updated["null_label"] is None and updated["no_book"] is None
    summary = bf.backfill_summary(decisions).first()
    assert (summary.processed_count, summary.updated_count) == (9, 7)


class FixedMarking:
    """A marking client answering attempts with a fixed status per attempt number."""

    def __init__(self, statuses):
        self.statuses = statuses

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        codes = [self.statuses[int(a) - 1] for a in batch["attempt_no"]]
        return pd.DataFrame(
            {
                "request_id": batch["request_id"],
                "attempt_no": batch["attempt_no"],
                "status_code": [c if c is not None else None for c in codes],
                "body": ['{"ok":true}' if c == 200 else "" if c is not None else None for c in codes],
                "call_failed": [c is None for c in codes],
            }
        )


@pytest.mark.parametrize(
    "statuses,expected",
    [
        ([200, 500], ("ok", 2, 1, 1, True, True)),
        ([202], ("failed", 1, 0, 1, False, True)),
        ([200], ("ok", 1, 1, 0, True, False)),
        ([None, 204], ("failed", 2, 0, 2, False, True)),
    ],
)
def test_dispatch_accounting(spark, tmp_path, statuses, expected):
    requests = frame(spark, "api_requests", [(1, dt.datetime(2025, 1, 1), "mark", " 10 "), (2, dt.datetime(2025, 1, 1), "mark", "abc")])
    parsed = mk.parse_mark_requests(requests)
    confidences = [0.9, 0.97][: len(statuses)] if len(statuses) <= 2 else [0.97] * len(statuses)
    payloads = mk.build_marking_payloads(mk.expand_confidence_grid(parsed, confidences))
    dispatched = mk.dispatch(payloads, str(tmp_path / "replies"), lambda: FixedMarking(statuses))
    rows = {r.request_id: r for r in mk.mark_books(parsed, dispatched).collect()}
    one = rows[1]
    status, total, ok, failed, has_success, has_failure = expected
    assert (one.status, one.total_attempts, one.successful_attempts, one.failed_attempts) == (status, total, ok, failed)
    assert (one.successful_results is not None) == has_success
    assert (one.failed_results is not None) == has_failure
    assert rows[2].status == "bad_request" and rows[2].total_attempts is None
    if None in statuses:
        failure = [f for f in one.failed_results if f.status_code is None][0]
        assert failure.error_message is None


def test_payload_body_is_json(spark):
    requests = frame(spark, "api_requests", [(1, dt.datetime(2025, 1, 1), "mark", "10")])
    payload = mk.build_marking_payloads(mk.expand_confidence_grid(mk.parse_mark_requests(requests))).first()
    assert payload.url == "https://marking.example/api/v1/Books/books/10/acquisition-marking"
    assert json.loads(payload.body) == {"bookId": 10, "marking": False, "Confidence": 0.97, "ExcelFolderPath": "F:/exports/marking"}
