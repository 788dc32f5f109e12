"""The Spark parsers agree row by row with plain-Python statements of the same rules."""

from __future__ import annotations

import pytest
import python_rules as rp

from shelfsync.sources import questions
from shelfsync.sources import requests as req
from shelfsync.sources.tables import Lake


def _clean(value):
    return None if value is None or value != value else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_follow_json_rules(spark, data_dir, folder):
    lines = Lake(spark, f"{data_dir}/{folder}").questions
    parsed = questions.parse_lines(lines).collect()
    for row in parsed:
        expected = rp.parse_document(row.body)
        assert row.is_document == (expected is not None), row.body[:120]
        if expected is not None:
            got = {c: _clean(getattr(row, c)) for c in expected}
            assert got == expected, row.body[:200]


def test_documents_are_unique_and_exclude_bad_lines(spark, odd):
    lines = Lake(spark, odd).questions
    docs = questions.documents(lines)
    bad = questions.quarantine(lines)
    assert docs.count() == docs.select("doc_id").distinct().count()
    assert docs.join(bad, "doc_id", "inner").count() == 0
    assert docs.count() + bad.count() == lines.select("doc_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_id_lists_follow_rules(spark, data_dir, folder):
    requests = Lake(spark, f"{data_dir}/{folder}").api_requests
    payloads = {r.request_id: r.payload for r in requests.select("request_id", "payload").collect()}
    for row in req.parse_id_requests(requests).collect():
        expected = rp.parse_id_list(payloads[row.request_id])
        assert row.well_formed == (expected is not None)
        assert (list(row.ids) if row.ids is not None else None) == expected


def test_single_ids_follow_rules(spark, odd):
    requests = Lake(spark, odd).api_requests
    payloads = {r.request_id: r.payload for r in requests.select("request_id", "payload").collect()}
    for route in ("info", "debug", "mark"):
        for row in req.parse_single_id_requests(requests, route).collect():
            assert row.book_id == rp.parse_id_text(payloads[row.request_id])


def test_made_up_payloads(spark):
    # Made-up payloads covering each rule of the id-list parse.
    cases = [
        ('{"kitap_ids": [1, " +12 ", "0012", -3]}', [1, 12, 12, -3]),
        ('{"kitap_ids": []}', None),
        ('{"kitap_ids": [1.5]}', None),
        ('{"kitap_ids": [1e3]}', None),
        ('{"kitap_ids": [true]}', None),
        ('{"kitap_ids": [null]}', None),
        ('{"kitap_ids": [[1]]}', None),
        ('{"kitap_ids": ["abc"]}', None),
        ('{"kitap_ids": ["\\u0661\\u0662"]}', None),
        ('{"kitap_ids": [12345678901234567890]}', None),
        ('{"kitap_ids": [9223372036854775807]}', [9223372036854775807]),
        ('{"ids": [1]}', None),
        ('{"kitap_ids": 5}', None),
        ('[1, 2]', None),
        ('{"kitap_ids": [1', None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, "validate", p) for i, (p, _) in enumerate(cases)], "request_id long, route string, payload string")
    got = {r.request_id: (list(r.ids) if r.ids is not None else None) for r in req.parse_id_requests(df).collect()}
    for i, (payload, expected) in enumerate(cases):
        assert got[i] == expected, payload
        assert rp.parse_id_list(payload) == expected, payload
