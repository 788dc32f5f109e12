"""The secret filter on held-out findings. All credentials here are made up from a random generator."""

from __future__ import annotations

import random
import time

import pytest

from shelfsync.llm import secrets

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
FINDINGS = "doc_id long, text string, source string, secret string, is_secret boolean"


def finding(rng: random.Random, i: int) -> tuple:
    if i % 2:
        value = "".join(rng.choices(LETTERS, k=32)) + "7"
        return i, f"set the api key {value} in the file", "config/app.env", value, True
    value = f"summary-of-chapter-{rng.randint(100, 999)}"
    return i, f"see the page {value} for the text", "docs/guide", value, False


def test_filter_on_held_out_findings(spark):
    rng = random.Random(11)
    rows = [finding(rng, i) for i in range(600)]
    known = secrets.train(spark.createDataFrame(rows[:400], FINDINGS))
    odd = [(1000, None, None, None, False), (1001, "", "x", None, False), (1002, "no candidate", None, None, False)]
    held_out = spark.createDataFrame(rows[400:] + odd, FINDINGS)
    found = secrets.secret_report(held_out, known).collect()
    assert len(found) == 200
    right = sum(r["is_secret"] == bool(r["doc_id"] % 2) for r in found)
    assert right >= 190


def test_nothing_to_learn_from(spark):
    for rows in ([], [finding(random.Random(1), 1)] * 3):
        known = secrets.train(spark.createDataFrame(rows, FINDINGS))
        found = secrets.secret_report(spark.createDataFrame([finding(random.Random(2), 1)], FINDINGS), known).collect()
        assert [r["is_secret"] for r in found] == [False]


def test_long_runs_of_spaces_take_no_time():
    began = time.monotonic()
    for lead in ("password", "password is", "x =", "token =  "):
        assert [v for _, v in secrets.find_candidates(lead + " " * 1_000_000 + "\nend")] == []
    assert time.monotonic() - began < 5


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("aws_secret_access_key=wJalrXUtnFEMIbPxRfiCY7EXAMPLE", ["wJalrXUtnFEMIbPxRfiCY7EXAMPLE"]),
        ("DB_PASSWORD=p@ss!w$rd:x, next", ["p@ss!w$rd:x"]),
        ('{"pwd": "correct horse"}', ["correct horse"]),
        ("the password is hunter. Authorization: Bearer abcdef", ["hunter", "abcdef"]),
        ("https://example.com/?user=ann&token=qwerty", ["ann", "qwerty"]),
        ("key = QUJDREVGR0hJSktM1234==", ["QUJDREVGR0hJSktM1234=="]),
        ("plain words only", []),
    ],
)
def test_candidates_of_any_length(text, found):
    """The credentials are made up for the test."""
    assert [value for _, value in secrets.find_candidates(text)] == found
    assert all(text[a:].startswith(value) for a, value in secrets.find_candidates(text))
