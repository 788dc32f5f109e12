"""Clients of the prediction model and the marking service.

Both services are outside this library. ``HttpModelClient`` and ``HttpMarkingClient`` call them
over HTTP with a timeout and no retry. ``DryRunModel`` and ``DryRunMarking`` answer
deterministically from the request itself, so the jobs can be run and checked end to end
without the services; their rules are documented on each class.

A client's ``call`` takes a pandas batch and returns one reply row per input row.
"""

from __future__ import annotations

import http.client
import json
import math
import urllib.error
import urllib.request

import pandas as pd

MODEL_TIMEOUT_SECONDS = 10.0


def _fetch(url: str, data: bytes | None, headers: dict[str, str], timeout: float) -> tuple[int | None, str | None]:
    """(status, body) of one call; both None when it fails in any way, so that a failed call is a
    reply like others and never makes Spark repeat the calls beside it."""
    try:
        request = urllib.request.Request(url, data=data, headers=headers, method="POST" if data is not None else "GET")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException, ValueError):
        return None, None


class HttpModelClient:
    """GET ``request_url`` for each input, with ``headers`` such as an API key; a failed call has a
    NULL status and body."""

    def __init__(self, timeout: float = MODEL_TIMEOUT_SECONDS, headers: dict[str, str] | None = None):
        self.timeout = timeout
        self.headers = dict(headers or {})

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        replies = [_fetch(url, None, self.headers, self.timeout) for url in batch["request_url"]]
        return pd.DataFrame(
            {
                "course_id": batch["course_id"],
                "question_text": batch["question_text"],
                "status": [r[0] for r in replies],
                "body": [r[1] for r in replies],
            }
        )


class DryRunModel:
    """A stand-in model. With n the text length in code points: n mod 7 = 0 answers 500;
    1 answers 200 with ``{}``; 2 answers 200 with a null label; otherwise 200 with the label
    ``course_id * 1000 + n``, or with ``by_course`` the label ``200001 + 100 * course_id``."""

    def __init__(self, by_course: bool = False):
        self.by_course = by_course

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        statuses, bodies = [], []
        for course_id, text in zip(batch["course_id"], batch["question_text"]):
            n = len(text)
            if n % 7 == 0:
                statuses.append(500)
                bodies.append('{"error":"internal"}')
            elif n % 7 == 1:
                statuses.append(200)
                bodies.append("{}")
            elif n % 7 == 2:
                statuses.append(200)
                bodies.append('{"result":{"kazanim_id":null}}')
            else:
                statuses.append(200)
                label = 200001 + 100 * int(course_id) if self.by_course else int(course_id) * 1000 + n
                bodies.append(json.dumps({"result": {"kazanim_id": label}}))
        return pd.DataFrame(
            {"course_id": batch["course_id"], "question_text": batch["question_text"], "status": statuses, "body": bodies}
        )


class HttpMarkingClient:
    """POST each attempt's ``body`` to its ``url`` with an idempotency key header."""

    def __init__(self, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.timeout = timeout
        self.headers = dict(headers or {})

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        statuses, bodies, failed = [], [], []
        for url, body, key in zip(batch["url"], batch["body"], batch["idempotency_key"]):
            headers = {"Content-Type": "application/json", "Idempotency-Key": key, **self.headers}
            status, text = _fetch(url, body.encode("utf-8"), headers, self.timeout)
            statuses.append(status)
            bodies.append(text)
            failed.append(status is None)
        return pd.DataFrame(
            {
                "request_id": batch["request_id"],
                "attempt_no": batch["attempt_no"],
                "status_code": statuses,
                "body": bodies,
                "call_failed": failed,
            }
        )


def round_half_away(x: float) -> int:
    return int(math.copysign(math.floor(abs(x) + 0.5), x))


class DryRunMarking:
    """A stand-in marking service. With s = book_id + round(confidence * 100) (+ the send round
    when ``by_round``), s mod 5 = 0 answers 500 ``{"error":"internal"}``; 1 answers 202 with an
    empty body; otherwise 200 ``{"ok":true}``."""

    def __init__(self, by_round: bool = False):
        self.by_round = by_round

    def status(self, book_id: int, confidence: float, round_no: int = 0) -> int:
        s = int(book_id) + round_half_away(float(confidence) * 100) + (round_no if self.by_round else 0)
        return {0: 500, 1: 202}.get(s % 5, 200)

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        rounds = batch["round_no"] if "round_no" in batch else [0] * len(batch)
        statuses = [self.status(b, c, r) for b, c, r in zip(batch["book_id"], batch["confidence"], rounds)]
        bodies = ['{"error":"internal"}' if s == 500 else "" if s == 202 else '{"ok":true}' for s in statuses]
        out = pd.DataFrame(
            {
                "request_id": batch["request_id"],
                "attempt_no": batch["attempt_no"],
                "status_code": statuses,
                "body": bodies,
                "call_failed": [False] * len(batch),
            }
        )
        if "round_no" in batch:
            out["round_no"] = batch["round_no"].values
        return out
