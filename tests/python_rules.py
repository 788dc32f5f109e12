"""Plain-Python statements of the parsing rules, used to check the Spark expressions row by row."""

from __future__ import annotations

import json
import re

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
_ASCII_SPACE = " \t\n\x0b\x0c\r"
_DIGITS = re.compile(r"[0-9]+")
_SIGNED_DIGITS = re.compile(r"[+-]?[0-9]+")


def fits(value: int) -> bool:
    return INT64_MIN <= value <= INT64_MAX


def json_number_member(value):
    """A JSON integer, or a JSON string of ASCII digits; anything else is None."""
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if fits(value) else None
    if isinstance(value, str) and _DIGITS.fullmatch(value):
        number = int(value)
        return number if fits(number) else None
    return None


def parse_document(body: str):
    """The typed members of a document body, or None when the body is not a JSON object."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    members = {
        "course_id": "DersId",
        "book_id": "KitapId",
        "test_id": "TestId",
        "question_no": "SoruNo",
        "outcome_id": "KazanimId",
    }
    out = {column: json_number_member(doc.get(name)) for column, name in members.items()}
    if "SoruMetin" not in doc:
        out["question_text"] = ""
    elif doc["SoruMetin"] is None:
        out["question_text"] = None
    else:
        out["question_text"] = doc["SoruMetin"] if isinstance(doc["SoruMetin"], str) else json.dumps(doc["SoruMetin"])
    return out


def parse_id_text(text):
    if text is None:
        return None
    stripped = text.strip(_ASCII_SPACE)
    if not _SIGNED_DIGITS.fullmatch(stripped):
        return None
    number = int(stripped)
    return number if fits(number) else None


def parse_id_list(payload):
    """The ids of a validate or export payload, or None when the request is malformed."""
    if payload is None:
        return None
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    ids = doc.get("kitap_ids")
    if not isinstance(ids, list) or not ids:
        return None
    out = []
    for element in ids:
        if isinstance(element, bool):
            return None
        if isinstance(element, int):
            if not fits(element):
                return None
            out.append(element)
        elif isinstance(element, str):
            value = parse_id_text(element)
            if value is None:
                return None
            out.append(value)
        else:
            return None
    return out
