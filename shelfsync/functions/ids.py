"""Integer ids from text and from JSON members.

An id given as text is valid when, with leading and trailing ASCII white space removed, it is
an optionally signed run of ASCII digits that fits a signed 64-bit integer. Anything else
(``'12.0'``, ``'1e3'``, ``'abc'``, non-ASCII digits, ``''``) is invalid and gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_SPACE = "[ \\t\\n\\u000B\\f\\r]"
_SIGNED_DIGITS = "^[+-]?[0-9]+$"
_JSON_INTEGER = "^-?[0-9]+$"
_JSON_DIGIT_STRING = '^"[0-9]+"$'


def strip_ascii_space(text: Column) -> Column:
    """Remove leading and trailing ASCII white space (and nothing else)."""
    return F.regexp_replace(text, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def parse_id_text(text: Column) -> Column:
    """A bigint from id text, or NULL when the text is not a valid id."""
    trimmed = strip_ascii_space(text)
    return F.when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast("bigint"))


def json_integer_member(member_json: Column) -> Column:
    """A bigint from the JSON text of a member: a JSON integer or a string of ASCII digits.

    ``member_json`` is the member re-serialised as JSON (so strings keep their quotes);
    absent or null members, floats, booleans, other strings and values beyond 64 bits give NULL.
    """
    return (
        F.when(member_json.rlike(_JSON_INTEGER), member_json.try_cast("bigint"))
        .when(
            member_json.rlike(_JSON_DIGIT_STRING),
            F.substring(member_json, 2, F.length(member_json) - 2).try_cast("bigint"),
        )
    )


def json_id_element(element_json: Column, element_text: Column) -> Column:
    """A bigint from one element of a JSON id list, or NULL when the element is not an id.

    A JSON integer counts as is; a JSON string counts when its value is valid id text.
    ``element_json`` is the element as JSON text and ``element_text`` its string value.
    """
    return (
        F.when(element_json.rlike(_JSON_INTEGER), element_json.try_cast("bigint"))
        .when(element_json.startswith('"'), parse_id_text(element_text))
    )
