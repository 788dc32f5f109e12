"""JSON documents read with a declared shape.

A body is parsed once into a ``VARIANT`` with ``try_parse_json`` and cast to a declared struct
whose members are ``VARIANT``: each member keeps its JSON type, so a JSON integer ``12`` and a
JSON string ``"12"`` stay distinguishable, and absent members stay distinct from JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Closes the array that a text is parsed in; no text holds it.
_CLOSING = "end of text 5b0f6c1e"


def parse_whole(text: Column) -> Column:
    """The text as a VARIANT, or NULL when it is not one JSON value and nothing else.

    The parser stops after the first value, so the text is parsed as the first of two elements:
    anything after its value then breaks the array or moves the closing element. Of a repeated
    member the last one counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_CLOSING}"]'))), "$", "array<variant>")
    return F.get(F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & (F.try_variant_get(F.get(p, 1), "$", "string") == _CLOSING), F.get(p, 0))), 0)


def exact_json(value: Column) -> Column:
    """A VARIANT as JSON text; NULL for numbers with a fraction or an exponent, whose text a VARIANT
    doesn't keep (``12.0`` would read ``12``)."""
    return F.when(~F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)"), F.to_json(value))


def parse_shaped(text: Column, shape: StructType) -> Column:
    """The text read as a JSON object of the declared ``shape``, or NULL when it is not one.

    The text is parsed once; the cast to the shape fails (NULL) for invalid JSON and for any
    JSON value that is not an object. Members absent from the text are NULL fields.
    """
    return F.try_variant_get(parse_whole(text), "$", shape.simpleString())


def field_json(doc: Column, name: str) -> Column:
    """A VARIANT field of a shaped document as JSON (see ``exact_json``; strings keep their quotes)."""
    return exact_json(doc[name])


def field_text(doc: Column, name: str, absent: str | None = None) -> Column:
    """A VARIANT field as a string: ``absent`` when missing, NULL for JSON null, else its text."""
    value = doc[name]
    return (
        F.when(value.isNull(), F.lit(absent))
        .when(F.is_variant_null(value), F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(value, "$", "string"))
    )
