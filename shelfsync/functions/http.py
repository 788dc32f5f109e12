"""Request and reply expressions for the prediction model and the marking service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsync.functions.json import parse_whole

# Query parameter names of the prediction model: question text and course id.
TEXT_PARAM = "soru_metni"
COURSE_PARAM = "ders_id"


def prediction_request_url(model_url: str, course_id: Column, text: Column) -> Column:
    """``model_url?soru_metni=<form-encoded UTF-8 text>&ders_id=<course id>``."""
    return F.concat(
        F.lit(model_url + "?" + TEXT_PARAM + "="),
        F.url_encode(text),
        F.lit("&" + COURSE_PARAM + "="),
        course_id.cast("string"),
    )


def parse_prediction(status: Column, body: Column) -> Column:
    """The label of a model reply: ``result.kazanim_id`` of a 200 reply.

    Any other status, a failed call, a body that is not JSON or a missing key gives 0; an
    explicit JSON null gives NULL.
    """
    doc = parse_whole(body)
    value = F.variant_get(doc, "$.result.kazanim_id", "variant")
    label = F.coalesce(F.try_variant_get(doc, "$.result.kazanim_id", "bigint"), F.lit(0).cast("bigint"))
    return (
        F.when(status.isNull() | (status != 200) | doc.isNull() | value.isNull(), F.lit(0).cast("bigint"))
        .when(F.is_variant_null(value), F.lit(None).cast("bigint"))
        .otherwise(label)
    )


def marking_url(base_url: str, book_id: Column) -> Column:
    """``base_url`` with ``{id}`` replaced by the book id in decimal."""
    return F.replace(F.lit(base_url), F.lit("{id}"), book_id.cast("string"))


def marking_body(book_id: Column, confidence: Column, folder: str) -> Column:
    """The JSON body of a marking request."""
    return F.to_json(
        F.struct(
            book_id.alias("bookId"),
            F.lit(False).alias("marking"),
            confidence.alias("Confidence"),
            F.lit(folder).alias("ExcelFolderPath"),
        )
    )
