"""The API request log: id lists of validate and export calls, single ids of the others.

An id list is the ``kitap_ids`` member of a JSON object (declared shape
``schemas.ID_REQUEST_BODY``). An element is an id when it is a JSON
integer, or a JSON string that is valid id text (see ``functions.ids``). One bad element, an
empty or missing list, or a payload that is not a JSON object rejects the whole request; such
requests are kept as rows with ``well_formed`` false, never raised as errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.functions import json as js
from shelfsync.functions.ids import json_id_element, parse_id_text

LIST_ROUTES = ("validate", "export")
ID_LIST_MEMBER = "kitap_ids"


def id_list(payload) -> tuple:
    """(well_formed, ids) Columns for a JSON id-list payload."""
    doc = js.parse_shaped(payload, schemas.ID_REQUEST_BODY)
    elements = F.try_variant_get(doc[ID_LIST_MEMBER], "$", "array<variant>")
    values = F.transform(
        elements, lambda e: json_id_element(js.exact_json(e), F.try_variant_get(e, "$", "string"))
    )
    well_formed = F.coalesce(
        (F.size(elements) > 0) & F.forall(values, lambda v: v.isNotNull()), F.lit(False)
    )
    return well_formed, F.when(well_formed, values)


def parse_id_requests(requests: DataFrame, routes: tuple[str, ...] = LIST_ROUTES) -> DataFrame:
    """One row per request of ``routes``: request_id, route, well_formed, ids (payload order)."""
    well_formed, ids = id_list(F.col("payload"))
    return requests.where(F.col("route").isin(*routes)).select(
        "request_id", "route", well_formed.alias("well_formed"), ids.alias("ids")
    )


def parse_single_id_requests(requests: DataFrame, route: str) -> DataFrame:
    """One row per request of ``route`` whose payload is one id: request_id, book_id (NULL if invalid)."""
    return requests.where(F.col("route") == route).select(
        "request_id", parse_id_text(F.col("payload")).alias("book_id")
    )


def distinct_id_counts(ids: Column) -> Column:
    """The distinct ids of a list with their number of occurrences, as an array of structs.

    The list is sorted inside its row and the length of every run of equal ids is taken, so
    counting repeats needs no shuffle.
    """

    def runs(ordered: Column) -> Column:
        placed = F.transform(ordered, lambda x, i: F.struct(x.alias("id"), i.alias("at")))
        starts = F.filter(placed, lambda e: (e["at"] == 0) | (F.get(ordered, e["at"] - 1) != e["id"]))
        return F.get(F.transform(F.array(starts), lambda s: F.transform(s, lambda e, k: _run(e, F.coalesce(F.get(s, k + 1)["at"], F.size(ordered))))), 0)

    # One-element arrays hand the sorted list and the runs on, so that each is worked out once.
    return F.get(F.transform(F.array(F.array_sort(ids)), runs), 0)


def _run(first: Column, end: Column) -> Column:
    return F.struct(first["id"].alias("book_id"), (end - first["at"]).cast("bigint").alias("occurrences"))


def requested_ids(parsed: DataFrame) -> DataFrame:
    """Distinct ids per well-formed request with their number of occurrences."""
    return (
        parsed.where("well_formed")
        .select("request_id", F.explode(distinct_id_counts(F.col("ids"))).alias("_e"))
        .select("request_id", "_e.book_id", "_e.occurrences")
    )


# DuckDB statement of the id-list parse, as a CTE named ``id_requests`` over ``api_requests``.
ID_REQUESTS_CTE = """id_requests AS (
  SELECT request_id, route,
         CASE WHEN arr IS NOT NULL AND len(vals) > 0
                   AND NOT list_contains(list_transform(vals, lambda v: v IS NULL), true)
              THEN vals END AS ids
  FROM (
    SELECT request_id, route, arr,
           list_transform(from_json(arr, '["JSON"]'), lambda e:
             CASE WHEN json_type(e) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$') AS BIGINT)
                  WHEN json_type(e) = 'VARCHAR'
                       AND regexp_full_match(trim(json_extract_string(e, '$'), E' \\t\\n\\x0B\\x0C\\r'), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(json_extract_string(e, '$'), E' \\t\\n\\x0B\\x0C\\r') AS BIGINT) END) AS vals
    FROM (
      SELECT request_id, route,
             CASE WHEN payload IS NOT NULL AND regexp_matches(payload, '^[ \\t\\n\\r]*[{]') AND json_valid(payload)
                       AND json_type(payload, '$.kitap_ids') = 'ARRAY'
                  THEN json_extract(payload, '$.kitap_ids') END AS arr
      FROM api_requests WHERE route IN ('validate', 'export'))))"""


def single_id_sql(column: str) -> str:
    """DuckDB statement of the single-id rule for a text column."""
    trimmed = f"trim({column}, E' \\t\\n\\x0B\\x0C\\r')"
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END"


PARSE_ID_REQUESTS_SQL = f"""WITH {ID_REQUESTS_CTE}
SELECT request_id, route, ids IS NOT NULL AS well_formed, ids FROM id_requests"""
