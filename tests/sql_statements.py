"""The DuckDB statements of the library, completed with the shared CTEs they name."""

from __future__ import annotations

from shelfsync.plans import analytics, backfill, catalog, gaps, marking, quality, reviews, upkeep
from shelfsync.sources.questions import DOCUMENTS_CTE
from shelfsync.sources.requests import ID_REQUESTS_CTE, single_id_sql


def complete(sql: str) -> str:
    return (
        sql.replace("{documents}", DOCUMENTS_CTE)
        .replace("{id_requests}", ID_REQUESTS_CTE)
        .replace("{flags}", catalog.FLAGS_CTE)
        .replace("{attempts}", marking.ATTEMPTS_CTE)
        .replace("{single_id}", single_id_sql("payload"))
    )


MODULES = {"gaps": gaps, "catalog": catalog, "backfill": backfill, "marking": marking, "quality": quality, "analytics": analytics, "reviews": reviews, "upkeep": upkeep}
