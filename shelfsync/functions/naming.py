"""Report file names.

One book gives ``kitap_{id}_{stamp}``, several give ``kitaplar_{n}_adet_{stamp}`` (n counts
repeats), and the default is ``kitap_bilgileri_{stamp}``; the stamp is the run time as
``yyyyMMdd_HHmmss`` and the extension is added when the name lacks it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name parts, as the report consumers expect them.
SINGLE_PREFIX = "kitap_"
MANY_PREFIX = "kitaplar_"
MANY_SUFFIX = "_adet_"
DEFAULT_STEM = "kitap_bilgileri"
DEFAULT_EXTENSION = ".xlsx"


def stamp(as_of: dt.datetime | str) -> str:
    """The run time as ``yyyyMMdd_HHmmss``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return as_of.strftime("%Y%m%d_%H%M%S")


def with_extension(name: Column, extension: str) -> Column:
    return F.when(name.endswith(extension), name).otherwise(F.concat(name, F.lit(extension)))


def report_name(ids: Column, as_of: dt.datetime | str, extension: str = DEFAULT_EXTENSION) -> Column:
    """The report name for an id list (NULL list gives NULL)."""
    suffix = "_" + stamp(as_of)
    n = F.size(ids)
    name = (
        F.when(n == 1, F.concat(F.lit(SINGLE_PREFIX), F.element_at(ids, 1).cast("string"), F.lit(suffix)))
        .when(n > 1, F.concat(F.lit(MANY_PREFIX), n.cast("string"), F.lit(MANY_SUFFIX + stamp(as_of))))
        .otherwise(F.lit(DEFAULT_STEM + suffix))
    )
    return F.when(ids.isNotNull(), with_extension(name, extension))


def single_report_name(book_id: Column, as_of: dt.datetime | str, extension: str = DEFAULT_EXTENSION) -> Column:
    """The report name for one book id."""
    name = F.concat(F.lit(SINGLE_PREFIX), book_id.cast("string"), F.lit("_" + stamp(as_of)))
    return with_extension(name, extension)
