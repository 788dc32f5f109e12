"""What the question index holds, derived from the typed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def indexed_books(docs: DataFrame) -> DataFrame:
    """Distinct book ids of the index with their number of documents (``book_id``, ``documents``).

    Documents without a book id add nothing; 0 is kept as a value. The count runs as a partial
    aggregate before the shuffle, so a book holding a tenth of the index costs one row per task.
    """
    return docs.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(F.count(F.lit(1)).alias("documents"))
