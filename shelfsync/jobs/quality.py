"""Data quality jobs over the catalog, the index export and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import schemas, session
from shelfsync.functions.paths import archive_host
from shelfsync.operators.components import connected_components
from shelfsync.plans import quality
from shelfsync.plans.catalog import DEFAULT_SHARED_DOMAIN
from shelfsync.sources import questions, snapshots
from shelfsync.sources.tables import Lake


def repeated_question_lines(spark: SparkSession, root: str) -> DataFrame:
    """Document ids on several export lines, and whether those lines are identical."""
    return quality.repeated_question_lines(Lake(spark, root).questions)


def duplicate_question_keys(spark: SparkSession, root: str) -> DataFrame:
    """Question keys shared by several index documents, with their ids and labels."""
    return quality.duplicate_question_keys(questions.documents(Lake(spark, root).questions))


def publisher_archive_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: archive host, path layout and publishers sharing the host."""
    return quality.publisher_archive_hosts(Lake(spark, root).publishers, DEFAULT_SHARED_DOMAIN)


def settings_fanout_books(spark: SparkSession, root: str) -> DataFrame:
    """Books with several settings or detail rows, which multiply catalog report rows."""
    lake = Lake(spark, root)
    return quality.settings_fanout_books(lake.ebook_settings, lake.book_details)


def catalog_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign reference: rows and values pointing at a missing parent."""
    return quality.catalog_orphans(Lake(spark, root))


def catalog_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the catalog, history and request tables: nulls, blanks, zeros, distinct values."""
    return quality.catalog_null_profile(Lake(spark, root))


def orphan_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """Index documents without a book id or with one that is not a catalog book."""
    lake = Lake(spark, root)
    return quality.orphan_index_documents(questions.documents(lake.questions), lake.books)


def test_question_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Tests whose declared question count differs from their indexed questions."""
    lake = Lake(spark, root)
    return quality.test_question_count_mismatch(lake.tests, questions.documents(lake.questions))


def ingest_questions(spark: SparkSession, root: str) -> DataFrame:
    """Typed documents and the quarantine of bad lines, written from one parse of the export.

    The output has two partitions: ``is_document=true`` is the document table and
    ``is_document=false`` the quarantine (doc_id, indexed_at, body).
    """
    lake = Lake(spark, root)
    base = session.work_path(spark, "ingest", session.new_run_id())
    path = f"{base}/lines"
    questions.split_lines(lake.questions).write.partitionBy("is_document").parquet(path)
    return spark.read.schema(schemas.DOCUMENTS).parquet(f"{path}/is_document=true")


def read_quarantine(spark: SparkSession, ingest_path: str) -> DataFrame:
    """The quarantine partition of an ingest output (empty when every line was a document)."""
    path = f"{ingest_path}/is_document=false"
    if not snapshots.exists(spark, path):
        return spark.createDataFrame([], schemas.QUARANTINE)
    return spark.read.schema(schemas.QUARANTINE).parquet(path)


def publisher_domain_groups(spark: SparkSession, root: str) -> DataFrame:
    """Publishers linked by a shared archive host or legal name, grouped transitively."""
    publishers = Lake(spark, root).publishers
    memberships = publishers.select(
        F.col("publisher_id").alias("node"), F.concat(F.lit("host:"), archive_host(F.col("domain"))).alias("attribute")
    ).unionByName(
        publishers.where(F.col("legal_name") != "").select(
            F.col("publisher_id").alias("node"), F.concat(F.lit("legal:"), F.col("legal_name")).alias("attribute")
        )
    )
    nodes = publishers.select(F.col("publisher_id").alias("node"))
    work = session.work_path(spark, "publisher_groups", session.new_run_id())
    components = connected_components(nodes, memberships, work)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("publisher_id"), F.col("component").alias("group_id"), "group_size"
    )
