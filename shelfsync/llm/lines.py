"""Line dedup: drop the lines that a site repeats over many of its pages.

Menus, notices and other boilerplate recur on a large share of one site's pages, while a line that
many sites share may be text. So the pages that hold a line are counted per site and divided by
the site's pages. Of pages that are nearly copies of each other one counts, or their text would look
like boilerplate. Only hashes of lines are shuffled. The lines of a site beyond the ratio are few
(an average page's lines divided by the ratio, at most), and Spark brings them to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm import simhash
from shelfsync.llm.text import use_short_batches
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

# A line is boilerplate on more than this share of its site's pages, and on so many at least: two are
# the fewest that show a repetition.
RATIO = 0.02
LEAST_PAGES = 2


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _without_copies(pages: DataFrame, root: str) -> DataFrame:
    """``pages``: (site, hashes, fingerprint, number). One page of each site's groups of near copies."""
    firsts = pages.groupBy("site", "fingerprint").agg(F.min("number").alias("number"))
    marked = materialize(firsts.select(F.struct("number", "site").alias("key"), "fingerprint"), f"{root}/firsts")
    counted = simhash.with_components(marked, f"{root}/copies").groupBy("key.site", "component").agg(F.min("key.number").alias("number"))
    return pages.join(counted.select("number"), "number", "left_semi")


def site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, lines): the hashes of each site's boilerplate lines. ``site`` is a struct, so that a
    missing site name is a site too. Blank lines don't count; a line counts once a page, and a page once
    with all its near copies."""
    use_short_batches(docs.sparkSession)
    root = work_path(docs.sparkSession, "lines", new_run_id())
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.trim(line) != "")
    hashes = F.array_distinct(F.transform(lines, _line_hash))
    hashed = docs.select(F.struct(F.col(site).alias("name")).alias("site"), hashes.alias("hashes"), simhash.fingerprint(F.col(text)).alias("fingerprint"))
    # Written, the pages keep their numbers whatever is read again later.
    pages = _without_copies(materialize(hashed.withColumn("number", F.monotonically_increasing_id()), f"{root}/pages"), root)
    # The null at the end of each page's hashes counts the page itself.
    counts = pages.select("site", F.explode(F.array_append("hashes", F.lit(None))).alias("line")).groupBy("site", "line").count()
    counts = materialize(counts.where(F.col("line").isNull() | (F.col("count") >= least_pages)), f"{root}/counts")
    totals = counts.where(F.col("line").isNull()).select("site", F.col("count").alias("pages"))
    common = counts.where(F.col("line").isNotNull()).join(totals, "site").where(F.col("count") > ratio * F.col("pages"))
    return common.groupBy("site").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Each document as the struct ``row``, with ``clean`` (its text without boilerplate lines),
    ``n_lines`` and ``n_dropped``.

    A null text stays null and has no lines. A page of nothing but boilerplate gets an empty text.
    """
    root = work_path(docs.sparkSession, "lines", new_run_id(), "boilerplate")
    # Written first, so that its size is known when Spark decides how to join it.
    boilerplate = materialize(site_boilerplate(docs, site, text, ratio, least_pages), root)
    split = docs.select(F.struct("*").alias("row"), F.struct(F.col(site).alias("name")).alias("site"), F.split(text, "\n").alias("split"))
    joined = split.join(boilerplate, "site", "left")
    kept = F.filter("split", lambda line: ~F.array_contains("lines", _line_hash(line)))
    found = joined.select("row", "split", F.when(F.col("lines").isNull(), F.col("split")).otherwise(kept).alias("kept"))
    return found.select(
        "row",
        F.array_join("kept", "\n").alias("clean"),
        F.coalesce(F.size("split"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("split") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def boilerplate_report(docs: DataFrame) -> DataFrame:
    """Per document: its text without the boilerplate lines of its source, and the lines dropped."""
    found = drop_boilerplate(docs.select("doc_id", "source", "text"))
    return found.select("row.doc_id", F.col("clean").alias("text"), "n_lines", "n_dropped")


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents with clean texts; ``n_chars`` follows the text, the other columns stay."""
    found = drop_boilerplate(docs)
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
