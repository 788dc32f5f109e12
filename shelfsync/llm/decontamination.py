"""Benchmark decontamination: find the passages of benchmark items inside documents.

An item is cut into windows of ten consecutive words (a shorter item is one window), and a
document is searched for every window. The search is a prefix-filtered set join. For full
containment the necessary prefix of a window is its rarest word, so documents and windows meet
only where a document has that word. The place fixes where the window would have to begin, which
gives the length and positional bounds, and the words there are compared one by one.

Documents stay where they lie if the windows are few enough to send to every executor; then only the
places found are shuffled. For a larger benchmark the places of anchors are shuffled with the words around them,
after a bitmap of fixed size has ruled out most other words. Either way documents are searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.text import NOT_ALPHANUMERIC, lower_ascii, words
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

WINDOW = 10
# Words and item ids of the windows that may be sent to every executor; some ten bytes each.
MOST_SENT = 600_000
# Rows of 64 bits each in the bitmap of anchors, so that it never exceeds 16 MB.
_BITMAP_ROWS = 2**20
# Stands for the document itself among its words; no word holds a space.
_WHOLE = " "


def _tokens(text: Column) -> Column:
    return words(lower_ascii(text), NOT_ALPHANUMERIC)


def windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of all items: their words ``window`` and the ids of their ``items``.

    Items without a word have no window; repeated items count once.
    """
    split = benchmark.select(F.col(item).alias("item"), _tokens(F.col(text)).alias("tokens")).where(F.size("tokens") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - WINDOW + 1, F.lit(1)))
    cut = split.select("item", F.explode(F.transform(starts, lambda s: F.slice("tokens", s, F.lit(WINDOW)))).alias("window"))
    return cut.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _with_rarest(found: DataFrame, tokens: DataFrame, work_root: str) -> DataFrame:
    """The windows with their rarest word in the documents, ``anchor``, and its place in them."""
    places = found.select("window", "items", F.posexplode("window").alias("place", "anchor"))
    vocabulary = materialize(places.select("anchor").distinct(), f"{work_root}/vocabulary")
    # Only words of the benchmark are counted, and each task adds up its own before the shuffle.
    counts = tokens.select(F.explode("tokens").alias("anchor")).join(vocabulary, "anchor").groupBy("anchor").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "anchor", "place")
    return places.join(counts, "anchor", "left").groupBy("window", "items").agg(F.min(rarity).alias("rarest")).select("window", "items", "rarest.anchor", "rarest.place")


def _places_by_broadcast(rows: DataFrame, index: DataFrame) -> DataFrame:
    """(id, whole, start, length, items): where windows occur, and one row for each document itself."""
    # Each document also meets one row that stands for itself, so that those without a hit remain.
    itself = rows.sparkSession.range(1).select(
        F.lit(None).cast(index.schema["window"].dataType).alias("window"), F.lit(None).cast(index.schema["items"].dataType).alias("items"),
        F.lit(_WHOLE).alias("anchor"), F.lit(0).alias("place"),
    )
    placed = rows.select("*", F.posexplode(F.array_append("tokens", F.lit(_WHOLE))).alias("at", "anchor"))
    start, length = F.col("at") - F.col("place"), F.size("window")
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    equal = F.slice("tokens", start + 1, F.greatest(length, F.lit(0))) == F.col("window")
    return (
        placed.join(F.broadcast(index.unionByName(itself)), "anchor")
        .where(F.when(F.col("window").isNull(), True).when(fits, equal).otherwise(False))
        .select("id", F.when(F.col("window").isNull(), F.struct("kept", "n_words")).alias("whole"), start.alias("start"), length.alias("length"), "items")
    )


def _places_by_shuffle(rows: DataFrame, index: DataFrame) -> DataFrame:
    """The same for any number of windows. ``rows`` is a written table, as it is read twice."""
    hashed = F.xxhash64("anchor")
    row, bit = F.pmod(F.shiftright(hashed, 6), F.lit(_BITMAP_ROWS)), F.pmod(hashed, F.lit(64)).cast("int")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = index.groupBy(row.alias("row")).agg(F.bit_or(set_bit).alias("bits"))
    words_at = rows.select("id", "tokens", F.posexplode("tokens").alias("at", "anchor")).withColumn("row", row)
    likely = words_at.join(F.broadcast(bits), "row").where(F.getbit("bits", bit) == 1)
    first = F.greatest(F.col("at") - WINDOW + 1, F.lit(0))
    around = likely.select("id", "at", "anchor", first.alias("first"), F.slice("tokens", first + 1, F.lit(2 * WINDOW - 1)).alias("around"))

    start, length = F.col("at") - F.col("place"), F.size("window")
    equal = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("window")
    places = around.join(index, "anchor").where((start >= 0) & equal).select("id", start.alias("start"), length.alias("length"), "items")
    return rows.select("id", F.struct("kept", "n_words").alias("whole")).unionByName(places, allowMissingColumns=True)


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Per document: the columns ``keep`` as the struct ``kept``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window) and ``items`` (sorted ids with an occurrence, as strings).

    A null text has no words. Every row of ``docs`` gives one row, repeated ones too.
    """
    work_root = work_path(docs.sparkSession, "decontamination", new_run_id())
    tokens = docs.select(F.struct(*keep).alias("kept"), _tokens(F.col(text)).alias("tokens"))
    index = materialize(_with_rarest(windows(benchmark), tokens, work_root), f"{work_root}/windows")
    sent = index.agg(F.sum(F.size("window") + F.size("items"))).first()[0] or 0

    rows = tokens.select(F.monotonically_increasing_id().alias("id"), "kept", "tokens", F.size("tokens").alias("n_words"))
    found = _places_by_broadcast(rows, index) if sent <= MOST_SENT else _places_by_shuffle(materialize(rows, f"{work_root}/documents"), index)
    hits = found.groupBy("id").agg(
        F.max("whole").alias("whole"),
        F.array_sort(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "length")))).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, p: F.struct(
            F.greatest(acc["end"], p["start"] + p["length"]).alias("end"),
            (acc["n"] + F.greatest(p["start"] + p["length"] - F.greatest(p["start"], acc["end"]), F.lit(0))).alias("n"),
        ),
    )["n"]
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return hits.select("whole.kept", "whole.n_words", covered.alias("n_hit"), ids.alias("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words that benchmark windows cover, and the items they are from."""
    found = find_contamination(docs, benchmark, ["doc_id"])
    return found.select(
        "kept.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with their columns as they were.

    Whether a document is contaminated depends on its text alone, so the digests of contaminated
    texts are found first and their documents left out by an anti join.
    """
    digest = F.md5(F.col(text))
    keyed = docs.select(digest.alias("digest"), F.col(text).alias("text"))
    bad = find_contamination(keyed, benchmark, ["digest"]).where("n_hit > 0").select("kept.digest").distinct()
    bad = materialize(bad, work_path(docs.sparkSession, "decontamination", new_run_id(), "contaminated"))
    return docs.join(bad, F.coalesce(digest, F.lit("")) == bad["digest"], "left_anti")
