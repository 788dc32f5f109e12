"""Near-duplicates by Jaccard similarity of word shingles, searched through a token-group matrix.

Similar documents are put into groups, and a matrix says which tokens (hashes of shingles) each group
holds. If too few of a document's tokens are in a group's union, none of its members can be similar
enough, so only the groups that pass this bound are opened and their members compared one by one.

1. *Outline.* Equal sets are one from here on. Every set gets min-hash marks, so many that similar sets
   share one: a pair at the threshold misses with probability 5e-16, as likely as a hash
   collision. Sets that share no mark have no partner, and most documents end here.
2. *Groups.* Each remaining set joins the most popular set that it shares a mark with, if they are similar
   enough. Thousands of copies of one page thus become one group with one link each, never all pairs.
3. *Matrix.* A set asks only for its rarest tokens: more than it may lack, so that every group it fits is among
   those found. Tokens that are in no other group count against it from the start.
4. *Verification.* The shared tokens of a set and a found group are counted; the groups that hold enough are
   opened, and links are checked exactly.

Everything is a join or an aggregate over rows of (set, token) or (group, token), so no group has to fit
into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.text import use_short_batches
from shelfsync.operators.components import linked_components
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

SHINGLE = 4
# Two sets are linked if their intersection has at least so many hundredths of their union.
PERCENT = 85
# Marks of a set, and min-hashes in each.
MARKS, IN_MARK = 60, 5
_FACTORS = np.random.default_rng(1).integers(0, 2**63, MARKS * IN_MARK, np.uint64) * np.uint64(2) + np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _mixed(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ more) * _SPREAD
    return hashes ^ (hashes >> np.uint64(32))


def shingle_hashes(text: str, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes. A-Z count as a-z, words lie between
    ASCII white space, and a text of fewer words is one shingle."""
    words = text.encode("utf-8").translate(_LOWER).split()
    shingle = min(shingle, len(words))
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - shingle + 1
    out = np.full(n, shingle, np.uint64)
    for k in range(shingle):
        out = _mixed(out, hashed[k : k + n])
    return np.unique(out)


def min_hash_marks(hashes: np.ndarray) -> np.ndarray:
    """The marks of a set that isn't empty: each is made from ``IN_MARK`` min-hashes and its own number."""
    least = np.full(len(_FACTORS), np.uint64(2**64 - 1))
    for start in range(0, len(hashes), 256):
        np.minimum(least, (_FACTORS[:, None] * hashes[start : start + 256]).min(axis=1), out=least)
    marks = np.arange(MARKS, dtype=np.uint64)
    for part in least.reshape(MARKS, IN_MARK).T:
        marks = _mixed(marks, part)
    return marks.view(np.int64)


def _outline(text: Column, shingle: int) -> Column:
    """The set's size, its digest and its marks."""

    @F.pandas_udf("n long, digest binary, marks array<long>")
    def outline(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t or "", shingle) for t in batch]
            rows = [(len(s), hashlib.md5(s.tobytes()).digest(), min_hash_marks(s) if len(s) else []) for s in sets]
            yield pd.DataFrame(rows, columns=["n", "digest", "marks"], index=batch.index)

    return outline(text)


def _tokens(text: Column, shingle: int) -> Column:
    @F.pandas_udf("array<long>")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingle_hashes(t or "", shingle).view(np.int64) for t in batch], index=batch.index, dtype=object)

    return tokens(text)


def _similar(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity reaches the threshold."""
    sets = {name: tokens.select(F.col("set").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}")) for name in "ab"}
    sized = pairs.join(sets["a"], "a").join(sets["b"], "b")
    may_fit = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return sized.where(may_fit).where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def _grouped(sharing: DataFrame, tokens: DataFrame, percent: int, root: str) -> DataFrame:
    """(set, group): each set with the most popular set that it shares a mark with, if they are similar, else with itself."""
    popular = sharing.groupBy("set").agg(F.sum("sharing").alias("popularity"))
    ranked = sharing.join(popular, "set")
    first = ranked.groupBy("mark").agg(F.max(F.struct("popularity", "set")).alias("first"))
    chosen = sharing.join(first, "mark").groupBy("set").agg(F.max("first").alias("first"))
    pairs = materialize(chosen.where("set <> first.set").select(F.col("set").alias("a"), F.col("first.set").alias("b")), f"{root}/chosen")
    groups = linked_components(_similar(pairs, tokens, percent), f"{root}/grouping").select(F.col("node").alias("set"), F.col("component").alias("group"))
    return tokens.select("set").join(groups, "set", "left").select("set", F.coalesce("group", "set").alias("group"))


def _fitting_groups(tokens: DataFrame, groups: DataFrame, percent: int, root: str) -> DataFrame:
    """(set, own, group): the sets and the other groups that hold at least ``percent`` of their tokens."""
    cells = tokens.join(groups, "set").select("group", F.explode("tokens").alias("token")).distinct()
    cells = materialize(cells, f"{root}/matrix")
    # Only tokens of several groups can lead from one to another.
    common = materialize(cells.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1"), f"{root}/common")
    of_sets = tokens.select("set", "n", F.explode("tokens").alias("token")).join(common, "token")
    per_set = of_sets.groupBy("set").agg(F.array_sort(F.collect_list(F.struct("groups", "token"))).alias("common"))
    needed = F.ceil(percent * F.col("n") / 100)
    sized = tokens.select("set", "n").join(groups.withColumnRenamed("group", "own"), "set").join(per_set, "set", "left")
    sized = materialize(sized.select("set", "own", "n", needed.alias("needed"), F.coalesce("common.token", F.array().cast("array<long>")).alias("common")), f"{root}/queries")
    # A set may lack n - needed tokens of a group; those that no other group holds are lacking already.
    queries = sized.select("*", (F.size("common") - F.col("needed") + 1).cast("int").alias("asked")).where("asked > 0")
    # Such tokens of the members count too: they enlarge every union with a set outside. The fewest are taken.
    beyond = queries.groupBy(F.col("own").alias("group")).agg(F.min(F.col("n") - F.size("common")).alias("beyond"))
    shared = cells.join(common.select("token"), "token", "left_semi").join(beyond, "group")
    asking = queries.select("set", "own", "n", F.size("common").alias("most"), F.explode(F.slice("common", F.lit(1), F.col("asked"))).alias("token"))
    fits = (F.col("group") < F.col("own")) & (100 * F.col("most") >= percent * (F.col("n") + F.col("beyond")))
    found = asking.join(shared, (asking["token"] == shared["token"]) & fits)
    found = materialize(found.select("set", "group").distinct(), f"{root}/found")
    # A group of one set is its own union, so comparing the two sets is the count.
    several = groups.groupBy("group").agg((F.count("*") > 1).alias("several"))
    found = found.join(several, "group")
    alone, found = found.where("not several").select("set", "group"), found.where("several").select("set", "group")
    held = found.join(queries.select("set", "needed", F.explode("common").alias("token")), "set").join(shared, ["group", "token"])
    return alone.unionByName(held.groupBy("set", "group", "needed").count().where("count >= needed").select("set", "group"))


def similar_sets(docs: DataFrame, sets: DataFrame, text: str, shingle: int, percent: int, root: str) -> DataFrame:
    """Links (a, b) between similar sets that connect whatever such links connect."""
    marks = sets.select("set", F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.count("*").alias("sharing")).where("sharing > 1")
    sharing = materialize(marks.join(shared, "mark"), f"{root}/sharing")
    near = materialize(sets.join(sharing.select("set").distinct(), "set", "left_semi").select("set", "text_id"), f"{root}/near")
    # Of copied texts one is read.
    texts = docs.select(F.md5(text).alias("text_id"), F.col(text).alias("text")).join(near, "text_id").groupBy("set").agg(F.any_value("text").alias("text"))
    tokens = texts.select("set", _tokens(F.col("text"), shingle).alias("tokens")).select("set", F.size("tokens").cast("long").alias("n"), "tokens")
    tokens = materialize(tokens, f"{root}/tokens")
    groups = materialize(_grouped(sharing, tokens, percent, root), f"{root}/groups")
    fitting = materialize(_fitting_groups(tokens, groups, percent, root), f"{root}/fitting")
    opened = fitting.join(groups.withColumnRenamed("set", "member"), "group").select(F.col("set").alias("a"), F.col("member").alias("b"))
    return _similar(opened, tokens, percent).unionByName(groups.where("set <> group").select(F.col("set").alias("a"), F.col("group").alias("b")))


def near_duplicates(docs: DataFrame, keys: list[str], text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: the columns ``keys`` as the struct ``key``, ``n``, the number of its distinct shingles, and
    ``component``, the smallest key that links of similar documents lead to.

    A document without words is linked with nothing. Null keys sort before all others; every row of
    ``docs`` gives one row. ``docs`` is read twice.
    """
    use_short_batches(docs.sparkSession)
    root = work_path(docs.sparkSession, "jaccard", new_run_id())
    outlined = docs.select(F.struct(*keys).alias("key"), F.md5(text).alias("text_id"), _outline(F.col(text), shingle).alias("outline"))
    marked = materialize(outlined.select("key", "text_id", "outline.*"), f"{root}/outlines")
    firsts = marked.where("n > 0").groupBy("digest").agg(F.min("key").alias("first"), F.min(F.struct("text_id", "marks")).alias("one"))
    sets = materialize(firsts.select(F.monotonically_increasing_id().alias("set"), "digest", "first", "one.*"), f"{root}/sets")
    linked = linked_components(similar_sets(docs, sets, text, shingle, percent, root), f"{root}/components")
    labelled = sets.join(linked.withColumnRenamed("node", "set"), "set", "left").select("digest", "first", F.coalesce("component", "set").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component"))
    of_each = materialize(labelled.join(smallest, "label").select("digest", "component"), f"{root}/labels")
    return marked.join(of_each, "digest", "left").select("key", "n", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("key")).alias("component"))


def jaccard_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of its distinct shingles and the smallest document id of its group."""
    # Documents without an id take no part in the choice of the smallest one.
    found = near_duplicates(docs.select("text", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id").alias("id")), ["id"])
    return found.select("key.id.doc_id", F.col("n").alias("n_shingles"), F.col("component.id.doc_id").alias("component_id"))
