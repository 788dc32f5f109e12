"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints are cut into blocks, two more than the bits that may differ. The differing bits touch
so many blocks at most, so by the pigeonhole principle a close pair agrees on two whole blocks.
Distinct fingerprints meet on every pair of blocks and their Hamming distance is checked.

A pair of blocks that very many fingerprints share (thousands of edited copies of one page) is not
joined pair by pair. There each fingerprint is listed under every value that half of the allowed
bits away from it reaches: two fingerprints are close exactly when they share such a value, and
all that share one are close to each other, so linking each to the smallest loses no link.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.operators.components import linked_components
from shelfsync.llm.text import use_short_batches
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

BITS = 64
SHINGLE = 3
DISTANCE = 2
SEED = 42
# Fingerprints that may share two blocks and still be joined pair by pair.
CROWD = 64
# Shingles of a text that are hashed before their bits are added up.
_LOT = 50_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_of(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a whole text: each bit that more than half of its shingles' hashes have.

    A-Z count as a-z; words lie between ASCII white space. A text of fewer words than a shingle is
    one shingle; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[itertools.islice(words, k, None) for k in range(min(shingle, len(words)))]))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED))
    n, counts = 0, np.zeros(BITS, np.int64)
    while len(lot := np.fromiter(itertools.islice(hashes, _LOT), "<u8")):
        n += len(lot)
        counts += np.unpackbits(lot.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a text column as a signed ``bigint``; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t or "", shingle) for t in batch], index=batch.index, dtype="int64")

    return simhash(text)


def _close(a: Column, b: Column, distance: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= distance


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _block_pairs(distance: int) -> list[int]:
    """A mask for every pair of the ``distance + 2`` blocks of a fingerprint."""
    cuts = [BITS * k // (distance + 2) for k in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    return [_signed(a | b) for a, b in itertools.combinations(blocks, 2)]


def close_links(fingerprints: DataFrame, work_root: str, distance: int = DISTANCE) -> DataFrame:
    """``fingerprints``: (fingerprint), distinct. Returns links (a, b) between fingerprints of at most
    ``distance`` differing bits that connect whatever such pairs connect. ``distance`` is even."""
    if distance % 2:
        raise ValueError("the distance must be even")
    own = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(k).alias("pair"), own.bitwiseAND(F.lit(mask)).alias("bits")) for k, mask in enumerate(_block_pairs(distance))])
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("sharing")).where("sharing > 1")
    sharing = materialize(keyed.join(shared, "key").select("fingerprint", "key.pair", "key.bits", "sharing"), f"{work_root}/sharing")

    few = sharing.where(F.col("sharing") <= CROWD)
    left, right = (few.select("pair", "bits", F.col("fingerprint").alias(name)) for name in ("a", "b"))
    links = left.join(right, ["pair", "bits"]).where((F.col("a") < F.col("b")) & _close(F.col("a"), F.col("b"), distance)).select("a", "b")

    crowded = sharing.where(F.col("sharing") > CROWD).select("fingerprint").distinct()
    flips = [_signed(sum(1 << b for b in bits)) for n in range(distance // 2 + 1) for bits in itertools.combinations(range(BITS), n)]
    around = crowded.select("fingerprint", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip")).select(
        "fingerprint", own.bitwiseXOR(F.col("flip")).alias("value")
    )
    least = around.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return links.unionByName(around.join(least, "value").where("fingerprint <> b").select(own.alias("a"), "b"))


def near_duplicates(docs: DataFrame, keys: list[str], text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per document: the columns ``keys`` as the struct ``key``, its ``fingerprint`` and ``component``, the
    smallest key that links of close fingerprints lead to.

    Copies share a fingerprint and are linked through it. Null keys sort before all others; every
    row of ``docs`` gives one row.
    """
    use_short_batches(docs.sparkSession)
    work_root = work_path(docs.sparkSession, "simhash", new_run_id())
    marked = materialize(docs.select(F.struct(*keys).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")), f"{work_root}/fingerprints")
    return with_components(marked, work_root, distance)


def with_components(marked: DataFrame, work_root: str, distance: int = DISTANCE) -> DataFrame:
    """``marked``, (key, fingerprint), with the ``component`` of each row: the smallest key of its group."""
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), f"{work_root}/distinct")
    linked = linked_components(close_links(distinct.select("fingerprint"), work_root, distance), f"{work_root}/components")
    labelled = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("label")
    )
    firsts = labelled.groupBy("label").agg(F.min("first").alias("component"))
    of_each = materialize(labelled.join(firsts, "label").select("fingerprint", "component"), f"{work_root}/labels")
    return marked.join(of_each, "fingerprint")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document id of its group."""
    # Documents without an id take no part in the choice of the smallest one.
    found = near_duplicates(docs.select("text", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id").alias("id")), ["id"])
    return found.select("key.id.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component.id.doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``key``, with its
    columns as they were. Of repeated rows one stays."""
    use_short_batches(docs.sparkSession)
    work_root = work_path(docs.sparkSession, "simhash", new_run_id())
    # Written with their texts, the rows keep the numbers given here whatever is read again later.
    numbered = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"), fingerprint(F.col(text), shingle).alias("fingerprint"))
    written = materialize(numbered, f"{work_root}/numbered")
    order = F.struct(F.col(f"row.{key}").isNull().alias("none"), F.col(f"row.{key}").alias("id"), "number")
    found = with_components(written.select(order.alias("key"), "fingerprint"), work_root, distance)
    kept = found.where("key = component").select("key.number")
    return written.join(kept, "number", "left_semi").select("row.*")
