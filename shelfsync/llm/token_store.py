"""Token shards: raw id payloads that a minimal perfect hash index opens by document key.

Documents are encoded in the order of their keys and written as flat files. Each file holds

1. the ids of its documents one after the other, each document closed by the end id,
2. an index: the start of every document, and for every key a slot with its fingerprint and its
   first document, placed by a minimal perfect hash,
3. the place where the index begins (8 bytes), and the end id once more.

A key is found in constant time: the hash gives its slot, the fingerprint tells foreign keys apart,
and the slot leads to the ids. Ids take two bytes where the vocabulary allows it.

Spark's text writer writes the files: a row is a document's ids as bytes, and the end id is the
line separator. So any file system that Spark reaches will do, and lost tasks are repeated cleanly.
"""

from __future__ import annotations

import io
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfsync.llm.bpe import byte_letters, in_bounded_lots, pieces_of
from shelfsync.llm.ranges import Opener, open_file, part_files
from shelfsync.llm.text import use_short_batches
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

END_ID = 1
# Bytes of text that one shard is meant to hold; a longer document still stays in one piece.
SHARD_BYTES = 24_000_000
# Pieces remembered per Python worker; beyond it only those of the texts at hand are kept.
REMEMBERED_PIECES = 400_000
_ASKED_AT_ONCE = 5_000
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
_ARRAYS = ("starts", "keys", "keyed", "levels", "bits", "ranks", "fingerprints", "first")
_DOCUMENTS = "shard int, key long, first_id long, ids binary"
# The folder of key ranges beside the shards; readers of the shards skip names that begin with "_".
_KEY_RANGES = "_key_ranges"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash; different keys never get the same one under one seed."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys: n keys get the slots 0 to n - 1.

    Each level is a row of bits. A key that is alone at its hashed place sets the bit there; the
    others go on to the next level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray, ranks: np.ndarray):
        self.levels, self.bits, self.ranks = levels, bits, ranks

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        rows, rest = [], keys
        while len(rest):
            size = -(-2 * len(rest) // 64) * 64
            place = (_mix(rest, len(rows)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            rows.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = rest[~alone[place]]
        bits = np.concatenate(rows) if rows else np.empty(0, "<u8")
        before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
        return cls(np.array([len(r) for r in rows], "<i8"), bits, before.astype("<i8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that it was not built over."""
        out, open_keys, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, words in enumerate(self.levels.tolist()):
            if not len(open_keys):
                break
            place = _mix(keys[open_keys], level) % np.uint64(64 * words)
            word, bit = base + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            held = self.bits[word]
            hit = (held >> bit) & np.uint64(1) == 1
            below = held & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_keys[hit]] = (self.ranks[word] + np.bitwise_count(below))[hit]
            open_keys, base = open_keys[~hit], base + words
        return out


class ShardIndex:
    """The index of one shard over its documents' keys, which are in order; a key may repeat."""

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)
        self.hash = PerfectHash(self.levels, self.bits, self.ranks)

    @classmethod
    def over(cls, keys: Sequence[int | None], lengths: Sequence[int]) -> ShardIndex:
        keyed = np.array([k is not None for k in keys], np.uint8)
        filled = np.array([k or 0 for k in keys], "<i8")
        distinct, first = np.unique(filled[keyed == 1], return_index=True)
        first = np.flatnonzero(keyed)[first] if len(first) else first
        perfect = PerfectHash.over(distinct.view(np.uint64))
        slots = perfect.slots(distinct.view(np.uint64))
        fingerprints, firsts = np.empty(len(distinct), "<u4"), np.empty(len(distinct), "<i8")
        fingerprints[slots], firsts[slots] = cls._fingerprint(distinct), first
        starts = np.concatenate([[0], np.cumsum(np.asarray(lengths, "<i8"))]).astype("<i8")
        return cls(starts=starts, keys=filled, keyed=keyed, levels=perfect.levels, bits=perfect.bits, ranks=perfect.ranks, fingerprints=fingerprints, first=firsts)

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (_mix(keys.view(np.uint64), 1_000) >> np.uint64(32)).astype("<u4")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's first document in the shard; -1 for a key that it lacks."""
        keys = np.ascontiguousarray(keys, "<i8")
        if not len(self.first):
            return np.full(len(keys), -1)
        slots = self.hash.slots(keys.view(np.uint64))
        known = (slots >= 0) & (self.fingerprints[slots] == self._fingerprint(keys))
        return np.where(known, self.first[slots], -1)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in _ARRAYS})
        return out.getvalue()


def read_index(file: BinaryIO, width: int) -> ShardIndex:
    """The index of an open shard file; the ids before it aren't read."""
    end = file.seek(0, os.SEEK_END) - width
    file.seek(end - 8)
    at = int.from_bytes(file.read(8), "little")
    file.seek(at)
    with np.load(io.BytesIO(file.read(end - 8 - at))) as arrays:
        return ShardIndex(**{name: arrays[name] for name in _ARRAYS})


class LibraryEncoder:
    """Encodes with the ``tokenizers`` library, each distinct piece between white space once.

    That is exact for vocabularies whose tokens hold no white space, as the word-based ones. In
    these, small letters are one word, which goes to the library's model without the steps
    that prepare a text, and a comma or full stop after them is a word of its own. Letters are those
    of Latin-1, which need no normalising."""

    def __init__(self, path: str):
        # Spark gives a task its cores; threads of the library would fight over them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 2**16 else 4
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {}

    def _ask(self, pieces: list[str]) -> None:
        letter = {2: "H", 4: "I"}[self.width]
        known, others = self.known, []
        for piece in pieces:
            if _SMALL_LETTERS.fullmatch(piece):
                as_bytes = piece if piece.isascii() else piece.encode("utf-8").decode("latin-1").translate(self.letters)
                ids = [token.id for token in self.model.tokenize(as_bytes)]
                known[piece] = struct.pack(f"<{len(ids)}{letter}", *ids)
            else:
                others.append(piece)
        for some in range(0, len(others), _ASKED_AT_ONCE):
            lot = others[some : some + _ASKED_AT_ONCE]
            coded = self.tokenizer.encode_batch_fast(lot, add_special_tokens=False)
            known.update(zip(lot, [struct.pack(f"<{len(ids)}{letter}", *ids) for ids in (c.ids for c in coded)]))

    def _learn(self, pieces: set[str]) -> None:
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known = {p: self.known[p] for p in pieces.intersection(self.known)}
        closed = [p for p in new if p[-1] in ",." and _LETTERS.fullmatch(p, 0, len(p) - 1)]
        wanted = new.difference(closed).union([p[:-1] for p in closed], ",.")
        self._ask(list(wanted.difference(self.known)))
        known = self.known
        known.update([(p, known[p[:-1]] + known[p[-1]]) for p in closed])

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        # Letters beyond ASCII are left to the library, and so is what could become a special token.
        split = [pieces_of(t.lower() if t.isascii() and "<|" not in t else t) for t in texts]
        self._learn(set().union(*split))
        known = self.known
        return [b"".join([known[p] for p in pieces]) for pieces in split]


_loaded: dict[str, LibraryEncoder] = {}


def load(path: str) -> LibraryEncoder:
    """The encoder of a vocabulary file, which a worker's later tasks find with its remembered pieces."""
    if path not in _loaded:
        _loaded[path] = LibraryEncoder(path)
    return _loaded[path]


def write_token_shards(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID, shard_bytes: int = SHARD_BYTES, lookups: bool = True) -> None:
    """Encode every whole text and write the shards to the new folder ``path`` in ascending key order.

    ``key`` is an integer column. Documents without a key come first, repeated keys stay together,
    and a null text counts as empty. Rows of one key may fill several shards.
    Without ``lookups`` the key ranges are left out, which only lookups by key need (see ``write_key_ranges``).
    """
    width = 2 if Tokenizer.from_file(vocabulary).get_vocab_size() <= 2**16 else 4
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # The row number parts a key of very many documents, and gives its documents a fixed order.
    keyed = docs.select(F.col(key).cast("long").alias("key"), F.monotonically_increasing_id().alias("number"), F.col(text).alias("text"))
    ordered = keyed.repartitionByRange(max(1, -(-size // shard_bytes)), "key", "number").sortWithinPartitions("key", "number")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load(vocabulary)
        keys: list[int | None] = []
        lengths: list[int] = []
        for batch in batches:
            filled = batch["text"].fillna("")
            keys += [None if pd.isna(k) else int(k) for k in batch["key"]]
            for lot in in_bounded_lots(filled):
                coded = encoder.encode(filled.iloc[lot].tolist())
                lengths += [len(ids) // width + 1 for ids in coded]
                yield pd.DataFrame({"ids": coded})
        if keys:
            yield pd.DataFrame({"ids": [ShardIndex.over(keys, lengths).to_bytes() + (sum(lengths) * width).to_bytes(8, "little")]})

    use_short_batches(docs.sparkSession)
    rows = ordered.mapInPandas(encode, "ids binary").select(F.col("ids").cast("string").alias("value"))
    separator = end_id.to_bytes(width, "little").decode("latin-1")
    rows.write.option("lineSep", separator).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", 0).text(path)
    if lookups:
        write_key_ranges(docs.sparkSession, path, width)


def _shard_number(path: str) -> Column:
    return F.regexp_extract(path, "/part-(\\d+)", 1).cast("int").alias("shard")


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """(shard, content): the shard files in the order of their keys."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(_shard_number("path"), "content")


def _documents(index: ShardIndex, asked: np.ndarray) -> pd.DataFrame:
    """(key, number): the documents of the ``asked`` keys, which are in order, found through the index."""
    first = index.find(asked)
    asked, first = asked[first >= 0], first[first >= 0]
    # The documents of a repeated key follow its first one; a foreign key with a known fingerprint has none.
    held = index.keys[index.keyed == 1]
    copies = np.searchsorted(held, asked, "right") - np.searchsorted(held, asked)
    numbers = np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    return pd.DataFrame({"key": pd.array(np.repeat(asked, copies), "Int64"), "number": numbers})


def _read_whole(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from shard files to all their documents, as ``read_documents`` returns them."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, content in zip(batch["shard"], batch["content"]):
                index = read_index(io.BytesIO(content), width)
                ids = np.frombuffer(content, f"<u{width}", count=int(index.starts[-1]))
                found = _documents(index, np.unique(index.keys[index.keyed == 1]))
                if (without := np.flatnonzero(index.keyed == 0)).size:
                    found = pd.concat([pd.DataFrame({"key": pd.array([None] * len(without), "Int64"), "number": without}), found])
                for some in np.array_split(np.arange(len(found)), max(1, len(found) // 1_000)):
                    part = found.iloc[some]
                    starts, ends = index.starts[part["number"]], index.starts[part["number"] + 1]
                    yield pd.DataFrame({"shard": shard, "key": part["key"].array, "first_id": starts, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    return read


def write_key_ranges(spark: SparkSession, path: str, width: int, opener: Opener = open_file) -> None:
    """Write the smallest and largest key of each shard below ``path``, so that a lookup opens only shards
    that may hold its keys. Of the shards only the indexes are read."""

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file"]:
                with opener(name) as file:
                    index = read_index(file, width)
                if len(held := index.keys[index.keyed == 1]):
                    yield pd.DataFrame({"file": [name], "least": [held[0]], "most": [held[-1]]})

    files = part_files(spark, path).where("length > 0").select("file")
    files.mapInPandas(ends, "file string, least long, most long").write.mode("overwrite").parquet(f"{path}/{_KEY_RANGES}")


def find_documents(spark: SparkSession, path: str, width: int, keys: Sequence[int], opener: Opener = open_file) -> DataFrame:
    """The documents of a short list of keys, as ``read_documents`` returns them. Shards whose range of keys
    holds none of them stay closed; of the others only the index and the ids asked for are read."""
    wanted = np.array(sorted(set(keys)), "<i8")
    ranges = spark.read.parquet(f"{path}/{_KEY_RANGES}")
    asked = F.array(*[F.lit(int(k)).cast("long") for k in wanted]).cast("array<long>")
    shards = ranges.where(F.exists(asked, lambda k: k.between(F.col("least"), F.col("most"))))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, name in zip(batch["shard"], batch["file"]):
                with opener(name) as file:
                    index = read_index(file, width)
                    for key, number in _documents(index, wanted).itertuples(index=False):
                        start, end = index.starts[number], index.starts[number + 1]
                        file.seek(int(start) * width)
                        yield pd.DataFrame({"shard": [shard], "key": [key], "first_id": [start], "ids": [file.read(int(end - start) * width)]})

    return shards.select(_shard_number("file"), "file").mapInPandas(read, _DOCUMENTS)


def read_documents(spark: SparkSession, path: str, width: int, keys: Sequence[int] | None = None) -> DataFrame:
    """The documents in the shards, opened through their indexes: (shard, key, first_id, ids), with the
    ids as bytes of ``width`` each. With ``keys``, a short list, only those documents."""
    if keys is not None:
        return find_documents(spark, path, width, keys)
    return _shards(spark, path).mapInPandas(_read_whole(width), _DOCUMENTS)


def token_shard_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write ``docs`` as token shards and report what the files hold: per document the number of ids
    before it in all shards, its own with the end id, and their checksum as 32-bit integers."""
    spark = docs.sparkSession
    root = work_path(spark, "token_shards", new_run_id())
    write_token_shards(docs, f"{root}/shards", vocabulary, lookups=False)
    width = 2 if Tokenizer.from_file(vocabulary).get_vocab_size() <= 2**16 else 4

    read = _read_whole(width)

    # Read and summarised in one step, so that the ids never leave the Python worker.
    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in read(batches):
            wide = [np.frombuffer(x, f"<u{width}").astype("<u4") for x in part.pop("ids")]
            yield part.assign(n_tokens=[len(x) for x in wide], ids_crc32=[zlib.crc32(x) for x in wide])

    summaries = _shards(spark, f"{root}/shards").mapInPandas(summary, "shard int, key long, first_id long, n_tokens long, ids_crc32 long")
    found = materialize(summaries, f"{root}/found")
    # One row for each shard, so that a running sum over all of them is small.
    totals = found.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    return found.join(before, "shard").select(F.col("key").alias("doc_id"), (F.col("before") + F.col("first_id")).alias("start"), "n_tokens", "ids_crc32")
