"""Byte-pair encoding and decoding of whole texts.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases text, drops white space
and closes every word with a suffix. Because white space never reaches a token, a text is encoded
as the concatenation of its space-separated pieces, and each distinct piece is encoded once per
worker.

A word is encoded over a contiguous rank array: its parts and the merge rank of every adjacent
pair lie side by side. The smallest rank is searched by scanning, the boundary between its two
parts is deleted, and only the ranks left and right of the new part are looked up again. The
words of a batch are the rows of one matrix, so each scan is one vector operation. In very long
words, such as a sequence of letters without a space, a heap finds the smallest rank instead.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfsync.llm.text import use_short_batches

VOCABULARY = "word_bpe_49k.json"
# Pieces remembered per Python worker; beyond it only those of the texts at hand are kept.
REMEMBERED_PIECES = 150_000
# Words of up to so many parts share one matrix of equal width; longer ones get wider matrices.
SHORT_WORD = 24
# Words of more parts are merged with a heap, whose time grows with their length and not with its square.
LONG_WORD = 384
_NO_RANK = np.int32(2**31 - 1)

# Words, and the line feeds that stand between the pieces of a joined text.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")
# Control characters that str.split() takes for white space and Unicode does not.
_FALSE_SPACES = "\x1c\x1d\x1e\x1f"
_MARK = b"\xff" * 4


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = itertools.count(0x100)
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def pieces_of(text: str) -> list[str]:
    """The pieces of ``text`` between white space."""
    if any(c in text for c in _FALSE_SPACES):
        return [p for p in _WHITE_SPACE.split(text) if p]
    return text.split()


def _has_new_letters(piece: str) -> bool:
    """Whether Python's Unicode tables lack a character of the piece, so that it may be a letter all the same."""
    return not piece.isascii() and any(c > "\u02ff" and unicodedata.category(c) == "Cn" for c in piece)


class WordBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self._inner = np.array([vocab[c] for c in letters], np.int32)
        self._last = np.array([vocab[c + suffix] for c in letters], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int32)
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._pair_rank, self._made = pairs[order], order.astype(np.int32), made
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}
        library = Tokenizer.from_file(path)
        self._pair_ranks: dict[int, int] = {}
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        self._bytes = {letter: byte for byte, letter in enumerate(letters)}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts; ``_NO_RANK`` where they don't merge."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where((self._pairs[at] == wanted) & (left >= 0) & (right >= 0), self._pair_rank[at], _NO_RANK)

    def _merge(self, parts: np.ndarray) -> np.ndarray:
        """Merge the parts of each row, which -1 fills up at the right, as far as they go."""
        done = np.full_like(parts, -1)
        rows = np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(len(parts), -1)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            if (ended := best == _NO_RANK).any():
                done[rows[ended], : parts.shape[1]] = parts[ended]
                rows, parts, ranks, at, best = (x[~ended] for x in (rows, parts, ranks, at, best))
                if not len(rows):
                    break
            row, width = np.arange(len(rows)), parts.shape[1]
            # Delete the boundary: everything right of it moves one place to the left.
            moved = np.arange(width - 1)
            parts = np.concatenate([parts[row[:, None], moved + (moved > at[:, None])], np.full((len(rows), 1), -1, np.int32)], axis=1)
            ranks = np.concatenate([ranks[row[:, None], moved[:-1] + (moved[:-1] > at[:, None])], np.full((len(rows), 1), _NO_RANK)], axis=1)
            parts[row, at] = self._made[best]
            ranks[row, at] = np.where(at + 1 < width, self._ranks(parts[row, at], parts[row, np.minimum(at + 1, width - 1)]), _NO_RANK)[: len(row)] if width > 1 else _NO_RANK
            before = at > 0
            ranks[row[before], at[before] - 1] = self._ranks(parts[row[before], at[before] - 1], parts[row[before], at[before]])
        return done

    def _merge_long(self, raw: bytes) -> bytes:
        """The ids of one word of any length."""
        parts = self._inner[np.frombuffer(raw, np.uint8)]
        parts[-1] = self._last[raw[-1]]
        ranks = self._ranks(parts[:-1], parts[1:])
        heap = [(rank, at) for at, rank in enumerate(ranks.tolist()) if rank != _NO_RANK]
        heapq.heapify(heap)
        part, size = parts.tolist(), len(parts)
        left, right = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks_of, made = self._rank_of_pair(), self._made
        while heap:
            rank, at = heapq.heappop(heap)
            after = right[at]
            # A pair that has changed since it was found has another rank by now, or none.
            if part[at] < 0 or after >= size or ranks_of.get((part[at] << 32) | part[after]) != rank:
                continue
            part[at], part[after], right[at] = int(made[rank]), -1, right[after]
            if right[at] < size:
                left[right[at]] = at
            for a, b in ((left[at], at), (at, right[at])):
                if a >= 0 and b < size and (found := ranks_of.get((part[a] << 32) | part[b])) is not None:
                    heapq.heappush(heap, (found, a))
        return np.array([p for p in part if p >= 0], "<u4").tobytes()

    def _rank_of_pair(self) -> dict[int, int]:
        """The merge rank of each pair of parts, made when the first long word needs it."""
        if not self._pair_ranks:
            self._pair_ranks.update(zip(self._pairs.tolist(), self._pair_rank.tolist()))
        return self._pair_ranks

    def encode_words(self, words: Sequence[str]) -> dict[str, bytes]:
        """The ids of each word, which is lower-cased and holds no white space, as bytes."""
        raw = [w.encode("utf-8") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        coded: dict[str, bytes] = {}
        coded.update({words[i]: self._merge_long(raw[i]) for i in np.flatnonzero(lengths > LONG_WORD).tolist()})
        width = 4
        todo = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
        while len(todo):
            own = todo[lengths[todo] <= width]
            todo = todo[lengths[todo] > width]
            # A matrix holds about a million parts, however long its words are.
            for some in np.array_split(own, max(1, len(own) * width // 1_000_000)) if len(own) else []:
                n = lengths[some]
                ends = np.cumsum(n)
                flat = np.frombuffer(b"".join([raw[i] for i in some.tolist()]), np.uint8)
                row = np.repeat(np.arange(len(some)), n)
                parts = np.full((len(some), width), -1, np.int32)
                parts[row, np.arange(len(flat)) - (ends - n)[row]] = self._inner[flat]
                parts[np.arange(len(some)), n - 1] = self._last[flat[ends - 1]]
                merged = self._merge(parts)
                kept = merged >= 0
                ids = merged[kept].astype("<u4").tobytes()
                cuts = [0, *(4 * np.cumsum(kept.sum(axis=1))).tolist()]
                coded.update(zip([words[i] for i in some.tolist()], [ids[a:b] for a, b in itertools.pairwise(cuts)]))
            width = width + 4 if width < SHORT_WORD else width * 2
        return coded

    def _words(self, pieces: list[str]) -> list[str]:
        """The words of all pieces in order, with a line feed after each piece but the last."""
        # A capital sigma always becomes a plain small one, at the end of a word too.
        text = unicodedata.normalize("NFC", "\n".join(pieces)).replace("Σ", "σ").lower()
        return _WORDS.findall(text)

    def _words_of_new_letters(self, piece: str) -> list[str]:
        """The words of a piece with characters that Python's tables don't know yet, split by the library."""
        split = self._splitter.pre_tokenize_str(self._normalizer.normalize_str(piece))
        return [bytes([self._bytes[letter] for letter in word]).decode("utf-8") for word, _ in split]

    def _apart(self, piece: str, coded: dict[str, bytes]) -> bytes:
        """The ids of a piece that holds special tokens or new characters."""
        found = b""
        for part in self._specials.split(piece) if self._specials else [piece]:
            if part in self.special:
                found += self.special[part].to_bytes(4, "little")
            elif part:
                words = self._words_of_new_letters(part) if _has_new_letters(part) else self._words([part])
                coded.update(self.encode_words([w for w in words if w not in coded]))
                found += b"".join([coded[w] for w in words])
        return found

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that aren't remembered yet."""
        new = list(pieces.difference(self._known))
        if len(self._known) + len(new) > REMEMBERED_PIECES:
            # The common words are among the pieces at hand.
            self._known = {p: self._known[p] for p in pieces.intersection(self._known)}
        if not new:
            return
        words = self._words(new)
        coded = self.encode_words(list(set(words) - {"\n"}))
        # No id has this mark's bytes, so it parts the pieces' ids again.
        coded["\n"] = _MARK
        self._known.update(zip(new, b"".join([coded[w] for w in words]).split(_MARK)))
        self._known.update({p: self._apart(p, coded) for p in new if self._specials and self._specials.search(p) or _has_new_letters(p)})

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [pieces_of(t) for t in texts]
        self.learn(set().union(*split))
        known = self._known
        return [b"".join([known[p] for p in pieces]) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with a space between them; the vocabulary has no other decoder."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


_loaded: dict[str, WordBpe] = {}


def load(path: str) -> WordBpe:
    """The encoder of a vocabulary file, read once per process."""
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def in_bounded_lots(texts: pd.Series, chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of a batch that hold about ``chars`` characters each, one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of the whole text, an ``array<int>``.

    A null text counts as empty and gives an empty array. Every other column is kept; a column
    already named ``ids`` is replaced. Rows are encoded where they lie, without a shuffle.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(vocabulary)
        for batch in batches:
            filled = batch.fillna("")
            yield pd.Series(
                [np.frombuffer(x, "<u4").astype(np.int32) for lot in in_bounded_lots(filled) for x in bpe.encode(filled.iloc[lot].tolist())],
                index=batch.index, dtype=object,
            )

    use_short_batches(docs.sparkSession)
    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The decoded text of an ``array<int>`` column of token ids; null ids give null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(vocabulary)
        for batch in batches:
            yield pd.Series([None if x is None else bpe.decode(np.asarray(x, "<u4").tobytes()) for x in batch], index=batch.index, dtype=object)

    return decode(ids)


def token_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """An encoding report: per document its number of tokens and the digests of its ids and of
    the text decoded from them.

    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` over the decoded text in UTF-8. Null texts count as empty; null and
    repeated keys stay as they are. The ids themselves never leave the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load(vocabulary)
        for batch in batches:
            filled = batch.fillna("")
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode("utf-8")).hexdigest())
                for lot in in_bounded_lots(filled)
                for ids in bpe.encode(filled.iloc[lot].tolist())
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=batch.index)

    use_short_batches(docs.sparkSession)
    return docs.select(F.col(key), digest(F.col(text)).alias("_digest")).select(key, "_digest.*")
