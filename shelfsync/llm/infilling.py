"""Fill-in-the-middle examples: a text cut in two places, with its middle moved to the end.

Texts are stored as independent zstandard frames, each with the units up to its end. A unit is a word
with the white space before it; white space at the end of a text is one too. The counts tell which
frame holds a cut, so only that frame is taken apart. The others pass through whole, in the order of
the output, and the output's digest is taken as they pass.

``psm`` gives prefix, suffix, middle and ``spm`` suffix, prefix, middle, each after its mark. A text
that is empty or holds a mark stays ``plain``, and so does a share of the others.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.text import use_short_batches
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_UNITS = 1_000
SEED = 42
# Of a hundred texts so many are cut, and of a hundred cut ones so many get the order spm.
CUT_PERCENT = 50
SPM_PERCENT = 80


def unit_ends(raw: bytes) -> np.ndarray:
    """The bytes up to the end of each unit of a text in UTF-8."""
    if not raw:
        return np.empty(0, np.int64)
    letters = np.frombuffer(raw, np.uint8)
    space = (letters == 0x20) | ((letters >= 0x09) & (letters <= 0x0D))
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(raw))


def frames_of(raw: bytes, frame_units: int = FRAME_UNITS) -> tuple[list[bytes], list[int]]:
    """The frames of a text, and for each the number of units up to its end."""
    ends = unit_ends(raw)
    units = [*range(frame_units, len(ends), frame_units), len(ends)] if len(ends) else []
    pack = zstandard.ZstdCompressor().compress
    cuts = [0, *(int(ends[u - 1]) for u in units)]
    return [pack(raw[a:b]) for a, b in zip(cuts, cuts[1:])], units


def stretch(frames: Sequence[bytes], units: Sequence[int], start: int, end: int) -> Iterator[bytes]:
    """The text from unit ``start`` up to unit ``end``, frame by frame."""
    unpack = zstandard.ZstdDecompressor().decompress
    for i in range(bisect_right(units, start), len(frames)):
        before = int(units[i - 1]) if i else 0
        if before >= end:
            return
        raw = unpack(frames[i])
        if before < start or end < units[i]:
            ends = [0, *unit_ends(raw).tolist()]
            raw = raw[ends[max(start - before, 0)] : ends[min(end, int(units[i])) - before]]
        yield raw


def store_frames(docs: DataFrame, path: str, text: str = "text", frame_units: int = FRAME_UNITS) -> DataFrame:
    """Write the texts as frames below ``path``: each row without its text as the struct ``row``, its
    ``frames``, the ``units`` up to the end of each, and whether the text is ``marked`` with one of the marks.
    A null text counts as empty and has no frames."""

    @F.pandas_udf("frames array<binary>, units array<long>")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([frames_of((t or "").encode("utf-8"), frame_units) for t in batch], columns=["frames", "units"], index=batch.index)

    use_short_batches(docs.sparkSession)
    marked = F.coalesce(F.col(text).contains(PREFIX) | F.col(text).contains(SUFFIX) | F.col(text).contains(MIDDLE), F.lit(False))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    return materialize(docs.select(rest.alias("row"), pack(F.col(text)).alias("stored"), marked.alias("marked")).select("row", "stored.*", "marked"), path)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(stored: DataFrame, key: str = "doc_id", seed: int = SEED, cut_percent: int = CUT_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """An example from each stored text: its ``row``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), ``output`` and ``output_sha256``.

    The cuts and the form follow from ``seed`` and the column ``key``, so a run can be repeated; rows of one
    key are cut at the same draws, and a null key counts as an empty one.
    """

    @F.pandas_udf("prefix_chars long, middle_chars long, output string, output_sha256 string")
    def compose(frames: pd.Series, units: pd.Series, form: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        rows = []
        for own, ends, shape, a, b in zip(frames, units, form, first, second):
            end = int(ends[-1]) if len(ends) else 0
            parts = {PREFIX: (0, a), SUFFIX: (b, end), MIDDLE: (a, b)}
            order = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}.get(shape)
            digest, pieces, chars = hashlib.sha256(), [], {}
            for mark in order or [""]:
                text = [mark.encode(), *stretch(own, ends, *parts.get(mark, (0, end)))]
                for piece in text:
                    digest.update(piece)
                pieces.append(b"".join(text).decode("utf-8"))
                chars[mark] = len(pieces[-1]) - len(mark)
            rows.append((chars.get(PREFIX), chars.get(MIDDLE), "".join(pieces), digest.hexdigest()))
        return pd.DataFrame(rows, columns=["prefix_chars", "middle_chars", "output", "output_sha256"], index=frames.index).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    use_short_batches(stored.sparkSession)
    one, other, cut, order = _draws(F.col(f"row.{key}"), seed)
    n = F.coalesce(F.get("units", F.size("units") - 1), F.lit(0))
    a, b = one % (n + 1), other % (n + 1)
    plain = (n == 0) | F.col("marked") | (cut % 100 >= cut_percent)
    form = F.when(plain, "plain").when(order % 100 < spm_percent, "spm").otherwise("psm")
    drawn = stored.select("row", "frames", "units", n.alias("n"), form.alias("form"), F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))
    return drawn.select("row", "n", "form", compose("frames", "units", "form", "first", "second").alias("made")).select("row", "n", "form", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. No cut part holds a mark, so the marks part it again."""

    def between(mark: str, next_mark: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(mark), F.lit(2)), F.lit(next_mark), F.lit(1))

    psm = F.concat(between(PREFIX, SUFFIX), F.split_part(output, F.lit(MIDDLE), F.lit(2)), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), F.split_part(output, F.lit(MIDDLE), F.lit(2)), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infilling_report(docs: DataFrame) -> DataFrame:
    """Per document: how its text was cut, and digests of the output and of the text rebuilt from it."""
    stored = store_frames(docs.select("doc_id", "text"), work_path(docs.sparkSession, "infilling", new_run_id()))
    return fill_in_middle(stored).select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    )
