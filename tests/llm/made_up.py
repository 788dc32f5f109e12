"""Documents made up for the tests: nulls, empty and long texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField(c, t()) for c, t in (("doc_id", LongType), ("text", StringType), ("lang", StringType), ("source", StringType), ("n_chars", LongType))])
SYLLABLES = "an be co du er fi go hu ir ja ka lo mi no or pa qu ru sa té üb vo wa ye zé".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 15]).capitalize() + "." for i in range(0, n, 15))


TEXTS = [
    None, "", " \t\n", "One", "Two words", "It's <|endoftext|> ΣΑΣ, İx 12½ 日本 🙂 don't", "a" * 3000, prose(1, 200), prose(1, 200), prose(2, 5000),
    prose(3, 80) + "\nReleased under the MIT License.", "CC-BY-NC! cc by nc", prose(4, 30) + " " + prose(4, 30), "x y z " * 40, prose(5, 60) + " changed", prose(5, 60) + " Changed",
]


def rows_of(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected(docs, rule) -> list:
    return sorted(((r["doc_id"], *rule(r["text"])) for r in docs.collect()), key=repr)
