"""Secret scans: a random forest tells leaked credentials from strings that only look like them.

Candidates are long strings with a digit, and whatever follows an assignment sign or a word such as
"password", however short it is. The forest judges each by its length, the changes between
kinds of characters, how much of it dictionary words cover, the words beside it and the words of
its document's path. It is trained on labelled findings, which also give the dictionary. Training
takes a bounded sample of them; every candidate of every whole text is judged.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.text import use_short_batches

# Labelled findings that a forest is trained on, at most, and words in its dictionary.
TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 5_000
TREES, DEPTH = 40, 8
# A finding counts as a secret from this probability on.
THRESHOLD = 0.5
# Numbers that the words before, after and on the path are spread over.
_BUCKETS = 24
_NEIGHBOURS = 2
_CREDENTIAL = r"(?<![^\W_])(?:password|passwd|passphrase|passcode|pass|pwd|secret|token|key|credentials?|bearer|basic|pin)(?!\w|[.\-]\w)"
_SIGN = r"(?:=>|:=|={1,3}|:(?!//))"
# A value in quotes may hold spaces; without them it ends before the next part of a query string.
_CANDIDATE = re.compile(
    rf"""(?:{_SIGN}[ \t]*+["'`]?(?:{_CREDENTIAL}[ \t]++)?|(?:{_CREDENTIAL}["'`]?(?:[ \t]++(?:is|was)\b)?[ \t]*+(?:{_SIGN}[ \t]*+)?)+["'`]?)"""
    r"""(?:(?<=["'`])(?P<quoted>[^"'`\n]{3,200})(?=["'`])|(?P<plain>(?:[^\s"'`&]|&(?![\w.\-]{1,40}=)){3,}))"""
    r"""|(?<![A-Za-z0-9+/_.\-])(?=[A-Za-z+/_.\-]*[0-9])(?P<long>[A-Za-z0-9+/_.\-]{12,}={0,2})""",
    re.IGNORECASE,
)
_ASSIGNED = re.compile(r"""[:=]>?[ \t]*["'`]?$""")
_NAMED = re.compile(rf"{_CREDENTIAL}\W{{0,4}}(?:(?:is|was)\W{{1,2}})?$", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]{2,}")
_LONG_WORD = re.compile(r"[^\W\d_]{4,}")


def _kind(c: str) -> str:
    return "d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s"


def find_candidates(text: str) -> Iterator[tuple[int, str]]:
    """The place and string of every candidate. The punctuation after a value isn't part of it."""
    for m in _CANDIDATE.finditer(text):
        value = m["plain"].rstrip(",;.)]}>") if m["plain"] else m[m.lastgroup]
        if value:
            yield m.start(m.lastgroup), value


def _bucketed(words: list[str]) -> list[float]:
    out = [0.0] * _BUCKETS
    for word in words:
        out[zlib.crc32(word.lower().encode("utf-8")) % _BUCKETS] = 1.0
    return out


def features(candidate: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """The numbers that the forest sees of one candidate."""
    size = len(candidate)
    kinds = [_kind(c) for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    counts = Counter(candidate)
    entropy = -sum(n / size * math.log2(n / size) for n in counts.values())
    covered = sum(len(w) for w in _LONG_WORD.findall(candidate) if w.lower() in dictionary)
    numbers = [min(size, 1_000), changes / size, kinds.count("d") / size, kinds.count("u") / size, kinds.count("s") / size, entropy, covered / size, bool(_ASSIGNED.search(before)), bool(_NAMED.search(before))]
    beside = [_WORD.findall(before)[-_NEIGHBOURS:], _WORD.findall(after)[:_NEIGHBOURS], _WORD.findall(path)]
    return [float(x) for x in numbers] + [x for words in beside for x in _bucketed(words)]


def candidates(docs: DataFrame, dictionary: frozenset[str], keep: list[str], text: str = "text", path: str = "source") -> DataFrame:
    """One row for every candidate of every text: the columns ``keep``, ``start`` (characters before
    it), ``candidate`` and its ``features``. Null texts have none; a null path has no words."""
    kept = docs.select(*keep, F.col(text).alias("_text"), F.col(path).alias("_path"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, rows = [], []
            for i, (body, where) in enumerate(zip(batch["_text"], batch["_path"])):
                for a, value in find_candidates(body or ""):
                    b = a + len(value)
                    at.append(i)
                    rows.append((a, value, features(value, body[max(0, a - 60) : a], body[b : b + 60], where or "", dictionary)))
            found = batch[keep].iloc[at].reset_index(drop=True)
            yield pd.concat([found, pd.DataFrame(rows, columns=["start", "candidate", "features"])], axis=1)

    use_short_batches(docs.sparkSession)
    return kept.mapInPandas(find, f"{types}, start long, candidate string, features array<double>")


@dataclass
class SecretFilter:
    """A trained forest and the dictionary that its features need. Without a forest nothing is a secret."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]

    def judge(self, found: DataFrame) -> DataFrame:
        """``found`` with ``probability`` and ``is_secret`` in place of its features."""
        if self.forest is None:
            return found.drop("features").select("*", F.lit(0.0).alias("score"), F.lit(False).alias("is_secret"))
        scored = self.forest.transform(found.withColumn("_features", array_to_vector("features")))
        probability = vector_to_array(F.col("probability"))[1]
        return scored.select(*[c for c in found.columns if c != "features"], probability.alias("score")).select(
            "*", (F.col("score") >= THRESHOLD).alias("is_secret")
        )


def train(findings: DataFrame, seed: int = 7) -> SecretFilter:
    """A filter trained on labelled ``findings``: (text, source, secret, is_secret), the text around a
    finding, its document's path, the string found and its label. Findings of one label only, or none, teach
    nothing: the filter then has no forest."""
    part = min(1.0, TRAINING_ROWS / max(1, findings.count()))
    sample = findings.where(F.rand(seed) < part) if part < 1 else findings
    words = sample.select(F.explode(F.regexp_extract_all(F.lower(F.replace("text", "secret")), F.lit("\\p{L}{4,}"), F.lit(0))).alias("word"))
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    dictionary = frozenset(r["word"] for r in common.collect())
    found = candidates(sample, dictionary, ["secret", "is_secret"]).where("candidate = secret")
    rows = found.select(array_to_vector("features").alias("_features"), F.col("is_secret").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return SecretFilter(None, dictionary)
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(rows)
    return SecretFilter(forest, dictionary)


def secret_report(docs: DataFrame, known: SecretFilter) -> DataFrame:
    """Every candidate in the documents with its verdict: (doc_id, start, length, digest, score,
    is_secret). The string itself is given as a digest only."""
    judged = known.judge(candidates(docs, known.dictionary, ["doc_id"]))
    return judged.select("doc_id", "start", F.length("candidate").cast("long").alias("length"), F.sha2("candidate", 256).alias("digest"), "score", "is_secret")
