"""License scans: licence notices and identifier tags in whole texts.

One Aho-Corasick automaton holds every notice phrase and tag and finds all of them in one pass
over a text's words. A tag is followed by a licence expression such as ``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``, which a shunting-yard parser puts in postfix order and evaluates: the
text may be used when the expression holds for the permitted licences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.text import use_short_batches

# Notices that always count, by their words in lower case, and the licence each one names.
BASE_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Further notices and names.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache-2",
    "apache 2 0 license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 3 clause": "bsd",
    "bsd 2 clause": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
PERMITTED = ("mit", "apache-2", "bsd", "isc", "cc0", "cc-by", "zlib", "unlicense", "public-domain")
# Exceptions that let a text be used although its licence alone doesn't.
LINKING_EXCEPTIONS = ("classpath-exception-2.0", "gcc-exception-3.1", "llvm-exception")

# Everything in ASCII but letters and digits parts words; A-Z count as a-z.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TERM = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The label of a licence identifier: ``Apache-2.0`` is ``apache-2``, ``GPL-3.0-only`` is ``gpl``."""
    name = identifier.lower()
    if name.startswith("apache-2"):
        return "apache-2"
    if name.startswith("cc0"):
        return "cc0"
    return re.sub(r"-?v?[0-9].*$", "", name) or name


def postfix(expression: str) -> list[str] | None:
    """The terms of a licence expression in postfix order, operators in lower case; None if it is
    not a complete expression. Terms after a complete expression (a comment's end) are left out."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for term in _TERM.findall(expression):
        word = term.lower()
        if word in _BINDING:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word == "(":
            if not operand_next:
                break
            waiting.append(word)
        elif word == ")":
            if operand_next or "(" not in waiting:
                return None
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif operand_next:
            out.append(term)
            operand_next = False
        else:
            break
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate(terms: list[str]) -> tuple[bool, set[str]]:
    """Whether a postfix expression holds for the permitted licences, and the licences it names."""
    stack: list[tuple[bool, str]] = []
    labels: set[str] = set()
    exceptions = {terms[i - 1] for i, t in enumerate(terms) if t == "with"}
    for term in terms:
        if term not in _BINDING:
            if term not in exceptions:
                labels.add(family(term))
            stack.append((family(term) in PERMITTED, term))
            continue
        right, left = stack.pop(), stack.pop()
        if term == "with":
            stack.append((left[0] or right[1].lower() in LINKING_EXCEPTIONS, left[1]))
        else:
            stack.append((left[0] and right[0] if term == "and" else left[0] or right[0], ""))
    return stack[-1][0], labels


def automaton() -> ahocorasick.Automaton:
    """Every phrase between spaces, with its label and whether it always counts."""
    found = ahocorasick.Automaton()
    for phrases, base in ((NOTICES, False), ({TAG: ""}, False), (BASE_NOTICES, True)):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (len(phrase) + 2, label, base))
    found.make_automaton()
    return found


def scan_text(text: str, phrases: ahocorasick.Automaton) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score, permitted) of a text.

    ``score`` is 1 for a valid tag, else grows with the number of notices. ``permitted`` tells
    whether every valid tag permits use; it is null without one.
    """
    words = text.encode("utf-8").translate(_WORD_BYTES).split()
    # As Latin-1, each byte of a letter beyond ASCII is a character; the phrases are plain ASCII.
    line = f" {b' '.join(words).decode('latin-1')} "
    places: list[int] = []
    base, labels = set(), set()
    notices = at = place = 0
    tagged = False
    for end, (length, label, always) in phrases.iter(line):
        if always:
            start = end - length + 1
            # Words before the phrase; a longer phrase can begin before the last one did.
            place += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(place)
            base.add(label)
        tagged |= not label
        notices += bool(label)
        labels.add(label)
    permitted = None
    if tagged:
        for expression in _TAGGED.findall(text):
            if terms := postfix(expression):
                holds, named = evaluate(terms)
                labels |= named
                permitted = holds if permitted is None else permitted and holds
    score = 1.0 if permitted is not None else 1.0 - 0.5**notices
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels - {""})), score, permitted,
    )


FINDINGS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permitted boolean"


def scan_licences(docs: DataFrame, text: str = "text", found: str = "licence") -> DataFrame:
    """``docs`` with the struct ``found`` of ``scan_text``'s results; a null text counts as empty.

    Texts are scanned where they lie, without a shuffle. A column already named ``found`` is replaced.
    """
    names = [field.split()[0] for field in FINDINGS.split(", ")]

    @F.pandas_udf(FINDINGS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = automaton()
        for batch in batches:
            rows = pd.DataFrame([scan_text(t or "", phrases) for t in batch], columns=names, index=batch.index, dtype=object)
            yield rows.astype({"n_words": "int64", "n_base": "int64", "first_word": "Int64", "last_word": "Int64", "score": "float64", "permitted": "boolean"})

    use_short_batches(docs.sparkSession)
    return docs.withColumn(found, scan(F.col(text)))


def licence_report(docs: DataFrame) -> DataFrame:
    """Per document: its licence notices, where they stand, and the licences they name."""
    return scan_licences(docs.select("doc_id", "text")).select("doc_id", "licence.*")
