"""The Jaccard join against comparing every two sets. All texts are made up for the tests."""

from __future__ import annotations

import random

import plain_rules as plain
from made_up import SCHEMA, expected, prose, rows_of

from shelfsync.llm import jaccard


def test_groups_of_odd_rows(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    sets = [plain.shingles(r["text"]) for r in rows]
    group = plain.similar_groups(sets)
    first: dict[int, int] = {}
    for r, g in zip(rows, group):
        if r["doc_id"] is not None:
            first[g] = min(r["doc_id"], first.get(g, r["doc_id"]))
    wanted = {(r["doc_id"], r["text"]): (len(s), first.get(g) if s else r["doc_id"]) for r, s, g in zip(rows, sets, group)}
    report = rows_of(jaccard.jaccard_report(docs))
    assert report == sorted(((r["doc_id"], *wanted[r["doc_id"], r["text"]]) for r in rows), key=repr)
    assert jaccard.jaccard_report(empty).count() == 0


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(w if rng.random() > share else f"{w}{rng.randint(0, 99)}" for w in text.split())


def test_chains_crowds_and_shared_passages(spark):
    """Copies around one page, a chain of edits whose ends differ, and texts that share a passage but aren't similar."""
    rng = random.Random(4)
    page, passage = prose(1, 300), prose(2, 120)
    texts = [page, *(edited(rng, page, rng.choice([0.005, 0.015, 0.03])) for _ in range(60))]
    chain = [prose(3, 200)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 0.012))
    texts += chain + [f"{prose(100 + i, 60)} {passage}" for i in range(40)] + [prose(200 + i, rng.randint(1, 8)) for i in range(40)]
    rng.shuffle(texts)
    found = jaccard.jaccard_report(spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA))
    sets = [plain.shingles(t) for t in texts]
    assert rows_of(found) == sorted(((i, len(s), g) for i, (s, g) in enumerate(zip(sets, plain.similar_groups(sets)))), key=repr)


def test_other_sizes_and_thresholds(docs):
    found = jaccard.near_duplicates(docs.where("doc_id is not null"), ["doc_id"], shingle=2, percent=50)
    rows = docs.where("doc_id is not null").collect()
    sets = [plain.shingles(r["text"], 2) for r in rows]
    first = [rows[g]["doc_id"] for g in plain.similar_groups(sets, 50)]
    assert rows_of(found.select("key.doc_id", "n", "component.doc_id")) == sorted(((r["doc_id"], len(s), f) for r, s, f in zip(rows, sets, first)), key=repr)
