"""Jobs without a SQL statement, checked against brute-force Python over the same rows."""

from __future__ import annotations

import collections
import math

import pandas as pd
from pyspark.sql import functions as F

from shelfsync import clients, schemas
from shelfsync.jobs import analytics, catalog, learned, marking, quality
from shelfsync.plans import marking as mk
from shelfsync.plans import quality as quality_plan
from shelfsync.sources import questions
from shelfsync.sources.tables import Lake


def test_null_profile_matches_pandas(spark, odd):
    lake = Lake(spark, odd)
    got = {(r.table_name, r.column_name): r for r in quality_plan.catalog_null_profile(lake).collect()}
    for table in quality_plan.PROFILED_TABLES:
        pdf = lake.table(table).toPandas()
        for field in schemas.TABLES[table].fields:
            values = [None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v for v in pdf[field.name].tolist()]
            row = got[(table, field.name)]
            present = [v for v in values if v is not None]
            assert row.rows == len(values)
            assert row.nulls == len(values) - len(present)
            assert row.distinct_values == len(set(present))
            if isinstance(field.dataType, schemas.StringType):
                assert row.blanks == sum(1 for v in present if v.strip() == "" or all(c.isspace() for c in v))
            else:
                assert row.blanks is None
            if isinstance(field.dataType, schemas.LongType):
                assert row.zeros == sum(1 for v in present if v == 0)


def test_snapshot_catalog_keeps_every_row(spark, odd):
    got = {r.table_name: r for r in catalog.snapshot_catalog(spark, odd).collect()}
    lake = Lake(spark, odd)
    for table in schemas.CATALOG_TABLES:
        df = lake.table(table)
        assert got[table].row_count == df.count()
        assert got[table].distinct_rows == df.distinct().count()
        first = schemas.TABLES[table].fields[0].name
        assert got[table].null_first == df.where(F.col(first).isNull()).count()


def test_publisher_groups_match_union_find(spark, odd):
    publishers = Lake(spark, odd).publishers.toPandas()
    parent = {p: p for p in publishers.publisher_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for p, domain, legal in zip(publishers.publisher_id, publishers.domain, publishers.legal_name):
        if isinstance(domain, str) and domain != "":
            by_key[("host", domain.replace("www.", ""))].append(p)
        if isinstance(legal, str) and legal != "":
            by_key[("legal", legal)].append(p)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.publisher_id: (r.group_id, r.group_size) for r in quality.publisher_domain_groups(spark, odd).collect()}
    assert got == expected
    assert any(size > 1 for _, size in expected.values())


def test_retry_rounds_match_simulation(spark, sf001):
    service = clients.DryRunMarking(by_round=True)
    attempts = mk.expand_confidence_grid(mk.parse_mark_requests(Lake(spark, sf001).api_requests)).collect()
    expected = {}
    for a in attempts:
        for round_no in range(1, 4):
            status = service.status(a.book_id, a.confidence, round_no)
            if status == 200:
                break
        expected[(a.request_id, a.attempt_no)] = (round_no, status == 200, status)
    got = {(r.request_id, r.attempt_no): (r.rounds, r.ok, r.status_code) for r in marking.retry_failed_marking(spark, sf001).collect()}
    assert got == expected


def test_backfill_reruns_until_stable(spark, sf001):
    rounds = marking_rows = [tuple(r) for r in __import__("shelfsync.jobs.backfill", fromlist=["x"]).backfill_until_stable(spark, sf001).orderBy("round").collect()]
    assert rounds[-1][3] == 0
    assert all(r[1] > 0 for r in rounds)
    assert len(rounds) <= 10
    assert marking_rows[0][3] > 0


def test_approximations_within_bounds(spark, sf01):
    docs = questions.documents(Lake(spark, sf01).questions).cache()
    exact = docs.where(F.col("book_id").isNotNull()).select("book_id").distinct().count()
    estimate = analytics.approx_distinct_indexed_books(spark, sf01).first()
    assert abs(estimate.estimate - exact) <= 0.02 * exact
    assert estimate.documents == docs.count()
    n = docs.count()
    counts = {r.book_id: r["count"] for r in docs.where(F.col("book_id").isNotNull()).groupBy("book_id").count().collect()}
    heavy = {r.book_id: r.documents for r in analytics.approx_heavy_books(spark, sf01).collect()}
    for book, c in counts.items():
        if c >= 0.02 * n:
            assert book in heavy
        if c < 0.02 * n / 4:
            assert book not in heavy
    for book, d in heavy.items():
        assert abs(d - counts[book]) <= 0.005 * n
    lengths = collections.defaultdict(list)
    for r in docs.where(F.col("question_text").isNotNull()).select("course_id", F.length("question_text").alias("n")).collect():
        lengths[r.course_id].append(r.n)
    for r in analytics.approx_text_length_quantiles(spark, sf01).collect():
        values = sorted(lengths[r.course_id])
        assert r.texts == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v) / len(values)
            at_most = sum(1 for x in values if x <= v) / len(values)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_sample_per_course(spark, sf01):
    docs = questions.documents(Lake(spark, sf01).questions)
    sizes = {r.course_id: r["count"] for r in docs.groupBy("course_id").count().collect()}
    first = analytics.sample_questions_per_course(spark, sf01, seed=1).collect()
    second = analytics.sample_questions_per_course(spark, sf01, seed=2).collect()
    counts = collections.Counter(r.course_id for r in first)
    assert counts == {c: min(50, s) for c, s in sizes.items()}
    assert len({r.doc_id for r in first}) == len(first)
    assert {r.doc_id for r in first} != {r.doc_id for r in second}


def test_learned_model_quality(spark, sf01):
    held = learned.train_outcome_model(spark, sf01).toPandas()
    docs = questions.documents(Lake(spark, sf01).questions)
    training = docs.where(
        F.col("outcome_id").isNotNull() & (F.col("outcome_id") != 0) & ~F.substring("doc_id", -1, 1).isin(*"ABCDEFGH")
    ).groupBy("course_id", "outcome_id").count().toPandas()
    frequent = {(c, l) for c, l, n in zip(training.course_id, training.outcome_id, training["count"]) if n >= 5}
    seen = collections.defaultdict(set)
    for c, l in zip(training.course_id, training.outcome_id):
        seen[c].add(l)
    scored = [(l, p) for c, l, p in zip(held.course_id, held.label, held.predicted) if (c, l) in frequent]
    assert scored and sum(l == p for l, p in scored) / len(scored) >= 0.8
    for c, p in zip(held.course_id, held.predicted):
        if c in seen:
            assert p in seen[c]


def test_scoped_summaries_match_scoped_runs(spark, sf001):
    """Per-scope counts equal the counts of runs limited to that scope."""
    from shelfsync.jobs import backfill as backfill_jobs

    by_scope = {(r.ders_id, r.kitap_id): (r.processed_count, r.updated_count) for r in backfill_jobs.backfill_summary_by_scope(spark, sf001).collect()}
    scopes = sorted((k for k in by_scope if k[0] and k[1]), key=lambda k: -by_scope[k][0])[:2]
    for ders_id, kitap_id in scopes:
        row = backfill_jobs.backfill_summary(spark, sf001, ders_id, kitap_id).first()
        assert (row.processed_count, row.updated_count) == by_scope[(ders_id, kitap_id)]
        assert (row.ders_id, row.kitap_id) == (ders_id, kitap_id)
