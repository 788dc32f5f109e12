"""Each operator against its definition in plain Python, over rows with nulls, empty and long texts,
ties, repeated rows and clashing column names. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time
import zlib

import numpy as np
import plain_rules as plain
import pytest
from made_up import SCHEMA, TEXTS, expected, prose, rows_of
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfsync.llm import bpe, decontamination, html, licences, lines, quality, ranges, secrets, simhash, token_counts, token_store


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.default_vocabulary())


def wide(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_bpe_equals_the_library(docs, empty, tokenizer):
    def rule(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return len(ids), hashlib.sha256(wide(ids)).hexdigest(), hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()

    assert rows_of(bpe.token_digests(docs, bpe.default_vocabulary())) == expected(docs, rule)
    assert bpe.token_digests(empty, bpe.default_vocabulary()).count() == 0
    coded = bpe.encode_documents(docs, bpe.default_vocabulary()).withColumn("again", bpe.decode_ids(F.col("token_ids"), bpe.default_vocabulary()))
    for row in coded.collect():
        assert row["again"] == tokenizer.decode(row["token_ids"], skip_special_tokens=False)


def test_bpe_on_random_and_long_texts(tokenizer):
    """Any code point, special tokens in capitals, and words without an end, as the library encodes them."""
    rng = random.Random(8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(chr(rng.choice(points)) + rng.choice(["", "", " ", "a"]) for _ in range(200)) for _ in range(150)]
    texts += ["".join(chr(c) + " x" for c in points[i : i + 9000]) for i in range(0, 0x30000, 9000)]
    texts += ["<|ENDOFTEXT|> <|endoftext|>x", "acgt" * 2_000, "".join(rng.choices("acgtn", k=3_000)), "é" * 999, "=" * 2_000]
    wanted = [wide(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    own, library = bpe.WordBpe(bpe.default_vocabulary()), token_store.LibraryEncoder(bpe.default_vocabulary())
    assert [i for i, (a, b) in enumerate(zip(own.encode(texts), wanted)) if a != b] == []
    assert [i for i, (a, b) in enumerate(zip(library.encode(texts), wanted)) if np.frombuffer(a, "<u2").astype("<u4").tobytes() != b] == []
    began = time.monotonic()
    own.encode(["".join(rng.choices("acgt", k=1_000_000))])
    assert time.monotonic() - began < 30


def test_token_shards_give_back_every_document(spark, docs, empty, tokenizer, tmp_path):
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    wanted, start = [], 0
    for r in rows:
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        wanted.append((r["doc_id"], start, len(ids), zlib.crc32(wide(ids))))
        start += len(ids)
    assert rows_of(token_store.token_shard_report(docs, bpe.default_vocabulary())) == sorted(wanted, key=repr)
    assert token_store.token_shard_report(empty, bpe.default_vocabulary()).count() == 0
    path = str(tmp_path / "shards")
    token_store.write_token_shards(docs, path, bpe.default_vocabulary(), shard_bytes=3000)
    found = {(r["key"], len(r["ids"]) // 2) for r in token_store.read_documents(spark, path, 2, keys=[9, 4, 999]).collect()}
    assert found == {(k, n) for k, _, n, _ in wanted if k in (9, 4)}


def test_lookups_open_only_the_shards_of_their_keys(spark, tokenizer, tmp_path):
    texts = [prose(i, 80) for i in range(60)]
    rows = [(i, texts[i], "en", "s", 0) for i in [*range(0, 60, 2), 20]] + [(None, "no key", "en", "s", 0)]
    path, opened = str(tmp_path / "shards"), tmp_path / "opened"
    opened.mkdir()
    token_store.write_token_shards(spark.createDataFrame(rows, SCHEMA), path, bpe.default_vocabulary(), shard_bytes=2_000)

    def noting(name):
        (opened / name.rsplit("/", 1)[1]).touch()
        return ranges.open_file(name)

    def found(keys):
        return sorted((r["key"], np.frombuffer(r["ids"], "<u2").tolist()) for r in token_store.find_documents(spark, path, 2, keys, noting).collect())

    def ids(key):
        return [*tokenizer.encode(texts[key], add_special_tokens=False).ids, 1]

    assert found([44]) == [(44, ids(44))]
    assert len(list(opened.iterdir())) == 1 < token_store.read_documents(spark, path, 2).select("shard").distinct().count()
    assert found([20, 2, 21, 999, -1]) == [(2, ids(2)), (20, ids(20)), (20, ids(20))]
    assert found([]) == []


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000)).astype("<i8")
    slots = token_store.PerfectHash.over(keys.view(np.uint64)).slots(keys.view(np.uint64))
    assert sorted(slots.tolist()) == list(range(len(keys)))
    index = token_store.ShardIndex.over([None, None, 5, 5, 7], [1, 2, 3, 4, 5])
    assert index.find(np.array([5, 7, 6, 0])).tolist() == [2, 4, -1, -1]


def test_licence_notices(docs, empty):
    def rule(text):
        places, labels = plain.phrase_places(text, licences.BASE_NOTICES)
        return len(plain.words(text)), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))

    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    assert rows_of(licences.licence_report(docs).select(columns)) == expected(docs, rule)
    assert licences.licence_report(empty).count() == 0


@pytest.mark.parametrize(
    ("expression", "permitted", "labels"),
    [
        ("MIT", True, {"mit"}),
        ("MIT OR GPL-3.0-only", True, {"mit", "gpl"}),
        ("MIT AND GPL-3.0-only", False, {"mit", "gpl"}),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND Apache-2.0", True, {"gpl", "apache-2"}),
        ("GPL-2.0-only OR MIT AND GPL-3.0-only", False, {"gpl", "mit"}),
        ("(GPL-2.0-only OR MIT) AND Apache-2.0 */", True, {"gpl", "mit", "apache-2"}),
    ],
)
def test_licence_expressions(expression, permitted, labels):
    assert licences.evaluate(licences.postfix(expression)) == (permitted, labels)
    assert licences.scan_text(f"// SPDX-License-Identifier: {expression}\n", licences.automaton())[-1] is permitted


def test_broken_licence_expressions():
    assert [licences.postfix(e) for e in ("", "AND MIT", "MIT OR", "(MIT", "MIT)", "()")] == [None] * 6


def test_benchmark_passages(spark, docs, empty):
    whole = TEXTS[7].replace("\n", " ").split()
    items = [(1, " ".join(whole[20:45])), (1, " ".join(whole[20:45])), (2, "Two WORDS"), (3, prose(99, 40)), (4, None), (5, ""), (10, " ".join(whole[30:42]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(decontamination.contamination_report(docs, benchmark)) == expected(docs, lambda t: plain.contamination(t, items))
    assert decontamination.contamination_report(empty, benchmark).count() == 0
    assert decontamination.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert rows_of(kept.select("doc_id")) == rows_of(docs.select("doc_id").where("doc_id is null or doc_id not in (4, 7, 8)"))


def test_benchmark_too_large_to_send(spark, docs, monkeypatch):
    whole = TEXTS[7].replace("\n", " ").split()
    items = [(i, prose(i, 40)) for i in range(1, 9)]
    items += [(20, "Two WORDS"), (21, " ".join(whole[:12])), (22, " ".join(whole[-10:])), (23, " ".join(whole[:3])), (24, None), (25, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "MOST_SENT", 0)
    docs = docs.repartition(5)  # rows that a shuffle deals out, in any order
    assert rows_of(decontamination.contamination_report(docs, benchmark)) == expected(docs, lambda t: plain.contamination(t, items))


def test_quality_statistics_and_outliers(spark, docs, empty):
    report = quality.quality_report(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows_of(report.select(columns)) == expected(docs, plain.statistics)
    assert quality.quality_report(empty).count() == 0
    good = [(i, prose(i, 120), "en", "s1", 0) for i in range(40)]
    junk = [(100 + i, " ".join(w + "###" for w in prose(i, 60).split()), "en", "s1", 0) for i in range(8)]
    kept = quality.keep_good(spark.createDataFrame(good + junk, SCHEMA))
    assert kept.columns == SCHEMA.names
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))


def plain_verdicts(texts: list[str]) -> list[float]:
    """Squared distances from a plain MCD estimate of one group."""
    own = [plain.spaced_words(t) for t in texts]
    n = np.array([len(w) for w in own])
    x = np.array([[sum(map(len, w)) / len(w), (sum(not c.isalpha() for c in "".join(w)) / len(w)) ** 0.5] for w in own])
    different = np.unique(np.column_stack([n, x]), axis=0)

    def median(values):
        return np.sort(values, axis=0)[(len(values) - 1) // 2]

    centre = median(different[:, 1:])
    scaled = [(v - centre) * np.sqrt(m * 1000 / (m + 1000))[:, None] for m, v in ((different[:, 0], different[:, 1:]), (n, x))]
    points, every = scaled

    def far(z):
        return np.einsum("ij,ij->i", (z - mean) @ np.linalg.inv(spread), z - mean)

    mean, spread = np.zeros(2), np.diag(3.26 * median(np.abs(points)) ** 2 + 1e-6)
    for _ in range(4):
        core = points[far(points) <= median(far(points))]
        mean, spread = core.mean(axis=0), 3.26 * np.cov(core.T, bias=True) + 1e-6 * np.eye(2)
    return far(every).tolist()


def test_verdicts_follow_the_estimate(spark, monkeypatch):
    """Distances as a plain estimate gives them; without its rounds, verdicts differ. Most pages are copies."""
    good = [prose(i, 60 + 7 * i) for i in range(60)] + [prose(3, 81)] * 200
    odd = [" ".join(w + "##"[: i % 3] for i, w in enumerate(prose(100 + k, 90 + 30 * k).split())) for k in range(9)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(good + odd)], SCHEMA)
    found = sorted(quality.quality_report(docs).select("doc_id", "squared_distance", "kept").collect())
    np.testing.assert_allclose([r["squared_distance"] for r in found], plain_verdicts(good + odd), rtol=1e-6, atol=1e-9)
    assert [r["doc_id"] for r in found if not r["kept"]] == list(range(260, 269))
    monkeypatch.setattr(quality, "ROUNDS", 0)
    assert sorted(quality.quality_report(docs).select("doc_id", "squared_distance").collect()) != [r[:2] for r in found]


def test_site_boilerplate(spark, empty):
    menu = "Home | About us"
    rows = [(i, f"{menu}\n{prose(i, 60)}", "en", "a" if i < 30 else None, 0) for i in range(60)]
    rows += [(100, menu, "en", "a", 0), (101, None, "en", "a", 0), (102, f"{menu}\n{prose(7, 40)}", "en", "single", 0)]
    clean = {r["doc_id"]: r for r in lines.without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(clean[i]["text"] == prose(i, 60) and clean[i]["n_chars"] == len(prose(i, 60)) for i in range(60))
    # A page of nothing else is left empty; a missing text and a site with one page stay as they are.
    assert (clean[100]["text"], clean[101]["text"], clean[102]["text"]) == ("", None, rows[-1][1])
    assert lines.without_boilerplate(empty).count() == 0


def test_boilerplate_of_a_small_site(spark):
    rows = [(i, f"Home\n{prose(i, 60)}", "en", "a", 0) for i in range(2)]
    clean = {r["doc_id"]: r["text"] for r in lines.without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean == {i: prose(i, 60) for i in range(2)}


def test_copies_are_no_boilerplate(spark):
    menu, copied = "Home | About us | Contact | All our pages", prose(500, 900)
    rows = [(i, f"{menu}\n{prose(i, 60)}", "en", "a", 0) for i in range(20)]
    rows += [(100 + i, f"{menu}\n{copied}" + " Changed." * (i % 2), "en", "a", 0) for i in range(12)]
    rows += [(200, f"{menu}\nShort.", "en", "a", 0)]
    clean = {r["doc_id"]: r["text"] for r in lines.without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean == {i: text.removeprefix(f"{menu}\n") for i, text, *_ in rows}


def test_near_duplicate_groups(docs, empty):
    marks = {r["text"]: plain.fingerprint(r["text"]) for r in docs.collect()}
    group = plain.groups(list(marks.values()))
    first: dict[int, int] = {}
    for r in docs.where("doc_id is not null").collect():
        first[group[marks[r["text"]]]] = min(r["doc_id"], first.get(group[marks[r["text"]]], r["doc_id"]))
    found = rows_of(simhash.near_duplicate_report(docs))
    assert found == expected(docs, lambda t: (f"{marks[t]:016x}", first.get(group[marks[t]])))
    assert simhash.near_duplicate_report(empty).count() == 0
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


@pytest.mark.parametrize("crowd", [1, 64])
def test_close_fingerprints_stay_connected(spark, tmp_path, monkeypatch, crowd):
    rng = random.Random(3)
    marks = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        changed = rng.choice(marks)
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            changed ^= 1 << bit
        marks.append(changed)
    marks = sorted(set(marks))
    monkeypatch.setattr(simhash, "CROWD", crowd)
    signed = {m - (1 << 64) if m >> 63 else m: m for m in marks}
    links = simhash.close_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), str(tmp_path)).collect()
    assert all((signed[r["a"]] ^ signed[r["b"]]).bit_count() <= 2 for r in links)
    leader = {m: m for m in marks}

    def top(m):
        while leader[m] != m:
            m = leader[m]
        return m

    for r in links:
        a, b = sorted((top(signed[r["a"]]), top(signed[r["b"]])))
        leader[b] = a
    assert {m: top(m) for m in marks} == plain.groups(marks)


def test_token_counts_across_blocks_and_files(spark, tmp_path):
    rng = np.random.default_rng(5)
    stream = rng.integers(0, 12, 5_000).astype("<u4")
    stream[1200:2600] = 3  # a document longer than several blocks and a whole file
    cuts = [0, 700, 1500, 1501, 1501, 2400, 5000]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        (tmp_path / f"part-{i:05d}").write_bytes(stream[a:b].tobytes())
    ends = [*(np.flatnonzero(stream == 11) + 1).tolist()]
    starts = [0, *ends]
    wanted = [(i, a, b - a, True) for i, (a, b) in enumerate(zip(starts, ends))]
    if starts[-1] < len(stream):
        wanted.append((len(ends), starts[-1], len(stream) - starts[-1], False))
    assert sorted(tuple(r) for r in token_counts.count_tokens(spark, str(tmp_path), 11, block_ids=128).collect()) == wanted


def test_many_tasks_share_one_token_file(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(np.arange(10_000, dtype="<u4").tobytes())
    cut = ranges.byte_ranges(ranges.part_files(spark, str(tmp_path)), 4_000)
    assert sorted(tuple(r)[1:] for r in cut.collect()) == [(i, 4_000 * i, 4_000) for i in range(10)]
    assert cut.select(F.spark_partition_id()).distinct().count() > 1
    assert ranges.byte_ranges(ranges.part_files(spark, str(tmp_path)).where("false"), 4_000).count() == 0


PAGES = {
    "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n line.<p>Two<br>lines<aside>Ad</aside></article><footer>F</footer>": "A & B One bold line. Two lines",
    '<body><div class="cookie-notice">We use cookies ' + "x " * 60 + "</div><div><p>" + "Long text here. " * 9 + '</p><p>More.</p></div><div id="comments"><p>' + "Nice page. " * 20 + "</p></div>": ("Long text here. " * 9).strip() + " More.",
    "<ul>" + "<li><a href=x>Some long link text to another page</a></li>" * 9 + "</ul><p>" + "Words of the page. " * 8 + "</p>": ("Words of the page. " * 8).strip(),
    "<p>Short</p>": "Short", "": "", "<script>if (a < b) { x = '<p>no</p>' }</script>": "", "plain &lt;text&gt;": "plain <text>", "<article>cut <a hre": "cut",
    # A teaser card beside the text, and a short article beside a longer remark.
    "<article><h3>Next</h3><p>A teaser.</p></article><div>" + "Body of the page. " * 20 + "</div>": "Next A teaser. " + ("Body of the page. " * 20).strip(),
    "<div>" + "Who we are. " * 8 + "</div><article><h1>News</h1><p>" + "It rains. " * 12 + "</p><aside>Ad</aside><p>End.</p></article>": "News " + "It rains. " * 12 + "End.",
    # Short lines after an advert, and a list of links before the last of them.
    "<p>" + "She waited. " * 9 + "</p><aside>Ad</aside><h2>Later</h2><aside>Ad</aside><p>She left.</p>": "She waited. " * 9 + "Later She left.",
    "<p>" + "She waited. " * 9 + "</p>" + "<p><a href=x>Other page</a></p>" * 5 + "<p>She left.</p>": "She waited. " * 9 + "Other page " * 5 + "She left.",
    '<article><p title="the hidden city" data-x="display:none">Kept text</p><p hidden>Not seen</p><p style="color:red; display: none">Nor this</p></article>': "Kept text",
    # Wrappers named after a part of theirs, or like one.
    '<div class="content-sidebar-wrap"><article>Text</article><div class="sidebar">Side</div></div>': "Text",
    '<div class="layout has-sidebar"><p>Text</p></div><div class="site-footer">Foot</div>': "Text",
    '<form><div id="header"><div class="sidebar">Side</div><article>Text</article></div></form>': "Text",
    '<div class="header"><p>' + "Most of the text. " * 9 + '</p></div><div class="comments">' + "I see. " * 99 + "</div>": ("Most of the text. " * 9).strip(),
}


def test_main_text(spark):
    assert {page: html.main_text(page) for page in PAGES} == PAGES
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<main>é&nbsp;x</main>")], "page_id long, url string, html string")
    assert rows_of(html.main_text_report(pages)) == [(1, None, "", 0), (2, "u", "é x", 3)]
