"""Corpus operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingsmith.llm import (decontamination, html_text, language_model, line_dedup, mixing, near_dedup, passage_dedup,
                             personal_data, quality_rules, toxicity)
from ratingsmith.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, n, words=400):
    return " ".join(f"w{int(x)}é" if x % 7 == 0 else f"w{int(x)}" for x in rng.integers(0, words, n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared lines and passages, and empty, blank, null and long ones."""
    rng = np.random.default_rng(4)
    base = prose(rng, 120)
    shared = "A line that Many documents share."
    passage = prose(rng, 40)
    made = {1: base, 2: base, 3: base.replace("w", "W", 1) + " more", 4: prose(rng, 120), 5: None, 6: "", 7: " \n\t ", 8: "one two",
            9: "One\x0btwo", 10: shared + "\n" + prose(rng, 30), 11: prose(rng, 30) + "\n  " + shared.lower() + "\t\n" + shared,
            12: "aaaa " * 60, 13: prose(rng, 50) + passage + prose(rng, 50), 14: passage + " tail", 15: prose(rng, 6000, 9000),
            16: "Öl ÖL öl " * 20, 17: shared, 18: "x" * 250}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 4}", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality_rules.assess(docs).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert not got[i].kept or not got[i].base_failed
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {1, 4}.issubset(r.doc_id for r in kept.collect())


def test_long_texts_in_capitals_or_other_languages_stay(spark):
    rng = np.random.default_rng(3)

    def mixed(words):
        return " ".join(rng.choice(words.split(), 260))

    rows = [(1, mixed("THE HOUSE AND GARDEN OF MY OLD UNCLE STOOD NEAR A RIVER WITH MANY TALL TREES")),
            (2, mixed("старый дом моего дяди стоял у реки и вокруг него росли высокие деревья а на берегу лежала лодка")),
            (3, mixed("كان بيت عمي القديم يقع قرب النهر وحوله أشجار عالية وعلى الضفة قارب صغير")),
            # Made up for the test: words without any function word.
            (4, mixed("zorv plimt quax brend skolt vumf trask glonp hirv dwelk chont frizz marv poldt"))]
    found = quality_rules.assess(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in found} == {1: True, 2: True, 3: True, 4: False}


def test_lines_stay_in_the_first_document_only(docs, texts):
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    def key(line):
        return lower(line.strip(" \t\n\r\x0b\x0c"))
    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for i, text in texts.items():
        want = None if text is None else "\n".join(x for x in text.split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == i)
        assert got[i] == want


def test_a_line_in_very_many_documents(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('A line that all share\nown ', id, ' text of it') AS text")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.where("text LIKE 'A line%'").collect() == [(0, "A line that all share\nown 0 text of it")]
    assert got.where("text = concat('own ', doc_id, ' text of it')").count() == 4999


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_copies_linked_only_through_an_original_with_a_middle_id(spark):
    rng = np.random.default_rng(5)
    original = [f"w{k}" for k in rng.integers(0, 10**6, 400)]
    rows = []
    for i in range(300):
        words = list(original)
        # 10 apart edits change 30 of 398 shingles: 0.86 to the original, about 0.75 between copies.
        for at in rng.choice(np.arange(5, 395, 5), 10, replace=False) if i != 150 else ():
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in found.collect()} == {0}


def test_much_alike_documents_are_compared_with_one():
    n = 500
    run = pa.RecordBatch.from_pydict({"doc_id": np.arange(n), "band": np.full(n, 7), "near": np.full(n, 5)})
    assert sum(b.num_rows for b in near_dedup._candidates(iter([run]))) == n - 1


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    common, own = rng.integers(0, 2**63, 800, dtype=np.uint64), rng.integers(0, 2**63, (2, 100), dtype=np.uint64)
    values = np.concatenate([common, own[0], common, own[1], common[:1]])
    owner = np.repeat([0, 1, 2], [900, 900, 1])
    table = near_dedup.sketch(values, owner, 3, 2000)
    assert (table != np.iinfo(np.uint64).max).all()
    assert abs((table[0] == table[1]).mean() - 0.8) < 0.05


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_passages_match_byte_by_byte_search(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        want[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()))
    got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in passage_dedup.remove_passages(docs).collect()}
    assert got == want


@pytest.mark.parametrize("broadcast_windows", [decontamination.BROADCAST_WINDOWS, 0])
def test_benchmark_passages(spark, docs, texts, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    words = WORD.findall(texts[4])
    benchmark = spark.createDataFrame([("q1", "? " + re.sub("[a-z]", lambda m: m[0].upper(), " ".join(words[20:35]))), ("q2", None), ("q3", "one, TWO"), ("q4", "!!")],
                                      "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_hits(docs, benchmark).collect()}
    assert set(found) == {4, 8, 9} and list(found[8]["items"]) == ["q3"]
    assert [tuple(s) for s in found[4].spans] == [(20, 35)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == set(texts) - {4, 8, 9}
    cut = {r.doc_id: r.text for r in decontamination.cut_spans(docs, benchmark).collect()}
    assert WORD.findall(cut[4]) == words[:20] + words[35:] and cut[1] == texts[1] and cut[5] is None


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), f"s{i % 3}") for i in range(600)] + [(600, None, None), (601, "a b", None)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.deal(mixed, shards=5).select("doc.doc_id", "doc.source", "size", "target", "shards").collect()
    taken = Counter()
    for r in got:
        assert len(r.shards) <= 3 and all(0 <= s < 5 for s in r.shards)
        taken[r.source] += r["size"] * len(r.shards)
    assert len(got) == len(rows)
    for r in got:
        assert abs(taken[r.source] - r.target) <= 0.02 * r.target + 2
    assert sorted(got) == sorted(mixing.deal(mixed, shards=5).select("doc.doc_id", "doc.source", "size", "target", "shards").collect())
    assert mixing.mix(mixed).count() == sum(len(r.shards) for r in got)


def test_targets_above_the_cap_are_shared_again():
    assert mixing.share_out([100, 10, 90], [1, 2, 3], 3) == [42.5, 30, 127.5]
    assert mixing.share_out([], [], 3) == []


def test_personal_data(spark):
    # Made-up contact data for this test.
    text = "Wríte a.b+c@mail.example.com, 10.0.0.255 or 300.1.1.1; card 4111 1111-1111 1111 or 4111111111111112; +44 (20) 7946 0958."
    rows = [(1, text), (2, None), (3, ""), (4, "9" * 20000)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["value"], text[s["start"]:s["end"]]) for s in got[1].strict] == [(v, v) for v in (
        "a.b+c@mail.example.com", "10.0.0.255", "4111 1111-1111 1111", "+44 (20) 7946 0958")]
    assert not got[2].spans and not got[3].spans and not got[4].strict


def test_classifier_adds_loosely_written_data(spark):
    # Made-up contact data for this test.
    loose = ["10[.]0[.]0[.]17", "4111  1111  1111  1111", "jane.doe (at) mail.example", "(020) 7946-0958"]
    texts = [f"Contact {value} now" for value in loose] + [
        "Version 10[.]0[.]0[.]999 of it", "Order 4111  1111  1111  1112 is late", "Dated 2024-05-17 or page 12-14"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [s["value"] for s in r.spans] for r in found} == {i: loose[i:i + 1] for i in range(len(texts))}
    assert not any(r.strict for r in found)


def test_a_text_full_of_numbers_takes_seconds(spark):
    text = "nö " + " x ".join(f"{i}.1.1.7" for i in range(50_000))
    started = time.monotonic()
    (row,) = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("strict").collect()
    assert time.monotonic() - started < 60
    assert len(row.strict) == 256 and all(text[s["start"]:s["end"]] == s["value"] for s in row.strict)


def test_language_model_probabilities(docs, texts):
    scored = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    def tokens(text):
        return WORD.findall(lower(text)) + [None]
    counts = Counter(t for i, text in texts.items() if i % 3 for t in tokens(text))
    total = sum(counts.values())
    for i, text in texts.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens(text))
        assert math.isclose(scored[i].base_score, base, rel_tol=1e-9) and scored[i].n_tokens == len(tokens(text))
        assert scored[i].score < 0
    table = language_model.train_log_bilinear(np.arange(50), np.arange(1, 51), steps=20)
    assert np.allclose((10 ** table).sum(axis=1), 1)


def test_toxicity_learns_words_and_context(spark):
    rng = np.random.default_rng(2)
    # Made-up insults among neutral words.
    letters = str.maketrans("0123456789", "abcdefghij")
    rows = [(i, prose(rng, 30).translate(letters) + (". You " + ["blorf", "snarg"][i // 4 % 2] + "!" if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(600)]
    frame = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    grammar = toxicity.fit_grammar(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert {"blorf", "snarg"} <= set(grammar.weights)
    right = [(r.score >= 0.5) == (r.doc_id < 1000 and r.doc_id % 4 == 0) for r in toxicity.score_documents(frame, grammar).collect()]
    assert np.mean(right) > 0.98


def test_main_text():
    page = ("<html><head><title>x</title></head><body><nav><a href=/a>Home</a></nav><div class='cookie-notice'>We use cookies on this site</div>"
            "<article><h1>Tea &amp; milk</h1><p>First <b>part</b><br>goes\n on.<p>Second.<div class=comments><p>Nice article, thanks a lot</div>"
            "</article><aside>More to read</aside><script>if (a<b) {}</script><footer>&copy; us</footer>")
    assert html_text.main_text(page) == "Tea & milk\n\nFirst part goes on.\n\nSecond."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_main_text_of_a_page_whose_head_never_closes():
    page = "<html><head><title>x</title><style>p {}</style><meta name=a><body><article><h1>Tea</h1><p>First part.</article>"
    assert html_text.main_text(page) == "Tea\n\nFirst part."


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><article><h1>Tea</h1><p>First part.</article></div>",
    "<div class='sidebar'><main><h1>Tea</h1><p>First part.</main></div>",
    "<article class='post no-comments'><h1>Tea</h1><p>First part.</article>",
    "<article class='comments'><h1>Tea</h1><p>First part.</article>",
    "<article><div class='article-header'><h1>Tea</h1></div><p>First part.</article>",
    "<article><div class='header'><h1>Tea</h1></div><p>First part.</article>",
])
def test_names_do_not_hide_the_article(page):
    assert html_text.main_text(f"<body>{page}") == "Tea\n\nFirst part."


@pytest.mark.parametrize("name", ["sidebar", "left-sidebar", "site_footer", "post cookie-notice", "ad", "ad-slot-3", "related-posts", "comment-list",
                                  "social-share", "main-nav", "sidebar-wrapper"])
def test_names_of_asides(name):
    page = f"<article><p>First part.</article><div class='{name}'><p>{'More words that are not of the article. ' * 5}</div>"
    assert html_text.main_text(page) == "First part."


def test_comments_that_are_articles():
    page = "<article><p>First part.</article><div id=comments><article><p>Nice one, thanks a lot</article></div>"
    assert html_text.main_text(page) == "First part."


def test_empty_tables(empty, spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for result in (quality_rules.assess(empty), line_dedup.drop_repeated_lines(empty), near_dedup.near_duplicates(empty),
                   passage_dedup.remove_passages(empty), decontamination.find_hits(empty, benchmark), mixing.mix(empty),
                   language_model.score_texts(empty, F.lit(True))):
        assert result.count() == 0


def test_pipeline_keeps_columns(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", "no such passage here")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(result.columns)
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    assert not kept & {2, 3, 5, 6, 7, 8, 9, 12}


@pytest.mark.parametrize("page, text", [
    ("<article><p>First <svg class='i'/> part.</p><p>Second part.</p></article>", "First part.\n\nSecond part."),
    ("<article><p>A <svg><title>x</title><path d='M0'/></svg>b <button>Share</button></p></article>", "A b"),
    ("<form id=page><nav><a href=a>Home</a></nav><article><h1>Title</h1><p>Text one.</p></article></form>", "Title\n\nText one."),
    ("<article><p>One two.</p><button class=x><p>Three four.</p><p>Five.</p></article>", "One two.\n\nThree four.\n\nFive."),
    ("<nav><a href=a>Home</a></nav><div><h1>Old news</h1><p>It rained.</p><p>Then it stopped.</p></div><footer>About us</footer>",
     "Old news\n\nIt rained.\n\nThen it stopped."),
    ("<article><p>See also:</p><ul><li><a href=a>Other story</a></li></ul></article><aside><p>Buy this</p></aside>", "See also:\n\nOther story"),
])
def test_no_part_of_an_article_is_lost(page, text):
    assert html_text.main_text(page) == text
