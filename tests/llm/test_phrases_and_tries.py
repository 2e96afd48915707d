"""Phrase mining, the licence scan and the prefix trie against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ratingsmith.llm import license_scan, phrase_mining, prefix_trie, repeat_filter


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ------------------------------------------------------------------ phrases


def strongest(rows, min_count, top):
    """Every phrase counted and scored in plain Python."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, of in counts.items():
        several = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + size] for p, a in several.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if a >= of[p[i:i + size]]}
        scored = []
        for p, a in several.items():
            if p not in inner:
                score, cut = min((1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top", [7, 10_000])
def test_collocations_equal_a_full_count(spark, top):
    draw = random.Random(5)
    # Made up for the test: few words, so that phrases repeat, with odd spacing and every kind of break.
    vocabulary = ["new", "York", "öl", "ÖL", "of", "the", "a b", "x" * 300]
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r\n", " ; "]) for _ in range(60)) for _ in range(60)]
    rows = [(draw.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", texts[0])] * 5 + [
        ("en", None), (None, ""), ("fr", " \t\n"), ("en", "new york " * 3000)]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, text string, a long, phrase string").repartition(5)
    got = sorted(tuple(r) for r in phrase_mining.collocations(docs, min_count=6, top=top).collect())
    assert got == strongest(rows, 6, top)
    assert not phrase_mining.collocations(docs.where("false")).collect()


def test_rare_pairs_of_frequent_words_are_not_sent(spark):
    draw = random.Random(8)
    # Made up for the test: every word is frequent, and so is one pair of them alone.
    texts = [" ".join(["good", "morning"] + [f"w{draw.randrange(300)}" for _ in range(100)]) for _ in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    words = repeat_filter.repeated_only(docs, lambda data, offsets: phrase_mining.Words(data, offsets).phrases(1)[1], times=10)
    pairs = repeat_filter.repeated_only(docs, lambda data, offsets: phrase_mining._pairs(data, offsets, words), times=10)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 100, "text": texts})
    sent = [row for part in phrase_mining._count(iter([batch]), 2, pairs, 2) for row in part.to_pylist()]
    assert {"lang": "en", "phrase": "good morning", "a": 100} in sent
    assert len(sent) < 20


# ------------------------------------------------------------------ licences

COUNTED = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_licence_places_equal_a_plain_search(spark):
    draw = random.Random(6)
    parts = ["cc", "by", "CC BY", "general", "public", "license", "General Public License", "All rights reserved", "rights", "é", "-", "\n", "4.0"]
    texts = [draw.choice([" ", "-", ".\n"]).join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(200)]
    texts += [None, "", " ", "cc by " * 20_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i % 150, t, 1, None) for i, t in enumerate(texts)], "doc_id long, text string, n_words long, notices string")
    got = license_scan.scan_licenses(docs).collect()
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(at, label) for phrase, label in COUNTED.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        want.append((i % 150, len(words), sorted(places)))
    assert sorted((r.doc_id, r.n_words, sorted((m.start, m.label) for m in r.notices if m.short)) for r in got) == sorted(want)
    assert not license_scan.scan_licenses(docs.where("false")).collect()


def test_licence_notices_need_their_key_phrase(spark):
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy", "the MIT license", "Wir kommen mit license",
             "Permission is granted to any person obtaining a copy", "Licensed under CC BY-NC 4.0.", "gnu lesser general public license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {m.label for m in r.notices} for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: {"mit"}, 1: {"mit"}, 2: {"mit"}, 3: set(), 4: {"cc-by", "cc-by-nc"}, 5: {"gpl", "lgpl"}}


# ------------------------------------------------------------------ conversations


def tree(conversations):
    """The trie from every prefix written out."""
    members, below, sums, rows = defaultdict(list), defaultdict(set), {}, []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                below[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(sums[k][0] for k in below[node]) or 1, saved + sum(sums[k][1] for k in below[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                     *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_trie_equals_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN", 16)
    draw = random.Random(3)
    # Made-up turns from a small stock, so that openings are shared; some conversations are long, empty or copies.
    made = {c: [(draw.choice(["user", ""]), draw.choice("ab") * draw.randint(0, 2)) for _ in range(draw.choice([0, 1, 2, 3, 37, 40]))]
            for c in range(-5, 120)}
    made |= {c: made[7] for c in range(120, 400)}
    turns = prefix_trie.number_turns(spark.createDataFrame(
        [(c, p, r or None, t or None, 0) for c, ts in made.items() for p, (r, t) in enumerate(ts)],
        "conv_id long, turn long, role string, text string, node long"))
    ids = spark.createDataFrame([(c,) for c in [*made, *made]], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()), key=repr) == tree(made)
    assert not prefix_trie.prefix_trie(turns.where("false"), ids.where("false")).collect()
    (only,) = prefix_trie.prefix_trie(turns.where("false"), ids).collect()
    assert (only.conv_id, only.depth, only.n_convs, only.n_leaves) == (-5, 0, len(made), 1)


def test_turns_are_numbered_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN", 4)
    rows = [(1, t, "user", str(t)) for t in (9, 2, 5, 2, 30, -1)] + [(1, 31, "user", "")] + [(1, None, None, "x"), (1, None, None, None), (2, 3, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(prefix_trie.number_turns(turns).collect())
    assert [r.position for r in got] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 1]
    assert [r.chars for r in got] == [0, 1, 2, 1, 1, 1, 1, 2, 0, 1]
    assert got[3].key == got[4].key and len({r.key for r in got}) == 9
