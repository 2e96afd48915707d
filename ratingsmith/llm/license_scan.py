"""Licence notices in documents, by a positional index of rare licence words.

The index holds, for each notice, its rarest words: those with the highest
inverse document frequency among all notices, with their places.  A document's
words are looked up among the rarest words of the notices' key phrases.  Each
find says where the notice would start, and the notice's other rare words must
stand at their own places from there.  What remains is verified: the key phrase
must stand there word for word, which is why no notice can be missed.

All of it is one projection of built-in expressions, so documents are neither
shuffled nor compared with notices of which they hold no rare word.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.decontamination import normalised_words
from ratingsmith.llm.expressions import let
from ratingsmith.llm.tables import read_corpus_table

RARE_WORDS = 4
MIN_SHARE = 0.5
# Words of notices that any text is full of.
COMMON = frozenset("a all and any by for in into is of or the this to under with without".split())


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its normalised words, and the phrase in it that must be there."""

    label: str
    text: str
    key: str
    short: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_place(self) -> int:
        """The place of the key phrase's first word in the notice."""
        before, _, _ = f" {self.text} ".partition(f" {self.key} ")
        return len(before.split())


def phrase(label: str, text: str) -> Notice:
    """A notice that is nothing but its key phrase; its places are counted."""
    return Notice(label, text, text, short=True)


NOTICES = (
    phrase("cc-by", "cc by"),
    phrase("gpl", "general public license"),
    phrase("reserved", "all rights reserved"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Notice("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify and or distribute"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("public-domain", "this is free and unencumbered software released into the public domain", "released into the public domain"),
)


def rare_words(notices: tuple[Notice, ...], count: int = RARE_WORDS) -> list[list[tuple[str, int]]]:
    """For each notice its ``count`` words of the highest inverse document frequency, with their places.

    The rarest word of the key phrase comes first; longer words win ties.
    """
    holding = Counter(w for n in notices for w in set(n.words))

    def rarity(word: str) -> tuple[bool, float, int]:
        return word not in COMMON, math.log(len(notices) / holding[word]), len(word)

    ranked = []
    for notice in notices:
        lead = max(notice.key.split(), key=rarity)
        others = sorted(set(notice.words) - {lead}, key=rarity, reverse=True)
        ranked.append([(w, notice.words.index(w)) for w in [lead, *others][:count]])
    return ranked


def _literal(rows: list[tuple], names: tuple[str, ...]) -> Column:
    return F.array(*[F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(n) for v, n in zip(row, names)]) for row in rows])


def _places(words: Column, rare: list[list[tuple[str, int]]]) -> Column:
    """Where which notice may start, as distinct numbers: the start times the number of notices, plus the notice."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, ((word, place), *_) in enumerate(rare):
        postings.setdefault(word, []).append((number, place))
    known = sorted(postings)
    index = F.create_map(*[c for w in known for c in (F.lit(w), _literal(postings[w], ("notice", "place")))])
    found = F.filter(F.transform(words, lambda w, i: F.when(w.isin(known), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    starts = F.flatten(F.transform(found, lambda h: F.transform(
        F.element_at(index, h["word"]), lambda p: (h["at"] - p["place"]).cast("long") * len(rare) + p["notice"])))
    none = F.array().cast("array<bigint>")
    return F.when(F.exists(words, lambda w: w.isin(known)), F.array_distinct(starts)).otherwise(none)


def _matches(words: Column, notices: tuple[Notice, ...]) -> Column:
    """Verified notices: label, whether it is a counted phrase, first word and share of rare words in place."""
    rare = rare_words(notices)
    table = _literal([(n.label, n.short, n.key_place, F.array(*map(F.lit, n.key.split())), _literal(a, ("word", "place")))
                      for n, a in zip(notices, rare)], ("label", "short", "key_place", "key", "rare"))

    def judge(code: Column) -> Column:
        notice, start = F.get(table, F.pmod(code, F.lit(len(notices))).cast("int")), F.floor(code / len(notices)).cast("int")

        def there(place: Column) -> Column:
            return F.when(start + place >= 0, F.get(words, start + place))

        in_place = F.size(F.filter(notice["rare"], lambda r: there(r["place"]) == r["word"])) / F.size(notice["rare"])
        verified = F.forall(F.transform(notice["key"], lambda w, i: F.coalesce(there(notice["key_place"] + i) == w, F.lit(False))), lambda same: same)
        return F.when(verified & (in_place >= MIN_SHARE), F.struct(
            notice["label"].alias("label"), notice["short"].alias("short"), start.alias("start"), in_place.alias("share")))

    return F.filter(F.transform(_places(words, rare), judge), lambda m: m.isNotNull())


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of every row.

    ``notices`` lists each verified place: ``label``, ``short`` (whether the
    notice is a counted phrase), ``start`` (the word it starts at, from 0;
    negative where a notice's opening words are cut off) and ``share``, the
    part of its rare words that stand in place.  Words are runs of letters,
    digits and characters beyond ASCII, with A-Z in lower case.  Null and empty texts have no
    words and no notices; repeated rows each give their row.
    """
    scanned = let(normalised_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _matches(words, notices).alias("notices")))
    return docs.select("doc_id", scanned.alias("scanned")).select("doc_id", "scanned.*")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every stored document, with the places of the counted phrases."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    counted = F.filter("notices", lambda m: m["short"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(counted, lambda m: m["start"].cast("long"))
    return scanned.select(
        "doc_id", "n_words", F.size(counted).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(counted).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda m: m["share"])), F.lit(0.0)).alias("score"))
