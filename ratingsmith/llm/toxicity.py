"""Toxicity by a weighted finite-state pattern grammar.

A lexical transducer turns words into symbols: insults with learned weights,
threats, targets, negations and verbs of reported speech.  A clause transducer
composed with it walks each clause and says on which path an insult or threat
was reached: bare, aimed at somebody, negated or reported.  A document's score
comes from the weights that its clauses gathered on each path, so the same
word counts differently in "you idiot", "not an idiot" and "she called him an
idiot".

Insult weights come from word counts over labelled documents, by whole word
and by word stem; what each path is worth is fitted on labelled documents
that the counts did not use.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.tables import read_corpus_table
from ratingsmith.session import checkpoint_root

# Function words of the grammar in English, German, French and Spanish.
TARGETS = frozenset("you your yourself he she they him her them du dich dir ihr euch tu toi vous il elle usted ustedes él ella".split())
NEGATIONS = frozenset("not never no isn't aren't nicht kein keine nie pas jamais aucun nunca jamás".split())
REPORTS = frozenset("said says called calls wrote quoted sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió".split())
THREATS = frozenset("kill hurt destroy beat burn stab töten verletzen zerstören schlagen tuer blesser détruire frapper matar herir destruir golpear".split())

PATHS = ("bare", "aimed", "negated", "reported", "threat")
# Arcs of the clause transducer: state and symbol give the next state.
ARCS = {
    ("start", "target"): "aimed", ("start", "negation"): "negated", ("start", "report"): "reported",
    ("aimed", "negation"): "negated", ("aimed", "report"): "reported",
    ("negated", "report"): "reported", ("reported", "negation"): "reported",
}
OUTPUT = {"start": "bare", "aimed": "aimed", "negated": "negated", "reported": "reported"}

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]+")
STEM = 5
# Documents that the fit may use at most, drawn by a hash of their id, and words that the grammar may learn.
MAX_LABELLED = 60_000
MAX_LEXICON = 20_000
PARTS = 5


@dataclass(frozen=True)
class Grammar:
    """Learned insult weights by word and by ``stem*``, and the worth of each path."""

    weights: dict[str, float]
    worth: np.ndarray

    def symbol(self, word: str) -> tuple[str, float]:
        """The lexical transducer: a word's symbol and weight."""
        if word in TARGETS:
            return "target", 0.0
        if word in NEGATIONS:
            return "negation", 0.0
        if word in REPORTS:
            return "report", 0.0
        if word in THREATS:
            return "threat", 1.0
        return "insult", max(self.weights.get(word, 0.0), self.weights.get(word[:STEM] + "*", 0.0))

    def clause(self, words: list[str], symbols: dict[str, tuple[str, float]]) -> Iterator[tuple[str, float]]:
        """Walk one clause; yields the path and weight of every insult or threat reached."""
        state, threat = "start", 0.0
        for word in words:
            kind, weight = symbols[word]
            if kind == "threat":
                threat = weight
            elif kind == "insult":
                if weight:
                    yield OUTPUT[state], weight
            else:
                if kind == "target" and threat and state != "negated":
                    yield "threat", threat
                    threat = 0.0
                state = ARCS.get((state, kind), state)

    def gathered(self, text: str | None) -> np.ndarray:
        """Weight gathered on each path over all clauses, on a logarithmic scale."""
        total = dict.fromkeys(PATHS, 0.0)
        lowered = (text or "").lower()
        symbols = {w: self.symbol(w) for w in set(WORD.findall(lowered))}
        marked = {w for w, (kind, weight) in symbols.items() if weight}
        if marked:
            for part in CLAUSE_END.split(lowered):
                words = WORD.findall(part)
                if not marked.isdisjoint(words):
                    for path, weight in self.clause(words, symbols):
                        total[path] += weight
        return np.log1p([total[p] for p in PATHS])

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher where toxic is likelier; a null or empty text has the score of one without matches."""
        z = float(self.worth[0] + self.gathered(text) @ self.worth[1:])
        return 1 / (1 + math.exp(-min(max(z, -30.0), 30.0)))


def part_of(doc_id: Column) -> Column:
    """A stable part from 0 to ``PARTS`` - 1 for holding documents out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % PARTS


def learn_weights(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of the words and stems that only chance in one of all words could give as many toxic documents.

    Copies of a document are one piece of evidence: of the documents that
    share their smallest hashed three-word sequence, one counts.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0))
    split = labelled.where(F.col("text").isNotNull()).select("toxic", words.alias("words"))
    sequence = F.array_min(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    single = split.select("toxic", F.array_distinct("words").alias("words"), sequence.alias("sequence")).dropDuplicates(["sequence", "toxic"])
    stems = F.array_distinct(F.transform(F.filter("words", lambda w: F.char_length(w) > STEM),
                                         lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*"))))
    counts = (single.select("toxic", F.explode(F.concat("words", stems)).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))).checkpoint()
    totals = single.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).first()
    rate = ((totals["bad"] or 0) + 1) / (totals["all"] + 2)
    good = F.col("all") - F.col("bad")
    share = F.col("bad") / F.col("all")
    # Log-likelihood of the observed share against the overall rate of toxic documents.
    evidence = F.col("bad") * F.log(share / rate) + F.when(good > 0, good * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    odds = F.log((F.col("bad") + 0.5) / (good + 0.5)) - math.log(rate / (1 - rate))
    clear = counts.where((F.col("bad") >= 2) & (share > rate)).select("word", odds.alias("odds"), evidence.alias("evidence"))
    best = clear.where(F.col("evidence") > math.log(max(counts.count(), 2))).orderBy(F.desc("evidence"), "word").limit(MAX_LEXICON)
    return {r["word"]: r["odds"] for r in best.collect() if r["odds"] > 1}


def fit_worth(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps: an intercept, and what a unit on each path is worth."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-6] + [ridge] * features.shape[1])
    worth = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ worth, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (toxic - p) - penalty @ worth)
        worth = worth + np.clip(step, -2, 2)
    return worth


def fit_grammar(docs: DataFrame, labels: DataFrame, held_out: int = 0) -> Grammar:
    """Learn from labelled documents outside part ``held_out``.

    Uses at most about ``MAX_LABELLED`` documents, drawn by a hash of their
    id.  Labels that are null are left out; without any labelled document
    every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    usable = labels.where(F.col("toxic").isNotNull() & (part_of(F.col("doc_id")) != held_out)).select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, MAX_LABELLED / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Drawn labels are bounded by ``MAX_LABELLED``, so the texts stay where they are.
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select(
        part_of(F.col("doc_id")).alias("part"), "text", "toxic").checkpoint()
    tuning = (held_out + 1) % PARTS
    grammar = Grammar(learn_weights(labelled.where(F.col("part") != tuning)), np.zeros(len(PATHS) + 1))
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "paths": [shared.value.gathered(t).tolist() for t in batch["text"]]})

    rows = labelled.where(F.col("part") == tuning).select("text", "toxic").mapInPandas(gather, "toxic int, paths array<double>").collect()
    if not rows:
        return grammar
    return Grammar(grammar.weights, fit_worth(np.array([r["paths"] for r in rows]), np.array([r["toxic"] for r in rows], float)))


def score_documents(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id`` and ``score`` of every row; only the text decides the score."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [shared.value.score(t) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every stored document, learned from labelled documents outside the held-out fifth."""
    docs = read_corpus_table(spark, data_dir, "documents")
    grammar = fit_grammar(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_documents(docs, grammar).select(
        "doc_id", (part_of(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
