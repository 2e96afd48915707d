"""Rule-based document quality: a threshold table compiled into one projection.

Each rule names a measure of the text and the range it must lie in.  All
measures are built-in expressions, so the whole filter is one map-only
projection over the documents: no shuffle, no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.expressions import let, split_words
from ratingsmith.llm.tables import read_corpus_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ["the", "and", "of", "to", "in", "that", "is", "for", "with", "was",
              "der", "die", "und", "das", "den", "ist", "von", "nicht", "mit", "sich",
              "le", "la", "les", "de", "des", "et", "en", "un", "une", "que",
              "el", "los", "las", "y", "del", "se", "por", "con", "una", "no"]
# Runs of characters other than letters, and of the letters of these four languages.
KNOWN_LETTERS = r"[\P{L}a-zA-ZäöüßÄÖÜẞàâæçéèêëîïôœùûÿÀÂÆÇÉÈÊËÎÏÔŒÙÛŸáíóúñÁÍÓÚÑªº]++"

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``low <= measure <= high`` must hold for documents of at least ``min_words`` words.

    Documents with a larger share of letters foreign to the stop words' languages than ``max_foreign`` are exempt.
    """

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0
    max_foreign: float = 1.0


# The two base rules reject on their own; the others add the ratios that tell
# symbol soup, tables and repeated boilerplate from prose.
BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_windows", "repeat_ratio", high=0.20),
)
RATIO_RULES = (
    Rule("symbols", "symbol_ratio", high=0.10),
    Rule("word_length", "mean_word_length", low=2.0, high=15.0),
    Rule("duplicate_lines", "dup_line_ratio", high=0.40),
    Rule("stop_words", "stop_word_ratio", low=0.005, min_words=200, max_foreign=0.02),
)


def _with_windows(docs: DataFrame) -> DataFrame:
    """Add ``hashes``, one for every ``WINDOW``-word sequence of ``words``; shorter texts have none."""
    words = F.col("words")
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    return docs.withColumn("hashes", F.slice(hashed, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))))


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a ``WINDOW``-word sequence found at least twice in the text.

    Most texts repeat nothing, which their distinct hashes show.  For the
    others, sorted (hash, position) pairs put equal windows side by side, so
    the cost stays near-linear in the text's length.
    """
    def starts(pairs: Column) -> Column:
        def beside(i: Column) -> Column:
            return F.get(pairs, i)["h"]
        return F.filter(pairs, lambda p, i: p["h"].eqNullSafe(beside(i - 1)) | p["h"].eqNullSafe(beside(i + 1)))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, x: F.struct((acc["n"] + F.least(F.lit(WINDOW), x - acc["last"])).alias("n"), x.alias("last")),
            lambda acc: acc["n"])

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeated = let(pairs, lambda p: let(F.sort_array(F.transform(starts(p), lambda x: x["at"])), covered))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(repeated)


def measure(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The counts of every text that the rules are built from; zero throughout for a null text.

    Words and window hashes are columns of their own, so each is made once per row.
    """
    body, words = F.col("body"), F.col("words")
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    split = texts.select(F.col(id_col), "body", split_words(body).alias("words"),
                         F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return _with_windows(split).select(
        F.col(id_col),
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.char_length(F.regexp_replace(body, KNOWN_LETTERS, "")).cast("long").alias("n_foreign"))


def _ratio(top: str, bottom: str) -> Column:
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


MEASURES = {
    "n_words": lambda: F.col("n_words"),
    "repeat_ratio": lambda: _ratio("n_repeat_words", "n_words"),
    "symbol_ratio": lambda: _ratio("n_symbols", "n_words"),
    "mean_word_length": lambda: _ratio("word_chars", "n_words"),
    "dup_line_ratio": lambda: _ratio("n_dup_lines", "n_lines"),
    "stop_word_ratio": lambda: _ratio("n_stop_words", "n_words"),
}


def _breaks(rule: Rule) -> Column:
    value = MEASURES[rule.measure]()
    outside = (value < F.lit(rule.low)) | (value > F.lit(rule.high))
    broken = outside & (F.col("n_words") >= rule.min_words)
    return broken & (_ratio("n_foreign", "word_chars") <= rule.max_foreign) if rule.max_foreign < 1 else broken


def any_broken(rules: tuple[Rule, ...]) -> Column:
    """Whether any rule of the table is broken, given the columns of ``measure``."""
    broken = F.lit(False)
    for rule in rules:
        broken = broken | _breaks(rule)
    return broken


def assess(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           base_rules: tuple[Rule, ...] = BASE_RULES, ratio_rules: tuple[Rule, ...] = RATIO_RULES) -> DataFrame:
    """Measures and verdict of every document.

    One row per input row, repeated rows included.  A null, empty or blank
    text has no words and is rejected as too short.
    """
    judged = measure(docs, id_col, text_col).withColumn("base_failed", any_broken(base_rules))
    return judged.withColumn("kept", ~F.col("base_failed") & ~any_broken(ratio_rules))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that break no rule, with all their own columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(whole.alias("doc"), F.col(text_col).alias("text"))
    judged = assess(packed, id_col="doc")
    # As a filter, the verdict would be pushed below the columns it is built from and make them again for every word.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("doc"))).alias("doc")).select("doc.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the keep decision for every stored document."""
    return assess(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words")
