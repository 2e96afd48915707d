"""Benchmark decontamination: find documents that contain passages of a test set.

Benchmark items are cut into windows of consecutive normalised words, which
form a broadcast hash set.  Document words are scanned window by window
against it, every hash hit is verified on the words themselves, and the hit
spans or the whole documents are removed.  Everything is built-in
expressions, and no document text is shuffled to find the hits.  A test set
beyond ``BROADCAST_WINDOWS`` is matched by a shuffle of window hashes instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.expressions import ascii_lower, split_words
from ratingsmith.llm.tables import read_corpus_table
from ratingsmith.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from ratingsmith.session import checkpointed

# Everything but letters, digits and characters beyond ASCII, once A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same in texts whose A-Z are as they were.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
# Hits are looked up by their first words and verified on all of them.
KEY_WORDS = 4
# Up to so many benchmark windows are sent to every executor.
BROADCAST_WINDOWS = DEFAULT_BROADCAST_ROWS


def normalised_words(text: Column) -> Column:
    """Words with A-Z in lower case."""
    return split_words(ascii_lower(text), SEPARATORS)


def _key(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(length)])


def _phrase(words: Column, at: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, at + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct ``window``-word sequences of every item, with a hash of their first ``KEY_WORDS`` words.

    An item of fewer words is one shorter window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normalised_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = items.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("at"))
    key = F.lit(None).cast("long")
    for n in range(1, KEY_WORDS + 1):
        key = F.when(F.col("length") >= n, _key(F.col("words"), F.col("at"), n)).otherwise(key)
    return starts.select("item_id", "length", F.least("length", F.lit(KEY_WORDS)).alias("key_words"), key.alias("key"),
                         _phrase(F.col("words"), F.col("at"), F.col("length")).alias("phrase")).distinct()


def _scan(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows that occur in ``words``, looked up in a broadcast set by their first words, then compared in full."""
    key_words = sorted(r["key_words"] for r in windows.select("key_words").distinct().collect()) or [KEY_WORDS]
    at = F.col("at")
    starts = words.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
    if len(key_words) == 1:
        keyed = starts.select("doc_id", "words", "at", _key(F.col("words"), at, key_words[0]).alias("key"),
                              F.lit(key_words[0]).alias("key_words"))
    else:
        keys = F.array(*[F.struct(F.lit(n).alias("n"), _key(F.col("words"), at, n).alias("key")) for n in key_words])
        keyed = starts.select("doc_id", "words", "at", F.explode(keys).alias("k")).select(
            "doc_id", "words", "at", "k.key", F.col("k.n").alias("key_words"))
    same = _phrase(F.col("words"), at, F.col("length")) == F.col("phrase")
    return keyed.join(F.broadcast(windows), ["key", "key_words"]).where(same).select("doc_id", "at", "length", "item_id")


def _shuffled(words: DataFrame, windows: DataFrame) -> DataFrame:
    """The same for a set too large to broadcast: hashes of whole windows meet, and only the hits go back to the words."""
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    hashes = F.array(*[F.struct(F.lit(n).alias("length"), F.xxhash64(_phrase(F.col("words"), F.col("at"), F.lit(n))).alias("hash"))
                       for n in lengths])
    places = words.select("doc_id", "words", F.posexplode("words").alias("at", "word")).select("doc_id", "at", F.inline(hashes))
    found = places.join(windows.select("length", "item_id", "phrase", F.xxhash64("phrase").alias("hash")), ["length", "hash"])
    same = _phrase(F.col("words"), F.col("at"), F.col("length")) == F.col("phrase")
    return words.join(broadcast_if_small(found), "doc_id").where(same).select("doc_id", "at", "length", "item_id")


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document with a benchmark passage: merged word spans and the items found.

    Columns ``doc_id``, ``spans`` (start and end word, end exclusive) and
    ``items`` (sorted).  Rows with a null id or text have no hits; rows that
    share an id count as one document.
    """
    windows = checkpointed(benchmark_windows(benchmark, window))
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    words = texts.select("doc_id", normalised_words(F.col("text")).alias("words"))
    hits = (_scan if windows.count() <= BROADCAST_WINDOWS else _shuffled)(words, windows)
    grouped = hits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct(F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("end")))).alias("found"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    return grouped.select("doc_id", _merge_spans(F.col("found")).alias("spans"), "items")


def _merge_spans(found: Column) -> Column:
    """Join overlapping and touching spans of a sorted array."""
    def grow(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.slice(found, 2, F.size(found)), F.slice(found, 1, 1), grow)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark passage, with all their own columns."""
    found = find_hits(docs.select("doc_id", "text"), benchmark, window).select(F.col("doc_id").alias("_hit_id"))
    return docs.join(found, docs["doc_id"] == found["_hit_id"], "left_anti")


def cut_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with the words of benchmark passages cut out of their text.

    What stood between the cut words stays; documents without a passage are unchanged.
    """
    found = find_hits(docs.select("doc_id", "text"), benchmark, window).select(F.col("doc_id").alias("_hit_id"), "spans")
    joined = docs.join(found.withColumnRenamed("spans", "_spans"), docs["doc_id"] == F.col("_hit_id"), "left")
    kept = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w, i: F.when(
        F.exists("_spans", lambda s: (s["start"] <= i) & (i < s["end"])), "").otherwise(w))
    between = F.split("text", WORD, -1)
    rebuilt = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("gap"), kept.alias("word")),
                                                 lambda p: F.array(p["gap"], F.coalesce(p["word"], F.lit(""))))), "")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rebuilt)
    return joined.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every stored document repeat benchmark passages, and of which items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = find_hits(docs.select("doc_id", "text"), read_corpus_table(spark, data_dir, "benchmark"))
    counts = docs.select("doc_id", F.size(split_words(F.col("text"), NOT_WORD)).cast("long").alias("n_words"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"))
