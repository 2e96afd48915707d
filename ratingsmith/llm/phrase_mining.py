"""Collocations: phrases whose words occur together more often than their parts suggest.

Every shard of the corpus gets an FM-index over word ids.  Its rows are the
shard's positions in the order of the words that follow, so all occurrences of
a phrase form one interval.  An interval is extended by a word to the left
through the Burrows-Wheeler transform, or to the right by the word that follows,
and its length is the phrase's count in the shard.  Counts are summed across
shards.

Phrases grow by one word a round.  A phrase can only be frequent if the phrases
without its first and without its last word are, so each round indexes only the
places where both are.  They are looked up in a hashed filter of bounded size,
which may let a rare phrase through to the exact sums but never loses one.

Most pairs of frequent words are rare, and their number grows faster than the
text.  So pairs are first counted by 4-byte hashes, and only those whose hash
comes often enough are sent as text and summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith.llm import buffers, repeat_filter
from ratingsmith.llm.tables import read_corpus_table
from ratingsmith.operators.joins import look_up
from ratingsmith.session import checkpointed

SHARD_BYTES = 1 << 21
UNKNOWN_LANGUAGE = "und"
# Bits for each frequent phrase in the filter; at 16 about one rare phrase in 400 gets through.
FILTER_BITS = 16

# Kinds of bytes: parts of words, spaces between words, and ends of a piece of text.
_LETTER, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b"\t ")] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words:
    """The lower-cased words of a shard, as ranges of a buffer with one space between words of a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        kind = _KIND[data]
        inside = np.concatenate([[False], kind == _LETTER, [False]])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.row = np.searchsorted(offsets, starts, side="right") - 1
        # Both terms only grow, so the sum changes exactly where a text or a piece ends.
        self.piece = np.cumsum(kind == _BREAK)[starts] + self.row
        kept = inside[1:-1] | inside[:-2]
        place = np.concatenate([[0], np.cumsum(kept)])
        self.buffer = np.where(inside[1:-1], _LOWER[data], np.uint8(32))[kept]
        self.starts, self.ends = place[starts], place[ends]
        self.hash = buffers.RollingHash(self.buffer)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every phrase of ``size`` words, and the phrase's hash."""
        first = np.arange(max(len(self.starts) - size + 1, 0))
        first = first[self.piece[first] == self.piece[first + size - 1]]
        return first, self.hash.ranges(self.starts[first], self.ends[first + size - 1])

    def text(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start at the words ``first``."""
        starts, lengths = self.starts[first], self.ends[first + size - 1] - self.starts[first]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        body = self.buffer[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(body)])


class ShardIndex:
    """FM-index of a sequence of word ids, in which 0 separates pieces, for phrases of up to ``depth`` words."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids = ids
        rank, reach = ids.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while reach < depth:
            following = np.zeros(len(ids), np.int64)
            following[:-reach] = rank[reach:]
            key = rank * (rank.max() + 1) + following
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.diff(key[order], prepend=-1) > 0)
            reach *= 2
        self.order = order
        transform = ids[order - 1]
        # Row k starts with the word that precedes row source[k].
        self.source = np.argsort(transform, kind="stable")
        self.first = transform[self.source]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row's interval number for phrases of one word, and whether the row has such a phrase."""
        return np.cumsum(np.diff(self.first, prepend=-1) != 0), self.first != 0

    def _split(self, word: np.ndarray, within: np.ndarray) -> np.ndarray:
        return np.cumsum((np.diff(word, prepend=-1) != 0) | (np.diff(within, prepend=-1) != 0))

    def extend_left(self, interval: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._split(self.first, interval[self.source]), valid[self.source] & (self.first != 0)

    def extend_right(self, interval: np.ndarray, valid: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        following = self.ids[np.minimum(self.order + size, len(self.ids) - 1)]
        return self._split(following, interval), valid & (following != 0)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """One position and the number of occurrences of every phrase of ``size`` words."""
        interval, valid = self.words()
        for length in range(1, size):
            interval, valid = self.extend_left(interval, valid) if length % 2 else self.extend_right(interval, valid, length)
        opening = np.flatnonzero(np.diff(interval, prepend=-1) != 0)
        counts = np.diff(opening, append=len(interval))
        opening, counts = opening[valid[opening]], counts[valid[opening]]
        return self.order[opening], counts


def _promising(words: Words, size: int, frequent: np.ndarray | None, held: int) -> np.ndarray:
    """Whether a phrase of ``size`` words that may be frequent starts at each word.

    The filter ``frequent`` has phrases of ``held`` words: the phrase itself, or those without its first and last word.
    """
    if frequent is None:
        return np.ones(len(words.starts), bool)
    first, hashes = words.phrases(held)
    passed = np.zeros(len(words.starts) + 1, bool)
    passed[first] = repeat_filter.contains(frequent, hashes)
    if held == size:
        return passed[:-1]
    starts = np.flatnonzero(passed[:-1] & passed[1:])
    starts = starts[starts + size <= len(words.starts)]
    starts = starts[words.piece[starts] == words.piece[starts + size - 1]]
    promising = np.zeros(len(words.starts), bool)
    promising[starts] = True
    return promising


def _pairs(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes of all pairs of neighbouring words that may both be frequent."""
    words = Words(data, offsets)
    first = np.flatnonzero(_promising(words, 2, frequent, 1))
    return words.hash.ranges(words.starts[first], words.ends[first + 1])


def _covered(promising: np.ndarray, size: int) -> np.ndarray:
    """The words within the phrases of ``size`` words that start where ``promising`` is true."""
    starts = np.flatnonzero(promising)
    edges = np.zeros(len(promising) + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return np.flatnonzero(np.cumsum(edges[:-1]) > 0)


def _count(batches: Iterator[pa.RecordBatch], size: int, frequent: np.ndarray | None, held: int) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase`` and ``a`` of the phrases of each shard; the empty phrase counts all words."""
    for batch, data, offsets in buffers.chunks(batches, SHARD_BYTES):
        languages = pc.dictionary_encode(batch.column("lang"))
        names, language = languages.dictionary, languages.indices.to_numpy(zero_copy_only=False)
        words = Words(data, offsets)
        spoken = language[words.row]
        if frequent is None:
            totals = np.bincount(spoken, minlength=len(names))
            yield pa.RecordBatch.from_arrays([names, pa.array([""] * len(names), pa.large_string()), pa.array(totals)], ["lang", "phrase", "a"])
        promising = _promising(words, size, frequent, held)
        at = _covered(promising, size)
        if not len(at):
            continue
        hashes = words.hash.ranges(words.starts[at], words.ends[at]) + spoken[at].astype(np.uint64)
        ids = np.unique(hashes, return_inverse=True)[1] + 1
        apart = np.ones(len(at), bool)
        apart[1:] = (np.diff(at) > 1) | (np.diff(words.piece[at]) != 0)
        place = np.arange(len(at)) + np.cumsum(apart)
        sequence, word_at = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
        sequence[place], word_at[place] = ids, at
        found, counts = ShardIndex(sequence, size).phrases(size)
        first = word_at[found]
        # Two promising phrases side by side have others between them.
        likely = promising[first]
        first, counts = first[likely], counts[likely]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(spoken[first])), words.text(first, size), pa.array(counts.astype(np.int64))], ["lang", "phrase", "a"])


def _part(phrase: str, words: Column) -> Column:
    """The first ``words`` words of a phrase, or its last ones where negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words)


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and count ``a`` of all phrases of 1 to ``max_words`` words with ``a >= min_count``.

    Phrases lie within pieces of text between ``. , ; : ! ?`` and line ends;
    words are parted by spaces and tabs, and A-Z are lower-cased.  A null
    ``lang`` is ``und``; null and empty texts have no words.  Each language
    also has a row of size 0, the empty phrase, which counts all its words.
    Only ``text`` and ``lang`` are read; every row counts, repeated ones too.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    context, found, frequent = docs.sparkSession.sparkContext, [], None
    for size in range(1, max_words + 1):
        held = size - 1
        shared = context.broadcast(frequent)
        if size == 2:
            # No more pairs can be frequent than this share of all words.
            frequent = repeat_filter.repeated_only(
                texts, lambda data, offsets, shared=shared: _pairs(data, offsets, shared.value),
                bits=n_words // max(min_count, 1) * FILTER_BITS, times=max(min_count, 1))
            held, shared = size, context.broadcast(frequent)
        counted = texts.mapInArrow(lambda batches, size=size, shared=shared, held=held: _count(batches, size, shared.value, held),
                                   "lang string, phrase string, a long")
        summed = counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
        level = checkpointed(summed.where((F.col("a") >= min_count) | (F.col("phrase") == "")))
        found.append(level.select("lang", F.when(F.col("phrase") == "", 0).otherwise(size).alias("size"), "phrase", "a"))
        phrases = level.where("phrase <> ''").select(F.col("phrase").alias("text"))
        known = phrases.count()
        if not known:
            break
        if size == 1:
            n_words = level.where("phrase = ''").agg(F.sum("a")).first()[0]
        # The filter keeps what comes twice, so each phrase is sent twice.
        frequent = repeat_filter.repeated_only(
            phrases, lambda data, offsets: np.repeat(buffers.RollingHash(data).ranges(offsets[:-1], offsets[1:]), 2),
            bits=known * FILTER_BITS)
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much likelier they are than their two parts side by side.

    A phrase with count ``a`` is cut in two parts with counts ``l`` and ``r``
    where that makes the score ``1000 * a * n / (l * r)`` lowest, the
    earliest such cut counting; ``n`` is the number of the language's words.
    A phrase that never occurs outside one longer frequent phrase is left to
    that one.  Equal scores are ordered by count, then by phrase.  An empty
    table, or one without frequent phrases, gives no rows.
    """
    frequent = checkpointed(frequent_phrases(docs, max_words, min_count))
    known = frequent.where("size > 0")
    several = frequent.where("size > 1")
    inner = several.where("size > 2").select("lang", "a", F.explode(F.array(
        _part("phrase", F.col("size") - 1), _part("phrase", 1 - F.col("size")))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("extended"))
    candidates = several.join(longer, ["lang", "phrase"], "left").where(F.coalesce("extended", F.lit(0)) < F.col("a"))
    cuts = checkpointed(candidates.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part("phrase", F.col("cut")).alias("head"),
        _part("phrase", F.col("cut") - F.col("size")).alias("tail")))
    with_left = checkpointed(look_up(cuts, known.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"]))
    with_both = look_up(with_left, known.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
    n = frequent.where("size = 0").select("lang", F.col("a").alias("n"))
    # Twenty digits for each factor keep the products exact.
    exact = {c: F.col(c).cast("decimal(20,0)") for c in "anlr"}
    score = F.call_function("div", (exact["a"] * 1000).cast("decimal(24,0)") * exact["n"], exact["l"] * exact["r"])
    lowest = with_both.join(n, "lang").withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the stored documents."""
    return collocations(read_corpus_table(spark, data_dir, "documents"))
