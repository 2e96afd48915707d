"""Language-model scores from a log-bilinear neural model over word classes.

A text's probability is the product, word by word, of the probability of the
word's class after the two classes before it and of the word within its
class.  The most frequent words are classes of their own, and other words
share a class by their ending.

* The class model is log-bilinear: context vectors are mapped linearly to a
  predicted vector, whose products with all class vectors, normalised, are
  the class probabilities.  It is trained in numpy with noise-contrastive
  estimation, on counts of class triples summed over the whole corpus.
* Word counts are exact and cover the whole corpus.  The vocabulary is never
  held in one place: tasks send each word bucket compact postings of their
  documents, and buckets return partial sums by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm import buffers
from ratingsmith.llm.tables import read_corpus_table, text_size
from ratingsmith.session import checkpoint_root

# Classes: words by ending, the end of a text, then the most frequent words.
ENDINGS, END_CLASS = 31, 31
FREQUENT = 32
CLASSES = ENDINGS + 1 + FREQUENT
START = CLASSES
CONTEXTS = CLASSES + 1
ENDING_MASK = np.uint64(31)
END_KEY = np.uint64(0xE4D0F7E7) << np.uint64(31) | np.uint64(END_CLASS)

# Larger buckets return fewer partial sums for each document; their postings must fit in a task.
BUCKET_BYTES = 32 << 20
POSTINGS = "bucket long, docs binary, learn binary, words binary, spread binary, doc binary, times binary"
SUMS = "doc_id long, log_sum double, n_known long, word long, ending int, n_distinct long, n_count long"


def token_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every word, in order, with an end token after each row's words; and their rows.

    The lowest bits of a key hold the class of the word's ending.
    """
    data, starts, ends, rows = buffers.words(data, offsets)
    hashes = buffers.RollingHash(data).ranges(starts, ends)
    last = data[ends - 1].astype(np.uint64)
    before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.uint64) if len(ends) else last
    ending = buffers.mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)
    keys = (hashes & ~ENDING_MASK) | ending
    n_rows = len(offsets) - 1
    at = np.cumsum(np.bincount(rows, minlength=n_rows))
    return np.insert(keys, at, END_KEY), np.insert(rows, at, np.arange(n_rows))


def _post(batches: Iterator[pa.RecordBatch], n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Per bucket of words: the words, and in which of the chunk's documents each occurs how often."""
    for batch, data, offsets in buffers.chunks(batches):
        keys, rows = token_keys(data, offsets)
        order = np.argsort(keys, kind="stable")
        keys, rows = keys[order], rows[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(keys))).astype(np.uint32)
        keys, rows = keys[first], rows[first].astype(np.uint32)
        # Buckets are ranges of keys, so each bucket's words lie together.
        bucket = ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
        present, cut = np.unique(bucket, return_index=True)
        docs = np.asarray(batch.column("doc_id").to_numpy(zero_copy_only=False), np.int64).tobytes()
        learn = np.asarray(batch.column("learn").to_numpy(zero_copy_only=False), bool).tobytes()
        columns: list[list] = [[] for _ in range(7)]
        for k, a, b in zip(present, cut, np.append(cut[1:], len(keys))):
            words, spread = np.unique(keys[a:b], return_counts=True)
            row = (int(k), docs, learn, words.tobytes(), spread.astype(np.uint32).tobytes(), rows[a:b].tobytes(), times[a:b].tobytes())
            for column, value in zip(columns, row):
                column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                         ["bucket", "docs", "learn", "words", "spread", "doc", "times"])


def _sum_bucket(postings: pa.Table) -> pa.Table:
    """Counts of one bucket's words over learning documents, applied to all its documents.

    Returns a row for each document, for each ending's totals, and for the most frequent words.
    """
    def joined(name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.frombuffer(x.as_py(), kind) for x in postings.column(name)]
        return np.concatenate(parts), np.array([len(p) for p in parts])

    (docs, n_docs), (learn, _) = joined("docs", np.int64), joined("learn", bool)
    (words, _), (spread, _) = joined("words", np.uint64), joined("spread", np.uint32)
    (doc, n_posted), (times, _) = joined("doc", np.uint32), joined("times", np.uint32)
    doc = doc + np.repeat(np.cumsum(n_docs) - n_docs, n_posted)
    words, at = np.unique(words, return_inverse=True)
    word = np.repeat(at, spread)
    counts = np.bincount(word, weights=times * learn[doc], minlength=len(words))
    logs = np.bincount(doc, weights=times * np.log10(counts + 0.5)[word], minlength=len(docs))
    known = np.bincount(doc, weights=times * (counts > 0)[word], minlength=len(docs)).astype(np.int64)
    seen = np.flatnonzero(np.bincount(doc, minlength=len(docs)))
    ending = (words & ENDING_MASK).astype(np.int64)
    distinct = np.bincount(ending, weights=counts > 0, minlength=END_CLASS + 1).astype(np.int64)
    total = np.bincount(ending, weights=counts, minlength=END_CLASS + 1).astype(np.int64)
    top = np.argsort(-counts, kind="stable")[:FREQUENT]
    n = len(seen), len(total), len(top)

    def column(values: np.ndarray, kind: int, arrow: pa.DataType) -> pa.Array:
        return pa.concat_arrays([pa.array(values, arrow) if k == kind else pa.nulls(n[k], arrow) for k in range(3)])
    return pa.table({
        "doc_id": column(docs[seen], 0, pa.int64()), "log_sum": column(logs[seen], 0, pa.float64()),
        "n_known": column(known[seen], 0, pa.int64()), "word": column(words[top].view(np.int64), 2, pa.int64()),
        "ending": column(np.arange(END_CLASS + 1), 1, pa.int32()), "n_distinct": column(distinct, 1, pa.int64()),
        "n_count": pa.concat_arrays([pa.nulls(n[0], pa.int64()), pa.array(total), pa.array(counts[top].astype(np.int64))])})


def classes_of(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The class of every token key; ``frequent`` holds the sorted keys that are classes of their own."""
    found = (keys & ENDING_MASK).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        found = np.where(frequent[at] == keys, END_CLASS + 1 + at, found)
    return found


def class_contexts(keys: np.ndarray, rows: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every token, and the pair of classes before it as one number."""
    classes = classes_of(keys, frequent)
    one, two = np.full(len(keys), START), np.full(len(keys), START)
    same = rows[1:] == rows[:-1]
    one[1:][same] = classes[:-1][same]
    same = rows[2:] == rows[:-2]
    two[2:][same] = classes[:-2][same]
    return classes, two * CONTEXTS + one


def _count_triples(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CONTEXTS * CONTEXTS * CLASSES, np.int64)
    for _, data, offsets in buffers.chunks(batches):
        classes, context = class_contexts(*token_keys(data, offsets), frequent)
        counts += np.bincount(context * CLASSES + classes, minlength=len(counts))
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])


def train_log_bilinear(cells: np.ndarray, counts: np.ndarray, width: int = 24, noise: int = 12, steps: int = 1200,
                       batch: int = 1024, rate: float = 0.3, seed: int = 3) -> np.ndarray:
    """Train by noise-contrastive estimation; returns log10 probabilities of all classes after every context.

    ``cells`` number (class before last, last class, class) triples.  Each
    step tells ``batch`` observed triples from ``noise`` classes each, drawn
    by their overall frequency.  The final table is one batched matrix
    product, normalised over all classes.
    """
    rng = np.random.default_rng(seed)
    seen = np.bincount(cells % CLASSES, weights=counts, minlength=CLASSES) + 0.5
    overall = seen / seen.sum()
    targets = rng.normal(0, 0.1, (CLASSES, width))
    bias = np.log(overall)
    before = [rng.normal(0, 0.1, (CONTEXTS, width)) for _ in range(2)]
    params = [targets, bias, *before]
    squares = [np.full(p.shape, 1e-3) for p in params]
    drawn_by = np.cumsum(counts / max(counts.sum(), 1))
    noise_by = np.minimum(np.cumsum(overall), 1.0)
    noise_by[-1] = 1.0
    for step in range(steps if len(cells) else 0):
        cell = cells[np.minimum(np.searchsorted(drawn_by, rng.random(batch)), len(cells) - 1)]
        context, right = cell // CLASSES, cell % CLASSES
        two, one = context // CONTEXTS, context % CONTEXTS
        predicted = before[0][two] + before[1][one]
        shown = np.column_stack([right, np.searchsorted(noise_by, rng.random((batch, noise)))])
        scores = np.take_along_axis(predicted @ targets.T + bias, shown, axis=1)
        odds = scores - np.log(noise * overall)[shown]
        error = -1 / (1 + np.exp(np.clip(odds, -30, 30)))
        error[:, 1:] += 1
        places = (np.arange(batch)[:, None] * CLASSES + shown).ravel()
        spread = np.bincount(places, weights=(error / batch).ravel(), minlength=batch * CLASSES).reshape(batch, CLASSES)
        toward = spread @ targets
        gradients = [spread.T @ predicted, spread.sum(axis=0)]
        for index in (two, one):
            picked = np.zeros((CONTEXTS, batch))
            picked[index, np.arange(batch)] = 1
            gradients.append(picked @ toward)
        for p, g, s in zip(params, gradients, squares):
            s += g * g
            p -= rate * (1 - step / steps) * g / np.sqrt(s)
    scores = (before[0][:, None, :] + before[1][None, :, :]).reshape(-1, width) @ targets.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


@dataclass(frozen=True)
class ClassModel:
    """Classes of frequent words, and log10 of a class's probability divided by its words' total, by context."""

    frequent: np.ndarray
    table: np.ndarray


def _score_classes(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in buffers.chunks(batches):
        keys, rows = token_keys(data, offsets)
        classes, context = class_contexts(keys, rows, model.frequent)
        total = np.bincount(rows, weights=model.table[context, classes], minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.bincount(rows, minlength=batch.num_rows)), pa.array(total)],
            ["doc_id", "n_tokens", "class_sum"])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with counts and a model learned from the rows where ``learn`` holds.

    ``docs`` needs an integer ``doc_id`` and ``text``.  Returns ``doc_id``,
    ``n_tokens`` (words and the end of the text), ``n_known``,
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and
    ``score``, the model's log10 probability.  Null texts count as empty;
    rows without an id are left out, and rows that share one are scored together.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    n_buckets = max(8, text_size(docs) // BUCKET_BYTES)
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    sums = texts.mapInArrow(lambda x: _post(x, n_buckets), POSTINGS).groupBy("bucket").applyInArrow(_sum_bucket, SUMS).checkpoint()

    endings = sums.where("ending is not null").groupBy("ending").agg(F.sum("n_distinct"), F.sum("n_count")).collect()
    distinct, total = np.zeros(CLASSES), np.zeros(CLASSES)
    for ending, n_distinct, n_count in endings:
        distinct[ending], total[ending] = n_distinct, n_count
    n, v = int(total.sum()), int(distinct.sum())
    common = (sums.where((F.col("word").isNotNull()) & (F.col("n_count") > 0) & (F.col("word") != int(END_KEY.view(np.int64))))
              .orderBy(F.desc("n_count"), "word").limit(FREQUENT).select("word", "n_count").collect())
    found = np.array([r["word"] for r in common], np.int64).view(np.uint64)
    frequent, times = np.sort(found), np.array([r["n_count"] for r in common], float)[np.argsort(found)]
    # Within a class, words share its probability by count; one unseen word has a share in each class of endings.
    of = (frequent & ENDING_MASK).astype(np.int64)
    np.subtract.at(total, of, times)
    np.subtract.at(distinct, of, 1)
    within = total + 0.5 * distinct + 0.5
    within[END_CLASS + 1:END_CLASS + 1 + len(frequent)] = times + 0.5

    triples = (texts.where("learn").select("text").mapInArrow(lambda x: _count_triples(x, frequent), "cell long, n long")
               .groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas())
    table = train_log_bilinear(triples["cell"].to_numpy(np.int64), triples["n"].to_numpy(np.int64)) - np.log10(within)
    shared = spark.sparkContext.broadcast(ClassModel(frequent, table))
    scored = texts.select("doc_id", "text").mapInArrow(lambda x: _score_classes(x, shared.value), "doc_id long, n_tokens long, class_sum double")
    words = sums.where("doc_id is not null").select("doc_id", "log_sum", "n_known", F.lit(0).alias("n_tokens"), F.lit(0.0).alias("class_sum"))
    both = words.unionByName(scored.select("doc_id", F.lit(0.0).alias("log_sum"), F.lit(0).alias("n_known"), "n_tokens", "class_sum"))
    return both.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("log_sum", "n_known", "n_tokens", "class_sum")]).select(
        "doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_sum") - F.col("n_tokens") * float(np.log10(n + 0.5 * (v + 1)))).alias("base_score"),
        (F.col("log_sum") + F.col("class_sum")).alias("score"))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every stored document, learned from all but a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(read_corpus_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
