"""Line-level deduplication across documents with two Bloom filters.

One scan marks every line's hash in a once-seen filter and, where it was
there already, in a twice-seen filter.  A second scan tests each line against
the twice-seen filter, and only the suspected repeats are shuffled, as
128-bit digests, to confirm them exactly and to choose the document that
keeps the line.

The filters' size is bounded (see ``repeat_filter``); beyond the bound more
lines become suspects and are shuffled, but the result stays exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsmith.llm import buffers, repeat_filter
from ratingsmith.llm.tables import read_corpus_table
from ratingsmith.operators.joins import look_up
from ratingsmith.session import checkpointed

MIN_CHARS = 10
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and row of every stripped, lower-cased line of at least ``MIN_CHARS`` characters."""
    solid = np.flatnonzero(~buffers._SPACE[data])
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    ends = np.append(starts[1:], len(data))
    # Words that start at or after a line's start, and end before its end, bound its stripped form.
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    full = first <= last
    starts, ends = solid[first[full]], solid[last[full]] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long_enough = characters[ends] - characters[starts] >= MIN_CHARS
    starts, ends = starts[long_enough], ends[long_enough]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, buffers.RollingHash(buffers._LOWER[data]).ranges(starts, ends), rows


def _distinct_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of the chunk's line keys, each once for each document."""
    _, _, hashes, rows = line_keys(data, offsets)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new]


def _digest(line: bytes) -> bytes:
    return hashlib.blake2b(line.strip(WHITE_SPACE).lower(), digest_size=16).digest()


def suspected_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` digest of every line that the filter takes for a repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter.twice_seen(docs, _distinct_lines))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in buffers.chunks(batches):
            starts, ends, hashes, rows = line_keys(data, offsets)
            hit = repeat_filter.contains(shared.value, hashes)
            body = data.tobytes()
            digests = [_digest(body[a:b]) for a, b in zip(starts[hit].tolist(), ends[hit].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows[hit])), pa.array(digests, pa.binary())],
                                             ["doc_id", "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(test, f"doc_id {kind}, line binary")


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_dropped", T.LongType())]))
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    def cut(body: str | None, lines) -> tuple[str | None, int]:
        if body is None or lines is None:
            return body, 0
        gone, all_lines = {bytes(x) for x in lines}, body.split("\n")
        kept = [x for x in all_lines if _digest(x.encode()) not in gone]
        return "\n".join(kept), len(all_lines) - len(kept)
    return pd.DataFrame([cut(*pair) for pair in zip(text, dropped)], columns=["text", "n_dropped"])


def clean_lines(docs: DataFrame) -> DataFrame:
    """Every document as struct ``doc``, with ``text`` without repeated lines and ``n_dropped``.

    A line is dropped where a document with a smaller ``doc_id`` also holds it.

    Lines compare without surrounding white space and case of A-Z; shorter
    ones than ``MIN_CHARS`` always stay, and so do repeats within the
    document that keeps the line.  Null texts and rows without an id are
    unchanged; rows that share an id count as one document.
    """
    suspects = checkpointed(suspected_repeats(docs))
    kept_by = checkpointed(suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"))
    # A line that very many documents share is sent to them, so they don't meet in one task.
    dropped = (look_up(suspects, kept_by, ["line"]).where("doc_id > first")
               .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("_dropped")))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = packed.join(dropped, F.col("doc.doc_id") == F.col("_of"), "left")
    return joined.select("doc", _without_lines("doc.text", "_dropped").alias("new")).select("doc", "new.*")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, columns unchanged, without lines that an earlier document holds (see ``clean_lines``)."""
    return clean_lines(docs).select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every stored document, and a digest of the text that stays."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")
    text = F.coalesce("text", F.lit(""))
    return clean_lines(docs.withColumn("n_lines", n_lines)).select(
        "doc.doc_id", "doc.n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
