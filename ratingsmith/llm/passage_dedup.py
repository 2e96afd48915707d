"""Remove repeated passages: every byte inside a ``LENGTH``-byte string that also starts earlier.

Each ``LENGTH``-byte string has an anchor, the piece of ``PIECE`` bytes in it
with the smallest hash.  Equal strings have equal anchors, and neighbouring
strings mostly share theirs, so a text falls into segments of strings with one anchor.

1. A filter of repeated anchors leaves only segments that may occur twice.
2. Equal segments are found by hash; all but the first are repeats throughout.
3. Where an anchor stands in different segments, at the edges of repeated
   passages, the first occurrence of each is cut into blocks of ``BLOCK``
   strings, aligned at the anchor, and these are compared in the same way:
   the core that all strings of a block contain takes the anchor's part.
   Where a core stands in different blocks, single strings are compared.

Work and shuffles follow the amount of repeated text, not the size of a
group of copies, and no suffix of the corpus is ever sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm import buffers, repeat_filter
from ratingsmith.llm.tables import read_corpus_table
from ratingsmith.session import workspace

LENGTH = 100
# Longer pieces leave fewer strings at edges, and shorter ones fewer segments.
PIECE = 56
BLOCK = 8

# ``core`` is common to all strings of a part, ``content`` identifies its bytes, and its strings start from ``first``
# to ``last``; ``anchor`` is the anchor's place.
PARTS = "core int, content long, doc_id long, first int, last int, anchor int"


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, hash of the covered bytes, first and last string start, anchor place and row of every segment."""
    none = np.zeros(0, np.int64)
    nothing = none.astype(np.uint64), none.astype(np.uint64), none, none, none, none
    if len(data) < LENGTH:
        return nothing
    rolling = buffers.RollingHash(data)
    at = np.arange(len(data) - PIECE + 1)
    pieces = rolling.ranges(at, at + PIECE)
    # Smallest hash first, then the leftmost position, over all pieces of a string.
    bits = np.uint64(max(len(data).bit_length(), 1))
    least = ((pieces >> bits) << bits) | at.astype(np.uint64)
    wide, span = LENGTH - PIECE + 1, 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (wide - span)], least[wide - span:])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(anchor))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = starts + LENGTH <= offsets[rows + 1]
    starts, anchor, rows = starts[inside], anchor[inside], rows[inside]
    if not len(starts):
        return nothing
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    anchor, rows = anchor[new], rows[new]
    begin = offsets[rows]
    return pieces[anchor], rolling.ranges(first, last + LENGTH), first - begin, last - begin, anchor - begin, rows


def _anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segments(data, offsets)[0]


def _parts(core: np.ndarray, content: np.ndarray, doc_ids: pa.Array, *places: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PARTS``; 32 bits of the core are enough, as a chance match only causes a comparison."""
    return pa.RecordBatch.from_arrays(
        [pa.array((core >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(content.view(np.int64)), doc_ids,
         *(pa.array(p, pa.int32()) for p in places)], ["core", "content", "doc_id", "first", "last", "anchor"])


def suspected_segments(docs: DataFrame) -> DataFrame:
    """``PARTS`` rows of the segments whose anchor the filter takes for repeated."""
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter.repeated_only(docs, _anchors))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in buffers.chunks(batches):
            core, content, *places, rows = segments(data, offsets)
            hit = repeat_filter.contains(shared.value, core)
            yield _parts(core[hit], content[hit], batch.column("doc_id").take(pa.array(rows[hit])), *(p[hit] for p in places))

    return docs.select("doc_id", "text").mapInArrow(test, PARTS)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the compressed text ``packed`` and its length ``n_bytes``: texts take less disk when shuffled."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in buffers.chunks(batches):
            bodies = [pa.compress(data[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bodies, pa.binary()), pa.array(np.diff(offsets))],
                                             ["doc_id", "packed", "n_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, packed binary, n_bytes long")


def _unpacked(packed: bytes, n_bytes: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n_bytes, "zstd", asbytes=True), np.uint8)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The given parts of each text, cut into blocks of up to ``width`` strings at fixed distances from the anchor."""
    for batch in batches:
        for i in range(batch.num_rows):
            data = _unpacked(batch.column("packed")[i].as_py(), batch.column("n_bytes")[i].as_py())
            spans = batch.column("spans").slice(i, 1).flatten()
            first, last, anchor = (spans.field(k).to_numpy().astype(np.int64) for k in range(3))
            sizes = last - first + 1
            part = np.repeat(np.arange(len(first)), sizes)
            starts = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[part]
            block = (anchor[part] - starts) // width
            new = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (block[1:] != block[:-1])]))
            first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
            anchor, block = anchor[part[new]], block[new]
            rolling = buffers.RollingHash(data)
            core = rolling.ranges(anchor - block * width, anchor - block * width - width + 1 + LENGTH)
            yield _parts(core, rolling.ranges(first, last + LENGTH), pa.repeat(batch.column("doc_id")[i], len(new)), first, last, anchor)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows as a compressed table in the shared folder, which takes a third of a checkpoint's space."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _compared(parts: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parts with equal content before them, and the first ones of different contents with one core."""
    parts = _stored(parts, f"{path}_parts")
    heads = _stored(parts.groupBy("core", "content").agg(
        F.min(F.struct("doc_id", "first", "last", "anchor")).alias("head"), F.count("*").alias("n")), f"{path}_heads")
    earliest = heads.where("n > 1").select("content", F.col("head.doc_id").alias("of"), F.col("head.first").alias("at"))
    later = parts.select("content", "doc_id", "first", "last").join(earliest, "content").where("doc_id <> of or first <> at")
    varied = heads.groupBy("core").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select("core")
    return later.select("doc_id", "first", "last"), heads.join(varied, "core").select("head.*")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document, the byte ranges (``start``, ``end``) covered by repeated strings, unsorted and overlapping."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = workspace(docs.sparkSession, "passage_dedup")
    later, edges = _compared(suspected_segments(docs), f"{folder}/segment")
    found = [later]
    for width in (BLOCK, 1):
        spans = edges.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("first", "last", "anchor")).alias("spans"))
        blocks = _packed(docs).join(spans, F.col("doc_id") == F.col("of")).select("doc_id", "packed", "n_bytes", "spans").mapInArrow(
            lambda x, width=width: _blocks(x, width), PARTS)
        later, edges = _compared(blocks, f"{folder}/block{width}")
        found.append(later)
    return reduce(DataFrame.unionAll, found).groupBy("doc_id").agg(
        F.collect_list(F.struct(F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))).alias("spans"))


def _cut(data: np.ndarray, spans) -> tuple[bytes, int, int]:
    """What stays of the text's bytes, and how many bytes and runs go."""
    if spans is None:
        return data.tobytes(), 0, 0
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, [s["start"] for s in spans], 1)
    np.add.at(depth, [s["end"] for s in spans], -1)
    gone = np.cumsum(depth)[:-1] > 0
    return data[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    The first occurrence of a passage, by ``doc_id`` and place, stays.
    ``kept`` is binary because a cut may fall inside a character.  Null texts
    count as empty; rows without an id stay whole; ids must be unique.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [_cut(_unpacked(t, n), s) for t, n, s in zip(batch["packed"], batch["n_bytes"], batch["spans"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "kept": [m[0] for m in made], "n_bytes": batch["n_bytes"],
                                "n_removed": [m[1] for m in made], "n_spans": [m[2] for m in made]})

    spans = repeated_spans(docs).withColumnRenamed("doc_id", "of")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _packed(docs).join(spans, F.col("doc_id") == F.col("of"), "left").select("doc_id", "packed", "n_bytes", "spans").mapInPandas(
        cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document repeats earlier passages, and a digest of what stays."""
    cleaned = remove_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
