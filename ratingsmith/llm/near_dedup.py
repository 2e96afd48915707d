"""Near-duplicate detection with fast similarity sketches.

A document's sketch has one coordinate for each of ``COORDINATES`` bins.  In
rounds, every shingle falls into one hashed bin of each round and the smallest
value stays; after as many rounds as there are bins, each later round aims at one bin, so
every coordinate fills whatever the set's size.  Two coordinates agree with
the probability of the sets' Jaccard similarity, with the concentration of
independent samples, at a cost near-linear in the set's size.

Bands of coordinates become sort keys.  Equal sets collapse to one
representative first.  In each run of equal keys a document is compared with
the run's most typical one, and unless both are much alike also with a few more
typical ones and its nearest neighbours in sketch order, which joins most of a
large group at a cost in proportion to its size.  Where a run still holds
several components afterwards, every pair of documents from two of them is
compared, in blocks of bounded size: first their sketches, then the full
shingle sets.  No pair links without the latter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm import buffers
from ratingsmith.llm.tables import read_corpus_table
from ratingsmith.operators.components import connected_components
from ratingsmith.session import checkpoint_root

# 24 bands of 5: a pair of similarity 0.8 shares a band with probability 0.9999, one of 0.85 with 0.999999.
BANDS, ROWS_PER_BAND = 24, 5
COORDINATES = BANDS * ROWS_PER_BAND
NEIGHBOURS, TYPICAL = 6, 3
# Of the 8 coordinates after a shared band, so many must agree before texts are compared: a pair of similarity
# 0.8 fails that in 6 of 100 of its shared bands, and one of 0.85 in 2, but it shares about 8 or 11 bands.
EIGHTS, MIN_AGREEING = np.arange(0, 64, 8), 5
# A document that agrees in so many with its run's most typical one is first compared with that one alone.
SETTLED = 7
# A block of a run holds documents of about so many shingles; a document counts as LEAST_SHINGLES at least.
BLOCK_SHINGLES, LEAST_SHINGLES = 1 << 20, 512
# Shingles compared at once, and the number of document ids up to which they are sent to every executor.
COLUMNS, BROADCAST_IDS = 4096, 1_000_000


def sketch(values: np.ndarray, owner: np.ndarray, n_rows: int, coordinates: int = COORDINATES) -> np.ndarray:
    """Similarity sketches of ``n_rows`` sets given as distinct hashes and their rows; empty sets stay all ones."""
    table = np.full(n_rows * coordinates, np.iinfo(np.uint64).max, np.uint64)
    t = np.uint64(coordinates)
    for round_ in range(2 * coordinates):
        if not len(values):
            break
        hashed = buffers.mix(values + np.uint64((round_ + 1) * 0xD1B54A32D192ED03 % 2**64))
        aimed = hashed % t if round_ < coordinates else np.uint64(round_ - coordinates)
        at = owner * coordinates + np.asarray(aimed).astype(np.int64)
        np.minimum.at(table, at, (np.uint64(round_) << np.uint64(48)) | (hashed >> np.uint64(16)))
        open_rows = (table.reshape(n_rows, coordinates) == np.iinfo(np.uint64).max).any(axis=1)
        still = open_rows[owner]
        values, owner = values[still], owner[still]
    return table.reshape(n_rows, coordinates)


def _fold(columns: np.ndarray, seed: int) -> np.ndarray:
    folded = np.full(len(columns), seed, np.uint64)
    for k in range(columns.shape[1]):
        folded = buffers.mix(folded * np.uint64(31) + columns[:, k])
    return folded


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Set size, two hashes of the whole set, and the sketch of every document with a shingle."""
    for batch, data, offsets in buffers.chunks(batches):
        values, owner = buffers.shingle_sets(data, offsets, shingle)
        n = batch.num_rows
        sizes = np.bincount(owner, minlength=n)
        sums = []
        for seed in (11, 12):
            total = np.zeros(n + 1, np.uint64)
            running = np.concatenate([[np.uint64(0)], np.cumsum(buffers.mix(values + np.uint64(seed)), dtype=np.uint64)])
            ends = np.cumsum(sizes)
            total = running[ends] - running[ends - sizes]
            sums.append(total.astype(np.int64))
        table = sketch(values, owner, n)
        table[sizes == 0] = 0
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(COORDINATES * 8), n, [None, pa.py_buffer(table.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
             packed.cast(pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each band its key, and the following coordinates as an order in which similar documents are close."""
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, COORDINATES)
        # 8 bits of each of the 8 coordinates after the band.
        short = buffers.mix(table) >> np.uint64(56)
        for band in range(BANDS):
            first = band * ROWS_PER_BAND
            key = _fold(table[:, first:first + ROWS_PER_BAND], band + 1)
            order = np.zeros(len(table), np.uint64)
            for k in range(8):
                order = (order << np.uint64(8)) | short[:, (first + ROWS_PER_BAND + k) % COORDINATES]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(key.astype(np.int64)), pa.array(order.astype(np.int64))],
                ["doc_id", "band", "near"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose band another row has too, from rows sorted by band.

    The first and last row of a batch stay, as the batches beside it may hold more of their runs.
    """
    for batch in batches:
        if batch.num_rows:
            band = batch.column("band").to_numpy()
            same = np.concatenate([[True], band[1:] == band[:-1], [True]])
            yield batch.filter(pa.array(same[1:] | same[:-1]))


def _agreeing(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the 8 coordinates in ``near`` the rows ``a`` and ``b`` share."""
    return (near[a, None] >> EIGHTS & 255 == near[b, None] >> EIGHTS & 255).sum(axis=1)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows within runs of equal ``band``, from rows sorted by band and order."""
    carried = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if carried is None else pa.concat_tables([carried, pa.Table.from_batches([batch])])
        ids, band, near = (table.column(c).to_numpy() for c in ("doc_id", "band", "near"))
        carried = table.slice(max(0, len(ids) - NEIGHBOURS))
        # The most typical documents of a run share the most frequent order value.
        new = np.ones(len(ids), bool)
        new[1:] = (band[1:] != band[:-1]) | (near[1:] != near[:-1])
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(ids)))
        by_band = np.lexsort((-lengths, band[starts]))
        top = by_band[np.concatenate([[True], band[starts][by_band][1:] != band[starts][by_band][:-1]])] if len(ids) else by_band
        run = np.searchsorted(np.sort(band[starts[top]]), band)
        top = top[np.argsort(band[starts[top]])]
        every, run_starts, run_lengths = np.arange(len(ids)), starts[top][run], lengths[top][run]
        # Settled documents join each other through the most typical one.
        settled = _agreeing(near, run_starts, every) >= SETTLED
        a, b = [run_starts], [every]
        for k in range(1, TYPICAL):
            a.append((run_starts + np.minimum(k, run_lengths - 1))[~settled])
            b.append(every[~settled])
        for step in range(1, NEIGHBOURS + 1):
            same = np.flatnonzero((band[step:] == band[:-step]) & ~(settled[step:] & settled[:-step])) if len(band) > step else every[:0]
            a.append(same)
            b.append(same + step)
        a, b = np.concatenate(a), np.concatenate(b)
        likely = _agreeing(near, a, b) >= MIN_AGREEING
        a, b = ids[a[likely]], ids[b[likely]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        pairs = np.unique(np.stack([low, high], axis=1)[low < high], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _verified(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            sets = []
            for side in ("text_a", "text_b"):
                data, offsets = buffers.text_bytes(part.column(side))
                sets.append(buffers.shingle_sets(data, offsets, shingle))
            n = part.num_rows
            size = sum(np.bincount(owner, minlength=n) for _, owner in sets)
            values, owner = (np.concatenate(x) for x in zip(*sets))
            order = np.lexsort((values, owner))
            values, owner = values[order], owner[order]
            both = np.bincount(owner[1:][(values[1:] == values[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
            linked = np.flatnonzero(100 * both >= percent * (size - both))
            yield part.select(["a", "b"]).take(pa.array(linked))


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketches with one byte for each coordinate."""
    for batch in batches:
        table = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64)
        short = (buffers.mix(table) >> np.uint64(56)).astype(np.uint8)
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(COORDINATES), batch.num_rows, [None, pa.py_buffer(short.tobytes())])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed.cast(pa.binary())], ["doc_id", "short"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The rows of each ``block``, from rows sorted by it, their components, and the rows outside the most common one.

    Any two rows of different components include one of the latter.
    """
    def whole(parts: list[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        table = pa.Table.from_batches(parts).combine_chunks()
        component = table.column("component").to_numpy()
        found, counts = np.unique(component, return_counts=True)
        if len(found) > 1:
            yield table, component, np.flatnonzero(component != found[counts.argmax()])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        block = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(block) else block
        for start, stop in zip(starts, np.append(starts[1:], len(block))):
            if held and block[start] != last:
                yield from whole(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = block[start]
    if held:
        yield from whole(held)


def _plausible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rows whose sketch is close to that of a row of the same block and another component."""
    share = percent / 100
    # Five standard deviations below the expected number of equal coordinates.
    least = math.floor(COORDINATES * share - 5 * math.sqrt(COORDINATES * share * (1 - share)))
    for table, component, left in _blocks(batches):
        short = np.frombuffer(b"".join(table.column("short").to_pylist()), np.uint8).reshape(-1, COORDINATES).T.copy()
        agreeing = np.zeros((len(left), len(component)), np.uint8)
        for coordinate in short:
            agreeing += coordinate[left, None] == coordinate
        close = (agreeing >= least) & (component[left, None] != component)
        keep = close.any(axis=0)
        keep[left] |= close.any(axis=1)
        if keep.any():
            yield from table.select(["block", "doc_id", "component"]).filter(pa.array(keep)).to_batches()


def _joined(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between components of a block with similar enough documents, no more than it takes to join them."""
    for table, component, left in _blocks(batches):
        data, offsets = buffers.text_bytes(table.column("text").combine_chunks())
        values, owner = buffers.shingle_sets(data, offsets, shingle)
        sizes = np.bincount(owner, minlength=len(component))
        _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
        common = counts > 1
        kept = common[column]
        column, owner = (np.cumsum(common) - 1)[column[kept]], owner[kept]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((len(left), len(component)), np.int64)
        for first in range(0, int(common.sum()), COLUMNS):
            start, stop = np.searchsorted(column, [first, first + COLUMNS])
            has = np.zeros((len(component), column[stop - 1] - first + 1), np.float32)
            has[owner[start:stop], column[start:stop] - first] = 1
            both += (has[left] @ has.T).astype(np.int64)
        similar = 100 * both >= percent * (sizes[left, None] + sizes - both)
        label, links = component.copy(), []
        for row, others in zip(left, similar):
            found = np.unique(label[others])
            found = found[found != label[row]]
            if len(found):
                links += [(label[row], other) for other in found]
                label[np.isin(label, found)] = label[row]
        if links:
            a, b = np.array(links, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _only(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` with one of the ``doc_id`` of ``ids``; few ids go to the rows instead of the rows to them."""
    ids = ids.select("doc_id").distinct().checkpoint()
    return table.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _links_between(shared: DataFrame, groups: DataFrame, signed: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the components that still meet in a run of equal bands, as pairs of component ids.

    A run's largest component is dealt to blocks apart from the others, and
    its blocks meet those of the others only, so a run that is nearly one
    component costs work in proportion to its size.
    """
    tasks = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = signed.join(groups, signed["doc_id"] == groups["node"], "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), F.greatest("n_shingles", F.lit(LEAST_SHINGLES)).alias("weight"))
    rows = shared.select("doc_id", "band").join(placed, "doc_id").checkpoint()
    runs = (rows.groupBy("band", "component").agg(F.sum("weight").alias("weight"))
            .groupBy("band").agg(F.max_by("component", "weight").alias("main"), F.max("weight").alias("most"), F.sum("weight").alias("all"))
            .where("all > most")
            .select("band", "main", F.ceil(F.col("most") / BLOCK_SHINGLES).alias("main_blocks"),
                    F.ceil((F.col("all") - F.col("most")) / BLOCK_SHINGLES).alias("blocks")))
    dealt = (rows.join(runs, "band")
             .withColumn("own", F.expr("if(component = main, blocks + pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), blocks))"))
             .withColumn("other", F.explode(F.expr("sequence(0L, if(component = main, blocks, blocks + main_blocks) - 1)")))
             .select("doc_id", "component", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
             .checkpoint())
    sketches = _only(signed.select("doc_id", "sketch"), dealt).mapInArrow(_short, "doc_id long, short binary")
    close = (dealt.join(sketches, "doc_id").repartition(tasks, "block").sortWithinPartitions("block")
             .mapInArrow(lambda x: _plausible(x, percent), "block long, doc_id long, component long").checkpoint())
    return (close.join(_only(texts, close), "doc_id").repartition(tasks, "block").sortWithinPartitions("block")
            .mapInArrow(lambda x: _joined(x, shingle, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs an integer ``doc_id`` and ``text``.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable over
    links.  Documents without words link with nothing; rows without an id
    are left out.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = texts.mapInArrow(lambda x: _signatures(x, shingle),
                              "doc_id long, n_shingles long, set_a long, set_b long, sketch binary").checkpoint()
    # Equal sets collapse to the smallest id, which alone is compared further.
    equal = F.struct("set_a", "set_b", "n_shingles")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy(equal.alias("set")).agg(F.min("doc_id").alias("rep"))
    members = filled.select("doc_id", equal.alias("set")).join(classes, "set").select("doc_id", "rep")
    members = members.checkpoint()
    heads = filled.join(members.where("doc_id = rep").select("doc_id"), "doc_id").select("doc_id", "sketch")
    bands = heads.mapInArrow(_bands, "doc_id long, band long, near long").checkpoint()
    ordered = bands.repartitionByRange("band", "near", "doc_id").sortWithinPartitions("band", "near", "doc_id")
    shared = ordered.mapInArrow(_shared, "doc_id long, band long, near long").checkpoint()
    pairs = shared.mapInArrow(_candidates, "a long, b long").distinct()
    sides = [texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"]
    links = (pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
             .mapInArrow(lambda x: _verified(x, shingle, percent), "a long, b long"))
    groups = connected_components(links)
    wider = connected_components(_links_between(shared, groups, signed, texts, shingle, percent)).select(
        F.col("node").alias("part"), F.col("component").alias("whole"))
    merged = members.join(groups, members["rep"] == groups["node"], "left").select(
        F.col("doc_id").alias("_of"), F.coalesce("component", "rep").alias("part"))
    merged = merged.join(wider, "part", "left").select("_of", F.coalesce("whole", "part").alias("component"))
    return signed.join(merged, signed["doc_id"] == merged["_of"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, columns unchanged."""
    found = near_duplicates(docs.select("doc_id", "text"), shingle, percent)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document, and whether it is the one to keep.

    Compares 3-word shingles and links at a similarity of 0.85.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
