"""Which hashes occur twice in a corpus: two Bloom filters built by all tasks together.

Each task marks its own once-seen and twice-seen filters; merging counts what
two tasks have seen as seen twice.  No repeated hash is ever missed.  The size
follows the input up to ``MAX_BITS``, the bound on what the driver holds and
every executor gets; beyond it more hashes pass by chance, never fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingsmith.llm import buffers
from ratingsmith.llm.tables import text_size

PROBES = 4
SLICE_BITS = 1 << 17
MIN_BITS = 1 << 20
MAX_BITS = 1 << 30


def filter_bits(docs: DataFrame) -> int:
    """A power of two near a quarter of the input's bytes, within the bounds."""
    return 1 << min(max(text_size(docs) // 4, MIN_BITS), MAX_BITS).bit_length() - 1


def _probes(hashes: np.ndarray, n_slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter slice of each hash, and its bits within that slice."""
    return (hashes % np.uint64(n_slices)).astype(np.int64), _bits(_prints(hashes))


def _prints(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash that tell it from others of its slice."""
    return (buffers.mix(hashes + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def _bits(prints: np.ndarray) -> np.ndarray:
    again = buffers.mix(prints.astype(np.uint64))
    step = (again >> np.uint64(32)) | np.uint64(1)
    bits = (again[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(SLICE_BITS)
    return bits.astype(np.int64)


def _bitmap(bits: np.ndarray) -> bytes:
    marked = np.zeros(SLICE_BITS, bool)
    marked[bits.ravel()] = True
    return np.packbits(marked, bitorder="little").tobytes()


def _mark(batches: Iterator[pa.RecordBatch], hashes_of: Callable, n_slices: int) -> Iterator[pa.RecordBatch]:
    """The slices of this task's own two filters that have a bit set."""
    seen = [hashes_of(data, offsets) for _, data, offsets in buffers.chunks(batches)]
    hashes, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
    slices, bits = _probes(hashes, n_slices)
    order = np.argsort(slices, kind="stable")
    present, first = np.unique(slices[order], return_index=True)
    for k, group in zip(present, np.split(order, first[1:])):
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(k)]), pa.array([_bitmap(bits[group])], pa.binary()),
             pa.array([_bitmap(bits[group[counts[group] > 1]])], pa.binary())], ["slice", "once", "twice"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole twice-seen slices from the slices of all tasks."""
    merged: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for k, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
            mine = merged.setdefault(k, [np.zeros(SLICE_BITS // 8, np.uint8), np.zeros(SLICE_BITS // 8, np.uint8)])
            once = np.frombuffer(once, np.uint8)
            mine[1] |= np.frombuffer(twice, np.uint8) | (mine[0] & once)
            mine[0] |= once
    for k, (_, twice) in merged.items():
        if twice.any():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([twice.tobytes()], pa.binary())], ["slice", "twice"])


def twice_seen(docs: DataFrame, hashes_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The twice-seen filter over ``hashes_of(bytes, offsets)`` of all texts, one slice in each row."""
    n_slices = filter_bits(docs) // SLICE_BITS
    marked = docs.select("text").mapInArrow(lambda x: _mark(x, hashes_of, n_slices), "slice long, once binary, twice binary")
    return _collected(marked.repartition("slice").mapInArrow(_merge, "slice long, twice binary"), n_slices)


def _send(batches: Iterator[pa.RecordBatch], hashes_of: Callable, n_slices: int, times: int) -> Iterator[pa.RecordBatch]:
    """For each slice the prints of this task's hashes, each as often as it came, ``times`` at most."""
    seen = [hashes_of(data, offsets) for _, data, offsets in buffers.chunks(batches)]
    hashes, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
    hashes = np.repeat(hashes, np.minimum(counts, times))
    slices, prints = hashes % np.uint64(n_slices), _prints(hashes)
    order = np.argsort(slices, kind="stable")
    present, first = np.unique(slices[order], return_index=True)
    packed = [group.tobytes() for group in np.split(prints[order], first[1:])] if len(present) else []
    yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int64)), pa.array(packed, pa.binary())], ["slice", "prints"])


def _repeated(batches: Iterator[pa.RecordBatch], times: int) -> Iterator[pa.RecordBatch]:
    """Slices with the bits of every print that came at least ``times`` times."""
    sent: dict[int, list[bytes]] = {}
    for batch in batches:
        for k, prints in zip(*(c.to_pylist() for c in batch.columns)):
            sent.setdefault(k, []).append(prints)
    for k, parts in sent.items():
        prints, counts = np.unique(np.frombuffer(b"".join(parts), np.uint32), return_counts=True)
        often = prints[counts >= times]
        if len(often):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([_bitmap(_bits(often))], pa.binary())], ["slice", "twice"])


def repeated_only(docs: DataFrame, hashes_of: Callable[[np.ndarray, np.ndarray], np.ndarray], bits: int | None = None,
                  times: int = 2) -> np.ndarray:
    """A filter like that of ``twice_seen`` for texts with many hashes, most of them unique.

    Tasks send 4 bytes a hash instead of filters, so the shuffle grows with
    the text alone, and unique hashes take no room in the filter.  ``bits``
    is its size where the number of repeated hashes is known.  A hash counts
    as repeated if it comes at least ``times`` times.
    """
    n_slices = (filter_bits(docs) if bits is None else min(max(bits, MIN_BITS), MAX_BITS)) // SLICE_BITS
    sent = docs.select("text").mapInArrow(lambda x: _send(x, hashes_of, n_slices, times), "slice long, prints binary")
    return _collected(sent.repartition("slice").mapInArrow(lambda x: _repeated(x, times), "slice long, twice binary"), n_slices)


def _collected(slices: DataFrame, n_slices: int) -> np.ndarray:
    table = np.zeros((n_slices, SLICE_BITS // 8), np.uint8)
    for row in slices.collect():
        table[row["slice"]] = np.frombuffer(row["twice"], np.uint8)
    return table


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter takes for repeated."""
    slices, bits = _probes(hashes, len(table))
    return ((table[slices[:, None], bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).all(axis=1)
