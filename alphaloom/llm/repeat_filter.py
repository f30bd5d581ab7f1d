"""A Bloom filter of keys that may occur more than once.

Each task keeps two bit arrays over its own keys: ``once`` (bits that some key
set) and ``twice`` (bits that at least two keys set).  Merging two tasks moves
the bits that both have in ``once`` into ``twice``.  A key whose bits are all in
``twice`` may be repeated; any other key is certainly unique.

The arrays grow with the number of keys, up to ``2**MOST_BITS`` bits (256 MB), so
that the merged filter may always be broadcast.  Tasks hand them on in pieces, and
Spark merges each piece by itself.  Far more keys than the largest filter is made
for (about 200 million) only make it call more unique keys "possibly repeated",
in the end all of them; it never misses a repeat.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .batches import keep_batches_small

# With twelve bits a key, about one in a hundred unique keys is taken for a repeated one.
BITS_PER_KEY = 12
PIECE_BITS = 22
MOST_BITS = 31
PROBES = 3


def filter_bits(n_keys: int) -> int:
    """The binary logarithm of a filter's size for so many keys."""
    return min(MOST_BITS, max(PIECE_BITS, (BITS_PER_KEY * n_keys).bit_length()))


def _positions(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bit positions of 64-bit keys: double hashing of their two halves."""
    keys = keys.view(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    mask = np.uint64((1 << bits) - 1)
    return [((keys + np.uint64(i) * step) & mask).astype(np.int64) for i in range(PROBES)]


def _task_filter(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, (1 << bits) // 8), np.uint8)
    for batch in batches:
        keys = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
        for at in range(0, len(keys), 1 << 16):
            # One key's own probes may meet in one bit; that bit counts once.
            probes = np.sort(np.stack(_positions(keys[at:at + (1 << 16)], bits)), axis=0)
            fresh = np.ones(probes.shape, dtype=bool)
            fresh[1:] = probes[1:] != probes[:-1]
            found, times = np.unique(probes[fresh], return_counts=True)
            place, bit = found >> 3, (128 >> (found & 7)).astype(np.uint8)
            again = (times > 1) | (once[place] & bit > 0)
            np.bitwise_or.at(twice, place[again], bit[again])
            np.bitwise_or.at(once, place, bit)
    size = (1 << PIECE_BITS) // 8
    for piece in range(len(once) // size):
        arrays = [x[piece * size:(piece + 1) * size] for x in (once, twice)]
        if arrays[0].any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece], pa.int32()), *(pa.array([zlib.compress(x.tobytes(), 1)], pa.binary()) for x in arrays)],
                names=["piece", "once", "twice"])


def _merged_pieces(batches: Iterator[pa.RecordBatch], times: int) -> Iterator[pa.RecordBatch]:
    """One row per piece, from the tasks' rows in the order of their pieces."""

    def output() -> pa.RecordBatch:
        named = zlib.compress((once if times == 1 else twice).tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([named], pa.binary())],
                                          names=["piece", "named"])

    current, once, twice = None, None, None
    for batch in batches:
        for piece, *arrays in zip(*(batch.column(c) for c in ("piece", "once", "twice"))):
            own_once, own_twice = (np.frombuffer(zlib.decompress(x.as_py()), np.uint8) for x in arrays)
            if piece.as_py() == current:
                twice = twice | own_twice | (once & own_once)
                once = once | own_once
            else:
                if current is not None:
                    yield output()
                current, once, twice = piece.as_py(), own_once, own_twice
    if current is not None:
        yield output()


def build_repeat_filter(keys: DataFrame, times: int = 2, n_keys: int | None = None) -> Broadcast:
    """Filter of the values that may occur twice (or once, with ``times=1``) in the single LONG column of ``keys``.

    ``n_keys`` is about how many rows there are; they are counted where it is not
    given.  The driver receives the merged filter only.  Nulls are ignored.
    """
    keep_batches_small(keys.sparkSession)
    bits = filter_bits(keys.count() if n_keys is None else n_keys)
    store = Warehouse.for_run(keys.sparkSession, "key-filter")
    # Stored, so that no task needs two Python processes, one to build and one to merge.
    parts = store.save(keys.mapInArrow(lambda batches: _task_filter(batches, bits), "piece int, once binary, twice binary"), "tasks")
    merged = parts.repartition("piece").sortWithinPartitions("piece").mapInArrow(
        lambda batches: _merged_pieces(batches, times), "piece int, named binary")
    pieces = {r.piece: r.named for r in merged.collect()}
    empty = zlib.compress(bytes((1 << PIECE_BITS) // 8), 1)
    return keys.sparkSession.sparkContext.broadcast([bytes(pieces.get(i, empty)) for i in range(1 << (bits - PIECE_BITS))])


def is_named(keys: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Which of an array's keys the unpacked bits of a filter name."""
    bits = len(packed).bit_length() + 2  # eight bits a byte, and the length is a power of two
    hit = np.ones(len(keys), dtype=bool)
    for at in _positions(keys, bits):
        hit &= (packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return hit


def unpack(packed: Broadcast) -> np.ndarray:
    """The bits of a filter, eight in a byte."""
    return np.concatenate([np.frombuffer(zlib.decompress(piece), np.uint8) for piece in packed.value])


def may_repeat(key: Column, repeated: Broadcast) -> Column:
    """Whether a LONG key may be one of those that the filter ``repeated`` was built for."""

    def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        named = unpack(repeated)
        for keys in batches:
            yield pa.array(is_named(keys.fill_null(0).to_numpy(zero_copy_only=False), named))

    # Annotations as objects: postponed ones cannot be resolved from a nested function.
    probe.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(probe, "boolean")(key)
