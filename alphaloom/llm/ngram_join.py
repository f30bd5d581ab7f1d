"""Near-duplicate documents: a Jaccard join on sets of five-word shingles.

Two documents are linked when their sets have a similarity of 0.8 or more; the
classes are the connected components of the links.

Links are found by T-occurrence search: a document similar enough to a query
must occur in at least T of the inverted lists of the query's shingles.  As in
DivideSkip, the short lists are merged, which leaves few candidates, and the
long ones are only probed for those.  Very common passages make long lists and
so cost next to nothing.

The search is divided over shards.  A document goes to ``SHARD_KEYS`` shards,
each named by the minima of its set under two hash functions; two documents of
similarity 0.8 miss each other in all of them once in a billion pairs.  Only
documents that meet another one somewhere are shuffled, equal sets go as one, of
shards with the same members one is searched, and a shard too large for a task is
searched in pairs of blocks.  A shard returns a
link from each document to its class there, never all pairs.

Words are lower-cased (A-Z) runs of characters other than ASCII white space.  A
text of fewer than five words is one shingle; a text without words, or a null
one, has an empty set and no links.  Repeated rows are linked like any equal
texts; a null id never names a class that has another id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .batches import keep_batches_small
from .components import connected_components
from .repeat_filter import build_repeat_filter, is_named, may_repeat
from .repeat_filter import unpack as unpack_filter

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SHARD_KEYS = 20
# Shingles searched in one task: under 100 MB with the inverted lists.
BLOCK_SHINGLES = 1_000_000
# With so many candidates, merging the long lists costs less than probing them.
MERGE_ALL_FROM = 20

_random = np.random.default_rng(5)
BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
KEY_FACTORS = _random.integers(0, 2**64, 2 * SHARD_KEYS, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 2**64))


@lru_cache(maxsize=4)
def base_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base of the rolling hash and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(length, b, np.uint64)) for b in (BASE, INVERSE_BASE))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingles(text: bytes) -> np.ndarray:
    """The set of shingles of a text in UTF-8, as sorted 64-bit hashes."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    powers, inverse = base_powers(1 << max(16, len(joined).bit_length()))
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[joined] * powers[:len(joined)], out=sums[1:])
    spaces = np.flatnonzero(joined == 0x20)
    width = min(SHINGLE_WORDS, len(words))
    starts = np.concatenate([[0], spaces + 1])[:len(words) - width + 1]
    ends = np.concatenate([spaces, [len(joined)]])[width - 1:]
    return np.unique(mix_bits((sums[ends] - sums[starts]) * inverse[starts]))


def shard_keys(found: np.ndarray) -> np.ndarray:
    """The shards of a set: one for each pair of minima."""
    if not len(found):
        return np.empty(0, np.int64)
    # In slices, as a very long text times all hash functions would fill the memory.
    least = np.min([(found[i:i + 4096, None] * KEY_FACTORS).min(axis=0) for i in range(0, len(found), 4096)], axis=0)
    first, second = least.reshape(2, SHARD_KEYS)
    return mix_bits(mix_bits(first + np.arange(SHARD_KEYS, dtype=np.uint64)) ^ second).view(np.int64)


def pack(found: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes: enough to tell the shingles of two texts apart."""
    return (found >> np.uint64(32)).astype(np.uint32).tobytes() + (found >> np.uint64(24)).astype(np.uint8).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    n = len(packed) // 5
    return (np.frombuffer(packed, np.uint32, n).astype(np.int64) << 8) | np.frombuffer(packed, np.uint8, n, 4 * n)


def _set_name(shingle_bytes: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(shingle_bytes, digest_size=8).digest(), "big", signed=True)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each document: id, row, set size, a 64-bit name of the set and its shard keys."""
    for batch in batches:
        sizes, names, keys = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py() or b"")
            sizes.append(len(found))
            names.append(_set_name(found.tobytes()))
            keys.append(shard_keys(found))
        offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_name"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
             pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *keys]))],
            names=["doc_id", "row_name", "n_shingles", "set_name", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """The sets of the rows that the filter ``wanted`` names."""
    named = unpack_filter(wanted)
    for batch in batches:
        names, packed = [], []
        for text in batch.column("text").filter(pa.array(is_named(batch.column("row_name").to_numpy(), named))):
            found = shingles(text.as_py() or b"")
            names.append(_set_name(found.tobytes()))
            packed.append(pack(found))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(packed, pa.binary())],
                                         names=["set_name", "shingles"])


def similar(overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    return 100 * overlap >= SIMILAR_PERCENT * (size_a + size_b - overlap)


def _common(members: np.ndarray, probes: np.ndarray) -> int:
    at = np.searchsorted(members, probes)
    return int((members[np.minimum(at, len(members) - 1)] == probes).sum())


def search_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join all similar sets into classes, by T-occurrence search over their inverted lists."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    owners = np.repeat(np.arange(len(order)), sizes)
    values, lists = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    postings = owners[np.argsort(lists, kind="stable")]  # the sets in each list, smallest first
    ends = np.cumsum(np.bincount(lists, minlength=len(values)))
    starts = np.concatenate([[0], ends[:-1]])
    lengths, first = ends - starts, np.cumsum(sizes) - sizes
    classes = np.arange(len(order))
    for query in range(1, len(order)):
        size = sizes[query]
        required = -(-SIMILAR_PERCENT * size // 100)
        own = lists[first[query]:first[query] + size]
        own = own[np.argsort(lengths[own], kind="stable")]
        short, long = own[:size - required + 1], own[size - required + 1:]
        if lengths[short[-1]] == 1:
            continue  # the query is alone in every short list
        merged = np.concatenate([postings[starts[i]:ends[i]] for i in short[lengths[short] > 1]])
        # Only smaller sets are looked for: each pair is seen from its larger set.
        merged = merged[(merged < query) & (100 * sizes[merged] >= SIMILAR_PERCENT * size)]
        candidates, times = np.unique(merged, return_counts=True)
        if not len(candidates):
            continue
        if len(candidates) < MERGE_ALL_FROM:
            # Binary probes: how many shingles of the long lists each candidate has.
            times = times + [_common(sets[order[c]], values[long]) for c in candidates]
        else:
            met = np.concatenate([postings[starts[i]:ends[i]] for i in long] or [postings[:0]])
            times = times + np.bincount(met, minlength=query)[candidates]
        for other in candidates[similar(times, size, sizes[candidates])]:
            if classes[other] != classes[query]:
                classes[classes == classes[query]] = classes[other]
                yield order[query], order[other]


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each run of rows with the same ``shard``; a run may span batches."""

    def links(names: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
        return [(names[a], names[b]) for a, b in search_links([unpack(s) for s in sets])]

    shard, names, sets = None, [], []
    for batch in batches:
        found = []
        # One set at a time: a batch may hold tens of megabytes.
        rows = zip(batch.column("shard").to_pylist(), batch.column("set_name").to_pylist(),
                   (s.as_py() for s in batch.column("shingles")))
        for row_shard, name, members in rows:
            if row_shard != shard:
                found += links(names, sets) if len(sets) > 1 else []
                shard, names, sets = row_shard, [], []
            names.append(name)
            sets.append(members)
        yield _link_batch(found)
    if len(sets) > 1:
        yield _link_batch(links(names, sets))


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["node", "other"])


def _row_name(doc_id: str = "doc_id", text: str = "text") -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text).cast("binary"))


def _distinct_shards(keys: DataFrame) -> DataFrame:
    """``key, blocks`` of the shards to search: those with several members, and of shards with the same members one.

    Similar sets share most of their shards, so the same few sets meet again and again.
    ``keys`` has a row for each ``set_name`` in a shard.  Members are compared by their
    number and two 64-bit sums of hashes.
    """
    members = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_name")).alias("a"),
               F.bit_xor(F.xxhash64(F.lit(1), "set_name")).alias("b")]
    shards = keys.groupBy("key").agg(F.ceil(F.sum("n_shingles") * 2 / BLOCK_SHINGLES).alias("blocks"), *members)
    return shards.where("n > 1").groupBy("n", "a", "b", "blocks").agg(F.min("key").alias("key")).select("key", "blocks")


def _classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, row_name, n_shingles, component`` of every row; documents of a class share a component."""
    keep_batches_small(docs.sparkSession)
    store = Warehouse.for_run(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        _row_name(id_col, text_col).alias("row_name"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = store.save(texts.mapInArrow(
        _describe, f"doc_id {id_type}, row_name long, n_shingles long, set_name long, keys array<long>"), "described")

    # Equal sets are one node of the graph, described by any of their documents.
    distinct = store.save(described.where("n_shingles > 0").groupBy("set_name").agg(
        F.min_by(F.struct("row_name", "n_shingles", "keys"), "row_name").alias("s")).select("set_name", "s.*"), "distinct")
    keys = distinct.select("set_name", "row_name", "n_shingles", F.explode("keys").alias("key"))
    repeated = build_repeat_filter(keys.select("key"))
    keys = store.save(keys.where(may_repeat(F.col("key"), repeated)), "keys")
    shards = store.save(_distinct_shards(keys), "shards")
    # In a shard of several blocks a set goes to each pair of blocks that its own one is in.
    own = F.pmod(F.col("set_name"), F.col("blocks"))
    pairs = F.when(F.col("blocks") == 1, F.array(F.col("key"))).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda b: F.xxhash64(F.col("key"), F.least(b, own), F.greatest(b, own))))
    members = store.save(keys.join(shards, "key").select("set_name", "row_name", F.explode(pairs).alias("shard")), "members")

    wanted = build_repeat_filter(members.select("row_name"), times=1)
    sets = texts.select("text", "row_name").mapInArrow(lambda batches: _sets(batches, wanted), "set_name long, shingles binary")
    links = store.save(members.select("set_name", "shard").join(sets, "set_name")
                       .repartition(F.col("shard")).sortWithinPartitions("shard")
                       .mapInArrow(_search_shards, "node long, other long"), "found")
    found = store.save(connected_components(links, store), "components")
    return described.drop("keys").join(found, described["set_name"] == found["node"], "left").select(
        "doc_id", "row_name", "n_shingles", F.coalesce("component", "set_name").alias("component"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row; the component is named by its smallest document id."""
    store = Warehouse.for_run(docs.sparkSession, "ngram-classes")
    classes = store.save(_classes(docs, id_col, text_col), "classes")
    linked = classes.where("n_shingles > 0")
    names = store.save(linked.groupBy("component").agg(F.min("doc_id").alias("component_id")), "names")
    return linked.join(names, "component").select("doc_id", "n_shingles", "component_id").unionByName(
        classes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without the near duplicates of others: of each class the smallest id stays.

    Documents without words all stay.  Rows that share both id and text are one
    document and stay or go together.  Only rows that may have to go are shuffled.
    """
    store = Warehouse.for_run(docs.sparkSession, "ngram-dedup")
    classes = store.save(_classes(docs, id_col, text_col).where("n_shingles > 0"), "classes")
    stays = store.save(classes.groupBy("component").agg(
        F.min_by("row_name", F.struct(F.col("doc_id").isNull(), "doc_id", "row_name")).alias("stays")), "stays")
    dropped = store.save(classes.join(stays, "component").where("row_name <> stays").select("row_name").distinct(), "dropped")
    suspects = build_repeat_filter(dropped, times=1)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       _row_name(id_col, text_col).alias("row_name"))
    rows = rows.withColumn("suspect", may_repeat(F.col("row_name"), suspects))
    return (rows.where("NOT suspect").select("doc.*")
            .unionByName(rows.where("suspect").join(dropped, "row_name", "left_anti").select("doc.*")))
