"""Near-duplicate vectors: classes of embeddings with a cosine similarity of 0.95 or more.

An epsilon grid order join.  Vectors of length one are as far apart as their cosine
says, so similar ones lie within a distance epsilon.  They are sorted by their cell
in a grid of that width on the leading principal dimensions and cut into intervals
of the sequence.  Spark pairs intervals whose boxes come within epsilon; within a
pair, both sequences are halved again and again, skipping distant halves, down to
blocks that are compared at once.  There, the leading dimensions and what is left
of each vector's length bound the cosine; pairs that may reach it are computed in
full, in double precision.  Every link is found, and none below the limit.

The principal dimensions are fitted on a random sample of ``SAMPLE`` vectors; they
decide about the time it takes, never about a link.  Vectors that differ little in
all leading dimensions can't be kept apart, and the join is then quadratic.

Equal vectors are compared as one and counted as many.  A task returns a count and
one link per vector, never all pairs.  Vectors that are null, empty or zero or hold
null or non-finite components have no links, nor do vectors of different lengths.
Repeated rows are linked like any equal vectors; a null id never names a class that
has another id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_row_number
from ..sources.warehouse import Warehouse
from .components import connected_components

LEAST_COSINE = 0.95
EPSILON = (2 - 2 * LEAST_COSINE) ** 0.5
SAMPLE = 20_000
# Dimensions of the grid, and what share of the variance those that bound a cosine hold.
GRID_DIMENSIONS = 6
BOUNDING_SHARE = 0.5
# Vectors in an interval: two intervals take under 400 MB at a thousand dimensions.
INTERVAL = 20_000
BLOCK = 512
ROUNDING = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, as squares of very large or small components leave the range of a double.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_dimensions(vectors: np.ndarray) -> np.ndarray:
    """Directions of largest variance, as columns, until they hold the bounding share; at least those of the grid."""
    variance, directions = np.linalg.eigh(np.cov(_unit(vectors).T).reshape(vectors.shape[1], -1))
    shares = np.cumsum(variance[::-1]) / max(variance.sum(), 1e-300)
    return directions[:, ::-1][:, :max(GRID_DIMENSIONS, 1 + int(np.searchsorted(shares, BOUNDING_SHARE)))]


def _lead(vectors: list[np.ndarray], basis: np.ndarray) -> np.ndarray:
    """Each unit vector in the leading dimensions, then the length of its rest; only the rest for other sizes than the basis has."""
    lead = np.zeros((len(vectors), max(basis.shape[1], GRID_DIMENSIONS) + 1))
    lead[:, -1] = 1
    known = [i for i, v in enumerate(vectors) if len(v) == len(basis)]
    if known:
        place = np.array([vectors[i] for i in known]) @ basis
        lead[known, :basis.shape[1]] = place
        lead[known, -1] = np.sqrt(np.maximum(0, 1 - (place ** 2).sum(axis=1)))
    return lead


def _place(batches: Iterator[pa.RecordBatch], basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds to each vector its place in the grid's dimensions and its cell, as a name that sorts like the cell."""
    for batch in batches:
        vectors = [_unit(np.array([v.as_py()], np.float64))[0] for v in batch.column("vector")]
        place = _lead(vectors, basis)[:, :GRID_DIMENSIONS]
        cells = [c.tobytes() for c in (np.floor(place / EPSILON) + 128).astype(np.uint8)]
        places = pa.ListArray.from_arrays(np.arange(0, place.size + 1, GRID_DIMENSIONS, dtype=np.int32), place.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, places, pa.array(cells, pa.binary())],
                                         names=[*batch.schema.names, "place", "cell"])


def _interval_pairs(placed: DataFrame) -> DataFrame:
    """``interval, other`` of all intervals whose boxes come within epsilon, the smaller first, and each with itself.

    Only intervals that share a cell or neighbour in the first dimension meet.
    """
    boxes = placed.groupBy("interval").agg(
        *(f(F.col("place")[i]).alias(f"{name}{i}") for i in range(GRID_DIMENSIONS) for name, f in (("low", F.min), ("high", F.max))))

    def cell(edge: str) -> Column:
        return F.floor(F.col(edge) / EPSILON)

    others = boxes.select(*(F.col(c).alias(f"other_{c}") for c in boxes.columns))
    near = boxes.withColumn("cell", F.explode(F.sequence(cell("low0") - 1, cell("high0") + 1))).join(
        others.withColumn("cell", F.explode(F.sequence(cell("other_low0"), cell("other_high0")))), "cell")
    gaps = [F.greatest(F.lit(0.0), F.col(f"low{i}") - F.col(f"other_high{i}"), F.col(f"other_low{i}") - F.col(f"high{i}"))
            for i in range(GRID_DIMENSIONS)]
    apart = sum((g * g for g in gaps), F.lit(0.0))
    return (near.where((F.col("interval") <= F.col("other_interval")) & (apart <= EPSILON ** 2 + ROUNDING))
            .select("interval", F.col("other_interval").alias("other")).distinct())


class Sequence:
    """Vectors in grid order, with their leading dimensions."""

    def __init__(self, nodes: list[int], copies: list[int], vectors: list[np.ndarray], basis: np.ndarray):
        self.nodes, self.copies = np.array(nodes, np.int64), np.array(copies, np.int64)
        vectors = [_unit(v[None].astype(np.float64))[0] for v in vectors]
        self.sizes = np.array(list(map(len, vectors)))
        self.vectors = np.zeros((len(vectors), self.sizes.max()))
        for row, vector in zip(self.vectors, vectors):
            row[:len(vector)] = vector
        self.lead = _lead(vectors, basis).astype(np.float32)
        self.links = np.zeros(len(nodes), np.int64)
        self.classes = np.array(nodes, np.int64)


def _close_blocks(a: Sequence, b: Sequence, i: int, k: int, j: int, m: int) -> Iterator[tuple[int, int, int, int]]:
    """Blocks ``i..k`` of one and ``j..m`` of the other sequence, halved until small, without those provably distant."""
    if a is b and i > j:
        return  # seen from the other side
    one, other = a.lead[i:k, :-1], b.lead[j:m, :-1]
    gap = np.maximum(0, np.maximum(one.min(axis=0) - other.max(axis=0), other.min(axis=0) - one.max(axis=0)))
    if (gap ** 2).sum() > EPSILON ** 2 + ROUNDING:
        return
    if max(k - i, m - j) <= BLOCK:
        yield i, k, j, m
        return
    halves = [[(low, (low + high) // 2), ((low + high) // 2, high)] if high - low > BLOCK else [(low, high)]
              for low, high in ((i, k), (j, m))]
    for i, k in halves[0]:
        for j, m in halves[1]:
            yield from _close_blocks(a, b, i, k, j, m)


def join_sequences(a: Sequence, b: Sequence) -> None:
    """Count every vector's links between two sequences (or within one) and give linked vectors a common class."""
    for i, k, j, m in _close_blocks(a, b, 0, len(a.nodes), 0, len(b.nodes)):
        # What the rest of two vectors adds to their cosine is at most the product of its lengths.
        one, other = np.nonzero(a.lead[i:k] @ b.lead[j:m].T >= LEAST_COSINE - ROUNDING)
        one, other = one + i, other + j
        if a is b:
            one, other = one[one < other], other[one < other]
        for at in range(0, len(one), BLOCK * 16):
            x, y = one[at:at + BLOCK * 16], other[at:at + BLOCK * 16]
            width = min(a.vectors.shape[1], b.vectors.shape[1])
            cosine = np.einsum("ij,ij->i", a.vectors[x, :width], b.vectors[y, :width])
            linked = (cosine >= LEAST_COSINE) & (a.sizes[x] == b.sizes[y])
            x, y = x[linked], y[linked]
            if len(x):
                np.add.at(a.links, x, b.copies[y])
                np.add.at(b.links, y, a.copies[x])
                _merge(a.classes, b.classes, x, y)


def _merge(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give all vectors whose classes meet in a link the smallest of these classes."""
    while True:
        one, other = a[x], b[y]
        apart = one != other
        if not apart.any():
            return
        low, high = np.minimum(one, other)[apart], np.maximum(one, other)[apart]
        order = np.lexsort((low, high))
        high, first = np.unique(high[order], return_index=True)
        low = low[order][first]
        for classes in ((a,) if a is b else (a, b)):
            at = np.minimum(np.searchsorted(high, classes), len(high) - 1)
            hit = high[at] == classes
            classes[hit] = low[at[hit]]


def _search(batches: Iterator[pa.RecordBatch], basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Join the sequences of each run of rows with the same ``pair``; a run may span batches."""

    def links(sides: dict[int, tuple[list, list, list]]) -> pa.RecordBatch:
        sequences = [Sequence(*sides[i], basis) for i in sorted(sides)]
        join_sequences(sequences[0], sequences[-1])
        linked = [(s.nodes[s.links > 0], s.classes[s.links > 0], s.links[s.links > 0]) for s in sequences]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*linked)], names=["node", "other", "links"])

    pair, sides = None, {}
    for batch in batches:
        vectors = batch.column("vector")
        values, offsets = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
        rows = zip(*(batch.column(c).to_pylist() for c in ("pair", "interval", "node", "copies")), offsets, offsets[1:])
        for row_pair, interval, node, copies, start, end in rows:
            if row_pair != pair:
                if sides:
                    yield links(sides)
                pair, sides = row_pair, {}
            for column, value in zip(sides.setdefault(interval, ([], [], [])), (node, copies, values[start:end])):
                column.append(value)
    if sides:
        yield links(sides)


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vector_classes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Counted are other rows with a similar vector; the class is named by its smallest id, which is the one kept.
    """
    spark = vectors.sparkSession
    store = Warehouse.for_run(spark, "vector-join")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    # Equal vectors share two hashes, 96 bits together.
    name = [F.xxhash64("vector").alias("name"), F.hash("vector").alias("check")]
    usable = rows.where(_usable("vector")).select("vec_id", "vector", *name)
    distinct = store.save(usable.groupBy("name", "check").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector")), "distinct")

    share = min(1.0, SAMPLE / max(1, distinct.count()))
    sample = [r.vector for r in distinct.select("vector").sample(share, seed=1).collect()]
    sizes = [len(v) for v in sample]
    commonest = [v for v in sample if len(v) == max(set(sizes), key=sizes.count)]
    basis = principal_dimensions(np.array(commonest, np.float64)) if len(commonest) > 1 else np.zeros((0, GRID_DIMENSIONS))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema) + ", place array<double>, cell binary"
    placed = global_row_number(distinct.mapInArrow(lambda b: _place(b, basis), schema), ["cell", "name", "check"], store, "node")
    placed = store.save(placed.withColumn("interval", F.floor((F.col("node") - 1) / INTERVAL)), "placed")
    pairs = _interval_pairs(placed).withColumn("pair", F.xxhash64("interval", "other"))
    members = store.save(pairs.select("pair", F.explode(F.array_distinct(F.array("interval", "other"))).alias("interval")), "pairs")
    found = store.save(placed.select("interval", "node", "copies", "vector").join(members, "interval")
                       .repartition(F.col("pair")).sortWithinPartitions("pair", "interval", "node")
                       .mapInArrow(lambda b: _search(b, basis), "node long, other long, links long"), "found")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = store.save(connected_components(found.select("node", "other"), store), "components")
    known = placed.select("node", "name", "check", "copies", "first_id").join(counts, "node", "left").join(classes, "node", "left")
    known = store.save(known.select("name", "check", "first_id", F.coalesce("component", "node").alias("component"),
                                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "known")
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = usable.select("vec_id", "name", "check").join(known.join(names, "component"), ["name", "check"]).select(
        "vec_id", "n_links", "component_id")
    alone = rows.where(~_usable("vector")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
