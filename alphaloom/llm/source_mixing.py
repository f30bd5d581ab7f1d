"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Within a source each document gets
a rate (how often it should appear, 0 to ``MAX_COPIES``) so that the rates add up
to the target and stay as close as possible, in relative entropy, to taking each
document once.  The solution tilts the rate of a document exponentially by its
size; the tilt of each source is the root of a convex dual, found by Newton
iterations whose sums Spark computes over all documents.

Rates are rounded to whole copies along the documents ordered by size: a document
gets a copy whenever the running sum of rates passes a whole number.  A source's
words so miss its target by less than its largest document, and by far less with
the best of several beginnings of the sum.  Reruns agree.

Nothing but one row per source reaches the driver.  A null source is a source of
its own, after all others; null sizes count as 0.  Documents without words keep
one copy.  Repeated rows are documents like any others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)
# Documents of one source and size are numbered in so many groups, as one size may hold a third of all rows.
GROUPS_PER_SIZE = 256
# Where a source's running sum may begin.  None is a whole number, so that whole rates stay whole.
OFFSETS = tuple((i + 0.5) / 64 for i in range(64))
MAX_ITERATIONS = 40
TOLERANCE = 1e-5


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def word_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, share: float = 1.0) -> list[float]:
    """Words to take from each source: ``share`` of all words, split by weight.

    The weights repeat over the sources in order.  No target exceeds
    ``MAX_COPIES`` times its source's size; what is left over is split by weight
    among the other sources, until none is above.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = share * sum(sizes), set(range(len(sizes)))
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    while open_sources:
        per_weight = left / sum(weight[i] for i in open_sources)
        full = {i for i in open_sources if per_weight * weight[i] >= MAX_COPIES * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(MAX_COPIES * sizes[i]) if full else per_weight * weight[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


@dataclass
class _Tilt:
    """Newton's method for one source, kept inside the interval known to hold the root."""

    target: float
    most: float
    value: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    done: bool = False

    def step(self, words: float, slope: float) -> None:
        error = words - self.target
        if abs(error) <= TOLERANCE * max(self.target, 1.0):
            self.done = True
            return
        if error > 0:
            self.high = self.value
        else:
            self.low = self.value
        new = self.value - error / slope if slope > 0 else math.inf
        if not self.low < new < self.high or abs(new - self.value) > 4 * (1 + abs(self.value)):
            if math.isinf(self.low) or math.isinf(self.high):
                new = self.value - math.copysign(1 + abs(self.value), error)
            else:
                new = (self.low + self.high) / 2
        self.value = new


def _rate(tilt: Column, relative_size: Column) -> Column:
    """1 without tilt, towards ``MAX_COPIES`` with a large one and 0 with a large negative one."""
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(-F.least(F.greatest(tilt * relative_size, F.lit(-700.0)), F.lit(700.0))))


def _balance(sizes: DataFrame, targets: list[float]) -> list[float]:
    """The tilt of each source.  ``sizes``: ``source_no, size, relative_size, n`` for each distinct size."""
    spark = sizes.sparkSession
    totals = {r["source_no"]: r["words"] for r in
              sizes.groupBy("source_no").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    tilts = [_Tilt(t, MAX_COPIES * totals.get(i, 0)) for i, t in enumerate(targets)]
    for t in tilts:
        if t.target >= t.most * (1 - TOLERANCE):
            t.value, t.done = math.inf, True
    for _ in range(MAX_ITERATIONS):
        if all(t.done for t in tilts):
            break
        current = spark.createDataFrame([(i, t.value) for i, t in enumerate(tilts) if not t.done],
                                        "source_no int, tilt double")
        rate = _rate(F.col("tilt"), F.col("relative_size"))
        words = F.col("n") * F.col("size")
        # One row per source: bounded by the list of sources that the weights are given for.
        sums = (sizes.join(F.broadcast(current), "source_no")
                .groupBy("source_no").agg(
                    F.sum(words * rate).alias("words"),
                    F.sum(words * F.col("relative_size") * rate * (1 - rate / MAX_COPIES)).alias("slope")))
        for r in sums.collect():
            tilts[r["source_no"]].step(r["words"], r["slope"])
    return [t.value for t in tilts]


def mix_sources(docs: DataFrame, source_col: str = "source", size_col: str = "size",
                weights: Sequence[float] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """Each row of ``docs`` in a struct ``doc``, with ``source_size``, ``target`` and ``copies``."""
    spark = docs.sparkSession
    store = Warehouse.for_run(spark, "source-mixing")
    size = F.coalesce(F.col(size_col).cast("long"), F.lit(0))
    group = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith("map"))),
                   F.lit(GROUPS_PER_SIZE)).cast("int")
    counts = store.save(docs.select(F.col(source_col).alias("source"), size.alias("size"), group.alias("group"))
                        .groupBy("source", "size", "group").agg(F.count(F.lit(1)).alias("n")), "counts")
    totals = sorted(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"),
                                                 F.sum("n").alias("docs")).collect(),
                    key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = word_targets([r["words"] for r in totals], weights, share)
    sources = spark.createDataFrame(
        [(i, r["source"], r["words"], t, r["words"] / r["docs"]) for i, (r, t) in enumerate(zip(totals, targets))],
        "source_no int, source string, source_size long, target double, mean_size double")
    numbered = counts.join(F.broadcast(sources), counts["source"].eqNullSafe(sources["source"])).select(
        "source_no", "size", "group", "n",
        F.when(F.col("mean_size") > 0, F.col("size") / F.col("mean_size")).otherwise(0.0).alias("relative_size"))
    by_size = store.save(numbered.groupBy("source_no", "size", "relative_size").agg(F.sum("n").alias("n")), "sizes")
    tilts = spark.createDataFrame(list(enumerate(_balance(by_size, targets))), "source_no int, tilt double")

    # The running sum of rates: up to each size of a source, then up to each group of that size.
    rates = by_size.join(F.broadcast(tilts), "source_no").withColumn(
        "rate", F.when(F.col("size") == 0, 1.0).otherwise(
            F.when(F.col("tilt") == math.inf, float(MAX_COPIES)).otherwise(_rate(F.col("tilt"), F.col("relative_size")))))
    earlier = Window.partitionBy("source_no").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    by_rate = rates.select("source_no", "size", "rate",
                           F.coalesce(F.sum(F.col("n") * F.col("rate")).over(earlier), F.lit(0.0)).alias("size_start"))
    earlier = Window.partitionBy("source_no", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = store.save(numbered.join(by_rate, ["source_no", "size"]).select(
        "source_no", "size", "group", "n", "rate",
        (F.col("size_start") + F.coalesce(F.sum("n").over(earlier), F.lit(0)) * F.col("rate")).alias("start")), "groups")

    def copies_after(start: Column, n: Column | int) -> Column:
        return F.floor(start + n * F.col("rate")) - F.floor(start)

    # The words that each source would take if its running sum began a little later; the closest beginning wins.
    taken = groups.groupBy("source_no").agg(F.array(*(
        F.sum(F.col("size") * copies_after(F.col("start") + offset, F.col("n"))) for offset in OFFSETS)).alias("taken"))
    offsets = spark.createDataFrame(
        [(r["source_no"], min(zip((abs(t - targets[r["source_no"]]) for t in r["taken"]), OFFSETS))[1])
         for r in taken.collect()], "source_no int, offset double")
    groups = groups.join(F.broadcast(offsets), "source_no").drop("n")

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       F.col(source_col).alias("source"), size.alias("size"), group.alias("group"))
    rows = rows.join(F.broadcast(sources.drop("mean_size")), rows["source"].eqNullSafe(sources["source"])).drop("source")
    place = F.row_number().over(Window.partitionBy("source_no", "size", "group").orderBy(
        F.xxhash64(*(F.col(f"doc.`{c}`") for c, kind in docs.dtypes if not kind.startswith("map")))))
    before = F.col("start") + F.col("offset") + (F.col("place") - 1) * F.col("rate")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.least(copies_after(before, 1), F.lit(MAX_COPIES)))
    return (rows.withColumn("place", place).join(groups, ["source_no", "size", "group"])
            .select("doc", "source_size", "target", copies.cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of the mix with all columns of ``docs``: each document as often as it has copies."""
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix_sources(sized).select("doc.row", repeats.alias("copy")).select("row.*")
