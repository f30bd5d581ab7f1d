"""Which articles a stream has seen: stored keys that are merged from time to time.

Every batch adds its new keys as one run.  Sixteen runs of one size are merged into
a run of the next size, cut into buckets by a hash of the key.  A batch thus reads a
few runs, however many batches came before, and of merged ones only the buckets that
its own keys fall in; a key is rewritten once per size.

Runs are named by the batches they cover, so a batch that is replayed after a stop
writes the same runs again and never reads its own.  Merged runs leave the smaller
ones in place; expiring those is left to the operator of the store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse

KEY = ("ticker", "id")
RUNS_PER_MERGE = 16
BUCKETS = 64
SCHEMA = "ticker string, id string, bucket int"


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int").alias("bucket")


class SeenKeys:
    """The (ticker, id) keys of all batches of one stream."""

    def __init__(self, warehouse: Warehouse, name: str = "seen_keys"):
        self.warehouse = warehouse
        self.name = name
        self.empty = warehouse.spark.createDataFrame([], SCHEMA)

    def _run(self, start: int, size: int) -> str:
        return f"{self.name}/{start}-{start + size}"

    def runs(self, start: int, size: int) -> list[str]:
        """The largest stored runs that cover ``size`` batches from ``start``; batches without data have none."""
        if self.warehouse.exists(self._run(start, size)):
            return [self._run(start, size)]
        part = size // RUNS_PER_MERGE
        return [run for at in range(start, start + size, part) for run in self.runs(at, part)] if part else []

    def runs_before(self, batch_id: int) -> list[str]:
        """The runs that cover all batches before ``batch_id``."""
        found, start, size = [], 0, 1
        while size * RUNS_PER_MERGE <= batch_id:
            size *= RUNS_PER_MERGE
        while start < batch_id:
            while start + size > batch_id:
                size //= RUNS_PER_MERGE
            found += self.runs(start, size)
            start += size
        return found

    def _read(self, runs: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, (self.warehouse.load(r, self.empty.schema) for r in runs), self.empty)

    def before(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Keys of earlier batches, from the buckets that the keys of ``rows`` fall in."""
        runs = self.runs_before(batch_id)
        if not runs:
            return self.empty.select(*KEY)
        needed = [r.bucket for r in rows.select(_bucket()).distinct().collect()]
        return self._read(runs).where(F.col("bucket").isin(needed)).select(*KEY)

    def add(self, batch_id: int, new: DataFrame) -> None:
        """Store a batch's new keys, and merge the runs that it completes."""
        self.warehouse.save(new.select(*KEY, _bucket()), self._run(batch_id, 1))
        stop, size = batch_id + 1, RUNS_PER_MERGE
        while stop % size == 0:
            # Parts of the last merge only: a run that an earlier attempt left unfinished is written again.
            part = size // RUNS_PER_MERGE
            runs = [run for at in range(stop - size, stop, part) for run in self.runs(at, part)]
            self.warehouse.save(self._read(runs).repartition("bucket"), self._run(stop - size, size), partition_by=["bucket"])
            size *= RUNS_PER_MERGE
