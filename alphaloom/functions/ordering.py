"""Distributed global numbering.

``row_number()`` over an unpartitioned window pulls every row into one task.
``global_row_number`` instead range-partitions the rows by the sort key, stores
them once with their place in their partition, counts the stored partitions and
adds the rows of all earlier ones.  Counting what is stored matters: a second run
of the same shuffle may deal the rows into other partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse


def global_row_number(df: DataFrame, order: list[str | Column], warehouse: Warehouse, name: str = "row_no") -> DataFrame:
    """Number all rows 1..n by ``order`` (ascending keys, which must identify a row).

    After range partitioning and an in-partition sort, ``monotonically_increasing_id``
    holds the partition in its upper bits and the row's place in it in its lower 33.
    The ranged rows are stored in ``warehouse`` as ``<name>_ranges``.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    place = F.monotonically_increasing_id()
    located = warehouse.save(
        df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn("_place", place),
        f"{name}_ranges").withColumn("_part", F.shiftright(F.col("_place"), 33))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the offset table is bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1)
    return (located.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local).cast("long")).drop("_part", "_place", "_offset"))
