"""Tables that micro-batches merge into, one part at a time.

A hash of the ticker deals the rows into a fixed number of parts, each a partition of
the table, so the number of files does not grow with the tickers.  A batch reads and
rewrites only the parts of the tickers it holds.  It first stores its merged rows
under its own number, then replaces the partitions from there.  A batch that is
replayed after a stop finds those rows and replaces the partitions again, whatever
state the stop left them in.

With ``within``, a table is also partitioned by that column.  Partitions that a merge
has no rows for stay as they are, so rows that never change need not be written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..sources.warehouse import Warehouse

PART = "part"
PARTS = 64


def _part() -> Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(PARTS)).cast("int").alias(PART)


def replace_parts(warehouse: Warehouse, name: str, rows: DataFrame, within: str | None = None, dynamic: bool = True) -> None:
    """Write ``rows`` in place of the partitions they fall in, or of the whole table."""
    folders = [within, PART] if within else [PART]
    # Rebalanced: a part that holds a very large ticker is written by several tasks.
    warehouse.save(rows.select("*", _part()).hint("rebalance", *folders), name, partition_by=folders, dynamic=dynamic)


def create_table(warehouse: Warehouse, name: str, rows: DataFrame, within: str | None = None) -> None:
    """Store the first version of a merged table, unless it is there."""
    if not warehouse.exists(name):
        replace_parts(warehouse, name, rows, within, dynamic=False)


def read_merged(warehouse: Warehouse, name: str, schema: StructType, tickers: DataFrame | None = None) -> DataFrame:
    """The rows of a merged table; with ``tickers``, only of the parts that those fall in."""
    # Named in the schema, as an empty table has no partitions to tell it from.
    rows = warehouse.load(name, StructType([*schema.fields, StructField(PART, IntegerType())]))
    if tickers is not None:
        rows = rows.where(F.col(PART).isin([r[PART] for r in tickers.select(_part()).distinct().collect()]))
    return rows.select(*schema.names)


def merge_batch(warehouse: Warehouse, name: str, changes: DataFrame, batch_id: int,
                merge: Callable[[DataFrame, DataFrame], DataFrame], within: str | None = None) -> None:
    """Replace the partitions that ``merge(stored rows, changes)`` has rows in; it gets all rows of the parts in ``changes``."""
    staged = f"{name}_batches/{batch_id}"
    if not warehouse.exists(staged):
        schema = changes.schema
        changes = warehouse.save(changes, f"{name}_changes/{batch_id}")
        stored = read_merged(warehouse, name, schema, changes)
        warehouse.save(merge(stored, changes).select(*schema.names), staged)
    replace_parts(warehouse, name, warehouse.load(staged, changes.schema), within)
