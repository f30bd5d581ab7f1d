"""How many documents go to Python at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

# Documents run to a few kilobytes each, so that Spark's default of ten thousand rows takes hundreds of megabytes
# once a batch is unpacked and its results are built.
ROWS_PER_BATCH = 1_000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_batches_small(spark: SparkSession) -> None:
    """Lower the session's batch size for Python functions, unless it is lower already."""
    current = int(spark.conf.get(SETTING))
    if current <= 0 or current > ROWS_PER_BATCH:
        spark.conf.set(SETTING, str(ROWS_PER_BATCH))


def text_groups(texts: pa.Array, most_bytes: int) -> Iterator[list[bytes]]:
    """The texts in order, null ones as empty, in groups of up to ``most_bytes``; a longer text is a group by itself."""
    group, size = [], 0
    for text in texts:
        data = text.as_py() or b""
        if group and size + len(data) > most_bytes:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield group
