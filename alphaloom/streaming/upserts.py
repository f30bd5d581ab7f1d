"""Continuous merges of landed vendor data into the stored clean tables.

Each micro-batch is merged into a stored table that any job may read (see
``merge``).  Both merges give the same table whatever the order, the batches or the
repeats in which data lands, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import upsert
from ..sources import landing
from ..sources.schemas import BAR_PAYLOADS, NEWS_PAGES
from ..sources.warehouse import Warehouse
from .merge import create_table, merge_batch, read_merged


def _run(spark: SparkSession, schema: StructType, source_dir: str, checkpoint_dir: str, files_per_batch: int | None,
         apply_batch: Callable[[DataFrame, int], None]) -> None:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source_dir).writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def run_stream_bar_upsert(spark: SparkSession, source_dir: str, history: DataFrame, warehouse: Warehouse,
                          checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge bar payloads into the table ``bars`` as they land; returns that table (with ``source``).

    ``history`` is what the table starts from, in the stored layout (see ``upsert.history_bars``).
    A late payload with an older fetch never replaces a newer one; a repeated landing changes nothing.
    """
    create_table(warehouse, "bars", history.select(*upsert.STORED_BAR_COLUMNS))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        winners = upsert.payload_winners(landing.flatten_bar_payloads(batch)).select(*upsert.STORED_BAR_COLUMNS)
        merge_batch(warehouse, "bars", winners, batch_id, upsert.merge_bars)

    _run(spark, BAR_PAYLOADS, source_dir, checkpoint_dir, files_per_batch, apply_batch)
    return read_merged(warehouse, "bars", history.select(*upsert.STORED_BAR_COLUMNS).schema)


def run_stream_news_pages_upsert(spark: SparkSession, source_dir: str, history: DataFrame, warehouse: Warehouse,
                                 checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Insert articles of news pages into the table ``news`` as they land; returns its dated rows (with ``origin``).

    ``history`` is what the table starts from, in the stored layout (see ``upsert.history_news``).
    The earliest-arrived page version of a key wins even when it lands after another one.  An
    undated one wins as well: its row stays in the table, without a date, and keeps others out.
    """
    # History rows lie apart: a merge never rewrites them.
    create_table(warehouse, "news", history.select(*upsert.STORED_NEWS_COLUMNS), within="origin")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        versions = upsert.first_page_versions(upsert.page_articles(landing.news_page_items(batch)))
        merge_batch(warehouse, "news", versions.select(*upsert.STORED_NEWS_COLUMNS), batch_id, upsert.merge_news,
                    within="origin")

    _run(spark, NEWS_PAGES, source_dir, checkpoint_dir, files_per_batch, apply_batch)
    table = read_merged(warehouse, "news", history.select(*upsert.STORED_NEWS_COLUMNS).schema)
    return table.where(F.col("date").isNotNull()).drop("_arrival")
