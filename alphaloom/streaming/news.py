"""Continuous news cleaning and daily sentiment.

Raw news rows land as files in arrival (``seq``) order.  The first row of each
(ticker, id) is kept.  Which keys were seen is stored (see ``seen_keys``), so a
re-delivery is dropped however many batches later it comes: each batch reduces its own
rows to the first of each key, in a hash aggregation, and drops the keys of earlier
batches with an anti-join.  Only keys take part in that; the texts are read once the
repeats are known, and written once.  Everything runs in the JVM.

A batch writes its rows under its own number and reads only what earlier batches
wrote.  Replayed after a stop, it overwrites its own rows with the same ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sentiment
from ..operators.news import CLEAN_NEWS_COLUMNS, normalize_news_dates
from ..sources.schemas import CLEAN_NEWS, NEWS_RAW
from ..sources.warehouse import Warehouse
from .seen_keys import SeenKeys

DAILY_PARTS = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
                            T.StructField("sent_sum", T.DoubleType()), T.StructField("sent_count", T.LongType()),
                            T.StructField("batch", T.LongType()), T.StructField("month", T.StringType())])
DAILY = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
                      T.StructField("sent_mean", T.DoubleType()), T.StructField("sent_sum", T.DoubleType()),
                      T.StructField("sent_count", T.LongType()), T.StructField("month", T.StringType())])
BATCH = "batch"
CLEAN_NEWS_BATCHES = T.StructType([*CLEAN_NEWS.fields, T.StructField(BATCH, T.LongType())])


def _save_batch(rows: DataFrame, warehouse: Warehouse, name: str, batch_id: int, *partitions: str) -> None:
    """Write a batch's partition of a table, replacing what an earlier attempt left there."""
    if partitions:
        rows = rows.hint("rebalance", *partitions)
    warehouse.save(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), name, partition_by=[BATCH, *partitions], dynamic=True)


def _before(warehouse: Warehouse, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What earlier batches wrote to a table."""
    if not warehouse.has_partitions(name):
        return warehouse.spark.createDataFrame([], schema)
    return warehouse.load(name, schema).where(F.col(BATCH) < batch_id)


def first_arrivals(batch: DataFrame, batch_id: int, warehouse: Warehouse, columns: list[str]) -> DataFrame:
    """The first row of every (ticker, id) that no earlier batch held, with ``columns``; remembers the new keys."""
    keys = SeenKeys(warehouse)
    seen = keys.before(batch_id, batch).select(F.col("ticker").alias("_ticker"), F.col("id").alias("_id"))
    new = batch.groupBy("ticker", "id").agg(F.min("seq").alias("seq")).join(
        seen, F.col("ticker").eqNullSafe(F.col("_ticker")) & F.col("id").eqNullSafe(F.col("_id")), "left_anti")
    new = warehouse.save(new, f"first_arrivals/{batch_id}")
    keys.add(batch_id, new)
    # Repeats are few as a rule: stored, they are known to be small enough to send out, and the texts stay where they are.
    repeats = warehouse.save(batch.select("seq").join(new, "seq", "left_anti"), f"repeats/{batch_id}")
    return batch.where("seq IS NOT NULL").select("seq", "ticker", "id", *columns).join(repeats, "seq", "left_anti")


def run_news_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, files_per_batch: int | None,
                    apply_batch: Callable[[DataFrame, int], None]) -> None:
    """Give everything that landed since the checkpoint to ``apply_batch``: at once, or so many files at a time."""
    reader = spark.readStream.schema(NEWS_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source_dir).writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def run_stream_clean_news(spark: SparkSession, source_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Append everything landed so far, cleaned, to the table ``clean_news`` and return the table."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        columns = ["published_utc", "title", "description", "article_url"]
        clean = normalize_news_dates(first_arrivals(batch, batch_id, warehouse, columns)).where(F.col("date").isNotNull())
        _save_batch(clean.select(*CLEAN_NEWS_COLUMNS), warehouse, "clean_news", batch_id)

    run_news_stream(spark, source_dir, checkpoint_dir, files_per_batch, apply_batch)
    if not warehouse.has_partitions("clean_news"):
        return spark.createDataFrame([], CLEAN_NEWS)
    return warehouse.load("clean_news", CLEAN_NEWS_BATCHES).drop(BATCH)


def run_stream_daily_sentiment(spark: SparkSession, source_dir: str, scores: DataFrame, warehouse: Warehouse,
                               checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the stored table ``daily_sentiment`` current as articles arrive, late ones included.

    Each batch's new articles are scored against the static label table and their
    sums per day are stored.  Only the months they fall in are then summed again,
    over all batches so far, and replaced in the daily table.
    """
    # The label table is static: reduce it to one label per id once, and store it.
    labels = warehouse.save(sentiment.latest_label_per_article(scores), "article_labels")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        clean = normalize_news_dates(first_arrivals(batch, batch_id, warehouse, ["published_utc"])).where(F.col("date").isNotNull())
        daily = sentiment.daily_sentiment(sentiment.attach_labels(clean, labels))
        parts = warehouse.save(daily.select("ticker", "date", "sent_sum", "sent_count",
                                            F.date_format("date", "yyyy-MM").alias("month")), f"new_parts/{batch_id}")
        changed = parts.select("month").distinct()
        earlier = _before(warehouse, "daily_parts", DAILY_PARTS, batch_id).join(changed, "month", "left_semi")
        total = (earlier.select(*parts.columns).unionByName(parts).groupBy("ticker", "date", "month")
                 .agg(F.sum("sent_sum").alias("sent_sum"), F.sum("sent_count").alias("sent_count")))
        _save_batch(parts, warehouse, "daily_parts", batch_id, "month")
        warehouse.save(total.select("ticker", "date", (F.col("sent_sum") / F.col("sent_count")).alias("sent_mean"),
                                    "sent_sum", "sent_count", "month").hint("rebalance", "month"),
                       "daily_sentiment", partition_by=["month"], dynamic=True)

    run_news_stream(spark, source_dir, checkpoint_dir, files_per_batch, apply_batch)
    if not warehouse.has_partitions("daily_sentiment"):
        return spark.createDataFrame([], DAILY).drop("month")
    return warehouse.load("daily_sentiment", DAILY).drop("month")
