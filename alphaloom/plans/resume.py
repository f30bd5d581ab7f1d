"""Restartable strategy run in ticker batches.

The ticker universe is split into hash buckets; every ticker belongs to
exactly one batch and tickers never interact, so a batch's result equals the
whole run's rows for its tickers.  The raw bars and news are first staged once,
partitioned by batch, so each batch reads only its own partition; the label
table is reduced once to one label per article.  A batch commits by writing its
metrics folder, whose ``_SUCCESS`` marker the output committer creates only
when the whole write succeeded.  A restart skips committed batches (and
committed staging) and rewrites any half-written one, so no ticker is lost,
repeated or computed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..operators import sentiment
from ..sources.schemas import METRIC_COLUMNS
from ..sources.warehouse import Warehouse
from .pipeline import StrategyPipeline

DEFAULT_BATCHES = 8


def ticker_batch(n_batches: int) -> Column:
    """Batch number of a ticker: a stable hash bucket in [0, n_batches)."""
    return F.pmod(F.xxhash64(F.col("ticker")), F.lit(int(n_batches)))


def _staged(warehouse: Warehouse, name: str, raw: DataFrame, n_batches: int) -> DataFrame:
    """Raw rows written once, partitioned by batch; later reads prune to one batch."""
    if not warehouse.exists(name):
        (raw.withColumn("batch", ticker_batch(n_batches)).write.mode("overwrite")
         .partitionBy("batch").parquet(warehouse.path(name)))
    return warehouse.load(name)


def batch_path(warehouse: Warehouse, batch: int) -> str:
    return warehouse.path(f"metrics_batches/batch={batch}")


def resume_strategy_run(raw_bars: DataFrame, raw_news: DataFrame, scores: DataFrame, warehouse: Warehouse,
                        params: StrategyParams = DEFAULT_PARAMS, n_batches: int = DEFAULT_BATCHES,
                        max_new_batches: int | None = None) -> DataFrame:
    """Run (or continue) the batched strategy; returns the stored metrics of committed batches.

    ``max_new_batches`` stops after that many newly computed batches, as an
    interruption would; calling again with the same warehouse resumes.
    """
    spark = warehouse.spark
    bars = _staged(warehouse, "staged_bars", raw_bars, n_batches)
    news = _staged(warehouse, "staged_news", raw_news, n_batches)
    if not warehouse.exists("article_labels"):
        warehouse.save(sentiment.latest_label_per_article(scores), "article_labels")
    labels = warehouse.load("article_labels")
    # Batch numbers that hold any ticker: at most n_batches small integers.
    occupied = {int(r[0]) for r in bars.select("batch").distinct().collect()}
    done_now = 0
    for batch in range(n_batches):
        if batch not in occupied or warehouse.exists(f"metrics_batches/batch={batch}"):
            continue
        if max_new_batches is not None and done_now >= max_new_batches:
            break
        stages = Warehouse(spark, warehouse.path(f"stages/batch={batch}"))
        pipe = StrategyPipeline(bars.where(F.col("batch") == batch).drop("batch"),
                                news.where(F.col("batch") == batch).drop("batch"), None, params, stages,
                                store={"targets"}, labels=labels)
        metrics = pipe.metrics.select("ticker", *METRIC_COLUMNS)
        metrics.write.mode("overwrite").parquet(batch_path(warehouse, batch))
        done_now += 1
    return stored_metrics(warehouse)


def stored_metrics(warehouse: Warehouse) -> DataFrame:
    """The committed batches' metrics as one table."""
    spark = warehouse.spark
    committed = [b for b in _batches(warehouse) if warehouse.exists(f"metrics_batches/batch={b}")]
    if not committed:
        return spark.createDataFrame([], "ticker string, " + ", ".join(f"{c} double" for c in METRIC_COLUMNS))
    return spark.read.parquet(*[batch_path(warehouse, b) for b in committed]).select("ticker", *METRIC_COLUMNS)


def _batches(warehouse: Warehouse) -> list[int]:
    from ..sources.warehouse import list_children
    names = list_children(warehouse.spark, warehouse.path("metrics_batches"))
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))
