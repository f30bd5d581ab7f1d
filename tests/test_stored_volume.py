"""What jobs and merges shuffle and write: no more than their rows call for."""

import datetime as dt
import os

from pyspark.sql import functions as F

from alphaloom.operators import upsert
from alphaloom.plans import jobs
from alphaloom.plans.sweep import sweep_backtests
from alphaloom.sources.raw import RawInputs
from alphaloom.sources.schemas import NEWS_RAW
from alphaloom.sources.warehouse import Warehouse, list_children
from alphaloom.streaming import merge
from alphaloom.streaming.news import first_arrivals


def _files(folder):
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def _news(spark, rows, origin):
    # Made-up articles for the test.
    clean = spark.createDataFrame([(t, i, dt.datetime(2025, 1, 3), dt.date(2025, 1, 3), title, None, "") for t, i, title in rows],
                                  "ticker string, id string, published_utc timestamp, date date, title string, "
                                  "description string, article_url string")
    stored = upsert.history_news(clean).withColumn("origin", F.lit(origin))
    if origin == "pages":
        arrival = F.struct(F.lit(dt.datetime(2025, 1, 4)).alias("fetched_at"), F.lit(1).cast("long").alias("request_id"),
                           F.lit(1).alias("page_no"), F.lit(1).alias("pos"), F.lit(1).cast("long").alias("page_id"))
        stored = stored.withColumn("_arrival", arrival)
    return stored.select(*upsert.STORED_NEWS_COLUMNS)


def test_a_merged_table_has_no_folder_per_ticker(spark):
    wh = Warehouse.for_run(spark, "merged-parts-test")
    rows = spark.range(500).select(F.format_string("T%03d", "id").alias("ticker"), "id")
    merge.create_table(wh, "table", rows)
    assert len([d for d in os.listdir(wh.path("table")) if "=" in d]) <= merge.PARTS
    assert merge.read_merged(wh, "table", rows.schema).exceptAll(rows).isEmpty()


def test_merging_pages_leaves_the_files_of_history_alone(spark):
    wh = Warehouse.for_run(spark, "merged-news-test")
    history = _news(spark, [("AAA", "a", "old"), ("AAA", None, "no id"), ("BBB", "b", "old")], "history")
    merge.create_table(wh, "news", history, within="origin")
    before = _files(wh.path("news"))
    pages = _news(spark, [("AAA", "a", "new"), ("AAA", None, "new"), ("AAA", "c", "new")], "pages")
    merge.merge_batch(wh, "news", pages, 0, upsert.merge_news, within="origin")
    assert before < _files(wh.path("news"))
    found = merge.read_merged(wh, "news", history.schema).select("ticker", "id", "title").collect()
    assert {tuple(r) for r in found} == {("AAA", "a", "old"), ("AAA", None, "no id"), ("BBB", "b", "old"), ("AAA", "c", "new")}
    assert len(found) == 4


def test_finding_first_arrivals_stores_no_text(spark):
    wh = Warehouse.for_run(spark, "first-arrivals-test")
    # Made-up feed rows for the test; the third repeats the first.
    rows = spark.createDataFrame([(n, "AAA", i, "2025-01-03T10:00:00Z", f"title {n}", None, "", None, "pub", ["AAA"], [])
                                  for n, i in ((1, "a"), (2, "b"), (3, "a"))], NEWS_RAW)
    assert sorted(r.title for r in first_arrivals(rows, 0, wh, ["title"]).collect()) == ["title 1", "title 2"]
    assert set(wh.load("first_arrivals/0").columns) == {"ticker", "id", "seq"}
    assert wh.load("repeats/0").columns == ["seq"]


def test_a_sweep_stores_its_signals_only_as_targets(spark, data_root):
    raw = RawInputs(spark, f"{data_root}/sf0.001")
    wh = Warehouse.for_run(spark, "sweep-stages-test")
    sweep_backtests(raw.bar_history, raw.news_raw, raw.article_scores, raw.strategy_configs.where("config_id <= 2"), wh)
    assert {n for n in list_children(spark, wh.root) if n.startswith("sweep")} == {"sweep_targets"}


def test_comparing_two_runs_stores_no_backtest(spark, data_root, monkeypatch):
    stored, save = [], Warehouse.save_bucketed
    monkeypatch.setattr(Warehouse, "save_bucketed", lambda self, df, name: stored.append(name) or save(self, df, name))
    jobs.vendor_revision_impact_job(spark, f"{data_root}/sf0.001")
    assert stored == ["targets", "targets"]
