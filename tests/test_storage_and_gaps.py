"""Numbering, stored tables and restarts at sizes and inputs where they could lose rows; feeds that lack columns."""

import datetime as dt
import json
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from alphaloom.functions.ordering import global_row_number
from alphaloom.operators import features, ledger, news, validation
from alphaloom.plans import jobs
from alphaloom.sources import landing
from alphaloom.sources.files import write_metrics_json
from alphaloom.sources.raw import read_table
from alphaloom.sources.schemas import BAR_PAYLOADS, METRIC_COLUMNS
from alphaloom.sources.warehouse import Warehouse, list_children


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_every_row_gets_its_own_number(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        wide = spark.range(0, 120_000, numPartitions=9).select(
            F.xxhash64("id").alias("key"), *[F.sha2(F.concat_ws("-", "id", F.lit(i)), 512).alias(f"filler_{i}") for i in range(4)])
        numbered = global_row_number(wide, ["key"], Warehouse.for_run(spark, "numbering-test"))
        rows = numbered.select("row_no", "key").orderBy("row_no").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.row_no for r in rows] == list(range(1, 120_001))
    assert all(a.key < b.key for a, b in zip(rows, rows[1:]))


def test_numeric_tickers_stay_text(spark, data_root, tmp_path):
    for name in ("bar_history", "bar_payloads"):
        table = read_table(spark, f"{data_root}/sf0.001", name)
        names = sorted(r.ticker for r in table.select("ticker").distinct().collect())
        renamed = F.when(F.col("ticker") == names[0], "0700").otherwise("0005")
        table.where(F.col("ticker").isin(names[:2])).withColumn("ticker", renamed).write.parquet(f"{tmp_path}/{name}.parquet")
    panel = jobs.returns_panel_after_upsert_job(spark, str(tmp_path))
    assert {r.ticker for r in panel.select("ticker").distinct().collect()} <= {"0700", "0005"} and panel.count() > 0
    assert panel.columns == list(features.PANEL_COLUMNS)


def test_bucketed_stages_leave_no_catalog_entry(spark):
    rows = spark.createDataFrame([("A", dt.date(2025, 1, 2)), ("B", dt.date(2025, 1, 3))], "ticker string, date date")
    stored = Warehouse.for_run(spark, "bucket-test").save_bucketed(rows, "series")
    assert stored.count() == 2 and "Exchange" not in stored.groupBy("ticker").count()._jdf.queryExecution().executedPlan().toString()
    assert not spark.catalog.listTables("alphaloom")


def test_a_stopped_run_continues_where_it_stopped(spark, data_root, tmp_path):
    for name in ("bar_history", "news_raw", "article_scores"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path)
    done = jobs.resume_strategy_run_job(spark, str(tmp_path)).count()
    inputs = [f"{tmp_path}/{n}.parquet" for n in ("bar_history", "news_raw", "article_scores")]
    root = Path(Warehouse.for_inputs(spark, "resume_strategy_run", inputs).path("metrics_batches").removeprefix("file:"))
    batches = sorted(root.iterdir())
    written = {b: os.stat(b / "_SUCCESS").st_mtime_ns for b in batches}
    # As if the run had stopped before its last batch was committed.
    (batches[-1] / "_SUCCESS").unlink()
    assert jobs.resume_strategy_run_job(spark, str(tmp_path)).count() == done
    again = {b: os.stat(b / "_SUCCESS").st_mtime_ns for b in batches}
    assert again.pop(batches[-1]) > written.pop(batches[-1]) and again == written


def test_feeds_without_ids_or_times(spark):
    # Made-up articles: the first two share a link.
    rows = [(1, "A", "2025-01-02T10:00:00Z", "one", "u1"), (2, "A", "2025-01-03T10:00:00Z", "two", "u1"),
            (3, "A", "2025-01-03T10:00:00Z", "three", "u2")]
    feed = spark.createDataFrame(rows, "seq long, ticker string, published_utc string, title string, article_url string")
    assert sorted(r.seq for r in news.clean_news(feed).collect()) == [1, 3]
    assert news.dedup_news(feed.drop("article_url")).count() == 3
    assert news.clean_news(feed.drop("published_utc")).count() == 0
    assert [r.date for r in news.normalize_news_dates(feed.drop("published_utc")).collect()] == [None] * 3


def test_audit_counts_falling_dates(spark):
    days = [2, 3, 1, 4]
    targets = spark.createDataFrame([("A", i, dt.date(2025, 1, d), 1.0, 0.1, 0.5, 10.0) for i, d in enumerate(days)],
                                    "ticker string, seq int, date date, close double, ret_1d double, target_weight_raw double, exec_cost_bps double")
    found = validation.audit_targets(targets).first()
    assert found.decreasing_date == 1 and not found.passed
    assert validation.audit_targets(targets.drop("seq")).first().passed


def test_schedule_from_a_table_of_dates(spark):
    rows = spark.createDataFrame([("A", dt.date(2025, 1, d)) for d in (29, 30, 31)], "ticker string, date date")
    month_ends = spark.createDataFrame([(dt.date(2025, 1, 31),), (dt.date(2025, 2, 28),)], "date date")
    assert [r.date.day for r in ledger.on_schedule(rows, month_ends).collect()] == [31]


def test_payloads_without_bars_are_an_error(spark):
    with pytest.raises(landing.NoBarsDelivered):
        landing.require_bars(landing.flatten_bar_payloads(spark.createDataFrame([], BAR_PAYLOADS)))


def test_incomplete_fetches_are_held_back(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.001", "news_pages")
    first = pages.agg(F.min("request_id")).first()[0]
    # Made-up fault: one fetch's last page names a following one that never landed.
    pages = pages.withColumn("next_url", F.when(F.col("request_id") == first, F.lit("https://example.com/next")).otherwise(F.col("next_url")))
    report = landing.news_page_chain_check(pages)
    broken = {r.request_id for r in report.where("NOT complete").collect()}
    ready = {r.request_id for r in landing.complete_fetch_pages(pages, report).select("request_id").distinct().collect()}
    assert first in broken and not broken & ready and len(broken | ready) == pages.select("request_id").distinct().count()


def test_metrics_files_hold_the_ten_figures(spark, data_root):
    shared = Warehouse.for_run(spark, "x").root.rsplit("/", 1)[0]
    before = set(list_children(spark, shared))
    jobs.write_metrics_json_job(spark, f"{data_root}/sf0.001")
    run = next(n for n in set(list_children(spark, shared)) - before if n.startswith("write_metrics_json"))
    files = list(Path(shared.removeprefix("file:"), run, "metrics_json").glob("ticker=*/*.json"))
    assert files and all(set(json.loads(f.read_text())) == set(METRIC_COLUMNS) for f in files)


def test_many_small_files_are_written_by_many_tasks(spark, tmp_path):
    metrics = spark.range(40).select(F.concat(F.lit("T"), "id").alias("ticker"), *[F.lit(1.5).alias(c) for c in METRIC_COLUMNS])
    write_metrics_json(metrics, str(tmp_path / "json"))
    written = list((tmp_path / "json").glob("ticker=*/part-*.json"))
    assert len(written) == 40
    assert len({f.name.split("-")[1] for f in written}) > 1  # the number of the task that wrote it
