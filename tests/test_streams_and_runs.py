"""Streams match their batch jobs; restartable and multi-parameter runs match single runs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from alphaloom.operators import cleaning, news, sentiment, upsert
from alphaloom.plans import jobs
from alphaloom.plans.pipeline import StrategyPipeline
from alphaloom.plans.resume import resume_strategy_run
from alphaloom.sources import landing
from alphaloom.sources.raw import read_table
from alphaloom.sources.schemas import METRIC_COLUMNS, NEWS_RAW
from alphaloom.sources.warehouse import Warehouse
from alphaloom.streaming import news as stream_news
from alphaloom.streaming import upserts as stream_upserts

from .compare import assert_same_rows, spark_rows


def _land(df, folder):
    """Append one landing file (a later modification time than the files before it)."""
    df.coalesce(1).write.mode("append").parquet(folder)


def _raw_news(spark, rows):
    # Made-up feed rows for the test.
    return spark.createDataFrame(
        [(seq, t, i, p, f"title {seq}", None, f"u{seq}", None, "pub", [t], []) for seq, t, i, p in rows], NEWS_RAW)


def test_stream_clean_news_drops_late_redeliveries_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-news-")
    batches = [
        [(1, "AAA", "a", "2025-01-03T10:00:00Z"), (2, "AAA", "b", "junk"), (3, "BBB", "a", "2025-01-03T11:00:00Z")],
        [(4, "AAA", "a", "2025-01-04T10:00:00Z"), (5, "AAA", "b", "2025-01-04T10:00:00Z"),
         (6, "AAA", None, "2025-01-05T10:00:00Z")],
        [(7, "AAA", None, "2025-01-06T10:00:00Z"), (8, "BBB", "c", "2025-01-06T10:00:00+02:00"),
         (9, "AAA", "a", "2025-01-07T10:00:00Z")],
    ]
    out = None
    for i, rows in enumerate(batches):
        _land(_raw_news(spark, rows), f"{root}/landing")
        # A restart after every landing: the checkpoint carries the seen keys.
        out = stream_news.run_stream_clean_news(spark, f"{root}/landing", Warehouse(spark, f"{root}/tables"), f"{root}/ckpt")
    everything = _raw_news(spark, [r for b in batches for r in b])
    assert sorted(r.seq for r in out.collect()) == [1, 3, 6, 8]
    assert_same_rows(spark_rows(out), spark_rows(news.clean_news(everything)), ["seq"])


def test_stream_daily_sentiment_counts_late_articles_once(spark):
    root = tempfile.mkdtemp(prefix="stream-daily-")
    scores = spark.createDataFrame([("a", "positive", 0.9, "v1", dt.datetime(2025, 1, 9)),
                                    ("c", "NEGATIVE", 0.8, "v1", dt.datetime(2025, 1, 9))],
                                   "id string, label string, confidence double, model_version string, "
                                   "scored_at timestamp")
    batches = [[(1, "AAA", "a", "2025-01-03T10:00:00Z"), (2, "AAA", "b", "2025-01-03T12:00:00Z")],
               [(3, "AAA", "a", "2025-01-03T13:00:00Z"), (4, "AAA", "c", "2025-01-03T14:00:00Z")]]
    wh = Warehouse(spark, f"{root}/tables")
    out = None
    for rows in batches:
        _land(_raw_news(spark, rows), f"{root}/landing")
        out = stream_news.run_stream_daily_sentiment(spark, f"{root}/landing", scores, wh, f"{root}/ckpt")
    everything = _raw_news(spark, [r for b in batches for r in b])
    expected = sentiment.daily_sentiment(sentiment.score_news(news.clean_news(everything), scores))
    assert_same_rows(spark_rows(out), spark_rows(expected), ["ticker", "date"])
    assert [r.sent_count for r in out.collect()] == [3]


def test_stream_merges_match_batch_merges(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="stream-merge-")
    wh = Warehouse(spark, f"{root}/tables")
    history = wh.save(upsert.history_bars(cleaning.clean_market_bars(read_table(spark, data_dir, "bar_history"))),
                      "history_bars")
    payloads = read_table(spark, data_dir, "bar_payloads")
    ids = sorted(r.payload_id for r in payloads.select("payload_id").distinct().collect())
    cut = ids[len(ids) // 2]
    # Land the later half first: late landings must not overwrite newer fetches.
    _land(payloads.where(F.col("payload_id") > cut), f"{root}/bars")
    stream_upserts.run_stream_bar_upsert(spark, f"{root}/bars", history, wh, f"{root}/ckpt-bars")
    _land(payloads.where(F.col("payload_id") <= cut), f"{root}/bars")
    _land(payloads.where(F.col("payload_id") <= cut), f"{root}/bars")
    merged = stream_upserts.run_stream_bar_upsert(spark, f"{root}/bars", history, wh, f"{root}/ckpt-bars")
    expected = jobs.upsert_bar_payloads_job(spark, data_dir)
    cols = ["ticker", "date", "open", "high", "low", "close", "volume", "source"]
    assert_same_rows(spark_rows(merged.select(*cols)), spark_rows(expected), ["ticker", "date"])

    news_history = wh.save(upsert.history_news(news.clean_news(read_table(spark, data_dir, "news_raw"))),
                           "history_news")
    pages = read_table(spark, data_dir, "news_pages")
    page_ids = sorted(r.page_id for r in pages.select("page_id").distinct().collect())
    half = page_ids[len(page_ids) // 2]
    _land(pages.where(F.col("page_id") > half), f"{root}/pages")
    _land(pages.where(F.col("page_id") <= half), f"{root}/pages")
    merged_news = stream_upserts.run_stream_news_pages_upsert(spark, f"{root}/pages", news_history, wh,
                                                              f"{root}/ckpt-pages")
    assert_same_rows(spark_rows(merged_news), spark_rows(jobs.upsert_news_pages_job(spark, data_dir)),
                     ["ticker", "id"])


def test_bar_merge_is_idempotent(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    stored = upsert.history_bars(cleaning.clean_market_bars(read_table(spark, data_dir, "bar_history")))
    winners = upsert.payload_winners(landing.flatten_bar_payloads(read_table(spark, data_dir, "bar_payloads")))
    once = upsert.merge_bars(stored, winners)
    twice = upsert.merge_bars(once, winners)
    assert_same_rows(spark_rows(twice), spark_rows(once), ["ticker", "date"])


def test_resumed_run_equals_one_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    raw = [read_table(spark, data_dir, n) for n in ("bar_history", "news_raw", "article_scores")]
    wh = Warehouse.for_run(spark, "resume-test")
    partial = resume_strategy_run(*raw, wh, n_batches=4, max_new_batches=1)
    assert partial.count() <= 2
    done = resume_strategy_run(*raw, wh, n_batches=4)
    again = resume_strategy_run(*raw, wh, n_batches=4)
    expected = spark_rows(StrategyPipeline(*raw).metrics)
    assert_same_rows(spark_rows(done), expected, ["ticker"])
    assert_same_rows(spark_rows(again), expected, ["ticker"])


def test_sweep_default_config_equals_default_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sweep = jobs.parameter_sweep_metrics_job(spark, data_dir)
    default = spark_rows(jobs.performance_metrics_job(spark, data_dir))
    first = spark_rows(sweep.where("config_id = 1").drop("config_id"))
    assert_same_rows(first, default, ["ticker"], rel=1e-12)
    assert sweep.select("config_id").distinct().count() == read_table(spark, data_dir, "strategy_configs").count()


def test_approx_article_counts_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = {(r.ticker, r.month): r.approx_articles for r in jobs.approx_article_counts_job(spark, data_dir).collect()}
    raw = news.normalize_news_dates(read_table(spark, data_dir, "news_raw")).where(
        F.col("published_utc").isNotNull() & F.col("id").isNotNull())
    exact = {(r.ticker, r.month): r.n for r in raw.groupBy("ticker", F.trunc("date", "month").alias("month"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_tickers_do_not_influence_each_other(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    raw = [read_table(spark, data_dir, n) for n in ("bar_history", "news_raw", "article_scores")]
    full = spark_rows(StrategyPipeline(*raw).metrics)
    keep = full[0]["ticker"]
    alone = StrategyPipeline(raw[0].where(F.col("ticker") == keep), raw[1].where(F.col("ticker") == keep),
                             raw[2]).metrics
    assert_same_rows(spark_rows(alone), [r for r in full if r["ticker"] == keep], ["ticker"], rel=1e-12)


def test_metrics_json_round_trip(spark, data_root):
    out = jobs.write_metrics_json_job(spark, f"{data_root}/sf0.001")
    assert out.columns == ["ticker", *METRIC_COLUMNS]
    for r in out.collect():
        for c in METRIC_COLUMNS:
            v = getattr(r, c)
            assert v is None or round(v, 10) == pytest.approx(v, abs=1e-15)


def test_every_sweep_config_equals_its_own_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    raw = [read_table(spark, data_dir, n) for n in ("bar_history", "news_raw", "article_scores")]
    sweep = jobs.parameter_sweep_metrics_job(spark, data_dir)
    for cfg in read_table(spark, data_dir, "strategy_configs").collect():
        params = jobs.DEFAULT_PARAMS.with_overrides(cfg.asDict())
        expected = spark_rows(StrategyPipeline(*raw, params=params).metrics)
        got = spark_rows(sweep.where(F.col("config_id") == cfg.config_id).drop("config_id"))
        assert_same_rows(got, expected, ["ticker"], rel=1e-9)
