"""The strategy kept up to date by landings equals a full run over the merged tables."""

import pytest
from pyspark.sql import functions as F

from alphaloom.operators import cleaning, ledger, news, upsert
from alphaloom.plans.daily import DailyStrategy
from alphaloom.plans.pipeline import StrategyPipeline
from alphaloom.sources import landing
from alphaloom.sources.raw import RawInputs
from alphaloom.sources.warehouse import Warehouse, list_children

from .compare import assert_same_rows, spark_rows

SHARED = ["ticker", "date", "close", "regime", "alpha_combined", "target_weight_raw", "exec_cost_bps", "position_weight",
          "turnover", "trade_cost", "nav", "strategy_ret_1d"]


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """History, then payloads and pages in two landings each, the second of them twice."""
    raw = RawInputs(spark, f"{data_root}/sf0.001")
    daily = DailyStrategy(Warehouse.for_run(spark, "daily-test"),
                          upsert.history_bars(cleaning.clean_market_bars(raw.bar_history)),
                          upsert.history_news(news.clean_news(raw.news_raw)))
    daily.update("history", raw.article_scores)
    halves = [[t.where(f"pmod({key}, 2) = {half}") for t, key in ((raw.bar_payloads, "payload_id"), (raw.news_pages, "page_id"))]
              for half in (0, 1)]
    for name, (payloads, pages) in (("a", halves[0]), ("b", halves[1]), ("again", halves[1])):
        daily.land(name, raw.article_scores, upsert.payload_winners(landing.flatten_bar_payloads(payloads)),
                   upsert.first_page_versions(upsert.page_articles(landing.news_page_items(pages))))
    return raw, daily


def test_landings_equal_a_full_run(spark, landed):
    raw, daily = landed
    full = StrategyPipeline(raw.bar_history, raw.news_raw, raw.article_scores).with_stages(
        clean_bars=daily.table("bars"), clean_news=daily.table("news").where("date IS NOT NULL").withColumn("seq", F.lit(0)))
    assert_same_rows(spark_rows(daily.table("strategy").select(*SHARED)), spark_rows(full.backtest.select(*SHARED)), ["ticker", "date"], 1e-7)


def test_only_days_from_the_first_change_are_redone(landed):
    _, daily = landed
    changes = daily.warehouse.load("updates/a/changes")
    assert changes.agg(F.min("first_change")).first()[0].year == 2025
    targets = daily.warehouse.load("updates/a/targets")
    assert targets.count() and targets.where("date < first_change").isEmpty()
    assert daily.warehouse.load("updates/again/changes").isEmpty()


def test_signals_are_redone_by_many_tasks(landed):
    # Few rows, but each costs much: they are dealt out by ticker, not merged into tasks by their size.
    _, daily = landed
    assert len([f for f in list_children(daily.warehouse.spark, daily.warehouse.path("updates/history/targets"))
                if f.startswith("part-")]) > 1


def test_an_account_continues_from_its_opening_state(spark, landed):
    _, daily = landed
    rows = daily.table("strategy").select("ticker", "date", "target_weight_raw", "exec_cost_bps",
                                          (F.col("close") * 0 + 0.01).alias("ret_1d"))
    whole = ledger.backtest_weekly(rows).where("date >= '2022-03-02'")
    before = ledger.backtest_weekly(rows.where("date < '2022-03-02'")).groupBy("ticker").agg(
        F.max_by("position_weight", "date").alias("open_weight"), F.max_by("nav", "date").alias("open_nav"))
    continued = ledger.backtest_weekly(rows.where("date >= '2022-03-02'").join(before, "ticker", "left"))
    assert_same_rows(spark_rows(continued), spark_rows(whole), ["ticker", "date"])
