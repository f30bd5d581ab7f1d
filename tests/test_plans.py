"""Physical plans of the main jobs: JVM-only, no single-task stages, pruned scans."""

import contextlib
import io
import re

import pytest

from alphaloom.operators import quality, research
from alphaloom.plans import jobs
from alphaloom.plans.pipeline import REPORT_TARGETS, StrategyPipeline
from alphaloom.plans.sweep import LEDGER_PARAMS, sweep_backtests
from alphaloom.sources.raw import RawInputs, read_table
from alphaloom.sources.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def pipeline(spark, data_root):
    d = f"{data_root}/sf0.001"
    raw = [read_table(spark, d, n) for n in ("bar_history", "news_raw", "article_scores")]
    return StrategyPipeline(*raw, strict=False)


@pytest.mark.parametrize("stage", ["clean_bars", "clean_news", "daily_sentiment", "feature_store", "targets",
                                   "backtest", "metrics"])
def test_stage_plans_stay_distributed_and_in_the_jvm(pipeline, stage):
    plan = _plan(getattr(pipeline, stage))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_scoring_never_reads_article_text(pipeline):
    plan = _plan(pipeline.daily_sentiment)
    news_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "published_utc" in line]
    assert news_scans and all("description" not in line and "title" not in line for line in news_scans)


def test_feature_windows_share_one_ticker_shuffle(pipeline):
    plan = _plan(pipeline.returns_panel)
    assert len(re.findall(r"hashpartitioning\(ticker#\d+, \d+\)", plan)) == 1


def test_targets_shuffle_bars_by_ticker_once(pipeline):
    plan = _plan(pipeline.targets)
    # Bars: dedup by (ticker, date), then one ticker shuffle for every window, the
    # sentiment join riding on the dedup's partitioning.
    assert len(re.findall(r"hashpartitioning\(ticker#\d+, \d+\)", plan)) == 1


def test_ledger_adds_no_shuffle_over_stored_targets(spark, pipeline, tmp_path):
    pipeline.targets.write.parquet(str(tmp_path / "targets"))
    stored = spark.read.parquet(str(tmp_path / "targets"))
    from alphaloom.operators import ledger
    plan = _plan(ledger.backtest_weekly(stored))
    # One shuffle per scan of the stored targets (the rows and the rebalance fold), none after the union.
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 2


def test_gap_report_sends_out_the_calendar_and_never_the_bars(spark, tmp_path):
    spark.sql("SELECT concat('T', id % 9) AS ticker, date_add(DATE '2020-01-01', CAST(id DIV 9 AS INT)) AS date "
              "FROM range(900)").write.parquet(str(tmp_path / "bars"))
    plan = _plan(quality.bar_gap_report(spark.read.parquet(str(tmp_path / "bars"))))
    assert "BroadcastHashJoin Inner BuildRight" in plan and "BuildLeft" not in plan


def test_series_windows_run_in_as_many_tasks_as_the_session_shuffles_into(pipeline):
    # Adaptive execution merges other shuffles into few parts, whose windows can spill.
    assert re.search(r"hashpartitioning\(ticker#\d+, 8\), REPARTITION_BY_NUM", _plan(pipeline.feature_store))


def test_signals_never_add_up_whole_frames_for_each_row(pipeline):
    plan = _plan(pipeline.targets)
    assert "specifiedwindowframe(RowFrame, -19, currentrow$())" in plan  # how a frame shows
    assert "specifiedwindowframe(RowFrame, -59, currentrow$())" not in plan


def test_reports_store_only_the_columns_they_read(spark, data_root):
    assert jobs._stored_run(spark, f"{data_root}/sf0.001").targets.columns == REPORT_TARGETS


def test_variants_share_one_pass_over_the_signal_windows(pipeline):
    plan = _plan(research.strategy_variants(pipeline.feature_store))
    assert len([line for line in plan.splitlines() if "ReadSchema" in line and "close" in line]) == 1


def test_a_sweep_stores_what_its_ledger_reads(spark, data_root):
    raw = RawInputs(spark, f"{data_root}/sf0.001")
    wh = Warehouse.for_run(spark, "sweep-columns-test")
    sweep_backtests(raw.bar_history, raw.news_raw, raw.article_scores, raw.strategy_configs.where("config_id = 1"), wh)
    assert wh.load("sweep_targets").columns == [
        "config_id", "ticker", "date", "ret_1d", "target_weight_raw", "exec_cost_bps", *LEDGER_PARAMS]


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(jobs.scope_filter_job(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date)" in plan or "GreaterThanOrEqual(date" in plan
