"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from alphaloom.plans import jobs
from alphaloom.plans.oracles import ORACLE_SQL

from .compare import assert_same_rows, duckdb_rows, frame_rows, spark_rows

# Job and result key of each query with reference SQL.
CASES = {
    "dedup_bars": (jobs.dedup_bars_job, ["ticker", "date"]),
    "filter_valid_bars": (jobs.filter_valid_bars_job, ["seq"]),
    "clean_market_bars": (jobs.clean_market_bars_job, ["ticker", "date"]),
    "quarantine_bad_bars": (jobs.quarantine_bad_bars_job, ["seq"]),
    "scope_filter": (jobs.scope_filter_job, ["ticker", "date"]),
    "bar_quality_report": (jobs.bar_quality_report_job, ["ticker"]),
    "bar_gap_report": (jobs.bar_gap_report_job, ["ticker"]),
    "build_returns_panel": (jobs.build_returns_panel_job, ["ticker", "date"]),
    "simple_returns": (jobs.simple_returns_job, ["ticker", "date"]),
    "log_returns": (jobs.log_returns_job, ["ticker", "date"]),
    "forward_returns": (jobs.forward_returns_job, ["ticker", "date"]),
    "average_daily_volume": (jobs.average_daily_volume_job, ["ticker", "date"]),
    "rolling_volatility": (jobs.rolling_volatility_job, ["ticker", "date"]),
    "high_low_range": (jobs.high_low_range_job, ["ticker", "date"]),
    "rolling_zscore": (jobs.rolling_zscore_job, ["ticker", "date"]),
    "normalize_news_dates": (jobs.normalize_news_dates_job, ["seq"]),
    "dedup_news": (jobs.dedup_news_job, ["seq"]),
    "clean_news": (jobs.clean_news_job, ["seq"]),
    "clean_news_without_ids": (jobs.clean_news_without_ids_job, ["seq"]),
    "audit_date_order": (jobs.audit_date_order_job, ["ticker"]),
    "news_text": (jobs.news_text_job, ["seq"]),
    "approx_article_counts": (jobs.approx_article_counts_job, ["ticker", "month"]),
    "news_quality_report": (jobs.news_quality_report_job, ["ticker"]),
    "label_to_score": (jobs.label_to_score_job, ["label"]),
    "neutral_sentiment": (jobs.neutral_sentiment_job, ["seq"]),
    "score_news": (jobs.score_news_job, ["seq"]),
    "daily_sentiment": (jobs.daily_sentiment_job, ["ticker", "date"]),
    "build_feature_store": (jobs.build_feature_store_job, ["ticker", "date"]),
    "sentiment_coverage": (jobs.sentiment_coverage_job, ["ticker"]),
    "build_alphas": (jobs.build_alphas_job, ["ticker", "date"]),
    "export_alphas": (jobs.export_alphas_job, ["ticker", "date"]),
    "raw_signal_zscores": (jobs.raw_signal_zscores_job, ["ticker", "date"]),
    "volatility_regime": (jobs.volatility_regime_job, ["ticker", "date"]),
    "regime_changes": (jobs.regime_changes_job, ["ticker", "date"]),
    "liquidity_flag": (jobs.liquidity_flag_job, ["ticker", "date"]),
    "execution_cost": (jobs.execution_cost_job, ["ticker", "date"]),
    "position_sizing": (jobs.position_sizing_job, ["ticker", "date"]),
    "build_targets": (jobs.build_targets_job, ["ticker", "date"]),
    "rebalance_calendar": (jobs.rebalance_calendar_job, ["ticker", "date"]),
    "latest_targets": (jobs.latest_targets_job, ["ticker"]),
    "feature_warmup_dates": (jobs.feature_warmup_dates_job, ["ticker"]),
    "clipped_signal_counts": (jobs.clipped_signal_counts_job, ["ticker"]),
    "backtest_weekly": (jobs.backtest_weekly_job, ["ticker", "date"]),
    "performance_metrics": (jobs.performance_metrics_job, ["ticker"]),
    "monthly_strategy_returns": (jobs.monthly_strategy_returns_job, ["ticker", "month"]),
    "panel_daily_returns": (jobs.panel_daily_returns_job, ["date"]),
    "tear_sheet_series": (jobs.tear_sheet_series_job, ["ticker", "date"]),
    "run_strategy_end_to_end": (jobs.run_strategy_end_to_end_job, ["ticker"]),
    "regime_performance": (jobs.regime_performance_job, ["ticker", "regime"]),
    "trading_activity_summary": (jobs.trading_activity_summary_job, ["ticker"]),
    "sector_metrics": (jobs.sector_metrics_job, ["sector"]),
    "top_tickers_by_sharpe": (jobs.top_tickers_by_sharpe_job, ["sharpe_rank"]),
    "drawdown_episodes": (jobs.drawdown_episodes_job, ["ticker", "peak_date"]),
    "alpha_forward_correlation": (jobs.alpha_forward_correlation_job, ["ticker"]),
    "turnover_capped_weights": (jobs.turnover_capped_weights_job, ["ticker", "date"]),
    "walk_forward_splits": (jobs.walk_forward_splits_job, ["ticker", "train_end"]),
    "walk_forward_test_metrics": (jobs.walk_forward_test_metrics_job, ["ticker", "split_id"]),
    "ingest_bar_payloads": (jobs.ingest_bar_payloads_job, ["payload_id", "pos"]),
    "ingest_news_pages": (jobs.ingest_news_pages_job, ["page_id", "pos"]),
    "news_page_chain_check": (jobs.news_page_chain_check_job, ["request_id"]),
    "payload_quality_report": (jobs.payload_quality_report_job, ["ticker"]),
    "upsert_bar_payloads": (jobs.upsert_bar_payloads_job, ["ticker", "date"]),
    "upsert_news_pages": (jobs.upsert_news_pages_job, ["ticker", "id"]),
    "returns_panel_after_upsert": (jobs.returns_panel_after_upsert_job, ["ticker", "date"]),
    "export_clean_news_csv": (jobs.export_clean_news_csv_job, ["seq"]),
    "write_metrics_json": (jobs.write_metrics_json_job, ["ticker"]),
}


# Row-wise and windowed features agree to 1e-9; figures compounded over thousands
# of NAV steps may differ by summation order, so they get 1e-7.
EXACT = {"dedup_bars", "filter_valid_bars", "clean_market_bars", "quarantine_bad_bars", "scope_filter",
         "bar_quality_report", "bar_gap_report", "build_returns_panel", "simple_returns", "log_returns",
         "forward_returns", "average_daily_volume", "rolling_volatility", "high_low_range", "rolling_zscore",
         "normalize_news_dates", "dedup_news", "clean_news", "news_text", "approx_article_counts", "news_quality_report", "label_to_score",
         "neutral_sentiment", "score_news", "daily_sentiment", "build_feature_store", "sentiment_coverage",
         "ingest_bar_payloads", "ingest_news_pages", "news_page_chain_check", "payload_quality_report",
         "upsert_bar_payloads", "upsert_news_pages", "returns_panel_after_upsert", "export_clean_news_csv"}


def test_every_reference_statement_has_a_case():
    assert set(ORACLE_SQL) == set(CASES)


def _folders(root):
    out = [f"{root}/sf0.001"]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, which):
    folders = _folders(data_root)
    if which == "odd" and len(folders) < 2:
        pytest.skip("no odd-rows folder next to the scale folders")
    data_dir = folders[0] if which == "small" else folders[1]
    job, keys = CASES[name]
    actual = spark_rows(job(spark, data_dir))
    expected = frame_rows(duckdb_rows(data_dir, ORACLE_SQL[name]))
    # NAV-based figures compound thousands of rows; allow for summation order.
    rel = 1e-9 if name in EXACT else 1e-7
    assert_same_rows(actual, expected, keys, rel)
