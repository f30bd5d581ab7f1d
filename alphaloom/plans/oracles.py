"""Reference SQL (DuckDB dialect) per job, for jobs whose result plain SQL can state.

Each statement reads the landed tables as views named after them (bar_history,
news_raw, article_scores, tickers, ...) and returns the same rows and columns
as the job of the same name.  The statements live beside the operators they
check; this module only names them.
"""

from __future__ import annotations

from ..operators import cleaning, features, ledger, news, performance, quality, sentiment, signals, splits, upsert, validation
from ..sources import landing

ORACLE_SQL: dict[str, str] = {
    "dedup_bars": cleaning.DEDUP_BARS_SQL,
    "filter_valid_bars": cleaning.FILTER_VALID_BARS_SQL,
    "clean_market_bars": cleaning.CLEAN_MARKET_BARS_SQL,
    "quarantine_bad_bars": cleaning.QUARANTINE_BAD_BARS_SQL,
    "scope_filter": cleaning.SCOPE_FILTER_SQL,
    "bar_quality_report": quality.BAR_QUALITY_REPORT_SQL,
    "bar_gap_report": quality.BAR_GAP_REPORT_SQL,
    "build_returns_panel": features.RETURNS_PANEL_SQL,
    "simple_returns": features.SIMPLE_RETURNS_SQL,
    "log_returns": features.LOG_RETURNS_SQL,
    "forward_returns": features.FORWARD_RETURNS_SQL,
    "average_daily_volume": features.AVERAGE_DAILY_VOLUME_SQL,
    "rolling_volatility": features.ROLLING_VOLATILITY_SQL,
    "high_low_range": features.HIGH_LOW_RANGE_SQL,
    "rolling_zscore": features.ROLLING_ZSCORE_SQL,
    "normalize_news_dates": news.NORMALIZE_NEWS_DATES_SQL,
    "dedup_news": news.DEDUP_NEWS_SQL,
    "clean_news": news.CLEAN_NEWS_SQL,
    "clean_news_without_ids": news.CLEAN_NEWS_WITHOUT_IDS_SQL,
    "audit_date_order": validation.AUDIT_DATE_ORDER_SQL,
    "news_text": news.NEWS_TEXT_SQL,
    "approx_article_counts": news.APPROX_ARTICLE_COUNTS_SQL,
    "news_quality_report": quality.NEWS_QUALITY_REPORT_SQL,
    "label_to_score": sentiment.LABEL_TO_SCORE_SQL,
    "neutral_sentiment": sentiment.NEUTRAL_SENTIMENT_SQL,
    "score_news": sentiment.SCORE_NEWS_SQL,
    "daily_sentiment": sentiment.DAILY_SENTIMENT_SQL,
    "build_feature_store": signals.FEATURE_STORE_SQL,
    "sentiment_coverage": signals.SENTIMENT_COVERAGE_SQL,
    "build_alphas": signals.ALPHAS_SQL,
    "export_alphas": signals.ALPHAS_SQL,
    "raw_signal_zscores": signals.RAW_SIGNAL_ZSCORES_SQL,
    "volatility_regime": signals.VOLATILITY_REGIME_SQL,
    "regime_changes": signals.REGIME_CHANGES_SQL,
    "liquidity_flag": signals.LIQUIDITY_FLAG_SQL,
    "execution_cost": signals.EXECUTION_COST_SQL,
    "position_sizing": signals.POSITION_SIZING_SQL,
    "build_targets": signals.TARGETS_SQL,
    "rebalance_calendar": signals.REBALANCE_CALENDAR_SQL,
    "latest_targets": signals.LATEST_TARGETS_SQL,
    "feature_warmup_dates": signals.FEATURE_WARMUP_DATES_SQL,
    "clipped_signal_counts": signals.CLIPPED_SIGNAL_COUNTS_SQL,
    "backtest_weekly": ledger.BACKTEST_WEEKLY_SQL,
    "performance_metrics": performance.PERFORMANCE_METRICS_SQL,
    "monthly_strategy_returns": performance.MONTHLY_STRATEGY_RETURNS_SQL,
    "panel_daily_returns": performance.PANEL_DAILY_RETURNS_SQL,
    "tear_sheet_series": performance.TEAR_SHEET_SERIES_SQL,
    "run_strategy_end_to_end": performance.PERFORMANCE_METRICS_SQL,
    "regime_performance": performance.REGIME_PERFORMANCE_SQL,
    "trading_activity_summary": performance.TRADING_ACTIVITY_SUMMARY_SQL,
    "sector_metrics": performance.SECTOR_METRICS_SQL,
    "top_tickers_by_sharpe": performance.TOP_TICKERS_BY_SHARPE_SQL,
    "drawdown_episodes": performance.DRAWDOWN_EPISODES_SQL,
    "alpha_forward_correlation": performance.ALPHA_FORWARD_CORRELATION_SQL,
    "turnover_capped_weights": ledger.TURNOVER_CAPPED_WEIGHTS_SQL,
    "walk_forward_splits": splits.WALK_FORWARD_SPLITS_SQL,
    "walk_forward_test_metrics": splits.WALK_FORWARD_TEST_METRICS_SQL,
    "ingest_bar_payloads": landing.INGEST_BAR_PAYLOADS_SQL,
    "ingest_news_pages": landing.INGEST_NEWS_PAGES_SQL,
    "news_page_chain_check": landing.NEWS_PAGE_CHAIN_CHECK_SQL,
    "payload_quality_report": landing.PAYLOAD_QUALITY_REPORT_SQL,
    "upsert_bar_payloads": upsert.UPSERT_BAR_PAYLOADS_SQL,
    "upsert_news_pages": upsert.UPSERT_NEWS_PAGES_SQL,
    "returns_panel_after_upsert": features.RETURNS_PANEL_AFTER_UPSERT_SQL,
    "export_clean_news_csv": news.CLEAN_NEWS_SQL,
    "write_metrics_json": performance.ROUNDED_METRICS_SQL,
}
