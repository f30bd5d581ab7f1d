"""Explicit schemas of the landed raw tables and of the stage tables.

Every read names its schema, so a drifting file fails loudly instead of being
inferred into other types.
"""

from __future__ import annotations

from pyspark.sql import types as T

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume")

BAR_HISTORY = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in BAR_VALUE_COLUMNS],
])

BAR_ELEMENT = T.StructType([
    T.StructField("t", T.LongType()),
    T.StructField("o", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("vw", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

BAR_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("request_from", T.DateType()),
    T.StructField("request_to", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("adjusted", T.BooleanType()),
    T.StructField("results_count", T.LongType()),
    T.StructField("results", T.ArrayType(BAR_ELEMENT)),
])

NEWS_RAW = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("published_utc", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("article_url", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("publisher_name", T.StringType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

NEWS_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("published_utc", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("article_url", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("publisher_name", T.StringType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

NEWS_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("next_url", T.StringType()),
    T.StructField("results", T.ArrayType(NEWS_ITEM)),
])

ARTICLE_SCORES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

TICKERS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("list_date", T.DateType()),
    T.StructField("delist_date", T.DateType()),
])

STRATEGY_CONFIGS = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("vol_lookback", T.IntegerType()),
    T.StructField("mom_lookback", T.IntegerType()),
    T.StructField("rev_lookback", T.IntegerType()),
    T.StructField("z_window", T.IntegerType()),
    T.StructField("vol_regime_threshold", T.DoubleType()),
    T.StructField("max_position", T.DoubleType()),
    T.StructField("min_adv_dollars", T.DoubleType()),
    T.StructField("vol_target", T.DoubleType()),
    T.StructField("base_cost_bps", T.DoubleType()),
    T.StructField("slip_bps", T.DoubleType()),
    T.StructField("rebalance_weekday", T.StringType()),
    T.StructField("initial_capital", T.DoubleType()),
    T.StructField("max_turnover", T.DoubleType()),
    T.StructField("train_years", T.IntegerType()),
    T.StructField("test_months", T.IntegerType()),
])

RAW_TABLES = {
    "bar_history": BAR_HISTORY,
    "bar_payloads": BAR_PAYLOADS,
    "news_raw": NEWS_RAW,
    "news_pages": NEWS_PAGES,
    "article_scores": ARTICLE_SCORES,
    "tickers": TICKERS,
    "strategy_configs": STRATEGY_CONFIGS,
}

# Clean news, as stored and as exchanged through CSV.
CLEAN_NEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("published_utc", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("article_url", T.StringType()),
])

METRIC_COLUMNS = (
    "total_return", "annual_return", "annual_vol", "sharpe", "max_drawdown",
    "avg_turnover", "total_cost", "final_nav", "win_rate", "avg_daily_return",
)
