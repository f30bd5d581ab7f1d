"""Runnable jobs: one function per report or table, each taking (spark, data_dir).

``data_dir`` holds the landed tables as ``<name>.parquet``.  Jobs whose result
is a stored table write it into a fresh ``Warehouse`` folder under the
session's shared checkpoint folder and return it read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.windows import rolling_zscore, series_window
from ..operators import (cleaning, features, ledger, news, performance, quality, research, selection, sentiment,
                         signals, sizing, splits, text_classifier, upsert, validation)
from ..sources import files, landing
from ..sources.raw import RawInputs, table_path
from ..sources.schemas import BAR_VALUE_COLUMNS, CLEAN_NEWS, METRIC_COLUMNS
from ..sources.warehouse import Warehouse
from .pipeline import ALPHA_OUTPUT, BACKTEST_OUTPUT, REPORT_TARGETS, TARGET_OUTPUT, StrategyPipeline

# Scope used by the sector scope report: Technology names over 2020-2022.
SCOPE_SECTOR = "Technology"
SCOPE_START = "2020-01-01"
SCOPE_END = "2022-12-31"
# The sentiment classifier learns from articles before this day; later ones measure it.
CLASSIFIER_TRAINED_BEFORE = "2025-01-01"
# Turnover cap of the capped-weights report (tighter than the strategy's own, so it binds).
CAPPED_WEIGHTS_CAP = 0.05


def _raw(spark: SparkSession, data_dir: str) -> RawInputs:
    return RawInputs(spark, data_dir)


def _pipeline(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT_PARAMS,
              warehouse: Warehouse | None = None, store: set[str] | None = None,
              target_columns: list[str] | None = None, backtest_columns: list[str] | None = None) -> StrategyPipeline:
    raw = _raw(spark, data_dir)
    return StrategyPipeline(raw.bar_history, raw.news_raw, raw.article_scores, params, warehouse, store=store,
                            target_columns=target_columns, backtest_columns=backtest_columns)


def _clean_bars(spark, data_dir) -> DataFrame:
    return cleaning.clean_market_bars(_raw(spark, data_dir).bar_history)


def _clean_news(spark, data_dir) -> DataFrame:
    return news.clean_news(_raw(spark, data_dir).news_raw)


# ---------------------------------------------------------------- bars


def clean_market_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, validated daily bars; stores the clean bar table."""
    wh = Warehouse.for_run(spark, "clean_market_bars")
    return wh.save(_clean_bars(spark, data_dir), "clean_bars")


def dedup_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-arrived raw bar per (ticker, date), values as delivered."""
    return cleaning.dedup_bars(_raw(spark, data_dir).bar_history)


def filter_valid_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with all five values, positive close and non-negative volume (no dedup)."""
    return cleaning.filter_valid_bars(_raw(spark, data_dir).bar_history).select(
        "seq", "ticker", "date", *BAR_VALUE_COLUMNS)


def quarantine_bad_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw bars with their first reason; stored next to the clean bar table."""
    raw = _raw(spark, data_dir).bar_history
    wh = Warehouse.for_run(spark, "quarantine_bad_bars")
    wh.save(cleaning.clean_market_bars(raw), "clean_bars")
    return wh.save(cleaning.quarantine_bad_bars(raw), "quarantined_bars")


def bar_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: raw bars, rejected bars by reason, clean bars, and oddities cleaning keeps."""
    return quality.bar_quality_report(_raw(spark, data_dir).bar_history)


def scope_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of Technology tickers over 2020-2022."""
    raw = _raw(spark, data_dir)
    tech = raw.tickers.where(F.col("sector") == SCOPE_SECTOR).select("ticker")
    return cleaning.scope_filter(cleaning.clean_market_bars(raw.bar_history), tech, SCOPE_START, SCOPE_END)


def bar_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: market days inside its history without a clean bar, and the longest such run."""
    # Stored: the report reads the bars several times.
    wh = Warehouse.for_run(spark, "bar_gap_report")
    return quality.bar_gap_report(wh.save(_clean_bars(spark, data_dir).select("ticker", "date"), "clean_bar_days"))


def audit_date_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: how many raw bars arrived out of date order (``validation.assert_dates_in_order`` fails on any)."""
    return validation.audit_date_order(_raw(spark, data_dir).bar_history, Warehouse.for_run(spark, "audit_date_order"))


def build_returns_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns panel (first bar of each ticker dropped); stores the panel table."""
    wh = Warehouse.for_run(spark, "build_returns_panel")
    return wh.save(features.build_returns_panel(_clean_bars(spark, data_dir)), "returns_panel")


def _bar_features(spark, data_dir) -> DataFrame:
    return features.with_market_features(_clean_bars(spark, data_dir))


def simple_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return of every clean bar (NULL on a ticker's first bar)."""
    return _bar_features(spark, data_dir).select("ticker", "date", "close", "ret_1d")


def log_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return of every clean bar (NULL on a ticker's first bar)."""
    return _bar_features(spark, data_dir).select("ticker", "date", "logret_1d")


def forward_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-bar-ahead return label of every clean bar, for evaluating signals only."""
    return _bar_features(spark, data_dir).select("ticker", "date", "close", "fwd_ret_5d")


def average_daily_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar volume and 20-bar average volume in shares and dollars of every clean bar."""
    return _bar_features(spark, data_dir).select("ticker", "date", "dollar_volume", "adv_shares_20d",
                                                 "adv_dollars_20d")


def rolling_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return and its 21-bar sample volatility for every clean bar."""
    return _bar_features(spark, data_dir).select("ticker", "date", "ret_1d", "vol_21d")


def high_low_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-low range relative to the close for every clean bar (negative when high < low)."""
    return _bar_features(spark, data_dir).select("ticker", "date", "hl_range")


def rolling_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bar rolling z-score of the close."""
    bars = _clean_bars(spark, data_dir)
    z = rolling_zscore("close", DEFAULT_PARAMS.z_window, series_window(), DEFAULT_PARAMS.epsilon)
    return bars.select("ticker", "date", z.alias("z_close_60"))


# ---------------------------------------------------------------- news and sentiment


def normalize_news_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw article with its parsed UTC instant and day; missing titles and links blanked."""
    raw = _raw(spark, data_dir).news_raw.select("seq", "ticker", "id", "published_utc", "title", "article_url")
    return news.normalize_news_dates(raw).select("seq", "ticker", "id", "published_utc", "date", "title",
                                                 "article_url")


def dedup_news_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-arrived row of each article per company feed, before any date check."""
    raw = _raw(spark, data_dir).news_raw.select("seq", "ticker", "id", "published_utc", "title")
    return news.dedup_news(raw)


def clean_news_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean news per company feed; stores the clean news table."""
    wh = Warehouse.for_run(spark, "clean_news")
    return wh.save(_clean_news(spark, data_dir), "clean_news")


def clean_news_without_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean news of a feed without article ids, told apart by their links; stores the clean news table."""
    wh = Warehouse.for_run(spark, "clean_news_without_ids")
    return wh.save(news.clean_news(_raw(spark, data_dir).news_raw.drop("id")).drop("id"), "clean_news")


def train_sentiment_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains a classifier on the landed labels, stores it and labels every clean article with it."""
    wh = Warehouse.for_run(spark, "train_sentiment_classifier")
    labelled = text_classifier.with_landed_labels(_clean_news(spark, data_dir), _raw(spark, data_dir).article_scores)
    articles = wh.save(labelled.select("seq", "date", "title", "description", "landed_label"), "labelled_news")
    model = text_classifier.train_sentiment_classifier(articles.where(F.col("date") < CLASSIFIER_TRAINED_BEFORE))
    if model is not None:
        model.write().overwrite().save(wh.path("sentiment_classifier"))
    return text_classifier.label_articles(articles, model).select("seq", "landed_label", "predicted_label")


def news_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text a classifier reads for each clean article: title, '. ', description."""
    return news.news_text(_clean_news(spark, data_dir)).select("seq", "text")


def label_to_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw classifier label with its normalised label, score and row count."""
    return sentiment.label_to_score(_raw(spark, data_dir).article_scores)


def neutral_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean article scored neutral: the fallback without any label source."""
    return sentiment.neutral_sentiment(_clean_news(spark, data_dir)).select(
        "seq", "ticker", "date", "sentiment_label", "sentiment_score")


def score_news_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean articles with landed labels turned into scores; stores the scored news table."""
    wh = Warehouse.for_run(spark, "score_news")
    return _pipeline(spark, data_dir, warehouse=wh, store={"scored_news"}).scored_news


def daily_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sum and count of article scores per ticker and UTC day; stores the table."""
    wh = Warehouse.for_run(spark, "daily_sentiment")
    return _pipeline(spark, data_dir, warehouse=wh, store={"daily_sentiment"}).daily_sentiment


def build_feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns panel with that day's sentiment (0 on quiet days); stores the table."""
    wh = Warehouse.for_run(spark, "build_feature_store")
    return _pipeline(spark, data_dir, warehouse=wh, store={"feature_store"}).feature_store


def news_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: raw rows, re-deliveries, undated first copies, clean rows, missing ids and titles."""
    return quality.news_quality_report(_raw(spark, data_dir).news_raw)


def sentiment_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: how much daily sentiment reaches trading days and how much is lost."""
    wh = Warehouse.for_run(spark, "sentiment_coverage")
    p = _pipeline(spark, data_dir, warehouse=wh, store={"daily_sentiment", "feature_store"})
    return quality.sentiment_coverage(p.feature_store, p.daily_sentiment)


def news_sentiment_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feed tone against its trailing twelve months, from landed labels."""
    return sentiment.news_sentiment_drift(_pipeline(spark, data_dir).scored_news)


def approx_article_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles per feed and UTC month over the whole raw archive."""
    return news.article_counts_by_month(_raw(spark, data_dir).news_raw)


# ---------------------------------------------------------------- signals and sizing


def build_alphas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped sleeves, regime and gated blend per ticker and day; stores the alphas table."""
    wh = Warehouse.for_run(spark, "build_alphas")
    return _pipeline(spark, data_dir, warehouse=wh, store={"alphas"}).alphas.select(*ALPHA_OUTPUT)


def raw_signal_zscores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped trend, reversion and sentiment z-scores per ticker and day."""
    p = _pipeline(spark, data_dir)
    return signals.with_raw_signal_zscores(p.feature_store).select("ticker", "date", *signals.RAW_Z_COLUMNS)


def volatility_regime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carried volatility and risk_on / risk_off regime per panel day."""
    p = _pipeline(spark, data_dir)
    return signals.with_volatility_regime(p.returns_panel).select("ticker", "date", "vol_21d", "v", "regime")


def clipped_signal_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: how many sleeve values and blends the clip bound cuts, and regime counts."""
    p = _pipeline(spark, data_dir)
    return quality.clipped_signal_counts(signals.with_alphas(p.feature_store, keep_raw=True))


def regime_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a ticker's regime flips, with the carried volatility."""
    p = _pipeline(spark, data_dir)
    return quality.regime_changes(signals.with_volatility_regime(p.returns_panel))


def export_alphas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one CSV export per ticker in date order and returns the exported rows read back."""
    wh = Warehouse.for_run(spark, "export_alphas")
    alphas = _pipeline(spark, data_dir).alphas
    present = [c for c in ALPHA_OUTPUT if c in alphas.columns]
    path = wh.path("alpha_export")
    files.export_per_ticker(alphas.select(*present), path)
    types = {"date": T.DateType(), "regime": T.StringType()}
    schema = T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in present if c != "ticker"]
                          + [T.StructField("ticker", T.StringType())])
    return files.read_csv(spark, path, schema).select(*present)


def build_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target weight and execution cost per ticker and day; stores the targets table."""
    wh = Warehouse.for_run(spark, "build_targets")
    return _pipeline(spark, data_dir, warehouse=wh, store={"targets"}).targets.select(*TARGET_OUTPUT)


def liquidity_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each panel day's 20-bar dollar volume reaches the tradable minimum."""
    panel = _pipeline(spark, data_dir).returns_panel
    return panel.select("ticker", "date", "adv_dollars_20d", sizing.liquidity_ok().alias("liquidity_ok"))


def position_sizing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's target weight arises: signal weight, annual volatility, scaling, liquidity."""
    t = _pipeline(spark, data_dir).targets
    return t.select("ticker", "date", "base_weight", "annual_vol", "vol_scale", "target_weight_raw")


def execution_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost in basis points of trading each panel day, rising with carried volatility."""
    panel = signals.with_volatility_regime(_pipeline(spark, data_dir).returns_panel)
    return panel.select("ticker", "date", "v", sizing.exec_cost_bps(F.col("v")).alias("exec_cost_bps"))


def latest_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's most recent row of targets: what to trade next."""
    t = _pipeline(spark, data_dir).targets
    cols = ["date", "close", "regime", "alpha_combined", "liquidity_ok", "target_weight_raw", "exec_cost_bps"]
    last = t.groupBy("ticker").agg(F.max_by(F.struct(*cols), "date").alias("_l"))
    return last.select("ticker", *[f"_l.{c}" for c in cols])


def audit_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per ticker in the targets table; fails when a required column is missing."""
    return validation.audit_targets(_pipeline(spark, data_dir).targets.select(*TARGET_OUTPUT))


def feature_warmup_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the first date each feature and signal has a value."""
    return quality.feature_warmup_dates(_pipeline(spark, data_dir).alphas)


def signal_decay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended-signal correlation with 1-, 5- and 20-bar forward returns per ticker."""
    return performance.signal_decay(_pipeline(spark, data_dir).alphas)


def alpha_forward_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, each signal's correlation with the five-bar forward return."""
    return performance.alpha_forward_correlation(_pipeline(spark, data_dir).alphas)


# ---------------------------------------------------------------- ledger and performance


def backtest_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits the targets, then simulates and stores the backtest table."""
    wh = Warehouse.for_run(spark, "backtest_weekly")
    # Targets are stored: the audit and the simulation then read them instead of recomputing.
    pipe = _pipeline(spark, data_dir, warehouse=wh, store={"targets", "backtest"})
    return pipe.backtest.select(*BACKTEST_OUTPUT)


def rebalance_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each panel day is a rebalance day (a Friday that has a bar)."""
    panel = _pipeline(spark, data_dir).returns_panel
    return panel.select("ticker", "date", ledger.is_rebalance().alias("is_rebalance"))


def turnover_capped_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights walked toward their targets on Fridays, at most 0.05 per rebalance."""
    t = _pipeline(spark, data_dir).targets
    reb = t.where(ledger.is_rebalance()).select("ticker", "date", "target_weight_raw")
    return ledger.turnover_capped_weights(reb, CAPPED_WEIGHTS_CAP)


def _stored_run(spark: SparkSession, data_dir: str) -> StrategyPipeline:
    """The run that all reports on one set of landed files share.

    The first report stores the targets, the backtest and the metrics; later ones
    read them, until a landed file changes.
    """
    raw = _raw(spark, data_dir)
    inputs = [table_path(data_dir, name) for name in ("bar_history", "news_raw", "article_scores")]
    return StrategyPipeline(raw.bar_history, raw.news_raw, raw.article_scores, DEFAULT_PARAMS,
                            Warehouse.for_inputs(spark, "reports", inputs), store={"targets", "backtest", "metrics"}, reuse=True,
                            target_columns=REPORT_TARGETS)


def _backtest(spark, data_dir) -> DataFrame:
    return _stored_run(spark, data_dir).backtest


def performance_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten performance figures per ticker; stores the metrics table."""
    wh = Warehouse.for_run(spark, "performance_metrics")
    return _pipeline(spark, data_dir, warehouse=wh, store={"targets", "metrics"}).metrics


def write_metrics_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one JSON object per ticker and returns the rounded figures read back."""
    wh = Warehouse.for_run(spark, "write_metrics_json")
    metrics = _pipeline(spark, data_dir, warehouse=wh, store={"targets"}).metrics
    files.write_metrics_json(metrics, wh.path("metrics_json"))
    return files.read_metrics_json(spark, wh.path("metrics_json"))


def tear_sheet_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily NAV, drawdown, position weight and 63-bar rolling Sharpe per ticker."""
    return performance.tear_sheet_series(_backtest(spark, data_dir))


def drawdown_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of NAV below its running high: peak, trough, recovery and depth."""
    return performance.drawdown_episodes(_backtest(spark, data_dir))


def monthly_strategy_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded calendar-month strategy returns and month-end NAV per ticker."""
    return performance.monthly_strategy_returns(_backtest(spark, data_dir))


def panel_daily_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts per day: count, mean return, total NAV and total cost."""
    return performance.panel_daily_returns(_backtest(spark, data_dir))


def sector_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Sharpe, return and drawdown, and total cost, per sector."""
    p = _stored_run(spark, data_dir)
    return performance.sector_metrics(p.metrics, _raw(spark, data_dir).tickers)


def sector_rotation_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and week: names traded, mean target weight and share of liquid rows."""
    return performance.sector_rotation_exposure(_pipeline(spark, data_dir).targets, _raw(spark, data_dir).tickers)


def cost_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: trading days and trade cost split into base, slippage and volatility parts."""
    return performance.cost_attribution(_backtest(spark, data_dir))


def regime_transition_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy and buy-and-hold returns over the 10 bars after each regime flip."""
    return performance.regime_transition_returns(_backtest(spark, data_dir))


def benchmark_relative_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly strategy return per ticker against holding it and against the equal-weighted panel."""
    return performance.benchmark_relative_returns(_backtest(spark, data_dir))


def regime_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return, Sharpe and win rate of strategy returns per ticker and regime."""
    return performance.regime_performance(_backtest(spark, data_dir))


def top_tickers_by_sharpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tickers with the best strategy Sharpe ratio."""
    return performance.top_tickers_by_sharpe(_stored_run(spark, data_dir).metrics)


def trading_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: rebalances, trades, capped moves, cost-ceiling days, largest moves."""
    return performance.trading_activity_summary(_backtest(spark, data_dir))


def walk_forward_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window train and test date ranges per ticker, stepping monthly."""
    t = _pipeline(spark, data_dir).targets
    return splits.walk_forward_splits(t.select("ticker", "date"))


def walk_forward_test_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, Sharpe and drawdown of the continuous backtest inside each test window."""
    p = _stored_run(spark, data_dir)
    s = splits.walk_forward_splits(p.targets.select("ticker", "date"))
    return splits.walk_forward_test_metrics(s, p.backtest)


def _audited_targets(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Stored targets that passed the audit; a failure stops the job."""
    targets = _pipeline(spark, data_dir, warehouse=wh, store={"targets"}).targets
    validation.assert_audit_passed(validation.audit_targets(targets))
    return targets


def compare_rebalance_schedules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten performance figures per ticker when rebalanced weekly, at month ends and at quarter ends."""
    targets = _audited_targets(spark, data_dir, Warehouse.for_run(spark, "compare_rebalance_schedules"))
    backtests = ledger.compare_schedules(targets, ledger.standard_schedules(targets))
    return performance.performance_metrics(backtests, key=["schedule", "ticker"])


def backtest_shared_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One account trading all tickers, day by day; audits the targets first and stores the table."""
    wh = Warehouse.for_run(spark, "backtest_shared_account")
    return wh.save(ledger.backtest_shared_account(_audited_targets(spark, data_dir, wh)), "shared_account")


def walk_forward_parameter_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameter set that each training window would have chosen, judged on the test window after it."""
    from .sweep import sweep_backtests
    wh = Warehouse.for_run(spark, "walk_forward_parameter_selection")
    raw = _raw(spark, data_dir)
    backtests = sweep_backtests(raw.bar_history, raw.news_raw, raw.article_scores, raw.strategy_configs, wh)
    stored = wh.save(backtests.select("config_id", "ticker", "date", "nav", "strategy_ret_1d"), "sweep_backtests")
    return selection.select_parameters(stored, wh)


def learn_signal_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal weights learned on each training window, compared with the fixed blend on the test window after it."""
    wh = Warehouse.for_run(spark, "learn_signal_weights")
    return selection.learn_signal_weights(_pipeline(spark, data_dir, warehouse=wh, store={"alphas"}).alphas)


# ---------------------------------------------------------------- studies


def news_price_reaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean abnormal return per sentiment on the trading days around an article."""
    pipe = _pipeline(spark, data_dir)
    return research.news_price_reaction(pipe.returns_panel, pipe.scored_news)


def strategy_ablation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance per ticker of the full strategy and of runs without sentiment, without the gate and a day late."""
    wh = Warehouse.for_run(spark, "strategy_ablation")
    features_read = _pipeline(spark, data_dir, warehouse=wh, store={"feature_store"}).feature_store
    targets = wh.save(research.strategy_variants(features_read), "variant_targets")
    metrics = performance.performance_metrics(research.backtest_variants(targets), key=["variant", "ticker"])
    return metrics.select("variant", "ticker", "total_return", "annual_vol", "sharpe", "max_drawdown", "total_cost", "final_nav")


def vendor_revision_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the landed bars would change in past regimes, targets and account values; merges into a copy."""
    wh = Warehouse.for_run(spark, "vendor_revision_impact")
    after = _upserted_bars(spark, data_dir, wh)
    before = wh.load_latest("bars", before=2)
    moods = wh.save(_pipeline(spark, data_dir).daily_sentiment, "daily_sentiment")

    def backtest(bars: DataFrame, name: str) -> DataFrame:
        own = Warehouse(spark, wh.path(name))
        return _pipeline(spark, data_dir, warehouse=own, store={"targets"}, target_columns=REPORT_TARGETS).with_stages(
            clean_bars=bars.select("ticker", "date", *BAR_VALUE_COLUMNS), daily_sentiment=moods).backtest

    return research.revision_impact(before, after, backtest(before, "before"), backtest(after, "after"))


def simulate_yearly_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of loss and the 5% worst return and drawdown of each ticker's simulated years."""
    return research.yearly_risk(_backtest(spark, data_dir))


# ---------------------------------------------------------------- landed vendor data


def ingest_bar_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened payload bars; fails when nothing was delivered; stores the raw payload bar table."""
    rows = landing.require_bars(landing.flatten_bar_payloads(_raw(spark, data_dir).bar_payloads))
    wh = Warehouse.for_run(spark, "ingest_bar_payloads")
    return wh.save(rows, "payload_bars")


def ingest_news_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw article row per item of the landed news pages, numbered in arrival order."""
    wh = Warehouse.for_run(spark, "ingest_news_pages")
    return wh.save(landing.flatten_news_pages(_raw(spark, data_dir).news_pages, wh), "page_news")


def news_page_chain_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain report per fetch; stores the pages of complete fetches as the ingestion input."""
    pages = _raw(spark, data_dir).news_pages
    wh = Warehouse.for_run(spark, "news_page_chain_check")
    report = wh.save(landing.news_page_chain_check(pages), "page_chain_report")
    wh.save(landing.complete_fetch_pages(pages, report), "pages_ready")
    return report


def payload_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: landed payloads, repeats, errors, count mismatches, null values, late landings."""
    return landing.payload_quality_report(_raw(spark, data_dir).bar_payloads)


def _upserted_bars(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    raw = _raw(spark, data_dir)
    stored = wh.save_snapshot(upsert.history_bars(cleaning.clean_market_bars(raw.bar_history)), "bars", 1)
    winners = upsert.payload_winners(landing.flatten_bar_payloads(raw.bar_payloads))
    return wh.save_snapshot(upsert.merge_bars(stored, winners), "bars", 2)


def upsert_bar_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores clean bars, merges landed payload bars into them (newest fetch wins) and returns the table."""
    wh = Warehouse.for_run(spark, "upsert_bar_payloads")
    return _upserted_bars(spark, data_dir, wh).select("ticker", "date", *BAR_VALUE_COLUMNS, "source")


def returns_panel_after_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the panel per ticker, then rebuilds only tickers the merge touched."""
    wh = Warehouse.for_run(spark, "returns_panel_after_upsert")
    raw = _raw(spark, data_dir)
    before = cleaning.clean_market_bars(raw.bar_history)
    panel = wh.save(features.build_returns_panel(before), "returns_panel", partition_by=["ticker"])
    merged = _upserted_bars(spark, data_dir, wh)
    touched = merged.where(F.col("source") == "payload").select("ticker").distinct()
    bars = merged.join(touched, "ticker", "left_semi").select("ticker", "date", *BAR_VALUE_COLUMNS)
    wh.save(features.build_returns_panel(bars), "returns_panel", partition_by=["ticker"], dynamic=True)
    return wh.load("returns_panel", panel.schema).select(*features.PANEL_COLUMNS)


def upsert_news_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores clean news, inserts first page versions of unseen articles, returns the table."""
    wh = Warehouse.for_run(spark, "upsert_news_pages")
    raw = _raw(spark, data_dir)
    stored = wh.save_snapshot(upsert.history_news(news.clean_news(raw.news_raw)), "news", 1)
    versions = upsert.first_page_versions(upsert.page_articles(landing.news_page_items(raw.news_pages)))
    merged = wh.save_snapshot(upsert.insert_news(stored, versions), "news", 2)
    return merged.drop("_arrival")


def daily_trade_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts from the history, merges the landed bars and pages, brings the strategy up to date and lists the next trades."""
    from .daily import DailyStrategy
    raw, wh = _raw(spark, data_dir), Warehouse.for_run(spark, "daily_trade_list")
    daily = DailyStrategy(wh, upsert.history_bars(cleaning.clean_market_bars(raw.bar_history)),
                          upsert.history_news(news.clean_news(raw.news_raw)))
    daily.update("history", raw.article_scores)
    daily.land("landed", raw.article_scores, upsert.payload_winners(landing.flatten_bar_payloads(raw.bar_payloads)),
               upsert.first_page_versions(upsert.page_articles(landing.news_page_items(raw.news_pages))))
    return wh.save(daily.trade_list(), "trade_list")


def export_clean_news_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes clean news as header CSV and returns it read back with the explicit schema."""
    wh = Warehouse.for_run(spark, "export_clean_news_csv")
    files.write_csv(_clean_news(spark, data_dir), wh.path("clean_news_csv"))
    return files.read_csv(spark, wh.path("clean_news_csv"), CLEAN_NEWS)


# ---------------------------------------------------------------- whole runs


def run_strategy_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage stored, targets audited, metrics stored and published as JSON."""
    wh = Warehouse.for_run(spark, "run_strategy")
    return _pipeline(spark, data_dir, warehouse=wh, backtest_columns=REPORT_TARGETS).run().select("ticker", *METRIC_COLUMNS)


def resume_strategy_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end run in restartable ticker batches; returns the stored metrics.

    Called again with the same landed files, it continues the run that was stopped.
    """
    from .resume import resume_strategy_run
    inputs = [table_path(data_dir, name) for name in ("bar_history", "news_raw", "article_scores")]
    wh = Warehouse.for_inputs(spark, "resume_strategy_run", inputs)
    raw = _raw(spark, data_dir)
    return resume_strategy_run(raw.bar_history, raw.news_raw, raw.article_scores, wh)


def parameter_sweep_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten performance figures per parameter set and ticker."""
    from .sweep import parameter_sweep
    wh = Warehouse.for_run(spark, "parameter_sweep")
    raw = _raw(spark, data_dir)
    return parameter_sweep(raw.bar_history, raw.news_raw, raw.article_scores, raw.strategy_configs, wh)
