"""The strategy as a chain of stages, from raw inputs to per-ticker metrics.

``StrategyPipeline`` builds each stage lazily on the stage before it.  Given a
``Warehouse`` it stores every stage and continues from the stored copy, which
cuts the lineage: a lost executor recomputes from the last stored stage, not
from the raw files.  Tickers never interact: every window is partitioned by
ticker and every join matches the same ticker.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ..config import DEFAULT_PARAMS, StrategyParams
from ..operators import cleaning, features, ledger, news, performance, sentiment, signals, sizing, validation
from ..sources.files import write_metrics_json
from ..sources.warehouse import Warehouse

ALPHA_OUTPUT = ["ticker", "date", *signals.ALPHA_COLUMNS]
TARGET_OUTPUT = ["ticker", "date", "close", "ret_1d", "liquidity_ok", "target_weight_raw", "exec_cost_bps"]
# Stages that later stages window or group by ticker: stored bucketed by ticker.
TICKER_SERIES_STAGES = {"returns_panel", "feature_store", "targets", "alphas", "backtest"}
# What the ledger and the reports on a backtest read of the targets.
REPORT_TARGETS = ["ticker", "date", "close", "ret_1d", "regime", "target_weight_raw", "exec_cost_bps"]
BACKTEST_OUTPUT = ["ticker", "date", "position_weight", "turnover", "trade_cost", "nav", "strategy_ret_1d"]


class StrategyPipeline:
    """Stages of one strategy run over raw bars, raw news and landed article labels.

    ``scores`` may be None: every article is then neutral.  ``scored_news`` may
    be given instead, e.g. from a text classifier.
    """

    def __init__(self, raw_bars: DataFrame, raw_news: DataFrame | None, scores: DataFrame | None,
                 params: StrategyParams = DEFAULT_PARAMS, warehouse: Warehouse | None = None,
                 scored_news: DataFrame | None = None, strict: bool = True,
                 store: set[str] | None = None, labels: DataFrame | None = None, reuse: bool = False,
                 target_columns: list[str] | None = None, backtest_columns: list[str] | None = None):
        self.raw_bars = raw_bars
        self.raw_news = raw_news
        self.scores = scores
        self.params = params
        self.warehouse = warehouse
        self._scored_news = scored_news
        self.strict = strict
        # Stages written to the warehouse (all of them when not given).
        self.store = store
        # Optional (id, label) table already reduced to one label per article.
        self.labels = labels
        # Read stages that the warehouse already holds instead of building them again.
        self.reuse = reuse
        # Columns that the targets and the backtest carry (all when not given; ``alphas`` needs them all).
        self.target_columns = target_columns
        # Columns of the targets that the backtest repeats beside its own (all when not given).
        self.backtest_columns = backtest_columns
        self._given: set[str] = set()

    def with_stages(self, **stages: DataFrame) -> "StrategyPipeline":
        """Use already built stages (e.g. shared by several parameter sets) instead of building them."""
        for name, df in stages.items():
            self.__dict__[name] = df
            self._given.add(name)
        return self

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        if self.warehouse is None or (self.store is not None and name not in self.store):
            return df
        if self.reuse and self.warehouse.exists(name):
            return self.warehouse.load(name, df.schema)
        if name in TICKER_SERIES_STAGES:
            return self.warehouse.save_bucketed(df, name)
        return self.warehouse.save(df, name)

    @cached_property
    def clean_bars(self) -> DataFrame:
        return self._store(cleaning.clean_market_bars(self.raw_bars), "clean_bars")

    @cached_property
    def clean_news(self) -> DataFrame:
        return self._store(news.clean_news(self.raw_news), "clean_news")

    def _stores(self, name: str) -> bool:
        return self.warehouse is not None and (self.store is None or name in self.store)

    @cached_property
    def scored_news(self) -> DataFrame:
        if self._scored_news is not None:
            return self._store(self._scored_news.select(*sentiment.SCORED_COLUMNS), "scored_news")
        # Scoring needs no text: unless clean news is stored or handed in (then its
        # Parquet columns are pruned), score the text-free clean rows.
        articles = self.clean_news if (self._stores("clean_news") or "clean_news" in self._given) \
            else news.clean_news_keys(self.raw_news)
        if self.labels is not None:
            scored = sentiment.attach_labels(articles, self.labels)
        elif self.scores is None:
            scored = sentiment.neutral_sentiment(articles)
        else:
            scored = sentiment.score_news(articles, self.scores)
        return self._store(scored.select(*sentiment.SCORED_COLUMNS), "scored_news")

    @cached_property
    def daily_sentiment(self) -> DataFrame:
        if self.raw_news is None and self._scored_news is None:
            # No news source at all: every trading day is a quiet day.
            return self.raw_bars.sparkSession.createDataFrame([], sentiment.DAILY_SCHEMA)
        return self._store(sentiment.daily_sentiment(self.scored_news), "daily_sentiment")

    @cached_property
    def returns_panel(self) -> DataFrame:
        if "feature_store" in self.__dict__:
            # Already built: the panel is the feature store without its sentiment columns.
            return self._store(self.feature_store.select(*features.PANEL_COLUMNS), "returns_panel")
        return self._store(features.build_returns_panel(self.clean_bars, self.params), "returns_panel")

    @cached_property
    def feature_store(self) -> DataFrame:
        if "returns_panel" in self._given:
            built = features.build_feature_store(self.returns_panel, self.daily_sentiment)
        else:
            built = features.build_feature_store_from_bars(self.clean_bars, self.daily_sentiment, self.params)
        return self._store(built, "feature_store")

    @cached_property
    def targets(self) -> DataFrame:
        """Feature store + signals + sizing in one pass over the ticker windows."""
        alphas = signals.with_alphas(self.feature_store, self.params)
        sized = sizing.with_position_sizing(alphas, self.params)
        return self._store(sized.select(*self.target_columns) if self.target_columns else sized, "targets")

    @cached_property
    def alphas(self) -> DataFrame:
        return self._store(self.targets.select(*features.PANEL_COLUMNS, *features.SENTIMENT_COLUMNS,
                                               *signals.ALPHA_COLUMNS, "v"), "alphas")

    @cached_property
    def audit(self) -> DataFrame:
        return validation.audit_targets(self.targets)

    @cached_property
    def backtest(self) -> DataFrame:
        if self.strict:
            validation.assert_audit_passed(self.audit)
        rows = self.targets.select(*self.backtest_columns) if self.backtest_columns else self.targets
        return self._store(ledger.backtest_weekly(rows, self.params), "backtest")

    @cached_property
    def metrics(self) -> DataFrame:
        return self._store(performance.performance_metrics(self.backtest, self.params), "metrics")

    def run(self) -> DataFrame:
        """Build and store every stage; returns the metrics table."""
        for stage in ("clean_bars", "clean_news", "scored_news", "daily_sentiment", "feature_store",
                      "returns_panel", "targets", "alphas", "backtest", "metrics"):
            if stage in ("clean_news", "scored_news", "daily_sentiment") and self.raw_news is None \
                    and self._scored_news is None:
                continue
            getattr(self, stage)
        if self.warehouse is not None:
            write_metrics_json(self.metrics, self.warehouse.path("metrics_json"))
        return self.metrics
