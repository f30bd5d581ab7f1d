"""The strategy kept up to date as bars and news land.

Bars, news and the strategy's rows are stored tables, partitioned by ticker (see ``streaming.merge``).  A
landing is merged into the first two.  Every strategy row carries a fingerprint of
the inputs of its day, so the first day on which a ticker's stored rows no longer
match its bars and sentiment shows what to redo: from that day on, with just enough
earlier bars for the rolling windows and with the account as it stood the day before.

The fingerprints also make a landing safe to repeat.  One that landed before leaves
nothing to redo, and one that was stopped half way is finished by landing it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.windows import dealt_by_series, series_window
from ..operators import features, ledger, sentiment, signals, sizing, upsert, validation
from ..sources.schemas import BAR_VALUE_COLUMNS
from ..sources.warehouse import Warehouse
from ..streaming.merge import create_table, merge_batch, read_merged, replace_parts

STRATEGY_ROWS = ("ticker string, date date, close double, regime string, alpha_combined double, target_weight_raw double, "
                 "exec_cost_bps double, position_weight double, turnover double, trade_cost double, nav double, "
                 "strategy_ret_1d double, inputs long")
TRADE_LIST = ["ticker", "date", "close", "regime", "alpha_combined", "target_weight_raw", "exec_cost_bps", "position_weight", "nav"]


class DailyStrategy:
    """Stored bars, news and strategy rows, updated by landings.

    ``bars`` and ``news`` are what the tables start from, in the stored layout (see
    ``upsert.history_bars`` and ``upsert.history_news``); tables that exist stay as they are.
    """

    def __init__(self, warehouse: Warehouse, bars: DataFrame, news: DataFrame, params: StrategyParams = DEFAULT_PARAMS):
        self.warehouse, self.params = warehouse, params
        self.schemas = {}
        for name, rows, columns, within in (("bars", bars, upsert.STORED_BAR_COLUMNS, None),
                                            ("news", news, upsert.STORED_NEWS_COLUMNS, "origin")):
            create_table(warehouse, name, rows.select(*columns), within)
            self.schemas[name] = rows.select(*columns).schema
        none = warehouse.spark.createDataFrame([], STRATEGY_ROWS)
        create_table(warehouse, "strategy", none)
        self.schemas["strategy"] = none.schema

    def table(self, name: str) -> DataFrame:
        return read_merged(self.warehouse, name, self.schemas[name])

    def land(self, landing: str, scores: DataFrame, bars: DataFrame | None = None, news: DataFrame | None = None) -> None:
        """Merge one landing (see ``upsert.payload_winners`` and ``upsert.first_page_versions``) and redo what it changes.

        ``landing`` names it; a repeated name stands for the same rows.
        """
        touched = []
        for name, rows, columns, merge, within in (("bars", bars, upsert.STORED_BAR_COLUMNS, upsert.merge_bars, None),
                                                   ("news", news, upsert.STORED_NEWS_COLUMNS, upsert.merge_news, "origin")):
            if rows is not None:
                merge_batch(self.warehouse, name, rows.select(*columns), landing, merge, within)
                touched.append(self.warehouse.load(f"{name}_changes/{landing}", self.schemas[name]).select("ticker"))
        if touched:
            tickers = touched[0].unionByName(touched[-1]).distinct()
            self.update(landing, scores, self.warehouse.save(tickers, f"updates/{landing}/tickers"))

    def _inputs(self, scores: DataFrame, tickers: DataFrame | None) -> DataFrame:
        """Bars with their day's sentiment and the fingerprint of both, which covers the bar before as well."""
        bars, news = self.table("bars").select("ticker", "date", *BAR_VALUE_COLUMNS), self.table("news").select("ticker", "id", "date")
        if tickers is not None:
            bars, news = (t.join(tickers, "ticker", "left_semi") for t in (bars, news))
        scored = sentiment.score_news(news.where(F.col("date").isNotNull()), scores)
        rows = features.with_daily_sentiment(bars, sentiment.daily_sentiment(scored))
        own = F.xxhash64(*BAR_VALUE_COLUMNS, *features.SENTIMENT_COLUMNS)
        return rows.withColumn("_own", own).withColumn(
            "inputs", F.xxhash64("_own", F.lag("_own").over(series_window()))).drop("_own")

    def update(self, landing: str, scores: DataFrame, tickers: DataFrame | None = None) -> None:
        """Redo the strategy rows of ``tickers`` (all by default) from the first day whose inputs changed."""
        p, steps = self.params, Warehouse(self.warehouse.spark, self.warehouse.path(f"updates/{landing}"))
        inputs = steps.save(self._inputs(scores, tickers), "inputs")
        stored = self.table("strategy")
        if tickers is not None:
            stored = stored.join(tickers, "ticker", "left_semi")

        # A ticker's first bar has no strategy row.
        w = series_window()
        current = inputs.select("ticker", "date", "inputs", F.row_number().over(w).alias("n")).where("n > 1").drop("n")
        differs = current.unionByName(stored.select("ticker", "date", "inputs")).groupBy("ticker", "date").agg(
            F.count(F.lit(1)).alias("n"), F.min("inputs").alias("a"), F.max("inputs").alias("b")).where("n <> 2 OR a <> b")
        changes = steps.save(differs.groupBy("ticker").agg(F.min("date").alias("first_change")), "changes")
        if changes.isEmpty():
            return

        # Bars before the change that its rolling windows look back on.
        reach = max(p.z_window + max(p.mom_lookback, p.rev_lookback), p.vol_lookback, p.adv_window) + 1
        rows = dealt_by_series(inputs).join(changes, "ticker").withColumn("_old", F.col("date") < F.col("first_change"))
        back = Window.partitionBy("ticker", "_old").orderBy(F.desc("date"))
        rows = rows.withColumn("_n", F.row_number().over(back)).where(~F.col("_old") | (F.col("_n") <= reach))
        panel = features.with_market_features(rows, p).where("_row > 1")
        targets = steps.save(sizing.with_position_sizing(signals.with_alphas(panel, p), p).where(~F.col("_old")), "targets")
        validation.assert_audit_passed(validation.audit_targets(targets))

        kept = stored.join(changes, "ticker").where("date < first_change").drop("first_change")
        opening = kept.groupBy("ticker").agg(F.max_by("position_weight", "date").alias("open_weight"),
                                             F.max_by("nav", "date").alias("open_nav"))
        columns = self.table("strategy").columns
        redone = ledger.backtest_weekly(targets.join(opening, "ticker", "left"), p).select(*columns)
        # A part also holds tickers that nothing changed for.
        same = read_merged(self.warehouse, "strategy", self.schemas["strategy"], changes).join(changes, "ticker", "left_anti")
        merged = steps.save(kept.select(*columns).unionByName(redone).unionByName(same), "strategy")
        replace_parts(self.warehouse, "strategy", merged)

    def trade_list(self) -> DataFrame:
        """Each ticker's latest row and the weight change due at its next rebalance if the target stays."""
        last = self.table("strategy").groupBy("ticker").agg(F.max_by(F.struct(*TRADE_LIST[1:]), "date").alias("_l"))
        move = F.col("target_weight_raw") - F.col("position_weight")
        cap = F.lit(float(self.params.max_turnover))
        return last.select("ticker", "_l.*").withColumn("next_trade", F.least(cap, F.greatest(-cap, move)))
