"""Market features on the clean bar panel and the feature store join.

All windows are ``partitionBy(ticker).orderBy(date)`` with row frames, so a
whole panel needs a single hash shuffle on ticker.  A ticker's series holds
one row per trading day, so a window group is bounded by the calendar, not by
data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.windows import dealt_by_series, rolling, series_window
from ..sources.schemas import BAR_VALUE_COLUMNS
from .cleaning import CLEAN_BARS_CTE

PANEL_FEATURES = ["ret_1d", "logret_1d", "fwd_ret_5d", "dollar_volume", "adv_shares_20d",
                  "adv_dollars_20d", "vol_21d", "hl_range"]
PANEL_COLUMNS = ["ticker", "date", *BAR_VALUE_COLUMNS, *PANEL_FEATURES]
SENTIMENT_COLUMNS = ["sent_mean", "sent_sum", "sent_count"]


def with_market_features(bars: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Add the eight panel features to every clean bar (first rows included)."""
    w = series_window()
    h = params.forward_horizon
    step1 = bars.withColumns({
        "ret_1d": F.col("close") / F.lag("close").over(w) - F.lit(1.0),
        "logret_1d": F.log(F.col("close")) - F.lag(F.log(F.col("close"))).over(w),
        "fwd_ret_5d": F.lead("close", h).over(w) / F.col("close") - F.lit(1.0),
        "dollar_volume": F.col("close") * F.col("volume"),
        "hl_range": (F.col("high") - F.col("low")) / (F.col("close") + F.lit(1e-12)),
        "_row": F.row_number().over(w),
    })
    n = params.adv_window
    return step1.withColumns({
        "adv_shares_20d": rolling(F.avg, "volume", n, w),
        "adv_dollars_20d": rolling(F.avg, "dollar_volume", n, w),
        "vol_21d": rolling(F.stddev_samp, "ret_1d", params.vol_lookback, w),
    })


def build_returns_panel(bars: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Features on the full series, then each ticker's first bar dropped."""
    full = with_market_features(bars, params)
    return full.where(F.col("_row") > 1).select(*PANEL_COLUMNS)


def with_daily_sentiment(rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Left-join daily sentiment by exact (ticker, day); quiet days become 0.

    Sentiment on days without a row is dropped, never moved to another day.
    """
    joined = rows.join(daily.select("ticker", "date", *SENTIMENT_COLUMNS), ["ticker", "date"], "left")
    return joined.withColumns({
        "sent_mean": F.coalesce(F.col("sent_mean"), F.lit(0.0)),
        "sent_sum": F.coalesce(F.col("sent_sum"), F.lit(0.0)),
        "sent_count": F.coalesce(F.col("sent_count"), F.lit(0).cast("long")),
    })


def build_feature_store(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """The returns panel with that day's sentiment (0 on quiet days)."""
    return with_daily_sentiment(panel, daily)


def build_feature_store_from_bars(bars: DataFrame, daily: DataFrame,
                                  params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Feature store straight from clean bars: join sentiment first, then run the panel windows.

    The same rows as ``build_feature_store(build_returns_panel(bars), daily)``.
    Joining on the clean bars lets the join reuse the (ticker, date) partitioning
    the bar dedup already produced, so the bars are shuffled once more, by
    ticker, for all windows, instead of once for the windows and twice again
    around a join on the finished panel.
    """
    full = with_market_features(dealt_by_series(with_daily_sentiment(bars, daily)), params)
    return full.where(F.col("_row") > 1).select(*PANEL_COLUMNS, *SENTIMENT_COLUMNS)


# Reference SQL (DuckDB) for the features above.  FEATURES_OF_CLEAN_BARS reads a
# ``clean_bars`` relation, so it serves both the clean table and the merged one.
FEATURES_OF_CLEAN_BARS = """
bar_step AS (
  SELECT *,
    close / lag(close) OVER w - 1 AS ret_1d,
    ln(close) - lag(ln(close)) OVER w AS logret_1d,
    lead(close, 5) OVER w / close - 1 AS fwd_ret_5d,
    close * volume AS dollar_volume,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS adv_shares_20d,
    CASE WHEN count(close * volume) OVER w20 = 20 THEN avg(close * volume) OVER w20 END AS adv_dollars_20d,
    (high - low) / (close + 1e-12) AS hl_range,
    row_number() OVER w AS row_no
  FROM clean_bars
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
bar_features AS (
  SELECT *,
    CASE WHEN count(ret_1d) OVER w21 = 21 THEN stddev_samp(ret_1d) OVER w21 END AS vol_21d
  FROM bar_step
  WINDOW w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
returns_panel AS (
  SELECT ticker, date, open, high, low, close, volume, ret_1d, logret_1d, fwd_ret_5d, dollar_volume,
         adv_shares_20d, adv_dollars_20d, vol_21d, hl_range
  FROM bar_features WHERE row_no > 1)"""
BAR_FEATURES_CTE = CLEAN_BARS_CTE + "," + FEATURES_OF_CLEAN_BARS
RETURNS_PANEL_SQL = f"WITH {BAR_FEATURES_CTE} SELECT * FROM returns_panel"
SIMPLE_RETURNS_SQL = f"WITH {BAR_FEATURES_CTE} SELECT ticker, date, close, ret_1d FROM bar_features"
LOG_RETURNS_SQL = f"WITH {BAR_FEATURES_CTE} SELECT ticker, date, logret_1d FROM bar_features"
FORWARD_RETURNS_SQL = f"WITH {BAR_FEATURES_CTE} SELECT ticker, date, close, fwd_ret_5d FROM bar_features"
AVERAGE_DAILY_VOLUME_SQL = (f"WITH {BAR_FEATURES_CTE} SELECT ticker, date, dollar_volume, adv_shares_20d, "
                            f"adv_dollars_20d FROM bar_features")
ROLLING_VOLATILITY_SQL = f"WITH {BAR_FEATURES_CTE} SELECT ticker, date, ret_1d, vol_21d FROM bar_features"
HIGH_LOW_RANGE_SQL = f"WITH {BAR_FEATURES_CTE} SELECT ticker, date, hl_range FROM bar_features"
ROLLING_ZSCORE_SQL = f"""WITH {BAR_FEATURES_CTE}
SELECT ticker, date,
  CASE WHEN count(close) OVER w60 = 60 THEN
    CASE WHEN max(close) OVER w60 = min(close) OVER w60 THEN 0.0::DOUBLE
         ELSE (close - avg(close) OVER w60) / (stddev_samp(close) OVER w60 + 1e-12) END END AS z_close_60
FROM clean_bars
WINDOW w60 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"""


def _after_upsert_sql() -> str:
    from .upsert import UPSERT_BAR_PAYLOADS_SQL
    return ("WITH clean_bars AS (SELECT ticker, date, open, high, low, close, volume FROM ("
            f"{UPSERT_BAR_PAYLOADS_SQL})), {FEATURES_OF_CLEAN_BARS} SELECT * FROM returns_panel")


RETURNS_PANEL_AFTER_UPSERT_SQL = _after_upsert_sql()
