"""Data-quality and diagnostic reports.

Each report is a per-ticker (or per-key) aggregation over tables the pipeline
already builds, so it costs one partial aggregation on top of its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.columns import is_weekend, parse_iso_instant, utc_date_of_instant
from ..functions.windows import series_window
from .cleaning import (REASON_DUPLICATE, REASON_MISSING, REASON_NEGATIVE_VOLUME, REASON_NONPOSITIVE_CLOSE,
                       annotate_bar_rows)


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Per ticker: raw rows, rejected rows by reason, clean rows and oddities cleaning keeps."""
    rows = annotate_bar_rows(raw)
    reason = F.col("reason")
    clean = reason.isNull()
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reason == REASON_DUPLICATE).alias("duplicate_rows"),
        F.count_if(reason == REASON_MISSING).alias("missing_value_rows"),
        F.count_if(reason == REASON_NONPOSITIVE_CLOSE).alias("nonpositive_close_rows"),
        F.count_if(reason == REASON_NEGATIVE_VOLUME).alias("negative_volume_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & (F.col("high") < F.col("low"))).alias("high_below_low"),
        F.count_if(clean & is_weekend("date")).alias("weekend_rows"),
        F.min(F.when(clean, F.col("date"))).alias("first_date"),
        F.max(F.when(clean, F.col("date"))).alias("last_date"))


def news_quality_report(raw: DataFrame) -> DataFrame:
    """Per feed: raw rows, re-deliveries, undated first copies, clean rows, missing ids and titles."""
    per_key = raw.groupBy("ticker", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct("seq", "published_utc", "title")).alias("_first"))
    dated = per_key.withColumn("_date", utc_date_of_instant(parse_iso_instant(F.col("_first.published_utc"))))
    has_date = F.col("_date").isNotNull()
    return dated.groupBy("ticker").agg(
        F.sum("_rows").cast("long").alias("raw_rows"),
        F.sum(F.col("_rows") - 1).cast("long").alias("duplicate_rows"),
        F.count_if(~has_date).alias("undated_rows"),
        F.count_if(has_date).alias("clean_rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("null_id_rows"),
        F.count_if(has_date & (F.coalesce(F.col("_first.title"), F.lit("")) == "")).alias("empty_title_rows"),
        F.count_if(has_date & is_weekend("_date")).alias("weekend_rows"))


def market_calendar(bars: DataFrame) -> DataFrame:
    """Every calendar day of the panel's span with ``cum_market``: market days up to that day.

    Market days are weekdays on which any ticker has a bar.  The table is bounded
    by the calendar (about 365 rows a year), whatever the data volume.
    """
    market = bars.where(~is_weekend("date")).select("date").distinct().withColumn("_is_market", F.lit(1))
    span = bars.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    cal = days.join(market, "date", "left").withColumn("is_market", F.coalesce("_is_market", F.lit(0)))
    # Ordered over calendar days only: bounded size, so one small task is fine.
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.select("date", "is_market", F.sum("is_market").over(w).cast("long").alias("cum_market"))


def bar_gap_report(bars: DataFrame) -> DataFrame:
    """Per ticker: bars, span, market days expected and missing, longest run of missing days."""
    # Days stored in order take so few bytes that Spark would rather send all bars to every task than the calendar.
    cal = F.broadcast(market_calendar(bars))
    located = bars.select("ticker", "date").join(cal, "date")
    w = series_window()
    # Gaps between consecutive market-day bars of a ticker, in market-day positions.
    on_market = located.where(F.col("is_market") == 1)
    gaps = on_market.withColumn("_gap", F.col("cum_market") - F.lag("cum_market").over(w) - F.lit(1)).groupBy(
        "ticker").agg(F.max("_gap").alias("_inner_gap"), F.min("cum_market").alias("_p_first"),
                      F.max("cum_market").alias("_p_last"), F.count(F.lit(1)).alias("_k"))
    spans = located.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min_by(F.struct("date", "cum_market", "is_market"), "date").alias("_lo"),
        F.max_by(F.struct("date", "cum_market"), "date").alias("_hi"),
        F.count_if(is_weekend("date")).alias("weekend_bars"))
    j = spans.join(gaps, "ticker", "left")
    lo = F.col("_lo.cum_market") - F.col("_lo.is_market")  # market days strictly before first_date
    hi = F.col("_hi.cum_market")                           # market days up to last_date
    k = F.coalesce(F.col("_k"), F.lit(0))
    expected = hi - lo
    edge_gap = F.greatest(F.col("_p_first") - lo - F.lit(1), hi - F.col("_p_last"))
    longest = F.when(k == 0, expected).otherwise(
        F.greatest(F.coalesce(F.col("_inner_gap"), F.lit(0)), edge_gap))
    return j.select("ticker", "n_bars", F.col("_lo.date").alias("first_date"), F.col("_hi.date").alias("last_date"),
                    expected.cast("long").alias("expected_days"), (expected - k).cast("long").alias("missing_days"),
                    longest.cast("long").alias("longest_gap"), "weekend_bars")


def sentiment_coverage(features: DataFrame, daily: DataFrame) -> DataFrame:
    """Per ticker: panel rows with news, and sentiment days (and articles) lost for want of a bar."""
    panel = features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_if(F.col("sent_count") > 0).alias("panel_rows_with_news"))
    keys = features.select("ticker", "date", F.lit(True).alias("_has_bar"))
    lost = daily.join(keys, ["ticker", "date"], "left").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("sentiment_days"),
        F.count_if(F.col("_has_bar").isNull()).alias("days_without_bar"),
        F.sum(F.when(F.col("_has_bar").isNull(), F.col("sent_count")).otherwise(0)).cast("long")
        .alias("articles_without_bar"))
    out = panel.join(lost, "ticker", "full")
    zero = F.lit(0).cast("long")
    return out.select("ticker", *[F.coalesce(F.col(c), zero).alias(c) for c in (
        "panel_rows", "panel_rows_with_news", "sentiment_days", "days_without_bar", "articles_without_bar")])


def feature_warmup_dates(alphas: DataFrame) -> DataFrame:
    """First date on which each feature and signal has a value, per ticker."""
    def first(c: str):
        return F.min(F.when(F.col(c).isNotNull(), F.col("date")))
    return alphas.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("panel_rows"), F.min("date").alias("first_date"),
        first("adv_dollars_20d").alias("first_adv"), first("vol_21d").alias("first_vol"),
        first("alpha_sentiment").alias("first_sentiment"), first("alpha_reversion").alias("first_reversion"),
        first("alpha_trend").alias("first_trend"), first("alpha_combined").alias("first_combined"))


def clipped_signal_counts(alphas_raw: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """How many sleeve values and blends the clip bound cuts, risk_off days and blended days."""
    b = float(params.clip_bound)

    def cut(c: str):
        return F.count_if((F.col(c) > b) | (F.col(c) < -b))
    return alphas_raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        cut("trend_z").alias("trend_clipped"), cut("reversion_z").alias("reversion_clipped"),
        cut("sentiment_z").alias("sentiment_clipped"), cut("blend_raw").alias("blend_clipped"),
        F.count_if(F.col("regime") == "risk_off").alias("risk_off_rows"),
        F.count_if(F.col("alpha_combined").isNotNull()).alias("combined_rows"))


def regime_changes(regimes: DataFrame) -> DataFrame:
    """Days on which a ticker's regime differs from its previous row's."""
    w = series_window()
    prev = F.lag("regime").over(w)
    return (regimes.withColumn("from_regime", prev)
            .where(F.col("from_regime").isNotNull() & (F.col("from_regime") != F.col("regime")))
            .select("ticker", "date", "from_regime", F.col("regime").alias("to_regime"), "v"))


# Reference SQL (DuckDB) for the bar and news quality reports.
def _quality_sql() -> dict[str, str]:
    from .cleaning import RAW_BARS_CTE, VALID_BAR_PREDICATE
    from .news import PARSED_NEWS_CTE
    bars = f"""WITH {RAW_BARS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq) AS rn FROM raw_bars),
flagged AS (SELECT *,
  CASE WHEN rn > 1 THEN 'duplicate'
       WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
       WHEN close <= 0 THEN 'nonpositive_close'
       WHEN volume < 0 THEN 'negative_volume' END AS reason
  FROM ranked)
SELECT ticker, count(*) AS raw_rows,
  count(*) FILTER (WHERE reason = 'duplicate') AS duplicate_rows,
  count(*) FILTER (WHERE reason = 'missing_value') AS missing_value_rows,
  count(*) FILTER (WHERE reason = 'nonpositive_close') AS nonpositive_close_rows,
  count(*) FILTER (WHERE reason = 'negative_volume') AS negative_volume_rows,
  count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
  count(*) FILTER (WHERE reason IS NULL AND high < low) AS high_below_low,
  count(*) FILTER (WHERE reason IS NULL AND dayofweek(date) IN (0, 6)) AS weekend_rows,
  min(date) FILTER (WHERE reason IS NULL) AS first_date,
  max(date) FILTER (WHERE reason IS NULL) AS last_date
FROM flagged GROUP BY ticker"""
    news = f"""WITH {PARSED_NEWS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker, id ORDER BY seq) AS rn FROM parsed_news)
SELECT ticker, count(*) AS raw_rows,
  count(*) FILTER (WHERE rn > 1) AS duplicate_rows,
  count(*) FILTER (WHERE rn = 1 AND published_ts IS NULL) AS undated_rows,
  count(*) FILTER (WHERE rn = 1 AND published_ts IS NOT NULL) AS clean_rows,
  count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
  count(*) FILTER (WHERE rn = 1 AND published_ts IS NOT NULL AND coalesce(title, '') = '') AS empty_title_rows,
  count(*) FILTER (WHERE rn = 1 AND published_ts IS NOT NULL
                   AND dayofweek(CAST(timezone('UTC', published_ts) AS DATE)) IN (0, 6)) AS weekend_rows
FROM ranked GROUP BY ticker"""
    gaps = f"""WITH {RAW_BARS_CTE},
first_bars AS (SELECT * FROM raw_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1),
clean_bars AS (SELECT ticker, date FROM first_bars WHERE {VALID_BAR_PREDICATE}),
market AS (SELECT DISTINCT date FROM clean_bars WHERE dayofweek(date) NOT IN (0, 6)),
spans AS (SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
                 count(*) FILTER (WHERE dayofweek(date) IN (0, 6)) AS weekend_bars FROM clean_bars GROUP BY ticker),
expected AS (SELECT s.ticker, m.date, c.date IS NULL AS missing
             FROM spans s JOIN market m ON m.date BETWEEN s.first_date AND s.last_date
             LEFT JOIN clean_bars c ON c.ticker = s.ticker AND c.date = m.date),
runs AS (SELECT ticker, missing,
           row_number() OVER (PARTITION BY ticker ORDER BY date)
           - row_number() OVER (PARTITION BY ticker, missing ORDER BY date) AS grp FROM expected),
longest AS (SELECT ticker, max(n) AS longest_gap FROM
              (SELECT ticker, grp, count(*) AS n FROM runs WHERE missing GROUP BY ticker, grp) GROUP BY ticker),
counts AS (SELECT ticker, count(*) AS expected_days, count(*) FILTER (WHERE missing) AS missing_days
           FROM expected GROUP BY ticker)
SELECT s.ticker, s.n_bars, s.first_date, s.last_date, coalesce(c.expected_days, 0) AS expected_days,
       coalesce(c.missing_days, 0) AS missing_days, coalesce(l.longest_gap, 0) AS longest_gap, s.weekend_bars
FROM spans s LEFT JOIN counts c ON s.ticker = c.ticker LEFT JOIN longest l ON s.ticker = l.ticker"""
    return {"bar_quality_report": bars, "news_quality_report": news, "bar_gap_report": gaps}


QUALITY_SQL = _quality_sql()
BAR_QUALITY_REPORT_SQL = QUALITY_SQL["bar_quality_report"]
NEWS_QUALITY_REPORT_SQL = QUALITY_SQL["news_quality_report"]
BAR_GAP_REPORT_SQL = QUALITY_SQL["bar_gap_report"]
