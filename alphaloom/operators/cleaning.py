"""Cleaning of raw daily bars.

Raw bars arrive with a ``seq`` (arrival order).  The first-arrived row of each
(ticker, date) wins, and only then are invalid rows removed, so a key whose
first copy is bad disappears.  "First per key" is an aggregation
(``min(struct(seq, ...))``), not a window: Spark combines it map-side before the
shuffle, so a key holding a large share of the rows never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..sources.schemas import BAR_VALUE_COLUMNS

KEY = ["ticker", "date"]

# Rejection reasons, in the order they are tested.
REASON_DUPLICATE = "duplicate"
REASON_MISSING = "missing_value"
REASON_NONPOSITIVE_CLOSE = "nonpositive_close"
REASON_NEGATIVE_VOLUME = "negative_volume"


def with_nan_as_null(df: DataFrame, cols=BAR_VALUE_COLUMNS) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols})


def invalid_reason(prefix: str = "") -> Column:
    """First validity rule a bar breaks, or NULL for a valid bar (NaN already NULL)."""
    cols = {c: F.col(f"{prefix}{c}") for c in BAR_VALUE_COLUMNS}
    any_null = None
    for c in cols.values():
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return (F.when(any_null, F.lit(REASON_MISSING))
            .when(cols["close"] <= 0, F.lit(REASON_NONPOSITIVE_CLOSE))
            .when(cols["volume"] < 0, F.lit(REASON_NEGATIVE_VOLUME)))


def dedup_bars(raw: DataFrame) -> DataFrame:
    """Keep the smallest-seq row per (ticker, date), values untouched (NaN as NULL)."""
    bars = with_nan_as_null(raw)
    first = F.min(F.struct("seq", *BAR_VALUE_COLUMNS)).alias("_first")
    return (bars.groupBy(*KEY).agg(first)
            .select("_first.seq", "ticker", "date", *[f"_first.{c}" for c in BAR_VALUE_COLUMNS]))


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep rows whose five values are present with close > 0 and volume >= 0."""
    return with_nan_as_null(bars).where(invalid_reason().isNull())


def clean_market_bars(raw: DataFrame) -> DataFrame:
    """Dedup, then validate: the clean bar table (ticker, date, open, high, low, close, volume)."""
    return filter_valid_bars(dedup_bars(raw)).select(*KEY, *BAR_VALUE_COLUMNS)


def annotate_bar_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reason``: NULL when it is the clean row of its key.

    The first seq per key comes from a partial aggregation; joining it back is a
    shuffle join on (ticker, date) whose hot keys adaptive execution splits.
    """
    bars = with_nan_as_null(raw)
    first = bars.groupBy(*KEY).agg(F.min("seq").alias("_first_seq"))
    joined = bars.join(first, KEY)
    reason = F.when(F.col("seq") != F.col("_first_seq"), F.lit(REASON_DUPLICATE)).otherwise(invalid_reason())
    return joined.withColumn("reason", reason).drop("_first_seq")


def quarantine_bad_bars(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaner rejects, with the first reason: (seq, ticker, date, reason)."""
    return annotate_bar_rows(raw).where(F.col("reason").isNotNull()).select("seq", *KEY, "reason")


def scope_filter(bars: DataFrame, tickers: DataFrame | list[str] | None, start=None, end=None) -> DataFrame:
    """Restrict bars to a ticker set and an inclusive date range, before any window.

    ``tickers`` is either a list (pushed down to the scan as an IN filter) or a
    one-column DataFrame of tickers (a left-semi join, for sets that may be large).
    """
    out = bars
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    if tickers is None:
        return out
    if isinstance(tickers, DataFrame):
        return out.join(tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct(),
                        "ticker", "left_semi")
    return out.where(F.col("ticker").isin(list(tickers)))


# Reference SQL (DuckDB), used by tests to check the operators above.  NaN is
# turned into NULL first, as the operators do.
RAW_BARS_CTE = """
raw_bars AS (
  SELECT seq, ticker, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM bar_history)"""

FIRST_BARS_CTE = RAW_BARS_CTE + """,
first_bars AS (
  SELECT * FROM raw_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1)"""

VALID_BAR_PREDICATE = """open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND close > 0 AND volume >= 0"""

CLEAN_BARS_CTE = FIRST_BARS_CTE + f""",
clean_bars AS (
  SELECT ticker, date, open, high, low, close, volume FROM first_bars WHERE {VALID_BAR_PREDICATE})"""

DEDUP_BARS_SQL = f"WITH {FIRST_BARS_CTE} SELECT seq, ticker, date, open, high, low, close, volume FROM first_bars"

FILTER_VALID_BARS_SQL = (f"WITH {RAW_BARS_CTE} SELECT seq, ticker, date, open, high, low, close, volume "
                         f"FROM raw_bars WHERE {VALID_BAR_PREDICATE}")

CLEAN_MARKET_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean_bars"

QUARANTINE_BAD_BARS_SQL = f"""WITH {RAW_BARS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq) AS rn FROM raw_bars)
SELECT seq, ticker, date,
  CASE WHEN rn > 1 THEN 'duplicate'
       WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
       WHEN close <= 0 THEN 'nonpositive_close'
       ELSE 'negative_volume' END AS reason
FROM ranked
WHERE rn > 1 OR NOT ({VALID_BAR_PREDICATE})"""

SCOPE_FILTER_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM clean_bars
WHERE ticker IN (SELECT ticker FROM tickers WHERE sector = 'Technology')
  AND date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'"""
