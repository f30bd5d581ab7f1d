"""Audits of the targets table before a backtest and of the order in which raw bars arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import series_window
from ..sources.warehouse import Warehouse

REQUIRED_TARGET_COLUMNS = ("date", "close", "ret_1d", "target_weight_raw", "exec_cost_bps")
VIOLATION_COLUMNS = ("null_date", "nonpositive_close", "negative_cost", "null_return", "null_target",
                     "null_cost", "duplicate_date")


# Failing tickers that an error names; it counts them all.
MAX_NAMED = 5


class AuditError(ValueError):
    """The targets table is not fit for a backtest."""


def require_columns(df: DataFrame, required=REQUIRED_TARGET_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise AuditError(f"targets table lacks required columns: {missing}")


def audit_targets(targets: DataFrame) -> DataFrame:
    """Violation counts per ticker and ``passed``; raises at once when a required column is missing.

    Targets with an arrival order ``seq`` also get a count of dates that fall along it.
    """
    require_columns(targets)
    order = ["date", "seq"] if "seq" in targets.columns else ["date"]
    w = series_window("ticker", order)
    # Rows beyond the first of a repeated date: the previous row (in date order) has the same date.
    dup = F.lag("date").over(w) == F.col("date")
    # Dates may only fall where the rows have an order of their own.
    falls = F.lag("date").over(series_window("ticker", ["seq"])) > F.col("date") if "seq" in targets.columns else F.lit(False)
    flagged = targets.withColumns({"_dup": F.coalesce(dup, F.lit(False)), "_falls": F.coalesce(falls, F.lit(False))})
    out = flagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("close").isNull() | (F.col("close") <= 0)).alias("nonpositive_close"),
        F.count_if(F.col("exec_cost_bps") < 0).alias("negative_cost"),
        F.count_if(F.col("ret_1d").isNull()).alias("null_return"),
        F.count_if(F.col("target_weight_raw").isNull()).alias("null_target"),
        F.count_if(F.col("exec_cost_bps").isNull()).alias("null_cost"),
        F.count_if(F.col("_dup")).alias("duplicate_date"),
        *([F.count_if(F.col("_falls")).alias("decreasing_date")] if "seq" in targets.columns else []))
    passed = None
    for c in [c for c in (*VIOLATION_COLUMNS, "decreasing_date") if c in out.columns]:
        term = F.col(c) == 0
        passed = term if passed is None else (passed & term)
    return out.withColumn("passed", passed)


def assert_audit_passed(audit: DataFrame) -> None:
    """Strict mode: fail when any ticker has a violation (one small action)."""
    failing = audit.where(~F.col("passed"))
    named = [r.ticker for r in failing.select("ticker").orderBy("ticker").limit(MAX_NAMED).collect()]
    if named:
        raise AuditError(f"targets audit failed for {failing.count()} tickers, the first of them {named}")


def audit_date_order(bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Per ticker: rows that arrived (by ``seq``) with an earlier date than the row before, or than any before.

    One ticker may hold a large share of all rows, so its arrivals are cut into ranges
    that are audited side by side.  What a range needs to know of those before it is
    their last and their latest date, taken from one summary row per ticker and range.
    """
    ranges = warehouse.save(
        bars.select("ticker", "seq", "date").repartitionByRange("ticker", "seq")
        .withColumn("part", F.spark_partition_id()), "arrival_ranges")
    earlier = series_window("ticker", "part").rowsBetween(Window.unboundedPreceding, -1)
    summary = ranges.groupBy("ticker", "part").agg(F.max("date").alias("latest"), F.max_by("date", "seq").alias("last"))
    carried = summary.select("ticker", "part", F.max("latest").over(earlier).alias("_latest"),
                             F.lag("last").over(series_window("ticker", "part")).alias("_last"))
    within = series_window(["ticker", "part"], "seq")
    compared = ranges.withColumns({
        "_before": F.lag("date").over(within),
        "_first": F.row_number().over(within) == 1,
        "_highest": F.max("date").over(within.rowsBetween(Window.unboundedPreceding, -1)),
    }).join(carried, ["ticker", "part"])
    # greatest() passes over nulls, as there is nothing before a first row.
    late = F.coalesce(F.col("date") < F.greatest("_highest", "_latest"), F.lit(False))
    falls = F.coalesce(F.col("date") < F.when(F.col("_first"), F.col("_last")).otherwise(F.col("_before")), F.lit(False))
    return compared.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(falls).alias("decreasing_dates"), F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col("seq"))).alias("first_late_seq")).withColumn("in_order", F.col("decreasing_dates") == 0)


def assert_dates_in_order(report: DataFrame) -> None:
    """Strict mode: fail when the rows of any ticker arrived out of date order."""
    failing = report.where(~F.col("in_order"))
    named = [r.ticker for r in failing.select("ticker").orderBy("ticker").limit(MAX_NAMED).collect()]
    if named:
        raise AuditError(f"bars of {failing.count()} tickers arrived out of date order, the first of them {named}")


# Reference SQL (DuckDB) for the order of arrival.
AUDIT_DATE_ORDER_SQL = """WITH arrivals AS (
  SELECT ticker, seq, date, lag(date) OVER w AS before,
         max(date) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
  FROM bar_history WINDOW w AS (PARTITION BY ticker ORDER BY seq))
SELECT ticker, count(*) AS n_rows, count(*) FILTER (WHERE date < before) AS decreasing_dates,
       count(*) FILTER (WHERE date < highest) AS late_rows, min(seq) FILTER (WHERE date < highest) AS first_late_seq,
       count(*) FILTER (WHERE date < before) = 0 AS in_order
FROM arrivals GROUP BY ticker"""
