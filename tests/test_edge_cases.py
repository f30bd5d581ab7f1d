"""Hand-made tables aimed at the rules that real data rarely exercises."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaloom.config import StrategyParams
from alphaloom.functions.columns import clip, label_score, normalized_label
from alphaloom.functions.windows import forward_fill, rolling, rolling_zscore, series_window, with_rolling_zscores
from alphaloom.operators import cleaning, ledger, news, performance, signals, sizing, splits, validation
from alphaloom.sources.schemas import BAR_HISTORY, NEWS_RAW

D = dt.date


def _bars(spark, rows, ticker="AAA"):
    return spark.createDataFrame(
        [(seq, ticker, d, 1.0, 1.0, 1.0, c, v) for seq, d, c, v in rows], BAR_HISTORY)


def test_dirty_bars_dedup_before_validation(spark):
    nan = float("nan")
    rows = [(1, D(2025, 1, 2), 100.0, 10.0), (2, D(2025, 1, 2), 101.0, 10.0),
            (3, D(2025, 1, 3), None, 10.0), (4, D(2025, 1, 3), 102.0, 10.0),
            (5, D(2025, 1, 6), 0.0, 10.0), (6, D(2025, 1, 7), 103.0, -1.0),
            (7, D(2025, 1, 8), 104.0, 0.0), (8, D(2025, 1, 9), nan, 10.0)]
    # A second ticker interleaved must not change the first one's result.
    raw = _bars(spark, rows).unionByName(_bars(spark, [(s + 100, d, c, v) for s, d, c, v in rows], "BBB"))
    clean = {(r.ticker, r.date): r.close for r in cleaning.clean_market_bars(raw).collect()}
    assert clean == {("AAA", D(2025, 1, 2)): 100.0, ("AAA", D(2025, 1, 8)): 104.0,
                     ("BBB", D(2025, 1, 2)): 100.0, ("BBB", D(2025, 1, 8)): 104.0}
    reasons = {r.seq: r.reason for r in cleaning.quarantine_bad_bars(raw).where("ticker = 'AAA'").collect()}
    assert reasons == {2: "duplicate", 3: "missing_value", 4: "duplicate", 5: "nonpositive_close",
                       6: "negative_volume", 8: "missing_value"}
    first = {r.seq for r in cleaning.dedup_bars(raw).where("ticker = 'AAA'").collect()}
    assert first == {1, 3, 5, 6, 7, 8}


def _news(spark, rows):
    return spark.createDataFrame(
        [(seq, "AAA", i, p, t, None, None, None, "pub", [], []) for seq, i, p, t in rows], NEWS_RAW)


def test_dirty_news_dates_and_first_copies(spark):
    raw = _news(spark, [(1, "a", "2025-01-03T23:30:00-05:00", "x"), (2, "a", "2025-01-06T10:00:00Z", "y"),
                        (3, "b", "junk", "z"), (4, "b", "2025-01-06T11:00:00Z", None),
                        (5, None, "2025-01-07T09:00:00Z", None), (6, None, "2025-01-08T09:00:00Z", "w")])
    clean = {r.seq: r for r in news.clean_news(raw).collect()}
    assert set(clean) == {1, 5}
    assert clean[1].date == D(2025, 1, 4)
    assert clean[5].title == "" and clean[5].article_url == ""
    normalized = {r.seq: r for r in news.normalize_news_dates(raw).collect()}
    assert len(normalized) == 6 and normalized[3].date is None and normalized[4].title == ""


def test_news_text_keeps_separator(spark):
    df = spark.createDataFrame([(1, "", "x"), (2, "t", None)], "seq long, title string, description string")
    texts = {r.seq: r.text for r in news.news_text(df).collect()}
    assert texts == {1: ". x", 2: "t. "}


def test_label_scores(spark):
    df = spark.createDataFrame([("POSITIVE",), ("very_negative",), ("LABEL_1",), (None,), (" positive",)], "l string")
    out = [(r.s, r.v) for r in df.select(normalized_label("l").alias("s"),
                                         label_score(normalized_label("l")).alias("v")).collect()]
    assert out == [("positive", 1.0), ("very_negative", -1.0), ("label_1", 0.0), ("neutral", 0.0),
                   (" positive", 1.0)]


def _series(spark, values, col="x"):
    return spark.createDataFrame([("T", D(2025, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 f"ticker string, date date, {col} double")


def test_rolling_needs_full_window_of_non_nulls(spark):
    w = series_window()
    out = [r.m for r in _series(spark, [1.0, None, 3.0, 4.0]).select(rolling(F.avg, "x", 2, w).alias("m"))
           .orderBy(F.col("m").asc_nulls_first()).collect()]
    assert out == [None, None, None, 3.5]


def test_zscore_window_and_flat_window(spark):
    w = series_window()
    z = [r.z for r in _series(spark, [1.0, 2.0, 3.0]).select("date", rolling_zscore("x", 3, w).alias("z"))
         .orderBy("date").collect()]
    assert z[0] is None and z[1] is None and math.isclose(z[2], 1.0, rel_tol=1e-9)
    flat = [r.z for r in _series(spark, [0.1] * 5).select("date", rolling_zscore("x", 3, w).alias("z"))
            .orderBy("date").collect()]
    assert flat[2:] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("n", [2, 3, 7])
def test_zscores_by_blocks_equal_those_of_whole_frames(spark, n):
    # Two tickers of uneven length with gaps, equal stretches and values of different size.
    rows = spark.range(60).selectExpr(
        "IF(id < 23, 'A', 'B') AS ticker", "date_add(DATE '2025-01-01', CAST(id AS INT)) AS date",
        "IF(id % 17 = 5, NULL, IF(id BETWEEN 30 AND 41, 0.1D, sin(id * id) * pow(10D, id % 4))) AS x", "CAST(id AS DOUBLE) AS y")
    w = series_window()
    got = with_rolling_zscores(rows, {"zx": "x", "zy": "y"}, n).withColumns(
        {"ex": rolling_zscore("x", n, w), "ey": rolling_zscore("y", n, w)}).collect()
    assert len(got) == 60 and any(r.zx == 0.0 for r in got)
    for r in got:
        for z, expected in ((r.zx, r.ex), (r.zy, r.ey)):
            assert z == expected or math.isclose(z, expected, rel_tol=1e-9), r


def test_clip_keeps_null(spark):
    out = [r.c for r in _series(spark, [None, 5.0, -4.0, 1.0]).select("date", clip("x", -3, 3).alias("c"))
           .orderBy("date").collect()]
    assert out == [None, 3.0, -3.0, 1.0]


def test_carried_volatility_and_regime(spark):
    df = _series(spark, [None, 0.03, None, 0.02], "vol_21d")
    out = [(r.v, r.regime) for r in signals.with_volatility_regime(df).orderBy("date").collect()]
    assert out == [(0.0, "risk_on"), (0.03, "risk_off"), (0.03, "risk_off"), (0.02, "risk_on")]


def test_gated_blend(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 0.01), (1.0, 2.0, 3.0, 0.05), (None, 2.0, 3.0, 0.01)],
                               "trend_z double, reversion_z double, sentiment_z double, v double")
    out = [r.alpha_combined for r in signals.gate_signals(df).collect()]
    assert math.isclose(out[0], 1.6) and math.isclose(out[1], 2.0) and out[2] is None


def test_sizing_rules(spark):
    df = spark.createDataFrame(
        [(None, None, 0.0), (4_999_999.0, None, 0.01), (5_000_000.0, None, 0.0), (5_000_000.0, None, 0.001),
         (5_000_000.0, None, 0.015), (5_000_000.0, None, 0.06)],
        "adv_dollars_20d double, alpha_combined double, v double")
    out = sizing.with_position_sizing(df).collect()
    assert [r.liquidity_ok for r in out] == [0, 0, 1, 1, 1, 1]
    assert out[2].target_weight_raw == 0.0 and math.isclose(out[3].target_weight_raw, 0.5)
    assert [r.exec_cost_bps for r in out][2:] == [15.0, pytest.approx(15 + 10 * 0.001 / 0.03), 20.0, 25.0]


def test_turnover_cap_walks_toward_target(spark):
    df = spark.createDataFrame([("T", D(2025, 1, 3), 0.9), ("T", D(2025, 1, 10), 0.9),
                                ("T", D(2025, 1, 17), 0.6), ("T", D(2025, 1, 24), 0.0)],
                               "ticker string, date date, target_weight_raw double")
    out = ledger.turnover_capped_weights(df, 0.25).orderBy("date").collect()
    assert [round(r.position_weight, 12) for r in out] == [0.25, 0.5, 0.6, 0.35]
    assert [r.capped for r in out] == [True, True, False, True]


def test_ledger_example(spark):
    rows = [("T", D(2025, 1, 3), 100.0, 0.10, 0.9, 20.0), ("T", D(2025, 1, 6), 100.0, 0.02, 0.9, 20.0),
            ("T", D(2025, 1, 10), 100.0, -0.04, 0.9, 20.0)]
    targets = spark.createDataFrame(rows, "ticker string, date date, close double, ret_1d double, "
                                          "target_weight_raw double, exec_cost_bps double")
    bt = ledger.backtest_weekly(targets).orderBy("date").collect()
    assert [r.position_weight for r in bt] == [0.25, 0.25, 0.5]
    assert [r.turnover for r in bt] == [0.25, 0.0, 0.25]
    assert [r.trade_cost for r in bt] == [pytest.approx(50), 0.0, pytest.approx(49.72262625)]
    assert [r.nav for r in bt] == [pytest.approx(99950), pytest.approx(100449.75), pytest.approx(99395.52987375)]
    m = performance.performance_metrics(ledger.backtest_weekly(targets)).collect()[0]
    assert m.total_return == pytest.approx(-0.005547475)
    assert m.max_drawdown == pytest.approx(-0.010495)
    assert m.win_rate == pytest.approx(1 / 3)


def test_sharpe_flat_and_single_row(spark):
    rows = [("A", D(2025, 1, d), 0.0, 100000.0, 0.0, 0.0) for d in (1, 2, 3)] + [("B", D(2025, 1, 1), 0.0,
                                                                                   100000.0, 0.0, 0.0)]
    bt = spark.createDataFrame(rows, "ticker string, date date, strategy_ret_1d double, nav double, "
                                     "turnover double, trade_cost double")
    m = {r.ticker: r for r in performance.performance_metrics(bt).collect()}
    assert m["A"].sharpe == 0.0 and m["B"].sharpe is None and m["B"].annual_vol is None


def test_month_end_splits_keep_a_clamped_day(spark):
    days = [D(2021, 1, 31), D(2023, 7, 31)]
    df = spark.createDataFrame([("T", d) for d in days], "ticker string, date date")
    out = [(r.train_end, r.test_start, r.test_end) for r in splits.walk_forward_splits(df).orderBy("split_id")
           .collect()]
    assert out == [(D(2023, 1, 31), D(2023, 2, 1), D(2023, 5, 1)), (D(2023, 2, 28), D(2023, 3, 1), D(2023, 6, 1)),
                   (D(2023, 3, 28), D(2023, 3, 29), D(2023, 6, 29)),
                   (D(2023, 4, 28), D(2023, 4, 29), D(2023, 7, 29))]


def test_audit_reports_each_violation_and_fails_on_missing_column(spark):
    rows = [("T", D(2025, 1, 2), 1.0, 0.0, 0.5, 15.0), ("T", None, 1.0, 0.0, 0.5, 15.0),
            ("T", D(2025, 1, 3), 0.0, 0.0, 0.5, 15.0), ("T", D(2025, 1, 3), 1.0, 0.0, 0.5, -1.0),
            ("T", D(2025, 1, 6), 1.0, None, None, None), ("U", D(2025, 1, 2), 1.0, 0.0, 0.5, 15.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, ret_1d double, "
                                     "target_weight_raw double, exec_cost_bps double")
    audit = {r.ticker: r for r in validation.audit_targets(df).collect()}
    t = audit["T"]
    assert (t.null_date, t.nonpositive_close, t.negative_cost, t.null_return, t.null_target, t.null_cost,
            t.duplicate_date, t.passed) == (1, 1, 1, 1, 1, 1, 1, False)
    assert audit["U"].passed
    with pytest.raises(validation.AuditError):
        validation.assert_audit_passed(validation.audit_targets(df))
    with pytest.raises(validation.AuditError):
        validation.audit_targets(df.drop("exec_cost_bps"))


def test_rebalance_weekday_may_be_a_column(spark):
    df = spark.createDataFrame([(D(2025, 1, 3), "FRI"), (D(2025, 1, 3), "MON"), (D(2025, 1, 6), "mon")],
                               "date date, rebalance_weekday string")
    p = StrategyParams(rebalance_weekday=F.col("rebalance_weekday"))
    assert [r.r for r in df.select(ledger.is_rebalance(p).alias("r")).collect()] == [True, False, True]


def test_forward_fill_default(spark):
    out = [r.f for r in _series(spark, [None, 2.0, None]).select("date", forward_fill("x", series_window(), 0.0)
                                                               .alias("f")).orderBy("date").collect()]
    assert out == [0.0, 2.0, 2.0]



def test_signal_correlation_with_flat_or_short_series(spark):
    rows = [("A", 1.0, 0.5, 1.0, 1.0, 2.0), ("A", 1.0, 0.6, 2.0, 3.0, 3.0), ("A", 1.0, 0.9, 3.0, 2.0, 7.0),
            ("B", None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "ticker string, alpha_trend double, alpha_reversion double, "
                                     "alpha_sentiment double, alpha_combined double, fwd_ret_5d double")
    out = {r.ticker: r for r in performance.alpha_forward_correlation(df).collect()}
    a = out["A"]
    assert a.ic_trend is None
    assert a.ic_sentiment == pytest.approx(float(np.corrcoef([1.0, 2.0, 3.0], [2.0, 3.0, 7.0])[0, 1]), rel=1e-9)
    assert a.n_combined == 3
    assert out["B"].ic_reversion is None and out["B"].n_combined == 1
