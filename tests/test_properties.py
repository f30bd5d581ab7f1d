"""Laws the strategy must obey whatever the data: order, partitioning, time and bounds."""

import datetime as dt

from pyspark.sql import functions as F

from alphaloom.operators import cleaning, features
from alphaloom.plans.pipeline import StrategyPipeline
from alphaloom.sources.raw import read_table

from .compare import assert_same_rows, spark_rows


def _raw(spark, data_root):
    d = f"{data_root}/sf0.001"
    return [read_table(spark, d, n) for n in ("bar_history", "news_raw", "article_scores")]


def test_results_do_not_depend_on_input_order_or_partitions(spark, data_root):
    raw = _raw(spark, data_root)
    base = spark_rows(StrategyPipeline(*raw).metrics)
    shuffled = [df.orderBy(F.rand(7)).repartition(13) for df in raw]
    assert_same_rows(spark_rows(StrategyPipeline(*shuffled).metrics), base, ["ticker"], rel=1e-12)


def test_truncating_the_future_only_changes_the_forward_label_before_the_cut(spark, data_root):
    bars = cleaning.clean_market_bars(_raw(spark, data_root)[0])
    cut = dt.date(2020, 6, 30)
    full = {(r.ticker, r.date): r for r in features.build_returns_panel(bars).where(F.col("date") <= cut).collect()}
    short = features.build_returns_panel(bars.where(F.col("date") <= cut)).collect()
    last_rows = {}
    for r in sorted(short, key=lambda r: (r.ticker, r.date)):
        last_rows.setdefault(r.ticker, []).append(r.date)
    tail = {(t, d) for t, ds in last_rows.items() for d in ds[-5:]}
    assert len(short) == len(full)
    for r in short:
        f = full[(r.ticker, r.date)]
        for c in features.PANEL_FEATURES:
            if c == "fwd_ret_5d" and (r.ticker, r.date) in tail:
                assert r.fwd_ret_5d is None
            else:
                assert getattr(r, c) == getattr(f, c), (c, r.ticker, r.date)


def test_weights_turnover_and_drawdown_stay_in_bounds(spark, data_root):
    p = StrategyPipeline(*_raw(spark, data_root))
    bt = p.backtest
    stats = bt.agg(F.min("target_weight_raw"), F.max("target_weight_raw"), F.min("position_weight"),
                   F.max("position_weight"), F.max("turnover")).collect()[0]
    assert stats[0] >= 0 and stats[1] <= p.params.max_position
    assert stats[2] >= 0 and stats[3] <= p.params.max_position
    assert stats[4] <= p.params.max_turnover + 1e-12
    assert p.metrics.where(F.col("max_drawdown") > 0).count() == 0


def test_missing_or_empty_news_means_quiet_days(spark, data_root):
    bars, raw_news, scores = _raw(spark, data_root)
    without = spark_rows(StrategyPipeline(bars, None, None).metrics)
    empty = spark_rows(StrategyPipeline(bars, raw_news.limit(0), scores).metrics)
    assert without and len(without) == len(empty)
    assert_same_rows(without, empty, ["ticker"], rel=1e-12)
