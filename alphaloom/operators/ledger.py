"""Weekly-rebalanced cash account per ticker.

The account's weights never depend on its capital, so the row-by-row
simulation splits into:

* one short sequential fold over the rebalance rows only (the turnover cap is
  a true recurrence), done JVM-side with ``aggregate`` over each ticker's
  rebalance list (about 52 entries a year), and
* ordinary running windows for holdings, NAV, costs and returns.

The fold runs on the panel's existing ticker partitioning and its result is
merged back with a union (not a join), so the ledger adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, WEEKDAY_CODES, StrategyParams
from ..functions.columns import param
from ..functions.windows import running, series_window


def rebalance_dow(params: StrategyParams = DEFAULT_PARAMS) -> Column:
    """dayofweek() code of the rebalance weekday (the weekday may be a column of names)."""
    day = params.rebalance_weekday
    if not isinstance(day, Column):
        return F.lit(params.rebalance_dow)
    name = F.upper(F.substring(F.trim(day), 1, 3))
    code = None
    for label, value in WEEKDAY_CODES.items():
        code = F.when(name == label, F.lit(value)) if code is None else code.when(name == label, F.lit(value))
    return code


def is_rebalance(params: StrategyParams = DEFAULT_PARAMS, date_col: str = "date") -> Column:
    """A row rebalances when its date falls on the schedule weekday; no make-up day."""
    return F.dayofweek(F.col(date_col)) == rebalance_dow(params)


def on_schedule(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """The rows that rebalance under a schedule given as a table of dates, such as month ends.

    A schedule may hold dates per account: rows match it on all its columns.  A date
    without a bar has no make-up day.
    """
    return rows.join(schedule.distinct(), schedule.columns, "left_semi")


def standard_schedules(rows: DataFrame) -> DataFrame:
    """``schedule, date`` over the span of ``rows``: every Friday, and the last weekday of each month and quarter."""
    span = rows.agg(F.trunc(F.min("date"), "month").alias("first"), F.last_day(F.max("date")).alias("last"))
    days = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("date"))
    end = F.last_day("date")
    past_friday = F.greatest(F.lit(0), F.weekday(end) - 4)  # weekday() counts from Monday = 0
    month_end = F.col("date") == F.date_sub(end, past_friday)
    names = F.array(F.when(F.weekday("date") == 4, F.lit("weekly")), F.when(month_end, F.lit("month_end")),
                    F.when(month_end & (F.month("date") % 3 == 0), F.lit("quarter_end")))
    return days.select(F.explode(names).alias("schedule"), "date").where("schedule IS NOT NULL")


def _capped_step(prev_w: Column, target: Column, cap: Column) -> Column:
    move = target - prev_w
    return prev_w + F.least(cap, F.greatest(-cap, move))


def turnover_capped_weights(rebalances: DataFrame, cap, key: str | list[str] = "ticker", start=0.0) -> DataFrame:
    """Walk each key's weight toward its targets, moving at most ``cap`` per rebalance.

    Input rows: (key, date, target_weight_raw), rebalance rows only.  Output adds
    position_weight and ``capped`` (|target - previous weight| > cap), one row per input.
    ``cap`` and ``start``, the weight before the first rebalance, are numbers or columns that are constant within a key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    elem = F.struct(F.col("date").alias("date"), F.col("target_weight_raw").alias("t"))
    lists = rebalances.groupBy(*keys).agg(F.array_sort(F.collect_list(elem)).alias("_xs"),
                                          F.first(param(cap)).alias("_cap"), F.first(param(start)).alias("_start"))
    out_type = "array<struct<date:date,t:double,w:double,capped:boolean>>"
    zero = F.struct(F.col("_start").alias("w"), F.lit(None).cast(out_type).alias("out"))
    cap_col = F.col("_cap")

    def step(acc, x):
        new_w = _capped_step(acc["w"], x["t"], cap_col)
        rec = F.struct(x["date"].alias("date"), x["t"].alias("t"), new_w.alias("w"),
                       (F.abs(x["t"] - acc["w"]) > cap_col).alias("capped"))
        return F.struct(new_w.alias("w"),
                        F.concat(F.coalesce(acc["out"], F.array().cast(out_type)), F.array(rec)).alias("out"))

    folded = lists.select(*keys, F.aggregate("_xs", zero, step)["out"].alias("_out"))
    return folded.select(*keys, F.inline("_out")).select(
        *keys, "date", F.col("t").alias("target_weight_raw"), F.col("w").alias("position_weight"), "capped")


def _opening(rows: DataFrame, column: str, default: Column) -> Column:
    """What an account brings along from before its first row, if the rows say so."""
    return F.coalesce(F.col(column), default) if column in rows.columns else default


def with_position_weights(targets: DataFrame, params: StrategyParams = DEFAULT_PARAMS,
                          key: str | list[str] = "ticker", schedule: DataFrame | None = None) -> DataFrame:
    """Add position_weight: the turnover-capped weight set at the latest rebalance, 0 before the first.

    Rows rebalance on the schedule weekday, or on the dates of ``schedule`` if one is given.
    With a column ``open_weight``, an account starts from that weight instead of 0.
    """
    opening = _opening(targets, "open_weight", F.lit(0.0))
    keys = [key] if isinstance(key, str) else list(key)
    due = targets.where(is_rebalance(params)) if schedule is None else on_schedule(targets, schedule)
    reb = due.select(*keys, "date", "target_weight_raw", param(params.max_turnover).alias("_cap"), opening.alias("_start"))
    weights = turnover_capped_weights(reb, F.col("_cap"), keys, F.col("_start")).select(
        *keys, "date", F.col("position_weight").alias("_w_set"), F.lit(0).alias("_kind"))
    rows = targets.withColumn("_kind", F.lit(1))
    # Rebalance weights sort just before their own day's row, then are carried forward.
    merged = rows.unionByName(weights, allowMissingColumns=True)
    w_all = series_window(keys, ["date", "_kind"])
    return (merged.withColumn("position_weight",
                              F.coalesce(F.last("_w_set", ignorenulls=True).over(running(w_all)), opening))
            .where(F.col("_kind") == 1).drop("_w_set", "_kind"))


def backtest_weekly(targets: DataFrame, params: StrategyParams = DEFAULT_PARAMS,
                    key: str | list[str] = "ticker", schedule: DataFrame | None = None) -> DataFrame:
    """Daily position_weight, turnover, trade_cost, nav and strategy_ret_1d per account.

    Needs date, ret_1d, target_weight_raw and exec_cost_bps; other columns pass through.
    An account is one ``key`` value (a ticker, or e.g. a (config, ticker) pair).  It
    rebalances weekly, or on the dates of ``schedule`` if one is given.  Columns
    ``open_weight`` and ``open_nav`` continue an account from the day before its first row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    held = with_position_weights(targets, params, keys, schedule)

    w = series_window(keys)
    open_nav = _opening(targets, "open_nav", F.lit(None).cast("double"))
    cap0 = F.coalesce(open_nav, param(params.initial_capital))
    step = held.withColumns({
        "_pw": F.coalesce(F.lag("position_weight", 1).over(w), _opening(targets, "open_weight", F.lit(0.0))),
        "_first": (F.row_number().over(w) == 1) & open_nav.isNull(),
    }).withColumns({
        "turnover": F.abs(F.col("position_weight") - F.col("_pw")),
        "_g": F.when(F.col("_first"), F.lit(1.0)).otherwise(F.lit(1.0) + F.col("_pw") * F.col("ret_1d")),
    }).withColumn("_c", F.col("exec_cost_bps") / F.lit(10000.0) * F.col("turnover"))
    navs = step.withColumn("nav", cap0 * F.product(F.col("_g") * (F.lit(1.0) - F.col("_c"))).over(running(w)))
    out = navs.withColumns({
        "trade_cost": F.coalesce(F.lag("nav", 1).over(w), cap0) * F.col("_g") * F.col("_c"),
        "strategy_ret_1d": F.coalesce(
            F.try_divide(F.col("nav"), F.coalesce(F.lag("nav").over(w), open_nav)) - F.lit(1.0), F.lit(0.0)),
    })
    return out.drop("_pw", "_first", "_g", "_c", "open_weight", "open_nav")


def backtest_shared_account(targets: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """One account that trades all tickers: its exposure, turnover, cost, nav and return per date.

    A ticker aims at its target divided by the number of tickers with a row that day,
    and gives up its weight, free of cost, after its last row.  Weights don't depend on
    the account's capital, so each ticker's path is built on its own, summed by date
    with partial aggregation, and only the daily sums (one row per trading day) run
    through one ordered product.
    """
    counts = targets.groupBy("date").agg(F.count(F.lit(1)).alias("n_tickers"))
    shares = targets.select("ticker", "date", "ret_1d", "target_weight_raw", "exec_cost_bps").join(counts, "date").withColumn(
        "target_weight_raw", F.col("target_weight_raw") / F.col("n_tickers")).drop("n_tickers")
    w = series_window()
    moves = with_position_weights(shares, params).withColumns({
        "_pw": F.lag("position_weight", 1, 0.0).over(w),
        "_last": F.lead("date").over(w).isNull(),
    }).withColumn("_move", F.col("position_weight") - F.col("_pw"))
    days = moves.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.sum(F.col("_pw") * F.col("ret_1d")).alias("_gain"),
        F.sum(F.abs("_move")).alias("turnover"),
        F.sum(F.abs("_move") * F.col("exec_cost_bps") / F.lit(10000.0)).alias("_c"),
        F.sum("_move").alias("_move"),
        F.sum(F.when(F.col("_last"), F.col("position_weight")).otherwise(0.0)).alias("_given_up"))
    by_date = Window.orderBy("date")
    growth = F.lit(1.0) + F.col("_gain")
    cap0 = param(params.initial_capital)
    navs = days.withColumns({
        # Weights given up on a ticker's last date count until the day after.
        "exposure": F.sum(F.col("_move") - F.col("_given_up")).over(running(by_date)) + F.col("_given_up"),
        "nav": cap0 * F.product(growth * (F.lit(1.0) - F.col("_c"))).over(running(by_date)),
    })
    before = F.lag("nav").over(by_date)
    return navs.select("date", "n_tickers", "exposure", "turnover",
                       (F.coalesce(before, cap0) * growth * F.col("_c")).alias("trade_cost"), "nav",
                       F.coalesce(F.try_divide(F.col("nav"), before) - F.lit(1.0), F.lit(0.0)).alias("strategy_ret_1d"))


def compare_schedules(targets: DataFrame, schedules: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """The backtest of every ticker under each schedule of a ``schedule, date`` table, as accounts (schedule, ticker)."""
    # A handful of names, read to repeat the rows once for each.
    names = sorted(r.schedule for r in schedules.select("schedule").distinct().collect())
    rows = targets.withColumn("schedule", F.explode(F.array(*map(F.lit, names)).cast("array<string>")))
    return backtest_weekly(rows, params, ["schedule", "ticker"], schedules.select("schedule", "date"))


# Reference SQL (DuckDB): the account simulated row by row with a recursive CTE,
# an independent statement of the same recurrence (DuckDB's dayofweek: Friday = 5).
def _backtest_cte() -> str:
    from .signals import SIGNALS_CTE
    new_w = ("(CASE WHEN t.is_reb THEN b.w + least(0.25::DOUBLE, greatest(-0.25::DOUBLE, t.target_weight_raw - b.w)) "
             "ELSE b.w END)")
    g = "(1.0::DOUBLE + b.w * t.ret_1d)"
    c = f"(t.exec_cost_bps / 10000.0::DOUBLE * abs({new_w} - b.w))"
    w0 = ("(CASE WHEN is_reb THEN least(0.25::DOUBLE, greatest(-0.25::DOUBLE, target_weight_raw)) "
          "ELSE 0.0::DOUBLE END)")
    c0 = f"(exec_cost_bps / 10000.0::DOUBLE * abs({w0}))"
    return f"""{SIGNALS_CTE},
ledger_rows AS (
  SELECT ticker, date, ret_1d, target_weight_raw, exec_cost_bps, dayofweek(date) = 5 AS is_reb,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM sized),
ledger(ticker, rn, date, w, turnover, nav, trade_cost, strategy_ret_1d) AS (
  SELECT ticker, rn, date, {w0}, abs({w0}), 100000.0::DOUBLE * (1.0::DOUBLE - {c0}), 100000.0::DOUBLE * {c0},
         0.0::DOUBLE
  FROM ledger_rows WHERE rn = 1
  UNION ALL
  SELECT t.ticker, t.rn, t.date, {new_w}, abs({new_w} - b.w), b.nav * {g} * (1.0::DOUBLE - {c}),
         b.nav * {g} * {c}, (b.nav * {g} * (1.0::DOUBLE - {c})) / b.nav - 1.0::DOUBLE
  FROM ledger b JOIN ledger_rows t ON t.ticker = b.ticker AND t.rn = b.rn + 1)"""


BACKTEST_CTE = _backtest_cte()
BACKTEST_WEEKLY_SQL = ("WITH RECURSIVE " + BACKTEST_CTE +
                       " SELECT ticker, date, w AS position_weight, turnover, trade_cost, nav, strategy_ret_1d"
                       " FROM ledger")


def _capped_weights_sql(cap: float = 0.05) -> str:
    from .signals import SIGNALS_CTE
    step = f"least({cap}::DOUBLE, greatest(-{cap}::DOUBLE, t.target_weight_raw - b.w))"
    return f"""WITH RECURSIVE {SIGNALS_CTE},
reb AS (SELECT ticker, date, target_weight_raw,
               row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
        FROM sized WHERE dayofweek(date) = 5),
walk(ticker, rn, date, target_weight_raw, w, capped) AS (
  SELECT ticker, rn, date, target_weight_raw, least({cap}::DOUBLE, greatest(-{cap}::DOUBLE, target_weight_raw)),
         abs(target_weight_raw) > {cap} FROM reb WHERE rn = 1
  UNION ALL
  SELECT t.ticker, t.rn, t.date, t.target_weight_raw, b.w + {step}, abs(t.target_weight_raw - b.w) > {cap}
  FROM walk b JOIN reb t ON t.ticker = b.ticker AND t.rn = b.rn + 1)
SELECT ticker, date, target_weight_raw, w AS position_weight, capped FROM walk"""


TURNOVER_CAPPED_WEIGHTS_SQL = _capped_weights_sql(0.05)
