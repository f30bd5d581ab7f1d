"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  They encode the null rules of the method: NaN is missing,
clipping keeps nulls, and rolling values need a full window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publication instants accepted by the news cleaner: date, 'T', time, optional
# fraction, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def param(v) -> Column:
    """A strategy parameter as a column: literals become double literals, columns pass through.

    Lets one plan serve many parameter sets when the parameters travel as columns.
    """
    return v if isinstance(v, Column) else F.lit(float(v))


def nan_to_null(c: str | Column) -> Column:
    """NaN counts as missing: turn it into NULL (NaN compares true with > in Spark)."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Fixed-bound winsorisation that keeps nulls (greatest/least would turn NULL into a bound)."""
    c = col_of(c)
    return F.when(c < F.lit(float(lo)), F.lit(float(lo))).when(c > F.lit(float(hi)), F.lit(float(hi))).otherwise(c)


def utc_date_of_instant(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_of_epoch_millis(ms: str | Column) -> Column:
    """UTC calendar day of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(col_of(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def parse_iso_instant(text: str | Column) -> Column:
    """Strict ISO-8601 instant parser; anything else (junk, empty, null) gives NULL."""
    text = col_of(text)
    ok = text.rlike(ISO_INSTANT_PATTERN)
    return F.when(ok, F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT)))


def normalized_label(label: str | Column) -> Column:
    """Lower-cased classifier label, spaces kept; a missing label is 'neutral'."""
    return F.coalesce(F.lower(col_of(label)), F.lit("neutral"))


def label_score(sentiment_label: str | Column) -> Column:
    """+1 when the label mentions 'positive', else -1 for 'negative', else 0."""
    lab = col_of(sentiment_label)
    return (F.when(lab.contains("positive"), F.lit(1.0))
            .when(lab.contains("negative"), F.lit(-1.0))
            .otherwise(F.lit(0.0)))


def is_weekend(d: str | Column) -> Column:
    dow = F.dayofweek(col_of(d))
    return (dow == 1) | (dow == 7)


def sharpe_expr(mean: Column, sd: Column, bars_per_year: int, floor: float = 1e-12) -> Column:
    """Annualised Sharpe with no risk-free rate: 0 for a flat series, NULL when sd is NULL."""
    return (F.when(sd < F.lit(floor), F.lit(0.0))
            .otherwise(F.lit(float(bars_per_year) ** 0.5) * mean / sd))
