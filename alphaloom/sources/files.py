"""File sinks and sources for analysts and publication: CSV, JSON and per-ticker exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.windows import dealt_by_series
from ..sources.schemas import METRIC_COLUMNS

# CSV options that round-trip any text: quotes escaped by doubling, leading and
# trailing spaces kept, multi-line records.  An empty string is written as a
# quoted "" and NULL as an empty field; the reader maps quoted-empty to a
# sentinel (a NUL character, which text never holds) and back to "".
EMPTY_SENTINEL = "\u0000"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_SENTINEL,
    "nullValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV files, overwriting ``path``."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files written by ``write_csv`` with an explicit schema."""
    reader = spark.read.schema(schema)
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_SENTINEL, F.lit("")).otherwise(F.col(c)) for c in text})


def write_metrics_json(metrics: DataFrame, path: str, digits: int = 10) -> None:
    """One JSON object per ticker, holding exactly the ten figures rounded to ``digits``.

    Files land in ``path/ticker=<T>/``; each ticker's rows go through one task, so
    each ticker gets one file.  The rows are few but the files are many, so they are
    dealt to many tasks whatever the size of the rows.
    """
    rounded = metrics.select("ticker", *[F.round(F.col(c), digits).alias(c) for c in METRIC_COLUMNS])
    (dealt_by_series(rounded).write.mode("overwrite").option("ignoreNullFields", "false")
     .partitionBy("ticker").json(path))


def read_metrics_json(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]
                          + [T.StructField("ticker", T.StringType())])
    return spark.read.schema(schema).json(path).select("ticker", *METRIC_COLUMNS)


def export_per_ticker(df: DataFrame, path: str, order: str = "date") -> None:
    """One header CSV file per ticker (``path/ticker=<T>/``), rows in ascending ``order``."""
    laid_out = dealt_by_series(df).sortWithinPartitions("ticker", order)
    writer = laid_out.write.mode("overwrite").partitionBy("ticker")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
