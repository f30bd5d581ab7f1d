"""Readers of the landed raw tables (Parquet, one dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its explicit schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class RawInputs:
    """Lazy handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
