"""Reading raw tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emporion.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``data_dir`` (one Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema means Spark reads only the footer it needs and
    never infers types; projections and filters applied later are pushed
    into the Parquet scan by Catalyst.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class RawTables:
    """Lazy accessor for the raw tables of one folder: ``raw.shop_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.data_dir, name) for name in RAW_TABLES}


class GivenTables:
    """Raw tables given as DataFrames (same interface as :class:`RawTables`)."""

    def __init__(self, tables: dict[str, DataFrame]):
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        return self._tables[name]

    def all(self) -> dict[str, DataFrame]:
        return dict(self._tables)
