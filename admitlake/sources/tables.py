"""Reading the project's Parquet tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlake.schemas import STORE_TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """A pattern that only table ``name`` matches: a stream reads one file by a pattern, but not by its path."""
    return table_path(folder, f"{{{name}}}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema.

    The schema is given, not inferred, so the scan starts without a footer
    pass and columns that a file lacks come back as NULL.
    """
    return spark.read.schema(STORE_TABLES[name]).parquet(table_path(folder, name))
