"""Landed listing pages: the Parquet table of fetches, or HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.schemas import LISTING_PAGES


def scan_pages(pages: DataFrame) -> DataFrame:
    """One row per fetch, a missing HTTP status meaning 200; bodies untouched."""
    return pages.select(
        "page_key",
        "crawl_id",
        "page",
        "fetched_at",
        F.coalesce(F.col("http_status"), F.lit(200)).cast("int").alias("http_status"),
        "html",
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of fetches with the fixed page schema."""
    return scan_pages(spark.read.schema(LISTING_PAGES).parquet(path))


def read_html_files(spark: SparkSession, path: str, crawl_id: int) -> DataFrame:
    """Read saved HTML pages named by page number (``7.html``) as fetches of one crawl.

    Each file is one row (``wholetext``); the page number comes from the file
    name, the fetch time from the file's modification time and the key from a
    hash of the file path.
    """
    files = spark.read.option("wholetext", True).text(path).select("value", "_metadata")
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_key"),
        F.lit(crawl_id).cast("long").alias("crawl_id"),
        F.regexp_extract(F.col("_metadata.file_name"), r"(\d+)", 1).try_cast("int").alias("page"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("html"),
    )
