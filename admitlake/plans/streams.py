"""Streaming jobs over the tables folder: each takes (spark, tables folder).

Each stream lands in a table, a Parquet file or a folder of them. Stores,
outputs and stream checkpoints go to a fresh shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlake.operators import standardize as S
from admitlake.plans.naming import chosen_replies, vocabulary
from admitlake.session import new_work_dir
from admitlake.sources.store import create_table
from admitlake.sources.tables import read_table, table_pattern
from admitlake.streaming.jobs import refresh_stream, stream_standardize_uploads


def refresh_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every landed listing page into a copy of the store."""
    work = new_work_dir(spark, "refresh_stream")
    store = f"{work}/store"
    create_table(spark, store, "reset", read_table(spark, folder, "applicants"))
    return refresh_stream(
        spark, table_pattern(folder, "listing_pages"), store, f"{work}/added", f"{work}/quarantine", f"{work}/checkpoint", file_glob="*"
    )


def stream_standardize_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every landed upload through standardisation."""
    work = new_work_dir(spark, "stream_uploads")
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{work}/mapping")
    replies = chosen_replies(spark, folder, work)
    return stream_standardize_uploads(
        spark, table_pattern(folder, "std_payloads"), replies, mapping, f"{work}/out", f"{work}/checkpoint", file_glob="*"
    )
