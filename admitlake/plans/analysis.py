"""Report jobs over the store: each takes (spark, tables folder).

The tables folder holds one Parquet table per name (``applicants.parquet``
and so on). Jobs that must keep their result write it under a fresh folder in
the session's shared checkpoint root and return the written table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.operators import analytics, quality
from admitlake.session import new_work_dir, path_exists
from admitlake.sources.store import committed_batches, ensure_not_busy, read_batches
from admitlake.sources.tables import read_table


def _applicants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "applicants")


def write_result(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a result table under a fresh shared folder and read it back."""
    path = f"{new_work_dir(spark, job)}/result"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_report(
    spark: SparkSession, store_path: str, sums_path: str, params: analytics.ReportParams | None = None
) -> DataFrame:
    """The admission report of a store from sums kept for each of its batches.

    Only batches without sums are read, so a report after a refresh reads the
    refreshed rows alone. Sums are kept under ``sums_path`` for each set of
    parameters. Refuses to run while a refresh holds the store's lock.
    """
    params = params or analytics.ReportParams()
    ensure_not_busy(spark, store_path)
    path = f"{sums_path}/{hashlib.sha256(repr(params).encode()).hexdigest()[:16]}"
    batches = committed_batches(spark, store_path)
    known = {r["batch"] for r in spark.read.parquet(path).select("batch").collect()} if path_exists(spark, path) else set()
    missing = [b for b in batches if b not in known]
    if missing:
        sums = read_batches(spark, store_path, missing).groupBy("batch").agg(*analytics.report_sums(params))
        # Batches without rows have sums too, so that they are not read again.
        spark.createDataFrame([(b,) for b in missing], "batch long").join(sums, "batch", "left").coalesce(1).write.mode("append").parquet(path)
    kept = spark.read.parquet(path).where(F.col("batch").isin(batches)).dropDuplicates(["batch"]).drop("batch")
    return analytics.report_of_sums(kept, params)


def analysis_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """All fourteen statistics in one row, written to a results table."""
    return write_result(spark, analytics.analysis_report(_applicants(spark, folder)), "analysis_report")


def analysis_report_broad_job(spark: SparkSession, folder: str) -> DataFrame:
    """The looser, earlier forms of the statistics in one row."""
    return analytics.analysis_report_broad(_applicants(spark, folder))


def analysis_report_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen statistics as (question, value) rows."""
    return analytics.analysis_report_long(analytics.analysis_report(_applicants(spark, folder)))


def term_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.term_count(_applicants(spark, folder))


def pct_international_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pct_international(_applicants(spark, folder))


def average_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.average_scores(_applicants(spark, folder))


def american_gpa_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.american_gpa(_applicants(spark, folder))


def pct_accepted_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pct_accepted(_applicants(spark, folder))


def accepted_gpa_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.accepted_gpa(_applicants(spark, folder))


def program_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.program_entries(_applicants(spark, folder))


def target_acceptances_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.target_acceptances(_applicants(spark, folder))


def target_acceptances_std_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.target_acceptances_std(_applicants(spark, folder))


def invalid_gre_aw_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.invalid_gre_aw(_applicants(spark, folder))


def invalid_gre_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.invalid_gre(_applicants(spark, folder))


def report_by_term_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.report_by_term(_applicants(spark, folder))


def high_water_mark_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.high_water_mark(_applicants(spark, folder))


def data_quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_profile(_applicants(spark, folder))


def term_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and acceptance percentage per term and month added."""
    return analytics.term_trend(_applicants(spark, folder))
