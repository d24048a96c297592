"""Jobs on what the store tells applicants: each takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlake.operators import admissions
from admitlake.operators import standardize as S
from admitlake.plans.naming import vocabulary
from admitlake.session import new_work_dir
from admitlake.sources.tables import read_table


def _named(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    """Store rows with the standard names of their programs or universities."""
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{new_work_dir(spark, 'names')}/mapping")
    return S.with_standard_names(read_table(spark, folder, "applicants"), mapping, *kinds)


def admitted_score_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return admissions.admitted_score_ranges(_named(spark, folder, "program", "university"))


def link_applicants_job(spark: SparkSession, folder: str) -> DataFrame:
    return admissions.link_applicants(_named(spark, folder, "university"))


def decision_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return admissions.decision_words(read_table(spark, folder, "applicants"))
