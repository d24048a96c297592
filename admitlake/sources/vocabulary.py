"""Name vocabularies: one name per line, cleaned to distinct names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.text import sql_strip, strip_ws
from admitlake.schemas import VOCABULARY_LINES
from admitlake.session import path_exists


def clean_vocabulary(lines: DataFrame, vocab: str) -> DataFrame:
    """Stripped, non-empty, distinct names of one vocabulary, tagged ``vocab``."""
    names = lines.select(strip_ws(F.col("name")).alias("name")).where(F.col("name") != "")
    return names.distinct().select(F.lit(vocab).alias("vocab"), "name")


def scan_vocabulary(programs: DataFrame | None, universities: DataFrame | None) -> DataFrame:
    """Both vocabularies as (vocab, name); a missing vocabulary gives no rows."""
    parts = []
    if programs is not None:
        parts.append(clean_vocabulary(programs, "program"))
    if universities is not None:
        parts.append(clean_vocabulary(universities, "university"))
    if not parts:
        raise ValueError("give at least one vocabulary")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_vocabulary_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """A vocabulary table (line_no, name), or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(VOCABULARY_LINES).parquet(path)


def read_vocabulary_text(spark: SparkSession, path: str) -> DataFrame | None:
    """A plain-text vocabulary file (one name per line), or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    return spark.read.text(path).select(F.col("value").alias("name"))


# Reference SQL (DuckDB dialect) over views canon_programs and
# canon_universities: the cleaned vocabularies.
SCAN_VOCABULARY_SQL = " UNION ".join(
    f"SELECT DISTINCT '{vocab}' AS vocab, {sql_strip('name')} AS name FROM {table} WHERE {sql_strip('name')} <> ''"
    for vocab, table in (("program", "canon_programs"), ("university", "canon_universities"))
)
