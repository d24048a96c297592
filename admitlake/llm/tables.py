"""Reading the corpus tables and small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, newline, vertical tab,
# form feed and carriage return; ``bytes.split()`` cuts at the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one corpus table."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet").select(*columns)


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(-1))


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))
