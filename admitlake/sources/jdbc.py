"""The store in a relational database, through Spark's JDBC source.

Reads are split into ``num_partitions`` parallel range queries on ``p_id``
(bounds from one MIN/MAX query), so a large table is not read through a
single connection. Appends use the same key rules as the Parquet store: the
batch's keys are checked against the table first, then the rows are written
in batches by Spark's JDBC writer. A JDBC write commits per partition, so a
failed append can leave part of a batch; write to a staging table and move
it in one database transaction where all-or-nothing matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.schemas import APPLICANTS
from admitlake.session import materialize
from admitlake.sources.store import AppendResult, KeyConflictError, conform_store_columns


def read_store_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 64
) -> DataFrame:
    """Read the store table with parallel range queries on p_id."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(p_id) AS lo, MAX(p_id) AS hi FROM {table}) b", properties=properties)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], APPLICANTS)
    df = spark.read.jdbc(
        url,
        table,
        column="p_id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
    return conform_store_columns(df)


def append_keyed_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    batch: DataFrame,
    mode: str = "fail",
    batch_size: int = 10_000,
) -> AppendResult:
    """Append a typed batch to a JDBC store table without storing a key twice."""
    rows = conform_store_columns(batch).where(F.col("p_id").isNotNull()).distinct().transform(materialize)
    bounds = rows.agg(F.min("p_id").alias("lo"), F.max("p_id").alias("hi")).first()
    if bounds["lo"] is None:
        return AppendResult(0, 0)
    # The key-range filter is pushed into the database query.
    stored = (
        spark.read.jdbc(url, table, properties=properties)
        .select("p_id")
        .where(F.col("p_id").between(bounds["lo"], bounds["hi"]))
    )
    ambiguous = rows.groupBy("p_id").count().where(F.col("count") > 1).select("p_id")
    conflicts = ambiguous.unionByName(rows.select("p_id").join(stored, "p_id", "left_semi"))
    if mode == "fail":
        n = conflicts.distinct().count()
        if n:
            raise KeyConflictError(f"{n} batch keys are stored already or ambiguous")
        to_write = rows
    else:
        to_write = rows.join(conflicts, "p_id", "left_anti")
    to_write = to_write.transform(materialize)
    n_in = rows.count()
    n_out = to_write.count()
    (
        to_write.write.mode("append")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties)
    )
    return AppendResult(n_out, n_in - n_out)
