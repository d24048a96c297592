"""Comparing the members of each bucket with each other, however large a bucket is.

Buckets of more than ``CELL_ROWS`` members are dealt over several cells, one
for each pair of their parts, so that a task never holds more than two parts
and every two members still meet in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.session import materialize

CELL_ROWS = 500


def dealt(members: DataFrame, member: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Rows of ``members`` (bucket: long, ...) with their ``cell`` and ``side``, ready for ``cells``.

    Members of a cell with the same side were in the same part of a divided
    bucket and meet in another cell; side -1 meets everyone.
    """
    large = materialize(members.groupBy("bucket").count().where(F.col("count") > cell_rows).select(
        "bucket", F.ceil(F.col("count") / cell_rows).cast("int").alias("n_parts")), "large-buckets")
    part = F.pmod(F.xxhash64(F.lit(7), F.col(member)), F.col("n_parts")).cast("int")
    other = F.explode(F.expr("sequence(0, n_parts - 1)"))
    joined = members.join(large, "bucket", "left")
    whole = joined.where("n_parts is null").withColumns({"cell": F.xxhash64("bucket"), "side": F.lit(-1)})
    split = joined.where("n_parts is not null").withColumn("_part", part).withColumn("_other", other).withColumns({
        "cell": F.xxhash64("bucket", F.least("_part", "_other"), F.greatest("_part", "_other")),
        "side": F.when(F.col("_part") == F.col("_other"), -1).otherwise(F.col("_part"))})
    return whole.drop("n_parts").union(split.drop("n_parts", "_part", "_other")).repartition("cell").sortWithinPartitions("cell")


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole cells from the sorted rows of ``dealt``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = np.asarray(batch["cell"])
        start = int(np.searchsorted(cell, cell[-1]))
        if start or held and np.asarray(held[-1]["cell"])[-1] != cell[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def pairs(cell: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows that are to be compared, a distance at a time; ``cell`` is sorted."""
    last = np.searchsorted(cell, cell, "right") - 1
    left = np.arange(len(cell))
    for distance in range(1, len(cell)):
        left = left[last[left] >= left + distance]
        if not len(left):
            return
        right = left + distance
        meet = (side[left] != side[right]) | (side[left] < 0)
        yield left[meet], right[meet]
