"""Structured Streaming jobs over landed files.

Both jobs read a landing folder with the file stream source, process each
micro-batch with the batch operators in ``foreachBatch``, and checkpoint
their progress, so a stopped stream resumes where it stopped:

* ``refresh_stream`` writes the entries that the store lacks beside it, each
  once, and reading both together takes the earliest fetch of each.
* ``stream_standardize_uploads`` writes uploads with standard names.

Each micro-batch's output has its own ``batch_id=N`` folder, written in
overwrite mode, so a replayed batch replaces its earlier partial output
instead of duplicating it.

No cut-off or mark applies to streams: a micro-batch holds arbitrary pages,
so only the key check is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from admitlake.operators import standardize as S
from admitlake.operators.coerce import rejected_records, type_records
from admitlake.operators.extract import conform_records, good_fetch, parse_pages, with_entries
from admitlake.plans.naming import standardize_uploads
from admitlake.schemas import APPLICANT_COLUMNS, APPLICANTS, LISTING_PAGES, RAW_FIELDS, STD_PAYLOADS
from admitlake.session import lookup_join, materialize, path_exists, stage_scope
from admitlake.sources.store import between_keys, key_range, read_store


def _run(query_builder, checkpoint: str, available_now: bool = True) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    query.awaitTermination()


# A row of an upload with its standard names.
STANDARDIZED_ROWS = "payload_id bigint, pos int, program string, llm_generated_program string, llm_generated_university string"

# A typed entry with the place it was fetched at.
ADDED_ENTRIES = StructType([*APPLICANTS.fields, *(LISTING_PAGES[c] for c in ("fetched_at", "page_key")), StructField("entry_no", IntegerType())])

# Added entries lie in a folder for each micro-batch, and in it in one for each range of keys.
_ADDED_FILES = StructType([*ADDED_ENTRIES.fields, StructField("batch_id", LongType()), StructField("key_range", LongType())])


def typed_entries(pages: DataFrame) -> DataFrame:
    """Every entry of the good pages typed for the store, with its fetch; written once, so pages are parsed once."""
    good = pages.where(good_fetch(F.col("http_status")))
    records = conform_records(with_entries(parse_pages(good)))
    fetch = ["fetched_at", "page_key", "entry_no"]
    return type_records(records.select(*RAW_FIELDS, *fetch), keep=fetch).transform(materialize)


def earliest_entries(entries: DataFrame) -> DataFrame:
    """One entry per id, from its earliest fetch (fetched_at, page_key, entry_no)."""
    return entries.groupBy("p_id").agg(F.min_by(F.struct(*ADDED_ENTRIES.names), _fetch_order()).alias("r")).select("r.*")


def _fetch_order() -> Column:
    return F.struct("fetched_at", "page_key", "entry_no")


def _added_before(spark: SparkSession, added_path: str, batch_id: int, keys: tuple[int, int]) -> DataFrame:
    """(p_id, first) of the entries between two keys that earlier micro-batches added; opens the files of these keys only."""
    if not path_exists(spark, added_path):
        return spark.createDataFrame([], _ADDED_FILES).select("p_id", _fetch_order().alias("first"))
    added = spark.read.schema(_ADDED_FILES).parquet(added_path).where(F.col("batch_id") < batch_id)
    return added.where(between_keys(*keys)).select("p_id", _fetch_order().alias("first"))


def new_entries(spark: SparkSession, entries: DataFrame, store_path: str, added_path: str, batch_id: int) -> DataFrame:
    """The entries of a micro-batch that neither the store nor an earlier micro-batch holds.

    An entry that was added before comes again only if this fetch of it is
    earlier. Only files with keys between the least and the greatest of
    ``entries`` are read, so the work does not grow with the store.
    """
    lo, hi = entries.agg(F.min("p_id"), F.max("p_id")).first()
    if lo is None:
        return entries
    keys = entries.select("p_id")
    stored = lookup_join(read_store(spark, store_path, (lo, hi)).select("p_id"), keys, ["p_id"], "left_semi")
    added = lookup_join(_added_before(spark, added_path, batch_id, (lo, hi)), keys, ["p_id"], "left_semi")
    first = added.groupBy("p_id").agg(F.min("first").alias("first"))
    lacking = entries.join(stored, "p_id", "left_anti").join(first, "p_id", "left")
    return lacking.where(F.col("first").isNull() | (_fetch_order() < F.col("first"))).select(*ADDED_ENTRIES.names)


def streamed_store(spark: SparkSession, store_path: str, added_path: str) -> DataFrame:
    """The store's rows and, for each id it lacks, the earliest entry that streams have added."""
    store = read_store(spark, store_path)
    if not path_exists(spark, added_path):
        return store
    added = earliest_entries(spark.read.schema(_ADDED_FILES).parquet(added_path))
    return store.unionByName(added.join(store.select("p_id"), "p_id", "left_anti").select(*APPLICANT_COLUMNS))


def refresh_stream(
    spark: SparkSession,
    landing: str,
    store_path: str,
    added_path: str,
    quarantine_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep the store up to date from listing pages landing in ``landing``.

    Each micro-batch writes its entries of ids that are neither stored nor
    added yet to ``added_path`` and those that fail typing to
    ``quarantine_path``. An id has a second row in ``added_path`` only if an
    earlier fetch of it lands after a later one. Returns
    ``streamed_store`` after the stream has caught up: every id once, from the
    earliest good fetch at which it types, in whatever order pages land. Set
    ``max_files_per_trigger`` to bound the size of each micro-batch when a
    large backlog has landed.
    """
    source = spark.readStream.schema(LISTING_PAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = source.parquet(landing)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with stage_scope(spark):
            typed = typed_entries(batch)
            rejected_records(typed).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            entries = earliest_entries(typed.where(F.col("reason").isNull())).transform(materialize)
            new = new_entries(spark, entries, store_path, added_path, batch_id).withColumn("key_range", key_range())
            new.repartition("key_range").write.mode("overwrite").partitionBy("key_range").parquet(f"{added_path}/batch_id={batch_id}")

    _run(pages.writeStream.foreachBatch(apply_batch), checkpoint, available_now)
    return streamed_store(spark, store_path, added_path)


def stream_standardize_uploads(
    spark: SparkSession,
    landing: str,
    replies: DataFrame,
    mapping: S.NameMapping,
    out_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Standardise uploads as they land; model replies and vocabularies are fixed lookups.

    Each micro-batch writes its rows as JSON Lines to
    ``out_dir/rows/batch_id=N`` and its result table to
    ``out_dir/result/batch_id=N``. Returns all results written so far.
    """
    source = spark.readStream.schema(STD_PAYLOADS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    payloads = source.parquet(landing)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with stage_scope(spark):
            result = standardize_uploads(spark, batch, replies, mapping, f"{out_dir}/rows/batch_id={batch_id}")
            result.write.mode("overwrite").parquet(f"{out_dir}/result/batch_id={batch_id}")

    _run(payloads.writeStream.foreachBatch(apply_batch), checkpoint, available_now)
    if not path_exists(spark, f"{out_dir}/result"):
        return spark.createDataFrame([], STANDARDIZED_ROWS)
    return spark.read.schema(STANDARDIZED_ROWS).parquet(f"{out_dir}/result").drop("batch_id")
