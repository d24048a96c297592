"""Stored replies of the chat model, extended by inference.

Replies are kept as a table that only grows. A run asks the model for the
texts that the table has no answer for, in tasks of a bounded number of texts,
and each task's replies join the table when it ends. A run that is stopped
therefore keeps its finished tasks, and the next one goes on with the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.chat import Model, echo_model_factory, reply_batches
from admitlake.operators.standardize import latest_model_reply
from admitlake.schemas import MODEL_REPLIES
from admitlake.session import materialize, new_work_dir, path_exists
from admitlake.sources.envelope import upload_rows
from admitlake.sources.tables import read_table

# Texts that one task asks the model for; a stop loses no more than that for each running task.
TEXTS_PER_TASK = 500


def stored_replies(spark: SparkSession, path: str) -> DataFrame:
    """The replies stored under ``path``, none if it does not exist."""
    return spark.read.schema(MODEL_REPLIES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], MODEL_REPLIES)


def answers(spark: SparkSession, path: str) -> DataFrame:
    """(program_text, reply) of every text that has a stored answer."""
    return latest_model_reply(stored_replies(spark, path)).where("reply is not null").select("program_text", "reply")


def ask_for_missing(
    spark: SparkSession,
    texts: DataFrame,
    path: str,
    model_factory: Callable[[], Model] = echo_model_factory,
    model_name: str = "echo",
    texts_per_task: int = TEXTS_PER_TASK,
) -> None:
    """Ask the model once for each text (program_text, null as empty) without a stored answer, and store the replies.

    A reply may be null; its text then still has no answer and is asked for by
    the next run. One run at a time may extend a table.
    """
    wanted = texts.select(F.coalesce("program_text", F.lit("")).alias("program_text")).distinct()
    missing = materialize(wanted.join(answers(spark, path), "program_text", "left_anti"), "unanswered")
    count = missing.count()
    if not count:
        return
    tasks = max(-(-count // texts_per_task), min(count, spark.sparkContext.defaultParallelism))
    replies = missing.repartition(tasks).mapInPandas(reply_batches(model_factory, model_name), "program_text string, model string, reply string")
    next_id = (stored_replies(spark, path).agg(F.max("reply_id")).first()[0] or 0) + 1
    numbered = replies.withColumns({"reply_id": F.monotonically_increasing_id() + next_id, "replied_at": F.current_timestamp()})
    # This version of the committer adds a task's file when the task ends, not when all have ended.
    (numbered.select(*MODEL_REPLIES.names).write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))


def update_model_replies(
    spark: SparkSession,
    texts: DataFrame,
    path: str,
    model_factory: Callable[[], Model] = echo_model_factory,
    model_name: str = "echo",
    texts_per_task: int = TEXTS_PER_TASK,
) -> DataFrame:
    """Complete the replies stored under ``path`` for all ``texts`` (program_text, repeats included).

    Returns a row per distinct text: program_text, uses (rows that hold it),
    asked (whether this run asked the model) and reply.
    """
    uses = texts.groupBy(F.coalesce("program_text", F.lit("")).alias("program_text")).agg(F.count("*").alias("uses"))
    before = materialize(uses.join(answers(spark, path), "program_text", "left"), "texts")
    ask_for_missing(spark, before.where("reply is null"), path, model_factory, model_name, texts_per_task)
    after = answers(spark, path).withColumnRenamed("reply", "new_reply")
    return before.join(after, "program_text", "left").select(
        "program_text", "uses", F.isnull("reply").alias("asked"), F.coalesce("reply", "new_reply").alias("reply"))


def uploaded_texts(spark: SparkSession, folder: str) -> DataFrame:
    return upload_rows(read_table(spark, folder, "std_payloads")).select(F.col("program").alias("program_text"))


def batch_infer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ask the model for every distinct uploaded program text and keep the replies as a new table.

    No model weights come with the library, so this job runs the echo stand-in.
    """
    path = f"{new_work_dir(spark, 'batch_infer')}/replies"
    ask_for_missing(spark, uploaded_texts(spark, folder), path)
    return stored_replies(spark, path).select("program_text", "model", "reply")


def update_model_replies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete a copy of the recorded replies for the texts of all uploads and exported records."""
    path = f"{new_work_dir(spark, 'model_replies')}/replies"
    read_table(spark, folder, "model_replies").select(*MODEL_REPLIES.names).write.parquet(path)
    exported = read_table(spark, folder, "result_records").select(F.col("program").alias("program_text"))
    return update_model_replies(spark, uploaded_texts(spark, folder).unionByName(exported), path)
