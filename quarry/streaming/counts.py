"""Stateful streaming aggregates published after every micro-batch.

Running totals live in the streaming state store (in the checkpoint). Word
counts grow with the vocabulary, so each micro-batch emits only the words it
changed and ``foreachBatch`` writes them into an update log partitioned by
batch id, replacing that partition if a batch is replayed after a failure;
the current count of a word is its latest logged value. The hottest-state
answer has one row per state and month, so every batch logs it whole."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.readings import top_per_period, typed_readings
from quarry.plans.text import word_tokens
from quarry.streaming.ingest import file_stream, raw_readings_stream


def _log_updates(batch: DataFrame, epoch_id: int, log: str) -> None:
    (batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(log))


# ---------------------------------------------------------------- word counts

LOGGED_COUNTS = "word string, count bigint, epoch bigint"


def verses_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, "line_no bigint, line string", source, max_files_per_trigger)


def start_word_count(spark: SparkSession, source: str, log: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None, snapshot_every: int = 20):
    """Keep word counts (word-count tokens) of the text lines streaming into
    ``source``; changed counts are logged after each batch, and every
    ``snapshot_every`` batches the current counts are written as a snapshot
    so that reading them never has to go through the whole log."""
    counts = word_tokens(verses_stream(spark, source, max_files_per_trigger)) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, epoch: int) -> None:
        _log_updates(batch, epoch, log)
        if snapshot_every and (epoch + 1) % snapshot_every == 0:
            current = current_word_counts(batch.sparkSession, log, upto=epoch)
            (current.withColumn("epoch", F.lit(epoch).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(_snapshots(log)))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshots(log: str) -> str:
    return log.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, log: str, upto: int | None) -> int | None:
    """Batch id of the newest snapshot (not after ``upto``), or None."""
    try:
        snaps = spark.read.parquet(_snapshots(log))
    except AnalysisException:
        return None
    if upto is not None:
        snaps = snaps.filter(F.col("epoch") <= upto)
    return snaps.select(F.max("epoch")).first()[0]


def current_word_counts(spark: SparkSession, log: str, upto: int | None = None) -> DataFrame:
    """Current counts: the newest snapshot plus the words logged after it."""
    logged = spark.read.schema(LOGGED_COUNTS).parquet(log)
    if upto is not None:
        logged = logged.filter(F.col("epoch") <= upto)
    base = _latest_snapshot(spark, log, upto)
    if base is not None:
        snap = spark.read.parquet(_snapshots(log)).filter(F.col("epoch") == base)
        logged = snap.unionByName(logged.filter(F.col("epoch") > base))
    latest = logged.groupBy("word").agg(F.max_by(F.struct("count"), "epoch").alias("_v"))
    return latest.select("word", F.col("_v.count").alias("count"))


# ---------------------------------------------------------------- hottest state

def monthly_answer(totals: DataFrame) -> DataFrame:
    """Hottest state(s) per month from running (sum, count) per (state, month)."""
    means = totals.filter(F.col("n") > 0).select("state", "month", (F.col("total") / F.col("n")).alias("avg_temp"))
    return top_per_period(means, "month").select("state", "month", "avg_temp")


def start_top_state_per_month(spark: SparkSession, source: str, answer: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep running sums and counts of Celsius per (state, month) in the
    state store and, after each batch, publish the hottest state(s) per
    month to ``answer``. The totals have one row per state and month, so
    each batch receives all of them (complete mode) and logs a whole answer
    beside the earlier ones, so a reader always finds one
    (``current_top_states``). Late rows for a month already published change
    that month's answer."""
    loaded = typed_readings(raw_readings_stream(spark, source, max_files_per_trigger))
    totals = loaded.groupBy("state", "month").agg(
        F.sum("celsius").alias("total"), F.count("celsius").alias("n"))

    def publish(batch: DataFrame, epoch: int) -> None:
        _log_updates(monthly_answer(batch), epoch, answer)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_top_states(spark: SparkSession, answer: str) -> DataFrame:
    """The hottest state(s) per month as of the newest published answer."""
    published = spark.read.schema("state string, month int, avg_temp double, epoch bigint").parquet(answer)
    return published.filter(F.col("epoch") == published.agg(F.max("epoch")).scalar()).drop("epoch")
