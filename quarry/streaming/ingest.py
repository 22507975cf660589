"""Continuous loading of raw reading files into the typed Celsius table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.readings import RAW_SCHEMA, typed_readings


def file_stream(spark: SparkSession, schema, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as they arrive in ``source``, a folder or a pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def raw_readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings files (Parquet, all-string schema) as they arrive in ``source``."""
    return file_stream(spark, RAW_SCHEMA, source, max_files_per_trigger)


def ingest_readings(spark: SparkSession, source: str, table: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append each batch of new raw files, converted like the batch load, to
    the Parquet table at ``table``. The file sink commits a batch's files in
    its own log together with the checkpoint, so a restarted job neither
    loses nor repeats rows. Returns the started query; with
    ``available_now`` it stops by itself once the current files are done."""
    typed = typed_readings(raw_readings_stream(spark, source, max_files_per_trigger))
    writer = (
        typed.writeStream.format("parquet").outputMode("append")
        .option("path", table).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table: only files of committed batches are visible."""
    return spark.read.parquet(table)
