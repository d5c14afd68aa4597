"""Streaming maintenance of the activities concept and of the recently viewed jobs.

Activity rows arrive as files in a landing folder, in any order and late by any amount.
Both streams keep the batch jobs' exact semantics:

- the run date is fixed for the life of the stream, so the time cut-off is a constant
  filter and late rows are never dropped (no watermark discards them);
- repeated arrivals of an activity id are removed by streaming de-duplication on ``id``
  (the state holds the ids of rows that passed the filters only);
- the Parquet file sink and the checkpoint together give exactly-once output: a stream
  stopped and restarted on the same checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketnest import settings
from marketnest.functions.json_fields import json_integer_field, json_text_field
from marketnest.operators.filters import in_list_filter, json_key_filter, trailing_days_filter
from marketnest.session import new_run_folder
from marketnest.sources.schemas import ACTIVITIES
from marketnest.sources.tables import is_folder, table_path


def activity_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """A stream of raw activity rows from Parquet files landing under ``landing``."""
    reader = spark.readStream.schema(ACTIVITIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(landing)


def concept_activities_stream(events: DataFrame, as_of: dt.date, days: int = settings.ACTIVITY_LOOKBACK_DAYS) -> DataFrame:
    """The activities-concept rule over a stream, de-duplicated on ``id`` across all time."""
    recent = in_list_filter(trailing_days_filter(events, "created_at", as_of, days), "type", settings.JOB_EVENT_TYPES)
    keyed = json_key_filter(recent, "data", "job_id")
    return keyed.dropDuplicates(["id"]).withColumn("job_id", json_text_field("data", "job_id"))


def viewed_jobs_stream(events: DataFrame, as_of: dt.date, days: int = settings.JOB_LOOKBACK_DAYS) -> DataFrame:
    """Distinct integer job ids of recent candidate-view events; each job is emitted once."""
    views = in_list_filter(trailing_days_filter(events, "created_at", as_of, days), "type", settings.VIEW_EVENT_TYPES)
    ids = views.select(json_integer_field("data", "job_id").alias("job_id")).where(F.col("job_id").isNotNull())
    return ids.dropDuplicates(["job_id"])


def start_parquet_sink(stream: DataFrame, output: str, checkpoint: str, name: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Append the stream to a Parquet folder with an exactly-once checkpoint."""
    writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run_to_completion(stream: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    base = new_run_folder(spark, purpose)
    query = start_parquet_sink(stream, f"{base}/output", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{base}/output")


def export_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export's activity rows as a stream, be the table a folder of files or one file."""
    table = table_path(source_dir, "activities")
    if is_folder(spark, table):
        return activity_stream(spark, table)
    return activity_stream(spark, source_dir, file_glob=table.rsplit("/", 1)[-1])


def stream_concept_activities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export's activity files through the concept rule until all are
    processed; return the sink's rows."""
    events = export_stream(spark, source_dir)
    return _run_to_completion(concept_activities_stream(events, settings.as_of_date(spark)), spark, "stream-activities")


def stream_recently_viewed_jobs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export's activity files through the viewed-jobs rule; return the sink's rows."""
    events = export_stream(spark, source_dir)
    return _run_to_completion(viewed_jobs_stream(events, settings.as_of_date(spark)), spark, "stream-viewed-jobs")
