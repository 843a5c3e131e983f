"""Structured Streaming jobs.

``score_stream`` scores requests as files of them arrive and appends each valid one to the
prediction log; invalid ones go to a quarantine table. Each micro-batch writes its rows under
an ``epoch=<id>`` folder in overwrite mode, so a batch replayed after a failure replaces its
own output: with the query checkpoint this gives exactly-once results across stop and restart.

``monitor_stream`` keeps live per-segment precision current as the log grows. Its state is
one counter row per (dimension, segment), bounded by the number of segments; every trigger
rewrites the full result table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.operators.monitoring import live_precision_from_counts
from rankwatch.operators.requests import checked_requests, split_checked
from rankwatch.plans.scoring import annotate, score_records
from rankwatch.sources.tables import SCORE_LOG_SCHEMA, SCORE_REQUESTS_SCHEMA

UNKNOWN_LABEL = -1


def exact_file_glob(tables_dir: str, name: str) -> str:
    """A path pattern that matches exactly one table file, usable as a file-stream source."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def score_stream(spark: SparkSession, source: str, review_segments: DataFrame, model: PipelineModel,
                 model_version: str, log_path: str, quarantine_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Run the scoring stream until every available request file is processed."""
    reader = spark.readStream.schema(SCORE_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # cached for this micro-batch only: both outputs read it, and the validity filter
        # stays on top of the cached relation instead of being pushed into the parse
        checked = checked_requests(batch).persist()
        valid, quarantined = split_checked(checked)
        scored = annotate(score_records(valid, model), review_segments, model_version)
        rows = scored.select(
            "request_id", F.current_timestamp().alias("ts"), "sector", "location", "funding_stage", "team_size",
            F.col("initial_funding_amount").alias("initial_funding"), "prediction", "probability",
            F.col("flagged_for_review").alias("flagged"), F.lit(UNKNOWN_LABEL).alias("high_traction"),
            "model_version")
        rows.write.mode("overwrite").parquet(f"{log_path}/epoch={epoch_id}")
        quarantined.write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch_id}")
        checked.unpersist()

    query = (requests.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_output(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by a stream's micro-batches (without the epoch folder column)."""
    return spark.read.parquet(path).drop("epoch")


def monitor_stream(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Run the live segment-precision stream until the available log files are processed."""
    reader = spark.readStream.schema(SCORE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(source)
    labelled = log.where(F.col("prediction").isNotNull() & F.col("probability").isNotNull()
                         & F.col("high_traction").isin(0, 1))
    long = (labelled.unpivot(["prediction", "high_traction"], ["sector", "location"], "dimension", "segment")
            .where(F.col("segment").isNotNull()))
    counts = long.groupBy("dimension", "segment").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
        F.count_if((F.col("prediction") == 1) & (F.col("high_traction") == 1)).alias("true_positive"))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        live_precision_from_counts(batch).write.mode("overwrite").parquet(result_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
