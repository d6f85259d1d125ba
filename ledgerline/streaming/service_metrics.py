"""Service metrics kept current as spans arrive (Structured Streaming).

Spans are read as a file stream.  A 10-minute watermark on the span time
bounds the state: a span whose 5-minute window ended at or before the
watermark (largest span time of earlier trigger batches minus the delay) is
late and ignored.  Re-sent spans are dropped by a deduplication keyed on the
span id and its window, whose state expires with the window, and one windowed
aggregate per service keeps the counters.  Rates and the p95 estimate are a
projection after the aggregate, so the state stays one counter row per window
and service.  Append mode emits each window once, when it closes; the
checkpoint lets a restarted query resume without counting a span twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.telemetry import (
    DEFAULT_BOUNDS_MS,
    ERROR_STATUS,
    WINDOW,
    bucket_counts,
    histogram_quantile,
    window_seconds,
)
from ledgerline.schemas import SPANS

WATERMARK = "10 minutes"
_SEPARATE_WATERMARKS = "spark.sql.streaming.statefulOperator.allowMultiple"
SERVICE_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("request_rate", T.DoubleType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("p95_ms", T.DoubleType()),
    ]
)


def service_metrics(
    span_stream: DataFrame,
    bounds: Sequence[float] = DEFAULT_BOUNDS_MS,
    window: str = WINDOW,
    watermark: str = WATERMARK,
    q: float = 0.95,
) -> DataFrame:
    """Request rate, error rate and p95 per closed window and service, for a streaming span DataFrame."""
    seconds = window_seconds(window)
    windowed = span_stream.withWatermark("ts", watermark).withColumn("window", F.window("ts", window))
    unique = windowed.dropDuplicates(["span_id", "window"])
    counts = bucket_counts(F.col("duration_ms"), bounds)
    agg = unique.groupBy("window", "service_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") == ERROR_STATUS).alias("errors"),
        *[c.alias(f"c{i}") for i, c in enumerate(counts)],
    )
    cols = [F.col(f"c{i}") for i in range(len(bounds))]
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "service_name",
        (F.col("n") / F.lit(seconds)).alias("request_rate"),
        (F.col("errors") / F.lit(seconds)).alias("error_rate"),
        histogram_quantile(q, bounds, cols, F.col("n")).alias("p95_ms"),
    )


def span_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Spans read as a stream of the Parquet files arriving in ``folder``, in file order.

    ``file_glob`` restricts the stream to matching file names (for a folder
    that also holds other tables).
    """
    reader = spark.readStream.schema(SPANS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_service_metrics(
    spark: SparkSession,
    spans_folder: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the metrics stream from ``spans_folder`` into a Parquet sink at ``output_path``.

    ``available_now=True`` processes what is there and stops (a catch-up
    run); otherwise the query keeps running with micro-batch triggers.
    """
    metrics = service_metrics(span_stream(spark, spans_folder, file_glob, max_files_per_trigger))
    writer = (
        metrics.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A query keeps the settings it starts with.  With this one, both stateful steps judge lateness by the current
    # watermark; else the second of two batches in a row would still count spans of closed windows.
    spark.conf.set(_SEPARATE_WATERMARKS, "false")
    try:
        return writer.start()
    finally:
        spark.conf.unset(_SEPARATE_WATERMARKS)
