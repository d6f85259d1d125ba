"""Service metrics from span tables: call counts, rates and latency quantiles.

Windows are tumbling (or sliding, with ``slide``) and aligned to the epoch,
computed from each span's start instant, so they do not depend on the session
time zone.  Re-sent spans (same ``span_id``) count once; late arrivals count
in the window of their own time.  The latency quantile is estimated from a
cumulative bucket histogram, the way a metrics backend estimates it from
histogram counters, not from the raw durations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds (ms) of the latency histogram buckets.
DEFAULT_BOUNDS_MS: tuple[float, ...] = (5.0, 10.0, 25.0, 50.0, 100.0, 250.0)
WINDOW = "5 minutes"
SERVER_KIND = "SPAN_KIND_SERVER"
ERROR_STATUS = "STATUS_CODE_ERROR"


def window_seconds(duration: str) -> float:
    """Length in seconds of a window duration such as ``"5 minutes"``."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return float(amount) * scale[unit.rstrip("s")]


SPAN_COLUMNS = ["span_id", "ts", "service_name", "span_name", "span_kind", "status_code", "duration_ms"]


def distinct_spans(spans: DataFrame) -> DataFrame:
    """One row per span: exact re-sends (same ``span_id``, same values) are dropped.

    A hash-based ``distinct`` over the metric columns, combined map-side, so
    a span re-sent many times reaches the shuffle as one row per task.
    """
    return spans.select(*SPAN_COLUMNS).distinct()


def _windowed(spans: DataFrame, window: str, slide: str | None) -> Column:
    return F.window("ts", window, slide) if slide else F.window("ts", window)


def bucket_counts(duration: Column, bounds: Sequence[float]) -> list[Column]:
    """Cumulative histogram counters: spans with duration at or below each bound."""
    return [F.count_if(duration <= F.lit(float(b))) for b in bounds]


def histogram_quantile(q: float, bounds: Sequence[float], counts: Sequence[Column], total: Column) -> Column:
    """Quantile estimate from cumulative bucket counts.

    With ``rank = q × total``, the first bucket whose count reaches ``rank`` is
    chosen and the value interpolated linearly inside it (from 0 for the first
    bucket).  When no finite bucket reaches ``rank`` the top finite bound is
    returned.
    """
    rank = F.lit(q) * total.cast("double")
    result = F.lit(float(bounds[-1]))
    for i in reversed(range(len(bounds))):
        lower = F.lit(0.0) if i == 0 else F.lit(float(bounds[i - 1]))
        below = F.lit(0.0) if i == 0 else counts[i - 1].cast("double")
        here = counts[i].cast("double")
        estimate = lower + (F.lit(float(bounds[i])) - lower) * (rank - below) / (here - below)
        result = F.when(here >= rank, estimate).otherwise(result)
    return result


def span_metrics(
    spans: DataFrame,
    bounds: Sequence[float] = DEFAULT_BOUNDS_MS,
    window: str = WINDOW,
    slide: str | None = None,
) -> DataFrame:
    """Calls and cumulative duration buckets per window, service, span name, kind and status."""
    keys = ["service_name", "span_name", "span_kind", "status_code"]
    agg = distinct_spans(spans).groupBy(_windowed(spans, window, slide).alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.array(*bucket_counts(F.col("duration_ms"), bounds)).alias("bucket_counts"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "calls", "bucket_counts"
    )


def _rate(unique_spans: DataFrame, key: str, name: str, window: str, slide: str | None) -> DataFrame:
    agg = unique_spans.groupBy(_windowed(unique_spans, window, slide).alias("w"), key).agg(
        F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        key,
        (F.col("n") / F.lit(window_seconds(window))).alias(name),
    )


def request_rate(spans: DataFrame, window: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Spans per second by service, over all kinds and statuses."""
    return _rate(distinct_spans(spans), "service_name", "request_rate", window, slide)


def error_rate(spans: DataFrame, window: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Error spans per second by service (a rate, not a ratio); windows without errors give no row."""
    errors = distinct_spans(spans).where(F.col("status_code") == ERROR_STATUS)
    return _rate(errors, "service_name", "error_rate", window, slide)


def _latency(
    unique_spans: DataFrame, key: str, bounds: Sequence[float], q: float, window: str, slide: str | None
) -> DataFrame:
    counts = bucket_counts(F.col("duration_ms"), bounds)
    agg = unique_spans.groupBy(_windowed(unique_spans, window, slide).alias("w"), key).agg(
        F.count(F.lit(1)).alias("n"), *[c.alias(f"c{i}") for i, c in enumerate(counts)]
    )
    cols = [F.col(f"c{i}") for i in range(len(bounds))]
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        key,
        histogram_quantile(q, bounds, cols, F.col("n")).alias("p95_ms"),
    )


def latency_p95_service(
    spans: DataFrame, bounds: Sequence[float] = DEFAULT_BOUNDS_MS, q: float = 0.95, window: str = WINDOW, slide: str | None = None
) -> DataFrame:
    """Estimated 95th-percentile duration per service and window, all kinds and statuses."""
    return _latency(distinct_spans(spans), "service_name", bounds, q, window, slide)


def latency_p95_endpoint(
    spans: DataFrame, bounds: Sequence[float] = DEFAULT_BOUNDS_MS, q: float = 0.95, window: str = WINDOW, slide: str | None = None
) -> DataFrame:
    """Estimated 95th-percentile duration per span name (services pooled), server spans only."""
    server = distinct_spans(spans).where(F.col("span_kind") == SERVER_KIND)
    return _latency(server, "span_name", bounds, q, window, slide)


def trace_summary(spans: DataFrame) -> DataFrame:
    """One row per trace: start, duration over all services, span count, services, errors and the services that failed.

    A re-sent span counts once and a negative duration as 0.  The order and lateness of spans do not matter, and all parts
    are combined before the shuffle, so a trace may hold any share of the spans.
    """
    micros = F.unix_micros("ts").cast("decimal(20,0)")
    length = F.greatest(F.coalesce("duration_ms", F.lit(0.0)), F.lit(0.0)).cast("decimal(24,6)")
    columns = ["span_id", "trace_id", "ts", "service_name", (F.col("status_code") == "STATUS_CODE_ERROR").alias("failed"), (micros / 1000 + length).alias("end")]
    once = spans.select(*columns).dropDuplicates(["span_id"])
    traces = once.groupBy("trace_id").agg(
        F.min("ts").alias("started_at"),
        F.max("end").alias("end"),
        F.count("*").alias("span_count"),
        F.array_sort(F.collect_set("service_name")).alias("services"),
        F.count_if("failed").alias("error_count"),
        F.array_sort(F.collect_set(F.when(F.col("failed"), F.col("service_name")))).alias("failed_services"),
    )
    started = F.unix_micros("started_at").cast("decimal(20,0)") / 1000
    return traces.withColumn("duration_ms", (F.col("end") - started).cast("double")).select(
        "trace_id", "started_at", "duration_ms", "span_count", "services", "error_count", "failed_services"
    )


def add_late_spans(summaries: DataFrame, spans: DataFrame, late: DataFrame) -> DataFrame:
    """``trace_summary`` after more spans have arrived: only traces that ``late`` names are computed again, from ``spans`` and ``late``."""
    touched = late.select("trace_id").distinct()
    again = spans.unionByName(late).join(touched, "trace_id", "left_semi")
    return summaries.join(touched, "trace_id", "left_anti").unionByName(trace_summary(again))
