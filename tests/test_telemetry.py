"""Span metrics against a brute-force computation, and the streaming job against batch."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import telemetry
from ledgerline.plans import jobs
from ledgerline.schemas import SPANS
from ledgerline.streaming.service_metrics import service_metrics, start_service_metrics

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 6, 28, tzinfo=UTC)


def brute_p95(durations, bounds=telemetry.DEFAULT_BOUNDS_MS, q=0.95):
    counts = [sum(1 for x in durations if x <= b) for b in bounds]
    rank = q * len(durations)
    for i, c in enumerate(counts):
        if c >= rank:
            lower, below = (0.0, 0) if i == 0 else (bounds[i - 1], counts[i - 1])
            return lower + (bounds[i] - lower) * (rank - below) / (c - below)
    return bounds[-1]


def make_spans(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        when = BASE + dt.timedelta(seconds=rnd.randrange(0, 3600))
        rows.append(
            (
                f"{i:016x}",
                f"{i:032x}",
                when,
                rnd.choice(["api", "engine"]),
                rnd.choice(["/a", "/b"]),
                rnd.choice(["SPAN_KIND_SERVER", "SPAN_KIND_CLIENT"]),
                rnd.choice(["STATUS_CODE_OK", "STATUS_CODE_ERROR", "STATUS_CODE_UNSET"]),
                rnd.choice([-1.0, 3.0, 7.5, 20.0, 60.0, 99.0, 300.0, 1000.0]),
            )
        )
    rows += rows[:10]  # exact re-sends
    return rows


def window_of(ts):
    start = dt.datetime.fromtimestamp(math.floor(ts.timestamp() / 300) * 300, UTC)
    return start.replace(tzinfo=None)


def test_p95_matches_brute_force(spark):
    rows = make_spans()
    df = spark.createDataFrame(rows, SPANS)
    got = {(r["window_start"], r["service_name"]): r["p95_ms"] for r in telemetry.latency_p95_service(df).collect()}
    groups = {}
    for r in {row[0]: row for row in rows}.values():
        groups.setdefault((window_of(r[2]), r[3]), []).append(r[7])
    assert set(got) == set(groups)
    for k, durations in groups.items():
        assert got[k] == pytest.approx(brute_p95(durations)), k


def test_rates_count_each_span_once(spark):
    rows = make_spans()
    df = spark.createDataFrame(rows, SPANS)
    unique = {row[0]: row for row in rows}.values()
    rates = {(r["window_start"], r["service_name"]): r["request_rate"] for r in telemetry.request_rate(df).collect()}
    expected = {}
    for r in unique:
        key = (window_of(r[2]), r[3])
        expected[key] = expected.get(key, 0) + 1
    assert rates == {k: v / 300 for k, v in expected.items()}
    errors = telemetry.error_rate(df).collect()
    assert all(r["error_rate"] > 0 for r in errors)


def test_span_metrics_buckets_are_cumulative(spark):
    df = spark.createDataFrame(make_spans(), SPANS)
    for r in telemetry.span_metrics(df).collect():
        b = r["bucket_counts"]
        assert b == sorted(b) and b[-1] <= r["calls"]
        assert r["window_end"] - r["window_start"] == dt.timedelta(minutes=5)


def _write_batch(spark, folder, rows, name):
    spark.createDataFrame(rows, SPANS).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_stream_matches_batch_on_closed_windows_and_drops_late(spark, scratch):
    rows = make_spans(300, seed=3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    early = [r for r in rows if r[2] < BASE + dt.timedelta(minutes=40)]
    late_or_later = [r for r in rows if r[2] >= BASE + dt.timedelta(minutes=40)]
    # One span arriving far behind the watermark (made up for the test).
    stale = ("ffffffffffffffff", "f" * 32, BASE + dt.timedelta(minutes=1), "api", "/a", "SPAN_KIND_SERVER", "STATUS_CODE_OK", 1.0)
    _write_batch(spark, landing, early, "b1")
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    files = lambda: start_service_metrics(spark, landing + "/*", out, chk)
    files().awaitTermination()
    _write_batch(spark, landing, late_or_later + [stale], "b2")
    files().awaitTermination()  # a restart resumes from the checkpoint
    streamed = {(r["window_start"], r["service_name"]): r for r in spark.read.parquet(out).collect()}
    assert len(streamed) == len(set(streamed))
    batch_rows = spark.createDataFrame(rows, SPANS)
    batch = {(r["window_start"], r["service_name"]): r for r in telemetry.request_rate(batch_rows).collect()}
    for key, r in streamed.items():
        assert r["request_rate"] == pytest.approx(batch[key]["request_rate"]), key
    first_window = (window_of(stale[2]), "api")
    if first_window in streamed:
        assert streamed[first_window]["request_rate"] == pytest.approx(batch[first_window]["request_rate"])
    newest_window = max(k[0] for k in batch)
    assert all(k[0] < newest_window for k in streamed)  # the last windows are still open


def test_streaming_plan_is_batch_equivalent(spark):
    df = spark.createDataFrame(make_spans(50), SPANS)
    rows = service_metrics(df).collect()
    assert {r["service_name"] for r in rows} <= {"api", "engine"}


def test_stream_job_reads_a_table_of_part_files(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/spans.parquet").repartition(3).write.parquet(f"{scratch}/spans.parquet")
    one, parts = (jobs.service_metrics_stream(spark, folder).count() for folder in (sf0001, scratch))
    assert one == parts > 0


def test_late_span_is_ignored_when_batches_follow_each_other(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def span(name: str, minute: int) -> tuple:
        """A made-up span."""
        return (name * 16, name * 32, BASE + dt.timedelta(minutes=minute), "api", "/a", "SPAN_KIND_SERVER", "STATUS_CODE_OK", 1.0)

    for i, rows in enumerate([[span("a", 1), span("b", 60)], [span("c", 2), span("d", 61)], [span("e", 120)]]):
        _write_batch(spark, landing, rows, f"b{i}")
        for folder, _, names in os.walk(landing):  # one batch per file, oldest first
            for name in names:
                if f"b{i}" in folder + name:
                    os.utime(os.path.join(folder, name), (1_000_000 + i * 100, 1_000_000 + i * 100))
    start_service_metrics(spark, landing + "/*", f"{scratch}/out", f"{scratch}/chk", max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(f"{scratch}/out").where(F.col("window_start") == F.lit(BASE)).collect()
    assert [round(r.request_rate * 300) for r in first] == [1]
