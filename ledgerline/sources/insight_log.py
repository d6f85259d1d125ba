"""The app-owned insight log: append-only Parquet with a live view.

New insights get a run-derived id, the first 15 hex digits of
``md5(run_id|user_id|insight_type)`` read as a base-16 integer, and the run's
timestamp as ``created_at``.  Appending writes new files next to the existing
ones and never rewrites them; rows whose id is already in the log are skipped,
so repeating a run id appends nothing while a new run id appends again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import INSIGHTS
from ledgerline.sources.tables import conform

LOG_COLUMNS = [f.name for f in INSIGHTS.fields]


def insight_id(run_id: str, user_id: Column, insight_type: Column) -> Column:
    """Run-derived insight id as a positive 60-bit integer."""
    digest = F.md5(F.concat_ws("|", F.lit(run_id), user_id.cast("string"), insight_type))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def insights_view(spark: SparkSession, log_path: str) -> DataFrame:
    """The log's eight columns, read afresh: files appended since the last call appear."""
    return spark.read.schema(INSIGHTS).parquet(log_path).select(*LOG_COLUMNS)


def latest_insights(log: DataFrame) -> DataFrame:
    """The newest insight per (user, type, period month); reruns repeat those keys.

    Newest is the latest ``created_at``, then the larger ``insight_id``; a
    NULL period month is its own group.  Each group is small (one row per
    run), so a max-by aggregate keeps the newest row without a window.
    """
    newest = log.groupBy("user_id", "insight_type", "period_month").agg(
        F.max_by(F.struct(*[c for c in LOG_COLUMNS]), F.struct("created_at", "insight_id")).alias("r")
    )
    return newest.select(*[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS])


def register_insights_view(spark: SparkSession, log_path: str, name: str = "mart_ai_insights") -> None:
    """A SQL temporary view over the log that re-lists its files on every query."""
    columns = ", ".join(LOG_COLUMNS)
    path = log_path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")


class InsightLog:
    """An append-only insight log stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return insights_view(self.spark, self.path)

    def initialize(self, rows: DataFrame) -> None:
        """Create the log from existing rows; fails if the folder already exists."""
        conform(rows, INSIGHTS, "insights").write.mode("errorifexists").parquet(self.path)

    def with_ids(self, rows: DataFrame, run_id: str, run_time: dt.datetime) -> DataFrame:
        """New rows (user_id, insight_type, period_month, title, body, model) as log rows."""
        return rows.select(
            insight_id(run_id, F.col("user_id"), F.col("insight_type")).alias("insight_id"),
            F.col("user_id").cast("bigint").alias("user_id"),
            "insight_type",
            F.col("period_month").cast("date").alias("period_month"),
            "title",
            "body",
            "model",
            F.lit(run_time).cast("timestamp").alias("created_at"),
        )

    def append(self, rows: DataFrame, run_id: str, run_time: dt.datetime) -> DataFrame:
        """Append ``rows`` with run-derived ids; returns this run's rows as now stored in the log.

        Ids already in the log (a repeated run id) are skipped with an anti
        join that reads only the log's id column.
        """
        staged = self.with_ids(rows, run_id, run_time)
        existing = self.read().select("insight_id")
        fresh = staged.join(existing, "insight_id", "left_anti")
        fresh.write.mode("append").parquet(self.path)
        return self.read().join(staged.select("insight_id"), "insight_id", "left_semi")
