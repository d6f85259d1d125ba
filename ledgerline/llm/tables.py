"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.workspace import new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside give back the disk of their shuffles as soon as they end, not when the driver next collects garbage."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to a fresh folder under the session's checkpoint directory and read from there.

    Everything derived from the result reads the written files, so ``df`` is computed once and a lost executor costs no
    earlier step.
    """
    path = new_work_dir(df.sparkSession, purpose)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Intermediate tables of a job that takes several steps.

    A table kept under a name replaces the one before: when it is written, the folder of its predecessor is deleted.  So a
    job of many rounds needs the space of one, and a lost executor still finds what the running step reads.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(self.spark, name)
        with _shuffles_removed(self.spark):
            df.write.parquet(path)
        self.drop(name)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Deletes tables that nothing will read any more."""
        for name in names:
            if path := self._paths.pop(name, None):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def join_common(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined to the one row of ``values`` that has their ``key``, however many rows share a key.

    ``values`` tells in ``count`` how many rows have each key.  Keys that hold a thousandth of all rows or more are at most a
    thousand, so they go to all tasks and their rows stay where they are; the rest is too spread out to fill a task.
    """
    total = rows.count()
    often = F.col(count) * 1000 >= total
    others = [c for c in values.columns if c not in (key, count)]
    marked = rows.join(F.broadcast(values.where(often).select(key, F.struct(*others).alias("_often"))), key, "left")
    hot = marked.where(F.col("_often").isNotNull()).select(*rows.columns, *(F.col(f"_often.{c}").alias(c) for c in others))
    cold = marked.where(F.col("_often").isNull()).select(*rows.columns).join(values.where(~often).select(key, *others), key)
    return hot.unionByName(cold.select(*hot.columns))
