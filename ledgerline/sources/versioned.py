"""Tables published as immutable versions.

Each write goes to a new folder ``<root>/<table>/version=<id>`` and becomes
current when a row naming it is added to the manifest ``<root>/_manifest``
(one small dataset per publication).
Spark commits an append only when its job succeeds, so publishing is atomic:
readers see either the previous version or the new one, never a half-written
table, and a table that is not published keeps its previous version.  Tables
published in one step become current together, and a reader that opens them with
``read_all`` looks at the manifest once, so it never mixes two steps.  Nothing
is deleted; old versions stay until an operator expires them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("published_ns", T.LongType()),
    ]
)


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTables:
    """A folder of versioned tables with an append-only manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def table_path(self, name: str, version: str, layer: str | None = None) -> str:
        prefix = f"{self.root}/{layer}" if layer else self.root
        return f"{prefix}/{name}/version={version}"

    def write(self, name: str, df: DataFrame, version: str, layer: str | None = None, partition_by: Sequence[str] = ()) -> str:
        """Write one version of a table (not yet current); returns its path."""
        path = self.table_path(name, version, layer)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def publish(self, entries: list[tuple[str, str | None, str, str, int]]) -> None:
        """Make versions current: ``(table, layer, version, path, row_count)`` each."""
        if not entries:
            return
        now = time.time_ns()
        rows = [(t, layer, v, p, int(n), now) for t, layer, v, p, n in entries]
        # Each publication is its own small dataset, so concurrent publishers never share a commit folder.
        entry = f"{self.manifest_path}/{now:020d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(entry)

    def manifest(self) -> DataFrame:
        """All publications so far; the folder has to hold at least one."""
        return (
            self.spark.read.schema(MANIFEST_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(self.manifest_path)
        )

    def current(self) -> DataFrame:
        """The current version of every published table."""
        newest = self.manifest().groupBy("table_name").agg(
            F.max_by(F.struct("layer", "version", "path", "row_count"), F.struct("published_ns", "version")).alias("c")
        )
        return newest.select("table_name", "c.layer", "c.version", "c.path", "c.row_count")

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """The current versions of several tables, as they were at one moment."""
        wanted = list(names)
        paths = {r["table_name"]: r["path"] for r in self.current().where(F.col("table_name").isin(wanted)).collect()}
        missing = [n for n in wanted if n not in paths]
        if missing:
            raise LookupError(f"no published version under {self.root} of {', '.join(missing)}")
        return {n: self.spark.read.parquet(paths[n]) for n in wanted}

    def current_path(self, name: str) -> str | None:
        row = self.current().where(F.col("table_name") == name).select("path").first()
        return None if row is None else row["path"]

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"table {name} has no published version under {self.root}")
        return self.spark.read.parquet(path)
