"""Reading source tables under their declared schemas.

A table named ``name`` lives at ``<base>/<name>.parquet`` (a single file or a
directory of part files).  ``read_table`` reads the file's own schema from
its footer, checks it against the declared one and projects the declared
columns in declared order.  Column pruning and filter pushdown still reach the
Parquet scan because the check adds nothing but casts that Catalyst folds away
when the types already agree.

Spark takes the schema of a directory from one of its files and fills a column
that another file lacks with NULL.  So the files of a directory are checked by a
Spark job first: it reads them with a default for absent columns that no real
value equals, and asks for the rows that have it.  Column statistics rule out
every row group of a complete file, so only footers are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import ALL_TABLES


class SchemaMismatchError(ValueError):
    """A source file does not carry the declared columns and types."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _widens(found: T.DataType | None, declared: T.DataType) -> bool:
    """True when every value of ``found`` is exactly representable as ``declared``."""
    if found == declared:
        return True
    if type(found) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(found)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(found, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return found.scale <= declared.scale and (found.precision - found.scale) <= (
            declared.precision - declared.scale
        )
    if isinstance(found, T.TimestampNTZType) and isinstance(declared, T.TimestampType):
        return True
    return False


def schema_problems(found: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable list of declared columns that are missing or incompatible."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _widens(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def _as_declared(df: DataFrame, name: str, found: T.DataType, declared: T.DataType) -> Column:
    col = F.col(name)
    if found == declared:
        return col
    if isinstance(found, T.TimestampNTZType):
        # A zone-less timestamp is taken as UTC wall-clock time.
        session_zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
        return F.convert_timezone(F.lit("UTC"), F.lit(session_zone), col).cast("timestamp").alias(name)
    return col.cast(declared).alias(name)


def conform(df: DataFrame, declared: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``declared``, raising ``SchemaMismatchError`` on a mismatch."""
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaMismatchError(f"{table}: " + "; ".join(problems))
    found = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[_as_declared(df, f.name, found[f.name], f.dataType) for f in declared.fields])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# What a column that is absent from a file reads as, by type; no value of a ledger lies there.
_ABSENT = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7976931348623157E308D",
    "string": "'\U0010ffff absent'",
    "date": "DATE '0001-01-02'",
    "timestamp": "TIMESTAMP '0001-01-02 00:00:00'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-02 00:00:00'",
}


def _absent_value(data_type: T.DataType) -> str | None:
    if isinstance(data_type, T.DecimalType):
        return f"CAST('-{'9' * (data_type.precision - data_type.scale)}' AS {data_type.simpleString()})"
    return _ABSENT.get(data_type.simpleString())


def _with_default(field: T.StructField, data_type: T.DataType, default: str) -> T.StructField:
    return T.StructField(field.name, data_type, True, {"EXISTS_DEFAULT": default, "CURRENT_DEFAULT": default})


def _files_without(spark: SparkSession, path: str, fields: list[T.StructField]) -> DataFrame:
    """(column, file) of the files under ``path`` in which a column of ``fields`` is absent."""
    defaults = {f.name: _absent_value(f.dataType) for f in fields}
    rows = spark.read.schema(T.StructType([_with_default(f, f.dataType, defaults[f.name]) for f in fields])).parquet(path)
    absent = [F.when(F.col(f.name) == F.expr(defaults[f.name]), F.lit(f.name)) for f in fields]
    some = reduce(lambda a, b: a | b, [F.col(f.name) == F.expr(defaults[f.name]) for f in fields])
    found = rows.where(some).select(F.explode(F.array_compact(F.array(*absent))).alias("column"), F.col("_metadata.file_path").alias("file"))
    return found.distinct()


def _files_without_flag(spark: SparkSession, path: str, field: T.StructField) -> DataFrame:
    """The same for a boolean column, which has no value to spare: an absent one is all true or all false, as its default says."""
    both = [
        spark.read.schema(T.StructType([_with_default(field, field.dataType, default)])).parquet(path)
        .groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count_if(F.col(field.name)).alias(default))
        for default in ("true", "false")
    ]
    return both[0].join(both[1], "file").where(F.col("true") != F.col("false")).select(F.lit(field.name).alias("column"), "file")


def check_files(spark: SparkSession, path: str, found: T.StructType, declared: T.StructType, table: str = "table") -> None:
    """Raises ``SchemaMismatchError``, naming a file, if one under ``path`` lacks a declared column or has it in another type."""
    types = {f.name: f.dataType for f in found.fields}
    read_as = [T.StructField(f.name, types[f.name] if _widens(types.get(f.name), f.dataType) else f.dataType) for f in declared.fields]
    parts = [_files_without_flag(spark, path, f) for f in read_as if isinstance(f.dataType, T.BooleanType)]
    parts.append(_files_without(spark, path, [f for f in read_as if _absent_value(f.dataType)]))
    try:
        bad = reduce(DataFrame.union, parts).groupBy("column").agg(F.min("file").alias("file"), F.count("*").alias("n")).orderBy("column").collect()
    except Exception as error:
        mismatch = next((line for line in str(error).splitlines() if "PARQUET_COLUMN_DATA_TYPE_MISMATCH" in line), None)
        if mismatch is None:
            raise
        problems = [*schema_problems(found, declared), mismatch.partition("] ")[2]]
        raise SchemaMismatchError(f"{table}: {'; '.join(problems)}") from error
    if bad:
        raise SchemaMismatchError(f"{table}: " + "; ".join(f"missing column {r['column']} in {r['n']} files, such as {r['file']}" for r in bad))


# File schemas already checked in this process, by application id, path and what
# the path held: its files, or for a single file its modification time and size.
# A footer read costs a small Spark job, which dominates the planning of short
# queries; replaced files change the key, and the cached schema is re-checked
# against the declaration each time.
_FILE_SCHEMAS: dict[tuple, T.StructType] = {}


def _session_key(spark: SparkSession) -> str:
    """The application id, or the session's identity where no SparkContext is exposed."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return f"session-{id(spark)}"


def _file_stamp(path: str) -> tuple | None:
    """(modification time, size) of a single file, or None when it cannot be read cheaply."""
    try:
        from pyarrow import fs as pafs

        if path.startswith("file:"):
            filesystem, local = pafs.LocalFileSystem(), path[len("file:"):].lstrip("/")
            local = "/" + local
        elif "://" in path:
            filesystem, local = pafs.FileSystem.from_uri(path)
        else:
            filesystem, local = pafs.LocalFileSystem(), path
        info = filesystem.get_file_info(local)
        return (info.mtime_ns, info.size) if info.type == pafs.FileType.File else None
    except Exception:
        return None


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` under its declared schema."""
    return read_files(spark, table_path(base, name), schema if schema is not None else ALL_TABLES[name], name)


def read_files(spark: SparkSession, path: str, declared: T.StructType, name: str = "table") -> DataFrame:
    """Read the file or directory ``path`` under ``declared``; any file that does not fit is an error."""
    stamp = _file_stamp(path)
    if stamp is not None and (_session_key(spark), path, stamp) in _FILE_SCHEMAS:
        return conform(spark.read.schema(_FILE_SCHEMAS[_session_key(spark), path, stamp]).parquet(path), declared, name)
    raw = spark.read.parquet(path)
    files = raw.inputFiles() if stamp is None else []
    key = (_session_key(spark), path, stamp or hash(tuple(sorted(files))))
    if len(files) > 1 and (key, declared.json()) not in _FILE_SCHEMAS:
        check_files(spark, path, raw.schema, declared, name)
        _FILE_SCHEMAS[key, declared.json()] = raw.schema
    if stamp is not None:
        _FILE_SCHEMAS[key] = raw.schema
    return conform(raw, declared, name)


class Ledger:
    """Lazily opened source tables of one data folder.

    ``Ledger(spark, base).transactions`` returns the transactions DataFrame
    under its declared schema; each table is opened once per instance.
    ``tables`` gives tables that lie elsewhere.
    """

    def __init__(self, spark: SparkSession, base: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self.table(name)
        raise AttributeError(name)
