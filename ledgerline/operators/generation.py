"""Model calls in batch, reply validation, usage roll-ups and rule-based anomaly flags.

``batch_generate`` is the only place where Python runs per row: one model
call per prompt inside ``mapInPandas``, with one client per partition.  Its
result is written once to a table and everything else (accepted insights,
rejects, counts) is derived from that table, so later actions never call the
model again.  A journal beside that table tells a retried task what its failed
attempt has sent and which answers it got, so each request is sent at most
once per run.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import sys
import uuid
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.models import ClientFactory, ModelClient, RateLimitedError

CALL_COLUMNS = "reply string, model string, input_tokens bigint, output_tokens bigint, stop_reason string, error string"


def request_id(run_id: str, key: object, prompt: str) -> str:
    """Stable id of one model request: the MD5 of ``run_id|key|prompt``."""
    return hashlib.md5(f"{run_id}|{key}|{prompt}".encode("utf-8")).hexdigest()


def is_rate_limited(exc: BaseException) -> bool:
    """True for a refusal for rate: ``RateLimitedError`` or an error carrying HTTP status 429.

    Classes are matched by name because a package shipped to executors by
    value carries its own copy of ``RateLimitedError``.
    """
    names = {cls.__name__ for cls in type(exc).__mro__}
    return bool(names & {RateLimitedError.__name__, "RateLimitError"}) or getattr(exc, "status_code", None) == 429


def _journal_fs(path: str):
    """Filesystem and path for the journal folder (local paths and URIs)."""
    from pyarrow import fs as pafs

    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return pafs.LocalFileSystem(), path[len(prefix):]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


_GROUP = 50


class _Journal:
    """What the attempts of one task have sent, in a shared folder.

    Before a group of requests is sent, a file with their ids claims them; a
    second file holds the replies.  Files appear under their final name only
    when complete.  A claimed request without a reply may have reached the
    service, so it counts as failed and is not sent again.
    """

    def __init__(self, folder: str | None):
        self.fs, self.folder = _journal_fs(folder) if folder else (None, None)
        self.known: dict[str, dict] = {}
        if self.fs is None:
            return
        from pyarrow import fs as pafs

        self.fs.create_dir(self.folder, recursive=True)
        files = [f.path for f in self.fs.get_file_info(pafs.FileSelector(self.folder))]
        for kind in (".sent", ".replies"):
            for path in files:
                if path.endswith(kind):
                    self.known.update(self._read(path))

    def _read(self, path: str) -> dict[str, dict]:
        with self.fs.open_input_stream(path) as f:
            content = f.read()
        try:
            return json.loads(content)
        except ValueError:  # damaged: its requests keep the state that the other files give them
            return {}

    def write(self, kind: str, records: dict[str, dict]) -> None:
        if self.fs is None:
            return
        path = f"{self.folder.rstrip('/')}/{uuid.uuid4().hex}"
        with self.fs.open_output_stream(f"{path}.part") as f:
            f.write(json.dumps(records).encode("utf-8"))
        self.fs.move(f"{path}.part", f"{path}.{kind}")


def _failed(error: str, model: str | None) -> dict:
    return {"reply": None, "model": model, "input_tokens": None, "output_tokens": None, "stop_reason": None, "error": error}


def _ask(client: ModelClient, system: str, prompt: str, rid: str) -> dict:
    model = getattr(client, "model", None)
    try:
        r = client.generate(system, prompt, rid)
    except Exception as exc:
        return _failed("rate_limited" if is_rate_limited(exc) else "api_error", model)
    return {
        "reply": r.text,
        "model": model,
        "input_tokens": r.input_tokens,
        "output_tokens": r.output_tokens,
        "stop_reason": r.stop_reason,
        "error": None,
    }


def _call_partition(
    batches: Iterator[pd.DataFrame], factory: ClientFactory, system: str, key: str, run_id: str, journal: str | None
) -> Iterator[pd.DataFrame]:
    client = None
    book = _Journal(journal)
    for pdf in batches:
        ids = [request_id(run_id, k, prompt) for k, prompt in zip(pdf[key].tolist(), pdf["prompt"].tolist())]
        unsent = {rid: prompt for rid, prompt in zip(ids, pdf["prompt"].tolist()) if rid not in book.known}
        if unsent and client is None:
            client = factory()
        for group in itertools.batched(unsent.items(), _GROUP):
            book.write("sent", {rid: _failed("api_error", getattr(client, "model", None)) for rid, _ in group})
            replies = {rid: _ask(client, system, prompt, rid) for rid, prompt in group}
            book.write("replies", replies)
            book.known.update(replies)
        result = pdf.drop(columns=["prompt"]).reset_index(drop=True)
        calls = pd.DataFrame(
            [book.known[rid] for rid in ids], columns=["reply", "model", "input_tokens", "output_tokens", "stop_reason", "error"]
        )
        for c in ("input_tokens", "output_tokens"):
            calls[c] = calls[c].astype("Int64")
        yield pd.concat([result, calls], axis=1)


def _ship_package() -> None:
    """Let executors unpickle this package's functions even where it is not installed."""
    cloudpickle.register_pickle_by_value(sys.modules["ledgerline"])


def batch_generate(
    prompts: DataFrame,
    client_factory: ClientFactory,
    system_prompt: str,
    output_path: str,
    run_id: str = "run",
    key: str = "user_id",
    max_concurrency: int | None = None,
) -> DataFrame:
    """Call the model once per prompt row and add the results to the table at ``output_path``.

    Keys that already have a result there, failed or not, are not sent again,
    so repeating a call with the same path costs nothing.  Speculative
    execution would send requests twice and is refused.

    ``prompts`` has the key column, ``prompt`` and any pass-through columns.
    Output columns: the key and pass-through columns, then reply, model,
    input_tokens, output_tokens, stop_reason and error (NULL, ``rate_limited``
    or ``api_error``).  One failing row never fails the others.
    Rows are spread by key and prompt over ``max_concurrency`` partitions
    (default: the session's shuffle partitions), so a retried task meets the
    rows of its journal, and the number of partitions caps how many tasks call
    the service at once.  The returned DataFrame reads the whole table.
    """
    _ship_package()
    spark = prompts.sparkSession
    passthrough = prompts.drop("prompt")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in passthrough.schema.fields) + ", " + CALL_COLUMNS
    partitions = max_concurrency or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise ValueError("model calls need spark.speculation=false: a speculative task would send its requests again")
    try:
        answered = spark.read.schema(schema).parquet(output_path).select(key)
        prompts = prompts.join(answered, key, "left_anti").select(*prompts.columns)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    source = prompts.repartition(partitions, key, "prompt")
    journal = f"{output_path}.journal"
    factory = client_factory

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = f"{journal}/{partitions}-{TaskContext.get().partitionId()}"
        return _call_partition(batches, factory, system_prompt, key, run_id, own)

    source.mapInPandas(call, schema).write.mode("append").parquet(output_path)
    return spark.read.schema(schema).parquet(output_path)


def parse_insight(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Validate replies as a JSON object with string ``title`` and ``body``.

    Adds ``title``, ``body`` and ``error``: ``empty_reply`` (NULL, empty or
    blank), ``invalid_json`` (not a JSON object), ``invalid_fields`` (title or
    body missing or not a JSON string), else NULL.  Extra keys are ignored and
    long titles are accepted; title and body are NULL whenever error is set.
    Anything but blanks before or after the object makes the reply invalid.
    """
    reply = F.col(reply_col)
    # The parser stops after the first complete value.  Inside an array that ends with the reply's own digest, the
    # digest is only found in second place when the whole reply is one value.
    digest = F.sha2(reply, 256)
    envelope = F.try_parse_json(F.concat(F.lit("["), reply, F.lit(',"'), digest, F.lit('"]')))
    parsed = F.when(F.try_variant_get(envelope, "$[1]", "string") == digest, F.variant_get(envelope, "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(False))

    def is_string(field: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.variant_get(parsed, f"$.{field}", "variant")) == "STRING", F.lit(False))

    error = (
        F.when(reply.isNull() | (F.regexp_replace(reply, r"\s", "") == ""), F.lit("empty_reply"))
        .when(~is_object, F.lit("invalid_json"))
        .when(~(is_string("title") & is_string("body")), F.lit("invalid_fields"))
    )
    with_error = replies.withColumn("error", error)
    return with_error.withColumn(
        "title", F.when(F.col("error").isNull(), F.try_variant_get(parsed, "$.title", "string"))
    ).withColumn("body", F.when(F.col("error").isNull(), F.try_variant_get(parsed, "$.body", "string")))


def model_usage(calls: DataFrame) -> DataFrame:
    """Calls and token sums per (model, stop_reason); NULL stop reasons form their own group."""
    return calls.groupBy("model", "stop_reason").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
    )


TREND_FACTOR = Decimal("1.5")
PEER_PCT = Decimal("150")


def spend_anomalies(context: DataFrame, trend_factor: Decimal = TREND_FACTOR, peer_pct: Decimal = PEER_PCT) -> DataFrame:
    """Rule-based spend spikes per context row; never NULL.

    ``vs_trend``: latest spend above ``trend_factor`` × the mean of the series
    points before the newest (at least two points).  ``vs_peers``:
    ``pct_of_peer`` above ``peer_pct``.  Compared exactly, without dividing:
    ``spend × (n − 1) > factor × sum(earlier)``.
    """
    series = F.col("monthly_spend_6m")
    n = F.size(series)
    earlier = F.slice(series, 1, F.greatest(n - 1, F.lit(1)))
    earlier_sum = F.aggregate(earlier, F.lit(Decimal("0.00")).cast("decimal(32,2)"), lambda acc, p: (acc + p["spend"]).cast("decimal(32,2)"))
    vs_trend = (
        F.col("last_month_spend").isNotNull()
        & series.isNotNull()
        & (n >= 2)
        & (F.col("last_month_spend") * (n - 1) > F.lit(trend_factor) * earlier_sum)
    )
    vs_peers = F.col("pct_of_peer").isNotNull() & (F.col("pct_of_peer") > F.lit(peer_pct))
    return context.select(
        "user_id",
        F.coalesce(vs_trend, F.lit(False)).alias("vs_trend"),
        F.coalesce(vs_peers, F.lit(False)).alias("vs_peers"),
    )
