"""Insight and chat jobs: prompt, generate once, validate, append.

A run renders one prompt per context row, calls the model once per row
(``batch_generate`` keeps the calls of each run id beside the log), validates
the replies and appends the accepted insights to the log.  Repeating a run id
uses the stored calls, failures included: it asks the model nothing for users
already asked, and appends nothing new.  Failed users are
skipped and reported in the rejects; a single-user run raises instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.models import ClientFactory
from ledgerline.operators.generation import batch_generate, parse_insight
from ledgerline.operators.prompts import CHAT_SYSTEM_PROMPT, INSIGHT_SYSTEM_PROMPT, PROMPTS, prompt_chat
from ledgerline.operators.serving import UnknownUserError, parse_user_ids
from ledgerline.schemas import INSIGHT_TYPES
from ledgerline.sources.insight_log import InsightLog


class InsightRunError(RuntimeError):
    """A single-user insight could not be generated or stored."""


@dataclass
class InsightRun:
    """Outcome of a batch insight run."""

    accepted: DataFrame
    rejects: DataFrame
    generated: int
    total: int


def _calls(context: DataFrame, insight_type: str, client_factory: ClientFactory, run_id: str, log: InsightLog) -> DataFrame:
    if insight_type not in INSIGHT_TYPES:
        raise ValueError(f"unknown insight type {insight_type!r}")
    prompts = PROMPTS[insight_type](context, "latest_month")
    path = f"{log.path.rstrip('/')}-calls/{insight_type}-{hashlib.md5(run_id.encode('utf-8')).hexdigest()}"
    calls = batch_generate(prompts, client_factory, INSIGHT_SYSTEM_PROMPT, path, run_id=run_id)
    return parse_insight(calls.withColumnRenamed("error", "call_error")).withColumn(
        "reason", F.coalesce(F.col("call_error"), F.col("error"))
    )


def _log_rows(parsed: DataFrame, insight_type: str) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "user_id",
        F.lit(insight_type).alias("insight_type"),
        F.col("latest_month").alias("period_month"),
        "title",
        "body",
        "model",
    )


def run_insights(
    context: DataFrame,
    client_factory: ClientFactory,
    log: InsightLog,
    run_id: str,
    run_time: dt.datetime,
    insight_type: str = "monthly",
    user_ids: list[object] | None = None,
) -> InsightRun:
    """Generate one insight of ``insight_type`` per context user and append the accepted ones.

    ``period_month`` is the context's global latest month.  Rejects carry the
    user and the reason (a call error class or a validation error).
    """
    wanted = F.lit(True) if user_ids is None else F.col("user_id").isin(parse_user_ids(user_ids))
    parsed = _calls(context.where(wanted), insight_type, client_factory, run_id, log).where(wanted)
    accepted = log.append(_log_rows(parsed, insight_type), run_id, run_time)
    rejects = parsed.where(F.col("reason").isNotNull()).select("user_id", "reason")
    counts = parsed.agg(F.count_if(F.col("reason").isNull()).alias("ok"), F.count(F.lit(1)).alias("n")).first()
    return InsightRun(accepted, rejects, int(counts["ok"]), int(counts["n"]))


def run_user_insight(
    context: DataFrame,
    user_id: object,
    client_factory: ClientFactory,
    log: InsightLog,
    run_id: str,
    run_time: dt.datetime,
    insight_type: str = "monthly",
) -> DataFrame:
    """Generate and store exactly one insight for one user; any failure raises and appends nothing."""
    (uid,) = parse_user_ids([user_id])
    own = F.col("user_id") == uid
    parsed = _calls(context.where(own), insight_type, client_factory, run_id, log).where(own)
    rows = parsed.select("user_id", "reason").collect()
    if not rows:
        raise UnknownUserError(f"unknown user id {uid}")
    if rows[0]["reason"] is not None:
        raise InsightRunError(f"insight for user {uid} failed: {rows[0]['reason']}")
    return log.append(_log_rows(parsed, insight_type), run_id, run_time)


@dataclass
class ChatRun:
    answers: DataFrame
    rejects: DataFrame


def chat_answers(
    questions: DataFrame,
    context: DataFrame,
    client_factory: ClientFactory,
    run_id: str,
    work_dir: str,
) -> ChatRun:
    """Answer each valid question from the asker's context; nothing is stored in the log.

    Every question is answered on its own, with no history.  Rejected
    questions and failed calls go to the rejects with their reason.
    """
    checked = prompt_chat(questions, context)
    valid = checked.where(F.col("error").isNull()).select("question_id", "user_id", "question", "prompt")
    calls = batch_generate(valid, client_factory, CHAT_SYSTEM_PROMPT, f"{work_dir}/calls", run_id=run_id, key="question_id")
    answers = calls.where(F.col("error").isNull()).select(
        "question_id", "user_id", "question", F.regexp_replace(F.col("reply"), r"^\s+|\s+$", "").alias("answer"), "model"
    )
    rejects = checked.where(F.col("error").isNotNull()).select("question_id", "user_id", F.col("error").alias("reason")).unionByName(
        calls.where(F.col("error").isNotNull()).select("question_id", "user_id", F.col("error").alias("reason"))
    )
    return ChatRun(answers, rejects)
