"""Prompt rendering from the per-user context.

Prompts are plain column expressions: each field is rendered by
``render_value`` (decimals keep their scale, dates are ISO, lists are JSON,
NULL is ``n/a``) and concatenated with fixed wording, so a prompt depends
only on its own row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import render_value

MAX_QUESTION_CHARS = 2000

# Shared system prompt for structured insights.
INSIGHT_SYSTEM_PROMPT = (
    "The message lists one household's figures and ends with a task. Put the result into a JSON object: "
    '"title" holds a headline of up to 80 characters, "body" the text. Send the object alone.'
)

# Shared system prompt for free-text chat answers.
CHAT_SYSTEM_PROMPT = (
    "A household member asks about their money, and the message lists their figures. Every amount in the reply has "
    "to come from that list. Where a figure is missing, name it instead of estimating."
)


def _template(df: DataFrame, parts: Sequence[str | tuple[str]]) -> Column:
    """Concatenate literal text and ``(field,)`` placeholders rendered from ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pieces = [render_value(F.col(p[0]), types[p[0]]) if isinstance(p, tuple) else F.lit(p) for p in parts]
    return F.concat(*pieces)


MONTHLY_FIELDS = (
    "user_id",
    "income_band",
    "latest_month",
    "last_month_income",
    "last_month_spend",
    "last_month_net",
    "top_category",
    "top_category_spend",
    "over_budget_count",
    "over_budget_categories",
    "net_worth_latest",
    "net_worth_6m_change",
    "peer_avg_spend",
    "pct_of_peer",
    "monthly_spend_6m",
    "category_breakdown",
)


def _monthly_parts() -> list[str | tuple[str]]:
    return [
        "Monthly review for user ", ("user_id",), " (income band ", ("income_band",), ").\n",
        "Month: ", ("latest_month",), "\n",
        "Income: ", ("last_month_income",), "; spend: ", ("last_month_spend",), "; net: ", ("last_month_net",), "\n",
        "Largest category: ", ("top_category",), " at ", ("top_category_spend",), "\n",
        "Budgets exceeded: ", ("over_budget_count",), " ", ("over_budget_categories",), "\n",
        "Net worth: ", ("net_worth_latest",), "; change over six snapshots: ", ("net_worth_6m_change",), "\n",
        "Band average spend: ", ("peer_avg_spend",), "; user at ", ("pct_of_peer",), "% of it\n",
        "Spend by month: ", ("monthly_spend_6m",), "\n",
        "Spend by category: ", ("category_breakdown",), "\n",
        "Task: pick the line that shaped this month most, explain it in two or three sentences, and set an amount "
        "to aim for next month.",
    ]


def prompt_monthly(context: DataFrame, *carried: str) -> DataFrame:
    """Monthly-insight prompt: every context field except ``net_worth_6m_ago``.  ``carried`` columns come along unchanged."""
    return context.select("user_id", *carried, _template(context, _monthly_parts()).alias("prompt"))


def prompt_anomaly(context: DataFrame, *carried: str) -> DataFrame:
    """Anomaly-review prompt: spend, peers, trend, breakdown and overruns only."""
    parts = [
        "Spending check for user ", ("user_id",), ".\n",
        "Spend this month: ", ("last_month_spend",), "; band average: ", ("peer_avg_spend",),
        " (", ("pct_of_peer",), "% of it)\n",
        "Spend by month: ", ("monthly_spend_6m",), "\n",
        "Spend by category: ", ("category_breakdown",), "\n",
        "Budgets exceeded in: ", ("over_budget_categories",), "\n",
        "Task: compare the latest month with the earlier ones and with the band average. List what stands out and by "
        "how much, or state that the month is in line with both.",
    ]
    return context.select("user_id", *carried, _template(context, parts).alias("prompt"))


def prompt_recommendation(context: DataFrame, *carried: str) -> DataFrame:
    """Budget-advice prompt for every user, overruns or not."""
    parts = [
        "Budget advice for user ", ("user_id",), ".\n",
        "Budgets exceeded in: ", ("over_budget_categories",), "\n",
        "Spend: ", ("last_month_spend",), "; income: ", ("last_month_income",), "\n",
        "Spend by category: ", ("category_breakdown",), "\n",
        "Task: choose the category where a lower limit would free the most money, and propose that limit with its reason.",
    ]
    return context.select("user_id", *carried, _template(context, parts).alias("prompt"))


PROMPTS = {
    "monthly": prompt_monthly,
    "anomaly": prompt_anomaly,
    "recommendation": prompt_recommendation,
}


def prompt_chat(questions: DataFrame, context: DataFrame) -> DataFrame:
    """Validate each question, attach the asker's context and render the chat prompt.

    ``error`` is ``invalid_user_id`` (id below 1), ``invalid_question`` (not 1
    to 2000 code points, nothing trimmed), ``unknown_user`` (no context row) or
    NULL; the prompt is NULL whenever ``error`` is set.
    """
    ctx = context.withColumn("_has_context", F.lit(True))
    joined = questions.select("question_id", "user_id", "question").join(ctx, "user_id", "left")
    parts: list[str | tuple[str]] = [
        "Question from user ", ("user_id",), ":\n", ("question",), "\n\n",
        "Month: ", ("latest_month",), "\n",
        "Income: ", ("last_month_income",), "; spend: ", ("last_month_spend",), "; net: ", ("last_month_net",), "\n",
        "Largest category: ", ("top_category",), " at ", ("top_category_spend",), "\n",
        "Budgets exceeded: ", ("over_budget_count",), " ", ("over_budget_categories",), "\n",
        "Net worth: ", ("net_worth_latest",), "; change over six snapshots: ", ("net_worth_6m_change",), "\n",
        "Share of band average spend: ", ("pct_of_peer",), "%\n",
        "Spend by category: ", ("category_breakdown",), "\n",
        "Spend by month: ", ("monthly_spend_6m",), "\n",
        "Task: reply to the question in at most five sentences.",
    ]
    length = F.char_length("question")
    error = (
        F.when(F.col("user_id") < 1, F.lit("invalid_user_id"))
        .when(F.col("question").isNull() | (length < 1) | (length > MAX_QUESTION_CHARS), F.lit("invalid_question"))
        .when(F.col("_has_context").isNull(), F.lit("unknown_user"))
    )
    return joined.select(
        "question_id",
        "user_id",
        "question",
        F.when(error.isNull(), _template(joined, parts)).alias("prompt"),
        error.alias("error"),
    )
