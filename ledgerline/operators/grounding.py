"""Checking the figures that insights state against the context they were written from.

A figure is an amount (with a currency sign, a decimal point or at least three digits) or a percentage.  Small whole numbers
such as "3 budgets" and years are not.  A figure is supported when a value of the context rounds to it, so "$1,200" and
"1.2k" are fine for 1,234.56, within five percent.  Signs are left out, as texts turn them into words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIGURE = r"(?<![\w.,-])[$€£]?\s?\d{1,3}(?:,\d{3})+(?:\.\d+)?(?:\s?%|[kKmM]\b)?|(?<![\w.,-])[$€£]?\s?\d+(?:\.\d+)?(?:\s?%|[kKmM]\b)?"
_YEAR = r"^(19|20)\d\d$"
_NUMBER = "decimal(24,6)"


def stated_figures(text: Column) -> Column:
    """The figures in a text as (said, value, unit, is_percent); ``unit`` is what the last digit that is not a filling 0 counts."""
    found = F.regexp_extract_all(text, F.lit(_FIGURE), F.lit(0))

    def parsed(said: Column) -> Column:
        digits = F.regexp_replace(said, r"[^0-9.]", "")
        scale = F.when(F.lower(said).endswith("k"), F.lit(1_000)).when(F.lower(said).endswith("m"), F.lit(1_000_000)).otherwise(F.lit(1))
        decimals = F.length(F.regexp_extract(digits, r"\.(\d+)$", 1))
        zeros = F.length(F.regexp_extract(digits, r"^\d*?(0*)$", 1))
        unit = F.when(digits.contains("."), F.pow(F.lit(10.0), -decimals)).otherwise(F.pow(F.lit(10.0), zeros)) * scale
        return F.struct(F.trim(said).alias("said"), (digits.cast(_NUMBER) * scale).cast(_NUMBER).alias("value"), unit.cast(_NUMBER).alias("unit"), said.endswith("%").alias("is_percent"))

    def counts(f: Column) -> Column:
        sure = f["said"].rlike(r"[$€£%.,kKmM]")
        return (sure | (f["value"] >= 100)) & ~f["said"].rlike(_YEAR)

    return F.filter(F.transform(found, parsed), counts)


def context_figures(context: DataFrame) -> DataFrame:
    """user_id, latest_month and the amounts and percentages that a context row supports, with plain differences and shares."""
    series, parts = F.transform("monthly_spend_6m", lambda m: m["spend"]), F.transform("category_breakdown", lambda c: c["spend"])
    previous = F.try_element_at(series, F.lit(-2))
    spend, peers, income = F.col("last_month_spend"), F.col("peer_avg_spend"), F.col("last_month_income")
    single = ["last_month_income", "last_month_spend", "last_month_net", "top_category_spend", "net_worth_latest", "net_worth_6m_ago", "net_worth_6m_change", "peer_avg_spend"]
    one_by_one = F.array(*[F.col(c).cast(_NUMBER) for c in single], (spend - peers).cast(_NUMBER), (spend - previous).cast(_NUMBER))

    def share(part: Column, whole: Column) -> Column:
        return F.try_divide(part.cast("double") * 100, whole.cast("double")).cast(_NUMBER)

    percents = F.array(
        F.col("pct_of_peer").cast(_NUMBER),
        (F.col("pct_of_peer") - 100).cast(_NUMBER),
        share(F.col("last_month_net"), income),
        share(spend, income),
        share(spend - previous, previous),
        share(F.col("net_worth_6m_change"), F.col("net_worth_6m_ago")),
    )
    none = F.array().cast(f"array<{_NUMBER}>")

    def listed(values: Column) -> Column:
        return F.coalesce(values.cast(f"array<{_NUMBER}>"), none)

    def sizes(values: Column) -> Column:
        return F.transform(F.array_compact(values), lambda v: F.abs(v))

    return context.select(
        "user_id",
        "latest_month",
        sizes(F.concat(one_by_one, listed(series), listed(parts))).alias("amounts"),
        sizes(F.concat(percents, listed(F.transform(parts, lambda p: share(p, spend))))).alias("percentages"),
    )


def insight_grounding(insights: DataFrame, context: DataFrame) -> DataFrame:
    """Insights about the context's month that state figures it does not support, with those figures as written.

    Insights of other months, or of users without a context row, cannot be judged by this context and are left out.
    """
    text = F.concat_ws("\n", "title", "body")
    known = context_figures(context).withColumnRenamed("latest_month", "period_month")
    judged = insights.select("insight_id", "user_id", "insight_type", "period_month", stated_figures(text).alias("figures")).where(F.size("figures") > 0)

    def supported(f: Column) -> Column:
        near = F.least(f["unit"] / 2, f["value"] * F.lit(0.05).cast("decimal(3,2)"))
        near = F.greatest(near, F.lit("0.005").cast("decimal(4,3)"))
        values = F.when(f["is_percent"], F.col("percentages")).otherwise(F.col("amounts"))
        return F.exists(values, lambda v: F.abs(v - f["value"]) <= near)

    unsupported = F.transform(F.filter("figures", lambda f: ~supported(f)), lambda f: f["said"])
    joined = judged.join(known, ["user_id", "period_month"]).select("insight_id", "user_id", "insight_type", "period_month", unsupported.alias("unsupported"))
    return joined.where(F.size("unsupported") > 0)
