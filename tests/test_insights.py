"""Reply validation, the insight log, batch runs and chat, with offline clients."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.models import ModelReply, RateLimitedError, StubModelClient, stub_client_factory
from ledgerline.operators import context as ctx
from ledgerline.operators import generation, marts, prompts
from ledgerline.plans import insight_runs
from ledgerline.sources.insight_log import InsightLog
from tests.builders import frame, golden

RUN_TIME = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)


def test_parse_insight_reasons(spark):
    replies = [
        (1, '{"title": "Spend is steady", "body": "Your spend held."}', None),
        (2, "", "empty_reply"),
        (3, "   \n ", "empty_reply"),
        (4, None, "empty_reply"),
        (5, "not json at all", "invalid_json"),
        (6, "[1, 2]", "invalid_json"),
        (7, '{"title": 7, "body": "x"}', "invalid_fields"),
        (8, '{"title": "only a title"}', "invalid_fields"),
        (9, '{"title": "' + "t" * 120 + '", "body": "b", "extra": 1}', None),
        (10, '{"title": null, "body": "b"}', "invalid_fields"),
    ]
    df = spark.createDataFrame(replies, "insight_id long, reply string, expected string")
    rows = generation.parse_insight(df).collect()
    for r in rows:
        assert r["error"] == r["expected"], r["insight_id"]
        if r["error"] is None:
            assert r["title"] == json.loads(r["reply"])["title"]
        else:
            assert r["title"] is None and r["body"] is None


class FlakyClient:
    """Made-up failures keyed on the user id in the prompt text."""

    model = "flaky"

    def generate(self, system, prompt, request_id):
        if "user 1" in prompt:
            raise RateLimitedError("slow down")
        if "user 2" in prompt:
            raise RuntimeError("boom")
        if "user 3" in prompt:
            return ModelReply("no json here", 3, 3, "end_turn")
        return StubModelClient("flaky").generate(system, prompt, request_id)


def flaky_factory():
    return FlakyClient()


@pytest.fixture(scope="module")
def context(spark):
    t = golden(spark)
    spending = marts.monthly_spending(t["transactions"], t["accounts"], t["categories"])
    cashflow = marts.monthly_cashflow(t["transactions"], t["accounts"], t["categories"])
    net_worth = marts.net_worth_monthly(t["account_balances"], t["accounts"])
    variance = marts.budget_variance(t["budgets"], spending)
    peers = marts.peer_comparison(cashflow, t["users"])
    return ctx.user_context(t["users"], cashflow, spending, variance, net_worth, peers, t["categories"])


def _empty_log(spark, path):
    log = InsightLog(spark, path)
    log.initialize(frame(spark, "insights", []))
    return log


def test_prompts_render_values(context):
    text = {r["user_id"]: r["prompt"] for r in prompts.prompt_monthly(context).collect()}
    assert "600.00" in text[1] and "2026-05-01" in text[1]
    assert '[{"category":"Housing","spend":300.00},{"category":"Food","spend":300.00}]' in text[1]
    assert "n/a" in text[4]
    assert "200.00" not in text[1].split("Net worth")[1].split("\n")[0]  # the sixth-newest value is not shown


def test_run_skips_failures_and_repeat_is_noop(spark, context, scratch):
    log = _empty_log(spark, f"{scratch}/log")
    run = insight_runs.run_insights(context, flaky_factory, log, "run-a", RUN_TIME, "monthly")
    assert (run.generated, run.total) == (1, 4)
    reasons = {r["user_id"]: r["reason"] for r in run.rejects.collect()}
    assert reasons == {1: "rate_limited", 2: "api_error", 3: "invalid_json"}
    stored = log.read().collect()
    assert [(r["user_id"], r["period_month"].isoformat(), r["model"]) for r in stored] == [(4, "2026-05-01", "flaky")]
    again = insight_runs.run_insights(context, flaky_factory, log, "run-a", RUN_TIME, "monthly")
    assert again.accepted.count() == 1 and log.read().count() == 1
    insight_runs.run_insights(context, flaky_factory, log, "run-b", RUN_TIME, "monthly")
    assert log.read().count() == 2


def test_insight_id_is_md5_prefix(spark, scratch):
    import hashlib

    log = _empty_log(spark, f"{scratch}/log")
    rows = spark.createDataFrame(
        [(10000001, "monthly", dt.date(2026, 6, 1), "t", "b", "stub")],
        "user_id long, insight_type string, period_month date, title string, body string, model string",
    )
    (row,) = log.append(rows, "run-1", RUN_TIME).collect()
    assert row["insight_id"] == int(hashlib.md5(b"run-1|10000001|monthly").hexdigest()[:15], 16)


def test_single_user_run_raises(spark, context, scratch):
    log = _empty_log(spark, f"{scratch}/log")
    with pytest.raises(insight_runs.InsightRunError):
        insight_runs.run_user_insight(context, 2, flaky_factory, log, "r", RUN_TIME)
    with pytest.raises(LookupError):
        insight_runs.run_user_insight(context, 999, flaky_factory, log, "r", RUN_TIME)
    assert log.read().count() == 0
    (row,) = insight_runs.run_user_insight(context, 4, flaky_factory, log, "r", RUN_TIME).collect()
    assert row["user_id"] == 4 and log.read().count() == 1


def test_repeated_run_asks_and_appends_nothing(spark, context, scratch):
    log = _empty_log(spark, f"{scratch}/log")
    first = insight_runs.run_insights(context, flaky_factory, log, "run-a", RUN_TIME)
    again = insight_runs.run_insights(context, stub_client_factory(), log, "run-a", RUN_TIME)  # the service has recovered
    assert (again.generated, again.total) == (first.generated, first.total) == (1, 4)
    assert log.read().count() == 1
    assert {r["model"] for r in log.read().collect()} == {"flaky"}


class CountingClient:
    """Fails the test if it is ever asked anything."""

    model = "never"

    def generate(self, system, prompt, request_id):
        raise AssertionError("the journal should have answered this request")


def test_retried_partition_reuses_journal(scratch):
    import pandas as pd

    batch = pd.DataFrame({"user_id": [1, 2], "prompt": ["a", "b"]})
    journal = f"{scratch}/journal"
    first = list(generation._call_partition(iter([batch]), stub_client_factory(), "sys", "user_id", "r", journal))
    again = list(generation._call_partition(iter([batch]), CountingClient, "sys", "user_id", "r", journal))
    assert first[0]["reply"].tolist() == again[0]["reply"].tolist()


class KilledClient:
    """Ends the task in the middle of a call, as a lost executor does."""

    model = "killed"

    def generate(self, system, prompt, request_id):
        raise KeyboardInterrupt


def test_interrupted_requests_are_not_sent_again(scratch):
    import pandas as pd

    journal = f"{scratch}/journal"
    batch = pd.DataFrame({"user_id": [1, 2], "prompt": ["a", "b"]})
    with pytest.raises(KeyboardInterrupt):
        list(generation._call_partition(iter([batch]), KilledClient, "sys", "user_id", "r", journal))
    (retried,) = generation._call_partition(iter([batch]), CountingClient, "sys", "user_id", "r", journal)
    assert retried["error"].tolist() == ["api_error", "api_error"]


def test_damaged_journal_file_does_not_stop_the_job(scratch):
    import pandas as pd

    journal = Path(scratch) / "journal"
    batch = pd.DataFrame({"user_id": range(120), "prompt": [f"p{i}" for i in range(120)]})
    list(generation._call_partition(iter([batch]), stub_client_factory(), "sys", "user_id", "r", str(journal)))
    replies = sorted(journal.glob("*.replies"))
    assert len(replies) == 3  # many prompts a file
    replies[0].write_text('{"half')  # deliberately damaged
    (retried,) = generation._call_partition(iter([batch]), CountingClient, "sys", "user_id", "r", str(journal))
    assert retried["error"].isna().sum() in (70, 100) and len(retried) == 120


def test_chat_validation(spark, context, scratch):
    # Made-up chat questions, including invalid ids and an over-long question.
    questions = spark.createDataFrame(
        [
            (1, 1, "How did I do?", None),
            (2, 0, "Hi", None),
            (3, -5, "Hi", None),
            (4, 1, "", None),
            (5, 1, " ", None),
            (6, 1, "x" * 2001, None),
            (7, 999, "Who am I?", None),
        ],
        "question_id long, user_id long, question string, asked_at timestamp",
    )
    checked = {r["question_id"]: r for r in prompts.prompt_chat(questions, context).collect()}
    assert {k: v["error"] for k, v in checked.items()} == {
        1: None, 2: "invalid_user_id", 3: "invalid_user_id", 4: "invalid_question", 5: None, 6: "invalid_question", 7: "unknown_user"
    }
    assert "How did I do?" in checked[1]["prompt"] and checked[2]["prompt"] is None
    run = insight_runs.chat_answers(questions, context, stub_client_factory(), "chat", f"{scratch}/chat")
    assert sorted(r["question_id"] for r in run.answers.collect()) == [1, 5]
    assert run.rejects.count() == 5


def test_spend_anomalies(spark):
    rows = [
        (1, Decimal("300.00"), [("2026-01-01", "100.00"), ("2026-02-01", "300.00")], None),
        (2, Decimal("150.00"), [("2026-01-01", "100.00"), ("2026-02-01", "150.00")], "151.0"),
        (3, None, None, None),
    ]
    df = spark.createDataFrame(
        [(u, s, [(dt.date.fromisoformat(m), Decimal(v)) for m, v in (p or [])] if p else None,
          Decimal(pct) if pct else None) for u, s, p, pct in rows],
        "user_id long, last_month_spend decimal(22,2), monthly_spend_6m array<struct<month:date,spend:decimal(22,2)>>, pct_of_peer decimal(22,1)",
    )
    got = {r["user_id"]: (r["vs_trend"], r["vs_peers"]) for r in generation.spend_anomalies(df).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (False, False)}


def test_model_usage_groups_null_stop_reason(spark):
    calls = spark.createDataFrame(
        [("m", "end_turn", 1, 2), ("m", "end_turn", 3, 4), ("m", None, None, None)],
        "model string, stop_reason string, input_tokens long, output_tokens long",
    )
    got = {(r["model"], r["stop_reason"]): (r["calls"], r["input_tokens"], r["output_tokens"]) for r in generation.model_usage(calls).collect()}
    assert got == {("m", "end_turn"): (2, 4, 6), ("m", None): (1, 0, 0)}


def test_insight_view_sees_appends(spark, scratch):
    from ledgerline.sources.insight_log import register_insights_view

    log = _empty_log(spark, f"{scratch}/log")
    register_insights_view(spark, log.path, "live_insights")
    assert spark.table("live_insights").count() == 0
    rows = spark.createDataFrame(
        [(7, "anomaly", None, "t", "b", "stub")],
        "user_id long, insight_type string, period_month date, title string, body string, model string",
    )
    log.append(rows, "run-x", RUN_TIME)
    assert spark.table("live_insights").where(F.col("period_month").isNull()).count() == 1


def test_prompts_show_only_their_fields(spark, context):
    anomaly = {r["user_id"]: r["prompt"] for r in prompts.prompt_anomaly(context).collect()}[1]
    for shown in ("600.00", "450.01", "133.3", '["Food"]', '{"month":"2026-04-01","spend":80.00}', '{"category":"Housing","spend":300.00}'):
        assert shown in anomaly
    for hidden in ("1000.00", "550.00", "350.00", "mid", "2026-05-01\n"):
        assert hidden not in anomaly
    advice = {r["user_id"]: r["prompt"] for r in prompts.prompt_recommendation(context).collect()}
    assert all(u in advice for u in (1, 2, 3, 4))  # every user, overruns or not
    for shown in ('["Food"]', "600.00", "1000.00", '{"category":"Food","spend":300.00}'):
        assert shown in advice[1]
    for hidden in ("450.01", "550.00", "133.3"):
        assert hidden not in advice[1]
    assert "n/a" in advice[2]  # no overruns: the list is NULL
    monthly = {r["user_id"]: r["prompt"] for r in prompts.prompt_monthly(context).collect()}[1]
    for shown in ("mid", "2026-05-01", "1000.00", "600.00", "400.00", "Housing", "550.00", "350.00", "450.01", "133.3"):
        assert shown in monthly
    assert "200.00" not in monthly.replace('"spend":200.00', "")  # the sixth-newest net worth is not shown


def test_replies_with_more_than_one_object_are_invalid(spark):
    good = '{"title": "a", "body": "b"}'  # made-up model replies
    replies = [good, f" {good}\n", f"{good} hope this helps", good + good, f"{good}, {good}", good + "]", f"{good}, 0]", f"Sure: {good}", "[1]"]
    rows = spark.createDataFrame(list(enumerate(replies)), "insight_id long, reply string")
    found = {r["insight_id"]: r["error"] for r in generation.parse_insight(rows).collect()}
    assert found == {0: None, 1: None} | {i: "invalid_json" for i in range(2, len(replies))}
