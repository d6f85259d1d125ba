"""Model-call jobs against a brute-force run of the same offline client in plain Python."""

from __future__ import annotations

import json
import re

from ledgerline.models import StubModelClient
from ledgerline.operators.prompts import CHAT_SYSTEM_PROMPT, INSIGHT_SYSTEM_PROMPT
from ledgerline.plans import jobs
from tests.compare import assert_same_rows


def test_batch_generate_equals_direct_calls(spark, sf001):
    client = StubModelClient()
    expected = []
    for r in jobs.prompt_monthly(spark, sf001).collect():
        reply = client.generate(INSIGHT_SYSTEM_PROMPT, r["prompt"], "")
        expected.append((r["user_id"], reply.text, client.model, reply.input_tokens, reply.output_tokens, reply.stop_reason, None))
    got = jobs.batch_generate(spark, sf001)
    assert got.columns == ["user_id", "reply", "model", "input_tokens", "output_tokens", "stop_reason", "error"]
    assert_same_rows(got.collect(), expected, "batch_generate")


def test_chat_answers_equal_direct_calls(spark, sf001):
    client = StubModelClient()
    expected = []
    for r in jobs.prompt_chat(spark, sf001).collect():
        if r["error"] is None:
            answer = re.sub(r"^\s+|\s+$", "", client.generate(CHAT_SYSTEM_PROMPT, r["prompt"], "").text)
            expected.append((r["question_id"], r["user_id"], r["question"], answer, client.model))
    assert_same_rows(jobs.chat_answers(spark, sf001).collect(), expected, "chat_answers")


def test_stub_replies_parse_as_insights(spark, sf001):
    for r in jobs.batch_generate(spark, sf001).select("reply").collect():
        parsed = json.loads(r["reply"])
        assert isinstance(parsed["title"], str) and isinstance(parsed["body"], str)
