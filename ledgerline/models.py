"""Language-model clients used by the insight and chat jobs.

A client is created on each executor by a picklable, zero-argument factory,
once per partition, and answers one prompt at a time.  It raises
``RateLimitedError`` when the service refuses for rate and any other exception
for other failures; the batch job records those as error classes instead of
failing.  ``StubModelClient`` is a deterministic offline client whose reply is
a pure function of the prompt.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol


class RateLimitedError(RuntimeError):
    """The model service refused the call for rate."""


@dataclass(frozen=True)
class ModelReply:
    text: str | None
    input_tokens: int | None
    output_tokens: int | None
    stop_reason: str | None


class ModelClient(Protocol):
    model: str

    def generate(self, system: str, prompt: str, request_id: str) -> ModelReply:
        """Answer one prompt.  ``request_id`` is stable across retries of the same request."""


ClientFactory = Callable[[], ModelClient]


class StubModelClient:
    """Offline client: the reply is a JSON object derived from the prompt's MD5.

    Token counts are whitespace-separated word counts of the prompt and the
    reply, and the stop reason is always ``end_turn``.
    """

    def __init__(self, model: str = "stub-model"):
        self.model = model

    def generate(self, system: str, prompt: str, request_id: str) -> ModelReply:
        digest = hashlib.md5(prompt.encode("utf-8")).hexdigest()
        text = json.dumps({"title": f"Insight {digest[:8]}", "body": f"Summary of the month, reference {digest}."})
        return ModelReply(text, len(prompt.split()), len(text.split()), "end_turn")


def stub_client_factory(model: str = "stub-model") -> ClientFactory:
    """A factory for ``StubModelClient`` that pickles by reference."""
    return _StubFactory(model)


@dataclass(frozen=True)
class _StubFactory:
    model: str

    def __call__(self) -> StubModelClient:
        return StubModelClient(self.model)
