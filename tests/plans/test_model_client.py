"""Tests for ChatEndpoint using a fake endpoint, API key and responses. No network requests are made."""

import io
import json
import urllib.error
import urllib.request

import pytest

from freightlens.plans.defects.model_client import ChatEndpoint

ENDPOINT = ChatEndpoint(
    "https://models.invalid/chat", "small", attempts=4, first_pause_seconds=0
)


def status(code):
    return urllib.error.HTTPError(ENDPOINT.url, code, "made up", {}, None)


@pytest.fixture
def service(monkeypatch):
    """Provide a helper that mocks urlopen to raise the given errors in order, then succeed. It returns the request log."""

    def patch_urlopen(*errors):
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            if len(requests) <= len(errors):
                raise errors[len(requests) - 1]
            return io.BytesIO(
                json.dumps(
                    {"choices": [{"message": {"content": "the reply"}}]}
                ).encode()
            )

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return patch_urlopen


def test_sends_full_prompt_with_api_key(service, monkeypatch):
    monkeypatch.setenv(ENDPOINT.key_variable, "not-a-real-key")
    requests, prompt = service(), "Größe " * 10_000
    assert ENDPOINT(prompt) == "the reply"
    body = json.loads(requests[0].data)
    assert (body["model"], body["messages"][0]["content"]) == ("small", prompt)
    assert requests[0].get_header("Authorization") == "Bearer not-a-real-key"


def test_retries_rate_limits_and_transient_errors(service):
    service(status(429), status(503), TimeoutError())
    assert ENDPOINT("note") == "the reply"


@pytest.mark.parametrize(
    ("code", "calls"), [(503, ENDPOINT.attempts), (401, 1), (404, 1)]
)
def test_raises_on_persistent_outage_or_misconfiguration(service, code, calls):
    requests = service(*[status(code)] * 10)
    with pytest.raises(urllib.error.HTTPError):
        ENDPOINT("note")
    assert len(requests) == calls


def test_rejected_prompt_returns_error_payload_without_raising(service):
    service(status(413))
    assert json.loads(ENDPOINT("note"))["error"]["status"] == 413
