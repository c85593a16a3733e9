"""A scorer behind HTTP: posts each request as JSON and returns the answer's text."""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

# Takes url, body, headers and timeout in seconds; gives the HTTP status and the answer's text.
Transport = Callable[[str, bytes, dict[str, str], float], tuple[int, str]]


class Answer(str):
    """The text of an answer, with its HTTP status."""

    status: int


class ScorerError(Exception):
    """A failed call, with the HTTP status if there was an answer."""

    def __init__(self, message: str, status: int | None = None):
        super().__init__(message)
        self.status = status


class _StayHere(urllib.request.HTTPRedirectHandler):
    """Follows no redirect, since that would hand the key on to another address."""

    def redirect_request(self, *_):
        return None


def post(url: str, body: bytes, headers: dict[str, str], timeout: float) -> tuple[int, str]:
    request = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.build_opener(_StayHere).open(request, timeout=timeout) as answer:
            return answer.status, answer.read().decode()
    except urllib.error.HTTPError as e:
        return e.code, ""


class HttpScorer:
    """Posts scoring requests to ``base_url`` with ``conv_type_id`` in the query string and the key in a header.

    A call fails on a timeout, without a connection, on an HTTP status of 300 or more and on an answer that isn't
    JSON. The key appears in no error text, and not in the scorer's own description. ``transport`` may
    replace the network.
    """

    def __init__(self, base_url: str, key: str, conv_type_id: str, timeout: float = 30.0, transport: Transport = post):
        self.url = f"{base_url}?{urllib.parse.urlencode({'conv_type_id': conv_type_id})}"
        self.timeout, self._key, self._transport = timeout, key, transport

    def __repr__(self) -> str:
        return f"HttpScorer({self.url})"

    def for_batch(self, batch_id: int) -> Callable[[str], Answer]:
        """A scorer that marks its calls with the batch, so that they can be found in the service's log."""
        return lambda request: self(request, {"x-request-id": str(batch_id)})

    def __call__(self, request: str, headers: dict[str, str] | None = None) -> Answer:
        headers = {"Content-Type": "application/json", "x-api-key": self._key, **(headers or {})}
        try:
            status, text = self._transport(self.url, request.encode(), headers, self.timeout)
        except Exception as e:
            # The text of a transport's error might hold what was sent.
            raise ScorerError(f"No answer from {self.url} ({type(e).__name__})") from None
        if status >= 300:
            raise ScorerError(f"HTTP status {status} from {self.url}", status)
        try:
            json.loads(text)
        except ValueError:
            raise ScorerError(f"The answer from {self.url} isn't JSON", status) from None
        answer = Answer(text)
        answer.status = status
        return answer
