"""Sending requests to the marketplace APIs over HTTPS.

Addresses and credentials come from the caller; nothing is sent before
``responses.deliver`` calls the sender on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

TIMEOUT_SECONDS = 60

Send = Callable[[str, str, str], tuple[int, str]]


def market_sender(
    addresses: dict[str, str], tokens: dict[str, str], timeout: float = TIMEOUT_SECONDS, call: Callable = urlopen
) -> Send:
    """A sender that posts each request's body to the address of its kind.

    ``addresses`` and ``tokens`` are given by request kind (``discount``, ``merge``,
    ``sale``). An error reply is a reply too: its code and text are returned. A
    call that gets no reply raises, and a kind without an address does as well.
    """

    def send(kind: str, request_id: str, body: str) -> tuple[int, str]:
        if kind not in addresses:
            raise ValueError(f"no address for requests of kind {kind}")
        headers = {"Content-Type": "application/json", "Authorization": f"Bearer {tokens[kind]}"}
        request = Request(addresses[kind], data=body.encode(), headers=headers, method="POST")
        return _reply(call, request, timeout)

    return send


def client_token(
    address: str, client_id: str, client_secret: str, timeout: float = TIMEOUT_SECONDS, call: Callable = urlopen
) -> str:
    """Exchange client credentials for the access token that marketplace B asks for."""
    query = {"grant_type": "client_credentials", "client_id": client_id, "client_secret": client_secret}
    status, text = _reply(call, Request(f"{address}?{urlencode(query)}"), timeout)
    if status != 200:
        raise RuntimeError(f"no access token: {status} {text}")
    return json.loads(text)["access_token"]


def _reply(call: Callable, request: Request, timeout: float) -> tuple[int, str]:
    try:
        with call(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", "replace")
    except HTTPError as error:
        with error:
            return error.code, error.read().decode("utf-8", "replace")
