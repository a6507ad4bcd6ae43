"""The marketplace sender, with the network call replaced; addresses and tokens are made up."""

from __future__ import annotations

import io
import json
from email.message import Message
from urllib.error import HTTPError, URLError

import pytest
from shelfwise.sinks.market import client_token

ADDRESSES = {"discount": "https://a.example/prices", "merge": "https://a.example/cards", "sale": "https://b.example/p"}
TOKENS = {"discount": "t1", "merge": "t1", "sale": "t2"}


def fake_network():
    """A call that answers with what it was sent, fails for merges and has no connection for sales."""

    class Reply(io.BytesIO):
        status = 200

    def call(request, timeout):
        if "cards" in request.full_url:
            raise HTTPError(request.full_url, 429, "slow down", Message(), io.BytesIO("позже".encode()))
        if request.full_url.startswith("https://b.example/p"):
            raise URLError("no route")
        headers = dict(request.header_items())
        sent = [request.get_method(), request.full_url, headers, (request.data or b"").decode(), timeout]
        return Reply(json.dumps({"sent": sent, "access_token": "abc"}).encode())

    return call


def test_token_for_client_credentials():
    asked = []

    def call(request, timeout):
        asked.append(request.full_url)
        return fake_network()(request, timeout)

    assert client_token("https://b.example/token", "me", "s 1", call=call) == "abc"
    assert asked == ["https://b.example/token?grant_type=client_credentials&client_id=me&client_secret=s+1"]
    with pytest.raises(RuntimeError, match="429"):
        client_token("https://a.example/cards", "me", "s", call=call)
