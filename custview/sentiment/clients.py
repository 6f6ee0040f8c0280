"""Clients for a hosted language model. A client is called on the executors, once per request."""

from __future__ import annotations

import http.client
import json
import os
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from custview.session import register_pickle_by_value

MODEL_URL_SETTING = "spark.custview.model.url"

# Takes the JSON request body and returns the JSON response body.
Client = Callable[[str], str]

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class HttpClient:
    """Posts requests to ``url``, with a bearer token from the executor environment variable named by ``token_variable``."""

    url: str
    token_variable: str = "CUSTVIEW_MODEL_TOKEN"
    timeout_seconds: float = 60

    def __call__(self, body: str) -> str:
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if token := os.environ.get(self.token_variable):
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode(errors="replace")


def with_retries(
    client: Client, max_attempts: int = 3, first_pause_seconds: float = 1
) -> Client:
    """Wrap a client to retry network errors with exponential backoff.

    Once retries are exhausted, the call returns an error body. Raising would fail the Spark task
    and discard the responses it has already paid for.
    """

    def call_with_retries(body: str) -> str:
        last_error = None
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(first_pause_seconds * 2 ** (attempt - 1))
            try:
                return client(body)
            except (OSError, http.client.HTTPException) as error:
                last_error = str(error)
        return json.dumps({"message": last_error})

    return call_with_retries


def client_from_session(spark: SparkSession) -> Client | None:
    """Return a retrying client for the session's ``spark.custview.model.url``, or None if it is unset."""
    url = spark.conf.get(MODEL_URL_SETTING, None)
    return with_retries(HttpClient(url)) if url else None
