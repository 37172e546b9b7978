"""Client for calling a language model from executors.

This module is pickled by value and shipped with each task, so executors do not need the library
installed. It must therefore not import any other freightlens module.
"""

import json
import os
import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The service rejected this specific prompt, e.g. because it is too long. Other prompts may still succeed.
_REJECTED_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)
_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for a chat-completions HTTP endpoint.

    The API key is read on the executor from the environment variable named by ``key_variable``, so it
    never appears in a query plan, log or table.
    """

    url: str
    name: str
    key_variable: str = "FREIGHTLENS_MODEL_KEY"
    timeout_seconds: float = 60.0
    attempts: int = 6
    first_pause_seconds: float = 1.0

    def __call__(self, prompt: str) -> str:
        """Return the model's reply, or a JSON error object if the service rejects the prompt.

        Transient errors are retried with exponential backoff and jitter. If retries are exhausted, or the
        URL or API key is wrong, the error is raised so the job cannot succeed with a table of failed replies.
        """
        attempt = 1
        while True:
            try:
                return self._send(prompt)
            except OSError as error:
                status = (
                    error.code if isinstance(error, urllib.error.HTTPError) else None
                )
                if status in _REJECTED_STATUSES:
                    return json.dumps(
                        {"error": {"status": status, "detail": str(error)}}
                    )
                is_retryable = (
                    status is None
                    or status in _RETRYABLE_STATUSES
                    or status >= HTTPStatus.INTERNAL_SERVER_ERROR
                )
                if not is_retryable or attempt >= self.attempts:
                    raise
            time.sleep(
                self.first_pause_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
            )
            attempt += 1

    def _send(self, prompt: str) -> str:
        body = {
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
            "response_format": {"type": "json_object"},
            "temperature": 0,
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(self.key_variable):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def query_model(
    prompts: DataFrame, model: Callable[[str], str], num_tasks: int, calls_per_task: int
) -> DataFrame:
    """Map (``defect_reason``, ``prompt``) rows to (``defect_reason``, ``classification``) rows using the model.

    At most ``num_tasks * calls_per_task`` requests run concurrently. Tune these to stay within
    the service's rate limit.
    """

    def query_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                yield batch[["defect_reason"]].assign(
                    classification=list(pool.map(model, batch["prompt"]))
                )

    repartitioned = prompts.repartition(num_tasks, "defect_reason")
    return repartitioned.mapInPandas(
        query_partition, "defect_reason string, classification string"
    )
