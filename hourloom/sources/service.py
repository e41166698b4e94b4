"""Call a remote service from Spark tasks, with retries and rate limiting."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame

from hourloom.schemas import INT, TEXT, struct

_TIMEOUT_S = 60


def http_get(url: str) -> str:
    """Fetch `url` and return the response body as text."""
    with urllib.request.urlopen(url, timeout=_TIMEOUT_S) as response:
        return response.read().decode(errors="replace")


def _is_retryable(error: Exception) -> bool:
    if not isinstance(error, urllib.error.HTTPError):
        return True
    return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500


@dataclass(frozen=True)
class ServiceClient:
    """Rate-limited HTTP client. `requests_per_second` is the total limit across all `connections`.

    Connection errors and HTTP 429 and 5xx responses are retried with exponential backoff, starting
    at `backoff_s`. Other HTTP errors are not retried.
    """

    requests_per_second: float = 5.0
    connections: int = 4
    attempts: int = 5
    backoff_s: float = 0.2
    get: Callable[[str], str] = http_get

    def ask(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's `url`, adding its `body` or `error` and the number of `attempts`.

        Every action on the result resends the requests, so write it once and read it back.
        """
        response_schema = struct(requests.schema, body=TEXT, error=TEXT, attempts=INT)
        return requests.repartition(self.connections, "url").mapInArrow(
            self._ask_all, response_schema
        )

    def _ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                body, error, attempts = self.fetch(url)
                yield (
                    batch.slice(index, 1)
                    .append_column("body", pa.array([body], pa.string()))
                    .append_column("error", pa.array([error], pa.string()))
                    .append_column("attempts", pa.array([attempts], pa.int32()))
                )

    def fetch(self, url: str) -> tuple[str | None, str | None, int]:
        """Fetch `url` within the per-connection rate limit and return `(body, error, attempts)`."""
        for attempt in range(1, self.attempts + 1):
            next_request_at = (
                time.monotonic() + self.connections / self.requests_per_second
            )
            try:
                return self.get(url), None, attempt
            except (OSError, HTTPException) as error:
                if attempt == self.attempts or not _is_retryable(error):
                    return None, str(error), attempt
                time.sleep(self.backoff_s * 2 ** (attempt - 1))
            finally:
                time.sleep(max(0.0, next_request_at - time.monotonic()))
        raise ValueError("a service needs at least one attempt")
