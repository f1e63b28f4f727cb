"""Executor-side Python client for the crawl: calls the review service with retries.

This module imports nothing from the package and is pickled by value with the tasks, so the package
does not need to be installed on the executors.
"""

import logging
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from time import sleep
from typing import Any, NamedTuple
from urllib import error, parse, request

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ServiceResponse(NamedTuple):
    """A response from the service. Recorded responses also carry their ID and fetch timestamp."""

    http_status: int | None
    payload: str | None
    response_id: int | None = None
    fetched_at: datetime | None = None


NO_RESPONSE = ServiceResponse(None, None)

# Takes a request (``product_id`` and ``page_num``, null on the initial request) and a 1-based attempt number.
Fetch = Callable[[Mapping[str, Any], int], ServiceResponse]

RESPONSE_SCHEMA = pa.schema(
    {
        "product_id": pa.string(),
        "page_num": pa.int32(),
        "attempts": pa.int32(),
        "http_status": pa.int32(),
        "payload": pa.string(),
        "response_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
    }
)


@dataclass(frozen=True)
class HttpFetcher:
    """HTTP client for the live service at ``endpoint``, whose query string may contain credentials."""

    endpoint: str
    timeout_seconds: float = 30.0

    def __call__(self, wanted: Mapping[str, Any], attempt: int) -> ServiceResponse:
        # API parameters: num_iid is the product ID, sort=2 means newest first, and page_num is the page.
        params = {
            "num_iid": wanted["product_id"],
            "sort": "2",
            "page_num": wanted["page_num"],
        }
        query_string = parse.urlencode(
            {name: value for name, value in params.items() if value is not None}
        )
        url = f"{self.endpoint}{'&' if '?' in self.endpoint else '?'}{query_string}"
        try:
            with request.urlopen(url, timeout=self.timeout_seconds) as response:
                return ServiceResponse(
                    response.status, response.read().decode("utf-8", "replace")
                )
        except error.HTTPError as http_error:
            return ServiceResponse(http_error.code, None)


def fetch_recorded(wanted: Mapping[str, Any], attempt: int) -> ServiceResponse:
    """Replay the responses in the request's ``recorded`` field in order, one per attempt."""
    responses = wanted["recorded"] or []
    return (
        ServiceResponse(**responses[attempt - 1])
        if attempt <= len(responses)
        else NO_RESPONSE
    )


def answer_requests(
    batches: Iterator[pa.RecordBatch], fetch: Fetch, attempts: int, pause_seconds: float
) -> Iterator[pa.RecordBatch]:
    """Send requests sequentially and yield the final response to each in ``RESPONSE_SCHEMA`` batches."""
    for batch in batches:
        responses = [
            fetch_with_retries(row, fetch, attempts, pause_seconds)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA)


def fetch_with_retries(
    wanted: Mapping[str, Any], fetch: Fetch, attempts: int, pause_seconds: float
) -> dict[str, Any]:
    """Call the service until it returns HTTP 200, up to ``attempts`` times. Exceptions count as failed attempts."""
    for attempt in range(1, attempts + 1):
        if pause_seconds:
            sleep(pause_seconds)
        try:
            response = fetch(wanted, attempt)
        except Exception as exc:
            logging.getLogger(__name__).warning(
                "product %s: %s", wanted["product_id"], type(exc).__name__
            )
            response = NO_RESPONSE
        if response.http_status == 200:
            break
    return {
        **response._asdict(),
        "product_id": wanted["product_id"],
        "page_num": wanted["page_num"],
        "attempts": attempt,
        "fetched_at": response.fetched_at or datetime.now(UTC).replace(tzinfo=None),
    }
