"""Test review fetching and loading. Services are stubbed, so no test uses the network."""

import io
import json
import uuid
from collections import Counter
from datetime import date
from pathlib import Path
from urllib import error, parse

import pytest
from pyspark import TaskContext
from tallymill.plans.reviews import client, fetch
from tests.review_samples import make_envelope, make_page, make_product
from tests.support import query, table, values

RUN_DATE = date(2022, 9, 6)


@pytest.fixture
def calls(tmp_path) -> Path:
    """Return the directory where the stub service logs each call as a ``product_id.partition_id.uuid`` file."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    return calls_dir


def count_calls_by(field_index: int, calls_dir: Path) -> Counter:
    return Counter(path.name.split(".")[field_index] for path in calls_dir.iterdir())


def make_review_service(
    calls_dir: Path, failing_product_id: str = "down", **options
) -> fetch.ReviewService:
    empty_payload = make_envelope(make_page())
    first_page_payload = make_envelope(
        make_page({"id": "new", "feedbackDate": "2022-09-01"}, total_pages=4)
    )
    last_page_payload = make_envelope(
        make_page({"id": "old", "feedbackDate": "2021-01-01"}, total_pages=4)
    )

    def fake_fetch(request, attempt):
        product_id = request["product_id"]
        (
            calls_dir
            / f"{product_id}.{TaskContext.get().partitionId()}.{uuid.uuid4().hex}"
        ).touch()
        if product_id == failing_product_id:
            raise TimeoutError
        if product_id == "busy" and attempt < 5:
            return client.ServiceResponse(429, None)
        if product_id == "quiet":
            return client.ServiceResponse(200, empty_payload)
        return client.ServiceResponse(
            200, {None: first_page_payload, 4: last_page_payload}[request["page_num"]]
        )

    return fetch.ReviewService(fake_fetch, pause_seconds=0, **options)


def test_http_client_builds_requests_and_sleeps_before_each_attempt(monkeypatch):
    call_log = []

    def fake_urlopen(url, timeout):
        call_log.append(dict(parse.parse_qsl(parse.urlsplit(url).query)))
        if len(call_log) == 2:
            raise error.HTTPError(url, 500, "made up for the test", None, io.BytesIO())
        response = io.BytesIO("好".encode())
        response.status = 200
        return response

    monkeypatch.setattr(client.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(client, "sleep", call_log.append)
    # The URL and API key are dummy test values.
    fetcher = client.HttpFetcher("https://reviews.invalid/list?key=made-up")
    result = client.fetch_with_retries(
        {"product_id": "a&b", "page_num": 3}, fetcher, attempts=5, pause_seconds=1.5
    )
    assert (result["http_status"], result["payload"], result["attempts"]) == (
        200,
        "好",
        2,
    )
    assert (
        call_log
        == [1.5, {"key": "made-up", "num_iid": "a&b", "sort": "2", "page_num": "3"}] * 2
    )
    fetcher({"product_id": "c", "page_num": None}, 1)
    assert "page_num" not in call_log[-1]
