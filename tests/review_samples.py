"""Test data builders for review API responses. All reviews, users and error pages in the tests are synthetic."""

import json


def make_page(*reviews: dict, total_pages: int | str | None = 1) -> str:
    return json.dumps(
        {"totalPage": total_pages, "rateList": reviews}, ensure_ascii=False
    )


def make_envelope(body: object) -> str:
    return json.dumps({"showapi_res_body": {"ret_body": body}})


def make_response(
    response_num: int, body: object = None, product: str = "p", **overrides
) -> dict:
    """Build a successful response record for a final page, with ``overrides`` replacing the defaults."""
    metadata = {
        "response_id": response_num,
        "product_id": product,
        "run_date": "2022-09-05",
        "fetched_at": "2022-09-06T01:00:00",
    }
    return {
        **metadata,
        "page_num": 1,
        "http_status": 200,
        "payload": make_envelope(body),
        **overrides,
    }


def make_product(
    product_id: str, crawl_status: str | None = "0", create_date: str = "2022-09-05"
) -> dict:
    return {
        "product_id": product_id,
        "create_date": create_date,
        "review_crawled": crawl_status,
    }
