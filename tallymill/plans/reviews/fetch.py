"""Fetch each product's last page of reviews, which contains its oldest review.

This takes two requests: the initial one returns the page count, and the second fetches the last page.
Python only makes the calls; the responses are persisted and then parsed by Spark.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.functions.dates import midnight
from tallymill.functions.numeric import null_to_zero
from tallymill.operators.dedupe import top_n_per_key
from tallymill.operators.joins import join_null_safe
from tallymill.operators.skew import join_skewed
from tallymill.plans.reviews import client
from tallymill.plans.reviews.responses import DATA, FAILED, parse_responses
from tallymill.sources import storage
from tallymill.sources.warehouse import Outputs
from tallymill.sources.workspace import materialize, new_temp_path

MAX_CONCURRENCY = 4096
_ID_EPOCH = date(2020, 1, 1)


@dataclass(frozen=True)
class ReviewService:
    """Client, retry and rate-limit settings for the review service.

    Each of the ``concurrency`` tasks makes calls sequentially, pausing before each one. Responses are
    persisted about every ``wave_size`` requests, which limits the requests repeated after an executor
    loss or an interrupted run. ``prepare`` can add request columns that ``fetch`` needs.
    """

    fetch: client.Fetch
    attempts: int = 5
    pause_seconds: float = 5.0
    concurrency: int = 4
    wave_size: int | None = 2_000
    prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests

    def __post_init__(self) -> None:
        if self.attempts < 1 or not 1 <= self.concurrency <= MAX_CONCURRENCY:
            raise ValueError(
                f"a service needs at least one attempt and 1 to {MAX_CONCURRENCY} concurrent calls"
            )


def build_replay_service(responses: DataFrame, attempts: int = 5) -> ReviewService:
    """Build a service that replays the recorded responses for each product and page in order, one per attempt."""
    request_keys = ["product_id", "page_num"]

    def attach_recorded_responses(requests: DataFrame) -> DataFrame:
        matched = join_skewed(
            responses, requests, request_keys, "left_semi", null_safe=True
        )
        deduplicated = matched.select(
            *request_keys, *client.ServiceResponse._fields
        ).distinct()
        earliest = top_n_per_key(
            deduplicated, request_keys, [F.asc("response_id")], attempts
        )
        response_struct = F.struct(
            "response_id", "http_status", "payload", "fetched_at"
        )
        recorded = earliest.groupBy(request_keys).agg(
            F.sort_array(F.collect_list(response_struct)).alias("recorded")
        )
        return join_null_safe(requests, recorded, request_keys, "left")

    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    return ReviewService(
        client.fetch_recorded,
        attempts,
        pause_seconds=0,
        concurrency=min(parallelism, MAX_CONCURRENCY),
        wave_size=None,
        prepare=attach_recorded_responses,
    )


def fetch_last_pages(
    pending: DataFrame, service: ReviewService, store: Outputs
) -> DataFrame:
    """Return the ``outcome``, ``attempts`` and final response for each product flagged ``needs_fetch``.

    The result is read from ``store``, so evaluating it never calls the service. Rerunning with the
    same store sends only the requests that have no stored response.
    """
    products = pending.filter("needs_fetch").select("product_id")
    initial_responses = _fetch_responses(
        products.withColumn("page_num", F.lit(None).cast("int")),
        service,
        store,
        "opening_pages",
    )
    last_page_requests = initial_responses.select(
        "product_id", F.col("total_page").alias("page_num")
    ).dropna()
    last_page_responses = _fetch_responses(
        last_page_requests, service, store, "last_pages"
    )

    response_struct = F.struct(
        "outcome", "page_num", *client.ServiceResponse._fields
    ).alias("answer")
    # An initial response with reviews is final only if it has no page count, which counts as a failure.
    fallback_outcome = F.when(F.col("outcome") == DATA, FAILED).otherwise(
        F.col("outcome")
    )
    first = (
        initial_responses.withColumn("outcome", fallback_outcome)
        .select("product_id", "attempts", response_struct)
        .alias("first")
    )
    second = last_page_responses.select(
        "product_id", "attempts", response_struct
    ).alias("second")
    final_responses = first.join(second, "product_id", "left").select(
        "product_id",
        F.coalesce("second.answer", "first.answer").alias("answer"),
        (F.col("first.attempts") + null_to_zero("second.attempts")).alias("attempts"),
    )
    return final_responses.select("product_id", "answer.*", "attempts").withColumn(
        "response_id", F.when(F.col("outcome") != FAILED, F.col("response_id"))
    )


def _fetch_responses(
    requests: DataFrame, service: ReviewService, store: Outputs, table_name: str
) -> DataFrame:
    """Fetch and persist any missing responses, then return the parsed responses for all requests.

    Each batch is written to its own table, so its cost does not grow with the number of earlier batches.
    """
    existing = _read_stored_responses(store, table_name)
    pending = (
        requests
        if existing is None
        else requests.join(existing, "product_id", "left_anti")
    )
    for batch in _split_into_batches(pending, service.wave_size):
        store.table(f"{uuid.uuid4().hex}/{table_name}").replace(
            _call_service(batch, service)
        )
    responses = _read_stored_responses(store, table_name)
    if existing is not None:
        responses = responses.join(requests, "product_id", "left_semi")
    return parse_responses(responses).withColumn(
        "product_id", F.col("asked_product_id")
    )


def _read_stored_responses(store: Outputs, table_name: str) -> DataFrame | None:
    tables = (
        store.table(f"{batch_id}/{table_name}")
        for batch_id in storage.list_dir(store.spark, store.folder)
    )
    paths = [
        table.location(version) for table in tables for version in table.live_versions()
    ]
    return store.spark.read.parquet(*paths) if paths else None


def _split_into_batches(
    requests: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield one or more batches of about ``batch_size`` requests. Each batch scans only its own directory."""
    if batch_size is None:
        yield requests
        return
    spark = requests.sparkSession
    requests = materialize(requests, "requests")
    num_batches = math.ceil(requests.count() / batch_size)
    temp_dir = new_temp_path(spark, "waves")
    if num_batches <= 1:
        yield requests
        return
    batched = requests.withColumn("wave", F.pmod(F.xxhash64("product_id"), num_batches))
    batched.repartition("wave").write.partitionBy("wave").parquet(temp_dir)
    for entry in storage.list_dir(spark, temp_dir):
        if entry.startswith("wave="):
            yield spark.read.schema(requests.schema).parquet(
                storage.join(temp_dir, entry)
            )


def _call_service(requests: DataFrame, service: ReviewService) -> DataFrame:
    fetch_partition = partial(
        client.answer_requests,
        fetch=service.fetch,
        attempts=service.attempts,
        pause_seconds=service.pause_seconds,
    )
    responses = (
        service.prepare(requests)
        .repartition(service.concurrency, "product_id")
        .mapInArrow(
            fetch_partition,
            from_arrow_schema(client.RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
        )
    )
    # Each task fetches sequentially, so the timestamp and partition ID form a unique, increasing ID.
    micros_since_epoch = F.timestamp_diff(
        "MICROSECOND", midnight(_ID_EPOCH), F.col("fetched_at")
    )
    generated_id = micros_since_epoch * MAX_CONCURRENCY + F.spark_partition_id()
    return responses.withColumn("response_id", F.coalesce("response_id", generated_id))
