"""Test that streaming results match batch results regardless of arrival order, batching and restarts."""

import json
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallymill.definitions import load_definition
from tallymill.sources import tables
from tallymill.sources.warehouse import Inputs, Outputs
from tallymill.streaming import jobs, marketplace
from tests.review_samples import make_page, make_product, make_response
from tests.support import (
    assert_data_equal,
    append_input_file,
    get_physical_plan,
    query,
    table,
    values,
)

# Map each streaming job to its source tables and sink table.
STREAMS = {
    jobs.stream_lead_counts: (["crm_leads"], "daily_lead_counts"),
    jobs.stream_ad_spend: (["ad_reports"], "daily_ad_spend"),
    jobs.stream_deal_attribution: (["crm_leads", "crm_deals"], "conversions"),
    jobs.stream_counter_increments: (["product_stats"], "latest_increments"),
    jobs.stream_current_sku_prices: (["sku_stats"], "current_sku_prices"),
    jobs.stream_first_reviews: (["review_responses"], "waiting_first_reviews"),
}


def split_shuffled_rows(folder: str, table_name: str, num_splits: int) -> list:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    shuffled_indices = random.Random(table_name).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [
        arrow_table.take(shuffled_indices[offset::num_splits])
        for offset in range(num_splits)
    ]


@pytest.mark.parametrize("job", STREAMS)
def test_out_of_order_input_matches_batch_result_across_restarts(
    spark, rough_sample, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 2)
    source_names, sink_name = STREAMS[job]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_input_file(
        input_dir, "products", pq.read_table(f"{rough_sample}/products.parquet")
    )
    splits = {name: split_shuffled_rows(rough_sample, name, 4) for name in source_names}
    files_per_batch = 40 if job is jobs.stream_first_reviews else 1
    for split_indices in [0], [1, 2], [3], []:
        for name in source_names:
            for index in split_indices:
                append_input_file(input_dir, name, splits[name][index])
        assert_data_equal(
            job(spark, input_dir, output_dir, files_per_batch=files_per_batch),
            query(input_dir, load_definition(sink_name)),
        )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the write", "after the write"]
)
@pytest.mark.parametrize(
    "job", [job for job in STREAMS if job is not jobs.stream_deal_attribution]
)
def test_batch_replay_after_failure_is_idempotent(
    spark, tiny_sample, tmp_path, stop_at, job, after
):
    [source_name], sink_name = STREAMS[job]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_input_file(
        input_dir, "products", pq.read_table(f"{tiny_sample}/products.parquet")
    )
    for split in split_shuffled_rows(tiny_sample, source_name, 3):
        append_input_file(input_dir, source_name, split)
    files_per_batch = 10 if job is jobs.stream_first_reviews else 1
    stop_at(sink_name, after=after, skip=1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, input_dir, output_dir, files_per_batch=files_per_batch)
    assert_data_equal(
        job(spark, input_dir, output_dir, files_per_batch=files_per_batch),
        query(input_dir, load_definition(sink_name)),
    )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, job):
    append_input_file(tmp_path, "products", [])
    for name in STREAMS[job][0]:
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, tmp_path).collect() == []


def test_small_batch_writes_only_affected_keys(spark, tiny_sample, tmp_path):
    late_row = {
        "product_id": "p",
        "sku_id": "s",
        "extraction_date": "2022-01-01",
        "edition": "live",
    }
    for rows in pq.read_table(f"{tiny_sample}/sku_stats.parquet"), [late_row, late_row]:
        append_input_file(tmp_path / "in", "sku_stats", rows)
        jobs.stream_current_sku_prices(spark, tmp_path / "in", tmp_path / "out")
    sink = Outputs(spark, tmp_path / "out").table("current_sku_prices")
    assert (
        spark.read.parquet(f"{sink.path}/{sink.live_versions()[-1].folder}").count()
        == 1
    )


def test_date_partitioned_input_with_space_in_path(spark, tiny_sample, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out box"
    snapshots_df = Inputs(spark, tiny_sample).read("product_stats")
    for remainder in 2, 0, 1:
        batch_df = snapshots_df.filter(f"month(extraction_date) % 3 = {remainder}")
        batch_df.write.partitionBy("extraction_date").parquet(
            str(input_dir / "product_stats.parquet"), mode="append"
        )
        result_df = jobs.stream_counter_increments(spark, input_dir, output_dir)
    assert_data_equal(
        result_df, query(tiny_sample, load_definition("latest_increments"))
    )


def make_sales_snapshot(
    product_id: str | None, day: int | None, total_sales: int | None
) -> dict:
    return {
        "product_id": product_id,
        "extraction_date": day and date(2022, 5, day),
        "total_sales": total_sales,
    }


def test_increments_do_not_run_python_on_executors(spark, tmp_path, monkeypatch):
    plans, original_start = [], DataStreamWriter.start

    def capture_plan_and_start(writer: DataStreamWriter):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        return original_start(writer)

    monkeypatch.setattr(DataStreamWriter, "start", capture_plan_and_start)
    append_input_file(
        tmp_path,
        "product_stats",
        [make_sales_snapshot("p", 2, 10), make_sales_snapshot("p", 3, 14)],
    )
    assert values(jobs.stream_counter_increments(spark, tmp_path), "sales_delta") == [
        (4,)
    ]
    assert plans and not any("Pandas" in plan or "Python" in plan for plan in plans)


def test_increments_plan_has_single_shuffle_sort_and_group_limit():
    counters_df = marketplace.select_sales_counters(
        table(
            "product_stats", [make_sales_snapshot("p", day, 10) for day in range(2, 9)]
        ),
        [],
    )
    stored_df = counters_df.selectExpr(
        "*", "extraction_date - 1 AS previous_date", "total_sales AS sales_delta"
    )
    for previous_df in None, stored_df:
        plan = get_physical_plan(
            marketplace.latest_increments(counters_df, previous_df)
        )
        assert (
            plan.count("Exchange"),
            plan.count("Sort ["),
            plan.count("WindowGroupLimit"),
        ) == (1, 1, 1)


def test_increments_handle_null_keys_duplicate_dates_and_invalid_rows(
    spark, tmp_path, either_size
):
    def run_stream(*rows: dict) -> list[tuple]:
        append_input_file(tmp_path / "in", "product_stats", rows)
        increments_df = jobs.stream_counter_increments(
            spark, tmp_path / "in", tmp_path / "out"
        )
        return values(
            increments_df.selectExpr(
                "product_id", "total_sales", "day(previous_date)", "sales_delta"
            )
        )

    assert (
        run_stream(
            make_sales_snapshot("p", 1, 99),
            make_sales_snapshot("p", 9, None),
            make_sales_snapshot("p", None, 99),
        )
        == []
    )
    initial_rows = [
        make_sales_snapshot(None, 5, 7),
        make_sales_snapshot("", 5, 1),
        make_sales_snapshot("p", 2, 10),
        make_sales_snapshot("p", 6, 2**62 + 1),
    ]
    assert run_stream(*initial_rows, *initial_rows) == [
        (None, 7, None, None),
        ("", 1, None, None),
        ("p", 2**62 + 1, 2, 2**62 - 9),
    ]
    late_rows = [
        make_sales_snapshot(None, 3, 9),
        make_sales_snapshot("p", 6, 30),
        make_sales_snapshot("p", 4, 20),
    ]
    assert run_stream(*late_rows) == [
        (None, 7, 3, -2),
        ("", 1, None, None),
        ("p", 30, 4, 10),
    ]
    overlapping_rows = [
        make_sales_snapshot(None, 5, 7),
        make_sales_snapshot("p", 3, 15),
        make_sales_snapshot("p", 4, 19),
        make_sales_snapshot("p", 4, 18),
    ]
    assert run_stream(*overlapping_rows) == [
        (None, 7, 3, -2),
        ("", 1, None, None),
        ("p", 30, 4, 12),
    ]


def test_increments_resume_from_sink_and_write_only_affected_products(spark, tmp_path):
    append_input_file(
        tmp_path / "old",
        "product_stats",
        [make_sales_snapshot(f"p{n}", day, n) for n in range(2000) for day in (2, 6)],
    )
    initial_df = jobs.stream_counter_increments(spark, tmp_path / "old")
    sink = Outputs(spark, tmp_path / "out").table("latest_increments")
    sink.replace(initial_df)
    append_input_file(
        tmp_path / "in", "product_stats", [make_sales_snapshot("p7", 4, 3)]
    )
    increments_df = jobs.stream_counter_increments(
        spark, tmp_path / "in", tmp_path / "out"
    )
    assert increments_df.count() == 2000
    written_df = spark.read.parquet(sink.location(sink.live_versions()[-1]))
    assert values(written_df) == [("p7", date(2022, 5, 6), 7, date(2022, 5, 4), 4)]


def test_existing_sink_without_checkpoint_raises_error(spark, tiny_sample, tmp_path):
    Outputs(spark, tmp_path).table("current_sku_prices").replace(
        spark.range(1), "batch-0"
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        jobs.stream_current_sku_prices(spark, tiny_sample, tmp_path)


def test_only_hot_deal_keys_are_salted(spark, tmp_path, as_if_large):
    append_input_file(
        tmp_path,
        "crm_leads",
        [{"id": n, "converted_detail_deal": str(n % 2 * n)} for n in range(400)],
    )
    append_input_file(tmp_path, "crm_deals", [{"id": n} for n in range(100)])
    conversions_df = jobs.stream_deal_attribution(spark, tmp_path, tmp_path / "out")
    assert_data_equal(conversions_df, query(tmp_path, load_definition("conversions")))
    hot_keys, num_salts = (
        Outputs(spark, tmp_path / "out").table("hot_deals").read().first()
    )
    assert (len(hot_keys), num_salts) == (1, spark.sparkContext.defaultParallelism)


def test_earlier_review_replaces_stored_review_for_initially_pending_products(
    spark, tmp_path
):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()

    def run_stream(
        run_id: int, review_date: str, product_states: dict[str, str]
    ) -> list[tuple]:
        responses = [
            make_response(
                run_id,
                make_page({"id": run_id, "feedbackDate": review_date}),
                product_id,
            )
            for product_id in product_states
        ]
        # The first line is deliberately corrupted for the test.
        (archive_dir / f"{run_id}.json").write_text(
            "\n".join(['{"response_id": 9, "payl', *map(json.dumps, responses)])
        )
        append_input_file(
            tmp_path / f"in{run_id}",
            "products",
            [make_product(*entry) for entry in product_states.items()],
        )
        reviews_df = jobs.stream_first_reviews(
            spark, tmp_path / f"in{run_id}", tmp_path / "out", archive_dir=archive_dir
        )
        return values(reviews_df, "product_id", "review_id")

    assert run_stream(1, "2022-02-01", {"p": "0", "q": "done"}) == [("p", "1")]
    assert run_stream(2, "2022-03-01", {"p": "done", "q": "0"}) == [("p", "1")]
    assert run_stream(3, "2022-01-01", {"p": "done", "q": "0"}) == [("p", "3")]
