"""Test idempotency, failure recovery and incremental runs of the jobs that update tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.definitions import load_definition
from tallymill.functions.dates import DateRange
from tallymill.functions.fingerprints import make_write_label, fingerprint
from tallymill.plans.marketplace import jobs, prices, skus, snapshots
from tallymill.sources.warehouse import Inputs, InvalidInputError, Outputs
from tests.support import Stopped, assert_data_equal, append_input_file, query, values


@pytest.mark.parametrize(
    "job",
    [
        jobs.replace_sku_range,
        jobs.price_backfill,
        jobs.upsert_sku_corrections,
        jobs.apply_increments,
        jobs.forward_increments,
        jobs.tag_gender,
        jobs.category_summary,
    ],
)
def test_job_is_idempotent(spark, tiny_sample, tmp_path, job):
    assert_data_equal(
        job(spark, tiny_sample, tmp_path), job(spark, tiny_sample, tmp_path)
    )


@pytest.mark.parametrize(
    ("job", "source", "copy", "changed"),
    [
        (jobs.price_backfill, "product_stats", "product_stats", prices.STORED_PRICES),
        (
            jobs.apply_increments,
            "product_stats",
            "product_stats",
            [*snapshots.INCREMENT_COLUMNS, "update_date"],
        ),
        (jobs.tag_gender, "products", "tagged_products", ["gender"]),
    ],
)
def test_job_preserves_unrelated_columns(
    spark, tiny_sample, tmp_path, job, source, copy, changed
):
    job(spark, tiny_sample, tmp_path)
    stored = Outputs(spark, tmp_path).table(copy).read()
    original = Inputs(spark, tiny_sample).read(source)
    assert stored.dtypes == original.dtypes
    assert_data_equal(stored.drop(*changed), original.drop(*changed))


def test_replaced_readings_are_available_via_time_travel(spark, tiny_sample, tmp_path):
    jobs.replace_sku_range(spark, tiny_sample, tmp_path)
    first_version = Outputs(spark, tmp_path).table("sku_readings").read(as_of=1)
    assert_data_equal(
        first_version,
        skus.get_live_readings(Inputs(spark, tiny_sample).read("sku_stats")),
    )


def test_overlapping_backfills_match_full_backfill(spark, tiny_sample, tmp_path):
    jobs.price_backfill(
        spark,
        tiny_sample,
        tmp_path,
        days=DateRange(date(2021, 7, 1), date(2021, 12, 31)),
    )
    backfilled = jobs.price_backfill(
        spark,
        tiny_sample,
        tmp_path,
        days=DateRange(date(2021, 12, 1), date(2022, 8, 19)),
    )
    assert_data_equal(backfilled, query(tiny_sample, load_definition("price_backfill")))
    readings = Outputs(spark, tmp_path).table("sku_readings").read()
    assert_data_equal(
        readings, query(tiny_sample, load_definition("replace_sku_range"))
    )


def test_rerun_completes_backfill_interrupted_between_table_writes(
    spark, tiny_sample, tmp_path, stop_at
):
    stop_at("product_stats")
    with pytest.raises(Stopped):
        jobs.price_backfill(spark, tiny_sample, tmp_path)
    assert_data_equal(
        jobs.price_backfill(spark, tiny_sample, tmp_path),
        query(tiny_sample, load_definition("price_backfill")),
    )


@pytest.fixture
def shop(tmp_path):
    """Create an input folder with one product and no snapshots."""
    folder = tmp_path / "in"
    append_input_file(folder, "products", [{"product_id": "p", "subcategory": "Shoes"}])
    for name in "sku_stats", "product_stats", "stores", "brands":
        append_input_file(folder, name, [])
    return folder


def test_refresh_writes_nothing_when_input_is_invalid(spark, shop, tmp_path):
    append_input_file(shop, "products", [{"product_id": "p"}])
    with pytest.raises(InvalidInputError, match="products repeats its key"):
        jobs.marketplace_refresh(spark, shop, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [jobs.forward_increments, jobs.marketplace_refresh])
def test_daily_runs_preserve_earlier_increments(spark, shop, tmp_path, job):
    for day, total in (1, 10), (2, 13), (3, 20):
        snapshot = {
            "product_id": "p",
            "extraction_date": date(2022, 9, day),
            "total_sales": total,
        }
        append_input_file(shop, "product_stats", [snapshot])
        job(spark, shop, tmp_path / "out", run_date=date(2022, 9, day + 1))
    stored = Outputs(spark, tmp_path / "out").table("product_stats").read()
    increments = stored.select(
        F.day("extraction_date"), "increment_sale", F.day("update_date")
    )
    assert values(increments) == [(1, 0, 2), (2, 3, 3), (3, 7, 4)]


def count_written_rows(folder) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def reading(day: str, edition: str = "live", price: int = 3, sku: str = "s") -> dict:
    prices = dict.fromkeys(
        ["price", "promotion_price", "adjusted_discounted_price"], price
    )
    return {
        "product_id": "p",
        "sku_id": sku,
        "extraction_date": day,
        "edition": edition,
        "adjusted_ratio": 1,
        **prices,
    }


def make_snapshot(day: str, total_sales: int = 0, **overrides) -> dict:
    return {
        "product_id": "p",
        "extraction_date": day,
        "total_sales": total_sales,
        **overrides,
    }


@pytest.mark.parametrize(
    "job", [jobs.price_backfill, jobs.replace_sku_range, jobs.upsert_sku_corrections]
)
def test_incremental_run_with_new_and_late_rows_matches_full_rebuild(
    spark, shop, tmp_path, as_if_large, job
):
    append_input_file(
        shop,
        "sku_stats",
        [
            reading("2021-01-01"),
            reading("2022-01-01"),
            reading("2022-01-01", "fixed", 4),
        ],
    )
    append_input_file(shop, "product_stats", [make_snapshot("2022-01-01")])
    job(spark, shop, tmp_path / "out")
    late_readings = [
        reading("2021-01-01", sku="t"),
        reading("2022-02-02"),
        reading("2022-02-02", "fixed", 4),
    ]
    append_input_file(
        shop,
        "sku_stats",
        [*late_readings, reading("2022-01-01", "fixed", 8, "t"), reading("2022-09-05")],
    )
    append_input_file(
        shop,
        "product_stats",
        [make_snapshot("2022-02-02"), make_snapshot("2022-09-05")],
    )
    assert_data_equal(
        job(spark, shop, tmp_path / "out"), job(spark, shop, tmp_path / "fresh")
    )


@pytest.mark.parametrize(
    "job", [jobs.price_backfill, jobs.replace_sku_range, jobs.apply_increments]
)
def test_rerun_writes_no_rows(spark, tiny_sample, tmp_path, job):
    job(spark, tiny_sample, tmp_path)
    count_before_rerun = count_written_rows(tmp_path)
    job(spark, tiny_sample, tmp_path)
    assert count_written_rows(tmp_path) == count_before_rerun


def test_snapshot_after_long_gap_rewrites_only_affected_partitions(
    spark, shop, tmp_path, as_if_large
):
    other_snapshots = [
        make_snapshot(f"2022-0{month}-02", product_id="q", increment_sale=1)
        for month in range(1, 9)
    ]
    append_input_file(
        shop, "product_stats", [make_snapshot("2021-01-01", 10), *other_snapshots]
    )
    jobs.apply_increments(spark, shop, tmp_path / "out")
    assert (
        len(list((tmp_path / "out").glob("product_stats/*-full/extraction_date=*")))
        == 9
    )
    append_input_file(shop, "product_stats", [make_snapshot("2022-09-05", 25)])
    increments = jobs.apply_increments(spark, shop, tmp_path / "out").filter(
        "product_id = 'p'"
    )
    assert values(increments, "extraction_date", "increment_sale") == [
        (date(2021, 1, 1), -15),
        (date(2022, 9, 5), None),
    ]
    assert count_written_rows(tmp_path / "out") == 9 + 2


def test_daily_update_is_incremental_resumable_and_idempotent(spark, tmp_path, stop_at):
    def prepare_batch(name: str, readings: list[dict], snapshots: list[dict]):
        append_input_file(
            tmp_path / name,
            "products",
            [{"product_id": "p", "store_id": "1", "category": "Shoes"}],
        )
        append_input_file(tmp_path / name, "stores", [{"store_id": "1", "brand_id": 1}])
        append_input_file(
            tmp_path / name, "brands", [{"brand_id": 1, "include_flag": "Y"}]
        )
        append_input_file(tmp_path / name, "sku_stats", readings)
        append_input_file(tmp_path / name, "product_stats", snapshots)
        return lambda: jobs.marketplace_daily_update(
            spark, tmp_path / name, tmp_path / "out"
        )

    days = ["2021-01-01", "2021-02-01"]
    prepare_batch(
        "first",
        [*map(reading, days)],
        [make_snapshot(day, 10, increment_sale=2) for day in days],
    )()
    run_second_batch = prepare_batch(
        "second",
        [reading(days[0], price=5), reading("2022-09-05")],
        [make_snapshot("2022-09-05", 17)],
    )
    stop_at("category_summary")
    with pytest.raises(Stopped):
        run_second_batch()
    columns = (
        "date",
        "change",
        "units_before",
        "units_after",
        "revenue_before",
        "revenue_after",
    )
    expected = [
        (date(2021, 1, 1), "changed", 2, 2, 6, 16),
        (date(2022, 9, 1), "added", None, 7, None, 21),
    ]
    assert (
        values(run_second_batch(), *columns) == expected
        and count_written_rows(tmp_path / "out/category_summary") == 2 + 2
    )
    count_before_rerun = count_written_rows(tmp_path / "out")
    assert (
        values(run_second_batch(), *columns) == expected
        and count_written_rows(tmp_path / "out") == count_before_rerun
    )


@pytest.fixture
def take_in(spark, tmp_path):
    """Provide a function that ingests a batch for a one-product catalogue and returns changed months and measures."""

    def ingest_batch(
        name: str, readings: list[dict], snapshots: list[dict]
    ) -> list[tuple]:
        append_input_file(
            tmp_path / name,
            "products",
            [{"product_id": "p", "store_id": "1", "category": "Shoes"}],
        )
        append_input_file(tmp_path / name, "stores", [{"store_id": "1", "brand_id": 1}])
        append_input_file(
            tmp_path / name, "brands", [{"brand_id": 1, "include_flag": "Y"}]
        )
        append_input_file(tmp_path / name, "sku_stats", readings)
        append_input_file(tmp_path / name, "product_stats", snapshots)
        changes = jobs.marketplace_daily_update(
            spark, tmp_path / name, tmp_path / "out"
        )
        return values(
            changes.select(F.month("date"), "change", "units_after", "revenue_after")
        )

    return ingest_batch


def test_incremental_batch_is_scanned_once_before_write(take_in, as_if_large, scans):
    take_in(
        "first",
        [reading("2021-01-01")],
        [make_snapshot("2021-01-01", 10, increment_sale=2)],
    )
    scans.clear()
    assert take_in(
        "second", [reading("2022-09-05")], [make_snapshot("2022-09-05", 17)]
    ) == [(9, "added", 7, 21)]
    for name in "sku_stats", "product_stats":
        assert sum(f"/second/{name}.parquet" in scan for scan in scans) == 2
    null_increment_scans = [scan for scan in scans if "IsNull(increment_sale)" in scan]
    assert null_increment_scans and all(
        "2022-09-05" in scan.partition("PartitionFilters")[2]
        for scan in null_increment_scans
    )


def test_daily_update_handles_dirty_empty_and_late_batches(
    spark, tmp_path, take_in, either_size
):
    unusable_readings = [
        reading("2021-03-03", None),
        reading("2021-03-03", "fixed"),
        reading("2022-04-04"),
    ]
    duplicate_readings = [reading("2022-04-04", "fixed")] * 2
    initial_snapshots = [
        make_snapshot("2022-04-04", 10),
        make_snapshot("2022-04-04", product_id=None),
        make_snapshot("2021-03-03", 4),
    ]
    assert take_in(
        "odd", [*unusable_readings, *duplicate_readings], initial_snapshots
    ) == [(4, "added", 6, 36)]
    assert take_in("none", [], []) == []
    assert take_in("again", unusable_readings, initial_snapshots) == []
    assert take_in("broken", [], [make_snapshot("2022-05-01", 99)]) == []
    # The latest crawl date is known to be bad, so the increment goes to the late-arriving snapshot before it.
    assert take_in(
        "late", [reading("2022-04-05", "fixed")], [make_snapshot("2022-04-05", 15)]
    ) == [(4, "changed", 11, 51)]

    outputs = Outputs(spark, tmp_path / "out")
    assert outputs.table("product_stats").read().count() == 5
    for name in "odd", "none":
        batch_dfs = Inputs(spark, tmp_path / name).read_all(
            "sku_stats", "product_stats"
        )
        digests = (
            df.agg(fingerprint(F.to_json(F.struct("*")))).first()[0] for df in batch_dfs
        )
        assert outputs.table("category_summary_changes").has(make_write_label(*digests))
