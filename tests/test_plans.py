"""Test the physical plan properties that determine whether a job scales."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.cli import JOBS
from tallymill.plans.marketplace import categories
from tallymill.sources.warehouse import Inputs
from tests.support import get_physical_plan, settings

# A publishing job returns only a scan of its output table; these jobs expose their full query plan.
JOBS_WITHOUT_OUTPUT_DIR = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, tiny_sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda job_name: get_physical_plan(JOBS[job_name](spark, tiny_sample))


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS_WITHOUT_OUTPUT_DIR if not name.startswith("portfolio")],
)
def test_no_cross_join_python_udf_or_unpartitioned_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("daily_marketing_report", "IsNotNull(converted_detail_deal)"),
        ("sales_per_owner_product", "IsNotNull(invoice_id)"),
        ("price_backfill", "EqualTo(edition,fixed)"),
        ("apply_increments", "IsNull(increment_sale)"),
        ("category_summary", "EqualTo(edition,live)"),
        ("hot_product_rank", "LessThan(extraction_date,2022-09-01)"),
        ("units_sold_rank", "IsNotNull(product_id)"),
        ("complete_daily_marketing_report", "IsNotNull(converted_detail_deal)"),
        ("monthly_crm_funnel", "IsNotNull(converted_detail_deal)"),
        ("replace_sku_range", "EqualTo(edition,fixed)"),
        ("upsert_sku_corrections", "EqualTo(edition,fixed)"),
        ("revenue_rank", "IsNotNull(product_id)"),
        ("corrected_revenue_rank", "IsNotNull(product_id)"),
        ("approx_category_listings", "EqualTo(edition,live)"),
    ],
)
def test_large_input_write_plans_push_down_filters_and_avoid_slow_operators(
    plan_of, as_if_large, monkeypatch, name, pushed
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plan_of(name)
    assert pushed in "".join(plans) and not re.search(
        "CartesianProduct|NestedLoopJoin|Python", "".join(plans)
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("search_report", "EqualTo(feed,account)"),
        ("display_report", "StringContains(campaign_name,Display)"),
        ("deal_channels", "IsNotNull(converted_detail_deal)"),
        ("product_day_revenue", "EqualTo(edition,live)"),
        ("backfill_rank_impact", "GreaterThanOrEqual(extraction_date,2021-07-01)"),
        ("return_statistics", "EqualTo(asset,IDX_BROAD)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("monthly_revenue_rank", "product_details"),
        ("product_day_revenue", "promotion_price"),
        ("backfill_rank_impact", "promotion_price"),
        ("monthly_lead_counts", "converted_detail_deal"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    assert unread not in "".join(re.findall("ReadSchema: .*", plan_of(name)))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("lead_channels", 0),
        ("daily_ad_kpis", 1),
        ("allocate_tax", 1),
        ("product_prices", 1),
        ("cheapest_skus", 1),
        ("return_drawdowns", 1),
        ("sku_price_spells", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


def test_monthly_aggregation_and_catalogue_join_share_one_shuffle(
    spark, tiny_sample, as_if_large
):
    monthly_df = categories.product_months(
        *Inputs(spark, tiny_sample).read_all("sku_stats", "product_stats", "products")
    )
    input_table_shuffles = 3
    assert (
        get_physical_plan(monthly_df).count("Exchange hashpartitioning")
        == input_table_shuffles + 1
    )
