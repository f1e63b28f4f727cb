"""Test reports against hand-calculated results on small datasets with nulls, ties and zero denominators."""

from datetime import date
from decimal import Decimal

import pytest

from tallymill.plans.marketing import jobs as marketing
from tallymill.plans.marketing.channels import SIGNED_STAGE
from tallymill.plans.marketplace import jobs as marketplace
from tallymill.plans.returns import jobs as returns
from tallymill.plans.sales import jobs as sales
from tallymill.sources.schemas import SCHEMAS
from tests.review_samples import make_page, make_response
from tests.support import Stopped, append_input_file, values

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))
# Maps each channel's lead source to the column values that identify its ads.
CHANNELS = {
    "Performance_Max": {"feed": "campaign", "campaign_name": "Leads-Performance Max"},
    "GDN": {"feed": "campaign", "campaign_name": "Display_Network"},
    "Search": {"feed": "account", "ad_network_type": "SEARCH"},
    "Discovery": {"feed": "ad_group", "campaign_name": "Discovery"},
    "Youtube": {"feed": "video"},
    "Facebook": {"feed": "social", "objective": "CONVERSIONS"},
}
SYNC_METADATA = {"synced_at": "2022-04-01T00:00:00"}


def write_input_tables(folder, **tables) -> None:
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))


def make_records(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in rows
    ]


@pytest.fixture
def crm(tmp_path):
    """Write the same ad and CRM data for each channel. January ads cost 2.005 for 3 clicks and 700 impressions.

    January has a junk lead with a signed deal, a duplicate lead and a qualified lead.
    February has one lead and an ad that costs 1 with no impressions.
    """
    ads, leads, deals = [], [], []
    for source, ad_attributes in CHANNELS.items():
        for day, impressions, clicks, cost in (JANUARY, 700, 3, "2.005"), (
            FEBRUARY,
            0,
            0,
            "1",
        ):
            costs = {"spend": cost, "cost_micros": int(Decimal(cost) * 10**6)}
            traffic = {"impressions": impressions, "clicks": clicks}
            ads.append(
                ad_attributes
                | costs
                | traffic
                | {"report_date": day, "date_start": day}
            )
        deals.append(
            {
                "id": len(leads),
                "created_time": "2022-01-01T09:00:00",
                "stage": SIGNED_STAGE,
            }
        )
        for day, status in (
            (JANUARY, "Junk Lead"),
            (JANUARY, "Duplicated"),
            (JANUARY, None),
            (FEBRUARY, None),
        ):
            lead = {
                "id": len(leads),
                "converted_detail_deal": str(len(leads)),
                "created_time": f"{day}T00:00:00",
            }
            leads.append(lead | {"lead_source": source, "lead_status": status})
    tables = {"ad_reports": ads, "crm_leads": leads, "crm_deals": deals}
    write_input_tables(
        tmp_path / "in",
        **{
            name: [row | SYNC_METADATA for row in rows] for name, rows in tables.items()
        },
    )
    return tmp_path / "in"


@pytest.mark.parametrize(
    ("job", "january"),
    [
        (marketing.display_report, (0.43, 2.01, 0.67, 100.0, 0.67)),
        (marketing.search_report, (3 / 7, 2.01, 0.67, 100.0, 2.01 / 3)),
        (marketing.discovery_report, (3 / 7, 2.01, 0.67, 100.0, 2.01 / 3)),
        (marketing.video_report, (3 / 7, 2.01, 0.67, 100.0, 2.01 / 3)),
        (marketing.social_report, (3 / 7, 2.005, 2.005 / 3, 100.0, 2.005 / 3)),
    ],
)
def test_monthly_reports_preserve_channel_specific_rounding(spark, crm, job, january):
    report = values(
        job(spark, crm), "month", "leads", "ctr", "budget", "cpc", "conv", "cpl"
    )
    assert report == [
        pytest.approx((1, 3, *january), rel=1e-12),
        (2, 1, None, 1.0, None, None, 1.0),
    ]


def test_month_without_junk_leads_is_dropped_by_funnel_report_but_kept_by_complete_report(
    spark, crm
):
    columns = "budget", "leads", "junk_leads", "mql", "deals", "customers", "cpl"
    assert values(marketing.performance_max_report(spark, crm), *columns) == [
        (2.01, 3, 1, 1, 1, 1, 0.67)
    ]
    append_input_file(
        crm, "ad_reports", [{"feed": "video", "report_date": MARCH, **SYNC_METADATA}]
    )
    video_df = marketing.complete_daily_marketing_report(spark, crm).filter(
        "campaign = 'Youtube'"
    )
    assert values(video_df, *columns) == [
        (None, 0, 0, 0, 0, 0, None),
        (1, 1, 0, 1, 0, 0, 1),
        (2.01, 3, 1, 1, 1, 1, 0.67),
    ]


def test_channel_scorecard_computes_monthly_metrics(spark, crm):
    display_df = marketing.channel_scorecard(spark, crm).filter("channel = 'GDN'")
    assert values(
        display_df, "month", "leads", "mql", "customers", "cost_per_customer"
    ) == [
        (JANUARY, 3, 1, 1, 2.005),
        (FEBRUARY, 1, 1, 0, None),
    ]


def test_refresh_resumes_after_interruption_and_recomputes_on_new_input(
    spark, crm, tmp_path, stop_at
):
    def refresh_and_get_video_totals() -> list[tuple]:
        return values(
            marketing.marketing_refresh(spark, crm, tmp_path / "out").filter(
                "table_name = 'video_report'"
            )
        )

    stop_at("search_report")
    with pytest.raises(Stopped):
        refresh_and_get_video_totals()
    assert refresh_and_get_video_totals() == [
        ("video_report", 2, 4, pytest.approx(3.01))
    ]
    assert {
        len(list(table_dir.iterdir())) for table_dir in (tmp_path / "out").iterdir()
    } == {1}
    append_input_file(
        crm,
        "ad_reports",
        [
            {
                "feed": "video",
                "report_date": FEBRUARY,
                "cost_micros": 4_000_000,
                **SYNC_METADATA,
            }
        ],
    )
    assert refresh_and_get_video_totals() == [
        ("video_report", 2, 4, pytest.approx(7.01))
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write two brands with one shoe product each. Both have January snapshots; only the first has one in March."""

    def make_sku_snapshot(
        product_id: str, sku_id: str, day: date, price: int | None, weight: str
    ) -> dict:
        key_fields = {
            "product_id": product_id,
            "sku_id": sku_id,
            "extraction_date": day,
            "edition": "live",
        }
        return key_fields | {
            "adjusted_discounted_price": price,
            "adjusted_ratio": weight,
        }

    stats_columns = (
        "product_id",
        "extraction_date",
        "increment_sale",
        "total_sales",
        "weighted_adjusted_discounted_price",
    )
    snapshots = [
        ("1", JANUARY, 3, 10, 2),
        ("1", MARCH, 0, 7, 2),
        ("2", JANUARY, 1, None, None),
    ]
    write_input_tables(
        folder := tmp_path_factory.mktemp("shop"),
        brands=[{"brand_id": n, "include_flag": "Y"} for n in (1, 2)],
        stores=[{"store_id": str(n), "brand_id": n} for n in (1, 2, 3)],
        products=[
            {"product_id": product_id, "store_id": product_id, "category": "Shoes"}
            for product_id in "12"
        ],
        product_stats=[dict(zip(stats_columns, row, strict=True)) for row in snapshots],
        sku_stats=[
            *(
                make_sku_snapshot("1", sku_id, JANUARY, price, "0.25")
                for sku_id, price in (("a", 20), ("b", 20), ("c", None))
            ),
            make_sku_snapshot("1", "a", MARCH, 8, "1"),
            make_sku_snapshot("2", "d", JANUARY, 10, "1"),
        ],
    )
    return folder


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            marketplace.product_day_revenue,
            "weighted_price units revenue",
            [(8, 0, 0), (10, 1, 10), (10, 3, 30)],
        ),
        (
            marketplace.brand_category_share,
            "month brand_id share previous_share",
            [
                (JANUARY, 1, 0.75, None),
                (JANUARY, 2, 0.25, None),
                (MARCH, 1, None, None),
            ],
        ),
        (
            marketplace.gender_sales_mix,
            "quarter listings units revenue",
            [("2022-1", 2, 4, 6)] * 4,
        ),
        (
            marketplace.counter_deltas,
            "previous_date sales_delta",
            [(None, None), (None, None), (JANUARY, -3)],
        ),
        (
            marketplace.current_listings,
            "total_sales state",
            [(None, "delisted"), (7, "continuing")],
        ),
        (
            marketplace.cheapest_skus,
            "sku_id price tied_skus",
            [("a", 8, 1), ("a", 20, 2), ("b", 20, 2), ("d", 10, 1)],
        ),
        (
            marketplace.store_mapping_audit,
            "state units",
            [("unmapped", 0), ("unmapped", 1), ("unmapped", 3)],
        ),
    ],
)
def test_marketplace_reports(spark, shop, job, columns, expected):
    assert values(job(spark, shop), *columns.split()) == expected


@pytest.fixture(scope="module")
def funnel(tmp_path_factory):
    """Write two display leads sharing a signed deal, one with a malformed deal ID, and three leads with no channel."""
    leads = make_records(
        "id created_time lead_source custom_campaign converted_detail_deal",
        (1, "2022-01-30T23:00:00", "GDN", None, "10"),
        (2, "2022-01-27T01:00:00", "GDN", None, "10"),
        (3, "2022-01-05T00:00:00", "GDN", None, "010"),
        (4, "2022-02-09T00:00:00", "", "Facebook", "11"),
        (5, "2022-02-09T00:00:00", "", "radio", "12"),
        (6, None, None, None, None),
        **SYNC_METADATA,
    )
    deals = make_records(
        "id created_time stage",
        (10, "2022-02-01T00:30:00", SIGNED_STAGE),
        (11, "2022-02-07T00:00:00", None),
        (12, None, SIGNED_STAGE),
        (13, "2022-02-20T00:00:00", "Lost"),
        **SYNC_METADATA,
    )
    write_input_tables(
        folder := tmp_path_factory.mktemp("funnel"), crm_leads=leads, crm_deals=deals
    )
    return folder


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            marketing.monthly_deal_counts,
            [(None, None, None, 1, 1), (2022, 2, None, 2, 0), (2022, 2, "GDN", 2, 2)],
        ),
        (
            marketing.lead_cohort_conversion,
            [(JANUARY, "GDN", 3, 2, 2, 2 / 3, 3.5), (FEBRUARY, None, 2, 2, 1, 1, -2)],
        ),
        (marketing.unattributed_sources, [(None, 1, 0, 1 / 6), ("", 2, 1, 2 / 6)]),
    ],
)
def test_funnel_reports(spark, funnel, job, expected):
    assert values(job(spark, funnel)) == expected


def test_owner_rank_is_compared_with_previous_month_with_sales(spark, tmp_path):
    invoices = make_records(
        "id owner_name invoice_date grand_total custom_canceled_invoice",
        (1, "a", "2022-01-03", 30, None),
        (2, "a", "2022-01-31", 10, False),
        (3, "b", "2022-01-09", 0, None),
        (4, "b", "2022-02-09", 99, True),
        (5, "a", "2022-03-01", 50, None),
        (6, "b", "2022-03-01", 50, None),
        (7, "c", "2022-03-01", 5, None),
        (8, None, "2022-03-01", 70, None),
        (9, "c", "2022-03-02", None, None),
    )
    write_input_tables(tmp_path, invoices=invoices)
    assert values(sales.owner_monthly_rank(spark, tmp_path)) == [
        ("a", JANUARY, 2, 40, 1, None, None),
        ("a", MARCH, 1, 50, 1, 0, 0.25),
        ("b", JANUARY, 1, 0, 2, None, None),
        ("b", MARCH, 1, 50, 1, 1, None),
        ("c", MARCH, 1, 5, 2, None, None),
    ]


def test_owner_product_totals_include_invoice_header_discount_and_tax(spark, tmp_path):
    lines = (1, 10, 1), (1, 20, 3), (2, 7, 0)
    write_input_tables(
        tmp_path,
        invoices=make_records(
            "id owner_name discount tax", (1, "a", "8", 4), (2, None, "8", 4)
        ),
        invoice_lines=make_records(
            "invoice_id list_price quantity",
            *lines,
            product={"product_name": "till"},
            discount=0,
        ),
    )
    expected = [(None, "till", 7, 0, None, None, None), ("a", "till", 15, 4, 8, 62, 66)]
    assert values(sales.owner_product_totals(spark, tmp_path)) == expected


def test_discount_depth_uses_only_discounted_snapshots(spark, tmp_path):
    discounted_rows = [
        ("1", 16, discounted_price, 5) for discounted_price in (14, 12, 8, 2)
    ]
    other_rows = [
        ("1", 16, 20, 0),
        ("1", 0, 0, 0),
        ("1", 16, None, 0),
        ("2", 16, 16, None),
        ("unknown", 16, 1, 0),
    ]
    common_fields = {"sku_id": "a", "extraction_date": JANUARY, "edition": "live"}
    write_input_tables(
        tmp_path,
        products=make_records("product_id category", ("1", "Shoes"), ("2", None)),
        sku_stats=make_records(
            "product_id price adjusted_discounted_price inventory",
            *discounted_rows,
            *other_rows,
            **common_fields,
        ),
    )
    expected = [
        (None, JANUARY, 1, 0, 0, None, None),
        ("Shoes", JANUARY, 5, 4, 1, 7 / 16, 6 / 16),
    ]
    assert values(marketplace.discount_depth(spark, tmp_path)) == expected


def test_snapshot_quality_detects_counter_decrease_across_null(spark, tmp_path):
    product_snapshots = (
        ("1", JANUARY, 9, 1),
        ("1", FEBRUARY, None, None),
        ("1", MARCH, 8, 0),
        ("unknown", MARCH, 1, None),
    )
    sku_snapshots = (JANUARY, "live"), (JANUARY, "live"), (MARCH, "fixed")
    write_input_tables(
        tmp_path,
        products=[{"product_id": "1"}],
        product_stats=make_records(
            "product_id extraction_date total_sales increment_sale", *product_snapshots
        ),
        sku_stats=make_records(
            "extraction_date edition", *sku_snapshots, product_id="1", sku_id="a"
        ),
    )
    expected = [
        (JANUARY, 1, 0, 0, 0, 0, 0),
        (FEBRUARY, 1, 1, 1, 0, 1, 0),
        (MARCH, 2, 0, 1, 1, 2, 1),
    ]
    assert values(marketplace.snapshot_quality(spark, tmp_path)) == expected


@pytest.fixture(scope="module")
def reviewed(tmp_path_factory):
    """Write synthetic reviews for one product. The first review reappears later with more likes and a reply."""
    columns = "id feedbackDate reply repeatBusiness interactInfo"
    reviewer_fields = {"headFrameUrl": "StrV3=u%3D%3D"}
    earlier_reviews = make_records(
        columns,
        (1, "2022-01-22", "", "true", {"likeCount": 1}),
        (2, "soon", "", "TRUE", {}),
    )
    later_reviews = make_records(
        columns,
        (1, "2022-01-22", "thanks", "true", {"likeCount": 4}),
        (3, "2022-03-02", None, "false", {}),
        **reviewer_fields,
    )
    write_input_tables(
        folder := tmp_path_factory.mktemp("reviewed"),
        review_responses=[
            make_response(1, make_page(*earlier_reviews)),
            *[make_response(2, make_page(*later_reviews))] * 2,
        ],
        products=make_records(
            "product_id create_date",
            ("p", FEBRUARY),
            ("q", JANUARY),
            ("r", None),
            store_id="1",
        ),
        stores=[{"store_id": "1"}],
    )
    return folder


def test_beta_uses_benchmark_variance_over_all_months(spark, tmp_path):
    returns_by_asset = {
        "IDX_BROAD": (0, 0.5, 1),
        "a": (1, 0, float("nan")),
        "flat": (0.25,) * 3,
        "once": (1, None, None),
    }
    rows = [
        (asset, *point)
        for asset, series in returns_by_asset.items()
        for point in zip((JANUARY, FEBRUARY, MARCH), series)
    ]
    write_input_tables(
        tmp_path, asset_returns=make_records("asset month_start ret", *rows)
    )
    betas = values(
        returns.benchmark_betas(spark, tmp_path),
        "asset",
        "months",
        "covariance",
        "correlation",
        "beta",
    )
    expected = [
        ("IDX_BROAD", 3, 0.25, 1, 1),
        ("a", 2, -0.25, -1, -1),
        ("flat", 3, 0, None, 0),
    ]
    assert betas == [pytest.approx(row) for row in expected]
