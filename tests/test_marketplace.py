"""Test marketplace outputs against hand-calculated values or exact reference results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.plans.marketplace import (
    audience,
    audience_model,
    categories,
    jobs,
    revenue,
    skus,
    snapshots,
    units,
)
from tallymill.sources.warehouse import Inputs
from tests.support import make_df, query, get_sample_folder, table, values


def make_coverage_entry(store: str, **overrides) -> dict:
    defaults = {"platform": "Tmall", "crawled": "Y", "decision": "Include"}
    return {
        "store_uid": store,
        "brand_name": f"D'{store}",
        "channel_type": "flagship",
        **defaults,
        **overrides,
    }


def make_marketplace_tables(
    sales: list[tuple], coverage_by_brand: dict[int, list[dict]] | None = None
):
    """Build the product_stats, products, stores and brands tables from sales tuples.

    Each tuple is (store, month, units sold, list price, paid price). Each store has one product and,
    unless ``coverage_by_brand`` is given, its own brand.
    """
    stores = sorted({sale[0] for sale in sales})
    coverage_by_brand = coverage_by_brand or {
        brand_id: [make_coverage_entry(store)] for brand_id, store in enumerate(stores)
    }
    stats = [
        {
            "product_id": store,
            "extraction_date": date(2022, month, 15),
            "increment_sale": units_sold,
            "avg_price": list_price,
            "weighted_adjusted_discounted_price": paid_price,
        }
        for store, month, units_sold, list_price, paid_price in sales
    ]
    brands = [
        {
            "brand_id": brand_id,
            "brand_name": entries[0]["store_uid"],
            "include_flag": "Y",
            "coverage": entries,
        }
        for brand_id, entries in coverage_by_brand.items()
    ]
    return (
        table("product_stats", stats),
        table(
            "products", [{"product_id": store, "store_id": store} for store in stores]
        ),
        table(
            "stores",
            [{"store_id": store, "store_type": "flagship"} for store in stores],
        ),
        table("brands", brands),
    )


THREE_BRANDS = [
    ("A", 1, 1, 100, 60),
    ("A", 2, 1, 200, 150),
    ("A", 4, 1, 150, 120),
    ("B", 1, 1, 80, 70),
    ("B", 2, 1, 250, 100),
    ("B", 4, 1, 100, 90),
    ("C", 2, 1, 50, 40),
]


def get_overall_measures(ranks, price_basis: str, *measures: str) -> list[tuple]:
    overall = ranks.filter(
        (F.col("type") == price_basis) & (F.col("store_type") == "all_brand")
    )
    return values(overall.select("brand", F.month("date"), *measures))


def test_monthly_revenue_rank_matches_expected_values():
    ranks = revenue.monthly_revenue_rank(*make_marketplace_tables(THREE_BRANDS))
    assert get_overall_measures(
        ranks, "Original", "rank", "rank_change", "revenue_growth"
    ) == [
        ("A", 1, 1, 0, 0),
        ("A", 2, 2, -1, 0.5),
        ("A", 4, 1, 1, -0.33),
        ("B", 1, 2, 0, 0),
        ("B", 2, 1, 1, 0.68),
        ("B", 4, 2, -1, -1.5),
        ("C", 2, 3, None, None),
    ]
    assert get_overall_measures(
        ranks, "Discount", "rank", "rank_change", "revenue_growth"
    )[:3] == [
        ("A", 1, 2, -1, 0),
        ("A", 2, 1, 0, 0.6),
        ("A", 4, 1, 1, -0.25),
    ]


def test_corrected_revenue_rank_compares_within_same_price_basis():
    ranks = revenue.monthly_revenue_rank(
        *make_marketplace_tables([*THREE_BRANDS, ("D", 2, None, 1, 1)]), corrected=True
    )
    rank_changes = get_overall_measures(
        ranks, "Discount", "rank", "rank_change", "revenue_growth"
    )
    assert rank_changes[:3] == [
        ("A", 1, 2, 0, 0),
        ("A", 2, 1, 1, 1.5),
        ("A", 4, 1, 0, -0.2),
    ]
    assert rank_changes[-1] == ("D", 2, 4, None, None)


def test_quarterly_revenue_rank_matches_expected_values():
    assert get_overall_measures(
        revenue.revenue_rank(*make_marketplace_tables(THREE_BRANDS)),
        "Original",
        *revenue.QUARTERLY_MEASURES,
    ) == [
        ("A", 1, 300, 2, 0, 0),
        ("A", 2, 300, 2, 0, 0),
        ("A", 4, 150, 1, 1, -0.5),
        ("B", 1, 330, 1, 0, 0),
        ("B", 2, 330, 1, 0, 0),
        ("B", 4, 100, 2, -1, -230 / 330),
        ("C", 2, 50, 3, None, None),
    ]


@pytest.mark.parametrize(
    ("corrected", "name", "change_in_may"), [(False, "D''A", 0), (True, "D'A", 1)]
)
def test_units_rank_matches_expected_values(corrected, name, change_in_may):
    units_by_store = {"A": [10, 30, 1], "B": [20, 5, 6]}
    sales = [
        (store, month, n, 1, 1)
        for store in units_by_store
        for month, n in enumerate(units_by_store[store], start=3)
    ]
    ranks = units.units_sold_rank(*make_marketplace_tables(sales), corrected).filter(
        "store_id = 'A'"
    )
    columns = [
        "brand",
        "monthly_rank",
        "monthly_rank_change",
        "quarterly_unit_sold",
        "quarterly_rank_change",
    ]
    assert values(ranks.select(F.month("date"), *columns)) == [
        (3, name, 2, 0, 10, 0),
        (4, name, 1, 1, 31, 1),
        (5, name, 2, -1, 31, change_in_may),
    ]


def test_shared_store_counts_once_for_units_and_per_coverage_entry_for_revenue():
    coverage_by_brand = {
        1: [make_coverage_entry("A", decision="Exclude")],
        2: [make_coverage_entry("A"), make_coverage_entry("A", brand_name=None)],
        3: [make_coverage_entry("A")],
    }
    tables = make_marketplace_tables([("A", 1, 5, 10, 10)], coverage_by_brand)
    assert values(
        units.monthly_units_rank(*tables),
        "store_id",
        "brand_id",
        "brand",
        "monthly_unit_sold",
    ) == [
        ("2", 2, "D''A", 5),
        ("A", 2, "D''A", 5),
    ]
    revenues = (
        revenue.monthly_revenue_rank(*tables).select("brand_id", "revenue").distinct()
    )
    assert values(revenues) == [(1, 50), (2, 100), (3, 50)]


@pytest.mark.parametrize(
    ("corrected", "board"),
    [(False, [(None, 1), (9, 2), (9, 2)]), (True, [(5, 2), (9, 1), (9, 1)])],
)
def test_hot_product_rank_keeps_ties_and_excludes_current_month(corrected, board):
    rows = [
        (str(n), "2022-08-01", "c", amount, 1, "b", 1)
        for n, amount in enumerate([None, 9, 9, 5])
    ]
    monthly_sales = make_df(
        "product_id string, date date, category string, revenue decimal(38,10), units bigint, "
        "store_brand string, brand_id bigint",
        [*rows, ("9", "2022-09-01", "c", 99, 1, "b", 1)],
    )
    ranks = categories.hot_product_rank(monthly_sales, date(2022, 9, 6), 2, corrected)
    assert (
        values(ranks.filter("type = 'revenue' AND category = 'all'"), "revenue", "rank")
        == board
    )


@pytest.mark.parametrize(
    ("totals", "subcategory", "backward", "forward"),
    [
        ([1, 100, 130], "Shoes", (2, -30, 0), (3, 30, 0)),
        ([100, 130], "Coupon", (1, -30, 0), (2, 0, 4)),
        ([100, None], "Shoes", (1, 100, 0), (2, None, 0)),
        ([None, 130], "Shoes", (1, None, 0), (2, 130, 0)),
        ([7], "Shoes", (1, 0, 10), (1, 0, 10)),
        ([7], "Coupon", (1, 0, 4), (1, 0, 4)),
        ([7], None, (1, 7, 0), (1, 7, 0)),
        pytest.param(
            [1, 2, 10, 13, 0],
            "Shoes",
            (3, -3, 0),
            (4, 3, 0),
            id="the latest crawl is the broken one",
        ),
    ],
)
def test_snapshot_increments_match_expected_values(
    totals, subcategory, backward, forward
):
    rows = [
        {"product_id": "p", "extraction_date": date(2022, n, 1), "total_sales": x}
        for n, x in enumerate(totals, 1)
    ]
    tables = table("product_stats", rows), table(
        "products", [{"product_id": "p", "subcategory": subcategory}]
    )
    for direction, expected in ("backward", backward), ("forward", forward):
        increments = snapshots.snapshot_increments(*tables, direction)
        assert values(
            increments.select(
                F.month("extraction_date"), "increment_sale", "adjust_sales_rule_id"
            )
        ) == [expected]


def test_reverting_to_earlier_price_starts_new_interval():
    daily_prices = [(1, 5), (2, 5), (2, 9), (3, None), (5, 5), (6, 4), (8, 5)]
    readings = [
        {
            "product_id": "p",
            "sku_id": "s",
            "extraction_date": date(2022, 1, day),
            skus.PAID_PRICE: price,
        }
        for day, price in daily_prices
    ]
    intervals = skus.price_spells(table("sku_stats", readings))
    day_columns = [F.day(column) for column in ("valid_from", "last_seen", "valid_to")]
    assert values(intervals.select(*day_columns, "price", "days_seen")) == [
        (1, 5, 6, 5, 3),
        (6, 6, 8, 4, 1),
        (8, 8, None, 5, 1),
    ]


def test_gender_keywords():
    cases = [
        ("儿童女鞋", None, "Baby"),
        ("男女同款", None, "Neutral"),
        ("女鞋", '{"对象": "通用"}', "Neutral"),
        ("男鞋", '{"女": 1}', "Female"),
        (None, "男", "Male"),
        ("情侣鞋", None, "Unknown"),
        (None, None, "Unknown"),
    ]
    products = make_df(
        "product_name string, product_details string, expected string", cases
    )
    assert all(
        row.gender == row.expected for row in audience.tag_gender(products).collect()
    )


def test_gender_model_beats_majority_baseline_and_is_deterministic(spark, sample):
    tags = jobs.learned_gender_tags(spark, sample).toPandas()
    holdout = tags[tags.split == "test"]
    accuracy = (holdout.predicted_gender == holdout.rule_gender).mean()
    assert len(holdout) >= 150
    assert accuracy >= holdout.rule_gender.value_counts(normalize=True).max() + 0.3
    assert holdout.confidence.mean() == pytest.approx(accuracy, abs=0.1)
    assert set(tags.predicted_gender) <= set(tags.rule_gender[tags.split == "train"])
    assert tags.confidence.between(0, 1).all()

    rerun_tags = audience_model.learned_gender_tags(
        Inputs(spark, sample).read("products").repartition(5)
    )
    predictions = tags.set_index("product_id").predicted_gender.to_dict()
    assert dict(values(rerun_tags, "product_id", "predicted_gender")) == predictions


def test_gender_model_excludes_label_keywords_from_features():
    names = ["女鞋", "男鞋", "儿童鞋", "女鞋"]
    products = [
        {"product_id": str(n), "product_name": x, "create_date": "2022-01-01"}
        for n, x in enumerate(names)
    ]
    tags = audience_model.learned_gender_tags(table("products", products))
    assert values(tags.select("predicted_gender").distinct()) == [("Female",)]


@pytest.mark.parametrize(
    ("created", "expected"), [(None, (None, None)), ("2022-01-01", ("Male", 1.0))]
)
def test_gender_model_with_fewer_than_two_classes(created, expected):
    labelled_product = {"product_id": "1", "product_name": "男", "create_date": created}
    products = table("products", [labelled_product, {"product_id": "2"}])
    assert (
        values(
            audience_model.learned_gender_tags(products),
            "predicted_gender",
            "confidence",
        )
        == [expected] * 2
    )


LIVE_BY_MONTH_SQL = """
    SELECT *, date_trunc('month', extraction_date)::DATE AS month
    FROM sku_stats JOIN products USING (product_id) WHERE edition = 'live'
"""


def test_approx_listing_counts_are_within_tolerance(spark):
    folder = get_sample_folder("sf0.1")
    counts = query(
        folder,
        f"""SELECT category, month, count(DISTINCT product_id) AS listings, count(DISTINCT sku_id) AS skus
        FROM ({LIVE_BY_MONTH_SQL}) WHERE category IS NOT NULL GROUP BY category, ROLLUP (month)""",
    )
    exact = {
        (row["category"], row["month"]): (row["listings"], row["skus"])
        for row in counts.to_pylist()
    }
    estimated = {
        row[:2]: row[2:]
        for row in jobs.approx_category_listings(spark, folder).collect()
    }
    assert estimated == {
        group: pytest.approx(group_counts, rel=0.03, abs=2)
        for group, group_counts in exact.items()
    }


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark):
    folder = get_sample_folder("sf0.1")
    groups = query(
        folder,
        f"""SELECT category, month, list_sort(list(adjusted_discounted_price)) AS prices
        FROM ({LIVE_BY_MONTH_SQL}) WHERE adjusted_discounted_price IS NOT NULL GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:] for row in jobs.approx_price_quantiles(spark, folder).collect()
    }
    assert len(estimated) == groups.num_rows
    for group in groups.to_pylist():
        count, *quantiles = estimated[group["category"], group["month"]]
        assert count == len(group["prices"])
        assert quantiles == sorted(quantiles)
        for probability, price in zip([0.1, 0.5, 0.9, 0.99], quantiles, strict=True):
            assert isinstance(price, Decimal)
            assert (
                price
                in group["prices"][
                    max(0, int((probability - 0.002) * count) - 1) : int(
                        (probability + 0.002) * count
                    )
                    + 1
                ]
            )
