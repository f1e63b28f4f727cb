from datetime import date

import pytest

from tallymill.plans.marketing import ads, channels, insights, jobs, junk_model, reports
from tallymill.sources.warehouse import Outputs
from tests.support import assert_data_equal, table, values

DAY = "2022-03-01"


def make_lead(
    lead_id: int,
    source: str | None = "Google Search",
    status: str | None = "Contacted",
    **overrides,
) -> dict:
    return {
        "id": lead_id,
        "created_time": DAY,
        "lead_source": source,
        "lead_status": status,
        **overrides,
    }


def make_search_ad(**overrides) -> dict:
    metrics = {"impressions": 1000, "clicks": 30, "cost_micros": 10_016_000}
    return {
        "feed": "account",
        "ad_network_type": "SEARCH",
        "report_date": DAY,
        **metrics,
        **overrides,
    }


def build_daily_report(leads: list[dict], ad: dict, complete: bool = False):
    deals = table(
        "crm_deals", [{"id": 7, "created_time": DAY, "stage": channels.SIGNED_STAGE}]
    )
    return reports.daily_marketing_report(
        table("crm_leads", leads), deals, table("ad_reports", [ad]), complete
    )


JUNK_LEAD = make_lead(1, status="Junk Lead")
DUPLICATE_LEAD = make_lead(2, status="Duplicated")
CONVERTED_LEAD = make_lead(3, converted_detail_deal="7")


def test_attribution_uses_first_matching_rule_and_prefers_source_over_campaign():
    expected = {
        "Facebook + Instagram": "Instagram",
        "research": "Search Ads",
        "SEARCH": None,
        "": None,
        None: "GDN",
    }
    leads = table(
        "crm_leads",
        [
            make_lead(n, source, custom_campaign="GDN Brand")
            for n, source in enumerate(expected)
        ],
    )
    assert (
        dict(values(channels.attribute_leads(leads), "lead_source", "channel"))
        == expected
    )


def test_deal_appears_once_per_lead_with_exact_id_match():
    leads = [
        make_lead(n, converted_detail_deal=raw_id)
        for n, raw_id in enumerate(["7", "7", "08", " 8", "8.0", "x", "9"])
    ]
    attributed = channels.attribute_deals(
        table("crm_deals", [{"id": 7}, {"id": 8}]), table("crm_leads", leads)
    )
    assert values(attributed, "deal_id", "lead_id", "is_customer") == [
        (7, 0, False),
        (7, 1, False),
        (8, None, False),
    ]


def test_daily_report_matches_expected_values():
    # Cost per lead uses the rounded budget; the unrounded budget would give 2.50.
    assert values(
        build_daily_report(
            [JUNK_LEAD, DUPLICATE_LEAD, CONVERTED_LEAD, make_lead(4)], make_search_ad()
        )
    ) == [
        (
            "Search Ads",
            date(2022, 3, 1),
            1000,
            30,
            3.0,
            10.02,
            0.33,
            4,
            1,
            1,
            1,
            2,
            13.33,
            2.51,
        )
    ]


def test_missing_counts_in_default_and_complete_reports():
    assert values(
        build_daily_report([JUNK_LEAD], make_search_ad(clicks=0)),
        "mql",
        "deals",
        "cpc",
        "conv",
    ) == [(None,) * 4]
    assert values(build_daily_report([CONVERTED_LEAD], make_search_ad())) == []
    assert values(
        build_daily_report([CONVERTED_LEAD], make_search_ad(), complete=True),
        "junk_leads",
        "mql",
        "deals",
    ) == [(0, 1, 1)]


@pytest.mark.parametrize(("complete", "deals"), [(False, None), (True, 1)])
def test_social_budget_is_unrounded_and_deals_require_complete_report(complete, deals):
    ad = {
        "feed": "social",
        "objective": "CONVERSIONS",
        "report_date": DAY,
        "clicks": 8,
        "spend": "1.005",
    }
    report = build_daily_report(
        [make_lead(1, "Facebook", "Junk Lead", converted_detail_deal="7")], ad, complete
    )
    assert values(report, "budget", "deals") == [(1.005, deals)]


def test_ad_row_can_be_attributed_to_two_channels():
    ad = make_search_ad(
        feed="campaign", campaign_name="Leads-Performance Max Display Network"
    )
    kpis = reports.daily_ad_kpis(table("ad_reports", [ad]))
    assert values(kpis, "campaign", "clicks") == [("GDN", 30), ("Performance Max", 30)]


def test_social_totals_are_sorted(spark, sample):
    for job in jobs.social_monthly_spend, jobs.instagram_impressions:
        months = [(row.year, row.month) for row in job(spark, sample).collect()]
        assert months == [
            (None, None),
            *((2022, month) for month in range(1, 10)),
            (2021, 11),
            (2021, 12),
        ]


def test_campaign_share_denominator_includes_campaigns_outside_top_n():
    costs = {"a": 4, "b": 4, "c": 2}
    ad_reports = table(
        "ad_reports",
        [
            make_search_ad(campaign_name=name, cost_micros=cost)
            for name, cost in costs.items()
        ],
    )
    top_campaigns = ads.campaign_spend_rank(ad_reports, length=1)
    assert values(top_campaigns, "campaign_name", "rank", "share") == [
        (name, 1, pytest.approx(0.4)) for name in "ab"
    ]


@pytest.mark.parametrize(
    ("second_budget", "fit"), [(3, (1.0, -1.0, 1.0)), (1, (None, None, None))]
)
def test_spend_response_includes_days_without_leads(second_budget, fit):
    spend = [
        make_search_ad(report_date="2022-02-28", cost_micros=10**6),
        make_search_ad(cost_micros=second_budget * 10**6),
    ]
    [regression] = values(
        insights.spend_response(
            table("crm_leads", [make_lead(1), make_lead(2)]), table("ad_reports", spend)
        )
    )
    assert regression == pytest.approx(("Search Ads", 2, *fit))


def test_funnel_job_is_idempotent(spark, tiny_sample, tmp_path):
    table_names = [
        "labelled_leads",
        "labelled_deals",
        "monthly_lead_counts",
        "monthly_crm_funnel",
    ]
    jobs.monthly_crm_funnel(spark, tiny_sample, tmp_path)
    first_run = {
        name: Outputs(spark, tmp_path).table(name).read() for name in table_names
    }
    jobs.monthly_crm_funnel(spark, tiny_sample, tmp_path)
    for name in table_names:
        assert_data_equal(Outputs(spark, tmp_path).table(name).read(), first_run[name])


def test_junk_model_generalizes_to_holdout_leads(spark, sample):
    scores = jobs.junk_lead_scores(spark, sample).toPandas()
    holdout = scores[scores.split == "test"]
    is_junk = holdout.is_junk.astype(bool)
    junk_scores = holdout.score[is_junk].to_numpy()[:, None]
    non_junk_scores = holdout.score[~is_junk].to_numpy()
    assert len(holdout) >= 2000
    assert (junk_scores > non_junk_scores).mean() + (
        junk_scores == non_junk_scores
    ).mean() / 2 >= 0.7
    assert holdout.score.mean() == pytest.approx(is_junk.mean(), abs=0.03)
    assert scores.score.between(0, 1).all()


def test_junk_model_does_not_leak_holdout_labels():
    def score_leads(holdout_status: str) -> list[tuple]:
        holdout = [
            make_lead(n, f"unseen {n}", holdout_status, created_time="2022-06-01")
            for n in (10, 11)
        ]
        unlabelled = [make_lead(20, None, None), make_lead(21, created_time=None)]
        return values(
            junk_model.junk_lead_scores(
                table(
                    "crm_leads",
                    [JUNK_LEAD, make_lead(4, "Referral"), *holdout, *unlabelled],
                )
            )
        )

    junk_result = score_leads("Junk Lead")
    contacted_result = score_leads("Contacted")
    assert [row[1] for row in junk_result] == [
        "train",
        "train",
        "test",
        "test",
        "unlabelled",
        "unlabelled",
    ]
    assert [row[3] for row in junk_result] == pytest.approx(
        [row[3] for row in contacted_result]
    )


@pytest.mark.parametrize(
    ("status", "score"), [(None, None), ("Junk Lead", 1.0), ("Contacted", 0.0)]
)
def test_junk_scores_with_fewer_than_two_classes(status, score):
    assert values(
        junk_model.junk_lead_scores(table("crm_leads", [make_lead(1, status=status)])),
        "score",
    ) == [(score,)]
