"""End-to-end marketing and sales pipeline, from lead attribution to the published reports.

Every write is labelled with the state of the input files. A rerun over unchanged inputs therefore
resumes from the first incomplete write, while a run after new data arrives republishes everything.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of
from tallymill.plans.marketing import reports
from tallymill.plans.marketing.channels import (
    MONTHLY_RULES,
    attribute_deals,
    attribute_leads,
)
from tallymill.plans.marketing.funnel import count_deals, count_leads, build_crm_funnel
from tallymill.plans.sales.reports import sales_per_owner_product
from tallymill.session import run_concurrently
from tallymill.sources.warehouse import Inputs, Outputs

INPUT_TABLES = ("crm_leads", "crm_deals", "ad_reports", "invoices", "invoice_lines")
# Maps each published table to the (lead count, amount) columns summed for its control totals.
CONTROL_TOTALS = {
    "monthly_crm_funnel": ("lead_count", None),
    **dict.fromkeys(
        ["performance_max_report", *reports.LEAD_REPORTS, "daily_marketing_report"],
        ("leads", "budget"),
    ),
    "sales_per_owner_product": (None, "with_tax"),
}


def write_monthly_counts(
    leads: DataFrame, deals: DataFrame, outputs: Outputs, label: str | None = None
) -> list[DataFrame]:
    """Write the attributed leads and deals and their counts per month and channel, and return the counts."""

    def write_lead_counts() -> DataFrame:
        df = attribute_leads(leads, MONTHLY_RULES).select(
            "id", "created_time", "lead_status", "source_text", "channel"
        )
        attributed_leads = outputs.table("labelled_leads").replace(df, label)
        return outputs.table("monthly_lead_counts").replace(
            count_leads(attributed_leads, month_of), label
        )

    def write_deal_counts() -> DataFrame:
        attributed_deals = outputs.table("labelled_deals").replace(
            attribute_deals(deals, leads), label
        )
        return outputs.table("monthly_deal_counts").replace(
            count_deals(attributed_deals, month_of), label
        )

    return run_concurrently(outputs.spark, write_lead_counts, write_deal_counts)


def refresh(inputs: Inputs, outputs: Outputs, run_time: datetime) -> DataFrame:
    """Publish the funnel, the channel reports and the sales table; return their control totals."""
    inputs.validate(INPUT_TABLES)
    label = inputs.state(INPUT_TABLES)
    leads, deals, ads, invoices, invoice_lines = inputs.read_all(*INPUT_TABLES)

    def publish(
        table_name: str, transform: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        table = outputs.table(table_name)
        return (
            table.read() if table.has(label) else table.replace(transform(*args), label)
        )

    lead_counts, deal_counts = write_monthly_counts(leads, deals, outputs, label)
    funnel = build_crm_funnel(lead_counts, deal_counts)
    publish("monthly_crm_funnel", reports.monthly_layout, funnel)
    build_lead_report = partial(reports.monthly_lead_report, lead_counts, ads)
    run_concurrently(
        inputs.spark,
        partial(
            publish,
            "performance_max_report",
            reports.monthly_funnel_report,
            funnel,
            ads,
        ),
        *(
            partial(publish, name, build_lead_report, report)
            for name, report in reports.LEAD_REPORTS.items()
        ),
    )
    run_concurrently(
        inputs.spark,
        partial(
            publish,
            "daily_marketing_report",
            reports.daily_marketing_report,
            leads,
            deals,
            ads,
        ),
        partial(
            publish,
            "sales_per_owner_product",
            sales_per_owner_product,
            invoices,
            invoice_lines,
            run_time,
        ),
    )
    return reduce(
        DataFrame.unionByName,
        (
            _compute_control_totals(name, outputs.table(name).read())
            for name in CONTROL_TOTALS
        ),
    )


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    total_leads, total_amount = (
        F.sum(column) if column else F.lit(None)
        for column in CONTROL_TOTALS[table_name]
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        total_leads.cast("bigint").alias("leads"),
        total_amount.cast("double").alias("total"),
    )
