"""Entry points for the sales jobs, which read ``invoices`` and ``invoice_lines``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.sales import allocation, reports
from tallymill.sources.warehouse import Inputs, Outputs


def sales_per_owner_product(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime | None = None
) -> DataFrame:
    """Publish sales lines with pre-tax and post-tax amounts, after allocating the header discount and tax."""
    sales = reports.sales_per_owner_product(
        *_read_invoices_and_lines(spark, input_dir), run_time or datetime.now(UTC)
    )
    return Outputs(spark, output_dir).table("sales_per_owner_product").replace(sales)


def allocate_discount(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sales lines with their allocated discount, the first step in building the sales table."""
    return allocation.allocate_discount(*_read_invoices_and_lines(spark, input_dir))


def allocate_tax(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sales lines with their allocated discount and tax, retaining the invoice ID."""
    return allocation.allocate_tax(*_read_invoices_and_lines(spark, input_dir))


def balanced_invoice_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate the header discount and tax across all lines so that the shares sum to the header amounts."""
    return allocation.balanced_allocation(*_read_invoices_and_lines(spark, input_dir))


def invoice_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each invoice total against the sales table and report the reason for any discrepancy."""
    return reports.invoice_reconciliation(*_read_invoices_and_lines(spark, input_dir))


def owner_product_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sales lines by seller and product."""
    return reports.owner_product_totals(
        allocation.sales_lines(*_read_invoices_and_lines(spark, input_dir))
    )


def owner_monthly_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank sellers by monthly invoiced amount, with rank change and growth."""
    return reports.owner_monthly_rank(Inputs(spark, input_dir).read("invoices"))


def _read_invoices_and_lines(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return Inputs(spark, input_dir).read_all("invoices", "invoice_lines")
