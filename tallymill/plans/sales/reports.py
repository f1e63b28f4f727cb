"""Sales tables built on the allocated invoice lines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of
from tallymill.functions.numeric import MONEY_TOTAL, null_to_zero, ratio
from tallymill.functions.text import first_matching_label
from tallymill.operators.ranking import dense_rank
from tallymill.operators.series import previous_value
from tallymill.plans.sales.allocation import select_invoice_headers, sales_lines

# Maximum difference between an invoice total and the sum of its lines that is treated as rounding error.
BALANCE_TOLERANCE = 0.01


def sales_per_owner_product(
    invoices: DataFrame, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the published sales table: one row per allocated line, timestamped with ``run_time``."""
    return sales_lines(invoices, lines).select(
        "owner",
        "invoice_date",
        "product_category",
        "product",
        "product_price",
        "quantity",
        "discount",
        "without_tax",
        "with_tax",
        "grand_total",
        "custom_canceled_invoice",
        F.lit(run_time).alias("last_run"),
    )


def owner_product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines by seller and product."""
    return sales.groupBy("owner", "product").agg(
        ratio(F.sum("product_price"), F.count("product_price")).alias(
            "product_list_price"
        ),
        F.sum("quantity").cast(MONEY_TOTAL).alias("total_quantity"),
        *(
            F.sum(column).alias(f"total_{column}")
            for column in ("discount", "without_tax", "with_tax")
        ),
    )


def invoice_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each invoice total against its published lines and report the reason for any discrepancy."""
    line_counts = lines.groupBy("invoice_id").agg(F.count("*").alias("lines"))
    published_totals = (
        sales_lines(invoices, lines)
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("published_lines"),
            F.sum("with_tax").alias("published_total"),
        )
    )
    abs_difference = F.round(F.abs(F.col("published_total") - F.col("grand_total")), 4)
    status = first_matching_label(
        {
            "no_lines": F.col("lines").isNull(),
            "bad_header": F.col("invoice_tax").isNull()
            | F.col("invoice_discount").isNull(),
            "dropped": F.col("published_lines").isNull(),
            "unknown": abs_difference.isNull(),
            "balanced": abs_difference <= BALANCE_TOLERANCE,
        },
        default="mismatch",
    )
    return (
        select_invoice_headers(invoices)
        .join(line_counts, "invoice_id", "left")
        .join(published_totals, "invoice_id", "left")
        .select(
            "invoice_id",
            null_to_zero("lines").alias("lines"),
            null_to_zero("published_lines").alias("published_lines"),
            "published_total",
            "grand_total",
            status.alias("status"),
        )
    )


def owner_monthly_rank(invoices: DataFrame) -> DataFrame:
    """Rank sellers by monthly invoiced amount, with rank change and growth since their previous active month."""
    monthly_totals = (
        select_invoice_headers(invoices)
        .filter(~F.col("custom_canceled_invoice"))
        .dropna(subset=["owner", "invoice_date", "grand_total"])
        .groupBy("owner", month_of("invoice_date").alias("month"))
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum("grand_total").cast(MONEY_TOTAL).alias("invoiced"),
        )
    )
    previous_invoiced = previous_value("invoiced", ["owner"], "month")
    return dense_rank(monthly_totals, ["month"], "invoiced").withColumns(
        {
            "rank_change": previous_value("rank", ["owner"], "month") - F.col("rank"),
            "growth": ratio(F.col("invoiced") - previous_invoiced, previous_invoiced),
        }
    )
