"""Allocate invoice header discounts and taxes to invoice lines.

For non-skewed invoices, all steps share one shuffle on the invoice key. An invoice with a large share
of all lines is handled separately as a hot key, so its lines are never shuffled into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import day_of
from tallymill.functions.numeric import MONEY, null_to_zero, parse_number, ratio
from tallymill.operators.skew import KeySubset, apply_with_skew_split

INVOICE_KEY = ["invoice_id"]
HEADER_COLUMNS = [
    *INVOICE_KEY,
    "invoice_date",
    "owner",
    "grand_total",
    "invoice_tax",
    "custom_canceled_invoice",
]
LINE_COLUMNS = ["product", "product_category", "product_price", "quantity"]


def select_invoice_headers(invoices: DataFrame) -> DataFrame:
    """Select invoice headers using the sales tables' column names. Unparseable discounts become null."""
    return invoices.select(
        F.col("id").alias("invoice_id"),
        day_of("invoice_date").alias("invoice_date"),
        F.col("owner_name").alias("owner"),
        "grand_total",
        F.col("tax").alias("invoice_tax"),
        F.coalesce("custom_canceled_invoice", F.lit(False)).alias(
            "custom_canceled_invoice"
        ),
        parse_number(F.col("discount")).alias("invoice_discount"),
    )


def allocate_discount(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return distinct lines that have a product, with their line discount or prorated header discount.

    Follows the business rules of the published sales table: a header discount is divided by the total
    quantity of undiscounted lines, but applied to every line. An invoice is excluded if its discount
    is unparseable, or if it has a header discount and no undiscounted lines. For allocations that
    always sum to the header amount, see ``balanced_allocation``.
    """
    return apply_with_skew_split(
        lines,
        INVOICE_KEY,
        lambda subset: _allocate_subset_discount(subset, invoices, lines),
    )


def allocate_tax(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines from ``allocate_discount`` with their line tax or prorated header tax.

    Invoices with a null header tax are excluded. The resulting lines are deduplicated within each invoice.
    """
    return apply_with_skew_split(
        lines,
        INVOICE_KEY,
        lambda subset: _allocate_subset_tax(
            subset, _allocate_subset_discount(subset, invoices, lines)
        ),
    )


def sales_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines from ``allocate_tax`` with ``without_tax`` and ``with_tax`` amounts added."""
    net_amount = (F.col("product_price") * F.col("quantity")).cast("double") - F.col(
        "discount"
    )
    return allocate_tax(invoices, lines).withColumns(
        {"without_tax": net_amount, "with_tax": net_amount + F.col("tax")}
    )


def balanced_allocation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate the header discount and tax across all lines so that the shares sum to the header amounts.

    Lines are weighted by quantity, or equally if the invoice's quantities sum to zero.
    """

    def add_totals_and_headers(subset: KeySubset) -> DataFrame:
        lines_with_totals = subset.with_totals(
            lines, {"basis": F.sum("quantity"), "lines": F.count("*")}
        )
        return subset.join(lines_with_totals, select_invoice_headers(invoices))

    weight = F.coalesce(
        ratio(null_to_zero("quantity"), F.col("basis")), 1 / F.col("lines")
    )
    return apply_with_skew_split(lines, INVOICE_KEY, add_totals_and_headers).select(
        "invoice_id",
        "product_id",
        "quantity",
        (null_to_zero("invoice_discount") * weight).alias("discount_share"),
        (null_to_zero("invoice_tax") * weight).alias("tax_share"),
    )


def _allocate_subset_discount(
    subset: KeySubset, invoices: DataFrame, lines: DataFrame
) -> DataFrame:
    is_undiscounted = F.col("discount") == 0
    basis = F.sum(F.when(is_undiscounted, F.coalesce("quantity", F.lit(0).cast(MONEY))))
    lines_with_headers = subset.join(
        subset.with_totals(lines, {"basis": basis}), select_invoice_headers(invoices)
    )
    can_allocate = (F.col("invoice_discount") == 0) | (
        (F.col("invoice_discount") != 0) & F.col("basis").isNotNull()
    )
    return (
        lines_with_headers.filter(F.col("product").isNotNull() & can_allocate)
        .select(
            *HEADER_COLUMNS,
            F.col("product.product_name").alias("product"),
            F.col("product.product_category").alias("product_category"),
            F.col("list_price").alias("product_price"),
            "quantity",
            F.col("tax").alias("product_tax"),
            "total_after_discount",
            _line_or_prorated_amount("discount", "invoice_discount").alias("discount"),
        )
        .distinct()
    )


def _allocate_subset_tax(subset: KeySubset, discounted_lines: DataFrame) -> DataFrame:
    taxable_lines = discounted_lines.filter(F.col("invoice_tax").isNotNull())
    return (
        subset.with_totals(taxable_lines, {"basis": F.sum("quantity")})
        .select(
            *HEADER_COLUMNS,
            *LINE_COLUMNS,
            "discount",
            _line_or_prorated_amount("product_tax", "invoice_tax").alias("tax"),
        )
        .distinct()
    )


def _line_or_prorated_amount(line_column: str, header_column: str) -> Column:
    """Return the line amount if the header amount is zero, else the header amount prorated by ``quantity / basis``."""
    prorated_amount = ratio(
        F.col(header_column).cast("double") * F.col("quantity"), F.col("basis")
    )
    return F.when(
        F.col(header_column) == 0, F.col(line_column).cast("double")
    ).otherwise(prorated_amount)
