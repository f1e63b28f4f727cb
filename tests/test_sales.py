from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tallymill.plans.sales import allocation, jobs, reports
from tallymill.sources.warehouse import Inputs
from tests.support import table, values


def make_invoice(
    discount: str | None, tax: int | None, *lines: tuple, total: float | None = None
):
    """Build the header and line DataFrames for one invoice. Each line is (price, quantity, discount, tax)."""
    line_columns = ["list_price", "quantity", "discount", "tax"]
    common_fields = {"invoice_id": 1, "product": {"product_name": "p"}}
    rows = [
        {**common_fields, **dict(zip(line_columns, line, strict=True))}
        for line in lines
    ]
    header = {"id": 1, "discount": discount, "tax": tax, "grand_total": total}
    return table("invoices", [header]), table("invoice_lines", rows)


@pytest.mark.parametrize(
    ("header", "lines", "expected"),
    [
        pytest.param(
            ("30", 15),
            [(100, 1, 0, 0), (50, 2, 0, 0)],
            [(10, 90, 95), (20, 80, 90)],
            id="by quantity",
        ),
        pytest.param(
            ("30", 0),
            [(100, 1, 0, 0), (50, 2, 5, 4)],
            [(30, 70, 70), (60, 40, 44)],
            id="mixed discounts",
        ),
        pytest.param(
            (" 0.00 ", 0),
            [(20, 1, 2, 3)] * 2,
            [(2, 18, 21)],
            id="identical lines merge",
        ),
        pytest.param(
            ("0", 10),
            [(20, 1, 0, 1), (20, 1, 0, 2)],
            [(0, 20, 25)],
            id="lines merge after the tax",
        ),
        pytest.param(("30", 0), [(50, 2, 5, 0)], [], id="no undiscounted line"),
        pytest.param(
            ("30", 0),
            [(50, None, 0, 0), (9, 1, 1, 0)],
            [(None,) * 3] * 2,
            id="unknown basis",
        ),
        pytest.param(
            ("0", 5),
            [(10, 1, 0, 0), (10, -1, 0, 0)],
            [(0, -10, None), (0, 10, None)],
            id="zero basis",
        ),
        pytest.param(("10%", 0), [(50, 2, 0, 0)], [], id="unreadable discount"),
        pytest.param(("0", None), [(50, 2, 0, 0)], [], id="unknown tax"),
    ],
)
def test_sales_lines_match_hand_calculated_values(either_size, header, lines, expected):
    assert (
        values(
            allocation.sales_lines(*make_invoice(*header, *lines)),
            "discount",
            "without_tax",
            "with_tax",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("discount", "lines", "total", "status"),
    [
        ("n/a", [], 10, "no_lines"),
        ("n/a", [(10, 1, 0, 0)], 10, "bad_header"),
        ("1", [(10, 1, 1, 0)], 10, "dropped"),
        ("0", [(10, 1, 0, 0)], None, "unknown"),
        ("0", [(1, 1, 0, 0)], 1.01, "balanced"),
        ("0", [(1, 1, 0, 0)], 1.0101, "mismatch"),
    ],
)
def test_reconciliation_status(discount, lines, total, status):
    assert values(
        reports.invoice_reconciliation(*make_invoice(discount, 0, *lines, total=total)),
        "status",
    ) == [(status,)]


def test_balanced_allocations_sum_to_header_totals(spark, rough_sample):
    invoices_df, lines_df = Inputs(spark, rough_sample).read_all(
        "invoices", "invoice_lines"
    )
    allocated_df = (
        allocation.balanced_allocation(invoices_df, lines_df)
        .groupBy("invoice_id")
        .sum("discount_share", "tax_share")
    )
    joined_rows = allocated_df.join(
        allocation.select_invoice_headers(invoices_df), "invoice_id"
    ).collect()
    assert joined_rows
    for row in joined_rows:
        assert row[1:3] == pytest.approx(
            (row.invoice_discount or 0, float(row.invoice_tax or 0)), abs=1e-8
        )


def test_published_lines_share_run_timestamp(spark, tiny_sample):
    start_time = datetime.now(UTC).timestamp()
    [(last_run_micros,)] = values(
        jobs.sales_per_owner_product(spark, tiny_sample)
        .select(F.unix_micros("last_run"))
        .distinct()
    )
    assert start_time <= last_run_micros / 1e6 <= datetime.now(UTC).timestamp()
