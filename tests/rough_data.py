"""Copy the sample tables with injected skew, nulls and duplicates, keeping key and required columns valid."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.schemas import SCHEMAS

# Columns skewed by assigning the same value to about a third of the rows.
SKEWED_COLUMNS = {
    "crm_leads": ["converted_detail_deal"],
    "ad_reports": ["campaign_name"],
    "invoice_lines": ["invoice_id"],
    "products": ["store_id"],
    "sku_stats": ["product_id", "extraction_date"],
}
# Tables in which duplicates of a single row make up a third of the rows.
DUPLICATE_SKEW_TABLES = ["ad_reports", "sku_stats", "review_responses"]


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    for table_name in SCHEMAS:
        path = source_dir / f"{table_name}.parquet"
        if path.exists():
            table = pq.read_table(path)
            rows = _inject_dirty_data(table_name, table.to_pylist(), rng)
            pq.write_table(
                pa.Table.from_pylist(rows, table.schema), target_dir / path.name
            )


def _inject_dirty_data(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    schema = SCHEMAS[table_name]
    if table_name == "review_responses":
        rows = list({row["response_id"]: row for row in rows}.values())

    skewed_columns = SKEWED_COLUMNS.get(table_name, [])
    template_row = dict(
        next(
            row
            for row in reversed(rows)
            if all(row[column] for column in skewed_columns)
        )
    )
    for row in rows:
        if rng.random() < 1 / 3:
            row.update({column: template_row[column] for column in skewed_columns})
            if table_name == "sku_stats":
                row["sku_id"] += "0"
        for column in row:
            if column not in schema.key + schema.required and rng.random() < 0.05:
                row[column] = None

    if not schema.key:
        rows += rng.sample(rows, len(rows) // 10)
    if table_name in DUPLICATE_SKEW_TABLES:
        rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows
