"""Explicit schemas for the input tables. Columns are resolved by name and types are never inferred."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's column DDL, primary key columns and additional non-nullable columns."""

    columns: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()


SCHEMAS = {
    "crm_leads": TableSchema(
        """id bigint, created_time timestamp_ntz, lead_source string, custom_campaign string,
        lead_status string, converted_detail_deal string, synced_at timestamp_ntz""",
        key=("id",),
        required=("synced_at",),
    ),
    "crm_deals": TableSchema(
        "id bigint, created_time timestamp_ntz, stage string, synced_at timestamp_ntz",
        key=("id",),
        required=("synced_at",),
    ),
    "ad_reports": TableSchema(
        """feed string, report_date date, date_start date, campaign_name string,
        ad_network_type string, objective string, impressions bigint, clicks bigint,
        cost_micros bigint, spend decimal(18,4), synced_at timestamp_ntz""",
        required=("feed", "synced_at"),
    ),
    "invoices": TableSchema(
        """id bigint, invoice_date timestamp_ntz, owner_name string, discount string,
        tax decimal(18,4), grand_total decimal(18,4), custom_canceled_invoice boolean""",
        key=("id",),
    ),
    "invoice_lines": TableSchema("""invoice_id bigint, product_id bigint,
        product struct<product_name: string, product_category: string>,
        list_price decimal(18,4), quantity decimal(18,4), discount decimal(18,4),
        tax decimal(18,4), total_after_discount decimal(18,4)"""),
    "brands": TableSchema(
        """brand_id bigint, brand_name string, include_flag string,
        coverage array<struct<store_uid: string, brand_name: string, channel_type: string,
                              platform: string, crawled: string, decision: string>>""",
        key=("brand_id",),
    ),
    "stores": TableSchema(
        "store_id string, store_type string, brand string, brand_id bigint",
        key=("store_id",),
    ),
    "products": TableSchema(
        """product_id string, store_id string, product_name string, product_details string,
        category string, subcategory string, gender string, create_date date, review_crawled string""",
        key=("product_id",),
    ),
    "product_stats": TableSchema(
        """product_id string, extraction_date date, update_date date,
        total_sales bigint, favorites bigint, total_reviews_review_api bigint,
        increment_sale bigint, increment_reviews bigint, increment_favorites bigint,
        adjust_sales_rule_id bigint, avg_price decimal(18,4), avg_discounted_price decimal(18,4),
        avg_promotion_price decimal(18,4), avg_adjusted_discounted_price decimal(18,4),
        weighted_adjusted_discounted_price decimal(18,4)""",
        key=("product_id", "extraction_date"),
    ),
    "sku_stats": TableSchema(
        """product_id string, sku_id string, extraction_date date, edition string,
        price decimal(18,4), discounted_price decimal(18,4), promotion_price decimal(18,4),
        adjusted_discounted_price decimal(18,4), adjusted_ratio decimal(9,6),
        adjust_price_rule_id bigint, festival_price decimal(18,4), deposit_price decimal(18,4),
        delta_price decimal(18,4), delta_disprice decimal(18,4), price_backup decimal(18,4),
        discounted_price_backup decimal(18,4), inventory bigint, create_date date,
        update_date date, created_at timestamp_ntz""",
        required=("product_id", "sku_id", "extraction_date", "edition"),
    ),
    "review_responses": TableSchema(
        """response_id bigint, product_id string, run_date date, fetched_at timestamp_ntz,
        page_num int, http_status int, payload string""",
        required=("response_id", "product_id", "run_date", "fetched_at"),
    ),
    "asset_returns": TableSchema(
        "asset string, month_start date, ret double",
        key=("asset", "month_start"),
    ),
    "holdings": TableSchema(
        "portfolio_id bigint, asset string, amount bigint",
        required=("portfolio_id", "asset", "amount"),
    ),
}
