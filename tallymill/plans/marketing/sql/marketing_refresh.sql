SELECT 'monthly_crm_funnel' AS table_name, count(*) AS row_count, sum(lead_count)::BIGINT AS leads, NULL::DOUBLE AS total
FROM ${monthly_crm_funnel}
UNION ALL
SELECT 'performance_max_report', count(*), sum(leads)::BIGINT, sum(budget) FROM ${performance_max_report}
UNION ALL
SELECT 'display_report', count(*), sum(leads)::BIGINT, sum(budget) FROM ${display_report}
UNION ALL
SELECT 'search_report', count(*), sum(leads)::BIGINT, sum(budget) FROM ${search_report}
UNION ALL
SELECT 'discovery_report', count(*), sum(leads)::BIGINT, sum(budget) FROM ${discovery_report}
UNION ALL
SELECT 'video_report', count(*), sum(leads)::BIGINT, sum(budget) FROM ${video_report}
UNION ALL
SELECT 'social_report', count(*), sum(leads)::BIGINT, sum(budget) FROM ${social_report}
UNION ALL
SELECT 'daily_marketing_report', count(*), sum(leads)::BIGINT, sum(budget) FROM ${daily_marketing_report}
UNION ALL
SELECT 'sales_per_owner_product', count(*), NULL, sum(with_tax) FROM ${sales_per_owner_product}
