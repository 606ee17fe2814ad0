-- Rows written per exported table.
SELECT 'campaign_reports' AS table_name, count(*) AS rows_written FROM campaign_reports
UNION ALL SELECT 'keyword_reports', count(*) FROM keyword_reports
UNION ALL SELECT 'product_sales', count(*) FROM product_sales
UNION ALL SELECT 'product_costs', count(*) FROM product_costs
UNION ALL SELECT 'touchpoints', count(*) FROM touchpoints
