-- Latest date per table and days since it at 2025-12-01.
WITH l AS (SELECT 'campaign_reports' AS table_name, max(date) AS latest_date FROM campaign_reports
UNION ALL
SELECT 'keyword_reports' AS table_name, max(date) AS latest_date FROM keyword_reports
UNION ALL
SELECT 'product_sales' AS table_name, max(date) AS latest_date FROM product_sales
UNION ALL
SELECT 'product_costs' AS table_name, max(date) AS latest_date FROM product_costs
UNION ALL
SELECT 'touchpoints' AS table_name, max(CAST(timestamp AS DATE)) AS latest_date FROM touchpoints
UNION ALL
SELECT 'experiments' AS table_name, max(date) AS latest_date FROM experiments
UNION ALL
SELECT 'reward_events' AS table_name, max(CAST(event_ts AS DATE)) AS latest_date FROM reward_events)
SELECT table_name, latest_date, (DATE '2025-12-01' - latest_date)::INTEGER AS days_since,
       CASE WHEN latest_date IS NULL THEN 'Unknown' WHEN DATE '2025-12-01' - latest_date <= 0 THEN 'Current'
            WHEN DATE '2025-12-01' - latest_date <= 1 THEN 'Recent' WHEN DATE '2025-12-01' - latest_date <= 7 THEN 'Weekly'
            ELSE 'Stale' END AS freshness FROM l
