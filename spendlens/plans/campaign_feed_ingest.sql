-- Enabled campaign records parsed from landed JSON, with derived rates.
WITH e AS (SELECT * FROM api_exports WHERE endpoint = 'campaigns' AND json_valid(payload)),
p AS (
  SELECT export_id, platform, payload->>'state' AS state, payload->>'campaignId' AS campaign_id,
         payload->>'campaignType' AS campaign_type, TRY_CAST(payload->>'reportDate' AS DATE) AS date,
         TRY_CAST(payload->>'impressions' AS BIGINT) AS impressions, TRY_CAST(payload->>'clicks' AS BIGINT) AS clicks,
         TRY_CAST(payload->>'spend' AS DOUBLE) AS spend, TRY_CAST(payload->>'sales' AS DOUBLE) AS sales,
         TRY_CAST(payload->>'orders' AS BIGINT) AS orders
  FROM e)
SELECT export_id, campaign_id, platform, campaign_type, date, impressions, clicks, spend, sales, orders,
       CASE WHEN clicks <> 0 THEN spend / clicks END AS cpc,
       CASE WHEN sales <> 0 THEN spend / sales END AS acos,
       CASE WHEN spend <> 0 THEN sales / spend END AS roas,
       CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN 100.0 * orders / clicks END AS conversion_rate
FROM p WHERE state IS NULL OR state = 'enabled'
