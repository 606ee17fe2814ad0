-- Enabled keyword records parsed from landed JSON.
WITH e AS (SELECT * FROM api_exports WHERE endpoint = 'keywords' AND json_valid(payload))
SELECT export_id, payload->>'keywordId' AS keyword_id, payload->>'campaignId' AS campaign_id,
       payload->>'keywordText' AS keyword, payload->>'matchType' AS match_type, TRY_CAST(payload->>'bid' AS DOUBLE) AS bid,
       TRY_CAST(payload->>'reportDate' AS DATE) AS date, TRY_CAST(payload->>'impressions' AS BIGINT) AS impressions,
       TRY_CAST(payload->>'clicks' AS BIGINT) AS clicks, TRY_CAST(payload->>'spend' AS DOUBLE) AS spend,
       TRY_CAST(payload->>'sales' AS DOUBLE) AS sales, TRY_CAST(payload->>'orders' AS BIGINT) AS orders,
       TRY_CAST(payload->>'avgPosition' AS DOUBLE) AS avg_position
FROM e WHERE payload->>'state' IS NULL OR payload->>'state' = 'enabled'
