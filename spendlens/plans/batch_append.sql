-- Distinct cleaned touchpoint rows, as stored after every batch is appended.
SELECT DISTINCT customer_id, touchpoint_id, platform, touchpoint_type, timestamp, campaign_id, keyword_id, conversion_timestamp,
       coalesce(conversion_value, 0) AS conversion_value, coalesce(attribution_weight, 0) AS attribution_weight, ingested_at
FROM touchpoints
