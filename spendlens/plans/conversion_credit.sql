WITH touches AS (SELECT DISTINCT * FROM touchpoints),
conversions AS (SELECT touchpoint_id AS conversion_id, customer_id, conversion_timestamp AS converted,
                       coalesce(conversion_value, 0) AS value, timestamp AS own
                FROM touches WHERE conversion_timestamp IS NOT NULL),
pairs AS (
    SELECT c.*, t.touchpoint_id, t.platform, t.campaign_id, t.timestamp
    FROM conversions c JOIN touches t ON t.customer_id = c.customer_id
     AND t.timestamp BETWEEN c.converted - INTERVAL 30 DAY AND c.converted
    UNION ALL
    SELECT c.*, t.touchpoint_id, t.platform, t.campaign_id, t.timestamp
    FROM conversions c JOIN touches t ON t.touchpoint_id = c.conversion_id
    WHERE NOT EXISTS (SELECT 1 FROM touches o WHERE o.customer_id = c.customer_id
                      AND o.timestamp BETWEEN c.converted - INTERVAL 30 DAY AND c.converted)),
aged AS (SELECT *, floor((epoch_us(converted) - epoch_us(timestamp)) / 86400000000.0)::BIGINT AS days FROM pairs),
shares AS (SELECT *, exp(-0.1 * days) / sum(exp(-0.1 * days)) OVER (PARTITION BY conversion_id) AS share FROM aged)
SELECT conversion_id, touchpoint_id, customer_id, platform, campaign_id, days AS days_to_conversion, share,
       share * value AS credit
FROM shares
