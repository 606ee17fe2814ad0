-- Spend and returns per campaign, match type and keyword text.
WITH k AS (SELECT campaign_id, trim(regexp_replace(lower(match_type), '[\s\p{Z}]+', ' ', 'g')) AS match_type,
                  trim(regexp_replace(lower(keyword), '[\s\p{Z}]+', ' ', 'g')) AS keyword_text,
                  impressions, clicks, spend, sales, orders, bid FROM (SELECT DISTINCT * FROM keyword_reports)),
g AS (SELECT campaign_id, match_type, keyword_text, coalesce(sum(impressions), 0)::BIGINT AS impressions,
             coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(spend), 0) AS spend, coalesce(sum(sales), 0) AS sales,
             coalesce(sum(orders), 0)::BIGINT AS orders, avg(bid) AS avg_bid FROM k GROUP BY ALL),
t AS (SELECT *, sum(spend) OVER (PARTITION BY campaign_id, match_type) AS total FROM g)
SELECT campaign_id, match_type, keyword_text, impressions, clicks, spend, sales, orders,
       sales / CASE WHEN spend = 0 THEN 1 ELSE spend END AS roas, spend / CASE WHEN sales = 0 THEN 1 ELSE sales END AS acos,
       spend / CASE WHEN clicks = 0 THEN 1 ELSE clicks END AS cpc, avg_bid,
       CASE WHEN total = 0 THEN 0 ELSE spend / total END AS spend_share FROM t
