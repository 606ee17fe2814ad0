-- Correlation of daily features with sales, leak flags and a constant-target flag.
WITH l AS (SELECT DISTINCT * FROM campaign_reports),
lc AS (
  SELECT campaign_id, platform, date, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         coalesce(spend, 0) AS spend, coalesce(sales, 0) AS sales, coalesce(orders, 0) AS orders
  FROM l),
dsum AS (
  SELECT campaign_id, platform, date, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(spend)::DOUBLE AS spend, sum(sales)::DOUBLE AS sales, sum(orders)::BIGINT AS orders
  FROM lc GROUP BY campaign_id, platform, date),
daily AS (
  SELECT *, spend / CASE WHEN clicks = 0 THEN 1 ELSE clicks END AS cpc,
         clicks / CASE WHEN impressions = 0 THEN 1 ELSE impressions END AS ctr,
         orders / CASE WHEN clicks = 0 THEN 1 ELSE clicks END AS conversion_rate,
         spend / CASE WHEN sales = 0 THEN 1 ELSE sales END AS acos,
         sales / CASE WHEN spend = 0 THEN 1 ELSE spend END AS roas
  FROM dsum),
c AS (SELECT 'impressions' AS feature, CASE WHEN count(*) >= 2 AND min(impressions) < max(impressions) AND min(sales) < max(sales) THEN corr(impressions, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily
UNION ALL
SELECT 'clicks' AS feature, CASE WHEN count(*) >= 2 AND min(clicks) < max(clicks) AND min(sales) < max(sales) THEN corr(clicks, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily
UNION ALL
SELECT 'spend' AS feature, CASE WHEN count(*) >= 2 AND min(spend) < max(spend) AND min(sales) < max(sales) THEN corr(spend, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily
UNION ALL
SELECT 'orders' AS feature, CASE WHEN count(*) >= 2 AND min(orders) < max(orders) AND min(sales) < max(sales) THEN corr(orders, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily
UNION ALL
SELECT 'cpc' AS feature, CASE WHEN count(*) >= 2 AND min(cpc) < max(cpc) AND min(sales) < max(sales) THEN corr(cpc, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily
UNION ALL
SELECT 'ctr' AS feature, CASE WHEN count(*) >= 2 AND min(ctr) < max(ctr) AND min(sales) < max(sales) THEN corr(ctr, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily
UNION ALL
SELECT 'conversion_rate' AS feature, CASE WHEN count(*) >= 2 AND min(conversion_rate) < max(conversion_rate) AND min(sales) < max(sales) THEN corr(conversion_rate, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily
UNION ALL
SELECT 'acos' AS feature, CASE WHEN count(*) >= 2 AND min(acos) < max(acos) AND min(sales) < max(sales) THEN corr(acos, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily
UNION ALL
SELECT 'roas' AS feature, CASE WHEN count(*) >= 2 AND min(roas) < max(roas) AND min(sales) < max(sales) THEN corr(roas, sales) END AS correlation,
       coalesce(min(sales) = max(sales), true) AS target_constant FROM daily)
SELECT feature, correlation, coalesce(abs(correlation) > 0.99, false) AS leaks, target_constant FROM c
