-- Stored daily campaign table with trailing spend, sales, ROAS and ACoS.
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
rw AS (SELECT *, sum(spend) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
       sum(sales) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r7,
       sum(spend) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS s14,
       sum(sales) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS r14,
       sum(spend) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
       sum(sales) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r30,
       sum(spend) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
       sum(sales) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS r90 FROM daily)
SELECT campaign_id, platform, date, impressions, clicks, spend, sales, orders, cpc, ctr, conversion_rate, acos, roas, s7 AS spend_rolling_7d, r7 AS sales_rolling_7d, r7 / CASE WHEN s7 = 0 THEN 1 ELSE s7 END AS roas_rolling_7d, s7 / CASE WHEN r7 = 0 THEN 1 ELSE r7 END AS acos_rolling_7d, s14 AS spend_rolling_14d, r14 AS sales_rolling_14d, r14 / CASE WHEN s14 = 0 THEN 1 ELSE s14 END AS roas_rolling_14d, s14 / CASE WHEN r14 = 0 THEN 1 ELSE r14 END AS acos_rolling_14d, s30 AS spend_rolling_30d, r30 AS sales_rolling_30d, r30 / CASE WHEN s30 = 0 THEN 1 ELSE s30 END AS roas_rolling_30d, s30 / CASE WHEN r30 = 0 THEN 1 ELSE r30 END AS acos_rolling_30d, s90 AS spend_rolling_90d, r90 AS sales_rolling_90d, r90 / CASE WHEN s90 = 0 THEN 1 ELSE s90 END AS roas_rolling_90d, s90 / CASE WHEN r90 = 0 THEN 1 ELSE r90 END AS acos_rolling_90d FROM rw
