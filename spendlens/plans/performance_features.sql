-- Lags, trailing means and calendar features per campaign-day.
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
pc AS (SELECT platform, (row_number() OVER (ORDER BY platform) - 1)::INTEGER AS platform_code FROM (SELECT DISTINCT platform FROM daily)),
f AS (
  SELECT campaign_id, daily.platform, date, coalesce(lag(spend, 1) OVER w, spend) AS spend_lag_1,
         coalesce(lag(spend, 3) OVER w, spend) AS spend_lag_3,
         coalesce(lag(spend, 7) OVER w, spend) AS spend_lag_7,
         coalesce(lag(sales, 1) OVER w, sales) AS sales_lag_1,
         coalesce(lag(sales, 3) OVER w, sales) AS sales_lag_3,
         coalesce(lag(sales, 7) OVER w, sales) AS sales_lag_7,
         coalesce(lag(roas, 1) OVER w, roas) AS roas_lag_1,
         coalesce(lag(roas, 3) OVER w, roas) AS roas_lag_3,
         coalesce(lag(roas, 7) OVER w, roas) AS roas_lag_7,
         coalesce(lag(acos, 1) OVER w, acos) AS acos_lag_1,
         coalesce(lag(acos, 3) OVER w, acos) AS acos_lag_3,
         coalesce(lag(acos, 7) OVER w, acos) AS acos_lag_7,
         avg(spend) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS spend_rolling_7,
         avg(spend) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS spend_rolling_14,
         avg(spend) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS spend_rolling_30,
         avg(sales) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sales_rolling_7,
         avg(sales) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS sales_rolling_14,
         avg(sales) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sales_rolling_30,
         avg(roas) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roas_rolling_7,
         avg(roas) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS roas_rolling_14,
         avg(roas) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS roas_rolling_30,
         avg(acos) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS acos_rolling_7,
         avg(acos) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS acos_rolling_14,
         avg(acos) OVER (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS acos_rolling_30,
         (isodow(date) - 1)::INTEGER AS day_of_week, month(date)::INTEGER AS month, quarter(date)::INTEGER AS quarter,
         dayofyear(date)::INTEGER AS day_of_year, sin(2 * pi() * dayofyear(date) / 365) AS day_sin,
         cos(2 * pi() * dayofyear(date) / 365) AS day_cos, platform_code
  FROM daily JOIN pc USING (platform)
  WINDOW w AS (PARTITION BY campaign_id ORDER BY date, daily.platform))
SELECT * FROM f
