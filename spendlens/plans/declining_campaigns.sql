-- Least-squares slope of each baseline forecast on its step.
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
per AS (
  SELECT campaign_id, count(*) AS n, max(date) AS last_date,
         avg(sales) AS m_sales, arg_min(sales, (date, platform)) AS f_sales, arg_max(sales, (date, platform)) AS l_sales,
         avg(roas) AS m_roas, arg_min(roas, (date, platform)) AS f_roas, arg_max(roas, (date, platform)) AS l_roas
  FROM daily GROUP BY campaign_id),
stk AS (
  SELECT campaign_id, n, last_date, 'sales' AS target, m_sales AS m, f_sales AS f, l_sales AS l FROM per
  UNION ALL SELECT campaign_id, n, last_date, 'roas', m_roas, f_roas, l_roas FROM per),
fc AS (
  SELECT campaign_id, target, CAST(last_date + CAST(i + 1 AS INTEGER) AS DATE) AS date, i::INTEGER AS step,
         m + i * (l - f) / n AS predicted
  FROM stk, range(0, 30) r(i)),
o AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, target ORDER BY date) - 1 AS i,
         row_number() OVER (PARTITION BY campaign_id, target ORDER BY date DESC) - 1 AS j
  FROM fc)
SELECT campaign_id, target, regr_slope(predicted, i) AS slope, regr_slope(predicted, i) < -0.01 AS declining
FROM o GROUP BY campaign_id, target HAVING count(*) > 5
