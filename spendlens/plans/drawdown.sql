-- Running ROAS peak, drawdown, worst drawdown and risk score.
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
rr0 AS (
  SELECT *, avg(roas) OVER w30 AS roas_rolling_mean, stddev_samp(roas) OVER w30 AS sd30
  FROM daily WINDOW w30 AS (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
rr1 AS (SELECT *, coalesce(sd30, (SELECT stddev_samp(roas) FROM daily)) AS sdx FROM rr0),
rr2 AS (SELECT *, CASE WHEN sdx = 0 THEN 0.1 ELSE sdx END AS roas_rolling_std, roas - (1 + 0.12 / 365) AS excess_roas FROM rr1),
rr AS (
  SELECT *, coalesce(CASE WHEN roas_rolling_std IS NOT NULL AND roas_rolling_std <> 0
                          THEN least(greatest(excess_roas / roas_rolling_std, -5), 5) END, 0.0) AS sharpe_ratio,
         roas_rolling_mean - 1.65 * roas_rolling_std AS roas_var_95
  FROM rr2),
dd0 AS (SELECT *, max(roas) OVER wu AS roas_cummax FROM rr
        WINDOW wu AS (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd1 AS (SELECT *, (roas - roas_cummax) / CASE WHEN roas_cummax = 0 THEN 1 ELSE roas_cummax END AS drawdown FROM dd0),
dd2 AS (SELECT *, min(drawdown) OVER wu AS max_drawdown FROM dd1
        WINDOW wu AS (PARTITION BY campaign_id ORDER BY date, platform ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (SELECT *, least(greatest(50 + 10 * least(greatest(sharpe_ratio, -2), 2)
                               + 50 * least(greatest(max_drawdown, -0.5), 0), 0), 100) AS risk_score FROM dd2)
SELECT campaign_id, platform, date, roas_cummax, drawdown, max_drawdown, risk_score FROM dd
