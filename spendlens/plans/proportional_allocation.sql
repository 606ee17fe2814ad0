-- Budget in proportion to expected return, clamped and rescaled once.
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
mx AS (SELECT max(date) AS m FROM daily),
pf AS (SELECT campaign_id, min(portfolio_id) AS portfolio_id FROM campaign_reports WHERE portfolio_id IS NOT NULL GROUP BY campaign_id),
er0 AS (SELECT campaign_id, avg(roas) * (1 + 0.1 * 1.0) AS mu, count(*) AS days FROM daily, mx WHERE date >= m - 30 GROUP BY campaign_id),
er AS (SELECT pf.portfolio_id, er0.campaign_id, mu, days FROM er0 JOIN pf USING (campaign_id)),
x AS (SELECT er.*, coalesce(b.min_share, 0) AS lo, coalesce(b.max_share, 1) AS hi FROM er LEFT JOIN budget_bounds b USING (campaign_id)),
y AS (SELECT *, sum(mu) OVER p AS sm, count(*) OVER p AS n FROM x WINDOW p AS (PARTITION BY portfolio_id)),
z AS (SELECT *, least(greatest(CASE WHEN sm > 0 THEN mu / sm ELSE 1.0 / n END, lo), hi) AS cl FROM y),
z2 AS (SELECT *, sum(cl) OVER (PARTITION BY portfolio_id) AS sc FROM z),
z3 AS (SELECT *, CASE WHEN sc <> 0 THEN cl / sc ELSE 1.0 / n END AS share FROM z2)
SELECT portfolio_id, campaign_id, share, share * 100000 AS allocation, share >= lo AND share <= hi AS within_bounds,
       sum(share * mu) OVER (PARTITION BY portfolio_id) AS expected_return,
       coalesce(stddev_pop(mu) OVER (PARTITION BY portfolio_id), 0.0) AS risk FROM z3
