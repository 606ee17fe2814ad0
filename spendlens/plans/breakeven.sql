-- Campaign-days reaching a true ROAS of at least 2.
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
c AS (SELECT DISTINCT * FROM product_costs),
cc AS (
  SELECT asin, date, coalesce(cost_of_goods_sold, 0) AS cogs, coalesce(platform_fees, 0) AS pf,
         coalesce(fulfillment_fees, 0) AS ff, coalesce(storage_fees, 0) AS sf,
         coalesce(payment_terms_days, 0) AS terms, coalesce(carrying_cost_rate, 0) AS ccr
  FROM c),
cm AS (SELECT date, avg(cogs) AS cogs, avg(pf) AS pf, avg(ff) AS ff, avg(terms) AS terms, avg(ccr) AS ccr
       FROM cc GROUP BY date),
camps AS (SELECT campaign_id, row_number() OVER (ORDER BY campaign_id) - 1 AS i
          FROM (SELECT DISTINCT campaign_id FROM campaign_reports WHERE campaign_id IS NOT NULL)),
prods AS (SELECT asin, row_number() OVER (ORDER BY asin) - 1 AS j
          FROM (SELECT DISTINCT asin FROM product_sales WHERE asin IS NOT NULL)),
pm AS (SELECT campaign_id, asin FROM camps JOIN prods ON j = i % (SELECT count(*) FROM prods)),
tm AS (
  SELECT d.*, pm.asin,
         coalesce(cc.cogs, cm.cogs, 0.4 * d.sales) AS cost_of_goods_sold,
         coalesce(cc.pf, cm.pf, 0.12 * d.sales) AS platform_fees,
         coalesce(cc.ff, cm.ff, 3.5 * d.orders) AS fulfillment_fees,
         coalesce(cc.sf, 2.0) AS storage_fees,
         coalesce(cc.terms, floor(cm.terms)::BIGINT, 30)::BIGINT AS payment_terms_days,
         coalesce(cc.ccr, cm.ccr, 0.15) AS carrying_cost_rate
  FROM daily d LEFT JOIN pm USING (campaign_id)
  LEFT JOIN cc ON cc.asin = pm.asin AND cc.date = d.date
  LEFT JOIN cm ON cm.date = d.date),
tm2 AS (SELECT *, sales - platform_fees AS net_revenue,
               cost_of_goods_sold + fulfillment_fees + storage_fees + spend AS total_variable_costs FROM tm),
tm3 AS (SELECT *, net_revenue - total_variable_costs AS contribution_margin FROM tm2),
tmf AS (
  SELECT *, contribution_margin / CASE WHEN sales = 0 THEN 1 ELSE sales END AS contribution_margin_rate,
         contribution_margin / CASE WHEN sales = 0 THEN 1 ELSE sales END AS breakeven_acos,
         contribution_margin / CASE WHEN spend = 0 THEN 1 ELSE spend END AS true_roas,
         sales / CASE WHEN spend = 0 THEN 1 ELSE spend END AS basic_roas
  FROM tm3),
roi0 AS (
  SELECT campaign_id, platform, date, sales, spend, orders, platform_fees AS f, cost_of_goods_sold AS g, 0.08 * sales AS u,
         sales / greatest(orders, 1) AS v
  FROM tmf WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-11-30'),
roi1 AS (
  SELECT *, sales - f - u - g - spend AS contribution_margin,
         CASE WHEN spend > 0 THEN (sales - f - u - g) / spend ELSE 0 END AS true_roas,
         CASE WHEN spend > 0 THEN sales / spend ELSE 0 END AS basic_roas,
         v * 4 * 0.35 * (1 / 1.12 + 0.3 / pow(1.12, 2) + 0.09 / pow(1.12, 3)) AS customer_lifetime_value,
         sales * 30 / 365.0 + 0.3 * spend * 45 / 365.0 - spend * 30 / 365.0 AS nwc
  FROM roi0),
roi2 AS (
  SELECT *, CASE WHEN sales > 0 THEN contribution_margin / sales ELSE 0 END AS contribution_margin_rate,
         CASE WHEN spend > 0 THEN contribution_margin / spend ELSE 0 END AS contribution_roas,
         CASE WHEN spend > 0 THEN customer_lifetime_value / spend ELSE 0 END AS clv_roas,
         CASE WHEN spend > 0 THEN (sales - 0.15 * nwc) / spend ELSE 0 END AS wc_adjusted_roas,
         CASE WHEN spend > 0 THEN (sales - greatest(0, 0.25 * (sales - spend))) / spend ELSE 0 END AS tax_adjusted_roas
  FROM roi1),
roi AS (
  SELECT *, CASE WHEN contribution_margin_rate > 0 THEN 1 / contribution_margin_rate END AS breakeven_roas,
         0.3 * true_roas + 0.25 * contribution_roas + 0.2 * clv_roas + 0.15 * wc_adjusted_roas + 0.1 * tax_adjusted_roas AS composite_roi_score
  FROM roi2)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE true_roas >= 2) AS breakeven_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE true_roas >= 2) / count(*) ELSE 0 END AS breakeven_pct FROM roi
