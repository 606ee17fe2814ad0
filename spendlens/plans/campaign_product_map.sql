-- Product assigned to each campaign by rank modulo the product count.
WITH c AS (SELECT DISTINCT * FROM product_costs),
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
pm AS (SELECT campaign_id, asin FROM camps JOIN prods ON j = i % (SELECT count(*) FROM prods))
SELECT campaign_id, asin FROM pm
