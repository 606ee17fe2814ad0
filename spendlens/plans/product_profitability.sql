-- Profit per product and day after product costs, fees and advertising.
WITH s AS (SELECT asin, date, coalesce(sum(total_sales), 0) AS total_sales, coalesce(sum(units_sold), 0) AS units_sold,
                  avg(selling_price) AS selling_price, avg(cost_per_unit) AS cost_per_unit, avg(margin_per_unit) AS margin_per_unit
           FROM (SELECT DISTINCT * FROM product_sales) GROUP BY ALL),
a AS (SELECT asin, date, coalesce(sum(spend), 0) AS ad_spend, coalesce(sum(sales), 0) AS ad_sales
      FROM (SELECT DISTINCT * FROM campaign_reports) WHERE asin IS NOT NULL GROUP BY ALL),
c AS (SELECT asin, date, sum(coalesce(cost_of_goods_sold, 0) + coalesce(platform_fees, 0) + coalesce(fulfillment_fees, 0)
                             + coalesce(storage_fees, 0)) AS known FROM (SELECT DISTINCT * FROM product_costs) GROUP BY ALL),
r AS (SELECT asin, date, coalesce(total_sales, 0) AS total_sales, coalesce(units_sold, 0)::BIGINT AS units_sold, selling_price,
             cost_per_unit, margin_per_unit, coalesce(ad_spend, 0) AS ad_spend, coalesce(ad_sales, 0) AS ad_sales, known
      FROM s FULL JOIN a USING (asin, date) LEFT JOIN c USING (asin, date)),
t AS (SELECT *, coalesce(known, 0.52 * total_sales + 3.5 * units_sold + 2) AS total_costs FROM r)
SELECT asin, date, total_sales, units_sold, selling_price, cost_per_unit, margin_per_unit, ad_spend, ad_sales, total_costs,
       total_sales - total_costs - ad_spend AS profit, ad_spend / nullif(total_sales, 0) AS total_acos FROM t
