WITH ads AS (
    SELECT campaign_id, platform, date, asin, sum(coalesce(spend, 0)) AS spend, sum(coalesce(sales, 0)) AS sales,
           sum(coalesce(orders, 0))::BIGINT AS orders
    FROM (SELECT DISTINCT * FROM campaign_reports) GROUP BY ALL),
sold AS (
    SELECT asin, date, sum(total_sales) AS total_sales, sum(units_sold)::BIGINT AS units_sold,
           avg(cost_per_unit) AS cost_per_unit, avg(selling_price) AS selling_price, avg(margin_per_unit) AS margin_per_unit
    FROM (SELECT DISTINCT * FROM product_sales) GROUP BY ALL),
costs AS (SELECT DISTINCT * FROM product_costs)
SELECT campaign_id, platform, date, asin, spend, sales, orders, total_sales, units_sold, cost_per_unit, selling_price,
       margin_per_unit, cost_of_goods_sold, platform_fees, fulfillment_fees, storage_fees, payment_terms_days,
       carrying_cost_rate
FROM ads LEFT JOIN sold USING (asin, date) LEFT JOIN costs USING (asin, date)
