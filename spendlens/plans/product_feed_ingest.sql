-- Product rows with total sales and unit margin recomputed.
SELECT asin, sku, platform, date, organic_sales, paid_sales, organic_sales + paid_sales AS total_sales, units_sold,
       cost_per_unit, selling_price, selling_price - cost_per_unit AS margin_per_unit, inventory_value, days_of_supply
FROM product_sales
