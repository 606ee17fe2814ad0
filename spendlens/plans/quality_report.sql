-- Per raw table row count, null rate, duplicates and data-quality issues.
WITH q AS (
SELECT 'campaign_reports' AS table_name, rows, null_rate, duplicate_rows, issues FROM (
  SELECT rows, CASE WHEN rows > 0 THEN (n0 / greatest(rows, 1) + n1 / greatest(rows, 1) + n2 / greatest(rows, 1) + n3 / greatest(rows, 1) + n4 / greatest(rows, 1) + n5 / greatest(rows, 1) + n6 / greatest(rows, 1) + n7 / greatest(rows, 1) + n8 / greatest(rows, 1) + n9 / greatest(rows, 1) + n10 / greatest(rows, 1) + n11 / greatest(rows, 1) + n12 / greatest(rows, 1) + n13 / greatest(rows, 1) + n14 / greatest(rows, 1) + n15 / greatest(rows, 1) + n16 / greatest(rows, 1) + n17 / greatest(rows, 1)) / 18 ELSE 0.0 END AS null_rate,
         rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_reports)) AS duplicate_rows,
         list_filter([CASE WHEN len(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'campaign_id' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'platform' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'campaign_type' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'date' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'impressions' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'clicks' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'spend' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'sales' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'orders' END, CASE WHEN rows > 0 AND n9 / rows > 0.3 THEN 'acos' END, CASE WHEN rows > 0 AND n10 / rows > 0.3 THEN 'roas' END, CASE WHEN rows > 0 AND n11 / rows > 0.3 THEN 'cpc' END, CASE WHEN rows > 0 AND n12 / rows > 0.3 THEN 'ctr' END, CASE WHEN rows > 0 AND n13 / rows > 0.3 THEN 'conversion_rate' END, CASE WHEN rows > 0 AND n14 / rows > 0.3 THEN 'ad_group_id' END, CASE WHEN rows > 0 AND n15 / rows > 0.3 THEN 'asin' END, CASE WHEN rows > 0 AND n16 / rows > 0.3 THEN 'portfolio_id' END, CASE WHEN rows > 0 AND n17 / rows > 0.3 THEN 'ingested_at' END], lambda x: x IS NOT NULL)) > 0
                           THEN 'high_nulls:' || array_to_string(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'campaign_id' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'platform' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'campaign_type' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'date' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'impressions' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'clicks' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'spend' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'sales' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'orders' END, CASE WHEN rows > 0 AND n9 / rows > 0.3 THEN 'acos' END, CASE WHEN rows > 0 AND n10 / rows > 0.3 THEN 'roas' END, CASE WHEN rows > 0 AND n11 / rows > 0.3 THEN 'cpc' END, CASE WHEN rows > 0 AND n12 / rows > 0.3 THEN 'ctr' END, CASE WHEN rows > 0 AND n13 / rows > 0.3 THEN 'conversion_rate' END, CASE WHEN rows > 0 AND n14 / rows > 0.3 THEN 'ad_group_id' END, CASE WHEN rows > 0 AND n15 / rows > 0.3 THEN 'asin' END, CASE WHEN rows > 0 AND n16 / rows > 0.3 THEN 'portfolio_id' END, CASE WHEN rows > 0 AND n17 / rows > 0.3 THEN 'ingested_at' END], lambda x: x IS NOT NULL), ',') END,
                      CASE WHEN rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_reports)) > 0 THEN 'duplicates' END, CASE WHEN (SELECT count(*) FROM campaign_reports WHERE impressions < 0) > 0 THEN 'negative:impressions' END, CASE WHEN (SELECT count(*) FROM campaign_reports WHERE clicks < 0) > 0 THEN 'negative:clicks' END, CASE WHEN (SELECT count(*) FROM campaign_reports WHERE spend < 0) > 0 THEN 'negative:spend' END, CASE WHEN (SELECT count(*) FROM campaign_reports WHERE sales < 0) > 0 THEN 'negative:sales' END, CASE WHEN (SELECT count(*) FROM campaign_reports WHERE orders < 0) > 0 THEN 'negative:orders' END, CASE WHEN max_d - min_d < 1 THEN 'single_date' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE "campaign_id" IS NULL) AS n0, count(*) FILTER (WHERE "platform" IS NULL) AS n1, count(*) FILTER (WHERE "campaign_type" IS NULL) AS n2, count(*) FILTER (WHERE "date" IS NULL) AS n3, count(*) FILTER (WHERE "impressions" IS NULL) AS n4, count(*) FILTER (WHERE "clicks" IS NULL) AS n5, count(*) FILTER (WHERE "spend" IS NULL) AS n6, count(*) FILTER (WHERE "sales" IS NULL) AS n7, count(*) FILTER (WHERE "orders" IS NULL) AS n8, count(*) FILTER (WHERE "acos" IS NULL) AS n9, count(*) FILTER (WHERE "roas" IS NULL) AS n10, count(*) FILTER (WHERE "cpc" IS NULL) AS n11, count(*) FILTER (WHERE "ctr" IS NULL) AS n12, count(*) FILTER (WHERE "conversion_rate" IS NULL) AS n13, count(*) FILTER (WHERE "ad_group_id" IS NULL) AS n14, count(*) FILTER (WHERE "asin" IS NULL) AS n15, count(*) FILTER (WHERE "portfolio_id" IS NULL) AS n16, count(*) FILTER (WHERE "ingested_at" IS NULL) AS n17, min(date) AS min_d, max(date) AS max_d FROM campaign_reports))
UNION ALL
SELECT 'keyword_reports' AS table_name, rows, null_rate, duplicate_rows, issues FROM (
  SELECT rows, CASE WHEN rows > 0 THEN (n0 / greatest(rows, 1) + n1 / greatest(rows, 1) + n2 / greatest(rows, 1) + n3 / greatest(rows, 1) + n4 / greatest(rows, 1) + n5 / greatest(rows, 1) + n6 / greatest(rows, 1) + n7 / greatest(rows, 1) + n8 / greatest(rows, 1) + n9 / greatest(rows, 1) + n10 / greatest(rows, 1) + n11 / greatest(rows, 1)) / 12 ELSE 0.0 END AS null_rate,
         rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM keyword_reports)) AS duplicate_rows,
         list_filter([CASE WHEN len(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'keyword_id' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'campaign_id' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'keyword' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'match_type' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'impressions' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'clicks' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'spend' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'sales' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'orders' END, CASE WHEN rows > 0 AND n9 / rows > 0.3 THEN 'date' END, CASE WHEN rows > 0 AND n10 / rows > 0.3 THEN 'bid' END, CASE WHEN rows > 0 AND n11 / rows > 0.3 THEN 'avg_position' END], lambda x: x IS NOT NULL)) > 0
                           THEN 'high_nulls:' || array_to_string(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'keyword_id' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'campaign_id' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'keyword' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'match_type' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'impressions' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'clicks' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'spend' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'sales' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'orders' END, CASE WHEN rows > 0 AND n9 / rows > 0.3 THEN 'date' END, CASE WHEN rows > 0 AND n10 / rows > 0.3 THEN 'bid' END, CASE WHEN rows > 0 AND n11 / rows > 0.3 THEN 'avg_position' END], lambda x: x IS NOT NULL), ',') END,
                      CASE WHEN rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM keyword_reports)) > 0 THEN 'duplicates' END, CASE WHEN (SELECT count(*) FROM keyword_reports WHERE impressions < 0) > 0 THEN 'negative:impressions' END, CASE WHEN (SELECT count(*) FROM keyword_reports WHERE clicks < 0) > 0 THEN 'negative:clicks' END, CASE WHEN (SELECT count(*) FROM keyword_reports WHERE spend < 0) > 0 THEN 'negative:spend' END, CASE WHEN (SELECT count(*) FROM keyword_reports WHERE sales < 0) > 0 THEN 'negative:sales' END, CASE WHEN (SELECT count(*) FROM keyword_reports WHERE orders < 0) > 0 THEN 'negative:orders' END, CASE WHEN max_d - min_d < 1 THEN 'single_date' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE "keyword_id" IS NULL) AS n0, count(*) FILTER (WHERE "campaign_id" IS NULL) AS n1, count(*) FILTER (WHERE "keyword" IS NULL) AS n2, count(*) FILTER (WHERE "match_type" IS NULL) AS n3, count(*) FILTER (WHERE "impressions" IS NULL) AS n4, count(*) FILTER (WHERE "clicks" IS NULL) AS n5, count(*) FILTER (WHERE "spend" IS NULL) AS n6, count(*) FILTER (WHERE "sales" IS NULL) AS n7, count(*) FILTER (WHERE "orders" IS NULL) AS n8, count(*) FILTER (WHERE "date" IS NULL) AS n9, count(*) FILTER (WHERE "bid" IS NULL) AS n10, count(*) FILTER (WHERE "avg_position" IS NULL) AS n11, min(date) AS min_d, max(date) AS max_d FROM keyword_reports))
UNION ALL
SELECT 'product_sales' AS table_name, rows, null_rate, duplicate_rows, issues FROM (
  SELECT rows, CASE WHEN rows > 0 THEN (n0 / greatest(rows, 1) + n1 / greatest(rows, 1) + n2 / greatest(rows, 1) + n3 / greatest(rows, 1) + n4 / greatest(rows, 1) + n5 / greatest(rows, 1) + n6 / greatest(rows, 1) + n7 / greatest(rows, 1) + n8 / greatest(rows, 1) + n9 / greatest(rows, 1) + n10 / greatest(rows, 1) + n11 / greatest(rows, 1) + n12 / greatest(rows, 1)) / 13 ELSE 0.0 END AS null_rate,
         rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_sales)) AS duplicate_rows,
         list_filter([CASE WHEN len(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'asin' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'sku' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'platform' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'date' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'organic_sales' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'paid_sales' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'total_sales' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'units_sold' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'cost_per_unit' END, CASE WHEN rows > 0 AND n9 / rows > 0.3 THEN 'selling_price' END, CASE WHEN rows > 0 AND n10 / rows > 0.3 THEN 'margin_per_unit' END, CASE WHEN rows > 0 AND n11 / rows > 0.3 THEN 'inventory_value' END, CASE WHEN rows > 0 AND n12 / rows > 0.3 THEN 'days_of_supply' END], lambda x: x IS NOT NULL)) > 0
                           THEN 'high_nulls:' || array_to_string(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'asin' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'sku' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'platform' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'date' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'organic_sales' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'paid_sales' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'total_sales' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'units_sold' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'cost_per_unit' END, CASE WHEN rows > 0 AND n9 / rows > 0.3 THEN 'selling_price' END, CASE WHEN rows > 0 AND n10 / rows > 0.3 THEN 'margin_per_unit' END, CASE WHEN rows > 0 AND n11 / rows > 0.3 THEN 'inventory_value' END, CASE WHEN rows > 0 AND n12 / rows > 0.3 THEN 'days_of_supply' END], lambda x: x IS NOT NULL), ',') END,
                      CASE WHEN rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_sales)) > 0 THEN 'duplicates' END, CASE WHEN max_d - min_d < 1 THEN 'single_date' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE "asin" IS NULL) AS n0, count(*) FILTER (WHERE "sku" IS NULL) AS n1, count(*) FILTER (WHERE "platform" IS NULL) AS n2, count(*) FILTER (WHERE "date" IS NULL) AS n3, count(*) FILTER (WHERE "organic_sales" IS NULL) AS n4, count(*) FILTER (WHERE "paid_sales" IS NULL) AS n5, count(*) FILTER (WHERE "total_sales" IS NULL) AS n6, count(*) FILTER (WHERE "units_sold" IS NULL) AS n7, count(*) FILTER (WHERE "cost_per_unit" IS NULL) AS n8, count(*) FILTER (WHERE "selling_price" IS NULL) AS n9, count(*) FILTER (WHERE "margin_per_unit" IS NULL) AS n10, count(*) FILTER (WHERE "inventory_value" IS NULL) AS n11, count(*) FILTER (WHERE "days_of_supply" IS NULL) AS n12, min(date) AS min_d, max(date) AS max_d FROM product_sales))
UNION ALL
SELECT 'product_costs' AS table_name, rows, null_rate, duplicate_rows, issues FROM (
  SELECT rows, CASE WHEN rows > 0 THEN (n0 / greatest(rows, 1) + n1 / greatest(rows, 1) + n2 / greatest(rows, 1) + n3 / greatest(rows, 1) + n4 / greatest(rows, 1) + n5 / greatest(rows, 1) + n6 / greatest(rows, 1) + n7 / greatest(rows, 1) + n8 / greatest(rows, 1)) / 9 ELSE 0.0 END AS null_rate,
         rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_costs)) AS duplicate_rows,
         list_filter([CASE WHEN len(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'asin' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'date' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'cost_of_goods_sold' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'platform_fees' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'fulfillment_fees' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'storage_fees' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'payment_terms_days' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'currency_rate' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'carrying_cost_rate' END], lambda x: x IS NOT NULL)) > 0
                           THEN 'high_nulls:' || array_to_string(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'asin' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'date' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'cost_of_goods_sold' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'platform_fees' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'fulfillment_fees' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'storage_fees' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'payment_terms_days' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'currency_rate' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'carrying_cost_rate' END], lambda x: x IS NOT NULL), ',') END,
                      CASE WHEN rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_costs)) > 0 THEN 'duplicates' END, CASE WHEN max_d - min_d < 1 THEN 'single_date' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE "asin" IS NULL) AS n0, count(*) FILTER (WHERE "date" IS NULL) AS n1, count(*) FILTER (WHERE "cost_of_goods_sold" IS NULL) AS n2, count(*) FILTER (WHERE "platform_fees" IS NULL) AS n3, count(*) FILTER (WHERE "fulfillment_fees" IS NULL) AS n4, count(*) FILTER (WHERE "storage_fees" IS NULL) AS n5, count(*) FILTER (WHERE "payment_terms_days" IS NULL) AS n6, count(*) FILTER (WHERE "currency_rate" IS NULL) AS n7, count(*) FILTER (WHERE "carrying_cost_rate" IS NULL) AS n8, min(date) AS min_d, max(date) AS max_d FROM product_costs))
UNION ALL
SELECT 'touchpoints' AS table_name, rows, null_rate, duplicate_rows, issues FROM (
  SELECT rows, CASE WHEN rows > 0 THEN (n0 / greatest(rows, 1) + n1 / greatest(rows, 1) + n2 / greatest(rows, 1) + n3 / greatest(rows, 1) + n4 / greatest(rows, 1) + n5 / greatest(rows, 1) + n6 / greatest(rows, 1) + n7 / greatest(rows, 1) + n8 / greatest(rows, 1) + n9 / greatest(rows, 1) + n10 / greatest(rows, 1)) / 11 ELSE 0.0 END AS null_rate,
         rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM touchpoints)) AS duplicate_rows,
         list_filter([CASE WHEN len(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'customer_id' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'touchpoint_id' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'platform' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'touchpoint_type' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'timestamp' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'campaign_id' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'keyword_id' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'conversion_timestamp' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'conversion_value' END, CASE WHEN rows > 0 AND n9 / rows > 0.3 THEN 'attribution_weight' END, CASE WHEN rows > 0 AND n10 / rows > 0.3 THEN 'ingested_at' END], lambda x: x IS NOT NULL)) > 0
                           THEN 'high_nulls:' || array_to_string(list_filter([CASE WHEN rows > 0 AND n0 / rows > 0.3 THEN 'customer_id' END, CASE WHEN rows > 0 AND n1 / rows > 0.3 THEN 'touchpoint_id' END, CASE WHEN rows > 0 AND n2 / rows > 0.3 THEN 'platform' END, CASE WHEN rows > 0 AND n3 / rows > 0.3 THEN 'touchpoint_type' END, CASE WHEN rows > 0 AND n4 / rows > 0.3 THEN 'timestamp' END, CASE WHEN rows > 0 AND n5 / rows > 0.3 THEN 'campaign_id' END, CASE WHEN rows > 0 AND n6 / rows > 0.3 THEN 'keyword_id' END, CASE WHEN rows > 0 AND n7 / rows > 0.3 THEN 'conversion_timestamp' END, CASE WHEN rows > 0 AND n8 / rows > 0.3 THEN 'conversion_value' END, CASE WHEN rows > 0 AND n9 / rows > 0.3 THEN 'attribution_weight' END, CASE WHEN rows > 0 AND n10 / rows > 0.3 THEN 'ingested_at' END], lambda x: x IS NOT NULL), ',') END,
                      CASE WHEN rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM touchpoints)) > 0 THEN 'duplicates' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE "customer_id" IS NULL) AS n0, count(*) FILTER (WHERE "touchpoint_id" IS NULL) AS n1, count(*) FILTER (WHERE "platform" IS NULL) AS n2, count(*) FILTER (WHERE "touchpoint_type" IS NULL) AS n3, count(*) FILTER (WHERE "timestamp" IS NULL) AS n4, count(*) FILTER (WHERE "campaign_id" IS NULL) AS n5, count(*) FILTER (WHERE "keyword_id" IS NULL) AS n6, count(*) FILTER (WHERE "conversion_timestamp" IS NULL) AS n7, count(*) FILTER (WHERE "conversion_value" IS NULL) AS n8, count(*) FILTER (WHERE "attribution_weight" IS NULL) AS n9, count(*) FILTER (WHERE "ingested_at" IS NULL) AS n10 FROM touchpoints)))
SELECT table_name, rows, null_rate, duplicate_rows,
       CASE WHEN rows = 0 THEN 'empty' WHEN len(issues) > 0 THEN 'issues_found' ELSE 'good' END AS status, issues
FROM q
