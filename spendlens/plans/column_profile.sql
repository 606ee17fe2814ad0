-- Profile of each numeric column of the campaign report lines.
SELECT 'impressions' AS column_name, count(*) FILTER (WHERE impressions IS NULL) AS nulls, min(impressions)::DOUBLE AS min, max(impressions)::DOUBLE AS max,
       count(DISTINCT impressions) AS distinct_count, stddev_samp(impressions::DOUBLE) AS sd,
       CASE WHEN min(impressions) IS NOT NULL THEN min(impressions) = max(impressions) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'clicks' AS column_name, count(*) FILTER (WHERE clicks IS NULL) AS nulls, min(clicks)::DOUBLE AS min, max(clicks)::DOUBLE AS max,
       count(DISTINCT clicks) AS distinct_count, stddev_samp(clicks::DOUBLE) AS sd,
       CASE WHEN min(clicks) IS NOT NULL THEN min(clicks) = max(clicks) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'spend' AS column_name, count(*) FILTER (WHERE spend IS NULL) AS nulls, min(spend)::DOUBLE AS min, max(spend)::DOUBLE AS max,
       count(DISTINCT spend) AS distinct_count, stddev_samp(spend::DOUBLE) AS sd,
       CASE WHEN min(spend) IS NOT NULL THEN min(spend) = max(spend) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'sales' AS column_name, count(*) FILTER (WHERE sales IS NULL) AS nulls, min(sales)::DOUBLE AS min, max(sales)::DOUBLE AS max,
       count(DISTINCT sales) AS distinct_count, stddev_samp(sales::DOUBLE) AS sd,
       CASE WHEN min(sales) IS NOT NULL THEN min(sales) = max(sales) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'orders' AS column_name, count(*) FILTER (WHERE orders IS NULL) AS nulls, min(orders)::DOUBLE AS min, max(orders)::DOUBLE AS max,
       count(DISTINCT orders) AS distinct_count, stddev_samp(orders::DOUBLE) AS sd,
       CASE WHEN min(orders) IS NOT NULL THEN min(orders) = max(orders) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'acos' AS column_name, count(*) FILTER (WHERE acos IS NULL) AS nulls, min(acos)::DOUBLE AS min, max(acos)::DOUBLE AS max,
       count(DISTINCT acos) AS distinct_count, stddev_samp(acos::DOUBLE) AS sd,
       CASE WHEN min(acos) IS NOT NULL THEN min(acos) = max(acos) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'roas' AS column_name, count(*) FILTER (WHERE roas IS NULL) AS nulls, min(roas)::DOUBLE AS min, max(roas)::DOUBLE AS max,
       count(DISTINCT roas) AS distinct_count, stddev_samp(roas::DOUBLE) AS sd,
       CASE WHEN min(roas) IS NOT NULL THEN min(roas) = max(roas) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'cpc' AS column_name, count(*) FILTER (WHERE cpc IS NULL) AS nulls, min(cpc)::DOUBLE AS min, max(cpc)::DOUBLE AS max,
       count(DISTINCT cpc) AS distinct_count, stddev_samp(cpc::DOUBLE) AS sd,
       CASE WHEN min(cpc) IS NOT NULL THEN min(cpc) = max(cpc) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'ctr' AS column_name, count(*) FILTER (WHERE ctr IS NULL) AS nulls, min(ctr)::DOUBLE AS min, max(ctr)::DOUBLE AS max,
       count(DISTINCT ctr) AS distinct_count, stddev_samp(ctr::DOUBLE) AS sd,
       CASE WHEN min(ctr) IS NOT NULL THEN min(ctr) = max(ctr) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'conversion_rate' AS column_name, count(*) FILTER (WHERE conversion_rate IS NULL) AS nulls, min(conversion_rate)::DOUBLE AS min, max(conversion_rate)::DOUBLE AS max,
       count(DISTINCT conversion_rate) AS distinct_count, stddev_samp(conversion_rate::DOUBLE) AS sd,
       CASE WHEN min(conversion_rate) IS NOT NULL THEN min(conversion_rate) = max(conversion_rate) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'ad_group_id' AS column_name, count(*) FILTER (WHERE ad_group_id IS NULL) AS nulls, min(ad_group_id)::DOUBLE AS min, max(ad_group_id)::DOUBLE AS max,
       count(DISTINCT ad_group_id) AS distinct_count, stddev_samp(ad_group_id::DOUBLE) AS sd,
       CASE WHEN min(ad_group_id) IS NOT NULL THEN min(ad_group_id) = max(ad_group_id) END AS is_constant FROM campaign_reports
UNION ALL
SELECT 'portfolio_id' AS column_name, count(*) FILTER (WHERE portfolio_id IS NULL) AS nulls, min(portfolio_id)::DOUBLE AS min, max(portfolio_id)::DOUBLE AS max,
       count(DISTINCT portfolio_id) AS distinct_count, stddev_samp(portfolio_id::DOUBLE) AS sd,
       CASE WHEN min(portfolio_id) IS NOT NULL THEN min(portfolio_id) = max(portfolio_id) END AS is_constant FROM campaign_reports
