-- Each campaign's five returns against fixed benchmarks, with a rating.
WITH l AS (SELECT DISTINCT * FROM campaign_reports),
per AS (SELECT campaign_id, sum(coalesce(sales, 0))::DOUBLE AS revenue, sum(coalesce(spend, 0))::DOUBLE AS spend,
               sum(coalesce(orders, 0)) AS orders FROM l GROUP BY campaign_id),
m AS (
  SELECT campaign_id, revenue, spend,
         CASE WHEN spend > 0 THEN revenue / spend ELSE 0 END AS basic_roas,
         CASE WHEN spend > 0 THEN 0.4 * revenue / spend ELSE 0 END AS true_roas,
         CASE WHEN spend > 0 THEN (0.4 * revenue - spend) / spend ELSE 0 END AS contribution_roas,
         CASE WHEN spend > 0 THEN revenue / greatest(orders, 1) * 4 * 0.35 * (1 / 1.12 + 0.3 / pow(1.12, 2) + 0.09 / pow(1.12, 3)) / spend ELSE 0 END AS clv_roas,
         CASE WHEN spend > 0 THEN (revenue - 0.15 * (revenue * 30 / 365.0 + 0.3 * spend * 45 / 365.0 - spend * 30 / 365.0)) / spend ELSE 0 END AS wc_adjusted_roas,
         CASE WHEN spend > 0 THEN (revenue - greatest(0, 0.25 * (revenue - spend))) / spend ELSE 0 END AS tax_adjusted_roas
  FROM per),
comp AS (SELECT *, 0.3 * true_roas + 0.25 * contribution_roas + 0.2 * clv_roas + 0.15 * wc_adjusted_roas + 0.1 * tax_adjusted_roas AS composite_roi_score FROM m),
b AS (SELECT * FROM (VALUES ('basic_roas', 4.0), ('true_roas', 2.5), ('contribution_roas', 1.8), ('clv_roas', 3.0),
                               ('composite_roi_score', 2.5)) t(metric, benchmark)),
lng AS (
  SELECT campaign_id, 'basic_roas' AS metric, basic_roas AS value FROM comp
  UNION ALL SELECT campaign_id, 'true_roas', true_roas FROM comp
  UNION ALL SELECT campaign_id, 'contribution_roas', contribution_roas FROM comp
  UNION ALL SELECT campaign_id, 'clv_roas', clv_roas FROM comp
  UNION ALL SELECT campaign_id, 'composite_roi_score', composite_roi_score FROM comp),
r AS (SELECT lng.*, b.benchmark, value / benchmark AS ratio FROM lng JOIN b USING (metric)),
rt AS (SELECT campaign_id, avg(ratio) AS mr FROM r GROUP BY campaign_id)
SELECT campaign_id, metric, value, benchmark, ratio, value - benchmark AS difference,
       least(greatest(50 * ratio, 0), 100) AS percentile_estimate,
       CASE WHEN mr >= 1.2 THEN 'Excellent' WHEN mr >= 1 THEN 'Good' WHEN mr >= 0.8 THEN 'Average' ELSE 'Below Average' END AS rating
FROM r JOIN rt USING (campaign_id)
