-- Per campaign composite ROI from default cost shares.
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
comp AS (SELECT *, 0.3 * true_roas + 0.25 * contribution_roas + 0.2 * clv_roas + 0.15 * wc_adjusted_roas + 0.1 * tax_adjusted_roas AS composite_roi_score FROM m)
SELECT campaign_id, revenue, spend, basic_roas, true_roas, contribution_roas, clv_roas, wc_adjusted_roas,
       tax_adjusted_roas, composite_roi_score, composite_roi_score / 1.1 AS risk_adjusted_roi FROM comp
