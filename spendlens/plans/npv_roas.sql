-- Present value of each campaign's receipts at 2025-06-01 and ROAS measured with it.
WITH l AS (SELECT DISTINCT * FROM campaign_reports),
s AS (SELECT campaign_id, sum(coalesce(spend, 0))::DOUBLE AS spend FROM l GROUP BY campaign_id),
f AS (SELECT campaign_id, sum(CASE WHEN amount IS NOT NULL THEN amount * pow(1 + 0.12 / 365, -(date - DATE '2025-06-01')) END) AS npv,
             sum(amount) AS tot FROM cash_flows GROUP BY campaign_id)
SELECT f.campaign_id, coalesce(npv, 0.0) AS npv_revenue, coalesce(tot, 0.0) AS total_revenue, coalesce(s.spend, 0.0) AS spend,
       CASE WHEN coalesce(s.spend, 0) > 0 THEN coalesce(npv, 0.0) / s.spend ELSE 0 END AS npv_roas,
       CASE WHEN coalesce(tot, 0) <> 0 THEN (coalesce(npv, 0.0) - tot) / tot ELSE 0 END AS timing_impact
FROM f LEFT JOIN s USING (campaign_id)
