-- Feature vector and label of the attribution model per distinct touchpoint.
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
cm AS (SELECT campaign_id, avg(spend) AS campaign_spend, avg(sales) AS campaign_sales, avg(roas) AS campaign_roas,
              avg(acos) AS campaign_acos, avg(ctr) AS campaign_ctr, avg(conversion_rate) AS campaign_conversion_rate
       FROM daily GROUP BY campaign_id),
tp AS (SELECT DISTINCT * FROM touchpoints),
t AS (
  SELECT customer_id, touchpoint_id, timestamp, platform, touchpoint_type, campaign_id,
         coalesce(conversion_value, 0) AS conversion_value,
         coalesce(abs(floor(date_diff('microsecond', timestamp, conversion_timestamp) / 86400000000.0)), 0)::BIGINT AS days
  FROM tp),
w AS (
  SELECT *, exp(-0.1 * days) AS e,
         CASE touchpoint_type WHEN 'click' THEN 0.5 WHEN 'view' THEN 0.3 WHEN 'impression' THEN 0.2 ELSE 0.25 END AS m,
         count(*) OVER j AS n,
         row_number() OVER (PARTITION BY customer_id ORDER BY timestamp, touchpoint_id) AS pos,
         sum(exp(-0.1 * days)) OVER j AS esum,
         max(days) OVER j AS dur,
         first(coalesce(conversion_value, 0)) OVER (PARTITION BY customer_id ORDER BY timestamp, touchpoint_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ov
  FROM t WINDOW j AS (PARTITION BY customer_id)),
x AS (
  SELECT *, e / esum AS d,
         CASE WHEN n = 1 THEN 1.0 WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.2 / greatest(n - 2, 1) END AS p,
         1.0 / n AS s, m / sum(m) OVER (PARTITION BY customer_id) AS mn
  FROM w),
jn AS (SELECT x.*, cm.campaign_spend AS cs, cm.campaign_sales AS csa, cm.campaign_roas AS cr, cm.campaign_acos AS ca,
              cm.campaign_ctr AS cc, cm.campaign_conversion_rate AS ccr, cm.campaign_id IS NOT NULL AS matched
       FROM x LEFT JOIN cm ON x.campaign_id = cm.campaign_id),
med AS (SELECT quantile_cont(cs, 0.5) AS ms, quantile_cont(csa, 0.5) AS msa, quantile_cont(cr, 0.5) AS mr,
               quantile_cont(ca, 0.5) AS ma, quantile_cont(cc, 0.5) AS mc, quantile_cont(ccr, 0.5) AS mcr
        FROM jn WHERE matched),
en AS (
  SELECT jn.*, coalesce(cs, ms) AS campaign_spend, coalesce(csa, msa) AS campaign_sales, coalesce(cr, mr) AS campaign_roas,
         coalesce(ca, ma) AS campaign_acos, coalesce(cc, mc) AS campaign_ctr, coalesce(ccr, mcr) AS campaign_conversion_rate,
         coalesce(platform = 'amazon', false)::INTEGER AS platform_amazon, coalesce(platform = 'walmart', false)::INTEGER AS platform_walmart,
         (NOT coalesce(platform IN ('amazon', 'walmart'), false))::INTEGER AS platform_other,
         coalesce(touchpoint_type = 'click', false)::INTEGER AS touchpoint_click,
         coalesce(touchpoint_type = 'view', false)::INTEGER AS touchpoint_view,
         coalesce(touchpoint_type = 'impression', false)::INTEGER AS touchpoint_impression
  FROM jn, med)
SELECT touchpoint_id, customer_id,
       [e, p, pos, n, dur, (pos = 1)::INTEGER, (pos = n)::INTEGER, (pos <> 1 AND pos <> n)::INTEGER, platform_amazon, platform_walmart,
        touchpoint_click, touchpoint_view, touchpoint_impression, campaign_spend, campaign_sales, campaign_roas, campaign_ctr,
        campaign_conversion_rate, esum, campaign_spend * e, campaign_roas * p, ov]::DOUBLE[] AS features,
       CASE WHEN isnan(conversion_value * d) THEN 50 WHEN isinf(conversion_value * d) AND conversion_value * d > 0 THEN 1000
            WHEN isinf(conversion_value * d) THEN 0 ELSE conversion_value * d END AS label
FROM en
