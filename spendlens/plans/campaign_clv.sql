-- Mean lifetime value and scaled credit per campaign and touch date.
WITH tp AS (SELECT DISTINCT * FROM touchpoints),
t AS (
  SELECT customer_id, touchpoint_id, timestamp, touchpoint_type, campaign_id,
         coalesce(conversion_value, 0) AS cv,
         coalesce(abs(floor(date_diff('microsecond', timestamp, conversion_timestamp) / 86400000000.0)), 0)::BIGINT AS days
  FROM tp),
w AS (
  SELECT *, exp(-0.1 * days) AS e,
         CASE touchpoint_type WHEN 'click' THEN 0.5 WHEN 'view' THEN 0.3 WHEN 'impression' THEN 0.2 ELSE 0.25 END AS m,
         count(*) OVER (PARTITION BY customer_id) AS n,
         row_number() OVER (PARTITION BY customer_id ORDER BY timestamp, touchpoint_id) AS pos,
         avg(coalesce(cv, 0)) OVER (PARTITION BY customer_id) AS mean_cv
  FROM t),
x AS (
  SELECT *, e / sum(e) OVER (PARTITION BY customer_id) AS d,
         CASE WHEN n = 1 THEN 1.0 WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.2 / greatest(n - 2, 1) END AS p,
         1.0 / n AS s,
         m / sum(m) OVER (PARTITION BY customer_id) AS mn
  FROM w),
y AS (SELECT *, 0.3 * d + 0.2 * p + 0.3 * s + 0.2 * mn AS ew FROM x),
a AS (
  SELECT *, cv * ew / sum(ew) OVER (PARTITION BY customer_id) AS attributed_revenue,
         mean_cv * 4 * (1 / 1.12 + 0.3 / pow(1.12, 2) + 0.09 / pow(1.12, 3)) AS clv
  FROM y),
k AS (
  SELECT *, CASE WHEN cv <> 0 THEN attributed_revenue * clv / cv END AS clv_adjusted_attribution FROM a)
SELECT campaign_id, CAST(timestamp AS DATE) AS date, avg(clv) AS clv,
       sum(clv_adjusted_attribution) AS clv_adjusted_attribution, count(*) AS touchpoints
FROM k WHERE campaign_id IS NOT NULL GROUP BY campaign_id, CAST(timestamp AS DATE)
