-- Mean, sample deviation and exact central 95% range of journey-basis revenue.
WITH tp AS (SELECT DISTINCT * FROM touchpoints),
j0 AS (
  SELECT *, max(conversion_timestamp) OVER (PARTITION BY customer_id) AS cts,
         sum(coalesce(conversion_value, 0)) OVER (PARTITION BY customer_id) AS cv
  FROM tp),
t AS (
  SELECT customer_id, touchpoint_id, timestamp, platform, touchpoint_type, campaign_id, cv,
         coalesce(abs(floor(date_diff('microsecond', timestamp, cts) / 86400000000.0)), 0)::BIGINT AS days
  FROM j0),
w AS (
  SELECT *, exp(-0.1 * days) AS e,
         CASE touchpoint_type WHEN 'click' THEN 0.5 WHEN 'view' THEN 0.3 WHEN 'impression' THEN 0.2 ELSE 0.25 END AS m,
         count(*) OVER (PARTITION BY customer_id) AS n,
         row_number() OVER (PARTITION BY customer_id ORDER BY timestamp, touchpoint_id) AS pos
  FROM t),
x AS (
  SELECT *, e / sum(e) OVER (PARTITION BY customer_id) AS d,
         CASE WHEN n = 1 THEN 1.0 WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.2 / greatest(n - 2, 1) END AS p,
         1.0 / n AS s,
         m / sum(m) OVER (PARTITION BY customer_id) AS mn
  FROM w),
y AS (SELECT *, 0.3 * d + 0.2 * p + 0.3 * s + 0.2 * mn AS ew FROM x),
a AS (
  SELECT *, ew / sum(ew) OVER (PARTITION BY customer_id) AS ewn,
         cv * ew / sum(ew) OVER (PARTITION BY customer_id) AS attributed_revenue
  FROM y)
SELECT avg(attributed_revenue) AS mean_revenue, stddev_samp(attributed_revenue) AS sd_revenue,
       quantile_cont(attributed_revenue, 0.025) AS lower, quantile_cont(attributed_revenue, 0.975) AS upper
FROM a
