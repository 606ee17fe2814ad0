-- Row-basis attribution weights and journey features per distinct touchpoint.
WITH tp AS (SELECT DISTINCT * FROM touchpoints),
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
  FROM w)
SELECT customer_id, touchpoint_id, conversion_value, days AS days_to_conversion, e AS time_decay_weight, d AS normalized_weight,
       pos::INTEGER AS touchpoint_position, n::INTEGER AS total_touchpoints, p AS position_weight, s AS shapley_value,
       m AS markov_weight, mn AS markov_weight_normalized, n::INTEGER AS journey_length, esum AS total_weighted_touches,
       dur AS journey_duration_days, ov AS order_value, (pos = 1)::INTEGER AS is_first_touch, (pos = n)::INTEGER AS is_last_touch,
       (pos <> 1 AND pos <> n)::INTEGER AS is_middle_touch, conversion_value * d AS attributed_revenue
FROM x
