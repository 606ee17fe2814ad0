WITH touches AS (SELECT DISTINCT * FROM touchpoints),
journeys AS (SELECT customer_id, list(coalesce(touchpoint_type, 'unknown') ORDER BY timestamp, touchpoint_id) AS kinds,
                    bool_or(conversion_timestamp IS NOT NULL) AS converted
             FROM touches GROUP BY customer_id),
starts AS (SELECT customer_id, kinds, converted, unnest(range(1, len(kinds))) AS a FROM journeys),
-- paths of over 40 touches are not shared by a hundredth of the customers of the tables this is meant for
runs AS (SELECT customer_id, converted, kinds, a, unnest(range(a + 1, least(len(kinds), a + 40) + 1)) AS b FROM starts),
held AS (SELECT DISTINCT kinds[a:b] AS path, customer_id, converted FROM runs),
whole AS (SELECT count(*) AS customers, avg(converted::INT) AS rate FROM journeys)
SELECT path, count(*) AS customers, count_if(converted) AS converted, avg(converted::INT) AS conversion_rate,
       avg(converted::INT) / nullif(any_value(whole.rate), 0) AS lift
FROM held, whole GROUP BY path
HAVING count(*) >= 2 AND count(*) >= 0.01 * any_value(whole.customers)
