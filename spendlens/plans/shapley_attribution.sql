-- Each journey's value in equal parts to the distinct channels it touched.
WITH tp AS (SELECT DISTINCT * FROM touchpoints),
ch AS (SELECT DISTINCT customer_id, platform, touchpoint_type FROM tp),
j AS (SELECT customer_id, sum(coalesce(conversion_value, 0)) AS v FROM tp GROUP BY customer_id),
n AS (SELECT customer_id, count(*) AS k FROM ch GROUP BY customer_id)
SELECT platform, touchpoint_type, count(*) AS customers, sum(v / k) AS attributed_revenue
FROM ch JOIN j USING (customer_id) JOIN n USING (customer_id)
GROUP BY platform, touchpoint_type
