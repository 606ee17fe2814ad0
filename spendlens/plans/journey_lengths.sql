-- Histogram of journey lengths with each length's share of customers.
WITH tp AS (SELECT DISTINCT * FROM touchpoints),
c AS (SELECT customer_id, count(*) AS journey_length FROM tp GROUP BY customer_id),
h AS (SELECT journey_length, count(*) AS customers FROM c GROUP BY journey_length)
SELECT journey_length, customers, customers / sum(customers) OVER () AS share FROM h
