WITH reached AS (SELECT DISTINCT campaign_id, customer_id FROM touchpoints WHERE campaign_id IS NOT NULL),
sizes AS (SELECT campaign_id, count(*) AS customers FROM reached GROUP BY campaign_id),
pairs AS (SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared
          FROM reached a JOIN reached b ON a.customer_id = b.customer_id AND a.campaign_id < b.campaign_id GROUP BY ALL)
SELECT campaign_a, campaign_b, a.customers AS customers_a, b.customers AS customers_b, shared,
       shared / least(a.customers, b.customers) AS overlap
FROM pairs JOIN sizes a ON a.campaign_id = campaign_a JOIN sizes b ON b.campaign_id = campaign_b
