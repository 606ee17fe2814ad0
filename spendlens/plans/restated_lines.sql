-- Later versions of a report line and the change from the version before.
WITH v AS (SELECT campaign_id, ad_group_id, date, ingested_at, sum(coalesce(spend, 0)) AS spend, sum(coalesce(sales, 0)) AS sales
           FROM (SELECT DISTINCT * FROM campaign_reports) GROUP BY ALL),
p AS (SELECT *, row_number() OVER w AS n, lag(ingested_at) OVER w AS pi, lag(spend) OVER w AS ps, lag(sales) OVER w AS pa
      FROM v WINDOW w AS (PARTITION BY campaign_id, ad_group_id, date ORDER BY ingested_at))
SELECT campaign_id, ad_group_id, date, ingested_at, pi AS previous_ingested_at, ps AS previous_spend, spend,
       spend - ps AS spend_change, pa AS previous_sales, sales, sales - pa AS sales_change FROM p WHERE n > 1
