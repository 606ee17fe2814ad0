WITH rows AS (
    SELECT trim(regexp_replace(lower(keyword), '[\s\v\p{Z}\x{85}]+', ' ', 'g')) AS text, coalesce(clicks, 0) AS clicks,
           coalesce(orders, 0) AS orders, coalesce(spend, 0) AS spend, coalesce(sales, 0) AS sales
    FROM (SELECT DISTINCT * FROM keyword_reports)),
texts AS (SELECT text, string_split(text, ' ') AS w, sum(clicks) AS clicks, sum(orders) AS orders, sum(spend) AS spend,
                 sum(sales) AS sales FROM rows WHERE text <> '' GROUP BY ALL),
starts AS (SELECT *, unnest(range(1, len(w) + 1)) AS a FROM texts),
held AS (SELECT DISTINCT text, clicks, orders, spend, sales, n AS words, array_to_string(w[a:a + n - 1], ' ') AS phrase
         FROM starts, (VALUES (1), (2), (3)) sizes(n) WHERE a + n - 1 <= len(w))
SELECT phrase, words, count(*) AS keywords, sum(clicks)::BIGINT AS clicks, sum(orders)::BIGINT AS orders,
       sum(spend) AS spend, sum(sales) AS sales, sum(sales) / CASE WHEN sum(spend) = 0 THEN 1 ELSE sum(spend) END AS roas
FROM held GROUP BY phrase, words
